"""Running stock positions per store and product from a stream of stock movements.

Repeated loads of a movement carry the same recid and count once, however late they arrive: the
stream remembers every recid it has accepted.  That state is spread over all tasks and grows by one
small key per movement; run large feeds with the RocksDB state store, which keeps it on disk.
Positions are a streaming aggregation keyed by store and product, whose state grows with the number
of positions.  Each batch writes the changed positions (their complete current values) into the positions table by
replacing those keys, so a replayed batch rewrites the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.session import work_dir
from shelfwise.sources import store
from shelfwise.sources.catalog import SCHEMAS

POSITION_KEY = ["locationkey", "productkey"]


def read_movement_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["factinventory"])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(folder))


def positions(movements: DataFrame) -> DataFrame:
    """Streaming positions: net quantity, net cost and latest movement per store and product."""
    return movements.dropDuplicates(["recid"]).groupBy(*POSITION_KEY).agg(
        F.sum("netqty").cast("decimal(29,4)").alias("netqty"),
        F.sum("netcost").cast("decimal(29,4)").alias("netcost"),
        F.max("date").alias("lastmovement"))


def _upsert_positions(spark: SparkSession, batch: DataFrame, target: str) -> None:
    changed = batch.withColumn("_bucket", F.pmod(F.xxhash64(*POSITION_KEY), F.lit(64)))
    changed = changed.checkpoint(eager=True)
    if changed.isEmpty():
        return
    keys = changed.select(*[F.col(k).alias(f"_new_{k}") for k in POSITION_KEY])
    cond = [F.col(k) == F.col(f"_new_{k}") for k in POSITION_KEY]

    def keep_old(old: DataFrame) -> DataFrame:
        return old.join(keys, cond[0] & cond[1], "left_anti")

    store.replace_partitions(spark, target, ["_bucket"], changed, keep_old)


def start_stock_position_stream(spark: SparkSession, source: DataFrame, target: str,
                                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining positions at ``target`` (bucketed by a hash of the position key)."""
    work_dir(spark)

    def each_batch(batch: DataFrame, _batch_id: int) -> None:
        _upsert_positions(spark, batch, target)

    writer = (positions(source).writeStream.outputMode("update")
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_positions(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*POSITION_KEY, "netqty", "netcost", "lastmovement")
