"""Continuous maintenance of the enriched sales fact from a stream of raw sales lines.

Each micro-batch removes reloaded copies within itself, enriches the lines against the static
dimensions and merges them by recid into the day partitions of their own sale dates,
so late lines land on their day and a recid already stored is replaced, never duplicated.
The merge is idempotent, so when a batch is replayed after a restart from the checkpoint it
leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise import config as cfg
from shelfwise.plans import salesfact
from shelfwise.plans.tables import DAY_PARTITION
from shelfwise.functions import fiscal
from shelfwise.session import work_dir
from shelfwise.sources import store
from shelfwise.sources.catalog import SCHEMAS, Tables, company_of, one_per_recid

STREAM_COLUMNS = ["recid", "date", "finyear", "month", "company", "locationkey", "productkey",
                  "qty", "netsales", "sales_usd", "level", "islfl"]


def read_sales_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw sales lines arriving as Parquet files in ``folder`` (declared schema, no inference)."""
    return (spark.readStream.schema(SCHEMAS["factsales"])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(folder))


def merge_batch(spark: SparkSession, t: Tables, batch: DataFrame, target: str, as_of) -> None:
    """Merge one batch of raw lines into the fact at ``target`` by recid."""
    if batch.isEmpty():
        return
    lines = one_per_recid(batch).withColumn("company", company_of("companyid"))
    enriched = salesfact.enrich_lines(lines, t.raw("dimproduct"), t.dim("dimstore"),
                                      t.dim("dimexchangeratedwh"), t.dim("dimlfltotaldiv"), as_of)
    rows = enriched.select(*salesfact.FACT_COLUMNS, fiscal.month_key("date").alias("fiscalyearmonthkey"))
    store.merge_rows(spark, target, DAY_PARTITION, rows, "recid")


def start_sales_fact_stream(spark: SparkSession, root: str, source: DataFrame, target: str,
                            checkpoint: str, as_of=cfg.DEFAULT_AS_OF,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source`` into the fact at ``target``; state lives in ``checkpoint``."""
    work_dir(spark)
    t = Tables(spark, root)

    def each_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_batch(spark, t, batch, target, as_of)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_fact(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*STREAM_COLUMNS)
