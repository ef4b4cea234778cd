"""Stored tables keep every row: stopped replacements are finished, late rows count, rebuilt ranges leave nothing behind."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from shelfwise.sources import store
from shelfwise.sources.catalog import SCHEMAS
from shelfwise.streaming import stock_stream


def _rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("id", "month").collect())


def test_a_replacement_stopped_halfway_is_finished_by_the_next_one(spark, tmp_path, monkeypatch):
    path, cols = str(tmp_path / "t"), "id int, month int"
    frame = lambda rows: spark.createDataFrame(rows, cols)
    keep = lambda old: old.where("id not in (1)")
    store.replace_partitions(spark, path, ["month"], frame([(1, 7), (2, 7), (3, 8)]), keep)

    def stop(_spark, target, _by, _pending, _emptied):
        frame([(99, 7)]).write.mode("overwrite").parquet(f"{target}/month=7")  # the old rows are gone, the new ones not there
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(store, "_put_in_place", stop)
        with pytest.raises(RuntimeError):
            store.replace_partitions(spark, path, ["month"], frame([(1, 7)]), keep)
    store.replace_partitions(spark, path, ["month"], frame([(5, 9)]), keep)
    assert _rows(spark, path) == [(1, 7), (2, 7), (3, 8), (5, 9)]


def test_whole_partitions_are_emptied_and_others_stay(spark, tmp_path):
    path = str(tmp_path / "t")
    frame = lambda rows: spark.createDataFrame(rows, "id int, month int")
    store.replace_partitions(spark, path, ["month"], frame([(1, 7), (2, 8), (3, 9)]), None)
    store.replace_partitions(spark, path, ["month"], frame([(4, 7)]), lambda old: old.limit(0), [7, 8])
    assert _rows(spark, path) == [(3, 9), (4, 7)]


def _with_sales(spark, source, folder, change):
    """A copy of the small tables whose sales lines went through ``change``."""
    for name in os.listdir(source):
        if name != "factsales.parquet":
            os.symlink(f"{source}/{name}", folder / name)
    change(spark.read.parquet(f"{source}/factsales.parquet")).write.parquet(str(folder / "factsales.parquet"))
    return str(folder)


def test_a_movement_185_days_behind_counts_and_its_copy_does_not(spark, tmp_path):
    feed, day = str(tmp_path / "feed"), dt.datetime(2026, 10, 1)
    for recid, loaded in ((1, day), (2, day + dt.timedelta(days=30)), (3, day - dt.timedelta(days=155)), (3, day)):
        row = spark.range(1).select(*[F.lit({"recid": recid, "locationkey": 5, "productkey": 6, "netqty": 1, "date": day,
                                             "modifieddatetime": loaded}.get(f.name)).cast(f.dataType).alias(f.name)
                                      for f in SCHEMAS["factinventory"]])
        row.write.mode("append").parquet(feed)
    source = stock_stream.read_movement_stream(spark, feed)
    stock_stream.start_stock_position_stream(spark, source, str(tmp_path / "out"), str(tmp_path / "cp")).awaitTermination()
    assert [int(r["netqty"]) for r in stock_stream.stored_positions(spark, str(tmp_path / "out")).collect()] == [3]


def test_a_merge_adds_new_rows_without_moving_stored_ones(spark, tmp_path):
    path = tmp_path / "t"
    frame = lambda rows: spark.createDataFrame(rows, "id int, month int, note string")
    merge = lambda rows: store.merge_rows(spark, str(path), ["month"], frame(rows), "id")
    stored = lambda: sorted(tuple(r) for r in spark.read.parquet(str(path)).select("id", "month", "note").collect())
    files = lambda: {str(f) for f in path.glob("month=*/*.parquet")}
    merge([(1, 7, "a"), (2, 7, None), (3, 8, "c")])
    first = files()
    merge([(2, 7, None), (4, 7, "d"), (5, 9, "e")])  # 2 is loaded again as it was
    assert stored() == [(1, 7, "a"), (2, 7, None), (3, 8, "c"), (4, 7, "d"), (5, 9, "e")] and first < files()
    merge([(2, 7, "b"), (6, 8, "f")])  # 2 has changed
    merge([(2, 7, "b"), (6, 8, "f")])
    assert stored() == [(1, 7, "a"), (2, 7, "b"), (3, 8, "c"), (4, 7, "d"), (5, 9, "e"), (6, 8, "f")]
    assert not list(path.glob("_pending/*"))
