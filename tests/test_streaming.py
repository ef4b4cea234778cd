"""The streaming jobs on arrival files built by the test: repeated lines across files, a late
line, and a stop and restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from shelfwise.sources.catalog import SCHEMAS
from shelfwise.streaming import stock_stream


def _rows(name, rows):
    fields = SCHEMAS[name].fieldNames()
    return [tuple(r.get(f) for f in fields) for r in rows]


def _run_twice(start):
    first = start(False)
    while first.lastProgress is None:
        first.awaitTermination(1)
    first.stop()
    again = start(True)
    again.awaitTermination()


def test_stock_positions_survive_restart_and_copies(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    # made-up movements arriving in three files; recid 2 is loaded again in the second file
    moves = [
        [{"recid": 1, "date": dt.datetime(2026, 9, 1), "locationkey": 1, "productkey": 5,
          "netqty": Decimal(4), "netcost": Decimal(40), "modifieddatetime": dt.datetime(2026, 9, 1)},
         {"recid": 2, "date": dt.datetime(2026, 9, 2), "locationkey": 1, "productkey": 5,
          "netqty": Decimal(-1), "netcost": None, "modifieddatetime": dt.datetime(2026, 9, 2)}],
        [{"recid": 2, "date": dt.datetime(2026, 9, 2), "locationkey": 1, "productkey": 5,
          "netqty": Decimal(-1), "netcost": None, "modifieddatetime": dt.datetime(2026, 9, 2)},
         {"recid": 3, "date": dt.datetime(2026, 9, 3), "locationkey": 2, "productkey": 5,
          "netqty": Decimal(7), "netcost": Decimal(70), "modifieddatetime": dt.datetime(2026, 9, 3)}],
        [{"recid": 4, "date": dt.datetime(2026, 7, 1), "locationkey": 1, "productkey": 5,
          "netqty": Decimal(2), "netcost": Decimal(20), "modifieddatetime": dt.datetime(2026, 9, 20)}],
    ]
    for part in moves:
        spark.createDataFrame(_rows("factinventory", part), SCHEMAS["factinventory"]) \
            .coalesce(1).write.mode("append").parquet(feed)
    source = stock_stream.read_movement_stream(spark, feed)
    _run_twice(lambda now: stock_stream.start_stock_position_stream(
        spark, source, f"{out}/positions", f"{out}/checkpoint", available_now=now))
    got = {(r.locationkey, r.productkey): (r.netqty, r.netcost, r.lastmovement)
           for r in stock_stream.stored_positions(spark, f"{out}/positions").collect()}
    assert got == {(1, 5): (Decimal(5), Decimal(60), dt.datetime(2026, 9, 2)),
                   (2, 5): (Decimal(7), Decimal(70), dt.datetime(2026, 9, 3))}


def test_stock_positions_stay_when_others_change(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    # made-up movements: 300 products, then one more movement of the first
    for first, last in ((0, 300), (300, 301)):
        rows = [{"recid": i, "date": dt.datetime(2026, 9, 1), "locationkey": 1, "productkey": i % 300, "netqty": Decimal(1),
                 "modifieddatetime": dt.datetime(2026, 9, 1)} for i in range(first, last)]
        spark.createDataFrame(_rows("factinventory", rows), SCHEMAS["factinventory"]).coalesce(1).write.mode("append").parquet(feed)
    source = stock_stream.read_movement_stream(spark, feed)
    _run_twice(lambda now: stock_stream.start_stock_position_stream(
        spark, source, f"{out}/positions", f"{out}/checkpoint", available_now=now))
    found = {r.productkey: r.netqty for r in stock_stream.stored_positions(spark, f"{out}/positions").collect()}
    assert found == {i: Decimal(2 if i == 0 else 1) for i in range(300)}
