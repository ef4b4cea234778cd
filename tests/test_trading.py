"""Price repair and transfers between shops on small tables made up here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.plans import trading
from shelfwise.plans.inventory import SNAPSHOT
from shelfwise.sources.catalog import SCHEMAS
from shelfwise.sources.store import VersionedTable


def table(spark, name, rows):
    """Rows of a stored table; columns that a row doesn't name are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name]) for r in rows], SCHEMAS[name])


def test_surplus_units_fill_the_largest_gaps_first(spark, tmp_path):
    shops = [{"locationkey": i, "warehouseid": w, "storetype": "Store" if w != "W" else "Warehouse", "companyid": "UAE"}
             for i, w in enumerate("ABCDW")]
    table(spark, "dimstore", shops).write.parquet(f"{tmp_path}/dimstore.parquet")
    stock = [("A", 10), ("B", 4), ("W", 99), ("C", 1), ("D", -3)]
    table(spark, SNAPSHOT, [{"company": "uae ", "productkey": 1, "warehouseid": w, "total_stk_qty": Decimal(n)} for w, n in stock]).write.parquet(
        f"{tmp_path}/{SNAPSHOT}.parquet")
    day = dt.date(2026, 10, 1)
    sold = [(1, 2, 13, day), (1, 2, 13, day), (2, 3, 5, day), (3, 0, 50, dt.date(2026, 8, 1)), (4, 1, -2, day)]
    table(spark, "factsales", [{"recid": r, "locationkey": k, "qty": Decimal(n), "date": d, "companyid": "UAE", "productkey": 1}
                               for r, k, n, d in sold]).write.parquet(f"{tmp_path}/factsales.parquet")
    found = {(r["fromwarehouseid"], r["towarehouseid"]): int(r["qty"]) for r in trading.store_transfer_plan(spark, str(tmp_path)).collect()}
    # C needs 12 and has 1; D needs 60 / 13, so 5, and has none.  A can spare 10 and B 4.
    assert found == {("A", "C"): 10, ("B", "C"): 1, ("B", "D"): 3}


def test_a_repeated_price_repair_changes_nothing(spark, tmp_path):
    lines = table(spark, "factsales", [
        {"recid": i, "companyid": "uae", "productkey": i, "qty": Decimal(2), "netsales": Decimal(100), "tax": Decimal(5), "ltbasesalesprice": p}
        for i, p in enumerate([Decimal(21), Decimal(0), None, None])]).withColumn("note", F.lit("kept"))
    product = table(spark, "dimproduct", [{"productkey": i, "companyid": "UAE", "productid": f"p{i}"} for i in (0, 1, 2, 2)])
    agreements = spark.createDataFrame([("uae", "p1", "1", "400", dt.date(1900, 1, 1), Decimal(x)) for x in (0, 42, 10)],
                                       "dataareaid string, itemrelation string, accountcode string, accountrelation string, todate date, amount decimal(19,4)")
    master = lambda price: table(spark, "inventtablemodule", [{"dataareaid": "uae", "itemid": i, "moduletype": 2, "price": Decimal(price)} for i in ("p1", "p2")])
    rates = table(spark, "dimexchangeratedwh", [{"companyid": "UAE", "exchangeratenew": Decimal("0.5")}])
    stored = VersionedTable(spark, str(tmp_path / "lines"))
    stored.commit(lines)
    for price in (63, 84):  # a later price list doesn't change repaired lines
        found = trading.repair_prices(stored, product, agreements, master(price), rates).orderBy("recid").collect()
        assert [r["ltbasesalesprice"] for r in found] == [21, 42, 63, None] and {r["note"] for r in found} == {"kept"}
        assert [r["pricesource"] for r in found] == ["stored", "agreement", "master", "none"]
        assert [r["oldprice"] for r in found] == [21, 0, None, None]
        assert [r["basesales"] for r in found] == [40, 80, 120, None] and [r["basesales_usd"] for r in found] == [20, 40, 60, None]
