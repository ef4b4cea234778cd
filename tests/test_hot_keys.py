"""Jobs on tables where one key is very hot: a line loaded many times, a product with a third of
all lines, an item with many versions.  Results are checked against brute force."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.plans import dims, inventory
from shelfwise.sources.catalog import SCHEMAS, Tables


def _write(spark, root, name, rows):
    fields = SCHEMAS[name].fieldNames()
    data = [tuple(r.get(f) for f in fields) for r in rows]
    spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture(scope="module")
def hot_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hot"))
    # made-up retail rows for the test
    _write(spark, root, "dimstore", [
        {"locationkey": 1, "companyid": "UAE", "warehouseid": "4001", "warehousename": "W1", "storetype": "Store"},
        {"locationkey": 2, "companyid": "UAE", "warehouseid": "4002", "warehousename": "W2", "storetype": "Demo"}])
    _write(spark, root, "dimexchangeratedwh", [{"companyid": "UAE", "exchangeratenew": Decimal("0.5")}])
    _write(spark, root, "dimlfltotaldiv", [{"storecode": "9999", "type": "new", "typeperiod": "TY",
                                            "startdate": dt.date(2026, 5, 1)}])
    products = [{"productkey": 100 + v, "companyid": "uae", "productid": "HOT", "hir1": "ELECTRONICS",
                 "vendorgroup": "N", "productname": f"v{v}",
                 "creationdate": dt.datetime(2020, 1, 1) + dt.timedelta(days=v % 7)} for v in range(30)]
    products += [{"productkey": 200, "companyid": "UAE", "productid": "COLD", "hir1": "TOYS",
                  "vendorgroup": "I", "creationdate": dt.datetime(2021, 1, 1)}]
    _write(spark, root, "dimproduct", products)
    sales = []
    for i in range(300):
        hot = i % 3 == 0
        sales.append({"recid": i, "date": dt.date(2026, 10, 1) + dt.timedelta(days=i % 30),
                      "companyid": "UAE", "locationkey": 1 + (i % 5 == 0), "productkey": 129 if hot else 200,
                      "transactionid": f"T{i // 4}", "qty": Decimal(1 + i % 3), "netsales": Decimal("10"),
                      "cost": Decimal("6"), "tax": Decimal("0.5"), "discount": Decimal(0),
                      "modifieddatetime": dt.datetime(2026, 10, 31)})
    sales += [dict(sales[7]) for _ in range(39)]
    _write(spark, root, "factsales", sales)
    return root, sales


def test_hot_product_sums_match_brute_force(spark, hot_root):
    root, sales = hot_root
    got = {(r.company, r.productkey): r.l3m_qty for r in inventory.trailing_sales(spark, root).collect()}
    seen, want = set(), {}
    for r in sales:
        if r["recid"] in seen or r["locationkey"] != 1:
            continue
        seen.add(r["recid"])
        key = ("UAE", r["productkey"])
        want[key] = want.get(key, 0) + r["qty"]
    assert got == want
    levels = dims.sales_level(spark, root)
    assert levels.count() == 300 and levels.select("recid").distinct().count() == 300


def test_item_with_many_versions_keeps_the_newest(spark, hot_root):
    root, _ = hot_root
    rows = {r.productid: r for r in dims.latest_product(spark, root).collect()}
    newest = max(range(30), key=lambda v: ((v % 7), 100 + v))
    assert rows["HOT"].productkey == 100 + newest and rows["HOT"].company == "UAE"
    assert Tables(spark, root).raw("dimproduct").count() == 31
