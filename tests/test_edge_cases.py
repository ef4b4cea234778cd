"""Hand-worked edge cases of the business rules, on a small table set built by the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.plans import calendar, dims, inventory, quality, rtv, sales
from shelfwise.sources.catalog import SCHEMAS

D = dt.date


def _write(spark, root, name, rows):
    fields = SCHEMAS[name].fieldNames()
    data = [tuple(r.get(f) for f in fields) for r in rows]
    spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up tables: one sellable store, a few products with known stock, sales and receipts."""
    base = str(tmp_path_factory.mktemp("edge"))
    _write(spark, base, "dimstore", [{"locationkey": 1, "companyid": "UAE", "warehouseid": "4001",
                                      "warehousename": "W", "storetype": "Store"}])
    _write(spark, base, "dimexchangeratedwh", [{"companyid": "UAE", "exchangeratenew": Decimal(1)},
                                               {"companyid": "qat", "exchangeratenew": Decimal(2)}])
    _write(spark, base, "dimlfltotaldiv", [])
    products = [{"productkey": k, "companyid": "UAE", "productid": f"P{k}", "hir1": "ELECTRONICS",
                 "vendorgroup": "C" if k == 8 else "N", "productlifecyclestateid": "1",
                 "returnstatus": 1, "creationdate": dt.datetime(2020, 1, 1)} for k in range(1, 12)]
    _write(spark, base, "dimproduct", products)
    # stock on hand: product -> (units, last receipt date)
    stock = {1: (30, D(2026, 1, 1)), 2: (12, D(2026, 1, 1)), 3: (25, D(2026, 1, 1)),
             4: (26, D(2026, 1, 1)), 5: (26, D(2026, 1, 1)), 6: (26, D(2026, 8, 2))}
    _write(spark, base, "fact_inventory_with_provision_aging", [
        {"finyear": "2026-27", "month": "Oct", "company": "UAE", "warehouseid": "4001", "storetype": "Store",
         "productkey": k, "productid": f"P{k}", "stockbracket": "1", "lrdentity": lrd,
         "total_stk_qty": Decimal(q), "total_stk": Decimal(q * 10), "total_stk_usd": Decimal(q * 10),
         "total_prov": Decimal(1), "total_prov_usd": Decimal(1)} for k, (q, lrd) in stock.items()])
    lines, recid = [], 0

    def line(day, key, qty, **extra):
        nonlocal recid
        recid += 1
        row = {"recid": recid, "date": day, "companyid": "UAE", "locationkey": 1, "productkey": key,
               "transactionid": f"T{recid}", "qty": Decimal(qty), "netsales": Decimal(10 * qty),
               "cost": Decimal(6), "tax": Decimal(0), "discount": Decimal(0),
               "ltclaimamount": Decimal(0), "modifieddatetime": dt.datetime(2026, 10, 31)}
        row.update(extra)
        lines.append(row)

    line(D(2026, 5, 1), 1, 68)
    line(D(2026, 9, 1), 1, 10)
    for key in (2, 3, 4, 6):
        line(D(2026, 9, 1), key, 39)
    line(D(2026, 9, 15), 7, 1, ltofferid="OF1", ltbasesalesprice=Decimal(10))
    line(D(2026, 9, 16), 7, 1, ltbasesalesprice=Decimal(10))
    line(D(2026, 3, 1), 8, 1, cost=Decimal(10), cost_it=Decimal(0))
    line(D(2026, 4, 1), 8, 1, cost=Decimal(10), cost_it=None)
    line(D(2025, 6, 1), 7, 1)
    _write(spark, base, "factsales", lines)
    _write(spark, base, "factpurchase", [
        {"recid": k, "date": D(2025, 5, 1), "companyid": "UAE", "locationkey": 1, "productkey": k,
         "purchasetype": "Purchase Order", "qtypurchased": Decimal(1)} for k in range(1, 7)])
    _write(spark, base, "factpurchaseorder", [])
    _write(spark, base, "factinventory", [
        {"recid": 1, "date": dt.datetime(2026, 3, 5, 10), "companyid": "UAE", "warehouseid": "4001",
         "locationkey": 1, "productkey": 9, "sourcemovement": "Purchase", "netqty": Decimal(5)},
        {"recid": 2, "date": dt.datetime(2026, 6, 5, 10), "companyid": "UAE", "warehouseid": "4001",
         "locationkey": 1, "productkey": 9, "sourcemovement": "Adjustment", "netqty": Decimal(1)},
        {"recid": 3, "date": dt.datetime(2026, 6, 7, 10), "companyid": "UAE", "warehouseid": "4001",
         "locationkey": 1, "productkey": 10, "sourcemovement": "Adjustment", "netqty": Decimal(2)},
        {"recid": 4, "date": dt.datetime(2026, 7, 7, 10), "companyid": "UAE", "warehouseid": "4090",
         "locationkey": 1, "productkey": 10, "sourcemovement": "Purchase", "netqty": Decimal(2)}])
    _write(spark, base, "factscrdwh", [
        {"finyear": "2026-27", "month": "JAN", "dataareaid": "uae", "refrecid": 77, "warehouse": "4001",
         "itemid": "P1", "productkey": 1, "itemgroupid": "N", "deptname": "ELECTRONICS",
         "qtysales": Decimal(0), "qtystkend": Decimal(0)},
        {"finyear": "2026-27", "month": "OCT", "dataareaid": "UAE", "refrecid": 78, "warehouse": "4001",
         "itemid": "P1", "productkey": 1, "itemgroupid": "N", "deptname": "ELECTRONICS",
         "qtysales": Decimal(0), "qtystkend": Decimal(0)}])
    return base


def test_kpi_numbers(spark, root):
    row = rtv.inventory_kpis(spark, root).filter("productkey = 1").first()
    assert row.sell_through == pytest.approx(0.25)
    assert row.avg_weekly_sales == pytest.approx(78 / (272 / 7))
    assert round(row.avg_weekly_sales, 4) == 2.0074
    assert row.woc == pytest.approx(15.0)


def test_weeks_of_cover_tiers_and_newness(spark, root):
    recs = {r.productkey: (r.woc, r.recommendation) for r in rtv.rtv_recommendation(spark, root).collect()}
    assert recs[2] == (pytest.approx(12.0), "Yes - no action")
    assert recs[3] == (pytest.approx(25.0), "Yes - for Promo")
    assert recs[4] == (pytest.approx(26.0), "Yes - for Rtv")
    assert recs[5] == (None, "NO")
    assert recs[6][1] == "Yes - for Rtv"
    labels = {r.productkey: r.label for r in rtv.rtv_stock_labels(spark, root).collect()}
    assert labels[6] == "4-NR Newness"
    assert labels[2] == "5.1-Recommended, No action"


def test_an_offer_alone_makes_a_promotion(spark, root):
    rows = {r.ispromotion: r.qty for r in sales.promo_summary(spark, root).collect()}
    assert rows["Y"] == Decimal(1)


def test_cost_recovery_branches(spark, root):
    rows = {r.month: r.costreco for r in sales.cost_recovery(spark, root).filter("vendorgroup = 'C'").collect()}
    assert rows == {3: Decimal(10), 4: Decimal(-10)}


def test_last_receipt_date_fallbacks(spark, root):
    got = {r.productkey: (r.lrd, r.source) for r in inventory.last_receipt_date(spark, root).collect()}
    assert got[9] == (D(2026, 3, 5), "purchase")
    assert got[10] == (D(2026, 6, 7), "other")
    assert got[11] == (None, None)


def test_january_is_fiscal_month_twelve(spark, root):
    rows = quality.current_period_batches(spark, root, as_of="2027-01-15").collect()
    assert [(r.fiscalmonthno, r.company, r.refrecid) for r in rows] == [(12, "UAE", 77)]


def test_company_year_grid_pairs_everything(spark, root):
    rows = calendar.company_year_grid(spark, root).collect()
    assert sorted(tuple(r) for r in rows) == [("QAT", "2025-26"), ("QAT", "2026-27"),
                                              ("UAE", "2025-26"), ("UAE", "2026-27")]


def test_trailing_window_edges(spark):
    df = spark.createDataFrame([(D(2026, 8, 2),), (D(2026, 8, 1),), (D(2026, 11, 3),)], "date date")
    flags = [(r.is_l3m, r.is_mtd) for r in calendar.window_flags(df, "2026-10-31").collect()]
    assert flags == [(True, False), (False, False), (False, True)]


def test_books_with_media_subdepartment_keeps_its_department(spark):
    product = spark.createDataFrame([("UAE", "1", "BOOKS", "CDS", "N"), ("UAE", "2", "BOOKS", "FICTION", "N")],
                                    "companyid string, productid string, hir1 string, hir2 string, vendorgroup string")
    for col in ("hir3", "hir4", "ltbrand", "productlifecyclestateid"):
        product = product.withColumn(col, product.hir1.substr(0, 0).cast("string"))
    got = {r.productid: r.category for r in dims.provision_categories(product).collect()}
    assert got == {"1": "BOOKS", "2": "2 B- MUSIC (Other Music+Books)"}
