"""Business rules on small hand-built rows, including NULLs, repeated keys and boundary days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.functions import codes, fiscal, money
from shelfwise.operators import lfl
from shelfwise.plans import inventory

D = dt.date


def test_fiscal_labels_and_keys():
    assert fiscal.fiscal_label("2026-10-31") == "2026-27"
    assert fiscal.fiscal_label("2027-01-31") == "2026-27"
    assert fiscal.fiscal_label("2026-01-31") == "2025-26"
    assert fiscal.fiscal_year_start("2026-10-31") == D(2026, 2, 1)
    assert fiscal.add_months("2024-02-29", 12) == D(2025, 2, 28)
    assert fiscal.month_number_of_name("oct") == 9
    assert fiscal.month_number_of_name("JAN") == 12


def test_fiscal_columns(spark):
    df = spark.createDataFrame([(D(2026, 10, 5),), (D(2027, 1, 31),), (D(2026, 2, 1),)], "d date")
    rows = df.select(fiscal.finyear("d"), fiscal.fiscal_month_no("d"), fiscal.month_key("d"),
                     fiscal.month_short_name("d")).collect()
    assert [tuple(r) for r in rows] == [("2026-27", 9, 20262709, "OCT"),
                                        ("2026-27", 12, 20262712, "JAN"),
                                        ("2026-27", 1, 20262701, "FEB")]
    keyed = spark.createDataFrame([("2026-27", "Oct"), ("2025-26", "jan"), ("2026-27", "XYZ")],
                                  "fy string, m string")
    assert [r[0] for r in keyed.select(fiscal.month_key_of_label("fy", "m")).collect()] == \
        [20262709, 20252612, None]


def test_sales_level_branches(spark):
    rows = [
        ("4090", "N", "MUSIC", None, "L-3"),        # intercompany warehouse
        ("49100", "N", "MUSIC", None, "L-3"),
        ("4001", "INTERCO", "MUSIC", None, "L-3"),
        ("4001", "C", "MUSIC", None, "L-1"),
        ("4001", "N", "SERVICES", "NAJM CARD", "L-1"),
        ("4001", "D", "BOOKS", None, "L-2"),
        ("4001", "T", "SERVICES", None, "L-2"),
        ("4001", "X", "SERVICES", "EVENT TICKETS", "L-2"),
        ("4001", "X", "SERVICES", None, "L-1"),
        ("4001", None, None, None, "L-1"),          # unmatched product
        (None, "S", "TOYS", None, "L-2"),
    ]
    df = spark.createDataFrame(rows, "wh string, vg string, dept string, sub string, want string")
    got = df.select(codes.sales_level("wh", "vg", "dept", "sub").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), got


def test_item_groups_and_stock_level(spark):
    df = spark.createDataFrame([("n", None), ("SERVICE", "Store"), ("normal purchase", "Store"),
                                (None, "Store"), ("C", "InterCompany")], "g string, st string")
    rows = df.select(codes.item_group_name("g").alias("name"),
                     codes.stock_level("st", codes.item_group_name("g")).alias("lvl")).collect()
    assert [tuple(r) for r in rows] == [("NORMAL PURCHASE", "L-1"), ("SERVICE", "L-2"),
                                        ("NORMAL PURCHASE", "L-1"), (None, "L-2"),
                                        ("CONSIGNMENT", "L-3")]


def test_base_sales_ex_vat_examples(spark):
    rows = [(Decimal("105"), Decimal("10"), Decimal("200"), Decimal("2")),
            (Decimal("105"), Decimal("10"), Decimal("0"), Decimal("2")),
            (Decimal("10"), Decimal("-5"), Decimal("5"), Decimal("1")),
            (Decimal("353.95"), Decimal("25.7418"), Decimal("257.4182"), Decimal("1")),
            (None, Decimal("1"), Decimal("2"), Decimal("1"))]
    df = spark.createDataFrame(rows, "p decimal(19,4), t decimal(19,4), n decimal(19,4), q decimal(19,4)")
    got = [r[0] for r in df.select(money.base_sales_ex_vat("p", "t", "n", "q")).collect()]
    # 321.77275 exactly: half up gives .7728
    assert got == [Decimal("200.0000"), None, None, Decimal("321.7728"), None]


def test_base_sales_negative_quantity_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("353.95"), Decimal("25.7418"), Decimal("257.4182"),
                                 Decimal("-1"))],
                               "p decimal(19,4), t decimal(19,4), n decimal(19,4), q decimal(19,4)")
    assert df.select(money.base_sales_ex_vat("p", "t", "n", "q")).first()[0] == Decimal("-321.7728")


def _events(spark, rows):
    return spark.createDataFrame(rows, "storecode string, type string, typeperiod string, "
                                       "startdate date, enddate date")


def _flag(spark, events, lines):
    df = spark.createDataFrame(lines, "recid long, date date, warehouseid string")
    out = lfl.with_lfl_flag(df, events, "2026-10-31").orderBy("recid")
    return [r.islfl for r in out.collect()]


def test_lfl_reno_and_outside_years(spark):
    ev = _events(spark, [(" 100 ", "Reno", "TY", D(2026, 3, 10), D(2026, 3, 20))])
    lines = [(1, D(2026, 3, 10), "100"), (2, D(2026, 3, 21), "100"), (3, D(2025, 3, 20), "100"),
             (4, D(2025, 3, 21), "100"), (5, D(2024, 3, 15), "100"), (6, D(2026, 3, 15), "200"),
             (7, D(2026, 3, 15), None)]
    assert _flag(spark, ev, lines) == ["Non LFL", "LFL", "Non LFL", "LFL", "", "LFL", "LFL"]


def test_lfl_new_closure_temp_and_two_events(spark):
    ev = _events(spark, [
        ("1", "new", "TY", D(2026, 5, 1), None),
        ("2", "new", "LY", D(2025, 6, 1), None),
        ("3", "Closure", "TY", D(2026, 7, 1), None),
        ("4", "tempstore", "LY", D(2025, 3, 1), D(2025, 4, 1)),
        ("5", "Closure", "LY", D(2025, 4, 1), None),
        ("6", "Reno", "LY", D(2025, 9, 1), D(2025, 9, 10)),
        ("6", "Reno", "LY", D(2025, 9, 5), D(2025, 9, 12)),   # overlapping second event
        ("7", "Reno", "TY", D(2026, 4, 1), None),             # no end date marks nothing
        ("8", "NEW", "TY", D(2026, 5, 1), None),              # type compares exactly
    ])
    lines = [
        (1, D(2025, 2, 1), "1"),
        (2, D(2025, 6, 1), "2"), (3, D(2025, 6, 2), "2"), (4, D(2026, 6, 1), "2"),
        (5, D(2026, 6, 2), "2"),
        (6, D(2026, 6, 30), "3"), (7, D(2026, 7, 1), "3"), (8, D(2025, 7, 1), "3"),
        (9, D(2026, 1, 31), "3"), (10, D(2025, 6, 30), "3"),
        (11, D(2026, 10, 1), "4"), (12, D(2025, 2, 1), "5"),
        (13, D(2025, 9, 11), "6"), (14, D(2026, 9, 11), "6"),
        (15, D(2026, 4, 2), "7"), (16, D(2026, 6, 1), "8"),
    ]
    assert _flag(spark, ev, lines) == [
        "Non LFL",
        "Non LFL", "LFL", "Non LFL", "LFL",
        "LFL", "Non LFL", "Non LFL", "Non LFL", "LFL",
        "Non LFL", "Non LFL",
        "Non LFL", "Non LFL",
        "LFL", "LFL"]


def test_lfl_leap_day_shift_clamps(spark):
    ev = _events(spark, [("9", "Reno", "LY", D(2025, 2, 28), D(2025, 3, 1))])
    lines = [(1, D(2026, 2, 28), "9"), (2, D(2026, 3, 1), "9"), (3, D(2026, 3, 2), "9")]
    assert _flag(spark, ev, lines) == ["Non LFL", "Non LFL", "LFL"]


def _brute_repurchase(purchases, as_of):
    start, end = fiscal.fiscal_year_start(as_of), fiscal.as_date(as_of)
    seen, rows = set(), []
    for r in purchases:
        if r[0] in seen or not (start <= r[1] <= end):
            continue
        seen.add(r[0])
        rows.append(r)
    groups = {}
    for recid, day, company, key, ptype, group, vendor, qty, cost in rows:
        if ptype == "Return Order":
            g = groups.setdefault((day, company.strip().upper(), key, group, vendor), [0, 0])
            g[0] += qty
            g[1] += cost
    out = {}
    for (day, company, key, group, vendor), (q, c) in groups.items():
        if group not in ("N", "I", "C"):
            continue
        got = sum(r[7] for r in rows if r[4] == "Purchase Order" and r[2].strip().upper() == company
                  and r[3] == key and day <= r[1] <= day + dt.timedelta(days=15))
        out[(day, company, key, group, vendor)] = (q, got)
    return out


def test_repurchase_matches_brute_force(spark):
    # made-up purchases: two returns of one product on one day from two vendors, receipts on day
    # 0, 15 and 16 after, a reloaded copy, a NULL item group, and one receipt shared by two returns
    P, R = "Purchase Order", "Return Order"
    rows = [
        (1, D(2026, 3, 1), "uae", 10, R, "N", "V1", Decimal(-4), Decimal(-40)),
        (2, D(2026, 3, 1), "UAE", 10, R, "I", "V2", Decimal(-3), Decimal(-30)),
        (3, D(2026, 3, 1), "UAE", 10, P, "N", "V9", Decimal(1), Decimal(10)),
        (4, D(2026, 3, 16), "Uae", 10, P, None, "V9", Decimal(3), Decimal(30)),
        (5, D(2026, 3, 17), "UAE", 10, P, "N", "V9", Decimal(50), Decimal(500)),
        (5, D(2026, 3, 17), "UAE", 10, P, "N", "V9", Decimal(50), Decimal(500)),
        (6, D(2026, 3, 10), "UAE", 10, R, "C", "V1", Decimal(-2), Decimal(-20)),
        (7, D(2026, 3, 2), "UAE", 11, R, None, "V1", Decimal(-9), Decimal(-90)),
        (8, D(2026, 1, 20), "UAE", 10, R, "N", "V1", Decimal(-9), Decimal(-90)),
    ]
    schema = ("recid long, date date, companyid string, productkey long, purchasetype string, "
              "ltitemgroupid_it string, apntprimaryvendorid_it string, qtypurchased decimal(19,4), "
              "costpurchased decimal(19,4)")
    purchases = spark.createDataFrame(rows, schema)
    rates = spark.createDataFrame([("UAE", Decimal("0.5"))], "companyid string, exchangeratenew decimal(12,6)")
    got = {(r.date, r.company, r.productkey, r.itemgroupid, r.vendorid): (r.qtyreturns, r.qtypurchased)
           for r in inventory.repurchases_of(purchases, rates, "2026-10-31").collect()}
    want = _brute_repurchase(rows, "2026-10-31")
    assert got == want
    flags = inventory.repurchases_of(purchases, rates, "2026-10-31").filter("vendorid = 'V1' AND itemgroupid = 'N'").first()
    assert (flags.isrepurchase, flags.issameqty, flags.qtypurchased) == ("Y", "Y", Decimal("4.0000"))


def test_fifo_layers_match_brute_force(spark):
    stock = spark.createDataFrame(
        [("uae", 1, Decimal(7)), ("UAE", 1, Decimal(3)), ("UAE", 2, Decimal(-1)), ("QAT", 3, Decimal(5)),
         ("QAT", 4, Decimal(6))],
        "company string, productkey long, total_stk_qty decimal(19,4)")
    receipts = spark.createDataFrame([
        (1, D(2026, 10, 1), "UAE", 1, "Purchase Order", Decimal(4)),
        (2, D(2026, 5, 1), "UAE", 1, "Purchase Order", Decimal(4)),
        (3, D(2024, 1, 1), "UAE", 1, "Purchase Order", Decimal(100)),
        (4, D(2026, 10, 1), "UAE", 1, "Return Order", Decimal(-4)),
        (5, D(2026, 11, 5), "UAE", 1, "Purchase Order", Decimal(9)),
        (6, D(2026, 10, 20), "QAT", 3, "Purchase Order", Decimal(2)),
    ], "recid long, date date, companyid string, productkey long, purchasetype string, "
       "qtypurchased decimal(19,4)")
    got = {(r.company, r.productkey, r.bracket): r.qty
           for r in inventory.fifo_layers_of(stock, receipts, "2026-10-31").collect()}
    assert got == {("UAE", 1, "1"): Decimal(4), ("UAE", 1, "3"): Decimal(4), ("UAE", 1, "5"): Decimal(2),
                   ("QAT", 3, "1"): Decimal(2), ("QAT", 3, "unknown"): Decimal(3),
                   ("QAT", 4, "unknown"): Decimal(6)}


def test_exception_rules_share_the_company_and_period_filters(spark, sf001):
    from shelfwise.plans import quality

    rows = {rule: quality.exception_rows(spark, sf001, rule=rule).collect()
            for rule in ("missing_price", "null_cost", "price_mismatch")}
    assert all(r.date >= D(2026, 2, 1) and r.date <= D(2026, 7, 31) for v in rows.values() for r in v)
    assert all(r.ltbasesalesprice is None or r.ltbasesalesprice == 0 for r in rows["missing_price"])
    assert all(r.ltsellingprice != r.ltbasesalesprice for r in rows["price_mismatch"])
    store = quality.exception_rows(spark, sf001, rule="missing_price").first().locationkey
    spot = quality.exception_rows(spark, sf001, rule="store_period", store_key=store).collect()
    assert spot and all(r.locationkey == store for r in spot)
    assert len({r.recid for r in spot}) == len(spot)


def test_tables_can_live_in_other_layers(spark, sf001, sf0001):
    from shelfwise.sources.catalog import Tables

    mixed = Tables(spark, sf001, locations={"factscrdwh": f"{sf0001}/factscrdwh.parquet"})
    assert mixed.raw("factscrdwh").count() == Tables(spark, sf0001).raw("factscrdwh").count()
    assert mixed.raw("factsales").count() == Tables(spark, sf001).raw("factsales").count()


def test_report_lines_need_a_dated_header(spark):
    from shelfwise.plans import quality

    lines = spark.createDataFrame(
        [(1, "uae", "W1", "N", Decimal(5), Decimal(7)), (1, "UAE", "W1", "N", Decimal(1), Decimal(1)),
         (2, "UAE", "W1", "N", Decimal(9), Decimal(9)), (3, "UAE", "W1", "N", Decimal(4), Decimal(4))],
        "refrecid long, dataareaid string, warehouse string, itemgroup string, "
        "ancpstkstart decimal(19,4), ancpstkend decimal(19,4)")
    headers = spark.createDataFrame([(1, D(2026, 9, 1)), (1, D(2026, 9, 2)), (2, None)],
                                    "recid long, fromdate date")
    rows = quality.valid_report_lines(lines, headers).collect()
    assert [(r.refrecid, r.company, r.ancpstkstart, r.ancpstkend) for r in rows] == \
        [(1, "UAE", Decimal(6), Decimal(8))]


def test_aging_report_keeps_non_incremental_lines_without_dates(spark):
    from shelfwise.plans import inventory

    lines = spark.createDataFrame(
        [("R", 10, 1, 0, "uae", "N", Decimal(2), Decimal(20)),
         ("R", 10, 0, 0, "UAE", "N", Decimal(3), Decimal(30)),
         ("R", 10, 1, 1, "UAE", "N", Decimal(100), Decimal(100)),
         ("R", 11, 1, 0, "UAE", "I", Decimal(1), Decimal(5))],
        "reportname string, headerrefrecid long, isincremental int, isdeleted int, dataareaid string, "
        "itemgroupid string, qtytotal decimal(19,4), valuetotal decimal(19,4)")
    headers = spark.createDataFrame([("R", 10, "run-1", D(2026, 10, 30))],
                                    "reportname string, recid long, reportexecution string, lastexecutiondate date")
    detail = inventory.aging_report_lines(lines, headers).orderBy("qtytotal").collect()
    assert [(r.qtytotal, r.reportexecution) for r in detail] == \
        [(Decimal(1), None), (Decimal(2), "run-1"), (Decimal(3), None)]
    totals = {(r.company, r.itemgroupid): r.qtytotal
              for r in inventory.aging_report_totals(lines, headers).collect()}
    assert totals == {("UAE", "N"): Decimal(5), ("UAE", "I"): Decimal(1)}


def test_trade_agreement_takes_the_highest_open_ended_price(spark):
    from shelfwise.plans import sales

    lines = spark.createDataFrame([(1, "uae", 10), (2, "UAE", 11), (3, "QAT", 10)],
                                  "recid long, companyid string, productkey long")
    product = spark.createDataFrame([(10, "UAE", "A"), (11, "UAE", "B"), (10, "QAT", "A")],
                                    "productkey long, companyid string, productid string")
    agreements = spark.createDataFrame([
        ("uae", "A", "1", "400", D(2154, 12, 31), Decimal(9)),
        ("UAE", "A", "1", "300", D(1900, 1, 1), Decimal(12)),
        ("UAE", "A", "1", "999", D(2154, 12, 31), Decimal(50)),
        ("UAE", "A", "1", "400", D(2026, 12, 31), Decimal(70)),
        ("UAE", "A", "2", "400", D(2154, 12, 31), Decimal(80)),
        ("QAT", "B", "1", "400", D(2154, 12, 31), Decimal(5)),
    ], "dataareaid string, itemrelation string, accountcode string, accountrelation string, "
       "todate date, amount decimal(19,4)")
    got = {r.recid: r.agreementprice
           for r in sales.trade_agreement_prices(lines, product, agreements, "UAE").collect()}
    assert got == {1: Decimal(12), 2: None}


def test_shuffle_partitions_scale_with_input():
    from shelfwise.session import shuffle_partitions_for

    assert shuffle_partitions_for(0, 8) == 16
    assert shuffle_partitions_for(100 * 1024 ** 4, 4000) == 524288
    assert shuffle_partitions_for(10 * 1024 ** 3, 8) == 52


def test_tables_as_sql_views(spark, sf0001):
    from shelfwise.sources.catalog import Tables

    names = Tables(spark, sf0001).register_views()
    assert "factsales" in names and "dimproduct" in names
    row = spark.sql("SELECT count(DISTINCT recid) AS n FROM factsales WHERE upper(trim(companyid)) = 'UAE'").first()
    assert row.n == Tables(spark, sf0001).lines("factsales").filter("upper(trim(companyid)) = 'UAE'").count()


def test_versioned_table_skips_an_unrecorded_version(spark, scratch_dir):
    from shelfwise.sources.store import VersionedTable

    table = VersionedTable(spark, f"{scratch_dir}/t")
    assert table.current_version() is None
    table.commit(spark.range(3))
    # a version whose data was written but never recorded, as after a failed run
    spark.range(99).write.parquet(f"{scratch_dir}/t/v1")
    assert table.current_version() == 0 and table.read().count() == 3
    table.commit(spark.range(5))
    assert table.current_version() == 2 and table.read().count() == 5


def test_daily_volume_check_on_each_feed(spark, sf001):
    from pyspark.sql import functions as F

    from shelfwise.plans import quality
    from shelfwise.sources.catalog import Tables

    moves = quality.daily_volume_check(spark, sf001, feed="movements").collect()
    raw = Tables(spark, sf001).lines("factinventory").filter(F.col("date") >= "2026-10-01")
    assert sum(r.count_records for r in moves) == raw.count()
    assert all(r.value_usd is None for r in moves)
    receipts = quality.daily_volume_check(spark, sf001, feed="purchases").collect()
    assert receipts and all(r.count_totalavg == receipts[0].count_totalavg for r in receipts)
    with pytest.raises(ValueError):
        quality.daily_volume_check(spark, sf001, feed="traffic")


def test_time_cutoffs_do_not_depend_on_the_session_time_zone(spark, sf001):
    from pyspark.sql import functions as F

    from shelfwise.plans import inventory

    def totals():
        df = inventory.stock_as_of(spark, sf001, cutoff="2026-09-30")
        return df.agg(F.count(F.lit(1)), F.sum("netqty")).first()

    before = totals()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        shifted = totals()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(before) == tuple(shifted)
