"""Reconciliation and data-quality jobs: cross-source comparisons, freshness and volume checks,
stock trends, price-master checks and the raw rows behind findings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import config as cfg
from shelfwise.functions import codes, fiscal
from shelfwise.operators import enrich, timeline
from shelfwise.operators.reconcile import stack_and_compare
from shelfwise.plans import inventory as inv
from shelfwise.plans import salesfact
from shelfwise.sources.catalog import Tables, company_of, one_per_recid


def month_bounds(finyear: str, month: str) -> tuple[dt.date, dt.date]:
    """First and last day of a fiscal month given by year label and month name."""
    fy = fiscal.year_of_label(finyear)
    start = fiscal.add_months(dt.date(fy, cfg.FISCAL_START_MONTH, 1),
                              fiscal.month_number_of_name(month) - 1)
    return start, fiscal.add_months(start, 1) - dt.timedelta(days=1)


def _scr_month(t: Tables, finyear: str, month: str) -> DataFrame:
    scr = t.raw("factscrdwh")
    return scr.filter((F.col("finyear") == finyear) & (F.upper(F.trim("month")) == month.upper())) \
        .withColumn("company", company_of("dataareaid"))


# ---------------------------------------------------------------- sales reconciliation

SALES_KEYS = ["finyear", "month", "company", "warehouseid", "storetype", "vendorid", "itemgroupid",
              "itemmodelgroup", "producttype", "department", "subdepartment", "class", "subclass"]
SALES_MEASURES = ["qty", "sales", "cost", "costtr"]


def _sales_sides(t: Tables, finyear: str, month: str, as_of) -> tuple[DataFrame, DataFrame]:
    start, end = month_bounds(finyear, month)
    fs = salesfact.enriched_sales(t, start, end, as_of, with_lfl=False) \
        .filter(F.col("warehouseid") != "496") \
        .select("finyear", "month", "company", "warehouseid", "storetype",
                F.col("primaryvendorid").alias("vendorid"),
                F.col("vendorgroup").alias("itemgroupid"), "itemmodelgroup", "producttype",
                "department", "subdepartment", "class", "subclass", "productkey", "productid",
                "qty", F.col("sales_usd").alias("sales"), F.col("cost_usd").alias("cost"),
                F.col("cost_usd").alias("costtr"))
    scr = _scr_month(t, finyear, month)
    store = t.dim("dimstore").select(company_of("companyid").alias("_s_company"),
                                     F.col("warehouseid").alias("_s_wh"), "storetype")
    scr = scr.drop("producttype")
    scr = scr.join(store, (scr.company == store._s_company) & (scr.warehouse == store._s_wh), "left")
    scr = enrich.attach_product(scr, t.raw("dimproduct"), {
        "itemmodelgroup": "itemmodelgroup", "producttype": "producttype", "department": "hir1",
        "subdepartment": "hir2", "class": "hir3", "subclass": "hir4"})
    scr = scr.select(
        "finyear", F.upper(F.trim("month")).alias("month"), "company",
        F.col("warehouse").alias("warehouseid"), "storetype", F.col("vendid").alias("vendorid"),
        "itemgroupid", "itemmodelgroup", "producttype", "department", "subdepartment", "class",
        "subclass", "productkey", F.col("itemid").alias("productid"),
        (-F.col("qtysales")).alias("qty"), (-F.col("vspsales_usd")).alias("sales"),
        F.col("ancpsales_usd").alias("cost"), F.col("ancpsalestr_usd").alias("costtr"))
    return fs, scr


def _typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in df.columns})


SALES_TYPES = {"qty_fs": "decimal(29,4)", "sales_fs": "decimal(38,6)", "cost_fs": "decimal(38,6)",
               "costtr_fs": "decimal(38,6)", "qty_scr": "decimal(29,4)", "sales_scr": "decimal(29,4)",
               "cost_scr": "decimal(29,4)", "costtr_scr": "decimal(29,4)", "qty_var": "decimal(29,4)",
               "sales_var": "decimal(38,6)", "cost_var": "decimal(38,6)",
               "costtr_var": "decimal(38,6)"}


def reconcile_sales(spark: SparkSession, root: str, finyear="2026-27", month="SEP",
                    as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """One month of the sales fact against the stock report's sales, per 13 keys, with variances."""
    fs, scr = _sales_sides(Tables(spark, root), finyear, month.upper(), as_of)
    out = stack_and_compare({"fs": fs, "scr": scr}, SALES_KEYS, SALES_MEASURES, ("fs", "scr"))
    cols = SALES_KEYS + [f"{m}_{s}" for s in ("fs", "scr") for m in SALES_MEASURES] \
        + [f"{m}_var" for m in SALES_MEASURES]
    return _typed(out.select(*cols), SALES_TYPES)


def reconcile_sales_detail(spark: SparkSession, root: str, finyear="2026-27", month="SEP",
                           warehouse="4001", tolerance=1, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """The sales reconciliation per product of one warehouse, keeping material differences.

    Each variance is tested on its own, so opposite variances never cancel.
    """
    fs, scr = _sales_sides(Tables(spark, root), finyear, month.upper(), as_of)
    keys = ["company", "warehouseid", "productkey", "productid"]
    measures = ["qty", "sales", "cost"]
    sides = {k: v.filter(F.col("warehouseid") == warehouse) for k, v in
             {"fs": fs, "scr": scr}.items()}
    out = stack_and_compare(sides, keys, measures, ("fs", "scr"))
    material = None
    for m in measures:
        test = F.abs(F.col(f"{m}_var")) > tolerance
        material = test if material is None else material | test
    out = out.filter(codes.is_true(material))
    cols = keys + [f"{m}_{s}" for m in measures for s in ("fs", "scr", "var")]
    return _typed(out.select(*cols), SALES_TYPES)


# ---------------------------------------------------------------- inventory reconciliation

INV_TYPES = {"inv_qty": "decimal(29,4)", "inv_cost_usd": "decimal(38,6)",
             "scr_qty": "decimal(29,4)", "scr_cost_usd": "decimal(29,4)",
             "qty_var": "decimal(29,4)", "cost_var": "decimal(38,6)"}


def _inventory_sides(t: Tables, finyear, month, cutoff, keys: list[str]):
    moves = inv.stock_as_of_of(t, cutoff).select(
        *keys, F.col("netqty").alias("qty"), F.col("netcost_usd").alias("cost_usd"))
    scr = _scr_month(t, finyear, month).filter(F.col("producttype") == 1).select(
        "company", F.col("warehouse").alias("warehouseid"), F.col("vendid").alias("vendorid"),
        "itemgroupid", F.col("itemid").alias("productid"),
        F.col("qtystkend").alias("qty"), F.col("ancpstkend_usd").alias("cost_usd"))
    return moves, scr.select(*keys, "qty", "cost_usd")


def _inventory_compare(moves, scr, keys):
    out = stack_and_compare({"inv": moves, "scr": scr}, keys, ["qty", "cost_usd"])
    out = out.select(*keys,
                     F.col("qty_inv").alias("inv_qty"), F.col("cost_usd_inv").alias("inv_cost_usd"),
                     F.col("qty_scr").alias("scr_qty"), F.col("cost_usd_scr").alias("scr_cost_usd"))
    out = out.withColumns({"qty_var": F.col("inv_qty") - F.col("scr_qty"),
                           "cost_var": F.col("inv_cost_usd") - F.col("scr_cost_usd")})
    return _typed(out, INV_TYPES)


def reconcile_inventory(spark: SparkSession, root: str, finyear="2026-27", month="SEP",
                        cutoff="2026-09-30") -> DataFrame:
    """Stock rebuilt from movements against the stock report's closing stock at a month end."""
    keys = ["company", "warehouseid", "vendorid", "itemgroupid"]
    moves, scr = _inventory_sides(Tables(spark, root), finyear, month, cutoff, keys)
    return _inventory_compare(moves, scr, keys)


def reconcile_inventory_detail(spark: SparkSession, root: str, finyear="2026-27", month="SEP",
                               cutoff="2026-09-30", company="UAE", tolerance=0.99) -> DataFrame:
    """The inventory reconciliation per product for one company, keeping material differences."""
    keys = ["company", "warehouseid", "productid"]
    moves, scr = _inventory_sides(Tables(spark, root), finyear, month, cutoff, keys)
    moves, scr = (d.filter(F.col("company") == company) for d in (moves, scr))
    out = _inventory_compare(moves, scr, keys)
    material = (F.abs("qty_var") > tolerance) | (F.abs("cost_var") > tolerance)
    return out.filter(codes.is_true(material))


def inventory_vs_curated(spark: SparkSession, root: str, cutoff="2026-09-30", finyear="2026-27",
                         month="SEP") -> DataFrame:
    """Stock rebuilt from movements stacked with the stock report's closing lines, tagged by source."""
    t = Tables(spark, root)
    keys = ["company", "warehouseid", "productid"]
    moves = inv.stock_as_of_of(t, cutoff).groupBy(*keys).agg(
        F.sum("netqty").alias("netqty"), F.sum("netcost").alias("netcost"),
        F.sum("netcost_usd").alias("netcost_usd"))
    scr = enrich.attach_rate(_scr_month(t, finyear, month), t.dim("dimexchangeratedwh"))
    scr = scr.groupBy("company", F.col("warehouse").alias("warehouseid"),
                      F.col("itemid").alias("productid")).agg(
        F.sum("qtystkend").alias("netqty"), F.sum("ancpstkend").alias("netcost"),
        F.sum(F.col("ancpstkend") * F.col("rate")).alias("netcost_usd"))
    cols = ["tablesource", *keys, "netqty", "netcost", "netcost_usd"]
    types = {"netqty": "decimal(29,4)", "netcost": "decimal(29,4)", "netcost_usd": "decimal(38,6)"}
    left = _typed(moves.withColumn("tablesource", F.lit("factinventory")).select(*cols), types)
    right = _typed(scr.withColumn("tablesource", F.lit("scr")).select(*cols), types)
    return left.unionByName(right)


# ---------------------------------------------------------------- freshness and volume

def source_freshness(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Latest movement date per movement type beside the reporting day."""
    a = fiscal.as_date(as_of)
    moves = Tables(spark, root).raw("factinventory")
    out = moves.groupBy("sourcemovement").agg(F.to_date(F.max("date")).alias("latestupdate"))
    return out.select("sourcemovement", "latestupdate", F.lit(a).alias("as_of"),
                      F.datediff(F.lit(a), F.col("latestupdate")).alias("days_behind"))


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last date and stored row count of each dated fact table."""
    t = Tables(spark, root)
    parts = [("factsales", "date"), ("factpurchase", "date"), ("factpurchaseorder", "podate"),
             ("factinventory", "date")]
    out = None
    for name, col in parts:
        d = F.to_date(F.col(col))
        part = t.raw(name).agg(F.min(d).alias("mindate"), F.max(d).alias("maxdate"),
                               F.count(F.lit(1)).alias("rowcount")) \
            .select(F.lit(name).alias("tablename"), "mindate", "maxdate", "rowcount")
        out = part if out is None else out.unionByName(part)
    return out


def daily_volume_check(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF,
                       feed: str = "sales") -> DataFrame:
    """Per day of the current month: USD value, row count and the month's mean daily count.

    ``feed`` picks the daily feed: ``sales`` (core, level L-1, USD sales of the enriched lines),
    ``purchases`` (USD cost of purchase-order receipts) or ``movements`` (row counts only, with a
    NULL value).  The mean is a window over the per-day totals (at most 31 rows), never over
    raw lines.
    """
    a = fiscal.as_date(as_of)
    t = Tables(spark, root)
    first_day = fiscal.month_start(a)
    if feed == "sales":
        rows = salesfact.enriched_sales(t, first_day, None, a, with_lfl=False)
        value = F.when(F.col("level") == "L-1", F.col("sales_usd"))
    elif feed == "purchases":
        rows = t.raw("factpurchase").filter((F.col("date") >= F.lit(first_day))
                                            & (F.col("purchasetype") == "Purchase Order"))
        rows = enrich.attach_rate(one_per_recid(rows).withColumn("company", company_of("companyid")),
                                  t.dim("dimexchangeratedwh"))
        value = F.col("costpurchased") * F.col("rate")
    elif feed == "movements":
        rows = one_per_recid(t.raw("factinventory").filter(F.col("date") >= fiscal.ntz(first_day))) \
            .withColumn("date", F.to_date("date"))
        value = None
    else:
        raise ValueError(f"unknown feed {feed!r}; known: sales, purchases, movements")
    total = (F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,6)") if value is not None
             else F.lit(None).cast("decimal(38,6)"))
    per_day = rows.groupBy("date").agg(total.alias("sales_usd_l1" if feed == "sales" else "value_usd"),
                                       F.count(F.lit(1)).alias("count_records"))
    measure = "sales_usd_l1" if feed == "sales" else "value_usd"
    return per_day.select(
        "date", F.dayofweek("date").alias("weekday"), measure, "count_records",
        F.floor(F.avg("count_records").over(Window.partitionBy())).cast("bigint")
        .alias("count_totalavg"))


#: Daily feeds kept together in one table, besides the sales lines.
OTHER_FEEDS = ("factsalesotherls", "facttraffic")


def daily_feeds_check(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Row counts of every daily feed for each day of the current month beside their mean, to spot missing or partial loads.

    Days on which a feed brought nothing have a row too, with 0; the mean leaves them out.
    """
    a, t = fiscal.as_date(as_of), Tables(spark, root)
    first = fiscal.month_start(a)
    feeds = t.raw("dailyfeeds").where(F.col("feed").isin(*OTHER_FEEDS)).select("feed", "date", "recid")
    rows = t.raw("factsales").select(F.lit("factsales").alias("feed"), "date", "recid").unionByName(feeds)
    counted = rows.where(F.col("date").between(F.lit(first), F.lit(a))).groupBy("feed", "date").agg(
        F.countDistinct("recid").alias("count_records"))
    frame = timeline.calendar_frame(spark, first, a, "feed", ["factsales", *OTHER_FEEDS])
    n = F.coalesce("count_records", F.lit(0))
    return frame.join(counted, ["feed", "date"], "left").select(
        "feed", "date", F.dayofweek("date").alias("weekday"), n.alias("count_records"),
        F.floor(F.avg("count_records").over(Window.partitionBy("feed"))).alias("count_totalavg"))


def stock_report_load_check(spark: SparkSession, root: str, finyear="2026-27", month="OCT") -> DataFrame:
    """The stock report's lines at their source against the loaded report, by company, batch, warehouse and item group.

    Only source lines of a dated batch count; batches loaded without one show with an empty source side.
    """
    t = Tables(spark, root)
    records = t.stored("reportexport")
    dated = records.where("recordtype = 'scrheader' AND fromdate IS NOT NULL").select(F.col("recid").alias("_batch"))
    source = records.where("recordtype = 'scrline'").join(dated, F.col("refrecid") == F.col("_batch"), "left_semi")
    loaded = t.raw("factscrdwh").where((F.upper("finyear") == finyear.upper()) & (F.upper("month") == month.upper()))
    keys, measures = ["company", "refrecid", "warehouse", "itemgroup"], ["lines", "qty", "cost"]
    part = lambda df: df.select(company_of("dataareaid").alias("company"), *keys[1:], F.lit(1).alias("lines"),
                                F.col("qtystkend").alias("qty"), F.col("ancpstkend").alias("cost"))
    out = stack_and_compare({"source": part(source), "loaded": part(loaded)}, keys, measures, ("source", "loaded"))
    amounts = [f"{m}_{side}" for m in measures[1:] for side in ("source", "loaded", "var")]
    return out.select(*keys, "lines_source", "lines_loaded", *[F.col(c).cast("decimal(29,4)").alias(c) for c in amounts])


def _owned_history(t: Tables, finyear: str) -> DataFrame:
    hist = t.raw("fact_inventory_historical")
    return hist.filter((F.col("finyear") == finyear)
                       & F.col("itemgroupname").isin(*cfg.OWNED_STOCK_GROUPS)
                       & codes.not_in("department", ["SERVICES"]))


def stock_month_over_month(spark: SparkSession, root: str, finyear="2026-27") -> DataFrame:
    """Owned, non-service month-end stock and provision per fiscal month, with monthly change."""
    hist = _owned_history(Tables(spark, root), finyear)
    per_month = hist.groupBy("finyear", fiscal.fiscal_month_no_of_name("month").alias("fiscalmonthno"),
                             F.upper(F.trim("month")).alias("month")).agg(
        F.sum("total_stk_usd").alias("total_stk_usd"), F.sum("total_prov_usd").alias("total_prov_usd"))
    w = Window.partitionBy("finyear").orderBy("fiscalmonthno")
    return per_month.withColumns({
        "stk_incdec": (F.col("total_stk_usd") - F.lag("total_stk_usd").over(w)).cast("decimal(29,4)"),
        "prov_gainorloss": (F.col("total_prov_usd") - F.lag("total_prov_usd").over(w))
        .cast("decimal(29,4)"),
    })


def closing_stock_by_company(spark: SparkSession, root: str, finyear="2026-27",
                             companies=cfg.MATRIX_COMPANIES) -> DataFrame:
    """Month by company matrix of the stock report's owned closing USD stock, with totals."""
    scr = Tables(spark, root).raw("factscrdwh")
    rows = scr.filter((F.col("finyear") == finyear)
                      & F.col("itemgroupid").isin(*cfg.OWNED_VENDOR_GROUPS)
                      & codes.not_in("deptname", ["SERVICES"])) \
        .withColumn("company", company_of("dataareaid"))
    value = F.col("ancpstkend_usd")
    aggs = [F.sum(F.when(F.col("company") == c, value).otherwise(F.lit(0))).cast("decimal(29,4)")
            .alias(c.lower()) for c in companies]
    return rows.groupBy("finyear", fiscal.fiscal_month_no_of_name("month").alias("fiscalmonthno"),
                        F.upper(F.trim("month")).alias("month")).agg(
        *aggs, F.sum(value).cast("decimal(29,4)").alias("totalregion"),
        F.count(F.lit(1)).alias("count_totalrecords"))


def current_period_batches(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Stock report batches loaded for the current fiscal month per company."""
    label = fiscal.fiscal_label(as_of)
    number = fiscal.fiscal_month_number(as_of)
    scr = Tables(spark, root).raw("factscrdwh")
    no = fiscal.fiscal_month_no_of_name("month")
    rows = scr.filter((F.col("finyear") == label) & (no == number)
                      & F.col("itemgroupid").isin(*cfg.OWNED_VENDOR_GROUPS)
                      & codes.not_in("deptname", ["SERVICES"]))
    return rows.select("finyear", no.alias("fiscalmonthno"), "month",
                       company_of("dataareaid").alias("company"), "refrecid").distinct()


def item_group_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Stock movements whose item group is missing or differs from their product's vendor group."""
    t = Tables(spark, root)
    moves = t.lines("factinventory").withColumn("company", company_of("companyid"))
    product = t.raw("dimproduct").select(F.col("productkey").alias("_p_key"),
                                         company_of("companyid").alias("_p_company"),
                                         F.col("vendorgroup").alias("productgroup"))
    moves = moves.join(product, (moves.productkey == product._p_key)
                       & (moves.company == product._p_company), "inner")
    mg, pg = F.col("ltitemgroupid_it"), F.col("productgroup")
    flagged = moves.filter(mg.isNull() | (mg.isNotNull() & pg.isNotNull() & (mg != pg)))
    return flagged.groupBy("company", "productkey", mg.alias("movementgroup"), "productgroup").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("netqty").alias("netqty"))


def duplicate_price_keys(spark: SparkSession, root: str, company="UAE") -> DataFrame:
    """Items of one company with more than one selling-price row in the price master."""
    prices = Tables(spark, root).raw("inventtablemodule")
    rows = prices.filter((F.col("moduletype") == 2) & (company_of("dataareaid") == company))
    return rows.groupBy(company_of("dataareaid").alias("company"), "itemid").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("price").alias("distinctprices")) \
        .filter(F.col("rows") > 1)


def missing_price_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with a NULL or zero base price per company and calendar month."""
    lines = Tables(spark, root).lines("factsales")
    p = F.col("ltbasesalesprice")
    return lines.groupBy(company_of("companyid").alias("company"), F.year("date").alias("year"),
                         F.month("date").alias("month")).agg(
        F.count(F.when(p.isNull(), 1)).alias("nullprice"),
        F.count(F.when(p == 0, 1)).alias("zeroprice"),
        F.count(F.lit(1)).alias("alllines"))


def exception_rule(rule: str, store_key: int | None = None) -> F.Column:
    """The row test of a data-quality finding.

    ``store_period`` returns every line of one store (``store_key``, a location key) in the
    period, the spot check behind a store-level finding.
    """
    base, sell = F.col("ltbasesalesprice"), F.col("ltsellingprice")
    rules = {
        "missing_price": lambda: base.isNull() | (base == 0),
        "null_cost": lambda: F.col("cost").isNull(),
        "price_mismatch": lambda: sell.isNotNull() & base.isNotNull() & (sell != base),
        "store_period": lambda: F.col("locationkey") == F.lit(store_key),
    }
    if rule not in rules:
        raise ValueError(f"unknown rule {rule!r}; known: {sorted(rules)}")
    return rules[rule]()


def exception_rows(spark: SparkSession, root: str, rule="missing_price", company="UAE",
                   from_date="2026-02-01", to_date="2026-07-31",
                   store_key: int | None = None) -> DataFrame:
    """The raw sales lines behind a data-quality finding; filters apply to every rule."""
    if rule == "store_period" and store_key is None:
        raise ValueError("the store_period rule needs a store_key")
    raw = Tables(spark, root).raw("factsales").filter(
        F.col("date").between(F.lit(fiscal.as_date(from_date)), F.lit(fiscal.as_date(to_date)))
        & (company_of("companyid") == company) & exception_rule(rule, store_key))
    return one_per_recid(raw).select("recid", "date", "locationkey", "productkey", "qty",
                                     "netsales", "ltsellingprice", "ltbasesalesprice")


def domain_values(spark: SparkSession, root: str, table="factscrdwh",
                  columns=("finyear", "month")) -> DataFrame:
    """Distinct stored combinations of a column set with their row counts."""
    df = Tables(spark, root).raw(table)
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))


def late_sales_by_month(spark: SparkSession, root: str, grace_days=2) -> DataFrame:
    """Sales lines loaded after their month closed, per company and month."""
    lines = Tables(spark, root).lines("factsales")
    loaded = F.to_date("modifieddatetime")
    late = loaded > F.date_add(F.last_day("date"), grace_days)
    return lines.groupBy(company_of("companyid").alias("company"),
                         F.trunc("date", "month").alias("monthstart")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(late, 1)).alias("latelines"),
        F.coalesce(F.sum(F.when(late, F.col("netsales"))), F.lit(0)).cast("decimal(29,4)")
        .alias("late_netsales"),
        F.max(F.datediff(loaded, F.col("date"))).alias("maxdelaydays"))


def transaction_count_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct baskets, lines and units per store and day."""
    t = Tables(spark, root)
    lines = t.lines("factsales")
    per_day = lines.groupBy("date", "locationkey").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("transactionid").alias("baskets"),
        F.sum("qty").alias("units"))
    out = enrich.attach_store(per_day, t.dim("dimstore"), ["warehouseid"])
    return out.select("date", "locationkey", "warehouseid", "lines", "baskets", "units")


def transaction_count_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct baskets per company and fiscal month over the whole history.

    A HyperLogLog++ sketch per group: partial sketches are merged after the shuffle, so the
    cost is one scan with no deduplication and state of a few kilobytes per group.
    """
    sales = Tables(spark, root).raw("factsales")
    return sales.groupBy(company_of("companyid").alias("company"),
                         fiscal.finyear("date").alias("finyear"),
                         fiscal.month_short_name("date").alias("month")).agg(
        F.approx_count_distinct("transactionid", rsd).cast("double").alias("baskets_est"))


def valid_report_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Opening and closing cost of raw stock report lines whose report header is dated.

    ``lines`` are raw report lines (refrecid, dataareaid, warehouse, itemgroup, ancpstkstart,
    ancpstkend) and ``headers`` the report headers (recid, fromdate).  A line counts only when
    its header exists with a from-date (a semi join, so several headers never multiply a line).
    """
    dated = headers.filter(F.col("fromdate").isNotNull()).select(F.col("recid").alias("_h_recid"))
    kept = lines.join(dated, lines.refrecid == dated._h_recid, "left_semi")
    return kept.groupBy("itemgroup", company_of("dataareaid").alias("company"), "refrecid",
                        "warehouse").agg(F.sum("ancpstkstart").alias("ancpstkstart"),
                                         F.sum("ancpstkend").alias("ancpstkend"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DAILY_FEEDS_CHECK_SQL = """
WITH r AS (SELECT 'factsales' AS feed, date, recid FROM factsales
           UNION ALL SELECT feed, date, recid FROM dailyfeeds WHERE feed IN ('factsalesotherls', 'facttraffic')),
c AS (SELECT feed, date, count(DISTINCT recid) AS n FROM r WHERE date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31' GROUP BY 1, 2),
m AS (SELECT feed, CAST(sum(n) // count(*) AS BIGINT) AS mean FROM c GROUP BY 1),
k AS (SELECT f.feed, CAST(d.d AS DATE) AS date FROM (VALUES ('factsales'), ('factsalesotherls'), ('facttraffic')) f(feed),
      generate_series(TIMESTAMP '2026-10-01', TIMESTAMP '2026-10-31', INTERVAL 1 DAY) d(d))
SELECT k.feed, k.date, CAST(dayofweek(k.date) + 1 AS INTEGER) AS weekday, coalesce(c.n, 0) AS count_records, m.mean AS count_totalavg
FROM k LEFT JOIN c ON k.feed = c.feed AND k.date = c.date LEFT JOIN m ON k.feed = m.feed"""

STOCK_REPORT_LOAD_CHECK_SQL = """
WITH u AS (
  SELECT 's' AS side, upper(trim(dataareaid)) AS company, refrecid, warehouse, itemgroup, qtystkend AS q, ancpstkend AS c
  FROM reportexport WHERE recordtype = 'scrline' AND refrecid IN (
    SELECT recid FROM reportexport WHERE recordtype = 'scrheader' AND fromdate IS NOT NULL)
  UNION ALL SELECT 'l', upper(trim(dataareaid)), refrecid, warehouse, itemgroup, qtystkend, ancpstkend FROM factscrdwh
  WHERE upper(finyear) = '2026-27' AND upper(month) = 'OCT'),
g AS (SELECT company, refrecid, warehouse, itemgroup, count(*) FILTER (WHERE side = 's') AS lines_source,
             count(*) FILTER (WHERE side = 'l') AS lines_loaded, coalesce(sum(q) FILTER (WHERE side = 's'), 0) AS qs,
             coalesce(sum(q) FILTER (WHERE side = 'l'), 0) AS ql, coalesce(sum(c) FILTER (WHERE side = 's'), 0) AS cs,
             coalesce(sum(c) FILTER (WHERE side = 'l'), 0) AS cl
      FROM u GROUP BY 1, 2, 3, 4)
SELECT company, refrecid, warehouse, itemgroup, lines_source, lines_loaded, CAST(qs AS DECIMAL(29,4)) AS qty_source,
       CAST(ql AS DECIMAL(29,4)) AS qty_loaded, CAST(qs - ql AS DECIMAL(29,4)) AS qty_var, CAST(cs AS DECIMAL(29,4)) AS cost_source,
       CAST(cl AS DECIMAL(29,4)) AS cost_loaded, CAST(cs - cl AS DECIMAL(29,4)) AS cost_var
FROM g"""

_SALES_LINES = "(SELECT * FROM factsales QUALIFY row_number() OVER (PARTITION BY recid) = 1)"
_MONTH_NO = ("CASE upper(trim(month)) WHEN 'FEB' THEN 1 WHEN 'MAR' THEN 2 WHEN 'APR' THEN 3 WHEN 'MAY' THEN 4 "
             "WHEN 'JUN' THEN 5 WHEN 'JUL' THEN 6 WHEN 'AUG' THEN 7 WHEN 'SEP' THEN 8 WHEN 'OCT' THEN 9 "
             "WHEN 'NOV' THEN 10 WHEN 'DEC' THEN 11 WHEN 'JAN' THEN 12 END")

RECONCILE_INVENTORY_SQL = "WITH " + inv.STOCK_AS_OF_CTE_SQL + """,
u AS (
  SELECT company, warehouseid, vendorid, itemgroupid, 'inv' AS src, netqty AS qty, netcost_usd AS cost FROM stk
  UNION ALL
  SELECT upper(trim(dataareaid)), warehouse, vendid, itemgroupid, 'scr', qtystkend, ancpstkend_usd
  FROM factscrdwh WHERE finyear = '2026-27' AND upper(trim(month)) = 'SEP' AND producttype = 1),
g AS (
  SELECT company, warehouseid, vendorid, itemgroupid,
         sum(CASE WHEN src = 'inv' THEN qty ELSE 0 END) AS inv_qty,
         sum(CASE WHEN src = 'inv' THEN cost ELSE 0 END) AS inv_cost_usd,
         sum(CASE WHEN src = 'scr' THEN qty ELSE 0 END) AS scr_qty,
         sum(CASE WHEN src = 'scr' THEN cost ELSE 0 END) AS scr_cost_usd
  FROM u GROUP BY 1, 2, 3, 4)
SELECT company, warehouseid, vendorid, itemgroupid, CAST(inv_qty AS DECIMAL(29,4)) AS inv_qty,
       CAST(inv_cost_usd AS DECIMAL(38,6)) AS inv_cost_usd, CAST(scr_qty AS DECIMAL(29,4)) AS scr_qty,
       CAST(scr_cost_usd AS DECIMAL(29,4)) AS scr_cost_usd, CAST(inv_qty - scr_qty AS DECIMAL(29,4)) AS qty_var,
       CAST(inv_cost_usd - scr_cost_usd AS DECIMAL(38,6)) AS cost_var
FROM g"""

SOURCE_FRESHNESS_SQL = """
SELECT sourcemovement, CAST(max(date) AS DATE) AS latestupdate, DATE '2026-10-31' AS as_of,
       CAST(date_diff('day', CAST(max(date) AS DATE), DATE '2026-10-31') AS INTEGER) AS days_behind
FROM factinventory GROUP BY 1"""

DATE_COVERAGE_SQL = """
SELECT 'factsales' AS tablename, min(date) AS mindate, max(date) AS maxdate, count(*) AS rowcount FROM factsales
UNION ALL SELECT 'factpurchase', min(date), max(date), count(*) FROM factpurchase
UNION ALL SELECT 'factpurchaseorder', min(podate), max(podate), count(*) FROM factpurchaseorder
UNION ALL SELECT 'factinventory', CAST(min(date) AS DATE), CAST(max(date) AS DATE), count(*) FROM factinventory"""

DAILY_VOLUME_CHECK_SQL = "WITH " + salesfact.fact_cte_sql("2026-10-01", None) + """,
d AS (SELECT date, CAST(coalesce(sum(CASE WHEN level = 'L-1' THEN sales_usd END), 0) AS DECIMAL(38,6)) AS sales_usd_l1,
             count(*) AS count_records FROM fact GROUP BY 1)
SELECT date, CAST(dayofweek(date) + 1 AS INTEGER) AS weekday, sales_usd_l1, count_records,
       CAST(floor(avg(count_records) OVER ()) AS BIGINT) AS count_totalavg
FROM d"""

STOCK_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (
  SELECT finyear, CAST({_MONTH_NO} AS INTEGER) AS fiscalmonthno, upper(trim(month)) AS month,
         CAST(sum(total_stk_usd) AS DECIMAL(28,4)) AS total_stk_usd, CAST(sum(total_prov_usd) AS DECIMAL(28,4)) AS total_prov_usd
  FROM fact_inventory_historical
  WHERE finyear = '2026-27' AND itemgroupname IN ('NORMAL PURCHASE', 'PURCHASE FOREIGN') AND department <> 'SERVICES'
  GROUP BY 1, 2, 3)
SELECT *, CAST(total_stk_usd - lag(total_stk_usd) OVER (ORDER BY fiscalmonthno) AS DECIMAL(29,4)) AS stk_incdec,
       CAST(total_prov_usd - lag(total_prov_usd) OVER (ORDER BY fiscalmonthno) AS DECIMAL(29,4)) AS prov_gainorloss
FROM m"""

CLOSING_STOCK_BY_COMPANY_SQL = f"""
SELECT finyear, CAST({_MONTH_NO} AS INTEGER) AS fiscalmonthno, upper(trim(month)) AS month,
  CAST(sum(CASE WHEN upper(trim(dataareaid)) = 'UAE' THEN ancpstkend_usd ELSE 0 END) AS DECIMAL(29,4)) AS uae,
  CAST(sum(CASE WHEN upper(trim(dataareaid)) = 'QAT' THEN ancpstkend_usd ELSE 0 END) AS DECIMAL(29,4)) AS qat,
  CAST(sum(CASE WHEN upper(trim(dataareaid)) = 'BAH' THEN ancpstkend_usd ELSE 0 END) AS DECIMAL(29,4)) AS bah,
  CAST(sum(CASE WHEN upper(trim(dataareaid)) = 'OMN' THEN ancpstkend_usd ELSE 0 END) AS DECIMAL(29,4)) AS omn,
  CAST(sum(CASE WHEN upper(trim(dataareaid)) = 'KAT' THEN ancpstkend_usd ELSE 0 END) AS DECIMAL(29,4)) AS kat,
  CAST(sum(ancpstkend_usd) AS DECIMAL(29,4)) AS totalregion, count(*) AS count_totalrecords
FROM factscrdwh WHERE finyear = '2026-27' AND itemgroupid IN ('I', 'N') AND deptname <> 'SERVICES'
GROUP BY 1, 2, 3"""

CURRENT_PERIOD_BATCHES_SQL = f"""
SELECT DISTINCT finyear, CAST({_MONTH_NO} AS INTEGER) AS fiscalmonthno, month,
       upper(trim(dataareaid)) AS company, refrecid
FROM factscrdwh WHERE finyear = '2026-27' AND {_MONTH_NO} = 9 AND itemgroupid IN ('I', 'N') AND deptname <> 'SERVICES'"""

ITEM_GROUP_MISMATCH_SQL = """
SELECT upper(trim(i.companyid)) AS company, i.productkey, i.ltitemgroupid_it AS movementgroup,
       p.vendorgroup AS productgroup, count(*) AS movements, CAST(sum(i.netqty) AS DECIMAL(29,4)) AS netqty
FROM (SELECT * FROM factinventory QUALIFY row_number() OVER (PARTITION BY recid) = 1) i
JOIN dimproduct p ON i.productkey = p.productkey AND upper(trim(i.companyid)) = upper(trim(p.companyid))
WHERE i.ltitemgroupid_it IS NULL OR (p.vendorgroup IS NOT NULL AND i.ltitemgroupid_it <> p.vendorgroup)
GROUP BY 1, 2, 3, 4"""

DUPLICATE_PRICE_KEYS_SQL = """
SELECT upper(trim(dataareaid)) AS company, itemid, count(*) AS rows, count(DISTINCT price) AS distinctprices
FROM inventtablemodule WHERE moduletype = 2 AND upper(trim(dataareaid)) = 'UAE'
GROUP BY 1, 2 HAVING count(*) > 1"""

MISSING_PRICE_COUNTS_SQL = f"""
SELECT upper(trim(companyid)) AS company, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) FILTER (WHERE ltbasesalesprice IS NULL) AS nullprice,
       count(*) FILTER (WHERE ltbasesalesprice = 0) AS zeroprice, count(*) AS alllines
FROM {_SALES_LINES} GROUP BY 1, 2, 3"""

EXCEPTION_ROWS_SQL = f"""
SELECT recid, date, locationkey, productkey, qty, netsales, ltsellingprice, ltbasesalesprice
FROM {_SALES_LINES}
WHERE date BETWEEN DATE '2026-02-01' AND DATE '2026-07-31' AND upper(trim(companyid)) = 'UAE'
  AND (ltbasesalesprice IS NULL OR ltbasesalesprice = 0)"""

DOMAIN_VALUES_SQL = "SELECT finyear, month, count(*) AS rows FROM factscrdwh GROUP BY 1, 2"

LATE_SALES_BY_MONTH_SQL = f"""
WITH l AS (SELECT *, CAST(modifieddatetime AS DATE) > last_day(date) + 2 AS late FROM {_SALES_LINES})
SELECT upper(trim(companyid)) AS company, CAST(date_trunc('month', date) AS DATE) AS monthstart,
       count(*) AS lines, count(*) FILTER (WHERE late) AS latelines,
       CAST(coalesce(sum(netsales) FILTER (WHERE late), 0) AS DECIMAL(29,4)) AS late_netsales,
       CAST(max(date_diff('day', date, CAST(modifieddatetime AS DATE))) AS INTEGER) AS maxdelaydays
FROM l GROUP BY 1, 2"""

TRANSACTION_COUNT_DAILY_SQL = f"""
SELECT s.date, s.locationkey, st.warehouseid, count(*) AS lines, count(DISTINCT transactionid) AS baskets,
       CAST(sum(qty) AS DECIMAL(29,4)) AS units
FROM {_SALES_LINES} s LEFT JOIN dimstore st ON s.locationkey = st.locationkey
GROUP BY 1, 2, 3"""


def _sales_sides_sql(extra_keys: str) -> str:
    return "WITH " + salesfact.fact_cte_sql("2026-09-01", "2026-09-30") + f""",
scr AS (
  SELECT s.finyear, upper(trim(s.month)) AS month, upper(trim(s.dataareaid)) AS company,
         s.warehouse AS warehouseid, st.storetype, s.vendid AS vendorid, s.itemgroupid, p.itemmodelgroup,
         p.producttype, p.hir1 AS department, p.hir2 AS subdepartment, p.hir3 AS class, p.hir4 AS subclass,
         s.productkey, s.itemid AS productid,
         -s.qtysales AS qty, -s.vspsales_usd AS sales, s.ancpsales_usd AS cost, s.ancpsalestr_usd AS costtr
  FROM factscrdwh s
  LEFT JOIN dimstore st ON upper(trim(st.companyid)) = upper(trim(s.dataareaid)) AND st.warehouseid = s.warehouse
  LEFT JOIN dimproduct p ON s.productkey = p.productkey AND upper(trim(s.dataareaid)) = upper(trim(p.companyid))
  WHERE s.finyear = '2026-27' AND upper(trim(s.month)) = 'SEP'),
u AS (
  SELECT {extra_keys}, 'fs' AS src, qty, sales_usd AS sales, cost_usd AS cost, cost_usd AS costtr
  FROM (SELECT * EXCLUDE (vendorid), primaryvendorid AS vendorid, vendorgroup AS itemgroupid FROM fact) f
  WHERE warehouseid <> '496'
  UNION ALL SELECT {extra_keys}, 'scr', qty, sales, cost, costtr FROM scr),
g AS (
  SELECT {extra_keys},
    sum(CASE WHEN src = 'fs' THEN qty ELSE 0 END) AS qty_fs, sum(CASE WHEN src = 'fs' THEN sales ELSE 0 END) AS sales_fs,
    sum(CASE WHEN src = 'fs' THEN cost ELSE 0 END) AS cost_fs, sum(CASE WHEN src = 'fs' THEN costtr ELSE 0 END) AS costtr_fs,
    sum(CASE WHEN src = 'scr' THEN qty ELSE 0 END) AS qty_scr, sum(CASE WHEN src = 'scr' THEN sales ELSE 0 END) AS sales_scr,
    sum(CASE WHEN src = 'scr' THEN cost ELSE 0 END) AS cost_scr, sum(CASE WHEN src = 'scr' THEN costtr ELSE 0 END) AS costtr_scr
  FROM u GROUP BY ALL)"""


_SALES_KEYS_SQL = ("finyear, month, company, warehouseid, storetype, vendorid, itemgroupid, itemmodelgroup, "
                   "producttype, department, subdepartment, class, subclass")

RECONCILE_SALES_SQL = _sales_sides_sql(_SALES_KEYS_SQL) + f"""
SELECT {_SALES_KEYS_SQL},
  CAST(qty_fs AS DECIMAL(29,4)) AS qty_fs, CAST(sales_fs AS DECIMAL(38,6)) AS sales_fs,
  CAST(cost_fs AS DECIMAL(38,6)) AS cost_fs, CAST(costtr_fs AS DECIMAL(38,6)) AS costtr_fs,
  CAST(qty_scr AS DECIMAL(29,4)) AS qty_scr, CAST(sales_scr AS DECIMAL(29,4)) AS sales_scr,
  CAST(cost_scr AS DECIMAL(29,4)) AS cost_scr, CAST(costtr_scr AS DECIMAL(29,4)) AS costtr_scr,
  CAST(qty_fs - qty_scr AS DECIMAL(29,4)) AS qty_var, CAST(sales_fs - sales_scr AS DECIMAL(38,6)) AS sales_var,
  CAST(cost_fs - cost_scr AS DECIMAL(38,6)) AS cost_var, CAST(costtr_fs - costtr_scr AS DECIMAL(38,6)) AS costtr_var
FROM g"""

RECONCILE_SALES_DETAIL_SQL = _sales_sides_sql("company, warehouseid, productkey, productid").replace(
    "FROM u GROUP BY ALL)", "FROM u WHERE warehouseid = '4001' GROUP BY ALL)") + """
SELECT company, warehouseid, productkey, productid,
  CAST(qty_fs AS DECIMAL(29,4)) AS qty_fs, CAST(qty_scr AS DECIMAL(29,4)) AS qty_scr,
  CAST(qty_fs - qty_scr AS DECIMAL(29,4)) AS qty_var,
  CAST(sales_fs AS DECIMAL(38,6)) AS sales_fs, CAST(sales_scr AS DECIMAL(29,4)) AS sales_scr,
  CAST(sales_fs - sales_scr AS DECIMAL(38,6)) AS sales_var,
  CAST(cost_fs AS DECIMAL(38,6)) AS cost_fs, CAST(cost_scr AS DECIMAL(29,4)) AS cost_scr,
  CAST(cost_fs - cost_scr AS DECIMAL(38,6)) AS cost_var
FROM g WHERE abs(qty_fs - qty_scr) > 1 OR abs(sales_fs - sales_scr) > 1 OR abs(cost_fs - cost_scr) > 1"""

RECONCILE_INVENTORY_DETAIL_SQL = "WITH " + inv.STOCK_AS_OF_CTE_SQL + """,
u AS (
  SELECT company, warehouseid, productid, 'inv' AS src, netqty AS qty, netcost_usd AS cost FROM stk
  UNION ALL
  SELECT upper(trim(dataareaid)), warehouse, itemid, 'scr', qtystkend, ancpstkend_usd
  FROM factscrdwh WHERE finyear = '2026-27' AND upper(trim(month)) = 'SEP' AND producttype = 1),
g AS (
  SELECT company, warehouseid, productid,
         sum(CASE WHEN src = 'inv' THEN qty ELSE 0 END) AS inv_qty, sum(CASE WHEN src = 'inv' THEN cost ELSE 0 END) AS inv_cost_usd,
         sum(CASE WHEN src = 'scr' THEN qty ELSE 0 END) AS scr_qty, sum(CASE WHEN src = 'scr' THEN cost ELSE 0 END) AS scr_cost_usd
  FROM u WHERE company = 'UAE' GROUP BY 1, 2, 3)
SELECT company, warehouseid, productid, CAST(inv_qty AS DECIMAL(29,4)) AS inv_qty,
       CAST(inv_cost_usd AS DECIMAL(38,6)) AS inv_cost_usd, CAST(scr_qty AS DECIMAL(29,4)) AS scr_qty,
       CAST(scr_cost_usd AS DECIMAL(29,4)) AS scr_cost_usd, CAST(inv_qty - scr_qty AS DECIMAL(29,4)) AS qty_var,
       CAST(inv_cost_usd - scr_cost_usd AS DECIMAL(38,6)) AS cost_var
FROM g WHERE abs(inv_qty - scr_qty) > 0.99 OR abs(inv_cost_usd - scr_cost_usd) > 0.99"""

INVENTORY_VS_CURATED_SQL = "WITH " + inv.STOCK_AS_OF_CTE_SQL + """
SELECT 'factinventory' AS tablesource, company, warehouseid, productid, CAST(sum(netqty) AS DECIMAL(29,4)) AS netqty,
       CAST(sum(netcost) AS DECIMAL(29,4)) AS netcost, CAST(sum(netcost_usd) AS DECIMAL(38,6)) AS netcost_usd
FROM stk GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'scr', upper(trim(s.dataareaid)), s.warehouse, s.itemid, CAST(sum(s.qtystkend) AS DECIMAL(29,4)),
       CAST(sum(s.ancpstkend) AS DECIMAL(29,4)), CAST(sum(s.ancpstkend * r.exchangeratenew) AS DECIMAL(38,6))
FROM factscrdwh s LEFT JOIN dimexchangeratedwh r ON upper(trim(s.dataareaid)) = upper(trim(r.companyid))
WHERE s.finyear = '2026-27' AND upper(trim(s.month)) = 'SEP'
GROUP BY 1, 2, 3, 4"""
