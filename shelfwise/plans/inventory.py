"""Inventory and purchasing jobs: stock on hand, receipt dates, trailing quantities, open orders,
stock rebuilt from movements, aged stock and repurchases after vendor returns.

All per-product components group by exactly ``("company", "productkey")``, so the KPI join that
combines them reuses their hash partitioning instead of shuffling each side again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import config as cfg
from shelfwise.functions import codes, fiscal, money
from shelfwise.operators import enrich, timeline
from shelfwise.operators.breakdowns import break_down
from shelfwise.sources.catalog import Tables, company_of, one_per_recid

KEY = ["company", "productkey"]
SNAPSHOT = "fact_inventory_with_provision_aging"


# ---------------------------------------------------------------- per-product components

def stock_on_hand_of(stock: DataFrame, excluded=cfg.NON_SELLABLE_STORE_TYPES) -> DataFrame:
    """Sellable on-hand quantity, USD value and USD provision per month, company and product."""
    rows = stock.filter(codes.not_in("storetype", excluded))
    return rows.groupBy(F.upper("month").alias("month"), company_of("company").alias("company"),
                        "productkey").agg(
        F.sum("total_stk_qty").alias("ohqty"), F.sum("total_stk_usd").alias("stock_usd"),
        F.sum("total_prov_usd").alias("prov_usd"))


def first_receipts(purchases: DataFrame) -> DataFrame:
    """Earliest purchase-order receipt date per company and product (any store, any date)."""
    receipts = purchases.filter(F.col("purchasetype") == "Purchase Order")
    return receipts.groupBy(company_of("companyid").alias("company"), "productkey") \
        .agg(F.min("date").alias("frd"))


def last_receipts(product: DataFrame, movements: DataFrame) -> DataFrame:
    """Every product with its last receipt date, from movements outside intercompany warehouses.

    One grouped pass computes both the latest positive purchase and the latest positive movement
    of any kind; the first wins when present.  Reloaded copies cannot change a maximum, so the
    movements are not deduplicated here.
    """
    day = F.to_date("date")
    moves = movements.filter(~codes.is_intercompany("warehouseid") & (F.col("netqty") > 0))
    per_product = moves.groupBy(company_of("companyid").alias("_m_company"),
                                F.col("productkey").alias("_m_key")).agg(
        F.max(F.when(F.col("sourcemovement") == "Purchase", day)).alias("_lrd_purchase"),
        F.max(day).alias("_lrd_any"))
    products = product.select(company_of("companyid").alias("company"), "productkey")
    joined = products.join(per_product, (products.company == per_product._m_company)
                           & (products.productkey == per_product._m_key), "left")
    return joined.select(
        "company", "productkey",
        F.coalesce("_lrd_purchase", "_lrd_any").alias("lrd"),
        F.when(F.col("_lrd_purchase").isNotNull(), "purchase")
        .when(F.col("_lrd_any").isNotNull(), "other").alias("source"))


def quantity_in_window(facts: DataFrame, store: DataFrame, start: dt.date, end: dt.date,
                       value: str, name: str, excluded=cfg.NON_SELLABLE_STORE_TYPES,
                       store_key: str = "locationkey") -> DataFrame:
    """Sum of ``value`` per company and product over facts dated start..end in sellable stores.

    The date bounds are literals on the raw column, so they are pushed into the Parquet scan;
    reloaded copies are dropped after the filter, and the store test is a broadcast semi join.
    """
    rows = facts.filter(F.col("date").between(F.lit(start), F.lit(end)))
    rows = one_per_recid(enrich.in_sellable_stores(rows, store, excluded, key=store_key))
    return rows.groupBy(company_of("companyid").alias("company"), "productkey") \
        .agg(F.sum(value).alias(name))


def trailing_sales_of(sales: DataFrame, store: DataFrame, as_of, days=cfg.TRAILING_DAYS,
                      excluded=cfg.NON_SELLABLE_STORE_TYPES) -> DataFrame:
    a = fiscal.as_date(as_of)
    return quantity_in_window(sales, store, a - dt.timedelta(days=days), a, "qty", "l3m_qty",
                              excluded)


def ytd_sales_of(sales: DataFrame, store: DataFrame, as_of,
                 excluded=cfg.NON_SELLABLE_STORE_TYPES) -> DataFrame:
    a = fiscal.as_date(as_of)
    return quantity_in_window(sales, store, fiscal.fiscal_year_start(a), a, "qty", "ytd_qty",
                              excluded)


def sales_windows_of(sales: DataFrame, store: DataFrame, as_of, days=cfg.TRAILING_DAYS,
                     excluded=cfg.NON_SELLABLE_STORE_TYPES) -> DataFrame:
    """Trailing-window and year-to-date units per company and product from one scan.

    The two windows share a single date-filtered scan, one removal of reloaded copies and one
    grouping; each sum only counts its own window, so a product without lines in a window
    reads NULL for it, exactly as when the windows are summed apart.
    """
    a = fiscal.as_date(as_of)
    l3m_start = a - dt.timedelta(days=days)
    fs = fiscal.fiscal_year_start(a)
    rows = sales.filter(F.col("date").between(F.lit(min(l3m_start, fs)), F.lit(a)))
    rows = one_per_recid(enrich.in_sellable_stores(rows, store, excluded))
    d, q = F.col("date"), F.col("qty")
    return rows.groupBy(company_of("companyid").alias("company"), "productkey").agg(
        F.sum(F.when(d >= F.lit(l3m_start), q)).alias("l3m_qty"),
        F.sum(F.when(d >= F.lit(fs), q)).alias("ytd_qty"))


def trailing_receipts_of(purchases: DataFrame, store: DataFrame, as_of, days=cfg.TRAILING_DAYS,
                         excluded=cfg.NON_SELLABLE_STORE_TYPES) -> DataFrame:
    a = fiscal.as_date(as_of)
    receipts = purchases.filter(F.col("purchasetype") == "Purchase Order")
    return quantity_in_window(receipts, store, a - dt.timedelta(days=days), a, "qtypurchased",
                              "l3m_receipts", excluded)


def open_order_lines(orders: DataFrame, store: DataFrame, as_of, max_age=cfg.OPEN_PO_MAX_AGE_DAYS,
                     excluded=cfg.NON_SELLABLE_STORE_TYPES) -> DataFrame:
    """Lines of open purchase orders in sellable stores, at most ``max_age`` days old on ``as_of``."""
    a = fiscal.as_date(as_of)
    rows = orders.filter(
        (F.col("purchstatus") == 1) & (F.col("ltreceivedstatus") != 2)
        & (F.col("purchasetype") == 3) & (F.col("approvalstatus") != 30)
        & (F.col("podate") >= F.lit(a - dt.timedelta(days=max_age))))
    return enrich.in_sellable_stores(rows, store, excluded, key="storekey")


def open_orders_of(orders: DataFrame, store: DataFrame, as_of, max_age=cfg.OPEN_PO_MAX_AGE_DAYS,
                   excluded=cfg.NON_SELLABLE_STORE_TYPES) -> DataFrame:
    """Quantities of recent open purchase orders in sellable stores per company and product."""
    rows = open_order_lines(orders, store, as_of, max_age, excluded)
    return rows.groupBy(company_of("companyid").alias("company"), "productkey").agg(
        F.sum("purchqty").alias("purchqty"), F.sum("orderedqty").alias("orderedqty"),
        F.sum("lineamount").alias("lineamount"),
        F.coalesce(F.sum("remainpurchphysical"), F.lit(0)).cast("decimal(29,4)")
        .alias("remainpurchphysical"))


# ---------------------------------------------------------------- runners of the components

def stock_on_hand(spark: SparkSession, root: str, excluded=cfg.NON_SELLABLE_STORE_TYPES) -> DataFrame:
    """Sellable on-hand stock per month, company and product from the current snapshot."""
    return stock_on_hand_of(Tables(spark, root).raw(SNAPSHOT), excluded)


def first_receipt_date(spark: SparkSession, root: str) -> DataFrame:
    """First purchase-order receipt date of each product per company."""
    return first_receipts(Tables(spark, root).raw("factpurchase"))


def last_receipt_date(spark: SparkSession, root: str) -> DataFrame:
    """Last receipt date of every product, with which kind of movement gave it."""
    t = Tables(spark, root)
    return last_receipts(t.raw("dimproduct"), t.raw("factinventory"))


def trailing_sales(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF,
                   days=cfg.TRAILING_DAYS) -> DataFrame:
    """Net units sold in sellable stores over the trailing window per company and product."""
    t = Tables(spark, root)
    return trailing_sales_of(t.raw("factsales"), t.dim("dimstore"), as_of, days)


def ytd_sales(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Net units sold in sellable stores since the fiscal year start per company and product."""
    t = Tables(spark, root)
    return ytd_sales_of(t.raw("factsales"), t.dim("dimstore"), as_of)


def trailing_receipts(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Units received on purchase orders in sellable stores over the trailing window."""
    t = Tables(spark, root)
    return trailing_receipts_of(t.raw("factpurchase"), t.dim("dimstore"), as_of)


def open_purchase_orders(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF,
                         max_age=cfg.OPEN_PO_MAX_AGE_DAYS) -> DataFrame:
    """Ordered, received and remaining quantities of recent open orders per company and product."""
    t = Tables(spark, root)
    return open_orders_of(t.raw("factpurchaseorder"), t.dim("dimstore"), as_of, max_age)


# ---------------------------------------------------------------- stock rebuilt from movements

STOCK_KEYS = ["company", "warehouseid", "vendorid", "itemgroupid", "department", "subdepartment",
              "class", "subclass", "brand", "productid"]


def stock_as_of_of(t: Tables, cutoff="2026-09-30", opening: tuple[dt.date, DataFrame] | None = None) -> DataFrame:
    """Quantity and cost at the end of the cutoff day, summed from signed stock movements.

    Only goods (product type 0) not valued FIFO count; three companies are left out.  ``opening`` is an earlier day with the stock
    positions at its end; only movements after it are then read.
    """
    end = fiscal.as_date(cutoff) + dt.timedelta(days=1)
    moves = t.raw("factinventory").filter(F.col("date") < fiscal.ntz(end))
    if opening is not None:
        moves = moves.filter(F.col("date") >= fiscal.ntz(opening[0] + dt.timedelta(days=1)))
    moves = one_per_recid(moves).withColumn("company", company_of("companyid"))
    if opening is not None:
        moves = moves.unionByName(opening[1], allowMissingColumns=True)
    moves = moves.filter(codes.not_in("company", cfg.NON_PLANNING_COMPANIES))
    product = t.raw("dimproduct").filter((F.col("producttype") == "0")
                                         & (F.col("itemmodelgroup") != "FIFO"))
    right = product.select(F.col("productkey").alias("_p_key"),
                           company_of("companyid").alias("_p_company"),
                           F.col("hir1").alias("department"), F.col("hir2").alias("subdepartment"),
                           F.col("hir3").alias("class"), F.col("hir4").alias("subclass"),
                           F.col("ltbrand").alias("brand"), "productid")
    moves = moves.join(right, (moves.productkey == right._p_key)
                       & (moves.company == right._p_company), "inner")
    moves = moves.drop("warehouseid")
    moves = enrich.attach_store(moves, t.dim("dimstore"), ["warehouseid"])
    moves = enrich.attach_rate(moves, t.dim("dimexchangeratedwh"))
    moves = moves.withColumnsRenamed({"apntprimaryvendorid_it": "vendorid",
                                      "ltitemgroupid_it": "itemgroupid"})
    return moves.groupBy(*STOCK_KEYS).agg(
        *[F.sum(c).cast("decimal(29,4)").alias(c) for c in ("netqty", "netcost")],
        F.sum(money.usd("netcost")).cast("decimal(38,6)").alias("netcost_usd"))


def stock_as_of(spark: SparkSession, root: str, cutoff="2026-09-30") -> DataFrame:
    """Stock quantity and cost at a cutoff rebuilt from movements, by store, vendor and product."""
    return stock_as_of_of(Tables(spark, root), cutoff)


# ---------------------------------------------------------------- aged stock

def fifo_aging_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current stock quantity, cost and provision, local and USD, by company, age bracket,
    item group and department."""
    t = Tables(spark, root)
    stock = t.raw(SNAPSHOT).withColumn("company", company_of("company"))
    stock = enrich.attach_product(stock, t.raw("dimproduct"), {"department": "hir1"})
    return stock.groupBy("company", "stockbracket", "stockbracketdescription",
                         codes.item_group_name("itemgroupname").alias("itemgroup"),
                         "department").agg(
        F.sum("total_stk_qty").alias("qty"), F.sum("total_stk").alias("cost"),
        F.sum("total_prov").alias("provision"), F.sum("total_stk_usd").alias("cost_usd"),
        F.sum("total_prov_usd").alias("provision_usd"))


def age_bracket(age_days) -> F.Column:
    c = age_days
    out = None
    for i, upper in enumerate(cfg.AGE_BRACKET_UPPER_DAYS, start=1):
        out = F.when(c <= upper, str(i)) if out is None else out.when(c <= upper, str(i))
    return out.otherwise(str(len(cfg.AGE_BRACKET_UPPER_DAYS) + 1))


def fifo_layers_of(stock: DataFrame, purchases: DataFrame, as_of) -> DataFrame:
    """Units on hand aged by receipt layers, newest first, bucketed into age brackets.

    Receipts are first summed per product and day, so each window partition holds at most one
    row per receipt day of one product, however many lines a hot product has.  Every stocked
    product is joined to its layers once (a product without layers keeps one row), and a single
    pass over each product's timeline gives both the units taken from each layer and the units
    no layer covers; the final grouping reuses that pass's partitioning.
    """
    a = fiscal.as_date(as_of)
    onhand = stock.groupBy(company_of("company").alias("company"), "productkey") \
        .agg(F.sum("total_stk_qty").alias("onhand")).filter(F.col("onhand") > 0)
    receipts = purchases.filter((F.col("purchasetype") == "Purchase Order")
                                & (F.col("date") <= F.lit(a)))
    layers = one_per_recid(receipts).groupBy(
        company_of("companyid").alias("company"), "productkey", "date") \
        .agg(F.sum("qtypurchased").alias("layer")).filter(F.col("layer") > 0)
    product_timeline = onhand.join(layers, KEY, "left")
    newest_first = Window.partitionBy(*KEY).orderBy(F.col("date").desc_nulls_last())
    newer = F.coalesce(F.sum("layer").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0))
    all_layers = F.coalesce(F.sum("layer").over(Window.partitionBy(*KEY)), F.lit(0))
    # Spark's least skips NULLs, so a product row without layers must not take any units.
    taken = F.when(F.col("layer").isNotNull(),
                   F.least(F.col("layer"), F.greatest(F.col("onhand") - newer, F.lit(0))))
    uncovered = F.when(F.row_number().over(newest_first) == 1, F.col("onhand") - all_layers)
    per_layer = product_timeline.select(
        *KEY, age_bracket(F.datediff(F.lit(a), F.col("date"))).alias("_bracket"),
        taken.cast("decimal(29,4)").alias("_taken"), uncovered.cast("decimal(29,4)").alias("_uncovered"))
    parts = F.array(F.struct(F.col("_bracket").alias("bracket"), F.col("_taken").alias("qty")),
                    F.struct(F.lit("unknown").alias("bracket"), F.col("_uncovered").alias("qty")))
    aged = per_layer.select(*KEY, F.explode(parts).alias("_part")) \
        .select(*KEY, "_part.bracket", "_part.qty").filter(F.col("qty") > 0)
    return aged.groupBy(*KEY, "bracket").agg(F.sum("qty").cast("decimal(29,4)").alias("qty"))


def fifo_layer_aging(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """On-hand stock per product aged by its newest receipt layers into age brackets."""
    t = Tables(spark, root)
    return fifo_layers_of(t.raw(SNAPSHOT), t.raw("factpurchase"), as_of)


def stock_report_summary(spark: SparkSession, root: str, finyear="2026-27", month="SEP") -> DataFrame:
    """Opening and closing stock of the monthly stock report by company, item group and vendor."""
    scr = Tables(spark, root).raw("factscrdwh")
    rows = scr.filter((F.upper(F.trim("finyear")) == finyear.upper())
                      & (F.upper(F.trim("month")) == month.upper()))
    return rows.groupBy(company_of("dataareaid").alias("company"), "itemgroupid", "vendid").agg(
        F.sum("qtystkend").alias("qtystkend"), F.sum("ancpstkstart_usd").alias("stkstart_usd"),
        F.sum("ancpstkend_usd").alias("stkend_usd"), F.sum("ancpstkend").alias("stkend"),
        F.countDistinct("refrecid").alias("batches"))


#: Columns of each breakdown of the stock report.
STOCK_REPORT_BREAKDOWNS = {
    "itemgroup": ["company", "itemgroup", "producttype"], "vendor": ["company", "vendid", "itemgroupid", "deptname", "brand"],
    "batch": ["company", "refrecid", "warehouse", "itemgroup"],
}


def stock_report_breakdowns(spark: SparkSession, root: str, finyear="2026-27", month="OCT") -> DataFrame:
    """A month's stock report by item group, by vendor and by batch at once, to see where stock value moved."""
    lines = Tables(spark, root).raw("factscrdwh").where(
        (F.upper(F.trim("finyear")) == finyear.upper()) & (F.upper(F.trim("month")) == month.upper()))
    total = lambda c: F.sum(c).cast("decimal(29,4)")
    measures = {"lines": F.count(F.lit(1)), "qtystkend": total("qtystkend"), "stkend": total("ancpstkend"),
                "stkend_usd": total("ancpstkend_usd"), "stkstart_usd": total("ancpstkstart_usd")}
    return break_down(lines.withColumn("company", company_of("dataareaid")), STOCK_REPORT_BREAKDOWNS, measures)


# ---------------------------------------------------------------- purchases

def repurchases_of(purchases: DataFrame, rates: DataFrame, as_of,
                   window_days=cfg.REPURCHASE_WINDOW_DAYS,
                   groups=("N", "I", "C")) -> DataFrame:
    """Each vendor-return group of the fiscal year with what was received again within the window.

    Returns and receipts are summed per day first.  Receipts of the next ``window_days`` days
    are then added to each return by a range window over one product's timeline, so no return
    is paired with receipts one by one and other returns never inflate a row.
    """
    a = fiscal.as_date(as_of)
    start = fiscal.fiscal_year_start(a)
    in_window = purchases.filter(F.col("date").between(F.lit(start), F.lit(a)))

    def lines_of(kind: str) -> DataFrame:
        rows = one_per_recid(in_window.filter(F.col("purchasetype") == kind))
        rows = rows.withColumn("company", company_of("companyid"))
        return enrich.attach_rate(rows, rates).withColumn("cost_usd", money.usd("costpurchased"))

    returns = lines_of("Return Order").groupBy(
        "date", "company", "productkey", F.col("ltitemgroupid_it").alias("itemgroupid"),
        F.col("apntprimaryvendorid_it").alias("vendorid")).agg(
        F.sum("qtypurchased").alias("qtyreturns"), F.sum("cost_usd").alias("costreturns_usd"))
    returns = returns.filter(F.col("itemgroupid").isin(*groups))
    receipts = lines_of("Purchase Order").groupBy("date", "company", "productkey").agg(
        F.sum("qtypurchased").alias("_rq"), F.sum("cost_usd").alias("_rc"),
        F.count(F.lit(1)).alias("_rn"))
    timeline_rows = returns.withColumns({"_rq": F.lit(None), "_rc": F.lit(None), "_rn": F.lit(0)}) \
        .withColumn("_is_return", F.lit(True)) \
        .unionByName(receipts.withColumns({
            "itemgroupid": F.lit(None).cast("string"), "vendorid": F.lit(None).cast("string"),
            "qtyreturns": F.lit(None), "costreturns_usd": F.lit(None),
            "_is_return": F.lit(False)}), allowMissingColumns=True)
    summed = timeline.forward_range_sum(timeline_rows, ["company", "productkey"], "date",
                                        window_days, {"_wq": F.col("_rq"), "_wc": F.col("_rc"),
                                                      "_wn": F.col("_rn")})
    out = summed.filter("_is_return").select(
        "date", "company", "productkey", "itemgroupid", "vendorid",
        F.col("qtyreturns").cast("decimal(29,4)").alias("qtyreturns"),
        F.col("costreturns_usd").cast("decimal(38,6)").alias("costreturns_usd"),
        F.coalesce(F.col("_wq"), F.lit(0)).cast("decimal(29,4)").alias("qtypurchased"),
        F.when(F.coalesce(F.col("_wn"), F.lit(0)) == 0, F.lit(0))
        .otherwise(F.col("_wc")).cast("decimal(38,6)").alias("costpurchased_usd"))
    return out.withColumns({
        "isrepurchase": F.when((F.col("qtypurchased") > 0) & (-F.col("qtyreturns") > 2), "Y")
        .otherwise("N"),
        "issameqty": F.when(-F.col("qtyreturns") == F.col("qtypurchased"), "Y").otherwise("N"),
    })


def repurchase_after_return(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Vendor returns of this fiscal year with receipts of the same product in the next 15 days."""
    t = Tables(spark, root)
    return repurchases_of(t.raw("factpurchase"), t.dim("dimexchangeratedwh"), as_of)


def seasonal_purchases(spark: SparkSession, root: str, subclass="SMARTPHONES",
                       months=(9, 10, 11, 12), since="2024-02-01") -> DataFrame:
    """Received quantity and USD cost of one subclass in the season, by day, store, product, vendor."""
    t = Tables(spark, root)
    rows = t.raw("factpurchase").filter(
        (F.col("purchasetype") == "Purchase Order")
        & (F.col("date") >= F.lit(fiscal.as_date(since))) & F.month("date").isin(*months))
    rows = one_per_recid(rows).withColumn("company", company_of("companyid"))
    product = t.raw("dimproduct").filter(F.col("hir4") == subclass)
    right = product.select(F.col("productkey").alias("_p_key"),
                           company_of("companyid").alias("_p_company"), "productid")
    rows = rows.join(right, (rows.productkey == right._p_key) & (rows.company == right._p_company),
                     "inner")
    rows = enrich.attach_store(rows, t.dim("dimstore"), ["warehouseid"])
    rows = enrich.attach_rate(rows, t.dim("dimexchangeratedwh"))
    return rows.groupBy("date", "company", "warehouseid", "productid",
                        F.col("apntprimaryvendorid_it").alias("vendorid")).agg(
        F.sum("qtypurchased").alias("qty"),
        F.sum(money.usd("costpurchased")).cast("decimal(38,6)").alias("cost_usd"))


def vendor_return_rate(spark: SparkSession, root: str, from_date="2025-02-01",
                       to_date=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Vendor returns against receipts per company, vendor and fiscal month.

    Quantities and USD cost of purchase-order receipts and of return orders (returns stay
    negative), and the return rate = returned units / received units (NULL without receipts).
    Lines count once per recid.
    """
    t = Tables(spark, root)
    rows = t.raw("factpurchase").filter(
        F.col("date").between(F.lit(fiscal.as_date(from_date)), F.lit(fiscal.as_date(to_date)))
        & F.col("purchasetype").isin("Purchase Order", "Return Order"))
    rows = one_per_recid(rows).withColumn("company", company_of("companyid"))
    rows = enrich.attach_rate(rows, t.dim("dimexchangeratedwh"))
    is_receipt = F.col("purchasetype") == "Purchase Order"
    usd_cost = money.usd("costpurchased")
    out = rows.groupBy("company", F.col("apntprimaryvendorid_it").alias("vendorid"),
                       fiscal.finyear("date").alias("finyear"),
                       fiscal.fiscal_month_no("date").alias("fiscalmonthno")).agg(
        F.sum(F.when(is_receipt, F.col("qtypurchased")).otherwise(F.lit(0))).alias("qtyreceived"),
        F.sum(F.when(is_receipt, usd_cost)).cast("decimal(38,6)").alias("costreceived_usd"),
        F.sum(F.when(~is_receipt, F.col("qtypurchased")).otherwise(F.lit(0))).alias("qtyreturned"),
        F.sum(F.when(~is_receipt, usd_cost)).cast("decimal(38,6)").alias("costreturned_usd"))
    return out.withColumn("returnrate", money.safe_ratio(-F.col("qtyreturned"), "qtyreceived"))


def aging_report_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Undeleted aging report lines with their header's execution dates.

    Only incremental lines take header dates: the incremental test is a term of the join
    condition, so other lines stay, with NULL dates, instead of being filtered out.
    """
    live = lines.filter(F.col("isdeleted") == 0)
    head = headers.select(F.col("reportname").alias("_h_name"), F.col("recid").alias("_h_recid"),
                          "reportexecution", "lastexecutiondate")
    cond = ((live.reportname == head._h_name) & (live.headerrefrecid == head._h_recid)
            & (live.isincremental == 1))
    return live.join(head, cond, "left").drop("_h_name", "_h_recid")


def aging_report_totals(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Aging report quantity and value totals per company and item group."""
    detail = aging_report_lines(lines, headers)
    return detail.groupBy(company_of("dataareaid").alias("company"), "itemgroupid").agg(
        F.sum("qtytotal").alias("qtytotal"), F.sum("valuetotal").alias("valuetotal"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


SELLABLE_SQL = ("(SELECT locationkey FROM dimstore WHERE storetype IS NOT NULL AND storetype NOT IN ({types}))")


def component_ctes_sql(as_of: str = cfg.DEFAULT_AS_OF, excluded=cfg.NON_SELLABLE_STORE_TYPES) -> str:
    """CTEs soh, l3m, ytd, rcp, frd, opo and lrd of the per-product components."""
    a = fiscal.as_date(as_of)
    l3m_start = a - dt.timedelta(days=cfg.TRAILING_DAYS)
    fs = fiscal.fiscal_year_start(a)
    po_start = a - dt.timedelta(days=cfg.OPEN_PO_MAX_AGE_DAYS)
    sell = SELLABLE_SQL.format(types=_quoted(excluded))
    sales = "(SELECT * FROM factsales QUALIFY row_number() OVER (PARTITION BY recid) = 1)"
    purch = "(SELECT * FROM factpurchase QUALIFY row_number() OVER (PARTITION BY recid) = 1)"
    return f"""
soh AS (SELECT upper(month) AS month, upper(trim(company)) AS company, productkey,
          CAST(sum(total_stk_qty) AS DECIMAL(29,4)) AS ohqty, CAST(sum(total_stk_usd) AS DECIMAL(29,4)) AS stock_usd,
          CAST(sum(total_prov_usd) AS DECIMAL(29,4)) AS prov_usd
        FROM fact_inventory_with_provision_aging
        WHERE storetype IS NOT NULL AND storetype NOT IN ({_quoted(excluded)})
        GROUP BY 1, 2, 3),
l3m AS (SELECT upper(trim(companyid)) AS company, productkey, CAST(sum(qty) AS DECIMAL(29,4)) AS l3m_qty
        FROM {sales} WHERE date BETWEEN DATE '{l3m_start}' AND DATE '{a}' AND locationkey IN {sell}
        GROUP BY 1, 2),
ytd AS (SELECT upper(trim(companyid)) AS company, productkey, CAST(sum(qty) AS DECIMAL(29,4)) AS ytd_qty
        FROM {sales} WHERE date BETWEEN DATE '{fs}' AND DATE '{a}' AND locationkey IN {sell}
        GROUP BY 1, 2),
rcp AS (SELECT upper(trim(companyid)) AS company, productkey, CAST(sum(qtypurchased) AS DECIMAL(29,4)) AS l3m_receipts
        FROM {purch} WHERE purchasetype = 'Purchase Order' AND date BETWEEN DATE '{l3m_start}' AND DATE '{a}'
          AND locationkey IN {sell}
        GROUP BY 1, 2),
frd AS (SELECT upper(trim(companyid)) AS company, productkey, min(date) AS frd
        FROM factpurchase WHERE purchasetype = 'Purchase Order' GROUP BY 1, 2),
opo AS (SELECT upper(trim(companyid)) AS company, productkey,
          CAST(sum(purchqty) AS DECIMAL(29,4)) AS purchqty, CAST(sum(orderedqty) AS DECIMAL(29,4)) AS orderedqty,
          CAST(sum(lineamount) AS DECIMAL(29,4)) AS lineamount,
          CAST(coalesce(sum(remainpurchphysical), 0) AS DECIMAL(29,4)) AS remainpurchphysical
        FROM factpurchaseorder
        WHERE purchstatus = 1 AND ltreceivedstatus <> 2 AND purchasetype = 3 AND approvalstatus <> 30
          AND podate >= DATE '{po_start}' AND storekey IN {sell}
        GROUP BY 1, 2),
lrd AS (SELECT upper(trim(company)) AS company, productkey, max(lrdentity) AS lrd
        FROM fact_inventory_with_provision_aging GROUP BY 1, 2)"""


STOCK_ON_HAND_SQL = "WITH " + component_ctes_sql() + " SELECT * FROM soh"
FIRST_RECEIPT_DATE_SQL = "WITH " + component_ctes_sql() + " SELECT * FROM frd"
TRAILING_SALES_SQL = "WITH " + component_ctes_sql() + " SELECT * FROM l3m"
YTD_SALES_SQL = "WITH " + component_ctes_sql() + " SELECT * FROM ytd"
TRAILING_RECEIPTS_SQL = "WITH " + component_ctes_sql() + " SELECT * FROM rcp"
OPEN_PURCHASE_ORDERS_SQL = "WITH " + component_ctes_sql() + " SELECT * FROM opo"

LAST_RECEIPT_DATE_SQL = """
WITH m AS (
  SELECT upper(trim(companyid)) AS company, productkey,
         max(CASE WHEN sourcemovement = 'Purchase' THEN CAST(date AS DATE) END) AS lrd_p,
         max(CAST(date AS DATE)) AS lrd_a
  FROM factinventory
  WHERE netqty > 0 AND NOT coalesce(warehouseid LIKE '%90' OR warehouseid LIKE '%99' OR warehouseid LIKE '491%', FALSE)
  GROUP BY 1, 2)
SELECT upper(trim(p.companyid)) AS company, p.productkey, coalesce(m.lrd_p, m.lrd_a) AS lrd,
       CASE WHEN m.lrd_p IS NOT NULL THEN 'purchase' WHEN m.lrd_a IS NOT NULL THEN 'other' END AS source
FROM dimproduct p LEFT JOIN m ON upper(trim(p.companyid)) = m.company AND p.productkey = m.productkey"""

STOCK_AS_OF_CTE_SQL = """
stk AS (
  SELECT upper(trim(i.companyid)) AS company, st.warehouseid, i.apntprimaryvendorid_it AS vendorid,
         i.ltitemgroupid_it AS itemgroupid, p.hir1 AS department, p.hir2 AS subdepartment, p.hir3 AS class,
         p.hir4 AS subclass, p.ltbrand AS brand, p.productid,
         CAST(sum(i.netqty) AS DECIMAL(29,4)) AS netqty, CAST(sum(i.netcost) AS DECIMAL(29,4)) AS netcost,
         CAST(sum(i.netcost * r.exchangeratenew) AS DECIMAL(38,6)) AS netcost_usd
  FROM (SELECT * FROM factinventory WHERE date < TIMESTAMP '2026-10-01 00:00:00'
        QUALIFY row_number() OVER (PARTITION BY recid) = 1) i
  JOIN dimproduct p ON i.productkey = p.productkey AND upper(trim(i.companyid)) = upper(trim(p.companyid))
  LEFT JOIN dimstore st ON i.locationkey = st.locationkey
  LEFT JOIN dimexchangeratedwh r ON upper(trim(i.companyid)) = upper(trim(r.companyid))
  WHERE upper(trim(i.companyid)) NOT IN ('KWT', 'JOR', 'EGP') AND p.producttype = '0' AND p.itemmodelgroup <> 'FIFO'
  GROUP BY ALL)"""

STOCK_AS_OF_SQL = "WITH " + STOCK_AS_OF_CTE_SQL + " SELECT * FROM stk"

FIFO_AGING_SUMMARY_SQL = """
SELECT upper(trim(s.company)) AS company, s.stockbracket, s.stockbracketdescription,
  CASE upper(s.itemgroupname) WHEN 'N' THEN 'NORMAL PURCHASE' WHEN 'I' THEN 'PURCHASE FOREIGN'
    WHEN 'C' THEN 'CONSIGNMENT' WHEN 'D' THEN 'CONCESSION' WHEN 'H' THEN 'DROP-SHIPPING'
    WHEN 'S' THEN 'SERVICE' WHEN 'SERVICE' THEN 'SERVICE' ELSE upper(s.itemgroupname) END AS itemgroup,
  p.hir1 AS department,
  CAST(sum(total_stk_qty) AS DECIMAL(29,4)) AS qty, CAST(sum(total_stk) AS DECIMAL(29,4)) AS cost,
  CAST(sum(total_prov) AS DECIMAL(29,4)) AS provision, CAST(sum(total_stk_usd) AS DECIMAL(29,4)) AS cost_usd,
  CAST(sum(total_prov_usd) AS DECIMAL(29,4)) AS provision_usd
FROM fact_inventory_with_provision_aging s
LEFT JOIN dimproduct p ON s.productkey = p.productkey AND upper(trim(s.company)) = upper(trim(p.companyid))
GROUP BY 1, 2, 3, 4, 5"""

FIFO_LAYER_AGING_SQL = """
WITH oh AS (SELECT upper(trim(company)) AS company, productkey, sum(total_stk_qty) AS onhand
            FROM fact_inventory_with_provision_aging GROUP BY 1, 2 HAVING sum(total_stk_qty) > 0),
lay AS (SELECT upper(trim(companyid)) AS company, productkey, date, sum(qtypurchased) AS layer
        FROM (SELECT * FROM factpurchase QUALIFY row_number() OVER (PARTITION BY recid) = 1)
        WHERE purchasetype = 'Purchase Order' AND date <= DATE '2026-10-31'
        GROUP BY 1, 2, 3 HAVING sum(qtypurchased) > 0),
take AS (
  SELECT l.company, l.productkey, date_diff('day', l.date, DATE '2026-10-31') AS age,
         least(l.layer, greatest(oh.onhand - coalesce((SELECT sum(l2.layer) FROM lay l2
              WHERE l2.company = l.company AND l2.productkey = l.productkey AND l2.date > l.date), 0), 0)) AS qty
  FROM lay l JOIN oh ON l.company = oh.company AND l.productkey = oh.productkey),
rest AS (
  SELECT oh.company, oh.productkey, oh.onhand - coalesce((SELECT sum(layer) FROM lay
         WHERE lay.company = oh.company AND lay.productkey = oh.productkey), 0) AS qty
  FROM oh),
allq AS (
  SELECT company, productkey,
         CASE WHEN age <= 90 THEN '1' WHEN age <= 180 THEN '2' WHEN age <= 365 THEN '3'
              WHEN age <= 730 THEN '4' WHEN age <= 1095 THEN '5' ELSE '6' END AS bracket, qty FROM take
  UNION ALL SELECT company, productkey, 'unknown', qty FROM rest)
SELECT company, productkey, bracket, CAST(sum(qty) AS DECIMAL(29,4)) AS qty
FROM allq GROUP BY 1, 2, 3 HAVING sum(qty) > 0"""

STOCK_REPORT_SUMMARY_SQL = """
SELECT upper(trim(dataareaid)) AS company, itemgroupid, vendid,
       CAST(sum(qtystkend) AS DECIMAL(29,4)) AS qtystkend, CAST(sum(ancpstkstart_usd) AS DECIMAL(29,4)) AS stkstart_usd,
       CAST(sum(ancpstkend_usd) AS DECIMAL(29,4)) AS stkend_usd, CAST(sum(ancpstkend) AS DECIMAL(29,4)) AS stkend,
       count(DISTINCT refrecid) AS batches
FROM factscrdwh WHERE upper(trim(finyear)) = '2026-27' AND upper(trim(month)) = 'SEP'
GROUP BY 1, 2, 3"""

STOCK_REPORT_BREAKDOWNS_SQL = """
WITH l AS (SELECT *, upper(trim(dataareaid)) AS company FROM factscrdwh
           WHERE upper(trim(finyear)) = '2026-27' AND upper(trim(month)) = 'OCT'),
g AS (SELECT grouping_id(itemgroup, producttype, vendid, refrecid) AS gid, company, itemgroup, producttype, vendid, itemgroupid, deptname,
             brand, refrecid, warehouse, count(*) AS lines, sum(qtystkend) AS q, sum(ancpstkend) AS e, sum(ancpstkend_usd) AS eu,
             sum(ancpstkstart_usd) AS su
      FROM l GROUP BY GROUPING SETS ((company, itemgroup, producttype), (company, vendid, itemgroupid, deptname, brand),
                                     (company, refrecid, warehouse, itemgroup)))
SELECT CASE gid WHEN 3 THEN 'itemgroup' WHEN 13 THEN 'vendor' ELSE 'batch' END AS breakdown, company, itemgroup, producttype, vendid,
       itemgroupid, deptname, brand, refrecid, warehouse, lines, CAST(q AS DECIMAL(29,4)) AS qtystkend, CAST(e AS DECIMAL(29,4)) AS stkend,
       CAST(eu AS DECIMAL(29,4)) AS stkend_usd, CAST(su AS DECIMAL(29,4)) AS stkstart_usd
FROM g"""

REPURCHASE_AFTER_RETURN_SQL = """
WITH p AS (SELECT *, upper(trim(companyid)) AS company FROM factpurchase
           WHERE date BETWEEN DATE '2026-02-01' AND DATE '2026-10-31'
           QUALIFY row_number() OVER (PARTITION BY recid) = 1),
pr AS (SELECT p.*, costpurchased * r.exchangeratenew AS cost_usd FROM p
       LEFT JOIN dimexchangeratedwh r ON p.company = upper(trim(r.companyid))),
ret AS (SELECT date, company, productkey, ltitemgroupid_it AS itemgroupid, apntprimaryvendorid_it AS vendorid,
               sum(qtypurchased) AS qtyreturns, sum(cost_usd) AS costreturns_usd
        FROM pr WHERE purchasetype = 'Return Order' GROUP BY 1, 2, 3, 4, 5),
rec AS (SELECT date, company, productkey, sum(qtypurchased) AS q, sum(cost_usd) AS c, count(*) AS n
        FROM pr WHERE purchasetype = 'Purchase Order' GROUP BY 1, 2, 3),
m AS (SELECT ret.date, ret.company, ret.productkey, ret.itemgroupid, ret.vendorid,
             any_value(ret.qtyreturns) AS qtyreturns, any_value(ret.costreturns_usd) AS costreturns_usd,
             coalesce(sum(rec.q), 0) AS qtypurchased,
             CASE WHEN coalesce(sum(rec.n), 0) = 0 THEN 0 ELSE sum(rec.c) END AS costpurchased_usd
      FROM ret LEFT JOIN rec ON rec.company = ret.company AND rec.productkey = ret.productkey
        AND rec.date BETWEEN ret.date AND ret.date + 15
      WHERE ret.itemgroupid IN ('N', 'I', 'C')
      GROUP BY 1, 2, 3, 4, 5)
SELECT date, company, productkey, itemgroupid, vendorid, CAST(qtyreturns AS DECIMAL(29,4)) AS qtyreturns,
       CAST(costreturns_usd AS DECIMAL(38,6)) AS costreturns_usd, CAST(qtypurchased AS DECIMAL(29,4)) AS qtypurchased,
       CAST(costpurchased_usd AS DECIMAL(38,6)) AS costpurchased_usd,
       CASE WHEN qtypurchased > 0 AND -qtyreturns > 2 THEN 'Y' ELSE 'N' END AS isrepurchase,
       CASE WHEN -qtyreturns = qtypurchased THEN 'Y' ELSE 'N' END AS issameqty
FROM m"""

SEASONAL_PURCHASES_SQL = """
SELECT f.date, upper(trim(f.companyid)) AS company, st.warehouseid, p.productid, f.apntprimaryvendorid_it AS vendorid,
       CAST(sum(f.qtypurchased) AS DECIMAL(29,4)) AS qty,
       CAST(sum(f.costpurchased * r.exchangeratenew) AS DECIMAL(38,6)) AS cost_usd
FROM (SELECT * FROM factpurchase QUALIFY row_number() OVER (PARTITION BY recid) = 1) f
JOIN dimproduct p ON f.productkey = p.productkey AND upper(trim(f.companyid)) = upper(trim(p.companyid))
LEFT JOIN dimstore st ON f.locationkey = st.locationkey
LEFT JOIN dimexchangeratedwh r ON upper(trim(f.companyid)) = upper(trim(r.companyid))
WHERE f.purchasetype = 'Purchase Order' AND month(f.date) IN (9, 10, 11, 12) AND f.date >= DATE '2024-02-01'
  AND p.hir4 = 'SMARTPHONES'
GROUP BY 1, 2, 3, 4, 5"""

VENDOR_RETURN_RATE_SQL = """
WITH p AS (SELECT * FROM factpurchase WHERE date BETWEEN DATE '2025-02-01' AND DATE '2026-10-31'
             AND purchasetype IN ('Purchase Order', 'Return Order')
           QUALIFY row_number() OVER (PARTITION BY recid) = 1),
r AS (SELECT p.*, upper(trim(p.companyid)) AS company, p.costpurchased * x.exchangeratenew AS cost_usd,
             CASE WHEN month(date) >= 2 THEN year(date) ELSE year(date) - 1 END AS fy
      FROM p LEFT JOIN dimexchangeratedwh x ON upper(trim(p.companyid)) = upper(trim(x.companyid))),
g AS (SELECT company, apntprimaryvendorid_it AS vendorid,
             CAST(fy AS VARCHAR) || '-' || lpad(CAST((fy + 1) % 100 AS VARCHAR), 2, '0') AS finyear,
             CAST((month(date) + 10) % 12 + 1 AS INTEGER) AS fiscalmonthno,
             CAST(sum(CASE WHEN purchasetype = 'Purchase Order' THEN qtypurchased ELSE 0 END) AS DECIMAL(29,4)) AS qtyreceived,
             CAST(sum(CASE WHEN purchasetype = 'Purchase Order' THEN cost_usd END) AS DECIMAL(38,6)) AS costreceived_usd,
             CAST(sum(CASE WHEN purchasetype = 'Return Order' THEN qtypurchased ELSE 0 END) AS DECIMAL(29,4)) AS qtyreturned,
             CAST(sum(CASE WHEN purchasetype = 'Return Order' THEN cost_usd END) AS DECIMAL(38,6)) AS costreturned_usd
      FROM r GROUP BY 1, 2, 3, 4)
SELECT *, CAST(-qtyreturned AS DOUBLE) / nullif(CAST(qtyreceived AS DOUBLE), 0) AS returnrate FROM g"""
