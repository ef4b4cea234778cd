"""Sales reports: promotions, list prices, cost recovery, margins, division daily sales,
monthly trends, top sellers and the stand-in forecast with its backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import config as cfg
from shelfwise.functions import codes, fiscal, money
from shelfwise.operators import enrich
from shelfwise.operators.breakdowns import break_down
from shelfwise.plans import reportfact, salesfact
from shelfwise.sources.catalog import Tables, company_of

USD_SUM = "decimal(38,6)"


def _usd_sum(col: str) -> F.Column:
    return F.sum(col).cast(USD_SUM)


def unit_discount() -> F.Column:
    """The shelf price without VAT less the price paid, per unit."""
    return money.unit_base_price_ex_vat_double() - money.safe_ratio("netsales", "qty")


def is_promotional(threshold) -> F.Column:
    """Whether a line's unit discount exceeds the threshold with a promotion id, or it carries an offer id at all."""
    return codes.is_true(((unit_discount() > threshold) & F.col("ltpromotionid").isNotNull()) | F.col("ltofferid").isNotNull())


def promo_summary(spark: SparkSession, root: str, from_date="2026-09-01", to_date="2026-09-30",
                  company="UAE", threshold=2) -> DataFrame:
    """One company's core sales of a period split into promotional and other sales.

    A line is promotional when its unit discount exceeds the threshold and it carries a
    promotion id, or when it carries an offer id at all.
    """
    t = Tables(spark, root)
    lines = salesfact.enriched_sales(t, from_date, to_date, with_lfl=False,
                                     where=company_of("companyid") == company) \
        .filter(F.col("level") == "L-1")
    lines = lines.withColumn("disc", unit_discount())
    return lines.groupBy(F.when(is_promotional(threshold), "Y").otherwise("N").alias("ispromotion")).agg(
        _usd_sum("sales_usd").alias("sales_usd"), _usd_sum("cost_usd").alias("cost_usd"),
        _usd_sum("claim_usd").alias("claim_usd"), _usd_sum("margin_usd").alias("margin_usd"),
        F.sum("disc").alias("discvalue"), F.sum("qty").alias("qty"))


def list_price_lookup(spark: SparkSession, root: str, company="QAT", department="MUSIC") -> DataFrame:
    """Master selling price and implied tax rate beside each priced sale of one company and
    department.  The highest price wins when an item has several selling-price rows."""
    t = Tables(spark, root)
    lines = salesfact.raw_lines(t, where=(company_of("companyid") == company)
                                & F.col("ltbasesalesprice").isNotNull() & (F.col("qty") != 0))
    product = t.raw("dimproduct").filter(F.col("vendorgroup").isin("I", "N", "C")
                                         & (F.upper("hir1") == department))
    right = product.select(F.col("productkey").alias("_p_key"),
                           company_of("companyid").alias("_p_company"), "productid")
    lines = lines.join(right, (lines.productkey == right._p_key)
                       & (lines.company == right._p_company), "inner")
    prices = t.raw("inventtablemodule").filter(
        (F.col("moduletype") == 2) & (company_of("dataareaid") == company)) \
        .groupBy(F.col("itemid").alias("_itemid")).agg(F.max("price").alias("listprice"))
    lines = lines.join(prices, lines.productid == prices._itemid, "left")
    return lines.select("recid", "productid", "listprice",
                        F.col("ltbasesalesprice").alias("basesalesprice"),
                        money.safe_ratio("tax", "netsales").alias("taxrate"))


COST_KEYS = ["year", "month", "company", "warehouseid", "storetype", "hir1", "vendorgroup",
             "producttype", "itemmodelgroup"]


def cost_recovery(spark: SparkSession, root: str, from_date="2026-02-01", to_date="2026-08-31",
                  only_null_cost: bool = False) -> DataFrame:
    """Monthly USD sales, cost, inventory cost, recovered cost and claims by company, store and
    product group, falling back to the line cost when the inventory cost is missing."""
    t = Tables(spark, root)
    lines = salesfact.raw_lines(t, from_date, to_date)
    if only_null_cost:
        lines = salesfact.raw_lines(t, from_date, to_date, where=F.col("cost").isNull())
    lines = enrich.attach_store(lines, t.dim("dimstore"), ["warehouseid", "storetype"])
    lines = enrich.attach_product(lines, t.raw("dimproduct"), ["hir1", "vendorgroup", "producttype",
                                                               "itemmodelgroup"])
    lines = enrich.attach_rate(lines, t.dim("dimexchangeratedwh"))
    r, vg, cit, cost = F.col("rate"), F.col("vendorgroup"), F.col("cost_it"), F.col("cost")
    reco = (F.when((cit == 0) | (cit.isNull() & vg.isin("I", "N")), cost * r)
            .when(cit.isNull() & vg.isin("C", "H"), -cost * r)
            .otherwise(cit * r))
    lines = lines.withColumns({"year": F.year("date"), "month": F.month("date"), "costreco": reco})
    return lines.groupBy(*COST_KEYS).agg(
        F.sum("qty").alias("qtysold"), _usd_sum(money.usd("netsales")).alias("netsales"),
        _usd_sum(money.usd("cost")).alias("cost"), _usd_sum(money.usd("cost_it")).alias("cost_it"),
        _usd_sum("costreco").alias("costreco"),
        _usd_sum(money.usd("ltamountclaimed")).alias("claim"),
        _usd_sum(money.usd("ltclaimamount")).alias("claim1"))


MARGIN_GROUPS = {"company": "company", "level": "level", "vendorgroup": "vendorgroup",
                 "vendorid": "vendorid", "subclass": "subclass", "warehouseid": "warehouseid"}


def margin_summary(spark: SparkSession, root: str, from_date="2026-02-01", to_date="2026-10-31",
                   by=("company", "level"), fact: str | None = None) -> DataFrame:
    """USD sales, cost, claim and margin of enriched sales grouped by the chosen columns.

    With ``fact``, the lines come from the stored sales fact there.
    """
    unknown = [c for c in by if c not in MARGIN_GROUPS]
    if unknown:
        raise ValueError(f"cannot group margins by {unknown}; allowed: {sorted(MARGIN_GROUPS)}")
    lines = reportfact.sales_lines(Tables(spark, root), from_date, to_date, fact=fact)
    out = lines.groupBy(*[F.col(MARGIN_GROUPS[c]).alias(c) for c in by]).agg(
        _usd_sum("sales_usd").alias("sales_usd"), _usd_sum("cost_usd").alias("cost_usd"),
        _usd_sum("claim_usd").alias("claim_usd"))
    return out.withColumn("margin_usd", (F.col("sales_usd") - F.col("cost_usd")
                                         + F.col("claim_usd")).cast(USD_SUM))


#: Columns of each breakdown of the margin report.
MARGIN_BREAKDOWNS = {
    "total": [], "level": ["level"], "itemgroup": ["finyear", "company", "level", "itemgroup"],
    "supplier": ["finyear", "month", "company", "level", "subclass", "itemgroup", "supplier"],
}


def margin_breakdowns(spark: SparkSession, root: str, from_date="2026-02-01", to_date="2026-10-31",
                      fact: str | None = None) -> DataFrame:
    """Sales, cost, claims and margin in USD broken down in several ways at once, to locate a margin problem.

    The lines are summed once by the finest breakdown, which holds the columns of all others; those sums are then broken down.
    """
    lines = reportfact.sales_lines(Tables(spark, root), from_date, to_date, fact=fact)
    finest = lines.withColumns({"itemgroup": F.col("vendorgroup"), "supplier": F.col("primaryvendorid")}) \
        .groupBy(*MARGIN_BREAKDOWNS["supplier"]).agg(F.count(F.lit(1)).alias("lines"), *[
            F.sum(c).cast("decimal(38,10)").alias(c) for c in ("sales_usd", "cost_usd", "claim_usd")])
    out = break_down(finest, MARGIN_BREAKDOWNS, {
        "lines": F.coalesce(F.sum("lines"), F.lit(0)), "sales_usd": F.sum("sales_usd"), "cost_usd": F.sum("cost_usd"), "claim_usd": F.sum("claim_usd")})
    usd = {c: F.col(c).cast(USD_SUM) for c in ("sales_usd", "cost_usd", "claim_usd")}
    margin = (usd["sales_usd"] - usd["cost_usd"] + usd["claim_usd"]).cast(USD_SUM)
    return out.select("breakdown", "finyear", "month", "company", "level", "subclass", "itemgroup", "supplier", "lines",
                      *[c.alias(name) for name, c in usd.items()], margin.alias("margin_usd"))


def division_daily_sales(spark: SparkSession, root: str, finyears=("2025-26", "2026-27"),
                         months=("AUG", "SEP"), as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Daily USD sales and margin by company, store, level and like-for-like flag for the same
    months of two fiscal years.  Each month becomes a date range, so the scan reads only those."""
    t = Tables(spark, root)
    ranges = []
    for fy in finyears:
        for m in months:
            start = fiscal.add_months(dt.date(fiscal.year_of_label(fy), cfg.FISCAL_START_MONTH, 1),
                                      fiscal.month_number_of_name(m) - 1)
            ranges.append((start, fiscal.add_months(start, 1) - dt.timedelta(days=1)))
    in_range = None
    for lo, hi in ranges:
        test = F.col("date").between(F.lit(lo), F.lit(hi))
        in_range = test if in_range is None else in_range | test
    lines = salesfact.raw_lines(t, where=in_range)
    lines = salesfact.enrich_lines(lines, t.raw("dimproduct"), t.dim("dimstore"),
                                   t.dim("dimexchangeratedwh"), t.dim("dimlfltotaldiv"), as_of)
    return lines.groupBy("finyear", "month", F.dayofmonth("date").alias("day"), "company",
                         "warehouseid", "level", "islfl").agg(
        _usd_sum("sales_usd").alias("sales_usd"), _usd_sum("margin_usd").alias("margin_usd"),
        F.sum("qty").alias("qty"))


def _monthly_usd(t: Tables, finyear: str) -> DataFrame:
    fy = fiscal.year_of_label(finyear)
    start = dt.date(fy, cfg.FISCAL_START_MONTH, 1)
    lines = salesfact.raw_lines(t, start, fiscal.fiscal_year_end(start))
    lines = enrich.attach_rate(lines, t.dim("dimexchangeratedwh"))
    return lines.groupBy(fiscal.fiscal_month_no("date").alias("fiscalmonthno")).agg(
        _usd_sum(money.usd("netsales")).alias("sales_usd"))


def first_month_sales(spark: SparkSession, root: str, finyear="2026-27") -> DataFrame:
    """Monthly USD sales of one fiscal year, each beside the first month's total.

    The window runs over at most twelve monthly totals.
    """
    monthly = _monthly_usd(Tables(spark, root), finyear)
    w = Window.orderBy("fiscalmonthno").rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)
    return monthly.withColumn("firstmonthsales", F.first_value("sales_usd").over(w))


def last_month_sales(spark: SparkSession, root: str, finyear="2026-27") -> DataFrame:
    """Monthly USD sales of one fiscal year, each beside the last month's total."""
    monthly = _monthly_usd(Tables(spark, root), finyear)
    w = Window.orderBy("fiscalmonthno").rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)
    return monthly.withColumn("lastmonthsales", F.last_value("sales_usd").over(w))


def top_k_rows(spark: SparkSession, root: str, k=10, from_date="2026-02-01",
               to_date="2026-10-31") -> DataFrame:
    """The k best-selling products by USD net sales in a period, with a total order on ties.

    Sales are summed per product first; the ranking is a top-k over those sums, which Spark
    runs as a per-partition top-k merged into one small result.
    """
    t = Tables(spark, root)
    lines = enrich.attach_rate(salesfact.raw_lines(t, from_date, to_date),
                               t.dim("dimexchangeratedwh")).filter(F.col("rate").isNotNull())
    per_product = lines.groupBy("company", "productkey").agg(
        _usd_sum(money.usd("netsales")).alias("sales_usd"))
    top = per_product.orderBy(F.col("sales_usd").desc(), "company", "productkey").limit(k)
    w = Window.orderBy(F.col("sales_usd").desc(), "company", "productkey")
    return top.select(F.row_number().over(w).alias("rank"), "company", "productkey", "sales_usd")


# ---------------------------------------------------------------- forecast

FORECAST_UPLIFT = 1.05
FORECAST_LAG_DAYS = 364


def daily_forecast(t: Tables, from_date="2025-02-01", to_date=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Stand-in daily forecast per warehouse: last year's same-weekday USD sales and margin,
    uplifted.  Sales are summed per store and day, then shifted forward 364 days."""
    lo, hi = fiscal.as_date(from_date), fiscal.as_date(to_date)
    lag = dt.timedelta(days=FORECAST_LAG_DAYS)
    lines = salesfact.raw_lines(t, lo - lag, hi - lag)
    lines = enrich.attach_store(lines, t.dim("dimstore"), {"warehouseid": "warehouseid",
                                                           "storecompany": "companyid"})
    lines = enrich.attach_rate(lines, t.dim("dimexchangeratedwh")) \
        .filter(F.col("warehouseid").isNotNull())
    per_day = lines.groupBy("date", "warehouseid", company_of("storecompany").alias("company")).agg(
        F.sum(money.usd("netsales")).alias("_s"), F.sum(money.usd(money.line_margin())).alias("_m"))
    uplift = F.lit(FORECAST_UPLIFT).cast("decimal(3,2)")
    return per_day.select(F.date_add("date", FORECAST_LAG_DAYS).alias("date"), "warehouseid",
                          "company", (F.col("_s") * uplift).alias("forecastsales_usd"),
                          (F.col("_m") * uplift).alias("forecastmargin_usd"))


def forecast_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Forecast sales and margin by day and company from the stand-in store forecast."""
    fc = daily_forecast(Tables(spark, root))
    return fc.groupBy("date", "company").agg(
        _usd_sum("forecastsales_usd").alias("forecastsales_usd"),
        _usd_sum("forecastmargin_usd").alias("forecastmargin_usd"))


def forecast_vs_actual(spark: SparkSession, root: str, from_date="2026-08-01",
                       to_date="2026-10-31", as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Backtest of the store forecast against actual core sales by day and store."""
    from shelfwise.operators.reconcile import stack_and_compare

    t = Tables(spark, root)
    fc = daily_forecast(t, from_date, to_date).groupBy("date", "warehouseid").agg(
        F.sum("forecastsales_usd").alias("_f"))
    fc = fc.select("date", "warehouseid",
                   F.when(F.col("_f") >= 0, F.floor("_f")).otherwise(F.ceil("_f")).alias("usd"))
    actual = salesfact.enriched_sales(t, from_date, to_date, as_of, with_lfl=False) \
        .filter(F.col("level") == "L-1").select("date", "warehouseid",
                                                F.col("sales_usd").alias("usd"))
    out = stack_and_compare({"forecast": fc, "actual": actual}, ["date", "warehouseid"], ["usd"])
    return out.select("date", "warehouseid", F.substring("warehouseid", 1, 1).alias("company"),
                      F.col("usd_forecast").cast(USD_SUM).alias("forecast_usd"),
                      F.col("usd_actual").cast(USD_SUM).alias("actual_usd"),
                      (F.col("usd_forecast") - F.col("usd_actual")).cast(USD_SUM).alias("variance"))


OPEN_ENDED_DATES = (dt.date(2154, 12, 31), dt.date(1900, 1, 1))
# Price groups whose trade agreements set base sales prices, and the account code for a group.
AGREEMENT_PRICE_GROUPS = ("400", "300", "600", "700", "7000")
AGREEMENT_ACCOUNT_CODE = "1"


def trade_agreement_prices(sales: DataFrame, product: DataFrame, agreements: DataFrame,
                           company: str, groups=AGREEMENT_PRICE_GROUPS) -> DataFrame:
    """Open-ended trade agreement prices of the given price groups beside one company's sales.

    ``agreements`` are price agreement rows (dataareaid, itemrelation, accountcode,
    accountrelation, todate, amount).  Only open-ended rows (no end date, written as a far or an
    empty date) for group account code 1 count; when an item has several, the highest price
    wins, so a line never gets more than one price.  Lines of items without an agreement keep a
    NULL price.
    """
    prices = agreements.filter(
        F.col("todate").isin(*OPEN_ENDED_DATES) & (F.col("accountcode") == AGREEMENT_ACCOUNT_CODE)
        & F.col("accountrelation").isin(*groups) & (company_of("dataareaid") == company))
    prices = prices.groupBy(F.col("itemrelation").alias("_a_item")).agg(
        F.max("amount").alias("agreementprice"))
    lines = sales.withColumn("company", company_of("companyid")).filter(F.col("company") == company)
    lines = enrich.attach_product(lines, product, ["productid"])
    return lines.join(prices, lines.productid == prices._a_item, "left").drop("_a_item")


# ---------------------------------------------------------------- reference SQL (DuckDB)

MARGIN_SUMMARY_SQL = "WITH " + salesfact.fact_cte_sql("2026-02-01", "2026-10-31") + """
SELECT company, level, CAST(sum(sales_usd) AS DECIMAL(38,6)) AS sales_usd,
       CAST(sum(cost_usd) AS DECIMAL(38,6)) AS cost_usd, CAST(sum(claim_usd) AS DECIMAL(38,6)) AS claim_usd,
       CAST(CAST(sum(sales_usd) AS DECIMAL(38,6)) - CAST(sum(cost_usd) AS DECIMAL(38,6))
            + CAST(sum(claim_usd) AS DECIMAL(38,6)) AS DECIMAL(38,6)) AS margin_usd
FROM fact GROUP BY 1, 2"""

MARGIN_BREAKDOWNS_SQL = "WITH " + salesfact.fact_cte_sql("2026-02-01", "2026-10-31") + """,
g AS (
  SELECT 'total' AS breakdown, NULL AS finyear, NULL AS month, NULL AS company, NULL AS level, NULL AS subclass, NULL AS itemgroup,
         NULL AS supplier, count(*) AS lines, sum(sales_usd) AS s, sum(cost_usd) AS c, sum(claim_usd) AS k FROM fact
  UNION ALL SELECT 'level', NULL, NULL, NULL, level, NULL, NULL, NULL, count(*), sum(sales_usd), sum(cost_usd), sum(claim_usd)
  FROM fact GROUP BY level
  UNION ALL SELECT 'itemgroup', finyear, NULL, company, level, NULL, vendorgroup, NULL, count(*), sum(sales_usd), sum(cost_usd), sum(claim_usd)
  FROM fact GROUP BY finyear, company, level, vendorgroup
  UNION ALL SELECT 'supplier', finyear, month, company, level, subclass, vendorgroup, primaryvendorid, count(*), sum(sales_usd),
                   sum(cost_usd), sum(claim_usd)
  FROM fact GROUP BY finyear, month, company, level, subclass, vendorgroup, primaryvendorid)
SELECT breakdown, finyear, month, company, level, subclass, itemgroup, supplier, lines, CAST(s AS DECIMAL(38,6)) AS sales_usd,
       CAST(c AS DECIMAL(38,6)) AS cost_usd, CAST(k AS DECIMAL(38,6)) AS claim_usd,
       CAST(CAST(s AS DECIMAL(38,6)) - CAST(c AS DECIMAL(38,6)) + CAST(k AS DECIMAL(38,6)) AS DECIMAL(38,6)) AS margin_usd
FROM g"""

DIVISION_DAILY_SALES_SQL = "WITH " + salesfact.fact_cte_sql("2025-08-01", "2026-09-30") + """
SELECT finyear, month, CAST(day(date) AS INTEGER) AS day, company, warehouseid, level, islfl,
       CAST(sum(sales_usd) AS DECIMAL(38,6)) AS sales_usd, CAST(sum(margin_usd) AS DECIMAL(38,6)) AS margin_usd,
       CAST(sum(qty) AS DECIMAL(29,4)) AS qty
FROM fact WHERE finyear IN ('2025-26', '2026-27') AND month IN ('AUG', 'SEP')
GROUP BY 1, 2, 3, 4, 5, 6, 7"""

PROMO_SUMMARY_SQL = "WITH " + salesfact.fact_cte_sql("2026-09-01", "2026-09-30") + """,
d AS (SELECT *, CASE WHEN netsales <> 0 AND netsales + tax <> 0 THEN
             CAST(ltbasesalesprice AS DOUBLE) * CAST(netsales AS DOUBLE) / CAST(netsales + tax AS DOUBLE) END
           - CAST(netsales AS DOUBLE) / nullif(CAST(qty AS DOUBLE), 0) AS disc
      FROM fact WHERE company = 'UAE' AND level = 'L-1')
SELECT CASE WHEN coalesce((disc > 2 AND ltpromotionid IS NOT NULL) OR ltofferid IS NOT NULL, FALSE) THEN 'Y' ELSE 'N' END
         AS ispromotion,
       CAST(sum(sales_usd) AS DECIMAL(38,6)) AS sales_usd, CAST(sum(cost_usd) AS DECIMAL(38,6)) AS cost_usd,
       CAST(sum(claim_usd) AS DECIMAL(38,6)) AS claim_usd, CAST(sum(margin_usd) AS DECIMAL(38,6)) AS margin_usd,
       sum(disc) AS discvalue, CAST(sum(qty) AS DECIMAL(29,4)) AS qty
FROM d GROUP BY 1"""

COST_RECOVERY_SQL = "WITH " + salesfact.fact_cte_sql("2026-02-01", "2026-08-31") + """,
c AS (SELECT f.*, r.cost_it, r.ltamountclaimed FROM fact f JOIN raw r USING (recid))
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, company, warehouseid, storetype,
       department AS hir1, vendorgroup, producttype, itemmodelgroup, CAST(sum(qty) AS DECIMAL(29,4)) AS qtysold,
       CAST(sum(netsales * rate) AS DECIMAL(38,6)) AS netsales, CAST(sum(cost * rate) AS DECIMAL(38,6)) AS cost,
       CAST(sum(cost_it * rate) AS DECIMAL(38,6)) AS cost_it,
       CAST(sum(CASE WHEN cost_it = 0 OR (cost_it IS NULL AND vendorgroup IN ('I', 'N')) THEN cost * rate
                     WHEN cost_it IS NULL AND vendorgroup IN ('C', 'H') THEN -cost * rate
                     ELSE cost_it * rate END) AS DECIMAL(38,6)) AS costreco,
       CAST(sum(ltamountclaimed * rate) AS DECIMAL(38,6)) AS claim,
       CAST(sum(ltclaimamount * rate) AS DECIMAL(38,6)) AS claim1
FROM c GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9"""

_MONTHLY = """
WITH l AS (SELECT * FROM factsales WHERE date BETWEEN DATE '2026-02-01' AND DATE '2027-01-31'
           QUALIFY row_number() OVER (PARTITION BY recid) = 1),
m AS (SELECT CAST((month(date) + 10) % 12 + 1 AS INTEGER) AS fiscalmonthno,
             CAST(sum(netsales * r.exchangeratenew) AS DECIMAL(38,6)) AS sales_usd
      FROM l LEFT JOIN dimexchangeratedwh r ON upper(trim(l.companyid)) = upper(trim(r.companyid))
      GROUP BY 1)"""

FIRST_MONTH_SALES_SQL = _MONTHLY + """
SELECT fiscalmonthno, sales_usd, first_value(sales_usd) OVER (ORDER BY fiscalmonthno
       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS firstmonthsales FROM m"""

LAST_MONTH_SALES_SQL = _MONTHLY + """
SELECT fiscalmonthno, sales_usd, last_value(sales_usd) OVER (ORDER BY fiscalmonthno
       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS lastmonthsales FROM m"""

TOP_K_ROWS_SQL = """
WITH l AS (SELECT * FROM factsales WHERE date BETWEEN DATE '2026-02-01' AND DATE '2026-10-31'
           QUALIFY row_number() OVER (PARTITION BY recid) = 1),
p AS (SELECT upper(trim(l.companyid)) AS company, productkey,
             CAST(sum(netsales * r.exchangeratenew) AS DECIMAL(38,6)) AS sales_usd
      FROM l JOIN dimexchangeratedwh r ON upper(trim(l.companyid)) = upper(trim(r.companyid))
      GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY sales_usd DESC, company, productkey) AS INTEGER) AS rank, company,
       productkey, sales_usd
FROM p QUALIFY rank <= 10"""

LIST_PRICE_LOOKUP_SQL = """
WITH l AS (SELECT * FROM factsales QUALIFY row_number() OVER (PARTITION BY recid) = 1),
pr AS (SELECT itemid, max(price) AS listprice FROM inventtablemodule
       WHERE moduletype = 2 AND upper(trim(dataareaid)) = 'QAT' GROUP BY 1)
SELECT l.recid, p.productid, pr.listprice, l.ltbasesalesprice AS basesalesprice,
       CAST(l.tax AS DOUBLE) / nullif(CAST(l.netsales AS DOUBLE), 0) AS taxrate
FROM l JOIN dimproduct p ON l.productkey = p.productkey AND upper(trim(l.companyid)) = upper(trim(p.companyid))
LEFT JOIN pr ON pr.itemid = p.productid
WHERE upper(trim(l.companyid)) = 'QAT' AND p.vendorgroup IN ('I', 'N', 'C') AND upper(p.hir1) = 'MUSIC'
  AND l.ltbasesalesprice IS NOT NULL AND l.qty <> 0"""

_FORECAST_CTE = """
WITH l AS (SELECT * FROM factsales WHERE date BETWEEN DATE '{lo}' AND DATE '{hi}'
           QUALIFY row_number() OVER (PARTITION BY recid) = 1),
d AS (SELECT l.date + 364 AS date, st.warehouseid, upper(trim(st.companyid)) AS company,
             sum(l.netsales * r.exchangeratenew) * CAST(1.05 AS DECIMAL(3,2)) AS fs,
             sum((l.netsales - l.cost + l.ltclaimamount) * r.exchangeratenew) * CAST(1.05 AS DECIMAL(3,2)) AS fm
      FROM l JOIN dimstore st ON l.locationkey = st.locationkey
      LEFT JOIN dimexchangeratedwh r ON upper(trim(l.companyid)) = upper(trim(r.companyid))
      GROUP BY 1, 2, 3)"""

FORECAST_BY_COMPANY_SQL = _FORECAST_CTE.format(lo="2024-02-03", hi="2025-11-01") + """
SELECT date, company, CAST(sum(fs) AS DECIMAL(38,6)) AS forecastsales_usd,
       CAST(sum(fm) AS DECIMAL(38,6)) AS forecastmargin_usd
FROM d GROUP BY 1, 2"""

FORECAST_VS_ACTUAL_SQL = _FORECAST_CTE.format(lo="2025-08-02", hi="2025-11-01") + """,
""" + salesfact.fact_cte_sql("2026-08-01", "2026-10-31").strip() + """,
u AS (SELECT date, warehouseid, CAST(trunc(sum(fs)) AS DECIMAL(38,10)) AS usd, 'f' AS src FROM d GROUP BY 1, 2
      UNION ALL SELECT date, warehouseid, CAST(sales_usd AS DECIMAL(38,10)), 'a' FROM fact WHERE level = 'L-1'),
g AS (SELECT date, warehouseid, sum(CASE WHEN src = 'f' THEN usd ELSE 0 END) AS f,
             sum(CASE WHEN src = 'a' THEN usd ELSE 0 END) AS a FROM u GROUP BY 1, 2)
SELECT date, warehouseid, substr(warehouseid, 1, 1) AS company, CAST(f AS DECIMAL(38,6)) AS forecast_usd,
       CAST(a AS DECIMAL(38,6)) AS actual_usd, CAST(f - a AS DECIMAL(38,6)) AS variance
FROM g"""
