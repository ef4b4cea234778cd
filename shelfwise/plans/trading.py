"""Trading decisions: promotion uplift, shop traffic, like-for-like growth, price repair and stock transfers between shops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import config as cfg
from shelfwise.functions import fiscal, money
from shelfwise.operators import enrich
from shelfwise.plans import salesfact
from shelfwise.plans.inventory import SNAPSHOT
from shelfwise.plans.sales import USD_SUM, is_promotional
from shelfwise.plans.sources import open_ended_prices
from shelfwise.session import job_dir
from shelfwise.sources import store
from shelfwise.sources.catalog import Tables, company_of, one_per_recid


def promo_uplift_by_week(spark: SparkSession, root: str, threshold=2) -> DataFrame:
    """Weekly promotional against other core sales per department, to see how much promotions lift sales."""
    lines = salesfact.enriched_sales(Tables(spark, root), with_lfl=False).where("level = 'L-1'")
    promo = is_promotional(threshold)
    total = lambda col, of, kind: F.coalesce(F.sum(F.when(of, F.col(col))), F.lit(0)).cast(kind)
    sums = [total(col, of, kind).alias(f"{name}_{label}")
            for label, col, kind in (("sales_usd", "sales_usd", USD_SUM), ("margin_usd", "margin_usd", USD_SUM), ("qty", "qty", "decimal(29,4)"))
            for name, of in (("promo", promo), ("other", ~promo))]
    week = F.date_trunc("week", "date").cast("date").alias("weekstart")
    return lines.groupBy(week, F.upper("department").alias("department")).agg(*sums).withColumn(
        "uplift", money.safe_ratio("promo_sales_usd", "other_sales_usd"))


def store_traffic_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Visitors beside baskets and sales per shop and day, with the share of visitors who buy and the sales per visitor.

    Both sides are summed by shop and day before they meet, so several counter readings never multiply sales.  Conversion may
    exceed 1, as counters miss people.
    """
    t = Tables(spark, root)
    key = ["date", "locationkey"]
    visits = (t.lines("dailyfeeds").where("feed = 'facttraffic' and locationkey is not null")
              .groupBy(*key).agg(F.sum("visitors").alias("visitors")))
    lines = enrich.attach_rate(t.lines("factsales").withColumn("company", company_of("companyid")), t.dim("dimexchangeratedwh"))
    sold = lines.groupBy(*key).agg(F.countDistinct("transactionid").alias("baskets"), F.sum(money.usd("netsales")).alias("usd"),
                                   F.lit(1).alias("sold"))
    both = visits.unionByName(sold, allowMissingColumns=True).groupBy(*key).agg(
        F.sum("visitors").alias("visitors"), F.coalesce(F.sum("baskets"), F.lit(0)).alias("baskets"),
        F.when(F.max("sold") == 1, F.sum("usd")).otherwise(F.lit(0)).cast(USD_SUM).alias("sales_usd"))
    return enrich.attach_store(both, t.dim("dimstore"), ["warehouseid"]).select(
        *key, "warehouseid", "visitors", "baskets", "sales_usd", money.safe_ratio("baskets", "visitors").alias("conversion"),
        money.safe_ratio("sales_usd", "visitors").alias("sales_per_visitor"))


def lfl_sales_growth(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Like-for-like core sales per company: each fiscal month and the year to date against the same period a year before."""
    day = fiscal.as_date(as_of)
    start, months = fiscal.fiscal_year_start(day), fiscal.fiscal_month_number(day)
    last_start, last_day = fiscal.add_months(start, -12), fiscal.add_months(day, -12)
    lines = salesfact.enriched_sales(Tables(spark, root), last_start, day, day).where(
        (F.col("level") == "L-1") & (F.col("islfl") == "LFL") & F.col("sales_usd").isNotNull()
        & ((F.col("date") >= F.lit(start)) | (F.col("date") <= F.lit(last_day))))
    this_year = F.col("date") >= F.lit(start)
    sold = lines.groupBy("company", fiscal.fiscal_month_no("date").cast("int").alias("fiscalmonthno")).agg(
        F.sum(F.when(this_year, F.col("sales_usd"))).alias("ty"), F.sum(F.when(~this_year, F.col("sales_usd"))).alias("ly"))
    # A row without sales for each month, so that none is missing.
    every = sold.select("company").distinct().select("company", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("fiscalmonthno"))
    so_far = Window.partitionBy("company").orderBy("fiscalmonthno")
    total = lambda c: F.coalesce(F.col(c), F.lit(0))
    out = every.join(sold, ["company", "fiscalmonthno"], "left").select(
        "company", "fiscalmonthno", total("ty").cast(USD_SUM).alias("sales_ty"), total("ly").cast(USD_SUM).alias("sales_ly"),
        F.sum(total("ty")).over(so_far).cast(USD_SUM).alias("ytd_sales_ty"), F.sum(total("ly")).over(so_far).cast(USD_SUM).alias("ytd_sales_ly"))
    return out.select("company", "fiscalmonthno", "sales_ty", "sales_ly", (money.safe_ratio("sales_ty", "sales_ly") - 1).alias("growth"),
                      "ytd_sales_ty", "ytd_sales_ly", (money.safe_ratio("ytd_sales_ty", "ytd_sales_ly") - 1).alias("ytd_growth"))


#: What a repair adds to the stored sales lines.
REPAIR_COLUMNS = ["productid", "oldprice", "pricesource", "basesales", "basesales_usd"]


def repair_prices(table: store.VersionedTable, product: DataFrame, agreements: DataFrame, master: DataFrame, rates: DataFrame) -> DataFrame:
    """Fill missing or zero base prices on every stored sales line, and restate base sales excluding VAT, as a new version.

    An agreement price comes first, then the highest selling price of the price master.  A line repaired before keeps its price, its
    old price and where the new one came from.
    """
    lines = table.read()
    cols = [c for c in lines.columns if c not in REPAIR_COLUMNS]
    before = {c: F.col(c) if c in lines.columns else None for c in ("oldprice", "pricesource")}
    price = F.col("ltbasesalesprice")
    lines = lines.withColumns({"_company": company_of("companyid"), "_missing": price.isNull() | (price == 0),
                               "_old": price if before["oldprice"] is None else before["oldprice"],
                               "_source": F.lit("stored") if before["pricesource"] is None else before["pricesource"]}).drop(*REPAIR_COLUMNS)
    one = product.groupBy("productkey", company_of("companyid").alias("companyid")).agg(F.min("productid").alias("productid"))
    df = enrich.attach_product(lines, one, ["productid"], "_company")
    listed = (master.where("moduletype = 2 and price > 0").groupBy(company_of("dataareaid").alias("_l_company"), F.col("itemid").alias("_l_item"))
              .agg(F.max("price").alias("_listed")))
    agreed = open_ended_prices(agreements.where("amount > 0"))
    df = (df.join(agreed, (df._company == agreed._a_company) & (df.productid == agreed._a_item), "left")
          .join(listed, (df._company == listed._l_company) & (df.productid == listed._l_item), "left"))
    df = df.withColumns({
        "pricesource": F.when(~F.col("_missing"), F.col("_source")).when(F.col("agreementprice").isNotNull(), "agreement")
        .when(F.col("_listed").isNotNull(), "master").otherwise("none"),
        "ltbasesalesprice": F.when(F.col("_missing"), F.coalesce("agreementprice", "_listed", "ltbasesalesprice"))
        .otherwise(price).cast("decimal(19,4)"), "oldprice": F.col("_old")})
    df = enrich.attach_rate(df, rates, "_company").withColumn("basesales", money.base_sales_ex_vat())
    df = df.withColumn("basesales_usd", F.round(money.usd("basesales"), 4).cast("decimal(19,4)"))
    return table.commit(df.select(*cols, *REPAIR_COLUMNS), rows=table.read().count())


def repair_base_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair the base prices of all sales lines from trade agreements and the price master."""
    t = Tables(spark, root)
    table = store.VersionedTable(spark, out or job_dir(spark, "sales_lines"))
    if table.current_version() is None:
        table.commit(one_per_recid(t.stored("factsales")))
    repaired = repair_prices(table, t.raw("dimproduct"), t.stored("pricediscadmtrans"), t.raw("inventtablemodule"), t.dim("dimexchangeratedwh"))
    return repaired.select("recid", company_of("companyid").alias("company"), "productid", "oldprice",
                           F.col("ltbasesalesprice").alias("baseprice"), "pricesource", "basesales", "basesales_usd")


def store_transfer_plan(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF, weeks: int = 12) -> DataFrame:
    """Moves of surplus stock to shops of the same company that run short, before it goes back to the vendor.

    A shop needs what it sells in ``weeks`` weeks, by its last 13.  The spare units of a product queue up by shop, largest surplus
    first, and so do the missing ones; the nth spare unit fills the nth gap.  The ends of both queues' stretches cut the
    line of units into moves, so shops are never paired with each other.
    """
    t = Tables(spark, root)
    day = fiscal.as_date(as_of)
    stores = t.dim("dimstore")
    key = ["company", "productkey", "warehouseid"]
    stock = t.raw(SNAPSHOT).groupBy(company_of("company").alias("company"), "productkey", "warehouseid").agg(F.sum("total_stk_qty").alias("stock"))
    lines = salesfact.raw_lines(t, day - dt.timedelta(days=90), day)
    sold = enrich.attach_store(lines, stores, ["warehouseid"]).groupBy(*key).agg(F.sum("qty").alias("sold"))
    shops = stores.where("storetype = 'Store'").select("warehouseid").distinct()
    none = F.lit(0).cast("decimal(29,4)")
    per_shop = (stock.unionByName(sold, allowMissingColumns=True).join(shops, "warehouseid", "left_semi").groupBy(*key)
                .agg(*[F.greatest(F.coalesce(F.sum(c), none), none).cast("decimal(29,4)").alias(c) for c in ("stock", "sold")]))
    over = F.col("stock") - F.ceil(F.col("sold") * weeks / 13)
    queued = per_shop.withColumn("units", F.when(over > 0, F.floor(over)).otherwise(-F.ceil(-over)).cast("long")).where("units != 0")
    side = F.col("units") > 0
    queue = Window.partitionBy("company", "productkey", side).orderBy(F.abs("units").desc(), "warehouseid")
    ends = queued.select("company", "productkey", "warehouseid", side.alias("spare"), F.sum(F.abs("units")).over(queue).alias("at"))
    # Each stretch ends where one of either queue ends; the shops whose stretches hold it are the next to end.
    cuts = ends.groupBy("company", "productkey", "at").agg(F.max(F.when(F.col("spare"), F.col("warehouseid"))).alias("giver"),
                                                            F.max(F.when(~F.col("spare"), F.col("warehouseid"))).alias("taker"))
    line = Window.partitionBy("company", "productkey").orderBy("at")
    onward = line.rowsBetween(0, Window.unboundedFollowing)
    moves = cuts.select("company", "productkey", F.first("giver", True).over(onward).alias("fromwarehouseid"),
                        F.first("taker", True).over(onward).alias("towarehouseid"),
                        (F.col("at") - F.lag("at", 1, 0).over(line)).cast("decimal(29,4)").alias("qty"))
    return moves.where("fromwarehouseid is not null and towarehouseid is not null")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PROMO_UPLIFT_BY_WEEK_SQL = "WITH " + salesfact.fact_cte_sql(None, None) + """,
d AS (SELECT *, CASE WHEN netsales <> 0 AND netsales + tax <> 0 THEN
             CAST(ltbasesalesprice AS DOUBLE) * CAST(netsales AS DOUBLE) / CAST(netsales + tax AS DOUBLE) END
           - CAST(netsales AS DOUBLE) / nullif(CAST(qty AS DOUBLE), 0) AS disc FROM fact WHERE level = 'L-1'),
p AS (SELECT *, coalesce((disc > 2 AND ltpromotionid IS NOT NULL) OR ltofferid IS NOT NULL, FALSE) AS promo FROM d),
s AS (SELECT CAST(date_trunc('week', date) AS DATE) AS weekstart, upper(department) AS department,
  CAST(coalesce(sum(sales_usd) FILTER (WHERE promo), 0) AS DECIMAL(38,6)) AS promo_sales_usd,
  CAST(coalesce(sum(sales_usd) FILTER (WHERE NOT promo), 0) AS DECIMAL(38,6)) AS other_sales_usd,
  CAST(coalesce(sum(margin_usd) FILTER (WHERE promo), 0) AS DECIMAL(38,6)) AS promo_margin_usd,
  CAST(coalesce(sum(margin_usd) FILTER (WHERE NOT promo), 0) AS DECIMAL(38,6)) AS other_margin_usd,
  CAST(coalesce(sum(qty) FILTER (WHERE promo), 0) AS DECIMAL(29,4)) AS promo_qty,
  CAST(coalesce(sum(qty) FILTER (WHERE NOT promo), 0) AS DECIMAL(29,4)) AS other_qty FROM p GROUP BY 1, 2)
SELECT *, CAST(promo_sales_usd AS DOUBLE) / nullif(CAST(other_sales_usd AS DOUBLE), 0) AS uplift FROM s"""

STORE_TRAFFIC_CONVERSION_SQL = f"""
WITH v AS (SELECT date, locationkey, CAST(sum(visitors) AS BIGINT) AS visitors FROM ({salesfact.lines_sql('dailyfeeds').replace('modifieddatetime', 'recid')})
           WHERE feed = 'facttraffic' AND locationkey IS NOT NULL GROUP BY 1, 2),
s AS (SELECT l.date, l.locationkey, count(DISTINCT transactionid) AS baskets, CAST(sum(netsales * exchangeratenew) AS DECIMAL(38,6)) AS usd
      FROM ({salesfact.lines_sql()}) l LEFT JOIN dimexchangeratedwh r ON upper(trim(l.companyid)) = upper(trim(r.companyid)) GROUP BY 1, 2),
k AS (SELECT date, locationkey FROM v UNION SELECT date, locationkey FROM s),
j AS (SELECT k.date, k.locationkey, st.warehouseid, visitors, coalesce(baskets, 0) AS baskets,
             CASE WHEN s.baskets IS NULL THEN 0 ELSE usd END AS sales_usd
      FROM k LEFT JOIN v ON k.date = v.date AND k.locationkey = v.locationkey
      LEFT JOIN s ON k.date IS NOT DISTINCT FROM s.date AND k.locationkey IS NOT DISTINCT FROM s.locationkey
      LEFT JOIN dimstore st ON k.locationkey = st.locationkey)
SELECT *, baskets / nullif(CAST(visitors AS DOUBLE), 0) AS conversion, CAST(sales_usd AS DOUBLE) / nullif(visitors, 0) AS sales_per_visitor FROM j"""

LFL_SALES_GROWTH_SQL = "WITH " + salesfact.fact_cte_sql("2025-02-01", "2026-10-31") + """,
l AS (SELECT company, (month(date) + 10) % 12 + 1 AS m, date >= DATE '2026-02-01' AS ty, sales_usd FROM fact
      WHERE level = 'L-1' AND islfl = 'LFL' AND sales_usd IS NOT NULL AND (date >= DATE '2026-02-01' OR date <= DATE '2025-10-31')),
g AS (SELECT c.company, CAST(i.m AS INTEGER) AS m, coalesce(sum(sales_usd) FILTER (WHERE ty), 0) AS ty, coalesce(sum(sales_usd) FILTER (WHERE NOT ty), 0) AS ly
      FROM (SELECT DISTINCT company FROM l) c CROSS JOIN range(1, 10) i(m) LEFT JOIN l ON l.company = c.company AND l.m = i.m GROUP BY 1, 2),
y AS (SELECT *, sum(ty) OVER w AS yty, sum(ly) OVER w AS yly FROM g WINDOW w AS (PARTITION BY company ORDER BY m))
SELECT company, m AS fiscalmonthno, CAST(ty AS DECIMAL(38,6)) AS sales_ty, CAST(ly AS DECIMAL(38,6)) AS sales_ly,
       CAST(ty AS DOUBLE) / nullif(CAST(ly AS DOUBLE), 0) - 1 AS growth, CAST(yty AS DECIMAL(38,6)) AS ytd_sales_ty,
       CAST(yly AS DECIMAL(38,6)) AS ytd_sales_ly, CAST(yty AS DOUBLE) / nullif(CAST(yly AS DOUBLE), 0) - 1 AS ytd_growth FROM y"""

STORE_TRANSFER_PLAN_SQL = f"""
WITH sh AS (SELECT DISTINCT warehouseid FROM dimstore WHERE storetype = 'Store'),
a AS (SELECT upper(trim(company)) AS company, productkey, warehouseid, total_stk_qty AS stock, 0 AS sold FROM fact_inventory_with_provision_aging
      UNION ALL SELECT upper(trim(l.companyid)), l.productkey, st.warehouseid, 0, l.qty
      FROM ({salesfact.lines_sql(where="date BETWEEN DATE '2026-08-02' AND DATE '2026-10-31'")}) l JOIN dimstore st ON l.locationkey = st.locationkey),
b AS (SELECT company, productkey, warehouseid, greatest(coalesce(sum(stock), 0), 0) AS stock, greatest(coalesce(sum(sold), 0), 0) AS sold
      FROM a WHERE warehouseid IN (SELECT warehouseid FROM sh) GROUP BY 1, 2, 3),
u AS (SELECT *, stock - ceil(sold * 12 / 13) AS d FROM b),
g AS (SELECT company, productkey, warehouseid, floor(d) AS n FROM u WHERE d >= 1),
r AS (SELECT company, productkey, warehouseid, ceil(-d) AS n FROM u WHERE d < 0),
gq AS (SELECT *, sum(n) OVER (PARTITION BY company, productkey ORDER BY n DESC, warehouseid ROWS UNBOUNDED PRECEDING) AS hi FROM g),
rq AS (SELECT *, sum(n) OVER (PARTITION BY company, productkey ORDER BY n DESC, warehouseid ROWS UNBOUNDED PRECEDING) AS hi FROM r)
SELECT gq.company, gq.productkey, gq.warehouseid AS fromwarehouseid, rq.warehouseid AS towarehouseid,
       CAST(least(gq.hi, rq.hi) - greatest(gq.hi - gq.n, rq.hi - rq.n) AS DECIMAL(29,4)) AS qty
FROM gq JOIN rq ON gq.company = rq.company AND gq.productkey = rq.productkey AND gq.hi - gq.n < rq.hi AND rq.hi - rq.n < gq.hi"""

REPAIR_BASE_PRICES_SQL = f"""
WITH s AS ({salesfact.lines_sql()}),
p AS (SELECT productkey, upper(trim(companyid)) AS company, min(productid) AS productid FROM dimproduct GROUP BY 1, 2),
a AS (SELECT upper(trim(dataareaid)) AS company, itemrelation, max(amount) AS price FROM pricediscadmtrans
      WHERE accountcode = '1' AND accountrelation IN ('400', '300', '600', '700', '7000') AND amount > 0
        AND todate IN (DATE '2154-12-31', DATE '1900-01-01') GROUP BY 1, 2),
m AS (SELECT upper(trim(dataareaid)) AS company, itemid, max(price) AS price FROM inventtablemodule
      WHERE moduletype = 2 AND price > 0 GROUP BY 1, 2),
j AS (SELECT s.recid, upper(trim(s.companyid)) AS company, p.productid, s.ltbasesalesprice AS oldprice, tax, netsales, qty, exchangeratenew AS rate,
        CASE WHEN s.ltbasesalesprice <> 0 THEN s.ltbasesalesprice ELSE coalesce(a.price, m.price, s.ltbasesalesprice) END AS baseprice,
        CASE WHEN s.ltbasesalesprice <> 0 THEN 'stored' WHEN a.price IS NOT NULL THEN 'agreement' WHEN m.price IS NOT NULL THEN 'master'
             ELSE 'none' END AS pricesource
      FROM s LEFT JOIN p ON s.productkey = p.productkey AND p.company = upper(trim(s.companyid))
      LEFT JOIN a ON a.company = upper(trim(s.companyid)) AND a.itemrelation = p.productid
      LEFT JOIN m ON m.company = upper(trim(s.companyid)) AND m.itemid = p.productid
      LEFT JOIN dimexchangeratedwh r ON upper(trim(r.companyid)) = upper(trim(s.companyid))),
u AS (SELECT *, CAST(baseprice * 10000 AS HUGEINT) * CAST(qty * 10000 AS HUGEINT) * CAST(netsales * 10000 AS HUGEINT) AS num,
             CAST((netsales + tax) * 10000 AS HUGEINT) * 10000 AS den FROM j),
b AS (SELECT *, CASE WHEN netsales <> 0 AND netsales + tax <> 0 THEN
        CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(24,0))
             * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(19,4)) END AS basesales FROM u)
SELECT recid, company, productid, oldprice, baseprice, pricesource, basesales, CAST(round(basesales * rate, 4) AS DECIMAL(19,4)) AS basesales_usd FROM b"""
