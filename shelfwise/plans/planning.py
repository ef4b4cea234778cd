"""Planning extracts: the item master, stock and sales histories laid out by months ago, the
combined planning base, and the stacked sales-and-stock ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import config as cfg
from shelfwise.functions import codes, fiscal, money
from shelfwise.operators import enrich, timeline
from shelfwise.plans import inventory as inv
from shelfwise.plans import reportfact, salesfact
from shelfwise.session import job_dir
from shelfwise.sources.store import VersionedTable
from shelfwise.sources.catalog import Tables, company_of

QTY = "decimal(29,4)"
ITEM_COLUMNS = ["company", "productkey", "productid", "productname", "itembarcode", "vendorgroup",
                "department", "subdepartment", "class", "subclass", "brand", "abcflag",
                "pgdescription", "frdentity", "lrdentity", "price_usd"]


def item_master_of(t: Tables) -> DataFrame:
    """Products not delisted, with first and last receipt dates and USD shelf price.

    Each product row is joined to its own company's single rate only.
    """
    product = t.raw("dimproduct").filter(F.col("pgdescription") != "DELISTED") \
        .withColumn("company", company_of("companyid"))
    frd = inv.first_receipts(t.raw("factpurchase")).withColumnRenamed("frd", "frdentity")
    lrd = inv.last_receipts(t.raw("dimproduct"), t.raw("factinventory")) \
        .select(*inv.KEY, F.col("lrd").alias("lrdentity"))
    df = product.join(frd, inv.KEY, "left").join(lrd, inv.KEY, "left")
    df = enrich.attach_rate(df, t.dim("dimexchangeratedwh"))
    return df.select(
        "company", "productkey", "productid", "productname", "itembarcode", "vendorgroup",
        F.col("hir1").alias("department"), F.col("hir2").alias("subdepartment"),
        F.col("hir3").alias("class"), F.col("hir4").alias("subclass"),
        F.col("ltbrand").alias("brand"), "abcflag", "pgdescription", "frdentity", "lrdentity",
        money.usd("productprice").alias("price_usd")).distinct()


def sop_item_master(spark: SparkSession, root: str) -> DataFrame:
    """The planning item master."""
    return item_master_of(Tables(spark, root))


def stock_history_of(t: Tables, as_of=cfg.DEFAULT_AS_OF, months=3, columns=7) -> DataFrame:
    """Month-end on-hand quantity per company and product for the last ``months`` fiscal months,
    as ``columns`` columns by months ago (the older ones are always 0).

    A month with final rows ignores its provisional rows.  The months having final rows are a
    set of a few dozen keys, broadcast to every task, so this needs no window over a month.
    """
    hist = t.raw("fact_inventory_historical")
    now = fiscal.month_index(fiscal.fiscal_year_of(as_of), fiscal.fiscal_month_number(as_of))
    hist = hist.withColumn("_pos", fiscal.month_index_of_key("fiscalyearmonthkey") - F.lit(now)) \
        .filter(F.col("_pos").between(-(months - 1), 0))
    finals = hist.filter(F.col("source").isNull()).select(
        F.col("fiscalyearmonthkey").alias("_final_key")).distinct()
    hist = hist.join(F.broadcast(finals), hist.fiscalyearmonthkey == finals._final_key, "left")
    hist = hist.filter(F.col("source").isNull() | F.col("_final_key").isNull())
    hist = hist.withColumn("company", company_of("company"))
    return timeline.months_ago_columns(hist, ["company", "productkey"], "_pos", "total_stk_qty",
                                       columns - 1, "qtyoh", QTY)


def sop_stock_history(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Month-end on-hand quantity of the last three fiscal months, by months ago."""
    return stock_history_of(Tables(spark, root), as_of)


def sales_history_of(t: Tables, as_of=cfg.DEFAULT_AS_OF, months=24, columns=25) -> DataFrame:
    """Monthly net units sold per company and product for the last ``months`` fiscal months."""
    a = fiscal.as_date(as_of)
    start = fiscal.add_months(fiscal.month_start(a), -(months - 1))
    end = fiscal.add_months(fiscal.month_start(a), 1) - dt.timedelta(days=1)
    now = fiscal.month_index(fiscal.fiscal_year_of(a), fiscal.fiscal_month_number(a))
    lines = salesfact.raw_lines(t, start, end) \
        .withColumn("_pos", fiscal.month_index_of_date("date") - F.lit(now))
    return timeline.months_ago_columns(lines, ["company", "productkey"], "_pos", "qty",
                                       columns - 1, "qtysold", QTY)


def sop_sales_history(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Monthly net units sold of the last 24 fiscal months, by months ago."""
    return sales_history_of(Tables(spark, root), as_of)


# Item master columns carried by the planning extract, ahead of the history columns.
EXTRACT_ITEM_COLUMNS = ["company", "productkey", "productid", "department", "brand", "frdentity",
                        "lrdentity", "price_usd"]


def sop_base_of(t: Tables, as_of=cfg.DEFAULT_AS_OF,
                excluded=cfg.NON_PLANNING_COMPANIES) -> DataFrame:
    """Item master of the planning companies with both histories; no history gives NULLs."""
    items = item_master_of(t).filter(codes.not_in("company", excluded)).select(*EXTRACT_ITEM_COLUMNS)
    stock = stock_history_of(t, as_of).withColumn("productkey", F.col("productkey").cast("bigint"))
    sales = sales_history_of(t, as_of)
    return items.join(stock, inv.KEY, "left").join(sales, inv.KEY, "left")


def sop_base_extract(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF,
                     out: str | None = None, view: str = "sop_base_extract") -> DataFrame:
    """The planning extract, written as one table and published as a named view."""
    out = out or job_dir(spark, "sop_base_extract")
    stored = VersionedTable(spark, out).commit(sop_base_of(Tables(spark, root), as_of))
    stored.createOrReplaceTempView(view)
    return spark.table(view)


# ---------------------------------------------------------------- sales and stock ledger

SALES_MEASURES = {"qtysold": ("qty", QTY), "sales": ("netsales", QTY), "cost": ("cost", QTY),
                  "claimamount": ("ltclaimamount", QTY), "margin": ("margin", QTY),
                  "sales_usd": ("sales_usd", "decimal(38,6)"), "cost_usd": ("cost_usd", "decimal(38,6)"),
                  "claim_usd": ("claim_usd", "decimal(38,6)"),
                  "margin_usd": ("margin_usd", "decimal(38,6)")}
STOCK_MEASURES = {"qtyoh": ("total_stk_qty", QTY), "stock": ("total_stk", QTY),
                  "stock_usd": ("total_stk_usd", QTY), "prov": ("total_prov", QTY),
                  "prov_usd": ("total_prov_usd", QTY)}
LEDGER_KEYS = ["source", "date", "company", "warehouseid", "storetype", "productkey", "level"]


def ledger_of(t: Tables, since="2024-02-01", as_of=cfg.DEFAULT_AS_OF, fact: str | None = None) -> DataFrame:
    """Daily sales measures stacked with current stock measures dated ``as_of``."""
    a = fiscal.as_date(as_of)
    lines = reportfact.sales_lines(t, since, a, a, fact)
    keys = ["date", "company", "warehouseid", "storetype", "productkey", "level"]
    lines = t.dealt(lines.select(*keys, *[src for src, _ in SALES_MEASURES.values()]), "factsales", *keys)
    sales = lines.groupBy(*keys).agg(
        *[F.sum(src).cast(dtype).alias(name) for name, (src, dtype) in SALES_MEASURES.items()])
    sales = sales.withColumns({"source": F.lit("sales"),
                               **{n: F.lit(0).cast(d) for n, (_, d) in STOCK_MEASURES.items()}})
    stock = t.raw(inv.SNAPSHOT).withColumn("company", company_of("company")).withColumn(
        "level", codes.stock_level("storetype", codes.item_group_name("itemgroupname")))
    stock = stock.groupBy("company", "warehouseid", "storetype", "productkey", "level").agg(
        *[F.sum(src).cast(dtype).alias(name) for name, (src, dtype) in STOCK_MEASURES.items()])
    stock = stock.withColumns({"source": F.lit("stock"), "date": F.lit(a),
                               **{n: F.lit(0).cast(d) for n, (_, d) in SALES_MEASURES.items()}})
    cols = LEDGER_KEYS + list(SALES_MEASURES) + list(STOCK_MEASURES)
    return sales.select(*cols).unionByName(stock.select(*cols))


def sales_stock_ledger(spark: SparkSession, root: str, since="2024-02-01", as_of=cfg.DEFAULT_AS_OF,
                       out: str | None = None, fact: str | None = None) -> DataFrame:
    """The stacked sales-and-stock ledger, written as a new version of its table and read back.

    With ``fact``, the sales come from the stored sales fact there.
    """
    out = out or job_dir(spark, "sales_stock_ledger")
    return VersionedTable(spark, out).commit(ledger_of(Tables(spark, root), since, as_of, fact))


def sales_stock_summary(spark: SparkSession, root: str, since="2024-02-01",
                        as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """The ledger summarised by calendar year, company, level and vendor group."""
    t = Tables(spark, root)
    ledger = enrich.attach_product(ledger_of(t, since, as_of), t.raw("dimproduct"), ["vendorgroup"])
    return ledger.groupBy(F.year("date").alias("year"), "company", "level", "vendorgroup").agg(
        F.sum("qtysold").cast(QTY).alias("qtysold"),
        F.sum("sales_usd").cast("decimal(38,6)").alias("sales_usd"),
        F.sum("margin_usd").cast("decimal(38,6)").alias("margin_usd"),
        F.sum("stock_usd").cast(QTY).alias("stock_usd"), F.sum("prov_usd").cast(QTY).alias("prov_usd"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _months_ago(prefix: str, months: int) -> str:
    return ",\n".join(
        f"  CAST(sum(CASE WHEN pos = {-k} THEN v ELSE 0 END) AS DECIMAL(29,4)) AS {prefix}_{k}m_ago"
        for k in range(months, -1, -1))


SOP_SALES_HISTORY_SQL = f"""
WITH l AS (SELECT upper(trim(companyid)) AS company, productkey, qty AS v,
                  (year(date) * 12 + month(date)) - (2026 * 12 + 10) AS pos
           FROM factsales WHERE date BETWEEN DATE '2024-11-01' AND DATE '2026-10-31'
           QUALIFY row_number() OVER (PARTITION BY recid) = 1)
SELECT company, productkey,
{_months_ago('qtysold', 24)}
FROM l GROUP BY 1, 2"""

SOP_STOCK_HISTORY_SQL = f"""
WITH h AS (SELECT *, (CAST(fiscalyearmonthkey // 10000 AS INTEGER) * 12 + fiscalyearmonthkey % 100)
                     - (2026 * 12 + 9) AS pos FROM fact_inventory_historical),
f AS (SELECT DISTINCT fiscalyearmonthkey AS k FROM h WHERE source IS NULL),
k AS (SELECT upper(trim(company)) AS company, productkey, total_stk_qty AS v, pos FROM h
      WHERE pos BETWEEN -2 AND 0 AND (source IS NULL OR fiscalyearmonthkey NOT IN (SELECT k FROM f)))
SELECT company, productkey,
{_months_ago('qtyoh', 6)}
FROM k GROUP BY 1, 2"""

SOP_ITEM_MASTER_SQL = """
WITH frd AS (SELECT upper(trim(companyid)) AS company, productkey, min(date) AS frd
             FROM factpurchase WHERE purchasetype = 'Purchase Order' GROUP BY 1, 2),
m AS (SELECT upper(trim(companyid)) AS company, productkey,
             max(CASE WHEN sourcemovement = 'Purchase' THEN CAST(date AS DATE) END) AS lrd_p,
             max(CAST(date AS DATE)) AS lrd_a
      FROM factinventory
      WHERE netqty > 0 AND NOT coalesce(warehouseid LIKE '%90' OR warehouseid LIKE '%99' OR warehouseid LIKE '491%', FALSE)
      GROUP BY 1, 2)
SELECT DISTINCT upper(trim(p.companyid)) AS company, p.productkey, p.productid, p.productname, p.itembarcode,
       p.vendorgroup, p.hir1 AS department, p.hir2 AS subdepartment, p.hir3 AS class, p.hir4 AS subclass,
       p.ltbrand AS brand, p.abcflag, p.pgdescription, frd.frd AS frdentity, coalesce(m.lrd_p, m.lrd_a) AS lrdentity,
       CAST(p.productprice * r.exchangeratenew AS DECIMAL(32,10)) AS price_usd
FROM dimproduct p
LEFT JOIN frd ON frd.company = upper(trim(p.companyid)) AND frd.productkey = p.productkey
LEFT JOIN m ON m.company = upper(trim(p.companyid)) AND m.productkey = p.productkey
LEFT JOIN dimexchangeratedwh r ON upper(trim(r.companyid)) = upper(trim(p.companyid))
WHERE p.pgdescription <> 'DELISTED'"""

_LEDGER_CTE_SQL = salesfact.fact_cte_sql("2024-02-01", cfg.DEFAULT_AS_OF) + """,
led AS (
  SELECT 'sales' AS source, date, company, warehouseid, storetype, productkey, level,
         CAST(sum(qty) AS DECIMAL(29,4)) AS qtysold, CAST(sum(netsales) AS DECIMAL(29,4)) AS sales,
         CAST(sum(cost) AS DECIMAL(29,4)) AS cost, CAST(sum(ltclaimamount) AS DECIMAL(29,4)) AS claimamount,
         CAST(sum(margin) AS DECIMAL(29,4)) AS margin, CAST(sum(sales_usd) AS DECIMAL(38,6)) AS sales_usd,
         CAST(sum(cost_usd) AS DECIMAL(38,6)) AS cost_usd, CAST(sum(claim_usd) AS DECIMAL(38,6)) AS claim_usd,
         CAST(sum(margin_usd) AS DECIMAL(38,6)) AS margin_usd,
         CAST(0 AS DECIMAL(29,4)) AS qtyoh, CAST(0 AS DECIMAL(29,4)) AS stock, CAST(0 AS DECIMAL(29,4)) AS stock_usd,
         CAST(0 AS DECIMAL(29,4)) AS prov, CAST(0 AS DECIMAL(29,4)) AS prov_usd
  FROM fact GROUP BY 1, 2, 3, 4, 5, 6, 7
  UNION ALL
  SELECT 'stock', DATE '2026-10-31', upper(trim(company)), warehouseid, storetype, productkey,
         CASE WHEN storetype = 'InterCompany' THEN 'L-3'
              WHEN (CASE upper(itemgroupname) WHEN 'N' THEN 'NORMAL PURCHASE' WHEN 'I' THEN 'PURCHASE FOREIGN'
                      WHEN 'C' THEN 'CONSIGNMENT' WHEN 'D' THEN 'CONCESSION' WHEN 'H' THEN 'DROP-SHIPPING'
                      WHEN 'S' THEN 'SERVICE' WHEN 'SERVICE' THEN 'SERVICE' ELSE upper(itemgroupname) END)
                   IN ('NORMAL PURCHASE', 'PURCHASE FOREIGN', 'CONSIGNMENT', 'DROP-SHIPPING') THEN 'L-1'
              ELSE 'L-2' END,
         0, 0, 0, 0, 0, 0, 0, 0, 0,
         CAST(sum(total_stk_qty) AS DECIMAL(29,4)), CAST(sum(total_stk) AS DECIMAL(29,4)),
         CAST(sum(total_stk_usd) AS DECIMAL(29,4)), CAST(sum(total_prov) AS DECIMAL(29,4)),
         CAST(sum(total_prov_usd) AS DECIMAL(29,4))
  FROM fact_inventory_with_provision_aging GROUP BY 1, 2, 3, 4, 5, 6, 7)"""

SALES_STOCK_LEDGER_SQL = "WITH " + _LEDGER_CTE_SQL + " SELECT * FROM led"

SALES_STOCK_SUMMARY_SQL = "WITH " + _LEDGER_CTE_SQL + """
SELECT CAST(year(led.date) AS INTEGER) AS year, led.company, led.level, p.vendorgroup,
       CAST(sum(qtysold) AS DECIMAL(29,4)) AS qtysold, CAST(sum(sales_usd) AS DECIMAL(38,6)) AS sales_usd,
       CAST(sum(margin_usd) AS DECIMAL(38,6)) AS margin_usd, CAST(sum(stock_usd) AS DECIMAL(29,4)) AS stock_usd,
       CAST(sum(prov_usd) AS DECIMAL(29,4)) AS prov_usd
FROM led LEFT JOIN dimproduct p ON led.productkey = p.productkey AND led.company = upper(trim(p.companyid))
GROUP BY 1, 2, 3, 4"""

SOP_BASE_EXTRACT_SQL = f"""
SELECT {", ".join("i." + c for c in EXTRACT_ITEM_COLUMNS)},
       {", ".join(f"s.qtyoh_{k}m_ago" for k in range(6, -1, -1))},
       {", ".join(f"q.qtysold_{k}m_ago" for k in range(24, -1, -1))}
FROM ({SOP_ITEM_MASTER_SQL}) i
LEFT JOIN ({SOP_STOCK_HISTORY_SQL}) s ON i.company = s.company AND i.productkey = CAST(s.productkey AS BIGINT)
LEFT JOIN ({SOP_SALES_HISTORY_SQL}) q ON i.company = q.company AND i.productkey = q.productkey
WHERE i.company NOT IN ('JOR', 'EGP', 'KWT')"""
