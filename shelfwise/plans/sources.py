"""Reports on raw source records: trade agreement prices and the lines of the stock and aging reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import enrich
from shelfwise.plans.quality import valid_report_lines as lines_of_dated_headers
from shelfwise.plans.sales import AGREEMENT_ACCOUNT_CODE, AGREEMENT_PRICE_GROUPS, OPEN_ENDED_DATES
from shelfwise.sources.catalog import Tables, company_of


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def open_ended_prices(agreements: DataFrame, groups=AGREEMENT_PRICE_GROUPS) -> DataFrame:
    """The highest open-ended price of each company's items (_a_company, _a_item, agreementprice) among the price groups."""
    return (agreements.where(F.col("todate").isin(*OPEN_ENDED_DATES) & (F.col("accountcode") == AGREEMENT_ACCOUNT_CODE)
                             & F.col("accountrelation").isin(*groups))
            .groupBy(company_of("dataareaid").alias("_a_company"), F.col("itemrelation").alias("_a_item"))
            .agg(F.max("amount").cast("decimal(19,4)").alias("agreementprice")))


def trade_agreement_price(spark: SparkSession, root: str, groups=AGREEMENT_PRICE_GROUPS) -> DataFrame:
    """The highest open-ended agreement price of each sales line's item, to repair missing base sales prices.

    Lines of items without an agreement keep a NULL price.
    """
    t = Tables(spark, root)
    prices = open_ended_prices(_table(spark, root, "pricediscadmtrans"), groups)
    lines = enrich.attach_product(t.lines("factsales").withColumn("company", company_of("companyid")),
                                  t.raw("dimproduct"), ["productid"])
    match = (F.col("company") == F.col("_a_company")) & (F.col("productid") == F.col("_a_item"))
    return lines.join(prices, match, "left").select(
        "recid", "company", "productid", F.col("ltbasesalesprice").alias("basesalesprice"), "agreementprice")


def valid_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Opening and closing cost of the stock report lines that belong to a dated report batch."""
    records = _table(spark, root, "reportexport")
    found = lines_of_dated_headers(records.where("recordtype = 'scrline'"), records.where("recordtype = 'scrheader'"))
    return found.select("itemgroup", "company", "refrecid", "warehouse",
                        *[F.col(c).cast("decimal(29,4)").alias(c) for c in ("ancpstkstart", "ancpstkend")])


def aging_report_totals(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and value of the aging report's valid lines, with the last incremental run that fed them."""
    records = _table(spark, root, "reportexport")
    runs = (records.where("recordtype = 'agingheader'").groupBy(F.col("recid").alias("_run"), F.col("reportname").alias("_report"))
            .agg(F.max("lastexecutiondate").alias("_last")))
    lines = records.where("recordtype = 'agingline' and isdeleted = 0").drop("lastexecutiondate")
    fed = (F.col("headerrefrecid") == F.col("_run")) & (F.col("reportname") == F.col("_report")) & (F.col("isincremental") == 1)
    total = lambda c: F.sum(c).cast("decimal(29,4)").alias(c)
    return lines.join(runs, fed, "left").groupBy(company_of("dataareaid").alias("company"), "itemgroupid").agg(
        total("qtytotal"), total("valuetotal"), F.max("_last").alias("lastexecutiondate"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRADE_AGREEMENT_PRICE_SQL = """
WITH s AS (SELECT * FROM factsales QUALIFY row_number() OVER (PARTITION BY recid) = 1),
p AS (SELECT productkey, upper(trim(companyid)) AS company, min(productid) AS productid FROM dimproduct GROUP BY 1, 2),
a AS (SELECT upper(trim(dataareaid)) AS company, itemrelation, max(amount) AS price FROM pricediscadmtrans
      WHERE accountcode = '1' AND accountrelation IN ('400', '300', '600', '700', '7000')
        AND todate IN (DATE '2154-12-31', DATE '1900-01-01') GROUP BY 1, 2)
SELECT s.recid, upper(trim(s.companyid)) AS company, p.productid, s.ltbasesalesprice AS basesalesprice,
       CAST(a.price AS DECIMAL(19,4)) AS agreementprice
FROM s LEFT JOIN p ON s.productkey = p.productkey AND p.company = upper(trim(s.companyid))
LEFT JOIN a ON a.company = upper(trim(s.companyid)) AND a.itemrelation = p.productid"""

VALID_REPORT_LINES_SQL = """
SELECT itemgroup, upper(trim(dataareaid)) AS company, refrecid, warehouse,
       CAST(sum(ancpstkstart) AS DECIMAL(29,4)) AS ancpstkstart, CAST(sum(ancpstkend) AS DECIMAL(29,4)) AS ancpstkend
FROM reportexport WHERE recordtype = 'scrline' AND refrecid IN (
  SELECT recid FROM reportexport WHERE recordtype = 'scrheader' AND fromdate IS NOT NULL)
GROUP BY 1, 2, 3, 4"""

AGING_REPORT_TOTALS_SQL = """
SELECT upper(trim(l.dataareaid)) AS company, l.itemgroupid, CAST(sum(l.qtytotal) AS DECIMAL(29,4)) AS qtytotal,
       CAST(sum(l.valuetotal) AS DECIMAL(29,4)) AS valuetotal, max(h.lastexecutiondate) AS lastexecutiondate
FROM (SELECT * FROM reportexport WHERE recordtype = 'agingline' AND isdeleted = 0) l
LEFT JOIN (SELECT recid, reportname, max(lastexecutiondate) AS lastexecutiondate FROM reportexport
           WHERE recordtype = 'agingheader' GROUP BY 1, 2) h
  ON l.isincremental = 1 AND l.headerrefrecid = h.recid AND l.reportname = h.reportname
GROUP BY 1, 2"""
