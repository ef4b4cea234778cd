"""The enriched sales-line fact: raw lines joined to product, store, rate and store events.

This is the shared base of the sales reports and of the stored transaction fact.  Date filters
are applied to the raw scan before reloaded copies are removed, so they reach the Parquet
reader; copies are removed with one shuffle on ``recid``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_AS_OF
from shelfwise.functions import codes, fiscal, money
from shelfwise.operators import enrich, lfl
from shelfwise.sources.catalog import Tables, company_of, one_per_recid

# Columns of the stored transaction fact, in order.
FACT_COLUMNS = [
    "recid", "date", "finyear", "month", "company", "country", "locationkey", "warehouseid",
    "storetype", "productkey", "department", "dept2", "vendorgroup", "transactionid", "qty",
    "netsales", "cost", "tax", "margin", "sales_usd", "margin_usd", "level", "islfl", "isltm",
]

PRODUCT_ATTRIBUTES = {
    "productid": "productid", "department": "hir1", "subdepartment": "hir2", "class": "hir3",
    "subclass": "hir4", "vendorgroup": "vendorgroup", "vendorid": "vendorid",
    "itemmodelgroup": "itemmodelgroup", "producttype": "producttype",
}
STORE_ATTRIBUTES = {"warehouseid": "warehouseid", "storetype": "storetype"}


def raw_lines(t: Tables, from_date=None, to_date=None, where=None) -> DataFrame:
    """Raw sales lines in a date range (inclusive), one per recid, with the company code.

    ``where`` is an optional row filter on the raw columns.  Reloaded copies are identical, so
    every row filter is applied before the copies are removed: the shuffle on recid then moves
    only the rows that are kept.
    """
    raw = t.raw("factsales")
    if where is not None:
        raw = raw.filter(where)
    if from_date is not None:
        raw = raw.filter(F.col("date") >= F.lit(fiscal.as_date(from_date)))
    if to_date is not None:
        raw = raw.filter(F.col("date") <= F.lit(fiscal.as_date(to_date)))
    return one_per_recid(t.dealt(raw, "factsales", "recid")).withColumn("company", company_of("companyid"))


def enrich_lines(lines: DataFrame, product: DataFrame, store: DataFrame, rates: DataFrame,
                 events: DataFrame | None, as_of: str | dt.date,
                 more_attributes: dict[str, str] | None = None, month: str | None = None) -> DataFrame:
    """All fact attributes and measures for deduplicated lines carrying ``company``.

    Keeps every input line: unmatched product, store or rate leave NULL attributes.
    ``more_attributes`` are further product columns by their output names.  With ``month``, lines get their fiscal
    month under that name and are dealt by it, for a table split by month; that is done before most columns are added,
    so that few bytes move.
    """
    df = enrich.attach_product(lines, product, PRODUCT_ATTRIBUTES | (more_attributes or {}))
    if month is not None:
        df = df.withColumn(month, fiscal.month_key("date")).hint("rebalance", month)
    df = enrich.attach_store(df, store, STORE_ATTRIBUTES)
    df = enrich.attach_rate(df, rates)
    as_of_d = fiscal.as_date(as_of)
    df = df.withColumns({
        "finyear": fiscal.finyear("date"),
        "month": fiscal.month_short_name("date"),
        "country": codes.country("company"),
        "dept2": codes.division("department"),
        "margin": money.line_margin(),
        "level": codes.sales_level("warehouseid", "vendorgroup", F.upper("department"), "subclass"),
        "isltm": F.when(F.col("date") > F.lit(fiscal.add_months(as_of_d, -12)), "Y").otherwise(""),
    })
    df = df.withColumns({
        "sales_usd": money.usd("netsales"),
        "margin_usd": money.usd("margin"),
        "cost_usd": money.usd("cost"),
        "claim_usd": money.usd("ltclaimamount"),
    })
    if events is not None:
        df = lfl.with_lfl_flag(df, events, as_of_d)
    return df


def enriched_sales(t: Tables, from_date=None, to_date=None, as_of=DEFAULT_AS_OF,
                   with_lfl: bool = True, where=None) -> DataFrame:
    """Enriched sales lines of a date range (the rows of the transaction fact, plus extras)."""
    lines = raw_lines(t, from_date, to_date, where)
    events = t.dim("dimlfltotaldiv") if with_lfl else None
    return enrich_lines(lines, t.raw("dimproduct"), t.dim("dimstore"), t.dim("dimexchangeratedwh"),
                        events, as_of)


def transaction_fact(t: Tables, from_date="2025-02-01", to_date=DEFAULT_AS_OF,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """The enriched fact with exactly its stored columns."""
    return enriched_sales(t, from_date, to_date, as_of).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def lines_sql(table: str = "factsales", where: str = "TRUE") -> str:
    """One row per recid of a fact, after a filter on the raw rows."""
    return (f"SELECT * FROM {table} WHERE {where} "
            f"QUALIFY row_number() OVER (PARTITION BY recid ORDER BY modifieddatetime) = 1")


def fact_cte_sql(from_date: str | None, to_date: str | None, as_of: str = DEFAULT_AS_OF) -> str:
    """CTEs ``fact`` (the enriched lines of a date range) for reference queries."""
    a = fiscal.as_date(as_of)
    ty = fiscal.fiscal_year_start(a)
    ty_end = fiscal.fiscal_year_end(a)
    ly = fiscal.add_months(ty, -12)
    ly_end = ty - dt.timedelta(days=1)
    ltm = fiscal.add_months(a, -12)
    cond = ["TRUE"]
    if from_date:
        cond.append(f"date >= DATE '{from_date}'")
    if to_date:
        cond.append(f"date <= DATE '{to_date}'")
    where = " AND ".join(cond)
    return f"""
raw AS ({lines_sql('factsales', where)}),
prod AS (SELECT productkey AS p_key, upper(trim(companyid)) AS p_company, productid, hir1, hir2,
         hir3, hir4, vendorgroup, vendorid, itemmodelgroup, producttype FROM dimproduct),
st AS (SELECT locationkey AS s_key, warehouseid, storetype FROM dimstore),
rt AS (SELECT upper(trim(companyid)) AS r_company, exchangeratenew AS rate FROM dimexchangeratedwh),
ev AS (SELECT trim(storecode) AS wh, type, typeperiod, startdate AS s, enddate AS e FROM dimlfltotaldiv),
iv AS (
  SELECT wh, DATE '{ly}' AS lo, DATE '{ty_end}' AS hi FROM ev WHERE type = 'new' AND typeperiod = 'TY'
  UNION ALL SELECT wh, DATE '{ty}', CAST(s + INTERVAL 1 YEAR AS DATE) FROM ev WHERE type = 'new' AND typeperiod = 'LY'
  UNION ALL SELECT wh, DATE '{ly}', s FROM ev WHERE type = 'new' AND typeperiod = 'LY'
  UNION ALL SELECT wh, s, e FROM ev WHERE type = 'Reno'
  UNION ALL SELECT wh, CAST(s - INTERVAL 1 YEAR AS DATE), CAST(e - INTERVAL 1 YEAR AS DATE) FROM ev WHERE type = 'Reno' AND typeperiod = 'TY'
  UNION ALL SELECT wh, CAST(s + INTERVAL 1 YEAR AS DATE), CAST(e + INTERVAL 1 YEAR AS DATE) FROM ev WHERE type = 'Reno' AND typeperiod = 'LY'
  UNION ALL SELECT wh, DATE '{ly}', DATE '{ty_end}' FROM ev WHERE type = 'Closure' AND typeperiod = 'LY'
  UNION ALL SELECT wh, s, DATE '{ty_end}' FROM ev WHERE type = 'Closure' AND typeperiod = 'TY'
  UNION ALL SELECT wh, CAST(s - INTERVAL 1 YEAR AS DATE), DATE '{ly_end}' FROM ev WHERE type = 'Closure' AND typeperiod = 'TY'
  UNION ALL SELECT wh, DATE '{ly}', DATE '{ty_end}' FROM ev WHERE type = 'tempstore'
),
j AS (
  SELECT r.*, upper(trim(r.companyid)) AS company, st.warehouseid, st.storetype,
         prod.productid, prod.hir1, prod.hir2, prod.hir3, prod.hir4, prod.vendorgroup,
         prod.vendorid, prod.itemmodelgroup, prod.producttype, rt.rate
  FROM raw r
  LEFT JOIN st ON r.locationkey = st.s_key
  LEFT JOIN prod ON r.productkey = prod.p_key AND upper(trim(r.companyid)) = prod.p_company
  LEFT JOIN rt ON upper(trim(r.companyid)) = rt.r_company
),
fact AS (
  SELECT recid, date,
    CAST(CASE WHEN month(date) >= 2 THEN year(date) ELSE year(date) - 1 END AS VARCHAR) || '-' ||
      lpad(CAST((CASE WHEN month(date) >= 2 THEN year(date) ELSE year(date) - 1 END + 1) % 100 AS VARCHAR), 2, '0') AS finyear,
    upper(strftime(date, '%b')) AS month, company,
    CASE WHEN company = 'KAT' THEN 'OMN' ELSE company END AS country,
    locationkey, warehouseid, storetype, productkey, productid, hir1 AS department,
    hir2 AS subdepartment, hir3 AS class, hir4 AS subclass, vendorid, itemmodelgroup, producttype,
    CASE WHEN upper(hir1) IN ('MUSIC', 'ELECTRONICS', 'GAMING') THEN 'TECH' ELSE 'LIFESTYLE' END AS dept2,
    vendorgroup, transactionid, primaryvendorid, ltpromotionid, ltofferid, qty, netsales, cost, tax,
    ltclaimamount, ltbasesalesprice, rate,
    CAST(netsales - cost + ltclaimamount AS DECIMAL(21,4)) AS margin,
    CAST(netsales * rate AS DECIMAL(32,10)) AS sales_usd,
    CAST((netsales - cost + ltclaimamount) * rate AS DECIMAL(34,10)) AS margin_usd,
    CAST(cost * rate AS DECIMAL(32,10)) AS cost_usd,
    CAST(ltclaimamount * rate AS DECIMAL(32,10)) AS claim_usd,
    CASE
      WHEN coalesce(warehouseid LIKE '%90' OR warehouseid LIKE '%99' OR warehouseid LIKE '491%', FALSE)
           OR coalesce(vendorgroup IN ('M', 'F', 'INTERCO'), FALSE) THEN 'L-3'
      WHEN coalesce(upper(hir1) <> 'SERVICES' AND vendorgroup IN ('C', 'N', 'I', 'H'), FALSE) THEN 'L-1'
      WHEN coalesce(upper(hir1) = 'SERVICES' AND hir4 IN ('NAJM CARD', 'MAGAZINES'), FALSE) THEN 'L-1'
      WHEN coalesce(upper(hir1) <> 'SERVICES' AND vendorgroup IN ('D', 'S'), FALSE) THEN 'L-2'
      WHEN coalesce(vendorgroup = 'T', FALSE) THEN 'L-2'
      WHEN coalesce(upper(hir1) = 'SERVICES' AND hir4 IS NOT NULL AND hir4 NOT IN ('NAJM CARD', 'MAGAZINES'), FALSE) THEN 'L-2'
      ELSE 'L-1' END AS level,
    CASE WHEN date BETWEEN DATE '{ly}' AND DATE '{ty_end}' THEN
      CASE WHEN EXISTS (SELECT 1 FROM iv WHERE iv.wh = j.warehouseid AND iv.lo IS NOT NULL AND iv.hi IS NOT NULL
                        AND j.date BETWEEN iv.lo AND iv.hi) THEN 'Non LFL' ELSE 'LFL' END
      ELSE '' END AS islfl,
    CASE WHEN date > DATE '{ltm}' THEN 'Y' ELSE '' END AS isltm
  FROM j
)"""


BUILD_TRANSACTION_FACT_SQL = "WITH " + fact_cte_sql("2025-02-01", DEFAULT_AS_OF) + """
SELECT recid, date, finyear, month, company, country, locationkey, warehouseid, storetype,
       productkey, department, dept2, vendorgroup, transactionid, qty, netsales, cost, tax, margin,
       sales_usd, margin_usd, level, islfl, isltm
FROM fact"""
