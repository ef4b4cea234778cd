"""Calendar jobs: fiscal months, reporting windows, weekend flags and report frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import config as cfg
from shelfwise.functions import fiscal
from shelfwise.sources.catalog import Tables, company_of, one_per_recid


def fiscal_month_calendar(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """One row per calendar month holding a sales date: label, fiscal number, key and offset.

    The offset counts months from the reporting month (0 for it, -1 for the month before).
    """
    months = Tables(spark, root).raw("factsales").select(
        F.trunc("date", "month").alias("monthstart")).distinct()
    as_of_index = fiscal.month_index(fiscal.fiscal_year_of(as_of), fiscal.fiscal_month_number(as_of))
    return months.select(
        "monthstart",
        fiscal.finyear("monthstart").alias("finyear"),
        fiscal.fiscal_month_no("monthstart").alias("fiscalmonthno"),
        fiscal.month_short_name("monthstart").alias("monthshortname"),
        fiscal.month_key("monthstart").alias("fiscalyearmonthkey"),
        (fiscal.month_index_of_date("monthstart") - F.lit(as_of_index)).cast("int")
        .alias("fiscalmonthposition"),
    )


def window_flags(lines: DataFrame, as_of, date_col: str = "date") -> DataFrame:
    """Add month-to-date, trailing 91 days, fiscal year-to-date and last-twelve-months flags."""
    a = fiscal.as_date(as_of)
    d = F.col(date_col)
    return lines.withColumns({
        "is_mtd": d >= F.lit(fiscal.month_start(a)),
        "is_l3m": d.between(F.lit(a - dt.timedelta(days=cfg.TRAILING_DAYS)), F.lit(a)),
        "is_ytd": d.between(F.lit(fiscal.fiscal_year_start(a)), F.lit(a)),
        "is_ltm": (d > F.lit(fiscal.add_months(a, -12))) & (d <= F.lit(a)),
        "prev_month_end": F.lit(fiscal.previous_month_end(a)),
    })


def reporting_windows(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Each sales line (one per recid) with its reporting-window flags."""
    lines = one_per_recid(Tables(spark, root).raw("factsales").select("recid", "date"))
    return window_flags(lines, as_of).select(
        "recid", "date", "is_mtd", "is_l3m", "is_ytd", "is_ltm", "prev_month_end")


def weekend_flag(spark: SparkSession, root: str, weekend=cfg.WEEKEND_DAYS) -> DataFrame:
    """Each distinct sales date with its English day name and the Friday-to-Sunday flag."""
    days = Tables(spark, root).raw("factsales").select("date").distinct()
    name = F.date_format("date", "EEEE")
    return days.select("date", name.alias("dayname"),
                       F.when(name.isin(*weekend), 1).otherwise(0).cast("int").alias("isweekend2"))


def company_year_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every company paired with every fiscal year that has sales.

    Both sides are tiny and bounded (companies of the rate table; fiscal years of the trading
    span), so the pairing is a broadcast nested-loop join of a few dozen rows.  A left join on
    a true condition keeps each company once, with NULL year, when there are no years.
    """
    t = Tables(spark, root)
    companies = t.raw("dimexchangeratedwh").select(company_of("companyid").alias("company")).distinct()
    years = t.raw("factsales").select(fiscal.finyear("date").alias("finyear")).distinct()
    return companies.join(F.broadcast(years), F.lit(True), "left").select("company", "finyear")


def optional_filters(spark: SparkSession, root: str, company: str | None = "UAE",
                     finyear: str | None = "2026-27") -> DataFrame:
    """Sales lines filtered by company and fiscal year, each filter applied only when given.

    A fiscal year becomes a date range on the raw column, so it is pushed into the scan.
    """
    raw = Tables(spark, root).raw("factsales").select("recid", "date", "companyid")
    if finyear is not None:
        fy = fiscal.year_of_label(finyear)
        if fiscal.label_of_year(fy) != finyear:
            return raw.limit(0).select("recid", F.lit(None).cast("string").alias("company"),
                                       F.lit(None).cast("string").alias("finyear"))
        start = dt.date(fy, cfg.FISCAL_START_MONTH, 1)
        raw = raw.filter(F.col("date").between(F.lit(start),
                                               F.lit(fiscal.fiscal_year_end(start))))
    if company is not None:
        raw = raw.filter(company_of("companyid") == company.strip().upper())
    return one_per_recid(raw).select("recid", company_of("companyid").alias("company"),
                                     fiscal.finyear("date").alias("finyear"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FY_SQL = "(CASE WHEN month({d}) >= 2 THEN year({d}) ELSE year({d}) - 1 END)"


def label_sql(d: str) -> str:
    fy = FY_SQL.format(d=d)
    return f"(CAST({fy} AS VARCHAR) || '-' || lpad(CAST(({fy} + 1) % 100 AS VARCHAR), 2, '0'))"


FISCAL_MONTH_CALENDAR_SQL = f"""
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS monthstart FROM factsales)
SELECT monthstart, {label_sql('monthstart')} AS finyear,
       CAST((month(monthstart) + 10) % 12 + 1 AS INTEGER) AS fiscalmonthno,
       upper(strftime(monthstart, '%b')) AS monthshortname,
       CAST(replace({label_sql('monthstart')}, '-', '') ||
            lpad(CAST((month(monthstart) + 10) % 12 + 1 AS VARCHAR), 2, '0') AS INTEGER) AS fiscalyearmonthkey,
       CAST(year(monthstart) * 12 + month(monthstart) - (2026 * 12 + 10) AS INTEGER) AS fiscalmonthposition
FROM m"""

REPORTING_WINDOWS_SQL = """
WITH l AS (SELECT DISTINCT recid, date FROM factsales)
SELECT recid, date, date >= DATE '2026-10-01' AS is_mtd,
       date BETWEEN DATE '2026-08-02' AND DATE '2026-10-31' AS is_l3m,
       date BETWEEN DATE '2026-02-01' AND DATE '2026-10-31' AS is_ytd,
       date > DATE '2025-10-31' AND date <= DATE '2026-10-31' AS is_ltm,
       DATE '2026-09-30' AS prev_month_end
FROM l"""

WEEKEND_FLAG_SQL = """
SELECT DISTINCT date, strftime(date, '%A') AS dayname,
       CAST(CASE WHEN strftime(date, '%A') IN ('Friday', 'Saturday', 'Sunday') THEN 1 ELSE 0 END AS INTEGER) AS isweekend2
FROM factsales"""

COMPANY_YEAR_GRID_SQL = f"""
WITH c AS (SELECT DISTINCT upper(trim(companyid)) AS company FROM dimexchangeratedwh),
     y AS (SELECT DISTINCT {label_sql('date')} AS finyear FROM factsales)
SELECT company, finyear FROM c LEFT JOIN y ON TRUE"""

OPTIONAL_FILTERS_SQL = f"""
SELECT DISTINCT recid, upper(trim(companyid)) AS company, {label_sql('date')} AS finyear
FROM factsales
WHERE upper(trim(companyid)) = 'UAE' AND {label_sql('date')} = '2026-27'"""
