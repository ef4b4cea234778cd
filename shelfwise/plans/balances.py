"""Month-end stock balances from signed movements, kept so that stock on any date needs one balance and the movements after it.

Balances add up: a late movement changes the balance of its month and of every later one by the same amount.  So a correction builds
balances from the new movements alone, adds them to the stored ones and rewrites only the months from the first new movement on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_AS_OF
from shelfwise.functions import fiscal
from shelfwise.plans import inventory as inv
from shelfwise.session import job_dir, work_dir
from shelfwise.sources import store
from shelfwise.sources.catalog import Tables, company_of, one_per_recid

POSITION = ["company", "locationkey", "productkey", "vendorid", "itemgroupid"]
MEASURES = ["openingqty", "movementqty", "closingqty", "closingcost"]
PARTITION = ["monthkey"]


def balances_of(moves: DataFrame, as_of) -> DataFrame:
    """A row for each position and month, from that of its first movement to that of ``as_of``.

    ``moves`` holds each movement once.  They are summed per month before the running totals, so a position has few rows however often
    it moves.
    """
    last = fiscal.month_start(as_of)
    monthly = moves.filter(F.col("date") < fiscal.ntz(fiscal.as_date(as_of) + dt.timedelta(days=1))).groupBy(
        company_of("companyid").alias("company"), "locationkey", "productkey", F.col("apntprimaryvendorid_it").alias("vendorid"),
        F.col("ltitemgroupid_it").alias("itemgroupid"), F.trunc("date", "month").alias("month")).agg(
        F.coalesce(F.sum("netqty"), F.lit(0)).alias("movementqty"), F.sum("netcost").alias("cost"))
    by = Window.partitionBy(*POSITION).orderBy("month")
    so_far = by.rowsBetween(Window.unboundedPreceding, 0)
    # A month with movements also stands for the quiet months after it.
    until = F.coalesce(F.add_months(F.lead("month").over(by), -1), F.lit(last))
    rows = monthly.withColumns({"closingqty": F.sum("movementqty").over(so_far), "closingcost": F.sum("cost").over(so_far),
                                "_until": until})
    rows = rows.withColumn("_month", F.explode(F.expr("sequence(month, _until, interval 1 month)")))
    moved = F.when(F.col("_month") == F.col("month"), F.col("movementqty")).otherwise(0)
    return _typed(rows.withColumn("movementqty", moved).withColumns({
        "openingqty": F.col("closingqty") - F.col("movementqty"), "monthend": F.last_day("_month")}))


def _typed(rows: DataFrame) -> DataFrame:
    key = (F.year("monthend") * 100 + F.month("monthend")).alias(PARTITION[0])
    return rows.select("monthend", *POSITION, *[F.col(c).cast("decimal(29,4)").alias(c) for c in MEASURES], key)


def write_balances(spark: SparkSession, root: str, path: str, as_of=DEFAULT_AS_OF) -> None:
    """Build the balances of all movements up to ``as_of`` in a new table, noting the latest load that they cover."""
    moves = Tables(spark, root).lines("factinventory")
    _write(spark, path, balances_of(moves, as_of), fiscal.as_date(as_of), moves.agg(F.max("modifieddatetime")).first()[0])


def _write(spark: SparkSession, path: str, rows: DataFrame, as_of: dt.date, loaded) -> None:
    loaded = F.lit(None).cast("timestamp_ntz") if loaded is None else fiscal.ntz(loaded)
    store.write_partitions(spark, rows.withColumns({"asof": F.lit(as_of), "loadedto": loaded}), path, PARTITION)


def correct_balances(spark: SparkSession, root: str, path: str, as_of=DEFAULT_AS_OF) -> None:
    """Add movements loaded since the last run, however old they are, and those of the days and months up to ``as_of``.

    Each rewritten month notes the day and the load that it covers, and the latest month is always rewritten with the others.  So a run
    that stopped midway is finished or repeated without counting a movement twice.
    """
    work_dir(spark)
    store.finish_replacements(spark, path, PARTITION)
    kept = spark.read.parquet(path)
    newest, covered, loaded = kept.agg(F.max("monthend"), F.max("asof"), F.max("loadedto")).first()
    as_of = max(fiscal.as_date(as_of), covered)
    new = F.col("date") >= fiscal.ntz(covered + dt.timedelta(days=1))
    if loaded is not None:
        new = new | (F.col("modifieddatetime") > fiscal.ntz(loaded))
    moves = one_per_recid(Tables(spark, root).raw("factinventory").filter(new)).checkpoint()
    first, latest = moves.agg(F.min(F.last_day("date")), F.max("modifieddatetime")).first()
    if first is None and as_of == covered:
        return
    # At least the latest month is rewritten.
    rows = balances_of(moves, as_of)
    rows = rows.unionByName(kept.filter(F.col("monthend") >= F.lit(min(first or newest, newest))).select(*rows.columns))
    if fiscal.month_start(as_of) > newest:  # positions stay as they are in months that begin
        months = F.sequence(F.lit(newest + dt.timedelta(days=1)), F.lit(fiscal.month_start(as_of)), F.expr("interval 1 month"))
        later = kept.filter(F.col("monthend") == F.lit(newest)).withColumn("monthend", F.explode(months)).withColumns({
            "monthend": F.last_day("monthend"), "openingqty": F.col("closingqty"), "movementqty": F.lit(0)})
        rows = rows.unionByName(_typed(later))
    total = [F.sum(c).alias(c) for c in MEASURES]
    latest = max((x for x in (latest, loaded) if x is not None), default=None)
    _write(spark, path, _typed(rows.groupBy("monthend", *POSITION).agg(*total)), as_of, latest)


def opening_before(spark: SparkSession, path: str, cutoff) -> tuple[dt.date, DataFrame] | None:
    """The last stored month end up to ``cutoff`` and its positions under the names of movements, or None."""
    rows = spark.read.parquet(path)
    day = rows.filter(F.col("monthend") <= F.lit(fiscal.as_date(cutoff))).agg(F.max("monthend")).first()[0]
    if day is None:
        return None
    held = rows.filter((F.col(PARTITION[0]) == day.year * 100 + day.month))
    return day, held.select("company", "locationkey", "productkey", F.col("vendorid").alias("apntprimaryvendorid_it"),
                            F.col("itemgroupid").alias("ltitemgroupid_it"),  # narrow enough for exact products with a rate
                            *[F.col(c).cast("decimal(24,4)").alias(name) for c, name in (("closingqty", "netqty"), ("closingcost", "netcost"))])


def stock_from_balances(spark: SparkSession, root: str, path: str, cutoff="2026-09-30") -> DataFrame:
    """Stock at the end of the cutoff day from one stored balance and the movements after it."""
    return inv.stock_as_of_of(Tables(spark, root), cutoff, opening_before(spark, path, cutoff))


def stock_balance_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Month-end balances of every stock position, stored by month."""
    path = out or job_dir(spark, "stock_balances")
    write_balances(spark, root, path, as_of)
    return spark.read.parquet(path).select("monthend", *POSITION, *MEASURES)


# ---------------------------------------------------------------- reference SQL (DuckDB)

STOCK_BALANCE_HISTORY_SQL = """
WITH m AS (SELECT upper(trim(companyid)) AS company, locationkey, productkey, apntprimaryvendorid_it AS vendorid,
                  ltitemgroupid_it AS itemgroupid, date_trunc('month', date) AS month, netqty, netcost
           FROM (SELECT * FROM factinventory QUALIFY row_number() OVER (PARTITION BY recid) = 1)
           WHERE date < TIMESTAMP '2026-11-01'),
p AS (SELECT company, locationkey, productkey, vendorid, itemgroupid, min(month) AS first FROM m GROUP BY ALL),
k AS (SELECT p.*, g.d AS month FROM p, generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-10-01', INTERVAL 1 MONTH) g(d)
      WHERE g.d >= p.first),
s AS (SELECT company, locationkey, productkey, vendorid, itemgroupid, month, sum(netqty) AS q, sum(netcost) AS c FROM m GROUP BY ALL),
j AS (SELECT k.*, coalesce(s.q, 0) AS q, s.c FROM k LEFT JOIN s ON k.month = s.month
        AND k.company IS NOT DISTINCT FROM s.company AND k.locationkey IS NOT DISTINCT FROM s.locationkey
        AND k.productkey IS NOT DISTINCT FROM s.productkey AND k.vendorid IS NOT DISTINCT FROM s.vendorid
        AND k.itemgroupid IS NOT DISTINCT FROM s.itemgroupid),
r AS (SELECT *, sum(q) OVER w AS closing, sum(c) OVER w AS cost FROM j
      WINDOW w AS (PARTITION BY company, locationkey, productkey, vendorid, itemgroupid ORDER BY month))
SELECT CAST(last_day(month) AS DATE) AS monthend, company, locationkey, productkey, vendorid, itemgroupid,
       CAST(closing - q AS DECIMAL(29,4)) AS openingqty, CAST(q AS DECIMAL(29,4)) AS movementqty,
       CAST(closing AS DECIMAL(29,4)) AS closingqty, CAST(cost AS DECIMAL(29,4)) AS closingcost
FROM r"""
