"""Like-for-like marking: turn store events into date intervals and test each line against them.

The event table is bounded (one row per store event), so its intervals are gathered into one
small array per store and broadcast; each sales line then needs a single hash lookup and an
array scan.  A store with several events never duplicates a line, because the test is an
``exists`` over the store's intervals rather than a join per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import fiscal


def event_intervals(events: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One row per store and closed date interval that marks sales as not like-for-like.

    TY is the fiscal year of ``as_of`` and LY the one before.  Shifts by a year use
    ``add_months`` (29 February clamps to the 28th); an interval with a NULL bound marks nothing.
    """
    ty_start = fiscal.fiscal_year_start(as_of)
    ty_end = fiscal.fiscal_year_end(as_of)
    ly_start = fiscal.add_months(ty_start, -12)
    ly_end = ty_start - dt.timedelta(days=1)
    s, e = F.col("startdate"), F.col("enddate")
    plus1, minus1 = F.add_months(s, 12), F.add_months(s, -12)
    lit = F.lit
    typ, per = F.col("type"), F.col("typeperiod")
    everything = F.struct(lit(ly_start).alias("lo"), lit(ty_end).alias("hi"))

    def iv(lo: Column, hi: Column) -> Column:
        return F.struct(lo.alias("lo"), hi.alias("hi"))

    spans = (
        F.when((typ == "new") & (per == "TY"), F.array(everything))
        .when((typ == "new") & (per == "LY"),
              F.array(iv(lit(ty_start), plus1), iv(lit(ly_start), s)))
        .when((typ == "Reno") & (per == "TY"),
              F.array(iv(s, e), iv(minus1, F.add_months(e, -12))))
        .when((typ == "Reno") & (per == "LY"),
              F.array(iv(s, e), iv(plus1, F.add_months(e, 12))))
        .when((typ == "Closure") & (per == "LY"), F.array(everything))
        .when((typ == "Closure") & (per == "TY"),
              F.array(iv(s, lit(ty_end)), iv(minus1, lit(ly_end))))
        .when(typ == "tempstore", F.array(everything))
    )
    return (
        events.select(F.trim("storecode").alias("warehouseid"), F.explode_outer(spans).alias("iv"))
        .filter(F.col("iv.lo").isNotNull() & F.col("iv.hi").isNotNull())
        .select("warehouseid", F.col("iv.lo").alias("lo"), F.col("iv.hi").alias("hi"))
    )


def intervals_by_store(events: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The intervals gathered into one array per store (a small, bounded table)."""
    return (event_intervals(events, as_of)
            .groupBy("warehouseid")
            .agg(F.collect_list(F.struct("lo", "hi")).alias("_lfl_spans"))
            .withColumnRenamed("warehouseid", "_lfl_wh"))


def with_lfl_flag(lines: DataFrame, events: DataFrame, as_of: str | dt.date,
                  date_col: str = "date", warehouse_col: str = "warehouseid",
                  name: str = "islfl", outside: Column | None = None) -> DataFrame:
    """Add ``islfl``: 'Non LFL' when an interval of the line's store holds its date, else 'LFL'.

    Lines outside TY and LY get ``outside`` (default the empty string).
    """
    ty_start = fiscal.fiscal_year_start(as_of)
    ty_end = fiscal.fiscal_year_end(as_of)
    ly_start = fiscal.add_months(ty_start, -12)
    spans = F.broadcast(intervals_by_store(events, as_of))
    joined = lines.join(spans, lines[warehouse_col] == spans["_lfl_wh"], "left")
    d = F.col(date_col)
    marked = F.coalesce(
        F.exists("_lfl_spans", lambda x: (d >= x["lo"]) & (d <= x["hi"])), F.lit(False))
    in_scope = (d >= F.lit(ly_start)) & (d <= F.lit(ty_end))
    flag = F.when(in_scope, F.when(marked, "Non LFL").otherwise("LFL")) \
        .otherwise(outside if outside is not None else F.lit(""))
    return joined.withColumn(name, flag).drop("_lfl_wh", "_lfl_spans")
