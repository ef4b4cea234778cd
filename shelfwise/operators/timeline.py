"""Time-series building blocks: month-offset pivots and forward date-range sums."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def months_ago_columns(df: DataFrame, keys: list[str], position: str, value: str, months: int,
                       prefix: str, dtype: str | None = None) -> DataFrame:
    """One row per key with ``<prefix>_<k>m_ago`` for k = months .. 0.

    Each column sums ``value`` over rows at position ``-k`` (0 when none); a conditional sum in
    one grouped pass, so the pivot costs a single shuffle of pre-aggregated rows.
    """
    cols = []
    for k in range(months, -1, -1):
        c: Column = F.sum(F.when(F.col(position) == -k, F.col(value)).otherwise(F.lit(0)))
        if dtype:
            c = c.cast(dtype)
        cols.append(c.alias(f"{prefix}_{k}m_ago"))
    return df.groupBy(*keys).agg(*cols)


def forward_range_sum(df: DataFrame, keys: list[str], day: str, days: int,
                      values: dict[str, Column]) -> DataFrame:
    """Add, per row, sums of ``values`` over rows of the same key dated ``day`` .. ``day + days``.

    A range window ordered by the day number: one shuffle on the keys and one sort, with no
    pairing of rows, so a key with many dates costs linear work.
    """
    order = F.datediff(F.col(day), F.lit("1970-01-01"))
    w = Window.partitionBy(*keys).orderBy(order).rangeBetween(0, days)
    return df.withColumns({name: F.sum(expr).over(w) for name, expr in values.items()})


def calendar_frame(spark: SparkSession, first: dt.date, last: dt.date, name: str, values: list[str]) -> DataFrame:
    """A row for each of ``values`` and each day from ``first`` to ``last``, for reports that must show days without data."""
    rows = spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(name))
    return rows.withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last))))
