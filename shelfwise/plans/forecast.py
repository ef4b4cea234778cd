"""A daily forecast of core sales and margin per store, trained on stored sales and tested on later ones.

The model is a product: what a store took on an average day of the last 52 weeks, the weekday's and the month's share of sales in those
weeks, and the growth over the 52 weeks before.  All of it comes from one pass of grouped sums over daily totals.  Single lines say
little about a store's next month, so stores differ only in their level.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_AS_OF
from shelfwise.functions import fiscal
from shelfwise.operators.breakdowns import break_down
from shelfwise.plans import reportfact
from shelfwise.plans.sales import daily_forecast
from shelfwise.session import job_dir
from shelfwise.sources.catalog import Tables
from shelfwise.sources.store import VersionedTable

#: Days that the model learns from, and the same number before them for the growth.
WINDOW_DAYS = 364
#: Growth beyond these bounds is not carried on.
GROWTH = (0.5, 2.0)


def daily_store_sales(t: Tables, from_date=None, to_date=None, fact: str | None = None) -> DataFrame:
    """Core sales and margin in USD per day and store."""
    lines = reportfact.sales_lines(t, from_date, to_date, fact=fact).filter(
        (F.col("level") == "L-1") & F.col("sales_usd").isNotNull() & F.col("warehouseid").isNotNull())
    return lines.groupBy("date", "warehouseid").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,10)").alias(c) for c in ("sales_usd", "margin_usd")])


def train(daily: DataFrame, first_day: dt.date) -> DataFrame:
    """The model for days from ``first_day`` on, as sums over earlier days.

    One row for each store, weekday and month, and one for all sales (``breakdown`` tells them apart), with sales and margin of the last
    52 weeks and sales of the 52 weeks before.
    """
    day, start = F.col("date"), first_day - dt.timedelta(days=WINDOW_DAYS)
    recent = (day >= F.lit(start)) & (day < F.lit(first_day))
    before = (day >= F.lit(start - dt.timedelta(days=WINDOW_DAYS))) & (day < F.lit(start))
    part = lambda test, c: F.coalesce(F.sum(F.when(test, F.col(c))), F.lit(0)).cast("double")
    rows = daily.filter(day < F.lit(first_day)).withColumns({"weekday": F.dayofweek("date"), "month": F.month("date")})
    return break_down(rows, {"store": ["warehouseid"], "weekday": ["weekday"], "month": ["month"], "all": []}, {
        "sales_usd": part(recent, "sales_usd"), "margin_usd": part(recent, "margin_usd"), "earlier_usd": part(before, "sales_usd")})


def forecast(model: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Expected sales and margin for each day and each store of the model."""
    factors = model.filter("breakdown <> 'store'").collect()  # at most 7 weekdays, 12 months and the total
    whole = next((r for r in factors if r["breakdown"] == "all"), None)
    total, earlier = (whole["sales_usd"], whole["earlier_usd"]) if whole else (0.0, 0.0)
    window = [first_day - dt.timedelta(days=k + 1) for k in range(WINDOW_DAYS)]

    def share(part: str, column: Column, number) -> Column:
        """The average day of each weekday or month against the average day of all."""
        out = F.lit(1.0)
        for r in factors:
            days = sum(number(d) == r[part] for d in window)
            if r["breakdown"] == part and total > 0 and days:
                out = F.when(column == r[part], r["sales_usd"] / days / (total / WINDOW_DAYS)).otherwise(out)
        return out

    growth = min(max(total / earlier, GROWTH[0]), GROWTH[1]) if total > 0 and earlier > 0 else 1.0
    factor = (share("weekday", F.dayofweek("date"), lambda d: d.isoweekday() % 7 + 1) * share("month", F.month("date"), lambda d: d.month)
              * growth / WINDOW_DAYS)
    return (model.filter("breakdown = 'store'").withColumn("date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
            .select("date", "warehouseid", (F.col("sales_usd") * factor).alias("forecastsales_usd"),
                    (F.col("margin_usd") * factor).alias("forecastmargin_usd")))


def backtest(expected: DataFrame, actual: DataFrame, stand_in: DataFrame) -> DataFrame:
    """Root mean square errors of the forecast and of a stand-in with the same columns, over all rows of the forecast.

    Days without sales, or without a stand-in, count as 0.
    """
    keys, measures = ["date", "warehouseid"], ["sales", "margin"]
    other = stand_in.groupBy(*keys).agg(*[F.sum(f"forecast{m}_usd").cast("double").alias(f"_{m}") for m in measures])
    both = expected.join(actual, keys, "left").join(other, keys, "left")
    error = lambda c, m: F.sqrt(F.avg(F.pow(F.coalesce(c, F.lit(0.0)) - F.coalesce(F.col(f"{m}_usd").cast("double"), F.lit(0.0)), F.lit(2))))
    return both.agg(*[error(F.col(c.format(m)), m).alias(f"{m}_{name}") for m in measures
                      for name, c in (("error", "forecast{}_usd"), ("standin_error", "_{}"))])


def store_sales_forecast(spark: SparkSession, root: str, first_day="2026-09-01", last_day=DEFAULT_AS_OF, out: str | None = None,
                         fact: str | None = None) -> DataFrame:
    """Forecast core sales and margin per day and store from the sales before ``first_day``.

    The model and its errors beside those of last year's same weekdays are stored as new versions of ``model`` and ``backtest`` under ``out``.
    """
    t, first, last = Tables(spark, root), fiscal.as_date(first_day), fiscal.as_date(last_day)
    out = out or job_dir(spark, "store_sales_forecast")
    before = daily_store_sales(t, to_date=first - dt.timedelta(days=1), fact=fact)
    model = VersionedTable(spark, f"{out}/model").commit(train(before, first))
    expected = forecast(model, first, last)
    VersionedTable(spark, f"{out}/backtest").commit(
        backtest(expected, daily_store_sales(t, first, last, fact), daily_forecast(t, first, last)))
    return expected
