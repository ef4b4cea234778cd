"""Stored facts, balances and models against the jobs that go back to the raw tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import balances, forecast, inventory, planning, reportfact, rtv, sales, salesfact
from shelfwise.sources import catalog
from shelfwise.sources.catalog import Tables
from shelfwise.sources.store import VersionedTable


def with_tables(root, folder, **changed):
    """A folder with the tables of ``root``, some of them replaced."""
    for name in os.listdir(root):
        if name.removesuffix(".parquet") not in changed:
            os.symlink(os.path.join(root, name), os.path.join(folder, name))
    for name, rows in changed.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def same(one, other):
    assert one.columns == other.columns
    assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0
    assert one.count() > 0


@pytest.fixture(scope="module")
def fact(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("fact"))
    reportfact.reporting_sales_fact(spark, sf0001, out=path)
    return path


def test_reports_give_the_same_rows_from_the_stored_fact(spark, sf0001, fact):
    by = ("company", "level", "vendorgroup", "vendorid", "subclass", "warehouseid")
    same(sales.margin_summary(spark, sf0001, by=by, fact=fact), sales.margin_summary(spark, sf0001, by=by))
    same(planning.sales_stock_ledger(spark, sf0001, fact=fact), planning.sales_stock_ledger(spark, sf0001))
    same(sales.margin_breakdowns(spark, sf0001, fact=fact), sales.margin_breakdowns(spark, sf0001))


def test_the_stored_fact_is_read_by_month(spark, sf0001, fact):
    read = reportfact.stored_lines(spark, fact, "2026-09-10", "2026-09-20")
    assert {f.split("fiscalyearmonthkey=")[1][:8] for f in read.select("recid").inputFiles()} >= {"20262708"}
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fiscalyearmonthkey" in plan
    assert {r["month"] for r in read.select("month").distinct().collect()} <= {"SEP"}


def test_breakdowns_equal_separate_reports_from_one_scan(spark, sf0001):
    found = sales.margin_breakdowns(spark, sf0001)
    assert found._jdf.queryExecution().sparkPlan().toString().count("factsales.parquet") == 1
    measures = ["sales_usd", "cost_usd", "claim_usd", "margin_usd"]
    same(found.where("breakdown = 'level'").select("level", *measures), sales.margin_summary(spark, sf0001, by=("level",)))
    lines = found.groupBy("breakdown").agg(F.sum("lines")).collect()
    assert len(lines) == 4 and len({n for _, n in lines}) == 1
    one = inventory.stock_report_breakdowns(spark, sf0001, month="SEP").where("breakdown = 'vendor'")
    other = inventory.stock_report_summary(spark, sf0001)
    total = lambda df: df.agg(*[F.sum(c).cast("decimal(29,4)") for c in ("qtystkend", "stkstart_usd", "stkend_usd", "stkend")]).first()
    assert total(one) == total(other)


@pytest.mark.parametrize("day", ["2026-10-01", "2026-10-17"])
def test_each_day_of_the_trend_equals_that_days_report(spark, sf001, scratch_dir, day):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    then = with_tables(
        sf001, scratch_dir, factsales=read("factsales").where(F.col("date") <= day), factpurchase=read("factpurchase").where(F.col("date") <= day),
        factpurchaseorder=read("factpurchaseorder").where(F.col("podate") <= day),
        fact_inventory_with_provision_aging=read("fact_inventory_daily").where(F.col("snapshotdate") == day))
    report = rtv.rtv_recommendation_report(spark, then, as_of=day)
    same(rtv.rtv_exposure_trend(spark, sf001).where(F.col("snapshotdate") == day).drop("snapshotdate"), report)


def test_late_movements_correct_their_month_and_all_later_ones(spark, sf001, scratch_dir):
    moves = spark.read.parquet(f"{sf001}/factinventory.parquet")
    known = F.col("modifieddatetime") < F.lit("2026-07-05").cast("timestamp_ntz")
    assert moves.where(~known & (F.col("date") < "2026-07-01")).count() > 0
    os.mkdir(f"{scratch_dir}/then")
    then = with_tables(sf001, f"{scratch_dir}/then", factinventory=moves.where(known))
    path = f"{scratch_dir}/balances"
    balances.write_balances(spark, then, path, "2026-06-30")
    for _ in range(2):  # a repeated run adds nothing
        balances.correct_balances(spark, sf001, path, "2026-10-31")
        columns = ["monthend", *balances.POSITION, *balances.MEASURES]
        same(spark.read.parquet(path).select(*columns), balances.stock_balance_history(spark, sf001))
    for cutoff in ("2026-09-30", "2026-10-11", "2024-01-01"):
        one, other = balances.stock_from_balances(spark, sf001, path, cutoff), inventory.stock_as_of(spark, sf001, cutoff)
        assert sorted(map(str, one.collect())) == sorted(map(str, other.collect()))


def test_a_version_with_another_number_of_rows_is_refused(spark, scratch_dir):
    table = VersionedTable(spark, scratch_dir)
    table.commit(spark.range(5))
    with pytest.raises(ValueError, match="4 rows instead of 5"):
        table.commit(spark.range(4), rows=5)
    assert table.read().count() == 5
    assert table.commit(spark.range(1, 6), rows=5).agg(F.max("id")).first()[0] == 5


def test_the_forecast_beats_last_years_weekdays_and_ignores_later_sales(spark, sf0001, scratch_dir):
    found = forecast.store_sales_forecast(spark, sf0001, out=f"{scratch_dir}/now")
    errors = VersionedTable(spark, f"{scratch_dir}/now/backtest").read().first()
    assert errors["sales_error"] < errors["sales_standin_error"] and errors["margin_error"] < errors["margin_standin_error"]
    os.mkdir(f"{scratch_dir}/root")
    lines = spark.read.parquet(f"{sf0001}/factsales.parquet").where(F.col("date") < dt.date(2026, 9, 1))
    cut = with_tables(sf0001, f"{scratch_dir}/root", factsales=lines)
    same(found, forecast.store_sales_forecast(spark, cut))
    assert found.where("forecastsales_usd IS NULL OR forecastmargin_usd IS NULL").count() == 0
    assert found.groupBy("warehouseid").count().where("count <> 61").count() == 0


def test_lines_are_dealt_by_month_before_their_amounts_are_added(spark, sf0001, capsys):
    reportfact.report_rows(Tables(spark, sf0001)).select("recid", "sales_usd", reportfact.PARTITION[0]).explain()
    plan = capsys.readouterr().out.splitlines()
    line = lambda text: next(i for i, row in enumerate(plan) if text in row)
    assert line("AS sales_usd") < line("REBALANCE_PARTITIONS_BY_COL")  # plans print the last step first


def test_large_tables_are_dealt_to_more_partitions(spark, sf0001, monkeypatch, capsys):
    monkeypatch.setattr(catalog, "PARTITION_BYTES", 1000)
    wanted = -(-os.path.getsize(f"{sf0001}/factsales.parquet") // 1000)
    planning.ledger_of(Tables(spark, sf0001)).explain()
    # once to remove reloaded copies, once to add up the measures
    assert capsys.readouterr().out.count(f", {wanted}), REPARTITION_BY_NUM") == 2
