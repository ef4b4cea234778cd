"""Physical plans: no Python in the plans, no pairing joins, filters in the scans, checked broadcasts."""

from __future__ import annotations

import pytest

from shelfwise.plans import calendar, dims, inventory, planning, quality, rtv, sales
from shelfwise.sources import catalog

READ_ONLY_JOBS = {
    "fiscal_month_calendar": calendar.fiscal_month_calendar, "reporting_windows": calendar.reporting_windows,
    "star_enrich": dims.star_enrich, "sales_level": dims.sales_level, "lfl_flag": dims.lfl_flag,
    "base_sales_ex_vat": dims.base_sales_ex_vat, "provision_category": dims.provision_category,
    "inventory_kpis": rtv.inventory_kpis, "rtv_stock_labels": rtv.rtv_stock_labels,
    "store_inventory_kpis": rtv.store_inventory_kpis,
    "repurchase_after_return": inventory.repurchase_after_return,
    "fifo_layer_aging": inventory.fifo_layer_aging, "stock_as_of": inventory.stock_as_of,
    "sop_stock_history": planning.sop_stock_history, "sop_sales_history": planning.sop_sales_history,
    "sales_stock_summary": planning.sales_stock_summary, "reconcile_sales": quality.reconcile_sales,
    "reconcile_inventory": quality.reconcile_inventory, "daily_volume_check": quality.daily_volume_check,
    "transaction_count_approx": quality.transaction_count_approx, "promo_summary": sales.promo_summary,
    "margin_summary": sales.margin_summary, "forecast_vs_actual": sales.forecast_vs_actual,
    "top_k_rows": sales.top_k_rows,
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS))
def test_plan_has_no_python_and_no_pairing_join(spark, sf0001, name):
    plan = physical_plan(READ_ONLY_JOBS[name](spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_only_the_report_grid_pairs_rows(spark, sf0001):
    plan = physical_plan(calendar.company_year_grid(spark, sf0001))
    assert "BroadcastNestedLoopJoin" in plan


@pytest.mark.parametrize("job", [inventory.trailing_sales, quality.daily_volume_check,
                                 sales.margin_summary, inventory.repurchase_after_return])
def test_date_bounds_reach_the_scan(spark, sf0001, job):
    import re

    plan = physical_plan(job(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,", plan), plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = physical_plan(dims.sales_level(spark, sf0001))
    scan = [line for line in plan.splitlines() if "factsales" in line and "ReadSchema" in line][0]
    read = scan.split("ReadSchema: struct<")[1].split(">")[0]
    assert set(c.split(":")[0] for c in read.split(",")) == {"recid", "companyid", "locationkey",
                                                               "productkey"}


def test_dimension_over_its_bound_is_not_forced_to_broadcast(spark, sf0001, monkeypatch):
    monkeypatch.setitem(catalog.BOUNDED_DIMENSIONS, "dimstore", 10)
    monkeypatch.setattr(catalog, "_WITHIN_BOUND", {})
    over = catalog.Tables(spark, sf0001).dim("dimstore")
    assert "ResolvedHint" not in over._jdf.queryExecution().analyzed().toString()
    monkeypatch.setattr(catalog, "_WITHIN_BOUND", {})
    monkeypatch.setitem(catalog.BOUNDED_DIMENSIONS, "dimstore", 200_000)
    within = catalog.Tables(spark, sf0001).dim("dimstore")
    assert "broadcast" in within._jdf.queryExecution().analyzed().toString().lower()
