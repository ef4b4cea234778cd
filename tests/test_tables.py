"""Table builds and maintenance: reruns, repeated runs and conservation of rows and totals."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfwise.plans import planning, quality, rtv
from shelfwise.sources.catalog import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rtv_labels_partition_owned_stock(spark, sf001):
    labels = rtv.rtv_stock_labels(spark, sf001)
    t = Tables(spark, sf001)
    stock = t.raw("fact_inventory_with_provision_aging").withColumn("c", F.upper(F.trim("company")))
    owned = t.raw("dimproduct").filter(F.col("vendorgroup").isin("I", "N")
                                       & (F.upper("hir1") != "SERVICES")) \
        .select(F.col("productkey").alias("k"), F.upper(F.trim("companyid")).alias("pc"))
    owned_stock = stock.join(owned, (stock.productkey == owned.k) & (stock.c == owned.pc), "left_semi")
    assert labels.count() == owned_stock.count()
    total = labels.agg(F.sum("total_stk_usd")).first()[0]
    assert total == owned_stock.agg(F.sum("total_stk_usd")).first()[0]
    report = rtv.rtv_recommendation_report(spark, sf001)
    assert report.agg(F.sum("total_stk")).first()[0] == total


def test_basket_sketch_within_tolerance(spark, sf001):
    from shelfwise.functions import fiscal

    est = quality.transaction_count_approx(spark, sf001)
    exact = Tables(spark, sf001).raw("factsales").groupBy(
        F.upper(F.trim("companyid")).alias("company"), fiscal.finyear("date").alias("finyear"),
        fiscal.month_short_name("date").alias("month")).agg(
        F.countDistinct("transactionid").alias("n"))
    pairs = est.join(exact, ["company", "finyear", "month"], "full").collect()
    assert len(pairs) == est.count() == exact.count()
    errors = [abs(r.baskets_est - r.n) / r.n for r in pairs]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_planning_extract_keeps_null_histories(spark, sf0001, scratch_dir):
    out = planning.sop_base_extract(spark, sf0001, out=f"{scratch_dir}/sop")
    assert out.filter(F.col("company").isin("JOR", "EGP", "KWT")).count() == 0
    no_sales = out.filter(F.col("qtysold_0m_ago").isNull())
    assert no_sales.filter(F.col("qtysold_1m_ago").isNotNull()).count() == 0
    assert out.filter(F.col("qtyoh_6m_ago") != 0).count() == 0
    assert spark.table("sop_base_extract").count() == out.count()
