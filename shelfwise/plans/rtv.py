"""Return-to-vendor decisions: per-product KPIs, the two decision versions, stock labels and the
exposure reports.

Every component is an aggregate keyed by (company, productkey), a table that grows with the
product range rather than with the sales volume; the KPI frame joins them to the stock on
hand in one chain of left joins that shares the components' hash partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import config as cfg
from shelfwise.functions import codes, fiscal, money
from shelfwise.operators import enrich
from shelfwise.plans import inventory as inv
from shelfwise.session import job_dir
from shelfwise.sources.store import VersionedTable
from shelfwise.sources.catalog import Tables, company_of, one_per_recid

KEY = inv.KEY
KPI_COLUMNS = ["month", "company", "productkey", "ohqty", "stock_usd", "prov_usd", "l3m_qty",
               "ytd_qty", "l3m_receipts", "open_po_qty", "frd", "lrd", "lifecycle", "returnstatus",
               "sell_through", "avg_weekly_sales", "woc"]


def kpis_of(t: Tables, as_of=cfg.DEFAULT_AS_OF, excluded=cfg.NON_SELLABLE_STORE_TYPES) -> DataFrame:
    """Per stocked product: stock, trailing and year-to-date sales, receipts, open orders,
    receipt dates, sell-through, average weekly sales and weeks of cover."""
    a = fiscal.as_date(as_of)
    fs = fiscal.fiscal_year_start(a)
    store = t.dim("dimstore")
    stock = t.raw(inv.SNAPSHOT)
    sales = t.raw("factsales")
    purchases = t.raw("factpurchase")
    base = inv.stock_on_hand_of(stock, excluded)
    parts = [
        inv.sales_windows_of(sales, store, a, excluded=excluded),
        inv.trailing_receipts_of(purchases, store, a, excluded=excluded),
        inv.first_receipts(purchases),
        inv.open_orders_of(t.raw("factpurchaseorder"), store, a, excluded=excluded)
        .select(*KEY, F.col("remainpurchphysical").alias("open_po_qty")),
        stock.groupBy(company_of("company").alias("company"), "productkey")
        .agg(F.max("lrdentity").alias("lrd")),
        t.raw("dimproduct").select(company_of("companyid").alias("company"), "productkey",
                                   F.col("productlifecyclestateid").alias("lifecycle"),
                                   "returnstatus"),
    ]
    df = base
    for part in parts:
        df = df.join(part, KEY, "left")
    return with_cover(df, F.lit(a), F.lit(fs)).select(*KPI_COLUMNS)


def with_cover(df: DataFrame, day: Column, year_start: Column) -> DataFrame:
    """Add sell-through, average weekly sales and weeks of cover on ``day``, whose fiscal year began on ``year_start``."""
    frd = F.col("frd")
    weeks = F.when(frd.isNotNull(), F.datediff(day, F.when(frd >= year_start, frd).otherwise(year_start)) / 7.0)
    w = F.when(frd < year_start, F.round(weeks, 0)).otherwise(weeks)
    return df.withColumns({
        "open_po_qty": F.coalesce("open_po_qty", F.lit(0)).cast("decimal(29,4)"),
        "sell_through": money.safe_ratio("l3m_qty", F.col("ohqty") + F.col("l3m_qty")),
        "avg_weekly_sales": money.safe_ratio("ytd_qty", weeks),
        "woc": money.safe_ratio("ohqty", money.safe_ratio("ytd_qty", w)),
    })


def inventory_kpis(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Sell-through, weekly sales and weeks of cover per stocked product."""
    return kpis_of(Tables(spark, root), as_of)


def _eligible(as_of: dt.date | Column, with_return_status: bool) -> Column:
    cond = ((F.col("lifecycle") != "3")
            & (F.datediff(F.lit(as_of), F.col("lrd")) >= cfg.RTV_MIN_DAYS_SINCE_RECEIPT)
            & (F.col("prov_usd") != 0) & (F.col("open_po_qty") == 0)
            & ((F.col("ohqty") >= cfg.RTV_MIN_UNITS) | (F.col("stock_usd") >= cfg.RTV_MIN_STOCK_USD)))
    if with_return_status:
        cond = cond & (F.col("returnstatus") == 1)
    return codes.is_true(cond)


def eligibility_of(t: Tables, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """First version: YES or NO per stocked product, with the first version's store rule."""
    a = fiscal.as_date(as_of)
    kpis = kpis_of(t, a, cfg.NON_SELLABLE_STORE_TYPES_V1)
    return kpis.withColumn("eligible", F.when(_eligible(a, False), "YES").otherwise("NO"))


def rtv_eligibility(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """First version of the return-to-vendor decision per stocked product."""
    return eligibility_of(Tables(spark, root), as_of).select("month", "company", "productkey",
                                                            "eligible")


def recommendation_of(t: Tables, as_of=cfg.DEFAULT_AS_OF, tiers=cfg.RTV_WOC_TIERS) -> DataFrame:
    """Second version: eligibility tiered by weeks of cover into no action, promotion or return."""
    a = fiscal.as_date(as_of)
    return recommend(kpis_of(t, a), a, tiers)


def recommend(kpis: DataFrame, day: dt.date | Column, tiers=cfg.RTV_WOC_TIERS) -> DataFrame:
    """Add the recommendation for ``day`` to the KPI rows."""
    low, high = tiers
    ok = _eligible(day, True)
    woc = F.col("woc")
    rec = (F.when(ok & codes.is_true(woc <= low), "Yes - no action")
           .when(ok & codes.is_true(woc <= high), "Yes - for Promo")
           .when(ok & codes.is_true(woc > high), "Yes - for Rtv")
           .otherwise("NO"))
    return kpis.withColumn("recommendation", rec)


def rtv_recommendation(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF,
                       tiers=cfg.RTV_WOC_TIERS) -> DataFrame:
    """Second version of the return-to-vendor decision per stocked product."""
    return recommendation_of(Tables(spark, root), as_of, tiers).select(
        "month", "company", "productkey", "woc", "recommendation")


LABEL_COLUMNS = ["company", "warehouseid", "productkey", "stockbracket", "label", "total_stk_usd",
                 "total_prov_usd"]


def labelled_stock(t: Tables, decisions: DataFrame, decision_col: str, labels: dict[str, str],
                   as_of) -> DataFrame:
    """Owned, non-service stock rows (every store type) with their return-to-vendor reason.

    ``decisions`` holds one row per (month, company, productkey) with ``lrd`` and the decision;
    ``labels`` maps decision values to the recommended labels.  The first rule that matches wins.
    """
    return label_stock(t.raw(inv.SNAPSHOT), t.raw("dimproduct"), decisions, decision_col, labels,
                       fiscal.as_date(as_of)).select(*LABEL_COLUMNS)


def label_stock(stock: DataFrame, product: DataFrame, decisions: DataFrame, decision_col: str, labels: dict[str, str],
                day: dt.date | Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """Owned, non-service rows of ``stock`` with their label on ``day``; ``keys`` are further columns that decisions are made by."""
    stock = stock.withColumn("company", company_of("company")) \
        .withColumn("_month", F.upper("month"))
    owned = product.filter(F.col("vendorgroup").isin(*cfg.OWNED_VENDOR_GROUPS)
                                       & codes.not_in(F.upper("hir1"), ["SERVICES"]))
    owned = owned.select(F.col("productkey").alias("_p_key"),
                         company_of("companyid").alias("_p_company"))
    stock = stock.join(owned, (stock.productkey == owned._p_key)
                       & (stock.company == owned._p_company), "left_semi")
    dec = decisions.select(*keys, F.col("month").alias("_month"), "company", "productkey",
                           F.col("lrd").alias("_lrd"), F.col(decision_col).alias("_decision"))
    stock = stock.join(dec, [*keys, "_month", "company", "productkey"], "left")
    st = F.col("storetype")
    label = (F.when(codes.is_true((F.col("popgradeno") == "3") & (st == "Demo")), "1-NR Demo")
             .when(codes.is_true(st == "Defective"), "2-NR Defective")
             .when(codes.is_true(st == "InterCompany"), "3-NR Intercompany")
             .when(codes.is_true(F.datediff(F.lit(day), F.col("_lrd")) <= cfg.RTV_MIN_DAYS_SINCE_RECEIPT),
                   "4-NR Newness"))
    for value, name in labels.items():
        label = label.when(codes.is_true(F.col("_decision") == value), name)
    label = label.otherwise("6-NR Others")
    return stock.withColumn("label", label)


V2_LABELS = {"Yes - no action": "5.1-Recommended, No action",
             "Yes - for Promo": "5.2-Recommended, Promotion",
             "Yes - for Rtv": "5.3-Recommended, RTV"}
V1_LABELS = {"YES": "5-Recommended"}


def rtv_stock_labels(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Every owned, non-service current stock row with its return-to-vendor reason."""
    t = Tables(spark, root)
    return labelled_stock(t, recommendation_of(t, as_of), "recommendation", V2_LABELS, as_of)


def exposure(labelled: DataFrame, *keys: str) -> DataFrame:
    """USD stock and provision per company and label, and by further ``keys``."""
    return labelled.groupBy(*keys, "company", "label").agg(
        F.sum("total_stk_usd").alias("total_stk"), F.sum("total_prov_usd").alias("total_prov"))


def rtv_recommendation_report(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF,
                              out: str | None = None) -> DataFrame:
    """The daily return-to-vendor report.

    Writes the per-product recommendation table and the labelled stock rows under ``out``
    (default: a fresh folder under the session's work folder) as new versions of those tables,
    then summarises the stored labels, so the report and its detail tables always agree.
    """
    t = Tables(spark, root)
    out = out or job_dir(spark, "rtv_recommendation")
    stored = VersionedTable(spark, f"{out}/recommendation").commit(recommendation_of(t, as_of))
    labelled = labelled_stock(t, stored, "recommendation", V2_LABELS, as_of)
    return exposure(VersionedTable(spark, f"{out}/stock_labels").commit(labelled))


def rtv_eligibility_v1_report(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """First-version exposure: USD stock and provision of owned stock per company and label."""
    t = Tables(spark, root)
    return exposure(labelled_stock(t, eligibility_of(t, as_of), "eligible", V1_LABELS, as_of))


def daily_kpis_of(t: Tables, stock: DataFrame, excluded=cfg.NON_SELLABLE_STORE_TYPES) -> DataFrame:
    """The KPIs behind the recommendation for every day of ``stock``, a table of daily snapshots, in one pass over all facts.

    Sales and open orders are summed per product and day first.  Every snapshot day then stands on its product's timeline and
    looks back over it by range windows, so the work doesn't grow with the number of days times the sales, and no day sees
    another one's snapshot or what happened later.
    """
    first, last = stock.agg(F.min("snapshotdate"), F.max("snapshotdate")).first()
    first, last = first or fiscal.as_date(cfg.DEFAULT_AS_OF), last or fiscal.as_date(cfg.DEFAULT_AS_OF)
    since = min(first - dt.timedelta(days=cfg.TRAILING_DAYS), fiscal.fiscal_year_start(first))
    store, sellable = t.dim("dimstore"), codes.not_in("storetype", excluded)
    sales = t.raw("factsales").filter(F.col("date").between(F.lit(since), F.lit(last)))
    sold = one_per_recid(enrich.in_sellable_stores(sales, store, excluded)).groupBy(
        company_of("companyid").alias("company"), "productkey", F.col("date").alias("day")).agg(F.sum("qty").alias("sold"))
    orders = inv.open_order_lines(t.raw("factpurchaseorder"), store, first, excluded=excluded).filter(F.col("podate") <= F.lit(last))
    opened = orders.groupBy(company_of("companyid").alias("company"), "productkey", F.col("podate").alias("day")).agg(
        F.sum("remainpurchphysical").alias("opened"))
    held = stock.groupBy(F.upper("month").alias("month"), company_of("company").alias("company"), "productkey",
                         F.col("snapshotdate").alias("day")).agg(
        F.count_if(sellable).alias("rows"), F.max("lrdentity").alias("lrd"),
        *[F.sum(F.when(sellable, F.col(c))).alias(name) for c, name in (
            ("total_stk_qty", "ohqty"), ("total_stk_usd", "stock_usd"), ("total_prov_usd", "prov_usd"))])
    timeline = held.unionByName(sold, allowMissingColumns=True).unionByName(opened, allowMissingColumns=True)
    look_back = lambda *keys: Window.partitionBy(*KEY, *keys).orderBy(F.unix_date("day"))
    timeline = timeline.withColumn("_year", fiscal.fiscal_year("day")).withColumns({
        "l3m_qty": F.sum("sold").over(look_back().rangeBetween(-cfg.TRAILING_DAYS, 0)),
        "open_po_qty": F.sum("opened").over(look_back().rangeBetween(-cfg.OPEN_PO_MAX_AGE_DAYS, 0)),
        "ytd_qty": F.sum("sold").over(look_back("_year").rangeBetween(Window.unboundedPreceding, 0)),
        "lrd": F.max("lrd").over(Window.partitionBy(*KEY, "day"))}).filter(F.col("rows") > 0)
    product = t.raw("dimproduct").select(company_of("companyid").alias("company"), "productkey",
                                         F.col("productlifecyclestateid").alias("lifecycle"), "returnstatus")
    receipts = inv.first_receipts(t.raw("factpurchase"))
    df = timeline.join(receipts, KEY, "left").join(product, KEY, "left") \
        .withColumn("frd", F.when(F.col("frd") <= F.col("day"), F.col("frd")))
    year_start = F.make_date("_year", F.lit(cfg.FISCAL_START_MONTH), F.lit(1))
    return with_cover(df, F.col("day"), year_start).withColumnRenamed("day", "snapshotdate")


def rtv_exposure_trend(spark: SparkSession, root: str) -> DataFrame:
    """The return-to-vendor report as it stood on every stored day: USD stock and provision per day, company and label."""
    t = Tables(spark, root)
    stock, day = t.raw("fact_inventory_daily"), F.col("snapshotdate")
    decisions = recommend(daily_kpis_of(t, stock), day)
    return exposure(label_stock(stock, t.raw("dimproduct"), decisions, "recommendation", V2_LABELS, day, ("snapshotdate",)), "snapshotdate")


STORE_KEY = ["company", "warehouseid", "productkey"]
STORE_KPI_COLUMNS = ["company", "warehouseid", "productkey", "ohqty", "l3m_qty", "ytd_qty",
                     "l3m_receipts", "open_po_qty", "frd", "sell_through", "avg_weekly_sales", "woc"]


def store_kpis_of(t: Tables, as_of=cfg.DEFAULT_AS_OF, days=cfg.TRAILING_DAYS) -> DataFrame:
    """Per store and stocked product: the KPI components and weeks of cover of one store.

    Every store counts here (no sellable-store rule), open orders exclude intercompany orders
    instead, and the first receipt date is the store's own.  Each component is grouped by
    (company, warehouseid, productkey), so the joins share that partitioning.
    """
    a = fiscal.as_date(as_of)
    fs = fiscal.fiscal_year_start(a)
    l3m_start = a - dt.timedelta(days=days)
    store = t.dim("dimstore")
    base = t.raw(inv.SNAPSHOT).groupBy(company_of("company").alias("company"), "warehouseid",
                                       "productkey").agg(F.sum("total_stk_qty").alias("ohqty"))
    sales = t.raw("factsales").filter(F.col("date").between(F.lit(min(fs, l3m_start)), F.lit(a)))
    sales = enrich.attach_store(one_per_recid(sales), store, ["warehouseid"])
    d, q = F.col("date"), F.col("qty")
    sold = sales.groupBy(company_of("companyid").alias("company"), "warehouseid", "productkey").agg(
        F.sum(F.when(d >= F.lit(l3m_start), q)).alias("l3m_qty"),
        F.sum(F.when(d >= F.lit(fs), q)).alias("ytd_qty"))
    receipts = t.raw("factpurchase").filter(F.col("purchasetype") == "Purchase Order")
    receipts = enrich.attach_store(receipts, store, ["warehouseid"])
    first = receipts.groupBy(company_of("companyid").alias("company"), "warehouseid", "productkey") \
        .agg(F.min("date").alias("frd"))
    recent = one_per_recid(receipts.filter(F.col("date").between(F.lit(l3m_start), F.lit(a))))
    received = recent.groupBy(company_of("companyid").alias("company"), "warehouseid", "productkey") \
        .agg(F.sum("qtypurchased").alias("l3m_receipts"))
    orders = t.raw("factpurchaseorder").filter(
        (F.col("purchstatus") == 1) & (F.col("ltreceivedstatus") != 2) & (F.col("purchasetype") == 3)
        & (F.col("intercompanyorder") == 0))
    open_po = orders.groupBy(company_of("companyid").alias("company"),
                             F.col("inventlocationid").alias("warehouseid"), "productkey") \
        .agg(F.sum("remainpurchphysical").alias("open_po_qty"))
    df = base
    for part in (sold, received, first, open_po):
        df = df.join(part, STORE_KEY, "left")
    df = df.withColumn("open_po_qty", F.coalesce("open_po_qty", F.lit(0)).cast("decimal(29,4)"))
    frd = F.col("frd")
    weeks = F.when(frd.isNotNull(),
                   F.datediff(F.lit(a), F.when(frd >= F.lit(fs), frd).otherwise(F.lit(fs))) / 7.0)
    w = F.when(frd < F.lit(fs), F.round(weeks, 0)).otherwise(weeks)
    return df.withColumns({
        "sell_through": money.safe_ratio("l3m_qty", F.col("ohqty") + F.col("l3m_qty")),
        "avg_weekly_sales": money.safe_ratio("ytd_qty", weeks),
        "woc": money.safe_ratio("ohqty", money.safe_ratio("ytd_qty", w)),
    }).select(*STORE_KPI_COLUMNS)


def store_inventory_kpis(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Weeks of cover and its components per store and stocked product, to find stock that can
    move to another store before it is returned to the vendor."""
    return store_kpis_of(Tables(spark, root), as_of)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def kpis_sql(excluded=cfg.NON_SELLABLE_STORE_TYPES) -> str:
    """CTEs up to ``kpi`` (the inventory KPI rows) for reference queries."""
    return inv.component_ctes_sql(cfg.DEFAULT_AS_OF, excluded) + """,
kj AS (
  SELECT soh.*, l3m.l3m_qty, ytd.ytd_qty, rcp.l3m_receipts,
         CAST(coalesce(opo.remainpurchphysical, 0) AS DECIMAL(29,4)) AS open_po_qty, frd.frd, lrd.lrd,
         p.productlifecyclestateid AS lifecycle, p.returnstatus,
         CASE WHEN frd.frd IS NOT NULL THEN
           date_diff('day', CASE WHEN frd.frd >= DATE '2026-02-01' THEN frd.frd ELSE DATE '2026-02-01' END,
                     DATE '2026-10-31') / 7.0 END AS weeks
  FROM soh
  LEFT JOIN l3m USING (company, productkey) LEFT JOIN ytd USING (company, productkey)
  LEFT JOIN rcp USING (company, productkey) LEFT JOIN frd USING (company, productkey)
  LEFT JOIN opo USING (company, productkey) LEFT JOIN lrd USING (company, productkey)
  LEFT JOIN dimproduct p ON soh.company = upper(trim(p.companyid)) AND soh.productkey = p.productkey),
kpi AS (
  SELECT month, company, productkey, ohqty, stock_usd, prov_usd, l3m_qty, ytd_qty, l3m_receipts,
         open_po_qty, frd, lrd, lifecycle, returnstatus,
         CAST(l3m_qty AS DOUBLE) / nullif(CAST(ohqty + l3m_qty AS DOUBLE), 0) AS sell_through,
         CAST(ytd_qty AS DOUBLE) / nullif(weeks, 0) AS avg_weekly_sales,
         CAST(ohqty AS DOUBLE) / nullif(CAST(ytd_qty AS DOUBLE) / nullif(
             CASE WHEN frd < DATE '2026-02-01' THEN round(weeks, 0) ELSE weeks END, 0), 0) AS woc
  FROM kj)"""


ELIGIBLE_SQL = """coalesce(lifecycle <> '3' AND date_diff('day', lrd, DATE '2026-10-31') >= 90
  AND prov_usd <> 0 AND open_po_qty = 0 AND (ohqty >= 5 OR stock_usd >= 200){extra}, FALSE)"""

INVENTORY_KPIS_SQL = "WITH " + kpis_sql() + " SELECT * FROM kpi"

RECOMMENDATION_CTE_SQL = kpis_sql() + f""",
rec AS (
  SELECT *, CASE
    WHEN {ELIGIBLE_SQL.format(extra=' AND returnstatus = 1')} AND coalesce(woc <= 12, FALSE) THEN 'Yes - no action'
    WHEN {ELIGIBLE_SQL.format(extra=' AND returnstatus = 1')} AND coalesce(woc <= 25, FALSE) THEN 'Yes - for Promo'
    WHEN {ELIGIBLE_SQL.format(extra=' AND returnstatus = 1')} AND coalesce(woc > 25, FALSE) THEN 'Yes - for Rtv'
    ELSE 'NO' END AS recommendation
  FROM kpi)"""

RTV_RECOMMENDATION_SQL = "WITH " + RECOMMENDATION_CTE_SQL + \
    " SELECT month, company, productkey, woc, recommendation FROM rec"

RTV_ELIGIBILITY_SQL = "WITH " + kpis_sql(cfg.NON_SELLABLE_STORE_TYPES_V1) + f"""
SELECT month, company, productkey,
       CASE WHEN {ELIGIBLE_SQL.format(extra='')} THEN 'YES' ELSE 'NO' END AS eligible
FROM kpi"""


def labels_sql(decisions: str, cases: str) -> str:
    return f"""
lab AS (
  SELECT upper(trim(s.company)) AS company, s.warehouseid, s.productkey, s.stockbracket,
    CASE WHEN s.popgradeno = '3' AND s.storetype = 'Demo' THEN '1-NR Demo'
         WHEN s.storetype = 'Defective' THEN '2-NR Defective'
         WHEN s.storetype = 'InterCompany' THEN '3-NR Intercompany'
         WHEN date_diff('day', d.lrd, DATE '2026-10-31') <= 90 THEN '4-NR Newness'
         {cases}
         ELSE '6-NR Others' END AS label,
    s.total_stk_usd, s.total_prov_usd
  FROM fact_inventory_with_provision_aging s
  JOIN dimproduct p ON s.productkey = p.productkey AND upper(trim(s.company)) = upper(trim(p.companyid))
  LEFT JOIN {decisions} d ON d.month = upper(s.month) AND d.company = upper(trim(s.company))
    AND d.productkey = s.productkey
  WHERE p.vendorgroup IN ('I', 'N') AND upper(p.hir1) <> 'SERVICES')"""


_V2_CASES = """WHEN d.recommendation = 'Yes - no action' THEN '5.1-Recommended, No action'
         WHEN d.recommendation = 'Yes - for Promo' THEN '5.2-Recommended, Promotion'
         WHEN d.recommendation = 'Yes - for Rtv' THEN '5.3-Recommended, RTV'"""

RTV_STOCK_LABELS_SQL = "WITH " + RECOMMENDATION_CTE_SQL + "," + labels_sql("rec", _V2_CASES) + \
    " SELECT * FROM lab"

_EXPOSURE = """ SELECT company, label, CAST(sum(total_stk_usd) AS DECIMAL(29,4)) AS total_stk,
  CAST(sum(total_prov_usd) AS DECIMAL(29,4)) AS total_prov FROM lab GROUP BY 1, 2"""

RTV_RECOMMENDATION_REPORT_SQL = "WITH " + RECOMMENDATION_CTE_SQL + "," + \
    labels_sql("rec", _V2_CASES) + _EXPOSURE

RTV_ELIGIBILITY_V1_REPORT_SQL = "WITH " + kpis_sql(cfg.NON_SELLABLE_STORE_TYPES_V1) + f""",
elig AS (SELECT *, CASE WHEN {ELIGIBLE_SQL.format(extra='')} THEN 'YES' ELSE 'NO' END AS eligible FROM kpi),
""" + labels_sql("elig", "WHEN d.eligible = 'YES' THEN '5-Recommended'").lstrip().lstrip(",") + _EXPOSURE


STORE_INVENTORY_KPIS_SQL = """
WITH s AS (SELECT * FROM factsales WHERE date BETWEEN DATE '2026-02-01' AND DATE '2026-10-31'
           QUALIFY row_number() OVER (PARTITION BY recid) = 1),
base AS (SELECT upper(trim(company)) AS company, warehouseid, productkey, sum(total_stk_qty) AS ohqty
         FROM fact_inventory_with_provision_aging GROUP BY 1, 2, 3),
sold AS (SELECT upper(trim(s.companyid)) AS company, st.warehouseid, s.productkey,
                sum(CASE WHEN s.date >= DATE '2026-08-02' THEN s.qty END) AS l3m_qty, sum(s.qty) AS ytd_qty
         FROM s LEFT JOIN dimstore st ON s.locationkey = st.locationkey GROUP BY 1, 2, 3),
frd AS (SELECT upper(trim(p.companyid)) AS company, st.warehouseid, p.productkey, min(p.date) AS frd
        FROM factpurchase p LEFT JOIN dimstore st ON p.locationkey = st.locationkey
        WHERE p.purchasetype = 'Purchase Order' GROUP BY 1, 2, 3),
rcp AS (SELECT upper(trim(p.companyid)) AS company, st.warehouseid, p.productkey, sum(p.qtypurchased) AS l3m_receipts
        FROM (SELECT * FROM factpurchase WHERE purchasetype = 'Purchase Order'
                AND date BETWEEN DATE '2026-08-02' AND DATE '2026-10-31'
              QUALIFY row_number() OVER (PARTITION BY recid) = 1) p
        LEFT JOIN dimstore st ON p.locationkey = st.locationkey GROUP BY 1, 2, 3),
opo AS (SELECT upper(trim(companyid)) AS company, inventlocationid AS warehouseid, productkey,
               sum(remainpurchphysical) AS open_po_qty
        FROM factpurchaseorder
        WHERE purchstatus = 1 AND ltreceivedstatus <> 2 AND purchasetype = 3 AND intercompanyorder = 0
        GROUP BY 1, 2, 3),
j AS (SELECT base.company, base.warehouseid, base.productkey, base.ohqty, sold.l3m_qty, sold.ytd_qty,
             rcp.l3m_receipts, coalesce(opo.open_po_qty, 0) AS open_po_qty, frd.frd,
             CASE WHEN frd.frd IS NOT NULL THEN date_diff('day', CASE WHEN frd.frd >= DATE '2026-02-01'
                  THEN frd.frd ELSE DATE '2026-02-01' END, DATE '2026-10-31') / 7.0 END AS weeks
      FROM base
      LEFT JOIN sold ON base.company = sold.company AND base.warehouseid IS NOT DISTINCT FROM sold.warehouseid
        AND base.productkey = sold.productkey
      LEFT JOIN rcp ON base.company = rcp.company AND base.warehouseid IS NOT DISTINCT FROM rcp.warehouseid
        AND base.productkey = rcp.productkey
      LEFT JOIN frd ON base.company = frd.company AND base.warehouseid IS NOT DISTINCT FROM frd.warehouseid
        AND base.productkey = frd.productkey
      LEFT JOIN opo ON base.company = opo.company AND base.warehouseid IS NOT DISTINCT FROM opo.warehouseid
        AND base.productkey = opo.productkey)
SELECT company, warehouseid, productkey, CAST(ohqty AS DECIMAL(29,4)) AS ohqty, CAST(l3m_qty AS DECIMAL(29,4)) AS l3m_qty,
       CAST(ytd_qty AS DECIMAL(29,4)) AS ytd_qty, CAST(l3m_receipts AS DECIMAL(29,4)) AS l3m_receipts,
       CAST(open_po_qty AS DECIMAL(29,4)) AS open_po_qty, frd,
       CAST(l3m_qty AS DOUBLE) / nullif(CAST(ohqty + l3m_qty AS DOUBLE), 0) AS sell_through,
       CAST(ytd_qty AS DOUBLE) / nullif(weeks, 0) AS avg_weekly_sales,
       CAST(ohqty AS DOUBLE) / nullif(CAST(ytd_qty AS DOUBLE) / nullif(
           CASE WHEN frd < DATE '2026-02-01' THEN round(weeks, 0) ELSE weeks END, 0), 0) AS woc
FROM j"""
