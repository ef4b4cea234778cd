"""Dimension and line-level jobs: store and product labels, enrichment and line measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import config as cfg
from shelfwise.functions import codes, money
from shelfwise.operators import enrich, lfl
from shelfwise.plans import salesfact
from shelfwise.sources.catalog import Tables, company_of


def intercompany_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each store with a flag telling whether its warehouse id marks an intercompany location."""
    store = Tables(spark, root).raw("dimstore")
    return store.select("locationkey", "warehouseid",
                        codes.is_intercompany("warehouseid").alias("is_intercompany"))


def store_name_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Each store with a display name: its store name, or its warehouse name when blank."""
    store = Tables(spark, root).raw("dimstore")
    return store.select("locationkey",
                        codes.display_store_name("storename", "warehousename").alias("displayname"))


def division_country_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each product row with its TECH/LIFESTYLE division and reporting country."""
    product = Tables(spark, root).raw("dimproduct")
    company = company_of("companyid")
    return product.select("productkey", company.alias("company"),
                          codes.division("hir1").alias("division"),
                          codes.country(company).alias("country"))


def item_group_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stock item group value with its long item group name."""
    stock = Tables(spark, root).raw("fact_inventory_with_provision_aging")
    return stock.select("itemgroupname").distinct().select(
        "itemgroupname", codes.item_group_name("itemgroupname").alias("itemgroup"))


def newest_products(product: DataFrame) -> DataFrame:
    """The newest row per company and item number (latest creation, then larger key).

    A grouped maximum of (creationdate, productkey, row) rather than a ranking window: the
    maximum is combined map-side, so an item with very many versions never gathers them all
    in one task.  Creation dates are never NULL, so the ordering is total.
    """
    cols = [c for c in product.columns]
    keyed = product.withColumn("company", company_of("companyid"))
    best = keyed.groupBy("company", "productid").agg(
        F.max(F.struct("creationdate", "productkey", *[F.col(c).alias(f"_v_{c}") for c in cols]))
        .alias("_best"))
    return best.select("company", *[F.col(f"_best._v_{c}").alias(c) for c in cols if c != "productid"],
                       "productid")


def latest_product(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each item per company."""
    product = Tables(spark, root).raw("dimproduct")
    return newest_products(product).select("company", "productid", "productkey", "productname",
                                           "hir1", "creationdate")


def provision_categories(product: DataFrame, hardware=cfg.PROVISION_HARDWARE_SUBCLASSES) -> DataFrame:
    """Owned, non-service products with their provisioning category (first rule that matches)."""
    company = company_of("companyid")
    d = F.upper(F.col("hir1"))
    media = F.col("hir2").isin(*cfg.PROVISION_MEDIA_SUBDEPARTMENTS)
    t = codes.is_true
    category = (
        F.when(t(~d.isin(*cfg.PROVISION_NAMED_DEPARTMENTS)), "1 - LIFESTYLE Categories")
        .when(t((d == "MUSIC") & media), "2 A- MUSIC (Main Categories)")
        .when(t(d.isin("MUSIC", "BOOKS") & F.col("hir2").isNotNull() & ~media),
              "2 B- MUSIC (Other Music+Books)")
        .when(t(d.isin("ELECTRONICS", "GAMING") & F.col("hir4").isin(*hardware)),
              "3 - TECH (HARDWARE Categories)")
        .when(t(d.isin("ELECTRONICS", "GAMING")), "4 - TECH (Other Categories)")
        .otherwise(F.col("hir1"))
    )
    scoped = product.filter(
        F.col("vendorgroup").isin(*cfg.OWNED_VENDOR_GROUPS)
        & codes.not_in(F.upper("hir1"), ["SERVICES"])
        & codes.not_in(company, cfg.NON_PLANNING_COMPANIES))
    return scoped.select(
        company.alias("company"), "productid", F.col("hir1").alias("department"),
        F.col("hir2").alias("subdepartment"), F.col("hir3").alias("class"),
        F.col("hir4").alias("subclass"), F.col("ltbrand").alias("brand"),
        F.col("productlifecyclestateid").alias("popgradeid"), category.alias("category"),
    ).distinct()


def provision_category(spark: SparkSession, root: str,
                       hardware=cfg.PROVISION_HARDWARE_SUBCLASSES) -> DataFrame:
    """Owned, non-service products placed in the five aged-stock provisioning categories."""
    return provision_categories(Tables(spark, root).raw("dimproduct"), hardware)


def star_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each raw sales line (one per recid) with product, store and rate attributes."""
    t = Tables(spark, root)
    lines = salesfact.raw_lines(t).select("recid", "company", "productkey", "locationkey")
    df = enrich.attach_product(lines, t.raw("dimproduct"), {
        "productid": "productid", "productname": "productname", "hir1": "hir1", "hir4": "hir4",
        "vendorgroup": "vendorgroup"})
    df = enrich.attach_store(df, t.dim("dimstore"), ["warehouseid", "storetype"])
    df = enrich.attach_rate(df, t.dim("dimexchangeratedwh"), name="exchangeratenew")
    return df.select("recid", "company", "productkey", "productid",
                     F.trim("productname").alias("productname"), "hir1", "hir4", "vendorgroup",
                     "locationkey", "warehouseid", "storetype", "exchangeratenew")


def _lines_with_rate(t: Tables, columns: list[str]) -> DataFrame:
    lines = salesfact.raw_lines(t).select("recid", "company", *columns)
    return enrich.attach_rate(lines, t.dim("dimexchangeratedwh"))


def convert_to_usd(spark: SparkSession, root: str) -> DataFrame:
    """Sales line amounts converted to USD with the company's current rate."""
    t = Tables(spark, root)
    df = _lines_with_rate(t, ["netsales", "cost", "tax", "discount", "ltclaimamount"])
    return df.select("recid", "company",
                     money.usd("netsales").alias("sales_usd"), money.usd("cost").alias("cost_usd"),
                     money.usd("tax").alias("tax_usd"), money.usd("discount").alias("discount_usd"),
                     money.usd("ltclaimamount").alias("claim_usd"))


def line_margin(spark: SparkSession, root: str) -> DataFrame:
    """Approximate margin of each sales line, local and USD."""
    t = Tables(spark, root)
    df = _lines_with_rate(t, ["netsales", "cost", "ltclaimamount"]).withColumn(
        "margin", money.line_margin())
    return df.select("recid", "margin", money.usd("margin").alias("margin_usd"))


def base_sales_lines(t: Tables) -> DataFrame:
    df = _lines_with_rate(t, ["ltbasesalesprice", "tax", "netsales", "qty"])
    df = df.withColumn("basesales", money.base_sales_ex_vat())
    return df.withColumn("basesales_usd",
                         F.round(money.usd("basesales"), 4).cast("decimal(19,4)"))


def base_sales_ex_vat(spark: SparkSession, root: str) -> DataFrame:
    """Base sales value excluding VAT of each sales line, local and USD."""
    return base_sales_lines(Tables(spark, root)).select("recid", "basesales", "basesales_usd")


def sales_level(spark: SparkSession, root: str) -> DataFrame:
    """Each sales line with its reporting level L-1, L-2 or L-3."""
    t = Tables(spark, root)
    lines = salesfact.raw_lines(t).select("recid", "company", "productkey", "locationkey")
    df = enrich.attach_product(lines, t.raw("dimproduct"), {"hir1": "hir1", "hir4": "hir4",
                                                            "vendorgroup": "vendorgroup"})
    df = enrich.attach_store(df, t.dim("dimstore"), ["warehouseid"])
    return df.select("recid", codes.sales_level("warehouseid", "vendorgroup", F.upper("hir1"),
                                                "hir4").alias("level"))


def lfl_flag(spark: SparkSession, root: str, as_of=cfg.DEFAULT_AS_OF) -> DataFrame:
    """Each sales line with its like-for-like flag ('' outside this and last fiscal year)."""
    t = Tables(spark, root)
    lines = salesfact.raw_lines(t).select("recid", "date", "locationkey")
    df = enrich.attach_store(lines, t.dim("dimstore"), ["warehouseid"])
    return lfl.with_lfl_flag(df, t.dim("dimlfltotaldiv"), as_of).select("recid", "islfl")


def stock_level(spark: SparkSession, root: str) -> DataFrame:
    """Each current stock row with its reporting level."""
    stock = Tables(spark, root).raw("fact_inventory_with_provision_aging")
    return stock.select(company_of("company").alias("company"), "warehouseid", "productkey",
                        "stockbracket",
                        codes.stock_level("storetype", codes.item_group_name("itemgroupname"))
                        .alias("level"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

INTERCOMPANY_FLAG_SQL = """
SELECT locationkey, warehouseid,
       coalesce(warehouseid LIKE '%90' OR warehouseid LIKE '%99' OR warehouseid LIKE '491%', FALSE) AS is_intercompany
FROM dimstore"""

STORE_NAME_FALLBACK_SQL = """
SELECT locationkey, CASE WHEN trim(storename) <> '' THEN storename ELSE warehousename END AS displayname
FROM dimstore"""

DIVISION_COUNTRY_LABELS_SQL = """
SELECT productkey, upper(trim(companyid)) AS company,
       CASE WHEN upper(hir1) IN ('MUSIC', 'ELECTRONICS', 'GAMING') THEN 'TECH' ELSE 'LIFESTYLE' END AS division,
       CASE WHEN upper(trim(companyid)) = 'KAT' THEN 'OMN' ELSE upper(trim(companyid)) END AS country
FROM dimproduct"""

ITEM_GROUP_CASE_SQL = """CASE upper({c}) WHEN 'N' THEN 'NORMAL PURCHASE' WHEN 'I' THEN 'PURCHASE FOREIGN'
  WHEN 'C' THEN 'CONSIGNMENT' WHEN 'D' THEN 'CONCESSION' WHEN 'H' THEN 'DROP-SHIPPING'
  WHEN 'S' THEN 'SERVICE' WHEN 'SERVICE' THEN 'SERVICE' ELSE upper({c}) END"""

ITEM_GROUP_DECODE_SQL = f"""
SELECT itemgroupname, {ITEM_GROUP_CASE_SQL.format(c='itemgroupname')} AS itemgroup
FROM (SELECT DISTINCT itemgroupname FROM fact_inventory_with_provision_aging)"""

LATEST_PRODUCT_SQL = """
SELECT upper(trim(companyid)) AS company, productid, productkey, productname, hir1, creationdate
FROM dimproduct
QUALIFY row_number() OVER (PARTITION BY upper(trim(companyid)), productid
                           ORDER BY creationdate DESC, productkey DESC) = 1"""

PROVISION_CATEGORY_SQL = """
SELECT DISTINCT upper(trim(companyid)) AS company, productid, hir1 AS department, hir2 AS subdepartment,
  hir3 AS class, hir4 AS subclass, ltbrand AS brand, productlifecyclestateid AS popgradeid,
  CASE
    WHEN upper(hir1) NOT IN ('SERVICES', 'ELECTRONICS', 'GAMING', 'MUSIC', 'BOOKS') THEN '1 - LIFESTYLE Categories'
    WHEN upper(hir1) = 'MUSIC' AND hir2 IN ('VINYL', 'CDS', 'CASSETTES', 'DVD/BLU-RAY') THEN '2 A- MUSIC (Main Categories)'
    WHEN upper(hir1) IN ('MUSIC', 'BOOKS') AND hir2 IS NOT NULL
         AND hir2 NOT IN ('VINYL', 'CDS', 'CASSETTES', 'DVD/BLU-RAY') THEN '2 B- MUSIC (Other Music+Books)'
    WHEN upper(hir1) IN ('ELECTRONICS', 'GAMING') AND hir4 IN ('SMARTPHONES', 'LAPTOPS', 'TABLETS',
         'TELEVISIONS', 'HOME CONSOLES', 'HEADPHONES') THEN '3 - TECH (HARDWARE Categories)'
    WHEN upper(hir1) IN ('ELECTRONICS', 'GAMING') THEN '4 - TECH (Other Categories)'
    ELSE hir1 END AS category
FROM dimproduct
WHERE vendorgroup IN ('I', 'N') AND upper(hir1) <> 'SERVICES'
  AND upper(trim(companyid)) NOT IN ('JOR', 'EGP', 'KWT')"""

_LINES = "(SELECT * FROM factsales QUALIFY row_number() OVER (PARTITION BY recid) = 1)"
_RATES = "(SELECT upper(trim(companyid)) AS r_company, exchangeratenew AS rate FROM dimexchangeratedwh)"

STAR_ENRICH_SQL = f"""
SELECT s.recid, upper(trim(s.companyid)) AS company, s.productkey, p.productid, trim(p.productname) AS productname,
       p.hir1, p.hir4, p.vendorgroup, s.locationkey, st.warehouseid, st.storetype, r.rate AS exchangeratenew
FROM {_LINES} s
LEFT JOIN dimproduct p ON s.productkey = p.productkey AND upper(trim(s.companyid)) = upper(trim(p.companyid))
LEFT JOIN dimstore st ON s.locationkey = st.locationkey
LEFT JOIN {_RATES} r ON upper(trim(s.companyid)) = r.r_company"""

CONVERT_TO_USD_SQL = f"""
SELECT s.recid, upper(trim(s.companyid)) AS company,
       CAST(netsales * rate AS DECIMAL(32,10)) AS sales_usd, CAST(cost * rate AS DECIMAL(32,10)) AS cost_usd,
       CAST(tax * rate AS DECIMAL(32,10)) AS tax_usd, CAST(discount * rate AS DECIMAL(32,10)) AS discount_usd,
       CAST(ltclaimamount * rate AS DECIMAL(32,10)) AS claim_usd
FROM {_LINES} s LEFT JOIN {_RATES} r ON upper(trim(s.companyid)) = r.r_company"""

LINE_MARGIN_SQL = f"""
SELECT s.recid, CAST(netsales - cost + ltclaimamount AS DECIMAL(21,4)) AS margin,
       CAST((netsales - cost + ltclaimamount) * rate AS DECIMAL(34,10)) AS margin_usd
FROM {_LINES} s LEFT JOIN {_RATES} r ON upper(trim(s.companyid)) = r.r_company"""

BASE_SALES_EX_VAT_SQL = f"""
WITH u AS (
  SELECT s.recid, rate, netsales, tax,
         CAST(ltbasesalesprice * 10000 AS HUGEINT) * CAST(qty * 10000 AS HUGEINT)
           * CAST(netsales * 10000 AS HUGEINT) AS num,
         CAST((netsales + tax) * 10000 AS HUGEINT) * 10000 AS den
  FROM {_LINES} s LEFT JOIN {_RATES} r ON upper(trim(s.companyid)) = r.r_company),
b AS (
  SELECT recid, rate,
         CASE WHEN netsales <> 0 AND netsales + tax <> 0 THEN
           CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(24,0))
             * CAST(0.0001 AS DECIMAL(5,4)) END AS basesales
  FROM u)
SELECT recid, CAST(basesales AS DECIMAL(19,4)) AS basesales,
       CAST(round(CAST(basesales AS DECIMAL(19,4)) * rate, 4) AS DECIMAL(19,4)) AS basesales_usd
FROM b"""

SALES_LEVEL_SQL = "WITH " + salesfact.fact_cte_sql(None, None) + "\nSELECT recid, level FROM fact"

LFL_FLAG_SQL = "WITH " + salesfact.fact_cte_sql(None, None) + "\nSELECT recid, islfl FROM fact"

STOCK_LEVEL_SQL = f"""
SELECT upper(trim(company)) AS company, warehouseid, productkey, stockbracket,
  CASE WHEN storetype = 'InterCompany' THEN 'L-3'
       WHEN {ITEM_GROUP_CASE_SQL.format(c='itemgroupname')} IN ('NORMAL PURCHASE', 'PURCHASE FOREIGN',
            'CONSIGNMENT', 'DROP-SHIPPING') THEN 'L-1'
       ELSE 'L-2' END AS level
FROM fact_inventory_with_provision_aging"""
