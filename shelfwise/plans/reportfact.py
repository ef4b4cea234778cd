"""The stored sales fact that sales reports read, in the warehouse's full layout.

The fact is built once per load from raw lines and dimensions, partitioned by fiscal month.  ``sales_lines`` gives reports the same
columns whether they read the stored fact or go back to the raw lines, so a report needs no second version of itself.
"""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_AS_OF
from shelfwise.functions import fiscal, money
from shelfwise.operators import enrich
from shelfwise.plans import salesfact
from shelfwise.session import job_dir
from shelfwise.sources.catalog import Tables
from shelfwise.sources.store import VersionedTable

PARTITION = ["fiscalyearmonthkey"]
AMOUNT = "decimal(38,6)"

#: Columns of the layout, in order.
COLUMNS = [
    "recid", "finyear", "month", "date", "country", "company", "locationkey", "warehouseid", "storename", "storeshortname",
    "dept2ph", "department", "subdepartment", "class", "subclass", "brand", "customeraccount", "transactionid", "productkey",
    "productid", "description", "qty", "sales", "cost", "vat", "discount", "claimamount", "margin_approx", "sales_usd", "cost_usd",
    "vat_usd", "discount_usd", "claimamount_usd", "marginapprox_usd", "supplier", "suppliername", "itemgroupname", "level", "isltm",
    "isdropshipping", "islfl", "activesellingprice", "basesalesprice", "ltpromotionid", "storetype", "salestype", "currency",
    "isintercoorder", "staffid", "offerid", "ltamountclaimed",
]
#: Kept beside the layout, so that reports compute exactly what raw lines give.
EXTRA = ["vendorid", "rate"]

#: Stored name of each raw column that is only renamed.
RENAMED = {"customeraccount": "custaccount", "supplier": "primaryvendorid", "offerid": "ltofferid"}
AMOUNTS = {"qty": "qty", "sales": "netsales", "cost": "cost", "vat": "tax", "discount": "discount", "claimamount": "ltclaimamount",
           "margin_approx": "margin", "activesellingprice": "ltsellingprice", "basesalesprice": "ltbasesalesprice",
           "ltamountclaimed": "ltamountclaimed"}
USD = {"sales_usd": "netsales", "cost_usd": "cost", "vat_usd": "tax", "discount_usd": "discount", "claimamount_usd": "ltclaimamount",
       "marginapprox_usd": "margin"}


def report_rows(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every sales line, once per recid, in the stored layout; unmatched lines keep NULL attributes."""
    stores, product = t.dim("dimstore"), t.raw("dimproduct")
    lines = salesfact.enrich_lines(
        salesfact.raw_lines(t), product, stores, t.dim("dimexchangeratedwh"), t.dim("dimlfltotaldiv"), as_of,
        {"brand": "ltbrand", "description": "productname", "suppliername": "vendorname", "isdropshipping": "apntdropshipping"}, PARTITION[0])
    lines = enrich.attach_store(lines, stores, {"storename": "warehousename", "storeshortname": "ltshortname"})
    made = {"storename": F.upper("storename"), "dept2ph": F.col("dept2"), "itemgroupname": F.col("vendorgroup"),
            "description": F.trim("description"), "suppliername": F.trim("suppliername"),
            "isintercoorder": F.col("intercompanyorder").cast("string")}
    made |= {name: F.col(c) for name, c in RENAMED.items()}
    made |= {name: F.round(money.usd(c), 6).cast(AMOUNT) for name, c in USD.items()}
    made |= {name: F.col(c).cast(AMOUNT) for name, c in AMOUNTS.items()}
    return lines.select(*[made.get(c, F.col(c)).alias(c) for c in COLUMNS + EXTRA], PARTITION[0])


def stored_lines(spark: SparkSession, fact: str, from_date=None, to_date=None) -> DataFrame:
    """Lines of a stored fact under the names of enriched raw lines; only months in the date range are read."""
    rows = VersionedTable(spark, fact).read()
    for day, test in ((from_date, operator.ge), (to_date, operator.le)):
        if day is not None:
            day = F.lit(fiscal.as_date(day))
            rows = rows.where(test(F.col(PARTITION[0]), fiscal.month_key(day)) & test(F.col("date"), day))
    names = {raw: F.col(c) for c, raw in RENAMED.items()} | {
        raw: F.col(c).cast("decimal(21,4)" if raw == "margin" else "decimal(19,4)") for c, raw in AMOUNTS.items()}
    names |= {"vendorgroup": F.col("itemgroupname"), "dept2": F.col("dept2ph")}
    rows = rows.drop(*USD).withColumns(names)
    return rows.withColumns({"sales_usd": money.usd("netsales"), "margin_usd": money.usd("margin"), "cost_usd": money.usd("cost"),
                             "claim_usd": money.usd("ltclaimamount")})


def sales_lines(t: Tables, from_date=None, to_date=None, as_of=DEFAULT_AS_OF, fact: str | None = None) -> DataFrame:
    """Enriched sales lines of a date range, from the stored fact at ``fact`` if given, else from the raw lines."""
    if fact is not None:
        return stored_lines(t.spark, fact, from_date, to_date)
    return salesfact.enriched_sales(t, from_date, to_date, as_of, with_lfl=False)


def reporting_sales_fact(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Build the stored sales fact as a new version of its table under ``out`` and return its layout."""
    table = VersionedTable(spark, out or job_dir(spark, "reporting_sales_fact"))
    return table.commit(report_rows(Tables(spark, root), as_of), PARTITION, dealt=True).select(*COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPORTING_SALES_FACT_SQL = "WITH " + salesfact.fact_cte_sql(None, None) + """
SELECT f.recid, f.finyear, f.month, f.date, f.country, f.company, f.locationkey, f.warehouseid, upper(s.warehousename) AS storename,
       s.ltshortname AS storeshortname, f.dept2 AS dept2ph, f.department, f.subdepartment, f.class, f.subclass, p.ltbrand AS brand,
       r.custaccount AS customeraccount, f.transactionid, f.productkey, f.productid, trim(p.productname, ' ') AS description, f.qty,
       f.netsales AS sales, f.cost, f.tax AS vat, r.discount, f.ltclaimamount AS claimamount, f.margin AS margin_approx,
       round(f.netsales * f.rate, 6) AS sales_usd, round(f.cost * f.rate, 6) AS cost_usd, round(f.tax * f.rate, 6) AS vat_usd,
       round(r.discount * f.rate, 6) AS discount_usd, round(f.ltclaimamount * f.rate, 6) AS claimamount_usd,
       round(f.margin * f.rate, 6) AS marginapprox_usd, f.primaryvendorid AS supplier, trim(p.vendorname, ' ') AS suppliername,
       f.vendorgroup AS itemgroupname, f.level, f.isltm, p.apntdropshipping AS isdropshipping, f.islfl,
       r.ltsellingprice AS activesellingprice, r.ltbasesalesprice AS basesalesprice, r.ltpromotionid, f.storetype, r.salestype, r.currency,
       CAST(r.intercompanyorder AS VARCHAR) AS isintercoorder, r.staffid, r.ltofferid AS offerid, r.ltamountclaimed
FROM fact f JOIN raw r ON f.recid = r.recid
LEFT JOIN dimstore s ON f.locationkey = s.locationkey
LEFT JOIN dimproduct p ON f.productkey = p.productkey AND f.company = upper(trim(p.companyid))"""
