"""Star-schema enrichment: attach product, store and exchange-rate attributes to fact rows.

Facts keep every row: all joins are left joins on keys that are unique in the dimension, so
enrichment never multiplies rows.  Company codes are trimmed and upper-cased on both sides.
The store and rate tables are bounded and go out as broadcasts (after a size check in
:class:`~shelfwise.sources.catalog.Tables`); the product table grows with the business and is
left to the optimizer, which shuffles both sides on the product key (with adaptive skew
splitting for the few very hot products) or broadcasts it when it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.catalog import company_of


def attach_product(df: DataFrame, product: DataFrame, columns: dict[str, str] | list[str],
                   company_col: str = "company", key: str = "productkey") -> DataFrame:
    """Left-join product attributes on product key and company (case ignored).

    ``columns`` maps output names to dimproduct columns (a list keeps the names).  A line whose
    company differs from its product's company gets NULL attributes.
    """
    if isinstance(columns, (list, tuple)):
        columns = {c: c for c in columns}
    right = product.select(
        F.col("productkey").alias("_p_key"),
        company_of("companyid").alias("_p_company"),
        *[F.col(src).alias(out) for out, src in columns.items()],
    )
    joined = df.join(
        right,
        (df[key] == right["_p_key"]) & (df[company_col] == right["_p_company"]),
        "left",
    )
    return joined.drop("_p_key", "_p_company")


def attach_store(df: DataFrame, store: DataFrame, columns: dict[str, str] | list[str],
                 key: str = "locationkey") -> DataFrame:
    """Left-join store attributes on the location key."""
    if isinstance(columns, (list, tuple)):
        columns = {c: c for c in columns}
    right = store.select(F.col("locationkey").alias("_s_key"),
                         *[F.col(src).alias(out) for out, src in columns.items()])
    return df.join(right, df[key] == right["_s_key"], "left").drop("_s_key")


def rates_by_company(rates: DataFrame) -> DataFrame:
    return rates.select(company_of("companyid").alias("_r_company"),
                        F.col("exchangeratenew").alias("rate"))


def attach_rate(df: DataFrame, rates: DataFrame, company_col: str = "company",
                name: str = "rate") -> DataFrame:
    """Left-join the company's single current USD rate; NULL for a company without one."""
    right = rates_by_company(rates)
    if name != "rate":
        right = right.withColumnRenamed("rate", name)
    return df.join(right, df[company_col] == right["_r_company"], "left").drop("_r_company")


def sellable_store_keys(store: DataFrame, excluded: tuple[str, ...]) -> DataFrame:
    """Location keys of stores whose type is known and not in ``excluded``."""
    return store.filter(F.col("storetype").isNotNull() & ~F.col("storetype").isin(*excluded)) \
        .select(F.col("locationkey").alias("_sell_key"))


def in_sellable_stores(df: DataFrame, store: DataFrame, excluded: tuple[str, ...],
                       key: str = "locationkey") -> DataFrame:
    """Keep fact rows whose store is sellable (a semi join against the small store table)."""
    keys = sellable_store_keys(store, excluded)
    return df.join(keys, df[key] == keys["_sell_key"], "left_semi")
