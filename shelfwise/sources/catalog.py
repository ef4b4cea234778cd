"""Declared schemas of the retail tables and a loader bound to one folder of Parquet tables.

Each table is read with its declared schema, so a file with extra or reordered columns still
loads with the expected types, and Spark can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.store import stored_bytes

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
TS = T.TimestampNTZType()
M = T.DecimalType(19, 4)
MH = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "dimstore": _schema(
        ("locationkey", L), ("companyid", S), ("warehouseid", S), ("warehousename", S),
        ("storename", S), ("shortname", S), ("ltshortname", S), ("storetype", S)),
    "dimexchangeratedwh": _schema(("companyid", S), ("exchangeratenew", T.DecimalType(12, 6))),
    "dimlfltotaldiv": _schema(
        ("storecode", S), ("type", S), ("typeperiod", S), ("startdate", D), ("enddate", D),
        ("brandname", S), ("countrycode", S)),
    "dimproduct": _schema(
        ("productkey", L), ("companyid", S), ("productid", S), ("productname", S),
        ("itembarcode", S), ("hir1", S), ("hir2", S), ("hir3", S), ("hir4", S), ("ltbrand", S),
        ("ltartist", S), ("vendorid", S), ("vendorname", S), ("vendorgroup", S),
        ("producttype", S), ("itemmodelgroup", S), ("productlifecyclestateid", S),
        ("pgdescription", S), ("abcflag", S), ("ishardware", S), ("apntdropshipping", S),
        ("returnstatus", I), ("productprice", M), ("creationdate", TS)),
    "factsales": _schema(
        ("recid", L), ("date", D), ("companyid", S), ("locationkey", L), ("productkey", L),
        ("transactionid", S), ("custaccount", S), ("primaryvendorid", S), ("ltpromotionid", S),
        ("ltofferid", S), ("qty", M), ("netsales", M), ("cost", M), ("cost_it", M), ("tax", M),
        ("discount", M), ("ltclaimamount", M), ("ltamountclaimed", M), ("ltsellingprice", M),
        ("ltbasesalesprice", M), ("salestype", S), ("currency", S), ("intercompanyorder", I),
        ("staffid", S), ("modifieddatetime", TS)),
    "factpurchase": _schema(
        ("recid", L), ("date", D), ("companyid", S), ("locationkey", L), ("productkey", L),
        ("purchasetype", S), ("purchid", S), ("ltitemgroupid_it", S),
        ("apntprimaryvendorid_it", S), ("ltsubclass", S), ("qtypurchased", M),
        ("costpurchased", M)),
    "factpurchaseorder": _schema(
        ("podate", D), ("companyid", S), ("storekey", L), ("inventlocationid", S),
        ("productkey", L), ("purchid", S), ("linenum", I), ("approvalstatus", I),
        ("purchstatus", I), ("ltreceivedstatus", I), ("purchasetype", I),
        ("intercompanyorder", I), ("purchqty", M), ("orderedqty", M), ("lineamount", M),
        ("remainpurchphysical", M)),
    "factinventory": _schema(
        ("recid", L), ("date", TS), ("companyid", S), ("locationkey", L), ("warehouseid", S),
        ("productkey", L), ("sourcemovement", S), ("apntprimaryvendorid_it", S),
        ("ltitemgroupid_it", S), ("netqty", M), ("netcost", M), ("modifieddatetime", TS)),
    "fact_inventory_with_provision_aging": _schema(
        ("finyear", S), ("month", S), ("country", S), ("company", S), ("warehouseid", S),
        ("storetype", S), ("productkey", L), ("productid", S), ("brand", S), ("supplier", S),
        ("itemgroupname", S), ("popgradeno", S), ("stockbracket", S),
        ("stockbracketdescription", S), ("frdentity", D), ("lrdstore", D), ("lrdentity", D),
        ("wac", M), ("total_stk_qty", M), ("total_stk", M), ("total_stk_usd", M),
        ("total_prov", M), ("total_prov_usd", M), ("isreturnable", S), ("isdropshipping", S),
        ("promoyn", S), ("abcflag", S), ("apntprimaryvendorid_it", S), ("ltitemgroupid_it", S),
        ("inventstatusid_it", S)),
    "fact_inventory_daily": _schema(
        ("snapshotdate", D), ("finyear", S), ("month", S), ("company", S), ("warehouseid", S), ("storetype", S),
        ("productkey", L), ("productid", S), ("popgradeno", S), ("stockbracket", S), ("lrdentity", D),
        ("total_stk_qty", M), ("total_stk", M), ("total_stk_usd", M), ("total_prov", M), ("total_prov_usd", M)),
    "fact_inventory_historical": _schema(
        ("fiscalyearmonthkey", I), ("finyear", S), ("month", S), ("country", S), ("company", S),
        ("warehouseid", S), ("storename", S), ("storeshortname", S), ("productkey", S),
        ("productid", S), ("description", S), ("dept2", S), ("department", S),
        ("subdepartment", S), ("subclass", S), ("brand", S), ("wac", MH),
        ("total_stk_qty", MH), ("total_stk", MH), ("total_stk_usd", MH), ("total_prov", MH),
        ("total_prov_usd", MH), ("frdentity", S), ("lrdentity", S), ("supplier", S),
        ("suppliername", S), ("itemgroupname", S), ("stockbracket", S),
        ("stockbracketdescription", S), ("popgradeno", S), ("storetype", S), ("source", D)),
    "factscrdwh": _schema(
        ("finyear", S), ("month", S), ("dataareaid", S), ("refrecid", L), ("warehouse", S),
        ("vendid", S), ("itemgroupid", S), ("itemgroup", S), ("itemid", S), ("productkey", L),
        ("producttype", I), ("deptname", S), ("subdeptname", S), ("subclassname", S),
        ("brand", S), ("qtysales", M), ("vspsales_usd", M), ("ancpsales_usd", M),
        ("ancpsalestr_usd", M), ("qtystkend", M), ("ancpstkend", M), ("ancpstkend_usd", M),
        ("ancpstkstart_usd", M)),
    "dailyfeeds": _schema(
        ("recid", L), ("feed", S), ("date", D), ("companyid", S), ("locationkey", L), ("entrance", S), ("visitors", I),
        ("warehouseid", S), ("branddesc", S), ("qty", M), ("sales_usd", M), ("cost_usd", M)),
    "inventtablemodule": _schema(
        ("dataareaid", S), ("itemid", S), ("moduletype", I), ("price", M),
        ("taxitemgroupid", S)),
}

# Dimensions whose size does not grow with the business volume, with the row count above which
# a join stops forcing a broadcast and falls back to a shuffled join.
BOUNDED_DIMENSIONS = {"dimstore": 200_000, "dimexchangeratedwh": 10_000, "dimlfltotaldiv": 100_000}


#: Stored bytes of a table for each partition that its rows are dealt to, so that one task's memory doesn't grow with the table.
PARTITION_BYTES = 16 * 1024 * 1024


def company_of(col: str | Column) -> Column:
    """Company code as reported: trimmed and upper-cased (codes arrive in mixed case)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def one_per_recid(df: DataFrame) -> DataFrame:
    """Keep one row per ``recid``.  Rows sharing a recid are exact reloads of one line."""
    return df.dropDuplicates(["recid"])


# Outcome of the size check of each bounded dimension, per session and table path.
_WITHIN_BOUND: dict[tuple[str, str], bool] = {}


class Tables:
    """Loader bound to a folder holding one ``<name>.parquet`` per table.

    ``locations`` places single tables elsewhere, for tables kept in another layer (for example
    the stock report in a curated layer while the facts sit in the warehouse layer); each value
    is the full path of that table.
    """

    def __init__(self, spark: SparkSession, root: str, locations: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.locations = dict(locations or {})

    def path(self, name: str) -> str:
        return self.locations.get(name, f"{self.root}/{name}.parquet")

    def raw(self, name: str) -> DataFrame:
        """The table exactly as stored, read with its declared schema."""
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))

    def stored(self, name: str) -> DataFrame:
        """The table with every column that it holds, declared or not, for jobs that write it anew."""
        return self.spark.read.parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.raw(name)

    def register_views(self, names: list[str] | None = None) -> list[str]:
        """Publish tables as temporary views under their own names, for ``spark.sql``.

        Each view reads the table with its declared schema; tables that are not stored under
        this loader are skipped.  Returns the names registered.
        """
        done = []
        for name in names or list(SCHEMAS):
            try:
                df = self.raw(name)
                df.schema
            except Exception as err:
                if "PATH_NOT_FOUND" in str(err):
                    continue
                raise
            df.createOrReplaceTempView(name)
            done.append(name)
        return done

    def dealt(self, df: DataFrame, name: str, *keys: str) -> DataFrame:
        """Rows made from the table ``name``, dealt by ``keys`` to more partitions than the session's if the table is large."""
        n = -(-stored_bytes(self.spark, self.path(name)) // PARTITION_BYTES)
        return df.repartition(n, *keys) if n > int(self.spark.conf.get("spark.sql.shuffle.partitions")) else df.repartition(*keys)

    def lines(self, name: str) -> DataFrame:
        """A fact with reloaded copies removed: one row per recid."""
        return one_per_recid(self.raw(name))

    def dim(self, name: str) -> DataFrame:
        """A dimension, marked for broadcast when it is a bounded table within its size bound.

        The bound is checked once per session and table; a table over its bound is returned
        unmarked so the optimizer plans a shuffled join instead.
        """
        df = self.raw(name)
        bound = BOUNDED_DIMENSIONS.get(name)
        if bound is None:
            return df
        key = (self.spark.sparkContext.applicationId, self.path(name))
        if key not in _WITHIN_BOUND:
            _WITHIN_BOUND[key] = df.limit(bound + 1).count() <= bound
        return F.broadcast(df) if _WITHIN_BOUND[key] else df
