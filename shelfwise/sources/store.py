"""Stored tables on plain Parquet: partitioned writes, partition replacement and versions.

Parquet has no in-place update, so a table is changed in one of three ways:

* partition replacement -- the new content of the affected partitions is first written to a pending
  folder and recorded, then put in place with dynamic partition overwrite; other partitions are
  never touched.  A table that doesn't exist yet is written in place at once.  A run that stops in between leaves the record, and the next
  replacement finishes it first, so no stored row is lost;
* a merge -- rows with new keys are added to their partitions as further files, stored copies stay as they are, and only
  when a stored row has changed are partitions replaced;
* a new version -- the whole next state is written to a fresh ``v<n>`` folder beside the old
  one, and readers move to it; the version being read is never written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``.

    Names that begin with _ or . hold no rows, but for folders of a partition column such as ``_bucket=7``.
    """
    system, folder = _file_system(spark, path)
    names = [f.getPath().getName() for f in system.listStatus(folder)] if system.exists(folder) else []
    return any(not name.startswith(("_", ".")) or name.startswith("_") and "=" in name for name in names)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files at ``path``."""
    system, folder = _file_system(spark, path)
    return system.getContentSummary(folder).getLength()


def _write_in_place(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def _write_pending(spark: SparkSession, rows: DataFrame, path: str, partition_by: list[str]) -> tuple[str, str]:
    """Write ``rows`` beside the table, dealt by partition, so that they go into place without moving again."""
    run = uuid.uuid4().hex
    pending = f"{path}/_pending/{run}"
    rows.hint("rebalance", *partition_by).write.parquet(pending)
    return run, pending


def _drop_pending(spark: SparkSession, pending: str) -> None:
    system, folder = _file_system(spark, pending)
    system.delete(folder, True)


def _put_in_place(spark: SparkSession, path: str, partition_by: list[str], pending: str, emptied: list[int]) -> None:
    """Overwrite the partitions that ``pending`` holds, and those that lost all their rows."""
    new = spark.read.parquet(pending)
    _write_in_place(new, path, partition_by)
    for value in emptied:
        new.drop(*partition_by).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_by[0]}={value}")


def _record(spark: SparkSession, path: str, run: str, emptied: list[int], done: bool) -> None:
    (spark.createDataFrame([(run, emptied, done)], "run string, emptied array<long>, done boolean")
     .coalesce(1).write.mode("append").parquet(f"{path}/_replacements"))


def finish_replacements(spark: SparkSession, path: str, partition_by: list[str]) -> None:
    """Put in place what an earlier run had recorded but not finished."""
    log = f"{path}/_replacements"
    if exists(spark, log):
        open_runs = (spark.read.parquet(log).groupBy("run").agg(F.max("done").alias("done"), F.first("emptied").alias("emptied"))
                     .where("not done").collect())
        for r in open_runs:
            _put_in_place(spark, path, partition_by, f"{path}/_pending/{r['run']}", r["emptied"])
            _record(spark, path, r["run"], r["emptied"], True)


def write_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_by: list[str],
                     whole: list[int] | None = None) -> None:
    """Replace the partitions that ``rows`` has rows for, and those of ``whole`` even if they come out empty.

    ``rows`` may be computed from the table itself: it is written in full before anything is replaced.
    """
    if not exists(spark, path):  # nothing to lose: each row is written once
        _write_in_place(rows.hint("rebalance", *partition_by), path, partition_by)
        return
    run, pending = _write_pending(spark, rows, path, partition_by)
    emptied = []
    if whole:
        held = lambda df: {r[0] for r in df.select(partition_by[0]).where(F.col(partition_by[0]).isin(whole)).distinct().collect()}
        emptied = sorted(held(spark.read.parquet(path)) - held(spark.read.parquet(pending)))
    _record(spark, path, run, emptied, False)
    _put_in_place(spark, path, partition_by, pending, emptied)
    _record(spark, path, run, emptied, True)
    _drop_pending(spark, pending)


def _in_partitions_of(old: DataFrame, rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """Stored rows of the partitions that ``rows`` has rows for."""
    # Plain filters on the partition columns, so that the files of other partitions are not even read.
    touched = rows.select(*partition_by).distinct().collect()
    for c in partition_by:
        old = old.where(F.col(c).isin({r[c] for r in touched} - {None}) | (F.col(c).isNull() & F.lit(None in {r[c] for r in touched})))
    return old


def replace_partitions(spark: SparkSession, path: str, partition_by: list[str], new_rows: DataFrame,
                       keep_old, whole: list[int] | None = None) -> None:
    """Rewrite the partitions touched by ``new_rows``, or exactly the partitions ``whole``.

    ``keep_old(old_rows_of_those_partitions)`` returns the old rows to carry over.
    """
    finish_replacements(spark, path, partition_by)
    if exists(spark, path):
        old = spark.read.parquet(path)
        if whole is None:
            old = _in_partitions_of(old, new_rows, partition_by)
        else:
            old = old.where(F.col(partition_by[0]).isin(whole))
        new_rows = new_rows.unionByName(keep_old(old).select(*new_rows.columns))
    write_partitions(spark, new_rows, path, partition_by, whole)


def merge_rows(spark: SparkSession, path: str, partition_by: list[str], rows: DataFrame, key: str) -> None:
    """Merge ``rows``, one per ``key``, into their partitions: new keys are added, changed rows replace the stored ones.

    Stored rows are moved only if one of them has changed.  A merge that stopped midway is simply run again: what it
    had added is found stored and stays.
    """
    finish_replacements(spark, path, partition_by)
    if not exists(spark, path):
        write_partitions(spark, rows, path, partition_by)
        return
    _, pending = _write_pending(spark, rows, path, partition_by)
    new = spark.read.parquet(pending)
    old = _in_partitions_of(spark.read.parquet(path), new, partition_by).select(*new.columns)
    known = new.select(key).join(old.select(key), key, "left_semi")
    if not known.isEmpty():
        if not new.join(known, key, "left_semi").subtract(old.join(known, key, "left_semi")).isEmpty():
            replace_partitions(spark, path, partition_by, new, lambda stored: stored.join(new.select(key), key, "left_anti"))
            _drop_pending(spark, pending)
            return
        new = new.join(known, key, "left_anti")
    new.write.mode("append").partitionBy(*partition_by).parquet(path)
    _drop_pending(spark, pending)


class VersionedTable:
    """A table whose states live in ``<base>/v<n>`` folders, with a commit log in ``<base>/_log``.

    A version becomes current only once its number is appended to the log, which happens after
    its data is fully written; a version left half-written by a failed run is never recorded,
    and the next commit skips past its folder instead of reusing it.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _version_path(self, n: int) -> str:
        return f"{self.base}/v{n}"

    @property
    def _log(self) -> str:
        return f"{self.base}/_log"

    def current_version(self) -> int | None:
        if not exists(self.spark, self._log):
            return None
        return self.spark.read.parquet(self._log).agg(F.max("version")).first()[0]

    def read(self) -> DataFrame:
        n = self.current_version()
        if n is None:
            raise FileNotFoundError(f"no version of {self.base}")
        return self.spark.read.parquet(self._version_path(n))

    def commit(self, df: DataFrame, partition_by: list[str] | None = None, rows: int | None = None,
               dealt: bool = False) -> DataFrame:
        """Write ``df`` as the next version and return it as read back from storage.

        ``dealt`` says that the rows already lie together by partition and needn't be moved.
        With ``rows``, the version is refused if it has another number of rows, which are counted while they are written.
        """
        current = self.current_version()
        n = 0 if current is None else current + 1
        while exists(self.spark, self._version_path(n)):
            n += 1
        path = self._version_path(n)
        written = Observation()
        if partition_by and not dealt:
            df = df.hint("rebalance", *partition_by)
        if rows is not None:
            df = df.observe(written, F.count(F.lit(1)).alias("rows"))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if rows is not None and written.get["rows"] != rows:
            raise ValueError(f"{path} has {written.get['rows']} rows instead of {rows} and does not become the current version")
        self.spark.createDataFrame([(n,)], "version int").write.mode("append").parquet(self._log)
        return self.spark.read.parquet(path)
