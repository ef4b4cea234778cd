"""Groups of near-duplicate documents: MinHash banding, exact verification and connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import words as W
from shelfwise.llm.components import connected_components
from shelfwise.session import work_dir


#: Buckets of up to this many documents are compared pair by pair where they hold several components.
_SMALL_BUCKET = 32


def _universal_hashes(n: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(5).integers(0, 2**63, (2, n), dtype=np.uint64)
    return draw[0] * np.uint64(2) + np.uint64(1), draw[1]


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text, ascending, and their bounds."""
    found = W.find_words(texts, W.SPACED)
    values, bounds, _ = W.distinct(*W.shingles(found.hashes, found.bounds, size))
    return values, bounds


def signatures(docs: DataFrame, doc_id: str, text: str, size: int, bands: int, rows: int) -> DataFrame:
    """Per document its number of shingles, two sums that identify the set, and a hash for each band of minima."""
    factor, shift = _universal_hashes(bands * rows)

    def compute(texts):
        values, bounds = shingle_sets(texts, size)
        spread = W.mix(values + np.uint64(1))
        keys = np.zeros((len(texts), bands), np.uint64)
        for k in range(bands * rows):
            least = W.reduce_texts(np.minimum, spread * factor[k] + shift[k], bounds, 0)
            keys[:, k // rows] = W.mix(keys[:, k // rows] * np.uint64(31) + least + np.uint64(k))
        sums = [W.reduce_texts(np.add, x, bounds, 0).view(np.int64) for x in (spread, W.mix(spread))]
        lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * bands,
                                         pa.array(keys.view(np.int64).ravel()))
        return [np.diff(bounds), *sums, lists]

    return W.with_text_columns(docs, text, {"doc": doc_id},
                               "n_shingles long, sum_a long, sum_b long, bands array<long>", compute)


def _sets(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    def compute(texts):
        values, bounds = shingle_sets(texts, size)
        raw = pa.Array.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(values)])
        return [raw]

    return W.with_text_columns(docs, text, {"doc": doc_id}, "shingles binary", compute)


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose whole shingle sets reach the similarity."""
    def run(batches):
        for batch in batches:
            sides = [batch.column(i) for i in (2, 3)]
            good = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a, b = (np.frombuffer(side[i].as_buffer(), np.uint64) for side in sides)
                if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                    both = np.sort(np.concatenate([a, b]), kind="stable")
                    common = int((both[1:] == both[:-1]).sum())
                    good[i] = 100 * common >= percent * (len(both) - common)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["u", "v"]).filter(pa.array(good))

    return (pairs.join(sets.select(F.col("doc").alias("u"), F.col("shingles").alias("a")), "u")
            .join(sets.select(F.col("doc").alias("v"), F.col("shingles").alias("b")), "v")
            .select("u", "v", "a", "b").mapInArrow(run, "u long, v long"))


def _prefix_pairs(docs: DataFrame, percent: int) -> DataFrame:
    """Every pair (u, v) of different components that can reach the similarity, by prefix and position.

    Each set is ordered from its rarest shingle on.  Sets that are alike enough share a shingle near their beginnings,
    and those before the first one they share count against them, so the many shingles that all copies
    of a text have in common lead to no pairs.
    """
    def unpack(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                values = np.frombuffer(batch.column(2)[i].as_buffer(), np.int64)
                n = len(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, x)) for x in (batch.column(0)[i].as_py(), batch.column(1)[i].as_py(), n)]
                    + [pa.array(values)], ["doc", "component", "n", "shingle"])

    entries = docs.select("doc", "component", "shingles").mapInArrow(
        unpack, "doc long, component long, n long, shingle long").checkpoint()
    shared = entries.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    ordered = (entries.join(shared, "shingle").groupBy("doc", "component", "n")
               .agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("order")))
    # Shingles of one document alone come first; 'at' counts them and those before this one.
    heads = (ordered.select("doc", "component", "n", (F.col("n") - F.size("order")).alias("alone"),
                            F.posexplode("order").alias("place", "entry"))
             .select("doc", "component", "n", (F.col("alone") + F.col("place")).alias("at"), "entry.shingle")
             .where(100 * (F.col("n") - F.col("at")) >= percent * F.col("n"))).checkpoint()
    u, v = heads.alias("u"), heads.alias("v")
    common = F.least(F.expr("u.n - u.at"), F.expr("v.n - v.at"))
    return (u.join(v, (F.col("u.shingle") == F.col("v.shingle")) & (F.col("u.doc") < F.col("v.doc"))
                   & (F.col("u.component") != F.col("v.component"))
                   & (100 * common >= percent * (F.expr("u.n + v.n") - common)))
            .select(F.col("u.doc").alias("u"), F.col("v.doc").alias("v")).distinct())


def _with_leads(entries: DataFrame) -> DataFrame:
    """Each document's buckets (doc, bucket, lead); a bucket's lead is the document that shares buckets with the most others.

    The text that all near copies of a group come from is likest to each of them and shares most buckets.
    """
    near = entries.groupBy("doc").agg(F.sum("n").alias("near"))
    ranked = entries.join(near, "doc").select("bucket", "doc", "near").checkpoint()
    leads = ranked.groupBy("bucket").agg(F.min(F.struct(-F.col("near"), "doc"))["doc"].alias("lead"))
    return ranked.drop("near").join(leads, "bucket")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                          percent: int = 80, bands: int = 24, rows: int = 4) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked when the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``percent`` / 100; component_id is the smallest doc_id reachable over links.

    Documents with equal sets are grouped first, and one of each group goes on.  Documents that
    agree on all ``rows`` minima of one of the ``bands`` are candidates (24 bands of 4 miss a pair at
    0.8 similarity about once in 300,000).  Within a band's bucket, each document is first verified against
    the smallest one.  Most of a bucket is then one component, and only pairs that still lie in different components
    are verified afterwards: all of them in small buckets, and in larger ones those that a prefix filter on the whole
    sets leaves.  So large groups of near copies never expand into all their pairs and no link that joins components is lost.

    Null and empty texts have no shingles and stay alone.  ``doc_id`` must be a whole number, unique and not null.
    """
    work_dir(docs.sparkSession)
    found = signatures(docs, doc_id, text, shingle_words, bands, rows).checkpoint()
    kinds = (found.where("n_shingles > 0").groupBy("n_shingles", "sum_a", "sum_b")
             .agg(F.min("doc").alias("first")))
    firsts = found.join(kinds.select(F.col("first").alias("doc")), "doc", "left_semi")
    entries = firsts.select("doc", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = _with_leads(entries.join(shared, "bucket")).checkpoint()
    wanted = members.select(F.col("doc").alias(doc_id)).distinct()
    sets = _sets(docs.select(doc_id, text).join(wanted, doc_id, "left_semi"), doc_id, text,
                 shingle_words).checkpoint()

    stars = members.where("doc != lead").select(F.col("lead").alias("u"), F.col("doc").alias("v")).distinct()
    links = _verify(stars, sets, percent).checkpoint()
    groups = connected_components(links).checkpoint()

    labelled = (members.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
                .withColumn("component", F.coalesce("component", "doc")))
    leads = groups.select(F.col("node").alias("lead"), F.col("component").alias("lead_component"))
    labelled = (labelled.join(leads, "lead", "left")
                .withColumn("lead_component", F.coalesce("lead_component", "lead")).checkpoint())
    mixed = (labelled.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                            F.max("component").alias("high")).where("low != high"))
    labelled = labelled.join(mixed.select("bucket", "n"), "bucket").checkpoint()
    small = labelled.where(F.col("n") <= _SMALL_BUCKET)
    apart = small.where("component != lead_component and doc != lead")
    rest = small.where("doc != lead").select("bucket", F.col("doc").alias("other"),
                                             F.col("component").alias("other_component"))
    pairs = (apart.join(rest, "bucket").where("component != other_component")
             .select(F.least("doc", "other").alias("u"), F.greatest("doc", "other").alias("v")))
    crowded = labelled.where(F.col("n") > _SMALL_BUCKET).select("doc", "component").distinct()
    pairs = pairs.unionByName(_prefix_pairs(crowded.join(sets, "doc"), percent)).distinct()
    more = _verify(pairs, sets, percent).checkpoint()
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("u"), F.col("component").alias("v"))
                                      .unionByName(more)).checkpoint()

    named = (kinds.join(groups.withColumnRenamed("node", "first"), "first", "left")
             .select("n_shingles", "sum_a", "sum_b", F.coalesce("component", "first").alias("component")))
    return (found.select("doc", "n_shingles", "sum_a", "sum_b")
            .join(named, ["n_shingles", "sum_a", "sum_b"], "left")
            .select(F.col("doc").alias("doc_id"), "n_shingles", F.coalesce("component", "doc").alias("component_id"))
            .withColumn("kept", F.expr("doc_id = component_id")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without all but one of each group of near duplicates, with all their columns.

    The document with the smallest doc_id of a group stays.  ``doc_id`` may have any type, and nulls.  Rows that repeat a doc_id
    with another text are documents of their own; rows that repeat both are one document and stay or go together.
    """
    own = docs.select(W.text_key(text, doc_id).alias("key"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    groups = near_duplicate_groups(own, "key", "text", **options).select(F.col("doc_id").alias("key"), "component_id").checkpoint()
    first = (groups.join(own.select("key", "id"), "key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first")))
    return W.drop_texts(docs, groups.join(first.select("first.key"), "key", "left_anti").select("key"), doc_id, text)


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table on sets of four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=4)
