"""How the sources of each language differ in their choice of words.

Every group of a language and a source gets the smoothed share, in billionths, that each common word of the language has in it.
Two reports follow: how far each two sources of a language lie apart, summed over all common words, and the words that a source uses
more than its language does.  A word's excess depends only on its counts in the group and in the language, so words are
ranked as cells of equal counts, and only cells that reach the report are expanded into words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm import words as W
from shelfwise.session import work_dir

#: Letters of any script: [^\x00-\x40\x5B-\x60\x7B-\x7F]+ after lower-casing A-Z
LETTERS = W.ALNUM.copy()
LETTERS[48:58] = False
#: What is added to each count, so that unseen words have a share.
_ADDED = 5
#: About how many (word, source) cells a task compares at once.
_CELLS = 1 << 15


def _share(count, total, div=np.floor_divide):
    """1 + floor(10^9 * (count + 5) / total) for arrays or columns, by long division in whole numbers."""
    share, rest = 0, count + _ADDED
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + div(rest, total), rest % total
    return share + 1


def _column_share(count: str, total: str):
    return _share(F.col(count), F.col(total), lambda a, b: F.call_function("div", a, b))


def word_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents that have it), counted in the tasks first; null reads as ''."""
    def count(texts: pa.Array, groups: pa.Array) -> pa.RecordBatch:
        found = W.find_words(texts, LETTERS)
        ends = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
        letters = pa.py_buffer(found.data[LETTERS[found.data]])
        terms = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), letters]).dictionary_encode()
        kinds, groups = max(1, len(terms.dictionary)), groups.dictionary_encode()
        owner = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
        in_text, n = np.unique(owner * kinds + terms.indices.to_numpy(), return_counts=True)
        cell = groups.indices.to_numpy()[in_text // kinds].astype(np.int64) * kinds + in_text % kinds
        order = np.argsort(cell, kind="stable")
        cells, first = np.unique(cell[order], return_index=True)
        return pa.RecordBatch.from_arrays([
            groups.dictionary.take(pa.array(cells // kinds)), terms.dictionary.take(pa.array(cells % kinds)).cast(pa.string()),
            pa.array(np.add.reduceat(n[order], first) if len(first) else first), pa.array(np.diff(np.append(first, len(order))))],
            ["_group", "term", "n", "docs"])

    def run(batches):
        for batch in batches:
            for first, texts in W.slices(batch.column(0), 1 << 23):
                yield count(texts, batch.column(1).slice(first, len(texts)))

    # Language and source travel as one string, with the length of the first in front.
    group = F.concat(F.char_length("lang").cast("string"), F.lit(" "), "lang", "source")
    size = F.substring_index("_group", " ", 1).cast("int")
    start = F.length(F.substring_index("_group", " ", 1)) + 2
    found = (_named(docs, lang, source, text).select("text", group.alias("_group"))
             .mapInArrow(run, "_group string, term string, n long, docs long")
             .groupBy("_group", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return found.select(F.substring("_group", start, size).alias("lang"),
                        F.substring("_group", start + size, F.length("_group")).alias("source"), "term", "n", "docs")


def _named(docs: DataFrame, lang: str, source: str, *others: str) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in zip((lang, source, *others), ("lang", "source", "text"))])


def _distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed differences of shares between each two sources of a language, by blocks of words."""
    def compare(key, counted: pa.Table, sources: pa.Table) -> pa.Table:
        names, totals = sources["source"].combine_chunks(), sources["total"].to_numpy()
        terms = counted["term"].combine_chunks().dictionary_encode()
        at, source = terms.indices.to_numpy(), pc.index_in(counted["source"], value_set=names).to_numpy()
        n, width, sums = counted["n"].to_numpy(), len(names), np.zeros((len(names), len(names)), np.int64)
        order, step = np.argsort(at, kind="stable"), max(1, _CELLS // max(1, width))
        for first in range(0, len(terms.dictionary), step):
            rows = order[slice(*np.searchsorted(at[order], (first, first + step)))]
            share = np.zeros((min(step, len(terms.dictionary) - first), width), np.int64)
            share[at[rows] - first, source[rows]] = n[rows]
            share = _share(share, totals)
            for i in range(width):
                sums[i] += np.abs(share - share[:, i:i + 1]).sum(axis=0)
        one, other = np.nonzero(~np.eye(width, dtype=bool))
        return pa.table({"lang": pa.repeat(key[0], len(one)), "source": names.take(pa.array(one)), "item": names.take(pa.array(other)),
                         "value": sums[one, other]})

    cells = groups.agg(F.max(F.col("kinds") * F.col("sources"))).first()[0] or 0
    blocks = cells // _CELLS + 1
    counts = counts.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    dealt = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    return (counts.select("lang", "block", "source", "term", "n").groupBy("lang", "block")
            .cogroup(dealt.select("lang", "block", "source", "total").groupBy("lang", "block"))
            .applyInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def _excess(counts: DataFrame, groups: DataFrame, ranks: int) -> DataFrame:
    """The words whose share in a group exceeds that in its language most, with their ranks."""
    cell = ["lang", "source", "n", "lang_n"]
    excess = _column_share("n", "total") - _column_share("lang_n", "lang_total")
    cells = (counts.groupBy(*cell).agg(F.count("*").alias("terms")).join(groups, ["lang", "source"])
             .select(*cell, "terms", excess.alias("value")).where("value > 0"))
    # Every value has at least one word, so no more than ``ranks`` different ones can matter.
    group = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = (cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
              .withColumn("_place", F.row_number().over(group)).where(F.col("_place") <= ranks)
              .withColumn("before", F.sum("terms").over(group) - F.col("terms")).where(F.col("before") < ranks))
    reached = cells.drop("terms").join(values.select("lang", "source", "value", "before"), ["lang", "source", "value"])
    equal = Window.partitionBy("lang", "source", "value").orderBy("term")
    return (counts.join(reached, cell).withColumn("_place", F.row_number().over(equal)).where(F.col("_place") <= ranks)
            .withColumn("rank", (F.col("before") + F.col("_place")).cast("int")).where(F.col("rank") <= ranks)
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def audit_sources(docs: DataFrame, least_docs: int = 30, ranks: int = 50, text: str = "text", lang: str = "lang",
                  source: str = "source") -> DataFrame:
    """Distances between sources (part 'pair') and each source's own words (part 'term'), ranked in every group.

    Common words are those in at least ``least_docs`` documents of their language; part 'term' ends at ``ranks``.  A null text, language
    or source reads as ''.  Groups without common words still have distances.  Repeated rows count again.
    """
    work_dir(docs.sparkSession)
    counts = word_counts(docs, text, lang, source).checkpoint()
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= least_docs).drop("docs"))
    counts = counts.drop("docs").join(kept, ["lang", "term"]).checkpoint()
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("group_n"))
    kinds = kept.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("lang_n").alias("lang_n"))
    groups = _named(docs, lang, source).distinct()
    sources = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    total = lambda n: F.coalesce(n, F.lit(0)) + _ADDED * F.coalesce("kinds", F.lit(0))
    groups = (groups.join(sources, "lang").join(sums, ["lang", "source"], "left").join(kinds, "lang", "left")
              .select("lang", "source", "sources", F.coalesce("kinds", F.lit(0)).alias("kinds"), total("group_n").alias("total"),
                      total("lang_n").alias("lang_total")).checkpoint())
    near = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _distances(counts, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                                              F.row_number().over(near).alias("rank"))
    return pairs.unionByName(_excess(counts, groups, ranks))


def corpus_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the documents table."""
    return audit_sources(spark.read.parquet(f"{root}/documents.parquet"))
