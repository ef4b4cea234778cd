"""Prose quality: the perplexity of each text under models of trusted text, by words and by signs.

Both are modified Kneser-Ney models.  The word model counts all word pairs of the trusted documents in shards that grow with them, and
documents meet it by joins (``kneser_ney``).  The sign model predicts letters and signs from the two before them; with 64 signs it has at most
64^3 rows and fits in every task.  A text is kept while both perplexities lie between two quantiles of the
trusted documents of its language: noise and shouting lie above them, endless repetition below.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import kneser_ney
from shelfwise.llm import words as W
from shelfwise.session import work_dir

_N = 64
_START = _N - 1


def _sign_table() -> np.ndarray:
    """The sign of each byte: letters, one sign each for capitals and digits, white space, punctuation, parts of UTF-8."""
    signs = np.full(256, 46, np.uint32)
    signs[97:123] = np.arange(26)
    signs[65:91] = 26
    signs[48:58] = 27
    signs[[32, 9]] = 28
    signs[[10, 13]] = 29
    signs[128:192] = 30 + np.arange(64) % 16
    for i, mark in enumerate(b".,;:!?'\"()-|%&*#"):
        signs[mark] = 47 + i
    return signs


_SIGNS = _sign_table()


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code of the three signs that end at each byte, and the bounds of the texts."""
    data, offsets = W.text_bytes(texts)
    sign = _SIGNS[data]
    before = np.concatenate([[_START], sign[:-1]]).astype(np.uint32)[:len(sign)]
    starts = offsets[:-1][np.diff(offsets) > 0]
    before[starts] = _START
    earlier = np.concatenate([[_START], before[:-1]]).astype(np.uint32)[:len(sign)]
    earlier[starts] = _START
    return (earlier * _N + before) * _N + sign, offsets


def _interpolate(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney probabilities from counts[..., sign] and those of the next shorter context."""
    n = [float((counts == k).sum()) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    cut = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] and n[k] else k / 2 for k in (1, 2, 3)]
    cut = np.array([0, *np.clip(cut, 0.05, [0.95, 1.95, 2.95])])
    taken = cut[np.minimum(counts, 3).astype(int)]
    total = counts.sum(axis=-1, keepdims=True)
    spread = np.where(total > 0, taken.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1.0)
    return (counts - taken) / np.maximum(total, 1) + spread * lower


def train_quality(trusted: DataFrame, text: str = "text") -> np.ndarray:
    """Negative log probability of each sign after two others, learnt from all ``trusted`` texts."""
    def count(batches):
        for batch in batches:
            total = np.zeros(_N**3, np.int64)
            for _, texts in W.slices(batch.column(0)):
                total += np.bincount(_ngrams(texts)[0], minlength=_N**3)
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["ngram", "n"])

    table = (trusted.select(F.col(text).cast("string")).mapInArrow(count, "ngram long, n long")
             .groupBy("ngram").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(_N**3)
    counts[table["ngram"].to_numpy()] = table["n"].to_numpy()
    counts = counts.reshape(_N, _N, _N)
    pairs = (counts > 0).sum(axis=0)
    single = (pairs > 0).sum(axis=0)
    p = _interpolate(counts, _interpolate(pairs, _interpolate(single, np.full(_N, 1 / _N))))
    return -np.log(p).ravel().astype(np.float32)


def perplexity(texts: pa.Array, model: np.ndarray, steady: int = 60) -> np.ndarray:
    """Perplexity per sign.  ``steady`` signs of ordinary text are added, so that short texts don't scatter."""
    ngrams, offsets = _ngrams(texts)
    usual = 2.0
    total = W.reduce_texts(np.add, model[ngrams].astype(float), offsets, 0.0)
    return np.exp((total + steady * usual) / (np.diff(offsets) + steady))


def quality_scores(docs: DataFrame, model: np.ndarray, doc_id: str = "doc_id", text: str = "text",
                   lang: str = "lang") -> DataFrame:
    """doc_id, lang and perplexity of every whole text; a null text counts as empty."""
    return W.with_text_columns(docs, text, {"doc_id": doc_id, "lang": lang}, "perplexity double",
                               lambda texts: [perplexity(texts, model)])


def quality_limits(scores: DataFrame, labels: DataFrame, low: float = 0.001, high: float = 0.999,
                   slack: float = 1.03) -> DataFrame:
    """The perplexities (lowest, highest) between which a language's texts are kept.

    They are quantiles over all trusted documents of the language, widened by ``slack``.  Documents without a
    language form a group of their own.
    """
    ends = F.percentile_approx("perplexity", F.array(F.lit(low), F.lit(high)), 10000)
    return trusted_documents(scores, labels).groupBy(F.coalesce("lang", F.lit("")).alias("group")).agg(ends.alias("ends")).select(
        "group", (F.col("ends")[0] / slack).alias("lowest"), (F.col("ends")[1] * slack).alias("highest"))


def judge(scored: DataFrame, limits: DataFrame, lang: str, score: str) -> DataFrame:
    """Add _lowest, _highest and _kept; a language without trusted documents has no limits and stays."""
    named = limits.toDF("_group", "_lowest", "_highest")
    return (scored.join(named, F.coalesce(F.col(lang), F.lit("")) == F.col("_group"), "left").drop("_group")
            .withColumn("_kept", F.coalesce(F.col(score).between(F.col("_lowest"), F.col("_highest")), F.lit(True))))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents labelled as good."""
    return docs.join(W.sent(labels.where("quality = 1").select("doc_id").distinct()), "doc_id", "left_semi")


@contextmanager
def _rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most ``rows`` rows to Python at once; whole texts are long, and tasks hold a batch on both sides."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def word_perplexities(docs: DataFrame, labels: DataFrame, text: str = "text", steady: int = 20) -> DataFrame:
    """doc_id, lang, key, group and word_perplexity of every whole text (doc_id, text, lang); repeated rows give one.

    Texts of a group have the same language and were scored by the same model.  ``steady`` words as probable as those of
    the group's trusted documents are added, so that short texts don't scatter.
    """
    work_dir(docs.sparkSession)
    own = docs.select("doc_id", "lang", F.col(text).alias("text"), W.text_key(text).alias("key"))
    group = F.concat(kneser_ney.half("text").cast("string"), F.lit(" "), F.coalesce("lang", F.lit("")))
    names = own.select("key", "doc_id", "lang", group.alias("group")).dropDuplicates(["key"])
    with _rows_at_once(docs.sparkSession, 200):
        model = kneser_ney.train(trusted_documents(own, labels).select("text"))
        scores = names.join(kneser_ney.score(own.select("key", "text"), model), "key").checkpoint()
    usual = (trusted_documents(scores, labels).groupBy("group")
             .agg((F.sum("score") / F.sum("n_tokens")).alias("usual")).checkpoint())
    mean = (F.col("score") + steady * F.coalesce("usual", F.lit(0.0))) / (F.col("n_tokens") + steady)
    return scores.join(F.broadcast(usual), "group", "left").select("doc_id", "lang", "key", "group", F.exp(-mean).alias("word_perplexity"))


def judge_words(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Word perplexities with the limits of each text's group (_lowest, _highest) and whether it lies between them (_kept)."""
    scores = word_perplexities(docs, labels, text)
    limits = quality_limits(scores.select("doc_id", F.col("group").alias("lang"), F.col("word_perplexity").alias("perplexity")),
                            labels, slack=1.1)
    return judge(scores, limits, "group", "word_perplexity")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents (doc_id, text, lang, ...) of ordinary prose, with all their columns.

    Without trusted documents everything stays.
    """
    model = train_quality(trusted_documents(docs, labels))
    limits = quality_limits(quality_scores(docs, model), labels).checkpoint()
    poor = judge_words(docs, labels).where(~F.col("_kept")).select(F.col("key").alias("_poor")).distinct().checkpoint()
    names, plain = docs.columns, [f"_{i}" for i in range(len(docs.columns))]  # columns of any name
    text, at = (plain[names.index(c)] for c in ("text", "lang"))
    docs = docs.toDF(*plain)
    docs = docs.join(W.sent(poor), W.text_key(text, plain[names.index("doc_id")]) == F.col("_poor"), "left_anti")
    scored = W.with_text_columns(docs, text, {c: c for c in plain}, "_score double", lambda texts: [perplexity(texts, model)])
    return judge(scored, limits, at, "_score").where("_kept").select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(names)])


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Both perplexities of every document of the documents table, their limits, and whether it is kept."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = train_quality(trusted_documents(docs, labels))
    scores = quality_scores(docs.withColumn("_id", F.struct("doc_id", W.text_key("text").alias("key"))), model, "_id").select(
        "doc_id.*", "lang", "perplexity").checkpoint()
    words = judge_words(docs, labels).dropDuplicates(["key"]).select(
        "key", "word_perplexity", F.col("_lowest").alias("word_lowest"), F.col("_highest").alias("word_highest"), F.col("_kept").alias("word_kept"))
    return judge(scores, quality_limits(scores, labels), "lang", "perplexity").join(words, "key").select(
        "doc_id", "lang", "perplexity", F.col("_lowest").alias("lowest"), F.col("_highest").alias("highest"),
        "word_perplexity", "word_lowest", "word_highest", (F.col("_kept") & F.col("word_kept")).alias("kept"))
