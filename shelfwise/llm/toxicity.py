"""Toxic documents and their offending sentences, learnt from document labels alone.

Multiple-instance learning: a document is a bag of sentences, each sentence gets a logistic score
from its words and word beginnings, and a noisy-or combines them: a document is toxic unless every
sentence is harmless.  Training fits the sentence weights to document labels through that formula.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import words as W

_BITS = 20
#: Beginnings of words, in bytes, that count as features beside whole words.
_STEMS = (4, 5)
_BREAKS = np.isin(np.arange(256), list(b".!?\n"))


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def _features(found: W.Words) -> np.ndarray:
    """Hashed features of each word, one column for the word and one for each beginning."""
    stems = [W.hash_spans(found.data, found.starts, np.minimum(found.ends, found.starts + n)) * np.uint64(2 * n + 1)
             for n in _STEMS]
    return np.stack([found.hashes, *stems], axis=1) >> np.uint64(64 - _BITS)


def _sentences(found: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each sentence, and each text's bounds among the sentences."""
    breaks = np.union1d(np.flatnonzero(_BREAKS[found.data]), found.offsets - 1)
    place = np.searchsorted(breaks, found.starts)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return first, np.searchsorted(first, found.bounds)


def _sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled documents, the same ones on every run."""
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = 6000, steps: int = 200) -> ToxicityModel:
    """Fit the sentence scorer to ``labels`` (doc_id, toxic) on at most ``sample_docs`` documents.

    Null labels are left out.  Without any toxic document the model finds nothing toxic.
    """
    def compute(texts):
        found = W.find_words(texts, W.ALNUM)
        features, (first, bounds) = _features(found).astype(np.uint32), _sentences(found)
        size = np.diff(np.append(first, len(found.starts))).astype(np.uint32)
        return [pa.array([features[a:b].tobytes() for a, b in zip(found.bounds, found.bounds[1:])]),
                pa.array([size[a:b].tobytes() for a, b in zip(bounds, bounds[1:])])]

    rows = W.with_text_columns(_sample(docs, labels, sample_docs), "text", {"doc_id": "doc_id", "toxic": "toxic"},
                               "features binary, sizes binary", compute).toArrow().sort_by("doc_id")
    label = rows["toxic"].to_numpy().astype(float)
    if not label.any():
        return ToxicityModel(np.zeros(1 << _BITS, np.float32), -20.0)
    features = [np.frombuffer(x.as_buffer(), np.uint32).reshape(-1, 1 + len(_STEMS)) for x in rows["features"]]
    sizes = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows["sizes"]]
    sentence_doc = np.repeat(np.arange(len(sizes)), [len(x) for x in sizes])

    # Features that occur in too few documents, or not more often in toxic ones, keep a weight of 0.
    total, toxic = np.zeros(1 << _BITS), np.zeros(1 << _BITS)
    for own, bad in zip(features, label):
        seen = np.unique(own)
        total[seen] += 1
        toxic[seen] += bad
    rate = label.mean()
    useful = (toxic >= 2) & (toxic - total * rate > 3 * np.sqrt(total * rate * (1 - rate)) + 1)
    number = np.cumsum(useful) - 1
    entry, where, before = [], [], 0
    for own, size in zip(features, sizes):
        at, column = np.nonzero(useful[own])
        entry.append(number[own[at, column]])
        where.append(np.searchsorted(np.cumsum(size), at, "right") + before)
        before += len(size)
    entry, where = np.concatenate(entry), np.concatenate(where)

    w = np.zeros(int(useful.sum()) + 1)
    w[-1] = -6.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.clip(np.bincount(where, w[:-1][entry], len(sentence_doc)) + w[-1], -30, 30)
        p = 1 / (1 + np.exp(-z))
        bag = -np.expm1(-np.bincount(sentence_doc, np.logaddexp(0, z), len(label)))
        pull = np.where(label > 0, (1 - bag) / np.maximum(bag, 1e-9), -1.0)[sentence_doc] * p
        slope = np.append(np.bincount(entry, pull[where], len(w) - 1) - 0.02 * w[:-1], pull.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(1 << _BITS, np.float32)
    weights[useful] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def _score(model: ToxicityModel, texts: pa.Array):
    found = W.find_words(texts, W.ALNUM)
    first, bounds = _sentences(found)
    z = model.bias + (np.add.reduceat(model.weights[_features(found)].sum(axis=1), first) if len(first) else np.zeros(0))
    harm = np.logaddexp(0, z)
    return -np.expm1(-W.reduce_texts(np.add, harm, bounds, 0.0)), z, first, bounds, found


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, score (0 to 1) and the offending sentences of every whole text.

    ``offending`` lists start and stop (in characters) and score of each sentence at 0.5 or more.  Null, empty and wordless
    texts score 0.
    """
    def compute(texts):
        score, z, first, bounds, found = _score(model, texts)
        last = np.append(first[1:], len(found.starts)) - 1
        spans = [[] for _ in texts]
        for s in np.flatnonzero(z >= 0):
            doc = int(np.searchsorted(bounds, s, "right")) - 1
            begin = found.offsets[doc]
            chars = lambda stop: int(((found.data[begin:stop] & 0xC0) != 0x80).sum())
            spans[doc].append({"start": chars(found.starts[first[s]]), "stop": chars(found.ends[last[s]]),
                               "score": float(1 / (1 + np.exp(-z[s])))})
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())]))
        return [score, pa.array(spans, kind)]

    return W.with_text_columns(docs, text, {"doc_id": doc_id},
                               "score double, offending array<struct<start: bigint, stop: bigint, score: double>>", compute)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    return W.filter_texts(docs, text, lambda texts: _score(model, texts)[0] < limit)


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the documents table; a fifth of the documents is held out from training."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"), "offending")
