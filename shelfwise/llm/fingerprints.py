"""Document fingerprints by consistent weighted sampling.

A text's terms are its runs of five words, weighted by how often they occur.  For each sample, every term
draws its variates from its own hash, so they are the same in all documents; they and the weight give the term a value, and
the smallest value names the sample.  Two fingerprints agree in a sample with the probability of the texts'
generalised Jaccard similarity, however long they are: the sum of smaller weights over the sum of larger ones.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import words as W

SAMPLES = 128
_TERM_WORDS = 5
#: An odd multiplier for each sample; a term's product with it is the term's uniform variate.
_FACTORS = np.random.default_rng(17).integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _exponential(uniform: np.ndarray) -> np.ndarray:
    """Exponential variates that ascend with 64-bit uniform ones."""
    return -np.log1p(-((uniform >> np.uint64(12)) + 0.5) * 2.0**-52)


def _heavier(single: np.ndarray, amount: np.ndarray) -> np.ndarray:
    """The values of terms whose weights have the logarithms ``amount``, from their values at weight 1.

    Consistent weighted sampling takes gamma variates r and c of shape 2 and a uniform one, beta.  At weight 1 its value
    c * exp(-r * (1 - beta)) is exponential, so r, c and beta follow from that value and two more exponential variates,
    and a term of weight 1 needs none of them.  Values are returned on the uniform scale of ``single``.
    """
    value, rest, part = (_exponential(x) for x in (single, W.mix(single), W.mix(single + np.uint64(1))))
    r = np.log1p(rest / value) + part
    steps = np.floor((amount + part) / r)
    share = np.minimum(-np.expm1(-value * np.exp(-r * steps)), 1 - 2.0**-53)
    return np.where(steps > 0, (share * 2.0**64).astype(np.uint64), single)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """A row of 16-bit samples for each text; a text without words has zeros."""
    found = W.find_words(texts, W.SPACED)
    terms, bounds, weights = W.distinct(*W.shingles(found.hashes, found.bounds, _TERM_WORDS))
    terms = W.mix(terms + np.uint64(1))
    heavy = np.flatnonzero(weights > 1)
    amount = np.log(weights[heavy])
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    values = np.empty(len(terms), np.uint64)
    for k, factor in enumerate(_FACTORS):
        np.multiply(terms, factor, out=values)
        if len(heavy):
            values[heavy] = _heavier(values[heavy], amount)
        out[:, k] = W.mix(W.reduce_texts(np.minimum, values, bounds, 0)) >> np.uint64(48)
    out[np.diff(bounds) == 0] = 0
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of samples in which fingerprints agree, row by row."""
    return (a == b).mean(axis=1)


def _with_next(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents in partitions of whole runs of ascending doc_id, each run followed by a copy of the next document.

    The copy has copy = 1.  After the last document comes the first.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    runs = min(10_000, max(1, rows.count() // 1000))
    cuts = rows.agg(F.min("doc_id").alias("first"), F.percentile_approx(
        "doc_id", F.array(*[F.lit(i / runs) for i in range(1, runs)] or [F.lit(0.0)]), 20 * runs).alias("cuts")).first()
    starts = np.unique([c for c in [cuts["first"], *(cuts["cuts"] or [])] if c is not None]).astype(np.int64)

    def deal(batches):
        for batch in batches:
            ids = batch.column(0).fill_null(-2**63).to_numpy()
            run = np.maximum(np.searchsorted(starts, ids, "right") - 1, 0)
            heads = np.flatnonzero(np.isin(ids, starts))
            back = (run[heads] - 1) % max(1, len(starts))
            for at, where, copy in ((np.arange(len(ids)), run, 0), (heads, back, 1)):
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(at)).columns, pa.array(where.astype(np.int64)), pa.array(np.full(len(at), copy, np.int32))],
                    ["doc_id", "text", "run", "copy"])

    return (rows.mapInArrow(deal, "doc_id long, text string, run long, copy int")
            .repartition("run").sortWithinPartitions("run", "copy", "doc_id", "text"))


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every whole text and of an edited one whose last quarter comes from the next document.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next: the likeness of
    the text's fingerprint to those of the edited text and the next document.  Null texts count as empty; two
    empty texts are alike.
    """
    def all_fingerprints(texts):
        return np.concatenate([np.zeros((0, SAMPLES), np.uint16), *(fingerprints(x) for _, x in W.slices(texts))])

    def compare(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            held = rows.slice(rows.num_rows - 1)
            if rows.num_rows < 2:
                continue
            texts, keep = rows.column(1).to_pylist(), rows.column(3).to_numpy()[:-1] == 0
            edited = [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts, texts[1:])]
            plain, other = all_fingerprints(rows.column(1)), all_fingerprints(pa.array(edited, pa.string()))
            hexed = lambda prints: pa.array([x.tobytes().hex() for x in prints])
            yield pa.RecordBatch.from_arrays([
                rows.column(0).slice(0, len(edited)), pa.array([len(x) for x in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]), hexed(plain[:-1]), hexed(other),
                pa.array(likeness(plain[:-1], other)), pa.array(likeness(plain[:-1], plain[1:]))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            ).filter(pa.array(keep))

    return _with_next(docs, doc_id, text).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def corpus_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the documents table."""
    return fingerprint_documents(spark.read.parquet(f"{root}/documents.parquet"))
