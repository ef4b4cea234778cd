"""Draw documents that look like a target corpus, by importance weights over hashed n-grams.

Runs of one and two words fall into a fixed number of buckets.  A document's weight is the mean log ratio by which its buckets are
more frequent in the target than in all documents, and adding Gumbel noise to the weights makes the highest scores a random draw
without replacement.  Tasks intern the n-grams of each run of texts in a hash table, so that an n-gram's bucket is computed once.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm import words as W
from shelfwise.session import work_dir

#: The five constants of the 64-bit xxHash.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(x) for x in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
#: From this length on, n-grams are hashed and compared one by one.
_LONG = 32
_BYTES = [np.uint64((1 << 8 * k) - 1) for k in range(8)] + [np.uint64(2**64 - 1)]


def _crc_table() -> np.ndarray:
    """Remainders of all bytes for the reversed polynomial 0xEDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


class Ngrams(NamedTuple):
    """Runs of words, each joined by one space: data[starts[i]:starts[i] + sizes[i]]; ``data`` ends with eight more bytes."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def eight(self, at: np.ndarray) -> np.ndarray:
        """The eight bytes from each position as one number."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[at]

    def bytes(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.starts[i] + self.sizes[i]].tobytes()


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def xxhash64(ngrams: Ngrams) -> np.ndarray:
    """The 64-bit xxHash (seed 0) of each n-gram."""
    at, left = ngrams.starts.copy(), ngrams.sizes.copy()
    out = _P5 + left.astype(np.uint64)
    while len(on := np.flatnonzero(left >= 8)) and (left[on] < _LONG).any():
        on = on[left[on] < _LONG]
        out[on] = _turn(out[on] ^ _turn(ngrams.eight(at[on]) * _P2, 31) * _P1, 27) * _P1 + _P4
        at[on] += 8
        left[on] -= 8
    on = np.flatnonzero((left >= 4) & (left < 8))
    out[on] = _turn(out[on] ^ (ngrams.eight(at[on]) & _BYTES[4]) * _P1, 23) * _P2 + _P3
    at[on] += 4
    left[on] -= 4
    for k in range(3):
        on = np.flatnonzero((left > k) & (left < 4))
        out[on] = _turn(out[on] ^ ngrams.data[at[on] + k].astype(np.uint64) * _P5, 11) * _P1
    out = (out ^ out >> np.uint64(33)) * _P2
    out = (out ^ out >> np.uint64(29)) * _P3
    out ^= out >> np.uint64(32)
    for i in np.flatnonzero(ngrams.sizes >= _LONG):
        out[i] = xxhash.xxh64_intdigest(ngrams.bytes(i))
    return out


def crc32(ngrams: Ngrams) -> np.ndarray:
    """The unsigned crc32 of each n-gram."""
    out = np.full(len(ngrams.starts), 0xFFFFFFFF, np.uint32)
    on, k = np.flatnonzero(ngrams.sizes < _LONG), 0
    while len(on := on[ngrams.sizes[on] > k]):
        out[on] = _CRC[(out[on] ^ ngrams.data[ngrams.starts[on] + k]) & np.uint32(255)] ^ out[on] >> np.uint32(8)
        k += 1
    out = ~out
    for i in np.flatnonzero(ngrams.sizes >= _LONG):
        out[i] = zlib.crc32(ngrams.bytes(i))
    return out


def _same(ngrams: Ngrams, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether n-grams ``one`` and ``other`` have the same bytes."""
    sizes = ngrams.sizes[one]
    same = sizes == ngrams.sizes[other]
    for k in range(0, _LONG, 8):
        on = np.flatnonzero(same & (sizes > k) & (sizes < _LONG))
        differ = ngrams.eight(ngrams.starts[one[on]] + k) ^ ngrams.eight(ngrams.starts[other[on]] + k)
        same[on] = differ & np.array(_BYTES)[np.minimum(sizes[on] - k, 8)] == 0
    for i in np.flatnonzero(same & (sizes >= _LONG)):
        same[i] = one[i] == other[i] or ngrams.bytes(one[i]) == ngrams.bytes(other[i])
    return same


class Interned(NamedTuple):
    """A hash table of n-grams: each occurrence's slot, and each slot's bucket and count (0 where it is free)."""

    slots: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def intern(ngrams: Ngrams, buckets: int, hashes: np.ndarray | None = None) -> Interned:
    """Put n-grams into an open-addressed table; those with equal hashes share a slot only if their bytes are equal."""
    n = len(ngrams.starts)
    hashes = xxhash64(ngrams) if hashes is None else hashes
    size = 1 << max(4, (2 * n).bit_length())
    slots, owner = (hashes & np.uint64(size - 1)).astype(np.int64), np.full(size, -1)
    open_ = np.arange(n)
    while len(open_):
        at = slots[open_]
        free = owner[at] < 0
        owner[at[free]] = open_[free]
        held = owner[at]
        stays = hashes[held] == hashes[open_]
        stays[stays] = _same(ngrams, held[stays], open_[stays])
        open_ = open_[~stays]
        slots[open_] = slots[open_] + 1 & size - 1
    used = np.flatnonzero(owner >= 0)
    bucket = np.zeros(size, np.int64)
    bucket[used] = crc32(Ngrams(ngrams.data, ngrams.starts[owner[used]], ngrams.sizes[owner[used]])) % np.uint32(buckets)
    return Interned(slots, bucket, np.bincount(slots, minlength=size))


def text_ngrams(texts: pa.Array) -> tuple[Ngrams, np.ndarray, np.ndarray]:
    """All words and then all pairs of neighbouring words of the texts, with each text's bounds among the words and the pairs."""
    found = W.find_words(texts, W.ALNUM)
    sizes = found.ends - found.starts
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    data = np.full(starts[-1] + 8, 32, np.uint8)
    letters = found.data[W.ALNUM[found.data]]
    data[np.arange(len(letters)) + np.repeat(np.arange(len(sizes)), sizes)] = letters
    paired = np.ones(len(sizes), bool)
    paired[found.bounds[1:][np.diff(found.bounds) > 0] - 1] = False
    pair = np.flatnonzero(paired)
    ngrams = Ngrams(data, np.concatenate([starts[:-1], starts[pair]]), np.concatenate([sizes, starts[pair + 2] - starts[pair] - 1 if len(pair) else pair]))
    return ngrams, found.bounds, np.searchsorted(pair, found.bounds)


def bucket_counts(docs: DataFrame, buckets: int = 10_000, text: str = "text") -> np.ndarray:
    """How many n-grams of all whole texts fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in W.slices(batch.column(0), 1 << 20):
                table = intern(text_ngrams(texts)[0], buckets)
                np.add.at(total, table.buckets[table.counts > 0], table.counts[table.counts > 0])
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    found = (docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in the target and the source, in thousandths, rounded down."""
    s, t, n = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, n_features and weight (the mean gain of a text's n-grams, rounded down; 0 without any)."""
    def compute(texts):
        ngrams, words, pairs = text_ngrams(texts)
        table = intern(ngrams, len(gains))
        gain = gains[table.buckets][table.slots]
        total = sum(W.reduce_texts(np.add, x, bounds, 0) for x, bounds in ((gain[:words[-1]], words), (gain[words[-1]:], pairs)))
        n = np.diff(words) + np.diff(pairs)
        return [np.diff(words), n, total // np.maximum(n, 1)]

    return W.with_text_columns(docs, text, {"doc_id": doc_id}, "n_words long, n_features long, weight long", compute)


def draw(weighed: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Add score (weight and Gumbel noise) and rank: the places of the drawn documents, null for all others.

    Of the documents with at least ``least_words`` words, ``percent`` % are drawn; ties go to the smaller doc_id.  The noise depends only on
    ``seed`` and doc_id, a null one reading as ''.
    """
    work_dir(weighed.sparkSession)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    long_enough = F.col("n_words") >= least_words
    # The sorted rows are stored, so that a row's place in its partition and the partitions' sizes give its rank.
    ordered = (weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
               .sort(F.desc(long_enough), F.desc("score"), "doc_id").withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_at", 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"), F.count_if(long_enough).alias("_long"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    drawn = F.call_function("div", percent * F.sum("_long").over(Window.partitionBy(F.lit(0))), F.lit(100))
    sizes = sizes.select("_part", before.alias("_before"), drawn.alias("_drawn"))  # a row for each partition
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return (ordered.withColumn("_part", part).join(F.broadcast(sizes), "_part")
            .withColumn("rank", F.when(rank <= F.col("_drawn"), rank)).drop("_part", "_at", "_before", "_drawn"))


def resample(docs: DataFrame, target: DataFrame, buckets: int = 10_000, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of all ``docs``; a null text has no words, repeated rows count again."""
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    work_dir(docs.sparkSession)
    # Stored first, because sorting reads its input twice.
    return draw(weigh_documents(docs, gains).checkpoint(), percent, least_words, seed)


def corpus_resampling(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents table, drawn by likeness to the benchmark texts."""
    docs, target = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
