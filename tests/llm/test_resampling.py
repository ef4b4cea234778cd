"""Importance resampling against brute force on made-up texts, and its hash table on colliding keys."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from shelfwise.llm import resampling

SCHEMA = "doc_id long, text string, score string, rank string"


def _ngrams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def brute_force(docs, target, buckets=10_000, percent=25, least_words=20, seed=7):
    hashed = lambda text: [zlib.crc32(x.encode()) % buckets for x in _ngrams(text)[1]]
    s, t = (Counter(b for text in texts for b in hashed(text)) for texts in ([x[1] for x in docs], target))
    source, wanted = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (source + buckets) / ((s[b] + 1) * (wanted + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text, *_ in docs:
        found = hashed(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r, d in zip(rows, docs) if _ngrams(d[1])[0] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for k, row in enumerate(able[:percent * len(able) // 100]):
        row[4] = k + 1
    return Counter(map(tuple, rows))


def test_equals_brute_force(spark):
    rng = random.Random(6)
    words = ["Ä", "x", "The", "the", "7", "zebra-fish", "日本語", "w" * 40] + [f"{a}{b}" for a in "abcdefgh" for b in "klmnop"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60))), "own", None) for i in range(300)]
    docs += [(900, None, None, None), (901, "", None, None), (902, "?!", None, None), (903, "the zebra " * 40_000, None, None), (None, "a " * 30, None, None)]
    target = ["The zebra fish", None, "the ak"]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(4)
    wanted = spark.createDataFrame([(1, t, None, None) for t in target], SCHEMA)
    found = resampling.resample(frame, wanted).select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert Counter(map(tuple, found)) == brute_force(docs, target)


def test_hashes_and_table():
    rng = random.Random(7)
    texts = ["".join(rng.choices("abcdé ", k=n)).encode() for n in range(1, 70) for _ in range(15)]
    sizes = np.array([len(x) for x in texts])
    ngrams = resampling.Ngrams(np.frombuffer(b"".join(texts) + b" " * 8, np.uint8), np.cumsum(sizes) - sizes, sizes)
    assert resampling.xxhash64(ngrams).tolist() == [xxhash.xxh64_intdigest(x) for x in texts]
    assert resampling.crc32(ngrams).tolist() == [zlib.crc32(x) for x in texts]
    # Three different hashes only: bytes alone tell most n-grams apart.
    table = resampling.intern(ngrams, 1000, (sizes % 3).astype(np.uint64))
    assert len({*zip(table.slots.tolist(), texts)}) == len({*texts}) == len({*table.slots.tolist()})
    assert table.counts[table.slots].tolist() == [texts.count(x) for x in texts]
    assert table.buckets[table.slots].tolist() == [zlib.crc32(x) % 1000 for x in texts]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, none).collect() == []
    one = resampling.resample(spark.createDataFrame([(1, "a b", None, None)], SCHEMA), none, least_words=0, percent=100).first()
    assert (one["n_features"], one["rank"]) == (3, 1)


def test_the_documents_table(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    assert Counter(map(tuple, resampling.corpus_resampling(spark, sf0001).collect())) == brute_force(docs, target)
