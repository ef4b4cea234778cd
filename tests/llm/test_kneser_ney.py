"""The word model of trusted texts against brute force, on made-up texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import kneser_ney, quality
from shelfwise.llm import words as W

SCHEMA = "key long, text string"


def discounts(counts):
    n = [sum(c == k for c in counts) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    cut = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] and n[k] else k / 2 for k in (1, 2, 3)]
    return lambda c: 0 if not c else min(max(cut[min(c, 3) - 1], 0.05), min(c, 3) - 0.05)


def brute_force(trusted, text, most_words):
    """Natural log probability of ``text`` under the trusted texts of the other half."""
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    half = lambda t: zlib.crc32((t or "").encode()) % 2
    frequent = Counter(w for t in trusted for w in words(t))
    assert len(frequent) <= most_words or len(set(sorted(frequent.values())[-most_words - 1:][:2])) == 2  # no tie at the limit
    known = {w for w, _ in frequent.most_common(most_words)}
    tokens = lambda t: ["<end>", *[w if w in known else "<other>" for w in words(t)], "<end>"]
    pairs = Counter(p for t in trusted if half(t) != half(text) for p in zip(tokens(t), tokens(t)[1:]))
    kinds = len(known) + 2
    ended = Counter(w for _, w in pairs)
    cut, low = discounts(pairs.values()), discounts(ended.values())
    freed = sum(low(c) for c in ended.values())
    alone = lambda w: (ended[w] - low(ended[w]) + freed / kinds) / len(pairs) if pairs else 1 / kinds
    total, spread = Counter(), Counter()
    for (u, _), c in pairs.items():
        total[u] += c
        spread[u] += cut(c)

    def probability(u, w):
        c = pairs[u, w]
        return (c - cut(c) + spread[u] * alone(w)) / total[u] if total[u] else alone(w)

    for u in list(total)[:5]:
        seen = {w for _, w in pairs} | known | {"<end>", "<other>"}
        assert sum(probability(u, w) for w in seen) == pytest.approx(1)
    return sum(math.log(probability(u, w)) for u, w in zip(tokens(text), tokens(text)[1:])), len(tokens(text)) - 1


@pytest.mark.parametrize("most_words", [4, 1000])
def test_scores_equal_brute_force(spark, most_words):
    rng = random.Random(8)
    words = ["Der", "der", "Ähre", "x,", "7", "日本"] + [f"{a}{b}" for a in "abcde" for b in "klmno"]
    prose = lambda n: " ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=n))
    texts = [None, "", " \n", "new words only", prose(20_000)] + [prose(rng.randint(0, 30)) for _ in range(150)]
    trusted = texts[2:70] + texts[60:64]
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in trusted], "text string").repartition(3), most_words)
    rows = list(enumerate(texts)) + [(9, texts[9])]
    found = {r["key"]: r for r in kneser_ney.score(spark.createDataFrame(rows, SCHEMA).repartition(4), model).collect()}
    assert len(found) == len(texts)
    for key, text in enumerate(texts):
        score, n = brute_force(trusted, text, most_words)
        assert (found[key]["n_tokens"], found[key]["score"]) == (n, pytest.approx(score, rel=1e-9))


def test_sorted_pairs_take_less_room_in_their_shards():
    rng = np.random.default_rng(4)
    # Context and word by rank: low numbers are frequent.
    context, word = (np.minimum(rng.zipf(1.3, 400_000), 1 << 17) for _ in range(2))
    keys = np.unique(context << kneser_ney._BITS | word)
    blocks = kneser_ney._blocks(keys, np.ones(len(keys), np.int64), 12)
    sizes = [len(kneser_ney._unpack_sorted(x.as_py())) for x in blocks["keys"]]
    assert sum(sizes) == len(keys) and max(sizes) < 2 * min(sizes)
    shard = W.mix(keys.view(np.uint64)) % np.uint64(12)
    spread = [keys[shard == i] for i in range(12)]
    assert sum(len(x.as_py()) for x in blocks["keys"]) < 0.93 * sum(len(kneser_ney._pack_sorted(x)) for x in spread)


def test_no_trusted_texts(spark):
    model = kneser_ney.train(spark.createDataFrame([], "text string"))
    found = kneser_ney.score(spark.createDataFrame([(1, "one two"), (2, None)], SCHEMA), model).collect()
    assert {r["key"]: r["score"] for r in found} == {1: pytest.approx(3 * math.log(0.5)), 2: pytest.approx(math.log(0.5))}
    assert kneser_ney.score(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_noise_goes_and_prose_stays(spark):
    rng = random.Random(9)
    line = "the ship left the harbour at dawn and the crew sang while the wind rose over the bay".split()
    prose = [" ".join(rng.choice(line) for _ in range(200)) for _ in range(120)]
    noise = [" ".join("".join(rng.choices("qxzjkvw", k=6)) for _ in range(200)) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, "en", "mine", "mine") for i, t in enumerate(prose + noise)],
                                 "doc_id long, text string, lang string, _key string, word_perplexity string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    kept = quality.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(120))
    assert {r["_key"] for r in kept.select("_key").collect()} == {"mine"}
