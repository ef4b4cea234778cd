"""The source audit against brute force on made-up texts with many equal counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from shelfwise.llm import source_audit

SCHEMA = "text string, lang string, source string, term string, value string"


def brute_force(rows, least_docs, ranks):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((t or "", a or "", s or "") for t, a, s, *_ in rows):
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.add((lang, source))
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        counted = {s: {t: counts[lang, s][t] for t in kept} for a, s in groups if a == lang}
        whole = {t: sum(c[t] for c in counted.values()) for t in kept}
        share = lambda c: {t: 1 + 10**9 * (n + 5) // (sum(c.values()) + 5 * len(kept)) for t, n in c.items()}
        p, q = {s: share(c) for s, c in counted.items()}, share(whole)
        for s in p:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in p if o != s)
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if counted[s][t] and p[s][t] > q[t])
            for part, found in (("pair", pairs), ("term", terms[:ranks])):
                out |= {(lang, s, part, item.decode(), -v, k) for k, (v, item) in enumerate(found, 1)}
    return out


def test_equals_brute_force(spark):
    rng = random.Random(5)
    words = ["Ä", "ä", "über", "THE", "the", "a1b", "zebra", "Ω", "日本"] + [f"{a}{b}" for a in "abcdefgh" for b in "klmnop"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 25))), rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "s 3", None]), "x", "y")
            for _ in range(400)]
    rows += [(None, "fr", "only", None, None), ("one two", "fr", "other", None, None), ("the " * 50_000, "en", "s1", None, None), *rows[:40]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for least_docs, ranks in ((10, 7), (30, 50)):
        found = [tuple(r) for r in source_audit.audit_sources(docs, least_docs, ranks).collect()]
        assert len(found) == len(set(found))
        assert set(found) == brute_force(rows, least_docs, ranks)


def test_counts_beyond_what_a_product_of_64_bits_holds():
    for count, total in ((10**12, 3 * 10**12 + 7), (0, 5), (5 * 10**14, 10**15)):
        assert source_audit._share(count, total) == 1 + 10**9 * (count + 5) // total


def test_an_empty_table(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_the_documents_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang", "source").collect()
    assert {tuple(r) for r in source_audit.corpus_source_audit(spark, sf0001).collect()} == brute_force(docs, 30, 50)
