"""The corpus operators against brute force, exact round trips or held-out accuracy on small rows built here.

All texts are made up for these tests; words of abuse and licence lines only mark what an operator should find.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import (
    components,
    decontamination,
    fingerprints,
    katz,
    language,
    licenses,
    near_duplicates,
    packing,
    quality,
    token_counts,
    toxicity,
)
from shelfwise.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def prose(rng: random.Random, n: int, parts: str = "ba ke lo mi nu ra so ti ve zu") -> str:
    return " ".join("".join(rng.choices(parts.split(), k=rng.randint(1, 4))) for _ in range(n))


def frame(spark, texts, lang="en"):
    """Documents with a column that clashes with a result's name."""
    return spark.createDataFrame([(i, t, lang, None, None, "own") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd():
    """Null, empty, wordless, short, repeated and very long texts."""
    rng = random.Random(1)
    return [None, "", " \n\t", "?!", "One", "one", "É ö", prose(rng, 40) + ".", prose(rng, 60_000), "same words here now", "same words here now"]


def rows(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_every_operator_takes_odd_and_empty_tables(spark, odd):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "one two")], "item_id long, text string")
    labels = spark.createDataFrame([(0, None, None), (7, 1, 0), (8, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    folder = os.environ["TOKENIZER_DIR"]
    for texts in (odd, []):
        docs, n = frame(spark, texts), len(texts)
        model = quality.train_quality(docs)
        assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).count() == n
        assert quality.quality_scores(docs, model).count() == n
        assert quality.drop_low_quality(docs, labels).columns == docs.columns
        assert near_duplicates.near_duplicate_groups(docs).count() == n
        assert decontamination.contaminated_documents(docs, items).count() == 0
        assert decontamination.drop_contaminated(docs, items).count() == n
        assert language.identify_language(docs, language.train_languages(docs)).count() == n
        assert licenses.scan_licenses(docs).count() == n
        assert token_counts.count_tokens(docs, f"{folder}/piece_bpe_32k.model").count() == n
        assert fingerprints.fingerprint_documents(docs).count() == n
        assert katz.score_katz(docs, katz.train_katz(docs)).count() == n
        assert packing.pack_documents(docs, f"{folder}/word_bpe_49k.json", 64).select("doc_id").distinct().count() == n


def test_near_duplicates_equal_brute_force(spark, odd):
    rng = random.Random(2)
    texts = list(odd[:8])
    crowd = [edits for edits in range(9) for _ in range(12)]  # many copies of one text, most of them less alike than the limit
    for size, copies in ((30, (0, 0, 1, 1, 2, 3, 5, 9)), (80, (0, 0, 1, 1, 2, 3, 5, 9)), (150, crowd[::-1])):
        base = prose(rng, size).split()
        for edits in copies:
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if a and 100 * len(a & b) >= 80 * len(a | b)]
    first = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            first[i] = min(first[i], first[j])
    found = rows(near_duplicates.near_duplicate_groups(frame(spark, texts)))
    assert [found[i]["component_id"] for i in range(len(texts))] == first
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    kept = near_duplicates.drop_near_duplicates(frame(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(first))


def test_near_copies_meet_the_text_that_they_come_from(spark, monkeypatch):
    rng = random.Random(3)
    source = [f"w{i}" for i in range(400)]
    # Each copy is like the source, which comes last, and unlike most other copies.
    copies = [list(source) for _ in range(90)]
    for text in copies:
        for at in rng.sample(range(400), 8):
            text[at] = f"x{rng.random()}"
    compared, verify = [], near_duplicates._verify
    monkeypatch.setattr(near_duplicates, "_verify", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    found = near_duplicates.near_duplicate_groups(frame(spark, [" ".join(t) for t in [*copies, source]])).collect()
    assert {r["component_id"] for r in found} == {0}
    assert sum(compared) < 4 * len(found)


def test_copies_are_dropped_by_text_where_ids_repeat_or_clash(spark):
    rng = random.Random(17)
    same, other, third = (prose(rng, 40) for _ in range(3))
    table = [("b", same, 1), ("c", same, 2), ("c", other, 3), (None, same, 4), ("d", third, 5), ("d", third, 6), (None, None, 7)]
    docs = spark.createDataFrame(table, "doc_id string, text string, _gone int")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["_gone"] for r in kept.collect()) == [1, 3, 5, 6, 7]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (3, 2)]
    found = components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 140), 100)}


def test_decontamination_finds_whole_and_slightly_edited_items(spark):
    rng = random.Random(3)
    items = [prose(rng, n) for n in (6, 20, 45, 90, 90)]
    inside = lambda item: f"{prose(rng, 150)} {item} {prose(rng, 70)}"
    edited = items[3].split()
    edited[10] = "otherwise"
    texts = [inside(i) for i in items] + [inside(" ".join(edited)), inside(" ".join(items[2].split()[:15])), prose(rng, 400), None]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contaminated_documents(frame(spark, texts), table)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(5)] + [(5, 3)]
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(frame(spark, texts), table).collect()) == [6, 7, 8]
    # Items searched in parts give the same hits.
    split = decontamination.contaminated_documents(frame(spark, texts), table, held=2)
    as_rows = lambda df: sorted((r["doc_id"], r["item_id"], round(r["score"], 5), r["first_word"]) for r in df.collect())
    assert len(list(decontamination.item_indexes(table, held=2))) == 3 and as_rows(split)[0][:2] == (0, 0)
    assert [x[:3] for x in as_rows(split)] == [x[:3] for x in as_rows(found)]
    assert decontamination.drop_contaminated(frame(spark, texts), table, held=2).count() == 3


def test_pruned_retrieval_equals_full_scoring():
    rng = random.Random(4)
    words = [prose(rng, 1) for _ in range(80)]
    found = lambda text: katz.W.find_words(pa.array([text]), katz.W.ALNUM).hashes
    items = [found(" ".join(rng.choices(words, k=rng.randint(6, 25)))) for _ in range(30)]
    df = Counter(w for t in items for w in set(t.tolist()))
    index = decontamination._build(list(range(30)), items, [1] * 30, df, 30, 15.0, 0.6)
    text = pa.array([" ".join(rng.choices(words, k=700))])
    split = katz.W.find_words(text, katz.W.ALNUM)
    pruned = {(p, int(i)) for p, terms, some in decontamination._passages(index, split, 0.6)
              for i, s in zip(some, index.scores[np.ix_(terms, some)].sum(axis=0)) if s >= 0.6}
    full = set()
    for p in range(-(-700 // index.half)):
        own = np.isin(index.words, split.hashes[p * index.half:(p + 2) * index.half])
        full |= {(p, int(i)) for i in np.flatnonzero(index.scores[own].sum(axis=0) >= 0.6)}
    assert full and pruned == full


def test_toxicity_learns_sentences_from_document_labels(spark):
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(400):
        sentences = [prose(rng, 8) + "." for _ in range(6)]
        if i % 4 == 0:
            sentences[rng.randrange(6)] = f"{prose(rng, 3)} nastyword {prose(rng, 3)}."
        texts.append(" ".join(sentences))
        labels.append((i, 1, int(i % 4 == 0)))
    docs, labels = frame(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = toxicity.train_toxicity(docs, labels.where("doc_id < 200"))
    found = rows(toxicity.score_toxicity(docs, model))
    assert np.mean([(found[i]["score"] >= 0.5) == (i % 4 == 0) for i in range(200, 400)]) > 0.98
    spans = found[200]["offending"]
    assert len(spans) == 1 and "nastyword" in texts[200][spans[0]["start"]:spans[0]["stop"]]


def test_quality_keeps_prose_and_drops_noise(spark):
    rng = random.Random(6)
    good, noise = [prose(rng, 80) for _ in range(60)], ["".join(rng.choices("#%*QXZ!", k=300)) for _ in range(10)]
    docs = frame(spark, good + noise)
    labels = spark.createDataFrame([(i, 1) for i in range(0, 60, 2)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.drop_low_quality(docs, labels).collect()}
    assert len(kept & set(range(60))) >= 57 and not kept & set(range(60, 70))


def test_quality_drops_ordinary_words_in_senseless_order(spark):
    rng = random.Random(15)
    words = sorted(set(prose(rng, 200).split()))
    after = {w: rng.sample(words, 3) for w in words}

    def text():
        found = [rng.choice(words)]
        while len(found) < 150:
            found.append(rng.choice(after[found[-1]]))
        return found

    good = [text() for _ in range(120)]
    docs = frame(spark, [" ".join(t) for t in good] + [" ".join(rng.sample(t, 150)) for t in good[:10]])
    labels = spark.createDataFrame([(i, 1) for i in range(0, 120, 2)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.drop_low_quality(docs, labels).collect()}
    assert len(kept & set(range(120))) >= 110 and not kept & set(range(120, 130))


def test_kneser_ney_probabilities_sum_to_one(spark):
    p = np.exp(-quality.train_quality(frame(spark, ["some text, and More 12!", "other text"])).astype(float)).reshape(64, 64, 64)
    assert np.allclose(p.sum(axis=2), 1, atol=1e-4)


def test_packing_gives_back_every_token_without_gaps(spark, odd):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    texts = [*odd, "It's x..y a.b \"q\" ΑΣ. <|endoftext|> a", "naïve$$$,ab' … 1.5"] + [prose(random.Random(i), 3 * i + 1) for i in range(60)]
    found = packing.pack_documents(frame(spark, texts), path, 256, with_ids=True).collect()
    ids = {}
    for r in sorted(found, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids.get(r["doc_id"], b"")) // 4 and r["ids_crc32"] == zlib.crc32(r["ids"])
        ids[r["doc_id"]] = ids.get(r["doc_id"], b"") + r["ids"]
    plain = packing._tokenizer(path)
    for i, text in enumerate(texts):
        assert np.frombuffer(ids[i], "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [0]
    sequences = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 256 and len(sequences) <= -(-sum(sequences.values()) // 256) + 1


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_uses_every_piece_once(seed):
    counts = np.random.default_rng(seed).integers(0, 9, 101)
    counts[0] = 0
    used = np.zeros(101, int)
    plan = packing.packing_plan(counts)
    for lengths, times in plan:
        assert sum(lengths) <= 100
        np.add.at(used, list(lengths), times)
    gaps = []  # plain best-fit decreasing
    for n in np.repeat(np.arange(101), counts)[::-1].tolist():
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 100) - n)
    assert (used == counts).all() and sum(t for _, t in plan) <= 1.03 * len(gaps) + 1


def test_language_of_held_out_texts(spark):
    rng = random.Random(8)
    parts = {"aa": "ba ke lo mi nu", "bb": "sch ung er ver ich", "cc": "eau ère ou tion é"}
    texts = [(i, prose(rng, 60, parts[lang]), lang) for i, lang in enumerate(list(parts) * 30)] + [(90, "12 !", "aa"), (91, None, "aa")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = rows(language.identify_language(docs, language.train_languages(docs.where("doc_id < 45"))))
    assert all(found[i]["lang_pred"] == lang and not found[i]["rejected"] for i, _, lang in texts[45:90])
    assert found[90]["lang_pred"] == found[91]["lang_pred"] == "und"


def test_licence_phrases_and_templates(spark):
    texts = ["x MIT License, the mit\nLICENSE", "mit a license", "Permission is granted, free of charge, to any person obtaining a copy of software",
             prose(random.Random(9), 500) + " This work is licensed under the GNU General Public License, version 3.", None]
    found = rows(licenses.scan_licenses(frame(spark, texts)))
    pick = lambda i: tuple(found[i][c] for c in ("n_base", "first_word", "last_word", "base_labels", "labels"))
    assert pick(0) == (2, 1, 4, "mit", "mit")
    assert pick(1) == pick(4) == (0, None, None, "", "")
    assert pick(2) == (0, None, None, "", "mit-text") and 0.8 <= found[2]["score"] < 1
    assert pick(3) == (1, 506, 506, "gpl", "gpl,gpl-3.0")
    assert [tuple(x) for x in found[3]["notices"]] == [("gpl-3.0", 500, 511, 1.0)]


def test_every_licence_notice_of_a_text_is_found(spark):
    rng = random.Random(16)
    notice, short = "Licensed under the Apache License, Version 2.0", "Licensed under the Apache License, Version 2"
    parts, starts, at = [], [], 0
    for i in range(60):  # notices at all places of the blocks that the search uses, some side by side
        gap = rng.choice([0, 1, 5, 29, 31, 40, 64, 100])
        parts += [prose(rng, gap), short if i % 3 == 0 else notice]
        starts.append((at + gap, 7 if i % 3 == 0 else 8))
        at += gap + starts[-1][1]
    found = rows(licenses.scan_licenses(frame(spark, [" ".join(filter(None, parts)), notice])))
    own = [x for x in found[0]["notices"] if x["label"] == "apache-2.0"]
    assert [(x["first_word"], x["last_word"]) for x in own] == [(s, s + n - 1) for s, n in starts]
    assert [x["containment"] for x in own] == [n / 8 for _, n in starts]
    assert len(found[1]["notices"]) == 1


def test_token_counts_equal_full_search():
    rng = random.Random(10)
    scores = {"".join(rng.choices("▁abc", k=rng.randint(1, 4))): -rng.random() * 9 for _ in range(60)} | dict.fromkeys("▁ab", -9.0)
    counter = token_counts.TokenCounter(scores)

    def best(word):
        if not word:
            return 0.0, 0
        options = [(scores[word[:n]], 1, n) for n in range(1, len(word) + 1) if word[:n] in scores]
        if word[0] not in scores:
            size = len(word[0].encode())
            options.append((size * counter.unknown, size, 1))
        tails = [(s, k, best(word[n:])) for s, k, n in options]
        return max((s + t[0], t[1] - k) for s, k, t in tails)

    words = ["".join(rng.choices("abcé", k=rng.randint(1, 8))) for _ in range(200)]
    assert [counter.count([w.encode()]) for w in words] == [-best("▁" + w)[1] for w in words]


def test_token_counts_remember_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED", 1000)
    monkeypatch.setattr(token_counts, "_KEPT", 500)
    counter = token_counts.TokenCounter({"▁": -1.0, "1": -2.0})
    for k in range(20):
        words = {str(n).encode() for n in range(400 * k, 400 * k + 400)}
        counter.learn(words)
        assert len(counter.counts) <= 1000 and words <= counter.counts.keys()
    assert counter.count([b"1", b"11", b"1"]) == 7


def test_fingerprints_follow_weighted_jaccard(spark):
    rng = random.Random(11)
    texts = [prose(rng, 200) for _ in range(40)] + ["short", "", None]
    found = rows(fingerprints.fingerprint_documents(frame(spark, texts)))
    runs = lambda t: Counter(tuple(t.split()[k:k + 5]) for k in range(max(1, len(t.split()) - 4)))
    gaps = []
    for i, text in enumerate(texts[:40]):
        edited = text[:len(text) - len(text) // 4] + texts[i + 1][:len(text) // 4]
        a, b = runs(text), runs(edited)
        gaps.append(found[i]["near_edited"] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(gaps)) < 0.03 and np.std(gaps) < 0.08
    assert found[41]["fingerprint"] == found[42]["fingerprint"] and found[41]["near_next"] == 1


def test_fingerprints_of_long_and_of_repetitive_texts():
    draw = np.random.default_rng(14)
    long = pa.array([" ".join(map(str, draw.integers(0, 10**6, 300_000))) for _ in range(2)])
    a, b = fingerprints.fingerprints(long)
    assert (a == b).mean() < 0.03
    gaps = []
    for _ in range(60):
        parts = [" ".join(map(str, draw.integers(0, 10**6, 40))) for _ in range(4)]
        texts = [" ".join(parts[i] for i in order) for order in ((0, 0, 0, 0, 0, 1, 1, 2), (0, 0, 1, 1, 1, 3))]
        x, y = (Counter(tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)) for t in texts)
        a, b = fingerprints.fingerprints(pa.array(texts))
        gaps.append((a == b).mean() - sum((x & y).values()) / sum((x | y).values()))
    assert abs(np.mean(gaps)) < 0.02 and np.std(gaps) < 0.07


def pair_gains(model) -> dict:
    """Gains of all pairs by their hash."""
    stored = model.pairs.toPandas()
    return dict(zip(model.common.tolist(), model.common_gain)) | dict(zip(stored["pair"].to_numpy().view(np.uint64).tolist(), stored["gain"]))


def test_katz_counts_are_exact_and_probabilities_sum_to_one(spark):
    rng = random.Random(12)
    texts = [prose(rng, 50, "a b c d") for _ in range(80)] + [None, ""]
    model = katz.train_katz(frame(spark, texts[:60]))
    counts = Counter(w for t in texts[:60] for w in [*t.split(), None])
    total, kinds = sum(counts.values()), len(counts)
    found = rows(katz.score_katz(frame(spark, texts), model))
    for i, text in enumerate(texts):
        tokens = [*(text or "").split(), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["n_known"] == sum(counts[w] > 0 for w in tokens)
    words = model.words.toPandas()
    hashes, alone = words["word"].to_numpy().view(np.uint64), model.word(words["n"].to_numpy())
    assert len(words) == kinds and alone.sum() + model.unknown == pytest.approx(1)
    gains = pair_gains(model)
    for context, backoff in zip(hashes, words["backoff"]):
        gain = [gains.get(x, 0) for x in katz._pair(np.full(kinds, context), hashes).tolist()]
        assert 10**backoff * ((alone * 10**np.array(gain)).sum() + model.unknown) == pytest.approx(1, abs=1e-6)


def test_every_pair_counts_however_rare_its_words(spark, monkeypatch):
    rng = random.Random(13)
    texts = [prose(rng, 50, "a b c d e") for _ in range(60)]
    docs = frame(spark, texts)
    whole = katz.train_katz(docs)
    assert not whole.pairs.count()
    monkeypatch.setattr(katz, "HELD_SHARE", 1 / 500)
    model = katz.train_katz(docs)
    seen = {(a, b) for t in texts for a, b in zip([None, *t.split()], [*t.split(), None])}
    assert model.pairs.count() and len(model.common) and len(model.held) < len(whole.held)
    assert len(pair_gains(model)) == len(pair_gains(whole)) == len(seen)
    new = frame(spark, [*texts, *(prose(rng, 50, "a b c d e f") for _ in range(20))])
    expected, found = rows(katz.score_katz(new, whole)), rows(katz.score_katz(new, model))
    gains, counts = pair_gains(model), Counter(w for t in texts for w in [*t.split(), None])
    code = lambda word: np.array([katz._END]) if word is None else katz._tokens(pa.array([word]))[0][:1]
    backoff = {int(w) % 2**64: b for w, b in model.words.select("word", "backoff").collect()}
    for i, row in found.items():
        assert row["score"] == pytest.approx(expected[i]["score"])
    for i, text in enumerate(texts):
        score, before = 0.0, None
        for word in [*text.split(), None]:
            pair = int(katz._pair(code(before), code(word))[0])
            score += math.log10(model.word(np.array([counts[word]]))[0]) + backoff[int(code(before)[0])] + gains[pair]
            before = word
        assert found[i]["score"] == pytest.approx(score)


def test_rare_pairs_take_little_disk(spark, monkeypatch):
    monkeypatch.setattr(katz, "HELD_SHARE", 2**-14)
    draw = np.random.default_rng(14)
    folders = [*spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString(), work_dir(spark)]
    # Made-up texts, in which word k is k times rarer than the first one.
    docs = frame(spark, [" ".join(f"w{int(10_000**x)}" for x in draw.random(400)) for _ in range(1000)]).checkpoint()
    used = lambda: sum(os.path.getsize(os.path.join(at, name)) for folder in folders for at, _, names in os.walk(folder.removeprefix("file:"))
                       for name in names)
    before = used()
    assert len(rows(katz.score_katz(docs, katz.train_katz(docs)))) == 1000
    assert used() - before < 12 * 401_000  # bytes for each word and end
