"""Licence notices: fixed phrases, and text blocks that contain most of a licence template's words.

The second part is an exact set-similarity join of text blocks with templates.  Template words are ordered
by their frequency in the whole corpus, rarest first.  A block that contains enough of a template must have one of its
first words in that order (prefix filter), must have enough words at all (length filter), and after the first shared word
enough words must still follow on both sides (positional filter).  What passes is counted exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import words as W

#: Phrases whose words must stand side by side, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual notices of public licences, and their labels.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
    " License": "gpl-notice",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit-text",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd-text",
}


class Templates(NamedTuple):
    """Words in ascending order of hash with their ranks by frequency, and each template's words as ranks, rarest first."""

    hashes: np.ndarray
    ranks: np.ndarray
    members: list[np.ndarray]
    labels: list[str]
    needed: list[int]


def _hashes(texts: list[str]) -> list[np.ndarray]:
    found = W.find_words(pa.array(texts, pa.string()), W.ALNUM)
    return [found.hashes[a:b] for a, b in zip(found.bounds, found.bounds[1:])]


def _lookup(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of known words among ``hashes``, and their positions in ``known``."""
    at = np.searchsorted(known, hashes)
    at[at == len(known)] = 0
    place = np.flatnonzero(known[at] == hashes)
    return place, at[place]


def order_templates(docs: DataFrame, templates: dict[str, str], containment: float, text: str = "text") -> Templates:
    """Order the words of ``templates`` (text: label) by how often they occur in all of ``docs``."""
    sets = [np.unique(x) for x in _hashes(list(templates))]
    known = np.unique(np.concatenate(sets))

    def count(batches):
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, texts in W.slices(batch.column(0)):
                total += np.bincount(_lookup(known, W.find_words(texts, W.ALNUM).hashes)[1], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], ["word", "n"])

    totals = np.zeros(len(known), np.int64)
    counted = (docs.select(F.col(text).cast("string")).mapInArrow(count, "word long, n long")
               .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
    totals[counted["word"].to_numpy()] = counted["n"].to_numpy()
    ranks = np.empty(len(known), np.int64)
    ranks[np.lexsort((known, totals))] = np.arange(len(known))
    members = [np.sort(ranks[np.searchsorted(known, s)]) for s in sets]
    return Templates(known, ranks, members, list(templates.values()), [ceil(containment * len(m) - 1e-9) for m in members])


class Notice(NamedTuple):
    """Words first_word to last_word of a text contain this share of a template's words."""

    label: str
    first_word: int
    last_word: int
    containment: float


def _notices(places: list[int], ranks: list[int], label: str, needed: int, size: int, widest: int) -> Iterator[Notice]:
    """The notices among the places of a template's words, one after the other.

    A notice ends with the word that makes it complete enough, or with the last new word that follows at once.
    """
    held, first, i = Counter(), 0, 0
    while i < len(ranks):
        held[ranks[i]] += 1
        while held[ranks[first]] > 1 or places[i] - places[first] >= widest:
            held[ranks[first]] -= 1
            if not held[ranks[first]]:
                del held[ranks[first]]
            first += 1
        i += 1
        if len(held) >= needed:
            while i < len(ranks) and ranks[i] not in held and places[i] - places[first] < widest:
                held[ranks[i]] = 1
                i += 1
            yield Notice(label, places[first], places[i - 1], len(held) / size)
            held, first = Counter(), i


def matching_blocks(templates: Templates, hashes: np.ndarray, bounds: np.ndarray) -> dict[int, list[Notice]]:
    """All notices in each text that has some: places that contain enough words of a template.

    They are looked for in blocks.  A block is two neighbouring stretches of 32 words (or the longest template's length), so each run of
    that length lies whole in one.  Neighbouring blocks that match are read as one.
    """
    half = max(32, max(map(len, templates.members)))
    place, at = _lookup(templates.hashes, hashes)
    text = np.searchsorted(bounds, place, "right") - 1
    heads = np.concatenate([[0], np.cumsum(-(-np.diff(bounds) // half))])
    stretch = heads[text] + (place - bounds[text]) // half
    inner = stretch > heads[text]
    width = len(templates.hashes)
    rank = templates.ranks[at]
    keys = np.unique(np.concatenate([stretch, stretch[inner] - 1]) * width + np.concatenate([rank, rank[inner]]))
    block, ranks = keys // width, keys % width
    found = defaultdict(list)
    for members, label, needed in zip(templates.members, templates.labels, templates.needed):
        prefix = np.isin(ranks, members[:len(members) - needed + 1])
        matching = []
        for b in np.unique(block[prefix]):
            own = ranks[np.searchsorted(block, b):np.searchsorted(block, b, "right")]
            if len(own) < needed:
                continue
            first = own[np.isin(own, members)][0]
            if min((own >= first).sum(), (members >= first).sum()) < needed:
                continue
            if np.isin(members, own).sum() >= needed:
                matching.append(int(b))
        owners = np.searchsorted(heads, matching, "right") - 1
        new = [k for k in range(len(matching)) if k == 0 or matching[k] > matching[k - 1] + 1 or owners[k] > owners[k - 1]]
        for i, j in zip(new, [*new[1:], len(matching)]):
            owner = int(owners[i])
            stop = min(matching[j - 1] + 2, heads[owner + 1])
            here = slice(np.searchsorted(stretch, matching[i]), np.searchsorted(stretch, stop))
            inside = np.isin(rank[here], members)
            found[owner] += _notices((place[here][inside] - bounds[owner]).tolist(), rank[here][inside].tolist(), label, needed,
                                     len(members), 2 * half)
    return found


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  containment: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence phrases and notices in every whole text.

    Columns: doc_id, n_words, n_base (places of phrases), first_word and last_word (their first and last place, or null),
    base_labels, labels (with those of matching templates), score: 1 where a phrase stands, else the best
    containment, and notices: every place that matches a template, with its label, first and last word and containment.
    A null text counts as empty.  Repeated rows and doc_ids, and null ones, stay as they are.
    """
    ordered = order_templates(docs, templates, containment, text)
    parts = list(zip(_hashes(list(phrases)), phrases.values()))

    def compute(texts):
        found, n = W.find_words(texts, W.ALNUM), len(texts)
        hashes, bounds = found.hashes, found.bounds
        labels, places = [set() for _ in range(n)], [[] for _ in range(n)]
        for words, label in parts:
            at = np.flatnonzero(hashes == words[0])
            for k, word in enumerate(words[1:], 1):
                at = at[at + k < len(hashes)]
                at = at[hashes[at + k] == word]
            own = np.searchsorted(bounds, at, "right") - 1
            whole = at + len(words) <= bounds[own + 1]
            for i, place in zip(own[whole].tolist(), at[whole].tolist()):
                labels[i].add(label)
                places[i].append(place - int(bounds[i]))
        score, base = [1.0 if x else 0.0 for x in places], [",".join(sorted(x)) for x in labels]
        notices = matching_blocks(ordered, hashes, bounds)
        for i, some in notices.items():
            labels[i].update(x.label for x in some)
            score[i] = max(score[i], *(x.containment for x in some))
        return [np.diff(bounds), [len(x) for x in places], [min(x, default=None) for x in places],
                [max(x, default=None) for x in places], base, [",".join(sorted(x)) for x in labels], score,
                [[x._asdict() for x in notices.get(i, [])] for i in range(n)]]

    return W.with_text_columns(docs, text, {"doc_id": doc_id}, "n_words long, n_base long, first_word long, last_word long, "
                               "base_labels string, labels string, score double, notices array<struct<label: string, first_word: bigint, "
                               "last_word: bigint, containment: double>>", compute)


def corpus_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents table."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
