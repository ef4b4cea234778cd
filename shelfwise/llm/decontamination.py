"""Documents that contain benchmark items: BM25 retrieval with block-max pruning, then an overlap check.

The test items are the index and every passage of the corpus is a query.  A BM25 score is divided by
the score that the whole item would reach, so one threshold fits short and long items.  Three steps
find every item at or above the threshold without scoring all of them:

* pivot: a passage is passed over unless it has one of the words without which no item can reach the threshold;
* block maxima: items lie in small blocks, and a block is skipped when the sum of its words' highest scores is too low;
* the items of the remaining blocks are scored exactly.

An item found this way counts only if the passage repeats word sequences of both its question and its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import words as W
from shelfwise.session import job_dir, work_dir

#: Items in an index, and in a block of it.
_ITEMS, _BLOCK = 512, 8
#: Items that tasks hold at once, in about 150 MB.
_HELD = 4096


class ItemIndex(NamedTuple):
    ids: list
    words: np.ndarray
    pivot: np.ndarray
    scores: np.ndarray
    block_max: np.ndarray
    half: int
    parts: list[tuple[np.ndarray, np.ndarray]]


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    return W.shingles(hashes, np.array([0, len(hashes)]), size)[0]


def _share(part: np.ndarray, words: np.ndarray) -> float:
    """The share of a part's runs of up to five words that occur among ``words``."""
    size = min(5, len(part))
    return float(np.isin(_runs(part, size), _runs(words, size)).mean())


def _build(ids: list, texts: list[np.ndarray], answers: list[int], df: dict, n_items: int, mean: float,
           threshold: float) -> ItemIndex:
    words = np.unique(np.concatenate(texts))
    idf = np.log1p((n_items - np.array([df[w] for w in words.tolist()]) + 0.5)
                   / (np.array([df[w] for w in words.tolist()]) + 0.5))
    width = -(-len(ids) // _BLOCK) * _BLOCK
    scores, pivot = np.zeros((len(words), width), np.float32), np.zeros(len(words), bool)
    for i, text in enumerate(texts):
        own, tf = np.unique(text, return_counts=True)
        at = np.searchsorted(words, own)
        part = idf[at] * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(text) / mean))
        part /= part.sum()
        scores[at, i] = part
        order = np.argsort(part, kind="stable")
        pivot[at[order[np.cumsum(part[order]) >= threshold - 1e-6]]] = True
    return ItemIndex(ids, words, pivot, scores, scores.reshape(len(words), -1, _BLOCK).max(axis=2),
                     max(32, max(map(len, texts))), [(t[:len(t) - a], t[len(t) - a:]) for t, a in zip(texts, answers)])


def _item_words(items: DataFrame, least_words: int) -> DataFrame:
    """item_id and words (hashes in their order) of each different item."""
    def split(texts):
        found = W.find_words(texts, W.ALNUM)
        return [pa.ListArray.from_arrays(found.bounds.astype(np.int32), pa.array(found.hashes.view(np.int64)))]

    whole = items.where("text is not null and item_id is not null").select("item_id", "text").distinct()
    return W.with_text_columns(whole, "text", {"item_id": "item_id"}, "words array<long>", split).where(F.size("words") >= least_words)


def item_indexes(items: DataFrame, threshold: float = 0.7, held: int = _HELD, least_words: int = 5) -> Iterator[list[ItemIndex]]:
    """Indexes over all of ``items`` (item_id, text), one part of about ``held`` items after the other; at least one part, if an empty one.

    Words weigh by their frequency among all items, so parts give the same scores as one index would.  The last quarter of an item's
    words is its answer.  Items with fewer than ``least_words`` words prove nothing when a text contains them and are left out.
    """
    work_dir(items.sparkSession)
    words = _item_words(items, least_words).checkpoint()
    n, mean = words.agg(F.count("*"), F.avg(F.size("words"))).first()
    parts = max(1, -(-n // held))
    own_words = lambda rows: rows.select(F.explode(F.array_distinct("words")).alias("word"))
    uses = own_words(words).groupBy("word").agg(F.count("*").alias("n")).checkpoint()
    for part in range(parts):
        own = words.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)) == part)
        table, known = own.toArrow(), uses.join(own_words(own).distinct(), "word", "left_semi").toArrow()
        df = dict(zip(known["word"].to_numpy().view(np.uint64).tolist(), known["n"].to_pylist()))
        texts = [np.array(x, np.int64).view(np.uint64) for x in table["words"].to_pylist()]
        both = sorted(zip(table["item_id"].to_pylist(), texts), key=lambda x: (len(x[1]), x[0]))
        cuts = [both[k:k + _ITEMS] for k in range(0, len(both), _ITEMS)]
        yield [_build([i for i, _ in cut], [t for _, t in cut], [max(1, len(t) // 4) for _, t in cut], df, n, mean, threshold)
               for cut in cuts]


def _passages(index: ItemIndex, found: W.Words, threshold: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The passages that may hold an item: their number, index words, and the items of the blocks to score.

    A text is cut into stretches of ``half`` words and a passage is two neighbouring stretches, so every run
    of up to ``half`` words lies whole in one passage.
    """
    at = np.searchsorted(index.words, found.hashes)
    at[at == len(index.words)] = 0
    place = np.flatnonzero(index.words[at] == found.hashes)
    term = at[place]
    heads = _stretches(index, found)
    doc = np.searchsorted(found.bounds, place, "right") - 1
    stretch = heads[doc] + (place - found.bounds[doc]) // index.half
    inner = stretch > heads[doc]
    passages, terms = np.concatenate([stretch, stretch[inner] - 1]), np.concatenate([term, term[inner]])
    wanted = np.zeros(heads[-1] + 1, bool)
    wanted[passages[index.pivot[terms]]] = True
    keep = wanted[passages]
    keys = np.unique(passages[keep] * len(index.words) + terms[keep])
    passages, terms = keys // len(index.words), keys % len(index.words)
    first = np.append(np.flatnonzero(np.diff(passages, prepend=-1)), len(terms))
    for lo in range(0, len(first) - 1, 1024):
        cut = first[lo:lo + 1025]
        top = np.add.reduceat(index.block_max[terms[cut[0]:cut[-1]]], cut[:-1] - cut[0], axis=0) >= threshold - 1e-5
        for k in np.flatnonzero(top.any(axis=1)):
            items = (np.flatnonzero(top[k])[:, None] * _BLOCK + np.arange(_BLOCK)).ravel()
            yield int(passages[cut[k]]), terms[cut[k]:cut[k + 1]], items


def _stretches(index: ItemIndex, found: W.Words) -> np.ndarray:
    """The number of each text's first stretch."""
    return np.concatenate([[0], np.cumsum(-(-np.diff(found.bounds) // index.half))])


def find_items(indexes: list[ItemIndex], texts: pa.Array, threshold: float = 0.7, overlap: float = 0.5) -> dict:
    """The items in each text: {(row, item_id): (score, question overlap, answer overlap, first word)}."""
    found, hits = W.find_words(texts, W.ALNUM), {}
    for index in indexes:
        heads = _stretches(index, found)
        for passage, terms, items in _passages(index, found, threshold):
            scores = index.scores[np.ix_(terms, items)].sum(axis=0)
            doc = int(np.searchsorted(heads, passage, "right")) - 1
            first = int(found.bounds[doc] + (passage - heads[doc]) * index.half)
            words = found.hashes[first:min(first + 2 * index.half, found.bounds[doc + 1])]
            for k in np.flatnonzero(scores >= threshold - 1e-5):
                question, answer = (_share(part, words) for part in index.parts[items[k]])
                key = (doc, index.ids[items[k]])
                value = (float(scores[k]), question, answer, int(first - found.bounds[doc]))
                if min(question, answer) >= overlap and value > hits.get(key, (0.0,)):
                    hits[key] = value
    return hits


def contaminated_documents(docs: DataFrame, items: DataFrame, threshold: float = 0.7, overlap: float = 0.5,
                           doc_id: str = "doc_id", text: str = "text", **index_options) -> DataFrame:
    """A row for each document and test item that it contains; whole texts are searched.

    ``score`` is the BM25 score over that of the whole item, the overlaps are the shares of the question's
    and the answer's word sequences that the passage repeats, and ``first_word`` is where it starts.  Null
    texts contain nothing.  All documents are searched for one part of the items after the other, and what each part finds is stored.
    """
    spark = docs.sparkSession
    folder, kind = job_dir(spark, "contamination"), dict(items.dtypes)["item_id"]

    def search(indexes: list[ItemIndex]) -> DataFrame:
        def compute(texts):
            rows = [[] for _ in range(len(texts))]
            for (row, item), values in sorted(find_items(indexes, texts, threshold, overlap).items()):
                rows[row].append(dict(zip(("item_id", "score", "question_overlap", "answer_overlap", "first_word"),
                                          (item, *values))))
            return [rows]

        hits = W.with_text_columns(docs, text, {"doc_id": doc_id}, f"hits array<struct<item_id: {kind}, score: double, "
                                   "question_overlap: double, answer_overlap: double, first_word: bigint>>", compute)
        return hits.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")

    parts = []
    for indexes in item_indexes(items, threshold, **index_options):
        parts.append(f"{folder}/{len(parts)}")
        search(indexes).write.parquet(parts[-1])
    return spark.read.parquet(*parts)


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.7, overlap: float = 0.5,
                      doc_id: str = "doc_id", text: str = "text", **index_options) -> DataFrame:
    """The documents that contain no test item, with all their columns."""
    own = docs.select(W.text_key(text, doc_id).alias("key"), F.col(text).alias("text"))
    found = contaminated_documents(own, items, threshold, overlap, "key", **index_options)
    return W.drop_texts(docs, found.select("doc_id"), doc_id, text)


def corpus_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the documents table that contain items of the benchmark table."""
    return contaminated_documents(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark")))
