"""Packing documents into training sequences of a fixed number of tokens.

Only lengths decide how documents fit together, and there are at most as many lengths as a sequence has
tokens.  So the plan is made from a count of the lengths, whatever the number of documents: combinations of
one, two or three lengths that fill a gap exactly are used as often as the counts allow, and what is left
goes where it fits best.  Tasks then look up each piece's place by its rank among pieces of its length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm import words as W
from shelfwise.session import work_dir

#: Distinct words whose ids a Python process remembers, and how many of them stay when the memory is full.
_REMEMBERED, _KEPT = 250_000, 120_000
#: A sign other than an apostrophe right after a letter; there a new token begins.
_WORD_END = re.compile(rb"[!-&(-/:-@\[-`{-~](?<=[a-z].)")


def _byte_letters() -> dict[int, int]:
    """The character that byte-level vocabularies use for each byte: itself if printable, else the next from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


@cache
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class _WordIds(dict):
    """The ids of each word met so far, as little-endian 32-bit numbers; a new word is encoded when it is first asked for."""

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)

    def encode(self, text: bytes) -> bytes:
        word = text.decode()
        if text.isalpha():  # a single word needs no splitting
            ids = [x.id for x in self.tokenizer.model.tokenize(word)]
        elif word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            ids = [x.id for x in self.tokenizer.model.tokenize(text.decode("latin-1").translate(_BYTE_LETTERS))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > _REMEMBERED:  # the words met first are the common ones
            for old in list(self)[_KEPT:]:
                del self[old]
        self[word] = ids = self.encode(word)
        return ids


_words = cache(_WordIds)


def token_ids(texts: list[bytes], path: str) -> list[bytes]:
    """The token ids of each UTF-8 text as little-endian 32-bit numbers.

    For vocabularies that ignore case and white space and never join letters with punctuation: each distinct
    word is then encoded once.  Texts with the start of a special token are encoded whole.
    """
    known = _words(path)
    return [known.encode(text) if b"<|" in text else
            b"".join(map(known.__getitem__, _WORD_END.sub(rb" \g<0>", text.lower()).split())) for text in texts]


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int = 0, doc_id: str = "doc_id",
                 text: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's ids and one end id, cut into pieces of at most ``length`` tokens.

    Columns: doc_id, piece, start, length, ids_crc32, and the ids themselves if asked for.  A null text counts as empty.
    """
    end, step = np.array([end_id], "<u4").tobytes(), 4 * length
    fields = ["piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def compute(texts):
        rows = []
        for ids in token_ids(texts.cast(pa.binary()).to_pylist(), tokenizer):
            ids += end
            cuts = [ids[at:at + step] for at in range(0, len(ids), step)]
            rows.append([dict(zip(fields, (k, k * length, len(cut) // 4, zlib.crc32(cut), cut)))
                         for k, cut in enumerate(cuts)])
        return [rows]

    kinds = "piece: int, start: bigint, length: bigint, ids_crc32: bigint" + ", ids: binary" * with_ids
    found = W.with_text_columns(docs, text, {"doc_id": doc_id}, f"pieces array<struct<{kinds}>>", compute)
    return found.select("doc_id", F.explode("pieces").alias("p")).select("doc_id", "p.*")


class _Sums:
    """Which available lengths add up to a sum, for one, two or three of them."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.pairs = np.zeros(len(counts), np.int64)
        for total in range(2, len(counts)):
            self.pairs[total] = self._pair(total)

    def _pair(self, total: int) -> int:
        """The larger half of the most uneven pair with this sum, or 0."""
        small = np.arange(1, total // 2 + 1)
        both = (self.counts[small] > 0) & (self.counts[total - small] > (small * 2 == total))
        return total - int(small[both.argmax()]) if both.any() else 0

    def pair(self, total: int) -> tuple[int, ...]:
        a = int(self.pairs[total])
        if a and not (self.counts[a] > (2 * a == total) and self.counts[total - a] > 0):
            a = self.pairs[total] = self._pair(total)
        return (a, total - a) if a else ()

    def filling(self, gap: int, used: int) -> tuple[int, ...]:
        """One to three lengths with the sum ``gap``, beside one piece of length ``used``."""
        self.counts[used] -= 1
        try:
            if gap and self.counts[gap]:
                return (gap,)
            if gap > 1 and (two := self.pair(gap)):
                return two
            first = np.arange(gap - 2, 0, -1)
            for a in first[(self.counts[first] > 0) & (self.pairs[gap - first] > 0)].tolist():
                self.counts[a] -= 1
                two = self.pair(gap - a)
                self.counts[a] += 1
                if two:
                    return (a, *two)
            return ()
        finally:
            self.counts[used] += 1


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how often to use each; counts[n] is the number of pieces with n tokens.

    The largest length is the size of a sequence.  Every step uses up a length, or all but a few of its pieces, so the
    plan stays short however large the counts are.
    """
    counts, size, plan = counts.astype(np.int64).copy(), len(counts) - 1, []

    def use(lengths: tuple[int, ...]) -> None:
        times = min(int(counts[n]) // k for n, k in Counter(lengths).items())
        counts[list(set(lengths))] -= np.array([lengths.count(n) for n in set(lengths)]) * times
        plan.append((lengths, times))

    sums = _Sums(counts)
    for n in range(size, 0, -1):
        while counts[n] and (n == size or (rest := sums.filling(size - n, n))):
            use((n,) if n == size else (n, *rest))
    while counts.any():
        chosen, gap, left = [], size, counts.copy()
        while len(fits := np.flatnonzero(left[:gap + 1])):
            chosen.append(int(fits[-1]))
            left[chosen[-1]] -= 1
            gap -= chosen[-1]
        use(tuple(chosen))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], size: int) -> tuple[np.ndarray, ...]:
    """Sorted (length, first rank) keys of runs of pieces, with each run's first rank, sequence and offset."""
    taken, rows, sequence = np.zeros(size + 1, np.int64), [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append((n << 48 | int(taken[n]), int(taken[n]), sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return table[:, 0], table[:, 1], table[:, 2], table[:, 3]


def pack(pieces: DataFrame, size: int, group_rows: int = 20_000) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which has doc_id, piece, length and ids_crc32 and is read several times."""
    counted = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    counts = np.zeros(size + 1, np.int64)
    for n, k in counted.items():
        counts[n] = k
    keys, first, sequence, offset = _places(packing_plan(counts), size)

    # Ranks among pieces of equal length: ranks within shards of each length, after the sizes of the shards before.
    shards = max(1, int(counts.sum()) // group_rows)
    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)))
    sizes = dealt.groupBy("length", "_shard").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_shard")) - F.col("count")
    order = Window.partitionBy("length", "_shard").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (dealt.withColumn("_rank", F.row_number().over(order))
              .join(sizes.select("length", "_shard", before.alias("_before")), ["length", "_shard"])
              .withColumn("_rank", F.col("_rank") + F.col("_before") - 1))

    def place(batches):
        for batch in batches:
            n, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "_rank"))
            at = np.searchsorted(keys, n << 48 | rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    kinds = ", ".join(f"`{c}` {t}" for c, t in pieces.select(*names).dtypes)
    return ranked.select(*names, "_rank").mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes: token_pieces() with sequence_id and offset.

    Pieces of a sequence follow each other without gaps.  Only documents longer than ``size`` tokens are cut.
    """
    work_dir(docs.sparkSession)
    return pack(token_pieces(docs, tokenizer, size, end_id, with_ids=with_ids).checkpoint(), size)


def corpus_packing(spark: SparkSession, root: str) -> DataFrame:
    """The documents table packed into sequences of 2048 tokens, by the vocabulary in the folder TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                          f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
