"""Perplexity of texts under a modified Kneser-Ney model of word pairs in trusted texts.

The words that a model tells apart are bounded, and so is what is known of single words; tasks hold both.  The pairs are not: their counts
are dealt over shards that grow with the texts, and each text's pairs are sent there to be joined with them.  Pairs travel as sorted
blocks, one for each shard and run of texts, which takes a few bytes a pair.

Texts fall into two halves by their content, and each half is judged by the trusted texts of the other one.  So neither a text nor its
copies are their own model.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import words as W
from shelfwise.session import job_dir

#: All other words, and the end of a text, which also stands before its beginning.
_OTHER, _END = 0, 1
#: Words, pairs and models share one number: model, context and word, with 20 bits for each word.
_BITS = 20
#: Text that a shard's pairs come from, and the least number of shards.
_SHARD_BYTES, _SHARDS = 1 << 27, 12
#: Different words or pairs that a task counts before it sends them.
_BUFFER = 1 << 21
#: Smallest share of all pairs at which tasks hold a pair, so that no text asks for it; it also bounds their number.
_HELD_SHARE = 2**-20
#: Pairs that a task asks for at once.
_ASKED = 1 << 19
#: Numbers known of each word: pairs that it begins and kinds of them, those kinds that occur once, twice, three and four times, and
#: kinds of pairs that it ends.
_STATS = 7


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers of at least 0, byte by byte and compressed, as most high bytes are 0."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _pack_sorted(numbers: np.ndarray) -> bytes:
    return _pack(np.diff(numbers, prepend=0))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data))


def half(text: str) -> Column:
    """The half that a text belongs to."""
    return F.crc32(F.coalesce(F.col(text).cast("string"), F.lit(""))) % 2


class Vocabulary(NamedTuple):
    """Sorted hashes of words, and each one's number: 2 for the most frequent word, then 3 and so on."""

    hashes: np.ndarray
    numbers: np.ndarray

    def number(self, hashes: np.ndarray) -> np.ndarray:
        at = _find(self.hashes, hashes)
        return np.where(at >= 0, self.numbers[at] if len(self.numbers) else 0, _OTHER)


def _words(texts: pa.Array) -> W.Words:
    """The words of each text, with hashes of 63 bits."""
    found = W.find_words(texts, W.SPACED)
    return found._replace(hashes=(found.hashes >> np.uint64(1)).view(np.int64))


_BLOCKS = "shard long, keys binary, counts binary"


def _counted(texts: DataFrame, keys_of, shards: int) -> DataFrame:
    """How often each number occurs that ``keys_of`` gives for the texts in the first column, as blocks of tasks (shard, keys, counts)."""
    def run(batches):
        held = []
        for batch in batches:
            for first, part in W.slices(batch.column(0), 1 << 20):
                held.append(np.unique(keys_of(part, batch.slice(first, len(part))), return_counts=True))
                if sum(len(keys) for keys, _ in held) > _BUFFER:
                    yield flush(held)
        if held:
            yield flush(held)

    def flush(held):
        keys, n = _added(*zip(*held))
        held.clear()
        return _blocks(keys, n, shards)

    return texts.mapInArrow(run, _BLOCKS)


def _added(keys: tuple, counts: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Several sorted runs of numbers with their counts as one."""
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def _merged(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _added([_unpack_sorted(b.as_py()) for b in blocks["keys"]], [_unpack(b.as_py()) for b in blocks["counts"]])


def vocabulary(texts: DataFrame, most: int, shards: int) -> Vocabulary:
    """The ``most`` most frequent words of the column ``text``."""
    def frequent(blocks: pa.Table) -> pa.Table:
        words, n = _merged(blocks)
        top = np.lexsort((words, -n))[:most]
        return pa.table([words[top], n[top]], ["word", "n"])

    found = _counted(texts.select(F.col("text").cast("string")), lambda part, _: _words(part).hashes, shards)
    found = found.groupBy("shard").applyInArrow(frequent, "word long, n long")
    words = found.orderBy(F.desc("n"), "word").limit(most).select("word").toArrow()["word"].to_numpy()
    order = np.argsort(words)
    return Vocabulary(words[order], order + 2)


def _pairs(texts: pa.Array, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Context and word of every word and one end of each text, as one number, and the texts' bounds."""
    found = _words(texts)
    ids = np.insert(known.number(found.hashes), found.bounds[1:], _END)
    return np.concatenate([[_END], ids[:-1]])[:len(ids)] << _BITS | ids, found.bounds + np.arange(len(found.bounds))


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each number.  Runs of 4,096 stay together, so that sorted blocks have small steps and take less room."""
    return (W.mix((keys >> 12).view(np.uint64)) % np.uint64(shards)).astype(np.int64)


class KneserNey(NamedTuple):
    """Two models over one vocabulary; arrays with a row for each model.

    ``pairs`` has a row (shard, keys, counts) for each shard.  ``cut`` are the discounts of counts 0 to 3 and more.  Of each word, ``spread``
    is what the discounts of its pairs free, ``total`` the number of its pairs, ``alone`` its probability without a context, and ``ends``
    whether it ends a pair.  Tasks also hold the pairs that make up at least ``_HELD_SHARE`` of all, ``common``, with their counts.
    """

    pairs: DataFrame
    shards: int
    known: Vocabulary
    cut: np.ndarray
    spread: np.ndarray
    total: np.ndarray
    alone: np.ndarray
    ends: np.ndarray
    common: np.ndarray
    common_n: np.ndarray

    def gain(self, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        """By how much each pair's log probability exceeds that of an unknown pair of the same words, from its count."""
        side, context, word = keys >> 2 * _BITS, keys >> _BITS & (1 << _BITS) - 1, keys & (1 << _BITS) - 1
        more = np.maximum(n - self.cut[side, np.minimum(n, 3)], 0)
        on, out = more > 0, np.zeros(len(keys))
        out[on] = np.log1p(more[on] / (self.spread[side[on], context[on]] * self.alone[side[on], word[on]]))
        return out


def _find(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of numbers in a sorted array, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts of the counts 0, 1, 2 and 3 or more, from the numbers of kinds that occur once to four times."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    cut = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] and n[k] else k / 2 for k in (1, 2, 3)]
    return np.array([0, *np.clip(cut, 0.05, [0.95, 1.95, 2.95])])


def train(trusted: DataFrame, most_words: int = 1 << 18) -> KneserNey:
    """Count the word pairs of all ``trusted`` texts (text); words beyond the ``most_words`` most frequent ones count as one word."""
    spark = trusted.sparkSession
    size = trusted.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    shards = max(_SHARDS, size // _SHARD_BYTES)
    known = vocabulary(trusted, most_words, shards)
    width = len(known.hashes) + 2

    def pairs_of(texts: pa.Array, rows: pa.RecordBatch) -> np.ndarray:
        keys, bounds = _pairs(texts, known)
        # Texts of one half make the model for the other.
        return keys | np.repeat(1 - rows.column(1).to_numpy(), np.diff(bounds)) << 2 * _BITS

    def merge(blocks: pa.Table) -> pa.Table:
        keys, n = _merged(blocks)
        return pa.table([blocks["shard"][:1].combine_chunks(), [_pack_sorted(keys)], [_pack(n)]], ["shard", "keys", "counts"])

    folder = job_dir(spark, "kneser_ney")
    (_counted(trusted.select(F.col("text").cast("string"), half("text")), pairs_of, shards)
     .groupBy("shard").applyInArrow(merge, _BLOCKS).write.parquet(f"{folder}/pairs"))
    pairs = spark.read.parquet(f"{folder}/pairs")

    stats = np.zeros((2, _STATS, width))
    for row in _word_stats(pairs, width).toLocalIterator():  # bounded by the vocabulary
        part = np.stack([_unpack(x) for x in row["stats"]])
        stats[row["model"], :, row["part"] << 12:][:, :part.shape[1]] = part
    cut = np.stack([discounts(s[2:6].sum(axis=1)) for s in stats])
    more = stats[:, 1] - stats[:, 2] - stats[:, 3]
    spread = stats[:, 2] * cut[:, 1:2] + stats[:, 3] * cut[:, 2:3] + more * cut[:, 3:]
    return KneserNey(pairs, shards, known, cut, spread, stats[:, 0], np.stack([_alone(s[6]) for s in stats]), stats[:, 6] > 0,
                     *_common(pairs, max(2, stats[:, 0].sum() * _HELD_SHARE)))


def _common(pairs: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that occur at least ``least`` times, and their counts."""
    def choose(batches):
        for batch in batches:
            for keys, n in zip(batch.column(0), batch.column(1)):
                keys, n = _unpack_sorted(keys.as_py()), _unpack(n.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(keys[n >= least]), pa.array(n[n >= least])], ["key", "n"])

    found = pairs.select("keys", "counts").mapInArrow(choose, "key long, n long").toArrow()
    order = np.argsort(found["key"].to_numpy())
    return found["key"].to_numpy()[order], found["n"].to_numpy()[order]


def _alone(ended: np.ndarray) -> np.ndarray:
    """Probability of each word by the kinds of pairs that it ends, smoothed towards equal probabilities."""
    cut = discounts(np.array([(ended == k).sum() for k in range(1, 5)], float))[np.minimum(ended, 3).astype(int)]
    total = ended.sum()
    return (ended - cut + cut.sum() / len(ended)) / total if total else np.full(len(ended), 1 / len(ended))


def _blocks(keys: np.ndarray, n: np.ndarray, shards: int) -> pa.RecordBatch:
    """A row for each shard that sorted keys with their counts fall into."""
    shard = _shard_of(keys, shards)
    order = np.argsort(shard, kind="stable")
    keys, n, edges = keys[order], n[order], np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1))
    runs = [slice(i, j) for i, j in zip(edges[:-1], edges[1:])]
    return pa.RecordBatch.from_arrays([pa.array(shard[order][edges[:-1]]), pa.array([_pack_sorted(keys[r]) for r in runs], pa.binary()),
                                       pa.array([_pack(n[r]) for r in runs], pa.binary())], ["shard", "keys", "counts"])


def _word_stats(pairs: DataFrame, width: int) -> DataFrame:
    """The numbers known of each word, in parts of 4,096 words."""
    def count(batches):
        total = np.zeros((2, _STATS, width), np.int64)
        for batch in batches:
            for keys, n in zip(batch.column(0), batch.column(1)):
                keys, n = _unpack_sorted(keys.as_py()), _unpack(n.as_py())
                context, word = keys >> _BITS & (1 << _BITS) - 1, keys & (1 << _BITS) - 1
                for model in (0, 1):
                    own = keys >> 2 * _BITS == model
                    total[model, 0] += np.bincount(context[own], n[own], width).astype(np.int64)
                    for i, test in enumerate((own, *[own & (n == k) for k in range(1, 5)]), 1):
                        total[model, i] += np.bincount(context[test], minlength=width)
                    total[model, 6] += np.bincount(word[own], minlength=width)
        parts = [(m, p, [_pack(x) for x in total[m, :, p << 12:p + 1 << 12]]) for m in (0, 1) for p in range(-(-width >> 12))]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*parts), (pa.int64(), pa.int64(), pa.list_(pa.binary())))],
                                         ["model", "part", "stats"])

    def add(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        total = sum(np.stack([_unpack(x) for x in row]) for row in rows["stats"].to_pylist())
        return pa.table([[key[0].as_py()], [key[1].as_py()], pa.array([[_pack(x) for x in total]], pa.list_(pa.binary()))], ["model", "part", "stats"])

    kinds = "model long, part long, stats array<binary>"
    return pairs.select("keys", "counts").mapInArrow(count, kinds).groupBy("model", "part").applyInArrow(add, kinds)


def score(docs: DataFrame, model: KneserNey) -> DataFrame:
    """key, n_tokens (words and one end) and score (natural log probability) of every whole text (key, text).

    Rows with the same key must have the same text, and give one row.
    """
    shards, plain = model.shards, model._replace(pairs=None)
    log_spread = np.log(np.maximum(plain.spread, 1e-300)) - np.log(np.maximum(plain.total, 1))
    log_spread[plain.total == 0] = 0
    log_alone, common_gain = np.log(plain.alone), plain.gain(plain.common, plain.common_n)

    def ask(batches):
        held = []
        for batch in batches:
            for first, texts in W.slices(batch.column(0), 1 << 20):
                keys, bounds = _pairs(texts, plain.known)
                names = batch.column(2).slice(first, len(texts)).to_numpy()
                doc = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
                side, context, word = batch.column(1).slice(first, len(texts)).to_numpy()[doc], keys >> _BITS, keys & (1 << _BITS) - 1
                # As if no pair were known; the shards add what the known ones are likelier.
                base = log_spread[side, context] + log_alone[side, word]
                # A pair is unknown if its context or its word is.
                asked = (plain.total[side, context] > 0) & plain.ends[side, word]
                keys |= side << 2 * _BITS
                common = _find(plain.common, keys)
                base[common >= 0] += common_gain[common[common >= 0]]
                yield rows([0], [names.tobytes()], [b""], [b""], [W.reduce_texts(np.add, base, bounds, 0.0).tobytes()], [np.diff(bounds).tobytes()])
                asked &= common < 0
                held.append((keys[asked], doc[asked] + sum(len(x) for *_, x in held), names))
                if sum(len(x) for x, *_ in held) > _ASKED:
                    yield from deal(held)
        yield from deal(held)

    def deal(held):
        """Requests for the pairs of several runs of texts, a row for each shard."""
        if not held:
            return
        keys, doc, names = (np.concatenate(x) for x in zip(*held))
        held.clear()
        dealt = _shard_of(keys, shards) << 2 * _BITS + 1 | keys
        order = np.argsort(dealt, kind="stable")
        dealt, doc = dealt[order], doc[order]
        new = np.diff(dealt, prepend=-1) > 0
        edges = np.flatnonzero(np.diff(dealt >> 2 * _BITS + 1, prepend=-1, append=-1))
        for i, j in zip(edges[:-1], edges[1:]):
            seen, at = np.unique(doc[i:j], return_inverse=True)
            begins = np.flatnonzero(new[i:j])
            steps = np.diff(at, prepend=0)
            steps[begins] = at[begins]
            yield rows([int(dealt[i] >> 2 * _BITS + 1)], [names[seen].tobytes()], [_pack_sorted(dealt[i:j][begins] & (1 << 2 * _BITS + 1) - 1)],
                       [_pack(np.diff(begins, append=j - i))], [b""], [_pack(steps)])

    columns = ["shard", "names", "keys", "counts", "base", "docs"]

    def rows(*values):
        return pa.RecordBatch.from_arrays([pa.array(v, pa.int64() if i == 0 else pa.binary()) for i, v in enumerate(values)], columns)

    def answer(asked: pa.Table, table: pa.Table) -> pa.Table:
        known, counts = (_unpack_sorted(table["keys"][0].as_py()), _unpack(table["counts"][0].as_py())) if len(table) else (np.zeros(0, np.int64),) * 2
        names, gains, sizes = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)]
        for i in range(len(asked)):  # one by one, as a shard's requests are large
            row = {c: asked[c][i].as_py() for c in columns[1:]}
            names.append(np.frombuffer(row["names"], np.int64))
            if row["base"]:
                gains.append(np.frombuffer(row["base"]))
                sizes.append(np.frombuffer(row["docs"], np.int64))
                continue
            keys = _unpack_sorted(row["keys"])
            at = _find(known, keys)
            gain = np.zeros(len(keys))
            gain[at >= 0] = plain.gain(keys[at >= 0], counts[at[at >= 0]])
            often = _unpack(row["counts"])
            doc = np.cumsum(_unpack(row["docs"]))  # steps that begin anew at each pair
            last = np.cumsum(often)[:-1]
            doc -= np.repeat(np.concatenate([[0], doc[last - 1]]), often)
            gains.append(np.bincount(doc, np.repeat(gain, often), len(names[-1])))
            sizes.append(np.zeros(len(names[-1]), np.int64))
        name, at = np.unique(np.concatenate(names), return_inverse=True)
        n = np.concatenate(sizes)
        return pa.table([name, np.bincount(at, np.concatenate(gains), len(name)).astype(float), np.bincount(at, n, len(name)).astype(np.int64),
                         np.bincount(at, n > 0, len(name)).astype(np.int64)], ["key", "score", "n_tokens", "copies"])

    asked = docs.select(F.col("text").cast("string"), half("text"), F.col("key").cast("long")).mapInArrow(
        ask, ", ".join(f"{c} {'long' if c == 'shard' else 'binary'}" for c in columns))
    # Rows without pairs need no shard in particular.
    asked = asked.withColumn("shard", F.when(F.length("base") > 0, F.pmod(F.xxhash64("names"), F.lit(shards))).otherwise(F.col("shard")))
    found = (asked.groupBy("shard").cogroup(model.pairs.groupBy("shard"))
             .applyInArrow(answer, "key long, score double, n_tokens long, copies long")
             .groupBy("key").agg(*[F.sum(c).alias(c) for c in ("score", "n_tokens", "copies")]))
    return found.select("key", (F.col("n_tokens") / F.col("copies")).cast("long").alias("n_tokens"), (F.col("score") / F.col("copies")).alias("score"))
