"""Log probabilities of texts under a Katz backoff model of the whole corpus.

Words and word pairs are counted over all training texts and discounted by Good-Turing.  What
the discounts free goes to unseen words, and for each context to the words that no stored pair covers, by a backoff
weight that makes the probabilities sum to exactly 1.  Every token is evaluated the same way: by its pair if that is stored,
else by its context's backoff weight and the word alone, else as an unknown word.

Tasks hold only the words and pairs that make up at least 1/2^22 of all tokens.  All other pairs are dealt over shards that grow with the
corpus, in training as in scoring: to the shard of each rare word in them, or by the pair itself if both words are held.  So the shard of a
rare word knows all about it without joins, and what two shards know of a pair of rare words adds up.  Pairs travel as sorted blocks, which
take a few bytes a pair.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import kneser_ney as blocks
from shelfwise.llm import words as W
from shelfwise.session import job_dir, work_dir

#: Smallest share of all tokens at which tasks hold a word or a pair; it also bounds their number.
HELD_SHARE = 2**-22
#: Counts up to this one are discounted.
_DISCOUNTED = 5
#: Marks hashes of words, and leaves smaller numbers to the held words.
_HASH = np.uint64(1 << 63)
#: Stands for the end of a text, and as a context for its beginning.
_END = _HASH | np.uint64(1)
#: Marks a rare word whose shard gets the pair because it ends it; without the mark it begins it.
_ENDS = 1 << 62
#: Training text that a shard's pairs come from, which bounds a task's memory, and the least number of shards.
_SHARD_BYTES, _SHARDS = 1 << 24, 12
#: Shards that one task answers for, so that it adds up what they know of a text.
_TOGETHER = 8
#: Tokens whose pairs a task counts or asks for at once.
_BUFFER, _ASKED = 1 << 22, 1 << 20


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and one end of each text, and the texts' bounds."""
    found = W.find_words(texts, W.SPACED)
    hashes = found.hashes >> np.uint64(2) | _HASH
    return np.insert(hashes, found.bounds[1:], _END), found.bounds + np.arange(len(found.bounds))


def _pair(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each context and the word after it."""
    return W.mix(W.mix(context) + word)


def _contexts(tokens: np.ndarray, bounds: np.ndarray, end) -> np.ndarray:
    """The token before each one; before a text stands an end."""
    before = np.concatenate([np.array([end], tokens.dtype), tokens[:-1]])[:len(tokens)]
    before[bounds[:-1]] = end
    return before


def discounts(kinds: dict[int, int]) -> np.ndarray:
    """Katz discounts of the counts 0 to 5 (the last also holds for larger ones, as 1) from the numbers of kinds per count."""
    n = [float(kinds.get(r, 0)) for r in range(_DISCOUNTED + 2)]
    out = np.ones(_DISCOUNTED + 2)
    if n[1]:
        large = (_DISCOUNTED + 1) * n[_DISCOUNTED + 1] / n[1]
        for r in range(1, _DISCOUNTED + 1):
            d = ((r + 1) * n[r + 1] / (r * n[r]) - large) / (1 - large) if n[r] and large < 1 else 1.0
            out[r] = d if 0 < d < 1 else r / (r + 0.5)
    return out


def _summary(counts: np.ndarray) -> np.ndarray:
    """Sum and number of counts, and how many are 1, 2 and so on, as far as the discounts need it."""
    return np.concatenate([[counts.sum(), len(counts)], np.bincount(np.minimum(counts, _DISCOUNTED + 2), minlength=_DISCOUNTED + 3)[1:-1]])


def _summed(table: DataFrame, counts_of) -> tuple[int, int, dict[int, int]]:
    """The ``_summary`` of the counts that ``counts_of`` finds in each row, over all rows."""
    def run(batches):
        for batch in batches:
            found = [_summary(counts_of(row)).tolist() for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], ["x"])

    rows = [r["x"] for r in table.mapInArrow(run, "x array<long>").collect()]
    total, number, *kinds = np.sum([np.zeros(_DISCOUNTED + 3, np.int64), *rows], axis=0).tolist()
    return total, number, dict(enumerate(kinds, 1))


class _Held(NamedTuple):
    """The words that tasks hold: sorted hashes, and each one's number, 0 for the most frequent."""

    hashes: np.ndarray
    numbers: np.ndarray

    def code(self, tokens: np.ndarray) -> np.ndarray:
        """Numbers of held words, and the hashes of others, which are negative here."""
        at = _find(self.hashes, tokens)
        return np.where(at >= 0, self.numbers[at], tokens.view(np.int64)) if len(self.hashes) else tokens.view(np.int64)


def _find(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of hashes in a sorted array, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def _dealt(context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs as their shards know them: by a word of their own and the other one; and the position of each pair."""
    first, last, held = np.flatnonzero(context < 0), np.flatnonzero(word < 0), np.flatnonzero((context >= 0) & (word >= 0))
    return (np.concatenate([context[held], context[first], word[last] | _ENDS]), np.concatenate([word[held], word[first], context[last]]),
            np.concatenate([held, first, last]))


def _sorted_pairs(own: np.ndarray, other: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shard, own and other word of pairs in their order, and that order.  Runs of held words stay together, to take less room."""
    shard = (W.mix(np.where(own < 0, own, own << 20 | other >> 10).view(np.uint64)) % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((other, own, shard))
    return shard[order], own[order], other[order], order


def _edges(*columns: np.ndarray) -> np.ndarray:
    """Where rows begin that differ from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _pack_pairs(own: np.ndarray, other: np.ndarray) -> tuple[bytes, bytes]:
    steps, begins = np.diff(other, prepend=0), _edges(own)
    steps[begins] = other[begins]
    return blocks._pack_sorted(own), blocks._pack(steps)


def _unpack_pairs(own: bytes, other: bytes) -> tuple[np.ndarray, np.ndarray]:
    own, steps = blocks._unpack_sorted(own), blocks._unpack(other)
    begins, other = _edges(own), np.cumsum(steps)
    return own, other - np.repeat(other[begins] - steps[begins], np.diff(begins, append=len(own)))


def _pack_reals(values: np.ndarray) -> bytes:
    return blocks._pack(values.astype(float).view(np.int64))


def _unpack_reals(data: bytes) -> np.ndarray:
    return blocks._unpack(data).view(float)


def _rows(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    """Rows of one shard number each and packed columns."""
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary() if i else pa.int64()) for i in range(len(names))], names)


_PAIRS = ["shard", "own", "other", "n"]
_CONTEXTS = ["shard", "context", "context_n", "part", "alone"]


def _ddl(names: list[str]) -> str:
    return ", ".join(f"{x} {'binary' if i else 'long'}" for i, x in enumerate(names))


def _count_pairs(texts: DataFrame, held: _Held, shards: int) -> DataFrame:
    """How often each pair occurs in all texts, a row for each shard."""
    end = held.code(np.array([_END]))[0]

    def run(batches):
        found = []
        for batch in batches:
            for _, part in W.slices(batch.column(0)):
                tokens, bounds = _tokens(part)
                codes = held.code(tokens)
                found.append(_dealt(_contexts(codes, bounds, end), codes)[:2])
                if sum(len(x) for x, _ in found) > _BUFFER:
                    yield flush(found)
        if found:
            yield flush(found)

    def flush(found):
        own, other = (np.concatenate(x) for x in zip(*found))
        found.clear()
        shard, own, other, _ = _sorted_pairs(own, other, shards)
        first = _edges(own, other)
        n, shard, own, other = np.diff(first, append=len(own)), shard[first], own[first], other[first]
        cuts = [*_edges(shard), len(shard)]
        return _rows(_PAIRS, [(shard[i], *_pack_pairs(own[i:j], other[i:j]), blocks._pack(n[i:j])) for i, j in zip(cuts, cuts[1:])])

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own, other = (np.concatenate(x) for x in zip(*(_unpack_pairs(a.as_py(), b.as_py()) for a, b in zip(table["own"], table["other"]))))
        n = np.concatenate([blocks._unpack(x.as_py()) for x in table["n"]])
        order = np.lexsort((other, own))
        own, other, n = own[order], other[order], n[order]
        first = _edges(own, other)
        row = key[0].as_py(), *_pack_pairs(own[first], other[first]), blocks._pack(np.add.reduceat(n, first))
        return pa.Table.from_batches([_rows(_PAIRS, [row])])

    return texts.mapInArrow(run, _ddl(_PAIRS)).groupBy("shard").applyInArrow(merge, _ddl(_PAIRS))


class _Shard(NamedTuple):
    """What a shard knows: sorted hashes of its pairs with their gains, and its own words with their counts and backoffs."""

    pairs: np.ndarray
    gains: np.ndarray
    own: np.ndarray
    n: np.ndarray
    backoff: np.ndarray


class KatzModel(NamedTuple):
    """Pairs and contexts as packed tables with a row for each shard, and as arrays those that every task needs.

    ``held`` are the words that tasks hold, ``held_n``, ``backoff`` and ``lift`` their counts and what they are as contexts, by their
    numbers.  ``backoff`` is the log10 of a context's backoff weight.  ``common`` are the pairs that tasks hold, and ``common_gain`` the log10
    by which a pair's probability exceeds that of its backoff.
    """

    table: DataFrame | None
    shards: int
    total: int
    kinds: int
    cut: np.ndarray
    pair_cut: np.ndarray
    scale: float
    unknown: float
    held: np.ndarray
    numbers: np.ndarray
    held_n: np.ndarray
    backoff: np.ndarray
    lift: np.ndarray
    common: np.ndarray
    common_gain: np.ndarray

    def word(self, n: np.ndarray) -> np.ndarray:
        """Probability of a word alone, from its count."""
        seen = self.scale * self.cut[np.minimum(n, _DISCOUNTED + 1)] * n / max(1, self.total)
        return np.where(n > 0, seen, self.unknown)

    def part(self, n: np.ndarray) -> np.ndarray:
        """Counts of pairs after their discounts."""
        return self.pair_cut[np.minimum(n, _DISCOUNTED + 1)] * n

    def shard(self, rows: list[dict]) -> _Shard:
        """Unpack a shard's rows of ``table``."""
        empty = np.zeros(0, np.int64)
        own, other, n, context, backoff, lift = empty, empty, empty, empty, empty.astype(float), empty.astype(float)
        for row in rows:
            if row["own"] is not None:
                own, other = _unpack_pairs(row["own"], row["other"])
                n = blocks._unpack(row["n"])
            else:
                context = blocks._unpack_sorted(row["context"])
                backoff, lift = _weights(blocks._unpack(row["context_n"]), _unpack_reals(row["part"]), _unpack_reals(row["alone"]))
        first = _edges(own) if len(own) else empty
        sizes = np.diff(first, append=len(own))
        own_n = np.add.reduceat(n, first) if len(own) else empty
        at = _find(context, own[first])
        own_backoff, own_lift = (np.where(at >= 0, x[at], 0.0) if len(x) else np.zeros(len(first)) for x in (backoff, lift))
        # Of a pair of two rare words, this shard knows what its own word adds; the other word's shard knows the rest.
        ends = (own < 0) & (own & _ENDS != 0)
        starts, words = np.where(ends, other, own), np.where(ends, own, other)
        gains = np.zeros(len(own))
        on = (starts >= 0) | ~ends
        gains[on] = np.log10(self.part(n[on])) + np.where(starts[on] >= 0, self.lift[np.maximum(starts[on], 0)] if len(self.lift) else 0.0,
                                                          np.repeat(own_lift, sizes)[on])
        on = (words >= 0) | ends
        word_n = np.where(words[on] >= 0, self.held_n[np.maximum(words[on], 0)] if len(self.held_n) else 0, np.repeat(own_n, sizes)[on])
        gains[on] -= np.log10(self.word(word_n))
        pairs = _pair(own.view(np.uint64), other.view(np.uint64))
        order = np.argsort(pairs)
        return _Shard(pairs[order], gains[order], own[first], own_n, own_backoff)

    @property
    def words(self) -> DataFrame:
        """All words (word, n, backoff)."""
        hashes = self._hashes()

        def run(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    code, n = blocks._unpack_sorted(row["context"]), blocks._unpack(row["context_n"])
                    backoff, _ = _weights(n, _unpack_reals(row["part"]), _unpack_reals(row["alone"]))
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (hashes(code).view(np.int64), n, backoff))], ["word", "n", "backoff"])

        return self.table.where("context is not null").mapInArrow(run, "word long, n long, backoff double")

    @property
    def pairs(self) -> DataFrame:
        """The pairs that tasks don't hold (pair, gain)."""
        local, hashes = self._replace(table=None), self._hashes()

        def run(table: pa.Table) -> pa.Table:
            rows = table.to_pylist()
            known = local.shard(rows)
            found = [_unpack_pairs(r["own"], r["other"]) for r in rows if r["own"] is not None]
            own, other = found[0] if found else (np.zeros(0, np.int64),) * 2
            gain = known.gains[_find(known.pairs, _pair(own.view(np.uint64), other.view(np.uint64)))] if len(own) else np.zeros(0)
            ends = (own < 0) & (own & _ENDS != 0)
            plain = np.where(ends, own & ~_ENDS, own)
            pair = _pair(hashes(np.where(ends, other, plain)), hashes(np.where(ends, plain, other)))
            rare = _find(local.common, pair) < 0
            return pa.table([pair[rare].view(np.int64), gain[rare]], ["pair", "gain"])

        return self.table.groupBy("shard").applyInArrow(run, "pair long, gain double").groupBy("pair").agg(F.sum("gain").alias("gain"))

    def _hashes(self):
        """A function from numbers or hashes of words to hashes."""
        by_number = self.held[np.argsort(self.numbers)]
        return lambda code: np.where(code >= 0, by_number[np.maximum(code, 0)], code.view(np.uint64)) if len(by_number) else code.view(np.uint64)


def _weights(n: np.ndarray, part: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 of contexts' backoff weights, and what they add to the gains of their pairs."""
    # A context whose pairs leave nothing over keeps a little for other words.
    spare = np.maximum(1 - part / n, 1 / (n + 1))
    backoff = np.log10(spare / np.maximum(1 - alone, 1e-12))
    return backoff, np.log10((1 - spare) / part) - backoff


def _count_contexts(pairs: DataFrame, model: KatzModel) -> DataFrame:
    """Of each context the count, the discounted counts of its pairs and the probabilities alone of the words in them, a row for each shard."""
    def add(context, *values):
        found, at = np.unique(context, return_inverse=True)
        return found, *(np.bincount(at, v, len(found)) for v in values)

    def packed(shard, context, n, part, alone):
        return shard, blocks._pack_sorted(context), blocks._pack(n.astype(np.int64)), _pack_reals(part), _pack_reals(alone)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own, other = _unpack_pairs(row["own"], row["other"])
                n, ends, first = blocks._unpack(row["n"]), (own < 0) & (own & _ENDS != 0), _edges(own)
                own_n = np.repeat(np.add.reduceat(n, first), np.diff(first, append=len(own)))
                context, word = np.where(ends, other, own), np.where(ends, own, other)
                word_n = np.where(word >= 0, model.held_n[np.maximum(word, 0)] if len(model.held_n) else 0, own_n)
                # Both shards of two rare words have the pair: one counts it, the other knows its word.
                alone = np.where((word >= 0) | ends, model.word(word_n), 0.0)
                counted = ~ends | (context >= 0)
                context, *values = add(context, n * counted, model.part(n) * counted, alone)
                shard = (W.mix(context.view(np.uint64)) % np.uint64(model.shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                cuts = [*_edges(shard[order]), len(shard)]
                yield _rows(_CONTEXTS, [packed(shard[order[i]], context[order[i:j]], *(v[order[i:j]] for v in values)) for i, j in zip(cuts, cuts[1:])])

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        parts = [(blocks._unpack_sorted(r["context"]), blocks._unpack(r["context_n"]), _unpack_reals(r["part"]), _unpack_reals(r["alone"]))
                 for r in table.to_pylist()]
        return pa.Table.from_batches([_rows(_CONTEXTS, [packed(key[0].as_py(), *add(*(np.concatenate(x) for x in zip(*parts))))])])

    return pairs.mapInArrow(run, _ddl(_CONTEXTS)).groupBy("shard").applyInArrow(merge, _ddl(_CONTEXTS))


def train_katz(docs: DataFrame, text: str = "text") -> KatzModel:
    """Count words and pairs over all of ``docs``; a null text counts as empty."""
    spark = docs.sparkSession
    folder = job_dir(spark, "katz")
    texts = docs.select(F.col(text).cast("string").alias("text"))
    shards = max(_SHARDS, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _SHARD_BYTES)

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        words, n = blocks._merged(table)
        return pa.Table.from_batches([_rows(["shard", "keys", "counts"], [(key[0].as_py(), blocks._pack_sorted(words), blocks._pack(n))])])

    counts = (blocks._counted(texts, lambda part, _: _tokens(part)[0].view(np.int64), shards)
              .groupBy("shard").applyInArrow(merge, blocks._BLOCKS).checkpoint())
    total, number, kinds = _summed(counts, lambda row: blocks._unpack(row["counts"]))
    cut, least = discounts(kinds), max(1.0, total * HELD_SHARE)
    free = sum(r * kinds.get(r, 0) * (1 - cut[r]) for r in range(1, _DISCOUNTED + 1)) / max(1, total)
    unknown = max(free, 1 / (total + 1))
    scale = (1 - unknown) / (1 - free) if free < 1 else 0.0
    hashes, n = blocks._common(counts, least)
    by_count = np.argsort(-n, kind="stable")
    numbers = np.empty(len(n), np.int64)
    numbers[by_count] = np.arange(len(n))

    _count_pairs(texts, _Held(hashes.view(np.uint64), numbers), shards).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    def once(row):
        """Counts without those pairs of two rare words that the other one's shard has too."""
        own, other = _unpack_pairs(row["own"], row["other"])
        return blocks._unpack(row["n"])[(own >= 0) | (own & _ENDS == 0) | (other >= 0)]

    none = np.zeros(0)
    model = KatzModel(None, shards, total, number, cut, discounts(_summed(pairs, once)[2]), scale, unknown, hashes.view(np.uint64), numbers, n[by_count],
                      none, none, none.astype(np.uint64), none)
    _count_contexts(pairs, model).write.parquet(f"{folder}/contexts")
    contexts = spark.read.parquet(f"{folder}/contexts")

    def held(batches):
        for batch in batches:
            for row in batch.to_pylist():
                context = blocks._unpack_sorted(row["context"])
                values = _weights(blocks._unpack(row["context_n"]), _unpack_reals(row["part"]), _unpack_reals(row["alone"]))
                yield pa.RecordBatch.from_arrays([pa.array(x[context >= 0]) for x in (context, *values)], ["context", "backoff", "lift"])

    def common(batches):
        for batch in batches:
            for row in batch.to_pylist():
                n = blocks._unpack(row["n"])
                at = np.flatnonzero(n >= least)
                own, other = (x[at] for x in _unpack_pairs(row["own"], row["other"]))
                # Words of common pairs are common, too.
                yield pa.RecordBatch.from_arrays([pa.array(x[own >= 0]) for x in (own, other, n[at])], ["context", "word", "n"])

    weights = contexts.mapInArrow(held, "context long, backoff double, lift double").toArrow().sort_by("context")
    model = model._replace(backoff=weights["backoff"].to_numpy(), lift=weights["lift"].to_numpy())
    context, word, n = (x.to_numpy() for x in pairs.mapInArrow(common, "context long, word long, n long").toArrow().columns)
    gain = np.log10(model.part(n)) + model.lift[context] - np.log10(model.word(model.held_n[word]))
    of = model._hashes()
    pair = _pair(of(context), of(word))
    order = np.argsort(pair)
    return model._replace(table=pairs.unionByName(contexts, allowMissingColumns=True), common=pair[order], common_gain=gain[order])


def score_katz(docs: DataFrame, model: KatzModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text.

    Columns: doc_id, n_tokens (words and one end), n_known (tokens that occur in the training texts), base_score (each word
    alone, with half a count added to every kind) and score (the Katz model).
    """
    work_dir(docs.sparkSession)
    local, shards = model._replace(table=None), model.shards
    tasks = max(_SHARDS, shards // _TOGETHER)
    floor = np.log10(model.total + 0.5 * (model.kinds + 1))
    words = _Held(model.held, model.numbers)
    end = words.code(np.array([_END]))[0]
    held_base, held_alone = np.log10(model.held_n + 0.5) - floor, np.log10(model.word(model.held_n))
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    # Sums of a run of texts: its number, the texts' places in it, and what is known of them.
    sums = ["run", "docs", "tokens", "known", "base", "score"]

    def ask(batches):
        held, run = [], TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in W.slices(batch.column(1)):
                held.append((batch.column(0).slice(first, len(texts)), *_tokens(texts)))
                if sum(len(x) for _, x, _ in held) > _ASKED:
                    yield deal(held, run)
                    run += 1
        if held:
            yield deal(held, run)

    def deal(held, run):
        """The sums that this task knows, and requests for the other pairs, a row for each shard."""
        ids, tokens = pa.concat_arrays([x for x, _, _ in held]), np.concatenate([x for _, x, _ in held])
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(x) for *_, x in held]))])
        held.clear()
        word = words.code(tokens)
        context = _contexts(word, bounds, end)
        base, score = np.zeros((2, len(tokens)))
        known = word >= 0
        base[known], score[known] = held_base[word[known]], held_alone[word[known]]
        score[context >= 0] += local.backoff[context[context >= 0]]
        at = _find(local.common, _pair(_contexts(tokens, bounds, _END), tokens))
        score[at >= 0] += local.common_gain[at[at >= 0]]
        sizes, rare = np.diff(bounds), np.flatnonzero(at < 0)
        own, other, at = _dealt(context[rare], word[rare])
        shard, own, other, order = _sorted_pairs(own, other, shards)
        doc = np.repeat(np.arange(len(sizes)), sizes)[rare][at[order]]
        add = lambda values: W.reduce_texts(np.add, values, bounds, 0)
        rows = [(run % shards, run, blocks._pack_sorted(np.arange(len(sizes))), blocks._pack(sizes), blocks._pack(add(known.astype(np.int64))),
                 _pack_reals(add(base)), _pack_reals(add(score)), None, None)]
        cuts = [*_edges(shard), len(shard)] if len(shard) else []
        rows += [(shard[i], run, blocks._pack(doc[i:j]), None, None, None, None, *_pack_pairs(own[i:j], other[i:j])) for i, j in zip(cuts, cuts[1:])]
        lists = pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * len(rows), pa.int32()), ids)
        names = ["shard", *sums, "own", "other"]
        return pa.RecordBatch.from_arrays([*(pa.array([r[i] for r in rows], pa.int64() if i < 2 else pa.binary()) for i in range(len(names))), lists],
                                          [*names, "ids"])

    def answer(asked: pa.Table, table: pa.Table) -> pa.Table:
        """The sums that came with the requests, and those that the shards add to each run of texts."""
        wanted, own = asked["shard"].to_numpy(), asked["own"].is_valid().to_numpy()
        stored, found = table["shard"].to_numpy(), {}
        for shard in np.unique(wanted[own]):
            known = local.shard(table.filter(pa.array(stored == shard)).to_pylist())
            for i in np.flatnonzero(own & (wanted == shard)).tolist():  # one by one, as a shard's requests are large
                row = {c: asked[c][i].as_py() for c in ("run", "docs", "own", "other")}
                found.setdefault(row["run"], []).append(packed(blocks._unpack(row["docs"]), *look_up(known, *_unpack_pairs(row["own"], row["other"]))))
        rows = [{"run": run, **dict(zip(("docs", "known", "base", "score"), packed(*map(np.concatenate, zip(*map(unpacked, parts))))))}
                for run, parts in found.items()]
        given = asked.filter(pa.array(~own)).select([*sums, "ids"])
        return pa.concat_tables([given, pa.Table.from_pylist(rows, given.schema)])

    def look_up(known: _Shard, own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What a shard adds for each pair: known tokens, base score and score."""
        at = _find(known.pairs, _pair(own.view(np.uint64), other.view(np.uint64)))
        score, base = np.zeros((2, len(own)))
        score[at >= 0] = known.gains[at[at >= 0]]
        at, ends = _find(known.own, own), (own < 0) & (own & _ENDS != 0)
        n = np.where(at >= 0, known.n[at], 0)[ends] if len(known.n) else np.zeros(ends.sum(), np.int64)
        score[ends] += np.log10(local.word(n))
        base[ends] = np.log10(n + 0.5) - floor
        begins = (own < 0) & ~ends & (at >= 0)
        score[begins] += known.backoff[at[begins]]
        return ends & (at >= 0), base, score

    def packed(docs, known, base, score):
        docs, at = np.unique(docs, return_inverse=True)
        known, base, score = (np.bincount(at, x, len(docs)) for x in (known, base, score))
        return blocks._pack_sorted(docs), blocks._pack(known.astype(np.int64)), _pack_reals(base), _pack_reals(score)

    def unpacked(row):
        return blocks._unpack_sorted(row[0]), blocks._unpack(row[1]), _unpack_reals(row[2]), _unpack_reals(row[3])

    def total(table: pa.Table) -> pa.Table:
        ids = pa.concat_arrays(table["ids"].chunks).flatten()
        values = np.zeros((4, len(ids)))
        for row in table.select(sums).to_pylist():
            docs = blocks._unpack_sorted(row["docs"])
            for i, (c, unpack) in enumerate((("tokens", blocks._unpack), ("known", blocks._unpack), ("base", _unpack_reals), ("score", _unpack_reals))):
                if row[c] is not None:
                    values[i, docs] += unpack(row[c])
        return pa.table([ids, *values[:2].astype(np.int64), *values[2:]], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    asked = source.mapInArrow(ask, f"{_ddl(['shard'])}, {_ddl(sums)}, own binary, other binary, ids array<{kind}>")
    task = (F.col("shard") % tasks).alias("task")
    return (asked.groupBy(task).cogroup(model.table.groupBy(task))
            .applyInArrow(answer, f"{_ddl(sums)}, ids array<{kind}>")
            .groupBy("run").applyInArrow(total, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"))


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 1


def corpus_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the documents table; a fifth of the documents is held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train_katz(docs.where(F.coalesce(~_held_out("doc_id"), F.lit(True))))
    return score_katz(docs, model).select("doc_id", _held_out("doc_id").alias("held_out"), "n_tokens", "n_known",
                                          F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
