"""Words and word shingles of whole Arrow text columns, as numpy hash arrays.

Texts reach Python tasks as Arrow string arrays: one byte buffer and its offsets.  The functions
here work on that buffer directly, so a task never loops over words.  A word is a run of bytes of a
given class after lower-casing A-Z; all separators are ASCII, so UTF-8 letters stay whole.
Each word gets a 64-bit polynomial hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Everything but white space: [^\x20\x09-\x0D]+
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters and digits and everything beyond ASCII: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True

_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 17
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of several texts: text i has words bounds[i] to bounds[i + 1]; starts and ends are byte positions in data."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(28))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        n = max(n, _SEGMENT * 2)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[starts[i]:ends[i]] for each i; both position arrays ascend."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SEGMENT, "right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        up, down = _power_tables(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_CODES[data[lo:hi]] * up[:hi - lo], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - lo] - sums[starts[i:j] - lo]) * down[starts[i:j] - lo]
        i = j
    return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without nulls, and where each text begins and ends."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, kind: np.ndarray) -> Words:
    """The words of each text, for a byte class such as SPACED or ALNUM."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = kind[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data, offsets)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each text's bounds among them.

    A text with fewer words gives its whole sequence as one shingle; one without words gives none.
    """
    n = np.diff(bounds)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], counts)
    stop = np.repeat(bounds[1:], counts) if (n < size).any() else None
    value = hashes[at]
    for k in range(1, size):
        if stop is None:
            nxt = hashes[at + k]
        else:
            nxt = np.where(at + k < stop, hashes[np.minimum(at + k, len(hashes) - 1)], np.uint64(k))
        value = value * np.uint64(_BASE) + nxt
    return mix(value), out_bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct values, ascending, with their bounds and numbers of occurrences.

    Values keep their upper 52 bits; one call takes at most 4,096 texts.
    """
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64) << np.uint64(52), np.diff(bounds))
    keys = np.sort(owner | (values >> np.uint64(12)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    keys = keys[at]
    edges = np.searchsorted(keys, np.arange(len(bounds), dtype=np.uint64) << np.uint64(52))
    if len(bounds) == 4097:
        edges[-1] = len(keys)
    return keys & np.uint64((1 << 52) - 1), edges, np.diff(np.append(at, len(new)))


def slices(texts: pa.Array, most_bytes: int = 1 << 19) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of about ``most_bytes`` and at most 4,096 texts; a longer text stands alone.

    Yields each run's first row and its texts, with nulls read as empty texts.
    """
    texts = pc.fill_null(texts, "")
    _, offsets = text_bytes(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most_bytes, "right")) - 1)
        j = min(j, i + 4096, len(texts))
        yield i, texts.slice(i, j - i)
        i = j


def reduce_texts(how: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty) -> np.ndarray:
    """``how`` over each text's values along the first axis; ``empty`` where a text has none."""
    out = np.full((len(bounds) - 1, *values.shape[1:]), empty, values.dtype)
    full = bounds[1:] > bounds[:-1]
    if full.any():
        out[full] = how.reduceat(values, bounds[:-1][full], axis=0)
    return out


def with_text_columns(docs: DataFrame, text: str, keep: dict[str, str], new: str,
                      compute: Callable[[pa.Array], Iterator[list]]) -> DataFrame:
    """Columns computed from whole texts, beside chosen input columns, without a shuffle.

    ``keep`` maps output names to input columns; ``new`` is the DDL of the computed columns;
    ``compute`` takes a run of texts without nulls and returns one array for each new column.
    """
    source = docs.select(F.col(text).cast("string"), *[F.col(c) for c in keep.values()])
    source = source.toDF("_text", *[f"_{i}" for i in range(len(keep))])
    added = T._parse_datatype_string(new)
    schema = T.StructType([T.StructField(name, source.schema[i + 1].dataType) for i, name in enumerate(keep)]
                          + list(added))
    width = len(keep)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(schema)
        for batch in batches:
            for first, texts in slices(batch.column(0)):
                kept = [batch.column(1 + i).slice(first, len(texts)) for i in range(width)]
                made = [pa.array(x, types.field(width + i).type) if not isinstance(x, pa.Array) else x
                        for i, x in enumerate(compute(texts))]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=types.names)

    return source.mapInArrow(run, schema)


def text_key(text: str, doc_id: str = "doc_id") -> Column:
    """Tells documents apart that share a doc_id."""
    return F.xxhash64(doc_id, F.col(text).cast("string"))


def sent(keys: DataFrame, most: int = 10_000_000) -> DataFrame:
    """Keys of one number each that go to every task while there are at most ``most``, so that texts joined with them stay where they are."""
    return F.broadcast(keys) if keys.count() <= most else keys


def drop_texts(docs: DataFrame, keys: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The rows whose ``text_key`` is not among ``keys`` (one column), with all their columns, whatever their names."""
    names = docs.columns
    plain = docs.toDF(*[f"_{i}" for i in range(len(names))])
    own = text_key(f"_{names.index(text)}", f"_{names.index(doc_id)}")
    gone = keys.toDF("_gone").distinct().checkpoint()
    return plain.join(sent(gone), own == F.col("_gone"), "left_anti").toDF(*names)


def filter_texts(docs: DataFrame, text: str, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text ``keep`` accepts, with all their columns, without a shuffle."""
    names = docs.columns
    at = names.index(text)
    plain = docs.toDF(*[f"_{i}" for i in range(len(names))])

    def run(batches):
        for batch in batches:
            for first, texts in slices(batch.column(at)):
                yield batch.slice(first, len(texts)).filter(pa.array(keep(texts), pa.bool_()))

    return plain.mapInArrow(run, plain.schema).toDF(*names)
