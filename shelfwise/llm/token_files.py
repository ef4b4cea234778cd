"""Token ids of whole corpora in binary files, with document bounds in almost the least possible space.

A folder holds files of concatenated ids.  Behind its ids each file keeps where its documents start, and their doc_ids, as
Elias-Fano sequences: the low bits of ascending numbers side by side, the high bits as gaps between ones.  A number takes about
two bits more than the logarithm of the mean gap; the position of every 512th one, in 32 bits, leads to any of them without
decoding the rest.  Spark reads and writes the files as the data source ``token_ids``; any file system that pyarrow
opens will do.  A failed task leaves at most a file that the folder's index doesn't name.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from shelfwise.llm import words as W
from shelfwise.llm.packing import token_ids
from shelfwise.session import job_dir

#: Every how many numbers a position is kept.
_STEP = 512
#: A file is closed once it has this many documents or ids.
_MOST_DOCS, _MOST_IDS = 1 << 20, 1 << 28
#: Ids, documents, documents without a doc_id, the first doc_id, the sizes of both sequences, bytes of an id, and a mark.
_END = struct.Struct("<QQQqQQQ8s")
_MARK = b"TOKENS01"
_HEAD = struct.Struct("<QQQ")


class EliasFano(NamedTuple):
    """``n`` ascending numbers, of which any run can be read alone."""

    n: int
    width: int
    low: np.ndarray
    high: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode ascending unsigned 64-bit numbers."""
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = [np.packbits(np.unpackbits(values[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :width],
                           bitorder="little") for i in range(0, n, 65536)]
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, bool)
        bits[ones] = True
        return cls(n, width, np.concatenate([*low, np.zeros(0, np.uint8)]), np.packbits(bits, bitorder="little"),
                   ones[::_STEP].astype("<u4"))

    def values(self, first: int, stop: int) -> np.ndarray:
        """The numbers from ``first`` to before ``stop``."""
        if stop <= first:
            return np.zeros(0, np.uint64)
        begin, last = first // _STEP, (stop - 1) // _STEP + 1
        at = int(self.marks[begin])
        end = int(self.marks[last]) if last < len(self.marks) else 8 * len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[at >> 3:(end + 7) >> 3], bitorder="little")) + (at & ~7)
        ones = ones[np.searchsorted(ones, at):][first - begin * _STEP:stop - begin * _STEP]
        out = (ones - np.arange(first, stop)).astype(np.uint64) << np.uint64(self.width)
        for i in range(first, stop if self.width else first, 65536):
            j = min(stop, i + 65536)
            bits = np.unpackbits(self.low[i * self.width >> 3:(j * self.width + 7) >> 3], bitorder="little")
            bits = bits[i * self.width & 7:][:(j - i) * self.width].reshape(-1, self.width)
            whole = np.zeros((j - i, 64), np.uint8)
            whole[:, :self.width] = bits
            out[i - first:j - first] |= np.packbits(whole, axis=1, bitorder="little").view("<u8").ravel()
        return out

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.n, self.width, len(self.low)) + self.marks.tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, width, low = _HEAD.unpack_from(data)
        at = _HEAD.size + 4 * -(-n // _STEP)
        plain = np.frombuffer(data, np.uint8)
        return cls(n, width, plain[at:at + low], plain[at + low:], np.frombuffer(data, "<u4", -(-n // _STEP), _HEAD.size))


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class TokenFile:
    """One file, of which any document can be read alone."""

    def __init__(self, uri: str):
        system, path = _place(uri)
        self._file = system.open_input_file(path)
        size = self._file.size()
        self.n_ids, self.n_docs, self._missing, self._first, starts, names, self._width, mark = _END.unpack(
            self._file.read_at(_END.size, size - _END.size))
        if mark != _MARK:
            raise ValueError(f"{uri} holds no token ids")
        at = self.n_ids * self._width
        self._starts = EliasFano.from_bytes(self._file.read_at(starts, at))
        self._names = EliasFano.from_bytes(self._file.read_at(names, at + starts))

    def documents(self, first: int, stop: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """doc_ids, bounds (from the start of the file) and ids of the documents from ``first`` to before ``stop``."""
        bounds = self._starts.values(first, stop + 1).astype(np.int64)
        data = self._file.read_at(int(bounds[-1] - bounds[0]) * self._width, int(bounds[0]) * self._width)
        names = (self._names.values(first, stop) + np.int64(self._first).view(np.uint64)).view(np.int64)
        return (pa.array(names, mask=np.arange(first, stop) < self._missing), bounds,
                np.frombuffer(data, f"<u{self._width}").astype("<u4"))

    def batches(self, most_ids: int = 1 << 21) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """All documents, in runs of about ``most_ids`` ids."""
        first = 0
        while first < self.n_docs:
            stop = min(self.n_docs, first + 4096)
            bounds = self._starts.values(first, stop + 1).astype(np.int64)
            stop = first + max(1, int(np.searchsorted(bounds, bounds[0] + most_ids, "right")) - 1)
            yield self.documents(first, min(stop, self.n_docs))
            first = stop


@dataclass
class _Written(WriterCommitMessage):
    files: list


class _Writer(DataSourceArrowWriter):
    def __init__(self, folder: str, width: int):
        self.folder, self.width = folder, width

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        system, folder = _place(self.folder)
        part, files, out = TaskContext.get().partitionId(), [], None

        def close():
            values = pa.concat_arrays(names)
            known = values.drop_null().to_numpy()
            first = int(known[0]) if len(known) else 0
            steps = np.concatenate([np.zeros(values.null_count, np.uint64), known.view(np.uint64) - np.int64(first).view(np.uint64)])
            tables = [EliasFano.of(np.concatenate([[np.uint64(0)], *ends]).astype(np.uint64)).to_bytes(), EliasFano.of(steps).to_bytes()]
            out.write(b"".join(tables) + _END.pack(n, len(values), values.null_count, first, *map(len, tables), self.width, _MARK))
            out.close()
            files.append([part, len(files), name, n])

        for batch in batches:
            if not len(batch):
                continue
            if out is None:
                name, names, ends, n = f"{part:06d}-{uuid.uuid4().hex}.ids", [], [], 0
                out = system.open_output_stream(f"{folder}/{name}")
            data, offsets = W.text_bytes(batch.column("ids"))
            ids = data.view("<u4")
            if self.width == 2 and len(ids) and ids.max() > 65535:
                raise ValueError("ids need four bytes; set the option width")
            out.write(ids.astype(f"<u{self.width}").tobytes())
            names.append(batch.column("doc_id"))
            ends.append(offsets[1:].astype(np.uint64) // np.uint64(4) + np.uint64(n))
            n += len(ids)
            if n >= _MOST_IDS or sum(map(len, names)) >= _MOST_DOCS:
                close()
                out = None
        if out is not None:
            close()
        return _Written(files)

    def commit(self, messages: list) -> None:
        system, folder = _place(self.folder)
        files = sorted(f for m in messages if m for f in m.files)
        with system.open_output_stream(f"{folder}/_index") as out:
            out.write(json.dumps([[name, n] for _, _, name, n in files]).encode())


@dataclass
class _File(InputPartition):
    name: str
    start: int


class _Reader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[_File]:
        system, folder = _place(self.folder)
        with system.open_input_file(f"{folder}/_index") as index:
            files = json.loads(index.read())
        starts = np.cumsum([0] + [n for _, n in files]).tolist()
        return [_File(name, start) for (name, _), start in zip(files, starts)] or [_File("", 0)]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        if partition.name:
            for names, bounds, ids in TokenFile(f"{self.folder}/{partition.name}").batches():
                ends = pa.py_buffer((4 * (bounds - bounds[0])).astype(np.int32))
                texts = pa.Array.from_buffers(pa.binary(), len(names), [None, ends, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([names, pa.array(bounds[:-1] + partition.start), texts], ["doc_id", "start", "ids"])


class TokenIds(DataSource):
    """``format("token_ids")``: writes (doc_id, ids) in the order of the rows to a new folder, reads (doc_id, start, ids).

    ``ids`` holds little-endian unsigned 32-bit numbers, ``start`` the number of ids of all documents before.  The option ``width``
    is the number of bytes that an id takes in the files, 2 or 4.  Rows must ascend by doc_id, nulls first.
    """

    @classmethod
    def name(cls) -> str:
        return "token_ids"

    def schema(self) -> str:
        return "doc_id long, start long, ids binary"

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options["path"], int(self.options.get("width", 4)))

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every whole text and one end id to ``folder``, in ascending order of the integer doc_id.

    A null text counts as empty.  Documents without a doc_id come first; those that share one are ordered by a hash of their texts.
    """
    from tokenizers import Tokenizer

    end = np.array([end_id], "<u4").tobytes()
    width = 2 if max(end_id, Tokenizer.from_file(tokenizer).get_vocab_size() - 1) < 1 << 16 else 4
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = plain.sort(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    ids = W.with_text_columns(ordered, "text", {"doc_id": "doc_id"}, "ids binary", lambda texts: [
        [x + end for x in token_ids(texts.cast(pa.binary()).to_pylist(), tokenizer)]])
    docs.sparkSession.dataSource.register(TokenIds)
    ids.write.format("token_ids").option("width", width).mode("append").save(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before) and ids of every document in ``folder``."""
    spark.dataSource.register(TokenIds)
    return spark.read.format("token_ids").load(folder)


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """The documents table written as token ids by the vocabulary in the folder TOKENIZER_DIR, and what the files then hold."""
    folder = job_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", folder, 2)
    return read_token_files(spark, folder).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                                  F.crc32("ids").alias("ids_crc32"))
