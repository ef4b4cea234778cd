"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language's dictionary is raw text from
sampled documents; a text is compressed with every dictionary, block by block, and the language with the fewest bytes
wins.  A narrow lead over the second is reported, so that callers can reject it.
"""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm import words as W

_ASCII_LETTER = re.compile(rb"[a-z]")
#: Capitals become small letters, and every other ASCII sign a space.
_LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _letters(text: bytes) -> bytes:
    return b" ".join(text.translate(_LETTERS).split())


def _has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode()))


class LanguageModel:
    """A zstandard dictionary of raw text for each language; ``block`` bytes are compressed at a time."""

    def __init__(self, samples: dict[str, bytes], block: int = 4096):
        self.samples, self.block = samples, block

    @cached_property
    def _compressors(self) -> list:
        import zstandard

        tools = []
        for lang in sorted(self.samples):
            content = zstandard.ZstdCompressionDict(self.samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=3)
            tools.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False))
        return tools

    def sizes(self, text: bytes) -> np.ndarray:
        """Compressed bytes by language, in alphabetical order."""
        blocks = [text[at:at + self.block] for at in range(0, len(text), self.block)]
        return np.array([sum(len(tool.compress(x)) for x in blocks) for tool in self._compressors])

    def classify(self, text: bytes) -> tuple[str, float, float]:
        """For a text without signs: the language, its weight among all (0 to 1) and its lead: how much larger the second is, in proportion."""
        if not self.samples or not _has_letter(text):
            return "und", 0.0, 0.0
        sizes = self.sizes(text)
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        return (sorted(self.samples)[best], float(1 / np.exp((sizes[best] - sizes) / 4).sum()),
                float(others.min() / sizes[best] - 1) if len(others) else 1.0)


def train_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    sample_docs: int = 150, dictionary_bytes: int = 1 << 18) -> LanguageModel:
    """Dictionaries from at most ``sample_docs`` labelled documents of each language, the same on every run.

    Rows without text or language are left out.
    """
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    chosen = (rows.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample_docs).select("doc_id", "lang"))
    # One document gives at most a twentieth of the dictionary, so that no long one fills it.
    table = (rows.join(F.broadcast(chosen.distinct()), ["doc_id", "lang"])
             .select("lang", "doc_id", F.substring("text", 1, dictionary_bytes // 20).alias("text"))
             .toArrow().sort_by([("lang", "ascending"), ("doc_id", "ascending"), ("text", "ascending")]))
    samples: dict[str, bytes] = {}
    for name, sample in zip(table["lang"].to_pylist(), table["text"].to_pylist()):
        samples[name] = (samples.get(name, b"") + _letters(sample.encode()) + b" ")[:dictionary_bytes]
    return LanguageModel(samples)


def identify_language(docs: DataFrame, model: LanguageModel, narrow: float = 0.01, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """doc_id, lang_pred, score (0 to 1), lead and rejected for every whole text.

    ``rejected`` marks a lead below ``narrow``.  Texts that are null or have no letter give ``und`` with score 0, also rejected.
    """
    def compute(texts):
        found = [model.classify(_letters(x)) for x in texts.cast(pa.binary()).to_pylist()]
        lead = pa.array([x[2] for x in found], pa.float64())
        return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()), lead,
                pc.less(lead, narrow)]

    return W.with_text_columns(docs, text, {"doc_id": doc_id},
                               "lang_pred string, score double, lead double, rejected boolean", compute)


def corpus_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document of the documents table; a quarter of the documents is held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lead", "rejected")
