"""How many tokens each document has under a unigram vocabulary, without building the tokens.

Distinct words are visited in alphabetical order, which walks their trie depth first: the scores of
a shared beginning are computed once and reused by every word below it.  Each word's count is stored at its end, and a
document's count is the sum over its words.
"""

from __future__ import annotations

import math
import os
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import words as W

#: Stands before each word in the vocabulary's pieces.
_WORD_START = "▁"
#: Words whose counts a Python process remembers, and how many of them stay when the memory is full.
_REMEMBERED, _KEPT = 400_000, 200_000


@cache
def piece_scores(path: str) -> dict[str, float]:
    """Log probabilities of the pieces of a SentencePiece file.

    A BPE file only ranks its pieces.  By Zipf's law the piece of rank r gets a probability in proportion to 1 / r.
    """
    import sentencepiece

    file = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(len(file)) if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i))]
    scores = {file.id_to_piece(i): file.get_score(i) for i in usual if file.get_score(i) > -1e8}
    if all(s == int(s) for s in scores.values()):
        total = math.log(sum(1 / (1 - s) for s in scores.values()))
        return {piece: -math.log(1 - s) - total for piece, s in scores.items()}
    return scores


class TokenCounter:
    """Token counts of words, each the count of the word's likeliest split into pieces.

    Between equally likely splits the one with fewer tokens counts.  A character outside the vocabulary takes one token
    for each of its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.counts: dict[bytes, int] = {}

    def add(self, words: set[bytes]) -> None:
        """Store the counts of new words."""
        get, longest = self.scores.get, self.longest
        path, best = "", [(0.0, 0)]  # best[n]: score and minus the tokens of the first n characters of path
        for word, key in sorted((_WORD_START + w.decode(), w) for w in words):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                top = None
                for start in range(max(0, end - longest), end):
                    score = get(word[start:end])
                    if score is not None:
                        before = best[start]
                        here = (before[0] + score, before[1] - 1)
                        if top is None or here > top:
                            top = here
                if word[end - 1] not in self.scores:
                    size, before = len(word[end - 1].encode()), best[end - 1]
                    here = (before[0] + size * self.unknown, before[1] - size)
                    top = here if top is None or here > top else top
                best.append(top)
            path = word
            self.counts[key] = -best[-1][1]

    def learn(self, words: set[bytes]) -> None:
        """Store the counts of ``words``.  Of those known before, some are forgotten when the memory would be full."""
        new = words.difference(self.counts)
        if len(self.counts) + len(new) > _REMEMBERED:  # the words met first are the common ones
            for word in list(self.counts)[_KEPT:]:
                del self.counts[word]
            new = words.difference(self.counts)
        self.add(new)

    def count(self, words: list[bytes]) -> int:
        """Tokens of a text's words."""
        if not all(map(self.counts.__contains__, words)):
            self.learn(set(words))
        return sum(map(self.counts.__getitem__, words))


@cache
def _counter(path: str) -> TokenCounter:
    return TokenCounter(piece_scores(path))


def count_tokens(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words (separated by ASCII white space) and n_tokens of every whole text; a null text has none."""
    def compute(texts):
        counter, split = _counter(vocabulary), [x.split() for x in texts.cast(pa.binary()).to_pylist()]
        counter.learn({w for words in split for w in words})
        return [[len(words) for words in split], [counter.count(words) for words in split]]

    return W.with_text_columns(docs, text, {"doc_id": doc_id}, "n_words long, n_tokens long", compute)


def corpus_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the documents table, by the vocabulary in the folder TOKENIZER_DIR."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"),
                        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
