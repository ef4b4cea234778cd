"""Token files: exact round trips of made-up texts, and single documents read without the rest."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import token_files
from shelfwise.llm.token_files import EliasFano, TokenFile

SCHEMA = "doc_id long, text string, ids string, start string"


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


@pytest.mark.parametrize("n, most", [(0, 1), (1, 1), (1, 9), (5000, 10), (3000, 2), (70_000, 2**40), (70_000, 2**63)])
def test_any_run_of_numbers_is_read_alone(n, most):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, most, n)).astype(np.uint64)
    code = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
    assert (code.values(0, n) == values).all()
    for first, stop in np.sort(rng.integers(0, n + 1, (60, 2)), axis=1):
        assert (code.values(first, stop) == values[first:stop]).all()
    assert len(code.to_bytes()) <= 64 + n * (max(0, np.log2(most / max(n, 1))) + 3) / 8


def test_files_hold_every_document_in_order(spark, vocabulary, scratch_dir):
    rng = random.Random(4)
    texts = [None, "", " \n", "É <|endoftext|> ö", "Don't stop", "word " * 30_000] + [
        " ".join(rng.choices(["alpha", "Beta", "7", "gamma,", "straße"], k=rng.randint(0, 40))) for _ in range(300)]
    rows = [(rng.choice([None, *range(-50, 400)]), t, "own", "own") for t in texts] + [(-2**63, "first", None, None), (2**63 - 1, "last", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    token_files.write_token_files(docs, vocabulary, f"file://{scratch_dir}", 2)
    found = token_files.read_token_files(spark, f"file://{scratch_dir}").collect()
    encode = Tokenizer.from_file(vocabulary).encode
    sort = lambda x: (x[0] is not None, x[0] or 0, x[1])
    want = sorted([(i, encode(t or "", add_special_tokens=False).ids + [2]) for i, t, *_ in rows], key=sort)
    ids = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in sorted(found, key=lambda r: r["start"])]
    assert [i for i, _ in ids] == [i for i, _ in want]
    assert sorted(ids, key=sort) == want
    assert [r["start"] for r in sorted(found, key=lambda r: r["start"])] == np.cumsum([0] + [len(x) for _, x in ids])[:-1].tolist()

    with open(f"{scratch_dir}/_index") as index:
        names = [name for name, _ in json.load(index)]
    at = 0
    for name in names:
        file = TokenFile(f"{scratch_dir}/{name}")
        for k in range(0, file.n_docs, 7):
            doc_id, _, one = file.documents(k, k + 1)
            assert (doc_id[0].as_py(), one.tolist()) == ids[at + k]
        at += file.n_docs
    assert at == len(rows)


def test_an_empty_table_gives_an_empty_folder(spark, vocabulary, scratch_dir):
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), vocabulary, scratch_dir, 2)
    assert token_files.read_token_files(spark, scratch_dir).collect() == []


def test_the_documents_table(spark, sf0001, vocabulary):
    found = token_files.corpus_token_files(spark, sf0001)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert found.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
