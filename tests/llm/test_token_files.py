"""Token files against the tokenizer itself, on small made-up texts."""

import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from qualis.llm import token_files as TF

SCHEMA = "doc_id long, text string, part string"
# Made-up pieces that a cut or a change of case could spoil: contractions, combining marks, special names.
PIECES = ["don't", "I'M", " ", "\n", "<|EndOfText|>", "<|endoftext|>", "é", "é", "…!", ".", "?!", "A", "1a2",
          "Σας", "İ", "ß", " ", "日本", "--", "&amp;", '"', "(", "'", "́", "ﬁ"]


@pytest.fixture
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def _rows(n=400):
    chance = random.Random(2)
    rows = [(chance.randrange(1000), "".join(chance.choices(PIECES, k=chance.randrange(12))), "x") for _ in range(n)]
    return [*rows, rows[0], (None, "no id", "x"), (None, None, "x"), (5000, None, None), (5001, "very long " * 50000, "x")]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(spark, scratch, tokenizers, name):
    path, rows = f"{tokenizers}/{name}", _rows()
    TF.write_token_files(spark.createDataFrame(rows, SCHEMA), f"{scratch}/t", path, end=9, file_bytes=100_000)
    stored = TF.read_token_files(spark, f"{scratch}/t").orderBy("part", "position").collect()
    tokenizer = Tokenizer.from_file(path)
    expected = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [9]) for i, t, _ in rows]
    key = lambda row: (row[0] is not None, row[0] or 0, row[1])
    assert sorted(((r.doc_id, r.ids) for r in stored), key=key) == sorted(expected, key=key)
    assert [r.doc_id or -1 for r in stored] == sorted(r.doc_id or -1 for r in stored)
    assert len({r.part for r in stored}) > 1
    start, places = 0, []
    for r in stored:
        places.append((r.doc_id, start, len(r.ids), zlib.crc32(struct.pack(f"<{len(r.ids)}I", *r.ids))))
        start += len(r.ids)
    assert [tuple(r) for r in TF.token_index(spark, f"{scratch}/t").orderBy("start").collect()] == places


def test_empty_table(spark, scratch, tokenizers):
    TF.write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch}/t", f"{tokenizers}/word_bpe_49k.json")
    assert TF.token_index(spark, f"{scratch}/t").count() == 0


def test_a_document_is_found_by_the_index(spark, scratch, tokenizers):
    rows = spark.range(30_000).selectExpr("id * 2 doc_id", "concat('word ', id) text")
    TF.write_token_files(rows, f"{scratch}/t", f"{tokenizers}/word_bpe_49k.json")
    found = TF.read_token_files(spark, f"{scratch}/t").where("doc_id = 20002")
    assert len(found.collect()) == 1
    scans = found._jdf.queryExecution().executedPlan().collectLeaves()
    assert scans.apply(0).metrics().apply("numOutputRows").value() < 5_000
    absent = TF.read_token_files(spark, f"{scratch}/t").where("doc_id = 20001")
    assert absent.collect() == []
    assert absent._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value() == 0
