"""Byte-pair encoding against the tokenizers library.  All texts are made up for the test."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from shelfline.llm import byte_pairs

TEXTS = [
    None, "", " ", "\n\n  \t x", "the river ran past a mill", "It's what they'll say, isn't it?  'S", "a" * 20_000, "ab" * 9_999 + "<|endoftext|>",
    "naïve straße 東京 Καλημέρα 😀👩‍👩", "<|endoftext|>", "x<|endoftext|>\n <|endoftext| >", "\u0000\u0085  ﻿", "1234567890 ½ Ⅷ",
    "".join(map(chr, random.Random(4).choices(range(0x20, 0x3000), k=5_000))),
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_and_texts_equal_the_tokenizer(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = [*enumerate(TEXTS), *enumerate(TEXTS), (None, "a mill")]
    docs = spark.createDataFrame([(*row, "extra") for row in rows], "doc_id long, text string, tokens string")
    found = byte_pairs.decode(byte_pairs.encode(docs, tokenizer_file), tokenizer_file).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "a mill" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        assert row["tokens"] == tokenizer.encode(text, add_special_tokens=False).ids
        assert row["text"] == text


def test_cut_sequences_decode_like_the_tokenizer(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    ids = tokenizer.encode("😀東京é" * 3, add_special_tokens=False).ids
    parts = [ids[at:at + size] for at in range(len(ids)) for size in (1, 2, 3)]
    rows = [*enumerate(parts), (900, None), (901, []), (902, [None, 70_000, -1, ids[0]])]
    found = {row["doc_id"]: row["text"] for row in
             byte_pairs.decode(spark.createDataFrame(rows, "doc_id long, tokens array<int>"), tokenizer_file).collect()}
    assert [found[i] for i in range(len(parts))] == [tokenizer.decode(part, skip_special_tokens=False) for part in parts]
    assert (found[900], found[901], found[902]) == ("", "", tokenizer.decode(ids[:1], skip_special_tokens=False))


def test_digests_of_documents(spark, tmp_path, tokenizer_file):
    spark.createDataFrame([(1, "the mill"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {row["doc_id"]: tuple(row)[1:] for row in byte_pairs.document_round_trips(spark, str(tmp_path)).collect()}
    ids = ",".join(map(str, Tokenizer.from_file(tokenizer_file).encode("the mill", add_special_tokens=False).ids))

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows == {1: (2, digest(ids), digest("the mill")), 2: (0, digest(""), digest(""))}


def test_no_documents(spark, tokenizer_file):
    none = byte_pairs.encode(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file)
    assert byte_pairs.decode(none, tokenizer_file).count() == 0
