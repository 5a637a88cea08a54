"""Encoding along the trie gives the tokenizer library's ids, and decoding gives the texts back."""

from __future__ import annotations

import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_refinery.llm.bpe_trie import TextEncoder, TrieEncoder, decode, encode


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def test_ids_equal_the_library_on_odd_texts(definition):
    library, encoder, choice = Tokenizer.from_str(definition), TextEncoder(definition), random.Random(4)
    parts = ["a", "s", "t", "ll", "the", "'", "'s", "'re", " ", "  ", "\n", "\t", " ", "　", "1", "²", "!", "=", "é", "日本", "ا", "😀", "<|endoftext|>"]
    texts = ["", "it's 'select' we'll''s", "a" * 3000, " " * 3000, "x <|endoftext|>  <|endoftext|> 's"]
    texts += ["".join(choice.choices(parts, k=choice.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(chr(choice.choice([choice.randrange(0x300), choice.randrange(0xE000, 0x20000)])) for _ in range(20)) for _ in range(1000)]
    for k in range(0, len(texts), 500):
        found = encoder.encode([x.encode() for x in texts[k : k + 500]])
        assert [x.tolist() for x in found] == [x.ids for x in library.encode_batch(texts[k : k + 500], add_special_tokens=False)]


def test_shared_beginnings_are_worked_out_once(definition):
    model = json.loads(definition)["model"]
    trie = TrieEncoder(model["vocab"], model["merges"])
    words = [b"international", b"interned", b"international", b"", b"in"]
    found = trie.encode(words)
    assert found[0] == found[2] and found[3] == []
    assert [b"".join(trie.tokens[t] for t in x) for x in found] == words


def test_rows_and_columns_stay(spark, definition):
    text = "Ünïcode 日本語 's  \n" * 50
    rows = [(1, text, 5), (1, text, 5), (None, "x", 6), (2, None, 7), (3, "", None), (4, "long " * 60_000, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long").withColumnRenamed("n_tokens", "decoded")
    got = decode(encode(docs, definition), definition).collect()
    assert sorted((r["doc_id"] or 0, r["decoded"]) for r in got) == sorted((a or 0, b or "") for a, b, _ in rows)
    assert all(r["n_tokens"] == np.frombuffer(r["ids"], "<u4").size for r in got)
    assert encode(docs.limit(0), definition).collect() == []
