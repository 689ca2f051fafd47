"""The tree-wise encoding equals the library's own on every text."""

import os
import random

import pytest

from tripzone.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def small_leaves():
    return bpe.TreeBpe(PATH, leaf=7)


def test_long_unsplit_text_equals_the_library(small_leaves):
    rng = random.Random(3)
    words = ["the", "ing", "Straße", "é", "é", "aaaa", "!!", "...", "12", "<|endoftext|>", "'s", "\U0001f600", " ", "\n", "İ", "Σ",
             "\r\n", "\t", "\x1c", "\x85", "\u2003", "\u3000", "\u0301", "\0"]
    texts = ["", " ", "a", "a" * 999, "ab" * 500, "." * 300, "<|endoftext|>" * 5]
    texts += ["".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(400)]
    texts += ["".join(rng.choices("abehinorst", k=rng.randint(8, 400))) for _ in range(400)]
    for text, ids in zip(texts, small_leaves.encode_all(texts)):
        assert ids.tolist() == small_leaves.whole.encode(text, add_special_tokens=False).ids, text
        assert small_leaves.decode(ids) == small_leaves.whole.decode(ids.tolist(), skip_special_tokens=False)
    assert small_leaves.words_alone


def test_encode_table(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "Hello  there", 5), (3, "Hello  there", 5)],
                                 "doc_id long, text string, ids int")
    rows = bpe.encode(docs, PATH, ["doc_id"], decoded=True).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [0, 0, 2, 2]
    assert rows[2].decoded == "hello</w> there</w>" and rows[0].decoded == ""
    assert bpe.encode(docs.limit(0), PATH, ["doc_id"]).count() == 0
