"""Pieces, their places and the decoded text equal the library's own on every text."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tripzone.llm import pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def with_rule(rule, **settings):
    """The model with another normalisation: one of the library's own, compiled."""
    with open(PATH, "rb") as f:
        spec = ModelProto.FromString(f.read())
    if rule:
        other = ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        spec.normalizer_spec.precompiled_charsmap = other.normalizer_spec.precompiled_charsmap
    for name, value in settings.items():
        setattr(spec.normalizer_spec, name, value)
    return spec.SerializeToString()


def texts():
    rng = random.Random(5)
    parts = ["the", "ing", "Straße", "é", "é", "Å", "ﬁ", "①", "㌔", "가", "ｶﾞ", "aaaa", "...", "12", "<s>", "</s>", "<unk>", "<0x0A>",
             "\U0001f600", " ", " ", "  ", "\n", "\t", "　", " ", "​", "­", "▁", "▁▁", "\0", "́", "½", "…", "﻿"]
    yield from ["", " ", "   ", "a", " a ", "\n", "a" * 3000, "▁", "x  ", "　", "​"]
    for _ in range(1500):
        yield "".join(rng.choices(parts, k=rng.randint(1, 40)))


@pytest.mark.parametrize("rule, settings", [
    (None, {}), (None, {"remove_extra_whitespaces": True}), (None, {"add_dummy_prefix": False}), ("nmt_nfkc", {}),
    ("nmt_nfkc", {"remove_extra_whitespaces": True}), ("nfkc_cf", {}), ("nmt_nfkc_cf", {"add_dummy_prefix": False}),
])
def test_ids_and_places_equal_the_library(rule, settings):
    model = with_rule(rule, **settings)
    ours, library = pieces.Pieces(model), SentencePieceProcessor(model_proto=model)
    cases = list(texts())
    for text, (ids, starts, ends) in zip(cases, ours.encode_all(cases)):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True), repr(text)
        expected = library.encode(text, return_type="proto").pieces
        assert starts[1:-1].tolist() == [p.begin for p in expected], repr(text)
        assert ends[1:-1].tolist() == [p.end for p in expected], repr(text)


def test_words_are_remembered_within_the_bound():
    encoded = []
    known = pieces.KnownWords(lambda words: encoded.extend(words) or [[len(w)] for w in words], limit=4000)
    for i in range(300):
        assert known.ids([["common", f"rare{i}"], []]) == [np.array([6, len(f"rare{i}")], "<u4").tobytes(), b""]
        assert len(known.young) + len(known.old) < 30
    assert encoded.count("common") == 1


def test_encode_table(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "Hello  there", 5), (3, "Hello  there", 5), (None, "é", 5)],
                                 "doc_id long, text string, ids int")
    rows = pieces.encode(docs, PATH, ["doc_id"], decoded=True).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 3]
    assert rows[1].n_tokens == rows[2].n_tokens == 2 and rows[1].decoded == ""
    assert rows[3] == rows[4] and rows[3].decoded == "Hello  there"
    assert np.frombuffer(rows[3].ends, "<u4")[-1] == 12
    assert pieces.encode(docs.limit(0), PATH, ["doc_id"]).count() == 0
