"""Fingerprints: entropies against a direct count, and each document's successor."""

import base64
import math
import random
from collections import Counter

import numpy as np
import pytest

from tripzone.llm import rare_features as rf


def test_entropies_equal_a_direct_count():
    rng = random.Random(7)
    raw = bytes(rng.choices(b"aab cdefgh\n", k=700)) + b"z" * 100
    expected = []
    for i in range(len(raw) - 63):
        h = -sum(c / 64 * math.log2(c / 64) for c in Counter(raw[i:i + 64]).values())
        expected.append(h * rf.LEVELS / 6)
    assert np.abs(rf.entropy_levels(np.frombuffer(raw, np.uint8)) - expected).max() <= 0.501


@pytest.mark.parametrize("range_bytes", [1 << 30, 400])
def test_next_documents_and_likeness(spark, range_bytes):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefghij klmnop", k=rng.choice([0, 5, 90, 3000]))) for _ in range(60)]
    rows = [(i * 3, t, 1) for i, t in enumerate(texts)] + [(None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket int")
    ranks = rf.rarity_ranks(docs)
    got = {r.doc_id: r for r in rf.compare_with_next(docs, ranks, range_bytes).collect()}
    assert len(got) == len(rows)
    order = [*reversed(rows[:-1]), rows[-1]]
    for (i, text, _), (_, after, _) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        raw = np.frombuffer(edited.encode(), np.uint8)
        assert got[i].edited == edited
        assert base64.b64decode(got[i].edited_fingerprint) == rf.digest(edited.encode(), rf.entropy_levels(raw), ranks)
        assert (got[i].near_next == 1) == (text == after)
        if len(text) == len(after) == 3000:
            assert got[i].near_edited > 0.25 > got[i].near_next
    assert rf.compare_with_next(docs.limit(0), ranks).count() == 0
    one = rf.compare_with_next(docs.limit(1), ranks).first()
    assert one.near_next == 1
