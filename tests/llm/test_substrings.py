"""Removed bytes equal those of a search through all 100-byte strings in order."""

import random

import pytest

from tripzone.llm import substrings


def brute_force(docs):
    seen, kept = set(), {}
    for doc, text in docs:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        kept[doc] = bytes(b for b, g in zip(raw, gone) if not g)
    return kept


@pytest.mark.parametrize("crowded", [10 ** 6, 8, 0])
def test_equals_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "BUCKET", 3000)
    monkeypatch.setattr(substrings, "RUN", 700)
    rng = random.Random(9)
    pool = ["".join(rng.choices("abcdé \0\n", k=rng.choice([40, 99, 100, 101, 130, 600]))) for _ in range(25)] + ["a" * 450, "ab" * 120]
    rows = [(None, pool[3] * 2), (0, None), (1, "")]
    rows += [(i, "".join(rng.choices(pool, k=rng.randint(1, 5)))) for i in range(2, 90)] + [(90, "x" * 99), (91, "x" * 99)]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows] + [(5, rows[6][1], 1)], "doc_id long, text string, starts int")
    expected = brute_force(rows)
    got = substrings.remove_repeats(docs, crowded).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert bytes(r.kept) == expected[r.doc_id], r.doc_id
        assert r.n_bytes - sum(s.end - s.start for s in r.removed) == len(r.kept)
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_whole_texts_are_shuffled_once(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "repeat(cast(id % 100 as string), 90) as text")
    found = substrings.remove_repeats(docs)
    assert len(found.collect()) == 300
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
