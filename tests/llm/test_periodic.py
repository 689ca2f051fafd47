"""Periodic runs equal those of a search that tries every start and period."""

import random

import numpy as np

from tripzone.llm import periodic


def runs_of(words):
    """Every run, from each period's stretches of equal words."""
    found, n = [], len(words)
    for q in range(1, n):
        i = q
        while i < n:
            if words[i] != words[i - q]:
                i += 1
                continue
            start = i - q
            while i < n and words[i] == words[i - q]:
                i += 1
            stretch = words[start:i]
            if len(stretch) >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((start, len(stretch), q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts():
    rng = random.Random(11)
    yield from [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 500, ["a", "b"] * 4, ["a", "b"] * 4 + ["a"], ["a", "a", "b"] * 9]
    for _ in range(600):
        words = []
        while len(words) < rng.randint(1, 150):
            block = rng.choices("ab" if rng.random() < 0.6 else "abcdefgh", k=rng.randint(1, 12))
            words += block * rng.randint(1, 7) + block[:rng.randint(0, 3)]
        yield words


def test_runs_equal_brute_force(spark):
    cases = list(texts())
    gaps = [" ", "  ", "\n", "\t \r", "\x0b", "\x0c"]
    rows = [(i, (" " if i % 3 else "") + gaps[i % 6].join(w) + ("\n" if i % 2 else ""), "x") for i, w in enumerate(cases)]
    docs = spark.createDataFrame([*rows, (-1, None, "x"), (-1, None, "x")], "doc_id long, text string, runs string")
    found = periodic.periodic_runs(docs, ["doc_id"]).collect()
    assert len(found) == len(cases) + 2
    for row in found:
        words = cases[row.doc_id] if row.doc_id >= 0 else []
        expected = runs_of(words)
        assert [tuple(r) for r in row.runs] == expected, words
        assert row.collapsed == collapse(words, expected)
    assert periodic.periodic_runs(docs.limit(0), ["doc_id"]).count() == 0


def test_other_white_space_stays_in_words(spark):
    docs = spark.createDataFrame([("no break here\x1c no\x85 " * 6,)], "text string")
    assert [tuple(r) for r in periodic.periodic_runs(docs, []).first().runs] == [(0, 24, 4)]


def test_very_long_runs_stay_cheap():
    words = np.tile(np.arange(1000), 1000)
    assert periodic.find_runs(words, np.array([0, len(words)])).tolist() == [[0, 1000000, 1000]]
