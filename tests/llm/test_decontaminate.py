"""Benchmark items are found in documents as a search over all windows finds them."""

import random
from collections import Counter

from tripzone.llm import decontaminate as dc


def brute_force(text, item):
    short = item.lower().split()
    if len(short) < 5:
        words = text.lower().split()
        return any(short == words[i:i + len(short)] for i in range(len(words))) if short else 0
    a, b = dc.shingles(text).tolist(), dc.shingles(item).tolist()
    windows = range(max(1, len(a) - len(b) + 1)) if a and b else ()
    return max((dc.similarity(Counter(a[i:i + len(b)]), Counter(b)) for i in windows), default=0)


def test_equals_search_over_all_windows(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([3, 20, 40, 70])))) for i in range(30)] + [(90, None), (91, "")]
    docs = [(900, None), (901, ""), (902, items[0][1])]
    for i in range(150):
        copy = rng.choice(items[:30])[1].split()
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = "edited"
        docs.append((i, " ".join([*rng.choices(words, k=rng.randint(0, 90)), *copy, *rng.choices(words, k=30)]).upper()))
    expected = {(d, i) for d, t in docs for i, s in items if brute_force(t or "", s or "") >= dc.SIMILARITY}
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r[0], r[1]) for r in dc.contaminated(table, benchmark).collect()} == expected
    clean = dc.remove_contaminated(table, benchmark)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in expected}
    assert dc.remove_contaminated(table, benchmark.limit(0)).count() == len(docs)
    assert dc.contaminated(table.limit(0), benchmark).count() == 0
