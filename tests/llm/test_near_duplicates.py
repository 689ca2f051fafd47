"""SimHash groups against all pairs compared one by one, and language predictions."""

import random

import numpy as np

from tripzone.llm import language, simhash


def brute_force(prints):
    group = {i: i for i, _ in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2:
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return {i: root(i) for i in group}


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "One", "one", "two words"]
    for _ in range(25):
        base = rng.choices(words, k=200)
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(200)] = "x"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    expected = brute_force([(i, simhash.fingerprint(t or "")) for i, t in enumerate(texts)])
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == expected
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_language_of_unseen_texts(spark):
    rng = random.Random(2)
    sounds = {"aa": "ba lo mi ne tu".split(), "bb": "schn kraf zung heit pf".split()}
    rows = [(i, "".join(rng.choice(sounds[lang]) + rng.choice(["", " "]) for _ in range(60)), lang)
            for i in range(80) for lang in sounds]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "123 !", "bb"), (902, "", None)],
                                 "doc_id long, text string, lang string")
    model = language.learn_centroids(docs.where("doc_id < 40 or doc_id >= 900"))
    found = language.identify(docs, model, ["doc_id", "lang"]).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") for r in found)
    assert language.keep_identified(docs, model).count() == 160
    empty = language.learn_centroids(docs.limit(0))
    assert language.identify(docs, empty, ["doc_id"]).where("lang_pred <> 'und'").count() == 0


def test_unlearned_language_is_rejected(spark):
    rng = random.Random(3)
    sounds = {"aa": "ba lo mi ne tu".split(), "bb": "schn kraf zung heit pf".split(), "cc": "ba gri wos quen dax".split()}
    rows = [(i, "".join(rng.choice(sounds[lang]) + rng.choice(["", " "]) for _ in range(rng.choice([20, 60, 300]))), lang)
            for i in range(80) for lang in sounds]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_centroids(docs.where("doc_id < 40 and lang <> 'cc'"))
    kept = [r.lang for r in language.keep_identified(docs, model).collect()]
    assert kept.count("aa") == kept.count("bb") == 80 and kept.count("cc") <= 4


def test_copies_do_not_fill_the_sample(spark):
    texts = [(f"{a}{b} {b}{a} {a}{a}", "aa") for a in ("ba", "lo", "mi") for b in ("ne", "tu", "ka")]
    once, often = (spark.createDataFrame(texts * n, "text string, lang string") for n in (1, 20))
    one, other = (language.learn_centroids(d, per_language=6) for d in (once, often))
    assert one.languages == other.languages
    assert np.allclose(one.idf, other.idf)


def test_unlike_documents_with_one_id_both_stay(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(200)) for name in ("red", "green", "blue"))
    docs = spark.createDataFrame([(1, one), (1, two), (2, two), (2, three), (1, one), (3, one)], "doc_id long, text string")
    kept = sorted((r.doc_id, r.text) for r in simhash.keep_one_of_each(docs).collect())
    assert kept == sorted([(1, one), (1, two), (2, three)])
