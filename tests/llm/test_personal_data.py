"""Spans equal those of a plain search; trusted labels lead to new identifiers."""

import hashlib
import random
import re

from tripzone.llm.personal_data import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_fixed_patterns(spark):
    # All addresses and numbers are made up for the test.
    rng = random.Random(6)
    bits = ["a@b.c", "_d@e.f", "x.y@", "@", ".", "1.2.3.4", "0255.1.1.01", "256", "4111 1111 1111 1111", "-", " ", "+1 (202) 555-0199",
            "+", "é", "\U0001f600", "\n", "7", "5500005555555559", "q"]
    texts = [None, "", "a" * 50000, "1" * 50000, "1." * 20000, "a@b" + ".c" * 20000, "+1" + "(" * 20000]
    texts += ["".join(rng.choices(bits, k=rng.randint(1, 30))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_personal_data(docs).collect():
        expected = plain_spans(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), texts[r.doc_id]
        assert r.n_ip == expected.count("ip:")


def test_labels_lead_to_unseen_identifiers(spark):
    # Made-up contacts; the last one fits no fixed pattern.
    texts = [f"contact: user{i}@example.com, size: {i}00000x" for i in range(9)] + ["contact: user-77-home, size: 1234567"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert got[9] == "id:9:21" and got[0] == "email:9:26"
    assert find_personal_data(docs.limit(0)).count() == 0


def test_words_around_known_data_lead_to_whole_values(spark):
    # Made-up numbers; those in the last rows fit no fixed pattern.
    texts = [f"phone: +1 (743) 555-38{i}04. Or call +1 743 555 {i}812 in room {i}12" for i in range(9)]
    texts += ["phone: 555-3824.", "please call 555 3824, in room 7712", "phone: " + "a1-" * 50 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert (got[9], got[10], got[11]) == ("id:7:15", "id:12:20", "id:7:158")
