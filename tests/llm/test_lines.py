"""Repeated passages go, first copies and everything else stay."""

from tripzone.llm import lines


def lines_of(name, n):
    return [f"{name} line {i} of a made-up passage" for i in range(n)]


def test_chunks_cover_the_text_and_do_not_shift():
    shared = "\n".join(lines_of("shared", 40))
    for text in ("", "\n", "a", "a\n\n", shared, "x\n" + shared + "\n"):
        spans = lines.chunks(text)
        assert "".join(text[a:b] for a, b in spans) == text
    one, two = ({t[a:b] for a, b in lines.chunks(t)} for t in ("p\n" + shared, "q\nr\n" + shared))
    assert len(one & two) >= len(one) - 2


def test_removal(spark):
    shared, long = lines_of("shared", 40), " ".join(f"w{i}" for i in range(60))
    rows = [(1, "\n".join(lines_of("one", 5) + shared), "a", None), (2, "\n".join(lines_of("two", 5) + shared), "b", 7),
            (3, f"own start\n{long}\nown end", "c", 1), (4, f"other start\n{long}\nother end", "c", 1),
            (5, None, None, None), (6, "", "", 0), (7, "short\n", "", 0), (8, "short\n", "", 0), (6, "", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, passage string, places int")
    out = lines.remove_repeated_lines(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r for r in out.collect()}
    assert out.count() == 9
    for i in (1, 3, 5, 6, 7, 8):
        assert (got[i].text, got[i].passage) == next((t, p) for d, t, p, _ in rows if d == i)
    assert got[2].text.startswith("two line 0") and len(got[2].text) < len(rows[1][1]) / 3
    assert got[4].text == "other start\nother end"
    assert lines.remove_repeated_lines(docs.limit(0)).count() == 0


def test_short_passages_go_whole(spark):
    short = lines_of("short", 4)
    rows = [(i, "\n".join([f"start {i}", *short[:n], f"end {i}"])) for i, n in enumerate([4, 4, 3, 2])]
    rows += [(4, "start 4\n\n" + "\n".join(short) + "\n\nend 4"), (5, "start 5\n" + short[1] + "\nend 5"),
             (6, "x\nx\nx"), (7, "\n".join(["y " * 6] * 5)),
             (8, "def one():\n    if a:\n        b()\n    }\n}"), (9, "def two():\n    c()\n    }\n}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    assert got == {0: rows[0][1], **{i: f"start {i}\nend {i}" for i in (1, 2, 3)}, 4: "start 4\n\nend 4",
                   5: rows[5][1], 6: rows[6][1], 7: "\n".join(["y " * 6] * 2) + "\n", 8: rows[8][1], 9: rows[9][1]}
