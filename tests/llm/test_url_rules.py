"""URL rules and the verdicts that aliases take over."""

from tripzone.llm.url_rules import judge_urls

SCHEMA = "page_id long, url string, html string, host string"


def test_rules_aliases_and_odd_rows(spark):
    # Pages made up for the test.
    link = '<link rel="canonical" href="https://a.example.com/de/1">'
    pages = spark.createDataFrame([
        (1, "https://A.Example.com/de/1?x=1", None, "x"), (2, "http://other.net/p", link, "x"),
        (3, "http://b.org/x", link, "x"), (4, "http://third.net/q", '<link rel="canonical" href="http://b.org/x">', "x"),
        (5, None, None, None), (6, "no-scheme", "", None), (7, "http://m.example.org/en/12", None, None),
        (8, "http://x.net", None, None), (8, "http://x.net", None, None), (9, "http://org", None, None)], SCHEMA)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got[1] == ("a.example.com", "/de/1", "com/de/", "block")
    assert got[2][2:] == (None, "allow")       # its group holds b.org, which is explicitly allowed
    assert got[3][2:] == ("org/", "allow")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7][2:] == ("example.org/en/1", "block")
    assert got[9] == ("org", "", None, "allow")
    alone = judge_urls(pages.where("page_id < 3")).where("page_id = 2").first()
    assert (alone.verdict, alone.inherited) == ("block", True)
    assert judge_urls(pages.limit(0)).count() == 0
    assert judge_urls(pages).count() == 10


def test_link_targets_without_a_scheme(spark):
    # Pages made up for the test.
    def link(target):
        return f'<link rel="canonical" href="{target}">'

    pages = spark.createDataFrame([
        (1, "http://one.net/a", link("//b.com/de/x?y=1"), None), (2, "http://b.com/de/x", None, None), (3, "http://b.com/de/z", None, None),
        (4, "http://two.net/d/e", link("f#top"), None), (5, "http://two.net/d/f", link("http://b.com/de/z"), None),
        (6, "http://www.b.com/q", None, None), (7, "http://www.c.net/de", None, None)], SCHEMA)
    got = {r.page_id: r.verdict for r in judge_urls(pages).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "block", 5: "block", 6: "allow", 7: "allow"}
