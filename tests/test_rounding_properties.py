"""Exact rounding helpers agree with decimal arithmetic on random inputs."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripzone.functions.rounding import mean_2dp, percent_1dp

CENTS = st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=40)


def _half_away(x: Decimal, places: str) -> float:
    return float(x.quantize(Decimal(places), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(CENTS, min_size=1, max_size=8))
def test_mean_2dp_matches_decimal(spark, groups):
    rows = [(g, sum(vals), len(vals)) for g, vals in enumerate(groups)]
    df = spark.createDataFrame(rows, "g int, s bigint, n bigint")
    got = {r.g: r.m for r in df.select("g", mean_2dp(F.col("s"), F.col("n")).alias("m")).collect()}
    for g, s, n in rows:
        assert got[g] == _half_away(Decimal(s) / Decimal(n) / 100, "0.01")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**8, 10**8), st.integers(-10**8, 10**8)), min_size=1, max_size=8))
def test_percent_1dp_matches_decimal(spark, pairs):
    rows = [(i, t, f) for i, (t, f) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "g int, t bigint, f bigint")
    got = {r.g: r.p for r in df.select("g", percent_1dp(F.col("t"), F.col("f")).alias("p")).collect()}
    for g, t, f in rows:
        want = None if f == 0 else _half_away(Decimal(t) * 100 / Decimal(f), "0.1")
        assert got[g] == want
