"""Test helpers: a local Spark session, DuckDB views over the tables, and a
frame comparison that tolerates float noise and row order."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
from pyspark.sql import SparkSession

TABLES = (
    "trip_records", "place_records", "zone_shapes", "zone_questions",
    "metric_requests", "profile_store", "shard_log",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_spark():
    scratch = tempfile.mkdtemp(prefix="tripzone-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tripzone-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
    )
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    return s


def duck_for(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    d = data_dir(scale)
    for t in TABLES:
        p = os.path.join(d, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    return [tuple(_norm(v) for v in r) for r in res.fetchall()], [d[0] for d in res.description]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(df, con, sql, ordered=False):
    """The Spark frame and the DuckDB query hold the same rows (same column order)."""
    got = rows_of_spark(df)
    want, cols = rows_of_duck(con, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:5]


class DuckCache:
    """One DuckDB connection per scale, with the tables as views."""

    def __init__(self):
        self.cache = {}

    def __call__(self, scale):
        if scale not in self.cache:
            self.cache[scale] = duck_for(scale)
        return self.cache[scale]
