"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzone import config


# Local work folders made for applications that have no spark.checkpoint.dir.
_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes and for streaming checkpoints.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage
    every executor can reach.  Only when the setting is absent (local runs and
    tests) is a fresh local folder made, once per application, and used as
    the checkpoint directory too.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to storage that every executor can reach")
        base = _LOCAL_ROOTS.get(sc.applicationId)
        if base is None:
            base = tempfile.mkdtemp(prefix="tripzone-work-")
            _LOCAL_ROOTS[sc.applicationId] = base
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/tripzone/{name}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str) -> str:
    """Stable path of a named stored table under the work root."""
    return f"{work_root(spark)}/tripzone/tables/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def maybe_broadcast(df: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS,
                    known_rows: int | None = None) -> DataFrame:
    """Return ``df`` with a broadcast hint only when its row count is bounded.

    ``known_rows`` is a row count (or upper bound) the caller already has;
    otherwise the side is counted, which is cheap only for stored or small
    inputs.  Above the bound the side is left to the planner (a shuffle join,
    or a broadcast chosen by adaptive execution from runtime statistics).
    """
    n = df.count() if known_rows is None else known_rows
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to reliable storage (``checkpoint``), cutting lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
