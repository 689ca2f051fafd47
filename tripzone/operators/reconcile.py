"""Comparing the stored trip table with the landed monthly files, and reloading what differs."""

from __future__ import annotations

import logging
import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzone import config
from tripzone.functions.dates import ntz, retention_cutoff
from tripzone.operators.ingest import append_file, apply_retention, landed_file_path
from tripzone.operators.staging import RAW_COLUMNS
from tripzone.sources.sinks import entry_names
from tripzone.sources.trips import TRIP_FILE_MONTH_PATTERN, read_trip_files

log = logging.getLogger(__name__)

# Rows that one task compares; it holds the distinct ones in memory.
ROWS_PER_TASK = 1_000_000

REPORT_SCHEMA = ("source_month string, landed_rows bigint, table_rows bigint, missing_rows bigint, "
                 "extra_rows bigint, reloaded boolean")


def _month_digests(rows: DataFrame) -> dict[str, tuple]:
    """Per month the number of rows and two sums of row hashes, which don't depend on row order."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *RAW_COLUMNS).cast("decimal(20,0)")) for seed in (1, 2)]
    return {r[0]: tuple(r[1:]) for r in rows.groupBy("source_month").agg(F.count("*"), *sums).collect()}


def _surplus(landed: DataFrame, stored: DataFrame, n_rows: int) -> DataFrame:
    """Per distinct row its copies that landed less those in the table, as ``more``.

    Equal rows meet by their hash.  Of ``n_rows`` in all, each task gets about
    ``ROWS_PER_TASK`` at most, so its groups don't grow with the months.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = landed.select(*RAW_COLUMNS, one.alias("l"), none.alias("t")).union(stored.select(*RAW_COLUMNS, none, one))
    sides = sides.withColumn("row_hash", F.xxhash64(*RAW_COLUMNS))
    tasks = math.ceil(n_rows / ROWS_PER_TASK)
    if tasks > int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        sides = sides.repartition(tasks, "row_hash")
    return sides.groupBy("row_hash", *RAW_COLUMNS).agg((F.sum("l") - F.sum("t")).alias("more"))


def _differences(landed: DataFrame, stored: DataFrame, n_rows: int) -> dict[str, tuple[int, int]]:
    """Per month the landed copies that the table lacks, and the table's copies that did not land."""
    none = F.lit(0).cast("long")
    found = _surplus(landed, stored, n_rows).groupBy("source_month").agg(
        F.sum(F.greatest("more", none)), F.sum(F.greatest(-F.col("more"), none)))
    return {month: (missing, extra) for month, missing, extra in found.collect()}


def reconcile_trip_table(spark: SparkSession, table: str, landing_dir: str, as_of=None,
                         months: int = config.RETENTION_MONTHS) -> DataFrame:
    """Reload every month of the trip table that is not, row for row, what its landed file holds.

    That covers months loaded twice, broken off, or published again since.  Only
    rows within the retention period count, and the table keeps no others.  Two
    rows are equal if all columns are, null equal to null and NaN to NaN.

    Row hashes tell which months may differ, so only their rows are shuffled and
    compared in full.  Months without a difference keep their files.  A month
    whose file is gone is emptied.  Returns one row per month with its counts.
    """
    landed_months = sorted(m[1] for m in (re.fullmatch(TRIP_FILE_MONTH_PATTERN, n) for n in entry_names(spark, landing_dir)) if m)
    pickup = F.col("tpep_pickup_datetime")
    kept = pickup.isNull() | (pickup >= ntz(retention_cutoff(as_of, months)))

    def landed(wanted: list[str]) -> DataFrame:
        return read_trip_files(spark, [landed_file_path(landing_dir, m) for m in wanted if m in landed_months]).where(kept)

    stored = spark.table(table).where(kept)
    files, rows = _month_digests(landed(landed_months)), _month_digests(stored)
    every = sorted(files.keys() | rows.keys())
    unlike = [m for m in every if files.get(m) != rows.get(m)]
    n_rows = sum(side[m][0] for side in (files, rows) for m in unlike if m in side)
    found = _differences(landed(unlike), stored.where(F.col("source_month").isin(unlike)), n_rows) if unlike else {}
    report = []
    for month in every:
        missing, extra = found.get(month, (0, 0))
        if missing or extra:
            log.info("month %s lacks %d rows and has %d too many; reloading", month, missing, extra)
            append_file(spark, table, landed([month]), month)
        report.append((month, files.get(month, (0,))[0], rows.get(month, (0,))[0], missing, extra, bool(missing or extra)))
    apply_retention(spark, table, as_of, months)
    return spark.createDataFrame(report, REPORT_SCHEMA)
