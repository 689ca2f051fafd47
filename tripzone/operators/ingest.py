"""Incremental monthly loading of the partitioned raw trip fact table.

The fact table is a catalog table partitioned by ``(source_month,
pickup_date)``.  Partitioning by the file's month as well as the pickup day
lets a reload of one file replace exactly that file's rows: a file's strays
(rows picked up in a neighbouring month) land in their own day partition but
under the file's ``source_month``, so they never clash with the neighbour
month's rows for the same day.  Retention drops whole expired day partitions
through the catalog, so no data file is rewritten.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripzone import config
from tripzone.functions.dates import (
    add_months,
    date_lit,
    month_label,
    month_start,
    month_text,
    parse_month,
    retention_cutoff,
)
from tripzone.operators.staging import RAW_COLUMNS
from tripzone.session import cut_lineage, maybe_broadcast
from tripzone.sources.sinks import path_exists
from tripzone.sources.trips import read_trip_files

log = logging.getLogger(__name__)

FACT_COLUMNS_DDL = (
    "VendorID BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count BIGINT, trip_distance DOUBLE, PULocationID BIGINT, DOLocationID BIGINT, "
    "payment_type BIGINT, fare_amount DOUBLE, tip_amount DOUBLE, total_amount DOUBLE, "
    "source_month STRING, pickup_date DATE"
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("rows_appended", T.LongType(), False),
    ]
)


def loaded_months(raw: DataFrame, min_rows: int = config.LOADED_MONTH_MIN_ROWS) -> DataFrame:
    """Pickup months ('YYYY-MM', by pickup time) holding at least ``min_rows`` rows."""
    return (
        raw.where(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(month_text(F.col("tpep_pickup_datetime")).alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .where(F.col("trips") >= min_rows)
    )


def trip_month_census(spark: SparkSession, table: str, min_rows: int = config.LOADED_MONTH_MIN_ROWS) -> DataFrame:
    """Census of a stored fact table; empty when the table does not exist.

    Only a missing table counts as empty: any other failure is raised, so an
    error can never be mistaken for "nothing loaded" (which would reload and
    duplicate every month).
    """
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], "month string, trips bigint")
    return loaded_months(spark.table(table), min_rows)


def candidate_months(as_of=None, start: str = config.LOAD_START_MONTH,
                     months: int = config.RETENTION_MONTHS) -> list[str]:
    """Months from max(start, retention cutoff) through the as_of month inclusive."""
    lo = max(parse_month(start), retention_cutoff(as_of, months))
    hi = month_start(as_of)
    out = []
    m = lo
    while m <= hi:
        out.append(month_label(m))
        m = add_months(m, 1)
    return out


def pending_months(census: DataFrame, as_of=None, start: str = config.LOAD_START_MONTH,
                   months: int = config.RETENTION_MONTHS) -> DataFrame:
    """Candidate months that the census does not list as loaded (anti-join)."""
    spark = census.sparkSession
    lo = max(parse_month(start), retention_cutoff(as_of, months))
    hi = month_start(as_of)
    if lo > hi:
        return spark.createDataFrame([], "month string")
    cands = spark.range(1).select(
        F.explode(F.sequence(date_lit(lo), date_lit(hi), F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).select(F.date_format("m", "yyyy-MM").alias("month"))
    return cands.join(maybe_broadcast(census.select("month")), "month", "left_anti")


def with_pickup_date(raw: DataFrame) -> DataFrame:
    return raw.select(*RAW_COLUMNS, F.to_date("tpep_pickup_datetime").alias("pickup_date"))


def create_fact_table(spark: SparkSession, table: str) -> None:
    """Create the partitioned fact table if it does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({FACT_COLUMNS_DDL}) USING parquet "
        "PARTITIONED BY (source_month, pickup_date)"
    )


def _spread(df: DataFrame) -> DataFrame:
    """Lay rows out by pickup day before a partitioned write.

    The ``rebalance`` hint lets adaptive execution coalesce small day
    partitions into few files and split a very busy day over several tasks
    (by ``spark.sql.adaptive.advisoryPartitionSizeInBytes``), so neither tiny
    files nor one oversized task come out of a month of any size.
    """
    return df.hint("rebalance", "pickup_date")


def append_file(spark: SparkSession, table: str, raw_file: DataFrame, month: str) -> None:
    """Append one landed month file, replacing any earlier load of the same file.

    Written as INSERT OVERWRITE with a static ``source_month`` and a dynamic
    ``pickup_date``: in static overwrite mode every partition of that month's
    file is replaced, partitions of other files are untouched.  If the write
    fails part way, the month drops out of the census and the next run loads
    it again whole.  The overwrite mode is switched for this statement only, so
    concurrent writers in the same session should not rely on it meanwhile.
    """
    create_fact_table(spark, table)
    view = f"_tripzone_load_{month.replace('-', '_')}"
    _spread(with_pickup_date(raw_file)).createOrReplaceTempView(view)
    cols = ", ".join(c for c in RAW_COLUMNS if c != "source_month")
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (source_month = '{month}', pickup_date) "
            f"SELECT {cols}, pickup_date FROM {view}"
        )
    finally:
        spark.conf.set(key, previous)
        spark.catalog.dropTempView(view)


def append_all(spark: SparkSession, table: str, raw: DataFrame) -> None:
    """Load many files at once (all partitions dynamic); for an initial build."""
    create_fact_table(spark, table)
    (
        _spread(with_pickup_date(raw))
        .select(*RAW_COLUMNS, "pickup_date")
        .write.mode("append")
        .insertInto(table)
    )


def apply_retention(spark: SparkSession, table: str, as_of=None,
                    months: int = config.RETENTION_MONTHS) -> int:
    """Drop every day partition picked up before the cutoff; return how many.

    Rows with a null pickup (the default partition) and future pickups stay.
    Partitions are dropped by their full spec through the catalog; data files
    of other days are not touched.  Only partition names reach the driver.
    """
    cutoff = retention_cutoff(as_of, months)
    parts = spark.sql(f"SHOW PARTITIONS {table}").select(
        F.regexp_extract("partition", r"source_month=([^/]*)", 1).alias("source_month"),
        F.regexp_extract("partition", r"pickup_date=([^/]*)", 1).alias("pickup_date"),
    )
    expired = (
        parts.where(F.col("pickup_date") != "__HIVE_DEFAULT_PARTITION__")
        .where(F.to_date("pickup_date") < date_lit(cutoff))
        .collect()
    )
    for i in range(0, len(expired), 500):
        specs = ", ".join(
            f"PARTITION (source_month = '{r.source_month}', pickup_date = DATE '{r.pickup_date}')"
            for r in expired[i : i + 500]
        )
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    spark.catalog.refreshTable(table)
    return len(expired)


def landed_file_path(landing_dir: str, month: str) -> str:
    return f"{landing_dir.rstrip('/')}/yellow_tripdata_{month}.parquet"


@dataclass
class LoadResult:
    status: DataFrame
    fact_rows: int
    dropped_partitions: int


def load_missing_months(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    as_of=None,
    start: str = config.LOAD_START_MONTH,
    min_rows: int = config.LOADED_MONTH_MIN_ROWS,
    months: int = config.RETENTION_MONTHS,
) -> LoadResult:
    """Idempotent incremental load of pending months, then retention.

    The census is taken once, before any load.  A candidate month is
    'already_loaded', 'unavailable' (no landed file; the run continues) or
    'loaded' with the file's full row count.  A rerun with no new files
    changes nothing.
    """
    census = {r.month for r in trip_month_census(spark, table, min_rows).collect()}
    rows = []
    for m in candidate_months(as_of, start, months):
        if m in census:
            rows.append((m, "already_loaded", 0))
            continue
        path = landed_file_path(landing_dir, m)
        if not path_exists(spark, path):
            log.info("month %s not published yet; skipped", m)
            rows.append((m, "unavailable", 0))
            continue
        raw_file = read_trip_files(spark, [path])
        n = raw_file.count()
        append_file(spark, table, raw_file, m)
        rows.append((m, "loaded", n))
    dropped = apply_retention(spark, table, as_of, months)
    fact_rows = spark.table(table).count()
    log.info("fact table %s holds %d rows", table, fact_rows)
    return LoadResult(spark.createDataFrame(rows, STATUS_SCHEMA), fact_rows, dropped)


def stray_trip_rows(raw: DataFrame) -> DataFrame:
    """Row counts per (file month, pickup month) where the two differ or pickup is null."""
    pm = month_text(F.col("tpep_pickup_datetime"))
    return (
        raw.select("source_month", pm.alias("pickup_month"))
        .where(F.col("pickup_month").isNull() | (F.col("pickup_month") != F.col("source_month")))
        .groupBy("source_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def exact_duplicate_trips(trip_records: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct rows and extra copies over all columns.

    Two rows are copies when every column is equal, null equal to null and NaN
    equal to NaN (Spark's grouping semantics, which also equate -0.0 and 0.0).
    Copies have equal row hashes, so first only the hashes are grouped, which
    keeps the tasks' groups small.  Rows whose hash occurs more than once are
    then grouped by all columns, so different rows that share a hash by chance
    never count as copies.
    """
    cols = trip_records.columns
    row_hash, one = F.xxhash64(*cols), F.count(F.lit(1))
    repeated = cut_lineage(trip_records.groupBy(row_hash.alias("_row_hash")).agg(one.alias("_n")).where("_n > 1").select("_row_hash"))
    alike = trip_records.join(maybe_broadcast(repeated), row_hash == F.col("_row_hash"), "left_semi")
    extra = alike.groupBy(*cols).agg((one - 1).alias("_more")).groupBy("source_file").agg(F.sum("_more").alias("extra"))
    rows = trip_records.groupBy("source_file").agg(one.alias("rows"))
    both = rows.withColumn("extra", F.lit(0).cast("long")).unionByName(extra.withColumn("rows", F.lit(0).cast("long")))
    return both.groupBy("source_file").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("extra")).alias("distinct_rows"),
        F.sum("extra").alias("extra_copies"),
    )
