"""Data-quality checks.

A check returns the rows (or values) that violate it, so an empty result is a
pass.  The report runs all nine checks with one aggregate per relation (one
scan each), and checks report rather than stop the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzone.operators.staging import RAW_COLUMNS


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_accepted_range(df: DataFrame, column: str, min_value) -> DataFrame:
    """Rows below an inclusive minimum; nulls are ignored."""
    return df.where(F.col(column) < F.lit(min_value))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` occurring more than once, with their count; nulls ignored."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_rows(df: DataFrame, bad: Column) -> DataFrame:
    """Rows matching a custom violation predicate."""
    return df.where(bad)


# Source not-null checks on raw trips: (check name, column).
RAW_NULL_CHECKS = (
    ("raw_pickup_not_null", "tpep_pickup_datetime"),
    ("raw_dropoff_not_null", "tpep_dropoff_datetime"),
    ("raw_total_amount_not_null", "total_amount"),
)


def raw_trip_null_checks(raw: DataFrame) -> DataFrame:
    """One row per (raw row, failed not-null check), in a single scan."""
    failed = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(name)) for name, c in RAW_NULL_CHECKS]),
        lambda x: x.isNotNull(),
    )
    return raw.select(F.explode(failed).alias("check_name"), *RAW_COLUMNS)


def _rows(check_name, relation, severity, failures) -> Column:
    return F.struct(
        F.lit(check_name).alias("check_name"),
        F.lit(relation).alias("relation"),
        F.lit(severity).alias("severity"),
        failures.cast("bigint").alias("failures"),
    )


def quality_report(raw: DataFrame, staged: DataFrame, daily: DataFrame) -> DataFrame:
    """The nine checks over raw trips, staged trips and the daily mart.

    ``status`` is 'pass' for no failures, else 'warn' or 'fail' by severity.
    Only the dropoff-after-pickup check is a warning.
    """
    raw_counts = raw.agg(
        F.array(
            *[
                _rows(name, "raw_trips", "error", F.count_if(F.col(c).isNull()))
                for name, c in RAW_NULL_CHECKS
            ]
        ).alias("r")
    )
    staged_counts = staged.agg(
        F.array(
            _rows("staged_pickup_not_null", "staged_trips", "error", F.count_if(F.col("pickup_at").isNull())),
            _rows("staged_fare_amount_min_0", "staged_trips", "error", F.count_if(F.col("fare_amount") < 0)),
            _rows("staged_trip_distance_min_0", "staged_trips", "error", F.count_if(F.col("trip_distance") < 0)),
            _rows(
                "staged_dropoff_after_pickup",
                "staged_trips",
                "warn",
                F.count_if(F.col("dropoff_at") < F.col("pickup_at")),
            ),
        ).alias("r")
    )
    daily_null = daily.agg(
        F.array(
            _rows("daily_trip_date_not_null", "daily_trip_metrics", "error", F.count_if(F.col("trip_date").isNull()))
        ).alias("r")
    )
    daily_unique = check_unique(daily, "trip_date").agg(
        F.array(_rows("daily_trip_date_unique", "daily_trip_metrics", "error", F.count(F.lit(1)))).alias("r")
    )
    rows = raw_counts.unionByName(staged_counts).unionByName(daily_null).unionByName(daily_unique)
    out = rows.select(F.inline("r"))
    return out.select(
        "check_name",
        "relation",
        "severity",
        "failures",
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
        .alias("status"),
    )


def _with_status(rows: DataFrame) -> DataFrame:
    out = rows.select(F.inline("r"))
    return out.select(
        "check_name",
        "relation",
        "severity",
        "failures",
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
        .alias("status"),
    )


def trip_level_checks(raw: DataFrame, as_of, months: int) -> DataFrame:
    """The three raw and four staged checks as one aggregate over the raw rows.

    A staged row is a raw row meeting the staging predicate, so each staged
    check counts raw rows that meet the predicate and break the check.
    """
    from tripzone.operators.staging import staged_condition

    staged = staged_condition(raw, as_of, months)
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return raw.agg(
        F.array(
            *[
                _rows(name, "raw_trips", "error", F.count_if(F.col(c).isNull()))
                for name, c in RAW_NULL_CHECKS
            ],
            _rows("staged_pickup_not_null", "staged_trips", "error", F.count_if(staged & pickup.isNull())),
            _rows("staged_fare_amount_min_0", "staged_trips", "error", F.count_if(staged & (F.col("fare_amount") < 0))),
            _rows("staged_trip_distance_min_0", "staged_trips", "error",
                  F.count_if(staged & (F.col("trip_distance") < 0))),
            _rows("staged_dropoff_after_pickup", "staged_trips", "warn", F.count_if(staged & (dropoff < pickup))),
        ).alias("r")
    )


def daily_checks(daily: DataFrame) -> DataFrame:
    """The not-null and uniqueness checks of the daily mart, from one grouping."""
    per_date = daily.groupBy("trip_date").agg(F.count(F.lit(1)).alias("n"))
    return per_date.agg(
        F.array(
            _rows("daily_trip_date_not_null", "daily_trip_metrics", "error",
                  F.coalesce(F.sum(F.when(F.col("trip_date").isNull(), F.col("n"))), F.lit(0))),
            _rows("daily_trip_date_unique", "daily_trip_metrics", "error",
                  F.count_if(F.col("trip_date").isNotNull() & (F.col("n") > 1))),
        ).alias("r")
    )


def _zone_key_checks(mart: DataFrame, prefix: str, relation: str, *others: str) -> DataFrame:
    """Not-null and uniqueness checks of a mart's ``zone_id``, and not-null checks of other columns, from one grouping."""
    nulls = {c: F.count_if(F.col(c).isNull()).alias(c) for c in others}
    per_zone = mart.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n"), *nulls.values())
    return per_zone.agg(F.array(
        _rows(f"{prefix}_zone_id_not_null", relation, "error",
              F.coalesce(F.sum(F.when(F.col("zone_id").isNull(), F.col("n"))), F.lit(0))),
        _rows(f"{prefix}_zone_id_unique", relation, "error", F.count_if(F.col("zone_id").isNotNull() & (F.col("n") > 1))),
        *[_rows(f"{prefix}_{c}_not_null", relation, "error", F.coalesce(F.sum(c), F.lit(0))) for c in others],
    ).alias("r"))


def zone_mart_checks(zone_stats: DataFrame, zone_venues: DataFrame) -> DataFrame:
    """Five checks that keep the zone joins from losing or multiplying rows."""
    return _with_status(_zone_key_checks(zone_stats, "zone_stats", "zone_trip_stats").unionByName(
        _zone_key_checks(zone_venues, "zone_venues", "dim_zone_venues", "total_venues")))


def trip_quality_report(raw: DataFrame, as_of, months: int, daily: DataFrame | None = None) -> DataFrame:
    """The nine checks in two passes over the trips instead of four.

    Same rows as ``quality_report(raw, stage_trips(raw), daily)``.  Without a
    stored ``daily`` mart it is derived from the staged trips.
    """
    from tripzone.operators.marts import daily_trip_metrics
    from tripzone.operators.staging import stage_trips

    if daily is None:
        daily = daily_trip_metrics(stage_trips(raw, as_of, months))
    return _with_status(trip_level_checks(raw, as_of, months).unionByName(daily_checks(daily.select("trip_date"))))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row-count audit: one (table_name, row_count) row per table."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
