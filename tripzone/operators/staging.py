"""Trip staging: rename, validate and keep the last complete months.

Staging keeps a trip when its pickup lies in the half-open window
[first day of the month ``months`` before the as_of month, first day of the
as_of month), fare and distance are present, not NaN and not negative, and
the dropoff is present and not before the pickup.  Tips, totals, passenger
counts and zone ids are not checked, and repeated rows are kept.  Spark orders
NaN above every number, so ``NaN >= 0`` is true and NaN is excluded explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzone import config
from tripzone.functions.dates import date_lit, ntz, staging_window

# Raw name -> staged name, in staged column order.
STAGED_NAMES = (
    ("VendorID", "vendor_id"),
    ("tpep_pickup_datetime", "pickup_at"),
    ("tpep_dropoff_datetime", "dropoff_at"),
    ("PULocationID", "pickup_zone_id"),
    ("DOLocationID", "dropoff_zone_id"),
    ("payment_type", "payment_type"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("fare_amount", "fare_amount"),
    ("tip_amount", "tip_amount"),
    ("total_amount", "total_amount"),
)

RAW_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "tip_amount", "total_amount", "source_month",
)


def rename_trips(raw: DataFrame) -> DataFrame:
    """Project raw trips onto the staged names, values unchanged."""
    return raw.select(*[F.col(r).alias(s) for r, s in STAGED_NAMES])


def _valid_amount(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c >= 0)


def in_window(raw: DataFrame, as_of, months: int) -> Column:
    """Pickup inside the staging window.

    When the input carries the fact table's ``pickup_date`` partition column the
    same bounds are applied to it too, so partitions outside the window are
    pruned at planning time (a timestamp filter alone prunes nothing).
    """
    lo, hi = staging_window(as_of, months)
    pickup = F.col("tpep_pickup_datetime")
    cond = (pickup >= ntz(lo)) & (pickup < ntz(hi))
    if "pickup_date" in raw.columns:
        cond = cond & (F.col("pickup_date") >= date_lit(lo)) & (F.col("pickup_date") < date_lit(hi))
    return cond


def staging_rules(raw: DataFrame, as_of, months: int) -> list[tuple[str, Column]]:
    """The staging rules in order, each as (reason, failing condition)."""
    lo, hi = staging_window(as_of, months)
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    return [
        ("pickup_missing", pickup.isNull()),
        ("outside_window", (pickup < ntz(lo)) | (pickup >= ntz(hi))),
        ("fare_invalid", ~_valid_amount(F.col("fare_amount"))),
        ("distance_invalid", ~_valid_amount(F.col("trip_distance"))),
        ("dropoff_missing", dropoff.isNull()),
        ("dropoff_before_pickup", dropoff < pickup),
    ]


def validity(raw: DataFrame) -> Column:
    """Fare and distance present, not NaN and not negative; dropoff present and
    not before the pickup."""
    return (
        _valid_amount(F.col("fare_amount"))
        & _valid_amount(F.col("trip_distance"))
        & F.col("tpep_dropoff_datetime").isNotNull()
        & (F.col("tpep_dropoff_datetime") >= F.col("tpep_pickup_datetime"))
    )


def staged_condition(raw: DataFrame, as_of=None, months: int = config.RETENTION_MONTHS) -> Column:
    """The predicate a raw row must meet to be staged."""
    return in_window(raw, as_of, months) & validity(raw)


def valid_trips(raw: DataFrame) -> DataFrame:
    """Raw trips with fare and distance present, not NaN and not negative, and a
    dropoff that is present and not before the pickup."""
    return raw.where(validity(raw))


def rolling_window(raw: DataFrame, as_of=None, months: int = config.RETENTION_MONTHS) -> DataFrame:
    """Raw trips picked up in the last ``months`` complete months before ``as_of``."""
    return raw.where(in_window(raw, as_of, months))


def stage_trips(raw: DataFrame, as_of=None, months: int = config.RETENTION_MONTHS) -> DataFrame:
    """Valid trips of the last ``months`` complete months, with staged names."""
    return rename_trips(valid_trips(rolling_window(raw, as_of, months)))


def rejected_trips(raw: DataFrame, as_of=None, months: int = config.RETENTION_MONTHS) -> DataFrame:
    """Raw trips that staging drops, each with the first rule it breaks.

    Staged rows plus these rows are exactly the raw rows.
    """
    reason = None
    for name, failing in staging_rules(raw, as_of, months):
        reason = F.when(failing, F.lit(name)) if reason is None else reason.when(failing, F.lit(name))
    return raw.select(*RAW_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def dropoff_before_pickup_trips(
    raw: DataFrame, as_of=None, months: int = config.RETENTION_MONTHS
) -> DataFrame:
    """Raw trips in the staging window whose dropoff is strictly before pickup.

    ``minutes_early`` is the whole minutes from dropoff to pickup, rounded down.
    """
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    # Difference of two zone-less timestamps: no time-zone or DST shift applies.
    early = F.timestamp_diff("MINUTE", dropoff, pickup)
    return raw.where(in_window(raw, as_of, months) & dropoff.isNotNull() & (dropoff < pickup)).select(
        *RAW_COLUMNS, early.cast("bigint").alias("minutes_early")
    )
