"""Named trip queries over a folder of landed tables.

Each function takes ``(spark, tables_dir)``, reads ``trip_records`` (and other
tables) from ``{tables_dir}/{name}.parquet`` and returns a DataFrame.  Where a
result can be stated in plain SQL, a DuckDB SQL constant beside the function
says what it returns; the tests compare the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzone import config
from tripzone.functions.dates import add_months, month_start, staging_window
from tripzone.operators import analytics, drift, forecast, ingest, marts, quality, staging, traffic
from tripzone.session import new_work_dir, read_table, table_path
from tripzone.sources.sinks import replace_table
from tripzone.sources.trips import raw_trips_from_table


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw trips of every landed file (the eleven columns plus the file's month)."""
    return raw_trips_from_table(read_table(spark, tables_dir, "trip_records"))


def staged_trips(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Staged trips for ``as_of``: valid trips of the twelve complete months before it."""
    return staging.stage_trips(raw_trips(spark, tables_dir), as_of)


# Typed raw trips: the eleven allow-listed columns plus the file's month.
RAW_TRIPS_SQL = r"""
SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       TRY_CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
       CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
       CAST(payment_type AS BIGINT) AS payment_type, fare_amount, tip_amount, total_amount,
       NULLIF(regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.parquet', 1), '') AS source_month
FROM trip_records
"""

READ_TRIP_FILES_SQL = RAW_TRIPS_SQL

def _nan_sql(col: str) -> str:
    """DuckDB NaN test written so it is not pushed into the Parquet scan.

    Pushed-down float filters are checked against row-group statistics, which
    leave NaN out, so a pushed ``isnan(col)`` can wrongly skip NaN rows.
    """
    return f"(lower(CAST({col} AS VARCHAR)) LIKE '%nan')"


# Staged trips for as_of 2025-12-10: window [2024-12-01, 2025-12-01) and validity rules.
STAGED_TRIPS_SQL = f"""
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at,
       PULocationID AS pickup_zone_id, DOLocationID AS dropoff_zone_id, payment_type, passenger_count,
       trip_distance, fare_amount, tip_amount, total_amount
FROM ({RAW_TRIPS_SQL}) raw
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-12-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00'
  AND fare_amount IS NOT NULL AND NOT {_nan_sql('fare_amount')} AND fare_amount >= 0
  AND trip_distance IS NOT NULL AND NOT {_nan_sql('trip_distance')} AND trip_distance >= 0
  AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime
"""


def read_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trip rows cast to the declared raw schema, with the file's month."""
    return raw_trips(spark, tables_dir)


def stage_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips of the twelve complete months before the as_of month, renamed."""
    return staged_trips(spark, tables_dir)


STAGE_TRIPS_SQL = STAGED_TRIPS_SQL

# Rows staging drops, with the first failed rule.
REJECTED_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN tpep_pickup_datetime IS NULL THEN 'pickup_missing'
    WHEN tpep_pickup_datetime < TIMESTAMP '2024-12-01' OR tpep_pickup_datetime >= TIMESTAMP '2025-12-01'
      THEN 'outside_window'
    WHEN fare_amount IS NULL OR {_nan_sql('fare_amount')} OR fare_amount < 0 THEN 'fare_invalid'
    WHEN trip_distance IS NULL OR {_nan_sql('trip_distance')} OR trip_distance < 0 THEN 'distance_invalid'
    WHEN tpep_dropoff_datetime IS NULL THEN 'dropoff_missing'
    WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
  END AS reason
  FROM ({RAW_TRIPS_SQL}) raw
) WHERE reason IS NOT NULL
"""


def rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the raw rows staging drops, written to a quarantine table."""
    rejected = staging.rejected_trips(raw_trips(spark, tables_dir), None)
    return replace_table(rejected, table_path(spark, f"quarantine/rejected_trips-{uuid.uuid4().hex[:8]}"))


def _round_cents_mean(col: str) -> str:
    """DuckDB: mean of a two-decimal column rounded half away from zero to 2 places."""
    s = f"sum(CAST(round({col} * 100) AS HUGEINT))"
    n = f"count({col})"
    return f"(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) / 100.0)"


# Daily mart: per pickup date, exact-decimal means and revenue rounded to 2 places.
DAILY_TRIP_METRICS_SQL = f"""
SELECT CAST(pickup_at AS DATE) AS trip_date, count(*) AS total_trips,
       {_round_cents_mean('trip_distance')} AS avg_distance,
       {_round_cents_mean('fare_amount')} AS avg_fare,
       sum(CAST(round(total_amount * 100) AS HUGEINT)) / 100.0 AS total_revenue
FROM ({STAGED_TRIPS_SQL}) s
GROUP BY 1 ORDER BY 1
"""


def daily_trip_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mart, written as a table (replacing the previous one) and read back by date."""
    mart = marts.daily_trip_metrics(staged_trips(spark, tables_dir))
    return replace_table(mart, table_path(spark, "marts/daily_trip_metrics")).orderBy("trip_date")


# Per-zone statistics with exact rounding; tip percent is 100 * sum(tip) / sum(fare).
ZONE_TRIP_STATS_SQL = f"""
SELECT pickup_zone_id AS zone_id, count(*) AS total_trips,
       {_round_cents_mean('fare_amount')} AS avg_fare,
       CASE WHEN sum(CAST(round(fare_amount * 100) AS HUGEINT)) = 0 THEN NULL ELSE
         sign(sum(CAST(round(tip_amount * 100) AS HUGEINT))) *
         ((2000 * abs(sum(CAST(round(tip_amount * 100) AS HUGEINT)))
           + sum(CAST(round(fare_amount * 100) AS HUGEINT)))
          // (2 * sum(CAST(round(fare_amount * 100) AS HUGEINT)))) / 10.0 END AS avg_tip_pct,
       {_round_cents_mean('trip_distance')} AS avg_distance,
       count(*) FILTER (WHERE hour(pickup_at) >= 22 OR hour(pickup_at) <= 4) AS late_night_trips
FROM ({STAGED_TRIPS_SQL}) s
GROUP BY 1
"""


def zone_trip_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-zone trip statistics, written as a table (replacing the previous one)."""
    stats = marts.zone_trip_stats(staged_trips(spark, tables_dir))
    return replace_table(stats, table_path(spark, "marts/zone_trip_stats"))


# Months by pickup time holding at least 1,000 raw rows.
TRIP_MONTH_CENSUS_SQL = f"""
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trips
FROM ({RAW_TRIPS_SQL}) raw WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1 HAVING count(*) >= 1000
"""


def trip_month_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup months already present in the raw trips with at least 1,000 rows."""
    return ingest.loaded_months(raw_trips(spark, tables_dir), config.LOADED_MONTH_MIN_ROWS)


# Candidate months 2025-01..2025-12 not yet present with 1,000 rows.
PENDING_TRIP_MONTHS_SQL = f"""
SELECT strftime(m, '%Y-%m') AS month
FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)
WHERE strftime(m, '%Y-%m') NOT IN (SELECT month FROM ({TRIP_MONTH_CENSUS_SQL}) c)
"""


def pending_trip_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months the incremental loader still has to load (candidates minus census)."""
    census = ingest.loaded_months(raw_trips(spark, tables_dir), config.LOADED_MONTH_MIN_ROWS)
    return ingest.pending_months(census, None, config.LOAD_START_MONTH, config.RETENTION_MONTHS)


# Retention keeps rows picked up at or after 2024-12-01, and null pickups.
APPLY_TRIP_RETENTION_SQL = f"""
SELECT * FROM ({RAW_TRIPS_SQL}) raw
WHERE tpep_pickup_datetime IS NULL OR tpep_pickup_datetime >= TIMESTAMP '2024-12-01 00:00:00'
"""


def _fact_table_name() -> str:
    return f"raw_trips_{uuid.uuid4().hex[:12]}"


def _fact_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*staging.RAW_COLUMNS)


def apply_trip_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed file into a new fact table, then drop expired day partitions."""
    table = _fact_table_name()
    ingest.append_all(spark, table, raw_trips(spark, tables_dir))
    ingest.apply_retention(spark, table, None, config.RETENTION_MONTHS)
    return _fact_rows(spark, table)


RELOAD_TRIP_MONTH_SQL = RAW_TRIPS_SQL


def reload_trip_month(spark: SparkSession, tables_dir: str, month: str = "2025-08") -> DataFrame:
    """Load every file, then append one month's file again twice; nothing duplicates."""
    table = _fact_table_name()
    raw = raw_trips(spark, tables_dir)
    ingest.append_all(spark, table, raw)
    one_file = raw.where(F.col("source_month") == month)
    ingest.append_file(spark, table, one_file, month)
    ingest.append_file(spark, table, one_file, month)
    return _fact_rows(spark, table)


# Rows whose pickup month differs from the file's month (or has no pickup).
STRAY_TRIP_ROWS_SQL = f"""
SELECT source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips
FROM ({RAW_TRIPS_SQL}) raw
WHERE tpep_pickup_datetime IS NULL OR strftime(tpep_pickup_datetime, '%Y-%m') <> source_month
GROUP BY 1, 2
"""


def stray_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of raw trips whose pickup month is not their file's month."""
    return ingest.stray_trip_rows(raw_trips(spark, tables_dir))


# Exact repeated rows per landed file, over all columns.
EXACT_DUPLICATE_TRIPS_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT t) AS distinct_rows,
       count(*) - count(DISTINCT t) AS extra_copies
FROM (SELECT source_file, trip_records AS t FROM trip_records) x
GROUP BY 1
"""


def exact_duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and extra copies per landed trip file."""
    return ingest.exact_duplicate_trips(read_table(spark, tables_dir, "trip_records"))


# One row per (raw row, failed source not-null check).
RAW_TRIP_NULL_CHECKS_SQL = f"""
SELECT 'raw_pickup_not_null' AS check_name, * FROM ({RAW_TRIPS_SQL}) r WHERE tpep_pickup_datetime IS NULL
UNION ALL
SELECT 'raw_dropoff_not_null', * FROM ({RAW_TRIPS_SQL}) r WHERE tpep_dropoff_datetime IS NULL
UNION ALL
SELECT 'raw_total_amount_not_null', * FROM ({RAW_TRIPS_SQL}) r WHERE total_amount IS NULL
"""


def raw_trip_null_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows breaking the not-null tests on pickup, dropoff or total amount."""
    return quality.raw_trip_null_checks(raw_trips(spark, tables_dir))


# The nine checks over raw trips, staged trips and the daily mart.
TRIP_QUALITY_REPORT_SQL = f"""
WITH raw AS ({RAW_TRIPS_SQL}), staged AS ({STAGED_TRIPS_SQL}),
daily AS (SELECT CAST(pickup_at AS DATE) AS trip_date FROM staged GROUP BY 1),
checks AS (
  SELECT 'raw_pickup_not_null' AS check_name, 'raw_trips' AS relation, 'error' AS severity,
         (SELECT count(*) FROM raw WHERE tpep_pickup_datetime IS NULL) AS failures
  UNION ALL SELECT 'raw_dropoff_not_null', 'raw_trips', 'error',
         (SELECT count(*) FROM raw WHERE tpep_dropoff_datetime IS NULL)
  UNION ALL SELECT 'raw_total_amount_not_null', 'raw_trips', 'error',
         (SELECT count(*) FROM raw WHERE total_amount IS NULL)
  UNION ALL SELECT 'staged_pickup_not_null', 'staged_trips', 'error',
         (SELECT count(*) FROM staged WHERE pickup_at IS NULL)
  UNION ALL SELECT 'staged_fare_amount_min_0', 'staged_trips', 'error',
         (SELECT count(*) FROM staged WHERE fare_amount < 0)
  UNION ALL SELECT 'staged_trip_distance_min_0', 'staged_trips', 'error',
         (SELECT count(*) FROM staged WHERE trip_distance < 0)
  UNION ALL SELECT 'staged_dropoff_after_pickup', 'staged_trips', 'warn',
         (SELECT count(*) FROM staged WHERE dropoff_at < pickup_at)
  UNION ALL SELECT 'daily_trip_date_not_null', 'daily_trip_metrics', 'error',
         (SELECT count(*) FROM daily WHERE trip_date IS NULL)
  UNION ALL SELECT 'daily_trip_date_unique', 'daily_trip_metrics', 'error',
         (SELECT count(*) FROM (SELECT trip_date FROM daily WHERE trip_date IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
)
SELECT check_name, relation, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM checks
"""


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine data checks with severity and status; checks report, never block."""
    return quality.trip_quality_report(raw_trips(spark, tables_dir), None, config.RETENTION_MONTHS)


# Raw trips in the window whose dropoff is strictly before pickup.
DROPOFF_BEFORE_PICKUP_TRIPS_SQL = f"""
SELECT *, CAST(floor(epoch_us(tpep_pickup_datetime - tpep_dropoff_datetime) / 60000000.0) AS BIGINT)
         AS minutes_early
FROM ({RAW_TRIPS_SQL}) raw
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-12-01' AND tpep_pickup_datetime < TIMESTAMP '2025-12-01'
  AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime < tpep_pickup_datetime
"""


# Raw trips of any month whose dropoff is strictly before pickup.
DROPOFF_VIOLATIONS_SQL = f"""
SELECT * FROM ({RAW_TRIPS_SQL}) raw
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND tpep_dropoff_datetime < tpep_pickup_datetime
"""

# Staged trips per (pickup hour window, pickup zone).
HOURLY_ZONE_PICKUPS_SQL = f"""
SELECT date_trunc('hour', pickup_at) AS window_start, pickup_zone_id AS zone_id, count(*) AS trips
FROM ({STAGED_TRIPS_SQL}) s GROUP BY 1, 2
"""


def dropoff_before_pickup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips in the staging window that end before they start, with minutes early."""
    return staging.dropoff_before_pickup_trips(raw_trips(spark, tables_dir), None)


# Calendar spine of the staging window with the daily mart's trips (0 when absent).
DAILY_TRIPS_ON_SPINE_SQL = f"""
WITH daily AS ({DAILY_TRIP_METRICS_SQL})
SELECT CAST(d AS DATE) AS date_day, coalesce(daily.total_trips, 0) AS total_trips, daily.total_revenue
FROM range(DATE '2024-12-01', DATE '2025-12-01', INTERVAL 1 DAY) t(d)
LEFT JOIN daily ON daily.trip_date = CAST(d AS DATE)
ORDER BY 1
"""


def daily_trips_on_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips and revenue on the calendar spine of the staging window."""
    import datetime as _dt

    lo, hi = staging_window(None, config.RETENTION_MONTHS)
    spine = marts.time_spine(lo, hi - _dt.timedelta(days=1), spark)
    daily = marts.daily_trip_metrics(staged_trips(spark, tables_dir))
    return marts.daily_trips_on_spine(spine, daily)


# Trips, fares and distance per (pickup zone, dropoff zone).
ZONE_OD_MATRIX_SQL = f"""
SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips,
       sum(CAST(round(fare_amount * 100) AS HUGEINT)) / 100.0 AS total_fares,
       sum(CAST(round(trip_distance * 100) AS HUGEINT)) / 100.0 AS total_distance
FROM ({STAGED_TRIPS_SQL}) s GROUP BY 1, 2
"""


def zone_od_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix of staged trips."""
    return marts.zone_od_matrix(staged_trips(spark, tables_dir))


# Pickups per zone and hour, share of the zone's pickups and rank of the hour.
ZONE_HOURLY_DEMAND_SQL = f"""
WITH c AS (
  SELECT pickup_zone_id AS zone_id, CAST(hour(pickup_at) AS INTEGER) AS pickup_hour, count(*) AS trips
  FROM ({STAGED_TRIPS_SQL}) s GROUP BY 1, 2
)
SELECT zone_id, pickup_hour, trips, trips / sum(trips) OVER (PARTITION BY zone_id) AS share,
       CAST(row_number() OVER (PARTITION BY zone_id ORDER BY trips DESC, pickup_hour) AS INTEGER) AS hour_rank
FROM c
"""


def zone_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone and hour of day, with each hour's share and rank within the zone."""
    return marts.zone_hourly_demand(staged_trips(spark, tables_dir))


# Fare per mile (exact cent ratio, 2 places) per zone pair with at least 20 moving trips.
ZONE_PAIR_FARE_PER_MILE_SQL = f"""
WITH a AS (
  SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips,
         sum(CAST(round(fare_amount * 100) AS HUGEINT)) AS f, sum(CAST(round(trip_distance * 100) AS HUGEINT)) AS d
  FROM ({STAGED_TRIPS_SQL}) s WHERE trip_distance > 0 GROUP BY 1, 2
)
SELECT pickup_zone_id, dropoff_zone_id, trips,
       sign(f) * ((2 * abs(f) * 100 + d) // (2 * d)) / 100.0 AS fare_per_mile
FROM a WHERE trips >= 20
"""


def zone_pair_fare_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare per mile between zone pairs with at least 20 trips, to spot unusual pricing."""
    return marts.zone_pair_fare_per_mile(staged_trips(spark, tables_dir))


def approx_fare_quantiles_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile fare per pickup zone."""
    return analytics.approx_fare_quantiles_by_zone(staged_trips(spark, tables_dir))


def approx_distinct_routes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct pickup-dropoff zone pairs per month."""
    return analytics.approx_distinct_routes_by_month(staged_trips(spark, tables_dir))


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone importance in the pickup -> dropoff trip flow graph."""
    return analytics.zone_flow_rank(staged_trips(spark, tables_dir))


def forecast_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected hourly pickups per zone in the last complete month, learned from the months before it."""
    month = add_months(month_start(None), -1)
    return forecast.forecast_zone_demand(staged_trips(spark, tables_dir), month, new_work_dir(spark, "hourly-pickups"),
                                         table_path(spark, "models/zone_demand"))


def _fee_sql(column: str) -> str:
    return f"CAST(sum(CASE WHEN {column} IS NULL OR {_nan_sql(column)} THEN 0 ELSE CAST(round({column} * 100) AS HUGEINT) END) AS DOUBLE)"


AIRPORT_AND_CONGESTION_METRICS_SQL = f"""
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, isodow(tpep_pickup_datetime) >= 6 AS is_weekend,
       count(*) AS total_trips, count(*) FILTER (WHERE Airport_fee > 0 AND NOT {_nan_sql('Airport_fee')}) AS airport_trips,
       count(*) FILTER (WHERE Airport_fee > 0 AND NOT {_nan_sql('Airport_fee')}) / count(*) AS airport_trip_share,
       {_fee_sql('congestion_surcharge')} / 100 AS congestion_surcharges, {_fee_sql('cbd_congestion_fee')} / 100 AS cbd_congestion_fees,
       ({_fee_sql('congestion_surcharge')} + {_fee_sql('cbd_congestion_fee')}) / nullif({_fee_sql('total_amount')}, 0) AS congestion_share
FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00'
  AND fare_amount >= 0 AND NOT {_nan_sql('fare_amount')} AND trip_distance >= 0 AND NOT {_nan_sql('trip_distance')}
  AND tpep_dropoff_datetime >= tpep_pickup_datetime
GROUP BY ALL
"""


def airport_and_congestion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport-trip share and congestion fees of the staged trips per month, weekdays apart from weekends."""
    trips = read_table(spark, tables_dir, "trip_records")
    return traffic.airport_and_congestion_metrics(trips.where(staging.staged_condition(trips)))


# A cab count can only peak at a pickup or at the start of the hour.
OCCUPIED_CABS_BY_HOUR_SQL = f"""
WITH trips AS (SELECT pickup_at, dropoff_at FROM ({STAGED_TRIPS_SQL}) s WHERE pickup_at < dropoff_at),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-12-01 00:00:00', TIMESTAMP '2025-11-30 23:00:00', INTERVAL 1 HOUR)) AS h),
moments AS (SELECT h AS t FROM hours UNION SELECT pickup_at FROM trips),
peaks AS (SELECT date_trunc('hour', t) AS h, max(n) AS peak FROM (
    SELECT t, count(pickup_at) AS n FROM moments LEFT JOIN trips ON pickup_at <= t AND dropoff_at > t GROUP BY t) c GROUP BY 1),
used AS (SELECT h, sum(epoch_us(least(dropoff_at, h + INTERVAL 1 HOUR)) - epoch_us(greatest(pickup_at, h))) / 3600000000.0 AS mean
    FROM hours JOIN trips ON pickup_at < h + INTERVAL 1 HOUR AND dropoff_at > h GROUP BY h)
SELECT hours.h AS hour_start, peak AS peak_cabs, coalesce(mean, 0) AS mean_cabs
FROM hours LEFT JOIN peaks USING (h) LEFT JOIN used USING (h)
"""


def occupied_cabs_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak and mean number of cabs occupied at once, for every hour of the staging window."""
    return traffic.occupied_cabs_by_hour(staged_trips(spark, tables_dir), *staging_window(None, config.RETENTION_MONTHS))


def _cells_sql(column: str) -> str:
    number, text = "NULL::DOUBLE", "NULL::VARCHAR"
    if column in drift.TIME_COLUMNS:
        text = f"CASE WHEN {column} IS NOT NULL THEN '' END"
    elif column == "store_and_fwd_flag":
        text = column
    else:
        number = f"CASE WHEN NOT {_nan_sql(column)} THEN CAST({column} AS DOUBLE) END"
    return f"SELECT source_file, '{column}' AS column_name, {number} AS number, {text} AS text FROM trip_records"


# Every value of every file beside the file before it; shares are compared value by value or up to each value.
TRIP_FILE_DRIFT_SQL = f"""
WITH cells AS ({" UNION ALL ".join(map(_cells_sql, (*drift.CODE_COLUMNS, *drift.AMOUNT_COLUMNS, *drift.TIME_COLUMNS)))}),
files AS (SELECT source_file, lag(source_file) OVER (ORDER BY source_file) AS previous_file
          FROM (SELECT DISTINCT source_file FROM trip_records)),
sizes AS (SELECT source_file, column_name, count(*) AS n, count(number) + count(text) AS filled FROM cells GROUP BY ALL),
sides AS (SELECT source_file, column_name, number, text, 1 AS now, 0 AS before FROM cells
          UNION ALL SELECT f.source_file, column_name, number, text, 0, 1 FROM cells c JOIN files f ON f.previous_file = c.source_file),
both_files AS (SELECT source_file, column_name, number, text, sum(now) AS now, sum(before) AS before FROM sides
               WHERE number IS NOT NULL OR text IS NOT NULL GROUP BY ALL),
shares AS (SELECT source_file, column_name, now / sum(now) OVER whole AS now, before / sum(before) OVER whole AS before,
                  sum(now) OVER upto / sum(now) OVER whole AS now_upto, sum(before) OVER upto / sum(before) OVER whole AS before_upto
           FROM both_files WINDOW whole AS (PARTITION BY source_file, column_name),
                                  upto AS (PARTITION BY source_file, column_name ORDER BY number)),
shifts AS (SELECT source_file, column_name,
                  CASE WHEN column_name IN {drift.CODE_COLUMNS} THEN sum(abs(now - before)) / 2
                       WHEN column_name IN {drift.AMOUNT_COLUMNS} THEN max(abs(now_upto - before_upto)) END AS shift
           FROM shares GROUP BY source_file, column_name)
SELECT s.source_file, s.column_name, f.previous_file, (s.n - s.filled) / s.n AS null_share,
       (p.n - p.filled) / p.n AS previous_null_share, CASE WHEN s.filled > 0 AND p.filled > 0 THEN shift END AS shift
FROM sizes s JOIN files f USING (source_file)
LEFT JOIN sizes p ON p.source_file = f.previous_file AND p.column_name = s.column_name
LEFT JOIN shifts h ON h.source_file = s.source_file AND h.column_name = s.column_name
"""


def trip_file_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed trip file's columns beside the file before it: gaps, and how far the values moved."""
    return drift.trip_file_drift(read_table(spark, tables_dir, "trip_records"))
