"""Named governed-metric queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripzone import config
from tripzone.functions.dates import add_months, staging_window
from tripzone.plans import metrics as M
from tripzone.plans import revenue, trip_cube
from tripzone.plans.trip_queries import STAGED_TRIPS_SQL, staged_trips
from tripzone.plans.zone_queries import zone_tiers
from tripzone.session import new_work_dir, read_table, table_path
from tripzone.sources.sinks import export_csv


def zoned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips with pickup zone name, borough and nightlife tier."""
    return M.trips_with_zone_attributes(staged_trips(spark, tables_dir), zone_tiers(spark, tables_dir))


def _cents_sum_sql(col: str) -> str:
    return f"sum(CAST(round({col} * 100) AS HUGEINT))"


def _metrics_sql(keys: list[tuple[str, str]]) -> str:
    """DuckDB: the six metrics per group of ``keys`` (expression, name) over staged trips."""
    sel = "".join(f"{e} AS {n}, " for e, n in keys)
    group = f"GROUP BY {', '.join(str(i + 1) for i in range(len(keys)))}" if keys else ""
    return f"""
SELECT {sel}CAST(sum(1) AS BIGINT) AS total_trips,
       {_cents_sum_sql('total_amount')} / 100.0 AS total_revenue,
       {_cents_sum_sql('fare_amount')} / 100.0 AS total_fares,
       {_cents_sum_sql('tip_amount')} / 100.0 AS total_tip_amount,
       CAST({_cents_sum_sql('fare_amount')} AS DOUBLE) / nullif(CAST(sum(1) * 100 AS DOUBLE), 0) AS avg_fare,
       CAST({_cents_sum_sql('tip_amount')} AS DOUBLE) / nullif(CAST({_cents_sum_sql('fare_amount')} AS DOUBLE), 0) AS avg_tip_pct
FROM ({STAGED_TRIPS_SQL}) s {group}
"""


SIMPLE_METRICS_SQL = f"""
SELECT total_trips, total_revenue, total_fares, total_tip_amount FROM ({_metrics_sql([])}) m
"""

RATIO_METRICS_SQL = f"SELECT avg_fare, avg_tip_pct FROM ({_metrics_sql([])}) m"

METRICS_BY_DAY_SQL = _metrics_sql([("CAST(pickup_at AS DATE)", "metric_time__day")])
METRICS_BY_MONTH_SQL = _metrics_sql([("CAST(date_trunc('month', pickup_at) AS DATE)", "metric_time__month")])
METRICS_BY_PAYMENT_TYPE_SQL = _metrics_sql([("payment_type", "trip__payment_type")])
METRICS_BY_PICKUP_HOUR_SQL = _metrics_sql([("CAST(hour(pickup_at) AS INTEGER)", "trip__pickup_hour")])
EXPORT_METRIC_CSV_SQL = METRICS_BY_MONTH_SQL


def simple_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand totals of the four simple metrics."""
    return M.simple_metrics(staged_trips(spark, tables_dir))


def ratio_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand totals of mean fare and tip fraction, divided after aggregation."""
    return M.ratio_metrics(staged_trips(spark, tables_dir))


def metrics_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six metrics per pickup day."""
    return M.metrics_by_time(staged_trips(spark, tables_dir), "day")


def metrics_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six metrics per pickup month."""
    return M.metrics_by_time(staged_trips(spark, tables_dir), "month")


def metrics_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six metrics per payment type."""
    return M.metrics_by_trip_dimension(staged_trips(spark, tables_dir), ["trip__payment_type"])


def metrics_by_pickup_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six metrics per hour of day of pickup."""
    return M.metrics_by_trip_dimension(staged_trips(spark, tables_dir), ["trip__pickup_hour"])


def trips_with_zone_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips with pickup zone name, borough and nightlife tier (left join)."""
    return zoned_trips(spark, tables_dir)


def metrics_by_zone_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six metrics per pickup zone name."""
    return M.metrics_by(zoned_trips(spark, tables_dir), ["pickup_zone__zone_name"])


def metrics_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six metrics per pickup borough."""
    return M.metrics_by(zoned_trips(spark, tables_dir), ["pickup_zone__borough"])


def metrics_by_nightlife_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six metrics per nightlife tier of the pickup zone."""
    return M.metrics_by(zoned_trips(spark, tables_dir), ["pickup_zone__nightlife_tier"])


def metrics_by_month_and_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six metrics per pickup month and borough."""
    return M.metrics_by(zoned_trips(spark, tables_dir), ["metric_time__month", "pickup_zone__borough"])


def metrics_by_borough_and_pickup_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six metrics per pickup borough and hour of day."""
    return M.metrics_by(zoned_trips(spark, tables_dir), ["pickup_zone__borough", "trip__pickup_hour"])


def top_zones_by_revenue(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` pickup zone names with the highest total revenue, ranked.

    The ranking runs over the per-name aggregate (one row per zone name), and
    ``orderBy().limit()`` plans a top-k that keeps only ``n`` rows per task.
    """
    by_name = M.metrics_by(zoned_trips(spark, tables_dir), ["pickup_zone__zone_name"], ["total_revenue"])
    order = [F.col("total_revenue").desc_nulls_last(), F.col("pickup_zone__zone_name").asc_nulls_last()]
    top = by_name.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "pickup_zone__zone_name",
        "total_revenue",
    )


def export_metric_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export metrics by month as CSV with a header, replacing any earlier export, and read it back."""
    result = metrics_by_month(spark, tables_dir)
    path = new_work_dir(spark, "exports") + "/metrics_by_month"
    export_csv(result, path)
    return spark.read.schema(result.schema).option("header", True).csv(path)


def answer_metric_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the stored batch of metric requests."""
    return M.answer_metric_requests(
        read_table(spark, tables_dir, "metric_requests"),
        staged_trips(spark, tables_dir),
        lambda: zone_tiers(spark, tables_dir),
    )


def metric_requests_with_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the stored batch of metric requests that carry a pickup date range."""
    cube = trip_cube.store_cube(staged_trips(spark, tables_dir), new_work_dir(spark, "trip-measure-cube"))
    return trip_cube.answer_dated_requests(read_table(spark, tables_dir, "dated_metric_requests"), cube,
                                           lambda: zone_tiers(spark, tables_dir))


TRIP_MEASURE_CUBE_SQL = f"""
SELECT CAST(pickup_at AS DATE) AS pickup_date, CAST(hour(pickup_at) AS INTEGER) AS pickup_hour, payment_type, pickup_zone_id,
       count(*) AS trip_count, {_cents_sum_sql('fare_amount')} / 100.0 AS total_fare, {_cents_sum_sql('tip_amount')} / 100.0 AS total_tips,
       {_cents_sum_sql('total_amount')} / 100.0 AS total_revenue, {_cents_sum_sql('trip_distance')} / 100.0 AS total_distance
FROM ({STAGED_TRIPS_SQL}) s GROUP BY ALL
"""


def trip_measure_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summary of the additive trip measures per pickup date, hour, payment type and zone."""
    return trip_cube.store_cube(staged_trips(spark, tables_dir), table_path(spark, "marts/trip_measure_cube"))


def explain_revenue_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each payment type, hour, zone, borough and tier added to every month's change in revenue."""
    first, end = staging_window(None, config.RETENTION_MONTHS)
    return revenue.explain_revenue_change(zoned_trips(spark, tables_dir), add_months(first, 1), add_months(end, -1))
