"""Trip streams: raw ingest, dropoff quarantine, daily mart, zone stats, hourly pickups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripzone import config
from tripzone.functions.rounding import cents, mean_2dp, not_in_cents, percent_1dp
from tripzone.operators.marts import late_night
from tripzone.operators.staging import RAW_COLUMNS, stage_trips
from tripzone.sources.trips import cast_raw_trips

# Schema of landed monthly trip files; ids arrive with 32 or 64 bits.
LANDED_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)


def trip_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 32) -> DataFrame:
    """Typed raw trips from files landing under ``landing_dir`` (searched recursively).

    The file's month is parsed from its path, so both flat files
    (``yellow_tripdata_YYYY-MM.parquet``) and folders of that name work.
    """
    reader = spark.readStream.schema(LANDED_TRIP_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(landing_dir)
    return cast_raw_trips(landed.select("*", F.col("_metadata.file_path").alias("_path")), F.col("_path"))


def run_stream(writer, checkpoint: str, every: str | None = None):
    """Start a stream with its checkpoint.

    By default it processes everything that has landed and stops (a catch-up
    run, resumable from the checkpoint).  With ``every`` (for example
    "1 minute") it keeps running on that processing-time trigger and the
    running query is returned for the caller to manage.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if every is not None:
        return w.trigger(processingTime=every).start()
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return None


def _run(writer, checkpoint: str) -> None:
    run_stream(writer, checkpoint)


def stream_trip_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = 32) -> DataFrame:
    """Append landed trip files to the fact table, partitioned by source month and pickup day.

    The file sink commits each batch in its metadata log, so a restart neither
    loses nor duplicates rows.  Returns the table.
    """
    raw = trip_file_stream(spark, landing_dir, max_files_per_trigger).withColumn(
        "pickup_date", F.to_date("tpep_pickup_datetime")
    )
    _run(
        raw.writeStream.format("parquet").option("path", table_dir).partitionBy("source_month", "pickup_date"),
        checkpoint,
    )
    return spark.read.parquet(table_dir).select(*RAW_COLUMNS)


def stream_dropoff_violations(spark: SparkSession, landing_dir: str, quarantine_dir: str, checkpoint: str,
                              max_files_per_trigger: int | None = 32) -> DataFrame:
    """Append raw trips whose dropoff is strictly before pickup to a quarantine table."""
    raw = trip_file_stream(spark, landing_dir, max_files_per_trigger)
    bad = raw.where(
        F.col("tpep_pickup_datetime").isNotNull()
        & F.col("tpep_dropoff_datetime").isNotNull()
        & (F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime"))
    )
    _run(bad.writeStream.format("parquet").option("path", quarantine_dir), checkpoint)
    return spark.read.parquet(quarantine_dir).select(*RAW_COLUMNS)


def publish_changelog(table_dir: str, value_cols: list[str]):
    """foreachBatch function writing a batch's updated rows under ``batch_id=N``.

    Replaying a batch rewrites the same folder with the same rows, so the
    changelog stays exactly-once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*value_cols).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    return write


def current_from_changelog(spark: SparkSession, table_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Latest row per key across the changelog (a per-key partial aggregate)."""
    log = spark.read.parquet(table_dir)
    return log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    ).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _cents_state(prefix: str, c: Column) -> list[Column]:
    return [
        F.sum(cents(c)).alias(f"{prefix}_c"),
        F.count(c).alias(f"{prefix}_n"),
        F.count_if(not_in_cents(c)).alias(f"{prefix}_bad"),
        F.sum(c).alias(f"{prefix}_f"),
    ]


def _mean_2dp(prefix: str) -> Column:
    return F.when(
        F.col(f"{prefix}_bad") > 0, F.round(F.col(f"{prefix}_f") / F.col(f"{prefix}_n"), 2)
    ).otherwise(mean_2dp(F.col(f"{prefix}_c"), F.col(f"{prefix}_n")))


def _run_aggregate(agg: DataFrame, finish: list[Column], keys: list[str], values: list[str],
                   table_dir: str, checkpoint: str, current_dir: str | None = None) -> DataFrame:
    """Run a stateful aggregate; return the current table (latest row per key).

    With ``current_dir`` the current table is also written there whole after
    the run, so readers get a plain table instead of folding the changelog.
    """
    spark = agg.sparkSession
    out = agg.select(*keys, *finish)
    _run(out.writeStream.outputMode("update").foreachBatch(publish_changelog(table_dir, keys + values)), checkpoint)
    current = current_from_changelog(spark, table_dir, keys, values)
    if current_dir is not None:
        from tripzone.sources.sinks import replace_table

        current = replace_table(current, current_dir)
    return current


def stream_daily_trip_metrics(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                              as_of=None, max_files_per_trigger: int | None = 32,
                              current_dir: str | None = None) -> DataFrame:
    """Keep the daily mart current as files land; late rows update their own day.

    No watermark: staging bounds pickups to a fixed twelve-month window, so
    the state holds at most one row per day of that window.
    """
    staged = stage_trips(trip_file_stream(spark, landing_dir, max_files_per_trigger), as_of)
    agg = staged.groupBy(F.to_date("pickup_at").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        *_cents_state("dist", F.col("trip_distance")),
        *_cents_state("fare", F.col("fare_amount")),
        *_cents_state("rev", F.col("total_amount")),
    )
    revenue = F.when(F.col("rev_bad") > 0, F.round(F.col("rev_f"), 2)).otherwise(F.col("rev_c") / F.lit(100))
    finish = [
        "total_trips",
        _mean_2dp("dist").alias("avg_distance"),
        _mean_2dp("fare").alias("avg_fare"),
        revenue.alias("total_revenue"),
    ]
    values = ["total_trips", "avg_distance", "avg_fare", "total_revenue"]
    return _run_aggregate(agg, finish, ["trip_date"], values, table_dir, checkpoint, current_dir).orderBy("trip_date")


def stream_zone_trip_stats(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                           as_of=None, max_files_per_trigger: int | None = 32,
                           current_dir: str | None = None) -> DataFrame:
    """Keep per-zone trip statistics current as files land."""
    staged = stage_trips(trip_file_stream(spark, landing_dir, max_files_per_trigger), as_of)
    agg = staged.groupBy(F.col("pickup_zone_id").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        *_cents_state("fare", F.col("fare_amount")),
        *_cents_state("tip", F.col("tip_amount")),
        *_cents_state("dist", F.col("trip_distance")),
        F.count_if(late_night(F.hour("pickup_at"))).cast("bigint").alias("late_night_trips"),
    )
    tip = F.when(
        (F.col("tip_bad") > 0) | (F.col("fare_bad") > 0),
        F.round(F.try_divide(F.col("tip_f") * 100, F.col("fare_f")), 1),
    ).otherwise(percent_1dp(F.col("tip_c"), F.col("fare_c")))
    finish = [
        "total_trips",
        _mean_2dp("fare").alias("avg_fare"),
        tip.alias("avg_tip_pct"),
        _mean_2dp("dist").alias("avg_distance"),
        "late_night_trips",
    ]
    values = ["total_trips", "avg_fare", "avg_tip_pct", "avg_distance", "late_night_trips"]
    return _run_aggregate(agg, finish, ["zone_id"], values, table_dir, checkpoint, current_dir)


def stream_hourly_zone_pickups(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                               as_of=None, max_files_per_trigger: int | None = 32,
                               current_dir: str | None = None) -> DataFrame:
    """Pickups per (one-hour event-time window, pickup zone) over the staged stream.

    Late rows still count in their own window; the staging window bounds the
    number of windows held in state.
    """
    staged = stage_trips(trip_file_stream(spark, landing_dir, max_files_per_trigger), as_of)
    agg = staged.groupBy(F.window("pickup_at", "1 hour").alias("w"), F.col("pickup_zone_id").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    flat = agg.select(F.col("w.start").alias("window_start"), "zone_id", "trips")
    return _run_aggregate(flat, ["trips"], ["window_start", "zone_id"], ["trips"], table_dir, checkpoint, current_dir)
