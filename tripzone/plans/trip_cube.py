"""A stored summary of the trips, and metrics answered from it.

The summary holds the additive measures per pickup date, hour, payment type and
zone.  However many trips there are, it grows with the days only, so any number
of metric requests with date ranges costs one pass over the trips.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzone.functions.rounding import cents, exact_sum, not_in_cents
from tripzone.plans import metrics as M
from tripzone.sources.sinks import replace_table

# Measure of the summary -> staged column.
MEASURES = {"total_fare": "fare_amount", "total_tips": "tip_amount", "total_revenue": "total_amount",
            "total_distance": "trip_distance"}
GRAIN = ("pickup_date", "pickup_hour", "payment_type", "pickup_zone_id")


def trip_measure_cube(staged: DataFrame) -> DataFrame:
    """Trips and the sums of four measures per pickup date, hour, payment type and zone.

    Nulls are ignored, and a sum over nothing else is null.  Sums
    don't depend on the order of the rows.
    """
    rows = staged.select(F.to_date("pickup_at").alias("pickup_date"), F.hour("pickup_at").alias("pickup_hour"),
                         F.col("payment_type").cast("bigint").alias("payment_type"), "pickup_zone_id", *MEASURES.values())
    return rows.groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("trip_count"),
        *[exact_sum(F.col(c)).alias(m) for m, c in MEASURES.items()])


def store_cube(staged: DataFrame, path: str) -> DataFrame:
    """The summary written as the table at ``path``, replacing the previous one."""
    return replace_table(trip_measure_cube(staged), path)


def measures_of(cube: DataFrame) -> DataFrame:
    """The summary's rows with dimensions and measures under the names that metrics are built from."""
    columns = {"metric_time__day": F.col("pickup_date"), "metric_time__month": F.trunc("pickup_date", "month"),
               "trip__payment_type": F.col("payment_type"), "trip__pickup_hour": F.col("pickup_hour"), "_n": F.col("trip_count")}
    for name, measure in (("total_revenue", "total_revenue"), ("total_fares", "total_fare"), ("total_tip_amount", "total_tips")):
        total = F.col(measure)
        columns |= {f"_{name}_c": cents(total), f"_{name}_bad": not_in_cents(total).cast("int"), f"_{name}_f": total}
    return cube.select("pickup_zone_id", *[c.alias(name) for name, c in columns.items()])


def metrics_from_cube(cube: DataFrame, dims: list[str], metrics=M.METRICS) -> DataFrame:
    """The chosen metrics per group of trip dimensions, without reading a trip."""
    key = ",".join(sorted(dims))
    made = M.metric_columns()
    return M.roll_up_sets(measures_of(cube), [key]).select(*dims, *[made[m].alias(m) for m in metrics])


def _day_number(day: str) -> F.Column:
    return F.datediff(F.col(day), F.lit("1970-01-01"))


def answer_dated_requests(requests: DataFrame, cube: DataFrame, tiers: Callable[[], DataFrame]) -> DataFrame:
    """Answer metric requests that each count only trips picked up from ``pickup_from`` to ``pickup_to``.

    Both days are inclusive, and null leaves a side open.  ``cube`` should be a
    stored table.  Its daily sums are added up to blocks of 1, 2, 4, ... days; a
    range is at most two blocks of each size, so a request reads a few sums per
    group instead of one per day, through an equi-join on the block.  A request
    without dimensions gives one row of null metrics if no trip is in range.
    """
    parsed = M.parse_requests(requests)
    n, plain, zoned = M.requested_sets(parsed)
    span = cube.agg(F.min(_day_number("pickup_date")).alias("first"), F.max(_day_number("pickup_date")).alias("last")).first()
    first, last = (span["first"], span["last"]) if span["first"] is not None else (1, 0)
    # Ranges are cut to the days that have trips; all that hold none become one.
    low = F.greatest(F.coalesce(_day_number("pickup_from"), F.lit(first)), F.lit(first))
    high = F.least(F.coalesce(_day_number("pickup_to"), F.lit(last)), F.lit(last))
    parsed = parsed.withColumns({"low": F.when(low <= high, low).otherwise(1), "high": F.when(low <= high, high).otherwise(0)})
    ranges = parsed.where("valid").select("set_key", "low", "high").distinct()
    sizes = F.explode(F.sequence(F.lit(0), F.lit(max(last - first + 1, 1).bit_length() - 1)))
    pieces = ranges.select("*", sizes.alias("size")).selectExpr(
        "*", "shiftright(low + shiftleft(1, size) - 1, size) as a", "shiftright(high + 1, size) as b"
    ).where("a < b").selectExpr("set_key", "low", "high", "size", "explode(array_compact(array(if(a % 2 = 1, a, null), if(b % 2 = 1, b - 1, null)))) as block")

    parts = []
    rows = measures_of(cube).withColumn("_day", _day_number("metric_time__day"))
    for keys in (plain, zoned):
        if not keys:
            continue
        source = M.trips_with_zone_attributes(rows, tiers()) if keys is zoned else rows
        daily = M.roll_up_sets(source.drop("pickup_zone_id"), keys, ("_day",))
        blocks = daily.select("*", sizes.alias("size")).withColumn("block", F.expr("shiftright(_day, size)"))
        blocks = blocks.groupBy("set_key", "size", "block", *M.DIMENSIONS).agg(*M.measure_rollups())
        found = pieces.join(blocks, ["set_key", "size", "block"]).drop("size", "block")
        if "" in keys:
            found = found.unionByName(ranges.where("set_key = ''"), allowMissingColumns=True)
        parts.append(found.groupBy("set_key", "low", "high", *M.DIMENSIONS).agg(*M.measure_rollups()))
    return M.ranked_answers(parsed, n, parts, ["set_key", "low", "high"])
