"""How each landed trip file differs from the one before it, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripzone.session import cut_lineage

# Columns whose values are codes: any change of a value's share counts.
CODE_COLUMNS = ("VendorID", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type")

# Columns whose values have an order: what counts is how far the values moved along it.
AMOUNT_COLUMNS = (
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee",
)

# Columns that differ between monthly files by nature; only their gaps are compared.
TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def _cell(name: str) -> Column:
    """A column's name and its value, as a number or a text; NaN becomes null, a time an empty text."""
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    if name in TIME_COLUMNS:
        text = F.when(F.col(name).isNotNull(), "")
    elif name == "store_and_fwd_flag":
        text = F.col(name)
    else:
        number = F.col(name).cast("double")
        number = F.when(~F.isnan(number), number)
    return F.struct(F.lit(name).alias("column_name"), number.alias("number"), text.alias("text"))


def _far_apart(values: DataFrame) -> DataFrame:
    """Greatest difference between the shares of values up to any one value.

    Counts are first added up within each whole number and then over the whole
    numbers, so no task sorts all values of a column.
    """
    column, unit = ["source_file", "column_name"], ["source_file", "column_name", "unit"]
    values = values.where(F.col("column_name").isin(*AMOUNT_COLUMNS)).withColumn("unit", F.floor("number"))
    below = Window.partitionBy(*column).orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    units = values.groupBy(*unit).agg(F.sum("now").alias("now"), F.sum("before").alias("before")).select(
        *unit, *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("now", "before")])
    inside = Window.partitionBy(*unit).orderBy("number")
    summed = values.select(*unit, "filled", "previous_filled", *[F.sum(c).over(inside).alias(c) for c in ("now", "before")])
    gap = F.abs((F.col("now") + F.col("now_below")) / F.col("filled") - (F.col("before") + F.col("before_below")) / F.col("previous_filled"))
    return summed.join(units, unit).groupBy(*column).agg(F.max(gap).alias("shift"))


def trip_file_drift(trip_records: DataFrame) -> DataFrame:
    """One row per landed file and column: its share of nulls, and how its values moved since the file before.

    ``shift`` runs from 0 (same distribution) to 1 (nothing in common).  For
    codes it is half the sum of the differences between the values' shares; for
    amounts the greatest difference between the shares of values up to any one
    value.  It is null for times, for the first file, and where a file has no
    values.  The trips are read once; only counts per value are shuffled.
    """
    cells = F.array(*[_cell(c) for c in (*CODE_COLUMNS, *AMOUNT_COLUMNS, *TIME_COLUMNS)])
    key = ["source_file", "column_name"]
    counts = cut_lineage(trip_records.select("source_file", F.inline(cells)).groupBy(*key, "number", "text").agg(F.count("*").alias("n")))
    filled = F.col("number").isNotNull() | F.col("text").isNotNull()
    files = Window.partitionBy("column_name").orderBy("source_file")      # one row per file
    sizes = counts.groupBy(*key).agg(F.sum("n").alias("rows"), F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled"))
    sizes = cut_lineage(sizes.select("*", *[F.lag(c).over(files).alias(f"previous_{c}") for c in ("source_file", "rows", "filled")]))

    values = counts.where(filled & ~F.col("column_name").isin(*TIME_COLUMNS))
    following = sizes.select("column_name", F.col("source_file").alias("following"), F.col("previous_source_file").alias("source_file"))
    before = values.join(following, key).select(F.col("following").alias("source_file"), "column_name", "number", "text",
                                                F.lit(0).cast("long").alias("now"), F.col("n").alias("before"))
    both = (values.select(*key, "number", "text", F.col("n").alias("now"), F.lit(0).cast("long").alias("before")).union(before)
            .groupBy(*key, "number", "text").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
            .join(sizes.where("filled > 0 and previous_filled > 0").select(*key, "filled", "previous_filled"), key))
    gap = F.abs(F.col("now") / F.col("filled") - F.col("before") / F.col("previous_filled"))
    codes = both.where(F.col("column_name").isin(*CODE_COLUMNS)).groupBy(*key).agg(F.least(F.sum(gap) / 2, F.lit(1.0)).alias("shift"))
    return sizes.join(codes.union(_far_apart(both)), key, "left").select(
        *key, F.col("previous_source_file").alias("previous_file"), ((F.col("rows") - F.col("filled")) / F.col("rows")).alias("null_share"),
        ((F.col("previous_rows") - F.col("previous_filled")) / F.col("previous_rows")).alias("previous_null_share"), "shift")
