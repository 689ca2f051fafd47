"""Raw trip input: one declared schema, an allow-list, and the file's month.

Monthly trip files drift: columns get added (``cbd_congestion_fee``), and
numeric types change between files (``passenger_count`` as int or double).
Reading every file through one merged schema fails on such changes, so each
source is cast to ``RAW_TRIP_SCHEMA`` on its own and only then unioned.
Everything outside the eleven allow-listed columns is dropped.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven allow-listed trip columns and their declared types.
RAW_TRIP_COLUMNS = (
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("tip_amount", "double"),
    ("total_amount", "double"),
)

_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
}

RAW_TRIP_SCHEMA = T.StructType(
    [T.StructField(n, _TYPES[t], True) for n, t in RAW_TRIP_COLUMNS]
    + [T.StructField("source_month", T.StringType(), True)]
)

# Landed monthly files are named yellow_tripdata_YYYY-MM.parquet.
TRIP_FILE_MONTH_PATTERN = r"yellow_tripdata_(\d{4}-\d{2})\.parquet"


def month_of_file(file_name: Column) -> Column:
    """'YYYY-MM' parsed from a landed trip file name (null when it does not match)."""
    m = F.regexp_extract(file_name, TRIP_FILE_MONTH_PATTERN, 1)
    return F.when(m != "", m)


def cast_raw_trips(df: DataFrame, source_file: Column) -> DataFrame:
    """Project a landed trip frame onto the declared raw schema.

    Missing allow-listed columns become nulls; whole-number doubles such as
    ``passenger_count`` become bigint (non-whole or NaN values become null);
    timestamps are kept as local times without zone.
    """
    present = set(df.columns)
    cols = []
    for name, typ in RAW_TRIP_COLUMNS:
        if name in present:
            c = F.col(name)
            c = c.try_cast(typ) if typ == "bigint" else c.cast(typ)
        else:
            c = F.lit(None).cast(typ)
        cols.append(c.alias(name))
    cols.append(month_of_file(source_file).alias("source_month"))
    return df.select(*cols)


def raw_trips_from_table(trip_records: DataFrame) -> DataFrame:
    """Typed raw trips from a table of landed rows that carries ``source_file``."""
    return cast_raw_trips(trip_records, F.col("source_file"))


def read_trip_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read landed monthly trip files into one typed raw trip DataFrame.

    Each file is read and cast on its own so that type drift between months
    cannot break the read; the month comes from the file name.
    """
    frames = []
    for p in paths:
        df = spark.read.parquet(p)
        frames.append(cast_raw_trips(df, F.lit(os.path.basename(p.rstrip("/")))))
    if not frames:
        return spark.createDataFrame([], RAW_TRIP_SCHEMA)
    return functools.reduce(lambda a, b: a.unionByName(b), frames)
