"""Place shards: global points of interest landed as numbered shard files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripzone.sources.sinks import entry_names

# Columns kept by the city extract, in output order.
PLACE_COLUMNS = (
    ("fsq_place_id", "string"),
    ("name", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("address", "string"),
    ("locality", "string"),
    ("region", "string"),
    ("postcode", "string"),
    ("date_refreshed", "date"),
    ("date_closed", "date"),
    ("fsq_category_ids", "array<string>"),
    ("fsq_category_labels", "array<string>"),
)

_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "array<string>": T.ArrayType(T.StringType(), True),
}

PLACE_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in PLACE_COLUMNS])

SHARD_PLACE_SCHEMA = T.StructType(PLACE_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)])


# A landed shard is a file, or a folder of part files, whose name ends in .parquet.
SHARD_NAME_IN_PATH = r"([^/]+\.parquet)(?:/[^/]*)?$"


def landed_shards(spark: SparkSession, landing_dir: str) -> list[str]:
    """Names of the place shards in a landing folder, in order; none is opened."""
    return sorted(n for n in entry_names(spark, landing_dir) if n.endswith(".parquet"))


def read_place_files(spark: SparkSession, landing_dir: str, shards: list[str] | None = None) -> DataFrame:
    """Rows of the named shards (default: all landed ones) with the kept columns and ``source_file``.

    Only the named shards are opened.  A kept column that a shard lacks is null
    there, and other columns are ignored.  No row is filtered.
    """
    names = landed_shards(spark, landing_dir) if shards is None else shards
    if not names:
        return spark.createDataFrame([], SHARD_PLACE_SCHEMA)
    rows = spark.read.schema(PLACE_SCHEMA).parquet(*[f"{landing_dir.rstrip('/')}/{n}" for n in names])
    return rows.select("*", F.regexp_extract("_metadata.file_path", SHARD_NAME_IN_PATH, 1).alias("source_file"))


def typed_places(df: DataFrame, keep_source: bool = True) -> DataFrame:
    """Project landed place rows onto the declared kept columns."""
    cols = [F.col(n).cast(t).alias(n) for n, t in PLACE_COLUMNS]
    if keep_source:
        cols.append(F.col("source_file"))
    return df.select(*cols)
