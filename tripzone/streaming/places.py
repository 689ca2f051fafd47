"""Place shard stream: keep open city places as shard files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripzone import config
from tripzone.operators.venues import open_places_in_bbox
from tripzone.sources.places import PLACE_COLUMNS, PLACE_SCHEMA

# Landed shard files are named places_NNNNNN.parquet.
SHARD_FILE_PATTERN = r"(places_\d+\.parquet)"

LANDED_PLACE_SCHEMA = T.StructType(list(PLACE_SCHEMA.fields))


def stream_place_extract(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                         bbox: dict = config.CITY_BBOX, max_files_per_trigger: int | None = 32) -> DataFrame:
    """Keep open places inside the city box, written per shard, exactly once.

    The shard name comes from the file path.  Progress is in the checkpoint
    and the sink's commit log, so a restart resumes without loss or duplicates.
    """
    reader = spark.readStream.schema(LANDED_PLACE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(landing_dir)
    kept = open_places_in_bbox(landed, bbox).select(
        *[c for c, _ in PLACE_COLUMNS],
        F.regexp_extract(F.col("_metadata.file_path"), SHARD_FILE_PATTERN, 1).alias("source_file"),
    )
    q = (
        kept.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .partitionBy("source_file")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.parquet(out_dir).select(*[c for c, _ in PLACE_COLUMNS], "source_file")
