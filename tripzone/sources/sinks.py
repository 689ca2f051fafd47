"""Sinks: replace-whole tables, versioned stores and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the whole content of the table at ``path`` and read it back.

    The input must not be read from ``path`` itself (Spark cannot overwrite a
    path it is reading); use ``write_version`` for that case.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_version(df: DataFrame, base: str, version: str) -> str:
    """Write ``df`` as a new version directory ``{base}/v={version}``.

    The previous version stays readable until the new write has committed;
    readers pick the newest committed version with ``latest_version``.
    """
    path = f"{base}/v={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest committed version under ``base`` (by name order)."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(hconf)
    if not fs.exists(p):
        return None
    committed = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            committed.append(name)
    if not committed:
        return None
    return f"{base}/{sorted(committed)[-1]}"


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as a CSV file set with a header, replacing the previous export."""
    df.write.mode("overwrite").option("header", True).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def entry_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
