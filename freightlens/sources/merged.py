"""Small tables that are stored whole in every version, such as running totals.

Readers take the latest version. Writing a version again, as a batch does that runs again after a failure, replaces what the
first attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def has_versions(spark: SparkSession, path: str) -> bool:
    """Whether any version of the table at `path` is stored (its partition folders exist)."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and any("=" in status.getPath().getName() for status in fs.listStatus(folder))


def latest_version(spark: SparkSession, path: str, before_version: int | None = None) -> DataFrame:
    """A small table stored whole per version (``v`` partitions): its latest version."""
    stored = spark.read.parquet(path)
    if before_version is not None:
        stored = stored.where(F.col("v") < before_version)
    latest = stored.agg(F.max("v").alias("v"))
    return stored.join(F.broadcast(latest), "v").drop("v")


def write_version(frame: DataFrame, path: str, version: int) -> None:
    frame.withColumn("v", F.lit(version)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("v").parquet(path)
