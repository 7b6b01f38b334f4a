"""Spark session helpers.

`build_session` gives the settings the jobs are tuned for: adaptive query
execution (runtime coalescing, skew-join splitting), UTC session time and no
web UI. `work_dir` returns the shared folder for intermediate tables: the one the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "freightlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str | None:
    """Shared folder for intermediate tables, as configured on the cluster."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def ensure_work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and models.

    On a cluster it must be configured (``spark.checkpoint.dir``). In local
    mode, when nothing is configured, a fresh folder is created for this
    session and set as the checkpoint directory.
    """
    found = work_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile
    local = tempfile.mkdtemp(prefix="freightlens-")
    spark.sparkContext.setCheckpointDir(local)
    return work_dir(spark) or local
