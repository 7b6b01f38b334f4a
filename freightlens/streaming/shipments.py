"""Structured Streaming jobs over the raw shipment feed.

Shipment records land as Parquet files in a folder; each job reads that
folder as a stream with the declared raw schema and runs until the files
present are processed (``availableNow``), or continuously if asked.

Which ids have arrived is kept in stored tables (`ChangeLog`), not in stream state. Each batch meets the stored rows of its
own ids and adds what is new. The ingest keeps the first record seen of every shipment_id. The quality monitor counts all
but the earliest loaded record of an id as repeated, and moves a count when an earlier one arrives late. The upsert keeps the
newest record of each id.

Sinks are written with ``foreachBatch`` into one folder per micro-batch id
(or one version per batch id for merged tables), with overwrite: a batch
replayed after a failure rewrites the same folder, so each record is stored
once. Restart resumes from the checkpoint folder given to each job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.functions.exprs import TRANSPORT_MODES, flag
from freightlens.functions.joins import dimension_join
from freightlens.operators.cleaning import (
    CLEAN_COLUMNS,
    RAW_COLUMNS,
    keep_one_per_id,
    parse_dates,
    record_order_key,
    reject_and_clip,
    rejected,
    rejection_rules,
    repair_and_parse,
    recompute_status,
)
from freightlens.sources.changelog import ChangeLog
from freightlens.sources.feeds import without_nan
from freightlens.sources.merged import has_versions, latest_version, write_version
from freightlens.sources.schemas import SHIPMENTS


def read_shipment_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream with the declared raw schema."""
    reader = spark.readStream.schema(SHIPMENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return without_nan(reader.parquet(source)).withColumn("record_key", record_order_key())


def stored_ids(log: ChangeLog, batch: DataFrame, batch_id: int) -> DataFrame:
    """The stored rows of the ids in `batch`, as they were before it: a batch that runs again doesn't meet its own."""
    last = log.before(str(batch_id))
    if last < 0:
        return batch.sparkSession.createDataFrame([], "shipment_id string, first_loaded timestamp_ntz, version int")
    ids = batch.select("shipment_id").where("shipment_id is not null").distinct()
    return dimension_join(log.read(last), ids, "shipment_id", "left_semi")


def open_log(spark: SparkSession, path: str, batch_id: int) -> ChangeLog:
    """The stored ids at `path`, compacted from time to time, but only between batches."""
    log = ChangeLog(spark, path, "shipment_id")
    if log.before(str(batch_id)) == log.latest():
        log.compact_if_long()
    return log


def stream_clean_rows(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaning steps after deduplication, without the quantile cap: cost and its
    outlier flag stay as received (flag 0). Returns (clean rows, rejected rows with reasons)."""
    parsed = repair_and_parse(kept.select(*RAW_COLUMNS))
    clean = recompute_status(reject_and_clip(parsed).withColumn("shipping_cost_outlier_flag", F.lit(0))) \
        .select(*CLEAN_COLUMNS)
    reasons = F.array_sort(F.array_compact(F.array(*[
        F.when(rule, F.lit(name)) for name, rule in rejection_rules().items()])))
    quarantine = parsed.where(rejected()).select("*", reasons.alias("reasons"))
    return clean, quarantine


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def start_ingest(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                 files_per_trigger: int | None = None, available_now: bool = True, kpis: str | None = None) -> StreamingQuery:
    """Append cleaned first records to `target` and rejected ones to `quarantine`.

    With `kpis`, each batch's delivery figures per day and carrier are stored there too, for `read_daily_kpis`. A batch
    that runs again after a failure replaces all it had written.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log = open_log(spark, f"{quarantine.rstrip('/')}-ids", batch_id)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        first = keep_one_per_id(batch.where("shipment_id is not null")).join(stored_ids(log, batch, batch_id), "shipment_id", "left_anti")
        # Records without an id are all rejected: each goes into quarantine.
        kept = first.unionByName(batch.where("shipment_id is null")).persist(StorageLevel.MEMORY_AND_DISK)
        clean, rejected_rows = stream_clean_rows(kept)
        clean.write.mode("overwrite").parquet(_batch_folder(target, batch_id))
        rejected_rows.write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id))
        if kpis:
            daily_kpi_columns(clean).write.mode("overwrite").parquet(_batch_folder(kpis, batch_id))
        log.apply(kept.where("shipment_id is not null").select("shipment_id", F.col("loaded_at").alias("first_loaded")), tag=str(batch_id))
        kept.unpersist()
        batch.unpersist()

    stream = read_shipment_stream(spark, source, files_per_trigger)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    """Rows appended by a stream, without the batch folder column."""
    return spark.read.parquet(target).drop("batch")


# ---- current-state table ------------------------------------------------------------------


UPSERT_COLUMNS = RAW_COLUMNS


def start_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
                 files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep `target` as the newest record per shipment_id, dates parsed and NULL
    carrier as 'Unknown'."""
    keyed = read_shipment_stream(spark, source, files_per_trigger).where(F.col("shipment_id").isNotNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prepared = parse_dates(batch).withColumn("carrier", F.coalesce(F.col("carrier"), F.lit("Unknown")))
        log = ChangeLog(spark, target, "shipment_id")
        log.merge_newest(prepared.select(*UPSERT_COLUMNS, "record_key"), ("loaded_at", "record_key"))
        log.compact_if_long()

    writer = keyed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    return ChangeLog(spark, target, "shipment_id").read().select(*UPSERT_COLUMNS)


def read_running_table(spark: SparkSession, target: str) -> DataFrame:
    """Latest version of a running aggregate (the hourly monitor)."""
    return latest_version(spark, target)


# ---- small running aggregates ---------------------------------------------------------------


def daily_kpi_columns(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_date", "carrier").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.sum("late_delivery_flag").cast("bigint").alias("late_count"),
        F.sum("shipping_cost").alias("total_shipping_cost"))


def read_daily_kpis(spark: SparkSession, kpis: str) -> DataFrame:
    """Running KPIs per (order_date, carrier) over all rows the ingest has appended.

    Each batch left one row per day and carrier it touched; late records add to their day.
    """
    return read_appended(spark, kpis).groupBy("order_date", "carrier").agg(
        F.sum("shipment_count").cast("bigint").alias("shipment_count"), F.sum("late_count").cast("bigint").alias("late_count"),
        F.sum("total_shipping_cost").alias("total_shipping_cost"))


def hour_of(loaded_at: str) -> Column:
    return F.date_trunc("hour", F.col(loaded_at)).cast("timestamp_ntz").alias("hour")


def quality_flags(records: DataFrame) -> DataFrame:
    """Per record: its hour and one 0/1 column per monitored breach; whether an id is repeated is told apart later."""
    score_bad = [~F.coalesce(F.col(c).between(0.0, 1.0), F.lit(False))
                 for c in ("weather_severity", "route_congestion_score")]
    dated = parse_dates(records)
    return dated.select(
        hour_of("loaded_at"), flag(F.col("shipment_id").isNotNull()).alias("repeated_ids"),
        flag(F.col("carrier").isNull()).alias("null_carrier"),
        flag(~F.coalesce(F.col("transport_mode").isin(TRANSPORT_MODES), F.lit(False))).alias("invalid_mode"),
        flag(rejected()).alias("rejected"),
        flag(score_bad[0] | score_bad[1]).alias("out_of_range_scores"))


MONITOR_MEASURES = ["repeated_ids", "null_carrier", "invalid_mode", "rejected", "out_of_range_scores"]


def hourly_counts(flags: DataFrame) -> DataFrame:
    return flags.groupBy("hour").agg(F.count(F.lit(1)).alias("records"),
                                      *[F.sum(c).cast("bigint").alias(c) for c in MONITOR_MEASURES])


def start_quality_monitor(spark: SparkSession, source: str, target: str, checkpoint: str,
                          files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Hourly record and breach counts of the raw feed, merged batch by batch.

    The hourly table has one row per hour of arrival, so each batch adds its
    counts to the previous version and stores the sum as a new version.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log = open_log(spark, f"{target.rstrip('/')}-ids", batch_id)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        known = stored_ids(log, batch, batch_id).withColumnRenamed("first_loaded", "known_at")
        earliest = batch.where("shipment_id is not null").groupBy("shipment_id").agg(F.min("loaded_at").alias("first_loaded")) \
            .join(known, "shipment_id", "left").where("known_at is null or first_loaded < known_at").persist(StorageLevel.MEMORY_AND_DISK)
        # Each id's earliest record is no repetition; the one that was earliest before now is.
        moved = earliest.select(hour_of("first_loaded"), F.lit(-1).alias("repeated_ids")) \
            .unionByName(earliest.where("known_at is not null").select(hour_of("known_at"), F.lit(1).alias("repeated_ids")))
        counts = hourly_counts(quality_flags(batch)).unionByName(moved, allowMissingColumns=True).groupBy("hour").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ["records", *MONITOR_MEASURES]])
        if has_versions(spark, target):
            previous = latest_version(spark, target, batch_id)
            counts = previous.unionByName(counts).groupBy("hour").agg(
                F.sum("records").cast("bigint").alias("records"),
                *[F.sum(c).cast("bigint").alias(c) for c in MONITOR_MEASURES])
        write_version(counts, target, batch_id)
        log.apply(earliest.select("shipment_id", "first_loaded"), earliest.where("version is not null"), tag=str(batch_id))
        earliest.unpersist()
        batch.unpersist()

    writer = read_shipment_stream(spark, source, files_per_trigger).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
