"""Every received version of each shipment record, with the time it was valid.

The stored history is a plain set of distinct records; versions and periods follow from it when it is read. So the order in
which records arrive, and how often, makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.operators.cleaning import RAW_COLUMNS
from freightlens.sources.feeds import read_stored_or_empty
from freightlens.sources.schemas import SHIPMENTS


def extend_history(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Append the records that the history at `path` does not hold yet; those without a shipment_id are left out.

    Only stored records of the same loading times are read, which are few as the history grows in time order. A load that
    stopped halfway is completed by repeating it.
    """
    new = records.select(*RAW_COLUMNS).where("shipment_id is not null").distinct().persist()
    first, last = new.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first is not None:
        stored = read_stored_or_empty(spark, path, SHIPMENTS).select(*RAW_COLUMNS)
        known = stored.where(F.col("loaded_at").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
        new.subtract(known).sortWithinPartitions("loaded_at").write.mode("append").parquet(path)
    new.unpersist()


def revisions(records: DataFrame) -> DataFrame:
    """The distinct records with version_number, valid_to, is_current and conflicting.

    A record is valid from its loaded_at until the id's next one. Differing records of one id and loading time share their
    version and are marked as conflicting.
    """
    by_id = Window.partitionBy("shipment_id").orderBy("loaded_at")
    load = Window.partitionBy("shipment_id", "loaded_at")
    following = F.lead("loaded_at").over(by_id)
    # Dealt out by id, equal records meet as well: the records move only once.
    rows = records.select(*RAW_COLUMNS).repartition("shipment_id").distinct().withColumn("version_number", F.dense_rank().over(by_id)).withColumn("following", following)
    # Of the records that share a loading time, one is followed by the next.
    rows = rows.withColumn("valid_to", F.max(F.nullif("following", "loaded_at")).over(load)).withColumn("conflicting", F.count(F.lit(1)).over(load) > 1)
    return rows.select(*RAW_COLUMNS, "version_number", "valid_to", F.col("valid_to").isNull().alias("is_current"), "conflicting")


SHIPMENT_REVISION_HISTORY_SQL = f"""
WITH records AS (SELECT DISTINCT {", ".join(RAW_COLUMNS)} FROM shipments WHERE shipment_id IS NOT NULL),
loads AS (
  SELECT shipment_id, loaded_at, count(*) > 1 AS conflicting, CAST(row_number() OVER (PARTITION BY shipment_id ORDER BY loaded_at) AS INTEGER) AS version_number,
    lead(loaded_at) OVER (PARTITION BY shipment_id ORDER BY loaded_at) AS valid_to
  FROM records GROUP BY shipment_id, loaded_at)
SELECT {", ".join(f"r.{c}" for c in RAW_COLUMNS)}, version_number, valid_to, valid_to IS NULL AS is_current, conflicting
FROM records r JOIN loads l ON l.shipment_id = r.shipment_id AND l.loaded_at = r.loaded_at"""
