"""Running totals and row numbers in a global score order, without one-task windows.

A window with an ORDER BY and no PARTITION BY moves every row into a single
task. `descending_prefix` instead cuts the score range into buckets at
approximate quantiles (so each bucket holds about the same number of rows,
whatever the score distribution), totals each bucket, takes running totals
over the bucket rows (at most `buckets` of them) and finishes with a window
partitioned by bucket. Equal scores always share a bucket, so results are
exact; it is meant for rows with distinct scores (one row per score value).
`global_row_number` numbers rows that may share a score through a global sort.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.session import ensure_work_dir

DEFAULT_BUCKETS = 1024


def quantile_splits(df: DataFrame, score: str, buckets: int) -> list[float]:
    """Strictly increasing bucket edges from approximate quantiles of the score."""
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(score).cast("double"), probs, 10 * buckets).alias("q")).first()
    inner = sorted({float(v) for v in (row["q"] or []) if v is not None})
    return [float("-inf"), *(inner or [0.0]), float("inf")]


def descending_prefix(df: DataFrame, score: str, sums: dict[str, Column], order_within: list[Column] | None = None,
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``<name>_before`` columns: the total of each expression over the rows that
    come earlier in the order (score descending, then `order_within`).

    The score must be non-NULL. Rows tied on the full order get running totals
    in an arbitrary but consistent order; pass a unique tie-break to avoid that.
    """
    order_within = order_within or []
    splits = quantile_splits(df, score, buckets)
    staged = df.withColumn("_score", F.col(score).cast("double")).select("*", *[e.alias(f"_v_{k}") for k, e in sums.items()])
    bucketed = Bucketizer(splits=splits, inputCol="_score", outputCol="_bucket").transform(staged)
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums])
    # One row per bucket: the ordered window below runs over `buckets` rows at most.
    higher = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_t_{k}").over(higher), F.lit(0)).alias(f"_o_{k}")
                                         for k in sums])
    within = Window.partitionBy("_bucket").orderBy(F.col("_score").desc(), *order_within) \
        .rowsBetween(Window.unboundedPreceding, -1)
    joined = bucketed.join(F.broadcast(offsets), "_bucket")
    out = joined.select("*", *[(F.col(f"_o_{k}") + F.coalesce(F.sum(f"_v_{k}").over(within), F.lit(0)))
                               .alias(f"{k}_before") for k in sums])
    return out.drop("_score", "_bucket", *[f"_v_{k}" for k in sums], *[f"_o_{k}" for k in sums])


def global_row_number(df: DataFrame, score: str, tie_break: list[Column], name: str = "row_number") -> DataFrame:
    """1-based position in the order (score descending, then `tie_break`).

    A global sort range-partitions on the whole order key, sampled, so rows
    sharing one score are spread over partitions by their tie-break. The sorted
    rows are checkpointed to the shared folder (each row keeps its partition and
    its place in it, also if an executor is lost), partition sizes are totalled
    into offsets (one row per partition), and each row's position is its
    partition's offset plus its place within the partition.
    """
    ensure_work_dir(df.sparkSession)
    ordered = df.orderBy(F.col(score).desc_nulls_last(), *tie_break)
    marked = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    sizes = marked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # monotonically_increasing_id holds the partition index above bit 33 and the row's
    # place in the partition below it.
    place = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (marked.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + place + F.lit(1)).cast("int"))
            .drop("_pid", "_mid", "_offset"))


def running_totals(rows: DataFrame, groups: list[str], order: list[Column], sums: list[str]) -> DataFrame:
    """Add ``<name>_upto`` columns: the total of each column over the rows of the same group up to this one in `order`.

    A global sort cuts the rows into ranges, so a group of any size spreads over many tasks. Each range's totals, a row per
    range and group in it, tell what comes before it. Rows must differ in group and order; NULL is a group like any other.
    """
    ensure_work_dir(rows.sparkSession)
    group = F.struct(*groups) if groups else F.lit(1)
    ranged = rows.withColumn("_group", group).orderBy("_group", *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    totals = ranged.groupBy("_part", "_group").agg(*[F.sum(s).alias(f"_{s}") for s in sums])
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", "_group", *[F.coalesce(F.sum(f"_{s}").over(earlier), F.lit(0)).alias(f"_{s}") for s in sums])
    within = Window.partitionBy("_part", "_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(offsets, ["_part", "_group"]) \
        .select(*rows.columns, *[(F.col(f"_{s}") + F.sum(s).over(within)).alias(f"{s}_upto") for s in sums])
