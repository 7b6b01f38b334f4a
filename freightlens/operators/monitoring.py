"""Watching the late-delivery model: alert thresholds per priority level, and drift of its input features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.ranking import running_totals
from freightlens.operators.risk import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES

#: Without late validation rows there is nothing to choose a threshold by.
DEFAULT_THRESHOLD = 0.5
#: Shares below this count as this much, so that a bin empty in one group doesn't make the index infinite.
LEAST_SHARE = 0.0001


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def alert_thresholds(scored: DataFrame, target_recall: float = 0.8) -> DataFrame:
    """Per priority level, the highest score at which alerts catch `target_recall` of the late validation shipments, and what
    it catches there and on test shipments.

    `scored` has split, priority_level, the late flag and late_probability. A NULL level is a level of its own.
    """
    late = F.col(LABEL) == 1
    counts = scored.where("split = 'validation'").groupBy("priority_level", "late_probability").agg(F.count_if(late).alias("late"))
    total = counts.groupBy("priority_level").agg(F.sum("late").alias("total"))
    caught = running_totals(counts, ["priority_level"], [F.desc("late_probability")], ["late"]).alias("c") \
        .join(total.alias("t"), F.col("c.priority_level").eqNullSafe(F.col("t.priority_level")))
    chosen = caught.where("total > 0").where(F.col("late_upto") / F.col("total") >= target_recall) \
        .groupBy(F.col("c.priority_level").alias("level")).agg(F.max("late_probability").alias("found"))
    rows = scored.join(F.broadcast(chosen), F.col("priority_level").eqNullSafe(F.col("level")), "left") \
        .withColumn("threshold", F.coalesce("found", F.lit(DEFAULT_THRESHOLD)))
    alert = F.col("late_probability") >= F.col("threshold")
    parts = {f"{split}_{name}": F.count_if((F.col("split") == split) & condition) for split in ("validation", "test")
             for name, condition in (("rows", F.lit(True)), ("late", late), ("alerts", alert), ("caught", alert & late))}
    c = F.col
    return rows.groupBy("priority_level", "threshold").agg(*[value.alias(name) for name, value in parts.items()]).select(
        "priority_level", "threshold",
        "validation_rows", _ratio(c("validation_caught"), c("validation_late")).alias("validation_recall"), _ratio(c("validation_caught"), c("validation_alerts")).alias("validation_precision"),
        "test_rows", "test_alerts", _ratio(c("test_caught"), c("test_late")).alias("test_recall"), _ratio(c("test_caught"), c("test_alerts")).alias("test_precision"))


def deciles(rows: DataFrame, features: list[str]) -> dict[str, list[float]]:
    """The distinct deciles of each numeric column: the smallest values with at least j/10 of all non-NULL ones at or below.

    All columns share the passes: their values are counted first, then added up in order.
    """
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("v")) \
        .where("v.value is not null").groupBy("v.feature", "v.value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(values, ["feature"], [F.col("value")], ["n"])
    totals = ranked.groupBy("feature").agg(F.max("n_upto").alias("total"))
    # A value is a decile if the rows up to it reach more whole tenths, 9 at most, than those before it.
    tenths = lambda rows: F.least(F.call_function("div", rows * 10, F.col("total")), F.lit(9))
    new = tenths(F.col("n_upto")) > tenths(F.col("n_upto") - F.col("n"))
    found = ranked.join(F.broadcast(totals), "feature").where(new).select("feature", "value").collect()
    return {f: sorted(r.value for r in found if r.feature == f) for f in features}


def feature_drift(frame: DataFrame) -> DataFrame:
    """(feature, order_month, row_count, null_share, psi) of the model frame's validation and test months.

    psi is the population stability index against the training rows, over deciles of numeric and single values of categorical
    features, NULL being a bin of its own. It is NULL without training rows. `frame` has a column `split`.
    """
    train = frame.where("split = 'train'")
    edges = deciles(train, NUMERIC_FEATURES)

    def bin_of(f: str) -> Column:
        if f in CATEGORICAL_FEATURES:
            return F.concat(F.lit("="), f)
        below = sum((F.when(F.col(f) > edge, 1).otherwise(0) for edge in edges[f]), F.lit(0))
        return F.when(F.col(f).isNotNull(), below.cast("string"))

    cells = F.array(*[F.struct(F.lit(f).alias("feature"), bin_of(f).alias("bin")) for f in NUMERIC_FEATURES + CATEGORICAL_FEATURES])
    period = F.when(F.col("split") != "train", F.col("order_month"))
    counts = frame.select(period.alias("order_month"), F.explode(cells).alias("c")).groupBy("c.feature", "order_month", F.coalesce("c.bin", F.lit("NULL")).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("n")).persist()
    months = counts.where("order_month is not null").groupBy("feature", "order_month").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("bin") == "NULL", F.col("n"))), F.lit(0)).alias("nulls"))
    trained = counts.where("order_month is null")
    total = trained.groupBy("feature").agg(F.sum("n").alias("train_rows"))
    # Each month against all bins that it or the training rows have.
    bins = months.select("feature", "order_month").join(trained.select("feature", "bin", F.col("n").alias("t")), "feature")
    both = counts.where("order_month is not null").join(bins, ["feature", "order_month", "bin"], "full")
    share = lambda n, rows: F.greatest(F.coalesce(n, F.lit(0)) / F.col(rows), F.lit(LEAST_SHARE))
    p, t = share("n", "row_count"), share("t", "train_rows")
    return both.join(months, ["feature", "order_month"]).join(total, "feature", "left") \
        .groupBy("feature", "order_month").agg(F.first("row_count").alias("row_count"), (F.first("nulls") / F.first("row_count")).alias("null_share"),
                                               F.sum(F.when(F.col("train_rows").isNotNull(), (p - t) * F.log(p / t))).alias("psi"))
