"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` aggregate keeps a value-to-count map of the whole column in a single buffer, which does not
scale to billions of distinct values. `exact_quantile` counts the values in equal-width bins instead, keeps the bin that
holds the wanted rank, and bins again between the smallest and the largest value seen in there, until one value is left.
Each pass narrows the range by the number of bins, so a few distributed aggregations give the answer for any number of
rows, and the Spark driver only sees one row per bin.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTOGRAM_BINS = 4096


def exact_quantile(df: DataFrame, column: str, p: float) -> float | None:
    """Linear-interpolated quantile p of the values (position p*(n-1)); NULL and NaN are left out, infinities count.

    Returns None if no value is left. Triggers Spark jobs; the result is a plain float to be used as a literal in later
    plans. The single value column is persisted (memory, then disk) while its passes run, so the plan that produces it
    runs once.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    infinity = F.lit(math.inf)
    finite = values.where((F.col("v") < infinity) & (F.col("v") > -infinity))
    try:
        n, lowest, highest = values.agg(F.count("*"), F.count_if(F.col("v") == -infinity), F.count_if(F.col("v") == infinity)).first()
        if not n:
            return None
        place = p * (n - 1)
        first = math.floor(place)
        ranks = [first, min(first + 1, n - 1)]
        inside = [r - lowest for r in ranks if lowest <= r < n - highest]
        found = []
        if inside:
            found = _neighbours(finite, inside[0], inside[-1], *finite.agg(F.min("v"), F.max("v")).first())[:len(inside)]
        below, above = [-math.inf] * sum(r < lowest for r in ranks) + [*found] + [math.inf] * sum(r >= n - highest for r in ranks)
        return below if below == above or place == first else below + (place - first) * (above - below)
    finally:
        values.unpersist()


def _neighbours(values: DataFrame, first: int, second: int, low: float, high: float) -> tuple[float, float]:
    """The values at two 0-based ranks that are equal or follow each other."""
    before = 0  # values under `low`
    while low < high:
        # Halves, since the distance of two doubles may be too large for one.
        width = (high / 2 - low / 2) / HISTOGRAM_BINS
        number = F.least(F.floor((F.col("v") / 2 - F.lit(low / 2)) / F.lit(width)), F.lit(HISTOGRAM_BINS - 1)) if width else (F.col("v") > low).cast("int")
        bins = values.where(F.col("v").between(low, high)).groupBy(number.alias("bin")) \
            .agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        below = None
        for found in sorted(bins, key=lambda row: row["bin"]):
            if below is not None:  # the ranks fall into neighbouring bins
                return below, found["low"]
            if first < before + found["n"]:
                if second >= before + found["n"]:
                    below = found["high"]
                    continue
                low, high = found["low"], found["high"]
                break
            before += found["n"]
    return low, low
