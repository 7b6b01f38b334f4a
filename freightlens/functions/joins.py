"""Joins of the shipment fact with its reference tables.

Reference tables are small today but products and customers grow with the
business. `dimension_join` broadcasts the reference side only when the
optimizer's size estimate for it (after column pruning) is under a limit;
above it the join stays a shuffle join, where adaptive execution can still
switch to a broadcast from runtime sizes and split skewed keys (one customer
may hold a large share of all shipments).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_size(df: DataFrame) -> int | None:
    """Optimizer size estimate of a DataFrame in bytes, or None if unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def dimension_join(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left",
                   limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Join a reference table, broadcasting it only behind a size check."""
    size = estimated_size(dim)
    if size is not None and size <= limit_bytes:
        dim = F.broadcast(dim)
    return fact.join(dim, on=on, how=how)

