"""Column expressions used across the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. NULL handling is explicit: Spark's ``greatest``/``least`` skip
NULL operands, while the jobs want a NULL input to give a NULL result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approved values of the shipment domain columns.
TRANSPORT_MODES = ["Truck", "Rail", "Air", "Ocean"]
PRIORITY_LEVELS = ["Standard", "Expedited", "Critical"]
SHIPMENT_STATUSES = ["Delivered Late", "Delivered On Time", "Backordered"]

# Delay cost multiplier by priority level: the premium on top of the base cost.
PRIORITY_DELAY_MULTIPLIER = {"Standard": 0.0, "Expedited": 0.4, "Critical": 0.9}

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Strict ``YYYY-MM-DD`` text to DATE; any other text (or an impossible day) is NULL."""
    c = col_(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round a double half-to-even on its binary value (``rint(x * 10^d) / 10^d``)."""
    scale = float(10 ** digits)
    c = col_(c)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL stays NULL."""
    c = col_(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def at_least(c: str | Column, lo: float) -> Column:
    """max(c, lo) with NULL staying NULL."""
    c = col_(c)
    return F.when(c.isNotNull(), F.greatest(c, F.lit(lo)))


def at_most(c: str | Column, hi: str | float | Column) -> Column:
    """min(c, hi) with NULL staying NULL."""
    c = col_(c)
    hi = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(c.isNotNull(), F.least(c, hi))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI mode would raise on 0)."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is NULL."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def count_if(cond: Column) -> Column:
    """Rows where the condition is true (NULL not counted), as BIGINT."""
    return F.count_if(cond)


def fraction(cond: Column) -> Column:
    """Share of rows where the condition holds (NULL counts as false)."""
    return F.avg(flag(cond).cast("double"))


def scalar(one_row: DataFrame, column: str) -> Column:
    """A column of a one-row aggregate as a scalar subquery: computed once and used
    as a value in another plan, without joining the two."""
    return one_row.select(column).scalar()


def scalar_row(one_row: DataFrame) -> Column:
    """All columns of a one-row aggregate as one struct-valued scalar subquery; take
    fields with ``[name]``. Repeated uses of the returned column share one evaluation."""
    return one_row.select(F.struct(*one_row.columns)).scalar()


def combine_rows(*one_row_frames: DataFrame) -> DataFrame:
    """Side by side columns of one-row aggregates (distinct column names) as one row.

    The frames are stacked, each filling only its own columns, and one global
    aggregation keeps the single value of every column: one plan, no join.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), one_row_frames)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def week_start(d: str | Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(col_(d), "week")
