"""Reading the raw feeds and storing tables.

A feed directory holds one table per feed, ``<dir>/<name>.parquet`` or
``.csv``, each a file or a folder of files; CSV files have a header row. Every
feed is read with its declared schema, and NaN counts as missing. If feeds are
missing, the reader fails before anything is written and names all of them,
not only the first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from freightlens.sources.schemas import FEED_SCHEMAS

FEED_NAMES: tuple[str, ...] = tuple(FEED_SCHEMAS)


class MissingFeedsError(FileNotFoundError):
    """Raised when one or more raw feeds are absent; names all of them."""

    def __init__(self, missing: list[str], base: str):
        self.missing = missing
        super().__init__(f"missing raw feeds in {base}: {', '.join(missing)}")


def csv_options(io):
    """CSV as most tools write and read it: a header row, quotes doubled within quoted text, which may hold line breaks.
    Blanks around text are kept."""
    return (io.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def write_csv(frame: DataFrame, path: str) -> None:
    """Replace the CSV files at `path`. NULL is an empty field; timestamps keep their microseconds."""
    csv_options(frame.write.mode("overwrite")).option("emptyValue", "") \
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV files of one table with declared types, empty fields and NaN as NULL.

    Whole numbers may be written with a decimal point, as some tools do in columns with missing values. A header that
    does not name the declared columns in their order is an error. In files whose lines end in CR LF, such a break within
    text becomes LF. A file with quoted line breaks can't be cut, so large feeds should come as several files.
    """
    number = IntegerType()
    loaded = StructType([StructField(f.name, DoubleType() if f.dataType == number else f.dataType) for f in schema])
    rows = csv_options(spark.read.schema(loaded)).option("multiLine", True).option("enforceSchema", False).csv(path)

    def typed(field: StructField) -> Column:
        c = F.col(field.name)
        if field.dataType == StringType():
            c = F.when(~c.isin("", "NaN"), c)
        elif field.dataType == number:
            c = F.when(c == F.floor(c), c).try_cast(number)
        return c.alias(field.name)

    return without_nan(rows.select(*[typed(f) for f in schema]))


def without_nan(frame: DataFrame) -> DataFrame:
    """NaN as NULL in all columns of doubles: it stands for a missing figure, but would compare as the greatest."""
    return frame.select(*[F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name) if f.dataType == DoubleType() else F.col(f.name) for f in frame.schema])


def feed_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def _read_one(spark: SparkSession, base: str, name: str, fmt: str) -> DataFrame:
    path = feed_path(base, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, FEED_SCHEMAS[name])
    return without_nan(spark.read.schema(FEED_SCHEMAS[name]).format(fmt).load(path))


def read_feeds(spark: SparkSession, base: str, names: Iterable[str] = FEED_NAMES,
               fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read raw feeds with their declared schemas; fail naming every missing feed."""
    frames: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        try:
            frames[name] = _read_one(spark, base, name, fmt)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingFeedsError(missing, base)
    return frames


def write_tables(tables: dict[str, DataFrame], target: str, fmt: str = "parquet") -> None:
    """Store each table under ``target/<name>``, replacing an earlier run's version."""
    for name, frame in tables.items():
        if fmt == "csv":
            write_csv(frame, f"{target.rstrip('/')}/{name}")
        else:
            frame.write.mode("overwrite").format(fmt).save(f"{target.rstrip('/')}/{name}")


def read_stored(spark: SparkSession, target: str, names: Iterable[str],
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read tables stored by `write_tables`; fail naming every missing one."""
    frames: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        try:
            frames[name] = spark.read.format(fmt).load(f"{target.rstrip('/')}/{name}")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingFeedsError(missing, target)
    return frames


def read_stored_or_empty(spark: SparkSession, path: str, schema: StructType,
                         fmt: str = "parquet") -> DataFrame:
    """A stored table, or an empty one with the given schema when nothing is stored
    there yet (for reports that show whatever has been produced so far)."""
    try:
        if fmt == "csv":
            return read_csv(spark, path, schema)
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail with a clear message when a required input has no rows (one-row probe)."""
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")
    return df
