"""Feed reading: declared schemas, every missing feed named, empty fallbacks."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from freightlens.sources import (
    FEED_NAMES,
    FEED_SCHEMAS,
    MissingFeedsError,
    read_feeds,
    read_stored_or_empty,
    require_rows,
)


def test_missing_feeds_are_all_named(spark, sf001):
    empty = tempfile.mkdtemp(prefix="no-feeds-")
    with pytest.raises(MissingFeedsError) as info:
        read_feeds(spark, empty)
    assert info.value.missing == list(FEED_NAMES)


def test_feeds_read_with_declared_schemas(spark, sf001):
    feeds = read_feeds(spark, sf001)
    for name, df in feeds.items():
        assert df.schema == FEED_SCHEMAS[name]


def test_missing_stored_table_reads_empty(spark):
    df = read_stored_or_empty(spark, tempfile.mkdtemp(prefix="stored-") + "/absent", FEED_SCHEMAS["routes"])
    assert df.count() == 0 and df.schema == FEED_SCHEMAS["routes"]
    with pytest.raises(ValueError):
        require_rows(df, "routes")


def test_csv_feeds_round_trip(spark, sf001):
    from freightlens.sources import write_tables
    feeds = read_feeds(spark, sf001, ["routes", "shipments"])
    folder = tempfile.mkdtemp(prefix="csv-feeds-")
    write_tables(feeds, folder, fmt="csv")
    again = {name: spark.read.schema(FEED_SCHEMAS[name]).option("header", True)
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .csv(f"{folder}/{name}") for name in feeds}
    for name, df in feeds.items():
        assert again[name].schema == df.schema
        # An empty field is NULL in these files, so empty text comes back as NULL.
        expected = df.select(*[F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
                               if f.dataType.simpleString() == "string" else F.col(f.name) for f in df.schema])
        assert again[name].exceptAll(expected).count() == 0 and expected.exceptAll(again[name]).count() == 0
