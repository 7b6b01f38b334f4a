"""CSV feeds: awkward text comes back unchanged, files may be split, and the transform stage runs on them."""

from __future__ import annotations

import csv
import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from freightlens.plans import stages
from freightlens.sources import FEED_NAMES, FEED_SCHEMAS, MissingFeedsError, read_feeds, write_tables
from freightlens.sources.feeds import feed_path, read_csv, write_csv

# Made-up names that are hard to write as CSV.
TEXTS = ['x "q"', '"', '""', "a,b", "back\\slash", "\\", '\\"', "two\nlines", "cr\r\nlf", " blanks ", "\ttab", "'", "#1", "é ü", "NULL", "null", "nan", "-", 'end"', ',"', "x" * 50_000]


def test_texts_survive_writing_and_reading(spark):
    rows = [(str(i), t, None, i, i / 7, -0.0) for i, t in enumerate(TEXTS)] + [("e", "", " ", None, None, 1e-300), ("e", None, "NaN", 2**31 - 1, 1e300, 0.1 + 0.2)]
    frame = spark.createDataFrame(rows, FEED_SCHEMAS["suppliers"])
    path = tempfile.mkdtemp(prefix="csv-") + "/suppliers.csv"
    write_csv(frame.repartition(3), path)
    missing = lambda v: None if v in ("", "NaN") else v
    assert sorted(map(tuple, read_csv(spark, path, frame.schema).collect()), key=str) == sorted((tuple(map(missing, r)) for r in rows), key=str)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_files_of_other_tools(spark, end):
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    for part in (TEXTS[:9], TEXTS[9:]):
        with open(folder / f"{len(part)}.csv", "w", newline="", encoding="utf-8") as file:
            out = csv.writer(file, lineterminator=end)
            out.writerow(FEED_SCHEMAS["suppliers"].names)
            out.writerows([["s", t, "", "12.0", "NaN", "0.5"] for t in part])
    got = read_csv(spark, str(folder), FEED_SCHEMAS["suppliers"]).collect()
    assert sorted(r.supplier_name for r in got) == sorted(t if end == "\n" else t.replace("\r\n", "\n") for t in TEXTS)
    assert {tuple(r)[2:] for r in got} == {(None, 12, None, 0.5)}


def test_wrong_header_is_an_error(spark):
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    (folder / "a.csv").write_text("warehouse_region,warehouse_id,capacity_units,labor_shift_count\nNorth,W1,1,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(folder), FEED_SCHEMAS["warehouses"]).collect()


def test_microseconds_and_dates(spark):
    schema = "d date, t timestamp_ntz, i int"
    rows = [(dt.date(2024, 2, 29), dt.datetime(2024, 1, 2, 3, 4, 5, 678901), 1), (None, dt.datetime(2025, 12, 31), None)]
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    frame = spark.createDataFrame(rows, schema)
    write_csv(frame, path)
    assert set(map(tuple, read_csv(spark, path, frame.schema).collect())) == set(rows)


def test_ingest_names_all_missing_feeds_and_replaces_tables(spark, data_root):
    feeds = read_feeds(spark, f"{data_root}/odd")
    source, target = tempfile.mkdtemp(prefix="csv-feeds-"), tempfile.mkdtemp(prefix="typed-")
    for name in FEED_NAMES[:-2]:
        write_csv(feeds[name].repartition(2), feed_path(source, name, "csv"))
    with pytest.raises(MissingFeedsError) as info:
        stages.ingest_csv_feeds(spark, source, target)
    assert info.value.missing == list(FEED_NAMES[-2:]) and not list(Path(target).iterdir())
    for name in FEED_NAMES[-2:]:
        write_csv(feeds[name], feed_path(source, name, "csv"))
    for _ in range(2):
        profile = stages.ingest_csv_feeds(spark, source, target)
    assert profile.count() == sum(len(s) for s in FEED_SCHEMAS.values())
    for name, frame in read_feeds(spark, target).items():
        assert frame.schema == FEED_SCHEMAS[name]
        want = feeds[name].select(*[F.when(~F.col(f.name).isin("", "NaN"), F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else f.name for f in frame.schema])
        assert frame.exceptAll(want).count() == 0 and want.exceptAll(frame).count() == 0


def test_transform_stage_runs_on_csv_feeds(spark, data_root):
    feeds = read_feeds(spark, f"{data_root}/sf0.001")
    source = tempfile.mkdtemp(prefix="csv-feeds-")
    for name, frame in feeds.items():
        write_csv(frame, feed_path(source, name, "csv"))
    counts = [{r.table_name: r.row_count for r in stages.run_transform_stage(spark, base, stages.Store(tempfile.mkdtemp(prefix="store-")), fmt=fmt).collect()}
              for base, fmt in ((source, "csv"), (f"{data_root}/sf0.001", "parquet"))]
    assert counts[0] == counts[1]


def test_missing_costs_leave_other_costs_alone(spark, data_root):
    """A cost of NaN is a missing one: other shipments keep their cost and outlier flag."""
    from freightlens.plans import jobs
    feeds = read_feeds(spark, f"{data_root}/sf0.001")
    ids = [r[0] for r in jobs.clean_shipments(spark, f"{data_root}/sf0.001").where("shipping_cost_outlier_flag = 0").select("shipment_id").orderBy("shipment_id").limit(2).collect()]
    results = []
    for cost in ("NaN", None):
        folder = tempfile.mkdtemp(prefix="feeds-")
        changed = feeds["shipments"].withColumn("shipping_cost", F.when(F.col("shipment_id") == ids[0], F.lit(cost).cast("double")).otherwise(F.col("shipping_cost")))
        write_tables({f"{n}.parquet": changed if n == "shipments" else f for n, f in feeds.items()}, folder)
        results.append((sorted(map(str, jobs.clean_shipments(spark, folder).collect())), sorted(map(str, jobs.data_quality_report(spark, folder).collect()))))
    assert results[0] == results[1]
    assert len({line for line in results[0][0] if "shipping_cost_outlier_flag=1" in line}) < 20
