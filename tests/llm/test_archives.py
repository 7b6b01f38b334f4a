"""Pages written to WARC archives come back whole."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from freightlens.llm import queries, warc


def test_pages_come_back_as_captures(spark, tmp_path):
    big, other = "<p>ä\r\n\r\nWARC/1.1\r\nContent-Length: 5</p>" * 20, "x" * 99
    pages = [(5, "http://a/1", big), (3, "http://a/2 b", big), (9, None, big), (1, "http://a/3", other), (2, "http://a/4", other), (4, "u", None), (6, "u", "")]
    frame = spark.createDataFrame([(*p, "x") for p in pages + [(9, None, big)]], "page_id long, url string, html string, digest string")
    warc.write_captures(frame, str(tmp_path / "all"), records_per_file=4)
    found = warc.assemble(warc.read_records(spark, str(tmp_path / "all"))).withColumn("page_id", warc.page_of(F.col("metadata"))).collect()
    by_page = {r.page_id: r for r in found}
    assert len(found) == len(pages)
    for page, url, html in pages:
        r, data = by_page[page], (html or "").encode()
        assert (bytes(r.payload), r.payload_bytes, r.payload_digest) == (data, len(data), hashlib.sha256(data).hexdigest())
        assert r.type == ("revisit" if page in (5, 9) else "response") and r.uri == (url and url.replace(" ", "%20"))
        assert r.refers_to == (by_page[3].record_id if page in (5, 9) else None)
        assert r.request.type == "request" and len(r.metadata) == 1


def test_no_pages(spark, tmp_path):
    warc.write_captures(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.assemble(warc.read_records(spark, str(tmp_path / "none"))).count() == 0


def test_damaged_archives_are_reported():
    with pytest.raises(ValueError, match="not the start"):
        list(warc.parse(b"<html>"))
    with pytest.raises(ValueError, match="ends before"):
        list(warc.parse(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nabc"))


def test_query_names_the_page_referred_to(spark, tmp_path):
    pages = [(1, "u", "a" * 100), (2, "u", "b" * 100), (3, "u", "a" * 100), (4, "u", "short"), (5, "u", "short")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    assert found == {1: ("response", None, 100), 2: ("response", None, 100), 3: ("revisit", 1, 100), 4: ("response", None, 5), 5: ("response", None, 5)}
