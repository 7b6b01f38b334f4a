"""WARC archives: writing captures, reading records back, and assembling each capture's transaction.

A capture is stored as several records: the request, the response (or a revisit that refers to an earlier response of
equal content) and metadata. They name each other in ``WARC-Concurrent-To``; joining on those identifiers gives one
nested row per capture. Spark writes and reads the files, so they may lie in any store that it reaches.
"""

from __future__ import annotations

import hashlib
import io
import gzip
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
#: Shorter payloads are stored again instead of being referred to.
LEAST_REVISIT_BYTES = 100
RECORD = ("record_id string, type string, concurrent_to array<string>, refers_to string, uri string, date string, "
          "fields string, payload_bytes long, payload_digest string, payload binary")


def record_id(kind: str, *key: Column) -> Column:
    """A ``urn:uuid`` that follows from the capture, so that a task run again writes the same identifiers."""
    digest = F.md5(F.concat_ws("|", F.lit(kind), *[F.coalesce(k.cast("string"), F.lit("-")) for k in key]))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def record(kind: Column | str, rid: Column, headers: dict[str, Column], block: Column, content_type: Column | str) -> Column:
    """One record without its last line end, which the writer adds. Headers that are NULL are left out."""
    text = lambda x: F.lit(x) if isinstance(x, str) else x
    named = {"WARC-Type": text(kind), "WARC-Record-ID": rid, **headers, "Content-Type": text(content_type),
             "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named.items()]
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines), F.lit(2 * END), block, F.lit(END))


def write_captures(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   records_per_file: int = 10_000) -> None:
    """Write a request, a response or revisit, and a metadata record for every page to gzipped archives under `path`.

    Of pages with equal content of at least `LEAST_REVISIT_BYTES` bytes, the one with the smallest page_id is the
    response and the others are revisits of it. NULL content counts as empty. Rows equal in page_id and content are one
    capture.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.regexp_replace(F.col(url), r"\s", "%20").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html")).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    seen = rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    first = seen.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last")
    again = seen.join(first, "digest").where("page_id <> first").distinct()
    known = rows.join(again, ["page_id", "digest"], "left")

    date = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    key, revisit = (F.col("page_id"), F.col("digest")), F.col("first").isNotNull()
    own, body = record_id("response", *key), F.when(revisit, F.lit("")).otherwise(F.col("html"))
    common = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    request = record("request", record_id("request", *key), {**common, "WARC-Concurrent-To": own},
                     F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{2 * END}")), "application/http; msgtype=request")
    response = record(F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")), own, {
        **common, "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "WARC-Refers-To": F.when(revisit, record_id("response", F.col("first"), F.col("digest"))),
        "WARC-Profile": F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))},
        F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{2 * END}"), body), "application/http; msgtype=response")
    metadata = record("metadata", record_id("metadata", *key), {**common, "WARC-Concurrent-To": own},
                      F.concat(F.lit("page_id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(END)), "application/warc-fields")
    known.select(F.explode(F.array(request, response, metadata)).alias("value")).write \
        .option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def parse(content: bytes) -> Iterator[dict]:
    """Records of one archive, gzipped or not, read by their declared lengths."""
    file = io.BytesIO(content)
    file = io.BufferedReader(gzip.GzipFile(fileobj=file)) if content[:2] == b"\x1f\x8b" else file
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
            continue
        headers: dict[str, list[str]] = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        size = int(headers["content-length"][0])
        block = file.read(size)
        if len(block) < size:
            raise ValueError("a WARC record ends before its declared length")
        one = lambda name: headers.get(name, [None])[0]
        http = (one("content-type") or "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if http else block
        kind = one("warc-type")
        yield {"record_id": one("warc-record-id"), "type": kind, "concurrent_to": headers.get("warc-concurrent-to", []),
               "refers_to": one("warc-refers-to"), "uri": one("warc-target-uri"), "date": one("warc-date"),
               "fields": block.decode("utf-8", "replace") if kind == "metadata" else None, "payload_bytes": len(payload),
               "payload_digest": hashlib.sha256(payload).hexdigest(), "payload": payload}


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under `path`, with its payload's size and SHA-256; `payloads` also gives the bytes."""
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()),
                        ("uri", pa.string()), ("date", pa.string()), ("fields", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for content in batch.column(0):
                for row in parse(content.as_py()):
                    size += row["payload_bytes"] if payloads else 1000
                    rows.append(row if payloads else row | {"payload": None})
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: the response, revisit or resource record's columns, `request` and `metadata` (an array).

    Records belong together if either names the other as concurrent. A revisit gets the size, digest and payload of
    the record it refers to, where that is among the records. A capture written twice under one identifier gives one
    row; requests and metadata without a response give none.
    """
    main = F.col("type").isin("response", "revisit", "resource")
    names = F.explode(F.array_union(F.array("record_id"), "concurrent_to")).alias("name")
    captures = records.where(main).dropDuplicates(["record_id"])
    others = records.where(~main).select(F.struct("record_id", "type", "uri", "date", "fields").alias("other"), names)
    joined = records.where(main).select(F.col("record_id").alias("capture"), names).distinct().join(others, "name") \
        .groupBy("capture").agg(F.min(F.when(F.col("other.type") == "request", F.col("other"))).alias("request"),
                                F.array_sort(F.collect_set(F.when(F.col("other.type") == "metadata", F.col("other")))).alias("metadata"))
    origin = captures.where("type <> 'revisit'").select(F.col("record_id").alias("origin"), *[F.col(c).alias(f"o_{c}") for c in
                                                        ("payload_bytes", "payload_digest", "payload")])
    # A response counts as its own origin: NULL keys would all meet in one task.
    full = captures.join(origin, F.coalesce("refers_to", "record_id") == F.col("origin"), "left").select(
        "record_id", "type", "refers_to", "uri", "date", *[F.coalesce(f"o_{c}", c).alias(c) for c in ("payload_bytes", "payload_digest", "payload")])
    return full.join(joined, full["record_id"] == joined["capture"], "left").drop("capture")


def page_of(metadata: Column) -> Column:
    """The page_id that `write_captures` noted in a capture's metadata."""
    return F.regexp_extract(metadata[0]["fields"], r"page_id: (-?\d+)", 1).try_cast("long")
