"""Benchmark texts that leaked into training documents, found by their word n-grams, in DataFrame functions only.

The windows of ten words of all benchmark items form a hash set, which is broadcast while it is small. Each document is cut
into the same windows. One whose hash is in the set is a candidate, and counts if a second hash of its words agrees as well:
with 128 bits in all, words that differ don't pass. So texts are only scanned and never shuffled. What the windows cover can
be cut from the documents, or these dropped.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.session import ensure_work_dir

#: Words are runs of letters, digits and whatever lies outside ASCII.
WORD, GAP = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: With more distinct windows and item ids than this, some 100 MB in memory, the documents' windows are shuffled instead.
MOST_BROADCAST = 1_000_000
SPANS = "array<struct<at:int,end:int>>"


def word_hashes(text: Column) -> Column:
    """A hash of each word of a text, A-Z lower-cased; none for NULL."""
    words = F.filter(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), GAP), lambda w: w != "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<long>"))


def windows(hashes: Column, size: int) -> Column:
    """Two hashes (hash, check) of each run of `size` words, from the words' hashes."""
    def runs(parts: Column, steps: list[int]) -> Column:
        def both(h: Column, i: Column) -> Column:
            rest = [F.get(parts, i + s) for s in steps]
            return F.struct(F.xxhash64(h, *rest).alias("hash"), F.xxhash64(F.lit(size), *rest[::-1], h).alias("check"))
        return F.transform(parts, both)

    if size <= 3:
        found = runs(hashes, list(range(1, size)))
    else:  # from hashes of three words each, the last of which may overlap the one before it
        threes = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
        found = F.transform(F.array(threes), lambda t: runs(t, [*range(3, size - 3, 3), size - 3]))[0]
    return F.slice(found, F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(0)))


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """(hash, check, size, items) of each distinct window; an item of fewer than `size` words is one window."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), word_hashes(F.col(text)).alias("words")).where("size(words) > 0")
    own = F.least(F.size("words"), F.lit(size))
    found = reduce(lambda rest, n: F.when(own == n, windows(F.col("words"), n)).otherwise(rest), range(1, size), windows(F.col("words"), size))
    return items.select("item", own.alias("size"), F.inline(found)).groupBy("hash", "check", "size").agg(F.array_sort(F.collect_set("item")).alias("items"))


def covered(spans: Column) -> Column:
    """Disjoint spans (at, end) of the words that spans (at, size), sorted by place, cover together."""
    def step(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        grown = F.struct(last["at"].alias("at"), F.greatest(last["end"], s["at"] + s["size"]).alias("end"))
        return F.when(last["end"] >= s["at"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(grown))) \
            .otherwise(F.concat(done, F.array(F.struct(s["at"].alias("at"), (s["at"] + s["size"]).alias("end")))))
    return F.aggregate(spans, F.array().cast(SPANS), step)


def leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str, text: str, item_id: str, item_text: str, size: int) -> DataFrame:
    """(found_in, found_text, spans, items) of each distinct document with leaked words; found_text is a hash of its text."""
    spark, path = docs.sparkSession, f"{ensure_work_dir(docs.sparkSession)}/benchmark-windows-{uuid4()}"
    benchmark_windows(benchmark, item_id, item_text, size).write.parquet(path)
    known = spark.read.parquet(path)
    rows, sizes = known.agg(F.sum(1 + F.size("items")), F.array_sort(F.collect_set("size"))).first()
    if (rows or 0) <= MOST_BROADCAST:
        known = F.broadcast(known)
    texts = docs.select(F.col(doc_id).alias("found_in"), F.xxhash64(text).alias("found_text"), word_hashes(F.col(text)).alias("words"))
    # One array of windows for each size that occurs, mostly a single one.
    cut = F.transform(F.array("words"), lambda h: F.array(*[F.struct(F.lit(n).alias("size"), windows(h, n).alias("windows")) for n in sizes or [size]]))[0]
    spots = texts.select("found_in", "found_text", F.inline(cut)).select("found_in", "found_text", "size", F.posexplode("windows").alias("at", "w"))
    hits = spots.select("found_in", "found_text", "size", "at", "w.hash", "w.check").join(known, ["hash", "check", "size"])
    return hits.groupBy("found_in", "found_text").agg(F.array_sort(F.collect_set(F.struct("at", "size"))).alias("places"), F.collect_set("items").alias("items")) \
        .select("found_in", "found_text", covered(F.col("places")).alias("spans"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def with_leaks(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Rows with (doc_id, text_hash) and what was found in them, NULL if nothing."""
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_in")) & (F.col("text_hash") == F.col("found_text")), "left")


def word_count(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["at"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
               size: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, spans, items) of every document.

    spans: disjoint stretches (at, end) of words that lie in a window of `size` words of a benchmark item, or in a whole item
    of fewer words; n_hit: how many words these are. items: the ids, as sorted strings, of the items with such windows. A NULL
    text has no words. Repeated rows stay, each with its own result; an item without an id counts, but is not listed.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return with_leaks(rows, leaks(docs, benchmark, doc_id, text, item_id, item_text, size)).select(
        "doc_id", "n_words", F.coalesce(word_count(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array().cast(SPANS)).alias("spans"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_words(text: Column, spans: Column) -> Column:
    """A text without the given stretches (at, end) of words and the gaps that follow them."""
    def rest(pieces: Column) -> Column:
        begin = lambda i: F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        between = F.transform(spans, lambda s, i: F.slice(pieces, begin(i) + 1, s["at"] - begin(i)))
        return F.array_join(F.concat(F.flatten(between), F.slice(pieces, begin(F.size(spans)) + 1, F.size(pieces))), "")
    pieces = F.regexp_extract_all(text, F.lit(f"({WORD}(?:{GAP})?)"))
    return F.concat(F.coalesce(F.regexp_substr(text, F.lit(f"^{GAP}")), F.lit("")), F.transform(F.array(pieces), rest)[0])


def remove_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
                 size: int = 10, whole_documents: bool = False) -> DataFrame:
    """`docs` without the words that `find_leaks` reports, or without the documents that hold any.

    A document of which no word stays goes too. All others keep their text and columns as they are.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_hash"))
    found = with_leaks(rows, leaks(docs, benchmark, doc_id, text, item_id, item_text, size))
    if whole_documents:
        return found.where("spans is null").select("row.*")
    old = F.col("row")[text]
    left = found.where(F.col("spans").isNull() | (word_count(F.col("spans")) < F.regexp_count(old, F.lit(WORD))))
    new = F.when(F.col("spans").isNull(), old).otherwise(without_words(old, F.col("spans")))
    return left.select(*[(new if c == text else F.col("row")[c]).alias(c) for c in docs.columns])
