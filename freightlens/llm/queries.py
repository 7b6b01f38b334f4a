"""The corpus operators applied to the standard tables of a folder: each function takes (spark, folder)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import embeddings, language, leaks, lengths, licences, mixing, packing, passages, quality, simhash, warc
from freightlens.session import ensure_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more are near copies; one of each group is kept."""
    return embeddings.near_duplicates(table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest shows the accuracy."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per document and whether the quality rules keep it."""
    return quality.judge(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document lies in training sequences of 1024 tokens, with a checksum of its tokens."""
    return packing.pack(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, with their family."""
    return licences.find_licences(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of 1.5 times the corpus, with sources weighted 5, 2, 1 in turn."""
    return mixing.mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per encoded length, with the totals of all longer ones."""
    return lengths.length_histogram(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose SimHash fingerprints of three-word shingles differ in two bits or fewer, directly or in steps."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and tell how each was stored."""
    path = f"{ensure_work_dir(spark)}/captures-{uuid4()}"
    warc.write_captures(table(spark, folder, "pages"), path)
    captures = warc.assemble(warc.read_records(spark, path, payloads=False)).withColumn("page_id", warc.page_of(F.col("metadata")))
    responses = captures.where("type = 'response'").select(F.col("record_id").alias("origin"), F.col("page_id").alias("origin_page"))
    return captures.join(responses, F.coalesce("refers_to", "record_id") == F.col("origin"), "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.when(F.col("type") == "revisit", F.col("origin_page")).alias("refers_to"),
        "uri", "request", "metadata")


def leaked_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and how many of their words lie in ten-word windows of benchmark items, with a digest of these items' ids."""
    found = leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


#: As `leaked_benchmarks`, with the documents' windows looked up by their words.
LEAKED_BENCHMARKS_SQL = r"""
with words as (
    select doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as w from documents
), items as (
    select item_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as w from benchmark
), grams as (
    select distinct item_id, least(len(w), 10) as size, w[i:i + least(len(w), 10) - 1] as gram from items, unnest(range(1, greatest(len(w) - 9, 1) + 1)) t(i) where len(w) > 0
), hits as (
    select distinct doc_id, place, d.size, item_id from (select doc_id, size, i as place, w[i:i + size - 1] as gram
        from words, (select distinct size from grams), unnest(range(1, len(w) - size + 2)) t(i)) d join grams g using (size, gram)
), hit as (
    select doc_id, count(distinct p) as n_hit from hits, unnest(range(place, place + size)) t(p) group by 1
), listed as (
    select doc_id, count(*) as n_items, string_agg(item_id::varchar, ',' order by item_id::varchar) as ids from (select distinct doc_id, item_id from hits) group by 1
)
select doc_id, coalesce(len(w), 0) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
       sha256(coalesce(ids, '')) as items_sha256, n_hit is not null as contaminated
from words left join hit using (doc_id) left join listed using (doc_id)
"""
