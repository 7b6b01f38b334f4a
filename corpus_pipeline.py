"""From raw documents to packed training sequences.

`STAGES` lists the steps in order. Each takes (spark, docs, folder) and returns what it keeps: the columns of the table
``documents``, and after the last step the packed pieces. `run` writes each step's result as Parquet to the shared work
folder before the next one reads it, so a step that fails or loses executors never costs the ones before it.

Documents are told apart by doc_id. Those without one go in every step, and of rows repeated under one doc_id a single one
stays from the second step on.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import language, mixing, packing, passages, simhash
from freightlens.session import ensure_work_dir

#: A text that ranks its n-grams this unlike every known language is in none of them.
LEAST_LANGUAGE_SCORE = 0.2


def joined(docs: DataFrame, found: DataFrame, **changed: Column) -> DataFrame:
    """The columns of `docs` (as d) for the doc_ids of `found` (as f), with some of them changed."""
    both = docs.alias("d").join(found.alias("f"), F.col("d.doc_id") == F.col("f.doc_id"))
    return both.select(*[changed.get(c, F.col(f"d.`{c}`")).alias(c) for c in docs.columns])


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no known language; documents without a language get the one found.

    If no document names its language, none is known, and all documents stay as they are.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs
    found = language.identify(docs, profiles).where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)) \
        .select("doc_id", "lang_pred").dropDuplicates(["doc_id"])
    return joined(docs, found, lang=F.coalesce("d.lang", "f.lang_pred"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    kept = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds too; a document that had nothing else goes."""
    spans = passages.repeated_passages(docs).groupBy(F.col("doc_id").alias("_id")) \
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    cut = F.when(F.col("_spans").isNull(), F.col("text").cast("string")).otherwise(passages.without(F.col("text"), F.col("_spans")))
    kept = passages.texts(docs).join(spans, F.col("doc_id") == F.col("_id"), "left").select("doc_id", cut.alias("text"), "_spans") \
        .where("_spans is null or text rlike '[^\\\\s]'").drop("_spans").withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    return docs.drop("text", "n_chars").join(kept, "doc_id").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source what the target weights ask for: texts left out, cut or repeated."""
    taken = mixing.mix(docs).where("taken > 0").select("doc_id", "size", F.explode(
        F.concat(F.array_repeat(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("length")), F.col("whole").cast("int")), "parts")).alias("run"))
    text, run = F.col("d.text"), F.col("f.run")
    cut = F.when(run["length"] == F.col("f.size"), text).otherwise(mixing.word_run(text, run["start"].cast("int"), run["length"].cast("int")))
    return joined(docs, taken, text=cut).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, with their tokens, in sequences of at most 1024."""
    return packing.pack(docs)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate documents", distinct_documents),
    ("repeated passages", distinct_passages),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's table ``documents``; returns the packed pieces."""
    docs, base = spark.read.parquet(f"{folder}/documents.parquet"), f"{ensure_work_dir(spark)}/corpus-{uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
