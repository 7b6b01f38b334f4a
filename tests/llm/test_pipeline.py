"""Every stage of the corpus pipeline on odd rows, and the pipeline as a whole."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, _id long, size int, run string, f string, _spans int"
EXTRA = ("x", 1, 2, "y", "z", 3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    # Made-up languages: each has its own letters.
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randrange(2, 8)))
    text = lambda letters, n: " ".join(word(letters) for _ in range(n))
    docs = [(i, text("abcdefghi" if i % 2 else "mnopqrstu", rng.choice([30, 80, 300])), (None, "one", "two")[(i % 3 > 0) * (1 + (i + 1) % 2)], "web" if i % 3 else None) for i in range(60)]
    passage = text("abcdefghi", 70)
    docs += [(100 + i, f"{text('abcdefghi', 90)} {passage} {text('abcdefghi', 40)}", "one", "books") for i in range(3)]
    docs += [(200, docs[1][1], "one", "web"), (201, None, "one", "web"), (202, "", None, None), (203, "?! 12", None, "web"), (204, text("abcdefghi", 30_000), "one", "books"), (None, docs[3][1], "one", "web"), docs[5]]
    return [(i, t, lang, source, len(t or ""), *EXTRA) for i, t, lang, source in docs]


STAGES = pipeline.STAGES[:-1]


@pytest.mark.parametrize("name, stage", STAGES, ids=[n for n, _ in STAGES])
def test_stage_keeps_columns_and_clean_documents(spark, rows, name, stage):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = stage(spark, docs, "")
    assert kept.schema.simpleString() == docs.schema.simpleString()
    found = kept.collect()
    ids = {r.doc_id for r in found}
    assert all(tuple(r)[5:] == EXTRA for r in found)
    assert {r.doc_id: r.n_chars for r in found} == {r.doc_id: len(r.text or "") for r in found}
    if name != "source mixing":
        assert set(range(60)) <= ids and {100, 204} <= ids
    assert stage(spark, docs.limit(0), "").count() == 0


def test_decisions_of_each_stage(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    languages = {r.doc_id: r.lang for r in pipeline.known_languages(spark, docs, "").collect()}
    assert not {201, 202, 203} & set(languages) and all(languages[i] == ("one" if i % 2 else "two") for i in range(60))
    distinct = [r.doc_id for r in pipeline.distinct_documents(spark, docs, "").collect()]
    assert len(distinct) == len(set(distinct)) and 200 not in distinct
    texts = {r.doc_id: r.text for r in pipeline.distinct_passages(spark, docs, "").collect() if r.doc_id in (100, 101, 102)}
    assert len(texts[100].split()) == 200 and len(texts[101].split()) == len(texts[102].split()) == 130
    mixed = pipeline.mixed_sources(spark, docs, "")
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), r"\s+"))).alias("n")).collect()}
    assert words["books"] > words["web"] > 0


def test_unlabelled_documents_all_stay(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    assert pipeline.known_languages(spark, docs, "").count() == len(rows)


def test_whole_pipeline(spark, rows):
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, SCHEMA).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{folder}/documents.parquet")
    pieces = pipeline.run(spark, folder)
    assert pieces.count() > 50 and pieces.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 1024
