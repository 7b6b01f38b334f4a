"""Token counts from an exact histogram of encoded lengths.

Documents are counted per encoded length; sums over the longer lengths then answer, for every context limit, how many
documents exceed it and how many tokens remain after truncation, without touching the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.ranking import descending_prefix
from freightlens.llm.common import stored
from freightlens.llm.language import decoded
from freightlens.llm.tokens import encode, encoder, read_vocabulary


def length_histogram(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """One row per encoded length that occurs: length, n_docs, n_tokens, longer_docs, longer_tokens, truncated_tokens,
    docs_share.

    longer_*: documents above this length and their tokens. truncated_tokens: what all documents hold together if each
    is cut at this length. docs_share: share of documents of at most this length, whose inverse is the quantile.
    NULL and empty texts have length 0. Repeated rows count each time; an empty table gives no rows.
    """
    held = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(held.value)
        for batch in batches:
            sizes, counts = np.unique(np.array([len(encode(coder, decoded(x.as_py()))) for x in batch.column(0)], np.int64),
                                      return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(sizes), pa.array(counts)], ["length", "n"])

    counts = stored(docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(run, "length long, n long")
                    .groupBy("length").agg(F.sum("n").alias("n_docs")))
    total = counts.agg(F.sum("n_docs"), F.sum(F.col("n_docs") * F.col("length"))).first()
    rows = counts.withColumn("n_tokens", F.col("n_docs") * F.col("length"))
    summed = descending_prefix(rows, "length", {"docs": F.col("n_docs"), "tokens": F.col("n_tokens")})
    return summed.select(
        "length", "n_docs", "n_tokens", F.col("docs_before").alias("longer_docs"), F.col("tokens_before").alias("longer_tokens"),
        (F.lit(total[1]) - F.col("tokens_before") + F.col("docs_before") * F.col("length")).cast("long").alias("truncated_tokens"),
        ((F.lit(total[0]) - F.col("docs_before")) / F.lit(total[0])).alias("docs_share"))


def at_limit(histogram: DataFrame, limit: int) -> DataFrame:
    """One row for any context limit, also one that no document has: longer_docs, total_tokens, truncated_tokens."""
    longer = F.col("length") > limit
    return histogram.agg(
        F.coalesce(F.sum(F.when(longer, F.col("n_docs"))), F.lit(0)).alias("longer_docs"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("total_tokens"),
        F.coalesce(F.sum(F.col("n_docs") * F.least("length", F.lit(limit))), F.lit(0)).alias("truncated_tokens"))


def length_quantile(histogram: DataFrame, q: float) -> DataFrame:
    """One row (length): the smallest length that at least the share `q` of all documents do not exceed."""
    return histogram.where(F.col("docs_share") >= q).agg(F.min("length").alias("length"))
