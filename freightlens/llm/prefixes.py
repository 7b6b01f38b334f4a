"""Prefix tree of conversations with totals per subtree, rolled up by depth bands.

A node stands for all conversations that begin with the same turns. The tree is cut into bands of equal height. A node adds
its own figures to its ancestors within its band only; then the totals of the bands' top nodes go up from band to band, the
deepest first, and are added to their ancestors in the band above. So no node is copied more often than a band is high,
and there are as many rounds as there are bands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import stored

#: Bands are at least this high: most conversations then fit in one.
LEAST_BAND = 64
ROOT = b""


def paths(turns: DataFrame, band: int) -> DataFrame:
    """One row per conversation and node on its way: (node, depth, above, conv_id, words, ends).

    `turns` has (conv_id, place, content, words), a NULL content standing for a conversation as such. above: the ancestors
    from the nearest band top on. ends: whether the conversation has no further turn.
    """
    names = ["node", "depth", "above", "conv_id", "words", "ends"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, above, row = None, [], None
        for batch in batches:
            out = []
            for owner, content, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "content", "words"))):
                if row is None or owner != conv:
                    if row:
                        out.append((*row, True))
                    conv, above, row = owner, [], (ROOT, 0, [], owner, 0)
                if content is not None:
                    out.append((*row, False))
                    node, depth = row[:2]
                    above = [node] if depth % band == 0 else [*above, node]
                    row = (hashlib.sha256(node + content).digest()[:16], depth + 1, above, owner, words)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)], names)
        if row:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((*row, True), types)], names)

    types = [pa.binary(), pa.int64(), pa.list_(pa.binary()), pa.int64(), pa.int64(), pa.bool_()]
    order = [F.col("conv_id"), F.col("content").isNotNull(), F.asc_nulls_first("place"), F.col("content")]
    return turns.repartition("conv_id").sortWithinPartitions(*order) \
        .mapInArrow(run, "node binary, depth long, above array<binary>, conv_id long, words long, ends boolean")


def rolled_up(nodes: DataFrame, band: int, deepest: int, figures: list[str]) -> DataFrame:
    """(node, figures summed over its subtree) for `nodes` with (node, depth, above, figures)."""
    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(*[F.sum(f).alias(f) for f in figures])

    top = F.col("depth") % band == 0
    reached = F.when(top, F.array("node")).otherwise(F.concat("above", F.array("node")))
    within = summed(nodes.select(F.explode(reached).alias("node"), *figures))
    if deepest < band:
        return within
    within = stored(within)
    tops = stored(nodes.where(top & (F.col("depth") > 0)).select("node", "depth", "above").join(within, "node"))
    passed_on, below = [within], None
    for depth in range(deepest // band * band, 0, -band):
        here = tops.where(F.col("depth") == depth)
        if below is not None:
            here = here.join(below.select("node", *[F.col(f).alias(f"{f}_below") for f in figures]), "node", "left") \
                .select("node", "above", *[(F.col(f) + F.coalesce(f"{f}_below", F.lit(0))).alias(f) for f in figures])
        here = stored(here.select("above", *figures))
        below = summed(here.select(F.col("above")[0].alias("node"), *figures))
        passed_on.append(here.select(F.explode("above").alias("node"), *figures))
    total = passed_on[0]
    for more in passed_on[1:]:
        total = total.unionByName(more)
    return summed(total)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", band: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings of conversations, and where each conversation ends in it.

    `turns` has one row per turn. Turns are ordered by `turn`, NULL first; of equal ones the order is fixed but arbitrary. A
    NULL role or text is empty, and repeated rows are turns of their own. Rows with a NULL conv_id belong to no conversation.
    `conversations`, if given, has the conv_ids of conversations that may lack turns. Bands have a height of `band`, or one
    that grows with the square root of the longest conversation.

    First result: (node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens) per node. conv_id is its
    smallest member, the root's parent_conv_id is NULL, n_leaves counts the childless nodes of its subtree, itself included,
    and saved_tokens is the number of words that need not be processed again if each node of the subtree is processed once.
    Second result: (node, conv_id), one row per conversation. Both are empty if there is no conversation.
    """
    part = lambda c: F.coalesce(F.col(c), F.lit("")).cast("binary")
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    # Only a digest of each turn is shuffled, not its text.
    content = F.unhex(F.sha2(F.concat(F.octet_length(part(role)).cast("string").cast("binary"), F.lit(b":"), part(role), part(text)), 256))
    rows = stored(turns.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("place"),
                                                                 content.alias("content"), words.alias("words")))
    if band is None:
        longest = rows.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
        band = max(LEAST_BAND, isqrt(longest))
    if conversations is not None:
        rows = rows.unionByName(conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long").alias("conv_id")).distinct(), True)
    visits = stored(paths(rows, band))
    nodes = stored(visits.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"),
                                              F.count("*").alias("n_convs"), F.first("above").alias("above")))
    parent = F.element_at("above", -1)
    children = nodes.where("depth > 0").groupBy(parent.alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
                   .withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    figures = ["n_leaves", "saved_tokens"]
    own = nodes.drop(*figures).withColumn("parent", F.when(F.col("depth") > 0, parent))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = own.join(rolled_up(nodes, band, deepest, figures), "node").join(parents, "parent", "left") \
        .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *figures)
    return tree, visits.where("ends").select("node", "conv_id")


def joined_digests(rows: DataFrame, key: str, value: str, span: int = 1 << 16) -> DataFrame:
    """(key, digest): lower-case hex SHA-256 of each key's distinct integers in ascending order, joined by commas.

    Values are first joined in spans of `span` integers, so a key that holds a large part of all rows spreads over many
    tasks, and the digest then reads a few long texts one after the other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for owner, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or owner != now:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = owner, hashlib.sha256(values.encode())
                else:
                    digest.update(b"," + values.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], [key, "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((now, digest.hexdigest()), types)], [key, "digest"])

    types = [pa.binary(), pa.string()]
    spans = rows.groupBy(key, F.floor(F.col(value) / span).alias("span")).agg(F.array_join(F.array_sort(F.collect_set(value)).cast("array<string>"), ",").alias("values"))
    return spans.repartition(key).sortWithinPartitions(key, "span").select(key, "values").mapInArrow(run, f"{key} binary, digest string")


def tree_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree, with a digest of the conversations that end in each instead of a list of them."""
    tree, ends = prefix_tree(turns, conversations)
    return tree.join(joined_digests(ends, "node", "conv_id"), "node", "left") \
        .withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(b""), 256))).drop("node", "digest")
