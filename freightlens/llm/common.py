"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.session import ensure_work_dir

#: A word is a run of anything but blank, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """Cut the lineage: the rows go to the shared checkpoint folder, so a lost executor costs no recomputation."""
    ensure_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def first_rows(df: DataFrame, rows: int) -> DataFrame:
    """At most `rows` rows, from as few partitions as hold them: a limit within a plan would read from every partition."""
    return df.sparkSession.createDataFrame(df.limit(rows).collect(), df.schema)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Components of an undirected graph as rows (node, root), root being the smallest node reachable.

    `links` has two long columns; NULL ends and loops link nothing. Nodes without links do not appear. Alternates
    the two star operations of Kiveris et al. (2014), each of which hangs neighbours on the smallest one seen; their
    number grows with the logarithm of the graph. Links stay distributed, and only their count and a checksum reach
    the driver.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    edges = stored(links.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct())
    seen = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()) != seen:
        seen = now
        if not now[0]:
            break
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.withColumnRenamed("m", "v")).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def rooted(nodes: DataFrame, links: DataFrame, node: str, label: str) -> DataFrame:
    """(node, component) for every node, component being the smallest `label` within its connected component."""
    roots = connected_components(links)
    placed = nodes.join(roots, nodes[node] == roots["node"], "left") \
        .select(nodes[node], nodes[label], F.coalesce("root", nodes[node]).alias("root"))
    smallest = placed.groupBy("root").agg(F.min(label).alias("component"))
    return placed.join(smallest, "root").select(node, "component")
