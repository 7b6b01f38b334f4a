"""Mixing sources to target weights by Sainte-Laguë apportionment, in DataFrame functions only.

Sources get targets in words; a source's documents are dealt to shards of bounded size, so that a source holding much of
the corpus is worked on by many tasks. The mix consists of blocks of equal size. Each goes to the shard with the
highest quotient target / (2 * blocks so far + 1), which gives whole quotas nearest to the targets. Within a shard the
documents lie on a circle in seeded order, and the shard's blocks are the consecutive ones from a seeded start: a random
sample in which at most two documents are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.common import stored

BLANKS = r"[\x20\x09-\x0D]+"
#: Sources take these weights in turn, in the order of their names.
WEIGHTS = (5.0, 2.0, 1.0)
#: Quotas are narrowed with so many divisors at a time.
DIVISORS = 64


def word_count(text: Column) -> Column:
    """Number of words; 0 for a NULL text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, BLANKS))).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """(source, source_size, n_docs, target): `share` of all words by weight, none above `max_repeats` times its size.

    What a source cannot take is shared again among the others by weight, which comes to one level L with
    target = min(limit, L * weight). In the order of limit / weight, L follows from the first source below its limit.
    The windows run over one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)) \
        .withColumn("limit", (max_repeats * F.col("source_size")).cast("double")).withColumn("full_at", F.col("limit") / F.col("weight"))
    every = Window.partitionBy(F.lit(0))
    before = every.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = rest / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levelled = rows.withColumn("level", level)
    first = F.min_by("level", "full_at").over(every)
    found = levelled.withColumn("level", F.when(F.col("level") <= F.col("full_at"), F.col("level"))) \
        .withColumn("full_at", F.when(F.col("level").isNotNull(), F.col("full_at"))).withColumn("level", first)
    return found.select("source", "source_size", "n_docs",
                        F.when(F.col("level").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("level") * F.col("weight"))).alias("target"))


def quotas(shards: DataFrame, block: int) -> DataFrame:
    """Add `blocks`: the Sainte-Laguë quota of each shard (columns source, shard, target, most).

    Rounding target / divisor gives the same quotas as handing out blocks one by one, for the divisor at which they add
    up to the whole mix. It is bracketed with sums over the shards; blocks still open between the two ends go to the
    highest quotients.
    """
    def at(divisor: float) -> Column:
        return F.least("most", F.floor(F.col("target") / F.lit(divisor) + 0.5))

    total, top, reach = shards.agg(F.sum("target"), F.max("target"), F.sum("most")).first()
    wanted = min(round((total or 0) / block), reach or 0)
    if not wanted:
        return shards.withColumn("blocks", F.lit(0).cast("long"))
    low, high, many, few = block / 2.0 ** 20, 4 * top + 1, None, 0
    for _ in range(8):
        steps = [low * (high / low) ** (i / DIVISORS) for i in range(DIVISORS + 1)]
        sums = shards.agg(*[F.sum(at(d)) for d in steps]).first()
        k = max((i for i, n in enumerate(sums) if n >= wanted), default=0)
        low, many = steps[k], sums[k]
        if many <= wanted:
            break
        high, few = steps[k + 1], sums[k + 1]
    if many <= wanted:
        return shards.withColumn("blocks", at(low).cast("long"))
    open_blocks = shards.where(at(low) > at(high)).select("source", "shard", "target", F.explode(F.sequence(at(high) + 1, at(low))).alias("nth"))
    extra = open_blocks.orderBy(F.desc(F.col("target") / (2 * F.col("nth") - 1)), F.col("source").asc_nulls_last(), "shard", "nth") \
        .limit(wanted - few).groupBy(F.col("source").alias("s"), F.col("shard").alias("h")).agg(F.count("*").alias("extra"))
    return shards.join(extra, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("h")), "left") \
        .withColumn("blocks", (at(high) + F.coalesce("extra", F.lit(0))).cast("long")).drop("s", "h", "extra")


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = WEIGHTS,
        share: float = 1.5, max_repeats: int = 2, block: int = 16, shard_words: int = 1 << 19, seed: int = 0) -> DataFrame:
    """What the mix takes of every document: doc_id, source, size, source_size, target, taken, whole, parts.

    taken: words taken, repeats counted. whole: times the full text is taken; parts: further runs of its words, as
    (start, length). A NULL source is a source of its own, last in order. NULL and wordless texts have size 0 and are
    never taken. Repeated rows count each for itself. The same rows and seed give the same mix, however they are
    partitioned.
    """
    sized = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")))
    targets = stored(source_targets(sized, weights, share, max_repeats))
    # An empty document weighs a little too, or a shard could hold any number of them.
    n_shards = F.ceil((F.col("source_size") + 64 * F.col("n_docs")) / shard_words)
    named = targets.withColumnRenamed("source", "s").withColumn("n_shards", F.greatest(n_shards, F.lit(1)))
    placed = sized.join(named, F.col("source").eqNullSafe(F.col("s"))) \
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "n_shards"))
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("of"), F.first("target").alias("t"))
    shards = shards.select("source", "shard", "shard_size", F.coalesce(F.try_divide(F.col("t") * F.col("shard_size"), F.col("of")), F.lit(0.0)).alias("target"),
                           F.floor(max_repeats * F.col("shard_size") / block).alias("most"))
    shares = quotas(stored(shards), block).select(F.col("source").alias("q"), F.col("shard").alias("h"), "shard_size", (F.col("blocks") * block).alias("words"))

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    lined = placed.withColumn("begin", end - F.col("size")) \
        .join(shares, F.col("source").eqNullSafe(F.col("q")) & (F.col("shard") == F.col("h")))
    some = F.col("shard_size") > 0
    rest = F.when(some, F.col("words") % F.col("shard_size")).otherwise(0)
    start = block * F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.greatest(F.floor(F.col("shard_size") / block), F.lit(1)))

    def run(first: Column, last: Column) -> Column:
        """The document's words within [first, last) of the shard's circle."""
        inner = F.greatest(first - F.col("begin"), F.lit(0))
        return F.struct(inner.cast("long").alias("start"), (F.least(last - F.col("begin"), F.col("size")) - inner).cast("long").alias("length"))

    size = F.col("shard_size")
    parts = F.filter(F.array(run(F.col("start"), F.least(F.col("start") + F.col("rest"), size)), run(F.lit(0), F.col("start") + F.col("rest") - size)),
                     lambda part: part["length"] > 0)
    return (lined.withColumn("rest", rest).withColumn("start", start)
            .withColumn("whole", F.when(some & (F.col("size") > 0), F.floor(F.col("words") / size)).otherwise(0).cast("long")).withColumn("parts", parts)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") * F.col("size") + F.aggregate("parts", F.lit(0).cast("long"), lambda n, part: n + part["length"])).alias("taken"),
                    "whole", "parts"))


def word_run(text: Column, start: Column, length: Column) -> Column:
    """`length` words of a text from word `start`, with the blanks between them."""
    return F.btrim(F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)), start + 1, length), ""),
                   F.lit(" \t\n\x0b\f\r"))
