"""Hard negatives by exact inner products of packed integers.

An anchor's positives are its closest vectors of the same label. Its hard negatives have another label and score nearly as
high as a positive. Vectors are rounded to integers, so scores are exact. Several candidates' components, made non-negative
by a bias, share one wide integer, each in a field of its own that no sum can leave. One multiplication per component of the
anchor then serves all of them, and the fields of the sum are their scores. Integers of up to 53 bits are exact as doubles,
so numpy multiplies whole blocks at once; wider ones become Python integers.

Anchors and candidates meet in blocks: a task reads its anchors first, then the candidates in order, and keeps only the best
per anchor, whatever the number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.common import stored

NONE = np.iinfo(np.int64).min + 1
#: Bits of an integer that a double holds exactly.
EXACT = 53
#: Vectors of a greater squared length take no part: their scores could leave the range of a long.
LONGEST = 2.0 ** 60
STEP = 1024


def products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of each anchor with each candidate, both rows of integers."""
    bias = int(candidates.min())
    reach = int(np.abs(anchors).sum(axis=1).max()) * (int(candidates.max()) - bias)
    width = (2 * reach + 1).bit_length()
    fields = max(EXACT // width, 1)
    kind = float if width <= EXACT else object
    biased = np.zeros((-(-len(candidates) // fields) * fields, candidates.shape[1]), kind)
    biased[:len(candidates)] = candidates.astype(kind) - bias
    packed = sum(biased[f::fields] * (1 << width * f) for f in range(fields))
    # Sums may be negative: `reach` in every field makes them positive before they are taken apart.
    sums = anchors.astype(kind) @ packed.T + sum(reach << width * f for f in range(fields))
    if kind is float:
        sums = sums.astype(np.int64)
    found = np.empty((len(anchors), len(biased)), np.int64)
    for f in range(fields):
        found[:, f::fields] = (sums >> width * f & (1 << width) - 1) - reach
    return found[:, :len(candidates)] + bias * anchors.sum(axis=1, keepdims=True)


class Search:
    """The best candidates of a block of anchors, for each of their ranges of scores; ids must come in ascending order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, alike: bool) -> None:
        self.ids, self.labels, self.vectors, self.low, self.high, self.alike = ids, labels, vectors, low, high, alike
        self.scores = np.full((*low.shape, k), NONE)
        self.found = np.zeros((*low.shape, k), np.int64)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        for at in range(0, len(self.ids), STEP):
            part = slice(at, at + STEP)
            score = products(self.vectors[part], vectors)
            fits = (self.labels[part, None] == labels) == self.alike
            score[~fits | (self.ids[part, None] == ids)] = NONE
            for n in range(self.low.shape[1]):
                self.keep(score, ids, self.scores[part, n], self.found[part, n], self.low[part, n, None], self.high[part, n, None])

    @staticmethod
    def keep(score: np.ndarray, ids: np.ndarray, scores: np.ndarray, found: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        k = scores.shape[1]
        better = (score > scores[:, -1:]) & (score >= low) & (score <= high)
        if better.sum() > 8 * k * len(scores) and score.shape[1] > k:
            better &= score >= np.partition(np.where(better, score, NONE), -k, axis=1)[:, -k, None]
        i, j = np.nonzero(better)
        rows = np.unique(i)
        owner = np.concatenate([np.repeat(rows, k), i])
        value = np.concatenate([scores[rows].ravel(), score[i, j]])
        who = np.concatenate([found[rows].ravel(), ids[j]])
        order = np.lexsort((who, -value, owner))
        place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        best = order[place < k]
        scores[rows], found[rows] = value[best].reshape(-1, k), who[best].reshape(-1, k)

    def result(self) -> pa.RecordBatch:
        i, n, j = np.nonzero(self.scores > NONE)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[i], n, self.found[i, n, j], self.scores[i, n, j])],
                                          ["anchor_id", "slot", "other_id", "score"])


def best_scored(anchors: DataFrame, vectors: DataFrame, k: int, alike: bool, anchor_rows: int, part_rows: int) -> DataFrame:
    """(anchor_id, slot, other_id, score, rank): the `k` best of `vectors` in each range low[slot] to high[slot] of an anchor.

    `alike` asks for equal labels, otherwise for different ones. Ties go to the smaller id.
    """
    n_anchors, n = anchors.count(), vectors.count()
    blocks = max(-(-n_anchors // anchor_rows), 1)
    parts = max(-(-n // part_rows), -(-int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) // blocks))
    share = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    rows = anchors.select(every(parts).alias("part"), share(blocks).alias("block"), F.lit(False).alias("candidate"), "vec_id", "label", "v", "low", "high") \
        .unionByName(vectors.select(every(blocks).alias("block"), share(parts).alias("part"), F.lit(True).alias("candidate"), "vec_id", "label", "v"), True) \
        .withColumn("size", F.size("v"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, search, waiting, last = None, None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("size", "block", "part", "candidate")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for i, j in zip(cuts, cuts[1:]):
                *group, candidate = keys[:, i].tolist()
                if group != now:
                    if search:
                        yield search.result()
                    now, search, waiting, last = group, None, [], None
                rows = batch.slice(i, j - i)
                if not candidate:
                    waiting.append(rows)
                    continue
                if waiting:
                    search, waiting = prepared(pa.Table.from_batches(waiting), group[0]), []
                if search:
                    ids, labels, v = columns(rows, group[0])
                    new = np.diff(ids, prepend=ids[0] - 1 if last is None else last) != 0  # repeated rows follow each other
                    last = ids[-1]
                    ids, labels, v = ids[new], labels[new], v[new]
                    for at in range(0, len(ids), STEP):
                        search.add(ids[at:at + STEP], labels[at:at + STEP], v[at:at + STEP])
        if search:
            yield search.result()

    def columns(rows: pa.RecordBatch | pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = pa.chunked_array([rows["v"]] if isinstance(rows, pa.RecordBatch) else rows["v"]).combine_chunks().flatten()
        return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), flat.to_numpy().astype(np.int64).reshape(-1, size)

    def prepared(rows: pa.Table, size: int) -> Search:
        ids, labels, v = columns(rows, size)
        new = np.diff(ids, prepend=ids[0] - 1) != 0
        low, high = (np.array(rows[c].to_pylist(), np.int64) for c in ("low", "high"))
        return Search(ids[new], labels[new], v[new], low[new], high[new], k, alike)

    key = ("size", "block", "part")
    found = rows.repartition(*key).sortWithinPartitions(*key, "candidate", "vec_id", "label", "v") \
        .mapInArrow(run, "anchor_id long, slot long, other_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", scale: int = 256,
                   positives: int = 5, negatives: int = 5, least_pct: int = 80, anchor_rows: int = 1 << 16, part_rows: int = 1 << 16) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that fulfil `anchors`.

    A score is the inner product of two vectors whose components x are rounded down to integers floor(scale * x). The best
    `positives` other rows of an anchor's label are its positives. For each, the best `negatives` rows of another label that
    score between `least_pct` percent of the positive's score and all of it are returned; ties go to the smaller id. Where
    there are fewer, all are returned.

    Rows with a NULL id, label or vector, a NULL or non-finite component or a squared integer length over 2**60 take no part.
    Vectors of different lengths have no score. Rows repeated under one id count once, the smallest by label and components.
    """
    rounded = F.transform(F.col(embedding), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    length = F.aggregate(F.transform(F.col(embedding), lambda x: F.pow(F.lit(float(scale)) * x.cast("double"), F.lit(2.0))), F.lit(0.0), lambda a, x: a + x)
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & (length < LONGEST) & (F.size(embedding) > 0)) \
        .select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                F.transform(rounded, lambda x: x.try_cast("int")).alias("v"), anchors.alias("anchor"))
    usable = stored(usable)
    chosen, rows = usable.where("anchor").drop("anchor"), usable.drop("anchor")
    anywhere = chosen.withColumn("low", F.array(F.lit(int(NONE)))).withColumn("high", F.array(F.lit(-int(NONE))))
    near = stored(best_scored(anywhere, rows, positives, True, anchor_rows, part_rows))
    # Each positive of an anchor is a range of scores; anchors with fewer get ranges that nothing fits.
    score = lambda n: F.max(F.when(F.col("rank") == n, F.col("score")))
    high = [F.coalesce(score(n), F.lit(int(NONE))) for n in range(1, positives + 1)]
    low = [F.coalesce(F.ceil(score(n).cast("decimal(20,0)") * least_pct / 100).cast("long"), F.lit(0)) for n in range(1, positives + 1)]
    ranges = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array(*low).alias("low"), F.array(*high).alias("high"))
    far = best_scored(stored(chosen.join(ranges, "vec_id")), rows, negatives, False, anchor_rows, part_rows)
    return near.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")) \
        .join(far, ["anchor_id", "slot"]).select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
