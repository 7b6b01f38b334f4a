"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation learned on a sample turns vectors into balanced binary codes whose bits differ rarely between close vectors
(Gong and Lazebnik, 2011). Each table files the codes under a few of their bits; close vectors share an entry of at least
one table almost surely. With more vectors, entries are told apart by more bits and there are more tables, so the work per
vector grows slowly. Within an entry, codes that differ in few bits are candidates. Only for these are the original vectors
fetched, which decide by cosine in double precision.

A pair that meets in several tables counts in the first. Crowded entries are cut into tiles that are compared pair by pair
in tasks of bounded size, and each reports counts and a spanning forest instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import rooted, stored
from freightlens.llm.simhash import forest

BITS = 128
LEAST_WIDTH = 12
PAIR = ("size", "entry", "i", "j")
#: Taking away the mean balances the bits. It also widens the angles between vectors that have much in common, so that such a
#: mean, by its squared length, stays.
MOST_IN_COMMON = 0.5


def learn_rotation(sample: np.ndarray, bits: int = BITS, rounds: int = 30, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection): ITQ of unit vectors. With fewer dimensions than bits, further rotations of them are added."""
    mean = sample.mean(axis=0)
    if mean @ mean > MOST_IN_COMMON:
        mean = np.zeros_like(mean)
    centred = sample - mean
    values, vectors = np.linalg.eigh(centred.T @ centred / len(sample))
    main = vectors[:, np.argsort(-values)[:bits]]
    rng, found, left = np.random.default_rng(seed), [], bits
    while left > 0:
        flat = centred @ main
        turn = np.linalg.qr(rng.normal(size=(main.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
            turn = (u @ v).T
        found.append((main @ turn)[:, :left])
        left -= main.shape[1]
    return mean, np.hstack(found)


def table_bits(vectors: int, threshold: float, recall: float, entry_rows: int, seed: int = 0) -> np.ndarray:
    """The bits of the code by which each table files it, one row per table.

    A bit differs between vectors at an angle with probability angle / pi. So many bits are taken that an entry holds about
    `entry_rows` of unrelated vectors, and so many tables that a pair at the threshold meets with probability `recall`.
    """
    width = min(max(LEAST_WIDTH, math.ceil(math.log2(max(vectors / entry_rows, 1)))), BITS // 4)
    meets = min((1 - math.acos(threshold) / math.pi) ** width, 0.999)
    tables, rng = math.ceil(math.log(1 - recall) / math.log(1 - meets)), np.random.default_rng(seed)
    cuts = BITS // width
    orders = [rng.permutation(BITS)[:cuts * width].reshape(cuts, width) for _ in range(-(-tables // cuts))]
    return np.concatenate(orders)[:tables]


def entries(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The entry of each code (two words of 64 bits) in each table, one column per table."""
    ones = np.unpackbits(np.ascontiguousarray(codes).view(np.uint8), axis=1, bitorder="little")
    return np.stack([ones[:, own] @ (1 << np.arange(bits.shape[1])) + (t << bits.shape[1]) for t, own in enumerate(bits)], axis=1)


def by_group(key: tuple[str, ...], handle: Callable[[pa.Table], list[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies `handle` to each group of rows that come sorted by `key`; the last group of a batch may go on in the next."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            keys = np.stack([rows[c].to_numpy().astype(np.int64) for c in key])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            for i, j in zip(cuts, cuts[1:]):
                yield from handle(rows.slice(i, j - i))
            rest = rows.slice(cuts[-1])
        if rest is not None and rest.num_rows:
            yield from handle(rest)
    return run


def columns(group: pa.Table, *names: str) -> list[np.ndarray]:
    return [group[c].to_numpy() for c in names]


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = 0.95,
                    sample_rows: int = 20_000, recall: float = 0.99, entry_rows: int = 32, tile_rows: int = 1024) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    n_links: other vectors found with a cosine of at least `threshold`; a pair just at it is found with probability `recall`,
    a closer one more surely. component_id: the smallest vec_id reachable over links, itself included; kept: that is its own.
    Vectors that are NULL, zero or hold NULL or non-finite components link with nothing, and only vectors of one length with
    each other. Equal vectors are compared once and count as often as they occur. For each length, the rotation is learned on
    at most `sample_rows` vectors; all are filed. Rows repeated with one vec_id link with each other.
    """
    v, i = F.col("v"), F.col("vec_id")
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda n, x: n + x * x))
    usable = F.coalesce((norm > 0) & (norm < F.lit(math.inf)), F.lit(False))
    # Equal vectors share two hashes. The others get keys that match nothing and don't gather in one place.
    marked = rows.select("vec_id", "v", F.when(usable, F.xxhash64("v")).otherwise(i).alias("h"), F.when(usable, F.xxhash64(F.reverse("v"), F.size("v"))).alias("g"))
    fine = marked.where("g is not null")
    rotations = {}
    for size in sorted(r.d for r in fine.select(F.size("v").alias("d")).distinct().collect()):
        sample = fine.where(F.size("v") == size).select("v").limit(sample_rows).toArrow()["v"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        rotations[size] = learn_rotation(sample / np.linalg.norm(sample, axis=1, keepdims=True))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("v").offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                x = part.column("v").flatten().to_numpy().reshape(-1, size)
                mean, projection = rotations[size]
                code = np.packbits((x / np.linalg.norm(x, axis=1, keepdims=True) - mean) @ projection >= 0, axis=1, bitorder="little").view(np.int64)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("vec_id", "h", "g")), pa.array(np.full(len(x), size, np.int32)), pa.array(code[:, 0]), pa.array(code[:, 1])],
                                                 ["vec_id", "h", "g", "size", "c0", "c1"])

    # The cosine that vectors just at the threshold have about the mean.
    spread = min([1 - mean @ mean for mean, _ in rotations.values()], default=1.0)
    about_mean = 1 - (1 - threshold) / spread
    coded = fine.mapInArrow(encode, "vec_id long, h long, g long, size int, c0 long, c1 long")
    distinct = stored(coded.groupBy("h", "g").agg(F.min("vec_id").alias("first"), F.count("*").alias("n"), *[F.min(c).alias(c) for c in ("size", "c0", "c1")]))
    links = stored(linked(distinct, fine, threshold, about_mean, recall, entry_rows, tile_rows))
    near = links.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("near"))
    groups = rooted(distinct.select("first", F.col("first").alias("label")).distinct(), links.where("b is not null"), "first", "label")
    classes = distinct.join(near, "first", "left").join(groups, "first").select("h", "g", (F.coalesce("near", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component")
    component = F.coalesce("component", "vec_id")
    return marked.select("vec_id", "h", "g").join(classes, ["h", "g"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), i.eqNullSafe(component).alias("kept"))


def linked(distinct: DataFrame, vectors: DataFrame, threshold: float, about_mean: float, recall: float, entry_rows: int, tile_rows: int) -> DataFrame:
    """Of distinct vectors (h, g, first, n, size, c0, c1): rows (a, NULL, n), n vectors found near a, and links (a, b, NULL)."""
    bits = table_bits(distinct.count(), about_mean, recall, entry_rows)
    differ = math.acos(about_mean) / math.pi
    radius = math.ceil(BITS * differ + 5 * math.sqrt(BITS * differ * (1 - differ)))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.stack([batch.column(c).to_numpy() for c in ("c0", "c1")], axis=1)
            for entry in entries(codes, bits).T if len(codes) else []:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(entry.astype(np.int64))], [*batch.schema.names, "entry"])

    def candidates(group: pa.Table) -> list[pa.RecordBatch]:
        """The rows of a pair of tiles whose code is close to one on the other side."""
        tile, c0, c1 = columns(group, "tile", "c0", "c1")
        left, right = (np.flatnonzero(tile == group[c][0].as_py()) for c in ("i", "j"))
        away = sum(np.bitwise_count(c[left, None] ^ c[None, right]).astype(np.int16) for c in (c0.view(np.uint64), c1.view(np.uint64)))
        close = away <= radius
        if left[:1].tolist() == right[:1].tolist():
            np.fill_diagonal(close, False)
        kept = np.union1d(left[close.any(axis=1)], right[close.any(axis=0)])
        return group.take(kept).to_batches() if len(kept) else []

    def compare(group: pa.Table) -> list[pa.RecordBatch]:
        """Count and link what lies near in one pair of tiles."""
        group = group.take(np.unique(np.stack(columns(group, "h", "g"), axis=1), axis=0, return_index=True)[1])  # repeated rows
        first, times, tile, c0, c1 = columns(group, "first", "n", "tile", "c0", "c1")
        x = group["v"].combine_chunks().flatten().to_numpy().reshape(len(first), -1)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        left, right = (np.flatnonzero(tile == group[c][0].as_py()) for c in ("i", "j"))
        same = group["i"][0] == group["j"][0]
        near = x[left] @ x[right].T >= threshold
        if same:
            np.fill_diagonal(near, False)
        a, b = np.nonzero(near)
        if not len(a):
            return []
        filed, table = entries(np.stack([c0, c1], axis=1), bits), group["entry"][0].as_py() >> bits.shape[1]
        before = np.zeros(len(a), bool)  # met in an earlier table
        for t in range(table):
            before |= filed[left[a], t] == filed[right[b], t]
        near[a[before], b[before]] = False
        out = [(first[left], near @ times[right])] + ([] if same else [(first[right], times[left] @ near)])
        a, b = forest(near, first[left], first[right])
        none = lambda n: pa.nulls(n, pa.int64())
        return [pa.RecordBatch.from_arrays([pa.array(who[n > 0]), none((n > 0).sum()), pa.array(n[n > 0])], ["a", "b", "n"]) for who, n in out] \
            + [pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), none(len(a))], ["a", "b", "n"])]

    code = "h long, g long, first long, n long, size int, c0 long, c1 long"
    filed = distinct.select("h", "g", "first", "n", "size", "c0", "c1").mapInArrow(file, f"{code}, entry long")
    crowded = filed.groupBy("size", "entry").agg(F.count("*").alias("members")).where(F.col("members") > tile_rows)
    tiles = F.ceil(F.coalesce("members", F.lit(1)) / tile_rows)
    own = F.pmod(F.xxhash64("h"), tiles)
    # A vector goes to each pair of tiles that holds its own: one pair in all but crowded entries.
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), tiles - 1), lambda t: F.struct(F.least(t, own).alias("i"), F.greatest(t, own).alias("j")))
    dealt = filed.join(crowded, ["size", "entry"], "left").select("h", "g", "first", "n", "size", "c0", "c1", "entry", own.alias("tile"), F.inline(pairs))
    together = lambda rows: rows.repartition(*PAIR).sortWithinPartitions(*PAIR)
    close = together(dealt).mapInArrow(by_group(PAIR, candidates), f"{code}, entry long, tile long, i long, j long")
    found = close.join(vectors.select("h", "g", "v"), ["h", "g"])
    return together(found).mapInArrow(by_group(PAIR, compare), "a long, b long, n long")
