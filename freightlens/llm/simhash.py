"""SimHash near-duplicates by tiled exact comparison.

A text's fingerprint has 64 bits: each is the majority vote of that bit over the hashes of the text's word shingles.
Distinct fingerprints are cut into tiles of equal population counts. Two fingerprints within the radius differ by at
most as much in their population counts, so only tile pairs whose counts lie that close are compared, bit by bit
with numpy. The counts are taken for each 16-bit part, which skips far more pairs than one count of all bits and
loses none. A tile pair reports a spanning forest of its links, not every pair, so a large group of near copies costs
as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import rooted, stored

PARTS = 4
PART_BITS = 16
#: Room for one part's count, shifted by the radius, in a packed tile key.
SLOT_BITS = 8


def simhash(text: bytes | None, words: int) -> int:
    """64-bit fingerprint of a UTF-8 text; shingles of `words` words, A-Z lower-cased, repeats included."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    last = ends[-n:] if len(tokens) >= words else ends[-1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(starts[:n].tolist(), last.tolist())),
                         np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        part = hashes[at:at + 65536]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as signed long) of every document; NULL and wordless texts give 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(x.as_py(), words) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def tiles(distinct: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """(cell, tile, fps): fingerprints of equal part counts, at most `tile_rows` of them packed together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, fp = (batch.column(i).to_numpy() for i in (0, 1))
            new = np.flatnonzero(np.diff(cell, prepend=-1))
            cuts = np.concatenate([np.arange(i, j, tile_rows) for i, j in zip(new, [*new[1:], len(cell)])] or [[]]).astype(int)
            ends = [*cuts[1:], len(cell)]
            yield pa.RecordBatch.from_arrays([pa.array(cell[cuts]), pa.array(fp[cuts]), pa.array(
                [fp[i:j].tobytes() for i, j in zip(cuts, ends)], pa.binary())], ["cell", "tile", "fps"])

    mask = (1 << PART_BITS) - 1
    counts = [F.bit_count(F.shiftrightunsigned("fp", PART_BITS * i).bitwiseAND(F.lit(mask))).cast("long") + radius
              for i in range(PARTS)]
    cell = sum((F.shiftleft(c, SLOT_BITS * i) for i, c in enumerate(counts)), F.lit(0).cast("long"))
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (distinct.select(cell.alias("cell"), "fp").repartitionByRange(parts, "cell", "fp")
            .sortWithinPartitions("cell", "fp").mapInArrow(run, "cell long, tile long, fps binary"))


def forest(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the matrix `near` connects: each fingerprint with the smallest it reaches in here."""
    i, j = np.nonzero(near)
    if not len(i):
        return left[:0], left[:0]
    nodes, at = np.unique(np.concatenate([left[i], right[j]]), return_inverse=True)
    a, b = at[:len(i)], at[len(i):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def links(distinct: DataFrame, radius: int, tile_rows: int = 512) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect all those within `radius` differing bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64),) * 2]
            for x, y in zip(batch.column(0), batch.column(1)):
                left, right = (np.frombuffer(v.as_buffer(), np.int64) for v in (x, y))
                near = np.bitwise_count((left[:, None] ^ right[None, :]).view(np.uint64)) <= radius
                out.append(forest(near, left, right))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["a", "b"])

    cut = stored(tiles(distinct, radius, tile_rows))
    # Half of the steps to another cell, the other half being the same pairs seen from there; 0 is the cell itself.
    steps = sorted({sum(d << SLOT_BITS * i for i, d in enumerate(ds)) for ds in product(range(-radius, radius + 1), repeat=PARTS)
                    if sum(map(abs, ds)) <= radius})
    steps = [s for s in steps if s >= 0]
    left = cut.select(F.explode(F.array(*[F.col("cell") + s for s in steps])).alias("to"), "cell", F.col("tile").alias("t"),
                      F.col("fps").alias("x"))
    right = cut.select(F.col("cell").alias("to"), "tile", F.col("fps").alias("y"))
    pairs = left.join(right, "to").where("to <> cell or t <= tile").select("x", "y")
    return pairs.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                    radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    fingerprint: 16 lower-case hex digits. component_id: the smallest doc_id reachable over pairs of fingerprints
    with at most `radius` differing bits, the document itself included. NULL and wordless texts share fingerprint 0,
    which links like any other. Repeated rows stay, each with the same result; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, doc_id, text, words))
    firsts = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    groups = rooted(firsts, links(firsts.select("fp"), radius), "fp", "first")
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))
