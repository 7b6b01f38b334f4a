"""Passages that repeat across documents, found with compact windows of min-hashes.

Tokens are hashes of five-word shingles. Under one hash function, all subsequences of a document whose smallest token is
the same form one compact window (a, c, b): they begin in [a, c] and end in [c, b]. The windows are the subtrees of the
Cartesian tree over the hashed tokens, and only about 2n/t of them can hold a subsequence of t tokens (Peng et al.,
2023). Documents whose windows share the smallest token hold candidate passages; where windows of enough hash functions
agree on two documents, their texts are aligned and compared.

In each group of windows all documents are compared with the first alone, so the largest group costs as many pairs as it
has members. The first may hold only a part of what two later documents share. Stretches that this leaves unexplained are
also grouped by their exact text, of which the first holder is a partner for certain, and by several smallest tokens at
once, which finds changed copies.

Only tokens and document ids are shuffled to find what is shared; the windows are built again beside the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import stored

SHINGLE = 5
#: Odd factor of the polynomial word hashes, its inverse modulo 2**64, and the mixing factors of splitmix64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX[1])
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Words and shingle hashes of UTF-8 texts, A-Z lower-cased and whatever blanks lie between; keeps tables of powers."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte and end of each word, and the hash of each run of `SHINGLE` words."""
        data = np.frombuffer(text.lower(), np.uint8)
        if len(data) >= len(self.up):
            powers = [np.full(2 * len(data) + 1, f, np.uint64) for f in (FACTOR, INVERSE)]
            for p in powers:
                p[0] = 1
                np.multiply.accumulate(p, out=p)
            self.up, self.down = powers
        word = (data != 32) & ((data < 9) | (data > 13))
        edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        if len(starts) < SHINGLE:
            return starts, ends, np.empty(0, np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)])])
        words = mixed((sums[ends] - sums[starts]) * self.down[starts])
        n = len(words) - SHINGLE + 1
        return starts, ends, mixed(sum((words[i:i + n] * self.up[i + 1] for i in range(1, SHINGLE)), words[:n] * self.up[1]))


def compact_windows(tokens: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(a, c, b) for every subtree of the Cartesian tree with at least `least` tokens, c being its smallest token."""
    found, open_ranges = [], [(0, len(tokens))] if len(tokens) >= least else []
    while open_ranges:
        a, end = open_ranges.pop()
        c = a + int(tokens[a:end].argmin())
        found.append((a, c, end - 1))
        if c - a >= least:
            open_ranges.append((a, c))
        if end - c - 1 >= least:
            open_ranges.append((c + 1, end))
    return found


def texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text in bytes) as the operators below join it; used again by the caller, it is shuffled only once."""
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).where("doc_id is not null")


class Windows:
    """The compact windows of one text under each hash function: smallest tokens, extents in bytes, and passage starts."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, base: np.ndarray, least: int, hashes: int) -> None:
        found = []
        for k in range(hashes if len(base) >= least else 0):
            own = (mixed(base + np.uint64(k * FACTOR % (1 << 64))) & ~np.uint64(hashes - 1)) | np.uint64(k)
            a, c, b = np.array(compact_windows(own, least)).T
            found.append((own[c], starts[a], ends[b + SHINGLE - 1], np.maximum(a, c - least + 1), np.minimum(c, b - least + 1)))
        columns = zip(*found) if found else [[np.empty(0, np.uint64)]] + [[np.empty(0, np.int64)]] * 4
        self.tokens, self.first, self.last, self.begin, self.until = (np.concatenate(x) for x in columns)


def tokens(rows: DataFrame, least: int, hashes: int) -> DataFrame:
    """(token, doc_id) of all compact windows; a token ends in the number of its hash function."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler()
        for batch in batches:
            found = [np.unique(Windows(*shingle(text.as_py() or b""), least, hashes).tokens) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)),
                                              pa.array(np.repeat(batch.column(0).to_numpy(), [len(x) for x in found]))], ["token", "doc_id"])

    return rows.mapInArrow(run, "token long, doc_id long")


def over_runs(values: np.ndarray, size: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """`join` over each run of `size` values, put together from runs of doubled length that may overlap."""
    width = 1
    while 2 * width <= size:
        values, width = join(values[:-width], values[width:]), 2 * width
    return join(values[:len(values) - size + width], values[size - width:]) if size > width else values


def held_windows(text: bytes, held: np.ndarray, shingle: Shingler, least: int, hashes: int) -> tuple[Windows, np.ndarray, np.ndarray, np.ndarray]:
    """A text's windows, its shingles, those windows whose token is among `held` (sorted), and where in `held`."""
    starts, ends, base = shingle(text)
    own = Windows(starts, ends, base, least, hashes)
    at = np.minimum(np.searchsorted(held, own.tokens), len(held) - 1)
    kept = np.flatnonzero(held[at] == own.tokens)
    return own, base, kept, at[kept]


def lists(batch: pa.RecordBatch, column: str) -> Iterator[dict[str, np.ndarray]]:
    """The arrays of structs in a column, row by row, as numpy arrays; NULL is an empty one."""
    cells = batch.column(column)
    offsets, fields = cells.offsets.to_numpy(), cells.type.value_type
    parts = {fields.field(i).name: cells.values.field(i).to_numpy(zero_copy_only=False) for i in range(fields.num_fields)}
    for low, high in zip(offsets, offsets[1:]):
        yield {name: values[low:high] for name, values in parts.items()}


def partners(marked: DataFrame, least: int, hashes: int, min_hashes: int) -> DataFrame:
    """(found_in, source_id, first, part): what a document may share with the first holder of its tokens.

    The part reaches over all windows that name the source, which must be of `min_hashes` functions or more.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler()
        for batch in batches:
            out = []
            for doc, text, held in zip(batch.column("doc_id").to_pylist(), batch.column("text"), lists(batch, "held")):
                earlier = held["source_id"] < doc
                if not earlier.any():
                    continue
                order = np.argsort(held["token"].view(np.uint64))
                text = text.as_py()
                own, _, kept, at = held_windows(text, held["token"].view(np.uint64)[order], shingle, least, hashes)
                source = held["source_id"][order][at]
                for one in np.unique(source[source < doc]):
                    mine = kept[source == one]
                    if len(np.unique(own.tokens[mine] & np.uint64(hashes - 1))) >= min_hashes:
                        first, last = int(own.first[mine].min()), int(own.last[mine].max())
                        out.append((doc, int(one), first, text[first:last]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                                                 ["found_in", "source_id", "first", "part"])

    return marked.mapInArrow(run, "found_in long, source_id long, first int, part binary")


def stretches(marked: DataFrame, least: int, hashes: int, min_hashes: int) -> DataFrame:
    """(key, doc_id, first, last): keys of the stretches of text that may have partners other than the first holders.

    Only windows whose token more than two documents hold matter: in a group of two the other one is the partner. One key
    stands for the exact text of the shortest passage, unless it lies in one of `solved`, which has a partner already, and
    one for each choice of `min_hashes` tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, follow = Shingler(), lambda a, b: mixed(a * np.uint64(FACTOR) + b)
        for batch in batches:
            out = []
            for doc, text, held, solved in zip(batch.column("doc_id").to_pylist(), batch.column("text"), lists(batch, "held"), lists(batch, "solved")):
                if not held["crowded"].any():
                    continue
                order = np.argsort(held["token"].view(np.uint64))
                text = text.as_py()
                own, base, kept, where = held_windows(text, held["token"].view(np.uint64)[order], shingle, least, hashes)
                token, first, last, crowded = own.tokens[kept], own.first[kept], own.last[kept], held["crowded"][order][where]
                at = np.full((hashes, len(base) - least + 1), -1)  # the window of each hash function by the passage's start
                for n, (k, a, b) in enumerate(zip((token & np.uint64(hashes - 1)).tolist(), own.begin[kept].tolist(), own.until[kept].tolist())):
                    at[k, a:b + 1] = n
                full = (at >= 0) & crowded[at]
                # An exact copy shares all tokens.
                exact = (at >= 0).all(axis=0) & (full.sum(axis=0) > hashes - min_hashes)
                if len(solved["start"]) and exact.any():
                    starts, ends, _ = shingle(text)
                    begins, finishes = starts[:at.shape[1]], ends[least + SHINGLE - 2:]
                    for a, b in zip(solved["start"].tolist(), solved["end"].tolist()):
                        exact[np.searchsorted(begins, a):np.searchsorted(finishes, b, "right")] = False
                places = np.flatnonzero(exact)
                if len(places):
                    around = at[:, places]
                    out.append((over_runs(base, least, follow)[places], first[around].min(axis=0), last[around].max(axis=0), doc))
                for chosen in combinations(range(hashes), min_hashes):
                    some = at[list(chosen)]
                    some = some[:, (some >= 0).all(axis=0) & full[list(chosen)].any(axis=0)]
                    some = some[:, (np.diff(some, prepend=-1) != 0).any(axis=0)]
                    if some.size:
                        key = token[some[0]]
                        for n in some[1:]:
                            key = follow(key, token[n])
                        out.append((key, first[some].min(axis=0), last[some].max(axis=0), doc))
            if out:
                keys, firsts, lasts, docs = zip(*out)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(docs, np.int64), [len(k) for k in keys])),
                    *[pa.array(np.concatenate(x).astype(np.int32)) for x in (firsts, lasts)]], ["key", "doc_id", "first", "last"])

    return marked.mapInArrow(run, "key long, doc_id long, first int, last int")


def aligned(own: np.ndarray, other: np.ndarray, order: np.ndarray, similarity: float, least: int) -> list[tuple[int, int, int, int, float]]:
    """The longest stretches (i, i_end, j, j_end, Jaccard) of at least `least` shingles of `own` that are as similar to one of `other`.

    Common shingles must lie in the same order in both; `order` sorts `other`. Stretches may overlap.
    """
    ranked = other[order]
    at = np.searchsorted(ranked, own)
    i = np.flatnonzero((at < len(ranked)) & (ranked[np.minimum(at, len(ranked) - 1)] == own))
    if not len(i):
        return []
    j = order[at[i]]
    # A shingle that occurs more than once in `other` is taken where its neighbours are, as far as it occurs there.
    single = np.searchsorted(ranked, own[i], "right") - at[i] == 1
    if single.any() and not single.all():
        place = np.arange(len(i))
        before = np.maximum.accumulate(np.where(single, place, -1))
        after = np.minimum.accumulate(np.where(single, place, len(i))[::-1])[::-1]
        for near in (np.where(after < len(i), after, before), np.where(before >= 0, before, after)):
            guess = i - i[near] + j[near]
            fits = ~single & (guess >= 0) & (guess < len(other))
            fits[fits] = other[guess[fits]] == own[i[fits]]
            j = np.where(fits, guess, j)
    di, dj = np.diff(i), np.diff(j)
    # A stretch is similar enough if its common shingles make up for all that are missing on either side.
    weight = similarity / (1 - similarity) if similarity < 1 else len(own) + len(other)
    cost = weight * (di - 1 + np.where(dj < 0, len(own) + len(other), np.maximum(dj - 1, 0)))
    breaks = np.flatnonzero(cost > 0)
    bounds = np.concatenate([[0], breaks + 1, [len(i)]])
    gains, losses = np.diff(bounds), cost[breaks]
    found, seen, ranges = [], set(), [(0, len(gains))]
    while ranges:
        low, high = ranges.pop()
        for first, end in longest_stretches(gains[low:high], losses[low:high - 1]):
            first, end = low + first, low + end
            a, b = bounds[first], bounds[end] - 1
            if i[b] + 1 - i[a] < least or (first, end) in seen:
                continue
            seen.add((first, end))
            x, y = np.unique(own[i[a]:i[b] + 1]), np.unique(other[j[a]:j[b] + 1])
            both = len(np.intersect1d(x, y, assume_unique=True))
            jaccard = both / (len(x) + len(y) - both)
            if jaccard >= similarity:
                found.append((int(i[a]), int(i[b]) + 1, int(j[a]), int(j[b]) + 1, jaccard))
            elif end - first > 1:  # repeated shingles count once in the sets: look on both sides of the widest gap
                cut = first + 1 + int(losses[first:end - 1].argmax())
                ranges += [(first, cut), (cut, end)]
    return found


def longest_stretches(gains: np.ndarray, losses: np.ndarray) -> list[tuple[int, int]]:
    """All stretches [first, end) of runs whose `gains` reach the `losses` between them and that no longer one holds."""
    lost = np.concatenate([[0.0], np.cumsum(losses)])
    total = np.cumsum(gains)
    highest = np.maximum.accumulate((total - lost)[::-1])  # from each run to the last, the last first
    ends = len(gains) - np.searchsorted(highest, total - gains - lost - 1e-6)
    longer = np.diff(np.maximum.accumulate(ends), prepend=0) > 0
    return [(int(first), int(ends[first])) for first in np.flatnonzero(longer)]


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50, similarity: float = 0.8,
                      hashes: int = 4, min_hashes: int = 2) -> DataFrame:
    """Passages of at least `min_words` words that an earlier document (by doc_id) holds too, one row each.

    Columns: doc_id, start, end, n_words, source_id, source_start, source_end, similarity. Places are bytes of the UTF-8
    texts, the end exclusive; similarity is the Jaccard similarity of the two passages' sets of five-word shingles, at
    least the one asked for. `hashes`, a power of two, is the number of hash functions, of which `min_hashes` must agree.
    A passage is as long as it stays that similar, so passages may overlap, and one may be listed against several sources. Texts that are NULL or too short have none, nor have rows with a
    NULL doc_id; rows repeated under one doc_id count as one document.
    """
    rows, least = texts(docs, doc_id, text), min_words - SHINGLE + 1
    found = tokens(rows, least, hashes)
    # Stored, since two plans read it.
    shared = stored(found.groupBy("token").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("l"), (F.count("*") > 2).alias("crowded"))
                    .where("source_id < l").drop("l"))
    held = found.join(shared, "token").groupBy(F.col("doc_id").alias("held_by")).agg(F.collect_list(F.struct("token", "source_id", "crowded")).alias("held"))
    marked = rows.join(held, F.col("doc_id") == F.col("held_by")).select("doc_id", "text", "held")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, source, held = Shingler(), None, None
        for batch in batches:
            out = []
            for doc, first, part, other, text in zip(*[batch.column(i).to_pylist() for i in range(4)], batch.column(4)):
                if source != other:  # one source's pairs mostly follow each other
                    starts, ends, tokens = shingle(text.as_py())
                    source, held = other, (starts, ends, tokens, np.argsort(tokens, kind="stable"))
                starts, ends, tokens, order = held
                s, e, own = shingle(part)
                for i, i_end, j, j_end, jaccard in aligned(own, tokens, order, similarity, least):
                    out.append((doc, first + int(s[i]), first + int(e[i_end + SHINGLE - 2]), i_end - i + SHINGLE - 1,
                                other, int(starts[j]), int(ends[j_end + SHINGLE - 2]), jaccard))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], columns)

    schema = "doc_id long, start long, end long, n_words long, source_id long, source_start long, source_end long, similarity double"
    columns = [c.split()[0] for c in schema.split(", ")]

    def compared(parts: DataFrame) -> DataFrame:
        # Joined under its own column names, the documents' exchange by doc_id serves all joins.
        both = parts.join(rows, F.col("source_id") == F.col("doc_id")).select("found_in", "first", "part", "source_id", "text")
        return both.mapInArrow(compare, schema)

    # Both users of the first passages read all their columns in this partitioning, so they are only compared once.
    near = compared(partners(marked, least, hashes, min_hashes)).repartition("doc_id")
    solved = near.groupBy(F.col("doc_id").alias("solved_in")).agg(F.collect_list(F.struct(*columns)).alias("solved"))
    left = marked.join(solved, F.col("doc_id") == F.col("solved_in"), "left").select("doc_id", "text", "held", "solved")
    keys = stretches(left.where(F.exists("held", lambda h: h["crowded"])), least, hashes, min_hashes)
    holders = keys.groupBy("key").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("l")).where("source_id < l").drop("l")
    further = keys.join(holders, "key").where("doc_id > source_id").groupBy(F.col("doc_id").alias("found_in"), "source_id") \
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    parts = rows.join(further, F.col("doc_id") == F.col("found_in")) \
        .select("found_in", "first", "source_id", F.substring("text", F.col("first") + 1, F.col("last") - F.col("first")).alias("part"))
    return near.unionByName(compared(parts)).distinct()


def without(text: Column, spans: Column) -> Column:
    """A text in bytes without the given spans, an array of (start, end) sorted by start; they may overlap."""
    begin = lambda i: F.coalesce(F.array_max(F.transform(F.slice(spans, F.lit(1), i), lambda s: s["end"])), F.lit(0))
    piece = lambda start, length: F.substring(text, (start + 1).cast("int"), length.cast("int")).cast("string")
    kept = F.transform(spans, lambda s, i: piece(begin(i), F.greatest(s["start"] - begin(i), F.lit(0))))
    return F.concat(F.array_join(kept, ""), piece(begin(F.size(spans)), F.octet_length(text)))
