"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

Each language's profile is the ranking of its most frequent letter n-grams (one to three letters, word borders
included) over all training texts. A text is ranked the same way, and the language with the smallest out-of-place
distance wins: the sum, over the text's n-grams, of how far each stands from its place in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Profiles are sent to every task; the number of languages bounds them.
MAX_LANGUAGES = 10_000
#: Characters taken at a time, so that a very long text needs no long arrays.
CHUNK = 1 << 20


def letter_grams(text: str, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of one to three characters and their counts; all but letters count as blanks.

    `known` caches per code point: 1 for a letter, 2 for anything else, 0 if not yet looked up.
    """
    keys, counts = [], []
    for at in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[at:at + CHUNK + 2].lower().encode("utf-32-le", "replace"), np.uint32)
        new = np.unique(codes[known[codes] == 0])
        known[new] = [1 if chr(c).isalpha() else 2 for c in new.tolist()]
        letter = known[codes] == 1
        c = np.where(letter, codes, 0).astype(np.int64)
        if at + CHUNK < len(text):  # n-grams that start in the next chunk are counted there
            one, two = c[:-2], (c[:-2] << 21) | c[1:-1]
            take1, take2 = letter[:-2], letter[:-2] | letter[1:-1]
        else:
            one, two, take1, take2 = c, (c[:-1] << 21) | c[1:], letter, letter[:-1] | letter[1:]
        three = (c[:-2] << 42) | (c[1:-1] << 21) | c[2:]
        # A leading blank has code 0, so the length is told apart by the sign and the lowest bit left free.
        found = np.concatenate([one[take1] * 4, two[take2] * 4 + 1, three[letter[1:-1]] ^ np.int64(-1 << 63)])
        k, n = np.unique(found, return_counts=True)
        keys.append(k)
        counts.append(n)
    return totals(keys, counts)


def totals(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if len(keys) == 1:
        return keys[0], counts[0]
    k, at = np.unique(np.concatenate([np.empty(0, np.int64), *keys]), return_inverse=True)
    return k, np.bincount(at, np.concatenate([np.empty(0), *counts]), len(k)).astype(np.int64)


def decoded(value: bytes | None) -> str:
    return (value or b"").decode("utf-8", "replace")


def learn_profiles(training: DataFrame, text: str = "text", lang: str = "lang", size: int = 300) -> list[tuple[str, int, int]]:
    """(language, n-gram, rank from 0) of the `size` most frequent n-grams of each language, over all rows given.

    Rows whose language or text is NULL teach nothing. Ties rank by n-gram, so that reruns agree.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0x110000, np.uint8)
        held: dict[str, tuple[list[np.ndarray], list[np.ndarray]]] = {}

        def out(name: str) -> pa.RecordBatch:
            k, n = totals(*held.pop(name))
            return pa.RecordBatch.from_arrays([pa.array([name] * len(k), pa.string()), pa.array(k), pa.array(n)], ["lang", "gram", "n"])

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys, counts = held.setdefault(name, ([], []))
                k, n = letter_grams(decoded(value.as_py()), known)
                keys.append(k)
                counts.append(n)
                if len(keys) >= 256:
                    held[name] = tuple([x] for x in totals(keys, counts))
                    if len(held[name][0][0]) > 1 << 20:
                        yield out(name)
        yield from map(out, list(held))

    rows = training.select(F.col(lang).alias("lang"), F.col(text).cast("binary").alias("text")).dropna()
    counts = rows.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
    found = [tuple(r) for r in best.select("lang", "gram", "rank").limit(MAX_LANGUAGES * size + 1).collect()]
    if len(found) > MAX_LANGUAGES * size:
        raise ValueError(f"more than {MAX_LANGUAGES} languages to learn")
    return found


def identify(docs: DataFrame, profiles: list[tuple[str, int, int]], doc_id: str = "doc_id", text: str = "text",
             size: int = 300) -> DataFrame:
    """(doc_id, lang_pred, score) for every document, from its text alone.

    score is 1 minus the distance's share of the largest possible one: 1 for the profile's own ranking, 0 for a text
    that has no n-gram of the profile. A NULL text or one without letters, or no profiles at all, gives ``und`` and 0.
    Equal distances go to the first language by name. Repeated rows stay.
    """
    names = sorted({name for name, _, _ in profiles})
    grams = np.unique(np.array([g for _, g, _ in profiles], np.int64))
    ranks = np.full((len(grams) + 1, len(names)), -1, np.int32)  # the last row: in no profile
    for name, gram, rank in profiles:
        ranks[np.searchsorted(grams, gram), names.index(name)] = rank

    def best(value: str, known: np.ndarray) -> tuple[str, float]:
        keys, counts = letter_grams(value, known)
        if not len(keys) or not names:
            return UNKNOWN, 0.0
        own = keys[np.lexsort((keys, -counts))[:size]]
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        places = ranks[np.where(grams[at] == own, at, len(grams))]
        away = np.where(places < 0, size, np.abs(places - np.arange(len(own))[:, None])).sum(axis=0)
        k = int(away.argmin())
        return names[k], 1 - float(away[k]) / (size * len(own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0x110000, np.uint8)
        for batch in batches:
            found = [best(decoded(x.as_py()), known) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()),
                                              pa.array([y for _, y in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
