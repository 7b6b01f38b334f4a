"""Near-duplicate vectors, documents and passages against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from freightlens.llm import embeddings, passages, simhash
from freightlens.llm.common import connected_components

WORDS = [f"w{i}" for i in range(3000)]


def smallest_reachable(ids, near):
    """Component label of each id, given which pairs are linked."""
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if near(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def reference_simhash(text: str | None) -> int:
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(5, 5), (None, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 31)}, **{i: 100 for i in range(101, 120)}}


def test_simhash_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(WORDS, k=rng.choice([1, 2, 3, 40, 200]))) for _ in range(40)]
    texts += [t + " more" for t in texts[:20] if len(t) > 300] + texts[:5] + [None, "", " \n", "Größe ÄB Ab\tc\x0bd", "x " * 70000]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    prints = {i: reference_simhash(t) for i, t, _ in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)


def test_simhash_links_across_cells_and_tiles(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(30)]
    prints = sorted({b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(12)} | set(base))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.links(spark.createDataFrame([(s,) for s in signed], "fp long"), radius=2, tile_rows=4)
    found = {r.node: r.root for r in connected_components(links).collect()}
    want = smallest_reachable(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {s: found.get(s, s) for s in signed} == want


def test_simhash_of_no_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_embeddings_match_brute_force_whatever_the_tiles(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(150, 32))
    vectors = [c + rng.normal(size=32) * 0.1 for c in centres for _ in range(2)] + [centres[0] + rng.normal(size=32) * 0.05 for _ in range(60)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, vectors[3].tolist()), (901, None), (902, [0.0] * 32), (903, [float("nan")] * 32),
                                                                (904, [None] + [1.0] * 31), (905, [1.0, 2.0]), (906, (3 * vectors[7]).tolist()),
                                                                (907, [3.0, 1.0, 2.0]), (908, [3.0, 1.01, 2.0]), (909, []), (910, [float("inf")] * 32), (911, vectors[3].tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    fine = {i: np.array(v) for i, v in rows if i < 901 or i in (905, 906, 907, 908, 911)}
    unit = {i: v / np.linalg.norm(v) for i, v in fine.items()}
    near = lambda a, b: a != b and a in unit and b in unit and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95
    ids = [i for i, _ in rows]
    links = {i: sum(near(i, j) for j in ids) for i in ids}
    for tile_rows in (16, 1024):
        got = {r.vec_id: r for r in embeddings.near_duplicates(frame, tile_rows=tile_rows).collect()}
        assert set(got) == set(ids)
        assert sum(got[i].n_links for i in ids) >= 0.97 * sum(links.values())
        assert all(got[i].n_links <= links[i] for i in ids)
        assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in (901, 902, 903, 904, 905, 909, 910))
        assert got[907].n_links == got[908].n_links == 1 and got[908].component_id == 907
        want = smallest_reachable(ids, near)
        assert sum(got[i].component_id == want[i] for i in ids) >= 0.97 * len(ids)


@pytest.mark.parametrize("count", [20_000, 10**7])
def test_pairs_at_the_threshold_meet_in_some_table(count):
    """Codes of vectors at a cosine of 0.95, filed as for `count` vectors."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = rng.normal(size=x.shape)
    y -= (y * x).sum(axis=1, keepdims=True) * x
    y = 0.95 * x + math.sqrt(1 - 0.95**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    mean, projection = embeddings.learn_rotation(x)
    codes = [np.packbits((v - mean) @ projection >= 0, axis=1, bitorder="little").view(np.uint64) for v in (x, y)]
    bits = embeddings.table_bits(count, 0.95, 0.99, 32)
    a, b = (embeddings.entries(c, bits) for c in codes)
    assert (a == b).any(axis=1).mean() >= 0.97
    assert (a[:2000] == a[2000:]).sum(axis=1).mean() * count < 100 * 32 * len(bits)


def test_embeddings_without_usable_rows(spark):
    frame = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, embeddings.near_duplicates(frame).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert embeddings.near_duplicates(frame.limit(0)).count() == 0


def test_passages_are_found_where_they_were_put(spark):
    rng = random.Random(3)
    text = lambda n: [rng.choice(WORDS) for _ in range(n)]
    shared, short, long = text(60), text(40), text(400)
    changed = long[:200] + ["other"] + long[201:]
    docs = {1: text(80) + shared + text(50), 2: text(300), 3: shared, 4: text(20) + short, 5: short + text(200), 6: text(10) + long, 7: changed + text(30),
            8: text(5) + [w.upper() for w in shared] + text(5), 9: ["same"] * 500, 10: ["same"] * 300}
    rows = [(i, "\n".join([" ".join(w[:30]), "  ".join(w[30:])]), 0) for i, w in docs.items()] + [(20, None, 0), (21, "", 0), (None, " ".join(shared), 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = passages.repeated_passages(frame).collect()
    texts = {i: (t or "").encode() for i, t, _ in rows}
    spans = {(r.doc_id, r.source_id): texts[r.doc_id][r.start:r.end].decode().lower().split() for r in found}
    assert set(spans) == {(3, 1), (8, 1), (7, 6), (10, 9)}
    assert spans[3, 1] == spans[8, 1] == shared and spans[7, 6] == changed
    assert all(r.n_words == len(spans[r.doc_id, r.source_id]) and r.similarity >= 0.8 for r in found)
    assert all(texts[r.source_id][r.source_start:r.source_end].decode().split()[:5] == spans[r.doc_id, r.source_id][:5] for r in found if r.doc_id in (3, 7, 8))


def test_cutting_overlapping_spans(spark):
    frame = spark.createDataFrame([("äbcdefghij", [(2, 4), (3, 6), (9, 11)]), ("xyz", [(0, 3)])], "text string, spans array<struct<start:long,end:long>>")
    assert [r[0] for r in frame.select(passages.without(F.col("text").cast("binary"), F.col("spans"))).collect()] == ["äfgh", ""]


def test_passages_with_changed_words(spark):
    rng = random.Random(5)
    text = lambda n: [rng.choice(WORDS) for _ in range(n)]
    docs, want = {}, {}
    for k, (n, places) in enumerate([(60, [30]), (80, [40]), (120, [60]), (130, [43, 86]), (200, [40, 80, 120, 160])]):
        passage = text(n)
        copy = ["other" if i in places else w for i, w in enumerate(passage)]
        docs[2 * k], docs[2 * k + 1] = text(70) + passage + text(30), text(20) + copy + text(90)
        want[2 * k + 1, 2 * k] = " ".join(copy)
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    found = passages.repeated_passages(frame).collect()
    assert {(r.doc_id, r.source_id): " ".join(docs[r.doc_id])[r.start:r.end] for r in found} == want
    assert len(found) == len(want) and all(r.similarity >= 0.8 for r in found)


def test_passages_whose_parts_stand_in_earlier_documents(spark):
    rng = random.Random(7)
    text = lambda n: [rng.choice(WORDS) for _ in range(n)]
    docs, want = [], {}
    for parts in [2] * 40 + [3] * 20:
        passage = text(60)
        size = 60 // parts
        docs += [text(60) + passage[i:i + size] + text(60) for i in range(0, 60, size)]
        docs += [text(40) + passage + text(70), text(90) + passage + text(20)]
        want[len(docs) - 1, len(docs) - 2] = " ".join(passage)
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    found = {(r.doc_id, r.source_id): " ".join(docs[r.doc_id])[r.start:r.end] for r in passages.repeated_passages(frame).collect()}
    assert found == want


def test_longest_stretches_match_brute_force():
    rng = random.Random(6)
    assert passages.longest_stretches(np.array([100, 60]), np.array([80])) == [(0, 2)]
    for n in [1, 2, 3, 8, 12] * 20:
        gains, losses = [rng.randint(1, 60) for _ in range(n)], [rng.choice([10, 40, 80]) for _ in range(n - 1)]
        fine = [(a, b) for a in range(n) for b in range(a + 1, n + 1) if sum(gains[a:b]) >= sum(losses[a:b - 1])]
        want = [(a, b) for a, b in fine if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in fine)]
        assert passages.longest_stretches(np.array(gains), np.array(losses)) == want
