"""Leaked benchmark items against a search word by word."""

from __future__ import annotations

import random
import re

import pytest

from compare import CORPUS, assert_matches
from freightlens.llm import leaks, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def reference(docs, items):
    found = {}
    for d, text, *_ in docs:
        own, hit, ids = words(text), set(), set()
        for item, it in items:
            w = words(it)
            n = min(len(w), 10)
            grams = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in grams:
                    hit |= set(range(i, i + n))
                    ids |= {str(item)} - {"None"}
        found[d] = (len(own), sorted(hit), sorted(ids))
    return found


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(["Alpha", "beta", "ÉTÉ", "d4", "naïve", "ze"]) + str(rng.randrange(60)) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 12, 10, 9, 3, 2, 1, 15])]
    items += [(20, None), (21, "..."), (22, items[0][1]), (None, items[7][1]), (22, text(11))]
    pick = lambda i, a, b: ", ".join(words(items[i][1])[a:b]).upper().replace("É", "é")
    docs = [(0, text(50) + ". " + pick(0, 4, 20) + "!\n" + text(20)), (1, pick(1, 0, 9)), (2, "(" + pick(2, 0, 10) + ")"), (3, text(5) + " " + pick(3, 0, 9) + " " + pick(4, 0, 3)),
            (4, None), (5, ""), (6, "?! "), (7, f"{pick(0, 0, 12)} {pick(0, 5, 30)} x {pick(1, 0, 12)}"), (8, text(3000) + " " + pick(7, 1, 14)), (9, text(40)), (10, pick(5, 0, 2)), (11, pick(6, 0, 1) + "a")]
    return [(i, t, "clashing", 1) for i, t in docs], items


@pytest.mark.parametrize("most", [0, 10**6])
def test_leaks_match_a_search_word_by_word(spark, tables, most, monkeypatch):
    monkeypatch.setattr(leaks, "MOST_BROADCAST", most)
    docs, items = tables
    frame = spark.createDataFrame(docs, "doc_id long, text string, words string, hash int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, [p for s in r.spans for p in range(s["at"], s["end"])], r["items"]) for r in leaks.find_leaks(frame, bench).collect()}
    want = reference(docs, items)
    assert got == want
    clean = {d for d, (_, hit, _) in want.items() if not hit}
    whole = leaks.remove_leaks(frame, bench, whole_documents=True)
    assert whole.columns == frame.columns and {tuple(r) for r in whole.collect()} == {d for d in docs if d[0] in clean}
    cut = {r.doc_id: r.text for r in leaks.remove_leaks(frame, bench).collect()}
    left = {d: [w for i, w in enumerate(words(t)) if i not in want[d][1]] for d, t, *_ in docs}
    assert set(cut) == {d for d in want if d in clean or left[d]}
    assert all(cut[d] == t if d in clean else words(cut[d]) == left[d] for d, t, *_ in docs if d in cut)


def test_repeated_ids_and_empty_tables(spark, tables):
    docs, items = tables
    twice = spark.createDataFrame([(1, docs[0][1]), (1, docs[9][1]), (None, docs[0][1]), (1, docs[0][1])], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = [len(reference([(0, docs[i][1])], items)[0][1]) for i in (0, 9)]
    assert sorted(r.n_hit for r in leaks.find_leaks(twice, bench).collect()) == sorted([want[0]] * 3 + [want[1]])
    assert leaks.find_leaks(twice.limit(0), bench).count() == 0
    assert {(r.n_hit, len(r["items"])) for r in leaks.find_leaks(twice, bench.limit(0)).collect()} == {(0, 0)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_leaks_in_the_standard_tables(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_matches(queries.leaked_benchmarks(spark, folder), folder, queries.LEAKED_BENCHMARKS_SQL, tables=CORPUS)
