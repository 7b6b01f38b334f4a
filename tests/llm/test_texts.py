"""Language, quality rules, licences, token encoding, packing, lengths and mixing on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightlens.llm import language, lengths, licences, mixing, packing, quality, tokens

SAMPLES = {
    "en": "the ship left the harbour in the morning and the crew was happy with the weather on that day",
    "de": "das schiff verließ den hafen am morgen und die mannschaft freute sich über das wetter an diesem tag",
    "fr": "le navire a quitté le port dans la matinée et l'équipage était content du temps qu'il faisait ce jour",
}
ODD = [None, "", " \n\t", "12 %% !!", "a", "<|endoftext|> end", "naïve café x \U0001F600", "word " * 30000, "tail"]


def scrambled(lang: str, n: int, rng: random.Random) -> str:
    return " ".join(rng.choices(SAMPLES[lang].split(), k=n))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(8, "tail", "x")], "doc_id long, text string, length string")


def test_language_of_texts_not_learned_from(spark, odd):
    rng = random.Random(0)
    rows = [(i, scrambled(lang, 30, rng), lang) for i, lang in enumerate(list(SAMPLES) * 40)]
    frame = spark.createDataFrame(rows + [(500, None, "en"), (501, "text", None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(frame.where("doc_id < 60 or doc_id >= 500"))
    got = {r.doc_id: r for r in language.identify(frame, profiles).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert all(0 < r.score <= 1 for i, r in got.items() if i < 500)
    found = {(r.doc_id, r.lang_pred, r.score) for r in language.identify(odd, profiles).where("doc_id < 4").collect()}
    assert found == {(i, "und", 0.0) for i in range(4)}
    assert language.identify(odd, []).where("lang_pred <> 'und'").count() == 0


def test_long_texts_count_as_whole():
    known = np.zeros(0x110000, np.uint8)
    text = scrambled("de", 400, random.Random(1))
    whole, old = language.letter_grams(text, known), language.CHUNK
    try:
        language.CHUNK = 100
        parts = language.letter_grams(text, known)
    finally:
        language.CHUNK = old
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_brute_force(spark, odd):
    rng = random.Random(4)
    line = lambda: " ".join(rng.choices("a b c dd ee $x |".split(), k=rng.randint(0, 12)))
    rows = [(100 + i, rng.choice(["\n", " ", "\r\n"]).join(line() for _ in range(rng.randint(1, 12))), "x") for i in range(80)]
    frame = odd.unionByName(spark.createDataFrame(rows, odd.schema))
    texts = {i: t or "" for i, t, _ in frame.collect()}
    got = quality.judge(frame).collect()
    assert len(got) == len(rows) + len(ODD) + 1
    for r in got:
        want = reference_counts(texts[r.doc_id])
        assert tuple(r)[1:6] == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_quality_rules_keep_prose_and_reject_junk(spark):
    rng = random.Random(5)
    good = [" ".join(rng.sample([f"{a}{b}" for a in ("ba", "Ru", "ti", "so") for b in "den lar mis ton ves pod gim".split()], 28)) for _ in range(5)]
    bad = [" ".join(w.upper() + "!!" for w in good[0].split()), " ".join(w + "$$$" for w in good[1].split()), " | ".join(good[2].split())]
    frame = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    assert {r.doc_id for r in quality.judge(frame).where("kept").collect()} == set(range(5))


def test_licences_and_texts_that_only_sound_alike(spark, odd):
    texts = ["Some words.\nReleased under the MIT License.\nMore words.", "Licensed under the Apache License, Version 2.0.",
             "This file is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License.",
             "The driver lost his license under the old rules of the general public.", "Nothing of the kind is said in this plain text."]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.find_licences(frame).collect()}
    assert found == {(0, 1, "mit"), (1, 0, "apache"), (2, 0, "gpl")}
    assert licences.find_licences(odd).count() == 0


def test_reserved_rights_and_licences_of_no_known_family(spark):
    # Made up for the test, the last licence included.
    texts = ["Some words.\nAll rights reserved.", "This program is made available under the terms of the Eclipse Public License 2.0.",
             "Licensed under the Harbour Community License, version 4.", "He reserved a table and was right.", "The ship left the harbour in the morning."]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.find_licences(frame).collect()}
    assert found == {(0, 1, "all-rights-reserved"), (1, 0, "unknown"), (2, 0, "unknown")}


def test_ids_equal_those_of_the_tokenizers_library():
    coder = tokens.encoder(tokens.read_vocabulary())
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    for text in [t or "" for t in ODD] + list(SAMPLES.values()) + ["    \x85 a\r\n\n b  ", "I'll 12½ !?" * 50]:
        assert tokens.encode(coder, text).tolist() == other.encode(text, add_special_tokens=False).ids


def test_packed_pieces_give_every_document_back(spark, odd):
    rng = random.Random(6)
    frame = odd.unionByName(spark.createDataFrame([(100 + i, scrambled("fr", rng.randint(1, 900), rng) + ".", "x") for i in range(60)], odd.schema)).repartition(3)
    rows = packing.pack(frame, context=256).withColumn("crc", F.crc32("ids")).collect()
    coder = tokens.encoder(tokens.read_vocabulary())
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
        assert r.length * 4 == len(r.ids) and r.length > 0 and r.crc == zlib.crc32(r.ids)
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [sum(p.length for p in parts[:i]) for i in range(len(parts))]
        assert sum(r.length for r in parts) <= 256
    texts = Counter((i, t or "") for i, t, _ in frame.collect())
    for (doc, text), times in texts.items():
        ids = [*tokens.encode(coder, text).tolist(), 0]
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert sum(r.length for r in own) == times * len(ids)
        assert all(np.frombuffer(r.ids, "<u4").tolist() == ids[r.start:r.start + r.length] and r.doc_tokens == len(ids) for r in own)
    total = sum(r.length for r in rows)
    assert len(sequences) * 256 - total < 0.05 * total + 3 * 256


def test_cuts_cost_as_little_as_brute_force():
    rng = random.Random(7)
    for _ in range(30):
        charge = np.array([0] + [rng.choice([-1, 0, 2, 5]) for _ in range(30)] + [0])
        charge[::4] = np.maximum(charge[::4], 0)
        best = [0] + [10 ** 9] * 31
        for j in range(1, 32):
            if charge[j] >= 0:
                best[j] = min(best[i] + 8 - (j - i) + charge[j] for i in range(max(0, j - 8), j) if charge[i] >= 0)
        ends = packing.cuts(charge, 8, last=True)
        assert ends[-1] == 31 and sum(8 - (b - a) + charge[b] for a, b in zip([0, *ends], ends)) == best[31]


def test_length_histogram_answers_every_limit(spark, odd):
    coder = tokens.encoder(tokens.read_vocabulary())
    sizes = [len(tokens.encode(coder, t or "")) for t in [*ODD, "tail"]]
    table = lengths.length_histogram(odd)
    for r in table.collect():
        longer = [n for n in sizes if n > r.length]
        assert (r.n_docs, r.longer_docs, r.longer_tokens) == (sizes.count(r.length), len(longer), sum(longer))
        assert r.truncated_tokens == sum(min(n, r.length) for n in sizes)
    assert tuple(lengths.at_limit(table, 5).first()) == (sum(n > 5 for n in sizes), sum(sizes), sum(min(n, 5) for n in sizes))
    assert lengths.length_quantile(table, 0.5).first()[0] == sorted(sizes)[4]
    assert lengths.length_histogram(odd.limit(0)).count() == 0


def shared_targets(sizes: dict, weights=(5, 2, 1)) -> dict:
    """Targets by handing on the excess again and again."""
    keys = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {k: weights[i % 3] for i, k in enumerate(keys)}
    target, free, rest = dict.fromkeys(keys, 0.0), set(keys), 1.5 * sum(sizes.values())
    while rest > 1e-9 and free:
        unit = rest / sum(weight[k] for k in free)
        rest = 0.0
        for k in list(free):
            target[k] += unit * weight[k]
            if target[k] >= 2 * sizes[k]:
                rest += target[k] - 2 * sizes[k]
                target[k] = 2.0 * sizes[k]
                free.discard(k)
    return target


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * rng.choice([0, 3, 50, 400])), rng.choice(["hot"] * 8 + ["b", "c", "d", None])) for i in range(400)]
    frame = spark.createDataFrame(rows + [(900, None, "empty")], "doc_id long, text string, source string")
    runs = [sorted(map(str, mixing.mix(f, shard_words=4000).collect())) for f in (frame, frame.repartition(7))]
    assert runs[0] == runs[1]
    got = mixing.mix(frame, shard_words=4000).collect()
    sizes = {s: sum(r.size for r in got if r.source == s) for s in {r.source for r in got}}
    targets = shared_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert all(r.source_size == size and r.target == pytest.approx(targets[source]) and 0 <= r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - targets[source]) <= 16 * (1 + size // 2000)
    assert mixing.mix(frame.limit(0)).count() == 0


def test_quotas_follow_the_highest_quotients(spark):
    targets = [5000, 3100, 3100, 90, 17, 3]
    rows = [("s", i, float(t), 10 ** 6) for i, t in enumerate(targets)]
    got = {r.shard: r.blocks for r in mixing.quotas(spark.createDataFrame(rows, "source string, shard long, target double, most long"), 10).collect()}
    seats = [0] * len(targets)
    for _ in range(round(sum(targets) / 10)):
        best = max(range(len(targets)), key=lambda i: (targets[i] / (2 * seats[i] + 1), -i))
        seats[best] += 1
    assert [got[i] for i in range(len(targets))] == seats
