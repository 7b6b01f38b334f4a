"""Licence notices whose wording is in no list of the scanner, and sentences that only speak of licences."""

from __future__ import annotations

from collections import defaultdict

import pytest

from freightlens.llm import licences

# Made-up notices of the usual kinds.
NOTICES = {
    "apache": ["SPDX-License-Identifier: Apache-2.0", "This library is distributed under the Apache License 2.0, see below.", "Our code is free to use under the Apache 2.0 licence."],
    "mit": ["SPDX-License-Identifier: MIT", "MIT License", "The plugin is available under the MIT licence.",
            "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED"],
    "gpl": ["Distributed under the GPLv2.", "All scripts here are licensed under the GNU General Public License."],
    "bsd": ["These tools are released under the BSD two-clause licence.", "SPDX-License-Identifier: BSD-3-Clause"],
    "mozilla": ["Covered by the Mozilla Public License 2.0."],
    "creative-commons": ["Published under CC0.", "Photos are licensed under CC BY-SA 4.0."],
    "all-rights-reserved": ["(c) 2020 Example Ltd. All rights are reserved.", "Copyright 2019 Some Press. All rights reserved."],
    "unknown": ["Licensed under the EUPL, version 1.2.", "Released under the Open Example Licence."],
}
SENTENCES = ["The driver showed his license to the officer.", "A license to fish in the lake costs ten euros.", "The restaurant got its licence back in May.", "He gave us permission to cross the field.",
             "The exhibition is open to the public.", "Copyright was not discussed at the meeting.", "Two seats were reserved for the guests.", "The apache tribes lived in the south-west."]


@pytest.fixture(scope="module")
def found(spark):
    filler = "The harbour was quiet and the boats lay still in the evening light.\nNobody spoke of it again until the spring."
    texts = [(f, x) for f, x in [(f, x) for f, xs in NOTICES.items() for x in xs] + [("none", x) for x in SENTENCES]]
    rows = [(i, f"{filler}\n{x}\n{filler}", f) for i, (f, x) in enumerate(texts)] + [(900, None, "none"), (901, "", "none"), (902, filler * 3000, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    got = defaultdict(list)
    for r in licences.find_licences(docs).collect():
        got[r.doc_id].append((r.paragraph, r.family))
    return texts, got


def test_new_notices_are_found(found):
    texts, got = found
    known = [(i, f) for i, (f, _) in enumerate(texts) if f != "none"]
    missed = [texts[i] for i, _ in known if (2 not in [p for p, _ in got[i]])]
    named = [texts[i] for i, f in known if (2, f) in got[i]]
    assert len(missed) <= 1, missed
    assert len(named) >= 0.85 * len(known), [(texts[i], got[i]) for i, f in known if (2, f) not in got[i]]


def test_ordinary_text_is_left_alone(found):
    texts, got = found
    alarms = [(texts[i] if i < len(texts) else i, rows) for i, rows in got.items() if i >= len(texts) or texts[i][0] == "none" or {p for p, _ in rows} != {2}]
    assert len([a for a in alarms if a[1]]) <= 1, alarms


def test_empty_table(spark):
    assert licences.find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
