"""Licence notices in texts, found by a trained paragraph classifier, in DataFrame functions and Spark ML only.

A multinomial logistic regression over the word pairs and triples of a paragraph tells licence families apart from each
other and from ordinary text. It learns from fragments of the notices below, from the usual phrases filled with each
licence's names, and from paragraphs of the corpus. The probability a family must reach is set on paragraphs held back from
training, among them ordinary sentences about licences. A prediction counts only if the paragraph also shares most of its
wording with one of the family's notices. Licence wording that fits no family, as of licences that are none of these, is
reported as unknown, with a threshold of its own.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import first_rows, stored

OTHER, UNKNOWN = "none", "unknown"
#: Lines with such words teach nothing about ordinary text, and only they can be notices of an unknown family.
WORDING = r"(?i)licen[cs]|copyright|public domain|redistribut|rights (are )?reserved|permission|warrant|\bcc[ -]?(0|by)\b|\bgpl|\bmpl"
#: Usual wordings of each family's notice.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "This project is released under the Apache 2.0 license.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software",
        "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of "
        "merchantability, fitness for a particular purpose and noninfringement.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Distributed under the GNU Lesser General Public License, version 2.1 or later.",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "creative-commons": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution License.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work (CC0 1.0).",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "(c) 2020 the company. All rights are reserved.",
        "All rights are reserved by the publisher.",
        "Copyright (c) the authors. All rights reserved.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means without the prior written permission "
        "of the publisher.",
    ],
}
#: Names and short forms that stand for each family.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0"],
    "mit": ["MIT license", "MIT", "Expat license"],
    "gpl": ["GNU General Public License", "GNU GPL version 3", "GPLv2", "GPLv3", "GPL-3.0-or-later", "GPL-2.0-only", "LGPL-2.1", "GNU Affero General Public License", "AGPL-3.0"],
    "bsd": ["BSD license", "BSD 2-clause license", "BSD two-clause license", "BSD 3-clause license", "BSD-3-Clause", "BSD-2-Clause"],
    "mozilla": ["Mozilla Public License 2.0", "MPL-2.0", "MPL 2.0"],
    "creative-commons": ["Creative Commons Attribution license", "Creative Commons Attribution-ShareAlike 4.0 license", "CC0", "CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC-BY-4.0", "CC0-1.0"],
}
#: Names of licences that belong to none of the families, to teach the unknown class.
OTHER_NAMES = ["Eclipse Public License 2.0", "EPL-2.0", "Artistic License 2.0", "zlib license", "Boost Software License", "PostgreSQL license", "Example License, version 1.0",
               "license in the accompanying file", "SIL Open Font License", "company's own license"]
#: Phrases that a licence's name completes. Every fifth serves to set the thresholds.
PHRASES = ["Licensed under the {}.", "Released under {}.", "SPDX-License-Identifier: {}", "This project is licensed under the terms of the {}.", "Published under the {}.",
           "Distributed under the {}.", "License: {}", "The code is available under the {}.", "This work is made available under {}.", "Made available under the terms of the {}.",
           "{}", "This file is part of a program under the {}.", "See the {} for details.", "You may use this text under the {}.", "Subject to the {}."]
#: Made-up sentences that use the notices' words for something else. Every fifth serves to set the thresholds.
CONTRAST = [
    "The general public was not allowed to see the license of the driver.", "A new version of the software was released in spring.",
    "You may not use this door after midnight.", "The council granted the café a license to sell wine under the terms of the act.",
    "Her driving license was taken away under the new law.", "He studied in Cambridge under the supervision of a general.",
    "The work is subject to the approval of the committee.", "Please send a copy of the file to the following address.",
    "Fishing is permitted provided that a license was bought.", "The pub lost its license after the fire.",
    "A license fee pays for public television.", "The bank was licensed under a law of 1934.", "The rights of the workers were reserved for a later session.",
    "She asked for permission to leave the room.", "All seats on this train are reserved.", "The doctor has a license to practise in three states.",
    "Copyright law was the subject of his first lecture.", "The gun license costs forty pounds a year.", "They moved into the public domain of politics.",
    "The license of the radio station ends in June.",
]
FRAGMENT_WORDS = (6, 10, 16)


def terms(text: Column) -> Column:
    """Lower-case word pairs and triples."""
    one_spelling = F.regexp_replace(F.lower(text), "licence", "license")
    words = F.filter(F.split(one_spelling, r"[^\p{L}\p{N}.+-]+|\.(?=\s|$)"), lambda w: w != "")
    following = lambda w, n: F.transform(w[0], lambda x, i: F.concat_ws(" ", x, *[F.get(w[0], i + k) for k in range(1, n + 1)]))
    return F.flatten(F.transform(F.array(F.array(words)), lambda w: F.when(F.size(w[0]) < 2, F.array().cast("array<string>")).otherwise(
        F.concat(F.slice(following(w, 1), F.lit(1), F.size(w[0]) - 1), F.slice(following(w, 2), F.lit(1), F.greatest(F.size(w[0]) - 2, F.lit(0)))))))


def fragments(notices: dict[str, list[str]]) -> list[tuple[str, str]]:
    """(family, text): every notice whole and in overlapping pieces of several lengths."""
    found = []
    for family, texts in notices.items():
        for text in texts:
            words = text.split()
            found += [(family, text)] * 4
            found += [(family, " ".join(words[i:i + n])) for n in FRAGMENT_WORDS for i in range(0, len(words) - n + 1, 2)]
    return found


def phrased(names: list[str], held: bool) -> list[str]:
    return [phrase.format(name) for i, phrase in enumerate(PHRASES) for name in names if (i % 5 == 4) == held]


def find_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", notices: dict[str, list[str]] | None = None,
                  contrast: list[str] | None = None, sample_docs: int = 2000, overlap: float = 0.6) -> DataFrame:
    """One row per licence notice: doc_id, paragraph (from 0), family, probability, overlap, notice.

    Paragraphs are the text's lines. The classifier learns ordinary text from the paragraphs of `sample_docs` documents
    that name no licence; every paragraph of every document is classified. Licence wording that fits none of the families
    has the family "unknown", the probability that it is no ordinary text, and the overlap with the likeliest family. NULL and empty texts have no notice. Repeated
    rows are reported each.
    """
    spark = docs.sparkSession
    notices = notices or {family: texts + phrased(NAMES.get(family, []), held=False) for family, texts in NOTICES.items()}
    contrast = contrast or CONTRAST
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")) \
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "notice"))
    known = spark.createDataFrame([(f, x, False) for f, x in fragments({**notices, UNKNOWN: phrased(OTHER_NAMES, held=False)})]
                                  + [(OTHER, x, i % 5 == 4) for i, x in enumerate(contrast)] * 8, "family string, notice string, held boolean")
    ordinary = first_rows(docs.select(F.col(text).alias("text")), sample_docs).select(F.explode(F.split("text", "\n")).alias("notice")) \
        .where(~F.col("notice").rlike(WORDING)).select(F.lit(OTHER).alias("family"), "notice")
    training = stored(known.unionByName(ordinary.withColumn("held", F.xxhash64("notice") % 5 == 0)).select("family", terms(F.col("notice")).alias("terms"), "held"))
    names = [OTHER, *notices, UNKNOWN]
    label = F.array_position(F.array(*map(F.lit, names)), F.col("family")).cast("double") - 1
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(training.where(F.col("family") != OTHER))
    counted = vocabulary.transform(training).withColumn("label", label)
    # Given notices always teach; a fifth of the ordinary paragraphs, given and from the corpus, is kept for setting the thresholds.
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60).fit(counted.where(~F.col("held")))

    def classified(rows: DataFrame) -> DataFrame:
        p = F.slice(vector_to_array("probability"), 2, len(notices))
        scored = model.transform(vocabulary.transform(rows)).withColumn("licensed", 1 - F.get(vector_to_array("probability"), F.lit(0))) \
            .withColumn("p", p).withColumn("probability", F.array_max("p"))
        return scored.withColumn("family", F.get(F.array(*map(F.lit, notices)), (F.array_position("p", F.col("probability")) - 1).cast("int")))

    highest = classified(training.where((F.col("family") == OTHER) & F.col("held")).drop("family")).agg(F.max("probability"), F.max("licensed")).first()
    threshold, ordinary_most = max(0.5, highest[0] or 0.0), 0.5 if highest[1] is None else highest[1]

    wordings = spark.createDataFrame([(f, x) for f, texts in notices.items() for x in texts], "family string, wording string") \
        .groupBy("family").agg(F.collect_list(terms(F.col("wording"))).alias("wordings"))
    shared = F.array_max(F.transform("wordings", lambda w: F.try_divide(F.size(F.array_intersect(w, "terms")), F.least(F.size(F.array_distinct(w)), F.size(F.array_distinct("terms"))))))
    candidates = lines.withColumn("terms", terms(F.col("notice"))).where(F.size("terms") > 0)
    fits = (F.col("probability") >= threshold) & (F.col("overlap") >= overlap)
    unknown = (F.col("licensed") > ordinary_most) & F.col("notice").rlike(WORDING)
    return (classified(candidates).where((F.col("probability") >= threshold) | unknown)
            .select("doc_id", "paragraph", "notice", "terms", "family", "probability", "licensed")
            .join(F.broadcast(wordings), "family").withColumn("overlap", shared).where(fits | unknown)
            .select("doc_id", "paragraph", F.when(fits, F.col("family")).otherwise(UNKNOWN).alias("family"),
                    F.when(fits, F.col("probability")).otherwise(F.col("licensed")).alias("probability"), "overlap", "notice"))
