"""Licence scans: which licence a passage of a document grants, by a trained classifier.

Passages are scored by a logistic regression on word n-grams, one set of weights per licence family
and one for "unknown", which covers other licences and versions, denials and mere mentions.  Each family
that is likelier than "unknown" is then compared with its templates, so a passage can grant several
licences.  Scans use DataFrame functions only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Short notices by which texts state their licence.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Distributed under the terms of the Apache License 2.0."],
    "bsd-3-clause": ["Released under the BSD 3-Clause License.",
                     "Use of this source code is governed by a BSD-style license."],
    "cc-by-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc0-1.0": ["Released under the CC0 1.0 Universal Public Domain Dedication.", "This work is dedicated to the public domain under CC0."],
    "gpl-2.0": ["This work is licensed under the GNU General Public License, version 2.", "Licensed under the GPL version 2."],
    "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GPL version 3."],
    "lgpl-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3.", "Licensed under the LGPL version 3."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License."],
    "mpl-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0.", "Released under the MPL 2.0."],
}
# Sentences of the licences themselves, their titles and the headers that they ask for in source files.
TEXTS = {
    "apache-2.0": ["Apache License, Version 2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd-3-clause": ["BSD 3-Clause License", "Redistribution and use in source and binary forms",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                     "following conditions are met:",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission."],
    "cc-by-4.0": ["Creative Commons Attribution 4.0 International Public License", "Creative Commons Attribution 4.0 International"],
    "cc-by-nc-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International Public License",
                     "Creative Commons Attribution-NonCommercial 4.0 International"],
    "cc-by-sa-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International Public License",
                     "Creative Commons Attribution-ShareAlike 4.0 International"],
    "cc0-1.0": ["Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal",
                "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work under CC0."],
    "gpl-2.0": ["GNU General Public License Version 2, June 1991",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "gpl-3.0": ["GNU General Public License Version 3, 29 June 2007",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "lgpl-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007",
                 "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                 "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "mit": ["MIT License", "The MIT License (MIT)",
            'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files '
            '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
            "so, subject to the following conditions:"],
    "mpl-2.0": ["Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}
SPDX = {"apache-2.0": ["Apache-2.0"], "bsd-3-clause": ["BSD-3-Clause"], "cc-by-4.0": ["CC-BY-4.0"], "cc-by-nc-4.0": ["CC-BY-NC-4.0"],
        "cc-by-sa-4.0": ["CC-BY-SA-4.0"], "cc0-1.0": ["CC0-1.0"], "gpl-2.0": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"],
        "gpl-3.0": ["GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"], "lgpl-3.0": ["LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"],
        "mit": ["MIT"], "mpl-2.0": ["MPL-2.0"]}
# All texts by which a family is learnt and confirmed.
TEMPLATES = {name: [*notices, *TEXTS[name], *(f"SPDX-License-Identifier: {i}" for i in SPDX[name])] for name, notices in NOTICES.items()}
# What the licences are called.  A name counts in a sentence that grants something, or where little else is said.
NAMES = {
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0"],
    "bsd-2-clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "bsd-3-clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD-3-Clause"],
    "cc-by-4.0": ["Creative Commons Attribution 4.0", "CC BY 4.0", "CC-BY-4.0"],
    "cc-by-nc-4.0": ["Creative Commons Attribution-NonCommercial 4.0", "CC BY-NC 4.0", "CC-BY-NC-4.0"],
    "cc-by-sa-4.0": ["Creative Commons Attribution-ShareAlike 4.0", "CC BY-SA 4.0", "CC-BY-SA-4.0"],
    "cc0-1.0": ["CC0 1.0", "CC0-1.0"],
    "gpl-2.0": ["GNU General Public License, version 2", "GNU General Public License 2", "GNU GPL version 2", "GPL version 2", "GPL 2", "GPL-2.0"],
    "gpl-3.0": ["GNU General Public License, version 3", "GNU General Public License 3", "GNU GPL version 3", "GPL version 3", "GPL 3", "GPL-3.0"],
    "lgpl-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License 3", "GNU LGPL version 3", "LGPL version 3",
                 "LGPL 3", "LGPL-3.0"],
    "mit": ["MIT License", "License: MIT"],
    "mpl-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL version 2.0", "MPL 2.0", "MPL-2.0"],
}
# Other licences and other versions, which must not be taken for one of these.
OTHER_NAMES = ["Apache License, Version 1.1", "Apache Software License 1.1", "Apache License 1.0", "BSD 4-Clause License", "ISC License",
               "Creative Commons Attribution 3.0", "CC BY 3.0", "CC BY 2.5", "Creative Commons Attribution-ShareAlike 3.0", "CC BY-SA 3.0",
               "Creative Commons Attribution-NoDerivatives 4.0", "CC BY-ND 4.0", "CC BY-NC-SA 4.0", "GNU Lesser General Public License, version 2.1",
               "LGPL 2.1", "LGPL version 2.1", "GNU Affero General Public License, version 3", "GNU AGPL version 3", "AGPL-3.0", "Artistic License 2.0",
               "GNU Free Documentation License, version 1.3", "Mozilla Public License 1.1", "MPL 1.1", "Eclipse Public License 2.0", "zlib License"]
# Sentences that grant a licence, deny it, or only speak of it.  The second list of each pair is kept for calibration.
GRANTS = (["{}", "Licensed under the {}.", "Released under the {}.", "This project is distributed under the terms of the {}.", "Available under {}.",
           "It is published under the {}.", "All code here is under the terms of the {}.",
           "under the terms of the {}", "under the {}", "Use of this library is subject to the {}.", "Share it under the terms of the {}."],
          ["You may use and share the program under the terms of the {}.", "Our tool is made available under the {}."])
DENIALS = (["This work is not released under the {}.", "The code is not licensed under the {}.", "It is no longer distributed under the terms of the {}.",
            "This is not available under the {}.", "The data was never published under the {}.", "It isn't licensed under {}.",
            "None of it is released under the {}.", "Nothing of this is published under the {}.", "We do not license it under the {}."],
           ["The program is not made available under the {}.", "It was never licensed under the {}."])
MENTIONS = (["We compared the {} with others in our study.", "The {} was written long ago.", "An article about the {}.", "Is the {} a good choice?",
             "Many people prefer the {} to other terms."], ["The book explains the {} in detail.", "Lawyers discussed the {} at length."])
CHOICES = ["Licensed under either the {} or the {}.", "Available under the {} and the {}.", "under the terms of the {} or the {}"]
# Word pairs of sentences that grant something.
GRANTING = ["licensed under", "released under", "distributed under", "available under", "published under", "provided under", "covered by", "governed by",
            "the terms", "subject to", "license under"]
# The conditions that all BSD licences share, with what tells them from each other.
BSD_TEXT = ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
            "documentation and/or other materials provided with the distribution."]
THIRD_CLAUSE = r"(?i)\b3-clause\b|bsd-3|\bnew\s+bsd|bsd-style|neither\s+the\s+names?\s+of"
FURTHER_CLAUSE = r"(?i)advertising\s+materials\s+mentioning|end-user\s+documentation\s+included"
TEMPLATES_OF_TWO = [*BSD_TEXT, "SPDX-License-Identifier: BSD-2-Clause"]
# Passages that use the same words without granting any of these licences.
OTHERS = ["The driver held a valid license for two years.", "All rights reserved.", "The shop is licensed to sell beer.",
          "You need written permission to enter the public garden.", "Version 2.0 of the program was released in May.",
          "The general public was asked for its opinion.", "Copyright is a right of authors.", "He lost his fishing license.",
          "This work is not licensed for any use.", "The new version 3 works well.", "Creative work is common here.",
          "Licensed under terms that are agreed with each customer.", "The software license agreement ends in June.",
          "Students at MIT released a report.", "The domain is open to the public.", "Released under his own name."]
# Notices of other licences that differ from one of these in few words.
RELATIVES = ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
             "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
             "GNU Affero General Public License Version 3, 19 November 2007",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
             "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."]
UNKNOWN = "unknown"
# Every template has one of these stems, so a passage without any cannot be confirmed and is not scored.
STEMS = r"(?i)licen[cs]|\bcc0\b|\bmpl|\ba?l?gpl|\bcc[ -]by|redistribut|\bhereby\b|creative\s+commons|endorse|advertising\s+materials|end-user\s+doc"
# Where a sentence ends: at an empty line, or after its last mark ("v. 2.0" goes on).
SENTENCE_END = r"\n\s*\n|(?<=[.!?])\s+(?=[^\s\d])"
WORD = r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"
# One spelling for "v3", "v. 3", "GPLv3" and "version 3", for "2.0" and "2", and for "licence" and "license".
SPELLINGS = [(r"licenc", "licens"), (r"\b(l?gpl|mpl)v(?=[0-9])", "$1 version "), (r"\bv[.]?\s*(?=[0-9])", "version "),
             (r"(?<![a-z0-9.-])([0-9]+)[.]0(?![a-z0-9-]|[.][0-9])", "$1")]
# Words that name a licence or its version: a template fits only with all of its own.
MARKS = {"gnu", "lesser", "gpl", "lgpl", "mit", "apache", "bsd", "bsd-style", "simplified", "new", "mozilla", "mpl", "cc", "attribution",
         "attribution-noncommercial", "attribution-sharealike"}
LEAST_PROBABILITY, LEAST_SHARE, LEAST_NAME = 0.5, 0.7, 0.5
TITLE_WORDS = 12  # licence texts of at most so many words are titles
_python_word = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def words_of(text: str) -> list[str]:
    """The words of a passage in lower case and one spelling."""
    text = text.lower()
    for pattern, new in SPELLINGS:
        text = re.sub(pattern, new.replace("$1", r"\1"), text)
    return _python_word.findall(text)


def grams_of(text: str) -> list[str]:
    """The different words and word pairs of a passage, in order of appearance."""
    words = words_of(text)
    return list(dict.fromkeys([*words, *map(" ".join, zip(words, words[1:]))]))


def examples_of(rng: np.random.Generator) -> Iterator[tuple[str, dict[str, float], bool]]:
    """Passages with the share of each class in them, and whether they are kept for calibration."""
    noise = [w for text in OTHERS for w in text.split()]
    for name, texts in [*TEMPLATES.items(), ("bsd-2-clause", TEMPLATES_OF_TWO), (UNKNOWN, OTHERS), (UNKNOWN, RELATIVES)]:
        drop, count = (0.3, 12) if texts is OTHERS else (0.08, 24)
        for text in texts:
            for i in range(count):
                words = [w for w in text.split() if i == 0 or rng.random() > drop]
                before, after = (rng.choice(noise, rng.integers(0, 6)).tolist() if i % 2 else [] for _ in "ab")
                yield " ".join([*before, *words, *after]), {name: 1.0}, False
    for apart in (0, 1):
        for name, called in [*NAMES.items(), (UNKNOWN, OTHER_NAMES)]:
            for title in called:
                yield from ((frame.format(title), {name: 1.0}, bool(apart)) for frame in GRANTS[apart])
                yield from ((frame.format(title), {UNKNOWN: 1.0}, bool(apart)) for frame in [*DENIALS[apart], *MENTIONS[apart]])
    families = list(NAMES)
    for one in families:
        for other in families:
            if one != other:
                titles = [str(rng.choice(NAMES[n])) for n in (one, other)]
                yield from ((frame.format(*titles), {one: 0.5, other: 0.5}, False) for frame in CHOICES)
                ids = [SPDX.get(n, ["BSD-2-Clause"])[0] for n in (one, other)]
                yield "SPDX-License-Identifier: {} OR {}".format(*ids), {one: 0.5, other: 0.5}, False


def train_licences(seed: int = 9) -> tuple[dict[str, list[float]], list[str]]:
    """Weights by n-gram (one per class; the empty n-gram is the bias) and the classes.

    Templates are learnt whole, with words left out and among other words; names are learnt in sentences
    that grant, deny or mention them.  Sentences of other wording calibrate how sharp the probabilities are.
    """
    classes = [*NAMES, UNKNOWN]
    examples = [(grams_of(text), shares, apart) for text, shares, apart in examples_of(np.random.default_rng(seed))]
    # Pairs that only the left out or added words made are chance and get no weight.
    fixed = [*(t for texts in [*TEMPLATES.values(), TEMPLATES_OF_TWO, OTHERS, RELATIVES] for t in texts),
             *(frame.format(title) for title in [*sum(NAMES.values(), []), *OTHER_NAMES] for frame in [*GRANTS[0], *DENIALS[0], *MENTIONS[0]])]
    names = sorted({g for text in [*fixed, *GRANTING] for g in grams_of(text)})
    at = {g: i for i, g in enumerate(["", *names])}
    x, y = np.zeros((len(examples), len(at)), np.float32), np.zeros((len(examples), len(classes)), np.float32)
    x[:, 0] = 1
    for row, goal, (found, shares, _) in zip(x, y, examples):
        row[[at[g] for g in found if g in at]] = 1
        for name, share in shares.items():
            goal[classes.index(name)] = share
    apart = np.array([e[2] for e in examples])
    weights = np.zeros((len(at), len(classes)), np.float32)

    def softmax(margins):
        e = np.exp(margins - margins.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    learnt, goals = x[~apart], y[~apart]
    for _ in range(500):
        weights -= 1.0 * (learnt.T @ (softmax(learnt @ weights) - goals) / len(learnt) + 1e-5 * weights)
    losses = [(-(np.log(softmax(x[apart] @ weights * t) + 1e-12) * y[apart]).sum(1).mean(), t) for t in np.linspace(0.3, 3, 28)]
    weights *= min(losses)[1]
    return {g: weights[i].astype(float).round(5).tolist() for g, i in at.items()}, classes


def templates_of(name: str) -> list[tuple[list[str], list[str], bool]]:
    """``(grams, marks, named)`` of each template of a family; ``named`` ones are names and need a granting passage.

    Of an SPDX line only the words count, as it may list several licences.
    """
    texts = [*TEMPLATES.get(name, TEMPLATES_OF_TWO)]
    out = []
    for text in [*texts, *NAMES[name]]:
        words = words_of(text)
        named = text in NAMES[name] or (text in TEXTS.get(name, ()) and len(words) <= TITLE_WORDS)
        marks = [w for w in words if w in MARKS or w[0].isdigit()] + [g for g in grams_of(text) if g.startswith("gnu ")]
        out.append((list(dict.fromkeys(words)) if text.startswith("SPDX") else grams_of(text), marks, named))
    return out


def scan_licences(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key, licences, passages``.

    ``licences`` holds the families that the document grants, in order of name.  ``passages`` lists the
    scored passages: the number, each family confirmed in it with its probability and the share of the best
    template found, or ``unknown`` without figures.  A passage is a line, or a sentence that runs over
    several lines; these are numbered on after the lines.  Null and empty texts and texts without licence
    words have empty arrays.
    """
    spark = documents.sparkSession
    weights, classes = train_licences()
    table = spark.createDataFrame([(g, w) for g, w in weights.items() if g], "gram string, weights array<double>")
    templates = spark.createDataFrame([(name, templates_of(name)) for name in NAMES],
                                      "licence string, templates array<struct<grams: array<string>, marks: array<string>, named: boolean>>")
    docs = documents.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("value"))
    count = F.size(F.split("value", "\n"))
    lines = F.transform(F.split("value", "\n"), lambda line, i: F.struct(i.alias("number"), line.alias("line")))
    sentences = F.filter(F.transform(F.split("value", SENTENCE_END), lambda line, i: F.struct((count + i).alias("number"), line.alias("line"))),
                         lambda p: F.trim(p["line"]).contains("\n"))
    lines = F.filter(F.concat(lines, sentences), lambda p: p["line"].rlike(STEMS))
    # Only passages with a licence word become rows; a document without any stays as one row without a passage.
    passages = docs.select("row", "key", F.explode_outer(F.when(F.col("value").rlike(STEMS), lines)).alias("p"))
    spelled = F.lower("p.line")
    for pattern, new in SPELLINGS:
        spelled = F.regexp_replace(spelled, pattern, new)
    pairs = F.zip_with("words", F.slice("words", 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    grams = (passages.select("row", "key", F.col("p.number").alias("number"), F.regexp_extract_all(spelled, F.lit(WORD), F.lit(0)).alias("words"),
                             F.when(F.col("p.line").rlike(FURTHER_CLAUSE), 4).when(F.col("p.line").rlike(THIRD_CLAUSE), 3).otherwise(0).alias("clause"))
             .withColumn("grams", F.array_distinct(F.concat("words", F.slice(pairs, 1, F.greatest(F.size("words") - 1, F.lit(0)))))))
    sums = [F.sum(F.col("weights")[i]).alias(f"m{i}") for i in range(len(classes))]
    scored = (grams.select("row", "key", "number", "clause", F.size(F.array_distinct("words")).alias("n_words"), F.explode_outer("grams").alias("gram"))
              .join(F.broadcast(table), "gram", "left").groupBy("row", "key", "number", "clause", "n_words")
              .agg(*sums, F.collect_list(F.when(F.col("weights").isNotNull(), F.col("gram"))).alias("known")))
    margins = [F.coalesce(F.col(f"m{i}"), F.lit(0.0)) + F.lit(weights[""][i]) for i in range(len(classes))]
    # How likely each family is when the choice is between it and none.
    likely = F.filter(F.array(*[F.struct(F.lit(c).alias("licence"), (1 / (1 + F.exp(margins[-1] - m))).alias("probability"))
                                for m, c in zip(margins[:-1], classes)]), lambda c: c["probability"] >= LEAST_PROBABILITY)
    judged = (scored.select("row", "key", "number", "clause", "n_words", "known", F.explode_outer(likely).alias("c"))
              .select("*", "c.licence", "c.probability").join(F.broadcast(templates), "licence", "left"))
    grants = F.arrays_overlap("known", F.array(*map(F.lit, GRANTING)))

    def share_of(t):
        share = F.size(F.array_intersect(t["grams"], F.col("known"))) / F.size(t["grams"])
        told = grants | (F.size(F.filter(t["grams"], lambda g: ~g.contains(" "))) >= LEAST_NAME * F.col("n_words"))
        fits = (F.size(F.array_except(t["marks"], F.col("known"))) == 0) & (~t["named"] | (told & (share == 1)))
        return F.when(fits, share).otherwise(0.0)

    judged = judged.withColumn("share", F.coalesce(F.array_max(F.transform("templates", share_of)), F.lit(0.0)))
    sure = F.col("share") >= LEAST_SHARE
    passage = F.struct("number", F.when(sure, F.col("licence")).otherwise(UNKNOWN).alias("licence"),
                       F.when(sure, F.col("probability")).alias("probability"), F.when(sure, F.col("share")).alias("share"))
    found = (judged.withColumn("passage", F.when(F.col("number").isNotNull(), passage)).groupBy("row", "key")
             .agg(F.array_sort(F.collect_set("passage")).alias("passages"), F.max("clause").alias("clause")))
    named = F.transform("passages", lambda p: p["licence"])
    # A passage that grants something has no second entry as unknown.
    kept = F.filter("passages", lambda p: (p["licence"] != UNKNOWN) | ~F.exists("passages", lambda q: (q["number"] == p["number"]) & (q["licence"] != UNKNOWN)))
    # All BSD texts begin alike: the clauses of the whole document decide which one it is.
    wrong = (F.when(F.col("clause") == 4, F.array(F.lit("bsd-2-clause"), F.lit("bsd-3-clause"))).when(F.col("clause") == 3, F.array(F.lit("bsd-2-clause")))
             .when(F.array_contains(named, "bsd-2-clause"), F.array(F.lit("bsd-3-clause"))).otherwise(F.array().cast("array<string>")))
    return found.select(F.col("key").alias(key), F.array_sort(F.array_except(F.array_distinct(named), F.concat(F.array(F.lit(UNKNOWN)), wrong))).alias("licences"),
                        kept.alias("passages"))
