"""Classifiers on held-out documents, and on odd texts."""

import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import quality, toxicity
from tidemark.llm.licences import NOTICES, RELATIVES, TEMPLATES, scan_licences


def rates(scored, labels, name, limit):
    """Shares of held-out documents with label 1 and with label 0 that score at least ``limit``."""
    rows = scored.where("held_out").join(labels, "doc_id").select(F.col(name).alias("label"), (F.col("score") >= limit).cast("int").alias("hit"))
    found = {r.label: r.hit for r in rows.where("label is not null").groupBy("label").agg(F.avg("hit").alias("hit")).collect()}
    return found[1], found[0]


def test_quality_on_held_out_documents(labelled):
    documents, labels = labelled
    weights = quality.train_quality(documents, labels)
    good, bad = rates(quality.score_quality(documents, weights), labels, "quality", 0.7)
    assert good > 0.98 and bad < 0.1


def test_toxicity_on_held_out_documents(labelled):
    documents, labels = labelled
    net = toxicity.train_toxicity(documents, labels, per_class=800)
    toxic, clean = rates(toxicity.score_toxicity(documents.join(labels.select("doc_id"), "doc_id"), net), labels, "toxic", 0.5)
    assert toxic > 0.8 and clean < 0.02


@pytest.mark.parametrize("train, score", [(quality.train_quality, quality.score_quality), (toxicity.train_toxicity, toxicity.score_toxicity)])
def test_odd_texts_and_missing_labels(spark, texts, train, score):
    documents = texts(["", None, "...", "word " * 5000, "ünï 中文"])
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    model = train(documents, labels)
    assert [r.score for r in score(documents, model).collect()] == [0.5] * 5
    assert score(texts([]), model).count() == 0


def test_gradients_of_the_network_match_differences():
    rng = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in toxicity.new_network().items() if k not in ("word", "char")}
    at = np.array([[1, 2, 3, 0], [3, 1, 2, 2]])
    projected = rng.standard_normal((2, 4, 3 * toxicity.HIDDEN)).astype(np.float32)
    labels = np.array([1.0, 0.0])

    def loss():
        margin = toxicity.forward(net, at, projected)[0].astype(np.float64)
        return np.sum(np.logaddexp(0, margin) - labels * margin)

    margin, kept = toxicity.forward(net, at, projected)
    grad, _ = toxicity.backward(net, kept, toxicity.sigmoid(margin) - labels)
    for name, slope in grad.items():
        place = tuple(rng.integers(0, n) for n in net[name].shape)
        old, values = net[name][place], []
        for step in (1e-2, -1e-2):
            net[name][place] = old + step
            values.append(loss())
        net[name][place] = old
        assert abs((values[0] - values[1]) / 2e-2 - slope[place]) < 2e-3, name


def test_licences_are_named_and_other_uses_are_not(texts):
    notices = [(name, t) for name, ts in NOTICES.items() for t in ts]
    lines = [f"Some text.\n{t}\nMore text." for _, t in notices]
    others = ["", None, "No word of it.", "They hold a fishing licence.\nThe licence fee is due.", "licensed " * 3000,
              "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License."]
    found = {r.doc_id: r for r in scan_licences(texts(lines + others)).collect()}
    assert [found[i].licences for i in range(1, len(lines) + 1)] == [[name] for name, _ in notices]
    assert [found[len(lines) + i].licences for i in range(1, 7)] == [[], [], [], [], [], ["apache-2.0", "mit"]]
    assert [p.number for p in found[len(lines) + 6].passages] == [0, 1, 2]
    assert scan_licences(texts([])).count() == 0


def test_licence_texts_headers_and_names_are_found_also_over_several_lines(texts):
    known = [(name, t) for name, ts in TEMPLATES.items() for t in ts]
    wrapped = [(name, textwrap.fill(t, 40, initial_indent="# ", subsequent_indent="# ", break_on_hyphens=False)) for name, t in known]
    more = [("apache-2.0", "Some words here.\nLicensed under the Apache\nLicense, Version 2.0.\nMore words."),
            ("gpl-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007"),
            ("mit", "MIT License\n\nCopyright (c) 2020 A. Writer"), ("mit", "// SPDX-License-Identifier: MIT\nint main() {}"),
            ("bsd-3-clause", "Redistribution and use in source and binary forms")]
    cases = known + wrapped + more
    others = [textwrap.fill(t, 60) for t in RELATIVES] + ["SPDX-License-Identifier: ISC", "They hereby endorse the plan.\nWe redistribute food."]
    found = {r.doc_id: r.licences for r in scan_licences(texts([t for _, t in cases] + others)).collect()}
    assert [(t, found[i]) for i, (_, t) in enumerate(cases, 1)] == [(t, [name]) for name, t in cases]
    assert [found[len(cases) + i] for i in range(1, len(others) + 1)] == [[] for _ in others]


BSD = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
       "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n"
       "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n"
       "   and/or other materials provided with the distribution.\n\n")
THIRD = ("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
         "   this software without specific prior written permission.\n\n")
FOURTH = "3. All advertising materials mentioning features or use of this software must\n   display the following acknowledgement.\n\n"
# Made-up passages that no classifier was trained on, with the licences that they grant.
UNSEEN = [
    (BSD, ["bsd-2-clause"]), ("BSD 2-Clause License\n\n" + BSD, ["bsd-2-clause"]), (BSD + THIRD, ["bsd-3-clause"]), (BSD + FOURTH + THIRD, []),
    ("This work is not released under the MIT License.", []), ("Sadly, the library is not distributed under the GPL version 3.", []),
    ("We compared the MIT License with the Apache License, Version 2.0 in our study.", []), ("Chapter 4 tells the story of the MIT License and its authors.", []),
    ("Licensed under the Apache License, Version 1.1.", []), ("Licensed under CC BY 3.0.", []), ("Licensed under the LGPL version 2.1.", []),
    ("This work is licensed under a Creative Commons Attribution 3.0 International License.", []), ("Released under the ISC License.", []),
    ("This file is subject to the terms of the Mozilla Public License, v. 1.1.", []), ("Licensed under CC BY-NC-SA 4.0.", []),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["apache-2.0", "mit"]), ("SPDX-License-Identifier: (GPL-2.0-only OR MIT)", ["gpl-2.0", "mit"]),
    ("You can copy it under the terms of the GNU General Public License v3.0", ["gpl-3.0"]), ("The tool is licensed under GPLv2.", ["gpl-2.0"]),
    ("Dual-licensed: it is available under the MIT License and the Apache License, Version 2.0.", ["apache-2.0", "mit"]),
    ("Our games are made available under the MIT licence.", ["mit"]),
]


def test_licence_versions_relatives_denials_and_mentions_are_told_apart(texts):
    found = {r.doc_id: r.licences for r in scan_licences(texts([t for t, _ in UNSEEN])).collect()}
    assert [(t, found[i]) for i, (t, _) in enumerate(UNSEEN, 1)] == UNSEEN
