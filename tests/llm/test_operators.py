"""Operators by themselves: held-out accuracy, and results against plain Python."""

from __future__ import annotations

import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from riskloom.llm import license_scan, simhash, toxicity
from riskloom.llm.components import connected
from riskloom.llm.licenses import TEMPLATES
from riskloom.sources.tables import read_table
from tests.helpers import tables_dir
from tests.llm.conftest import prose


def test_toxicity_on_documents_left_out_of_fitting(spark):
    folder = tables_dir("sf0.1")
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic").dropna()
    fold = F.pmod(F.xxhash64("doc_id", F.lit(99)), F.lit(4))
    documents = read_table(spark, folder, "documents")
    chain = toxicity.train(documents, labels.where(fold != 0), ["junk", "toxic"])
    held_out = toxicity.score(documents.join(labels.where(fold == 0), "doc_id"), chain)
    rows = held_out.select("toxic", (F.col("toxic_probability") >= 0.5).alias("found")).collect()
    toxic = [r.found for r in rows if r.toxic == 1]
    clean = [r.found for r in rows if r.toxic == 0]
    assert toxic and clean
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.02 * len(clean)


def bigrams(text: str) -> list[tuple[str, str]]:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return list(zip(words, words[1:]))


def best_stretch(text: list[tuple[str, str]], template: list[tuple[str, str]]) -> float:
    """Highest Dice coefficient of a template and any stretch of a text, by trying all."""
    own, best = set(template), 0.0
    if len(own & set(text)) < 0.6 * len(own):
        return best
    for start in range(len(text)):
        seen, shared = set(), 0
        for gram in text[start:start + 3 * len(template) // 2]:
            shared += gram in own and gram not in seen
            seen.add(gram)
            best = max(best, 2 * shared / (len(seen) + len(own)))
    return best


def test_licences_against_every_template(spark):
    draw = random.Random(5)
    texts = [None, "", "x", "one two"]
    for _, template in TEMPLATES:
        words = template.split()
        for share in (0, 0.02, 0.06, 0.09, 0.12, 0.2, 0.5):
            # Licence texts with some words replaced, made up for the test.
            texts.append(" ".join("zz" if draw.random() < share else w for w in words))
        texts.append(" ".join(words + words[:len(words) // 2]).upper())
    known = [(name, bigrams(t)) for name, t in TEMPLATES]
    want = {}
    for i, text in enumerate(texts):
        scores = [(best_stretch(bigrams(text or ""), t), -k, name, len(set(t))) for k, (name, t) in enumerate(known)]
        similar = [((s - 0.6) * size, s, k, name) for s, k, name, size in scores if s >= 0.8 - 1e-9]
        if similar:
            want[i] = max(similar)[3], max(similar)[1]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for r in license_scan.scan(documents).collect():
        got.setdefault(r.id, []).append((r.license, pytest.approx(r.similarity)))
    assert got.keys() == want.keys()
    assert [i for i in want if want[i] not in got[i]] == []
    assert len(TEMPLATES) < len(want) < len(texts)


def test_licences_inside_prose(spark):
    texts = []
    for i, (_, template) in enumerate(TEMPLATES):
        line = " ".join(template.split())
        for notice in (line, textwrap.fill(line, 40, break_long_words=False), template):
            texts.append(f"{prose(i, 300)} {notice} {prose(i + 1000, 200)}")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.id, r.license, r.similarity) for r in license_scan.scan(documents).collect())
    assert got == [(i, TEMPLATES[i // 3][0], 1.0) for i in range(len(texts))]


def test_several_licences_in_one_text(spark):
    # Made-up notices.
    text = "Copyright (c) 2021 J. D\u0130. Licensed under the MIT\nLicense. " * 3 + "Or: licensed under the Apache License, version 2.0!"
    got = license_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.license, r.block) for r in got] == [
        ("MIT", "Licensed under the MIT\nLicense."), ("Apache-2.0", "licensed under the Apache License, version 2.0!")]


@pytest.mark.parametrize("name, notice", [
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
     Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or
     (at your option) any later version."""),
    ("AGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or
     (at your option) any later version."""),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
])
def test_close_relatives_have_their_own_names(spark, name, notice):
    got = license_scan.scan(spark.createDataFrame([(1, f"some words\n{notice}\nmore words")], "doc_id long, text string"))
    assert [(r.license, r.similarity) for r in got.collect()] == [(name, 1.0)]


def test_crowded_postings_are_split_without_losing_links(spark):
    draw = random.Random(8)
    # Fingerprints that share four bytes, in chains of near ones.
    prints = [draw.getrandbits(31) << 32 | 77 for _ in range(300)]
    for _ in range(900):
        prints.append(draw.choice(prints) ^ sum(1 << b for b in draw.sample(range(32, 63), draw.randint(1, 4))))
    prints = sorted(set(prints))
    groups = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and groups[i] != groups[j]:
                old, new = max(groups[i], groups[j]), min(groups[i], groups[j])
                groups = [new if g == old else g for g in groups]
    nodes = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint long, node long")
    got = {r.node: r.component for r in connected(simhash.links(nodes, most=256)).collect()}
    assert [got.get(i, i) for i in range(len(prints))] == groups
