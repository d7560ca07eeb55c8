"""The corpus pipeline: every stage alone and all together, on odd rows with clashing column names."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import jobs, mixing
from riskloom.sources.tables import read_table

#: Names that the stages' own operators give to their results.
CLASHES = ("n_words", "kept", "is_toxic", "toxic_probability", "component", "size", "_copy", "id")


def documents(spark, folder: str):
    """The built documents, two of them twice, with columns named like measures."""
    docs = read_table(spark, folder, "documents")
    docs = docs.unionByName(docs.where("doc_id IN (5, 20)"))
    return docs.withColumns({c: F.concat(F.lit(f"{c} of "), F.col("doc_id")) for c in CLASHES})


def contents(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_stages_keep_rows_as_they_were(spark, odd_dir):
    docs = documents(spark, odd_dir)
    before = contents(docs)
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, odd_dir)
        assert after.columns == docs.columns, name
        assert set(contents(after)) <= set(before), name


def test_decisions_take_effect(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    ids = lambda df: Counter(r.doc_id for r in df.select("doc_id").collect())
    toxic = {r.doc_id for r in jobs.toxic_documents(spark, odd_dir).where("is_toxic").collect()}
    assert ids(corpus_pipeline.drop_toxic(spark, docs, odd_dir)) == Counter(i for i in ids(docs) if i not in toxic)
    good = {r.doc_id for r in jobs.document_quality(spark, odd_dir).where("kept").collect()}
    assert ids(corpus_pipeline.drop_poor(spark, docs, odd_dir)) == Counter(good)
    groups = Counter(r.component_id for r in jobs.near_duplicates(spark, odd_dir).collect())
    single = ids(corpus_pipeline.drop_near_duplicates(spark, docs, odd_dir))
    assert len(single) == len(groups) and set(single.values()) == {1}
    copies = {r.id: r.copies for r in mixing.copies(docs).collect()}
    assert ids(corpus_pipeline.mix_sources(spark, docs, odd_dir)) == +Counter(copies)


@pytest.mark.parametrize("empty", [False, True])
def test_whole_pipeline(spark, odd_dir, empty_dir, empty):
    packed = corpus_pipeline.run(spark, empty_dir if empty else odd_dir)
    pieces = packed.collect()
    assert {"doc_id", "start", "length", "sequence_id", "offset", "ids"} <= set(packed.columns)
    assert bool(pieces) != empty
    filled = Counter()
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        filled[p.sequence_id] += p.length
    assert max(filled.values(), default=0) <= 1024


def test_stage_names_are_plain():
    assert all(re.fullmatch(r"[a-z -]+", name) for name, _ in corpus_pipeline.STAGES)
