"""Copy counts of the source mixture: chances of single documents, and the mixture itself."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm import mixing


@pytest.mark.parametrize("documents", [64, 200])
def test_documents_get_their_own_chance(spark, documents):
    """Many equal sources stand for many draws: in each place, documents come as often as their source's target asks."""
    sources = 6000
    table = spark.range(sources * documents, numPartitions=8).select(
        F.col("id").alias("doc_id"), F.format_string("s%05d", F.floor(F.col("id") / documents)).alias("source"),
        F.repeat(F.lit("word "), (3 + F.col("id") % documents % 5).cast("int")).alias("text"))
    counts = mixing.copies(table).withColumn("share", F.round(F.col("target") / F.col("source_size"), 2))
    means = counts.groupBy("share", (F.col("id") % documents).alias("place")).agg(F.avg("copies").alias("mean")).collect()
    assert {r.share for r in means} == {0.5, 1.0, 1.5} and len(means) == 3 * documents
    # An extra copy for every second document, over 2000 sources, has a standard error of 0.0112 in each place.
    off = [r["mean"] - r.share for r in means if r.share != 1]
    assert sum(d * d for d in off) / len(off) < 0.0125**2 and max(map(abs, off)) < 0.06
    by_size = counts.groupBy("share", "size").agg(F.avg("copies").alias("mean")).collect()
    assert all(abs(r["mean"] - r.share) < 0.01 for r in by_size)
    misses = counts.groupBy("source").agg((F.sum(F.col("copies") * F.col("size")) - F.first("target")).alias("miss"))
    assert misses.agg(F.max(F.abs("miss"))).first()[0] <= 4


def test_others_make_up_for_a_large_document(spark):
    rows = [(0, "a", "w " * 9000)] + [(i, "a", "w " * (150 + 10 * i)) for i in range(1, 19)] + [(99, "b", "w " * 6000)] + [
        (i, "c", "w " * 70) for i in range(100, 200)]
    got = mixing.copies(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    taken = Counter()
    for r in got:
        taken[r.source] += r.copies * r.size
    target = {r.source: r.target for r in got}
    assert target["a"] < 9000 and {r.copies for r in got if r.size == 9000} == {0}
    assert abs(taken["a"] - target["a"]) < 160 and abs(taken["c"] - target["c"]) <= 35


def test_mix_repeats_rows_with_all_their_columns(spark):
    rows = [(i, f"s{i % 3}", None if i == 5 else "w " * (i % 40), i, "own") for i in range(90)] + [(7, "s1", "w " * 7, -7, "own")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int, _copy string")
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns
    copies = Counter()
    for r in mixing.copies(table).collect():
        copies[r.id] = max(copies[r.id], r.copies)
    want = Counter()
    for row in rows:
        want[row] += copies[row[0]]
    assert Counter(map(tuple, mixed.collect())) == +want
