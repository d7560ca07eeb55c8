"""Quality model, whitening and periodic runs against plain computations on small rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.llm import jobs, periods, quality_model, whitening
from tests.helpers import tables_dir


def runs_of(words: list[int], repeats: int) -> list[list[int]]:
    """Every run, by trying all periods, smallest first."""
    found = []
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= repeats * q and not any(a <= i and j + q <= a + n for a, n, _ in found):
                found.append([i, j + q - i, q])
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(30))
def test_runs_in_made_up_words(seed):
    draw = random.Random(seed)
    texts = [[], [5] * draw.randint(0, 700)]
    for _ in range(6):
        words = []
        for _ in range(draw.randint(0, 5)):
            period = [draw.randrange(draw.choice([2, 3, 40])) for _ in range(draw.randint(1, draw.choice([4, 20, 90])))]
            words += (period * draw.randint(1, 9))[:draw.randint(1, 500)] + [draw.randrange(40) for _ in range(draw.randint(0, 3))]
        texts.append(words)
    repeats = draw.choice([3, 4, 5])
    got = periods.find([np.array(t, np.int64) for t in texts], repeats).tolist()
    assert got == [[i, *run] for i, words in enumerate(texts) for run in runs_of(words, repeats)]


def test_long_distances_use_several_windows(monkeypatch):
    """With small blocks, periods beyond a block are searched window by window."""
    monkeypatch.setattr(periods, "MAX_BLOCK", 8)
    draw = random.Random(3)
    words = [draw.randrange(90) for _ in range(45)] * 5 + [1, 2] * 30
    assert periods.find([np.array(words)], 4).tolist() == [[0, *run] for run in runs_of(words, 4)]


def test_periodic_runs_of_odd_texts(spark):
    rows = [(1, None, 0), (2, "", 0), (3, " \n\t ", 0), (4, "no no no no no", 0), (5, "no " * 6, 0), (6, "x a b a b\na  b a b y", 0),
            (6, "x a b a b\na  b a b y", 0), (None, "é\x85 " * 7, 0)]
    got = periods.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    found = [(r.id, [tuple(run) for run in r.runs], r.collapsed) for r in got]
    assert sorted(found, key=str) == sorted([
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "no no no no no"), (5, [(0, 6, 1)], "no"),
        (6, [(1, 8, 2)], "x a b y"), (6, [(1, 8, 2)], "x a b y"), (None, [(0, 7, 1)], "é\x85")], key=str)


def test_whitened_vectors(spark, data):
    rows = pq.read_table(os.path.join(data, "embeddings.parquet")).to_pylist()
    usable = {r["vec_id"]: r["embedding"] for r in rows
              if r["embedding"] and all(c is not None and np.isfinite(c) for c in r["embedding"])}
    x = np.floor(64 * np.array(list(usable.values()), float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    deviation = dict(zip(usable, ((n * x - sums) ** 2).sum(axis=1).tolist()))
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = dict(zip(usable, centred @ vectors / np.sqrt(values)))
    k = min(32, len(values))
    got = jobs.whitened_vectors(spark, data).collect()
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, c + 1) for i in usable for c in range(k))
    signs = {}
    for r in got:
        assert (r.n, r.deviation) == (n, deviation[r.vec_id]) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        expected = want[r.vec_id][r.component - 1]
        if abs(expected) > 1e-3:
            sign = signs.setdefault(r.component, np.sign(expected) * np.sign(r.whitened))
            assert r.whitened * sign == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("vectors, components", [
    ([], 0), ([None, []], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[0.0, 0.0], [1.0, 1.0], [2.0, 2.0], [5.0]], 1)])
def test_whitening_of_few_vectors(spark, vectors, components):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = whitening.whiten(table).collect()
    assert {r.component for r in got} == set(range(1, components + 1))
    assert all(r.identity_error < 1e-12 for r in got)


def test_factor_of_dependent_dimensions():
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(9, 5)) * [100, 10, 1, 0.1, 0.01]
    v = rows @ rows.T
    factor = whitening.pivoted_cholesky(v)
    values, vectors = whitening.jacobi(factor)
    assert factor.shape == (9, 5) and np.allclose(factor @ factor.T, v)
    assert np.allclose(vectors.T @ vectors, np.eye(5)) and np.allclose(vectors * values @ vectors.T, v)


def test_quality_scores_of_held_out_documents(spark):
    folder = tables_dir("sf0.1")
    label = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{folder}/labels.parquet").to_pylist()}
    got = jobs.quality_scores(spark, folder).collect()
    assert len(got) == pq.read_table(f"{folder}/documents.parquet", columns=["doc_id"]).num_rows
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
    held_out = [(label[r.doc_id], r.predicted) for r in got if r.held_out and r.doc_id in label]
    assert np.mean([p for y, p in held_out if y]) > 0.99
    assert np.mean([not p for y, p in held_out if not y]) > 0.9


def test_additive_model_learns_an_interaction():
    draw = np.random.default_rng(4)
    x = draw.uniform(size=(4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = quality_model.fit(x, y, pairs=1)
    assert list(model.pairs) == [(0, 1)]
    new = draw.uniform(size=(1000, 3))
    assert np.mean((model.probability(new) > 0.5) == ((new[:, 0] > 0.5) ^ (new[:, 1] > 0.3))) > 0.95


def test_quality_model_without_usable_labels(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (2, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    scores = quality_model.score(documents, quality_model.train(documents, labels, "quality")).collect()
    assert [r.score for r in scores] == [0.5] * 3
