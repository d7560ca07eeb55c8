"""Column drift against plain Python over small tables with gaps, ties and absent values."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from riskloom.operators.drift import column_drift

SCHEMA = "same double, moved double, tied long, empty double, one_sided double, `odd name` string"


def table(seed: int, rows: int, shift: float) -> list[tuple]:
    draw = random.Random(seed)
    gap = lambda value: draw.choice([None, float("nan")]) if draw.random() < 0.1 else value
    return [(float(i % 5), gap(draw.gauss(shift, 1)), draw.choice([1, 1, 1, 2, 3 + int(shift)]), None,
             float("inf") if shift else None, draw.choice([None, "", "a", "A", " a", "x" * int(1 + shift)])) for i in range(rows)]


def missing(value) -> bool:
    return value is None or isinstance(value, float) and math.isnan(value)


def expected(old: list, new: list, text: bool) -> tuple:
    a, b = ([v for v in side if not missing(v)] for side in (old, new))
    gaps = 1 - len(a) / len(old), 1 - len(b) / len(new)
    if not a or not b:
        return *gaps, None
    if text:
        left, right = Counter(a), Counter(b)
        return *gaps, sum(abs(left[v] / len(a) - right[v] / len(b)) for v in {*a, *b}) / 2
    return *gaps, max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})


def test_drift_against_plain_python(spark):
    old, new = table(1, 3000, 0), table(2, 1500, 1.5)
    names = ["same", "moved", "tied", "empty", "one_sided", "odd name"]
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (old, new)]
    got = {r.column_name: r for r in column_drift(*frames, ["odd name"], names[:5]).collect()}
    assert set(got) == set(names)
    for i, name in enumerate(names):
        gaps_old, gaps_new, drift = expected([r[i] for r in old], [r[i] for r in new], name == "odd name")
        row = got[name]
        assert (row.missing_old, row.missing_new) == (pytest.approx(gaps_old), pytest.approx(gaps_new))
        assert row.drift == (None if drift is None else pytest.approx(drift, abs=1e-9 if name != "moved" else 0.005)), name
    assert got["same"].drift == 0


def test_drift_from_an_empty_table(spark):
    rows = spark.createDataFrame(table(1, 50, 0), SCHEMA)
    got = column_drift(rows.limit(0), rows, ["odd name"], ["moved"]).collect()
    assert len(got) == 2
    assert all(r.drift is None and r.missing_old is None and r.missing_new is not None for r in got)


def test_cells_are_counted_once(spark):
    rows = spark.createDataFrame(table(1, 20, 0.0), SCHEMA)
    plan = column_drift(rows, rows, ["odd name"], ["same"])._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan
