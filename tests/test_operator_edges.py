import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskloom.functions import features as fx
from riskloom.operators import cleaning as cl
from riskloom.operators import profiling as prof
from riskloom.operators.ranking import lower_medians, span_counts


def test_time_features(spark):
    df = spark.createDataFrame([(0,), (86399,), (432000,), (604800,), (18403200,), (None,)], "TransactionDT long")
    got = [tuple(r) for r in df.select(*[e.alias(n) for n, e in fx.time_features().items()]).collect()]
    assert got == [(0, 0, 0), (23, 0, 0), (0, 5, 1), (0, 7, 0), (0, 213, 0), (None, None, 0)]


def test_amount_features(spark):
    df = spark.createDataFrame([(500.0, 99), (500.01, 0), (-1.0, -5), (None, None), (100.0, 99), (float("nan"), 1)],
                               "TransactionAmt double, card1 long")
    rows = df.select(*[e.alias(n) for n, e in fx.amount_features().items()]).collect()
    assert [r["HighAmount"] for r in rows] == [0, 1, 0, 0, 0, 1]
    assert rows[2]["AmtLog"] is None and rows[3]["AmtLog"] is None
    assert [r["AmtToCard1Ratio"] for r in rows[1:5]] == [0.0, 0.0, 0.0, 1.0]


def test_email_and_card_features(spark):
    # Made-up email domains for the test, including a non-ASCII digit.
    df = spark.createDataFrame(
        [("a", "a", "debit"), ("a", "A", None), (None, None, "Unknown"), ("Unknown", "Unknown", "unknown"),
         ("mail24.example", "x", "credit"), ("mail٣.example", None, "credit")],
        "P_emaildomain string, R_emaildomain string, card6 string")
    rows = df.select(*[e.alias(n) for n, e in {**fx.email_features(), **fx.card_features()}.items()]).collect()
    assert [r["EmailMatch"] for r in rows[:4]] == [1, 0, 1, 1]
    assert [r["PEmailHasDigit"] for r in rows] == [0, 0, 0, 0, 1, 0]
    assert [r["PEmailUnknown"] for r in rows[:4]] == [0, 0, 1, 1]
    assert [r["CardTypeUnknown"] for r in rows[:4]] == [0, 1, 1, 0]


def test_aggregate_features_absent_and_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, -3.0), (1.0, None, None)], "C1 double, C2 double, D1 double")
    rows = df.select(*[e.alias(n) for n, e in fx.aggregate_features(df.columns).items()]).collect()
    assert rows[0]["CSum"] == 3.0 and rows[1]["CSum"] is None
    assert rows[0]["DMax"] == 0.0  # absent deltas count as 0
    all_null = spark.createDataFrame([(None,) * 5], "D1 double, D2 double, D4 double, D10 double, D15 double")
    assert all_null.select(fx.aggregate_features(all_null.columns)["DMax"]).first()[0] is None


def test_add_features_requires_inputs(spark):
    with pytest.raises(ValueError, match="card6"):
        fx.add_features(spark.createDataFrame([(1, 2.0)], "TransactionDT long, TransactionAmt double"))


def test_sparse_threshold_is_strict(spark):
    rows = [(None if i < 8 else 1.0, None if i < 9 else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "a double, b double")
    kept, found = cl.drop_sparse_columns(df)
    assert kept.columns == ["a"] and found.dropped == ["b"]


def test_medians_come_from_counts_of_narrow_spans(spark):
    """Zeros of both signs, infinities, NaN, gaps, tiny and close values; only counts leave the tasks."""
    draw = random.Random(5)
    inf, nan = float("inf"), float("nan")
    rows = [(draw.choice([-0.0, 0.0, -1e-320, None]), draw.choice([-inf, -inf, inf, nan]), draw.gauss(-100, 0.1), draw.randint(-3, 3), None)
            for _ in range(501)]
    df = spark.createDataFrame(rows, "zeros double, ends double, close double, whole int, empty double")
    want = {}
    for i, name in enumerate(df.columns):
        values = sorted(r[i] for r in rows if r[i] is not None and r[i] == r[i])
        if values:
            want[name] = (values[(len(values) - 1) // 2], len(values))
    assert {r["column_name"]: (r["median"], r["values"]) for r in lower_medians(df, df.columns).collect()} == want
    spans = span_counts(df, df.columns).collect()
    held = {name: [r for r in spans if r["column_index"] == i] for i, name in enumerate(df.columns)}
    assert {name: sum(r["n"] for r in found) for name, found in held.items() if found} == {name: n for name, (_, n) in want.items()}
    assert len(held["close"]) < 10
    for found in held.values():
        found.sort(key=lambda r: r["span"])
        assert all(a["low"] <= a["high"] < b["low"] for a, b in zip(found, found[1:]))


def test_lower_median_keeps_int_type_and_fails_on_empty(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, float("nan")), (10, 5.0), (None, 7.0)], "i int, d double")
    medians = cl.fit_medians(df, ["i", "d"])
    assert medians.values == {"i": 2.0, "d": 5.0}
    filled = medians.fill(df)
    assert filled.schema["i"].dataType.simpleString() == "int"
    assert [r["i"] for r in filled.collect()][-1] == 2
    assert [r["d"] for r in filled.collect()][1:3] == [5.0, 5.0]
    empty = spark.createDataFrame([(None,), (None,)], "x double")
    with pytest.raises(ValueError, match="x"):
        cl.fit_medians(empty, ["x"])


def test_normalize_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`id-01` int, id_01 int")
    with pytest.raises(ValueError, match="id-01"):
        cl.normalize_columns(df)


def test_class_weights(spark):
    df = spark.createDataFrame([(1,)] * 2 + [(0,)] * 8, "isFraud int")
    w = {r["class"]: r["weight"] for r in prof.class_weights(df).collect()}
    assert w == {"fraud": 2.5, "legitimate": 0.625}
    single = spark.createDataFrame([(0,)] * 3, "isFraud int")
    assert {r["weight"] for r in prof.class_weights(single).collect()} == {1.0}


def test_indexing_and_one_hot(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    pipe = Pipeline(stages=[StringIndexer(inputCols=["v"], outputCols=["v_idx"], handleInvalid="keep"),
                            OneHotEncoder(inputCols=["v_idx"], outputCols=["v_vec"], dropLast=True)]).fit(train)
    test = spark.createDataFrame([("c",), ("a",), ("b",), ("z",), (None,)], "v string")
    out = pipe.transform(test).select("v_idx", vector_to_array("v_vec").alias("vec")).collect()
    assert [r["v_idx"] for r in out] == [0.0, 1.0, 2.0, 3.0, 3.0]
    assert out[3]["vec"] == [0.0, 0.0, 0.0] and out[4]["vec"] == [0.0, 0.0, 0.0]


def test_scale_without_centring(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    va = VectorAssembler(inputCols=["a", "b"], outputCol="raw").transform(df)
    scaled = StandardScaler(inputCol="raw", outputCol="s", withMean=False, withStd=True).fit(va).transform(va)
    rows = scaled.select(vector_to_array("s").alias("s")).collect()
    assert rows[0]["s"] == pytest.approx([0.7071068, 0.0], abs=1e-6)
    assert rows[1]["s"] == pytest.approx([2.1213203, 0.0], abs=1e-6)


def test_duplicate_count_treats_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (1, float("nan"), None), (1, 2.0, "x")], "a int, b double, c string")
    row = prof.duplicate_count(df, "t").first()
    assert (row["rows"], row["distinct_rows"], row["duplicates"]) == (3, 2, 1)


def test_missing_report_ties_by_position(spark):
    df = spark.createDataFrame([(None, None, 1), (1, None, None)], "a int, b int, c int")
    rows = prof.missing_report(df).collect()
    assert [r["column_name"] for r in rows] == ["b", "a", "c"]
    assert rows[0]["percent"] == 100.0 and rows[1]["percent"] == 50.0
    empty = spark.createDataFrame([], "a int")
    assert prof.missing_report(empty).first()["percent"] is None


def test_positions_number_repeated_keys(spark):
    from riskloom.operators.ranking import positions

    # One key repeated many times next to a few single keys.
    df = spark.createDataFrame([(7,)] * 40 + [(3,), (9,), (1,)], "k int")
    rows = positions(df, [F.col("k")]).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(43))
    assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)


@pytest.mark.parametrize("partitions", [None, 1, 4])
def test_max_before_matches_brute_force(spark, partitions):
    from riskloom.operators.ranking import max_before

    # Keys in order with values that rise and fall, so some rows are late.
    rows = [(k, v) for k, v in enumerate([5, 3, 8, 8, 1, 9, 2, 7, 10, 4, 6, 11])]
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r["k"]: r["m"] for r in max_before(df, [F.col("k")], "v", "m", partitions).collect()}
    for k, _ in rows:
        earlier = [v for j, v in rows if j < k]
        assert got[k] == (max(earlier) if earlier else None)


def test_forest_tuning_resumes(spark):
    from pyspark.ml.linalg import Vectors

    from riskloom.operators import training as tr

    rows = [(i % 2, 1.0, i % tr.FOLDS, Vectors.dense(float(i % 2), float(i % 7))) for i in range(60)]
    train = spark.createDataFrame(rows, ["isFraud", "classWeight", "fold", "features"])
    known = {(i, k): 0.5 + i / 100 for i in range(16) for k in range(tr.FOLDS)}
    del known[3, 2]
    saved = []
    found = tr.tune_forest(train, known, lambda *fit: saved.append(fit))
    assert [fit[:2] for fit in saved] == [(3, 2)]
    assert found.best_index == 15 and found.model.getNumTrees == found.grid[15]["numTrees"]


def test_one_forest_scores_as_its_smaller_forests(spark):
    import random

    from pyspark.ml.linalg import Vectors

    from riskloom.operators import training as tr

    draw = random.Random(5)
    points = [[draw.random() for _ in range(4)] for _ in range(600)]
    rows = [(int(a + b * c + draw.gauss(0, 0.3) > 0.9), 1.0 + (a > 0.5), Vectors.dense(a, b, c, d)) for a, b, c, d in points]
    train = spark.createDataFrame(rows, ["isFraud", "classWeight", "features"]).coalesce(1).persist()
    # With all inputs tried at each node, forests of different depth draw the same rows and nothing else.
    fit = lambda depth: tr.tunable_forest(numTrees=12, maxDepth=depth, featureSubsetStrategy="all").fit(train)
    deep = fit(8)
    got = tr.smaller_forests(deep, train, [(12, 8), (12, 3), (1, 8)]).collect()
    for i, model in enumerate([deep, fit(3), deep.trees[0]]):
        want = [r[0] for r in model.transform(train).select(vector_to_array("probability")[1]).collect()]
        assert [r[i + 1] for r in got] == pytest.approx(want), i


def test_tuning_fits_once_for_all_sizes(spark, monkeypatch):
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.linalg import Vectors

    from riskloom.operators import training as tr

    monkeypatch.setattr(tr, "GRID_TREES", [2, 3])
    monkeypatch.setattr(tr, "GRID_DEPTH", [1, 2])
    fits, fit = [], RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, *given: fits.append(1) or fit(self, *given))
    rows = [(i % 2, 1.0, i % tr.FOLDS, Vectors.dense(float(i % 2), float(i % 7))) for i in range(60)]
    known = {(i, k): 0.5 for i in range(16) for k in range(1, tr.FOLDS)}
    found = tr.tune_forest(spark.createDataFrame(rows, ["isFraud", "classWeight", "fold", "features"]).coalesce(1), known)
    assert len(found.avg_metrics) == 16 and len(fits) == 4 + 1
    assert tr.tuning_partitions(4_000, 12) == 1 and tr.tuning_partitions(480_000, 12) == 3 and tr.tuning_partitions(30_000_000, 12) == 151
    assert tr.tuning_partitions(4_000, 12, 1) == 1 and tr.tuning_partitions(480_000, 12, 1) == 12


def test_tuned_forests_on_many_rows_gather_few_nodes_at_once(spark, monkeypatch):
    from pyspark.ml.classification import RandomForestClassifier

    from riskloom.operators import training as tr

    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, train: self.getMaxMemoryInMB())
    assert tr.fit(tr.TUNED_FOREST, None, 480_000) <= 16 < tr.fit(tr.TUNED_FOREST, None, 4_000)
