import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from riskloom.operators import preparation as pp
from riskloom.operators import training as tr
from riskloom.operators.ranking import earlier_medians
from riskloom.plans import modeling as mj
from riskloom.plans import serving as sj
from riskloom.plans.model_store import ModelStore, load_pipeline, spread
from riskloom.plans.exploration import join_identity_report
from riskloom.sources.tables import IDENTITY, PAYMENTS, read_table


def test_prepared_rows_and_weights(spark, sf001):
    rows = mj.prepare_training_data(spark, sf001)
    joined = join_identity_report(spark, sf001).count()
    assert rows.count() == joined
    train = rows.where("split = 'train'")
    assert rows.where("split = 'holdout' AND classWeight IS NOT NULL").count() == 0
    n = train.count()
    per_class = {r["isFraud"]: r["w"] for r in train.groupBy("isFraud").agg(F.sum("classWeight").alias("w")).collect()}
    assert per_class[0] == pytest.approx(n / 2) and per_class[1] == pytest.approx(n / 2)
    assert rows.where("CSum IS NULL OR DMax IS NULL").count() == 0


def test_medians_are_exact_lower_medians_of_joined_train_rows(spark, sf001, duck001):
    state = ModelStore(spark, sf001).state()
    for column in ("TransactionAmt", "card1", "D1", "C1", "id_01"):
        want = duck001.execute(f"""
            SELECT quantile_disc(CAST(x."{column}" AS DOUBLE), 0.5) FROM (
              SELECT p.*, i.id_01 FROM payments p LEFT JOIN payment_identity i ON p.TransactionID = i.TransactionID
              WHERE CAST(concat('0x', substr(md5(concat('42:', CAST(p.TransactionID AS VARCHAR))), 1, 8)) AS BIGINT) % 10000 < 8000
            ) x WHERE x."{column}" IS NOT NULL AND NOT isnan(CAST(x."{column}" AS DOUBLE))""").fetchone()[0]
        assert state.medians[column] == want, column


def test_index_order_and_unseen_bucket(spark, sf001):
    rows = mj.index_categories(spark, sf001).collect()
    by_col = {}
    for r in rows:
        by_col.setdefault(r["column_name"], []).append(r)
    for col, items in by_col.items():
        seen = sorted([r for r in items if r["value"] is not None], key=lambda r: r["idx"])
        keys = [(-r["train_rows"], r["value"]) for r in seen]
        assert keys == sorted(keys), col
        bucket = [r for r in items if r["value"] is None]
        assert len(bucket) == 1 and bucket[0]["idx"] == len(seen) and bucket[0]["train_rows"] == 0


def test_one_hot_slots(spark, sf001):
    for r in mj.one_hot(spark, sf001).limit(200).collect():
        for c in ("ProductCD", "card4", "card6"):
            idx, slot, size = r[f"{c}_idx"], r[f"{c}_slot"], r[f"{c}_size"]
            assert slot == (idx if idx < size else None)


def test_layouts_have_fixed_width(spark, sf001):
    assert mj.assemble(spark, sf001).select("n_features").distinct().count() == 1
    scale = mj.scale(spark, sf001).collect()
    assert len(scale) == len(mj.linear_features(spark, sf001).first()["features"])
    assert all(r["stddev"] >= 0 for r in scale)


def test_forest_scores_holdout(spark, sf001):
    scored = mj.train_forest(spark, sf001)
    holdout = mj.prepare_training_data(spark, sf001).where("split = 'holdout'").count()
    assert scored.count() == holdout
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    assert scored.where("(probability > 0.5) <> (prediction = 1)").count() == 0


def test_saved_model_scores_equal_and_missing_path_fails(spark, sf001, tmp_path):
    rows = mj.load_model(spark, sf001)
    assert rows.where("probability_before <> probability_after").count() == 0
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        load_pipeline(spark, str(tmp_path / "nothing"))


def test_damaged_medians_change_scores_after_loading(spark, sf001):
    from pyspark.ml import PipelineModel

    store = ModelStore(spark, sf001)
    model = store.scoring_pipeline("Decision Tree")
    state = model.stages[0].get_state()
    state.medians = {c: 1e6 for c in state.medians}
    damaged = PipelineModel(stages=[type(model.stages[0])(state=state.to_json()), *model.stages[1:]])
    rows = read_table(spark, sf001, "new_payments")
    same, other = (mj.compare_scores(model, m, rows).where("probability_before <> probability_after").count() for m in (model, damaged))
    assert same == 0 and other > 0


def test_each_run_fits_anew_and_leaves_the_deployed_model(spark, sf001):
    store = ModelStore(spark, sf001)
    before = store.deployed_version() or store.deployed() and store.deployed_version()
    runs = []
    for _ in range(2):
        runs.append(mj.run_training(spark, sf001, ["Decision Tree"]).collect())
        time.sleep(1)  # run names have seconds
    (first,), (second,) = runs
    assert first.run_id != second.run_id and first[2:] == second[2:]
    uids = {load_pipeline(spark, f"{store.home}/runs/{r.run_id}/decision_tree").stages[-1].uid for r in (first, second)}
    assert len(uids) == 2
    assert store.deployed_version() == before


def test_pinned_version_outlives_deployments(spark, sf001):
    store = ModelStore(spark, sf001)
    store.deployed()
    old = store.deployed_version()
    new = store.deploy("Decision Tree")
    try:
        assert store.deployed_version() == new != old
        assert type(store.deployed(old).stages[-1]).__name__ == "RandomForestClassificationModel"
        assert type(store.deployed().stages[-1]).__name__ == "DecisionTreeClassificationModel"
    finally:
        store.deploy("Random Forest")


def test_thresholds_add_up(spark, sf001):
    rows = sorted(mj.threshold_tradeoff(spark, sf001).collect())
    scored = mj.train_forest(spark, sf001).toPandas()
    assert [r.threshold_pct for r in rows] == list(range(101))
    for r in rows:
        flagged = scored.probability > r.threshold_pct / 100
        fraud = scored.isFraud == 1
        assert (r.TP, r.FP, r.FN, r.TN) == tuple(map(sum, (flagged & fraud, flagged & ~fraud, ~flagged & fraud, ~flagged & ~fraud)))
        assert r.caught_amount + r.missed_amount == pytest.approx(rows[0].caught_amount + rows[0].missed_amount)
        assert r.FraudF1 == pytest.approx(2 * r.TP / max(1, 2 * r.TP + r.FP + r.FN))


def test_daily_drift_adds_up(spark, sf001):
    rows = sj.score_drift_by_day(spark, sf001).toPandas()
    days = rows.groupby("TransactionDay")
    assert (days.size() == 10).all() and (days.payments.sum() == days.total.first()).all()
    assert rows.payments.sum() == sj.new_payments_joined(spark, sf001).count()
    assert days.holdout_share.sum().tolist() == pytest.approx([1.0] * len(days)) and rows.day_drift.between(0, 1).all()
    gaps = (rows.share - rows.holdout_share).abs().groupby(rows.TransactionDay).sum() / 2
    assert gaps.tolist() == pytest.approx(days.day_drift.first().tolist())


def test_calibrated_probabilities_fit_the_holdout_best(spark, sf001):
    rows = sj.calibrate_probabilities(spark, sf001).toPandas()
    holdout = rows[rows.source == "holdout"]
    assert len(holdout) == mj.train_forest(spark, sf001).count()
    assert len(rows) - len(holdout) == sj.new_payments_joined(spark, sf001).count()
    assert holdout.calibrated.mean() == pytest.approx(holdout.isFraud.mean())
    assert rows.calibrated.between(0, 1).all() and rows.sort_values("probability").calibrated.is_monotonic_increasing
    assert (rows.groupby("probability").calibrated.nunique() == 1).all()
    # Least squares with ties: merge neighbouring blocks as long as the later one has the lower rate.
    blocks = []
    for p, labels in holdout.groupby("probability").isFraud:
        blocks.append([labels.sum(), len(labels), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            fraud, n, ps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + fraud, blocks[-1][1] + n, blocks[-1][2] + ps]
    rate = {p: fraud / n for fraud, n, ps in blocks for p in ps}
    assert holdout.calibrated.tolist() == pytest.approx([rate[p] for p in holdout.probability])


def test_changed_labels_between_versions(spark, sf001):
    store = ModelStore(spark, sf001)
    before = store.deployed() and store.deployed_version()
    versions = store.save_version("Random Forest"), store.save_version("Decision Tree")
    first, again = (sorted(sj.changed_labels(spark, sf001, versions, ("forest", "tree")).collect()) for _ in range(2))
    assert [r[:3] for r in first] == [r[:3] for r in again] and store.deployed_version() == before
    joined = sj.new_payments_joined(spark, sf001)
    assert sum(r.payments for r in first) == joined.count()
    assert sum(r.total_amount for r in first) == pytest.approx(joined.agg(F.sum("TransactionAmt")).first()[0])
    for r in first:
        assert r.forest == r.tree or (r.mean_gap > 0) == (r.tree == "Fraud")
    same = sj.changed_labels(spark, sf001, versions[:1] * 2, ("a", "b")).collect()
    assert all(r.a == r.b and r.mean_gap == 0 for r in same)


def test_only_trees_limit_categories(spark, sf001):
    joined = pp.labelled_join(read_table(spark, sf001, "payments"), read_table(spark, sf001, "payment_identity"))
    columns = [c for c in pp.PROTECTED if c in joined.columns]
    many = joined.select(*columns).withColumn("ProductCD", F.concat(F.lit("p"), F.col("TransactionID") % 200))
    prepared = pp.prepare_joined(many, exact=False)
    assert prepared.rows.select(pp.LINEAR_FEATURES).first()[0].size > 200
    with pytest.raises(ValueError, match="ProductCD"):
        pp.check_bins(prepared.model)


def test_score_tables_keeps_rows(spark, sf001):
    scored = sj.score_tables(spark, sf001)
    joined = sj.new_payments_joined(spark, sf001).count()
    assert scored.count() == joined
    assert scored.where("(FraudProbability > 0.5) <> (Prediction = 1)").count() == 0


def test_model_input_schema_defaults(spark, sf001):
    rows = mj.model_input_schema(spark, sf001).collect()
    roles = [r["role"] for r in rows]
    assert roles == sorted(roles)  # categoricals first
    amt = next(r for r in rows if r["column_name"] == "TransactionAmt")
    assert float(amt["default_value"]) == ModelStore(spark, sf001).state().medians["TransactionAmt"]
    assert next(r for r in rows if r["column_name"] == "CSum")["default_value"] is None


@pytest.mark.skipif(not os.environ.get("RISKLOOM_SLOW_TESTS"), reason="fits every model at sf0.1")
def test_quality_floors_at_larger_scale(spark):
    from tests.helpers import tables_dir

    sf = tables_dir("sf0.1")
    floors = {"Logistic Regression": 0.65, "Decision Tree": 0.6, "Random Forest": 0.7, "GBT": 0.7}
    for r in mj.train_all(spark, sf).collect():
        assert r["holdout_roc_auc"] >= floors[r["Model"]], r


@pytest.mark.parametrize("name", ["categorical_features", "index_categories", "one_hot", "numeric_features"])
def test_encoding_reports_match_sql(spark, sf001, duck001, name):
    from tests.helpers import assert_same_rows

    assert_same_rows(getattr(mj, name)(spark, sf001), duck001, getattr(mj, f"{name.upper()}_SQL"))


def test_numeric_inputs_need_no_prepared_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(ModelStore, "preparation", lambda self: pytest.fail("all rows were prepared"))
    assert mj.numeric_features(spark, sf001).count() > len(mj.FEATURE_TYPES)


def test_backtest_trains_on_earlier_periods_only(spark, sf001, duck001):
    got = {r["period"]: r for r in mj.backtest_forest(spark, sf001).collect()}
    sizes = duck001.execute("""
        SELECT TransactionDT // 2592000, count(*), count(*) FILTER (WHERE isFraud = 1)
        FROM payments LEFT JOIN payment_identity USING (TransactionID) GROUP BY 1 ORDER BY 1""").fetchall()
    assert sorted(got) == [p for p, *_ in sizes[1:]]
    before = 0
    for period, n, fraud in sizes:
        if before:
            r = got[period]
            assert (r["train_rows"], r["test_rows"], r["test_fraud"]) == (before, n, fraud)
            assert r["TP"] + r["FP"] + r["FN"] + r["TN"] == n and r["TP"] + r["FN"] == fraud
            assert 0 <= r["ROC_AUC"] <= 1 and 0 <= r["PR_AUC"] <= 1
        before += n


def test_column_with_too_many_values_is_named(spark):
    rows = spark.range(50).selectExpr("CAST(id AS STRING) AS many", "CAST(id % 3 AS STRING) AS few")
    pp.check_vocabularies(rows, ["few"], most=10)
    with pytest.raises(ValueError, match="'many' has about"):
        pp.check_vocabularies(rows, ["few", "many"], most=10)


def test_runs_started_together_have_their_own_names(spark, sf001):
    store = ModelStore(spark, sf001)
    with ThreadPoolExecutor(4) as pool:
        names = list(pool.map(lambda _: store.new_run()[0], range(4)))
    assert len(set(names)) == 4


def test_tuned_forest_is_deployed(spark, sf001, monkeypatch):
    """The search itself is replaced by a small table and forest, as it takes minutes."""
    store = ModelStore(spark, sf001)
    before = store.deployed() and store.deployed_version()
    grid = spark.createDataFrame([(100, 8, 1, 1.0, 0.5, False), (200, 8, 1, 1.0, 0.6, True)],
                                 "numTrees int, maxDepth int, minInstancesPerNode int, subsamplingRate double, avg_pr_auc double, is_best boolean")
    monkeypatch.setattr(ModelStore, "tuning", lambda self: grid)
    deployed = []
    monkeypatch.setattr(ModelStore, "deploy", lambda self, name: deployed.append(name))
    assert [tuple(r) for r in mj.tune_forest(spark, sf001).collect()] == [(200, 8, 1, 1.0, 0.6)]
    assert deployed == [tr.TUNED_FOREST] and store.deployed_version() == before


def test_supplied_numbers_reach_the_model_as_they_are(spark):
    state = pp.PreparationState(columns=[("card1", "int"), ("TransactionDT", "bigint")], medians={"card1": 7.0})
    rows = spark.createDataFrame([("12355.7", "86400"), ("12.0", "5"), (None, "6"), ("NaN", "7")], "card1 string, TransactionDT string")
    got = pp.TrainedColumns(state=state.to_json()).transform(rows)
    assert dict(got.dtypes) == {"card1": "double", "TransactionDT": "bigint"}
    assert [r.card1 for r in got.collect()] == [12355.7, 12.0, 7.0, 7.0]


def test_preparations_from_merged_counts_equal_those_of_the_rows(spark, sf001):
    """Each step's preparation is the one fitted on its earlier rows alone: columns, medians, weights and vocabularies."""
    joined = pp.labelled_join(read_table(spark, sf001, PAYMENTS), read_table(spark, sf001, IDENTITY))
    rows = joined.withColumn("step", F.least(F.lit(2), F.floor(F.col("TransactionDT") / 5_000_000)).cast("int"))
    merged = pp.earlier_preparations(rows, "step", 3)
    assert sorted(merged) == [1, 2]
    for step, preparation in merged.items():
        earlier = rows.where(F.col("step") < step).drop("step")
        state = pp.fit_state(earlier, is_train=F.lit(True))
        assert preparation.stages[0].get_state() == state
        fitted = Pipeline(stages=pp.tree_stages(state)).fit(earlier)
        assert preparation.stages[2].labelsArray == fitted.stages[2].labelsArray


def test_medians_of_earlier_steps(spark):
    draw = random.Random(3)
    rows = [(k, draw.choice([None, float("nan"), draw.gauss(k, 2)]), draw.choice([1, 1, 2, k]), None, float(k) if k > 1 else None)
            for k in (0, 1, 1, 3) for _ in range(300)]
    got = earlier_medians(spark.createDataFrame(rows, "k int, moving double, tied long, empty double, late double"),
                          ["moving", "tied", "empty", "late"], "k", 5)
    want = {}
    for step in range(1, 5):
        for i, name in enumerate(["moving", "tied", "empty", "late"], 1):
            values = sorted(r[i] for r in rows if r[0] < step and r[i] is not None and r[i] == r[i])
            if values:
                want[step, name] = values[(len(values) - 1) // 2]
    assert got == want


def test_weak_segments_against_plain_python(spark):
    draw = random.Random(1)
    rows = [(int(draw.random() < 0.3), draw.random() < 0.4, draw.choice("ab"), draw.choice(["x", "y ", "Unknown"])) for _ in range(200)]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in mj.segment_errors(
        spark.createDataFrame(rows, "isFraud int, flagged boolean, one string, `odd two` string"), ["one", "odd two"]).collect()}
    share = sum(f and not hit for f, hit, *_ in rows) / sum(r[0] for r in rows)
    want = {}
    names = ["one", "odd two"]
    for i, j in ((0, 0), (0, 1), (1, 1)):
        for values in {(r[2 + i], r[2 + j]) for r in rows}:
            held = [r for r in rows if (r[2 + i], r[2 + j]) == values]
            fraud, missed = sum(r[0] for r in held), sum(r[0] and not r[1] for r in held)
            if fraud:
                want[names[i], values[0], names[j], values[1]] = (
                    len(held), fraud, missed, sum(not r[0] and r[1] for r in held), pytest.approx(missed - fraud * share))
    assert got == want


def test_weak_segments_add_up_to_the_holdout(spark, sf001):
    rows = mj.weak_segments(spark, sf001)
    forest = mj.train_forest(spark, sf001)
    whole = forest.agg(F.count_if(F.expr("isFraud = 1")), F.count_if(F.expr("isFraud = 1 AND probability <= 0.5"))).first()
    sums = rows.groupBy("column_1", "column_2").agg(F.sum("fraud"), F.sum("missed"), F.sum("excess_missed")).collect()
    n = len(ModelStore(spark, sf001).state().categoricals())
    assert len(sums) == n * (n + 1) // 2
    assert all(tuple(r)[2:4] == tuple(whole) and abs(r[4]) < 1e-6 for r in sums)


def test_forest_keeps_the_node_of_each_row(spark, sf001):
    train = ModelStore(spark, sf001).train_set("tree")
    forest = tr.random_forest(3, 4)
    assert forest.getCacheNodeIds()
    without = forest.copy().setCacheNodeIds(False).fit(train)
    assert forest.fit(train).toDebugString.split("\n")[1:] == without.toDebugString.split("\n")[1:]


def test_tasks_of_a_fit_stay_small(spark):
    rows = spark.range(10).withColumnRenamed("id", "TransactionID")
    assert spread(rows, 10).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread(rows, 100 * tr.MOST_ROWS_PER_TASK).rdd.getNumPartitions() > 100


def test_sample_sorts_only_its_own_identities(spark, sf001):
    plan = sj.sample_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_feature_drift_needs_no_preparation(spark, sf001, monkeypatch):
    inputs = ModelStore(spark, sf001).state()
    monkeypatch.setattr(ModelStore, "trained_columns", lambda self: pytest.fail("medians were fitted"))
    found = {r["column_name"] for r in sj.feature_drift(spark, sf001).collect()}
    assert found == {*inputs.categoricals(), *inputs.numeric_inputs()}


def test_assembled_rows_need_no_linear_layout(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr("riskloom.plans.model_store.work_dir", lambda spark: str(tmp_path))  # nothing is saved there yet
    monkeypatch.setattr(ModelStore, "_write_preparation", lambda self: pytest.fail("all layouts are prepared"))
    alone = mj.assemble(spark, sf001)
    monkeypatch.undo()
    prepared = ModelStore(spark, sf001).sets().select("TransactionID", "split", vector_to_array(pp.TREE_FEATURES).alias("features"))
    assert alone.count() == prepared.count()
    assert alone.drop("n_features").exceptAll(prepared).isEmpty()
