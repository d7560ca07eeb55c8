import pytest
from riskloom.plans import metrics as mj
from riskloom.sources import metrics_store as ms
from tests.helpers import assert_same_rows

CASES = [
    (mj.latest_metrics, mj.LATEST_METRICS_SQL),
    (mj.compare_models, mj.COMPARE_MODELS_SQL),
    (mj.headline_metrics, mj.HEADLINE_METRICS_SQL),
    (mj.confusion_matrix, mj.CONFUSION_MATRIX_SQL),
    (mj.write_metrics, mj.WRITE_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(job(spark, sf001), duck001, sql)


def test_rewriting_a_run_replaces_it(spark, sf001, tmp_path):
    from riskloom.sources.tables import METRIC_RUNS, read_table

    rows = ms.runs_to_rows(read_table(spark, sf001, METRIC_RUNS))
    table = str(tmp_path / "metrics")
    ms.write_metrics(rows, table, str(tmp_path / "export"))
    first = sorted(map(tuple, ms.read_metrics(spark, table).collect()))
    ms.write_metrics(rows, table)
    assert sorted(map(tuple, ms.read_metrics(spark, table).collect())) == first
    docs = spark.read.json(str(tmp_path / "export"))
    assert docs.count() == 12


def test_no_runs_gives_no_rows(spark):
    empty = spark.createDataFrame([], "run_id string, trained_at string, models array<struct<Model:string,Accuracy:double,WeightedPrecision:double,WeightedRecall:double,WeightedF1:double,ROC_AUC:double,PR_AUC:double,FraudPrecision:double,FraudRecall:double,FraudF1:double,TP:bigint,FP:bigint,TN:bigint,FN:bigint>>")
    assert ms.latest_run(empty).count() == 0
    assert ms.headline_metrics(ms.latest_run(empty)).count() == 0
