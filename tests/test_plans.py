import pytest

from riskloom.plans import cleaning, exploration, features, profiling, requests, uploads

PLAN_JOBS = [
    exploration.fraud_rate_by_hour_amount, exploration.top_cards, exploration.identity_coverage,
    profiling.missing_report, profiling.duplicate_count, profiling.summary_stats, cleaning.fill_defaults,
    features.add_features, requests.validate_transactions, requests.feature_breakdown, uploads.read_csv,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_no_python_udfs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_flagship_scan_reads_only_needed_columns(spark, sf001):
    plan = exploration.fraud_rate_by_hour_amount(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<TransactionID:bigint,isFraud:int,TransactionDT:bigint,TransactionAmt:double>" in plan
    assert "V1:" not in plan
