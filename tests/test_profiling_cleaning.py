import pytest
from pyspark.sql import functions as F

from riskloom.plans import cleaning as cj
from riskloom.plans import features as fj
from riskloom.plans import profiling as pj
from tests.helpers import assert_same_rows

CASES = [
    (pj.split_train_test, pj.SPLIT_TRAIN_TEST_SQL),
    (pj.table_shape, pj.TABLE_SHAPE_SQL),
    (pj.duplicate_count, pj.DUPLICATE_COUNT_SQL),
    (pj.missing_report, pj.MISSING_REPORT_SQL),
    (pj.class_balance, pj.CLASS_BALANCE_SQL),
    (pj.class_weights, pj.CLASS_WEIGHTS_SQL),
    (pj.normalize_columns, pj.NORMALIZE_COLUMNS_SQL),
    (cj.fill_categoricals, cj.FILL_CATEGORICALS_SQL),
    (cj.fill_defaults, cj.FILL_DEFAULTS_SQL),
    (cj.impute_median, cj.IMPUTE_MEDIAN_SQL),
    (fj.time_features, fj.TIME_FEATURES_SQL),
    (fj.amount_features, fj.AMOUNT_FEATURES_SQL),
    (fj.email_features, fj.EMAIL_FEATURES_SQL),
    (fj.card_type_feature, fj.CARD_TYPE_FEATURE_SQL),
    (fj.aggregate_features, fj.AGGREGATE_FEATURES_SQL),
    (fj.add_features, fj.ADD_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(job(spark, sf001), duck001, sql)


def test_approx_median_within_rank_error(spark, sf001, duck001):
    approx = {r["column_name"]: r for r in cj.impute_median_approx(spark, sf001).collect()}
    exact = {r["column_name"]: r for r in cj.impute_median(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for name, row in exact.items():
        assert approx[name]["filled_train"] == row["filled_train"]
        assert approx[name]["filled_holdout"] == row["filled_holdout"]
        # Rank of the approximate median among the sorted train values.
        lo, hi, n = duck001.execute(
            f"""SELECT count(*) FILTER (WHERE v < $m), count(*) FILTER (WHERE v <= $m), count(*) FROM (
                SELECT CAST("{name}" AS DOUBLE) AS v FROM payments
                WHERE CAST(concat('0x', substr(md5(concat('42:', CAST(TransactionID AS VARCHAR))), 1, 8)) AS BIGINT) % 10000 < 8000
            ) WHERE v IS NOT NULL AND NOT isnan(v)""",
            {"m": approx[name]["median"]},
        ).fetchone()
        target = -(-n // 2)
        assert lo + 1 - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, name


def test_summary_stats_and_profile_shapes(spark, sf001, duck001):
    stats = pj.summary_stats(spark, sf001)
    assert stats.count() == 148
    row = stats.where(F.col("column_name") == "TransactionAmt").first()
    want = duck001.execute(
        "SELECT count(TransactionAmt), avg(TransactionAmt), stddev_samp(TransactionAmt), min(TransactionAmt), max(TransactionAmt) FROM new_payments"
    ).fetchone()
    assert row["count"] == want[0]
    assert row["mean"] == pytest.approx(want[1])
    assert row["stddev"] == pytest.approx(want[2])
    assert (row["num_min"], row["num_max"]) == (want[3], want[4])
    card = stats.where(F.col("column_name") == "card4").first()
    assert card["str_min"] == duck001.execute("SELECT min(card4) FROM new_payments").fetchone()[0]
    prof = pj.profile_dataset(spark, sf001)
    assert prof.count() == 149
    assert prof.select("duplicate_rows").distinct().count() == 1


def test_drop_sparse_and_clean(spark, sf001):
    report = {r["column_name"]: r for r in cj.drop_sparse_columns(spark, sf001).collect()}
    assert report["dist2"]["dropped"] is True
    assert report["TransactionID"]["null_count"] == 0
    cleaned = {r["column_name"]: r for r in cj.clean(spark, sf001).collect()}
    assert "dist2" not in cleaned and "TransactionID" in cleaned
    assert all(r["nulls_after"] == 0 for r in cleaned.values() if r["data_type"] == "string")


@pytest.mark.parametrize("name", ["drop_sparse_columns", "clean"])
def test_cleaning_reports_match_sql(spark, sf001, duck001, name):
    assert_same_rows(getattr(cj, name)(spark, sf001), duck001, getattr(cj, f"{name.upper()}_SQL"))
