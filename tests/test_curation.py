from riskloom.plans import curation
from tests.helpers import assert_same_rows


def test_payment_store_matches_sql_and_is_written_once(spark, sf001, duck001):
    assert_same_rows(curation.curate_payments(spark, sf001), duck001, curation.CURATE_PAYMENTS_SQL)
    home = curation.payment_store(spark, sf001)
    files = spark.read.parquet(f"{home}/payments").inputFiles()
    assert curation.payment_store(spark, sf001) == home
    assert sorted(spark.read.parquet(f"{home}/payments").inputFiles()) == sorted(files)
    known = duck001.execute("SELECT count(*) FROM payment_identity ANTI JOIN payments USING (TransactionID)").fetchone()[0]
    known += duck001.execute("SELECT count(*) FROM new_payment_identity ANTI JOIN new_payments USING (TransactionID)").fetchone()[0]
    assert spark.read.parquet(f"{home}/identity_only").count() == known


def test_identity_rows_that_disagree(spark):
    nan = float("nan")
    rows = [(1, "a", nan, None), (1, None, nan, "x"), (2, "a", 1.0, None), (2, "A", nan, None), (2, "a", 1.0, None), (None, "b", -0.0, None), (None, "b", 0.0, None)]
    got = {r["TransactionID"]: r for r in curation.agreed_identity(
        spark.createDataFrame(rows, "TransactionID long, `odd name` string, n double, t string")).collect()}
    assert got[1]["odd name"] == "a" and got[1]["n"] != got[1]["n"] and got[1]["t"] == "x" and got[1]["conflicts"] == []
    assert tuple(got[2]) == (2, None, None, None, 3, ["odd name", "n"])
    assert got[None]["n"] == 0 and got[None]["conflicts"] == []
