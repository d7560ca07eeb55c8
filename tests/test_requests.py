import datetime as dt

import pytest

# Made-up scoring requests for the test, with malformed bodies and fields on purpose.
BODIES = [
    (1, '[{"TransactionID": 5, "TransactionAmt": 10.5, "TransactionDT": 100, "card1": 7}]'),
    (2, '[{"TransactionAmt": 0}, {"TransactionDT": -1}, {"TransactionAmt": "abc"}, {"TransactionAmt": null}]'),
    (3, None),
    (4, '[]'),
    (5, '[{"TransactionAmt": 1'),
    (6, '[{"transactionamt": 5, "note": "x"}, {"TransactionAmt": "702.59", "TransactionDT": 12.5}]'),
    (7, '[{"TransactionAmt": 3}, {"TransactionID": 9, "TransactionAmt": 4}, {"TransactionAmt": 5}]'),
]


@pytest.fixture(scope="module")
def requests_df(spark):
    rows = [(i, dt.datetime(2025, 3, 1), "dashboard", b) for i, b in BODIES]
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, source string, body string")


@pytest.mark.parametrize("name", ["validate_transactions", "apply_request_defaults", "feature_breakdown", "delivery_quality"])
def test_request_jobs_match_sql(spark, sf001, duck001, name):
    from riskloom.plans import requests as rj
    from tests.helpers import assert_same_rows

    assert_same_rows(getattr(rj, name)(spark, sf001), duck001, getattr(rj, f"{name.upper()}_SQL"))
