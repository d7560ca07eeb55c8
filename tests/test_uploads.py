import time

import pytest

# Made-up upload files for the test: quoted commas, NaN, a file without IDs,
# a wholly empty column, repeated IDs and a trailing empty line.
LINES = [
    (1, 0, 'TransactionID,TransactionAmt,card-4,note'),
    (1, 1, '10,5.5,visa,"a, b"'),
    (1, 2, '10,NaN,,"say ""hi"""'),
    (1, 3, '11,7,mastercard,'),
    (1, 4, ''),
    (2, 0, 'TransactionAmt,ProductCD,empty'),
    (2, 1, '3000000000,W,'),
    (2, 2, '12,C,'),
    (2, 3, '1e3,H,'),
]


@pytest.fixture(scope="module")
def uploads(spark):
    return spark.createDataFrame(LINES, "upload_id long, line_no int, line string")


@pytest.mark.parametrize("name", ["read_csv", "ensure_row_id"])
def test_upload_jobs_match_sql(spark, sf001, duck001, name):
    from riskloom.plans import uploads as uj
    from tests.helpers import assert_same_rows

    assert_same_rows(getattr(uj, name)(spark, sf001), duck001, getattr(uj, f"{name.upper()}_SQL"))
