import pytest

from riskloom.plans import exploration as ex
from tests.helpers import assert_same_rows

CASES = [
    (ex.fraud_rate_by_hour_amount, ex.FRAUD_RATE_BY_HOUR_AMOUNT_SQL),
    (ex.fraud_rate_by_product_card, ex.FRAUD_RATE_BY_PRODUCT_CARD_SQL),
    (ex.fraud_rate_by_email_domain, ex.FRAUD_RATE_BY_EMAIL_DOMAIN_SQL),
    (ex.fraud_rate_by_device_type, ex.FRAUD_RATE_BY_DEVICE_TYPE_SQL),
    (ex.top_cards, ex.TOP_CARDS_SQL),
    (ex.join_identity_report, ex.JOIN_IDENTITY_SQL),
    (ex.identity_coverage, ex.IDENTITY_COVERAGE_SQL),
    (ex.fraud_rate_by_amount_band, ex.FRAUD_RATE_BY_AMOUNT_BAND_SQL),
    (ex.late_payments, ex.LATE_PAYMENTS_SQL),
    (ex.fraud_rate_by_card_network, ex.FRAUD_RATE_BY_CARD_NETWORK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(job(spark, sf001), duck001, sql)
