import pytest

from riskloom.plans import cards


def number(value):
    return -1 if value is None else value


def test_card_history_matches_sql(spark, sf001, duck001):
    found = cards.card_history(spark, sf001)
    want = duck001.execute(cards.CARD_HISTORY_SQL)
    assert found.columns == [d[0] for d in want.description]
    want = {r[:2]: r[2:] for r in want.fetchall()}
    got = found.collect()
    assert len(got) == len(want)
    for r in got:
        # Sums of doubles differ in their last digits.
        assert list(map(number, r[2:])) == pytest.approx(list(map(number, want[r[:2]])), rel=1e-9, abs=1e-6)


def test_sliding_sums_of_one_card(spark):
    rows = [(1, 0, 5.0), (1, 0, None), (1, 86400, 1.0), (1, 86401, 2.0), (1, 400000, 3.0), (2, 7, 4.0)]
    found = cards.history(spark.createDataFrame(rows, "card1 long, at long, amount double"))
    got = {(r.card1, r.at): (r.n, r.valued, r.amount, r.n_24h, r.amount_24h, r.last) for r in found.collect()}
    assert got == {
        (1, 0): (0, 0, 0.0, 0, 0.0, None), (1, 86400): (2, 1, 5.0, 2, 5.0, 0), (1, 86401): (3, 2, 6.0, 1, 1.0, 86400),
        (1, 400000): (4, 3, 8.0, 0, 0.0, 86401), (2, 7): (0, 0, 0.0, 0, 0.0, None)}
