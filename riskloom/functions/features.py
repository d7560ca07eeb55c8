"""The twelve derived fraud features as native Column expressions.

Every feature looks only at its own row, so the expressions run inside
whole-stage codegen, need no shuffle, and work unchanged on streams.
Time is whole seconds from the data's own origin: hours, days and weekends
are counted from that origin, never from a calendar or a time zone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DT = "TransactionDT"
AMOUNT = "TransactionAmt"
CARD = "card1"
CARD_TYPE = "card6"
P_EMAIL = "P_emaildomain"
R_EMAIL = "R_emaildomain"
UNKNOWN = "Unknown"

# Counts summed into CSum and time deltas maximised into DMax.
COUNT_COLUMNS = ["C1", "C2", "C3", "C4", "C5", "C6", "C7", "C8", "C9"]
DELTA_COLUMNS = ["D1", "D2", "D4", "D10", "D15"]

# Output columns, in the order add_features appends them.
TIME_FEATURES = ["TransactionHour", "TransactionDay", "IsWeekend"]
AMOUNT_FEATURES = ["AmtLog", "HighAmount", "AmtToCard1Ratio"]
EMAIL_FEATURES = ["EmailMatch", "PEmailHasDigit", "PEmailUnknown"]
CARD_FEATURES = ["CardTypeUnknown"]
AGGREGATE_FEATURES = ["CSum", "DMax"]
FEATURE_COLUMNS = TIME_FEATURES + AMOUNT_FEATURES + EMAIL_FEATURES + CARD_FEATURES + AGGREGATE_FEATURES

# Columns add_features cannot do without.
REQUIRED_INPUTS = [DT, AMOUNT, CARD, CARD_TYPE, P_EMAIL, R_EMAIL]

HIGH_AMOUNT = 500
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _flag(condition: Column) -> Column:
    """1 where the condition holds, 0 where it is false or null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(UNKNOWN))


def transaction_hour(dt: Column) -> Column:
    return ((dt / SECONDS_PER_HOUR) % 24).cast("int")


def transaction_day(dt: Column) -> Column:
    return (dt / SECONDS_PER_DAY).cast("int")


def time_features() -> dict[str, Column]:
    dt = F.col(DT)
    day = transaction_day(dt)
    return {
        "TransactionHour": transaction_hour(dt),
        "TransactionDay": day,
        "IsWeekend": _flag((day % 7) >= 5),
    }


def amount_features() -> dict[str, Column]:
    amount = F.col(AMOUNT).cast("double")
    card = F.col(CARD)
    return {
        # log1p is null at and below -1.
        "AmtLog": F.log1p(amount),
        # NaN compares above every number, so a NaN amount is high.
        "HighAmount": _flag(amount > HIGH_AMOUNT),
        "AmtToCard1Ratio": F.when(card > 0, amount / (card + 1).cast("double")).otherwise(F.lit(0.0)),
    }


def email_features() -> dict[str, Column]:
    purchaser = _text(P_EMAIL)
    recipient = _text(R_EMAIL)
    return {
        # Case and spaces matter; two missing domains both read 'Unknown' and match.
        "EmailMatch": _flag(purchaser == recipient),
        # Java's [0-9] class is ASCII only: other scripts' digits do not count.
        "PEmailHasDigit": _flag(purchaser.rlike("[0-9]")),
        "PEmailUnknown": _flag(purchaser == UNKNOWN),
    }


def card_features() -> dict[str, Column]:
    return {"CardTypeUnknown": _flag(_text(CARD_TYPE) == UNKNOWN)}


def aggregate_features(columns: list[str]) -> dict[str, Column]:
    """CSum and DMax over the columns present; an absent column counts as 0.

    A null count makes CSum null; DMax skips nulls and is null only when
    every present delta is null.
    """
    present = set(columns)
    counts = [F.col(c).cast("double") if c in present else F.lit(0.0) for c in COUNT_COLUMNS]
    deltas = [F.col(c).cast("double") if c in present else F.lit(0.0) for c in DELTA_COLUMNS]
    return {
        "CSum": reduce(lambda a, b: a + b, counts),
        "DMax": F.greatest(*deltas),
    }


def feature_columns(columns: list[str]) -> dict[str, Column]:
    """All twelve feature expressions, keyed by output name, in their fixed order."""
    out: dict[str, Column] = {}
    out.update(time_features())
    out.update(amount_features())
    out.update(email_features())
    out.update(card_features())
    out.update(aggregate_features(columns))
    return out


def check_feature_inputs(df: DataFrame) -> None:
    missing = [c for c in REQUIRED_INPUTS if c not in df.columns]
    if missing:
        raise ValueError(f"add_features needs column(s) {', '.join(missing)}, absent from the input")


def add_features(df: DataFrame) -> DataFrame:
    """Append the twelve features after the input columns, in one projection."""
    check_feature_inputs(df)
    return df.withColumns(feature_columns(df.columns))
