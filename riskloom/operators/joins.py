"""The left equi-join that attaches optional identity attributes to payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.cleaning import normalize_columns

KEY = "TransactionID"
HAS_IDENTITY = "has_identity"
_MATCH = "_identity_match"


def join_identity(payments: DataFrame, identity: DataFrame, key: str = KEY,
                  flag: bool = False) -> DataFrame:
    """Every payment row survives; repeated identity keys multiply rows.

    Identity headers get '-' replaced by '_'. The identity side grows with the
    payments, so the planner and AQE choose the strategy (sort-merge, or a
    broadcast when the runtime size is small); nothing is forced. With
    ``flag`` a boolean ``has_identity`` column says whether a row matched.
    """
    identity = normalize_columns(identity)
    clash = [c for c in identity.columns if c != key and c in payments.columns]
    if clash:
        raise ValueError(f"identity column(s) {', '.join(clash)} already exist in the payments")
    if flag:
        identity = identity.withColumn(_MATCH, F.lit(True))
    joined = payments.join(identity, on=key, how="left")
    if flag:
        joined = joined.withColumn(HAS_IDENTITY, F.coalesce(F.col(_MATCH), F.lit(False))).drop(_MATCH)
    return joined
