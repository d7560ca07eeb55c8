"""Deterministic train/holdout split on a seeded hash of the key.

The bucket depends only on the key, so the split is stable under any
repartitioning, needs no shuffle, and puts exact copies on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "TransactionID"
SPLIT = "split"
TRAIN = "train"
HOLDOUT = "holdout"

SPLIT_SEED = 42
BUCKETS = 10000
HOLDOUT_FROM = 8000  # buckets 8000-9999: a 20% holdout


def split_bucket(key: Column | str = KEY, seed: int = SPLIT_SEED) -> Column:
    """(first 8 hex digits of md5('<seed>:<key>') as an unsigned integer) mod 10000."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast("int")


def split_label(key: Column | str = KEY, seed: int = SPLIT_SEED, holdout_from: int = HOLDOUT_FROM) -> Column:
    return F.when(split_bucket(key, seed) >= holdout_from, F.lit(HOLDOUT)).otherwise(F.lit(TRAIN))


def with_split(df: DataFrame, key: str = KEY, seed: int = SPLIT_SEED) -> DataFrame:
    return df.withColumn(SPLIT, split_label(key, seed))


def is_holdout(key: str = KEY) -> Column:
    return split_bucket(key) >= HOLDOUT_FROM


def is_train(key: str = KEY) -> Column:
    return split_bucket(key) < HOLDOUT_FROM


# Where the split expression itself must be checked against SQL (DuckDB dialect).
SPLIT_BUCKET_SQL = (
    "CAST(CAST(concat('0x', substr(md5(concat('42:', CAST(TransactionID AS VARCHAR))), 1, 8)) AS BIGINT)"
    " % 10000 AS INTEGER)"
)
