"""Jobs that derive the twelve fraud features from the raw labelled payments.

All of them are single projections over one scan: no shuffle, and only the
columns the features read are requested from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import features as fx
from riskloom.sources.tables import PAYMENTS, read_table

KEY = "TransactionID"


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAYMENTS)


def _project(df: DataFrame, exprs: dict) -> DataFrame:
    return df.select(KEY, *[e.alias(n) for n, e in exprs.items()])


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _project(_payments(spark, tables_dir), fx.time_features())


def amount_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _project(_payments(spark, tables_dir), fx.amount_features())


def email_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _project(_payments(spark, tables_dir), fx.email_features())


def card_type_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _project(_payments(spark, tables_dir), fx.card_features())


def aggregate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = _payments(spark, tables_dir)
    return _project(payments, fx.aggregate_features(payments.columns))


def add_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = _payments(spark, tables_dir)
    return fx.add_features(payments).select(KEY, *fx.FEATURE_COLUMNS)


# DuckDB statements of the same features, one fragment per group.
TIME_FEATURES_SQL_COLUMNS = """
CAST(trunc(fmod(TransactionDT / 3600.0, 24)) AS INTEGER) AS TransactionHour,
CAST(trunc(TransactionDT / 86400.0) AS INTEGER) AS TransactionDay,
CASE WHEN CAST(trunc(TransactionDT / 86400.0) AS INTEGER) % 7 >= 5 THEN 1 ELSE 0 END AS IsWeekend"""

AMOUNT_FEATURES_SQL_COLUMNS = """
CASE WHEN TransactionAmt > -1 THEN ln(1 + TransactionAmt) END AS AmtLog,
CASE WHEN TransactionAmt > 500 THEN 1 ELSE 0 END AS HighAmount,
CASE WHEN card1 > 0 THEN TransactionAmt / (card1 + 1) ELSE 0.0 END AS AmtToCard1Ratio"""

EMAIL_FEATURES_SQL_COLUMNS = """
CASE WHEN coalesce(P_emaildomain, 'Unknown') = coalesce(R_emaildomain, 'Unknown') THEN 1 ELSE 0 END AS EmailMatch,
CASE WHEN regexp_matches(coalesce(P_emaildomain, 'Unknown'), '[0-9]') THEN 1 ELSE 0 END AS PEmailHasDigit,
CASE WHEN coalesce(P_emaildomain, 'Unknown') = 'Unknown' THEN 1 ELSE 0 END AS PEmailUnknown"""

CARD_TYPE_FEATURE_SQL_COLUMNS = """
CASE WHEN coalesce(card6, 'Unknown') = 'Unknown' THEN 1 ELSE 0 END AS CardTypeUnknown"""

AGGREGATE_FEATURES_SQL_COLUMNS = """
C1 + C2 + C3 + C4 + C5 + C6 + C7 + C8 + C9 AS CSum,
greatest(D1, D2, D4, D10, D15) AS DMax"""

TIME_FEATURES_SQL = f"SELECT TransactionID, {TIME_FEATURES_SQL_COLUMNS} FROM payments"
AMOUNT_FEATURES_SQL = f"SELECT TransactionID, {AMOUNT_FEATURES_SQL_COLUMNS} FROM payments"
EMAIL_FEATURES_SQL = f"SELECT TransactionID, {EMAIL_FEATURES_SQL_COLUMNS} FROM payments"
CARD_TYPE_FEATURE_SQL = f"SELECT TransactionID, {CARD_TYPE_FEATURE_SQL_COLUMNS} FROM payments"
AGGREGATE_FEATURES_SQL = f"SELECT TransactionID, {AGGREGATE_FEATURES_SQL_COLUMNS} FROM payments"
ADD_FEATURES_SQL = (
    f"SELECT TransactionID, {TIME_FEATURES_SQL_COLUMNS}, {AMOUNT_FEATURES_SQL_COLUMNS},"
    f" {EMAIL_FEATURES_SQL_COLUMNS}, {CARD_TYPE_FEATURE_SQL_COLUMNS}, {AGGREGATE_FEATURES_SQL_COLUMNS}"
    " FROM payments"
)
