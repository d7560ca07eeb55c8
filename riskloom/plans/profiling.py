"""Profiling, splitting and label-balance jobs over the raw payment tables.

Jobs take ``(spark, tables_dir)``. The SQL constants state the same results
for DuckDB over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.split import SPLIT, SPLIT_BUCKET_SQL, TRAIN, split_bucket, split_label
from riskloom.operators import profiling as prof
from riskloom.operators.cleaning import normalized_names
from riskloom.sources.tables import IDENTITY, NEW_IDENTITY, NEW_PAYMENTS, PAYMENTS, read_table

KEY = "TransactionID"
LABEL = "isFraud"


def _split_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = read_table(spark, tables_dir, PAYMENTS)
    return payments.withColumn(SPLIT, split_label(KEY))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = read_table(spark, tables_dir, PAYMENTS).select(KEY)
    return payments.select(KEY, split_bucket(KEY).alias("bucket"), split_label(KEY).alias(SPLIT))


SPLIT_TRAIN_TEST_SQL = f"""
SELECT TransactionID, {SPLIT_BUCKET_SQL} AS bucket,
       CASE WHEN {SPLIT_BUCKET_SQL} >= 8000 THEN 'holdout' ELSE 'train' END AS split
FROM payments
"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the labelled payments and of each split, in one pass."""
    payments = read_table(spark, tables_dir, PAYMENTS)
    n_columns = len(payments.columns)
    balance = prof.class_balance(payments.select(LABEL, split_label(KEY).alias(SPLIT)))
    return balance.select("dataset", F.col("total").alias("rows"), F.lit(n_columns).alias("n_columns"))


TABLE_SHAPE_SQL = f"""
WITH s AS (SELECT {SPLIT_BUCKET_SQL} >= 8000 AS h FROM payments),
     w AS (SELECT CAST(count(*) AS INTEGER) AS n_columns FROM duckdb_columns() WHERE table_name = 'payments')
SELECT 'all' AS dataset, count(*) AS rows, any_value(n_columns) AS n_columns FROM s, w
UNION ALL SELECT 'train', count(*) FILTER (WHERE NOT h), any_value(n_columns) FROM s, w
UNION ALL SELECT 'holdout', count(*) FILTER (WHERE h), any_value(n_columns) FROM s, w
"""


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.schema_report(read_table(spark, tables_dir, IDENTITY))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.summary_stats(read_table(spark, tables_dir, NEW_PAYMENTS)).drop("position")


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = [
        prof.duplicate_count(read_table(spark, tables_dir, name), name)
        for name in (PAYMENTS, NEW_PAYMENTS, IDENTITY, NEW_IDENTITY)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


DUPLICATE_COUNT_SQL = """
SELECT 'payments' AS dataset, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS duplicates FROM payments
UNION ALL
SELECT 'new_payments', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM new_payments)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM new_payments)) FROM new_payments
UNION ALL
SELECT 'payment_identity', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_identity)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_identity)) FROM payment_identity
UNION ALL
SELECT 'new_payment_identity', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM new_payment_identity)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM new_payment_identity)) FROM new_payment_identity
"""


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.missing_report(read_table(spark, tables_dir, PAYMENTS))


MISSING_REPORT_SQL = """
WITH nn AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM payments) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
     cols AS (SELECT column_name, column_index AS position FROM duckdb_columns() WHERE table_name = 'payments'),
     n AS (SELECT count(*) AS rows FROM payments),
     m AS (SELECT nn.column_name, cols.position, n.rows - nn.non_null AS missing, n.rows
           FROM nn JOIN cols USING (column_name), n)
SELECT CAST(row_number() OVER (ORDER BY missing / rows DESC, position) AS INTEGER) AS rank,
       column_name, missing, round(100.0 * missing / rows, 2) AS percent
FROM m
"""


def profile_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.profile(read_table(spark, tables_dir, PAYMENTS), PAYMENTS)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = read_table(spark, tables_dir, PAYMENTS).select(KEY, LABEL)
    return prof.class_balance(payments.withColumn(SPLIT, split_label(KEY)))


CLASS_BALANCE_SQL = f"""
WITH s AS (SELECT isFraud, CASE WHEN {SPLIT_BUCKET_SQL} >= 8000 THEN 'holdout' ELSE 'train' END AS split FROM payments),
     d AS (SELECT 'all' AS dataset, isFraud FROM s UNION ALL SELECT split, isFraud FROM s),
     names AS (SELECT * FROM (VALUES ('all'), ('train'), ('holdout')) t(dataset)),
     agg AS (SELECT names.dataset, count(d.isFraud) FILTER (WHERE d.isFraud = 1) AS fraud,
                    count(d.dataset) AS total
             FROM names LEFT JOIN d ON names.dataset = d.dataset GROUP BY names.dataset)
SELECT dataset, fraud, total - fraud AS legitimate, total,
       CASE WHEN total > 0 THEN fraud / total END AS fraud_rate
FROM agg
"""


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = read_table(spark, tables_dir, PAYMENTS).select(KEY, LABEL)
    train = payments.where(split_label(KEY) == TRAIN)
    return prof.class_weights(train)


CLASS_WEIGHTS_SQL = f"""
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE isFraud = 1) AS fraud
           FROM payments WHERE {SPLIT_BUCKET_SQL} < 8000),
     c AS (SELECT n, fraud, n - fraud AS legit, fraud > 0 AND n - fraud > 0 AS both_present FROM t)
SELECT 'fraud' AS class, fraud AS rows, CASE WHEN both_present THEN n / (2.0 * fraud) ELSE 1.0 END AS weight FROM c
UNION ALL
SELECT 'legitimate', legit, CASE WHEN both_present THEN n / (2.0 * legit) ELSE 1.0 END FROM c
"""


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new name per column; fails on names that would collide."""
    columns = read_table(spark, tables_dir, NEW_IDENTITY).columns
    renamed = normalized_names(columns)
    rows = [(i + 1, old, new) for i, (old, new) in enumerate(zip(columns, renamed))]
    return spark.createDataFrame(rows, "position int, original_name string, new_name string")


NORMALIZE_COLUMNS_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name AS original_name,
       replace(column_name, '-', '_') AS new_name
FROM duckdb_columns() WHERE table_name = 'new_payment_identity'
"""
