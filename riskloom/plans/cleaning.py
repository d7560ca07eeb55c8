"""Cleaning jobs: sparse columns, text fills, median imputation and display defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.split import HOLDOUT, SPLIT, SPLIT_BUCKET_SQL, TRAIN, split_label
from riskloom.functions.sql_text import number_literal, string_literal
from riskloom.operators import cleaning as cl
from riskloom.operators.joins import join_identity
from riskloom.operators.preparation import PROTECTED
from riskloom.session import OUTPUT, run_path
from riskloom.sources.tables import IDENTITY, NEW_PAYMENTS, PAYMENTS, read_table

KEY = "TransactionID"
LABEL = "isFraud"


def labelled_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_identity(read_table(spark, tables_dir, PAYMENTS), read_table(spark, tables_dir, IDENTITY))


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = cl.find_sparse_columns(labelled_join(spark, tables_dir), cl.SPARSE_THRESHOLD)
    return found.report


def clean_table(df: DataFrame, threshold: float = cl.SPARSE_THRESHOLD) -> tuple[DataFrame, list[str]]:
    """Drop columns over the null threshold (never protected ones), then fill null text."""
    kept, found = cl.drop_sparse_columns(df, threshold, keep=PROTECTED)
    return cl.fill_categoricals(kept), found.dropped


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned, _ = clean_table(labelled_join(spark, tables_dir))
    shares = cl.null_shares(cleaned)
    types = spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in cleaned.schema.fields], "column_name string, data_type string"
    )
    return shares.join(types, "column_name").select(
        F.col("position").cast("int").alias("position"), "column_name", "data_type",
        F.col("null_count").alias("nulls_after"),
    )


def fill_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled = cl.fill_categoricals(read_table(spark, tables_dir, PAYMENTS))
    return filled.select(KEY, "ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", "M1", "M4", "M9")


FILL_CATEGORICALS_SQL = """
SELECT TransactionID, coalesce(ProductCD, 'Unknown') AS ProductCD, coalesce(card4, 'Unknown') AS card4,
       coalesce(card6, 'Unknown') AS card6, coalesce(P_emaildomain, 'Unknown') AS P_emaildomain,
       coalesce(R_emaildomain, 'Unknown') AS R_emaildomain, coalesce(M1, 'Unknown') AS M1,
       coalesce(M4, 'Unknown') AS M4, coalesce(M9, 'Unknown') AS M9
FROM payments
"""


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled = cl.fill_defaults(read_table(spark, tables_dir, NEW_PAYMENTS))
    return filled.select(KEY, "card2", "addr1", "dist1", "D2", "V17", "P_emaildomain", "R_emaildomain", "M4")


FILL_DEFAULTS_SQL = """
SELECT TransactionID,
       CASE WHEN card2 IS NULL OR isnan(card2) THEN 0.0 ELSE card2 END AS card2,
       CASE WHEN addr1 IS NULL OR isnan(addr1) THEN 0.0 ELSE addr1 END AS addr1,
       CASE WHEN dist1 IS NULL OR isnan(dist1) THEN 0.0 ELSE dist1 END AS dist1,
       CASE WHEN D2 IS NULL OR isnan(D2) THEN 0.0 ELSE D2 END AS D2,
       CASE WHEN V17 IS NULL OR isnan(V17) THEN 0.0 ELSE V17 END AS V17,
       coalesce(P_emaildomain, 'Unknown') AS P_emaildomain, coalesce(R_emaildomain, 'Unknown') AS R_emaildomain,
       coalesce(M4, 'Unknown') AS M4
FROM new_payments
"""


def impute_split(df: DataFrame, exact: bool = True, exclude: tuple[str, ...] = (KEY, LABEL)
                 ) -> tuple[DataFrame, cl.Medians, DataFrame]:
    """Fit medians on the train split only and fill both splits in place.

    ``df`` carries the ``split`` column. Returns the filled table, the fitted
    medians and a report of the median and filled rows per split per column.
    """
    columns = [c for c in cl.numeric_columns(df) if c not in exclude]
    train = df.where(F.col(SPLIT) == TRAIN)
    medians = cl.fit_medians(train, columns, exact=exact)
    counts = cl.missing_counts_by(df, columns, SPLIT)
    entries = ", ".join(
        f"named_struct('i', {i}, 'column_name', {string_literal(c)}, "
        f"'median', {number_literal(medians.values[c], 'double')}, 'filled', _f{i})"
        for i, c in enumerate(columns)
    )
    long = counts.selectExpr(SPLIT, f"inline(array({entries}))")
    report = long.groupBy("i", "column_name", "median").agg(
        F.coalesce(F.sum(F.when(F.col(SPLIT) == TRAIN, F.col("filled"))), F.lit(0)).cast("bigint").alias("filled_train"),
        F.coalesce(F.sum(F.when(F.col(SPLIT) == HOLDOUT, F.col("filled"))), F.lit(0)).cast("bigint").alias("filled_holdout"),
    ).orderBy("i").drop("i")
    return medians.fill(df), medians, report


def _impute(spark: SparkSession, tables_dir: str, exact: bool) -> DataFrame:
    """Fit train medians, write both filled splits (partitioned by split), and report the fill."""
    payments = read_table(spark, tables_dir, PAYMENTS)
    filled, _, report = impute_split(payments.withColumn(SPLIT, split_label(KEY)), exact=exact)
    filled.write.mode("overwrite").partitionBy(SPLIT).parquet(run_path(spark, OUTPUT, "imputed"))
    return report


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _impute(spark, tables_dir, exact=True)


def impute_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _impute(spark, tables_dir, exact=False)


_NUMERIC_PAYMENT_COLUMNS = (
    "COLUMNS(lambda c: NOT regexp_full_match(c, "
    "'h|TransactionID|isFraud|ProductCD|card4|card6|P_emaildomain|R_emaildomain|M[1-9]'))"
)

IMPUTE_MEDIAN_SQL = f"""
WITH s AS (SELECT {SPLIT_BUCKET_SQL} >= 8000 AS h, * FROM payments),
     n AS (SELECT h, coalesce({_NUMERIC_PAYMENT_COLUMNS}::DOUBLE, 'NaN'::DOUBLE) FROM s),
     u AS (UNPIVOT n ON COLUMNS(* EXCLUDE (h)) INTO NAME column_name VALUE v)
SELECT column_name,
       quantile_disc(v, 0.5) FILTER (WHERE NOT h AND v IS NOT NULL AND NOT isnan(v)) AS median,
       count(*) FILTER (WHERE NOT h AND (v IS NULL OR isnan(v))) AS filled_train,
       count(*) FILTER (WHERE h AND (v IS NULL OR isnan(v))) AS filled_holdout
FROM u GROUP BY column_name
"""


# DuckDB statements over the joined labelled table. Columns keep the joined order:
# payment columns, then identity columns without the key.
JOINED_NULL_SHARES_SQL = """
WITH cols AS (
  SELECT column_name, column_index AS position, data_type FROM duckdb_columns() WHERE table_name = 'payments'
  UNION ALL
  SELECT column_name, column_index - 1 + (SELECT count(*) FROM duckdb_columns() WHERE table_name = 'payments'), data_type
  FROM duckdb_columns() WHERE table_name = 'payment_identity' AND column_name <> 'TransactionID'
),
j AS (SELECT p.*, i.* EXCLUDE (TransactionID)
      FROM payments p LEFT JOIN payment_identity i ON p.TransactionID = i.TransactionID),
nn AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM j) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
n AS (SELECT count(*) AS rows FROM j),
shares AS (
  SELECT cols.position, cols.column_name, cols.data_type, n.rows - nn.non_null AS null_count,
         CASE WHEN n.rows > 0 THEN (n.rows - nn.non_null) / n.rows END AS null_share
  FROM cols JOIN nn USING (column_name), n
)
"""

DROP_SPARSE_COLUMNS_SQL = JOINED_NULL_SHARES_SQL + """
SELECT CAST(position AS INTEGER) AS position, column_name, null_count, null_share,
       coalesce(null_share > 0.8, false) AS dropped
FROM shares
"""

PROTECTED_SQL_LIST = ", ".join(f"'{c}'" for c in PROTECTED)
KEPT_COLUMNS_SQL = JOINED_NULL_SHARES_SQL + f"""
, kept AS (SELECT * FROM shares WHERE NOT coalesce(null_share > 0.8, false) OR column_name IN ({PROTECTED_SQL_LIST}))
"""

CLEAN_SQL = KEPT_COLUMNS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY position) AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       CASE WHEN data_type = 'VARCHAR' THEN 0 ELSE null_count END AS nulls_after
FROM kept
"""
