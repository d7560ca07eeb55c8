"""Readers for the payment tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAYMENTS = "payments"
NEW_PAYMENTS = "new_payments"
IDENTITY = "payment_identity"
NEW_IDENTITY = "new_payment_identity"
REQUESTS = "score_requests"
UPLOADS = "upload_lines"
METRIC_RUNS = "metric_runs"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
