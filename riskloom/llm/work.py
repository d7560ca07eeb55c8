"""Intermediate tables in the shared work folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import file_system, run_path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark reads it from."""
    target, store = file_system(spark, path)
    return store.makeQualified(target).toString()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder, and read back."""
    spark = df.sparkSession
    path = run_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
