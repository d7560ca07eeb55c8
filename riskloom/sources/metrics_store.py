"""The metrics table: one row per training run and model, partitioned by run.

A run is written with dynamic partition overwrite, so rewriting a run
replaces only that run's partition and writing the same runs twice leaves
the same table. Each run is also exported as a JSON document
``{trained_at, models}`` in the shape the metrics endpoint serves.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_ID = "run_id"
TRAINED_AT = "trained_at"
POSITION = "position"
MODEL_FIELDS = [
    ("Model", T.StringType()),
    ("Accuracy", T.DoubleType()), ("WeightedPrecision", T.DoubleType()), ("WeightedRecall", T.DoubleType()),
    ("WeightedF1", T.DoubleType()), ("ROC_AUC", T.DoubleType()), ("PR_AUC", T.DoubleType()),
    ("FraudPrecision", T.DoubleType()), ("FraudRecall", T.DoubleType()), ("FraudF1", T.DoubleType()),
    ("TP", T.LongType()), ("FP", T.LongType()), ("TN", T.LongType()), ("FN", T.LongType()),
]
FIELD_NAMES = [n for n, _ in MODEL_FIELDS]


def new_run_stamp(now: datetime | None = None) -> tuple[str, str]:
    """(run_id as UTC YYYYMMDD_HHMMSS, trained_at as ISO 8601 UTC with microseconds)."""
    now = now or datetime.now(timezone.utc)
    return now.strftime("%Y%m%d_%H%M%S"), now.isoformat()


def runs_to_rows(runs: DataFrame) -> DataFrame:
    """Runs with a ``models`` array become one row per run and model, in array order."""
    exploded = runs.select(RUN_ID, TRAINED_AT, F.posexplode("models").alias(POSITION, "m"))
    return exploded.select(
        RUN_ID, TRAINED_AT, F.col(POSITION).cast("int").alias(POSITION),
        *[F.col(f"m.{n}").cast(t).alias(n) for n, t in MODEL_FIELDS],
    )


def stamp_rows(metrics: DataFrame, run_id: str, trained_at: str) -> DataFrame:
    """Per-model metric rows (with a ``position``) stamped with their run."""
    return metrics.select(
        F.lit(run_id).alias(RUN_ID), F.lit(trained_at).alias(TRAINED_AT),
        F.col(POSITION).cast("int").alias(POSITION),
        *[F.col(n).cast(t).alias(n) for n, t in MODEL_FIELDS],
    )


def write_metrics(rows: DataFrame, table_path: str, export_path: str | None = None) -> None:
    """Append runs to the table partitioned by run_id; a rewritten run replaces its partition."""
    (rows.repartition(RUN_ID)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(RUN_ID)
     .parquet(table_path))
    if export_path:
        documents = rows.groupBy(RUN_ID, TRAINED_AT).agg(
            F.array_sort(F.collect_list(F.struct(POSITION, *FIELD_NAMES))).alias("_models")
        ).select(
            RUN_ID, TRAINED_AT,
            F.transform("_models", lambda m: F.struct(*[m[n].alias(n) for n in FIELD_NAMES])).alias("models"),
        )
        (documents.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(RUN_ID).json(export_path))


def read_metrics(spark: SparkSession, table_path: str) -> DataFrame:
    stored = spark.read.parquet(table_path)
    return stored.select(RUN_ID, TRAINED_AT, POSITION, *FIELD_NAMES)


def latest_rows(rows: DataFrame) -> DataFrame:
    """The rows of the run with the greatest trained_at instant; ties go to the greatest run_id."""
    instant = F.try_to_timestamp(F.col(TRAINED_AT))
    best = rows.agg(F.max(F.struct(instant.alias("t"), F.col(RUN_ID).alias("r"))).alias("b")).select(
        F.col("b.r").alias(RUN_ID)
    )
    return rows.join(best, RUN_ID, "left_semi")


def latest_run(runs: DataFrame) -> DataFrame:
    """The newest run's model rows from a table of runs with ``models`` arrays; nothing without runs."""
    instant = F.try_to_timestamp(F.col(TRAINED_AT))
    best = runs.agg(F.max(F.struct(instant.alias("t"), F.col(RUN_ID).alias("r"))).alias("b")).select(
        F.col("b.r").alias(RUN_ID)
    )
    return runs_to_rows(runs.join(best, RUN_ID, "left_semi"))


def compare_models(latest: DataFrame) -> DataFrame:
    """Six metrics as percentages (2 dp) and four counts per model; a missing value is 0."""
    pct = ["Accuracy", "ROC_AUC", "PR_AUC", "FraudRecall", "FraudPrecision", "FraudF1"]
    return latest.select(
        POSITION, "Model",
        *[F.round(F.coalesce(F.col(c), F.lit(0.0)) * 100, 2).alias(c) for c in pct],
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("TP", "FP", "FN", "TN")],
    )


def headline_metrics(latest: DataFrame, prefer: str = "Random Forest") -> DataFrame:
    """The first model whose name contains ``prefer``, else the first model.

    The window spans one run's few model rows.
    """
    preferred = F.coalesce(F.col("Model").contains(prefer), F.lit(False))
    order = Window.orderBy(preferred.desc(), F.col(POSITION))
    picked = latest.withColumn("_pick", F.row_number().over(order)).where(F.col("_pick") == 1)
    return picked.select("Model", "Accuracy", "PR_AUC", "FraudRecall", "FraudPrecision")


def confusion_matrix(latest: DataFrame) -> DataFrame:
    """[[TN, FP], [FN, TP]] per model as four (actual, predicted, count) rows."""
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                 F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("count"))
        for a, p, c in ((0, 0, "TN"), (0, 1, "FP"), (1, 0, "FN"), (1, 1, "TP"))
    ])
    return latest.select(POSITION, "Model", F.inline(cells))
