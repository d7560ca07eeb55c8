"""Jobs over the history of training runs: the latest run, comparisons and the stored table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import METRICS, run_path
from riskloom.sources import metrics_store as ms
from riskloom.sources.tables import METRIC_RUNS, read_table


def latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.latest_run(read_table(spark, tables_dir, METRIC_RUNS))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.compare_models(latest_metrics(spark, tables_dir))


def headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.headline_metrics(latest_metrics(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.confusion_matrix(latest_metrics(spark, tables_dir))


def write_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every run of the history in a metrics table partitioned by run, then read it back."""
    key = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    base = run_path(spark, METRICS, key)
    table, export = f"{base}/table", f"{base}/export"
    rows = ms.runs_to_rows(read_table(spark, tables_dir, METRIC_RUNS))
    ms.write_metrics(rows, table, export)
    return ms.read_metrics(spark, table)


_LATEST_RUN_SQL = """
WITH best AS (
  SELECT run_id FROM metric_runs
  ORDER BY CAST(trained_at AS TIMESTAMPTZ) DESC, run_id DESC LIMIT 1
), rows AS (
  SELECT r.run_id, r.trained_at, CAST(u.pos - 1 AS INTEGER) AS position, u.m
  FROM metric_runs r JOIN best USING (run_id),
       LATERAL (SELECT unnest(r.models) AS m, generate_subscripts(r.models, 1) AS pos) u
)
"""

LATEST_METRICS_SQL = _LATEST_RUN_SQL + """
SELECT run_id, trained_at, position, m.Model, m.Accuracy, m.WeightedPrecision, m.WeightedRecall, m.WeightedF1,
       m.ROC_AUC, m.PR_AUC, m.FraudPrecision, m.FraudRecall, m.FraudF1, m.TP, m.FP, m.TN, m.FN
FROM rows
"""

COMPARE_MODELS_SQL = _LATEST_RUN_SQL + """
SELECT position, m.Model,
       round(coalesce(m.Accuracy, 0) * 100, 2) AS Accuracy, round(coalesce(m.ROC_AUC, 0) * 100, 2) AS ROC_AUC,
       round(coalesce(m.PR_AUC, 0) * 100, 2) AS PR_AUC, round(coalesce(m.FraudRecall, 0) * 100, 2) AS FraudRecall,
       round(coalesce(m.FraudPrecision, 0) * 100, 2) AS FraudPrecision, round(coalesce(m.FraudF1, 0) * 100, 2) AS FraudF1,
       coalesce(m.TP, 0) AS TP, coalesce(m.FP, 0) AS FP, coalesce(m.FN, 0) AS FN, coalesce(m.TN, 0) AS TN
FROM rows
"""

HEADLINE_METRICS_SQL = _LATEST_RUN_SQL + """
SELECT m.Model, m.Accuracy, m.PR_AUC, m.FraudRecall, m.FraudPrecision FROM rows
ORDER BY coalesce(contains(m.Model, 'Random Forest'), false) DESC, position LIMIT 1
"""

CONFUSION_MATRIX_SQL = _LATEST_RUN_SQL + """
SELECT position, m.Model, c.actual, c.predicted, c.count FROM rows,
  LATERAL (VALUES (0, 0, coalesce(m.TN, 0)), (0, 1, coalesce(m.FP, 0)),
                  (1, 0, coalesce(m.FN, 0)), (1, 1, coalesce(m.TP, 0))) c(actual, predicted, count)
"""

WRITE_METRICS_SQL = """
SELECT r.run_id, r.trained_at, CAST(u.pos - 1 AS INTEGER) AS position, u.m.Model, u.m.Accuracy,
       u.m.WeightedPrecision, u.m.WeightedRecall, u.m.WeightedF1, u.m.ROC_AUC, u.m.PR_AUC,
       u.m.FraudPrecision, u.m.FraudRecall, u.m.FraudF1, u.m.TP, u.m.FP, u.m.TN, u.m.FN
FROM metric_runs r, LATERAL (SELECT unnest(r.models) AS m, generate_subscripts(r.models, 1) AS pos) u
"""
