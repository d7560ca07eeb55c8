"""Scoring with a saved pipeline: alignment of partial inputs, then classify.

Serving inputs (request records, uploaded files) may lack columns or carry
them as text. ``serving_inputs`` builds one column per trained input from a
text lookup; the pipeline's first stage then casts, fills and defaults them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import ident
from riskloom.operators.preparation import PreparationState, TrainedColumns
from riskloom.operators.scored_reports import FRAUD, LEGITIMATE, LABEL_COLUMN, PREDICTION, PROBABILITY

THRESHOLD = 0.5
SERVING_ZERO_FILL = ["TransactionDT", "TransactionAmt"]


def state_of(model: PipelineModel) -> PreparationState:
    for stage in model.stages:
        if isinstance(stage, TrainedColumns):
            return stage.get_state()
    raise ValueError("the pipeline has no trained-columns stage")


def serving_inputs(df: DataFrame, state: PreparationState, lookup: Callable[[str], str]) -> DataFrame:
    """Add every trained column the input lacks, as the SQL text ``lookup(name)`` (for example a map lookup).

    Time and amount that are absent or null become 0, as the service does;
    every other gap is left for the pipeline to fill from the training state.
    One ``selectExpr`` builds the whole projection, however wide the model is.
    """
    added = [f"{lookup(name)} AS {ident(name)}" for name, _ in state.columns if name not in df.columns]
    out = df.selectExpr("*", *added) if added else df
    zero = {name: F.coalesce(F.col(name).try_cast("double"), F.lit(0)) for name in SERVING_ZERO_FILL
            if name in out.columns}
    return out.withColumns(zero) if zero else out


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Classify rows; add FraudProbability, Prediction (1 iff probability > 0.5) and PredictionLabel."""
    out = model.transform(df)
    p = F.coalesce(vector_to_array("probability")[1], F.lit(0.0))
    pred = F.when(p > THRESHOLD, 1).otherwise(0)
    return out.select(
        *keep, p.alias(PROBABILITY), pred.alias(PREDICTION),
        F.when(pred == 1, F.lit(FRAUD)).otherwise(F.lit(LEGITIMATE)).alias(LABEL_COLUMN),
    )


def compare_scores(before: PipelineModel, after: PipelineModel, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fraud probabilities of the same raw rows from two pipelines, side by side, with the ``keep`` columns.

    Each row carries its raw values along to the second pipeline, which spares a join.
    """
    held = rows.withColumn("_raw", F.struct(*rows.columns))
    first = score(before, held, ["_raw"]).select("_raw.*", F.col(PROBABILITY).alias("probability_before"))
    second = score(after, first, ["TransactionID", *keep, "probability_before"])
    return second.select("TransactionID", *keep, "probability_before", F.col(PROBABILITY).alias("probability_after"))


def holdout_scores(model, rows: DataFrame, features: str, name: str) -> DataFrame:
    """Score prepared rows with a bare classifier on one layout: probability, raw score and prediction."""
    scored = model.transform(rows.withColumnRenamed(features, "features"))
    p = vector_to_array("probability")[1]
    return scored.select(
        F.lit(name).alias("Model"), "TransactionID", "isFraud", p.alias("probability"),
        vector_to_array("rawPrediction")[1].alias("raw_score"),
        F.when(p > THRESHOLD, 1).otherwise(0).alias("prediction"),
    )
