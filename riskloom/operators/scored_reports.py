"""Reports over scored payments: labels, risk bands, previews and batch figures.

Input is any scored DataFrame with a fraud probability and a 0/1
prediction; these reports never look at how the scores were made.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBABILITY = "FraudProbability"
PREDICTION = "Prediction"
LABEL_COLUMN = "PredictionLabel"
FRAUD = "Fraud"
LEGITIMATE = "Legitimate"

# The dashboard gauge's band edges in percent, and its marker.
LOW_BELOW = 25.0
HIGH_FROM = 75.0
MARKER = 50.0


def fraud_probability(probability: Column | str = "probability") -> Column:
    """Element 1 (the fraud class) of a probability vector; a null vector gives 0.0."""
    vec = F.col(probability) if isinstance(probability, str) else probability
    return F.coalesce(vector_to_array(vec).getItem(1), F.lit(0.0))


def prediction_label(prediction: Column | str = PREDICTION) -> Column:
    """'Fraud' for 1; 'Legitimate' for 0, null or anything else."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when(p == 1, F.lit(FRAUD)).otherwise(F.lit(LEGITIMATE))


def risk_bands(scored: DataFrame, probability: str = PROBABILITY, key: str = "TransactionID") -> DataFrame:
    """Low below 25%, medium from 25% to below 75%, high from 75%; marker at 50%."""
    pct = F.col(probability) * 100
    band = (F.when(pct < LOW_BELOW, F.lit("low"))
            .when(pct < HIGH_FROM, F.lit("medium"))
            .when(pct >= HIGH_FROM, F.lit("high")))
    return scored.select(key, pct.alias("probability_pct"), band.alias("risk_band"), (pct > MARKER).alias("over_marker"))


def amount_vs_probability(scored: DataFrame, amount: str = "TransactionAmt", probability: str = PROBABILITY,
                          label: str = LABEL_COLUMN) -> DataFrame:
    """Counts and mean amount per (amount decade, probability tenth, label): a bounded scatter summary."""
    a = F.col(amount)
    decade = F.when(a > 0, F.floor(F.log10(a))).cast("int")
    tenth = F.least(F.floor(F.col(probability) * 10) / 10, F.lit(0.9))
    return scored.groupBy(decade.alias("amount_decade"), tenth.alias("probability_bin"), F.col(label)).agg(
        F.count(F.lit(1)).alias("n"), F.avg(a).alias("mean_amount")
    )


def preview(scored: DataFrame, n: int = 20, key: str = "TransactionID",
            columns: tuple[str, ...] = ("TransactionID", PROBABILITY, LABEL_COLUMN)) -> DataFrame:
    """The first n scored rows by key: a distributed top-k, then a small sort."""
    return scored.select(*columns).orderBy(F.col(key).asc_nulls_last()).limit(n)


def batch_summary(scored: DataFrame, amount: str = "TransactionAmt", prediction: str = PREDICTION) -> DataFrame:
    """Rows, rows predicted fraud, fraud rate in percent and mean amount (nulls skipped)."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(prediction) == 1).alias("fraud_cases"),
        F.avg(amount).alias("avg_amount"),
    )
    return agg.select(
        "total", "fraud_cases",
        F.when(F.col("total") > 0, 100 * F.col("fraud_cases") / F.col("total")).alias("fraud_rate_pct"),
        "avg_amount",
    )


def label_distribution(scored: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """(Status, Count) per predicted label, largest count first."""
    counts = scored.groupBy(F.col(label).alias("Status")).agg(F.count(F.lit(1)).alias("Count"))
    return counts.orderBy(F.col("Count").desc(), F.col("Status"))
