"""Serving jobs: score new payments, request records and uploaded files with the deployed model.

The deployed pipeline is loaded once per job and applied as one more stage
of the plan: scoring never collects rows, so it scales with the cluster.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.features import UNKNOWN, add_features
from riskloom.functions.split import TRAIN, split_label
from riskloom.functions.sql_text import string_literal
from riskloom.operators import training as tr
from riskloom.operators.cleaning import fill_defaults
from riskloom.operators.drift import column_drift
from riskloom.operators.joins import join_identity
from riskloom.operators.preparation import PreparationState
from riskloom.operators.ranking import positions
from riskloom.operators.scored_reports import FRAUD, LEGITIMATE
from riskloom.operators.scoring import THRESHOLD, compare_scores, score, serving_inputs, state_of
from riskloom.plans.cleaning import clean_table
from riskloom.plans.model_store import ModelStore
from riskloom.session import OUTPUT, run_path
from riskloom.sources import requests as rq
from riskloom.sources import uploads as up
from riskloom.sources.csv_io import write_scored_csv
from riskloom.sources.tables import IDENTITY, NEW_IDENTITY, NEW_PAYMENTS, PAYMENTS, REQUESTS, UPLOADS, read_table
from riskloom.streaming import requests_stream as rs

KEY = "TransactionID"
SAMPLE_SIZE = 50
REQUEST_FIELDS = ["TransactionAmt", "TransactionDT", "ProductCD", "card1", "card2", "card3",
                  "card4", "card5", "card6", "P_emaildomain", "R_emaildomain", "DeviceType"]


def new_payments_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_identity(read_table(spark, tables_dir, NEW_PAYMENTS), read_table(spark, tables_dir, NEW_IDENTITY))


def scored_new_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = ModelStore(spark, tables_dir).deployed()
    return score(model, new_payments_joined(spark, tables_dir), [KEY])


def score_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every new payment joined to its identities, and write the scored table."""
    path = run_path(spark, OUTPUT, "scored_tables")
    scored_new_payments(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's distribution of fraud probabilities over new payments in ten bins, against the holdout's."""
    model = ModelStore(spark, tables_dir).deployed()
    probability_bin = F.least(F.floor(10 * F.col("FraudProbability")), F.lit(9)).cast("int").alias("probability_bin")
    labelled = join_identity(read_table(spark, tables_dir, PAYMENTS), read_table(spark, tables_dir, IDENTITY))
    holdout = score(model, labelled.where(split_label(KEY) != TRAIN), []).groupBy(probability_bin).agg(
        F.count(F.lit(1)).alias("_n"))
    holdout = holdout.select("probability_bin", (F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias("holdout_share"))
    scored = score(model, new_payments_joined(spark, tables_dir), ["TransactionDay"])
    days = scored.groupBy("TransactionDay", probability_bin).agg(F.count(F.lit(1)).alias("payments"))
    bins = days.select("TransactionDay").distinct().withColumn("probability_bin", F.explode(F.sequence(F.lit(0), F.lit(9))))
    day = Window.partitionBy("TransactionDay")
    filled = bins.join(days, ["TransactionDay", "probability_bin"], "left").join(holdout, "probability_bin", "left").fillna(
        0, ["payments", "holdout_share"]).withColumn("total", F.sum("payments").over(day))
    shares = filled.withColumn("share", F.col("payments") / F.col("total"))
    return shares.select(
        "TransactionDay", "probability_bin", "total", "payments", "share", "holdout_share",
        (F.sum(F.abs(F.col("share") - F.col("holdout_share"))).over(day) / 2).alias("day_drift"))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model input's gaps and values in the new payments differ from those in the labelled ones."""
    labelled = join_identity(read_table(spark, tables_dir, PAYMENTS), read_table(spark, tables_dir, IDENTITY))
    state = PreparationState(clean_table(labelled)[0].dtypes)  # names of the inputs only, so nothing is prepared
    old, new = add_features(labelled), add_features(new_payments_joined(spark, tables_dir))
    drift = column_drift(old, new, state.categoricals(), state.numeric_inputs())
    role = F.when(F.col("column_name").isin(state.categoricals()), "categorical").otherwise("numeric")
    return drift.select("column_name", role.alias("role"), "missing_old", "missing_new", "drift")


def changed_labels(spark: SparkSession, tables_dir: str, versions: tuple[str, str], names: tuple[str, str]) -> DataFrame:
    """Score new payments with two saved versions, write both scores, and sum up each pair of labels that occurs."""
    store = ModelStore(spark, tables_dir)
    rows = new_payments_joined(spark, tables_dir).withColumn("amount", F.col("TransactionAmt").cast("double"))
    path = run_path(spark, OUTPUT, "shadow_scores")
    compare_scores(*map(store.deployed, versions), rows, ("amount",)).write.parquet(path)
    label = lambda p: F.when(F.col(p) > THRESHOLD, FRAUD).otherwise(LEGITIMATE)
    return spark.read.parquet(path).groupBy(
        label("probability_before").alias(names[0]), label("probability_after").alias(names[1])).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_amount"),
        F.avg(F.col("probability_after") - F.col("probability_before")).alias("mean_gap"))


def shadow_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would change if boosted trees replaced the forest: payments and money by both models' labels."""
    store = ModelStore(spark, tables_dir)
    versions = store.save_version(tr.FOREST), store.save_version(tr.GBT)
    return changed_labels(spark, tables_dir, versions, ("forest_label", "gbt_label"))


def calibrate_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout and new payments with the forest's probabilities and what they are once corrected to observed fraud rates."""
    store = ModelStore(spark, tables_dir)
    model = store.calibrated_forest()
    holdout = model.stages[-1].transform(store.scored_holdout([tr.FOREST]))
    new = model.transform(new_payments_joined(spark, tables_dir)).withColumns({
        "probability": vector_to_array("probability")[1], "isFraud": F.lit(None).cast("int")})
    columns = KEY, F.col("isFraud").cast("int").alias("isFraud"), "probability", "calibrated"
    return holdout.select(F.lit("holdout").alias("source"), *columns).unionAll(new.select(F.lit("new").alias("source"), *columns))


def fraud_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_new_payments(spark, tables_dir).select(KEY, "FraudProbability")


def prediction_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_new_payments(spark, tables_dir).select(KEY, "Prediction", "PredictionLabel")


def record_inputs(records: DataFrame, state) -> DataFrame:
    """Valid records as model inputs: declared fields typed, extras from the record, ID to score under."""
    inputs = records.withColumn(KEY, F.col("score_id"))
    return serving_inputs(inputs, state, lambda name: f"{rq.FIELDS}[{string_literal(name)}]")


def score_request_records(requests: DataFrame, model, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score the valid records of requests (batch or stream); probability rounded to 4 dp."""
    inputs = record_inputs(rq.valid_records(requests, keep=list(keep)), state_of(model))
    scored = score(model, inputs, [*keep, rq.REQUEST_ID, rq.RECORD_INDEX, KEY])
    return scored.withColumn("FraudProbability", F.round("FraudProbability", 4))


def score_all_records(requests: DataFrame, model) -> DataFrame:
    """Every record and bad body of requests: the valid ones scored, the others with their reasons and without a score.

    Both come from one pass, so each body is parsed once. ``outcome`` tells them apart.
    """
    about = ["received_at", "source", "reasons", "valid"]
    checked = rq.validate(rq.explode_requests(requests, keep=about[:2]))
    inputs = record_inputs(rq.typed_records(checked, about), state_of(model))
    scored = score(model, inputs, [*about, rq.REQUEST_ID, rq.RECORD_INDEX, KEY, rq.FIELDS])
    valid = F.col("valid")
    return scored.select(
        rq.REQUEST_ID, rq.RECORD_INDEX, F.when(valid, F.col(KEY)).alias(KEY),
        F.when(valid, F.round("FraudProbability", 4)).alias("FraudProbability"),
        *[F.when(valid, F.col(c)).alias(c) for c in ("Prediction", "PredictionLabel")],
        "received_at", "source", F.when(~valid, F.col("reasons")).alias("reasons"),
        F.when(~valid, F.to_json(rq.FIELDS)).alias("record"),
        F.when(valid, F.lit(rs.SCORED)).otherwise(F.lit(rs.QUARANTINED)).alias(rs.OUTCOME))


def score_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each valid request record; invalid records and bodies go to a quarantine table."""
    requests = read_table(spark, tables_dir, REQUESTS)
    model = ModelStore(spark, tables_dir).deployed()
    rq.quarantine(requests, keep=["received_at", "source"]).write.mode("overwrite").parquet(
        run_path(spark, OUTPUT, "quarantine"))
    return score_request_records(requests, model)


def _aligned_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with every trained column; all models of the same tables share these, so none has to be fitted."""
    columns = ModelStore(spark, tables_dir).trained_columns()
    records = rq.valid_records(read_table(spark, tables_dir, REQUESTS))
    return columns.transform(record_inputs(records, columns.get_state()))


def align_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    aligned = _aligned_records(spark, tables_dir)
    cols = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", "DeviceType", "M4", "id_12"]
    return aligned.select(rq.REQUEST_ID, rq.RECORD_INDEX,
                          *[F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) if c in aligned.columns
                            else F.lit(UNKNOWN).alias(c) for c in cols])


def align_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    aligned = _aligned_records(spark, tables_dir)
    cols = [("TransactionAmt", "double"), ("TransactionDT", "bigint"), ("card1", "double"), ("card2", "double"),
            ("dist1", "double"), ("C1", "double"), ("D1", "double"), ("V12", "double")]
    return aligned.select(rq.REQUEST_ID, rq.RECORD_INDEX,
                          *[F.col(c).cast(t).alias(c) if c in aligned.columns else F.lit(None).cast(t).alias(c)
                            for c, t in cols])


def score_uploads(uploads: DataFrame, model) -> DataFrame:
    """Score every data line of uploaded CSV files; cells are cast to the model's types, gaps filled."""
    lines = up.with_row_ids(up.data_lines(uploads))
    inputs = serving_inputs(lines, state_of(model), up.cell_sql)
    return score(model, inputs, [up.UPLOAD_ID, up.LINE_NO, up.LINE, KEY])


def score_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every uploaded data line and write each file back with two score columns appended."""
    uploads = read_table(spark, tables_dir, UPLOADS)
    model = ModelStore(spark, tables_dir).deployed()
    scored = score_uploads(uploads, model)
    path = run_path(spark, OUTPUT, "scored_uploads")
    scored.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    up.write_scored_uploads(uploads, stored, path + "-csv")
    return stored.select(up.UPLOAD_ID, up.LINE_NO, KEY, "FraudProbability", "PredictionLabel")


def sample_rows(spark: SparkSession, tables_dir: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """The first n new payments by key (a top-k, the feature), joined to identities, gaps filled for display."""
    top = read_table(spark, tables_dir, NEW_PAYMENTS).orderBy(KEY).limit(n)
    # Only identities of these payments are shuffled and sorted; the top keys are the same in both reads.
    identity = read_table(spark, tables_dir, NEW_IDENTITY).join(F.broadcast(top.select(KEY)), KEY, "left_semi")
    return fill_defaults(join_identity(top, identity), nan_to_null=True)


def sample_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample set with positions by key; position 0 is the scoring template.

    n payments can still join to very many identity rows when one key is
    repeated often, so the numbering checks the size first (see ``positions``).
    """
    numbered = positions(sample_rows(spark, tables_dir), [F.col(KEY)])
    return numbered.select("position", (F.col("position") == 0).alias("is_template"), KEY, *REQUEST_FIELDS)


def export_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sample set without the label as one CSV template; return its rows."""
    rows = sample_rows(spark, tables_dir)
    rows = rows.drop("isFraud") if "isFraud" in rows.columns else rows
    write_scored_csv(rows, run_path(spark, OUTPUT, "template"), single_file=True)
    return rows.select(KEY, "TransactionAmt", "TransactionDT", "ProductCD", "card1", "card4", "card6",
                       "P_emaildomain", "R_emaildomain", "DeviceType")


EXPORT_TEMPLATE_SQL = """
WITH top AS (SELECT * FROM new_payments ORDER BY TransactionID LIMIT 50)
SELECT t.TransactionID, t.TransactionAmt, t.TransactionDT, coalesce(t.ProductCD, 'Unknown') AS ProductCD,
       coalesce(t.card1, 0) AS card1, coalesce(t.card4, 'Unknown') AS card4, coalesce(t.card6, 'Unknown') AS card6,
       coalesce(t.P_emaildomain, 'Unknown') AS P_emaildomain, coalesce(t.R_emaildomain, 'Unknown') AS R_emaildomain,
       coalesce(i.DeviceType, 'Unknown') AS DeviceType
FROM top t LEFT JOIN new_payment_identity i ON t.TransactionID = i.TransactionID
"""
