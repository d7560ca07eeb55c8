"""Training-side jobs: preparation, encoders, classifiers, tuning, evaluation and saved models.

Jobs take ``(spark, tables_dir)``. Fitted artifacts live in a ``ModelStore``
under the shared work folder, so a job that needs a fitted preparation or
classifier reuses the one an earlier job saved for the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from riskloom.functions import features as fx
from riskloom.functions.split import SPLIT, TRAIN, split_label
from riskloom.functions.sql_text import ident
from riskloom.operators import evaluation as ev
from riskloom.operators import preparation as pp
from riskloom.operators import training as tr
from riskloom.operators.profiling import class_balance, weight_column
from riskloom.operators.scoring import compare_scores, holdout_scores, score
from riskloom.plans.cleaning import KEPT_COLUMNS_SQL, clean_table
from riskloom.plans.model_store import ModelStore, load_pipeline, spread
from riskloom.session import METRICS, OUTPUT, run_path, work_dir
from riskloom.sources import metrics_store as ms
from riskloom.sources.tables import IDENTITY, NEW_PAYMENTS, PAYMENTS, read_table

KEY = "TransactionID"
LABEL = "isFraud"
PERIOD = "period"
STEP = "_step"
FOUR_MODELS = [tr.LOGISTIC, tr.TREE, tr.FOREST, tr.GBT]
ALL_MODELS = [*FOUR_MODELS, tr.TUNED_FOREST]
FEATURE_TYPES = {"TransactionHour": "int", "TransactionDay": "int", "IsWeekend": "int", "AmtLog": "double",
                 "HighAmount": "int", "AmtToCard1Ratio": "double", "EmailMatch": "int", "PEmailHasDigit": "int",
                 "PEmailUnknown": "int", "CardTypeUnknown": "int", "CSum": "double", "DMax": "double"}


def prepare_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, split, imputed, featured and weighted rows; also writes split sizes and class balance."""
    store = ModelStore(spark, tables_dir)
    sets = store.sets()
    balance = class_balance(sets.select(LABEL, SPLIT))
    n_columns = len(store.state().columns)
    shape = balance.select("dataset", F.col("total").alias("rows"), F.lit(n_columns).alias("n_columns"))
    balance.coalesce(1).write.mode("overwrite").parquet(f"{store.home}/reports/class_balance")
    shape.coalesce(1).write.mode("overwrite").parquet(f"{store.home}/reports/table_shape")
    return sets.select(KEY, SPLIT, LABEL, pp.WEIGHT, *fx.FEATURE_COLUMNS)


def numeric_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric inputs that cleaning leaves; only missing values have to be counted for them."""
    joined = pp.labelled_join(read_table(spark, tables_dir, PAYMENTS), read_table(spark, tables_dir, IDENTITY))
    state = pp.PreparationState(clean_table(joined)[0].dtypes)
    types = dict(state.columns) | FEATURE_TYPES
    rows = [(i + 1, c, types[c]) for i, c in enumerate(state.numeric_inputs())]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def categorical_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allow-listed categorical inputs present after cleaning, with their distinct values."""
    payments = read_table(spark, tables_dir, PAYMENTS)
    identity = read_table(spark, tables_dir, IDENTITY)
    cleaned, _ = clean_table(pp.labelled_join(payments, identity))
    cats = [c for c in pp.CATEGORICAL_ALLOW_LIST if c in cleaned.columns]
    pairs = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                                         F.col(c).alias("value")) for i, c in enumerate(cats)]))
    values = cleaned.select(pairs.alias("p")).select("p.*").distinct()
    return values.groupBy("position", "column_name").agg(F.count(F.lit(1)).alias("distinct_values")).select(
        F.col("position").cast("int").alias("position"), "column_name", "distinct_values")


def _indexer(store: ModelStore):
    return store.preparation().stages[2]


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each categorical's vocabulary: index by train frequency (ties alphabetical), plus the unseen bucket."""
    store = ModelStore(spark, tables_dir)
    indexer = _indexer(store)
    vocab = [(c, v, i) for c, labels in zip(indexer.getInputCols(), indexer.labelsArray) for i, v in enumerate(labels)]
    buckets = [(c, None, len(labels)) for c, labels in zip(indexer.getInputCols(), indexer.labelsArray)]
    vocab_df = spark.createDataFrame(vocab + buckets, "column_name string, value string, idx int")
    train = store.preparation().stages[0].transform(
        pp.labelled_join(read_table(spark, tables_dir, PAYMENTS), read_table(spark, tables_dir, IDENTITY))
    ).where(split_label(KEY) == TRAIN)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                for c in indexer.getInputCols()]))
    counts = train.select(pairs.alias("p")).select("p.*").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("train_rows"))
    joined = vocab_df.join(counts, ["column_name", "value"], "left")
    return joined.select("column_name", "value", "idx",
                         F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"))


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index, one-hot slot and vector size for three categoricals on every holdout row."""
    store = ModelStore(spark, tables_dir)
    prep = store.preparation()
    payments = read_table(spark, tables_dir, PAYMENTS)
    identity = read_table(spark, tables_dir, IDENTITY)
    rows = pp.labelled_join(payments, identity).where(split_label(KEY) != TRAIN)
    encoded = prep.transform(rows)
    out = [KEY]
    for c in ("ProductCD", "card4", "card6"):
        arr = vector_to_array(F.col(f"{c}_vec"))
        pos = F.array_position(arr, 1.0)
        out += [F.col(f"{c}_idx").cast("int").alias(f"{c}_idx"),
                F.when(pos > 0, pos - 1).cast("int").alias(f"{c}_slot"),
                F.size(arr).cast("int").alias(f"{c}_size")]
    return encoded.select(*out)


def assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ModelStore(spark, tables_dir).tree_rows()
    arr = vector_to_array(F.col(pp.TREE_FEATURES))
    return rows.select(KEY, SPLIT, arr.alias("features"), F.size(arr).cast("int").alias("n_features"))


def scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slot of the linear layout: its source column and train standard deviation."""
    store = ModelStore(spark, tables_dir)
    prep = store.preparation()
    scaler = prep.stages[6]
    state = store.state()
    names = list(state.numeric_inputs())
    indexer = prep.stages[2]
    for c, labels in zip(indexer.getInputCols(), indexer.labelsArray):
        names += [c] * len(labels)
    std = scaler.std.toArray().tolist()
    rows = [(i, names[i] if i < len(names) else None, float(s)) for i, s in enumerate(std)]
    return spark.createDataFrame(rows, "slot int, source_column string, stddev double")


def _layout_rows(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    sets = ModelStore(spark, tables_dir).sets()
    return sets.select(KEY, SPLIT, LABEL, pp.WEIGHT, vector_to_array(F.col(column)).alias("features"))


def linear_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _layout_rows(spark, tables_dir, pp.LINEAR_FEATURES)


def tree_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    pp.check_bins(ModelStore(spark, tables_dir).preparation())
    return _layout_rows(spark, tables_dir, pp.TREE_FEATURES)


def _train_one(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    scored = ModelStore(spark, tables_dir).scored_holdout([name])
    return scored.select(KEY, LABEL, "probability", "prediction")


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_one(spark, tables_dir, tr.LOGISTIC)


def train_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_one(spark, tables_dir, tr.TREE)


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_one(spark, tables_dir, tr.FOREST)


def train_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_one(spark, tables_dir, tr.GBT)


def score_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model's scores on the holdout; written once for evaluation to read."""
    return ModelStore(spark, tables_dir).scored_holdout(ALL_MODELS)


def train_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = ModelStore(spark, tables_dir)
    scored = store.scored_holdout(FOUR_MODELS)
    aucs = ev.exact_auc(scored.withColumnRenamed("probability", "score"), ["Model"])
    sets = store.sets()
    n_tree = len(sets.select(pp.TREE_FEATURES).first()[0])
    n_linear = len(sets.select(pp.LINEAR_FEATURES).first()[0])
    train_rows = sets.where(F.col(SPLIT) == TRAIN).count()
    info = spark.createDataFrame(
        [(n, tr.LAYOUTS[n], n_linear if tr.LAYOUTS[n] == "linear" else n_tree, train_rows) for n in FOUR_MODELS],
        "Model string, layout string, n_features int, train_rows bigint")
    return info.join(aucs, "Model", "left").select(
        "Model", "layout", "n_features", "train_rows", F.col("ROC_AUC").alias("holdout_roc_auc"))


def cv_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelStore(spark, tables_dir).tuning()


def tune_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search the forest's grid, deploy the best forest as a new version, and return its settings."""
    store = ModelStore(spark, tables_dir)
    grid = store.tuning()
    store.deploy(tr.TUNED_FOREST)
    return grid.where("is_best").drop("is_best")


def backtest_forest(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Test the forest as it would be used: for each period, train on all earlier payments and evaluate on that period.

    Everything fitted comes from the earlier payments alone. The preparations
    of all periods come from counts by period, so that the table isn't
    prepared anew for each. It is written by period, so that every fit reads
    just the periods and columns it needs. If the earlier payments are all of
    one class, that is predicted.
    """
    joined = pp.labelled_join(read_table(spark, tables_dir, PAYMENTS), read_table(spark, tables_dir, IDENTITY))
    path = run_path(spark, OUTPUT, "backtest")
    dated = joined.withColumn(PERIOD, F.floor(F.col("TransactionDT") / (86400 * days)))
    dated.write.partitionBy(PERIOD).parquet(f"{path}/joined")
    rows = spark.read.schema(dated.schema).parquet(f"{path}/joined").where(F.col(PERIOD).isNotNull())
    sizes = rows.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("fraud")).orderBy(PERIOD).collect()
    periods = [size[PERIOD] for size in sizes]
    numbered = rows.withColumn(STEP, F.array_position(F.array(*map(F.lit, periods)).cast("array<bigint>"), F.col(PERIOD)).cast("int") - 1).drop(PERIOD)
    preparations = pp.earlier_preparations(numbered, STEP, len(periods))
    reports = [(size[PERIOD], sum(s["n"] for s in sizes[:k]), size["n"], size["fraud"]) for k, size in enumerate(sizes) if k]

    def score_period(k: int) -> None:
        test = rows.where(F.col(PERIOD) == periods[k]).drop(PERIOD)
        earlier, earlier_fraud = (sum(s[c] for s in sizes[:k]) for c in ("n", "fraud"))
        if 0 < earlier_fraud < earlier:
            scored = _scored_later(preparations[k], rows.where(F.col(PERIOD) < periods[k]).drop(PERIOD), earlier, test)
        else:
            only = int(earlier_fraud > 0)
            scored = test.select(F.col(LABEL).cast("int").alias(LABEL), F.lit(float(only)).alias("score"), F.lit(only).alias("prediction"))
        scored.write.parquet(f"{path}/scored/{PERIOD}={periods[k]}")

    with ThreadPoolExecutor(tr.PARALLELISM) as pool:
        list(pool.map(score_period, range(1, len(periods))))
    report = spark.createDataFrame(reports, f"{PERIOD} bigint, train_rows bigint, test_rows bigint, test_fraud bigint")
    scored = spark.read.schema(f"{LABEL} int, score double, prediction int, {PERIOD} bigint").parquet(f"{path}/scored") if reports else (
        spark.createDataFrame([], f"{LABEL} int, score double, prediction int, {PERIOD} bigint"))
    counts = ev.confusion_counts(scored, [PERIOD]).select(PERIOD, *[F.col(c).cast("bigint").alias(c) for c in ("TP", "FP", "FN", "TN")])
    aucs = ev.exact_auc(scored, [PERIOD]).select(PERIOD, "ROC_AUC", "PR_AUC")
    return report.join(counts, PERIOD).join(aucs, PERIOD, "left")


def _scored_later(preparation: PipelineModel, train: DataFrame, size: int, test: DataFrame) -> DataFrame:
    """``test`` as a forest scores it that was fitted on the ``size`` rows of ``train``: label, score and prediction."""
    pp.check_bins(preparation)
    state = preparation.stages[0].get_state()
    weight = weight_column(LABEL, state.fraud_weight, state.legit_weight).alias(pp.WEIGHT)
    prepared = preparation.transform(train).select(KEY, LABEL, weight, F.col(pp.TREE_FEATURES).alias(tr.FEATURES))
    fitted_on = spread(prepared, size).persist(StorageLevel.DISK_ONLY)
    try:
        forest = tr.fit(tr.FOREST, fitted_on)
    finally:
        fitted_on.unpersist()
    scored = holdout_scores(forest, preparation.transform(test), pp.TREE_FEATURES, tr.FOREST)
    return scored.select(F.col(LABEL).cast("int").alias(LABEL), F.col("probability").alias("score"), "prediction")


def _evaluate(scored: DataFrame) -> DataFrame:
    return ev.evaluate(scored.withColumnRenamed("probability", "score"), ["Model"])


def evaluate_tuned_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _evaluate(ModelStore(spark, tables_dir).scored_holdout([tr.TUNED_FOREST]))


def run_training(spark: SparkSession, tables_dir: str, names: list[str] = ALL_MODELS) -> DataFrame:
    """Fit all models anew, save them with their holdout scores under the run, evaluate those and append the metrics.

    The grid search itself isn't repeated on unchanged tables, as its folds and seeds
    are fixed; the tuned forest is fitted anew with the settings that it chose.
    """
    store = ModelStore(spark, tables_dir)
    run_id, trained_at = store.new_run()
    path = f"{store.home}/runs/{run_id}/scored_holdout"
    for name, model in store.fit(names):
        store.save(name, run_id, model)
        column = pp.TREE_FEATURES if tr.LAYOUTS[name] == "tree" else pp.LINEAR_FEATURES
        holdout_scores(model, store.holdout_set(), column, name).write.mode("append").parquet(path)
    metrics = _evaluate(spark.read.parquet(path)).cache()
    order = F.array_position(F.array(*[F.lit(n) for n in ALL_MODELS]), F.col("Model")) - 1
    rows = ms.stamp_rows(metrics.withColumn("position", order), run_id, trained_at)
    ms.write_metrics(rows, f"{work_dir(spark)}/{METRICS}/training/table", f"{work_dir(spark)}/{METRICS}/training/export")
    return metrics.select(F.lit(run_id).alias("run_id"), F.lit(trained_at).alias("trained_at"), *metrics.columns)


def save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the forest with its preparation under a new run and as the latest copy."""
    store = ModelStore(spark, tables_dir)
    run_id, _ = store.new_run()
    paths = store.save(tr.FOREST, run_id)
    return spark.createDataFrame([(tr.FOREST, run_id, paths["run"], paths["latest"])],
                                 "Model string, run_id string, run_path string, latest_path string")


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest, save and load it, and score new payments with the model in memory and the loaded one."""
    store = ModelStore(spark, tables_dir)
    (_, forest), = store.fit([tr.FOREST])
    run_id, _ = store.new_run()
    loaded = load_pipeline(spark, store.save(tr.FOREST, run_id, forest)["run"])
    return compare_scores(store.scoring_pipeline(tr.FOREST, forest), loaded, read_table(spark, tables_dir, NEW_PAYMENTS))


def threshold_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each alert threshold from 0 to 100% catches, misses and falsely flags on the holdout, in payments and money."""
    scored = ModelStore(spark, tables_dir).scored_holdout([tr.FOREST]).select(KEY, LABEL, "probability")
    amounts = read_table(spark, tables_dir, PAYMENTS).groupBy(KEY).agg(F.first("TransactionAmt").alias("amount"))
    # A payment is flagged at the thresholds below its probability, so their number says all.
    flagged_at = F.size(F.filter(F.sequence(F.lit(0), F.lit(100)), lambda t: F.col("probability") > t / 100))
    groups = scored.join(amounts, KEY).groupBy(flagged_at.alias("_flagged_at")).agg(
        F.count_if(F.col(LABEL) == 1).alias("_fraud"), F.count_if(F.col(LABEL) == 0).alias("_legit"),
        F.sum(F.when(F.col(LABEL) == 1, F.nanvl(F.col("amount").cast("double"), F.lit(0.0)))).alias("_amount"))
    thresholds = spark.range(101).select(F.col("id").cast("int").alias("threshold_pct"))
    # At most 102 groups by 101 thresholds.
    each = groups.withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
    flagged = F.col("threshold_pct") < F.col("_flagged_at")
    total = lambda c, on, zero: F.coalesce(F.sum(F.when(on, F.col(c))), F.lit(zero))
    counts = thresholds.join(each, "threshold_pct", "left").groupBy("threshold_pct").agg(
        total("_fraud", flagged, 0).alias("TP"), total("_legit", flagged, 0).alias("FP"),
        total("_fraud", ~flagged, 0).alias("FN"), total("_legit", ~flagged, 0).alias("TN"),
        total("_amount", flagged, 0.0).alias("caught_amount"), total("_amount", ~flagged, 0.0).alias("missed_amount"))
    share = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    tp, fp, fn = F.col("TP").cast("double"), F.col("FP"), F.col("FN")
    return counts.select(
        "threshold_pct", "TP", "FP", "FN", "TN", share(tp, tp + fp).alias("FraudPrecision"), share(tp, tp + fn).alias("FraudRecall"),
        share(2 * tp, 2 * tp + fp + fn).alias("FraudF1"), "caught_amount", "missed_amount")


def segment_errors(scored: DataFrame, columns: list[str]) -> DataFrame:
    """Errors in every segment with a fraud: rows that share the values of one or two of ``columns``.

    ``scored`` has ``isFraud``, ``flagged`` and the columns, without nulls. Rows are first
    counted by their distinct values, and each pair of columns is summed before the shuffle.
    """
    fraud, flagged = F.col(LABEL) == 1, F.col("flagged")
    counts = scored.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(fraud).alias("fraud"), F.count_if(fraud & ~flagged).alias("missed"),
        F.count_if(~fraud & flagged).alias("false_alarms"))
    sums = ["total", "fraud", "missed", "false_alarms"]
    pairs = ", ".join(f"named_struct('i', {i}, 'value_1', {ident(a)}, 'j', {j}, 'value_2', {ident(b)})"
                      for i, a in enumerate(columns) for j, b in enumerate(columns[i:], i))
    segments = counts.selectExpr(*sums, f"inline(array({pairs}))").groupBy("i", "value_1", "j", "value_2").agg(*[F.sum(c).alias(c) for c in sums])
    overall = scored.agg(F.try_divide(F.count_if(fraud & ~flagged), F.count_if(fraud)).alias("_share"))  # one row
    name = lambda at: F.array(*map(F.lit, columns))[F.col(at)]
    return segments.where("fraud > 0").join(F.broadcast(overall)).select(
        name("i").alias("column_1"), "value_1", name("j").alias("column_2"), "value_2", *sums,
        (F.col("missed") - F.col("fraud") * F.col("_share")).alias("excess_missed"))


def weak_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kinds of payments, by the values of one or two inputs, in which the forest misses more fraud than elsewhere."""
    store = ModelStore(spark, tables_dir)
    columns = store.state().categoricals()
    joined = pp.labelled_join(read_table(spark, tables_dir, PAYMENTS), read_table(spark, tables_dir, IDENTITY))
    scored = score(store.scoring_pipeline(tr.FOREST), joined.where(split_label(KEY) != TRAIN), [LABEL, *columns])
    path = run_path(spark, OUTPUT, "weak_segments")
    scored.select(LABEL, (F.col("Prediction") == 1).alias("flagged"), *columns).write.parquet(path)
    return segment_errors(spark.read.parquet(path), columns)


def shortest_decimal(value: float) -> str:
    """The shortest plain decimal text that reads back to the same double (7400.0 gives '7400')."""
    text = format(Decimal(repr(float(value))), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


def model_input_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's inputs: categoricals (default 'Unknown'), then numerics (default the train median)."""
    state = ModelStore(spark, tables_dir).state()
    rows = []
    for c in state.categoricals():
        rows.append((c, "categorical", fx.UNKNOWN))
    for c in state.numeric_inputs():
        median = state.medians.get(c) if c not in fx.FEATURE_COLUMNS else None
        rows.append((c, "numeric", None if median is None else shortest_decimal(median)))
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)],
                                 "position int, column_name string, role string, default_value string")


# DuckDB statements of the categorical inputs and their vocabularies, over the cleaned joined table.
_ALLOW_SQL = ", ".join(f"('{c}', {i})" for i, c in enumerate(pp.CATEGORICAL_ALLOW_LIST))
_ALLOW_IN_SQL = ", ".join(f"'{c}'" for c in pp.CATEGORICAL_ALLOW_LIST)
_CATEGORIES_SQL = KEPT_COLUMNS_SQL + f"""
, allow AS (SELECT * FROM (VALUES {_ALLOW_SQL}) t(column_name, rank)),
kept_cats AS (SELECT kept.column_name, allow.rank FROM kept JOIN allow USING (column_name)),
filled AS (SELECT TransactionID, coalesce(COLUMNS(lambda c: c IN ({_ALLOW_IN_SQL})), 'Unknown') FROM j),
cells AS (UNPIVOT filled ON COLUMNS(* EXCLUDE (TransactionID)) INTO NAME column_name VALUE value),
train AS (SELECT * FROM cells
          WHERE CAST(concat('0x', substr(md5(concat('42:', CAST(TransactionID AS VARCHAR))), 1, 8)) AS BIGINT) % 10000 < 8000
            AND column_name IN (SELECT column_name FROM kept_cats)),
vocab AS (SELECT column_name, value, count(*) AS train_rows,
                 CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS idx
          FROM train GROUP BY column_name, value),
sizes AS (SELECT column_name, CAST(count(*) AS INTEGER) AS k FROM vocab GROUP BY column_name)
"""

CATEGORICAL_FEATURES_SQL = _CATEGORIES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY kept_cats.rank) AS INTEGER) AS position, kept_cats.column_name,
       (SELECT count(DISTINCT value) FROM cells WHERE cells.column_name = kept_cats.column_name) AS distinct_values
FROM kept_cats
"""

INDEX_CATEGORIES_SQL = _CATEGORIES_SQL + """
SELECT column_name, value, idx, train_rows FROM vocab
UNION ALL
SELECT column_name, NULL, k, 0 FROM sizes
"""

ONE_HOT_SQL = _CATEGORIES_SQL + """
, holdout AS (SELECT TransactionID, coalesce(ProductCD, 'Unknown') AS p, coalesce(card4, 'Unknown') AS c4,
                     coalesce(card6, 'Unknown') AS c6 FROM j
              WHERE CAST(concat('0x', substr(md5(concat('42:', CAST(TransactionID AS VARCHAR))), 1, 8)) AS BIGINT) % 10000 >= 8000)
SELECT h.TransactionID,
       coalesce(vp.idx, sp.k) AS ProductCD_idx, vp.idx AS ProductCD_slot, sp.k AS ProductCD_size,
       coalesce(v4.idx, s4.k) AS card4_idx, v4.idx AS card4_slot, s4.k AS card4_size,
       coalesce(v6.idx, s6.k) AS card6_idx, v6.idx AS card6_slot, s6.k AS card6_size
FROM holdout h
JOIN sizes sp ON sp.column_name = 'ProductCD' LEFT JOIN vocab vp ON vp.column_name = 'ProductCD' AND vp.value = h.p
JOIN sizes s4 ON s4.column_name = 'card4' LEFT JOIN vocab v4 ON v4.column_name = 'card4' AND v4.value = h.c4
JOIN sizes s6 ON s6.column_name = 'card6' LEFT JOIN vocab v6 ON v6.column_name = 'card6' AND v6.value = h.c6
"""

_FEATURE_TYPES_SQL = ", ".join(f"('{c}', '{t}', {i})" for i, (c, t) in enumerate(FEATURE_TYPES.items()))
NUMERIC_FEATURES_SQL = KEPT_COLUMNS_SQL + f"""
, nums AS (
  SELECT 0 AS grp, position AS k, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                        WHEN 'FLOAT' THEN 'float' END AS data_type
  FROM kept WHERE data_type IN ('BIGINT', 'DOUBLE', 'INTEGER', 'FLOAT')
    AND column_name NOT IN ('TransactionID', 'TransactionDT', 'isFraud', 'classWeight')
  UNION ALL
  SELECT 1, k, column_name, data_type FROM (VALUES {_FEATURE_TYPES_SQL}) t(column_name, data_type, k)
)
SELECT CAST(row_number() OVER (ORDER BY grp, k) AS INTEGER) AS position, column_name, data_type FROM nums
"""
