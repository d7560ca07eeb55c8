"""Training preparation: one fitted pipeline that holds every piece of learned state.

The preparation is fitted once on the train split and saved with each
classifier, so training, batch scoring and streaming scoring apply the same
kept columns, text fills, train medians, features, vocabularies and scales:

1. ``TrainedColumns``: the trained columns with their types; absent ones are
   added as nulls, null text becomes 'Unknown', numeric null and NaN become
   the train median. Other columns pass through.
2. ``FraudFeatures``: the twelve row-local features.
3. ``StringIndexer`` (frequency order, ties alphabetical, one unseen bucket),
   then ``VectorAssembler`` for the tree layout, and ``OneHotEncoder`` +
   ``VectorAssembler`` + ``StandardScaler`` (no centring) for the linear one.

Both custom stages are plain DataFrame projections, so they run inside
whole-stage codegen, save and load with the pipeline, and work on streams.
"""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import asdict, dataclass, field

from pyspark import SparkContext, keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import features as fx
from riskloom.functions.split import SPLIT, TRAIN, split_label
from riskloom.functions.sql_text import ident, number_literal, string_literal
from riskloom.operators import cleaning as cl
from riskloom.operators.columnwise import BATCH, per_column
from riskloom.operators.joins import join_identity
from riskloom.operators.profiling import balanced_weights, fit_class_weights, weight_column
from riskloom.operators.ranking import earlier_medians

KEY = "TransactionID"
LABEL = "isFraud"
WEIGHT = "classWeight"
TREE_FEATURES = "tree_features"
LINEAR_FEATURES = "linear_features"
MAX_BINS = 128
#: Values of one categorical input that the driver takes in at most.
MAX_CATEGORIES = 10_000

# Categorical inputs, in the order they enter the feature vectors.
CATEGORICAL_ALLOW_LIST = [
    "ProductCD", "card4", "card6", "M1", "M2", "M3", "M4", "M5", "M6", "M7", "M8", "M9",
    "DeviceType", "P_emaildomain", "R_emaildomain", "id_12", "id_15", "id_16", "id_23",
    "id_27", "id_28", "id_29", "id_31", "id_35", "id_36", "id_37", "id_38",
]
# Numeric columns that are never model inputs.
NOT_NUMERIC_INPUTS = [KEY, "TransactionDT", WEIGHT, LABEL]
# Columns cleaning never drops: the key, the label and the feature inputs.
PROTECTED = [KEY, LABEL, *fx.REQUIRED_INPUTS, *fx.COUNT_COLUMNS, *fx.DELTA_COLUMNS]


@dataclass
class PreparationState:
    """Everything learned before encoding, small enough to keep as pipeline parameters."""

    columns: list[tuple[str, str]] = field(default_factory=list)  # kept (name, SQL type), schema order
    dropped: list[str] = field(default_factory=list)
    medians: dict[str, float] = field(default_factory=dict)
    fraud_weight: float = 1.0
    legit_weight: float = 1.0

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def categoricals(self) -> list[str]:
        present = set(self.names)
        return [c for c in CATEGORICAL_ALLOW_LIST if c in present]

    def numeric_inputs(self) -> list[str]:
        numeric = {"int", "bigint", "float", "double"}
        kept = [n for n, t in self.columns if t in numeric and n not in NOT_NUMERIC_INPUTS]
        return kept + fx.FEATURE_COLUMNS

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "PreparationState":
        raw = json.loads(text)
        raw["columns"] = [tuple(c) for c in raw["columns"]]
        return PreparationState(**raw)


class TrainedColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Coerce input to the trained columns and fill gaps with the training state."""

    state = Param(Params._dummy(), "state", "preparation state as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, state: str | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def get_state(self) -> PreparationState:
        return PreparationState.from_json(self.getOrDefault(self.state))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.get_state()
        present = set(dataset.columns)
        exprs = []
        whole = {"int", "bigint", "smallint", "tinyint"}
        given = {name: sql_type for name, sql_type in dataset.dtypes if name in set(st.numeric_inputs())}
        for name, sql_type in st.columns:
            if sql_type in whole and given.get(name, sql_type) not in whole:
                sql_type = "double"  # a supplied 12355.7 stays what it is, although training had whole numbers only
            c = f"TRY_CAST({ident(name)} AS {sql_type})" if name in present else f"CAST(NULL AS {sql_type})"
            if name in present and sql_type in ("int", "bigint"):
                # Tools that write gaps as floats turn whole numbers into text such as 12355.0.
                c = f"coalesce({c}, TRY_CAST(TRY_CAST({ident(name)} AS DOUBLE) AS {sql_type}))"
            if sql_type == "string":
                c = f"coalesce({c}, {string_literal(fx.UNKNOWN)})"
            elif name in st.medians:
                if sql_type in ("float", "double"):
                    c = f"nanvl({c}, CAST(NULL AS {sql_type}))"
                c = f"coalesce({c}, {number_literal(st.medians[name], sql_type)})"
            exprs.append(f"{c} AS {ident(name)}")
        trained = set(st.names)
        others = [ident(c) for c in dataset.columns if c not in trained and c not in st.dropped]
        return dataset.selectExpr(*exprs, *others)


class FraudFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Append the twelve fraud features."""

    @keyword_only
    def __init__(self):
        super().__init__()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fx.add_features(dataset)


@dataclass
class Prepared:
    """The prepared rows (both splits) and the fitted preparation."""

    rows: DataFrame
    state: PreparationState
    model: PipelineModel


def index_columns(categoricals: list[str]) -> list[str]:
    return [f"{c}_idx" for c in categoricals]


def vector_columns(categoricals: list[str]) -> list[str]:
    return [f"{c}_vec" for c in categoricals]


def fit_state(joined: DataFrame, threshold: float = cl.SPARSE_THRESHOLD, exact: bool = True,
              is_train: Column | None = None) -> PreparationState:
    """Learn kept columns from the joined labelled table, and medians and class weights from its train rows."""
    found = cl.find_sparse_columns(joined, threshold, keep=PROTECTED)
    kept = cl.fill_categoricals(joined.drop(*found.dropped))
    train = kept.where(split_label(KEY) == TRAIN if is_train is None else is_train)
    numeric = [c for c in cl.numeric_columns(kept) if c not in (KEY, LABEL)]
    medians = cl.fit_medians(train, numeric, exact=exact)
    fraud_w, legit_w = fit_class_weights(train.select(LABEL))
    columns = [(f.name, f.dataType.simpleString()) for f in joined.drop(*found.dropped).schema.fields]
    state = PreparationState(columns=columns, dropped=found.dropped, medians=medians.values,
                             fraud_weight=fraud_w, legit_weight=legit_w)
    check_vocabularies(train, state.categoricals())
    return state


def check_bins(model: PipelineModel, max_bins: int = MAX_BINS) -> None:
    """Trees need max_bins >= categories + 1 (the unseen bucket); name the column that does not fit."""
    indexer = model.stages[2]
    for column, labels in zip(indexer.getInputCols(), indexer.labelsArray):
        if len(labels) + 1 > max_bins:
            raise ValueError(
                f"categorical {column!r} has {len(labels)} values plus the unseen bucket, more than maxBins={max_bins}"
            )


def check_vocabularies(train: DataFrame, columns: list[str], most: int = MAX_CATEGORIES) -> None:
    """Fail, naming them, if columns have over ``most`` values, before any value reaches the driver; counts are within 5%."""
    counted = per_column(train, columns, lambda i, f: {"n": f"approx_count_distinct({ident(f.name)})"})
    wide = [f"{columns[i]!r} has about {n}" for i, n in counted.collect() if n > most * 1.05]
    if wide:
        raise ValueError(f"too many values to index, at most {most} are possible: {', '.join(wide)}")


def earlier_preparations(joined: DataFrame, step: str, steps: int, threshold: float = cl.SPARSE_THRESHOLD) -> dict[int, PipelineModel]:
    """For every step from 1 on, the preparation up to the tree layout that is fitted on all rows of earlier steps.

    ``step`` numbers the steps from 0. Each is the same as a preparation
    fitted on those rows alone, but the table is only read once for all of
    them: missing values, classes, values of categorical inputs and values
    near the medians are counted by step, and the counts of earlier steps add
    up. Steps without earlier rows have no preparation.
    """
    fields = [f for f in joined.schema.fields if f.name != step]
    names = [f.name for f in fields]
    rows, fraud = [0] * steps, [0] * steps
    for k, n, frauds in joined.groupBy(step).agg(F.count(F.lit(1)), F.count_if(F.col(LABEL) == 1)).collect():  # one row per step
        rows[k], fraud[k] = n, frauds
    present = [[0] * steps for _ in names]
    counted = per_column(joined, names, lambda i, f: {"n": f"count({ident(f.name)})"}, 4 * BATCH, [step])
    for k, i, n in counted.collect():  # one row per step and column
        present[i][k] = n
    fitted = [k for k in range(1, steps) if sum(rows[:k])]
    dropped = {k: [c for c, held in zip(names, present) if c not in PROTECTED and 1 - sum(held[:k]) / sum(rows[:k]) > threshold] for k in fitted}
    used = [f for f in fields if any(f.name not in dropped[k] for k in fitted)]

    numeric = [f.name for f in used if isinstance(f.dataType, cl.NUMERIC_TYPES) and f.name not in (KEY, LABEL)]
    medians = earlier_medians(joined, numeric, step, steps)
    categoricals = [c for c in CATEGORICAL_ALLOW_LIST if c in {f.name for f in used}]
    vocabularies = _earlier_vocabularies(joined.where(F.col(step) < steps - 1), categoricals, step, steps)
    found = {}
    for k in fitted:
        kept = [f for f in used if f.name not in dropped[k]]
        learned = {c: medians.get((k, c)) for c in numeric if c not in dropped[k]}
        empty = [c for c, median in learned.items() if median is None]
        if empty:
            raise ValueError(f"cannot fit a median: column(s) {', '.join(empty)} have no value in the train rows")
        state = PreparationState([(f.name, f.dataType.simpleString()) for f in kept], dropped[k], learned,
                                 *balanced_weights(sum(rows[:k]), sum(fraud[:k])))
        cats = state.categoricals()
        indexer = fitted_indexer(cats, [vocabularies[k, c] for c in cats])
        found[k] = PipelineModel(stages=tree_stages(state, indexer))
    return found


def fitted_indexer(columns: list[str], vocabularies: list[list[str]]) -> StringIndexerModel:
    """An indexer with the given vocabularies.

    ``StringIndexerModel.from_arrays_of_labels`` pads all of them with nulls to
    one length, which would add categories, so the arrays are built here.
    """
    gateway = SparkContext.getOrCreate()._gateway
    labels = gateway.new_array(gateway.jvm.java.lang.String, len(columns), 0)
    for i, vocabulary in enumerate(vocabularies):
        values = gateway.new_array(gateway.jvm.java.lang.String, len(vocabulary))
        for j, value in enumerate(vocabulary):
            values[j] = value
        labels[i] = values
    model = StringIndexerModel(gateway.jvm.org.apache.spark.ml.feature.StringIndexerModel(labels))
    return model.setInputCols(columns).setOutputCols(index_columns(columns)).setHandleInvalid("keep")


def _earlier_vocabularies(rows: DataFrame, columns: list[str], step: str, steps: int) -> dict[tuple[int, str], list[str]]:
    """Values of each column before each step, the most frequent first, ties alphabetical."""
    check_vocabularies(rows, columns)
    cells = ", ".join(f"named_struct('c', {i}, 'value', coalesce({ident(c)}, {string_literal(fx.UNKNOWN)}))" for i, c in enumerate(columns))
    counts = rows.selectExpr(step, f"inline(array({cells}))").groupBy("c", "value", step).count()
    by_step = {(i, k): [] for i in range(len(columns)) for k in range(steps)}
    for i, value, k, n in counts.collect():  # at most MAX_CATEGORIES per step and column
        by_step[i, k].append((value, n))
    found = {}
    for i, column in enumerate(columns):
        seen = Counter()
        for k in range(1, steps):
            seen.update(dict(by_step[i, k - 1]))
            # Spark compares strings by their UTF-16 units here.
            found[k, column] = sorted(seen, key=lambda value: (-seen[value], value.encode("utf-16-be", "surrogatepass")))
    return found


def tree_stages(state: PreparationState, indexer: StringIndexerModel | None = None) -> list:
    """The stages up to the tree layout, of which only the vocabularies have to be fitted, if no fitted ``indexer`` is given."""
    cats = state.categoricals()
    idx = index_columns(cats)
    return [
        TrainedColumns(state=state.to_json()), FraudFeatures(),
        indexer or StringIndexer(inputCols=cats, outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc"),
        VectorAssembler(inputCols=state.numeric_inputs() + idx, outputCol=TREE_FEATURES, handleInvalid="keep"),
    ]


def preparation_pipeline(state: PreparationState) -> Pipeline:
    cats = state.categoricals()
    idx = index_columns(cats)
    vec = vector_columns(cats)
    numerics = state.numeric_inputs()
    return Pipeline(stages=[
        *tree_stages(state),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
        VectorAssembler(inputCols=numerics + vec, outputCol="_linear_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_linear_raw", outputCol=LINEAR_FEATURES, withMean=False, withStd=True),
    ])


def labelled_join(payments: DataFrame, identity: DataFrame) -> DataFrame:
    return join_identity(payments, identity)


def prepare(payments: DataFrame, identity: DataFrame, exact: bool = True) -> Prepared:
    """Join, clean, split, impute, feature, weight and encode; fit on the train split only."""
    return prepare_joined(labelled_join(payments, identity), exact=exact)


def prepare_joined(joined: DataFrame, exact: bool = True, state: PreparationState | None = None) -> Prepared:
    """Clean, split, impute, feature, weight and encode an already joined labelled table.

    Fitting reads the table several times (null shares, medians, weights,
    vocabularies, scales); pass a table read from storage so that each
    pass prunes to the columns it needs. A ``state`` that was fitted on it
    before isn't fitted again.
    """
    state = state or fit_state(joined, exact=exact)
    with_split = joined.withColumn(SPLIT, split_label(KEY))
    train = with_split.where(F.col(SPLIT) == TRAIN)
    model = preparation_pipeline(state).fit(train)
    rows = model.transform(with_split).withColumn(
        WEIGHT, F.when(F.col(SPLIT) == TRAIN, weight_column(LABEL, state.fraud_weight, state.legit_weight))
    )
    return Prepared(rows=rows, state=state, model=model)


def tree_scoring_stages(prep: PipelineModel) -> list:
    """Fitted stages that turn raw rows into the tree layout's ``features``."""
    trained, feats, indexer, tree_va = prep.stages[0], prep.stages[1], prep.stages[2], prep.stages[3]
    tree_va = tree_va.copy()
    tree_va.setOutputCol("features")
    return [trained, feats, indexer, tree_va]


def linear_scoring_stages(prep: PipelineModel) -> list:
    """Fitted stages that turn raw rows into the scaled linear layout's ``features``."""
    trained, feats, indexer, _, ohe, lin_va, scaler = prep.stages
    scaler = scaler.copy()
    scaler.setOutputCol("features")
    return [trained, feats, indexer, ohe, lin_va, scaler]
