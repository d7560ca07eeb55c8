"""Class-weighted classifiers and forest tuning with Spark ML.

Every classifier reads label ``isFraud``, vector ``features`` and weight
``classWeight``. Fits run over one persisted train set that the caller
releases afterwards. Tuning folds come from a seeded hash of the key, so
they do not change with partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LogisticRegression, RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from riskloom.functions.split import split_bucket
from riskloom.session import MODELS, run_path

LABEL = "isFraud"
WEIGHT = "classWeight"
FEATURES = "features"
SEED = 42
MAX_BINS = 128
# Larger per-iteration node batches make deep trees take fewer passes over the data.
TREE_MEMORY_MB = 1024
# With many rows, large forests are fitted faster in more passes whose node statistics stay in the processor's cache.
MANY_ROWS, CACHED_MEMORY_MB = 100_000, 16
# Each pass builds on the one before; after this many the nodes of the rows are written, so that plans stay short.
PASSES_KEPT = 50

LOGISTIC = "Logistic Regression"
TREE = "Decision Tree"
FOREST = "Random Forest"
GBT = "GBT"
TUNED_FOREST = "Random Forest (tuned)"
LAYOUTS = {LOGISTIC: "linear", TREE: "tree", FOREST: "tree", GBT: "tree", TUNED_FOREST: "tree"}

# The forest tuning grid.
GRID_TREES = [100, 200]
GRID_DEPTH = [8, 12]
GRID_MIN_ROWS = [1, 5]
GRID_SUBSAMPLING = [0.8, 1.0]
FOLDS = 5
PARALLELISM = 4
# Every task of a forest's fit keeps statistics of all nodes and sends them on, so more tasks than cores only add work.
LEAST_ROWS_PER_TASK, MOST_ROWS_PER_TASK = 20_000, 200_000


def _common(est):
    return est.setFeaturesCol(FEATURES).setLabelCol(LABEL).setWeightCol(WEIGHT)


def logistic() -> LogisticRegression:
    return _common(LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0, fitIntercept=True))


def decision_tree() -> DecisionTreeClassifier:
    return _common(DecisionTreeClassifier(maxDepth=10, maxBins=MAX_BINS, seed=SEED, maxMemoryInMB=TREE_MEMORY_MB))


def random_forest(num_trees: int = 100, max_depth: int = 10) -> RandomForestClassifier:
    # With the node of each row kept, rows don't run through all trees again for every level; trees are the same.
    return _common(RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, maxBins=MAX_BINS, seed=SEED,
                                          maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True, checkpointInterval=-1))


def gbt() -> GBTClassifier:
    return _common(GBTClassifier(maxIter=100, maxDepth=5, maxBins=MAX_BINS, stepSize=0.1, seed=SEED,
                                 lossType="logistic", maxMemoryInMB=TREE_MEMORY_MB))


def tunable_forest(**settings) -> RandomForestClassifier:
    """The forest that tuning fits, with ``settings`` named as its parameters."""
    return _common(RandomForestClassifier(
        maxBins=MAX_BINS, seed=SEED, maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True, checkpointInterval=PASSES_KEPT, **settings))


def sized(forest: RandomForestClassifier, rows: int) -> RandomForestClassifier:
    """``forest``, set to gather the statistics of as many nodes in one pass as is fastest for this number of rows."""
    return forest.setMaxMemoryInMB(TREE_MEMORY_MB if rows < MANY_ROWS else CACHED_MEMORY_MB)


ESTIMATORS = {LOGISTIC: logistic, TREE: decision_tree, FOREST: random_forest, GBT: gbt, TUNED_FOREST: tunable_forest}


def fit(name: str, train: DataFrame, size: int = 0, **settings):
    """Fit a classifier on a train set of ``size`` rows whose ``features`` are in its layout; only the tuned forest takes settings."""
    estimator = ESTIMATORS[name](**settings)
    return (sized(estimator, size) if name == TUNED_FOREST else estimator).fit(train)


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The never-falling map from ``probability`` to fraud rate that fits scored rows best, added as ``calibrated``.

    It takes the probability of fraud as a number or from a classifier's vector.
    """
    correction = IsotonicRegression(featuresCol="probability", labelCol=LABEL, predictionCol="calibrated")
    return correction.fit(scored).setFeatureIndex(1)


def fold_column(key: str = "TransactionID", folds: int = FOLDS, seed: int = SEED):
    """Fold number from a seeded hash of the key: stable under repartitioning, copies stay together."""
    return (split_bucket(F.concat(F.lit("fold:"), F.col(key).cast("string")), seed) % folds).cast("int")


def tuning_partitions(rows: int, cores: int, parallelism: int = PARALLELISM) -> int:
    """Partitions of a train set on which ``parallelism`` forests are fitted side by side."""
    return min(1 + rows // LEAST_ROWS_PER_TASK, max(cores // parallelism, 1 + rows // MOST_ROWS_PER_TASK))


def _forest_nodes(model: RandomForestClassificationModel) -> pd.DataFrame:
    """A forest's nodes by tree, each tree from its root on and left before right, with each node's share of fraud."""
    spark = SparkSession.active()
    path = run_path(spark, MODELS, "forests")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").selectExpr(
        "treeID AS tree", "id", "leftChild AS left", "rightChild AS right", "prediction",
        "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0D) AS share")
    return nodes.toPandas().sort_values(["tree", "id"], ignore_index=True)  # bounded by the forest's size


def _leaf_shares(nodes: pd.DataFrame, depth: int) -> np.ndarray:
    """For every leaf of a forest, the share of fraud that its rows get if the trees end at ``depth``.

    As in a fitted tree, two leaves with the same prediction are one.
    """
    first = nodes.groupby("tree").size().cumsum().shift(fill_value=0)
    offset = nodes["tree"].map(first).to_numpy()
    is_leaf = nodes["left"].to_numpy() < 0
    left, right = nodes["left"].to_numpy() + offset, nodes["right"].to_numpy() + offset
    prediction = nodes["prediction"].to_numpy()
    levels = [first.to_numpy()]
    while len(levels[-1]):
        inner = levels[-1][~is_leaf[levels[-1]]]
        levels.append(np.concatenate([left[inner], right[inner]]))
    ends = is_leaf.copy()
    for level in levels[depth:]:
        ends[level] = True
    for level in reversed(levels[:depth]):
        inner = level[~ends[level]]
        a, b = left[inner], right[inner]
        ends[inner] = ends[a] & ends[b] & (prediction[a] == prediction[b])
    end = np.arange(len(nodes))  # where the way from the root to a node ends
    for level in levels:
        inner = level[~is_leaf[level]]
        for child in (left[inner], right[inner]):
            end[child] = np.where(ends[end[inner]], end[inner], child)
    return nodes["share"].to_numpy()[end[is_leaf]]


def smaller_forests(model: RandomForestClassificationModel, rows: DataFrame, sizes: list[tuple[int, int]]) -> DataFrame:
    """``rows``' labels, and as ``score_0``, ``score_1``, ... their probabilities from parts of a forest.

    ``sizes`` are numbers of trees and depths. The first trees of a random
    forest are a random forest too, and a tree that ends earlier is the tree
    fitted with that depth, so one fit serves them all.
    """
    nodes = _forest_nodes(model)
    leaves = nodes[nodes["left"] < 0].groupby("tree").size()
    first = leaves.cumsum().shift(fill_value=0).to_numpy()
    shares = {depth: _leaf_shares(nodes, depth) for _, depth in sizes}
    names = [f"score_{i}" for i in range(len(sizes))]

    @F.pandas_udf(", ".join(f"{name} double" for name in names))
    def scores(found: pd.Series) -> pd.DataFrame:
        at = np.stack(found.to_numpy()).astype(np.int64) + first
        return pd.DataFrame({name: shares[depth][at[:, :trees]].mean(axis=1) for name, (trees, depth) in zip(names, sizes)})

    found = model.transform(rows, {model.leafCol: "_leaves"})
    return found.select(LABEL, scores(vector_to_array("_leaves")).alias("_scores")).select(LABEL, "_scores.*")


@dataclass
class Tuning:
    model: RandomForestClassificationModel
    grid: list[dict]
    avg_metrics: list[float]
    best_index: int


def tune_forest(train: DataFrame, known: dict[tuple[int, int], float] | None = None,
                save: Callable[[int, int, float], None] = lambda point, fold, score: None,
                parallelism: int = PARALLELISM, size: int = 0, whole: DataFrame | None = None) -> Tuning:
    """5-fold cross-validation of the forest grid on mean unweighted PR-AUC; the best is refitted on all rows.

    ``train`` must carry a ``fold`` column (see ``fold_column``). Grid points
    that differ only in the number or depth of trees share one fit for each
    fold (see ``smaller_forests``). All fits go through one pool. ``save``
    gets each score as soon as it is there; scores passed in ``known``, by
    grid point and fold, aren't fitted again. Ties go to the first grid point
    in grid order. ``size`` is the number of train rows, by which fits are sized.
    The last fit has the cluster to itself; it can read the same rows from
    ``whole``, dealt over more tasks.
    """
    forest = sized(tunable_forest(), size)
    grid = (ParamGridBuilder()
            .addGrid(forest.numTrees, GRID_TREES)
            .addGrid(forest.maxDepth, GRID_DEPTH)
            .addGrid(forest.minInstancesPerNode, GRID_MIN_ROWS)
            .addGrid(forest.subsamplingRate, GRID_SUBSAMPLING)
            .build())
    scores = dict(known or {})

    def run(fit_of: tuple[list[int], int]) -> None:
        points, fold = fit_of
        sizes = [(grid[i][forest.numTrees], grid[i][forest.maxDepth]) for i in points]
        largest = {forest.numTrees: max(trees for trees, _ in sizes), forest.maxDepth: max(depth for _, depth in sizes)}
        model = forest.fit(train.where(F.col("fold") != fold), grid[points[0]] | largest)
        scored = smaller_forests(model, train.where(F.col("fold") == fold), sizes).persist()
        try:
            for k, point in enumerate(points):
                evaluator = BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol=f"score_{k}", metricName="areaUnderPR")
                scores[point, fold] = evaluator.evaluate(scored)
                save(point, fold, scores[point, fold])
        finally:
            scored.unpersist()

    alike: dict[tuple, list[int]] = {}
    for i, point in enumerate(grid):
        for k in range(FOLDS):
            if (i, k) not in scores:
                alike.setdefault((point[forest.minInstancesPerNode], point[forest.subsamplingRate], k), []).append(i)
    todo = [(points, k) for (*_, k), points in alike.items()]
    with ThreadPoolExecutor(parallelism) as pool:
        list(pool.map(inheritable_thread_target(train.sparkSession)(run), todo))
    means = [sum(scores[i, k] for k in range(FOLDS)) / FOLDS for i in range(len(grid))]
    best = max(range(len(grid)), key=lambda i: (means[i], -i))
    points = [{p.name: v for p, v in pm.items()} for pm in grid]
    return Tuning(model=forest.fit(train if whole is None else whole, grid[best]), grid=points, avg_metrics=means, best_index=best)
