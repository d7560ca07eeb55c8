"""Saved training artifacts for one set of tables, under the shared work folder.

Layout under ``<work>/models/<dataset key>/``:

- ``state``: what cleaning learned: kept columns, medians and class weights
- ``preparation``: the fitted preparation pipeline (state, vocabularies, scales)
- ``sets``: the prepared train and holdout rows with both feature layouts
- ``classifiers/<name>``: each fitted classifier on its layout
- ``tuning``: the cross-validated grid and the refitted best forest
- ``runs/<run_id>/<name>`` and ``latest/<name>/<run_id>``: full scoring pipelines
- ``scored_holdout/<name>``: each fitted classifier's scores of the holdout rows
- ``calibrated/<name>``: a scoring pipeline with the correction of its probabilities
- ``versions/<version>``: saved versions of scoring pipelines, never changed once written
- ``deployments``: an empty file for each deployment, named by time and version

Each artifact is written completely before a ``_COMPLETE`` marker, so a
later job reuses it, and an interrupted write is redone rather than read.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel, GBTClassificationModel, LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from riskloom import __version__
from riskloom.functions.split import SPLIT, TRAIN, split_label
from riskloom.operators import preparation as pp
from riskloom.operators import training as tr
from riskloom.operators.scoring import holdout_scores
from riskloom.plans.store_lock import artifact_lock, create_once
from riskloom.session import MODELS, file_system, work_dir
from riskloom.sources.metrics_store import new_run_stamp
from riskloom.sources.tables import IDENTITY, PAYMENTS, read_table, table_path

MARKER = "_COMPLETE"
CLASSIFIER_TYPES = {
    tr.LOGISTIC: LogisticRegressionModel, tr.TREE: DecisionTreeClassificationModel,
    tr.FOREST: RandomForestClassificationModel, tr.GBT: GBTClassificationModel,
    tr.TUNED_FOREST: RandomForestClassificationModel,
}


def slug(name: str) -> str:
    return name.lower().replace(" ", "_").replace("(", "").replace(")", "")


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return fs.exists(p)


def mark_complete(spark: SparkSession, path: str) -> None:
    p, fs = file_system(spark, f"{path}/{MARKER}")
    fs.create(p, True).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{MARKER}")


def spread(rows: DataFrame, size: int) -> DataFrame:
    """``size`` payments dealt over all cores by key, for fits that pass over them many times; tasks stay small, however many there are."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, 1 + size // tr.MOST_ROWS_PER_TASK), "TransactionID")


def save_fit_score(spark: SparkSession, path: str, point: int, fold: int, score: float) -> None:
    """Note one finished cross-validation fit as an empty file whose name says all, so that it is there as a whole or not at all."""
    p, fs = file_system(spark, f"{path}/{point}_{fold}_{score!r}")
    fs.create(p, True).close()


def fit_scores(spark: SparkSession, path: str) -> dict[tuple[int, int], float]:
    """Scores of an interrupted search, by grid point and fold."""
    p, fs = file_system(spark, path)
    names = [f.getPath().getName().split("_") for f in fs.listStatus(p)] if fs.exists(p) else []
    return {(int(point), int(fold)): float(score) for point, fold, score in names}


def fingerprint(spark: SparkSession, tables_dir: str, tables: list[str]) -> str:
    """The library version, the table folder, and each table's size and modification time."""
    parts = [__version__, tables_dir.rstrip("/")]
    for name in tables:
        p, fs = file_system(spark, table_path(tables_dir, name))
        parts.append(f"{name}:{fs.getContentSummary(p).getLength()}:{fs.getFileStatus(p).getModificationTime()}")
    return "|".join(parts)


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved scoring pipeline; a missing or partial folder fails, naming the path."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no saved model at {path}")
    if not exists(spark, f"{path}/metadata") or not exists(spark, f"{path}/stages"):
        raise FileNotFoundError(f"the saved model at {path} is incomplete: metadata or stages are missing")
    return PipelineModel.load(path)


def _layout(name: str) -> str:
    return pp.TREE_FEATURES if tr.LAYOUTS[name] == "tree" else pp.LINEAR_FEATURES


class ModelStore:
    """Artifacts of one table folder; computed on first use and reused afterwards."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        key = hashlib.sha1(fingerprint(spark, tables_dir, [PAYMENTS, IDENTITY]).encode()).hexdigest()[:12]
        self.home = f"{work_dir(spark)}/{MODELS}/{key}"
        self._prep: PipelineModel | None = None

    # Preparation -----------------------------------------------------------------

    @property
    def preparation_path(self) -> str:
        return f"{self.home}/preparation"

    @property
    def sets_path(self) -> str:
        return f"{self.home}/sets"

    def preparation(self) -> PipelineModel:
        """The fitted preparation; prepares and writes the train and holdout sets on first use."""
        if self._prep is not None:
            return self._prep
        if not is_complete(self.spark, self.preparation_path):
            with artifact_lock(self.spark, self.home):
                if not is_complete(self.spark, self.preparation_path):
                    self._write_preparation()
        self._prep = PipelineModel.load(self.preparation_path)
        return self._prep

    def _write_preparation(self) -> None:
        """Fit the preparation on the joined table and write both prepared splits."""
        state = self.trained_columns().get_state()
        prepared = pp.prepare_joined(self.spark.read.parquet(self.joined_path), state=state)
        prepared.model.write().overwrite().save(self.preparation_path)
        keep = ["TransactionID", SPLIT, "isFraud", pp.WEIGHT, *pp.fx.FEATURE_COLUMNS,
                pp.TREE_FEATURES, pp.LINEAR_FEATURES]
        prepared.rows.select(*keep).write.mode("overwrite").parquet(self.sets_path)
        mark_complete(self.spark, self.preparation_path)

    @property
    def joined_path(self) -> str:
        return f"{self.home}/joined"

    def trained_columns(self) -> pp.TrainedColumns:
        """The first stage of the preparation, which jobs can use that need neither encoded rows nor a classifier."""
        path = f"{self.home}/state"
        if not is_complete(self.spark, path):
            with artifact_lock(self.spark, self.home):
                if not is_complete(self.spark, path):
                    self._write_state(path)
        return pp.TrainedColumns.load(path)

    def _write_state(self, path: str) -> None:
        """Join once to a written table, and learn from it what cleaning needs."""
        payments = read_table(self.spark, self.tables_dir, PAYMENTS)
        identity = read_table(self.spark, self.tables_dir, IDENTITY)
        pp.labelled_join(payments, identity).write.mode("overwrite").parquet(self.joined_path)
        state = pp.fit_state(self.spark.read.parquet(self.joined_path))
        pp.TrainedColumns(state=state.to_json()).write().overwrite().save(path)
        mark_complete(self.spark, path)

    def state(self) -> pp.PreparationState:
        return self.trained_columns().get_state()

    def sets(self) -> DataFrame:
        self.preparation()
        return self.spark.read.parquet(self.sets_path)

    def tree_rows(self) -> DataFrame:
        """The prepared rows of both splits in the tree layout alone, for jobs that read them once.

        Only the vocabularies are fitted for it, and nothing is written, unless a whole preparation is there.
        """
        if is_complete(self.spark, self.preparation_path):
            return self.sets()
        stages = pp.tree_stages(self.state())
        rows = self.spark.read.parquet(self.joined_path).withColumn(SPLIT, split_label("TransactionID"))
        return Pipeline(stages=stages).fit(rows.where(F.col(SPLIT) == TRAIN)).transform(rows)

    def train_set(self, layout: str) -> DataFrame:
        column = pp.TREE_FEATURES if layout == "tree" else pp.LINEAR_FEATURES
        rows = self.sets().where(F.col(SPLIT) == TRAIN)
        return rows.select("TransactionID", "isFraud", pp.WEIGHT, F.col(column).alias(tr.FEATURES))

    def holdout_set(self) -> DataFrame:
        return self.sets().where(F.col(SPLIT) != TRAIN)

    # Classifiers -----------------------------------------------------------------

    def classifier_path(self, name: str) -> str:
        return f"{self.home}/classifiers/{slug(name)}"

    def classifiers(self, names: list[str]) -> dict:
        """Fitted classifiers by name; missing ones are fitted over one persisted train set.

        The train rows with the layouts the missing models need are persisted
        once; each model reads its own layout from that cache, and the cache
        is released after fitting.
        """
        self.preparation()
        if self._missing(names):
            with artifact_lock(self.spark, self.home):
                self._fit_missing(names)
        if tr.TUNED_FOREST in names:
            self.tuning()
        return {n: CLASSIFIER_TYPES[n].load(self.classifier_path(n)) for n in names}

    def _missing(self, names: list[str]) -> list[str]:
        return [n for n in names if n != tr.TUNED_FOREST and not is_complete(self.spark, self.classifier_path(n))]

    def _fit_missing(self, names: list[str]) -> None:
        for n, model in self.fit(self._missing(names)):
            model.write().overwrite().save(self.classifier_path(n))
            mark_complete(self.spark, self.classifier_path(n))

    def fit(self, names: list[str]) -> Iterator[tuple[str, object]]:
        """Fit classifiers anew over one persisted train set, and yield each with its name.

        The tuned forest takes the settings that the grid search chose on the same rows.
        """
        if not names:
            return
        layouts = sorted({_layout(n) for n in names})
        if pp.TREE_FEATURES in layouts:
            pp.check_bins(self.preparation())
        settings = {}
        if tr.TUNED_FOREST in names:
            best = self.tuning().where("is_best").drop("avg_pr_auc", "is_best").first()
            settings[tr.TUNED_FOREST] = best.asDict()
        rows = self.sets().where(F.col(SPLIT) == TRAIN)
        # Fits read the rows a few times only and then keep them in a form of their own, which needs the memory.
        size = rows.count()
        train = spread(rows.select("TransactionID", "isFraud", pp.WEIGHT, *layouts), size).persist(StorageLevel.DISK_ONLY)
        try:
            for n in names:
                rows = train.select("isFraud", pp.WEIGHT, F.col(_layout(n)).alias(tr.FEATURES))
                yield n, tr.fit(n, rows, size, **settings.get(n, {}))
        finally:
            train.unpersist()

    def scored_holdout(self, names: list[str]) -> DataFrame:
        """The holdout rows as each named classifier scores them; scored once, then read."""
        paths = {n: f"{self.home}/scored_holdout/{slug(n)}" for n in names}
        left = lambda: [n for n in names if not is_complete(self.spark, paths[n])]
        if left():
            with artifact_lock(self.spark, self.home):
                for n, model in self.classifiers(left()).items():
                    holdout_scores(model, self.holdout_set(), _layout(n), n).write.mode("overwrite").parquet(paths[n])
                    mark_complete(self.spark, paths[n])
        return self.spark.read.parquet(*paths.values())

    # Tuning ------------------------------------------------------------------------

    @property
    def tuning_path(self) -> str:
        return f"{self.home}/tuning"

    def tuning(self) -> DataFrame:
        """The cross-validated grid (one row per point); fits it and the best forest on first use."""
        self.preparation()
        if not is_complete(self.spark, self.tuning_path):
            with artifact_lock(self.spark, self.home):
                if not is_complete(self.spark, self.tuning_path):
                    self._tune()
        return self.spark.read.parquet(f"{self.tuning_path}/grid")

    def _tune(self) -> None:
        """Cross-validate the forest grid and save the refitted best forest and the grid."""
        pp.check_bins(self.preparation())
        rows = self.train_set("tree").withColumn("fold", tr.fold_column())
        size = rows.count()
        cores = self.spark.sparkContext.defaultParallelism
        train = rows.repartition(tr.tuning_partitions(size, cores), "TransactionID").persist()
        whole = rows.repartition(tr.tuning_partitions(size, cores, 1), "TransactionID")
        fits = f"{self.tuning_path}/fits"
        try:
            result = tr.tune_forest(train, fit_scores(self.spark, fits), partial(save_fit_score, self.spark, fits), size=size, whole=whole)
        finally:
            train.unpersist()
        result.model.write().overwrite().save(self.classifier_path(tr.TUNED_FOREST))
        mark_complete(self.spark, self.classifier_path(tr.TUNED_FOREST))
        rows = [(int(p["numTrees"]), int(p["maxDepth"]), int(p["minInstancesPerNode"]),
                 float(p["subsamplingRate"]), float(m), i == result.best_index)
                for i, (p, m) in enumerate(zip(result.grid, result.avg_metrics))]
        grid = self.spark.createDataFrame(
            rows, "numTrees int, maxDepth int, minInstancesPerNode int, subsamplingRate double, "
                  "avg_pr_auc double, is_best boolean")
        grid.coalesce(1).write.mode("overwrite").parquet(f"{self.tuning_path}/grid")
        mark_complete(self.spark, self.tuning_path)

    # Scoring pipelines ---------------------------------------------------------------

    def scoring_pipeline(self, name: str, classifier=None) -> PipelineModel:
        """Preparation stages plus a classifier, by default the saved one of that name, from raw rows to scores."""
        prep = self.preparation()
        clf = classifier or self.classifiers([name])[name]
        stages = pp.linear_scoring_stages(prep) if tr.LAYOUTS[name] == "linear" else pp.tree_scoring_stages(prep)
        return PipelineModel(stages=[*stages, clf])

    def save(self, name: str, run_id: str, classifier=None) -> dict[str, str]:
        """Save the named scoring pipeline under the run, and a copy that becomes the latest once it is complete."""
        pipeline = self.scoring_pipeline(name, classifier)
        paths = {"run": f"{self.home}/runs/{run_id}/{slug(name)}", "latest": f"{self.home}/latest/{slug(name)}/{run_id}"}
        for path in paths.values():
            pipeline.write().overwrite().save(path)
        mark_complete(self.spark, paths["latest"])
        return paths

    def latest(self, name: str) -> PipelineModel:
        """The named pipeline as the last run saved it; a copy that is still being written doesn't count."""
        p, fs = file_system(self.spark, f"{self.home}/latest/{slug(name)}")
        runs = sorted((f.getPath().getName() for f in fs.listStatus(p)), reverse=True) if fs.exists(p) else []
        done = next((run for run in runs if is_complete(self.spark, f"{p}/{run}")), None)
        if done is None:
            raise FileNotFoundError(f"no run has saved the model {name!r} yet")
        return load_pipeline(self.spark, f"{p}/{done}")

    def new_run(self) -> tuple[str, str]:
        """(run_id, trained_at) of a run that no other job has: its marker file is created atomically.

        If the name of this second is taken, the run gets that of the next free one.
        """
        now = datetime.now(timezone.utc)
        while True:
            run_id, trained_at = new_run_stamp(now)
            if create_once(self.spark, f"{self.home}/runs/{run_id}/_RUN"):
                return run_id, trained_at
            now += timedelta(seconds=1)

    def calibrated_forest(self) -> PipelineModel:
        """The forest's scoring pipeline and, as its last stage, the correction of its probabilities; saved together."""
        path = f"{self.home}/calibrated/{slug(tr.FOREST)}"
        with artifact_lock(self.spark, self.home):
            if not is_complete(self.spark, path):
                correction = tr.fit_calibration(self.scored_holdout([tr.FOREST]))
                pipeline = PipelineModel(stages=[*self.scoring_pipeline(tr.FOREST).stages, correction])
                pipeline.write().overwrite().save(path)
                mark_complete(self.spark, path)
        return load_pipeline(self.spark, path)

    def save_version(self, name: str) -> str:
        """Save the named model as a version of its own, which ``deployed`` loads by the returned name."""
        version = f"{slug(name)}-{uuid.uuid4().hex}"
        self.scoring_pipeline(name).write().save(f"{self.home}/versions/{version}")
        return version

    def deploy(self, name: str) -> str:
        """Make the named model the one that scoring loads by default; return its version.

        Jobs that run meanwhile aren't disturbed: the pipeline goes to a folder
        of its own, and one new empty file switches to it.
        """
        version = self.save_version(name)
        p, fs = file_system(self.spark, f"{self.home}/deployments/{time.time_ns():020d}-{version}")
        fs.create(p, False).close()
        return version

    def deployed_version(self) -> str | None:
        p, fs = file_system(self.spark, f"{self.home}/deployments")
        names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
        return max(names).split("-", 1)[1] if names else None

    def deployed(self, version: str | None = None) -> PipelineModel:
        """The scoring pipeline of a version, by default the one deployed last; at first that is the default forest.

        Only ``deploy`` changes it. Jobs that must repeat their rows name a version.
        """
        if version is None and self.deployed_version() is None:
            with artifact_lock(self.spark, self.home):
                if self.deployed_version() is None:
                    self.deploy(tr.FOREST)
        return load_pipeline(self.spark, f"{self.home}/versions/{version or self.deployed_version()}")
