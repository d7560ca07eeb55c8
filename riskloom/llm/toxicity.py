"""Toxicity by a classifier chain over word features.

The categories are predicted one after the other by linear models; each
sees the words and the probabilities of the categories before it. While
fitting, those probabilities come from models that didn't see the row
(out-of-fold), so a later model learns how far the earlier ones can be trusted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.work import written

_TOKEN = re.compile(r"[^\W\d_]+|[#*$%&|<>]+")
FOLDS = 5
#: Labelled rows used for fitting, at most; taken in the order of a hash of their ids.
FIT_ROWS = 8_000
#: Word features for each category.
FEATURES = 150
#: A feature's value reaches 1 if it makes up this share of a text.
FULL_SHARE = 0.02


def _features(token: str) -> tuple[str, ...]:
    """The word itself, and its first letters, which inflected forms share."""
    return (token, f"{token[:5]}-", f"{token[:4]}-") if len(token) > 4 else (token,)


def _tokens(text: str | None) -> Counter:
    return Counter(_TOKEN.findall((text or "").lower()))


class _Vocabulary(dict):
    """Columns of the chosen features that a token has, found once per token."""

    def __init__(self, features: Sequence[str], max_tokens: int = 500_000):
        super().__init__()
        self.columns = {f: i for i, f in enumerate(features)}
        self.max_tokens = max_tokens

    def __missing__(self, token: str) -> list[int]:
        if len(self) >= self.max_tokens:
            self.clear()
        self[token] = found = [self.columns[f] for f in _features(token) if f in self.columns]
        return found

    def vector(self, text: str | None) -> np.ndarray:
        """Each feature's share of the text's tokens, up to ``FULL_SHARE``, scaled to 1."""
        tokens = _tokens(text)
        counts = np.zeros(len(self.columns))
        for token, n in tokens.items():
            for column in self[token]:
                counts[column] += n
        return np.minimum(1.0, counts / (FULL_SHARE * max(1, tokens.total())))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1e-5, steps: int = 12) -> np.ndarray:
    """Weights and, last, the bias of a logistic model with balanced classes, by damped Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    if not 0 < y.sum() < len(y):
        weights[-1] = 30.0 if len(y) and y[0] else -30.0
        return weights
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    ridge = penalty * np.eye(x.shape[1])
    loss = lambda w: share @ np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ w)) + w @ ridge @ w / 2
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        slope = x.T @ (share * (p - y)) + ridge @ weights
        move = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge, slope)
        size = next((k for k in (1, 0.5, 0.25, 0.1, 0.01) if loss(weights - k * move) < loss(weights)), 0)
        if not size:
            break
        weights = weights - size * move
    return weights


@dataclass
class Chain:
    """A fitted chain: the features, and for each category the weights of words, earlier probabilities and bias."""

    categories: list[str]
    features: list[str]
    weights: list[np.ndarray]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """A column for each category, from rows of word features."""
        for w in self.weights:
            x = np.hstack([x, _sigmoid(x @ w[:-1] + w[-1])[:, None]])
        return x[:, len(self.features):]


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: np.ndarray, categories: list[str], features: list[str]) -> Chain:
    """Fit the chain in order of ``categories``, the columns of ``labels``; ``folds`` numbers each row's fold."""
    weights = []
    for y in labels.T:
        weights.append(fit_linear(x, y))
        held_out = np.zeros(len(y))
        for fold in np.unique(folds):
            w = fit_linear(x[folds != fold], y[folds != fold])
            held_out[folds == fold] = _sigmoid(x[folds == fold] @ w[:-1] + w[-1])
        x = np.hstack([x, held_out[:, None]])
    return Chain(categories, features, weights)


def _choose_features(labelled: DataFrame, categories: list[str], features: int) -> list[str]:
    """The features whose share of documents differs most surely between a category's rows and the others."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter() for _ in range(1 + len(categories))]
            for text, *flags in zip(*(c.to_pylist() for c in batch.columns)):
                found = {f for token in _tokens(text) for f in _features(token)}
                for count, flag in zip(counts, (1, *flags)):
                    if flag:
                        count.update(found)
            columns = [[c[f] for f in counts[0]] for c in counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts[0]), pa.string()), *(pa.array(c, pa.int64()) for c in columns)], ["feature", "n", *categories])

    schema = "feature string, n long, " + ", ".join(f"`{c}` long" for c in categories)
    counts = written(labelled.select("text", *categories).mapInArrow(counted, schema).groupBy("feature").agg(
        *[F.sum(c).alias(c) for c in ("n", *categories)]).where("n >= 3"), "features")
    rows, *flagged = labelled.agg(F.count(F.lit(1)), *[F.sum(c) for c in categories]).first()
    chosen: dict[str, None] = {}
    for category, yes in zip(categories, flagged):
        no = rows - (yes or 0)
        if yes and no:
            share = F.col("n") / rows
            apart = F.abs(F.col(category) / yes - (F.col("n") - F.col(category)) / no)
            top = counts.orderBy(F.desc(apart / F.sqrt(share * (1 - share) + 1.0 / rows)), "feature").limit(features)
            chosen |= dict.fromkeys(r.feature for r in top.collect())
    return list(chosen)


def train(documents: DataFrame, labels: DataFrame, categories: Sequence[str], id_column: str = "doc_id",
          text: str = "text", max_rows: int = FIT_ROWS, features: int = FEATURES) -> Chain:
    """Fit a chain on labelled documents, at most ``max_rows`` of them.

    ``labels`` has the id and a 0/1 column for each category; rows with a
    null label or id are left out; an id labelled twice has every category
    that either row names. Without any row of a category, or only
    such rows, its model is constant.
    """
    known = labels.select(F.col(id_column).alias("_id"), *[F.col(c).cast("int") for c in categories]).dropna().groupBy("_id").agg(
        *[F.max(c).alias(c) for c in categories])
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    labelled = written(documents.select(F.col(id_column).alias("_id"), F.col(text).alias("text")).join(sample, "_id"), "labelled")
    chosen = _choose_features(labelled, list(categories), features)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Vocabulary(chosen)
        for batch in batches:
            rows = [words.vector(t.as_py()).astype(np.float32).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), *batch.columns[1:]], ["x", "fold", *categories])

    schema = "x binary, fold int, " + ", ".join(f"`{c}` int" for c in categories)
    fold = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(FOLDS)).cast("int").alias("fold")
    rows = labelled.select("text", fold, "_id", *categories).orderBy("_id").drop("_id").mapInArrow(vectors, schema).toArrow()
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(rows.num_rows, -1) if chosen else np.zeros((rows.num_rows, 0))
    flags = np.array([rows[c].to_numpy() for c in categories], float).T
    return fit_chain(x, flags, rows["fold"].to_numpy(), list(categories), chosen)


def score(documents: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """Add ``<category>_probability`` for each category to every document, from its whole text; null counts as empty."""
    names = [f"{c}_probability" for c in chain.categories]
    kept = [f for f in documents.schema.fields if f.name not in names]
    schema = documents.select(*[f.name for f in kept]).schema
    for name in names:
        schema = schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Vocabulary(chain.features)
        for batch in batches:
            x = np.array([words.vector(t.as_py()) for t in batch.column(text)]).reshape(batch.num_rows, -1)
            found = chain.probabilities(x)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.T)], [*batch.schema.names, *names])

    return documents.select(*[f.name for f in kept]).mapInArrow(run, schema)
