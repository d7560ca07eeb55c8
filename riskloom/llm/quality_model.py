"""Score the quality of texts by a generalised additive model with pairwise interactions.

The model adds up one number for each measure of a text, looked up in a table
by the measure's bin, and one for each of a few pairs of measures. The tables
are learned by boosting: shallow trees on one measure after the other, round
after round, each correcting what all tables together still get wrong. Pairs
follow once the single measures are settled. So every score can be explained
by its summands, and scoring is a handful of vectorised lookups.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.work import written

#: Labelled rows used for fitting, at most; taken in the order of a hash of their ids.
FIT_ROWS = 20_000
BINS = 32
ROUNDS = 150
PAIRS = 8
RATE = 0.15
#: Prior weight of a leaf, in rows of variance, that keeps small leaves near zero.
PRIOR = 2.0

SYMBOLS = b"#*$%&|<>{}[]\\^~_=+@"
MARKS = b".,;:!?'\"()-"
DIGITS = b"0123456789"
CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123))

MEASURES = (
    "log_words", "mean_word_bytes", "longest_word", "symbol_share", "mark_share", "shout_share", "digit_share", "capital_share",
    "non_ascii_share", "short_word_share", "distinct_word_share", "commonest_word_share", "doubled_word_share", "distinct_line_share", "words_per_line",
    "compressed_share",
)


def measure(text: bytes) -> tuple[float, ...]:
    """The values of ``MEASURES`` for a whole text in UTF-8; zeros for an empty one."""
    words = text.split()
    if not words:
        return (0.0,) * len(MEASURES)
    size, n = len(text), len(words)
    count = lambda kind: size - len(text.translate(None, kind))
    lengths = list(map(len, words))
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    capitals = count(CAPITALS)
    return (
        np.log1p(n), sum(lengths) / n, max(lengths), count(SYMBOLS) / n, count(MARKS) / n, text.count(b"!") / n, count(DIGITS) / size,
        capitals / max(1, capitals + count(SMALL)), (size - len(text.decode("utf-8", "ignore"))) / size,
        sum(k <= 3 for k in lengths) / n, len(counts) / n, max(counts.values()) / n,
        sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines), n / len(lines), len(zlib.compress(text, 1)) / size,
    )


@dataclass
class AdditiveModel:
    """Bin edges of every measure, one table of summands for each, and tables for pairs of measures."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        """The bin of each value, in an array of shape (measures, rows)."""
        return np.array([np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, x.T)]).reshape(len(self.edges), -1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        total = self.base + sum(table[own] for table, own in zip(self.tables, bins))
        total = total + sum(table[bins[a], bins[b]] for (a, b), table in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + PRIOR)


def _tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """The summand for each bin from a tree that cuts the bins ``leaves - 1`` times where that helps most."""
    g, h = (np.concatenate(([0.0], np.cumsum(v))) for v in (slope, weight))
    cuts = [0, len(slope)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts[:-1], cuts[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                won = _gain(g[at] - g[a], h[at] - h[a]) + _gain(g[b] - g[at], h[b] - h[at]) - _gain(g[b] - g[a], h[b] - h[a])
                best = max(best, (won.max(), int(at[won.argmax()])), key=lambda c: c[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    return np.repeat(np.diff(g[cuts]) / (np.diff(h[cuts]) + PRIOR), np.diff(cuts))


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and the summands of the best tree that cuts two measures once each."""
    def corners(v: np.ndarray) -> np.ndarray:
        low = v.cumsum(axis=0).cumsum(axis=1)
        rows, columns, all_ = low[:-1, -1:], low[-1:, :-1], low[-1, -1]
        low = low[:-1, :-1]
        return np.array([low, rows - low, columns - low, all_ - rows - columns + low])

    g, h = corners(slope), corners(weight)
    gains = _gain(g, h).sum(axis=0)
    a, b = np.unravel_index(gains.argmax(), gains.shape)
    values = (g / (h + PRIOR))[:, a, b].reshape(2, 2)
    side = lambda cut, n: (np.arange(n) > cut).astype(int)
    return float(gains[a, b]), values[np.ix_(side(a, len(slope)), side(b, slope.shape[1]))]


def fit(x: np.ndarray, y: np.ndarray, bins: int = BINS, rounds: int = ROUNDS, pairs: int = PAIRS, rate: float = RATE) -> AdditiveModel:
    """Fit the tables to 0/1 labels ``y``. With a single label, or without rows, every score is the smoothed share of ones."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.empty(0) for column in x.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((x.shape[1], bins)))
    if not 0 < y.sum() < len(y):
        return model
    own = model.bins(x)
    total = np.full(len(y), model.base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for table, at in zip(model.tables, own):
            slope, weight = (np.bincount(at, v, bins) for v in residuals())
            step = rate * _tree(slope, weight)
            table += step
            total += step[at]
    cells = {(a, b): own[a] * bins + own[b] for a, b in combinations(range(len(own)), 2)}
    squares = lambda at: (np.bincount(at, v, bins * bins).reshape(bins, bins) for v in residuals())
    strongest = sorted(cells, key=lambda pair: -_quadrants(*squares(cells[pair]))[0])[:pairs]
    model.pairs = {pair: np.zeros((bins, bins)) for pair in strongest}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step = rate * _quadrants(*squares(cells[pair]))[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def _measured(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([measure(t.as_py() or b"") for t in batch.column(1)], float).reshape(-1, len(MEASURES))


def train(documents: DataFrame, labels: DataFrame, label: str, id_column: str = "doc_id", text: str = "text",
          max_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit a model of the 0/1 column ``label`` on the documents that have one, at most ``max_rows`` ids.

    Rows with a null id or label are left out; if labels of one id disagree,
    the smallest counts. Only the measures of the chosen texts are collected.
    """
    known = labels.select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("y")).dropna().groupBy("_id").agg(F.min("y").alias("y"))
    sample = written(known.orderBy(F.xxhash64("_id"), "_id").limit(max_rows), "sample")
    labelled = documents.select(F.col(id_column).alias("_id"), F.col(text).cast("binary").alias("text")).join(sample, "_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.FixedSizeListArray.from_arrays(pa.array(_measured(batch).ravel()), len(MEASURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), values], ["id", "y", "x"])

    rows = labelled.select(F.col("_id").cast("string"), "text", "y").mapInArrow(run, "id string, y int, x array<double>").toArrow()
    rows = rows.sort_by("id").combine_chunks()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(MEASURES))
    return fit(x, rows["y"].to_numpy().astype(float))


def score(documents: DataFrame, model: AdditiveModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score) for every document, from its whole text; null counts as empty, repeated rows come as often as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(_measured(batch)))], [id_column, "score"])

    rows = documents.select(id_column, F.col(text).cast("binary").alias("_text"))
    return rows.mapInArrow(run, rows.select(id_column).schema.add("score", "double"))
