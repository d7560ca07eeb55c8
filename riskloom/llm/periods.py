"""Find the stretches of a text that repeat the same words with a fixed period, and collapse them.

A run with period q repeats its first q words several times. At every dyadic
scale the text is cut into blocks. For each block, one convolution gives the
sum of squared differences to every shift in the window that follows, by a
number-theoretic transform whose integer arithmetic is exact. A sum of zero
marks an occurrence of the block, and its distance a possible period. Blocks
in a row with the same distance are then extended word by word, which also
rejects sums that are only zero modulo the transform's prime.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime with roots of unity for lengths up to 2**21. Doubles hold sums of RADIX products of remainders exactly.
PRIME = 11 * 2**21 + 1
ROOT = 3
RADIX = 64
MAX_BLOCK = 2**20
#: Numbers in one convolution step, and bytes of text searched at once.
STEP = 2**17
CHUNK_BYTES = 2**20


def _mod(x: np.ndarray) -> np.ndarray:
    """Remainders around zero: at most half the prime in size."""
    return x - np.rint(x * (1 / PRIME)) * PRIME


@cache
def _powers(rows: int, columns: int, length: int, inverse: bool) -> np.ndarray:
    """The root of unity of order ``length``, or its inverse, to the power of row times column."""
    root = pow(ROOT, (PRIME - 1) // length * (-1 if inverse else 1), PRIME)
    table = np.array([pow(root, k, PRIME) for k in range(min(length, rows * columns))], float)
    return _mod(table[np.outer(np.arange(rows), np.arange(columns)) % length])


def _forward(x: np.ndarray) -> np.ndarray:
    """Transform the last axis. Frequencies are left in the nested order that ``_backward`` expects."""
    n = x.shape[-1]
    if n <= RADIX:
        return _mod(x @ _powers(n, n, n, False))
    rest = n // RADIX
    x = _mod(_powers(RADIX, RADIX, RADIX, False) @ x.reshape(*x.shape[:-1], RADIX, rest))
    return _forward(_mod(x * _powers(RADIX, rest, n, False)))


def _backward(x: np.ndarray, n: int) -> np.ndarray:
    """Undo ``_forward`` for a last axis of ``n`` numbers, but for the factor ``n``."""
    if n <= RADIX:
        return _mod(x @ _powers(n, n, n, True))
    rest = n // RADIX
    x = _mod(_backward(x, rest) * _powers(RADIX, rest, n, True))
    x = _mod(_powers(RADIX, RADIX, RADIX, True) @ x)
    return x.reshape(*x.shape[:-2], n)


def _occurrences(words: np.ndarray, starts: np.ndarray, size: int, low: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of blocks of ``size`` words that recur ``low`` to ``low + size - 1`` words later."""
    square_sums = np.concatenate(([0.0], np.cumsum(_mod(words * words))))
    squares = _mod(square_sums[size:] - square_sums[:-size])
    windows = np.lib.stride_tricks.sliding_window_view(words, 2 * size)
    window_squares = np.lib.stride_tricks.sliding_window_view(squares, size)
    scale = pow(2 * size, -1, PRIME)
    found = []
    rows = max(1, STEP // (2 * size))
    for at in range(0, len(starts), rows):
        own = starts[at:at + rows]
        blocks = np.zeros((len(own), 2 * size))
        blocks[:, :size] = windows[own, :size][:, ::-1]
        products = _backward(_mod(_forward(blocks) * _forward(windows[own + low])), 2 * size)[:, size - 1:2 * size - 1]
        differences = squares[own, None] + window_squares[own + low] - 2 * _mod(products * _mod(np.float64(scale)))
        block, shift = np.nonzero(_mod(differences) == 0)
        found.append((own[block], low + shift))
    return tuple(np.concatenate(c) for c in zip(*found))


class _Runs:
    """Runs found so far in one array of words: start, end and period."""

    def __init__(self):
        self.start = self.end = self.period = np.empty(0, np.int64)
        self.reach = self.end

    def add(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        rows = np.unique(np.column_stack([np.append(self.start, start), np.append(self.end, end), np.append(self.period, period)]), axis=0)
        self.start, self.end, self.period = rows.T
        self.reach = np.maximum.accumulate(self.end)

    def hold(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether one run covers all words from ``start`` to ``end``."""
        at = np.searchsorted(self.start, start, "right") - 1
        return (at >= 0) & (np.append(self.reach, -1)[at] >= end)


def _extended(words: np.ndarray, start: int, end: int, period: int, least: int) -> Iterator[tuple[int, int, int]]:
    """The stretches of at least ``least`` words with this period that reach into ``start`` to ``end``."""
    same = np.flatnonzero(np.diff(np.concatenate(([0], words[start:end] == words[start + period:end + period], [0]))))
    for a, b in same.reshape(-1, 2).tolist():
        if b - a + period >= least:
            yield start + a, start + b + period, period


def find(texts: list[np.ndarray], repeats: int = 4) -> np.ndarray:
    """(text, start, length, period) of every run that has at least ``repeats`` (three or more) periods.

    ``texts`` are arrays of word numbers. Runs come by text, start and period;
    a run's period is its smallest, and it can't be extended on either side.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(lengths + 1) - lengths - 1
    last = first + lengths
    largest = 1 + max((int(t.max()) for t in texts if len(t)), default=0)
    longest = int(lengths.max(initial=0))
    # A word of its own ends each text, so that no match crosses it.
    words = np.concatenate([part for i, t in enumerate(texts) for part in (t, [largest + i])] + [np.full(longest, largest + len(texts))]).astype(float)
    runs = _Runs()
    low = 1
    while low * repeats <= longest:
        size = min(low, MAX_BLOCK)
        starts = np.arange(0, last[-1], size)
        text = np.searchsorted(first, starts, "right") - 1
        starts = starts[(lengths[text] >= low * repeats) & (starts + size + low <= last[text])]
        start, distance = _occurrences(words, starts, size, low)
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        # Blocks that follow each other at the same distance belong together.
        heads = np.flatnonzero(np.diff(distance, prepend=0) + np.abs(np.diff(start, prepend=0) - size))
        tails = np.append(heads[1:], len(start))[:len(heads)] - 1
        start, end, period = start[heads], start[tails] + size, distance[heads]
        # Less than a block is missing on each side. Inside a run of a smaller period, this one is its multiple.
        likely = (end - start + 2 * (size - 1) >= (repeats - 1) * period) & ~runs.hold(start, end + period)
        new = [run for a, b, q in zip(start[likely].tolist(), end[likely].tolist(), period[likely].tolist())
               for run in _extended(words, max(0, a - size), min(b + size, len(words) - q), q, repeats * q)]
        if new:
            a, b, q = np.array(new, np.int64).T
            fresh = ~runs.hold(a, b)
            runs.add(a[fresh], b[fresh], q[fresh])
        low += size
    text = np.searchsorted(first, runs.start, "right") - 1
    found = np.column_stack([text, runs.start - first[text] if len(text) else text, runs.end - runs.start, runs.period])
    return found[np.lexsort(found[:, [3, 1, 0]].T)]


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Neighbouring texts of about ``CHUNK_BYTES`` together; a longer text comes alone."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_BYTES:
            yield at, i
            at, size = i, 0
        size += len(text)
    if at < len(texts):
        yield at, len(texts)


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text: str = "text", repeats: int = 4, min_words: int = 6) -> DataFrame:
    """(id, runs, collapsed) for every document.

    ``runs`` lists (start, length, period), in words, of each stretch of at
    least ``min_words`` words that repeats its first ``period`` words at least
    ``repeats`` times in all, by start and period. ``collapsed`` is the text's
    words, joined by single spaces, without those that any run contains after
    its first period. Null and empty texts have no runs and collapse to an
    empty text. Repeated rows and null ids are kept as they come.
    """
    schema = "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1)]
            for low, high in _chunks(texts):
                words = [t.split() for t in texts[low:high]]
                ends = np.cumsum([len(w) for w in words])
                numbers = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode().indices.to_numpy()
                found = find(np.split(numbers, ends[:-1]), repeats)
                found = found[found[:, 2] >= min_words]
                kept = np.ones(len(numbers), bool)
                for i, start, length, period in found.tolist():
                    begin = ends[i] - len(words[i]) + start
                    kept[begin + period:begin + length] = False
                collapsed = [b" ".join(own if mask.all() else [w for w, k in zip(own, mask) if k])
                             for own, mask in zip(words, np.split(kept, ends[:-1]))]
                offsets = np.searchsorted(found[:, 0], np.arange(len(words) + 1))
                runs = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, schema)
