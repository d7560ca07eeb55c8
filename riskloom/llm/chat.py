"""Format conversations as token ids with a loss mask.

Role, text and end mark of a turn are encoded by themselves and put together
with reserved ids, so no text can produce a control token. Control strings
that occur in a text are escaped as well, for readers that see only the
decoded text. The loss mask follows from running sums of segment lengths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tokens import encoder

#: Marks of a turn's start, of the end of its role, and of its end; their ids follow the vocabulary's.
MARKS = ("<turn>", "<text>", "</turn>")
#: Strings that other templates use as marks.
FOREIGN = ("### System:", "### User:", "### Assistant:", "<|endoftext|>")
TRAINED_ROLE = "assistant"

_CONTROL = re.compile("|".join(f"({re.escape(c[0])})(\\\\*)({re.escape(c[1:])})" for c in (*MARKS, *FOREIGN)))


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, and one more where some are there already."""
    return _CONTROL.sub(lambda m: (p := [g for g in m.groups() if g is not None])[0] + "\\" + p[1] + p[2], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _CONTROL.sub(lambda m: (p := [g for g in m.groups() if g is not None])[0] + p[1][1:] + p[2], text)


def assemble(role: str, text: str, encode, first_mark: int, trained_role: str = TRAINED_ROLE) -> tuple[np.ndarray, np.ndarray]:
    """Ids of one turn, and 1 for each id that counts in the loss: those of a trained role's text."""
    mark = lambda i: np.array([first_mark + i], np.int64)
    ids = lambda s: np.frombuffer(encode(escape(s)), "<u4").astype(np.int64)
    segments = [mark(0), ids(role), mark(1), ids(text), mark(2)]
    ends = np.cumsum([len(s) for s in segments])
    edges = np.zeros(ends[-1] + 1, np.int8)
    if role == trained_role:
        edges[ends[2]] += 1
        edges[ends[3]] -= 1
    return np.concatenate(segments), np.cumsum(edges[:-1], dtype=np.int8)


def format_turns(conversations: DataFrame, tokenizer_file: str, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """(conv_id, turn, ids, mask) for every turn; a conversation is its turns' ids in order of turn.

    ``conversations`` has conv_id, turn, role and text; a null role or text
    is empty. Turns are formatted apart, so a conversation may have any length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer_file)
        first_mark = coder.tokenizer.get_vocab_size()
        for batch in batches:
            turns = [assemble(r or "", t or "", coder.encode, first_mark, trained_role)
                     for r, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([i for i, _ in turns], pa.list_(pa.int32())),
                 pa.array([m for _, m in turns], pa.list_(pa.int8()))], ["conv_id", "turn", "ids", "mask"])

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(run, "conv_id long, turn long, ids array<int>, mask array<tinyint>")


def read_turns(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """(conv_id, turn, role, text, trained_text, formatted) decoded from formatted turns.

    ``role`` and ``text`` are as they were given, ``trained_text`` what the
    mask covers (null if nothing), ``formatted`` the text with marks and escapes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer_file)
        first_mark = coder.tokenizer.get_vocab_size()
        for batch in batches:
            out = []
            for ids, mask in zip(batch.column(2), batch.column(3)):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy() == 1
                _, middle, end = np.flatnonzero(ids >= first_mark).tolist()
                role, text = coder.decode(ids[1:middle]), coder.decode(ids[middle + 1:end])
                trained = unescape(coder.decode(ids[mask])) if mask.any() else None
                out.append((unescape(role), unescape(text), trained, MARKS[0] + role + MARKS[1] + text + MARKS[2]))
            columns = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, pa.string()) for c in columns)],
                ["conv_id", "turn", "role", "text", "trained_text", "formatted"])

    return formatted.select("conv_id", "turn", "ids", "mask").mapInArrow(
        run, "conv_id long, turn long, role string, text string, trained_text string, formatted string")


def digests(turns: DataFrame) -> DataFrame:
    """A row for every conversation of decoded turns: counts, and SHA-256 digests of all turns and of the trained text.

    A digest runs over its conversation in order, so the turns of one stream
    through one task; only the running digest is in memory. Turns that share
    a number are ordered by role and text, turns without one come first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> tuple:
            turns, loss, n, loss_chars, chars = state
            return current[0], n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            done = []
            for conv_id, role, text, trained, formatted in zip(*(c.to_pylist() for c in batch.columns)):
                if current != (conv_id,):
                    if current:
                        done.append(row())
                    current, state = (conv_id,), [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                state[0].update(f"{role}\n{text}\n".encode())
                state[1].update((trained or "").encode())
                state[2:] = state[2] + 1, state[3] + len(trained or ""), state[4] + len(formatted)
            yield _digest_rows(done)
        if current:
            yield _digest_rows([row()])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text", "trained_text", "formatted").mapInArrow(run, _DIGESTS)


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in _DIGESTS.split(", ")])
