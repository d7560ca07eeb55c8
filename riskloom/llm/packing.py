"""Pack documents into training sequences that keep the corpus's source mixture throughout.

Documents queue up by source. The queues are cut into blocks, each with the
same share of every queue, and blocks are packed in parallel. Within a block,
deficit round-robin fills one window of sequences after the other: a source's
credit grows by its share of the window, pays for the pieces taken, and is
carried into the next window. What the blocks before took too much of a
source follows from the place where its queue goes on, so credits carry over
between blocks as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.tokens import encoder, slices
from riskloom.llm.work import written

SEQUENCE_TOKENS = 1024
WINDOW_SEQUENCES = 64
BLOCK_TOKENS = 1 << 20
TASK_BLOCKS = 64
_IN_BLOCK = 24  # bits of a sequence id that number the sequences of a block


def tokenized(documents: DataFrame, tokenizer_file: str, id_column: str, text: str, source: str, end_id: int, kind: str,
              piece: int) -> DataFrame:
    """(id, source, part, queued, start, length, tokens, ids): each whole text's ids and ``end_id``, cut into pieces.

    ``queued`` is the piece's place in its part's queue of the source, and
    ``kind`` the number type of the stored ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, queued = encoder(tokenizer_file).encode, TaskContext.get().partitionId(), {}
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            coded = [encode(t.as_py()) + end for t in batch.column(1)]
            sizes = np.array([len(ids) // 4 for ids in coded], np.int64)
            places = np.empty_like(sizes)
            for row, (name, n) in enumerate(zip(batch.column(2).to_pylist(), sizes.tolist())):
                places[row] = queued.get(name, 0)
                queued[name] = queued.get(name, 0) + n
            pieces = -(-sizes // piece)
            row = np.repeat(np.arange(len(sizes)), pieces)
            start = piece * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            length = np.minimum(piece, sizes[row] - start)
            ids = np.frombuffer(b"".join(coded), "<u4").astype(kind)
            ends = (np.concatenate(([0], np.cumsum(length))) * ids.itemsize).astype(np.int32)
            cut = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(2).take(pa.array(row)), pa.array(np.full(len(row), part, np.int32)),
                 pa.array(places[row] + start), pa.array(start), pa.array(length), pa.array(sizes[row]), cut],
                ["id", "source", "part", "queued", "start", "length", "tokens", "ids"])

    rows = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"), F.col(source).cast("string").alias("source"))
    return rows.mapInArrow(
        run, "id long, source string, part int, queued long, start long, length long, tokens long, ids binary")


def _windows(queues: dict[int, list[tuple[int, int, int]]], totals: dict[int, int], all_tokens: int,
             blocks: int, block: int, window_tokens: int) -> Iterator[int]:
    """Deficit round-robin over one block: the rows of the pieces in the order in which the windows take them.

    ``queues`` has (place in the queue, tokens, row) by source, in order.
    """
    credit = {q: block * totals[q] / blocks - pieces[0][0] for q, pieces in queues.items()}
    taken = dict.fromkeys(queues, 0)
    rounds = max(1, round(sum(n for pieces in queues.values() for _, n, _ in pieces) / window_tokens))
    for window in range(1, rounds + 1):
        filled = []
        for q, pieces in queues.items():
            due = window_tokens * totals[q] / all_tokens
            credit[q] += due
            spent = 0
            while taken[q] < len(pieces) and (pieces[taken[q]][1] <= credit[q] or window == rounds):
                _, tokens, row = pieces[taken[q]]
                filled.append((spent / due, q, row))  # sources alternate within the window
                spent += tokens
                credit[q] -= tokens
                taken[q] += 1
        yield from (row for *_, row in sorted(filled))


def pack(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text", source: str = "source",
         end_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS, window_sequences: int = WINDOW_SEQUENCES,
         block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pieces of all documents, packed: (id, start, length, tokens, sequence_id, offset, ids).

    A document is the ids of its whole text and ``end_id``; a null or empty
    text is ``end_id`` alone. ``start`` counts its ids before the piece,
    ``tokens`` all of them, ``offset`` the ids before the piece in its
    sequence; ``ids`` are little-endian unsigned 32-bit. Every id is in one
    piece. Only the last sequence of a block may be short. A null source is a
    source of its own; repeated rows are packed as often as they come.
    """
    # Two bytes hold the ids of most vocabularies, which halves what is stored and shuffled.
    kind = "<u2" if max(end_id, encoder(tokenizer_file).tokenizer.get_vocab_size()) < 1 << 16 else "<u4"
    coded = written(tokenized(documents, tokenizer_file, id_column, text, source, end_id, kind, sequence_tokens), "tokens")
    parts = coded.groupBy("source", "part").agg(F.sum("length").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queues = written(parts.select(
        F.col("source").alias("_source"), F.col("part").alias("_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"),
        F.sum("n").over(Window.partitionBy("source")).alias("total"),
        F.xxhash64("source").alias("queue")), "queues")
    all_tokens = queues.agg(F.sum(F.expr("IF(_before = 0, total, 0)"))).first()[0] or 0
    blocks = max(1, round(all_tokens / block_tokens))
    placed = coded.join(queues, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))).select(
        "queue", "id", "start", "tokens", "ids", "total", (F.col("_before") + F.col("queued")).alias("at"))
    block = F.least(F.floor(F.col("at") / F.col("total") * blocks), F.lit(blocks - 1))
    # Tasks get a bounded number of blocks, however many there are.
    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, blocks // TASK_BLOCKS)
    pieces = placed.withColumn("block", block).repartition(tasks, "block")

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("queue", "ascending"), ("at", "ascending")])
        ids = [np.frombuffer(i, kind).astype("<u4") for i in table["ids"].to_pylist()]
        rows, totals = {}, {}
        for row, (q, at, total) in enumerate(zip(*(table[c].to_pylist() for c in ("queue", "at", "total")))):
            rows.setdefault(q, []).append((at, len(ids[row]), row))
            totals[q] = total
        block = table["block"][0].as_py()
        doc, start, tokens = (table[c].to_pylist() for c in ("id", "start", "tokens"))
        out, place = [], 0
        for row in _windows(rows, totals, all_tokens, blocks, block, sequence_tokens * window_sequences):
            done, n = 0, len(ids[row])
            while done < n:
                sequence, offset = divmod(place, sequence_tokens)
                length = min(n - done, sequence_tokens - offset)
                out.append((doc[row], start[row] + done, length, tokens[row], (block << _IN_BLOCK) + sequence, offset,
                            ids[row][done:done + length].tobytes()))
                done, place = done + length, place + length
        names = ["id", "start", "length", "tokens", "sequence_id", "offset", "ids"]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), [*[pa.int64()] * 6, pa.binary()])], names)

    return pieces.groupBy("block").applyInArrow(
        fill, "id long, start long, length long, tokens long, sequence_id long, offset long, ids binary")
