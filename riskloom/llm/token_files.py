"""Token ids of documents in ORC files, in order of document id.

ORC stores integers run-length encoded in independently readable stripes.
Row indexes and Bloom filters on the document id let a reader skip the
stripes and row groups that can't hold the documents it looks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tokens import encoder, slices

SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX = 1000


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id", text: str = "text",
                 end_id: int = 2) -> None:
    """Encode every whole text, append ``end_id``, and write ids in ascending order of document id.

    Null and empty texts are ``end_id`` alone. A file holds one range of
    document ids; nulls come first, rows that repeat an id stand together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, at = encoder(tokenizer_file).encode, TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            ids = [encode(t.as_py()) + end for t in batch.column(1)]
            sizes = np.fromiter((len(i) // 4 for i in ids), np.int64, len(ids))
            ends = np.cumsum(sizes)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(at + ends - sizes), pa.array(sizes), lists],
                ["doc_id", "part", "part_start", "n_tokens", "ids"])
            at += int(sizes.sum())

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    coded = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SCHEMA)
    coded.write.options(**{
        "orc.stripe.size": STRIPE_BYTES, "orc.create.index": "true", "orc.row.index.stride": ROWS_PER_INDEX,
        "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "compression": "zstd"}).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, part, part_start, n_tokens, ids); filters on doc_id skip stripes, and only columns in use are read."""
    return spark.read.schema(SCHEMA).orc(path)


def checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, their CRC as unsigned little-endian 32-bit integers, and count them anew."""
    kept = ["doc_id", "part", "part_start"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = lists.offsets.to_numpy()
            ids = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B")
            crcs = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(np.diff(ends).astype(np.int64)), pa.array(crcs, pa.int64())],
                [*kept, "n_tokens", "ids_crc32"])

    return tokens.select(*kept, "ids").mapInArrow(run, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")


def with_starts(tokens: DataFrame, totals: DataFrame) -> DataFrame:
    """Replace ``part`` and ``part_start`` by ``start``, the number of ids of all documents before this one.

    ``totals`` are the stored tokens, of which one sum for each file is taken.
    """
    parts = totals.groupBy(F.col("part").alias("_part")).agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    placed = tokens.join(offsets, F.col("part") == F.col("_part"))
    return placed.withColumn("start", F.col("_before") + F.col("part_start")).drop("_part", "_before", "part", "part_start")
