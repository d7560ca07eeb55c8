"""SimHash near-duplicate groups through an inverted index over the bytes of fingerprints.

Two 64-bit fingerprints that differ in at most d bits agree in at least
8 - d of their 8 bytes. Each distinct fingerprint is therefore posted under
every choice of 8 - d positions with the bytes it has there; two that share
a posting have the guaranteed number of equal bytes, and their bit distance
is then checked. A posting reports which of its members belong together, not
all their pairs, so its output never exceeds its size.

A posting with too many members to compare is split again in the same way, by
eight pieces of the bits that its members don't share yet: 32 bits at first,
then 16, then 8, which at most 256 fingerprints can differ in.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected
from riskloom.llm.work import written

BYTES = 8
SEED = 42
#: Members of a posting that are compared with each other; larger postings are split. At least 256.
MOST_COMPARED = 4096


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of one UTF-8 text over XXH64 of its word shingles, repeats included; 0 without words.

    A-Z count as a-z. A text of fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    more = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - more].tolist(), ends[more:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8", len(words) - more)
    ones = np.zeros(64, np.int64)
    for block in np.split(hashes, range(65536, len(hashes), 65536)):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """(id, fingerprint): the signed 64-bit fingerprint of every row's whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _finer(mask: int, same: int) -> list[int]:
    """``mask`` with every choice of ``same`` of the eight pieces of the bits that it leaves out."""
    left = [bit for bit in range(64) if not mask >> bit & 1]
    pieces = [sum(1 << int(bit) for bit in piece) for piece in np.array_split(left, BYTES)]
    masks = [mask | sum(chosen) for chosen in combinations(pieces, same)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _posted(rows: DataFrame) -> DataFrame:
    """(posting, fingerprint, node, mask): rows of equal bits under equal masks share a posting."""
    return rows.select(F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("posting"), "fingerprint", "node", "mask")


def _postings(nodes: DataFrame, same: int) -> DataFrame:
    """One row for each choice of ``same`` byte positions and the bytes there."""
    return _posted(nodes.select("fingerprint", "node", F.explode(F.array(*map(F.lit, _finer(0, same)))).alias("mask")))


def _split(crowded: DataFrame, same: int) -> DataFrame:
    """Members (a, b, mask) of crowded postings, posted again under every finer mask."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, nodes, masks = (c.to_numpy() for c in batch.columns)
            for mask in np.unique(masks):
                finer = np.array(_finer(int(mask) & (1 << 64) - 1, same), np.int64)
                own = masks == mask
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(prints[own], len(finer))), pa.array(np.repeat(nodes[own], len(finer))),
                    pa.array(np.tile(finer, int(own.sum())))], ["fingerprint", "node", "mask"])

    return _posted(crowded.select("b", "a", "mask").mapInArrow(run, "fingerprint long, node long, mask long"))


def _linked(prints: np.ndarray, nodes: np.ndarray, same: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node it is linked with) within one posting, for members that have links."""
    order = np.argsort(nodes, kind="stable")
    prints, nodes = prints[order], nodes[order]
    first = np.arange(len(nodes))
    rows = max(1, (1 << 21) // len(nodes))
    changed = True
    while changed:
        changed = False
        for at in range(0, len(nodes), rows):
            differ = prints[at:at + rows, None] ^ prints[None, :]
            shared = (differ.view(np.uint8).reshape(*differ.shape, BYTES) == 0).sum(axis=2)
            near = (shared >= same) & (np.bitwise_count(differ) <= distance)
            least = np.where(near, first[None, :], len(nodes)).min(axis=1)
            changed |= bool((least < first[at:at + rows]).any())
            first[at:at + rows] = np.minimum(least, first[at:at + rows])
    linked = first < np.arange(len(nodes))
    return nodes[linked], nodes[first[linked]]


def links(nodes: DataFrame, distance: int = 4, most: int = MOST_COMPARED) -> DataFrame:
    """(a, b): links that join all fingerprints within ``distance`` bits of each other into their groups.

    ``nodes`` has distinct (fingerprint, node). Pairs that only a chain
    connects may be linked directly, and not every pair of a group is named.
    """
    same = BYTES - distance

    def pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], ["a", "b", "mask"])

    def passed_on(prints: np.ndarray, nodes: np.ndarray, masks: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(prints), pa.array(masks)], ["a", "b", "mask"])

    def within(postings: np.ndarray, prints: np.ndarray, nodes: np.ndarray, masks: np.ndarray) -> Iterator[pa.RecordBatch]:
        cuts = np.flatnonzero(np.diff(postings)) + 1
        starts, sizes = np.concatenate(([0], cuts)), np.diff(np.concatenate(([0], cuts, [len(postings)])))
        bits = prints.view(np.uint64)
        two = starts[sizes == 2]
        two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= distance]
        found = [(nodes[two], nodes[two + 1])]
        for at, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            own = slice(at, at + size)
            if size > most:
                yield passed_on(prints[own], nodes[own], masks[own])
            else:
                found.append(_linked(bits[own], nodes[own], same, distance))
        yield pairs(*(np.concatenate(side) for side in zip(*found)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by posting; the last one of a batch may go on in the next.
        waiting: list[tuple[np.ndarray, ...]] = []
        crowded = None
        for batch in batches:
            rows = tuple(c.to_numpy() for c in batch.columns)
            if crowded is not None:
                more = int(np.searchsorted(rows[0], crowded, "right"))
                yield passed_on(*(c[:more] for c in rows[1:]))
                rows = tuple(c[more:] for c in rows)
            if not len(rows[0]):
                continue
            crowded = None
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            if last or waiting and waiting[0][0][0] != rows[0][-1]:
                waiting.append(tuple(c[:last] for c in rows))
                yield from within(*map(np.concatenate, zip(*waiting)))
                waiting = []
            waiting.append(tuple(c[last:] for c in rows))
            if sum(len(w[0]) for w in waiting) > most:
                crowded = int(rows[0][-1])
                yield from (passed_on(*w[1:]) for w in waiting)
                waiting = []
        if waiting:
            yield from within(*map(np.concatenate, zip(*waiting)))

    postings, found = _postings(nodes, same), []
    while True:
        dealt = postings.repartition("posting").sortWithinPartitions("posting")
        rows = written(dealt.mapInArrow(run, "a long, b long, mask long"), "links")
        found.append(rows.where("mask IS NULL").select("a", "b"))
        crowded = rows.where("mask IS NOT NULL")
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, found)
        postings = _split(crowded, same)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                    shingle: int = 4, distance: int = 4) -> DataFrame:
    """(id, fingerprint, component) for every document.

    ``component`` is the smallest id reachable over links of at most
    ``distance`` differing bits, the document's own included. Texts without
    words have fingerprint 0 and are linked like any other. A row without an
    id names no group, but takes the name of the group that it falls into.
    """
    prints = written(fingerprints(documents, id_column, text, shingle), "fingerprints")
    nodes = written(prints.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("node")), "nodes")
    groups = connected(links(nodes, distance))
    classes = written(nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")), "classes")
    return prints.join(classes, "fingerprint", "left").select("id", "fingerprint", "component")


def deduplicate(documents: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; documents without an id stay."""
    found = near_duplicates(documents, id_column, **options)
    first = written(found.where("id = component").select("id").distinct(), "first")
    kept = documents.alias("d").join(first.alias("f"), F.col(f"d.{id_column}") == F.col("f.id")).select("d.*")
    return kept.dropDuplicates([id_column]).unionByName(documents.where(F.col(id_column).isNull()))
