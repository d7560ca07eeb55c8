"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept, and its
result is written before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import jobs, mixing, packing, quality, simhash
from riskloom.llm.work import written
from riskloom.sources.tables import read_table


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], verdict: Column) -> DataFrame:
    """The documents that ``verdict`` keeps after ``judge`` has added its measures.

    Their own columns come out unchanged, even those named like a measure.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    judged = judge(docs.select("doc_id", "text", F.struct("doc_id", *others).alias("_own"))).where(verdict)
    return judged.select(*[F.col(f"_own.{c}") if c in others else F.col(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain doesn't find toxic."""
    labels = read_table(spark, sf_dir, "labels")
    return _kept(docs, lambda d: jobs.judged_toxicity(d, labels), ~F.col("is_toxic"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _kept(docs, quality.judge, F.col("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return simhash.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source reaches its target."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences, piece by piece."""
    return packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
