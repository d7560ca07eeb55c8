"""Training-data jobs over the tables of one folder; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    ann, chat, license_scan, mixing, packing, periods, quality, quality_model, simhash, token_files, toxicity, warc, whitening,
)
from riskloom.session import run_path
from riskloom.sources.tables import read_table

#: Toxicity categories in the order of the chain.
CATEGORIES = ("junk", "toxic")
TOXIC = 0.5
#: Documents with at least this probability of being good count as good.
GOOD = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in the documents: (doc_id, license, similarity, block)."""
    return license_scan.scan(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC, normalise the archives, and list their records as read back."""
    folder = run_path(spark, "llm", "warc")
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), f"{folder}/streams")
    return warc.read_archives(warc.normalize(archives, f"{folder}/records")).drop("payload", "url")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, and digest what the formatted ids say when read back."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    return chat.digests(chat.read_turns(chat.format_turns(conversations, vocabulary), vocabulary))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences, with a checksum of each piece's ids."""
    packed = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        F.col("tokens").alias("doc_tokens"), "sequence_id", "offset")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mixture takes from each document, and its source's size and target."""
    counts = mixing.copies(read_table(spark, tables_dir, "documents"))
    return counts.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def judged_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the chain's probabilities and ``is_toxic`` to documents; the chain is fitted on those with labels."""
    flags = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = toxicity.train(documents, flags, CATEGORIES)
    return toxicity.score(documents, chain).withColumn("is_toxic", F.col("toxic_probability") >= TOXIC)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probabilities of being junk and toxic, and the verdict."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judged_toxicity(documents, read_table(spark, tables_dir, "labels")).drop("text")


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to ORC, and list their places and checksums as read back."""
    path = run_path(spark, "llm", "token_files")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    stored = token_files.read_tokens(spark, path)
    return token_files.with_starts(token_files.checksums(stored), stored).select("doc_id", "start", "n_tokens", "ids_crc32")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th one."""
    return ann.search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and the verdict of the quality rules."""
    return quality.judge(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *[rule.measure for rule in quality.RULES])


def run_digests(documents: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the one that repeats most often, and digests of all runs and the collapsed text."""
    found = periods.periodic_runs(documents)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    # Exact order by length over period: the fractions are compared crosswise.
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(more(r, best), r).otherwise(best))
    return found.withColumn("best", best).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every vector, from components in 64ths."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return whitening.whiten(embeddings, steps=64, shift=1_000_000, components=32).withColumn(
        "deviation", F.col("deviation").try_cast("long")).withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good, from a model fitted on four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = quality_model.score(documents, quality_model.train(documents, labels, "quality"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
