"""The payment store: one row per payment, with one agreed identity record.

Deliveries repeat payments, and identity records of one payment may
contradict each other. Jobs that read the store need not care about either.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.features import time_features
from riskloom.functions.sql_text import ident, string_literal
from riskloom.operators.cleaning import normalize_columns
from riskloom.plans.model_store import fingerprint, is_complete, mark_complete
from riskloom.plans.store_lock import artifact_lock
from riskloom.session import work_dir
from riskloom.sources.tables import IDENTITY, NEW_IDENTITY, NEW_PAYMENTS, PAYMENTS, read_table

KEY = "TransactionID"
SOURCES = {"labelled": (PAYMENTS, IDENTITY), "new": (NEW_PAYMENTS, NEW_IDENTITY)}


def merge_copies(payments: DataFrame) -> DataFrame:
    """One row per payment, and in ``copies`` how many it had; rows of one key are taken for copies of each other."""
    return payments.groupBy(KEY).agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*[c for c in payments.columns if c != KEY])).alias("_row")
                                     ).select(KEY, "_row.*", "copies")


def agreed_identity(identity: DataFrame) -> DataFrame:
    """One row per key: each column's value if all rows that have one agree, ``identity_rows``, and the columns in ``conflicts``.

    Rows agree on a value if the smallest is the largest, which Spark merges
    before it shuffles, however many rows a key has. NaN equals NaN.
    """
    columns = [c for c in identity.columns if c != KEY]
    ends = identity.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("identity_rows"),
        *[end(F.col(ident(c))).alias(f"_{name}{i}") for i, c in enumerate(columns) for name, end in (("low", F.min), ("high", F.max))])
    names = ", ".join(f"CASE WHEN _low{i} != _high{i} THEN {string_literal(c)} END" for i, c in enumerate(columns))
    return ends.selectExpr(
        KEY, *[f"CASE WHEN _low{i} = _high{i} THEN _low{i} END AS {ident(c)}" for i, c in enumerate(columns)],
        "identity_rows", f"array_compact(array({names})) AS conflicts")


def payment_store(spark: SparkSession, tables_dir: str) -> str:
    """The folder with ``payments`` and, of keys without a payment, ``identity_only`` rows, both by source.

    It is written once for the same tables; later runs leave it as it is.
    """
    tables = [name for pair in SOURCES.values() for name in pair]
    home = f"{work_dir(spark)}/curated/{hashlib.sha1(fingerprint(spark, tables_dir, tables).encode()).hexdigest()[:12]}"
    with artifact_lock(spark, home):
        if not is_complete(spark, home):
            for source, (payments, identity) in SOURCES.items():
                merged = merge_copies(read_table(spark, tables_dir, payments))
                records = normalize_columns(read_table(spark, tables_dir, identity))
                stored = merged.join(agreed_identity(records), KEY, "left").withColumns({
                    "identity_rows": F.coalesce("identity_rows", F.lit(0)), "conflicts": F.coalesce("conflicts", F.array().cast("array<string>"))})
                stored.write.mode("overwrite").parquet(f"{home}/payments/source={source}")
                records.join(merged.select(KEY), KEY, "left_anti").write.mode("overwrite").parquet(f"{home}/identity_only/source={source}")
            mark_complete(spark, home)
    return home


def curate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the payment store, and report per payment its copies, its identity rows and what they disagree on."""
    home = payment_store(spark, tables_dir)
    stored = spark.read.option("mergeSchema", True).parquet(f"{home}/payments")
    return stored.select("source", KEY, time_features()["TransactionDay"].alias("TransactionDay"), "copies", "identity_rows",
                         "DeviceType", "id_02", "conflicts")


def _source_sql(source: str, payments: str, identity: str) -> str:
    return f"""
SELECT '{source}' AS source, p.TransactionID, CAST(floor(p.t / 86400) AS INTEGER) AS TransactionDay, p.copies,
       coalesce(i.n, 0) AS identity_rows, i.DeviceType, i.id_02, coalesce(c.conflicts, []) AS conflicts
FROM (SELECT TransactionID, min(TransactionDT) AS t, count(*) AS copies FROM {payments} GROUP BY 1) p
LEFT JOIN (SELECT TransactionID, count(*) AS n, CASE WHEN min(DeviceType) = max(DeviceType) THEN min(DeviceType) END AS DeviceType,
                  CASE WHEN min(id_02) = max(id_02) THEN min(id_02) END AS id_02 FROM {identity} GROUP BY 1) i USING (TransactionID)
LEFT JOIN (SELECT TransactionID, list(name ORDER BY position) AS conflicts
           FROM (SELECT TransactionID, name FROM (
                   UNPIVOT (SELECT TransactionID, CAST(COLUMNS(* EXCLUDE (TransactionID)) AS VARCHAR) FROM {identity})
                   ON COLUMNS(* EXCLUDE (TransactionID)) INTO NAME name VALUE value)
                 GROUP BY ALL HAVING count(DISTINCT value) > 1)
           JOIN (SELECT column_name AS name, row_number() OVER () AS position FROM (DESCRIBE {identity})) USING (name)
           GROUP BY 1) c USING (TransactionID)"""


CURATE_PAYMENTS_SQL = " UNION ALL ".join(_source_sql(source, *tables) for source, tables in SOURCES.items())
