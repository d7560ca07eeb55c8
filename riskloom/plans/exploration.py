"""Exploratory fraud reports over the labelled payments and their identities.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Every
grouping here is a partially aggregated shuffle, so a hot card or device
(one key holding a large share of rows) is combined map-side before it is
shuffled. The SQL constants state the same results for DuckDB, over views
named after the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.features import UNKNOWN
from riskloom.operators.joins import HAS_IDENTITY, KEY, join_identity
from riskloom.operators.ranking import max_before
from riskloom.sources.tables import IDENTITY, NEW_IDENTITY, NEW_PAYMENTS, PAYMENTS, read_table

LABEL = "isFraud"
TOP_CARDS = 20


def _rate(fraud: str, total: str):
    return F.when(F.col(total) > 0, F.col(fraud) / F.col(total))


def _labelled_join(spark: SparkSession, tables_dir: str, payment_columns: list[str],
                   identity_columns: list[str]) -> DataFrame:
    payments = read_table(spark, tables_dir, PAYMENTS).select(*payment_columns)
    identity = read_table(spark, tables_dir, IDENTITY).select(KEY, *identity_columns)
    return join_identity(payments, identity, flag=True)


def _identity_multiplicity(spark: SparkSession, tables_dir: str, by: list[str]) -> DataFrame:
    """Identity rows counted per key (and ``by``): the left join's row multiplier, without the rows."""
    identity = read_table(spark, tables_dir, IDENTITY).select(KEY, *by)
    return identity.groupBy(KEY, *by).agg(F.count(F.lit(1)).alias("_m"))


def _weighted_join(spark: SparkSession, tables_dir: str, payment_columns: list[str], by: list[str]) -> DataFrame:
    """Payments left-joined to identity counts; ``_w`` is how many joined rows each payment row stands for.

    Equal to counting the rows of the plain left join, but identity rows are
    pre-aggregated per key, so the join never multiplies payment rows.
    """
    payments = read_table(spark, tables_dir, PAYMENTS).select(*payment_columns)
    joined = payments.join(_identity_multiplicity(spark, tables_dir, by), KEY, "left")
    return joined.withColumns({"_w": F.coalesce(F.col("_m"), F.lit(1)), HAS_IDENTITY: F.col("_m").isNotNull()})


def fraud_rate_by_hour_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the fraud rate varies by hour of day and the high-amount flag."""
    joined = _weighted_join(spark, tables_dir, [KEY, LABEL, "TransactionDT", "TransactionAmt"], [])
    hour = F.floor((F.col("TransactionDT") / 3600) % 24).cast("int")
    high = F.when(F.col("TransactionAmt") > 500, 1).otherwise(0)
    grouped = joined.groupBy(hour.alias("TransactionHour"), high.alias("HighAmount")).agg(
        F.sum(F.when(F.col(LABEL) == 1, F.col("_w")).otherwise(0)).cast("bigint").alias("fraud"),
        F.sum("_w").cast("bigint").alias("total"),
    )
    return grouped.select(
        "TransactionHour", "HighAmount", "fraud",
        (F.col("total") - F.col("fraud")).alias("legitimate"), "total",
        _rate("fraud", "total").alias("fraud_rate"),
    )


FRAUD_RATE_BY_HOUR_AMOUNT_SQL = """
SELECT CAST(floor(fmod(p.TransactionDT / 3600.0, 24)) AS INTEGER) AS TransactionHour,
       CASE WHEN p.TransactionAmt > 500 THEN 1 ELSE 0 END AS HighAmount,
       count(*) FILTER (WHERE p.isFraud = 1) AS fraud,
       count(*) - count(*) FILTER (WHERE p.isFraud = 1) AS legitimate,
       count(*) AS total,
       (count(*) FILTER (WHERE p.isFraud = 1)) / count(*) AS fraud_rate
FROM payments p LEFT JOIN payment_identity i ON p.TransactionID = i.TransactionID
GROUP BY 1, 2
"""


def fraud_rate_by_product_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = read_table(spark, tables_dir, PAYMENTS).select("ProductCD", "card6", LABEL)
    grouped = payments.groupBy("ProductCD", F.coalesce("card6", F.lit(UNKNOWN)).alias("card6")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col(LABEL) == 1).alias("fraud")
    )
    # The window spans the (product, card type) groups only: a few dozen rows.
    all_rows = F.sum("total").over(Window.partitionBy())
    return grouped.select(
        "ProductCD", "card6", "total", "fraud",
        _rate("fraud", "total").alias("fraud_rate"),
        (F.col("total") / all_rows).alias("share"),
    )


FRAUD_RATE_BY_PRODUCT_CARD_SQL = """
SELECT ProductCD, coalesce(card6, 'Unknown') AS card6, count(*) AS total,
       count(*) FILTER (WHERE isFraud = 1) AS fraud,
       (count(*) FILTER (WHERE isFraud = 1)) / count(*) AS fraud_rate,
       count(*) / (SELECT count(*) FROM payments) AS share
FROM payments GROUP BY 1, 2
"""


def fraud_rate_by_email_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = read_table(spark, tables_dir, PAYMENTS).select("P_emaildomain", LABEL)
    domain = F.coalesce("P_emaildomain", F.lit(UNKNOWN))
    grouped = payments.groupBy(domain.alias("P_emaildomain")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col(LABEL) == 1).alias("fraud")
    )
    d = F.col("P_emaildomain")
    return grouped.select(
        "P_emaildomain", "total", "fraud", _rate("fraud", "total").alias("fraud_rate"),
        F.when(d.rlike("[0-9]"), 1).otherwise(0).alias("PEmailHasDigit"),
        F.when(d == UNKNOWN, 1).otherwise(0).alias("PEmailUnknown"),
    )


FRAUD_RATE_BY_EMAIL_DOMAIN_SQL = """
SELECT coalesce(P_emaildomain, 'Unknown') AS P_emaildomain, count(*) AS total,
       count(*) FILTER (WHERE isFraud = 1) AS fraud,
       (count(*) FILTER (WHERE isFraud = 1)) / count(*) AS fraud_rate,
       CASE WHEN regexp_matches(coalesce(P_emaildomain, 'Unknown'), '[0-9]') THEN 1 ELSE 0 END AS PEmailHasDigit,
       CASE WHEN coalesce(P_emaildomain, 'Unknown') = 'Unknown' THEN 1 ELSE 0 END AS PEmailUnknown
FROM payments GROUP BY 1
"""


def fraud_rate_by_device_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = _weighted_join(spark, tables_dir, [KEY, LABEL], ["DeviceType"])
    grouped = joined.groupBy(
        HAS_IDENTITY, F.coalesce("DeviceType", F.lit(UNKNOWN)).alias("DeviceType")
    ).agg(F.sum("_w").cast("bigint").alias("total"),
          F.sum(F.when(F.col(LABEL) == 1, F.col("_w")).otherwise(0)).cast("bigint").alias("fraud"))
    return grouped.select(HAS_IDENTITY, "DeviceType", "total", "fraud", _rate("fraud", "total").alias("fraud_rate"))


FRAUD_RATE_BY_DEVICE_TYPE_SQL = """
SELECT i.TransactionID IS NOT NULL AS has_identity, coalesce(i.DeviceType, 'Unknown') AS DeviceType,
       count(*) AS total, count(*) FILTER (WHERE p.isFraud = 1) AS fraud,
       (count(*) FILTER (WHERE p.isFraud = 1)) / count(*) AS fraud_rate
FROM payments p LEFT JOIN payment_identity i ON p.TransactionID = i.TransactionID
GROUP BY 1, 2
"""


def top_cards(spark: SparkSession, tables_dir: str, n: int = TOP_CARDS) -> DataFrame:
    """The n card codes with the most payments; a top-k report, so the limit is the feature.

    The grouped cards are cut to n by a distributed top-k (per-partition
    heaps, then a merge) before any single-partition step.
    """
    payments = read_table(spark, tables_dir, PAYMENTS).select("card1", LABEL, "TransactionAmt")
    total_rows = payments.count()
    grouped = payments.groupBy("card1").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL) == 1).alias("fraud"),
        F.sum("TransactionAmt").alias("total_amount"),
        F.max("TransactionAmt").alias("max_amount"),
    )
    top = grouped.orderBy(F.col("rows").desc(), F.col("card1").asc_nulls_last()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("card1").asc_nulls_last()))
    return top.select(
        rank.cast("int").alias("rank"), "card1", "rows", "fraud",
        _rate("fraud", "rows").alias("fraud_rate"),
        (F.col("rows") / F.lit(total_rows)).alias("share") if total_rows else F.lit(None).cast("double").alias("share"),
        "total_amount", "max_amount",
    )


TOP_CARDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, card1 ASC NULLS LAST) AS INTEGER) AS rank,
       card1, count(*) AS rows, count(*) FILTER (WHERE isFraud = 1) AS fraud,
       (count(*) FILTER (WHERE isFraud = 1)) / count(*) AS fraud_rate,
       count(*) / (SELECT count(*) FROM payments) AS share,
       sum(TransactionAmt) AS total_amount, max(TransactionAmt) AS max_amount
FROM payments GROUP BY card1
ORDER BY rows DESC, card1 ASC NULLS LAST LIMIT 20
"""


def join_identity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled payment with its identity attributes, if any."""
    joined = _labelled_join(spark, tables_dir, [KEY, LABEL, "TransactionAmt"], ["DeviceType", "id_02"])
    return joined.select(KEY, LABEL, "TransactionAmt", HAS_IDENTITY, "DeviceType", "id_02")


JOIN_IDENTITY_SQL = """
SELECT p.TransactionID, p.isFraud, p.TransactionAmt, i.TransactionID IS NOT NULL AS has_identity,
       i.DeviceType, i.id_02
FROM payments p LEFT JOIN payment_identity i ON p.TransactionID = i.TransactionID
"""


def _one_row(*frames: DataFrame) -> DataFrame:
    """Join one-row aggregates side by side on a constant key."""
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    return reduce(lambda a, b: a.join(b, "_one"), keyed).drop("_one")


def _coverage(payments: DataFrame, identity: DataFrame, dataset: str) -> DataFrame:
    keys = payments.select(KEY)
    per_key = identity.groupBy(KEY).agg(F.count(F.lit(1)).alias("m"))
    matched = keys.join(per_key, KEY, "left").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count("m").alias("with_identity"),
        F.coalesce(F.sum(F.coalesce("m", F.lit(1))), F.lit(0)).cast("bigint").alias("joined_rows"),
    )
    ident = per_key.agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("identity_rows"),
        F.count_if(F.col("m") > 1).alias("repeated_keys"),
    )
    orphans = per_key.join(keys, KEY, "left_anti").agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("orphan_rows")
    )
    return _one_row(matched, ident, orphans).select(
        F.lit(dataset).alias("dataset"), "payment_rows", "with_identity",
        _rate("with_identity", "payment_rows").alias("coverage"),
        "identity_rows", "repeated_keys", "orphan_rows", "joined_rows",
    )


def identity_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched payments, repeated identity keys and orphan identity rows for both table pairs."""
    labelled = _coverage(read_table(spark, tables_dir, PAYMENTS), read_table(spark, tables_dir, IDENTITY), "labelled")
    new = _coverage(read_table(spark, tables_dir, NEW_PAYMENTS), read_table(spark, tables_dir, NEW_IDENTITY), "new")
    return labelled.unionByName(new)


IDENTITY_COVERAGE_SQL = """
WITH pairs AS (
  SELECT 'labelled' AS dataset,
    (SELECT count(*) FROM payments) AS payment_rows,
    (SELECT count(*) FROM payments WHERE TransactionID IN (SELECT TransactionID FROM payment_identity)) AS with_identity,
    (SELECT count(*) FROM payment_identity) AS identity_rows,
    (SELECT count(*) FROM (SELECT TransactionID FROM payment_identity GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
    (SELECT count(*) FROM payment_identity WHERE TransactionID NOT IN (SELECT TransactionID FROM payments)) AS orphan_rows,
    (SELECT count(*) FROM payments p LEFT JOIN payment_identity i ON p.TransactionID = i.TransactionID) AS joined_rows
  UNION ALL
  SELECT 'new',
    (SELECT count(*) FROM new_payments),
    (SELECT count(*) FROM new_payments WHERE TransactionID IN (SELECT TransactionID FROM new_payment_identity)),
    (SELECT count(*) FROM new_payment_identity),
    (SELECT count(*) FROM (SELECT TransactionID FROM new_payment_identity GROUP BY 1 HAVING count(*) > 1)),
    (SELECT count(*) FROM new_payment_identity WHERE TransactionID NOT IN (SELECT TransactionID FROM new_payments)),
    (SELECT count(*) FROM new_payments p LEFT JOIN new_payment_identity i ON p.TransactionID = i.TransactionID)
)
SELECT dataset, payment_rows, with_identity,
       CASE WHEN payment_rows > 0 THEN with_identity / payment_rows END AS coverage,
       identity_rows, repeated_keys, orphan_rows, joined_rows
FROM pairs
"""


def fraud_rate_by_amount_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per amount decade (floor of log10 of the amount; null for amounts <= 0)."""
    payments = read_table(spark, tables_dir, PAYMENTS).select("TransactionAmt", LABEL)
    a = F.col("TransactionAmt")
    band = F.when(a > 0, F.floor(F.log10(a))).cast("int")
    grouped = payments.groupBy(band.alias("amount_band")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col(LABEL) == 1).alias("fraud"),
        F.min(a).alias("min_amount"), F.max(a).alias("max_amount"),
    )
    return grouped.select("amount_band", "total", "fraud", _rate("fraud", "total").alias("fraud_rate"),
                          "min_amount", "max_amount")


FRAUD_RATE_BY_AMOUNT_BAND_SQL = """
SELECT CASE WHEN TransactionAmt > 0 THEN CAST(floor(log10(TransactionAmt)) AS INTEGER) END AS amount_band,
       count(*) AS total, count(*) FILTER (WHERE isFraud = 1) AS fraud,
       (count(*) FILTER (WHERE isFraud = 1)) / count(*) AS fraud_rate,
       min(TransactionAmt) AS min_amount, max(TransactionAmt) AS max_amount
FROM payments GROUP BY 1
"""


def late_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: labelled payments, and those that are late (timed before some payment with a smaller key).

    Copies of a payment are collapsed first and counted back as weights; the
    latest earlier time comes from block-wise running maxima over key order.
    """
    payments = read_table(spark, tables_dir, PAYMENTS).select(KEY, "TransactionDT")
    distinct = payments.groupBy(KEY, "TransactionDT").agg(F.count(F.lit(1)).alias("_copies"))
    ordered = max_before(distinct, [F.col(KEY)], "TransactionDT", "_latest_before")
    day = (F.col("TransactionDT") / 86400).cast("int")
    late = F.col("TransactionDT") < F.col("_latest_before")
    grouped = ordered.groupBy(day.alias("TransactionDay")).agg(
        F.sum("_copies").cast("bigint").alias("payments"),
        F.coalesce(F.sum(F.when(late, F.col("_copies"))), F.lit(0)).cast("bigint").alias("late_payments"),
    )
    return grouped.withColumn("late_share", F.col("late_payments") / F.col("payments"))


LATE_PAYMENTS_SQL = """
WITH d AS (SELECT TransactionID, TransactionDT, count(*) AS copies FROM payments GROUP BY 1, 2),
     o AS (SELECT *, max(TransactionDT) OVER (ORDER BY TransactionID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM d)
SELECT CAST(trunc(TransactionDT / 86400.0) AS INTEGER) AS TransactionDay, CAST(sum(copies) AS BIGINT) AS payments,
       CAST(coalesce(sum(copies) FILTER (WHERE TransactionDT < latest), 0) AS BIGINT) AS late_payments,
       coalesce(sum(copies) FILTER (WHERE TransactionDT < latest), 0) / sum(copies) AS late_share
FROM o GROUP BY 1
"""


def fraud_rate_by_card_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate and share of payments per card network as written, so that case and space variants stay apart."""
    payments = read_table(spark, tables_dir, PAYMENTS).select("card4", LABEL)
    networks = payments.groupBy(F.coalesce("card4", F.lit(UNKNOWN)).alias("card4")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col(LABEL) == 1).alias("fraud"))
    everything = Window.partitionBy(F.lit(1))
    return networks.select(
        "card4", "total", "fraud", _rate("fraud", "total").alias("fraud_rate"),
        (F.col("total") / F.sum("total").over(everything)).alias("share"))


FRAUD_RATE_BY_CARD_NETWORK_SQL = """
SELECT coalesce(card4, 'Unknown') AS card4, count(*) AS total, count(*) FILTER (isFraud = 1) AS fraud,
       count(*) FILTER (isFraud = 1) / count(*) AS fraud_rate, count(*) / (SELECT count(*) FROM payments) AS share
FROM payments GROUP BY 1
"""
