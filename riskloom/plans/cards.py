"""What a payment's card did before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import NEW_PAYMENTS, PAYMENTS, read_table

KEY = "TransactionID"
DAY = 86400
SUMS = ("n", "valued", "amount", "n_24h", "amount_24h")


def history(payments: DataFrame) -> DataFrame:
    """Per (card1, at), where ``at`` is a second with payments: running sums over all earlier seconds of the card.

    A payment enters the 24-hour sums at its second and leaves them a day
    later, so they are running sums too. Those are taken within each day of a card
    and over the days before it: no task needs more than the seconds of a
    day or the days of a card, however many payments a card has.
    """
    seconds = payments.groupBy("card1", "at").agg(
        F.count(F.lit(1)).alias("n"), F.count("amount").alias("valued"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    enter = seconds.select("card1", "at", "n", "valued", "amount", F.col("n").alias("n_24h"), F.col("amount").alias("amount_24h"),
                           F.col("at").alias("last"))
    none = F.lit(0).cast("long")
    leave = seconds.select("card1", (F.col("at") + DAY).alias("at"), none.alias("n"), none.alias("valued"), F.lit(0.0).alias("amount"),
                           (-F.col("n")).alias("n_24h"), (-F.col("amount")).alias("amount_24h"), F.lit(None).cast("long").alias("last"))
    steps = enter.unionByName(leave).groupBy("card1", "at").agg(*[F.sum(c).alias(c) for c in SUMS], F.max("last").alias("last"))
    steps = steps.withColumn("day", F.floor(F.col("at") / DAY))
    days = steps.groupBy("card1", "day").agg(*[F.sum(c).alias(c) for c in SUMS], F.max("last").alias("last"))

    def before(rows: Window, prefix: str) -> list:
        return [*[F.coalesce(F.sum(c).over(rows), F.lit(0)).alias(prefix + c) for c in SUMS], F.max("last").over(rows).alias(prefix + "last")]

    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("card1", "day", *before(earlier("card1", "day"), "_day_"))
    within = steps.select("card1", "day", "at", F.col("last").alias("_own"), *before(earlier("card1", "day", "at"), "_"))
    return within.where("_own IS NOT NULL").join(offsets, ["card1", "day"]).select(
        "card1", "at", *[(F.col(f"_{c}") + F.col(f"_day_{c}")).alias(c) for c in SUMS],
        F.coalesce("_last", "_day_last").alias("last"))


def card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment, labelled or new, with its card's earlier payments: number, mean amount, last 24 hours, time since the last.

    Repeated rows of a payment count once. Payments of the same second don't
    count for each other. NaN amounts are left out of sums and means.
    """
    def read(table: str) -> DataFrame:
        rows = read_table(spark, tables_dir, table).select(
            F.lit(table).alias("source"), KEY, "card1", F.col("TransactionDT").cast("long").alias("at"),
            F.nanvl(F.col("TransactionAmt").cast("double"), F.lit(None).cast("double")).alias("amount"))
        return rows.dropDuplicates([KEY])

    payments = read(PAYMENTS).unionByName(read(NEW_PAYMENTS))
    some = F.col("n_24h") > 0
    return payments.select("source", KEY, "card1", "at").join(history(payments), ["card1", "at"]).select(
        "source", KEY, F.col("n").alias("earlier_payments"), F.try_divide("amount", "valued").alias("mean_earlier_amount"),
        F.col("n_24h").alias("payments_24h"), F.when(some, F.col("amount_24h")).otherwise(0.0).alias("amount_24h"),
        (F.col("at") - F.col("last")).alias("seconds_since_last"))


CARD_HISTORY_SQL = """
WITH p AS (
  SELECT DISTINCT 'payments' AS source, TransactionID, card1, TransactionDT AS t, TransactionAmt AS a FROM payments
  UNION ALL
  SELECT DISTINCT 'new_payments', TransactionID, card1, TransactionDT, TransactionAmt FROM new_payments),
v AS (SELECT * REPLACE (CASE WHEN NOT isnan(a) THEN a END AS a) FROM p)
SELECT source, TransactionID, count(*) OVER earlier AS earlier_payments, avg(a) OVER earlier AS mean_earlier_amount,
       count(*) OVER last_day AS payments_24h, coalesce(sum(a) OVER last_day, 0) AS amount_24h,
       t - max(t) OVER earlier AS seconds_since_last
FROM v
WINDOW earlier AS (PARTITION BY card1 ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       last_day AS (PARTITION BY card1 ORDER BY t RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
"""
