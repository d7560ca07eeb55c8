"""How far the distribution of each column differs between two tables.

Every number is counted in one of a bounded number of bins, so that what is
shuffled depends on the columns and their text values, not on the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql_text import ident, string_literal
from riskloom.session import work_dir

QUANTILES = 400
ACCURACY = 2000
# Sketches of more groups than this in one aggregation would make Spark sort all values first.
SKETCHES = 100


def _columns(df: DataFrame, categorical: list[str], numeric: list[str], side: str) -> DataFrame:
    """The compared columns as text and doubles, with NaN as null; absent columns are null."""
    value = lambda c, t: f"CAST({ident(c) if c in df.columns else 'NULL'} AS {t})"
    return df.selectExpr(
        f"'{side}' AS side", *[f"{value(c, 'STRING')} AS {ident(c)}" for c in categorical],
        *[f"nanvl({value(c, 'DOUBLE')}, CAST(NULL AS DOUBLE)) AS {ident(c)}" for c in numeric])


def bin_edges(rows: DataFrame, numeric: list[str]) -> list[list[float]]:
    """Ascending splits per column, with about 1 / QUANTILES of each side's values between neighbours."""
    steps = [i / QUANTILES for i in range(QUANTILES + 1)]
    sketches = []
    for at in range(0, len(numeric), SKETCHES):
        cells = ", ".join(f"named_struct('i', {i}, 'v', {ident(c)})" for i, c in enumerate(numeric[at:at + SKETCHES], at))
        sketches.append(rows.selectExpr("side", f"inline(array({cells}))").where("v IS NOT NULL").groupBy("i").agg(*[
            F.percentile_approx(F.when(F.col("side") == side, F.col("v")), steps, ACCURACY).alias(side)
            for side in ("old", "new")]))
    found = {r.i: {*(r.old or []), *(r.new or [])} for r in reduce(DataFrame.unionAll, sketches).collect()}
    return [sorted({float("-inf"), 0.0, float("inf")} | found.get(i, set())) for i in range(len(numeric))]


def column_drift(old: DataFrame, new: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """(column_name, missing_old, missing_new, drift) for every named column.

    ``missing`` is the share of rows that are null or NaN, null for a table
    without rows. ``drift`` compares the other values: for text, half the sum
    of all differences between a value's shares; for numbers, the largest
    difference between the shares of values up to any point, within 0.004 of
    the exact one. It is null if either table has no values in the column.
    """
    rows = _columns(old, categorical, numeric, "old").unionAll(_columns(new, categorical, numeric, "new"))
    if numeric:
        bins = [f"_bin{i}" for i in range(len(numeric))]
        rows = Bucketizer(inputCols=numeric, outputCols=bins, splitsArray=bin_edges(rows, numeric), handleInvalid="keep").transform(rows)
    cells = [f"named_struct('column_name', {string_literal(c)}, 'bin', CAST(NULL AS INT), 'text', {ident(c)})" for c in categorical]
    cells += [f"named_struct('column_name', {string_literal(c)}, 'bin', CAST(IF({ident(c)} IS NULL, NULL, _bin{i}) AS INT), 'text', CAST(NULL AS STRING))"
              for i, c in enumerate(numeric)]
    work_dir(rows.sparkSession)
    # Used three times below, so the counts are kept instead of counting all cells again.
    counts = rows.selectExpr("side", f"inline(array({', '.join(cells)}))").groupBy("column_name", "bin", "text").agg(
        F.count_if(F.col("side") == "old").alias("old"), F.count_if(F.col("side") == "new").alias("new")).checkpoint()
    filled = F.col("bin").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy("column_name").agg(
        F.sum("old").alias("rows_old"), F.sum("new").alias("rows_new"),
        F.sum(F.when(filled, F.col("old"))).alias("n_old"), F.sum(F.when(filled, F.col("new"))).alias("n_new"))
    gaps = counts.where(filled).join(totals, "column_name").withColumn(
        "gap", F.try_divide("old", "n_old") - F.try_divide("new", "n_new"))
    of_text = gaps.where("text IS NOT NULL").groupBy("column_name").agg((F.sum(F.abs("gap")) / 2).alias("drift"))
    up_to = Window.partitionBy("column_name").orderBy("bin")  # no more rows than bins
    of_numbers = gaps.where("bin IS NOT NULL").withColumn("gap", F.sum("gap").over(up_to)).groupBy("column_name").agg(
        F.max(F.abs("gap")).alias("drift"))
    missing = lambda side: (1 - F.try_divide(F.coalesce(f"n_{side}", F.lit(0)), f"rows_{side}")).alias(f"missing_{side}")
    return totals.join(of_text.unionAll(of_numbers), "column_name", "left").select(
        "column_name", missing("old"), missing("new"), "drift")
