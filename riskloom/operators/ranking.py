"""Distributed running totals and exact order statistics.

A cumulative window over a whole table, or over one hot group, runs in a
single task. ``running_totals`` avoids that: it range-partitions the rows on
(group, order), sums each range partition, turns those block sums into
offsets with a small window over the blocks, and adds the offsets to a
running sum computed inside each range partition. Every task holds at most
one range partition, so a group that holds a third of all rows is still
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql_text import ident
from riskloom.operators.columnwise import BATCH, per_column
from riskloom.session import work_dir

BLOCK = "_block"
#: Share of the values on each side of a median that its bracket takes in, four times the sketch's error.
BRACKET = 0.002
#: Leading bits of a double that number its span: sign, exponent and 8 bits of the fraction, so a span is at most 0.4% wide.
SPAN_BITS = 20


def _range_partition(df: DataFrame, num_partitions: int | None, *cols: Column) -> DataFrame:
    """Range-partition on ``cols``; without a count, AQE sizes the partitions to the data.

    AQE only merges neighbouring ranges, so partition numbers stay in range
    order, which is all the block offsets rely on.
    """
    if num_partitions:
        return df.repartitionByRange(num_partitions, *cols)
    return df.repartitionByRange(*cols)


def running_totals(
    df: DataFrame,
    group_by: list[str],
    order_by: list[Column],
    weights: list[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``cum_<w>``: the sum of ``w`` over rows of the same group up to and including this row.

    Rows are ordered by ``order_by`` within each group; callers aggregate
    first so that order keys are unique within a group. The range-partitioned
    input is checkpointed so that block numbers stay fixed between the block
    sums and the rows they are added to.
    """
    work_dir(df.sparkSession)
    ranged = (
        _range_partition(df, num_partitions, *[F.col(g) for g in group_by], *order_by)
        .withColumn(BLOCK, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    blocks = ranged.groupBy(BLOCK, *group_by).agg(*[F.sum(w).alias(f"_block_{w}") for w in weights])
    before = Window.partitionBy(*group_by).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        BLOCK,
        *group_by,
        *[F.coalesce(F.sum(f"_block_{w}").over(before), F.lit(0)).alias(f"_offset_{w}") for w in weights],
    )
    within = Window.partitionBy(BLOCK, *group_by).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select(
        "*", *[F.sum(w).over(within).alias(f"_local_{w}") for w in weights]
    )
    joined = local.join(offsets, on=[BLOCK, *group_by], how="inner")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_offset_{w}") + F.col(f"_local_{w}")).alias(f"cum_{w}") for w in weights],
    )


def _number(column: str) -> str:
    """A numeric column as a double, with NaN as null."""
    return f"nanvl(CAST({ident(column)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def _literal(value: float) -> str:
    return f"CAST('{value!r}' AS DOUBLE)"


def value_counts(df: DataFrame, brackets: dict[int, tuple[str, float, float]], batch: int = BATCH, by: list[str] = ()) -> DataFrame:
    """(*by, column_index, value, n) of the values within each column's bracket, given as (column, low, high) by index."""
    parts, items = [], list(brackets.items())
    for first in range(0, len(items), batch):
        cells = ", ".join(
            f"CASE WHEN {_number(c)} BETWEEN {_literal(low)} AND {_literal(high)} "
            f"THEN named_struct('column_index', {i}, 'value', {_number(c)}) END" for i, (c, low, high) in items[first:first + batch])
        parts.append(df.selectExpr(*by, f"inline(array_compact(array({cells})))"))
    return reduce(DataFrame.union, parts).groupBy(*by, "column_index", "value").agg(F.count(F.lit(1)).alias("n"))


def span_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_index, span, n, low, high): number, smallest and largest of each column's values in each span that has any.

    Spans are numbered in the order of their values. Each batch of rows is
    counted by itself, so tasks hold one batch, and only counts are shuffled.
    """
    shift, largest = 64 - SPAN_BITS, np.iinfo(np.int64).max

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, column in enumerate(batch.columns):
                values = np.sort(column.drop_null().to_numpy() + 0.0)  # makes -0.0 the same as 0.0
                if not len(values):
                    continue
                bits = values.view(np.int64)
                span = (bits ^ ((bits >> 63) & largest)) >> shift
                first = np.flatnonzero(np.append(True, span[1:] != span[:-1]))
                after = np.append(first[1:], len(span))
                found.append((np.full(len(first), i, np.int32), span[first], after - first, values[first], values[after - 1]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)],
                                                 ["column_index", "span", "n", "low", "high"])

    numbers = df.selectExpr(*[f"{_number(c)} AS _{i}" for i, c in enumerate(columns)])
    return numbers.mapInArrow(count, "column_index int, span bigint, n bigint, low double, high double").groupBy(
        "column_index", "span").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))


def lower_medians(df: DataFrame, columns: list[str], num_partitions: int | None = None) -> DataFrame:
    """Exact lower median of each column: the smallest v with at least half of the values <= v.

    Nulls and NaN are skipped. Returns (column_index, column_name, median,
    values); a column without values has no row.

    All columns are counted by narrow spans of values in one pass, which tells
    the span of every median and the median's place in it. If a span holds one
    value only, that is the median. The values in the other spans are ranked
    by ``running_totals``, so any number of distinct values is fine.
    """
    schema = "column_index int, column_name string, median double, values bigint"
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], schema)
    column = Window.partitionBy("column_index")
    totals = span_counts(df, columns).withColumns({"upto": F.sum("n").over(column.orderBy("span")), "values": F.sum("n").over(column)})
    before = F.col("upto") - F.col("n")
    middle = totals.where((2 * F.col("upto") >= F.col("values")) & (2 * before < F.col("values")))
    found = middle.select("column_index", "low", "high", "values", before.alias("before")).collect()  # one row per column
    medians = spark.createDataFrame([(i, columns[i], a, n) for i, a, b, n, _ in found if a == b], schema)
    open_ = [r for r in found if r["low"] < r["high"]]
    if not open_:
        return medians
    brackets = {i: (columns[i], a, b) for i, a, b, *_ in open_}
    ranked = running_totals(value_counts(df, brackets), ["column_index"], [F.col("value")], ["n"], num_partitions)
    places = [(i, columns[i], n, (n + 1) // 2 - below) for i, _, _, n, below in open_]
    wanted = F.broadcast(spark.createDataFrame(places, "column_index int, column_name string, values bigint, place bigint"))  # one row per column
    picked = ranked.join(wanted, "column_index").where((F.col("cum_n") >= F.col("place")) & (F.col("cum_n") - F.col("n") < F.col("place")))
    return medians.unionByName(picked.select("column_index", "column_name", F.col("value").alias("median"), "values"))


def earlier_medians(df: DataFrame, columns: list[str], step: str, steps: int) -> dict[tuple[int, str], float]:
    """Exact lower medians over all rows before each step, by (step, column); ``step`` numbers the rows' steps from 0.

    Rows are counted once for their own step, however many later steps they
    enter: a median of several steps together lies between the smallest and
    the largest of their own medians, so one bracket for each column holds
    the medians of all steps. Values in it are ranked with a running total
    for every step, and those add up. A column without earlier values has no entry.
    """
    if not columns or steps < 2:
        return {}
    low, high = 0.5 - BRACKET, 0.5 + BRACKET
    ends: dict[int, list[float]] = {}
    sizes = [[0] * steps for _ in columns]
    sketched = per_column(df, columns, lambda i, f: {
        "ends": f"percentile_approx({_number(f.name)}, array({low}, {high}), {round(4 / BRACKET)})",
        "values": f"count({_number(f.name)})"}, 2 * BATCH, [step]).where("values > 0")
    for k, i, found, n in sketched.collect():  # one row per step and column
        ends.setdefault(i, []).extend(found)
        sizes[i][k] = n
    if not ends:
        return {}
    brackets = {i: (columns[i], min(found), max(found)) for i, found in ends.items()}
    below = [[0] * steps for _ in columns]
    held = sorted(brackets)
    counted = per_column(df, [columns[i] for i in held], lambda j, f: {
        "below": f"count_if({_number(f.name)} < {_literal(brackets[held[j]][1])})"}, 2 * BATCH, [step])
    for k, j, n in counted.collect():  # one row per step and column
        below[held[j]][k] = n
    places = []
    for i in held:
        values = [sum(sizes[i][:k]) for k in range(steps)]
        places.append((i, [(n + 1) // 2 - sum(below[i][:k]) if n else None for k, n in enumerate(values)]))

    weights = [f"_n{k}" for k in range(steps - 1)]
    by_value = value_counts(df, brackets, by=[step]).groupBy("column_index", "value").agg(
        *[F.sum(F.when(F.col(step) == k, F.col("n")).otherwise(0)).alias(w) for k, w in enumerate(weights)])
    ranked = running_totals(by_value, ["column_index"], [F.col("value")], weights)
    wanted = F.broadcast(df.sparkSession.createDataFrame(places, "column_index int, places array<bigint>"))  # one row per column
    total = lambda prefix, k: reduce(Column.__add__, [F.col(prefix + w) for w in weights[:k]])
    reached = F.array(*[F.when((total("cum_", k) >= F.col("places")[k]) & (total("cum_", k) - total("", k) < F.col("places")[k]), F.lit(k))
                        for k in range(1, steps)])
    picked = ranked.join(wanted, "column_index").select("column_index", "value", F.explode(F.array_compact(reached)).alias("k"))
    return {(r["k"], columns[r["column_index"]]): r["value"] + 0.0 for r in picked.collect()}  # one row per step and column


def positions(df: DataFrame, order_by: list[Column], out: str = "position") -> DataFrame:
    """Number rows 0, 1, ... in ``order_by`` order; rows tied on the order take consecutive numbers.

    The numbers are running totals with a per-row tie-breaker, so that even a
    heavily repeated order key is spread over many tasks.
    """
    tagged = df.withColumns({"_tie": F.monotonically_increasing_id(), "_one": F.lit(1)})
    numbered = running_totals(tagged, [], [*order_by, F.col("_tie")], ["_one"])
    return numbered.withColumn(out, (F.col("cum__one") - 1).cast("int")).drop("_tie", "_one", "cum__one")


def max_before(df: DataFrame, order_by: list[Column], column: str, out: str,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``column`` over all rows strictly earlier in ``order_by`` order.

    Same block scheme as ``running_totals``: the maximum of every earlier
    range partition comes from a small window over per-block maxima, and
    the maximum earlier inside the block from a window within the block.
    """
    work_dir(df.sparkSession)
    ranged = (
        _range_partition(df, num_partitions, *order_by)
        .withColumn(BLOCK, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    blocks = ranged.groupBy(BLOCK).agg(F.max(column).alias("_block_max"))
    earlier_blocks = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(BLOCK, F.max("_block_max").over(earlier_blocks).alias("_offset_max"))
    earlier_rows = Window.partitionBy(BLOCK).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_max", F.max(column).over(earlier_rows))
    joined = local.join(offsets, BLOCK, "inner")
    return joined.select(*df.columns, F.greatest("_offset_max", "_local_max").alias(out))
