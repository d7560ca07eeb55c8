"""Aggregates of every column of a wide table, one result row for each column.

A single aggregation over hundreds of columns is too much code for one
generated method, and one row for every cell is too much data. Here a few
columns at a time are aggregated in a branch of their own, which scans only
those columns. The branches run side by side in one job.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns in a branch: few enough for compact generated code.
BATCH = 10


def per_column(df: DataFrame, columns: list[str], measures: Callable[[int, T.StructField], dict[str, str]], batch: int = BATCH,
               by: list[str] = ()) -> DataFrame:
    """(*by, column_index, *measures) for each of ``columns``, numbered from 0, in each group of ``by``.

    ``measures`` gives a column's aggregates as SQL by name; names and types
    are the same for all columns. ``df`` is read once for each branch, so it
    should come from storage.
    """
    branches = []
    for first in range(0, len(columns), batch):
        rows = []
        for i, name in enumerate(columns[first:first + batch], first):
            entries = ", ".join(f"'{measure}', {sql}" for measure, sql in measures(i, df.schema[name]).items())
            rows.append(f"named_struct('column_index', {i}, {entries})")
        branches.append(df.groupBy(*by).agg(F.expr(f"array({', '.join(rows)})").alias("_rows")).select(*by, F.inline("_rows")))
    return reduce(DataFrame.union, branches)
