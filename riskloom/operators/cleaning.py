"""Renaming, sparse-column dropping, text filling and median imputation.

The fitted state these operators learn (dropped columns, medians) is a
handful of numbers per column, fetched as one aggregated row per fit.
Row data never passes through the Spark driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.features import UNKNOWN
from riskloom.functions.sql_text import ident, number_literal, string_literal
from riskloom.operators.ranking import lower_medians

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
SPARSE_THRESHOLD = 0.8
APPROX_MEDIAN_ERROR = 0.001


def numeric_columns(df: DataFrame) -> list[str]:
    """int, bigint, float and double columns in schema order; other types are ignored."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def is_missing(df: DataFrame, column: str) -> Column:
    """Null, or NaN for floating columns."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def normalized_names(columns: list[str]) -> list[str]:
    """Every '-' becomes '_'; fails when two new names are equal ignoring case."""
    renamed = [c.replace("-", "_") for c in columns]
    seen: dict[str, str] = {}
    for original, new in zip(columns, renamed):
        key = new.lower()
        if key in seen:
            raise ValueError(
                f"renaming columns would make {seen[key]!r} and {original!r} share the name {new!r}"
            )
        seen[key] = original
    return renamed


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns so that every '-' becomes '_'; values are untouched."""
    return df.toDF(*normalized_names(df.columns))


def null_counts(df: DataFrame) -> DataFrame:
    """(rows, position, column_name, null_count) per column from one aggregation, unpivoted JVM-side."""
    columns = df.columns
    counts = df.selectExpr("count(1) AS _rows", *[f"count({ident(c)}) AS _nn{i}" for i, c in enumerate(columns)])
    entries = ", ".join(
        f"named_struct('position', {i + 1}, 'column_name', {string_literal(c)}, 'null_count', _rows - _nn{i})"
        for i, c in enumerate(columns)
    )
    return counts.selectExpr("_rows AS rows", f"inline(array({entries}))")


def null_shares(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, null_count, null_share (SQL nulls only; NaN is a value)."""
    return null_counts(df).selectExpr(
        "position", "column_name", "null_count", "CASE WHEN rows > 0 THEN null_count / rows END AS null_share")


@dataclass
class SparseColumnReport:
    report: DataFrame
    dropped: list[str]


def find_sparse_columns(
    df: DataFrame, threshold: float = SPARSE_THRESHOLD, keep: list[str] | tuple[str, ...] = ()
) -> SparseColumnReport:
    """Columns whose null share is strictly above ``threshold``; ``keep`` columns are never dropped."""
    shares = null_shares(df)
    rows = [r.asDict() for r in shares.collect()]  # one row per column: bounded by the schema width
    dropped = [
        r["column_name"]
        for r in rows
        if r["null_share"] is not None and r["null_share"] > threshold and r["column_name"] not in keep
    ]
    spark = df.sparkSession
    report = spark.createDataFrame(
        [(r["position"], r["column_name"], r["null_count"], r["null_share"], r["column_name"] in dropped)
         for r in rows],
        "position int, column_name string, null_count bigint, null_share double, dropped boolean",
    )
    return SparseColumnReport(report=report, dropped=dropped)


def drop_sparse_columns(
    df: DataFrame, threshold: float = SPARSE_THRESHOLD, keep: list[str] | tuple[str, ...] = ()
) -> tuple[DataFrame, SparseColumnReport]:
    found = find_sparse_columns(df, threshold, keep)
    return df.drop(*found.dropped), found


def fill_categoricals(df: DataFrame, value: str = UNKNOWN) -> DataFrame:
    """Null becomes ``value`` in every string column; all other text is kept as is."""
    strings = string_columns(df)
    return df.fillna(value, subset=strings) if strings else df


def fill_defaults(df: DataFrame, nan_to_null: bool = False) -> DataFrame:
    """Numeric null (and NaN) become 0 of the column's type, other nulls 'Unknown'.

    With ``nan_to_null`` a NaN is output as null instead of 0, as the sample
    set does when it leaves NaN for display.
    """
    out = []
    for f in df.schema.fields:
        c, t = ident(f.name), f.dataType.simpleString()
        if isinstance(f.dataType, FLOAT_TYPES):
            if nan_to_null:
                expr = f"CASE WHEN isnan({c}) THEN CAST(NULL AS {t}) ELSE coalesce({c}, CAST(0 AS {t})) END"
            else:
                expr = f"coalesce(nanvl({c}, CAST(NULL AS {t})), CAST(0 AS {t}))"
        elif isinstance(f.dataType, NUMERIC_TYPES):
            expr = f"coalesce({c}, CAST(0 AS {t}))"
        elif isinstance(f.dataType, T.StringType):
            expr = f"coalesce({c}, {string_literal(UNKNOWN)})"
        else:
            expr = c
        out.append(f"{expr} AS {c}")
    return df.selectExpr(*out)


@dataclass
class Medians:
    """Train medians per numeric column, in schema order."""

    values: dict[str, float] = field(default_factory=dict)
    types: dict[str, T.DataType] = field(default_factory=dict)

    def fill(self, df: DataFrame) -> DataFrame:
        """Replace null and NaN by the median, keeping each column's type."""
        exprs = []
        for f in df.schema.fields:
            c, t = ident(f.name), f.dataType.simpleString()
            if f.name not in self.values:
                exprs.append(c)
                continue
            median = number_literal(self.values[f.name], t)
            if isinstance(f.dataType, FLOAT_TYPES):
                exprs.append(f"coalesce(nanvl({c}, CAST(NULL AS {t})), {median}) AS {c}")
            else:
                exprs.append(f"coalesce({c}, {median}) AS {c}")
        return df.selectExpr(*exprs)


def fit_medians(train: DataFrame, columns: list[str], exact: bool = True,
                relative_error: float = APPROX_MEDIAN_ERROR) -> Medians:
    """Fit medians on train rows only; a column with no value fails, naming it.

    ``exact`` gives the lower median from distributed ranks; otherwise a
    mergeable quantile sketch with the given relative rank error.
    """
    if not columns:
        return Medians()
    if exact:
        rows = lower_medians(train, columns).collect()  # one row per column
        found = {r["column_name"]: r["median"] for r in rows}
    else:
        accuracy = int(math.ceil(1.0 / relative_error))
        aggs = [
            F.percentile_approx(
                F.when(~F.isnan(F.col(f"`{c}`").cast("double")), F.col(f"`{c}`").cast("double")),
                0.5, accuracy,
            ).alias(f"_m{i}")
            for i, c in enumerate(columns)
        ]
        row = train.agg(*aggs).first()
        found = {c: row[f"_m{i}"] for i, c in enumerate(columns) if row[f"_m{i}"] is not None}
    empty = [c for c in columns if found.get(c) is None]
    if empty:
        raise ValueError(f"cannot fit a median: column(s) {', '.join(empty)} have no value in the train rows")
    types = {f.name: f.dataType for f in train.schema.fields if f.name in found}
    return Medians(values={c: float(found[c]) for c in columns}, types=types)


def missing_counts_by(df: DataFrame, columns: list[str], by: str) -> DataFrame:
    """Per value of ``by``: how many rows are null or NaN in each column (one pass)."""
    def missing(c: str) -> str:
        if isinstance(df.schema[c].dataType, FLOAT_TYPES):
            return f"({ident(c)} IS NULL OR isnan({ident(c)}))"
        return f"({ident(c)} IS NULL)"

    flags = df.selectExpr(ident(by), *[f"CAST({missing(c)} AS BIGINT) AS _f{i}" for i, c in enumerate(columns)])
    sums = flags.groupBy(by).agg({f"_f{i}": "sum" for i in range(len(columns))})
    return sums.selectExpr(ident(by), *[f"CAST(`sum(_f{i})` AS BIGINT) AS _f{i}" for i in range(len(columns))])
