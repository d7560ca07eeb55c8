"""Table profiling and label balance as DataFrames.

Each report is one aggregation pass (partial aggregates merge map-side), and
per-column results are unpivoted JVM-side with ``inline`` so nothing but the
final, schema-sized report is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.split import HOLDOUT, SPLIT, TRAIN
from riskloom.functions.sql_text import ident, string_literal
from riskloom.operators.columnwise import per_column
from riskloom.operators.cleaning import NUMERIC_TYPES, null_counts

LABEL = "isFraud"


def table_shape(df: DataFrame, dataset: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(dataset).alias("dataset"), "rows", F.lit(len(df.columns)).alias("n_columns")
    )


def schema_report(df: DataFrame) -> DataFrame:
    """Name, SQL type and declared nullability per column, in schema order."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def _kind(f: T.StructField) -> str:
    if isinstance(f.dataType, NUMERIC_TYPES):
        return "numeric"
    if isinstance(f.dataType, T.StringType):
        return "string"
    return "other"


def column_stats(df: DataFrame) -> DataFrame:
    """Per column: total rows, non-null count and summary statistics, as typed aggregates."""
    def measures(i: int, f: T.StructField) -> dict[str, str]:
        c, kind = ident(f.name), _kind(f)
        number = f"CAST({c} AS DOUBLE)" if kind == "numeric" else None
        of_number = lambda name: f"{name}({number})" if number else "CAST(NULL AS DOUBLE)"
        of_text = lambda name: f"{name}({c})" if kind == "string" else "CAST(NULL AS STRING)"
        return {
            "rows": "count(1)", "position": str(i + 1), "column_name": string_literal(f.name), "kind": f"'{kind}'", "count": f"count({c})",
            "mean": of_number("avg"), "stddev": of_number("stddev_samp"), "num_min": of_number("min"), "num_max": of_number("max"),
            "str_min": of_text("min"), "str_max": of_text("max"),
        }

    return per_column(df, df.columns, measures).drop("column_index")


def summary_stats(df: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of every numeric and string column.

    NaN is a value: it counts, ranks above every number, and makes mean and
    stddev NaN. Strings compare in code-point order.
    """
    stats = column_stats(df).where(F.col("kind") != "other")
    return stats.select("position", "column_name", "count", "mean", "stddev", "num_min", "num_max",
                        "str_min", "str_max")


def _row_hash(df: DataFrame) -> str:
    """64-bit hash of a whole row; equal rows (NaN equal to NaN, -0.0 to 0.0) hash equally."""
    parts = []
    for f in df.schema.fields:
        c = ident(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = f"CASE WHEN {c} = 0 THEN CAST(0 AS {f.dataType.simpleString()}) ELSE {c} END"
        parts.append(c)
    return f"xxhash64({', '.join(parts)})"


def duplicate_count(df: DataFrame, dataset: str) -> DataFrame:
    """rows, distinct whole rows (null equals null, NaN equals NaN) and their difference.

    Exact, without shuffling whole rows: rows are first grouped by a 64-bit
    row hash (one narrow shuffle). A row whose hash occurs once cannot equal
    another row, so only rows with a repeated hash, the copies plus rare
    collisions, are grouped by their full contents.
    """
    hashed = df.selectExpr("*", f"{_row_hash(df)} AS _h")
    per_hash = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
    singles = per_hash.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(F.col("_n") == 1).alias("single_rows"),
    )
    shared = hashed.join(per_hash.where(F.col("_n") > 1).select("_h"), "_h", "left_semi")
    groups = shared.groupBy("_h", *[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    repeated = groups.agg(F.count(F.lit(1)).alias("shared_distinct"))
    both = singles.withColumn("_one", F.lit(1)).join(repeated.withColumn("_one", F.lit(1)), "_one")
    return both.select(
        "rows", (F.col("single_rows") + F.col("shared_distinct")).alias("distinct_rows"),
    ).select(
        F.lit(dataset).alias("dataset"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicates"),
    )


def _missing_long(df: DataFrame) -> DataFrame:
    return null_counts(df).withColumnRenamed("null_count", "missing")


def missing_report(df: DataFrame) -> DataFrame:
    """Null count and percent (2 dp, half up) per column, highest percent first, ties by position.

    The ranking window spans one row per column, so its single partition is
    bounded by the schema width, not the data.
    """
    long = _missing_long(df)
    share = F.when(F.col("rows") > 0, F.col("missing") / F.col("rows"))
    rank = F.row_number().over(Window.orderBy(share.desc(), F.col("position")))
    return long.select(
        rank.cast("int").alias("rank"),
        "column_name",
        "missing",
        F.round(share * 100, 2).alias("percent"),
    )


def profile(df: DataFrame, dataset: str) -> DataFrame:
    """Shape, duplicate rows, missing counts and summary statistics per column, under a dataset name.

    Missing counts and statistics share one aggregation pass; duplicates
    take the hash-first pass of ``duplicate_count``.
    """
    stats = column_stats(df).withColumn("missing", F.col("rows") - F.col("count"))
    dup = duplicate_count(df, dataset).select(F.lit(1).alias("_one"), "duplicates")
    types = schema_report(df).select("position", "data_type")
    out = (stats.withColumn("_one", F.lit(1))
           .join(types, "position")
           .join(F.broadcast(dup), "_one", "left"))  # one-row side: a fixed, proven size
    pct = F.when(F.col("rows") > 0, F.round(F.col("missing") * 100 / F.col("rows"), 2))
    return out.select(
        F.lit(dataset).alias("dataset"),
        F.col("position").cast("int").alias("position"),
        "column_name", "data_type", "rows",
        F.lit(len(df.columns)).alias("n_columns"),
        F.col("duplicates").alias("duplicate_rows"),
        "missing", pct.alias("missing_pct"),
        F.col("count").alias("non_null"),
        "mean", "stddev", "num_min", "num_max", "str_min", "str_max",
    )


def class_balance(df: DataFrame, label: str = LABEL, split: str = SPLIT) -> DataFrame:
    """Fraud, legitimate, total and fraud rate for all rows and each split, in one pass.

    Any label other than 1 is legitimate. An empty dataset gives a null rate.
    """
    fraud = F.col(label) == 1
    in_train = F.col(split) == TRAIN
    in_holdout = F.col(split) == HOLDOUT

    def n(cond: Column | None = None) -> Column:
        return F.count_if(cond) if cond is not None else F.count(F.lit(1))

    agg = df.agg(
        n().alias("t_all"), n(fraud).alias("f_all"),
        n(in_train).alias("t_train"), n(in_train & fraud).alias("f_train"),
        n(in_holdout).alias("t_holdout"), n(in_holdout & fraud).alias("f_holdout"),
    )
    entries = F.array(*[
        F.struct(F.lit(name).alias("dataset"), F.col(f"f_{name}").alias("fraud"), F.col(f"t_{name}").alias("total"))
        for name in ("all", "train", "holdout")
    ])
    long = agg.select(F.inline(entries))
    return long.select(
        "dataset",
        F.col("fraud").cast("bigint").alias("fraud"),
        (F.col("total") - F.col("fraud")).cast("bigint").alias("legitimate"),
        F.col("total").cast("bigint").alias("total"),
        F.when(F.col("total") > 0, F.col("fraud") / F.col("total")).alias("fraud_rate"),
    )


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """N/(2*n_class) per class over the train rows; both 1.0 if a class is empty."""
    agg = train.agg(F.count(F.lit(1)).alias("N"), F.count_if(F.col(label) == 1).alias("fraud"))
    agg = agg.withColumn("legitimate", F.col("N") - F.col("fraud"))
    both = (F.col("fraud") > 0) & (F.col("legitimate") > 0)
    entries = F.array(
        F.struct(F.lit("fraud").alias("class"), F.col("fraud").alias("rows"),
                 F.when(both, F.col("N") / (2 * F.col("fraud"))).otherwise(F.lit(1.0)).alias("weight")),
        F.struct(F.lit("legitimate").alias("class"), F.col("legitimate").alias("rows"),
                 F.when(both, F.col("N") / (2 * F.col("legitimate"))).otherwise(F.lit(1.0)).alias("weight")),
    )
    return agg.select(F.inline(entries)).select(
        "class", F.col("rows").cast("bigint").alias("rows"), F.col("weight").cast("double").alias("weight")
    )


def fit_class_weights(train: DataFrame, label: str = LABEL) -> tuple[float, float]:
    """(fraud weight, legitimate weight) as numbers, from one aggregated row."""
    rows = {r["class"]: r["weight"] for r in class_weights(train, label).collect()}  # two rows
    return float(rows["fraud"]), float(rows["legitimate"])


def balanced_weights(rows: int, fraud: int) -> tuple[float, float]:
    """(fraud weight, legitimate weight) from counts, as ``class_weights`` gives them."""
    return (rows / (2 * fraud), rows / (2 * (rows - fraud))) if 0 < fraud < rows else (1.0, 1.0)


def weight_column(label: str, fraud_weight: float, legit_weight: float) -> Column:
    return F.when(F.col(label) == 1, F.lit(fraud_weight)).otherwise(F.lit(legit_weight))
