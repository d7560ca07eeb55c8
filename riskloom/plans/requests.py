"""Jobs over the scoring requests table: records, defaults, validation, previews of features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import features as fx
from riskloom.operators.cleaning import fill_defaults
from riskloom.operators.ranking import max_before
from riskloom.session import OUTPUT, run_path
from riskloom.sources import requests as rq
from riskloom.sources.tables import NEW_PAYMENTS, REQUESTS, read_table

KEY = "TransactionID"
TEXT_FIELDS = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", "DeviceType"]


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REQUESTS)


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.read_records(_requests(spark, tables_dir))


def apply_request_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = rq.explode_requests(_requests(spark, tables_dir)).where(F.col("body_reason").isNull())
    return rq.apply_request_defaults(records)


def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and invalid records with reasons; the invalid ones are also written to a quarantine table."""
    requests = _requests(spark, tables_dir)
    rq.quarantine(requests, keep=["received_at", "source"]).write.mode("overwrite").parquet(
        run_path(spark, OUTPUT, "quarantine"))
    checked = rq.validate(rq.explode_requests(requests))
    return checked.select(rq.REQUEST_ID, rq.RECORD_INDEX, "valid", "reasons")


def feature_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The derived signals of each valid record, from the same feature definitions the model uses."""
    records = rq.valid_records(_requests(spark, tables_dir))
    filled = records.withColumns({c: F.coalesce(F.col(c), F.lit(fx.UNKNOWN)) for c in TEXT_FIELDS})
    feats = fx.feature_columns(filled.columns)
    return filled.select(
        rq.REQUEST_ID, rq.RECORD_INDEX,
        feats["TransactionHour"].alias("TransactionHour"),
        feats["TransactionDay"].alias("TransactionDay"),
        feats["IsWeekend"].alias("IsWeekend"),
        feats["HighAmount"].alias("HighAmount"),
        F.round(feats["AmtLog"], 3).alias("AmtLog"),
        F.round(feats["AmtToCard1Ratio"], 4).alias("AmtToCard1Ratio"),
        feats["EmailMatch"].alias("EmailMatch"),
        feats["PEmailHasDigit"].alias("PEmailHasDigit"),
        feats["PEmailUnknown"].alias("PEmailUnknown"),
        feats["CardTypeUnknown"].alias("CardTypeUnknown"),
        "DeviceType",
    )


REQUEST_FIELDS = ["TransactionAmt", "TransactionDT", "ProductCD", "card1", "card2", "card3",
                  "card4", "card5", "card6", "P_emaildomain", "R_emaildomain", "DeviceType"]


def override_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored payments as templates with the request's supplied fields laid over them.

    Records join templates on TransactionID, an equi-join on both large
    sides; exact template copies match twice.
    """
    templates = fill_defaults(read_table(spark, tables_dir, NEW_PAYMENTS))
    records = rq.valid_records(_requests(spark, tables_dir)).where(F.col(KEY).isNotNull())
    fields = F.col(rq.FIELDS)
    overrides = records.select(
        rq.REQUEST_ID, rq.RECORD_INDEX, KEY,
        *[F.when(F.map_contains_key(fields, n), F.col(n)).alias(f"_o_{n}") for n in REQUEST_FIELDS],
    )
    joined = overrides.join(templates, KEY)

    def merged(name: str):
        base = F.col(name) if name in templates.columns else F.lit(None)
        return F.coalesce(F.col(f"_o_{name}").cast(templates.schema[name].dataType) if name in templates.columns
                          else F.col(f"_o_{name}"), base)

    def email(name: str):
        v = merged(name)
        return F.when(F.trim(v) == "", F.lit(fx.UNKNOWN)).otherwise(v)

    return joined.select(
        rq.REQUEST_ID, rq.RECORD_INDEX, KEY,
        merged("TransactionAmt").cast("double").alias("TransactionAmt"),
        merged("TransactionDT").cast("bigint").alias("TransactionDT"),
        merged("ProductCD").alias("ProductCD"),
        F.coalesce(F.col("_o_card1"), F.col("card1").cast("double")).alias("card1"),
        merged("card4").alias("card4"),
        merged("card6").alias("card6"),
        email("P_emaildomain").alias("P_emaildomain"),
        email("R_emaildomain").alias("R_emaildomain"),
        F.col("C1").cast("double").alias("C1"),
    )


# DuckDB statements of the request jobs. A body parses when it is a JSON array of objects;
# integers must be integer text (DuckDB's cast would round '23.5').
REQUEST_RECORDS_SQL = """
WITH req AS (
  SELECT row_number() OVER () AS rid, request_id, source, body,
    CASE WHEN body IS NULL THEN 'body_null'
         WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'ARRAY'
              OR len(list_filter(CAST(json_extract(body, '$[*]') AS VARCHAR[]), lambda x: json_type(x) <> 'OBJECT')) > 0
           THEN 'body_unparsable'
         WHEN json_array_length(body) = 0 THEN 'body_empty' END AS problem
  FROM score_requests
),
rec AS (
  SELECT rid, request_id, CAST(i AS INTEGER) AS record_index, json_extract(body, '$[' || i || ']') AS r
  FROM (SELECT rid, request_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM req WHERE problem IS NULL)
),
f AS (
  SELECT rid, request_id, record_index, r,
    json_type(r, '$.TransactionAmt') AS a_type, json_extract_string(r, '$.TransactionAmt') AS a_text,
    json_type(r, '$.TransactionDT') AS d_type, json_extract_string(r, '$.TransactionDT') AS d_text
  FROM rec
),
v AS (
  SELECT rid, request_id, record_index, r, list_filter([
    CASE WHEN a_type = 'NULL' THEN 'amount_null' END,
    CASE WHEN a_type IS NOT NULL AND a_type <> 'NULL' AND TRY_CAST(a_text AS DOUBLE) IS NULL THEN 'amount_not_number' END,
    CASE WHEN TRY_CAST(a_text AS DOUBLE) <= 0 THEN 'amount_not_positive' END,
    CASE WHEN d_type = 'NULL' THEN 'time_null' END,
    CASE WHEN d_type IS NOT NULL AND d_type <> 'NULL' AND (NOT regexp_full_match(trim(d_text), '[+-]?[0-9]+')
              OR TRY_CAST(trim(d_text) AS BIGINT) IS NULL) THEN 'time_not_integer' END,
    CASE WHEN regexp_full_match(trim(d_text), '[+-]?[0-9]+') AND TRY_CAST(trim(d_text) AS BIGINT) < 0 THEN 'time_negative' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM f
)
"""

VALIDATE_TRANSACTIONS_SQL = REQUEST_RECORDS_SQL + """
SELECT request_id, record_index, len(reasons) = 0 AS valid, reasons FROM v
UNION ALL
SELECT request_id, CAST(NULL AS INTEGER), false, [problem] FROM req WHERE problem IS NOT NULL
"""

_INT_TEXT = "CASE WHEN regexp_full_match(trim({t}), '[+-]?[0-9]+') THEN TRY_CAST(trim({t}) AS BIGINT) END"


def _typed_sql(name: str, kind: str, default: str) -> str:
    text = f"json_extract_string(r, '$.{name}')"
    value = {"double": f"TRY_CAST({text} AS DOUBLE)", "bigint": _INT_TEXT.format(t=text), "string": text}[kind]
    return f"CASE WHEN json_type(r, '$.{name}') IS NULL THEN {default} ELSE {value} END AS {name}"


APPLY_REQUEST_DEFAULTS_SQL = REQUEST_RECORDS_SQL + "SELECT request_id, record_index, " + ", ".join([
    _typed_sql("TransactionID", "bigint", "CAST(NULL AS BIGINT)"),
    _typed_sql("TransactionAmt", "double", "50.0"),
    _typed_sql("TransactionDT", "bigint", "CAST(18403200 AS BIGINT)"),
    _typed_sql("ProductCD", "string", "'W'"),
    _typed_sql("card1", "double", "CAST(NULL AS DOUBLE)"),
    _typed_sql("card2", "double", "CAST(NULL AS DOUBLE)"),
    _typed_sql("card3", "double", "CAST(NULL AS DOUBLE)"),
    _typed_sql("card4", "string", "'Unknown'"),
    _typed_sql("card5", "double", "CAST(NULL AS DOUBLE)"),
    _typed_sql("card6", "string", "'Unknown'"),
    _typed_sql("P_emaildomain", "string", "'Unknown'"),
    _typed_sql("R_emaildomain", "string", "'Unknown'"),
    _typed_sql("DeviceType", "string", "'Unknown'"),
]) + " FROM rec"

_VALID_TYPED_SQL = ", ".join([
    _typed_sql("TransactionAmt", "double", "50.0"),
    _typed_sql("TransactionDT", "bigint", "CAST(18403200 AS BIGINT)"),
    _typed_sql("card1", "double", "CAST(NULL AS DOUBLE)"),
    _typed_sql("card6", "string", "'Unknown'"),
    _typed_sql("P_emaildomain", "string", "'Unknown'"),
    _typed_sql("R_emaildomain", "string", "'Unknown'"),
    _typed_sql("DeviceType", "string", "'Unknown'"),
])
FEATURE_BREAKDOWN_SQL = REQUEST_RECORDS_SQL + f"""
, typed AS (SELECT request_id, record_index, {_VALID_TYPED_SQL} FROM v WHERE len(reasons) = 0),
t AS (SELECT request_id, record_index, TransactionAmt AS amt, TransactionDT AS dt, card1,
             coalesce(card6, 'Unknown') AS card6, coalesce(P_emaildomain, 'Unknown') AS pe,
             coalesce(R_emaildomain, 'Unknown') AS re, coalesce(DeviceType, 'Unknown') AS DeviceType FROM typed)
SELECT request_id, record_index,
       CAST(trunc(fmod(dt / 3600.0, 24)) AS INTEGER) AS TransactionHour,
       CAST(trunc(dt / 86400.0) AS INTEGER) AS TransactionDay,
       CASE WHEN CAST(trunc(dt / 86400.0) AS INTEGER) % 7 >= 5 THEN 1 ELSE 0 END AS IsWeekend,
       CASE WHEN amt > 500 THEN 1 ELSE 0 END AS HighAmount,
       round(CASE WHEN amt > -1 THEN ln(1 + amt) END, 3) AS AmtLog,
       round(CASE WHEN card1 > 0 THEN amt / (card1 + 1) ELSE 0.0 END, 4) AS AmtToCard1Ratio,
       CASE WHEN pe = re THEN 1 ELSE 0 END AS EmailMatch,
       CASE WHEN regexp_matches(pe, '[0-9]') THEN 1 ELSE 0 END AS PEmailHasDigit,
       CASE WHEN pe = 'Unknown' THEN 1 ELSE 0 END AS PEmailUnknown,
       CASE WHEN card6 = 'Unknown' THEN 1 ELSE 0 END AS CardTypeUnknown,
       DeviceType
FROM t
"""


def delivery_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: delivered requests, distinct requests, repeated deliveries and late arrivals.

    A request is late when it was received before some request with a
    smaller request_id. Copies of a request are collapsed first; the
    earlier-arrival maximum comes from block-wise running maxima, so no
    single task orders the whole stream.
    """
    requests = _requests(spark, tables_dir).select(rq.REQUEST_ID, "received_at", "source")
    delivered = requests.groupBy("source").agg(F.count(F.lit(1)).alias("delivered"))
    distinct = requests.groupBy(rq.REQUEST_ID, "received_at", "source").agg(F.count(F.lit(1)).alias("_copies"))
    ordered = max_before(distinct, [F.col(rq.REQUEST_ID)], "received_at", "_latest_before")
    per_source = ordered.groupBy("source").agg(
        F.count(F.lit(1)).alias("distinct_requests"),
        F.count_if(F.col("received_at") < F.col("_latest_before")).alias("late_requests"),
    )
    joined = delivered.join(per_source, "source")
    return joined.select(
        "source", "delivered", "distinct_requests",
        (F.col("delivered") - F.col("distinct_requests")).alias("repeated_deliveries"), "late_requests",
    )


DELIVERY_QUALITY_SQL = """
WITH d AS (SELECT DISTINCT request_id, received_at, source FROM score_requests),
     o AS (SELECT *, max(received_at) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM d),
     s AS (SELECT source, count(*) AS distinct_requests, count(*) FILTER (WHERE received_at < latest_before) AS late_requests
           FROM o GROUP BY source),
     t AS (SELECT source, count(*) AS delivered FROM score_requests GROUP BY source)
SELECT t.source, t.delivered, s.distinct_requests, t.delivered - s.distinct_requests AS repeated_deliveries, s.late_requests
FROM t JOIN s USING (source)
"""
