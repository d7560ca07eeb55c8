"""Jobs over uploaded CSV files: typed cells and row IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import uploads as up
from riskloom.sources.tables import UPLOADS, read_table


def read_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return up.read_csv_cells(read_table(spark, tables_dir, UPLOADS))


def ensure_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = up.with_row_ids(up.data_lines(read_table(spark, tables_dir, UPLOADS)))
    return lines.select(up.UPLOAD_ID, up.LINE_NO, up.KEY, "generated")


# DuckDB statements of the upload jobs. Each field is matched after a leading comma:
# a double-quoted field ("" inside is one quote) or a run of non-commas.
_FIELDS = "regexp_extract_all(',' || {line}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"
_UNQUOTE = ("CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
            "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END")
UPLOAD_CELLS_SQL = f"""
WITH hdr AS (
  SELECT upload_id, list_transform({_FIELDS.format(line='line')}, lambda f: replace({_UNQUOTE}, '-', '_')) AS names
  FROM upload_lines WHERE line_no = 0
),
data AS (
  SELECT l.upload_id, l.line_no, l.line, h.names,
         list_transform({_FIELDS.format(line='l.line')}, lambda f: nullif({_UNQUOTE}, '')) AS cells
  FROM upload_lines l JOIN hdr h ON l.upload_id = h.upload_id
  WHERE l.line_no > 0 AND length(l.line) > 0
),
cells AS (
  SELECT upload_id, line_no, CAST(p AS INTEGER) AS position, names[p] AS column_name, cells[p] AS value
  FROM (SELECT *, unnest(range(1, len(names) + 1)) AS p FROM data)
)
"""

READ_CSV_SQL = UPLOAD_CELLS_SQL + r"""
, types AS (
  SELECT upload_id, position,
    CASE WHEN count(value) = 0 THEN 'string'
         WHEN bool_and(value IS NULL OR (regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL)) THEN 'int'
         WHEN bool_and(value IS NULL OR (regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)) THEN 'bigint'
         WHEN bool_and(value IS NULL OR regexp_full_match(value, '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)')) THEN 'double'
         ELSE 'string' END AS inferred_type
  FROM cells GROUP BY upload_id, position
)
SELECT c.upload_id, c.line_no, c.position, c.column_name, c.value, t.inferred_type
FROM cells c JOIN types t ON c.upload_id = t.upload_id AND c.position = t.position
"""

ENSURE_ROW_ID_SQL = UPLOAD_CELLS_SQL + """
SELECT upload_id, line_no,
  CASE WHEN list_contains(names, 'TransactionID') THEN
         CASE WHEN regexp_full_match(trim(cells[list_position(names, 'TransactionID')]), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(cells[list_position(names, 'TransactionID')]) AS BIGINT) END
       ELSE 1000000 + row_number() OVER (PARTITION BY upload_id ORDER BY line_no) - 1 END AS TransactionID,
  NOT list_contains(names, 'TransactionID') AS generated
FROM data
"""
