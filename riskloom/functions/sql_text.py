"""Quoting helpers for wide projections written as SQL expression text.

Building hundreds of Column objects one call at a time costs a JVM round
trip per call; a wide projection written as expression strings and passed
to ``selectExpr`` in one call gives Catalyst the same plan for a fraction of
the driver time.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number_literal(value: float, sql_type: str) -> str:
    """An exact literal of the given numeric type (doubles via their shortest repr)."""
    if sql_type in ("int", "bigint", "smallint", "tinyint"):
        return f"CAST({int(value)} AS {sql_type})"
    return f"CAST({string_literal(repr(float(value)))} AS {sql_type})"
