"""Words as used by all operators here: maximal runs of characters other than ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """The words of a text, in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def word_count(text: Column) -> Column:
    """Number of words of a text, as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bound(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """An array with the last step's result, where each step gets the result before it, computed once.

    Exploding the array gives a column that the optimiser doesn't compute
    again for every use or filter, as it may do with a plain expression.
    """
    held = F.array(value)
    for step in steps:
        held = F.transform(held, step)
    return held
