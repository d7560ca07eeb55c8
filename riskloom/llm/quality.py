"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one measure of a text. The measures and the verdict are
built-in Spark expressions, so a scan, one projection and no shuffle decide
every document.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import WORD, bound, word_array

NO_SYMBOL = "[^#*$%&|<>]+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by are this at from "
    "der die und in den von das zu mit sich des für auf ist nicht im dem ein eine als "
    "de la le et les des en un du une que pour est par dans qui sur pas avec au "
    "el y los del se las por con su no una para es al lo"
).split()


class Rule(NamedTuple):
    """A measure and the range in which it is fine; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("mean_word_chars", 2.5, 10.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("letter_word_share", 0.8, None),
    Rule("stop_word_share", 0.03, None),
    Rule("repeated_line_share", None, 0.5),
)


def _repeated_places(hashes: Column) -> Column:
    """Places of the three-word windows whose words occur together at least twice, in order.

    Windows are sorted by hash, so equal ones are neighbours.
    """
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("at")))
    same = lambda a, w, i: F.coalesce(w["h"] == F.get(a, i)["h"], F.lit(False))
    repeated = bound(F.sort_array(windows), lambda a: F.filter(a, lambda w, i: same(a, w, i - 1) | same(a, w, i + 1)))
    return F.sort_array(F.transform(F.get(repeated, F.lit(0)), lambda w: w["at"]))


def _covered(places: Column) -> Column:
    """Words in windows that start at ``places``: three each, less those that an earlier one covers."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(places, start, lambda s, at: F.struct(
        (s["n"] + F.least(F.lit(3), at - s["last"])).alias("n"), at.alias("last")), lambda s: s["n"])


def measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of ``text``; null counts as an empty text.

    Counts are longs: n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words in three-word windows found at least twice). The
    shares and means of a text without words are 0.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = F.struct(
        word_array(whole).alias("words"), F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    count = lambda s: {
        "n_words": F.size(s["words"]),
        "word_chars": F.length(F.array_join(s["words"], "")),
        "n_symbols": F.length(F.regexp_replace(whole, NO_SYMBOL, "")),
        "n_dup_lines": F.size(s["lines"]) - F.size(F.array_distinct(s["lines"])),
        "n_repeat_words": _covered(_repeated_places(s["hashes"])),
        "stops": F.size(F.filter(s["words"], lambda w: F.lower(w).isin(STOP_WORDS))),
        "letters": F.size(F.filter(s["words"], lambda w: w.rlike(r"\p{L}"))),
        "lines": F.size(s["lines"]),
    }
    counts = bound(
        split, lambda s: F.struct(s["words"].alias("words"), s["lines"].alias("lines"), F.transform(s["words"], lambda w: F.xxhash64(w)).alias("hashes")),
        lambda s: F.struct(*[c.cast("long").alias(name) for name, c in count(s).items()]))
    share = lambda part, of: F.coalesce(F.try_divide(F.col(f"_counts.{part}"), F.col(f"_counts.{of}")), F.lit(0.0))
    return documents.withColumn("_counts", F.explode(counts)).withColumns({
        **{name: F.col(f"_counts.{name}") for name in COUNTS},
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "letter_word_share": share("letters", "n_words"),
        "stop_word_share": share("stops", "n_words"),
        "repeated_line_share": share("n_dup_lines", "lines"),
    }).drop("_counts")


def within(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rule table as one condition over the measures."""
    bounds = [F.col(r.measure) >= r.low for r in rules if r.low is not None]
    bounds += [F.col(r.measure) <= r.high for r in rules if r.high is not None]
    return reduce(Column.__and__, bounds, F.lit(True))


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
          min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every document.

    A text is rejected outright (``base_failed``) if it has fewer than
    ``min_words`` words or if over ``max_repeat_percent`` percent of them
    stand in repeated windows; the rule table decides the others. Null and
    empty texts are rejected. Repeated rows are judged alike, and columns
    named like a measure are replaced.
    """
    measured = measures(documents, text)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & within(rules))
