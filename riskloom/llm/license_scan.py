"""Find licences anywhere in texts by the Dice coefficient of word bigrams.

Every template is compared with stretches of a text's words, so neither line
ends nor the prose around a licence matter. The stretch most like a template
starts and ends with a run of the template's bigrams, as a further shared
bigram never lowers the coefficient and a foreign one never raises it. Two
sets of a and b bigrams reach at most 2 min(a, b) / (a + b), which bounds the
length of a stretch and the number of bigrams that it must share.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import string_literal
from riskloom.llm.licenses import TEMPLATES
from riskloom.llm.words import bound

SIMILARITY = 0.8
#: A longer template outweighs a shorter one in the same place by what its similarity has above this.
_WEIGHED_FROM = 0.6
_PIECE = r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"
_NOT_WORD = r"[^\p{L}\p{N}]+"
_KNOWN = "array<struct<place: int, license: string, need: int, longest: int, grams: array<string>>>"


def _template_bigrams(text: str) -> list[str]:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _needed(size: int, similarity: float) -> int:
    """How many of a template's bigrams any stretch similar enough has."""
    return max(1, math.ceil(size * similarity / (2 - similarity) - 1e-9))


def _signs(grams: Sequence[str], need: int) -> set[str]:
    """Long words and bigrams of a template; a text that has none of them has too few of its bigrams."""
    left, signs = set(grams), set()
    while len(left) >= need:
        touched = Counter(w for g in left for w in set(g.split()) if len(w) > 5)
        sign = max(touched, key=lambda w: (touched[w] * (len(w) - 3), w)) if touched else max(left, key=lambda g: (len(g), g))
        signs.add(sign)
        left = {g for g in left if g != sign and sign not in g.split()}
    return signs


def _any_sign(signs: set[str]) -> str:
    """Pattern for a sign at the start of a word in lower-case text, by first letters, so that most words fail at once."""
    firsts = {s[0]: sorted(x[1:].replace(" ", _NOT_WORD) for x in signs if x[0] == s[0]) for s in sorted(signs)}
    return "(?<![a-z0-9])(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in firsts.items()) + ")"


def _stretches(grams: Column, hits: Column, template: Column, similarity: float) -> Column:
    """For every run of the template's bigrams, the most similar stretch that starts with it, if similar enough."""
    def search(own: Column) -> Column:
        def from_run(x: Column, i: Column) -> Column:
            reach = F.filter(F.slice(own, i + 1, template["longest"]), lambda y: y["at"] < x["at"] + template["longest"])
            ends = lambda r: F.filter(r, lambda y, k: (k + 1 >= template["need"]) & (
                (k + 1 == F.size(r)) | (F.get(r, k + 1)["at"] > y["at"] + 1)))

            def compare(y: Column) -> Column:
                stretch = F.slice(grams, x["at"] + 1, y["at"] - x["at"] + 1)
                dice = 2.0 * F.size(F.array_intersect(stretch, template["grams"])) / (
                    F.size(F.array_distinct(stretch)) + F.size(template["grams"]))
                return F.struct(dice.alias("similarity"), (-y["at"]).alias("end"))

            best = F.array_max(F.flatten(bound(reach, ends, lambda e: F.transform(e, compare))))
            return F.struct(
                x["at"].alias("first"), (-best["end"]).alias("last"), best["similarity"].alias("similarity"),
                ((best["similarity"] - _WEIGHED_FROM) * F.size(template["grams"])).alias("weight"),
                (-template["place"]).alias("place"), template["license"].alias("license"))

        # Most runs are chance: too few of the template's bigrams follow within its length.
        starts = F.filter(F.transform(own, lambda x, i: F.struct(x["at"].alias("at"), i.alias("i"))), lambda x: (
            (x["i"] == 0) | (F.get(own, x["i"] - 1)["at"] < x["at"] - 1)) & (
            F.get(own, x["i"] + template["need"] - 1)["at"] < x["at"] + template["longest"]))
        return F.filter(F.transform(starts, lambda x: from_run(x, x["i"])), lambda s: s["similarity"] >= similarity)

    return F.flatten(bound(F.filter(hits, lambda x: F.array_contains(template["grams"], x["gram"])), search))


def _apart(found: Column) -> Column:
    """Stretches that don't overlap: those of most weight first, equal ones by similarity and the templates' order."""
    none = F.filter(found, lambda x: F.lit(False))

    def heaviest(group: Column) -> Column:
        order = F.array_sort(F.transform(group, lambda x: F.struct(
            (-x["weight"]).alias("w"), (-x["similarity"]).alias("s"), (-x["place"]).alias("p"), x.alias("x"))))
        return F.aggregate(order, none, lambda kept, o: F.when(
            F.exists(kept, lambda y: (y["first"] <= o["x"]["last"]) & (o["x"]["first"] <= y["last"])), kept,
        ).otherwise(F.concat(kept, F.array(o["x"]))))

    def take(state: Column, x: Column) -> Column:
        # Only stretches chained by overlaps are compared, so that a notice repeated many times costs little.
        return F.when(x["first"] > state["end"], F.struct(
            F.concat(state["kept"], heaviest(state["group"])).alias("kept"), F.array(x).alias("group"), x["last"].alias("end"),
        )).otherwise(F.struct(
            state["kept"].alias("kept"), F.concat(state["group"], F.array(x)).alias("group"),
            F.greatest(state["end"], x["last"]).alias("end")))

    start = F.struct(none.alias("kept"), none.alias("group"), F.lit(-1).alias("end"))
    return F.aggregate(F.array_sort(found), start, take, lambda s: F.concat(s["kept"], heaviest(s["group"])))


def scan(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
         templates: Sequence[tuple[str, str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """(id, license, similarity, block): every stretch of a text that is a licence, and the licence it is most like.

    ``block`` is the stretch as written; equal ones of a document count once.
    Where templates overlap, a longer one wins unless it fits clearly worse,
    and of equals the one listed first. Null and empty texts have no rows,
    repeated rows are scanned each by itself.
    """
    known, signs = [], set()
    for place, (name, template) in enumerate(templates):
        grams = _template_bigrams(template)
        if grams:
            own = list(dict.fromkeys(grams))
            need = _needed(len(own), similarity)
            longest = math.floor(len(grams) * (2 - similarity) / similarity + 1e-9)
            known.append({"place": place, "license": name, "need": need, "longest": longest, "grams": own})
            signs |= _signs(own, need)
    if not known:
        raise ValueError("no template has two words")
    every = ", ".join(sorted({string_literal(g) for t in known for g in t["grams"]}))
    table = F.from_json(F.lit(json.dumps(known)), _KNOWN)

    likely = documents.where(F.lower(text).rlike(_any_sign(signs))).select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    # The one letter whose lower case has a character more, which isn't a letter, would shift the places of words.
    lower = F.lower(F.translate("text", "\u0130", "I"))
    words = lambda t: F.array_remove(F.split(F.regexp_replace(t, _NOT_WORD, " "), " "), "")
    pairs = lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), lambda a, i: F.concat_ws(" ", a, F.get(w, i + 1)))
    grams = likely.select("id", "text", F.explode(bound(lower, words, pairs)).alias("grams"))
    # As text, since a call for each of the many bigrams takes seconds.
    hits = grams.select("*", F.expr(
        f"explode(array(filter(transform(grams, (g, i) -> struct(i AS at, g AS gram)), x -> x.gram IN ({every}))))").alias("hits"))
    shared = lambda t: F.size(F.array_intersect(F.col("hits.gram"), t["grams"])) >= t["need"]
    found = hits.select("id", "text", F.explode(F.array(F.flatten(F.transform(
        F.filter(table, shared), lambda t: _stretches(F.col("grams"), F.col("hits"), t, similarity))))).alias("found"))
    licensed = found.where(F.size("found") > 0).select(
        "id", F.explode(F.array(F.regexp_extract_all("text", F.lit(_PIECE), F.lit(0)))).alias("pieces"), "found")
    as_written = lambda x: F.struct(x["license"].alias("license"), x["similarity"].alias("similarity"), F.regexp_replace(
        F.array_join(F.slice("pieces", x["first"] + 1, x["last"] - x["first"] + 2), ""), r"\s+$", "").alias("block"))
    best = licensed.select("id", F.explode(F.array_distinct(F.transform(_apart(F.col("found")), as_written))).alias("best"))
    return best.select("id", "best.license", "best.similarity", "best.block")
