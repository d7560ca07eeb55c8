"""Mix sources to target weights by pivotal dependent rounding of copy counts.

A source's target over its size is the number of copies that each of its
documents should get on average. Its whole part is given to all; the fraction
is a document's chance of one copy more. Two documents at a time move words
between them, at random but so that both keep their chances, until one of them
has none of its extra copy or all of it. The other one meets the next document.
Small groups do this in parallel, and the one document that each leaves open
meets those of other groups, level by level, until one is left for each source.

It is settled together with a few documents held back for this: the source's
largest ones and a random handful. From the largest to the smallest, each gets
its share of the words still due, rounded at random unless the smaller ones
couldn't make up for it. What one of them gains or loses is shared by all that
follow. So a source's words end within about one small document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.words import word_count
from riskloom.llm.work import written

#: Documents in a group on average.
GROUP = 64
#: Held back until the end: documents with over 1 / LARGE of their source's words, and about KEPT others.
LARGE = 128
KEPT = 64
#: What all documents of a source share, and what each has of its own.
SOURCE = ("source", "source_size", "target", "units", "whole")
OWN = ("id", "size", "rows", "words")


def source_targets(sizes: DataFrame, max_copies: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, units, target) from rows of (source, size, rows).

    Sources in code-point order, null last, take the weights in turn and
    share the sum of all sizes. A target stops at ``max_copies`` times its
    source's size; the excess goes to the others by weight until none is
    above. That is the level at which filling the sources in the order of
    their room per weight uses up the sum. The table has one row per source.
    """
    sums = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count(F.lit(1)).alias("units"))
    ranked = sums.withColumn("_i", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = ranked.withColumns({
        "_w": F.get(F.array(*map(F.lit, weights)), F.col("_i") % len(weights)).cast("double"),
        "_room": F.col("source_size") * float(max_copies),
    }).withColumn("_full", F.col("_room") / F.col("_w"))
    order = Window.orderBy("_full", "_i")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = lambda c: F.sum(c).over(whole)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    # The level if all sources before this one are full; it holds from the first source that it doesn't fill.
    levels = weighted.withColumn(
        "_level", (total("source_size") - earlier("_room")) / (total("_w") - earlier("_w")))
    holds = F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_i", "_level"))
    return levels.withColumn("_at", F.min(holds).over(whole)).select(
        "source", "source_size", "units", F.least("_room", F.col("_at._level") * F.col("_w")).alias("target"))


def _draw(*parts: Column) -> Column:
    """A uniform number in [0, 1) that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def _pair(units: DataFrame) -> DataFrame:
    """Pair the documents of every group one after the other; all but one get their ``extra`` copy or none."""
    def meet(state: Column, unit: Column) -> Column:
        open_ = state["open"]
        # The open document can gain until it is full or the other one empty, and lose until the reverse.
        gain = F.least(open_["words"] - open_["mass"], unit["mass"])
        loss = F.least(open_["mass"], unit["words"] - unit["mass"])
        gains = unit["u"] * (gain + loss) < loss
        settled = (gains & (open_["words"] - open_["mass"] <= unit["mass"])) | (~gains & (open_["mass"] <= unit["words"] - unit["mass"]))
        moved = F.when(gains, gain).otherwise(-loss)
        left = F.when(settled, unit["mass"] - moved).otherwise(open_["mass"] + moved)
        done, stays = (F.when(c, open_["unit"]).otherwise(unit["unit"]) for c in (settled, ~settled))
        return F.struct(
            F.struct(F.when(settled, unit["words"]).otherwise(open_["words"]).alias("words"), left.alias("mass"), stays.alias("unit")).alias("open"),
            # A settled open document is full if it gained, a settled newcomer if it didn't.
            F.concat(state["done"], F.array(F.struct(done.alias("unit"), (gains == settled).cast("long").alias("extra")))).alias("done"))

    unit = F.struct(*OWN)
    groups = units.groupBy(*SOURCE, "group").agg(F.sort_array(F.collect_list(
        F.struct("turn", "u", "mass", F.col("words").cast("double").alias("words"), unit.alias("unit")))).alias("members"))
    first = F.get("members", F.lit(0))
    start = F.struct(
        F.struct(first["words"].alias("words"), first["mass"].alias("mass"), first["unit"].alias("unit")).alias("open"),
        F.filter(F.array(F.struct(first["unit"].alias("unit"), F.lit(0).cast("long").alias("extra"))), lambda _: F.lit(False)).alias("done"))
    paired = groups.select(*SOURCE, F.aggregate(F.slice("members", F.lit(2), F.size("members") - 1), start, meet).alias("state"))
    open_ = F.struct(F.col("state.open.unit").alias("unit"), F.lit(None).cast("long").alias("extra"))
    rows = paired.select(*SOURCE, F.col("state.open.mass").alias("mass"), F.explode(F.concat("state.done", F.array(open_))).alias("row"))
    return rows.select(*SOURCE, "row.unit.*", "row.extra", F.when(F.col("row.extra").isNull(), F.col("mass")).alias("mass"))


def _close(units: DataFrame, max_copies: int) -> DataFrame:
    """Give every source's last documents the copies that bring its words nearest to what is still due."""
    def settle(state: Column, unit: Column) -> Column:
        words, due = unit["words"], state["due"]
        rest = state["words"] - words
        share = due / state["words"]
        drawn = F.floor(share) + (unit["u"] < share - F.floor(share)).cast("long")
        # The smaller documents must be able to make up for this one.
        least, most = F.ceil((due - max_copies * rest) / words), F.floor(due / words)
        wanted = F.when(least <= most, F.greatest(least, F.least(most, drawn))).otherwise(F.round(due / words).cast("long"))
        copies = F.greatest(F.lit(0), F.least(F.lit(max_copies), wanted)).cast("long")
        return F.struct(
            (due - copies * words).alias("due"), rest.alias("words"), F.concat(state["copies"], F.array(copies)).alias("copies"))

    sources = units.groupBy(*SOURCE).agg(
        F.sum(F.col("whole") * F.col("words") + F.col("mass")).alias("due"), F.sum("words").cast("double").alias("words"),
        F.sort_array(F.collect_list(F.struct("words", "turn", "u", "id", "size", "rows")), asc=False).alias("members"))
    start = F.expr("named_struct('due', due, 'words', words, 'copies', cast(array() as array<bigint>))")
    closed = sources.withColumn("state", F.aggregate("members", start, settle))
    rows = closed.select(*SOURCE, "state.copies", F.posexplode("members").alias("k", "unit"))
    return rows.select(*SOURCE, *[f"unit.{c}" for c in OWN], (F.get("copies", F.col("k")) - F.col("whole")).alias("extra"))


def copies(documents: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source",
           seed: int = 7, max_copies: int = 3) -> DataFrame:
    """(id, source, size, source_size, target, copies) for every document.

    ``size`` is the number of words. Null and empty texts have size 0 and get
    the whole part of their source's copies. Rows that agree in id, source
    and size are settled as one and share their copies. Draws depend on ids
    and ``seed`` alone, so reruns agree. A null source is a source of its own.
    """
    sizes = documents.select(
        F.col(id_column).alias("id"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"))
    units = written(sizes.groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "units")
    targets = written(source_targets(units, max_copies), "targets")
    each = F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")), F.lit(0.0))
    joined = units.join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).drop("_source").withColumn("whole", F.floor(each + 1e-9)).withColumn("words", F.col("size") * F.col("rows"))
    draw = lambda level: _draw(F.col("id"), F.col("size"), F.lit(seed), F.lit(level))
    out = [*SOURCE, *OWN, "extra"]
    settled = joined.where("size = 0").withColumn("extra", F.lit(0).cast("long")).select(*out)
    filled = joined.where("size > 0").withColumn("mass", F.greatest(each - F.col("whole"), F.lit(0.0)) * F.col("words"))
    held_back = (F.col("words") * LARGE > F.col("source_size")) | (draw(0) * F.col("units") < KEPT)
    last, left = filled.where(held_back), filled.where(~held_back)
    most = targets.agg(F.max("units")).first()[0] or 0
    level = 1
    while most > KEPT:
        # Every level leaves one document of a group.
        groups = F.ceil(F.col("units") / float(GROUP**level))
        grouped = left.withColumns({"turn": draw(3 * level), "u": draw(3 * level + 1), "group": F.floor(draw(3 * level + 2) * groups)})
        paired = written(_pair(grouped), f"level{level}")
        settled = settled.unionByName(paired.where("extra IS NOT NULL").select(*out))
        left = paired.where("extra IS NULL")
        if most <= GROUP**level:
            last = last.unionByName(left, allowMissingColumns=True)
            break
        level += 1
    settled = settled.unionByName(_close(last.withColumns({"turn": draw(1), "u": draw(2)}), max_copies))
    return settled.select(
        "id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"),
        F.explode(F.array_repeat(F.lit(True), F.col("rows").cast("int"))).alias("_row")).drop("_row")


def mix(documents: DataFrame, **options) -> DataFrame:
    """The mixture itself: every document as many times as ``copies`` says, with its own columns.

    Rows that repeat an id all get the most copies that any of them has.
    """
    id_column = options.get("id_column", "doc_id")
    counts = written(copies(documents, **options).where("copies > 0").groupBy("id").agg(F.max("copies").alias("_n")), "copies")
    matched = documents.alias("d").join(counts.alias("c"), F.col(f"d.{id_column}").eqNullSafe(F.col("c.id")))
    copies_ = F.explode(F.array_repeat(F.lit(True), F.col("c._n").cast("int")))
    return matched.select(F.struct("d.*").alias("document"), copies_.alias("copy")).select("document.*")
