"""Mixing of sources by temperature.

A source with the share p of all tokens gets a weight proportional to p ** a. The
exponent a = 1 keeps the shares and a = 0 makes all sources equal; between them,
bisection finds the flattest mixture that repeats no source more often than allowed,
or the one that reaches a target entropy.

The weights become passes over each source. Whole passes take every document. The rest
of a weight takes documents in a keyed random order until its token budget is used:
the order is cut into blocks, whose token sums decide all blocks but one, and only
within that one are single documents added up. So no source, however large, is put in
order in one task. Copies of a text have one place in the order; where the budget ends
among them, as many of them are taken as fit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.workspace import Workspace

#: Blocks of a source's random order.
BLOCKS = 4096


def shares(tokens: dict, exponent: float) -> dict:
    """Normalised weights of sources at an exponent."""
    total = sum(tokens.values())
    raw = {k: (n / total) ** exponent for k, n in tokens.items()}
    return {k: w / sum(raw.values()) for k, w in raw.items()}


def entropy(weights: dict) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w)


def passes(tokens: dict, max_passes: float | None, min_entropy: float | None, budget: float | None) -> dict:
    """How often each source is gone through.

    Without a budget the mixture is as small as it can be with every document in it.
    ``max_passes`` takes the flattest mixture within the limit, ``min_entropy`` (in
    nats) the least flat one that reaches it; one of them is to be given. A budget that
    no mixture can reach within ``max_passes`` is an error."""
    tokens = {k: n for k, n in tokens.items() if n}
    if not tokens:
        return {}
    if budget and min_entropy is None and budget > max_passes * sum(tokens.values()):
        raise ValueError(f"{max_passes} passes over {sum(tokens.values())} tokens cannot give {budget}")

    def repeats(exponent: float) -> dict:
        weights = shares(tokens, exponent)
        rate = {k: weights[k] / n for k, n in tokens.items()}
        size = budget or 1 / min(rate.values())
        return {k: r * size for k, r in rate.items()}

    def flat_enough(exponent: float) -> bool:
        if min_entropy is not None:
            return entropy(shares(tokens, exponent)) < min_entropy
        return max(repeats(exponent).values()) <= max_passes + 1e-9

    low, high = 0.0, 1.0
    if not (flat_enough(low) and min_entropy is None):
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if flat_enough(middle) else (middle, high)
    else:
        high = low
    return repeats(high if min_entropy is None else low)


def first_copies(copies: DataFrame, space: Workspace) -> DataFrame:
    """As many rows of each source as its column ``take`` tells.

    The rows are dealt to blocks, whose counts decide all blocks but one for each
    source, and only within that one are single rows numbered."""
    copies = space.store(copies.withColumn("id", F.monotonically_increasing_id()), "copies")
    copies = copies.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(BLOCKS)))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = copies.groupBy("source", "block", "take").agg(F.count("*").alias("rows"))
    left = F.col("take") - F.coalesce(F.sum("rows").over(before), F.lit(0))
    counts = space.store(counts.select("source", "block", "rows", left.alias("left")).where("left > 0"), "copy_counts")
    whole = copies.join(counts.where("left >= rows"), ["source", "block"])
    number = F.row_number().over(Window.partitionBy("source", "block").orderBy("id"))
    cut = copies.join(counts.where("left < rows"), ["source", "block"]).withColumn("number", number).where("number <= left")
    return whole.unionByName(cut.drop("number"))


def mix_sources(
    docs: DataFrame,
    source_col: str,
    text_col: str,
    max_passes: float | None = 2.0,
    min_entropy: float | None = None,
    budget: float | None = None,
    seed: int = 1,
) -> DataFrame:
    """``docs`` with each row as often as its source's weight tells, and ``pass_no``.

    Tokens are words separated by white space. pass_no counts from 0. Without
    ``budget`` (in tokens) every document is used at least once. Null is a source of
    its own; a text that is null or has no words costs nothing and is used as often as
    its source has begun a pass. Repeated rows are mixed like others. An empty table
    gives an empty result. A column ``pass_no`` of ``docs`` gives way to the new one."""
    spark = docs.sparkSession
    space = Workspace(spark, "mix_sources")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    source = F.coalesce(F.concat(F.lit("="), F.col(f"`{source_col}`").cast("string")), F.lit("null"))
    draw = F.xxhash64(F.lit(seed), text, source)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != "pass_no"))
    keyed = docs.select(row.alias("row"), source.alias("source"), draw.alias("draw"))
    size = F.size(F.split(F.btrim(text), r"\s+")).cast("long")
    light = docs.select(source.alias("source"), draw.alias("draw"), F.pmod(draw, F.lit(BLOCKS)).alias("block"), size.alias("n"))
    places = light.groupBy("source", "block", "draw").agg(F.sum("n").alias("n"), F.count("*").alias("rows"))
    places = space.store(places, "places")
    blocks = space.store(places.groupBy("source", "block").agg(F.sum("n").alias("n")), "blocks")
    totals = {r[0]: r[1] for r in blocks.groupBy("source").agg(F.sum("n")).collect()}
    often = passes(totals, max_passes, min_entropy, budget)

    plan = [(k, int(r + 1e-9), max(0.0, (r - int(r + 1e-9)) * totals[k])) for k, r in often.items()]
    plan = spark.createDataFrame(plan, "source string, whole int, rest double")
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(F.broadcast(plan), "source")
    left = F.col("rest") - F.col("before")
    blocks = blocks.select("source", "block", "whole", left.alias("left"), (left >= F.col("n")).alias("all"))
    blocks = space.store(blocks, "cuts")
    inside = Window.partitionBy("source", "block").orderBy("draw")
    cut = places.join(blocks.where("not all and left > 0"), ["source", "block"]).withColumn("upto", F.sum("n").over(inside))
    fitting = F.floor((F.col("left") - F.col("upto") + F.col("n")) * F.col("rows") / F.col("n"))
    take = F.when(F.col("upto") <= F.col("left"), F.col("rows")).otherwise(fitting)
    cut = space.store(cut.withColumn("take", take).where("take > 0"), "cut")
    split = cut.where("take < rows").select("source", "draw", F.col("whole").alias("pass_no"), "take")
    cut = cut.where("take = rows").select("source", "block", "draw", F.lit(1).alias("more"))
    copies = F.col("whole") + F.when(F.col("all"), 1).otherwise(F.coalesce("more", F.lit(0)))
    uses = places.join(blocks, ["source", "block"]).join(cut, ["source", "block", "draw"], "left")
    uses = space.store(uses.select("source", "draw", copies.alias("copies")).where("copies > 0"), "uses")
    used = keyed.join(uses, ["source", "draw"])
    used = used.select("row.*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("pass_no"))
    if not split.isEmpty():
        # One text of each source at most, like the plan.
        some = first_copies(keyed.join(F.broadcast(split), ["source", "draw"]), space)
        used = used.unionByName(space.store(some.select("row", "pass_no"), "some").select("row.*", "pass_no"))
        space.discard("copies", "copy_counts")
    space.discard("places", "blocks", "cuts", "cut")
    return used
