"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.workspace import Workspace


def connected_components(links: DataFrame, a: str, b: str, space: Workspace) -> DataFrame:
    """The component of every id that occurs in ``links``: id, component_id.

    component_id is the smallest id reachable. Links between an id and itself, nulls,
    repeats and both directions of a link are allowed; an empty table gives none.

    Each pass links every id's larger neighbours to its smallest one, then its smaller
    neighbours (alternating stars), until nothing changes; the number of passes grows
    with the logarithm of the longest chain. Only minima are taken per id, so an id
    with very many links needs no list of them in one task."""
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges = space.store(edges, "links_0")
    before, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        turn += 1
        edges = space.store(small.where("u > v").distinct(), f"links_{turn}")
        space.discard(f"links_{turn - 1}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)
