"""Near-duplicate vectors by exact cosine, searched through int8 products.

Vectors are dealt into tiles, and every two tiles are compared in a task of their own.
There the unit vectors are rounded to int8 codes on a scale common to the tile pair,
and one matrix product of the codes estimates all cosines. The length of each vector's
rounding error is known, so by the Cauchy-Schwarz inequality the true cosine lies
within a known distance of the estimate. Only pairs that can reach the threshold are
computed again, in double precision, and that value decides.

Tasks return counts and a spanning forest of their links, never the pairs, so a large
group of near copies costs no more rows than any other. Equal vectors count as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.components import connected_components
from trendlens.llm.workspace import Workspace

#: Vectors of a tile, rows of it multiplied at a time, and pairs computed again at a time.
TILE = 8192
STRIP = 1024
PAIRS = 200_000


def codes(unit: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, and the length of each one's rounding error."""
    rounded = np.rint(unit / scale)
    return rounded.astype(np.int8), np.linalg.norm(unit - rounded * scale, axis=1) + 1e-12


def join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of linked members; a set's parent is its smallest member."""
    while True:
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Index pairs of unit vectors with a cosine of at least ``threshold``, some at a time."""
    scale = max(np.abs(left).max(), np.abs(right).max()) / 127
    (a, error_a), (b, error_b) = codes(left, scale), codes(right, scale)
    # Products of codes are whole numbers, which float32 holds exactly up to 2**24.
    exact = np.float32 if 127 * 127 * left.shape[1] < 1 << 24 else np.float64
    b = b.astype(exact).T
    # |x.y - x'.y'| <= |x| |y - y'| + |y'| |x - x'|, with |x| = 1 and |y'| <= 1 + |y - y'|.
    worst = error_b.max()
    least = ((threshold - worst - (1 + worst) * error_a) / scale**2 - 1e-3 * (exact is np.float32)).astype(exact)
    for start in range(0, len(left), STRIP):
        rows = slice(start, start + STRIP)
        x, y = np.nonzero(a[rows].astype(exact) @ b >= least[rows, None])
        for k in range(0, len(x), PAIRS):
            i, j = x[k : k + PAIRS] + start, y[k : k + PAIRS]
            above = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
            yield i[above], j[above]


def near_duplicate_vectors(vectors: DataFrame, id_col: str, vector_col: str, threshold: float = 0.95) -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    Two vectors of equal length are linked when their cosine, in double precision, is
    at least ``threshold``. n_links counts the other vectors linked directly,
    component_id is the smallest id that links lead to (the vector's own included), and
    kept marks the vector that stands for its component. Vectors that are null, empty
    or zero, or hold null or non-finite components, are linked with nothing. An empty
    table gives an empty result. Ids must be unique integers; other columns are
    ignored."""
    space = Workspace(vectors.sparkSession, "near_duplicate_vectors")
    vectors = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("v", lambda x: x != 0))
    name = [F.size("v").alias("dim"), F.sha2(F.array_join("v", " "), 256).alias("name")]
    named = space.store(usable.select("id", "v", *name), "named")
    same = named.groupBy("dim", "name").agg(F.min("id").alias("first"), F.count("*").alias("weight"))
    same = space.store(same, "same")
    distinct = named.select("id", "v").join(same.withColumnRenamed("first", "id"), "id")

    # Every vector goes to the tasks that compare its tile with one of the others.
    tiles = -(-same.count() // TILE) or 1
    own = F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")
    dealt = distinct.select("id", "v", "weight", "dim", own.alias("own")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    )
    dealt = dealt.select("dim", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "weight", "v")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, weight = table["id"].to_numpy(), table["weight"].to_numpy()
        unit = table["v"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        i, j, own = table["i"][0].as_py(), table["j"][0].as_py(), table["own"].to_numpy()
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(left) and len(right):
            for a, b in linked_pairs(unit[left], unit[right], threshold):
                a, b = left[a], right[b]
                a, b = a[a != b], b[a != b]
                links += np.bincount(a, weight[b], len(ids)).astype(np.int64)
                if i != j:
                    links += np.bincount(b, weight[a], len(ids)).astype(np.int64)
                join_sets(parent, a, b)
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "to": ids[parent[some]]})

    found = dealt.groupBy("dim", "i", "j").applyInArrow(compare, "id long, links long, to long")
    found = space.store(found, "found")
    parts = connected_components(found, "id", "to", space).withColumnRenamed("id", "first")
    counts = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    groups = same.join(counts, "first", "left").join(parts, "first", "left").select(
        "dim", "name", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id"),
    )
    linked = named.select("id", "dim", "name").join(groups, ["dim", "name"]).select("id", "n_links", "component_id")
    result = vectors.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"),
    )
    return space.finish(result)
