"""Hard negatives: for an anchor and a positive, the best rows of other labels that score
less than the positive, but not much less.

Scores are inner products of vectors rounded to whole numbers. One more coordinate gives
all rows the same length, and then the score falls with the distance from the anchor, so
a range of scores is a ring around it.

Rows are dealt into shards, and each shard has a tree after GNAT. A node picks split
points that lie far apart and gives every row to the nearest one, which cuts space along
hyperplanes. For every split point it stores the range of distances to the rows of each
branch, its own and its siblings'. By the triangle inequality a branch is left out when
one of these ranges cannot meet the ring. Leaves are compared row by row, so the result
is exact. Rings shrink as better rows are found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.workspace import Workspace

#: Steps per unit of a vector's component.
STEPS = 256
#: Branches of a node, and rows of a leaf.
BRANCHES = 12
LEAF = 256
#: Anchors of a task, and of one matrix product.
ANCHORS = 1 << 17
STRIP = 4096
#: Largest shard. Smaller tables have shards of SHARD_ROOT times the root of their rows,
#: which balances the copies of anchors against those of rows.
SHARD = 1 << 18
SHARD_ROOT = 16


def whole(vectors: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    """Vectors in whole steps, as a matrix. Components are limited so that a hundred
    times a score fits 64 bits, which is far beyond those of normalised vectors."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = np.floor(STEPS * vectors.flatten().to_numpy().astype(np.float64)).reshape(n, -1)
    limit = np.floor(np.sqrt(2.0**55 / max(1, x.shape[1])))
    return np.clip(x, -limit, limit)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


@dataclass
class Node:
    """Split points with the distance ranges ``near`` and ``far`` from each (rows) to each
    branch (columns); or a leaf, with the rows ``first:end`` and no branches."""

    first: int
    end: int
    splits: np.ndarray | None = None
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    branches: tuple[Node, ...] = ()


class DistanceTree:
    """A tree over the rows of a matrix; ``order`` puts the rows of each leaf together."""

    def __init__(self, rows: np.ndarray):
        square = (rows**2).sum(1)
        self.square = float(square.max(initial=0))
        self.rows = np.column_stack((rows, np.sqrt(self.square - square)))
        self.order = np.arange(len(rows))
        self.draw = np.random.default_rng(7)
        self.root = self._node(0, len(rows))
        self.rows = self.rows[self.order, :-1]

    def _distances(self, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        square = (rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * rows @ points.T
        return np.sqrt(np.maximum(square, 0))

    def _splits(self, rows: np.ndarray) -> np.ndarray:
        """Rows that lie far apart, out of a few times as many drawn ones."""
        drawn = rows[self.draw.choice(len(rows), min(len(rows), 4 * BRANCHES), replace=False)]
        apart, chosen = self._distances(drawn, drawn), [0]
        while len(chosen) < BRANCHES:
            gap = apart[chosen].min(0)
            if gap.max() <= 1e-3 * (1 + self.square**0.5):
                break
            chosen.append(int(gap.argmax()))
        return drawn[chosen]

    def _node(self, first: int, end: int) -> Node:
        own = self.order[first:end]
        if len(own) <= LEAF:
            return Node(first, end)
        splits = self._splits(self.rows[own])
        distance = self._distances(self.rows[own], splits)
        branch = distance.argmin(1)
        sizes = np.bincount(branch, minlength=len(splits))
        if sizes.max() == len(own):
            return Node(first, end)  # copies of one vector
        by_branch = np.argsort(branch, kind="stable")
        self.order[first:end], distance = own[by_branch], distance[by_branch]
        used = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[used]
        near, far = np.minimum.reduceat(distance, starts).T, np.maximum.reduceat(distance, starts).T
        ends = first + starts + sizes[used]
        return Node(first, end, splits, near, far, tuple(self._node(first + a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)))


class Rings:
    """The best rows of each anchor in each of its score ranges, found leaf by leaf.

    ``low`` and ``high`` (anchors by ranges) bound the scores; an empty range has a low
    end above its high end. Of equal scores the row with the smaller id is better."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.k, self.low, self.high = k, low.copy(), high
        self.found = [np.zeros(0, np.int64)] * 3
        self.waiting: list[tuple[np.ndarray, ...]] = []
        self.held = 0

    def add(self, anchor: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        """Offer rows to all ranges of their anchors."""
        for j in range(self.low.shape[1]):
            inside = (score >= self.low[anchor, j]) & (score <= self.high[anchor, j])
            self.waiting.append((anchor[inside] * self.low.shape[1] + j, score[inside], row_id[inside]))
            self.held += int(inside.sum())
        if self.held > 50_000 + len(self.found[0]):
            self.settle()

    def settle(self) -> list[np.ndarray]:
        """[place of the range, score, id] of the k best rows so far, and raise the low ends
        of full ranges to their last score."""
        place, score, row_id = (np.concatenate(x) for x in zip(self.found, *self.waiting, strict=True))
        order = np.lexsort((row_id, -score, place))
        rank = np.arange(len(order)) - np.searchsorted(place[order], place[order])
        self.found = [x[order[rank < self.k]] for x in (place, score, row_id)]
        last = order[rank == self.k - 1]
        self.low.ravel()[place[last]] = score[last]
        self.waiting, self.held = [], 0
        return self.found


def search_rings(tree: DistanceTree, anchors: np.ndarray, rings: Rings, fits) -> None:
    """Offer to ``rings`` all rows that can be in them. ``fits(anchors, rows)`` tells which
    pairs count, given places in both matrices (rows in the tree's order)."""
    square = (anchors**2).sum(1) + tree.square
    slack = 1e-6 * (1 + np.sqrt(square.max(initial=0)))

    def compare(node: Node, some: np.ndarray) -> None:
        rows = np.arange(node.first, node.end)
        for a in range(0, len(some), STRIP):
            own = some[a : a + STRIP]
            for b in range(0, len(rows), STRIP):
                part = rows[b : b + STRIP]
                score = products(anchors[own], tree.rows[part])
                inside = (score >= rings.low[own].min(1)[:, None]) & (score <= rings.high[own].max(1)[:, None])
                x, y = np.nonzero(inside & fits(own, part))
                rings.add(own[x], score[x, y], tree.order[part[y]])

    def visit(node: Node, some: np.ndarray) -> None:
        if not node.branches:
            compare(node, some)
            return
        distance = np.sqrt(np.maximum(square[some, None] - 2 * anchors[some] @ node.splits[:, :-1].T, 0))
        for j, branch in enumerate(node.branches):
            # The ring of scores still wanted, as distances.
            outer = np.sqrt(np.maximum(square[some] - 2.0 * rings.low[some].min(1), 0)) + slack
            inner = np.sqrt(np.maximum(square[some] - 2.0 * rings.high[some].max(1), 0)) - slack
            least = np.maximum(node.near[:, j] - distance, distance - node.far[:, j]).max(1)
            most = (distance + node.far[:, j]).min(1)
            met = (least <= outer) & (most >= inner)
            if met.any():
                visit(branch, some[met])

    visit(tree.root, np.arange(len(anchors)))
    rings.settle()


_FOUND = "anchor long, place int, id long, score long"
_UNBOUND = 1 << 62


def _answers(same_label: bool, k: int):
    """Search one shard for some anchors. ``left`` has id, label and v; ``right`` has them
    and the arrays low and high, the ends of an anchor's score ranges."""

    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([("anchor", pa.int64()), ("place", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        left = left.sort_by("id")  # so that of equal scores the smaller id comes first
        ids, anchor_ids = left["id"].to_numpy(), right["id"].to_numpy()
        labels, anchor_labels = left["label"].to_numpy(), right["label"].to_numpy()
        tree = DistanceTree(whole(left["v"], len(ids)))
        low, high = (right[c].combine_chunks() for c in ("low", "high"))
        n = low.value_lengths().to_numpy()
        ends = [np.full((len(n), int(n.max())), end, np.int64) for end in (_UNBOUND, -_UNBOUND)]
        inside = np.arange(int(n.max())) < n[:, None]
        ends[0][inside], ends[1][inside] = low.flatten().to_numpy(), high.flatten().to_numpy()
        rings = Rings(*ends, k)

        def fits(own: np.ndarray, rows: np.ndarray) -> np.ndarray:
            rows = tree.order[rows]
            same = anchor_labels[own][:, None] == labels[rows]
            return same & (anchor_ids[own][:, None] != ids[rows]) if same_label else ~same

        search_rings(tree, whole(right["v"], len(n)), rings, fits)
        place, score, row = rings.found
        width = ends[0].shape[1]
        return pa.table([anchor_ids[place // width], (place % width).astype(np.int32), ids[row], score], schema=schema)

    return answer


def _search(rows: DataFrame, anchors: DataFrame, shards: int, blocks: int, same_label: bool, k: int) -> DataFrame:
    """The k best rows of every score range of every anchor, as anchor, place, id, score."""

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own)
        return df.select("*", mine, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    key = ["dim", "shard", "block"]
    left = dealt(rows, "shard", shards, "block", blocks).groupBy(*key)
    right = dealt(anchors, "block", blocks, "shard", shards).groupBy(*key)
    found = left.cogroup(right).applyInArrow(_answers(same_label, k), _FOUND)
    best_first = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str, is_anchor: Column,
    positives: int = 5, negatives: int = 5, percent: int = 80,
) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.

    A component x counts as floor(256 x), and a row's score is its inner product with the
    anchor. The positives of an anchor are its best other rows of the same label, and the
    negatives of both are the best rows of other labels that score at most as much as the
    positive and at least ``percent`` of it. Higher scores come first, then smaller ids.

    ``is_anchor`` is a condition on the table's columns. Rows take no part if their label
    or vector is null, their vector is empty or a component null or not finite, and only
    vectors of equal length are compared. Anchors without positives or negatives have no
    rows, so an empty table gives an empty result. Ids must be unique integers; other
    columns are ignored."""
    space = Workspace(vectors.sparkSession, "mine_hard_negatives")
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("v"), F.size(vector_col).alias("dim"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    usable = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = space.store(rows.where("id is not null and label is not null and dim > 0").where(usable), "rows")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    shards = max(1, -(-n // min(SHARD, int(SHARD_ROOT * n**0.5) + 1)))
    blocks = max(1, -(-n_anchors // ANCHORS))

    anchors, rows = space.store(rows.where("is_anchor").drop("is_anchor"), "anchors"), rows.drop("is_anchor")
    everything = [F.array(F.lit(end).cast("long")).alias(c) for c, end in (("low", -_UNBOUND), ("high", _UNBOUND))]
    best = _search(rows, anchors.select("*", *everything), shards, blocks, True, positives)
    best = space.store(best.select("anchor", "rank", F.col("id").alias("positive"), "score"), "best")
    ranges = best.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("r"))
    least = F.expr(f"transform(r.score, s -> ({percent} * s + pmod(-{percent} * s, 100)) div 100)")
    ranged = anchors.join(ranges, "id").select("id", "label", "v", "dim", least.alias("low"), F.col("r.score").alias("high"))
    ranged = space.store(ranged, "ranged")
    found = _search(rows, ranged, shards, blocks, False, negatives).withColumnRenamed("score", "negative_score")
    pairs = best.select("anchor", (F.col("rank") - 1).alias("place"), "positive", F.col("score").alias("positive_score"))
    result = found.join(pairs, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", "negative_score",
    )
    return space.finish(result)
