"""Similar documents by the Jaccard index of their word shingles, without all pairs.

A set of n tokens has at most m = n - ceil(t * n) tokens that a set with a Jaccard index
of at least t lacks. So two such sets share a token among the first m + 1 of each,
whatever global order the tokens are put in, and a pair must pass that prefix filter
under several different orders at once. The prefixes used are half as long again: of
their tokens, too, at most m may be found in no other document. Both orders
here put tokens that many documents share last, and break ties by different hashes:
common passages then hardly ever make candidates.

Similar sets are also of similar size, so tokens are looked up among documents of one
size class only. A long document then meets the few others of its length, and not
every short one that quotes from it.

The documents that share a prefix token are not paired up. Each gets the smallest
document holding the token as its *hub*; a similar pair has a common hub under either
order, so the documents with one pair of hubs form a block, and pairs are verified
inside blocks. Large blocks are cut into tiles, and every two tiles are compared in a
task of their own, so no group is too large and none is capped. Documents with equal
shingle sets count as one during the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.components import connected_components
from trendlens.llm.hashing import chunks, mix, shingle_sets
from trendlens.llm.id_marks import IdMarks
from trendlens.llm.workspace import Workspace

#: Largest number of shingles that are put last in the orders for being common. Any
#: number gives the same result; more of them make fewer candidates.
COMMON_SHINGLES = 1 << 17
#: Documents of a tile.
TILE = 512
_SALTS = (np.uint64(0x1D8E4E27C47D124F), np.uint64(0xEB44ACCAB455D165))


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, shingle sets) of some rows at a time; the text is column 1."""
    column = batch.column(1)
    for a, b in chunks(pc.binary_length(column).fill_null(0).to_numpy()):
        yield a, shingle_sets([(t or "").encode().lower() for t in column.slice(a, b - a).to_pylist()], width)


def _prefix(tokens: np.ndarray, common: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first tokens of a set under an order: half as many again as the number that
    a similar set must share one of."""
    n = len(tokens)
    if not n:
        return tokens
    keep = min(n, 3 * (n - -(-percent * n // 100) + 1) // 2)
    rank = mix(tokens ^ _SALTS[order]) >> np.uint64(1)
    if len(common):
        at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
        rank |= (common[at] == tokens).astype(np.uint64) << np.uint64(63)
    return tokens[np.argpartition(rank, keep - 1)[:keep]]


def _common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """The shingles that occur in most documents, by counts over all of them."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _sets(batch, width):
                tokens, n = np.unique(np.concatenate(sets), return_counts=True)
                often = n >= 3
                yield pa.record_batch([tokens[often].view(np.int64), n[often]], ["token", "n"])

    counts = docs.mapInArrow(repeated, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "token").limit(COMMON_SHINGLES).select("token").collect()
    return np.sort(np.array([r[0] for r in top], np.int64).view(np.uint64))


def _size_classes(percent: int) -> Column:
    """The size classes of a document: one for each number of binary digits of
    n_shingles, and the one below for those that a smaller set can be similar to. Any
    two similar documents have a class in common."""
    digits = F.length(F.bin("n_shingles"))
    reached = percent * F.col("n_shingles") < 100 * F.expr("shiftleft(1L, length(bin(n_shingles)) - 1)")
    return F.when(reached, F.array(digits - 1, digits)).otherwise(F.array(digits))


def _held_in_common(percent: int) -> Column:
    """The number of tokens, at least, that are in the prefixes of a document and of any
    similar one. It is least for the smallest set that can be similar."""
    n = F.ceil(F.col("n_shingles") * percent / 100)
    lacking = n - F.ceil(n * percent / 100)
    return F.least(n, F.floor(3 * (lacking + 1) / 2)) - lacking


def _hubs(prefixes: DataFrame, percent: int) -> DataFrame:
    """(id, size_class, hub): hubs of the documents that can be similar to others of
    their size class. A hub is the smallest document with a prefix token.

    Similar documents share a number of prefix tokens. Documents with fewer shared
    tokens are left out, and so are the hubs that stand for the fewest tokens of a
    document, as long as these are less than half that number: two documents then
    cannot both lose all the hubs they have in common.

    A token's documents meet once, as rows of four numbers; most tokens have only one."""
    common = _held_in_common(percent).cast("int").alias("common")
    sized = prefixes.select("id", common, "prefix", F.explode(_size_classes(percent)).alias("size_class"))
    tokens = sized.select("id", "size_class", "common", F.explode("prefix").alias("token"))
    holders = Window.partitionBy("token", "size_class")
    shared = tokens.withColumn("hub", F.min("id").over(holders)).withColumn("holders", F.count("*").over(holders))
    held = shared.where("holders > 1").groupBy("id", "size_class", "common", "hub").agg(F.count("*").alias("n"))
    own = Window.partitionBy("id", "size_class")
    fewest_first = own.orderBy("n", "hub").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = held.withColumn("found", F.sum("n").over(own)).withColumn("upto", F.sum("n").over(fewest_first))
    return held.where("found >= common and 2 * upto >= common").select("id", "size_class", "hub")


def similar_links(tokens: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that it is linked with, directly or through others."""
    m = len(tokens)
    sizes = np.array([len(t) for t in tokens])
    owner = np.repeat(np.arange(m), sizes)
    names, column, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    place = np.cumsum(count > 1) - 1
    owner, column = owner[shared], place[column[shared]]
    both = np.zeros((m, m), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int((count > 1).sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        held = np.zeros((m, 4096), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        both += held @ held.T
    both = both.astype(np.int64)
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    label = np.arange(m)
    while True:
        least = np.where(linked, label[None, :], m).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _verify(width: int, percent: int):
    """Links within the blocks of a partition that is sorted by block."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, texts = None, [], []

        def found() -> pa.RecordBatch:
            first = similar_links(shingle_sets(texts, width), percent) if len(ids) > 1 else np.zeros(1, int)
            own = np.array(ids, np.int64)
            kept = first != np.arange(len(ids))
            return pa.record_batch([own[kept], own[first[kept]]], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            for key, doc, text in zip(keys, batch.column(3).to_pylist(), batch.column(4), strict=True):
                if key != block:
                    if ids:
                        yield found()
                    block, ids, texts = key, [], []
                ids.append(doc)
                texts.append(text.as_py().encode().lower())
        if ids:
            yield found()

    return links


def similar_documents(docs: DataFrame, id_col: str, text_col: str, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, n_shingles and component_id.

    Words are separated by ASCII white space, and A-Z count as a-z. A document's set
    holds its distinct shingles of ``width`` words; with fewer words, the whole
    sequence. Two documents are linked when 100 * intersection >= percent * union, and
    component_id is the smallest id that links lead to, the document's own included.
    Documents without words (or with a null text) are linked with nothing, and an
    empty table gives an empty result. Ids must be unique integers; other columns are
    ignored, whatever their names."""
    space = Workspace(docs.sparkSession, "similar_documents")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    common = _common_shingles(docs, width)

    def first_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, sets in _sets(batch, width):
                sums = [
                    np.array([np.add.reduce(mix(s ^ salt), dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                    for salt in _SALTS
                ]
                prefixes = [_prefix(s, common, 0, percent).view(np.int64) for s in sets]
                yield pa.record_batch(
                    [batch.column(0).slice(start, len(sets)), pa.array([len(s) for s in sets], pa.int64()), *sums,
                     pa.array(prefixes, pa.list_(pa.int64()))],
                    ["id", "n_shingles", "sum_a", "sum_b", "prefix"],
                )

    shape = "id long, n_shingles long, sum_a long, sum_b long, prefix array<long>"
    sets = space.store(docs.mapInArrow(first_prefix, shape), "sets")

    # Documents with equal sets are one from here on.
    key = ["n_shingles", "sum_a", "sum_b"]
    equal = sets.where("n_shingles > 0").groupBy(*key).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = sets.select("id", *key).join(equal.where("copies > 1"), key).where("id > first").select("id", "first")
    copies = space.store(copies, "copies")
    hubs = _hubs(sets, percent).join(copies, "id", "left_anti")
    hubs = space.store(hubs, "hubs")

    # Texts stay where they are: most of those without a hub are told by their marks, and
    # the rest finds no partner in the join of both orders' hubs.
    candidates = IdMarks(hubs).named(docs.where("text is not null"))

    def second_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, sets in _sets(batch, width):
                prefixes = [_prefix(s, common, 1, percent).view(np.int64) for s in sets]
                rows = [c.slice(start, len(sets)) for c in batch.columns]
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.record_batch([*rows, sizes, pa.array(prefixes, pa.list_(pa.int64()))], ["id", "text", "n_shingles", "prefix"])

    found = candidates.mapInArrow(second_prefix, "id long, text string, n_shingles long, prefix array<long>")
    found = space.store(found, "found")

    # A block for every pair of hubs; of blocks with the same documents, one.
    others = _hubs(found, percent).withColumnRenamed("hub", "other")
    block = F.xxhash64("size_class", "hub", "other").alias("block")
    blocks = space.store(hubs.join(others, ["id", "size_class"]).select(block, "id"), "blocks")
    sizes = blocks.groupBy("block").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members")
    )
    sizes = sizes.where("n > 1").groupBy("n", "members").agg(F.min("block").alias("block"))
    sizes = sizes.select("block", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    tiled = (
        blocks.join(sizes, "block")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("block", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id")
    )
    tile = ["block", "i", "j"]
    tiled = tiled.join(found.select("id", "text"), "id").select(*tile, "id", "text")
    links = tiled.repartition(*tile).sortWithinPartitions(*tile, "id").mapInArrow(_verify(width, percent), "a long, b long")
    links = links.unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b")))

    parts = connected_components(links, "a", "b", space)
    result = sets.select("id", "n_shingles").join(parts, "id", "left")
    result = result.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    return space.finish(result)
