"""Ranked search of whole texts by words, through treaps of word impacts.

What a word adds to a document's score is known beforehand, so a block of documents is
a sparse grid of impacts, words by documents. A K2-treap stores that grid as a quadtree:
a cell of each level covers a square of the level below and holds its greatest impact,
and empty cells are left out. Cells are kept in Z order, so a parent's number is that of
its child without the last two bits.

The rows of a query's words descend together from the root. For a range of documents
the cells on these rows give an upper bound of every score in it. The ranges with the
best bounds are split first, and those that cannot reach the k-th best score found so
far are dropped. A range of one document has its exact score.

Each task searches its own blocks of documents for all queries and returns k documents
per query at most, so neither a frequent word nor a long list of copies moves rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.workspace import Workspace

#: Characters of query text answered in one pass over the documents; this bounds what
#: every task holds of the queries. Longer lists of queries take several passes.
BLOCK_CHARS = 8_000_000
#: Grid cells and documents of one treap.
CELLS = 1_000_000
DOCUMENTS = 1 << 17
#: Queries answered together (below 2**15), and ranges of each that are split at a time.
QUERIES = 64
WAVE = 256
#: A-Z as a-z, and every other ASCII character but letters and digits as a space.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Shifts and masks that move the bits of a number apart.
_MASKS = {16: 0xFFFF0000FFFF, 8: 0xFF00FF00FF00FF, 4: 0xF0F0F0F0F0F0F0F, 2: 0x3333333333333333, 1: 0x5555555555555555}


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or "").encode().translate(_TERMS).split()


def spread(x: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2**28, with a zero before each."""
    x = x.astype(np.int64)
    for shift, mask in _MASKS.items():
        x = (x | (x << shift)) & mask
    return x


class ImpactTreap:
    """The greatest impact of every non-empty cell, and its four parts, for all levels of
    a square grid. The root is the last cell, and absent parts are -1."""

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.height = max(int(max(row.max(), column.max())).bit_length(), 1)
        cell = (spread(row) << 1) | spread(column)
        order = np.argsort(cell)
        cell, impact = cell[order], impact[order]
        impacts, parts, offset = [impact], [np.full((len(cell), 4), -1, np.int32)], 0
        for _ in range(self.height):
            above = cell >> 2
            new = np.diff(above, prepend=-1) > 0
            first = np.flatnonzero(new)
            part = np.full((len(first), 4), -1, np.int32)
            part[np.cumsum(new) - 1, cell & 3] = np.arange(offset, offset + len(cell))
            offset += len(cell)
            cell, impact = above[first], np.maximum.reduceat(impact, first)
            impacts.append(impact)
            parts.append(part)
        self.impacts, self.parts = np.concatenate(impacts), np.concatenate(parts).ravel()


@dataclass(frozen=True)
class Queries:
    """The distinct words of some queries: those of query i are ``start[i]:start[i + 1]``
    of ``row`` (the word's number) and ``times`` (how often the query has it)."""

    start: np.ndarray
    row: np.ndarray
    times: np.ndarray


def _best(query: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best documents of each query, ordered."""
    order = np.lexsort((doc, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _places(at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the lists that begin at ``at``."""
    return np.arange(int(size.sum())) + np.repeat(at - np.cumsum(size) + size, size)


def _least(found: list[np.ndarray], n: int, k: int) -> np.ndarray:
    """The score that a document needs to be among the k best of each query."""
    least = np.ones(n, np.int64)
    full = np.flatnonzero(np.bincount(found[0], minlength=n) == k)
    least[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
    return least


def best_documents(treap: ImpactTreap, queries: Queries, ids: np.ndarray, k: int, found: list[np.ndarray]) -> list[np.ndarray]:
    """[query, id, score] of the k best documents with a score above 0, for all queries.

    ``ids`` are those of the grid's columns; of equal scores the smaller id is better.
    ``found`` is the result of other treaps, or three empty arrays."""
    n = len(queries.start) - 1
    least = _least(found, n, k)
    # Open ranges of documents, each with a list of the query's words that occur in it and
    # their cells. The lists stay where they are.
    query = np.flatnonzero(np.diff(queries.start))
    level, column = np.full(len(query), treap.height), np.zeros(len(query), np.int64)
    bound = np.full(len(query), np.iinfo(np.int64).max)
    at, size = queries.start[query], np.diff(queries.start)[query]
    words = np.arange(len(queries.row), dtype=np.int32)
    cells = np.full(len(words), len(treap.impacts) - 1, np.int32)
    held = len(words)
    while len(query):
        order = np.argsort(-bound)
        order = order[np.argsort(query[order].astype(np.int16), kind="stable")]
        split = np.zeros(len(query), bool)
        split[order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < WAVE]] = True
        place = _places(at[split], size[split])
        word, cell = words[place], cells[place]
        low = level[split] - 1
        owner = np.repeat(np.arange(len(low)), size[split])
        part = 4 * cell.astype(np.int64) + 2 * ((queries.row[word] >> low[owner]) & 1)
        rest = [x[~split] for x in (query, level, column, bound, at, size)]
        for half in (0, 1):
            cell = treap.parts[part + half]
            some = np.flatnonzero(cell >= 0)
            cell, word_, owner_ = cell[some], word[some], owner[some]
            sums = np.concatenate(([0], np.cumsum(treap.impacts[cell] * queries.times[word_])))
            ends = np.searchsorted(owner_, np.arange(len(low) + 1))
            score = np.diff(sums[ends])
            own, columns = query[split], 2 * column[split] + half
            reach = score >= least[own]
            done = reach & (low == 0)
            if done.any():
                new = own[done], ids[columns[done]], score[done]
                found = [np.concatenate(x) for x in zip(found, new, strict=True)]
                best = _best(found[0], found[2], found[1], k)
                found = [x[best] for x in found]
                least = _least(found, n, k)
            more = reach & (low > 0)
            live = more[owner_]
            sizes = np.diff(ends)[more]
            new = own[more], low[more], columns[more], score[more], held + np.cumsum(sizes) - sizes, sizes
            rest = [np.concatenate(x) for x in zip(rest, new, strict=True)]
            if held + len(live) > len(words):
                words, cells = (np.concatenate((x, np.zeros(held + len(live), x.dtype))) for x in (words, cells))
            end = held + int(live.sum())
            words[held:end], cells[held:end] = word_[live], cell[live]
            held = end
        live = rest[3] >= least[rest[0]]
        query, level, column, bound, at, size = (x[live] for x in rest)
    return found


class Block:
    """Some queries, and the numbers of their words."""

    def __init__(self):
        self.ids: list[int | None] = []
        self.words: list[Counter[bytes]] = []
        self.number: dict[bytes, int] = {}

    def add(self, query_id: int | None, text: str | None) -> None:
        found = Counter(terms(text))
        for word in found:
            self.number.setdefault(word, len(self.number))
        self.ids.append(query_id)
        self.words.append(found)

    def parts(self, rows: np.ndarray) -> Iterator[tuple[int, Queries]]:
        """(first query, queries), some at a time; ``rows`` has the grid row of each word."""
        for first in range(0, len(self.ids), QUERIES):
            some = self.words[first : first + QUERIES]
            row = rows[[self.number[w] for q in some for w in q]].astype(np.int64)
            times = np.array([n for q in some for n in q.values()], np.int64)
            yield first, Queries(np.cumsum([0] + [len(q) for q in some]), row, times)


def _blocks(queries: DataFrame) -> Iterator[Block]:
    """The queries, as many at a time as BLOCK_CHARS allows."""
    block, held = Block(), 0
    for query_id, text in queries.distinct().toLocalIterator():
        if held and held + len(text or "") > BLOCK_CHARS:
            yield block
            block, held = Block(), 0
        block.add(query_id, text)
        held += len(text or "")
    if block.ids:
        yield block


def _postings(number: dict[bytes, int]):
    """Per document: its id, number of words, and the queries' words with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, words, times = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                held = Counter(map(number.get, found))
                held.pop(None, None)
                sizes.append(len(found))
                words.append(list(held))
                times.append(list(held.values()))
            lists = pa.list_(pa.int32())
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(words, lists), pa.array(times, lists)],
                ["id", "n", "words", "times"],
            )

    return count


def search(docs: DataFrame, id_col: str, text_col: str, queries: DataFrame, query_id: str, query_text: str, k: int = 20) -> DataFrame:
    """The k highest-scoring documents of each query: query id, rank, document id, score.

    With N documents that have words, L words in all, n words in a document, df documents
    with a word and tf occurrences of it in the document, a word weighs
    w = floor(1000 ln((2N + 2) / (2df + 1))) and adds w * (10**9 tf div (1000 tf + 12m)) to
    the score, where m = 75 + 25nN div L, as often as the query has it. Only scores above
    0 count; equal ones are ordered by document id.

    Both tables need integer ids, unique in the documents. A null or empty text has no
    words: such a document is never found, and such a query finds nothing. Queries that
    repeat as a whole are answered once. Empty tables give an empty result; other
    columns are ignored."""
    spark = docs.sparkSession
    space = Workspace(spark, "search")
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    queries = queries.select(F.col(f"`{query_id}`").cast("long").alias("query"), F.col(f"`{query_text}`").alias("text"))
    answers = []
    for turn, block in enumerate(_blocks(queries)):
        shape = "id long, n long, words array<int>, times array<int>"
        postings = docs.where("text is not null").mapInArrow(_postings(block.number), shape).where("n > 0")
        postings = space.store(postings, f"postings_{turn}")
        n_docs, n_words = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = np.zeros(len(block.number), np.int64)
        for word, n in postings.select(F.explode("words").alias("word")).groupBy("word").count().collect():
            held[word] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)
        found = postings.where("size(words) > 0").mapInArrow(
            _searched(spark.sparkContext.broadcast((block, held, weights)), n_docs, n_words, k),
            "place int, query long, doc long, score long",
        )
        answers.append(space.store(found.withColumn("turn", F.lit(turn)), f"answers_{turn}"))
        space.discard(f"postings_{turn}")
    if not answers:
        return spark.createDataFrame([], f"`{query_id}` long, rank int, `{id_col}` long, score long")
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    best_first = Window.partitionBy("turn", "place").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return space.finish(ranked.select(F.col("query").alias(query_id), "rank", F.col("doc").alias(id_col), "score"))


def _searched(shared, n_docs: int, n_words: int, k: int):
    """The k best documents of every query among those of each treap of a partition."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, weights = shared.value
        # Words of like frequency have neighbouring rows, and documents of like length
        # neighbouring columns, which keeps the maxima of cells close to what they cover.
        rows = np.argsort(np.argsort(-held, kind="stable"))

        queries = [(first, part, [np.zeros(0, np.int64)] * 3) for first, part in block.parts(rows)]

        def improve(parts: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(parts).sort_by([("n", "ascending"), ("id", "ascending")]).combine_chunks()
            ids, n = table["id"].to_numpy(), table["n"].to_numpy()
            size = table["words"].combine_chunks().value_lengths().to_numpy()
            word, tf = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("words", "times"))
            column = np.repeat(np.arange(len(ids)), size)
            m = 75 + (25 * n * n_docs) // n_words
            impact = weights[word] * ((1_000_000_000 * tf) // (1000 * tf + 12 * m[column]))
            treap = ImpactTreap(rows[word], column, impact)
            for _, part, found in queries:
                found[:] = best_documents(treap, part, ids, k, found)

        parts, cells, n = [], 0, 0
        for batch in batches:
            parts.append(batch)
            cells += len(batch.column(2).flatten())
            n += batch.num_rows
            if cells >= CELLS or n >= DOCUMENTS:
                improve(parts)
                parts, cells, n = [], 0, 0
        if parts:
            improve(parts)
        for first, _, (query, doc, score) in queries:
            names = pa.array([block.ids[first + q] for q in query], pa.int64())
            yield pa.record_batch([(query + first).astype(np.int32), names, doc, score], ["place", "query", "doc", "score"])

    return answer
