"""Removal of byte passages that occur more than once in a corpus.

A suffix array would order every position of the corpus by what follows it. Finding
the strings of a fixed length that repeat needs less: positions with the same bucket
after refinement to that length. The refinement is that of bucket pointers: a bucket
of strings of length L, read at a position and again L bytes later, gives the bucket
of 2L bytes, and the buckets of one step serve all later ones. A bucket is a 64-bit
identifier of its string, so tasks need not exchange bucket numbers.

1. Buckets of 128 bytes are taken at sampled positions only. Of the 128-byte strings
   within one window of 400 bytes the one with the smallest identifier is its anchor.
   Equal windows have equal anchors, so a window whose anchor stands alone in its
   bucket occurs once. That settles nearly all text that does not repeat.
2. The windows of the remaining anchors are taken in blocks of 32 neighbours. What all
   windows of a block share must repeat, or none of them does; if all that they cover
   together repeats, all of them do.
3. Only blocks between the two, at the edges of repeated passages, are refined to
   single windows.

Buckets are only counted and joined, never gathered, so a passage in a third of all
documents is no special case. Texts that are equal as a whole count as one until the
end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.hashing import chunks, seeded
from trendlens.llm.id_marks import IdMarks
from trendlens.llm.workspace import Workspace

#: Length in bytes of a string that must not occur twice.
WINDOW = 400
GRAM = 128
BLOCK = 32
#: Bytes of text worked on at a time.
CHUNK = 2_000_000
_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_PLACE = np.uint64(0xFFFFFFFF)


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Buckets of strings made of two parts, from the parts' buckets."""
    x = a * _FACTORS[0]
    x += b
    x ^= x >> np.uint64(29)
    x *= _FACTORS[1]
    x ^= x >> np.uint64(32)
    return x


def buckets(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """The bucket of the string of ``length`` bytes (a power of two) at each position."""
    out, step = seeded(seed, 256)[data], 1
    while step < length:
        out = joined(out[:-step], out[step:])
        step *= 2
    return out


def anchors(grams: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, and the first and last window start of each anchor.

    ``ends`` are the ends of the texts that the positions belong to; a window lies
    within one text."""
    span = WINDOW - GRAM + 1
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while 2 * step <= span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[: len(least) - (span - step)], least[span - step :])
    inside = np.zeros(len(least) + 1, np.int8)
    begins = np.concatenate(([0], ends[:-1]))
    whole = ends - begins >= WINDOW
    inside[begins[whole]] += 1
    inside[ends[whole] - WINDOW + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside[:-1]))
    at = (least[starts] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(new[1:], len(at)) - 1 if len(at) else new
    return at[new], starts[new], starts[last]


def _texts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, ends of the texts in them), some rows at a time."""
    raw = column.to_pylist()
    sizes = np.array([len(t) for t in raw], np.int64)
    for a, b in chunks(sizes, CHUNK):
        data = np.frombuffer(b"".join(raw[a:b]), np.uint8)
        if len(data) >= WINDOW:
            yield a, b, data, np.cumsum(sizes[a:b])


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for a, b, data, ends in _texts(batch.column(1)):
            grams = buckets(data, GRAM, 1)
            at, _, _ = anchors(grams, ends)
            text = np.searchsorted(ends, at, side="right")
            place = at - np.concatenate(([0], ends[:-1]))[text]
            yield pa.record_batch([ids[a:b][text], place, grams[at].view(np.int64)], ["id", "at", "gram"])


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of windows at the anchors listed in column 2: what their windows share
    (core), and all that they cover (cover_a, cover_b; null at the edge of a text)."""
    for batch in batches:
        ids, listed = batch.column(0).to_numpy(), batch.column(2).to_pylist()
        for a, b, data, ends in _texts(batch.column(1)):
            begins = np.concatenate(([0], ends[:-1]))
            wanted = np.concatenate([np.array(p, np.int64) + s for p, s in zip(listed[a:b], begins, strict=True)])
            grams = buckets(data, GRAM, 1)
            at, low, high = anchors(grams, ends)
            known = np.isin(at, wanted)
            at, low, high = at[known], low[known], high[known]
            one = joined(grams[:-GRAM], grams[GRAM:])
            two = buckets(data, 2 * GRAM, 2)
            # Blocks count from the anchor back, so that equal texts have equal blocks.
            first, last = (at - high) // BLOCK, (at - low) // BLOCK
            n = last - first + 1
            row = np.repeat(np.arange(len(at)), n)
            block = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + first[row]
            top = at[row] - BLOCK * block
            bottom = top - BLOCK + 1
            text = np.searchsorted(ends, at[row], side="right")
            # With its number, as blocks of two anchors can lie at one place.
            core = joined(joined(one[top], one[top + WINDOW - BLOCK + 1 - 2 * GRAM]), block.astype(np.uint64))
            inside = (bottom >= begins[text]) & (top + WINDOW <= ends[text])
            start = np.where(inside, bottom, 0)
            later = np.where(inside, bottom + WINDOW + BLOCK - 1 - 2 * GRAM, 0)
            cover = [pa.array(joined(x[start], x[later]).view(np.int64), mask=~inside) for x in (one, two)]
            yield pa.record_batch(
                [ids[a:b][text], np.maximum(bottom, low[row]) - begins[text],
                 np.minimum(top, high[row]) - begins[text], core.view(np.int64), *cover],
                ["id", "low", "high", "core", "cover_a", "cover_b"],
            )


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window that starts in the ranges (lows, highs) of columns 2 and 3."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        lows, highs = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        for a, b, data, ends in _texts(batch.column(1)):
            begins = np.concatenate(([0], ends[:-1]))
            text = np.repeat(np.arange(b - a), [len(x) for x in lows[a:b]])
            low = np.concatenate([np.array(x, np.int64) for x in lows[a:b]])
            n = np.concatenate([np.array(x, np.int64) for x in highs[a:b]]) - low + 1
            text = np.repeat(text, n)
            start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
            own = start + begins[text]
            names = []
            for seed in (1, 2):
                half = buckets(data, 2 * GRAM, seed)
                names.append(joined(half[own], half[own + WINDOW - 2 * GRAM]).view(np.int64))
            yield pa.record_batch([ids[a:b][text], start, *names], ["id", "start", "name_a", "name_b"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the windows that start in the ranges of columns 2 and 3."""
    for batch in batches:
        rows = []
        columns = (batch.column(i).to_pylist() for i in range(4))
        for doc, text, lows, highs in zip(*columns, strict=True):
            edge = np.zeros(len(text) + 1, np.int32)
            np.add.at(edge, lows, 1)
            np.add.at(edge, np.array(highs) + WINDOW, -1)
            gone = np.cumsum(edge[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((doc, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        yield pa.record_batch(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _CUT_TYPES, strict=True)], _CUT_NAMES
        )


_CUT_NAMES = ["id", "n_removed", "n_spans", "kept_sha256", "kept"]
_CUT_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
_CUT_SHAPE = "id long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def remove_repeats(docs: DataFrame, id_col: str, text_col: str, with_kept: bool = False) -> DataFrame:
    """Remove each byte covered by a 400-byte string that starts anywhere else too.

    Returns per document: id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 (of the remaining bytes) and, with ``with_kept``, the remaining bytes
    as ``kept``. Texts are taken as UTF-8 bytes, and cuts may fall within a character.
    All occurrences go, the first included; strings are judged on the whole input and
    never cross documents. A null text counts as empty; an empty table gives an empty
    result. Ids must be unique integers; other columns are ignored."""
    space = Workspace(docs.sparkSession, "remove_repeats")
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    whole = docs.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha"))
    whole = space.store(whole, "whole")
    copies = whole.where(f"n_bytes >= {WINDOW}").groupBy("sha").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    copies = space.store(whole.join(copies.where("n > 1"), "sha").select("id", "first"), "copies")

    marks = space.store(docs.mapInArrow(_anchor_rows, "id long, at long, gram long"), "marks")
    marks = marks.join(copies.where("id > first"), "id", "left_anti")
    place = F.struct("id", "at")
    again = marks.groupBy("gram").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b").select("gram")
    again = space.store(again, "again")  # as a table, so that a join can split its largest buckets
    listed = marks.join(again, "gram").groupBy("id").agg(F.collect_list("at").alias("places"))
    listed = space.store(listed, "listed")
    suspects = IdMarks(listed).named(docs).join(listed, "id").select("id", "text", "places")
    suspects = space.store(suspects, "suspects")

    shape = "id long, low long, high long, core long, cover_a long, cover_b long"
    blocks = space.store(suspects.mapInArrow(_block_rows, shape), "blocks")
    cover = ["core", "cover_a", "cover_b"]
    covers = blocks.where("cover_a is not null").groupBy(*cover).agg(
        F.count("*").alias("n"), F.min(F.struct("id", "low", "high")).alias("one")
    )
    covers = space.store(covers, "covers")
    edges = blocks.where("cover_a is null").select("core", F.lit(1).alias("n"), F.struct("id", "low", "high").alias("one"))
    kinds = covers.select("core", "n", "one").unionByName(edges)
    open_cores = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    undecided = kinds.join(open_cores.where("kinds > 1 and least = 1"), "core").select("one.*")
    undecided = undecided.groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("r"))
    undecided = undecided.select("id", F.col("r.low").alias("lows"), F.col("r.high").alias("highs"))
    windows = suspects.select("id", "text").join(undecided, "id").select("id", "text", "lows", "highs")
    windows = windows.mapInArrow(_window_rows, "id long, start long, name_a long, name_b long")
    windows = space.store(windows, "windows")
    name = ["name_a", "name_b"]
    twice = windows.groupBy(*name).agg(F.count("*").alias("n")).where("n > 1").select(*name)
    twice = space.store(twice, "twice")

    gone = blocks.join(covers.where("n > 1").select(*cover), cover).select("id", "low", "high")
    gone = gone.unionByName(windows.join(twice, name).select("id", F.col("start").alias("low"), F.col("start").alias("high")))
    gone = gone.groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("r"))
    gone = gone.select("id", F.col("r.low").alias("lows"), F.col("r.high").alias("highs"))
    cut = suspects.select("id", "text").join(gone, "id").select("id", "text", "lows", "highs")
    cut = cut.mapInArrow(_cut, _CUT_SHAPE)
    cut = space.store(cut if with_kept else cut.drop("kept"), "cut")

    # Texts that lose nothing are returned from where they are.
    own = [F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")]
    copied = copies.select("id", F.lit(True).alias("copied"))
    changed = IdMarks(copied.select("id").unionByName(cut.select("id")))
    some = changed.named(docs).select("*", *own).join(copied, "id", "left").join(cut, "id", "left")
    zero = F.lit(0).cast("long")
    columns = [
        F.col("id").alias(id_col),
        "n_bytes",
        F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", zero)).alias("n_removed"),
        F.when(F.col("copied"), 1).otherwise(F.coalesce("n_spans", zero)).cast("long").alias("n_spans"),
        F.when(F.col("copied"), F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
    ]
    same = [F.col("id").alias(id_col), "n_bytes", zero.alias("n_removed"), zero.alias("n_spans"), F.col("sha").alias("kept_sha256")]
    if with_kept:
        columns.append(F.when(F.col("copied"), F.lit(b"")).otherwise(F.coalesce("kept", "text")).alias("kept"))
        same.append(F.col("text").alias("kept"))
    rest = changed.named(docs, named=False).select("*", *own)
    return space.finish(some.select(*columns).unionByName(rest.select(*same)))
