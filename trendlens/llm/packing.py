"""Packing of tokenised documents into sequences of one length.

Each document is cut into full windows and one remainder. How many remainders there are
of each length is all that the plan needs: short combinations of lengths that fill a
window exactly are enumerated, non-negative least squares finds how often to use each,
and the whole parts of those numbers are taken. What is left over is packed greedily,
again by counts of lengths. The plan's size depends on the window alone.

Pieces of one length are then numbered across the cluster, and a piece's number tells
its place in the plan, so no task sees more than its own share of the pieces.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendlens.llm.workspace import Workspace

#: Pieces of one length are numbered in so many groups.
GROUPS = 1024
#: Words whose ids a task remembers.
REMEMBERED = 500_000
#: How a byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RUN = re.compile(r" \s|\s ")
_SINGLE = re.compile(r"(?<=\S) (?=\S)")


class WordIds(dict):
    """Ids of texts, as little-endian 32-bit numbers, by a byte-level BPE vocabulary.

    A single space between two other characters always begins a new token, so the text
    from one to the next can be looked up. The ids are those of the ``tokenizers``
    library without added special tokens."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
        ranked = all(vocabulary[a + b] == 256 + k for k, (a, b) in enumerate(pairs))
        if ranked and (model["pre_tokenizer"] or {}).get("type") == "ByteLevel" and not model["normalizer"]:
            # Printable bytes stand for themselves, the others for characters from 256 on.
            shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
            byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*shown}))}
            added = {t["content"]: t["id"] for t in model["added_tokens"]}
            ranks = {bytes(byte[c] for c in token): k for token, k in vocabulary.items() if token not in added}
            own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
            self.encode = lambda text: own.encode(text, allowed_special="all")
        else:
            whole = Tokenizer.from_file(path)
            self.encode = lambda text: whole.encode(text, add_special_tokens=False).ids
            self.of = lambda text: np.array(self.encode(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(" " + word), "<u4").tobytes()
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        first, *rest = _SINGLE.split(text) if _RUN.search(text) else text.split(" ")
        return np.array(self.encode(first), "<u4").tobytes() + b"".join(map(self.__getitem__, rest))


def exact_fills(window: int) -> np.ndarray:
    """All pairs and triples of lengths that fill a window, ascending; pairs begin with 0."""
    a = np.arange(window // 3 + 1)
    first = np.repeat(a, [(window - x) // 2 - max(x, 1) + 1 for x in a])
    second = np.concatenate([np.arange(max(x, 1), (window - x) // 2 + 1) for x in a])
    return np.stack([first, second, window - first - second], axis=1)


def repeat_counts(fills: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to use each fill so that together they use
    the lengths as often as ``counts`` (by length) says.

    Multiplicative steps keep all numbers non-negative and never raise the error."""
    aim = counts.astype(float)
    aim[0] = 0
    wanted = aim[fills].sum(axis=1)
    x = np.full(len(fills), aim.sum() / (3 * len(fills)))
    for _ in range(rounds):
        used = np.bincount(fills.ravel(), np.repeat(x, 3), len(counts))
        used[0] = 0
        x *= wanted / np.maximum(used[fills].sum(axis=1), 1e-12)
    return x


def packing_plan(counts: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of one sequence, number of such sequences), using up all pieces.

    ``counts`` has the number of pieces by length, from 0 to ``window``."""
    left, plan = counts.astype(np.int64).copy(), []
    left[0] = 0
    if left[window]:
        plan.append(((window,), int(left[window])))
        left[window] = 0

    def take(lengths: tuple[int, ...], most: int) -> int:
        kinds, each = np.unique(lengths, return_counts=True)
        n = min(most, int((left[kinds] // each).min()))
        if n > 0:
            left[kinds] -= n * each
            plan.append((lengths, n))
        return n

    if left.any():
        fills = exact_fills(window)
        often = repeat_counts(fills, left)
        for k in np.argsort(-often, kind="stable")[: int((often >= 1).sum())]:
            take(tuple(int(n) for n in fills[k] if n), int(often[k]))
    while left.any():
        lengths, room, free = [], window, left.copy()
        while (fitting := np.flatnonzero(free[: room + 1])).size:
            lengths.append(int(fitting[-1]))
            free[lengths[-1]] -= 1
            room -= lengths[-1]
        take(tuple(lengths), int(left.sum()))
    return plan


def pack_documents(docs: DataFrame, id_col: str, text_col: str, tokenizer: str | None = None, window: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document's tokens are the ids of its text and then ``end_id``; start and length
    count them, and every one lies in exactly one piece. A sequence holds the pieces
    with its sequence_id at their offsets, without gaps, and never more than ``window``
    tokens. ids_crc32 is taken over the piece's ids as little-endian 32-bit numbers.
    ``tokenizer`` is a vocabulary file that every executor has at the same path; by
    default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names there.

    A null or empty text has ``end_id`` alone. Repeated rows are packed like others,
    and an empty table gives an empty result."""
    space = Workspace(docs.sparkSession, "pack_documents")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = ids.of(text.as_py() or "") + end
                size = len(tokens) // 4
                for start in range(0, size, window):
                    piece = tokens[4 * start : 4 * (start + window)]
                    rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), size))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["id", "start", "length", "ids_crc32", "doc_tokens"])

    shape = "id long, start long, length long, ids_crc32 long, doc_tokens long"
    texts = docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`"))
    pieces = space.store(texts.mapInArrow(cut, shape), "pieces")
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "start"), F.lit(GROUPS)))
    sizes = space.store(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "sizes")

    counts = np.zeros(window + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    slots, sequence = [], 0
    begun = np.zeros(window + 1, np.int64)
    for lengths, n in packing_plan(counts, window):
        offset = 0
        for length in lengths:
            slots.append((length, begun[length], sequence, offset))
            begun[length] += n
            offset += length
        sequence += n
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    first = (slots[:, 0] << 48) + slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            slot = np.searchsorted(first, (length << 48) + number, side="right") - 1
            found = [slots[slot, 2] + number - slots[slot, 1], slots[slot, 3]]
            yield pa.record_batch([*batch.columns[:5], *map(pa.array, found)], [*batch.schema.names[:5], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "part").orderBy("id", "start")
    numbered = pieces.withColumn("row", F.row_number().over(inside)).join(starts, ["length", "part"])
    numbered = numbered.select("id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("row") - 1).alias("number"))
    placed = numbered.mapInArrow(place, f"{shape}, sequence_id long, offset long")
    return space.finish(placed.withColumnRenamed("id", id_col))
