"""64-bit identifiers of words, shingles and byte strings, computed over whole batches.

Everything here works on numpy arrays inside a task. Identifiers depend only on the
hashed content, so tasks on different machines agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MUL = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
#: Bytes of text hashed at a time; one longer text is hashed alone.
CHUNK_BYTES = 4_000_000
#: Bytes of text whose words are hashed at a time; this takes many times the memory.
WORD_BYTES = 1_000_000
#: Characters that separate words.
SPACES = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection, so it adds no collisions)."""
    x = (x ^ (x >> np.uint64(30))) * _MUL[0]
    x = (x ^ (x >> np.uint64(27))) * _MUL[1]
    return x ^ (x >> np.uint64(31))


def seeded(seed: int, n: int) -> np.ndarray:
    """n fixed pseudo-random 64-bit values of a seed."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * _ODD + np.uint64(seed))


def chunks(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that together hold about ``limit`` bytes."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield start, i
            start, held = i, 0
        held += int(size)
    if start < len(sizes):
        yield start, len(sizes)


def word_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of all words of some texts in order, and the number of words of
    each text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = np.isin(data, np.frombuffer(SPACES, np.uint8))
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    power = np.cumprod(np.full(int(lengths.max()), _ODD, np.uint64))
    terms = seeded(1, 256)[data[starts[0] :]] * power[place]
    terms[space[starts[0] :]] = 0
    return mix(np.add.reduceat(terms, starts - starts[0])), counts


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The distinct shingles of ``width`` words of each text, as sorted identifiers.

    A text with fewer words has one shingle, its whole word sequence; a text without
    words has none. Only a few texts are hashed at a time, however many there are."""
    pieces = chunks(np.array([len(t) for t in texts]), WORD_BYTES)
    return [shingles for a, b in pieces for shingles in _shingle_sets(texts[a:b], width)]


def _shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    words, counts = word_ids(texts)
    out, start = [], 0
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = mix(rolled * _ODD + words[k : k + len(rolled)])
    for n in counts:
        if n >= width:
            out.append(np.unique(rolled[start : start + n - width + 1]))
        elif n:
            short = np.full(1, n, np.uint64)
            for word in words[start : start + n]:
                short = mix(short * _ODD + word)
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
        start += n
    return out
