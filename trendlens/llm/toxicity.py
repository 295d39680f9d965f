"""Toxic passages by maximum-scoring segments of word log-odds.

Judged documents tell how much likelier a word is in toxic than in other ones. The log
of that ratio is smoothed by a Dirichlet prior with the words' shares in all judged
documents, and moved towards zero by its standard error, so a word seen a few times
says nothing. Inflected forms share stems, so a word takes the most telling value among
its own and those of its first letters.

A text is then a row of scores, most of them slightly negative. Its maximal segments
are found in one pass: runs whose sum cannot grow at either end. Chance alone makes
high sums in long texts. For scores with a negative mean the best of n words follows an
extreme-value distribution, P(best >= s) = 1 - exp(-K n exp(-decay s)). It turns the
sum of each segment into its surprise in a harmless text; the surprises of a text are
added, and a logistic curve fitted to the judged documents makes a probability of that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.hashing import chunks, mix, seeded
from trendlens.llm.workspace import Workspace

#: Judged documents to learn from at most, which bounds what is sent to every task.
JUDGED = 200_000
#: Word counts are kept in this many hash buckets, whatever the vocabulary.
BUCKETS = 1 << 20
#: Lengths in bytes of the beginnings of words that are scored besides whole words.
STEMS = (4, 5, 6, 7)
#: Weight of the Dirichlet prior, in documents.
PRIOR = 20.0
#: Standard errors by which a log ratio is moved towards zero.
ERRORS = 3.0
#: What every word costs, so that a segment ends where toxic words do.
DRIFT = 0.5
#: Surprise from which a segment counts as a passage: one in e**2 harmless texts has one.
LEAST_SURPRISE = 2.0
#: Width of the bins in which word scores are counted.
BIN = 0.05

_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of every word and its stems (a row per word), the place of each word in
    the joined texts, its length, and the number of words of each text.

    Words are runs of ASCII letters and digits and of all other non-ASCII characters."""
    data = np.frombuffer(b" ".join(texts).translate(_LETTERS) + b" ", np.uint8)
    space = data == 32
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    counts = np.diff(np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])), prepend=0)
    if not len(starts):
        return np.zeros((0, len(STEMS) + 1), np.int64), starts, starts, counts
    length = ends - starts
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    power = seeded(5, int(length.max()) + 1) | np.uint64(1)
    terms = np.where(space, np.uint64(0), seeded(3, 256)[data] * power[np.where(space, 0, place)])
    upto = np.concatenate(([np.uint64(0)], np.cumsum(terms, dtype=np.uint64)))
    names = [upto[ends] - upto[starts]]
    names += [upto[starts + np.minimum(length, n)] - upto[starts] + np.uint64(n) for n in STEMS]
    return (mix(np.stack(names, 1)) % np.uint64(BUCKETS)).astype(np.int64), starts, length, counts


def log_ratios(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """Log odds ratio of each bucket between toxic and other documents, from the numbers
    of documents that hold it, towards zero by ``ERRORS`` standard errors."""
    share = PRIOR * (toxic + other) / max(1, n_toxic + n_other)
    a, b = toxic + share + 0.1, other + share + 0.1
    odds = np.log(a / (n_toxic + PRIOR + 0.2 - a + 1e-9)) - np.log(b / (n_other + PRIOR + 0.2 - b + 1e-9))
    return np.sign(odds) * np.maximum(0, np.abs(odds) - ERRORS * np.sqrt(1 / a + 1 / b))


def segments(sums: np.ndarray, at: list[int]) -> list[tuple[int, int]]:
    """All maximal scoring segments of a row of scores, as (first, end).

    ``sums`` are the running sums, starting with 0, and ``at`` the places of the
    positive scores; only there can a segment begin or end."""
    found: list[tuple[int, int, float, float]] = []
    for k in at:
        first, end, low, high = k, k + 1, sums[k], sums[k + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= high:
                found.append((first, end, low, high))
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
    return [(a, b) for a, b, _, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Log ratio of each bucket, the extreme-value distribution of harmless texts, and
    the logistic curve over (1, summed surprise, summed score)."""

    ratios: np.ndarray
    decay: float = 1.0
    rate: float = 1.0
    curve: tuple[float, float, float] = (-10.0, 0.0, 0.0)

    def surprise(self, score: float, n_words: int) -> float:
        """Minus the log of the chance that a harmless text has a segment like this."""
        z = self.decay * score - np.log(self.rate * n_words)
        return float(z if z > 30 else -np.log(-np.expm1(-np.exp(-z))))


def _word_scores(texts: list[bytes], ratios: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text the score of every word, its place and its length."""
    words, places, lengths, counts = pieces(texts)
    ratio = ratios[words]
    score = ratio[np.arange(len(words)), np.abs(ratio).argmax(1)] - DRIFT if len(words) else np.zeros(0)
    word, begin = 0, 0
    for text, n in zip(texts, counts, strict=True):
        own = slice(word, word + n)
        yield score[own], places[own] - begin, lengths[own]
        word, begin = word + n, begin + len(text) + 1


def _scored_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(first word, end, sum) of every maximal scoring segment."""
    at = np.flatnonzero(scores > 0)
    if not len(at):
        return []
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    return [(a, b, float(sums[b] - sums[a])) for a, b in segments(sums, at.tolist())]


def _bytes(column: pa.Array) -> list[bytes]:
    return [(t or "").encode() for t in column.to_pylist()]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a task that hold each bucket, toxic (column 0) and other ones."""
    held = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        toxic, texts = batch.column(0).to_numpy(), _bytes(batch.column(1))
        for a, b in chunks(np.array([len(t) for t in texts])):
            words, _, _, counts = pieces(texts[a:b])
            own = np.repeat(np.arange(b - a), counts)
            once = np.unique((own[:, None] * BUCKETS + words).ravel())
            kind = toxic[a:b][once // BUCKETS]
            for k in (0, 1):
                held[k] += np.bincount(once[kind == k] % BUCKETS, minlength=BUCKETS)
    some = np.flatnonzero(held.any(0))
    yield pa.record_batch([some, held[1][some], held[0][some]], ["bucket", "toxic", "other"])


def _summaries(ratios: np.ndarray):
    """For each judged document its number of words and its segments' sums. The first one
    of some documents at a time also has how many words of the harmless ones among them
    fall into each bin, of the words that tell anything."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, texts = batch.column(0).to_pylist(), _bytes(batch.column(1))
            for a, b in chunks(np.array([len(t) for t in texts])):
                n, sums, telling = [], [], [np.zeros(0)]
                for kind, (scores, _, _) in zip(toxic[a:b], _word_scores(texts[a:b], ratios), strict=True):
                    n.append(len(scores))
                    sums.append([x for _, _, x in _scored_segments(scores)])
                    if not kind:
                        telling.append(scores[scores != -DRIFT])
                bins = np.unique(np.rint(np.concatenate(telling) / BIN).astype(np.int32), return_counts=True)
                bins = [list(zip(*(x.tolist() for x in bins), strict=True))] + [None] * (b - a - 1)
                yield pa.record_batch(
                    [batch.column(0).slice(a, b - a), pa.array(n, pa.int64()), pa.array(sums, pa.list_(pa.float64())),
                     pa.array(bins, pa.map_(pa.int32(), pa.int64()))],
                    ["toxic", "n_words", "sums", "bins"],
                )

    return summarise


def _decay(scores: np.ndarray, counts: np.ndarray) -> float:
    """The positive solution of mean(exp(decay * score)) = 1."""
    low, high = 0.0, 1.0

    def mean(x: float) -> float:
        return float((counts * np.exp(np.minimum(x * scores, 600))).sum() / counts.sum())

    while mean(high) < 1 and high < 1000:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return high


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a slightly damped logistic regression."""
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(b))
        b += np.linalg.solve(slope, x.T @ (y - p) - 1e-3 * b)
    return b


def _evidence(model: ToxicityModel) -> list[Column]:
    """Columns: summed surprise of a document's passages, and the sum of all segments."""

    def surprise(score: Column) -> Column:
        z = model.decay * score - F.log(model.rate * F.col("n_words"))
        return F.when(z > 30, z).otherwise(-F.log(-F.expm1(-F.exp(-z))))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda done, x: done + x)

    passages = F.filter(F.transform("sums", surprise), lambda x: x >= LEAST_SURPRISE)
    return [total(passages).alias("surprise"), total(F.col("sums")).alias("total")]


def fit_toxicity(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame, label_id: str, label: str) -> ToxicityModel:
    """Learn from judged documents what toxic text looks like.

    ``labels`` holds 1 for toxic and 0 for other documents; rows that are null or fit no
    document are ignored, and so are further copies of a text. At most ``JUDGED`` of
    them are used. Without toxic ones every text gets a score near zero."""
    space = Workspace(docs.sparkSession, "fit_toxicity")
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).dropna()
    judged = labels.select(F.col(f"`{label_id}`").alias("id"), F.col(f"`{label}`").cast("int").alias("toxic")).dropna()
    judged = judged.where("toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    judged = space.store(judged.orderBy(F.xxhash64("id"), "id").limit(JUDGED), "judged")
    named = docs.join(F.broadcast(judged), "id").select(F.xxhash64("text").alias("name"), "id", "toxic")
    first = space.store(named.groupBy("name").agg(F.min(F.struct("id", "toxic")).alias("d")).select("d.*"), "first")
    texts = docs.join(F.broadcast(first), "id").select("toxic", "text")

    sizes = {toxic: n for toxic, n in first.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        space.discard()
        return ToxicityModel(np.zeros(BUCKETS, np.float32))
    held = texts.mapInArrow(_count_words, "bucket long, toxic long, other long").groupBy("bucket")
    held = held.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toArrow()
    counts = np.zeros((2, BUCKETS))
    for k, name in enumerate(("toxic", "other")):
        counts[k, held["bucket"].to_numpy()] = held[name].to_numpy()
    ratios = log_ratios(counts[0], counts[1], sizes[1], sizes.get(0, 0)).astype(np.float32)

    shape = "toxic int, n_words long, sums array<double>, bins map<int,long>"
    seen = space.store(texts.mapInArrow(_summaries(ratios), shape), "seen")
    bins = seen.select(F.explode("bins").alias("bin", "n")).groupBy("bin").agg(F.sum("n")).collect()
    seen = seen.where("n_words > 0")
    harmless = seen.where("toxic = 0")
    n_words = harmless.agg(F.sum("n_words")).first()[0] or 0
    telling = sum(n for _, n in bins)
    decay = _decay(
        np.array([-DRIFT] + [k * BIN for k, _ in bins]), np.array([n_words - telling + 1] + [n for _, n in bins], float)
    )
    best = F.coalesce(F.array_max("sums"), F.lit(0.0))
    n, spread = harmless.agg(F.count("*"), F.sum(F.col("n_words") * F.exp(-decay * best))).first()
    model = ToxicityModel(ratios, decay, n / spread if n else 1.0)
    rows = seen.select("toxic", *_evidence(model)).toArrow()
    x = np.stack([np.ones(rows.num_rows), rows["surprise"].to_numpy(), rows["total"].to_numpy()], 1)
    space.discard()
    return ToxicityModel(ratios, decay, model.rate, tuple(_logistic(x, rows["toxic"].to_numpy()).tolist()))


def score_toxicity(docs: DataFrame, id_col: str, text_col: str, model: ToxicityModel) -> DataFrame:
    """One row per document: its id, score and passages.

    The score lies between 0 and 1 and grows with the evidence; a null text counts as
    empty and gets the score of a text without toxic words. ``passages`` lists every
    significant toxic passage as (start, end, surprise), in characters, end exclusive.
    Repeated rows are scored alike and an empty table gives an empty result; other
    columns are ignored. Ids must be integers."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        base, by_surprise, by_total = model.curve
        for batch in batches:
            texts = _bytes(batch.column(1))
            for a, b in chunks(np.array([len(t) for t in texts])):
                chances, found = [], []
                for text, (scores, place, length) in zip(texts[a:b], _word_scores(texts[a:b], model.ratios), strict=True):
                    surprises, total, passages = 0.0, 0.0, []
                    for first, end, value in _scored_segments(scores):
                        surprise, total = model.surprise(value, len(scores)), total + value
                        if surprise >= LEAST_SURPRISE:
                            surprises += surprise
                            start, stop = int(place[first]), int(place[end - 1] + length[end - 1])
                            start = len(text[:start].decode())
                            passages.append((start, start + len(text[int(place[first]) : stop].decode()), surprise))
                    x = base + by_surprise * surprises + by_total * total
                    chances.append(1 / (1 + np.exp(-np.clip(x, -30, 30))))
                    found.append([dict(zip(("start", "end", "surprise"), p, strict=True)) for p in passages])
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("surprise", pa.float64())]))
                yield pa.record_batch(
                    [batch.column(0).slice(a, b - a), pa.array(chances, pa.float64()), pa.array(found, kind)], [id_col, "score", "passages"]
                )

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias(id_col), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(score, f"`{id_col}` long, score double, passages array<struct<start:long,end:long,surprise:double>>")
