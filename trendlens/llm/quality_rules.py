"""Quality verdicts from text counts and a hashed n-gram likelihood ratio.

Two multinomials over hashed one- and two-word sequences describe the corpus: one is
counted over all documents, one over documents that people judged good. A document's
score is the mean log ratio of the two over its own sequences, so it does not depend
on its length. All judged documents are counted, and all of them set the threshold: for
that, each half of them is scored with the counts of the other half, as a document's own
words would raise its score.

All of this is column expressions: each text is scanned once to count and once to
score, and what is gathered is one row per hash bucket. The log ratios reach the texts
by a broadcast join, because constants of that size would fill every plan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.workspace import Workspace

#: Hash buckets of the two multinomials.
BUCKETS = 1 << 16
#: Share of judged good documents that the threshold may cost.
GOOD_LOST = 0.002
#: Counts that are returned for each text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SPACES = " \t\n\x0b\f\r"
_GAP = "[ \\t-\\r]+"
#: Columns of the table that brings the log ratios to the texts.
_TABLE, _WEIGHTS = "_weight_table", "_weights"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, for use inside lambda functions."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, separated by ASCII white space; none for a null."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(F.length(bare), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(F.split(bare, _GAP))


def repeated_words(tokens: Column, width: int = 5) -> Column:
    """Number of words in windows of ``width`` words that a text holds twice or more."""
    later = [F.slice(tokens, k + 1, F.greatest(F.size(tokens) - (width - 1), F.lit(0))) for k in range(width)]
    windows = F.transform(F.arrays_zip(*later), lambda x: F.xxhash64(x))

    def starts(names: Column) -> Column:
        placed = F.sort_array(F.transform(names, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(
            placed,
            lambda s: F.filter(
                s,
                lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
            ),
        )
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        own = F.transform(at, lambda x, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - x, F.lit(width))))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)

    return _let(
        windows,
        lambda names: F.when(F.size(F.array_distinct(names)) == F.size(names), F.lit(0).cast("long")).otherwise(
            _let(starts(names), covered)
        ),
    )


def text_counts(text: Column, tokens: Column) -> dict[str, Column]:
    """The counts that the rules look at, by name."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    symbols = F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))
    return {
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
        "n_symbols": symbols.cast("long"),
        "n_dup_lines": _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
        "n_repeat_words": repeated_words(tokens),
    }


def _bucket(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")


def _pairs(tokens: Column) -> Column:
    """Each word with the next one, which is null for the last."""
    return F.arrays_zip(tokens.alias("a"), F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))).alias("b"))


def fit_weights(texts: DataFrame, good: DataFrame) -> tuple[list[float], list[float], list[float]]:
    """The log ratio of target to corpus share of every bucket, for three targets: all good
    documents, those of half 0 and those of half 1.

    ``texts`` has id and text, ``good`` the ids of the good documents and their half.
    These ids go to every task, so that no text has to move."""
    flagged = texts.join(F.broadcast(good), "id", "left")
    pair = flagged.select("half", F.explode(_pairs(words(F.col("text")))).alias("p")).select("half", "p.*")
    grams = pair.select("half", F.explode(F.array(_bucket(F.col("a")), _bucket(F.col("a"), F.col("b")))).alias("k"))
    counts = grams.groupBy("k").agg(F.count("*"), F.count("half"), F.sum("half")).collect()
    raw, halves = [1.0] * BUCKETS, ([0.0] * BUCKETS, [0.0] * BUCKETS)
    for k, n, good_ones, second in counts:
        raw[k] += n
        halves[1][k] = float(second or 0)
        halves[0][k] = good_ones - halves[1][k]
    both = [a + b for a, b in zip(*halves, strict=True)]
    return _log_ratios(both, raw), _log_ratios(halves[0], raw), _log_ratios(halves[1], raw)


def _log_ratios(target: list[float], raw: list[float]) -> list[float]:
    """The log ratio of the shares that two counts give to every bucket."""
    total, chosen = sum(raw), sum(target)
    # The target is smoothed by the corpus, so an unseen bucket is only mildly telling.
    weight = chosen / 20 + 1
    return [math.log((t + weight * r / total) / (chosen + weight) / (r / total)) for t, r in zip(target, raw, strict=True)]


def likelihood_ratio(tokens: Column, weights: Column) -> Column:
    """Mean log ratio over a text's one- and two-word sequences; 0 without words.

    ``weights`` is an array with the log ratio of every bucket."""

    def add(total: Column, pair: Column) -> Column:
        return total + F.get(weights, _bucket(pair["a"])) + F.get(weights, _bucket(pair["a"], pair["b"]))

    return F.aggregate(_pairs(tokens), F.lit(0.0), add) / F.greatest(2 * F.size(tokens), F.lit(1))


@dataclass(frozen=True)
class QualityModel:
    """The log ratio of each hash bucket, and the score that a document must reach."""

    weights: list[float]
    threshold: float


def _weight_table(spark: SparkSession, *weights: list[float]) -> DataFrame:
    """One row for each list of log ratios: its number and the list, in six digits."""
    rows = [(k, [float(f"{w:.6g}") for w in own]) for k, own in enumerate(weights)]
    return F.broadcast(spark.createDataFrame(rows, f"{_TABLE} int, {_WEIGHTS} array<double>"))


def _scored(rows: DataFrame, weights: DataFrame, counts: tuple[str, ...] = COUNTS, table: Column | None = None) -> DataFrame:
    """``rows`` without its text, with the text's counts, score and base_failed.

    ``table`` is the number of the list in ``weights`` that scores a row, by default 0."""

    def measure(tokens: Column) -> Column:
        own = text_counts(F.col("text"), tokens)
        return F.struct(*(own[n].alias(n) for n in counts), likelihood_ratio(tokens, F.col(_WEIGHTS)).alias("score"))

    # A generated row is computed once, however often later steps refer to its columns.
    rest = [F.col(f"`{c}`") for c in rows.columns if c != "text"]
    rows = rows.join(weights, F.col(_TABLE) == (F.lit(0) if table is None else table))
    known = rows.select(*rest, F.inline(F.transform(F.array(words(F.col("text"))), measure)))
    return known.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))


def fit_quality(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame, label_id: str, label: str) -> QualityModel:
    """Learn from judged documents what good text looks like in this corpus.

    ``labels`` holds 1 for good and 0 for bad documents; rows that are null or fit no
    document are ignored. Without good ones the threshold lets every document pass."""
    space = Workspace(docs.sparkSession, "fit_quality")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    judged = labels.select(F.col(f"`{label_id}`").alias("id"), F.col(f"`{label}`").cast("int").alias("good")).dropna()
    judged = judged.groupBy("id").agg(F.min("good").alias("good")).where("good = 1")
    judged = space.store(judged.select("id", F.pmod(F.hash("id"), F.lit(2)).alias("half")), "judged")
    weights, of_first, of_second = fit_weights(texts, judged)
    halves = _weight_table(docs.sparkSession, of_first, of_second)
    chosen = texts.join(F.broadcast(judged), "id")
    scored = _scored(chosen, halves, ("n_words", "n_repeat_words"), 1 - F.col("half"))
    # Counted by score, rounded down, so that few rows are left for the task that ranks them.
    score = (F.floor(F.col("score") * 10_000) / 10_000).alias("score")
    scored = scored.where("not base_failed").groupBy(score).agg(F.count("*").alias("n"))
    least = scored.agg(F.percentile("score", F.lit(GOOD_LOST), F.col("n"))).first()[0]
    space.discard()
    return QualityModel(weights, -1e9 if least is None else float(least))


def judge_quality(docs: DataFrame, id_col: str, text_col: str, model: QualityModel) -> DataFrame:
    """One row per document: id, the text counts, score, base_failed and kept.

    Words are separated by ASCII white space. base_failed holds for texts of under ten
    words and for those with over a fifth of their words in repeated five-word windows;
    kept is false for them and for texts that score below the threshold. A null text
    counts as empty, repeated rows are judged alike, and an empty table gives an empty
    result; other columns are ignored."""
    texts = docs.select(F.col(f"`{id_col}`").alias(id_col), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    return _scored(texts, _weight_table(docs.sparkSession, model.weights)).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= model.threshold))


def keep_quality(docs: DataFrame, text_col: str, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, in one pass without a join."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    rows = _scored(rows, _weight_table(docs.sparkSession, model.weights), ("n_words", "n_repeat_words"))
    return rows.where(~F.col("base_failed") & (F.col("score") >= model.threshold)).select("row.*")
