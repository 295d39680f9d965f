"""Controversy of a (video, country) series between its first two trending days.

Input to every operator here is a *day table*: one row per observation with

    order     any orderable value giving arrival order (seq, or (path, line_no))
    video_id, country   the series key, compared exactly
    day       the trending date, null when the row is unusable
    likes, dislikes, category

Day 1 is a series' earliest usable date and day 2 the next later one; on a date
with several usable rows the earliest-arriving one stands for it.

The plan is skew-aware. First the rows of each (series, day) collapse to their
standing row, with partial aggregation on the map side, so a video scraped many
times a day sends one row per day and task. Then a row_number window keyed by
series keeps two days each; Spark pushes that limit below the shuffle
(WindowGroupLimit), so each task sends at most two rows per series. The final
per-series aggregation reuses the window's partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions import has_pipe

KEY = ("video_id", "country")
UNKNOWN = "Unknown"


def observation_usable() -> Column:
    """Usable observation: date, likes and dislikes present, no '|' in category."""
    return (
        F.col("trending_date").isNotNull()
        & F.col("likes").isNotNull()
        & F.col("dislikes").isNotNull()
        & ~has_pipe("category")
    )


def observation_days(observations: DataFrame) -> DataFrame:
    """Day table of typed observations, ordered by seq."""
    return observations.select(
        F.col("seq").alias("order"),
        *KEY,
        F.when(observation_usable(), F.col("trending_date")).alias("day"),
        "likes",
        "dislikes",
        "category",
    )


def masked_days(masked: DataFrame) -> DataFrame:
    """Day table of string rows as typed by ``cleaning.mask_unusable``, ordered by seq."""
    return masked.select(
        F.col("seq").alias("order"), *KEY, F.col("trending_date").alias("day"), "likes", "dislikes", "category"
    )


def _standing(days: DataFrame) -> DataFrame:
    """One row per (series, day): the earliest-arriving row of the day. Unusable
    rows form one null-day row per series, which keeps the series present."""
    first = F.min_by(F.struct("order", "likes", "dislikes", "category"), F.col("order"))
    return days.groupBy(*KEY, "day").agg(first.alias("r"))


def _ranked_days(days: DataFrame) -> DataFrame:
    """The standing rows of each series' first two usable days, with day_rank."""
    by_series = Window.partitionBy(*KEY).orderBy(F.asc_nulls_last("day"))
    ranked = _standing(days).withColumn("day_rank", F.row_number().over(by_series))
    return ranked.where(F.col("day_rank") <= 2)


def first_days(days: DataFrame) -> DataFrame:
    """The rows standing for each series' first two days, as a day table again.

    A series' first two days are among the first two of any part of the rows that
    holds them. So the parts can be reduced one by one, and once more together."""
    return _ranked_days(days).select("r.order", *KEY, "day", "r.likes", "r.dislikes", "r.category")


def first_per_day(days: DataFrame) -> DataFrame:
    """One row per usable (series, day): the row with the lowest order."""
    out = _standing(days.where(F.col("day").isNotNull()))
    return out.select(
        *KEY,
        F.col("day").alias("trending_date"),
        F.col("r.order").alias("seq"),
        F.col("r.likes").alias("likes"),
        F.col("r.dislikes").alias("dislikes"),
        F.col("r.category").alias("category"),
    )


def pair_days(days: DataFrame) -> DataFrame:
    """One row per series with structs d1 and d2 (day, likes, dislikes, category),
    null when the series has no such day."""
    ranked = _ranked_days(days)

    def slot(i: int) -> Column:
        hit = (F.col("day_rank") == i) & F.col("day").isNotNull()
        return F.max(F.when(hit, F.struct("day", "r.likes", "r.dislikes", "r.category"))).alias(f"d{i}")

    return ranked.groupBy(*KEY).agg(slot(1), slot(2))


def pair_first_days(days: DataFrame) -> DataFrame:
    """Dates and counters of each series' first two usable days, side by side."""
    return pair_days(days).select(
        *KEY,
        F.col("d1.day").alias("day1"),
        F.col("d1.likes").alias("likes1"),
        F.col("d1.dislikes").alias("dislikes1"),
        F.col("d2.day").alias("day2"),
        F.col("d2.likes").alias("likes2"),
        F.col("d2.dislikes").alias("dislikes2"),
    )


def _gap() -> Column:
    return (F.col("d2.dislikes") - F.col("d1.dislikes")) - (F.col("d2.likes") - F.col("d1.likes"))


def growth_gap(days: DataFrame) -> DataFrame:
    """Dislike growth minus like growth for series with a day 2, not zeroed."""
    return pair_days(days).where(F.col("d2").isNotNull()).select(*KEY, _gap().alias("gap"))


def earliest_category(days: DataFrame) -> DataFrame:
    """The category of each series' first usable day, or Unknown."""
    return pair_days(days).select(*KEY, _category().alias("category"))


def _category() -> Column:
    return F.when(F.col("d1").isNull(), F.lit(UNKNOWN)).otherwise(F.col("d1.category"))


def _score() -> Column:
    unrated = (F.col("d2.likes") == 0) & (F.col("d2.dislikes") == 0)
    return F.when(F.col("d2").isNull() | unrated, F.lit(0).cast("bigint")).otherwise(_gap())


def controversy_scores(days: DataFrame) -> DataFrame:
    """video_id, country, category, score for every series of the day table.

    score = (dislikes2 - dislikes1) - (likes2 - likes1), 0 when there is no day 2
    or day 2 has 0 likes and 0 dislikes; a series with no usable row is Unknown
    with score 0."""
    return pair_days(days).select(*KEY, _category().alias("category"), _score().alias("score"))


def first_two_days(days: DataFrame) -> DataFrame:
    """Every usable row dated on day 1 or day 2 of its series, same-day repeats
    included, with day_rank 1 or 2.

    The join key is (series, day), so a hot series spreads over its days and no
    task receives more than one day of one series."""
    ranks = _ranked_days(days).where(F.col("day").isNotNull()).select(*KEY, "day", "day_rank")
    rows = days.where(F.col("day").isNotNull())
    return rows.join(ranks, [*KEY, "day"]).select(
        F.col("order").alias("seq"),
        *KEY,
        F.col("day").alias("trending_date"),
        "likes",
        "dislikes",
        "category",
        F.col("day_rank").cast("int").alias("day_rank"),
    )


def unknown_series(days: DataFrame) -> DataFrame:
    """Series none of whose rows is usable, with their row count."""
    agg = days.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("day").isNotNull()).alias("_any_usable")
    )
    return agg.where(~F.col("_any_usable")).select(*KEY, "rows")
