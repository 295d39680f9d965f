"""Typing and validation of trending fields, for string rows and landed lines.

A row is *usable* for the controversy score when its date, likes and dislikes parse
and none of the date, likes, dislikes and category texts holds '|'. Unusable rows are
flagged, not removed, so that a series whose rows are all unusable still appears
(as Unknown with score 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions import has_pipe, line_field, parse_counter, parse_trending_date, split_fields, strip_line
from trendlens.operators.records import _INDEX, is_header, is_well_formed, pick
from trendlens.sources.tables import HEADER_FIRST_FIELD

# Reasons a landed line cannot be used, in the order they are checked.
REASONS = ("malformed", "header", "pipe", "bad_date", "bad_counter")

_SCORED_TEXTS = ("trending_date", "likes", "dislikes", "category")


def _any_pipe(*names: str) -> Column:
    out = F.lit(False)
    for n in names:
        out = out | has_pipe(n)
    return out


def _no_null(*names: str) -> Column:
    out = F.lit(True)
    for n in names:
        out = out & F.col(n).isNotNull()
    return out


# ----------------------------------------------------------------- string rows


def parse_trending_dates(rows: DataFrame) -> DataFrame:
    """seq, raw trending_date text and its date (null when invalid)."""
    return rows.select("seq", "trending_date", parse_trending_date("trending_date").alias("date"))


def cast_counters(rows: DataFrame) -> DataFrame:
    """seq, likes and dislikes as 64-bit integers (null when invalid)."""
    return rows.select("seq", parse_counter("likes").alias("likes"), parse_counter("dislikes").alias("dislikes"))


def is_keyed() -> Column:
    """Rows with a video and a country that are not loaded header rows."""
    return (
        F.col("video_id").isNotNull()
        & F.col("country").isNotNull()
        & (F.col("video_id") != F.lit(HEADER_FIRST_FIELD))
    )


def mask_unusable(rows: DataFrame) -> DataFrame:
    """Typed, flagged rows: keyed rows only, every one kept, usable or not.
    trending_date is null on unusable rows."""
    date = parse_trending_date("trending_date")
    likes = parse_counter("likes")
    dislikes = parse_counter("dislikes")
    usable = (
        _no_null(*_SCORED_TEXTS)
        & ~_any_pipe(*_SCORED_TEXTS)
        & date.isNotNull()
        & likes.isNotNull()
        & dislikes.isNotNull()
    )
    return rows.where(is_keyed()).select(
        "seq",
        "video_id",
        "country",
        "category",
        F.when(usable, date).alias("trending_date"),
        likes.alias("likes"),
        dislikes.alias("dislikes"),
        usable.alias("usable"),
    )


def typed_rows(rows: DataFrame) -> DataFrame:
    """Keyed rows typed as observations; trending_date is kept whenever it parses."""
    date = parse_trending_date("trending_date")
    likes = parse_counter("likes")
    dislikes = parse_counter("dislikes")
    usable = date.isNotNull() & likes.isNotNull() & dislikes.isNotNull() & _no_null(*_SCORED_TEXTS) & ~_any_pipe(*_SCORED_TEXTS)
    return rows.where(is_keyed()).select(
        "seq",
        "video_id",
        "country",
        "category",
        date.alias("trending_date"),
        likes.alias("likes"),
        dislikes.alias("dislikes"),
        usable.alias("usable"),
    )


def date_errors(rows: DataFrame) -> DataFrame:
    """Keyed, pipe-free rows whose trending date is missing or invalid: the rows
    that would make the controversy job fail if it did not set them aside."""
    bad = parse_trending_date("trending_date").isNull()
    return rows.where(is_keyed() & ~_any_pipe(*_SCORED_TEXTS) & bad).select(
        "seq", "video_id", "country", "trending_date"
    )


def row_rejects(rows: DataFrame) -> DataFrame:
    """seq and reason of the rows set aside by cleaning: loaded headers, rows
    without a video or country, and keyed rows with an invalid date."""
    reason = (
        F.when(F.col("video_id") == F.lit(HEADER_FIRST_FIELD), F.lit("header"))
        .when(F.col("video_id").isNull() | F.col("country").isNull(), F.lit("no_key"))
        .when(parse_trending_date("trending_date").isNull(), F.lit("bad_date"))
    )
    return rows.select("seq", reason.alias("reason")).where(F.col("reason").isNotNull())


# --------------------------------------------------------------- landed lines


def _checked_lines(lines: DataFrame, with_fields: bool = False) -> DataFrame:
    """Lines with the texts the score reads, their parsed values and the first
    check each line fails. With ``with_fields`` the line is also split into its
    field list, and the texts are read from it; otherwise they are cut out of
    the stripped line directly, which is cheaper than a full split."""
    stripped = strip_line("line")
    if with_fields:
        lines = lines.withColumn("fields", split_fields(stripped))
        texts = [pick(n) for n in _SCORED_TEXTS]
    else:
        texts = [line_field(stripped, _INDEX[n]).alias(n) for n in _SCORED_TEXTS]
    r = lines.select("*", is_well_formed().alias("well_formed"), is_header().alias("header"), *texts)
    date = parse_trending_date("trending_date")
    likes = parse_counter("likes")
    dislikes = parse_counter("dislikes")
    reason = (
        F.when(~F.col("well_formed"), F.lit("malformed"))
        .when(F.col("header"), F.lit("header"))
        .when(_any_pipe(*_SCORED_TEXTS), F.lit("pipe"))
        .when(date.isNull(), F.lit("bad_date"))
        .when(likes.isNull() | dislikes.isNull(), F.lit("bad_counter"))
    )
    return r.select("*", date.alias("date"), likes.alias("likes_n"), dislikes.alias("dislikes_n"), reason.alias("reason"))


def keep_where_present(df: DataFrame, column: str, *others: str) -> DataFrame:
    """Rows whose ``column`` is not null, with ``others`` and that column.

    A plain filter on a computed column is pushed below the projection that
    computes it, with the whole expression copied into the filter, so every line
    would be parsed twice. Exploding a list holding the value, or nothing when it
    is null, keeps rows the same way while the value is computed once."""
    return df.select(*others, F.explode(F.array_compact(F.array(column))).alias(column))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every landed line the controversy job cannot use, with the first check it fails."""
    checked = _checked_lines(lines.select("path", "line_no", "line"))
    return keep_where_present(checked, "reason", "path", "line_no", "line")


def line_quality_summary(lines: DataFrame) -> DataFrame:
    """Number of landed lines per first failed check ('ok' when none fails)."""
    checked = _checked_lines(lines.select("path", "line_no", "line"))
    return checked.groupBy(F.coalesce("reason", F.lit("ok")).alias("reason")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Kept landed lines (twelve fields, not a header) typed as observations.

    usable is true when date, likes and dislikes parse and none of the date, likes,
    dislikes and category fields holds '|'. Invalid dates are null, never an error."""
    kept_lines = lines.select("path", "line_no", "line").where(is_well_formed() & ~is_header())
    checked = _checked_lines(kept_lines, with_fields=True)
    usable = (
        F.col("date").isNotNull()
        & F.col("likes_n").isNotNull()
        & F.col("dislikes_n").isNotNull()
        & ~_any_pipe(*_SCORED_TEXTS)
    )
    return checked.select(
        "path",
        "line_no",
        pick("video_id"),
        F.col("date").alias("trending_date"),
        "category",
        F.col("likes_n").alias("likes"),
        F.col("dislikes_n").alias("dislikes"),
        pick("country"),
        usable.alias("usable"),
        F.col("fields").alias("raw_fields"),
    )


def line_rejects(lines: DataFrame) -> DataFrame:
    """path, line_no and reason of the landed lines not kept: malformed or header."""
    reason = F.when(~is_well_formed(), F.lit("malformed")).when(is_header(), F.lit("header"))
    return lines.select("path", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())
