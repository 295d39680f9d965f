"""Jobs over ``trending_rows``: CSV fields loaded as untyped strings.

Loaded header rows and rows without a video or a country are dropped. Dates and
counters are typed by the rules of trendlens.functions; an invalid value is null,
so these jobs never fail on bad input; they flag or set aside the rows instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import cleaning, ranking, reach, series
from trendlens.plans.sql_text import TOP_TEN_TAIL, counter_sql, date_sql, pipe_sql, series_pairs_cte
from trendlens.session import work_dir
from trendlens.sources.tables import read_rows

_SCORED = ("seq", "video_id", "country", "trending_date", "likes", "dislikes", "category")


def parse_trending_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's trending-date text and the date it names, null when invalid."""
    return cleaning.parse_trending_dates(read_rows(spark, folder, "seq", "trending_date"))


def cast_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's likes and dislikes as 64-bit integers, null when invalid."""
    return cleaning.cast_counters(read_rows(spark, folder, "seq", "likes", "dislikes"))


def mask_unusable(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed rows typed and flagged usable, none removed."""
    return cleaning.mask_unusable(read_rows(spark, folder, *_SCORED))


def date_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed, pipe-free rows with a missing or invalid trending date."""
    return cleaning.date_errors(read_rows(spark, folder, *_SCORED))


def clean_trending_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Type the keyed rows into an observation table with a usable flag.

    Writes ``<output>/observations`` (the typed rows) and ``<output>/quarantine``
    (seq and reason of loaded headers, rows without a key and rows with an invalid
    date) as Parquet tables, and returns the typed table as written."""
    output = output or work_dir(spark, "clean_trending_rows")
    rows = read_rows(spark, folder, *_SCORED)
    typed_path = os.path.join(output, "observations")
    cleaning.typed_rows(rows).write.mode("overwrite").parquet(typed_path)
    cleaning.row_rejects(rows).write.mode("overwrite").parquet(os.path.join(output, "quarantine"))
    return spark.read.parquet(typed_path)


def _masked_days(spark: SparkSession, folder: str) -> DataFrame:
    return series.masked_days(cleaning.mask_unusable(read_rows(spark, folder, *_SCORED)))


def controversy_scores_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every keyed series of the string rows, rows with invalid dates
    set aside as unusable."""
    return series.controversy_scores(_masked_days(spark, folder))


def controversial_videos_skip_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-scoring series of the string rows; rows with invalid dates
    are unusable instead of failing the job."""
    scores = controversy_scores_rows(spark, folder)
    return ranking.top_k(scores).select("video_id", "score", "category", "country")


def _reach_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_rows(spark, folder, "video_id", "category", "country")
    return rows.where(cleaning.is_keyed() & F.col("category").isNotNull())


def category_reach_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Category reach over the keyed rows that have a category."""
    return reach.category_reach(_reach_rows(spark, folder))


def category_reach_rows_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Category reach over the keyed string rows from distinct-count sketches:
    one shuffle and fixed-size state per category, for very large loads."""
    return reach.category_reach_approx(_reach_rows(spark, folder))


# ----------------------------------------------------------------------------
# The same results as SQL over a view named ``trending_rows`` (DuckDB dialect).

KEYED_ROWS_SQL = """
SELECT * FROM trending_rows
WHERE video_id IS NOT NULL AND country IS NOT NULL AND video_id <> 'video_id'"""

TRENDING_DATES_SQL = f"SELECT seq, trending_date, {date_sql('trending_date')} AS date FROM trending_rows"

COUNTERS_SQL = f"SELECT seq, {counter_sql('likes')} AS likes, {counter_sql('dislikes')} AS dislikes FROM trending_rows"

_USABLE = (
    f"(trending_date IS NOT NULL AND likes IS NOT NULL AND dislikes IS NOT NULL AND category IS NOT NULL"
    f" AND NOT ({pipe_sql('trending_date')} OR {pipe_sql('likes')} OR {pipe_sql('dislikes')} OR {pipe_sql('category')})"
    f" AND {date_sql('trending_date')} IS NOT NULL AND {counter_sql('likes')} IS NOT NULL"
    f" AND {counter_sql('dislikes')} IS NOT NULL)"
)

MASKED_ROWS_SQL = f"""
SELECT seq, video_id, country, category,
       CASE WHEN {_USABLE} THEN {date_sql('trending_date')} END AS trending_date,
       {counter_sql('likes')} AS likes, {counter_sql('dislikes')} AS dislikes,
       {_USABLE} AS usable
FROM ({KEYED_ROWS_SQL})"""

TYPED_ROWS_SQL = f"""
SELECT seq, video_id, country, category, {date_sql('trending_date')} AS trending_date,
       {counter_sql('likes')} AS likes, {counter_sql('dislikes')} AS dislikes, {_USABLE} AS usable
FROM ({KEYED_ROWS_SQL})"""

DATE_ERRORS_SQL = f"""
SELECT seq, video_id, country, trending_date FROM ({KEYED_ROWS_SQL})
WHERE NOT ({pipe_sql('trending_date')} OR {pipe_sql('likes')} OR {pipe_sql('dislikes')} OR {pipe_sql('category')})
  AND {date_sql('trending_date')} IS NULL"""

TOP_TEN_SKIPPING_BAD_DATES_SQL = series_pairs_cte(MASKED_ROWS_SQL) + TOP_TEN_TAIL

ROWS_SCORES_SQL = series_pairs_cte(MASKED_ROWS_SQL) + "SELECT video_id, country, category, score FROM scores"

ROWS_CATEGORY_REACH_SQL = f"""
SELECT category, avg(n)::DOUBLE AS avg_countries FROM (
  SELECT category, video_id, count(DISTINCT country) AS n
  FROM ({KEYED_ROWS_SQL}) WHERE category IS NOT NULL GROUP BY category, video_id)
GROUP BY category"""
