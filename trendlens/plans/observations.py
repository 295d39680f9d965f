"""Jobs over the typed ``observations`` table: category reach and controversy."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import ranking, reach, series
from trendlens.session import work_dir
from trendlens.sources.tables import read_observations
from trendlens.sources.text_files import write_text_lines
from trendlens.plans.sql_text import python_quoted_sql, series_pairs_cte

TOP_K_LARGE = 1000


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_observations(spark, folder, "category", "video_id", "country")


def _days(spark: SparkSession, folder: str) -> DataFrame:
    obs = read_observations(spark, folder, "seq", "video_id", "country", "trending_date", "likes", "dislikes", "category")
    return series.observation_days(obs)


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return series.controversy_scores(_days(spark, folder))


# ----------------------------------------------------------------- reach


def category_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Mean number of distinct countries per video, by category."""
    return reach.category_reach(_pairs(spark, folder))


def country_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct countries of each (category, video)."""
    return reach.country_sets(_pairs(spark, folder))


def video_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct country count of each (category, video)."""
    return reach.video_reach(_pairs(spark, folder))


def category_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Category reach from distinct-count sketches, one shuffle, fixed state."""
    return reach.category_reach_approx(_pairs(spark, folder))


def write_category_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Category reach as '<category>: <mean>' lines, written as text files."""
    output = output or work_dir(spark, "category_report")
    result = reach.with_report_line(category_reach(spark, folder)).select("category", "report_line")
    table = os.path.join(output, "table")
    result.write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    write_text_lines(written, "report_line", os.path.join(output, "report"))
    return written


# ------------------------------------------------------------ controversy


def controversy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every (video, country) series."""
    return _scores(spark, folder)


def controversial_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-scoring series."""
    return ranking.top_k(_scores(spark, folder)).select("video_id", "score", "category", "country")


def ranked_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every series with its unique rank."""
    return ranking.ranked_scores(_scores(spark, folder))


def top_k_scores(spark: SparkSession, folder: str, k: int = TOP_K_LARGE) -> DataFrame:
    """The k highest-scoring series with their ranks."""
    best = ranking.top_k(_scores(spark, folder), k)
    return best.select(F.col("rank").cast("bigint").alias("rank"), "video_id", "country", "category", "score")


def controversial_videos_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-scoring series of every country."""
    return ranking.top_k_per_country(_scores(spark, folder))


def write_ranked_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The ten highest-scoring series as tuple text lines, written in rank order."""
    output = output or work_dir(spark, "ranked_report")
    best = ranking.top_k(_scores(spark, folder)).select(
        F.col("rank").cast("int").alias("rank"), ranking.tuple_report_line().alias("report_line")
    )
    table = os.path.join(output, "table")
    best.write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    write_text_lines(written, "report_line", os.path.join(output, "report"), order_by=["rank"])
    return written


def first_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The first usable observation of every (video, country, day)."""
    return series.first_per_day(_days(spark, folder))


def earliest_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category of every series' first usable day, or Unknown."""
    return series.earliest_category(_days(spark, folder))


def first_two_days(spark: SparkSession, folder: str) -> DataFrame:
    """Usable observations on the first two usable days of their series."""
    return series.first_two_days(_days(spark, folder))


def pair_first_days(spark: SparkSession, folder: str) -> DataFrame:
    """Dates and counters of every series' first two usable days."""
    return series.pair_first_days(_days(spark, folder))


def growth_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Dislike growth minus like growth of series with two usable days."""
    return series.growth_gap(_days(spark, folder))


def unknown_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series without any usable observation, with their row counts."""
    return series.unknown_series(_days(spark, folder))


# ----------------------------------------------------------------------------
# The same results stated as SQL over a view named ``observations`` (DuckDB
# dialect). They are written independently of the plans above and serve to check
# them; they are not used to compute anything.

SERIES_PAIRS_CTE = series_pairs_cte("SELECT * FROM observations")

CONTROVERSY_SCORES_SQL = SERIES_PAIRS_CTE + "SELECT video_id, country, category, score FROM scores"

TOP_TEN_SERIES_SQL = SERIES_PAIRS_CTE + """
SELECT video_id, score, category, country FROM scores
ORDER BY score DESC, video_id, country LIMIT 10"""

RANKED_SERIES_SQL = SERIES_PAIRS_CTE + """
SELECT row_number() OVER (ORDER BY score DESC, video_id, country) AS rank,
       video_id, country, category, score
FROM scores"""

TOP_THOUSAND_SERIES_SQL = f"SELECT * FROM ({RANKED_SERIES_SQL}) WHERE rank <= {TOP_K_LARGE}"

TOP_TEN_PER_COUNTRY_SQL = SERIES_PAIRS_CTE + """
SELECT country, rank::INTEGER AS rank, video_id, score, category FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY score DESC, video_id) AS rank
  FROM scores)
WHERE rank <= 10"""


TOP_TEN_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY score DESC, video_id, country)::INTEGER AS rank,
       '(' || {python_quoted_sql('video_id')} || ', ' || CAST(score AS VARCHAR) || ', '
           || {python_quoted_sql('category')} || ', ' || {python_quoted_sql('country')} || ')' AS report_line
FROM ({TOP_TEN_SERIES_SQL})"""

FIRST_PER_DAY_SQL = SERIES_PAIRS_CTE + """
SELECT video_id, country, day AS trending_date, seq, likes, dislikes, category FROM standing"""

EARLIEST_CATEGORY_SQL = SERIES_PAIRS_CTE + """
SELECT video_id, country, CASE WHEN day1 IS NULL THEN 'Unknown' ELSE category1 END AS category FROM pairs"""

FIRST_TWO_DAYS_SQL = SERIES_PAIRS_CTE + """
SELECT d.seq, d.video_id, d.country, d.day AS trending_date, d.likes, d.dislikes, d.category,
       r.n::INTEGER AS day_rank
FROM d JOIN ranked r ON r.video_id = d.video_id AND r.country = d.country AND r.day = d.day
WHERE r.n <= 2"""

PAIR_FIRST_DAYS_SQL = SERIES_PAIRS_CTE + """
SELECT video_id, country, day1, likes1, dislikes1, day2, likes2, dislikes2 FROM pairs"""

GROWTH_GAP_SQL = SERIES_PAIRS_CTE + """
SELECT video_id, country, (dislikes2 - dislikes1) - (likes2 - likes1) AS gap
FROM pairs WHERE day2 IS NOT NULL"""

UNKNOWN_SERIES_SQL = SERIES_PAIRS_CTE + """
SELECT video_id, country, count(*) AS rows FROM d
GROUP BY video_id, country HAVING count(day) = 0"""

VIDEO_REACH_SQL = """
SELECT category, video_id, count(DISTINCT country) AS n_countries
FROM observations GROUP BY category, video_id"""

COUNTRY_SETS_SQL = """
SELECT category, video_id, list(DISTINCT country ORDER BY country) AS countries
FROM observations GROUP BY category, video_id"""

CATEGORY_REACH_SQL = f"""
SELECT category, avg(n_countries)::DOUBLE AS avg_countries
FROM ({VIDEO_REACH_SQL}) GROUP BY category"""

CATEGORY_REPORT_SQL = f"""
SELECT category, category || ': ' || printf('%.2f', avg_countries) AS report_line
FROM ({CATEGORY_REACH_SQL})"""
