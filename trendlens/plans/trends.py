"""Jobs over the typed ``observations`` table: ratings, spread, charts and spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import trends
from trendlens.sources.tables import read_observations


def category_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Average rating of each category."""
    obs = read_observations(spark, folder, "seq", "video_id", "trending_date", "category", "likes", "dislikes")
    return trends.category_ratings(obs)


def country_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Which countries pick up trending videos before which others."""
    return trends.country_spread(read_observations(spark, folder, "video_id", "country", "trending_date"))


def monthly_category_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Categories of each country's trending videos, month by month."""
    return trends.monthly_category_charts(read_observations(spark, folder, "video_id", "country", "trending_date", "category"))


def trending_spells(spark: SparkSession, folder: str) -> DataFrame:
    """How long each video stayed on a country's trending list, and when it came back."""
    return trends.trending_spells(read_observations(spark, folder, "video_id", "country", "trending_date"))


def daily_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's trending videos day by day, ranked by the views they gain."""
    return trends.daily_movers(read_observations(spark, folder, "seq", "video_id", "country", "trending_date", "views"))


def upload_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after upload videos reach each country's trending list."""
    obs = read_observations(spark, folder, "seq", "video_id", "country", "trending_date", "category", "publish_time")
    return trends.upload_delays(obs)


def category_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The standard title for every delivered spelling of a category."""
    return trends.category_titles(read_observations(spark, folder, "category_id", "category", "video_id"))


# ----------------------------------------------------------------------------
# The same results as SQL over a view named ``observations`` (DuckDB dialect).

CATEGORY_RATINGS_SQL = """
SELECT category, count(*) AS videos, avg(likes::DOUBLE / (likes::DOUBLE + dislikes::DOUBLE)) AS avg_rating
FROM (
  SELECT *, row_number() OVER (PARTITION BY category, video_id ORDER BY trending_date DESC, seq) AS n
  FROM observations
  WHERE trending_date IS NOT NULL AND likes >= 0 AND dislikes >= 0 AND NOT (likes = 0 AND dislikes = 0))
WHERE n = 1 GROUP BY category"""

COUNTRY_SPREAD_SQL = """
WITH starts AS (
  SELECT video_id, country, min(trending_date) AS start FROM observations
  WHERE trending_date IS NOT NULL GROUP BY video_id, country)
SELECT a.country AS leader, b.country AS follower, count(*) AS shared,
       count(*) FILTER (a.start < b.start) AS led,
       avg(b.start - a.start) FILTER (a.start < b.start) AS avg_lead_days
FROM starts a JOIN starts b ON a.video_id = b.video_id AND a.country <> b.country
GROUP BY a.country, b.country HAVING count(*) FILTER (a.start < b.start) > 0"""

MONTHLY_CHARTS_SQL = """
WITH counts AS (
  SELECT country, date_trunc('month', trending_date)::DATE AS month, category, count(DISTINCT video_id) AS videos
  FROM observations WHERE trending_date IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, videos / sum(videos) OVER (PARTITION BY country, month) AS share,
         (SELECT count(*) + 1 FROM counts o
          WHERE o.country = c.country AND o.month = c.month AND o.videos > c.videos)::INTEGER AS rank
  FROM counts c)
SELECT r.*, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p
  ON p.country = r.country AND p.category = r.category AND p.month = r.month - INTERVAL 1 MONTH"""

TRENDING_SPELLS_SQL = """
WITH days AS (SELECT DISTINCT video_id, country, trending_date AS day FROM observations WHERE day IS NOT NULL),
firsts AS (
  SELECT video_id, country, day, row_number() OVER (PARTITION BY video_id, country ORDER BY day) AS n
  FROM days d WHERE NOT EXISTS (
    SELECT 1 FROM days p WHERE p.video_id = d.video_id AND p.country = d.country AND p.day = d.day - 1)),
lasts AS (
  SELECT video_id, country, day, row_number() OVER (PARTITION BY video_id, country ORDER BY day) AS n
  FROM days d WHERE NOT EXISTS (
    SELECT 1 FROM days p WHERE p.video_id = d.video_id AND p.country = d.country AND p.day = d.day + 1))
SELECT f.video_id, f.country, f.n::INTEGER AS spell, f.day AS first_day, l.day AS last_day,
       (l.day - f.day + 1)::INTEGER AS days, (f.day - p.day - 1)::INTEGER AS gap_days
FROM firsts f JOIN lasts l ON l.video_id = f.video_id AND l.country = f.country AND l.n = f.n
LEFT JOIN lasts p ON p.video_id = f.video_id AND p.country = f.country AND p.n = f.n - 1"""


DAILY_MOVERS_SQL = """
WITH daily AS (
  SELECT * FROM observations WHERE trending_date IS NOT NULL AND views IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, country, trending_date ORDER BY seq) = 1),
gains AS (
  SELECT b.country, b.trending_date, b.video_id, b.views - a.views AS views_gained,
         (b.trending_date - a.trending_date)::INTEGER AS days
  FROM daily b ASOF JOIN daily a
    ON a.video_id = b.video_id AND a.country = b.country AND a.trending_date < b.trending_date)
SELECT country, trending_date,
       row_number() OVER (PARTITION BY country, trending_date ORDER BY views_gained / days DESC, video_id)::INTEGER AS rank,
       video_id, views_gained, days, views_gained / days AS views_per_day
FROM gains"""

UPLOAD_DELAYS_SQL = """
WITH uploads AS (
  SELECT video_id, min(publish_time) AS upload FROM observations GROUP BY video_id HAVING upload IS NOT NULL),
starts AS (
  SELECT * FROM observations WHERE trending_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, country ORDER BY trending_date, seq) = 1),
delays AS (SELECT country, category, (trending_date - upload::DATE)::INTEGER AS delay FROM starts JOIN uploads USING (video_id))
SELECT country, category, count(*) AS series,
       quantile_disc(delay, 0.5) AS median_days, quantile_disc(delay, 0.9) AS p90_days
FROM delays GROUP BY country, category"""

CATEGORY_TITLES_SQL = """
WITH spellings AS (
  SELECT category_id, category, count(DISTINCT video_id) AS videos
  FROM observations WHERE category_id IS NOT NULL GROUP BY category_id, category)
SELECT s.*, (SELECT t.category FROM spellings t WHERE t.category_id = s.category_id
             ORDER BY t.videos DESC, t.category LIMIT 1) AS title
FROM spellings s"""
