"""What the observations say about categories, countries and videos over time.

Every operator takes typed observations and first reduces them to one row per video and
country, day or month, with partial aggregation on the map side. A video that was
scraped many times a day therefore sends few rows through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_ratings(observations: DataFrame) -> DataFrame:
    """category, videos, avg_rating: the mean share of likes among the likes and
    dislikes of a category's videos, each taken from its latest rated observation.

    A rated observation has a date and two counters that are not negative and not both
    0. Of several on a video's latest day, the one with the lowest seq counts."""
    rated = observations.where("trending_date IS NOT NULL AND likes >= 0 AND dislikes >= 0 AND (likes > 0 OR dislikes > 0)")
    newest_first = F.struct(-F.unix_date("trending_date"), "seq")
    latest = rated.groupBy("category", "video_id").agg(F.min_by(F.struct("likes", "dislikes"), newest_first).alias("last"))
    likes, dislikes = F.col("last.likes").cast("double"), F.col("last.dislikes").cast("double")
    return latest.groupBy("category").agg(
        F.count("*").alias("videos"), F.avg(likes / (likes + dislikes)).alias("avg_rating")
    )


def country_spread(observations: DataFrame) -> DataFrame:
    """leader, follower, shared, led, avg_lead_days: for two countries, how many videos
    trended in both, how many of them in the leader first, and by how many days.

    A video's countries are paired with each other, never videos: the pairs of a video
    are bounded by the number of countries and are counted before the shuffle."""
    starts = observations.where("trending_date IS NOT NULL").groupBy("video_id", "country")
    starts = starts.agg(F.min("trending_date").alias("start"))
    by_video = starts.groupBy("video_id").agg(F.collect_list(F.struct("country", "start")).alias("starts")).where(F.size("starts") > 1)
    pairs = by_video.select("starts", F.explode("starts").alias("a")).select("a", F.explode("starts").alias("b"))
    lead = F.datediff("b.start", "a.start")
    return (
        pairs.where("a.country <> b.country")
        .groupBy(F.col("a.country").alias("leader"), F.col("b.country").alias("follower"))
        .agg(
            F.count("*").alias("shared"),
            F.count(F.when(lead > 0, 1)).alias("led"),
            F.avg(F.when(lead > 0, lead)).alias("avg_lead_days"),
        )
        .where("led > 0")
    )


def monthly_category_charts(observations: DataFrame) -> DataFrame:
    """country, month, category, videos, share, rank, previous_rank: the categories of
    a country's trending videos in each month, by number of distinct videos.

    Equal numbers share a rank. previous_rank is the rank in the calendar month just
    before, null if the category did not occur in it."""
    month = F.trunc("trending_date", "month").alias("month")
    videos = observations.where("trending_date IS NOT NULL").select("country", month, "category", "video_id").distinct()
    counts = videos.groupBy("country", "month", "category").agg(F.count("*").alias("videos"))
    chart = Window.partitionBy("country", "month")
    ranked = counts.select(
        "*",
        (F.col("videos") / F.sum("videos").over(chart)).alias("share"),
        F.rank().over(chart.orderBy(F.desc("videos"))).alias("rank"),
    )
    history = Window.partitionBy("country", "category").orderBy("month")
    follows = F.lag("month").over(history) == F.add_months("month", -1)
    return ranked.withColumn("previous_rank", F.when(follows, F.lag("rank").over(history)))


def trending_spells(observations: DataFrame) -> DataFrame:
    """video_id, country, spell, first_day, last_day, days, gap_days: the longest runs
    of consecutive days on which a video trended in a country, numbered by date.

    gap_days counts the days since the spell before, null for the first spell."""
    key = ["video_id", "country"]
    days = observations.where("trending_date IS NOT NULL").select(*key, F.col("trending_date").alias("day")).distinct()
    # Within a run, the date and the row number grow alike.
    run = F.unix_date("day") - F.row_number().over(Window.partitionBy(*key).orderBy("day"))
    runs = days.withColumn("run", run).groupBy(*key, "run").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    in_order = Window.partitionBy(*key).orderBy("first_day")
    return runs.select(
        *key,
        F.row_number().over(in_order).alias("spell"),
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1).alias("days"),
        (F.datediff("first_day", F.lag("last_day").over(in_order)) - 1).alias("gap_days"),
    )


def _first_of_day(observations: DataFrame, *columns: str) -> DataFrame:
    """One row per video, country and trending date: that with the lowest seq."""
    key = ["video_id", "country", "trending_date"]
    first = F.min_by(F.struct(*columns), F.col("seq")).alias("first")
    return observations.where("trending_date IS NOT NULL").groupBy(*key).agg(first).select(*key, "first.*")


def daily_movers(observations: DataFrame) -> DataFrame:
    """country, trending_date, rank, video_id, views_gained, days, views_per_day: how
    many views each video gained since it last trended in a country, ranked by gain a
    day within each country and date.

    Rows without a date or views do not count, and a video's first date in a country
    has no gain. Equal gains rank by video_id."""
    daily = _first_of_day(observations.where("views IS NOT NULL"), "views")
    series = Window.partitionBy("video_id", "country").orderBy("trending_date")
    gains = daily.select(
        "country",
        "trending_date",
        "video_id",
        (F.col("views") - F.lag("views").over(series)).alias("views_gained"),
        F.datediff("trending_date", F.lag("trending_date").over(series)).alias("days"),
    ).where("days IS NOT NULL")
    gains = gains.withColumn("views_per_day", F.col("views_gained") / F.col("days"))
    chart = Window.partitionBy("country", "trending_date").orderBy(F.desc("views_per_day"), "video_id")
    return gains.select(
        "country", "trending_date", F.row_number().over(chart).alias("rank"), "video_id", "views_gained", "days", "views_per_day"
    )


def upload_delays(observations: DataFrame) -> DataFrame:
    """country, category, series, median_days, p90_days: how many days after its upload
    a video first trends in a country, by the category it then has.

    The upload is the earliest publish time given for the video anywhere, as a UTC date.
    The two delays are the smallest that half and nine tenths of the videos keep to.
    Delays are counted before they are put in order, so a category's videos never meet
    in one task; only its distinct delays do."""
    upload = F.to_date(F.min("publish_time")).alias("upload")
    first = F.min_by(F.struct("trending_date", "category"), F.when(F.col("trending_date").isNotNull(), F.struct("trending_date", "seq")))
    starts = observations.groupBy("video_id", "country").agg(F.min("publish_time").alias("publish_time"), first.alias("first"))
    starts = starts.groupBy("video_id").agg(upload, F.collect_list(F.struct("country", "first")).alias("starts"))
    starts = starts.select("upload", F.inline("starts")).where("upload IS NOT NULL AND first IS NOT NULL")
    delay = F.datediff("first.trending_date", "upload").alias("delay")
    counts = starts.groupBy("country", F.col("first.category").alias("category"), delay).agg(F.count("*").alias("n"))
    group = Window.partitionBy("country", "category")
    shares = counts.select("*", F.sum("n").over(group).alias("series"), F.sum("n").over(group.orderBy("delay")).alias("upto"))
    return shares.groupBy("country", "category", "series").agg(
        F.min(F.when(F.col("upto") * 2 >= F.col("series"), F.col("delay"))).alias("median_days"),
        F.min(F.when(F.col("upto") * 10 >= F.col("series") * 9, F.col("delay"))).alias("p90_days"),
    )


def category_titles(observations: DataFrame) -> DataFrame:
    """category_id, category, videos, title: every spelling of a category, with the one
    that most videos of its id have. On a tie the first in binary order is the title."""
    videos = observations.where("category_id IS NOT NULL").select("category_id", "category", "video_id").distinct()
    spellings = videos.groupBy("category_id", "category").agg(F.count("*").alias("videos"))
    best_first = Window.partitionBy("category_id").orderBy(F.desc("videos"), "category")
    return spellings.withColumn("title", F.first("category").over(best_first))
