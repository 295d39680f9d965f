"""Controversy scores kept current over a stream of observations.

Each batch is reduced to the rows that stand for the first two trending days of its
(video, country) series, with the same operators as the batch jobs: a video seen many
times sends one row per day and task. Those rows are all that is kept. The scores are
computed from the first two days among the kept rows of all batches, so a row that
arrives late with an earlier date displaces the days seen before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendlens.operators import cleaning, series
from trendlens.operators.ranking import top_k
from trendlens.sources.tables import CSV_COLUMNS
from trendlens.streaming.batches import BatchResults, batch_folder, landing_files, read_batches, start_batches

OBSERVATION_SCHEMA = (
    "seq bigint, video_id string, trending_date date, category_id int, category string, "
    "publish_time timestamp, views bigint, likes bigint, dislikes bigint, comment_count bigint, "
    "ratings_disabled boolean, video_error_or_removed boolean, country string"
)
TEXT_ROW_SCHEMA = "seq bigint, " + ", ".join(f"{c} string" for c in CSV_COLUMNS)
DAY_SCHEMA = "order bigint, video_id string, country string, day date, likes bigint, dislikes bigint, category string"


def text_row_days(rows: DataFrame) -> DataFrame:
    """Day table of string rows; those with an invalid date or counter are unusable."""
    return series.masked_days(cleaning.mask_unusable(rows))


def start_controversy_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    keep_top: int | None = None,
    text_rows: bool = False,
) -> StreamingQuery:
    """Start the stream over Parquet files landing in ``source``: typed observations,
    or with ``text_rows`` CSV fields loaded as strings.

    ``current_scores`` and ``current_top`` read the results. With ``keep_top``, the
    top series after each batch are also written to ``<output>/top/batch_id=<n>``."""
    schema = TEXT_ROW_SCHEMA if text_rows else OBSERVATION_SCHEMA
    to_days: Callable[[DataFrame], DataFrame] = text_row_days if text_rows else series.observation_days
    results = BatchResults(output, DAY_SCHEMA, series.first_days)

    def publish(batch: DataFrame, batch_id: int) -> None:
        results.add(series.first_days(to_days(batch)), batch_id)
        if keep_top:
            best = current_top(batch.sparkSession, output, keep_top)
            best.write.mode("overwrite").parquet(batch_folder(output, "top", batch_id))

    landed = landing_files(spark, source, schema, files_per_batch)
    return start_batches(landed, publish, checkpoint, available_now, processing_time)


def current_scores(spark: SparkSession, output: str) -> DataFrame:
    """video_id, country, category, score of every series seen so far."""
    return series.controversy_scores(read_batches(spark, output, DAY_SCHEMA))


def current_top(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    """The k series that rank first so far."""
    return top_k(current_scores(spark, output), k).select("video_id", "score", "category", "country")
