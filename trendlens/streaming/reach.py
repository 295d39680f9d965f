"""Category reach kept current over a stream of landed CSV lines.

Exact distinct counting on a stream needs the distinct values as state. Two
streaming de-duplications keep them: the (category, video, country) triples and
the (category, video) pairs seen so far. Each batch emits only the triples and
pairs that are new; a streaming sum per category turns them into the number of
distinct (video, country) pairs and of distinct videos, whose ratio is the mean
reach. Lines that arrive again (for example after a restart) are dropped by the
de-duplication, so they change nothing.

After every batch the changed categories are written as that batch's change set; the
latest row of each category is the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.operators.records import kept_records, project_reach
from trendlens.streaming.batches import BatchResults, landing_files, read_batches, start_batches

LINE_SCHEMA = "path string, line_no bigint, line string"
REACH_SCHEMA = "category string, avg_countries double, batch bigint"


def reach_updates(lines: DataFrame) -> DataFrame:
    """Streaming category, avg_countries for the categories each batch changes."""
    pairs = project_reach(kept_records(lines)).select("category", "video_id", "country")
    new_pairs = pairs.dropDuplicates(["category", "video_id", "country"]).select(
        "category", F.lit(1).alias("pair"), F.lit(0).alias("video")
    )
    new_videos = pairs.dropDuplicates(["category", "video_id"]).select(
        "category", F.lit(0).alias("pair"), F.lit(1).alias("video")
    )
    totals = new_pairs.unionByName(new_videos).groupBy("category").agg(
        F.sum("pair").alias("pairs"), F.sum("video").alias("videos")
    )
    return totals.select("category", (F.col("pairs") / F.col("videos")).alias("avg_countries"))


def latest_reach(rows: DataFrame) -> DataFrame:
    """The row of each category from the last batch that changed it."""
    return rows.groupBy("category").agg(F.max_by("avg_countries", "batch").alias("avg_countries"), F.max("batch").alias("batch"))


def start_category_reach_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet files of lines (path, line_no, line) landing
    in ``source``. Each batch's changed categories go to
    ``<output>/changes/batch_id=<n>``; ``current_reach`` reads the result."""
    updates = reach_updates(landing_files(spark, source, LINE_SCHEMA, files_per_batch))
    results = BatchResults(output, REACH_SCHEMA, latest_reach)

    def publish(batch: DataFrame, batch_id: int) -> None:
        results.add(batch.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)

    return start_batches(updates, publish, checkpoint, available_now, processing_time)


def current_reach(spark: SparkSession, output: str) -> DataFrame:
    """The stream's current result: category, avg_countries."""
    return latest_reach(read_batches(spark, output, REACH_SCHEMA)).select("category", "avg_countries")
