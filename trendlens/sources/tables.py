"""The three trending tables and how they are read.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers select only the columns a job needs, so the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


LINES = "trending_lines"
ROWS = "trending_rows"
OBSERVATIONS = "observations"

# The twelve CSV columns of a landed line, in file order.
CSV_COLUMNS = (
    "video_id",
    "trending_date",
    "category_id",
    "category",
    "publish_time",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "ratings_disabled",
    "video_error_or_removed",
    "country",
)
HEADER_FIRST_FIELD = "video_id"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, *columns: str, partitions: int | None = None) -> DataFrame:
    """A table with the given columns. ``partitions`` deals its rows out anew, for a
    table in few files whose rows take long to parse; it costs a shuffle."""
    df = spark.read.parquet(table_path(folder, name))
    df = df.select(*columns) if columns else df
    return df.repartition(partitions) if partitions else df


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV lines as a table: path, line_no, line."""
    return read_table(spark, folder, LINES, "path", "line_no", "line")


def read_rows(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """CSV fields loaded as untyped strings, with their load order seq."""
    return read_table(spark, folder, ROWS, *columns)


def read_observations(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Typed observations with their arrival order seq."""
    return read_table(spark, folder, OBSERVATIONS, *columns)
