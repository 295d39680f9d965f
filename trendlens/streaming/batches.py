"""The results of a stream, kept as one Parquet folder for each batch.

A batch writes its rows to ``<output>/changes/batch_id=<n>`` and touches no other
folder. Spark runs a batch that stopped halfway again under the same id, and it then
replaces its own rows only, so no row is lost or counted twice.

Reading combines the rows of all finished batches. So that this stays cheap, every
``merge_every`` batches all rows so far are combined into ``<output>/merged``, and
reading starts from there. The output folder belongs to one checkpoint folder: with a
new checkpoint, start a new output folder as well.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

MERGE_EVERY = 20


def batch_folder(output: str, name: str, batch_id: int) -> str:
    return os.path.join(output, name, f"batch_id={batch_id}")


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def finished_batches(spark: SparkSession, output: str, name: str) -> list[int]:
    """Ids of the batches whose folder under ``<output>/<name>`` is complete."""
    files, pattern = _file_system(spark, os.path.join(output, name, "batch_id=*", "_SUCCESS"))
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in files.globStatus(pattern) or [])


def read_batches(spark: SparkSession, output: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all finished batches, those merged already in their merged form. Only
    merged rows of batches ahead of ``before`` are used, if it is given."""
    merged = [n for n in finished_batches(spark, output, "merged") if before is None or n < before][-1:]
    later = [n for n in finished_batches(spark, output, "changes") if not merged or n > merged[0]]
    folders = [batch_folder(output, "merged", n) for n in merged] + [batch_folder(output, "changes", n) for n in later]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


class BatchResults:
    """Writes the rows of each batch, and merges them now and then.

    ``combine`` reduces rows of several batches; applied to its own results and more
    rows, it must give what it gives for all rows at once."""

    def __init__(self, output: str, schema: str, combine: Callable[[DataFrame], DataFrame], merge_every: int = MERGE_EVERY):
        self.output, self.schema, self.combine, self.merge_every = output, schema, combine, merge_every
        # Folders written by this object: since the last merge, and before it.
        self.recent: list[str] = []
        self.merged: list[str] = []

    def add(self, rows: DataFrame, batch_id: int) -> None:
        self._write(rows, "changes", batch_id)
        if (batch_id + 1) % self.merge_every:
            return
        spark, done = rows.sparkSession, self.recent
        self.recent = []
        self._write(self.combine(read_batches(spark, self.output, self.schema, before=batch_id)), "merged", batch_id)
        # Rows merged just now stay until the next merge, for those who still read them.
        for folder in self.merged:
            files, path = _file_system(spark, folder)
            files.delete(path, True)
        self.merged = done

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        folder = batch_folder(self.output, name, batch_id)
        rows.write.mode("overwrite").parquet(folder)
        self.recent.append(folder)


def start_batches(
    updates: DataFrame,
    publish: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream that hands each batch of ``updates`` to ``publish``: all that has
    arrived and then stop, or one batch per ``processing_time``, or without pause."""
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def landing_files(spark: SparkSession, source: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """A stream of the rows in Parquet files as they land in ``source``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)
