"""Consecutive numbering of rows in a global order, without a single-task sort.

A window ordered over the whole table would move every row into one task. Instead
the rows are range-partitioned on the order keys (a hot key value is split across
partitions by the later keys), sorted inside each partition, counted per partition,
and offset by the counts of the partitions before. Only the per-partition counts,
one row per partition, are gathered and broadcast, so their size is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import checkpoint_root

_PART = "_seq_part"
_POS = "_seq_pos"
_COUNT = "_seq_count"
_OFFSET = "_seq_offset"


_CLEANED = "spark.cleaner.referenceTracking.cleanCheckpoints"


def _checkpoint(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as stored now, for as long as they are in use.

    Spark removes the stored rows once nothing refers to them any more, and the file
    system removes them when the session ends. Other checkpoints of the session are
    handled as its own settings say."""
    spark = df.sparkSession
    checkpoint_root(spark)
    context = spark.sparkContext._jsc.sc()
    before = context.conf().get(_CLEANED, "false")
    context.conf().set(_CLEANED, "true")
    try:
        stored = df.checkpoint(eager=True)
    finally:
        context.conf().set(_CLEANED, before)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stored._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get())
    path.getFileSystem(context.hadoopConfiguration()).deleteOnExit(path)
    return stored


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... following ``order_by`` over all rows.

    Rows that tie on every order key get distinct numbers in an arbitrary order,
    so the keys should be unique (or the tied rows identical)."""
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # Without an explicit count the ranges follow spark.sql.shuffle.partitions and
    # adaptive execution merges neighbouring small ranges; order is kept either way.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ordered = _checkpoint(ranged.sortWithinPartitions(*keys))
    # monotonically_increasing_id puts the partition in the upper 31 bits and the
    # row position inside the partition in the lower 33 bits.
    tagged = ordered.withColumn(_PART, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    numbered = tagged.join(F.broadcast(offsets), _PART).withColumn(name, F.col(_OFFSET) + F.col(_POS) + 1)
    return numbered.drop(_PART, _POS, _OFFSET)
