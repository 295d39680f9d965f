"""Finding the few rows of a large table that another table names, without a shuffle.

A row's id is hashed to one of a fixed number of bits, and the bits of all named ids are
sent to every task: 16 MB, whatever their number. A row whose bit is unset is surely not
named. Of the others some may not be either, so callers treat them as candidates. With
very many named ids more rows pass, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 27


def _mark(row_id: Column) -> Column:
    return F.pmod(F.xxhash64(row_id.cast("long")), F.lit(MARKS)).cast("int")


class IdMarks:
    """The marks of a table's column ``id``."""

    def __init__(self, ids: DataFrame):
        bit = ids.select(_mark(F.col("id")).alias("bit"))
        word = bit.groupBy(F.shiftright("bit", 5).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 31 as int)))").alias("bits"))
        found, words = word.toArrow(), np.zeros(MARKS // 32, np.uint32)
        words[found["word"].to_numpy()] = found["bits"].to_numpy()
        self._words = ids.sparkSession.sparkContext.broadcast(words)

    def named(self, rows: DataFrame, named: bool = True, id_col: str = "id") -> DataFrame:
        """The rows whose id may be in the table, or those whose id surely is not."""
        shared = self._words

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                mark = batch.column(batch.num_columns - 1).to_numpy()
                held = (shared.value[mark >> 5] >> (mark & 31).astype(np.uint32)) & 1 == 1
                yield batch.select(range(batch.num_columns - 1)).filter(pa.array(held == named))

        return rows.select("*", _mark(F.col(id_col))).mapInArrow(keep, rows.schema)
