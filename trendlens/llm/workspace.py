"""Intermediate tables of one run, kept in the shared checkpoint folder.

Operators that read an intermediate result more than once write it as Parquet under
the folder named by ``spark.checkpoint.dir``. Every executor can read it there, so a
lost executor costs a re-read and not a recomputation. ``finish`` stores the result
and removes the intermediate tables of the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.session import work_dir


class Workspace:
    """A new folder for one run; it removes nothing but tables that it wrote itself."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_dir(spark, job)
        self._written: dict[str, str] = {}

    def path(self, name: str) -> str:
        """The folder of a table of this run, to be removed by ``discard``."""
        self._written[name] = f"{self.folder}/{name}"
        return self._written[name]

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and return it as read back."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, *names: str) -> None:
        """Remove tables of this run (all that are left, without names)."""
        jvm, sc = self.spark.sparkContext._jvm, self.spark.sparkContext
        for name in names or tuple(self._written):
            path = jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)

    def finish(self, df: DataFrame) -> DataFrame:
        """Store the result, remove everything else of the run, return the result."""
        path = f"{self.folder}/result"
        df.write.parquet(path)
        self.discard()
        return self.spark.read.schema(df.schema).parquet(path)
