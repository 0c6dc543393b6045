"""Intermediate tables of one job, kept in the cluster's shared folder.

A saved table cuts the lineage that led to it: if an executor is lost, later
stages read the files again instead of repeating the work. Because Spark knows
the size of the files, it broadcasts such a table only when it is small and
otherwise plans a shuffle join whose large partitions it can split.
"""

from __future__ import annotations

import atexit

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from carelens.session import work_dir

_OPEN: set[str] = set()


class Workspace:
    """A fresh folder for the intermediate tables of one run."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = work_dir(spark, purpose)
        self._count = 0
        _OPEN.add(self.root)

    def path(self, name: str) -> str:
        """A path inside the folder that no earlier call has returned."""
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the table read back from its files."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def _remove_all() -> None:
    """Remove the folders made by this process when it ends in good order."""
    context = SparkContext._active_spark_context
    if context is None or context._jsc is None:
        return
    for root in _OPEN:
        path = context._jvm.org.apache.hadoop.fs.Path(root)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


atexit.register(_remove_all)
