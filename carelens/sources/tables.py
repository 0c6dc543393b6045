"""Reading raw extracts and curated tables.

A folder of extracts holds one Parquet table per raw extract
(``<root>/<name>.parquet``). Reads are lazy: Catalyst prunes the columns a
plan does not use and pushes filters such as a measure list into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.schemas import RAW_COLUMNS, raw_schema
from carelens.sources.sinks import current_version


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw extract (or any Parquet table) from a folder.

    The five raw extracts are read with their declared schema, so no file
    footer has to be opened to plan a query.
    """
    reader = spark.read
    if name in RAW_COLUMNS:
        reader = reader.schema(raw_schema(name))
    return reader.parquet(table_path(root, name))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a curated or derived table stored at ``path``, in its current version."""
    return spark.read.parquet(current_version(spark, path) or path)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by its catalog name."""
    return spark.table(name)


class Extracts:
    """The five raw extracts of one release, read lazily from a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.root, name)

    @property
    def hospital_general(self) -> DataFrame:
        return self.read("hospital_general")

    @property
    def measure_dates(self) -> DataFrame:
        return self.read("measure_dates")

    @property
    def effective_care(self) -> DataFrame:
        return self.read("effective_care")

    @property
    def readmissions(self) -> DataFrame:
        return self.read("readmissions")

    @property
    def survey_responses(self) -> DataFrame:
        return self.read("survey_responses")


class LandedExtracts(Extracts):
    """The five raw extracts read from landed CSV folders (``<root>/<name>``).

    Columns are bound by position to the fixed all-string schemas and the
    landing time is parsed back to a timestamp, so every job runs unchanged
    on landed text.
    """

    def read(self, name: str) -> DataFrame:
        from carelens.sources.csv import read_raw, typed_view
        folder = f"{self.root.rstrip('/')}/{name}"
        return typed_view(read_raw(self.spark, current_version(self.spark, folder) or folder, name))
