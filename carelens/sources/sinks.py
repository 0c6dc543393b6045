"""Writing tables so that readers never see a half-written one.

A table is a folder of numbered versions. A version counts once Spark has put
its ``_SUCCESS`` marker there, which it does last and in one step, so readers
always find the previous version or the new one, whole. A stopped write leaves
a version without a marker; the next write takes the same number and replaces it.

``write_table`` stores all rows as a new version. A keyed table is a version with
all its rows and the versions after it, each with the rows of one change; readers
choose among the rows of a key. Now and then the changes are merged into a new
whole version.

A catalog table can follow a folder: each write then points it at the new version.

A version that this process wrote is removed once two newer ones have replaced
it, so queries under way can finish. Versions of earlier runs are left alone.
A table has one writer at a time.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The folder column that tells changes of a keyed table from whole versions, and
#: the column in which readers find the number of a row's version.
LAYER, VERSION = "layer", "_version"
#: Changes between two whole versions, and rows of a change that one task writes.
LEAST_CHANGES, MOST_CHANGES, ROWS_PER_TASK = 8, 100, 1_000_000
_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_written: set[str] = set()


class TableExistsError(RuntimeError):
    """Raised when a write would replace a table without a refresh."""


def _fs(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder in order; none if there is no such folder."""
    fs, jpath = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the whole versions of a table, newest first."""
    found = [f"{path.rstrip('/')}/{n}" for n in _names(spark, path) if n.startswith("version-")]
    return [v for v in reversed(found) if "_SUCCESS" in _names(spark, v)]


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder to read for the table at ``path``; None if there is no table.

    A folder or file without versions, as other programs write it, is its own.
    """
    versions = _versions(spark, path)
    if versions:
        return versions[0]
    plain = [n for n in _names(spark, path) if not n.startswith(("version-", "_"))]
    return path if plain else None


def _catalog_location(spark: SparkSession, name: str) -> str | None:
    """The folder that the catalog table ``name`` is declared over; None if there is none."""
    if not spark.catalog.tableExists(name):
        return None
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return found and _fs(spark, found.data_type)[1].toUri().getPath()


def follow_table(spark: SparkSession, path: str, name: str) -> None:
    """Keep the catalog table ``name`` (quoted for SQL) on the current version of ``path``.

    The name is noted in the table's own folder, so every later write moves the
    catalog table along, whichever session makes it.
    """
    fs, note = _fs(spark, f"{path.rstrip('/')}/_catalog/{quote(name, safe='')}")
    fs.create(note, True).close()


def _move_followers(spark: SparkSession, path: str, version: str) -> None:
    """Point the catalog tables that follow ``path`` at ``version``.

    A table that was dropped, or declared elsewhere since, is left alone.
    """
    root = _fs(spark, path)[1].toUri().getPath()
    for name in map(unquote, _names(spark, f"{path.rstrip('/')}/_catalog")):
        if (_catalog_location(spark, name) or "").startswith(f"{root}/"):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
            spark.catalog.refreshTable(name)


def table_root(path: str) -> str:
    """The table's folder for a path that may name one of its versions."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent if name.startswith("version-") else path.rstrip("/")


def _write_version(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
                   options: dict | None = None) -> str:
    done = _versions(df.sparkSession, path)
    number = int(done[0].rsplit("-", 1)[1]) + 1 if done else 1
    folder = f"{path.rstrip('/')}/version-{number:09d}"
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
       .options(**_MARKER, **(options or {})).partitionBy(*partition_by).save(folder))
    _written.add(folder)
    return folder


def _remove_replaced(spark: SparkSession, replaced: list[str]) -> None:
    """Remove those of the replaced versions that this process wrote."""
    for folder in _written.intersection(replaced):
        fs, jpath = _fs(spark, folder)
        fs.delete(jpath, True)
        _written.discard(folder)


def write_table(df: DataFrame, path: str, mode: str = "error",
                partition_by: list[str] | None = None, fmt: str = "parquet",
                options: dict | None = None) -> str:
    """Write ``df`` as the table at ``path``; return the folder of the new version.

    Mode ``"error"`` refuses if there is a table, ``"overwrite"`` replaces it.
    """
    if mode not in ("error", "overwrite"):
        raise ValueError("mode must be 'error' or 'overwrite'")
    spark = df.sparkSession
    if mode == "error" and current_version(spark, path):
        raise TableExistsError(f"{path} already holds a table; ask for a refresh")
    folder = _write_version(df, path, partition_by or [], fmt, options)
    _move_followers(spark, path, folder)
    _remove_replaced(spark, _versions(spark, path)[2:])
    return folder


def refresh_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` completely (a rerunnable write)."""
    return write_table(df, path, mode="overwrite", partition_by=partition_by)


def _layers(spark: SparkSession, path: str) -> tuple[list[str], list[str], list[str]]:
    """Of a keyed table: the folders of its changes, that of the whole table before
    them, and the versions that this one replaced."""
    changes, versions = [], _versions(spark, path)
    for i, version in enumerate(versions):
        folders = [n for n in _names(spark, version) if "=" in n]
        if f"{LAYER}=whole" in folders:
            return changes, [f"{version}/{LAYER}=whole"], versions[i + 1:]
        changes += [f"{version}/{n}" for n in folders]
    return changes, [], []


def read_layers(spark: SparkSession, path: str, schema) -> DataFrame:
    """All stored rows of a keyed table, outdated ones included, with the number of the
    ``VERSION`` that brought them; no rows if there is no table."""
    changes, whole, _ = _layers(spark, path)
    if not changes + whole:
        return spark.createDataFrame([], schema).withColumn(VERSION, F.lit("").cast("string"))
    number = F.regexp_extract("_metadata.file_path", r".*/version-(\d+)/", 1)
    return spark.read.schema(schema).parquet(*changes, *whole).withColumn(VERSION, number)


def write_change(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Add ``rows`` to a keyed table. Stored rows stay as they are, so a write costs
    what its own rows cost."""
    rows = rows.select("*").persist()
    try:
        count = rows.count()
        if count:
            spread = rows.repartition(1 + count // ROWS_PER_TASK, *keys)
            _write_version(spread.withColumn(LAYER, F.lit("change")), path, [LAYER])
    finally:
        rows.unpersist()


def needs_compaction(spark: SparkSession, path: str) -> bool:
    """Whether the changes are half as large as the whole table before them, or very many."""
    def size(folders: list[str]) -> int:
        return sum(fs.getContentSummary(p).getLength() for fs, p in (_fs(spark, f) for f in folders))

    changes, whole, _ = _layers(spark, path)
    return len(changes) >= LEAST_CHANGES and (len(changes) >= MOST_CHANGES or 2 * size(changes) >= size(whole))


def write_whole(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Store ``rows`` as the whole keyed table, in place of all that was written before."""
    spark = rows.sparkSession
    *_, replaced = _layers(spark, path)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _write_version(rows.repartitionByRange(n, *keys).withColumn(LAYER, F.lit("whole")), path, [LAYER])
    # Queries under way may still read what this version replaces, but nothing older.
    _remove_replaced(spark, replaced)
