"""Tables replaced whole, atomically, by writing numbered versions side by side.

A version is ``<table>/v=<number>-<token>``; Spark's committer writes the
``_SUCCESS`` marker only after every file of the version is in place, so
readers take the highest complete version and never see a half-written one.
A job that dies part-way leaves an incomplete folder that is never read; rerunning
it writes a new complete version.  Versions are never deleted here: retention is
left to the storage's own lifecycle rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark uses for it."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, the commit point of a multi-table version."""
    fs, p, _ = _fs(spark, path)
    fs.create(p, True).close()


def versions(spark: SparkSession, table: str, marker: str = "_SUCCESS") -> list[tuple[int, str]]:
    """Complete versions as sorted (number, path) pairs; a number can repeat after a replay."""
    return _versions(spark, table, marker)


def _folders(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """All version folders, complete or not, from one listing."""
    fs, p, _ = _fs(spark, table)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        number = name[2:].split("-", 1)[0]
        if status.isDirectory() and name.startswith("v=") and number.isdigit():
            found.append((int(number), status.getPath().toString()))
    return sorted(found)


def _versions(spark: SparkSession, table: str, marker: str, after: int = -1) -> list[tuple[int, str]]:
    return [(n, path) for n, path in _folders(spark, table) if n > after and path_exists(spark, f"{path}/{marker}")]


def next_number(spark: SparkSession, *tables: str) -> int:
    """The first version number above all that the tables have used, so new data never hides behind old."""
    return 1 + max((n for table in tables for n, _ in _folders(spark, table)), default=0)


def latest_version(spark: SparkSession, table: str, below: int | None = None, marker: str = "_SUCCESS") -> str | None:
    """Path of the highest complete version (optionally below a version number)."""
    for number, path in reversed(_folders(spark, table)):
        if (below is None or number < below) and path_exists(spark, f"{path}/{marker}"):
            return path
    return None


def new_version_path(table: str, number: int) -> str:
    """A fresh folder for version ``number`` of ``table``."""
    return f"{table.rstrip('/')}/v={number:020d}-{uuid.uuid4().hex}"


def write_version(df: DataFrame, table: str, number: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``number`` of ``table`` and return its folder."""
    path = new_version_path(table, number)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def layered_parts(spark: SparkSession, table: str, upto: int | None = None) -> list[str]:
    """Paths of a table kept as a base plus deltas: the last base and the deltas after it.

    ``<table>/delta/v=<n>`` holds what batch ``n`` changed; ``<table>/base/v=<n>``
    holds everything up to batch ``n``.  Replays leave equal copies of a number,
    of which one is read.  ``upto`` reads the table as of batch ``upto``.
    """
    base = latest_version(spark, f"{table}/base", None if upto is None else upto + 1)
    start, parts = (int(base.rsplit("/v=", 1)[1].split("-", 1)[0]), [base]) if base else (0, [])
    picked: dict[int, str] = {}
    for number, path in _versions(spark, f"{table}/delta", "_SUCCESS", start):
        if upto is None or number <= upto:
            picked[number] = path
    return parts + [picked[n] for n in sorted(picked)]


def read_latest(spark: SparkSession, table: str, schema: StructType, below: int | None = None) -> DataFrame:
    """The highest complete version, or an empty table of ``schema``."""
    path = latest_version(spark, table, below)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
