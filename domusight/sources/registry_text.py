"""Registry text files: one entry per line, pipe-delimited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.operators.numbering import consecutive_index
from domusight.operators.versioned import path_exists


def read_registry_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a registry text (file or folder of part files) as ``(line_no, line)``.

    Lines are numbered by file, then position in the file; a missing path is an
    empty registry.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "line_no bigint, line string")
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    return consecutive_index(raw, [F.col("_file"), F.col("_block"), F.col("_pos")], "line_no").select("line_no", "line")


def write_registry_text(lines: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` as text at a new ``path``, part files in line order."""
    lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line").write.mode(
        "errorifexists").text(path)
