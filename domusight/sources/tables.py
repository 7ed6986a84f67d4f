"""Parquet tables in one folder, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domusight.operators.versioned import path_exists
from domusight.session import use_utc


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` in a UTC session."""
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def listing_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered advertisements, one row per delivery."""
    return read_table(spark, tables_dir, "listing_ads")


def commune_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published commune statistics per property type."""
    return read_table(spark, tables_dir, "commune_stats")


def run_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported run-log lines."""
    return read_table(spark, tables_dir, "run_docs")


def registry_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry lines; a registry that was never written is an empty one."""
    if not path_exists(spark, f"{tables_dir.rstrip('/')}/registry_lines.parquet"):
        use_utc(spark)
        return spark.createDataFrame([], "line_no bigint, line string")
    return read_table(spark, tables_dir, "registry_lines")


def registration_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration requests in arrival order."""
    return read_table(spark, tables_dir, "registration_requests")
