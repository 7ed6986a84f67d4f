"""Rows as JSON objects, the shape API consumers read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_json(df: DataFrame) -> Column:
    """One JSON object per row; NULL fields are kept as ``null`` rather than dropped."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def as_json_lines(df: DataFrame, name: str = "json") -> DataFrame:
    """A one-column DataFrame of JSON objects, nested structs and arrays included."""
    return df.select(row_json(df).alias(name))
