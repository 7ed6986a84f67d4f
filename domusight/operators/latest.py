"""Latest version of each keyed record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Written as ``max_by`` over a struct of the row: a sort aggregate with a
    map-side partial step, so a hot key is reduced before the shuffle instead of
    landing whole in one window partition.  Rows sharing key and version must be
    equal for the choice to be well defined.
    """
    columns = df.columns
    best = df.groupBy(*key).agg(F.max_by(F.struct(*columns), F.col(version)).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in columns])
