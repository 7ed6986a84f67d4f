"""Ordering helpers: explicit NULL placement, global and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_count_then_key(count: str, key: str) -> list[Column]:
    """Largest count first; ties on the key ascending in binary order, NULL last."""
    return [F.col(count).desc(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as one TakeOrderedAndProject."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str | None = None
) -> DataFrame:
    """The first ``k`` rows of each group.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before the
    shuffle, so even a group holding a third of all rows sends at most ``k`` rows
    per input partition to its reducer.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    name = rank or "_rank"
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    ranked = ranked.where(F.col(name) <= k)
    return ranked if rank else ranked.drop(name)


def ordered_array(df: DataFrame, group: Sequence[str], order: Sequence[str], fields: Sequence[str], name: str) -> DataFrame:
    """Nest each group's rows as an array of structs sorted by ``order``.

    Only use on groups of bounded size (for example after ``top_k_per_group``).
    """
    keyed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(f) for f in fields])
    collected = df.groupBy(*group).agg(F.array_sort(F.collect_list(keyed)).alias("_items"))
    return collected.select(
        *group, F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name)
    )
