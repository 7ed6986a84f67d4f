"""Neighbours in sorted order, without sending a whole key to one task.

Rows are cut into slices of similar size that may split a key.  What a row needs from
beyond its slice is small: one marked row per border, or a few rows on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domusight.operators.numbering import consecutive_index
from domusight.session import materialize

BLOCK_ROWS = 50_000  # rows whose neighbours are collected in one task


def with_marked_neighbours(df: DataFrame, key: Sequence[str], order: str, mark: str, buckets: int | None = None) -> DataFrame:
    """Add ``before`` and ``after``: the closest other rows of the same key whose ``mark`` is not NULL.

    Both are structs of ``order`` and ``mark``, NULL where no such row exists.  ``(key, order)`` must be unique
    and not NULL.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = F.when(F.col(mark).isNotNull(), F.struct(order, mark))
    # Materialized once: the rows and the slice borders must see the same slices.
    sliced = materialize(df.repartitionByRange(n, *key, order).select("*", marked.alias("_mark"), F.spark_partition_id().alias("_slice")))
    rows = Window.partitionBy("_slice", *key).orderBy(order)
    past, coming = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    local = sliced.select("*", F.last("_mark", True).over(rows.rowsBetween(*past)).alias("before"),
                          F.first("_mark", True).over(rows.rowsBetween(*coming)).alias("after"))
    # Only keys that cross a border need more: at most two pieces per border, which bounds the broadcast.
    slices = Window.partitionBy(*key)
    pieces = sliced.groupBy("_slice", *key).agg(F.min("_mark").alias("_first"), F.max("_mark").alias("_last")).select(
        "_slice", *key, F.count(F.lit(1)).over(slices).alias("_pieces"),
        F.last("_last", True).over(slices.orderBy("_slice").rowsBetween(*past)).alias("_earlier"),
        F.first("_first", True).over(slices.orderBy("_slice").rowsBetween(*coming)).alias("_later"),
    ).where("_pieces > 1")
    return local.join(F.broadcast(pieces), ["_slice", *key], "left").select(
        *df.columns, F.coalesce("before", "_earlier").alias("before"), F.coalesce("after", "_later").alias("after"))


def with_near_rows(df: DataFrame, key: Sequence[str], order: str, carry: Sequence[str], k: int, name: str,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``name``: an array with the row itself and up to ``k`` rows of the same key on either side in ``order``.

    Its entries hold the columns ``carry``.  ``(key, order)`` must be unique and not NULL.
    """
    size = max(block_rows, k)
    placed = consecutive_index(df, [F.col(c) for c in (*key, order)], "_place", start=0)
    block, inside = F.floor(F.col("_place") / size), F.col("_place") % size
    # The first and last rows of a block also serve its neighbours.
    homes = F.array_compact(F.array(block, F.when(inside < k, block - 1), F.when(inside >= size - k, block + 1)))
    dealt = placed.withColumn("_home", block).withColumn("_block", F.explode(homes))
    around = Window.partitionBy("_block").orderBy("_place").rowsBetween(-k, k)
    near = dealt.withColumn("_near", F.collect_list(F.struct(*key, *carry)).over(around)).where(F.col("_home") == F.col("_block"))
    same = F.filter("_near", lambda row: F.struct(*[row[c] for c in key]) == F.struct(*[F.col(c) for c in key]))
    return near.select(*df.columns, F.transform(same, lambda row: F.struct(*[row[c].alias(c) for c in carry])).alias(name))
