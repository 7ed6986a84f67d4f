"""The preceding row of the same key, without sending a whole key to one task.

A window ``lag`` partitioned by key puts every row of a key in one task; a key
holding a third of the table would stall the job.  Here rows are range-sliced
on (key, order) into balanced slices that may split a key, the lag is taken
inside each slice, and the first row of each slice takes the last row of the
slice before it when that row has the same key.  The table of slice tails has
one row per slice, which bounds what is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domusight.session import materialize


def _same_key(left: Sequence[Column], right: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def with_previous(df: DataFrame, key: Sequence[str], order: str, carry: Sequence[str],
                  prefix: str = "previous_", buckets: int | None = None) -> DataFrame:
    """Add ``<prefix><c>`` for every ``c`` in ``carry`` (and ``<prefix><order>``): the values of the
    row before in ``order`` within the same key, NULL for a key's first row.

    ``(key, order)`` must be unique.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k) for k in key] + [F.col(order)]
    # Materialized once: the lag and the slice tails must see the same slices.
    sliced = materialize(df.repartitionByRange(n, *sort).withColumn("_slice", F.spark_partition_id()))
    within = Window.partitionBy("_slice").orderBy(*sort)
    moved = [*key, order, *carry]
    local = sliced.select(
        "*",
        F.row_number().over(within).alias("_pos"),
        *[F.lag(c).over(within).alias(f"_lag_{c}") for c in moved],
    )
    tails = sliced.groupBy("_slice").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in moved]), F.struct(*sort)).alias("_tail"))
    # Slices can be empty: each slice's first row follows the nearest earlier non-empty slice.
    tails = tails.withColumn("_next", F.lead("_slice").over(Window.orderBy("_slice"))).select(
        F.col("_next").alias("_slice"), *[F.col(f"_tail.{c}").alias(f"_tail_{c}") for c in moved])
    joined = local.join(F.broadcast(tails), "_slice", "left")
    inside = (F.col("_pos") > 1) & _same_key([F.col(f"_lag_{k}") for k in key], [F.col(k) for k in key])
    across = (F.col("_pos") == 1) & _same_key([F.col(f"_tail_{k}") for k in key], [F.col(k) for k in key])
    out = joined.select(
        *df.columns,
        *[F.when(inside, F.col(f"_lag_{c}")).when(across, F.col(f"_tail_{c}")).alias(f"{prefix}{c}")
          for c in [order, *carry]],
    )
    return out


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, "inner").select(left["*"], *[right[c] for c in right.columns if c not in keys])


def running_sum(df: DataFrame, group: Sequence[str], order: str, value: str, name: str,
                total: str | None = None, buckets: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group up to this one in
    ``order`` (and ``total``: the group's whole sum).

    Rows are range-sliced on (group, order); sums run inside each slice and are
    shifted by the totals of the group's earlier slices, taken from a table
    with one row per (slice, group) piece.  ``(group, order)`` must be unique.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialized once: the local sums and the slice totals must see the same slices.
    sliced = materialize(df.repartitionByRange(n, *[F.col(g) for g in group], F.col(order)).withColumn(
        "_slice", F.spark_partition_id()))
    local = sliced.withColumn("_local", F.sum(value).over(
        Window.partitionBy("_slice", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = sliced.groupBy("_slice", *group).agg(F.sum(value).alias("_piece"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "_slice", *group,
        F.coalesce(F.sum("_piece").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_piece").over(Window.partitionBy(*group)).alias("_total"),
    )
    out = _null_safe_join(local, pieces, ["_slice", *group]).withColumn(name, F.col("_offset") + F.col("_local"))
    out = out.drop("_slice", "_local", "_offset")
    return out.withColumnRenamed("_total", total) if total else out.drop("_total")
