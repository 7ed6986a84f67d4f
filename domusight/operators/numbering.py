"""Consecutive numbering of a whole table without funnelling it through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domusight.session import materialize


def consecutive_index(df: DataFrame, order: Sequence[Column], name: str, start: Column | int = 1,
                      buckets: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (which must be a total order).

    The rows are range-partitioned into ``buckets`` slices, numbered inside each
    slice in sorted order, and shifted by the running total of the slice sizes.
    The slice-size table has at most ``buckets`` rows, which bounds what is
    broadcast; no task sees more than one slice and nothing is shuffled twice.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Each range partition is one slice; once sorted inside the partition, the low
    # 33 bits of monotonically_increasing_id are the row's position in the slice.
    # Materialized once: the positions and the slice sizes must see the same slices.
    numbered = materialize(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_slice").cast("bigint"), 33) + 1)
    )
    sizes = numbered.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_slice", "_offset")
    first = F.lit(start) if isinstance(start, int) else start
    out = numbered.join(F.broadcast(offsets), "_slice")
    return out.withColumn(name, (first + F.col("_offset") + F.col("_pos") - 1).cast("bigint")).drop(
        "_slice", "_pos", "_offset"
    )
