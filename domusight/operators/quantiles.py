"""Exact continuous quantiles per group, without holding a group in one task.

Spark's ``percentile``/``median`` aggregate keeps every distinct value of a group
in one hash map, which fails for a group holding a large share of a 100 TB
table.  Here values are first counted per (group, value) with a partial
aggregate; running counts per group are then computed over balanced range
slices (``operators.sequence.running_sum``), and each quantile is read off the
two ranks that surround it with one more partial aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusight.operators.sequence import running_sum


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    count_name: str | None = None,
) -> DataFrame:
    """One row per group with a non-NULL value: ``probs`` maps output name to q.

    Quantile q sits at position q*(n-1) of the ascending values and is
    interpolated linearly between its two neighbours (PostgreSQL's
    ``percentile_cont``).  NULL values are skipped; repeated values count each
    time.  Output values are doubles.
    """
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    ranked = (
        running_sum(counted, group, value, "_cnt", "_upto", total="_n")
        .withColumn("_from", F.col("_upto") - F.col("_cnt"))
        .withColumn("_v", F.col(value).cast("double"))
    )
    aggs = [F.max("_n").alias("_n")]
    for name, q in probs.items():
        if not 0.0 <= q <= 1.0:
            raise ValueError(f"quantile {q} outside [0, 1]")
        pos = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((F.col("_from") <= lo) & (lo < F.col("_upto")), F.col("_v"))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when((F.col("_from") <= hi) & (hi < F.col("_upto")), F.col("_v"))).alias(f"_{name}_hi"))
    picked = ranked.groupBy(*group).agg(*aggs)
    out = [F.col(g) for g in group]
    if count_name:
        out.append(F.col("_n").alias(count_name))
    for name, q in probs.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append((lo + (hi - lo) * frac).alias(name))
    return picked.select(*out)
