"""A monthly asking-price index from ads that were priced in several months."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.functions.timeutil import utc_month
from domusight.operators.latest import latest_per_key
from domusight.sources import tables

INDEX_SCHEMA = "property_type string, month string, base_month string, index double, pairs bigint"


def price_changes(listings: DataFrame) -> DataFrame:
    """Summed log price changes between the successive months in which an ad had a price.

    One row per type and pair of months: ``earlier``, ``later``, ``n`` ads and the sum ``change``.
    """
    priced = listings.where(F.col("price") > 0).select("ad_id", "ingested_at", "property_type", F.col("price").cast("double").alias("price"),
                                                      utc_month("ingested_at").alias("month"))
    monthly = latest_per_key(priced, ["ad_id", "month"], "ingested_at")
    # An ad has at most one price per calendar month, which bounds the list.
    prices = monthly.groupBy("ad_id").agg(F.array_sort(F.collect_list(F.struct("month", "price", "property_type"))).alias("prices"))
    pairs = prices.where(F.size("prices") > 1).select(F.explode(F.arrays_zip(
        F.slice("prices", F.lit(1), F.size("prices") - 1).alias("a"), F.slice("prices", F.lit(2), F.size("prices")).alias("b"))).alias("pair"))
    return pairs.groupBy("pair.b.property_type", F.col("pair.a.month").alias("earlier"), F.col("pair.b.month").alias("later")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("pair.b.price") / F.col("pair.a.price"))).alias("change"))


def price_levels(changes: Iterable[tuple[str, str, int, float]]) -> list[tuple[str, str, float, int]]:
    """The index of each month, by least squares over all (earlier, later, n, change).

    Months that no chain of changes connects get levels of their own, each chain relative to its earliest
    month.  Returns month, base month, index and the number of pairs with the month.
    """
    changes = list(changes)
    months = sorted({month for earlier, later, _, _ in changes for month in (earlier, later)})
    place = {month: k for k, month in enumerate(months)}
    weights, sums = np.zeros((len(months), len(months))), np.zeros(len(months))
    for earlier, later, n, change in changes:
        a, b = place[earlier], place[later]
        weights[[a, b], [b, a]] -= n
        weights[[a, b], [a, b]] += n
        sums[a] -= change
        sums[b] += change
    base = np.arange(len(months))
    while True:  # each month takes the earliest base among its neighbours
        linked = np.where(weights != 0, base, len(months)).min(1, initial=len(months))
        if (linked >= base).all():
            break
        base = np.minimum(base, linked)
    free = base != np.arange(len(months))
    levels = np.zeros(len(months))
    if free.any():
        levels[free] = np.linalg.solve(weights[np.ix_(free, free)], sums[free])
    return [(month, months[base[k]], float(100 * np.exp(levels[k])), int(weights[k, k])) for k, month in enumerate(months)]


def asking_price_index(listings: DataFrame) -> DataFrame:
    """The price level of each month per property type, 100 in the first month.

    Only changes of the same ad's price count, so a different mix of properties doesn't move the index.  The
    ads are summed up by pairs of months on the executors; what reaches the driver grows with the
    number of months alone.
    """
    by_type: dict[str, list] = {}
    for property_type, *change in price_changes(listings).collect():
        by_type.setdefault(property_type, []).append(change)
    rows = [(property_type, *row) for property_type, changes in by_type.items() for row in price_levels(changes)]
    return listings.sparkSession.createDataFrame(rows, INDEX_SCHEMA)


def asking_price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly asking-price index of the ads in ``listing_ads``."""
    return asking_price_index(tables.listing_ads(spark, tables_dir))
