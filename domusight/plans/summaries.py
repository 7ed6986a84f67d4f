"""Distinct listings for any period, from stored daily summaries.

A summary is a sketch of the fingerprints published on a day in a commune on a portal.  Sketches merge
without counting a listing twice, so a period is answered from its days alone, and merging the
same rows again changes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.operators import versioned
from domusight.session import job_dir, use_utc
from domusight.sources import tables

FP = "listing_fingerprint"
SKETCH_BITS = 12  # 4096 registers: a standard error of 1.6 %
COMPACT_EVERY = 16
GROUP = ["property_type", "commune", "site"]
DEFAULT_PERIOD = date(2023, 11, 1), date(2024, 1, 31)


def daily_summaries(listings: DataFrame) -> DataFrame:
    """One sketch per day of publication, type, commune and portal; NULL if no fingerprint is known."""
    known = listings.where(F.col("commune_clean").isNotNull())
    return known.groupBy(F.to_date("created_at").alias("day"), "property_type", F.col("commune_clean").alias("commune"), "site").agg(
        F.hll_sketch_agg(FP, F.lit(SKETCH_BITS)).alias("listings"))


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """The stored summaries; a day has one row per delivery that touched it until they are merged."""
    parts = versioned.layered_parts(spark, table)
    # Each part is a folder of days of its own.
    found = spark.read.parquet(parts[0])
    for part in parts[1:]:
        found = found.unionByName(spark.read.parquet(part))
    return found


def add_to_summaries(spark: SparkSession, table: str, delivery: DataFrame, compact_every: int = COMPACT_EVERY) -> None:
    """Store the summaries of newly delivered ads; only their days of publication get new ones.

    Every ``compact_every`` deliveries the summaries of each day are merged.  One writer at a time.
    """
    use_utc(spark)
    number = versioned.next_number(spark, f"{table}/delta", f"{table}/base")
    versioned.write_version(daily_summaries(delivery).hint("rebalance", "day"), f"{table}/delta", number, ["day"])
    if compact_every and number % compact_every == 0:
        merged = read_summaries(spark, table).groupBy("day", *GROUP).agg(F.hll_union_agg("listings").alias("listings"))
        versioned.write_version(merged.hint("rebalance", "day"), f"{table}/base", number, ["day"])


def period_listing_counts(summaries: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Distinct listings published from ``first_day`` to ``last_day``, per portal and over the whole commune."""
    period = summaries.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    # Few rows are left per commune: one per portal.
    portals = period.groupBy(*GROUP).agg(F.hll_union_agg("listings").alias("listings"))
    communes = portals.groupBy("property_type", "commune").agg(F.hll_union_agg("listings").alias("_all"))

    def estimate(sketch: str):
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")

    return portals.join(communes, ["property_type", "commune"]).select(
        *GROUP, estimate("listings").alias("listings_estimate"), estimate("_all").alias("commune_estimate"))


def period_listing_counts_job(spark: SparkSession, tables_dir: str, first_day: date = DEFAULT_PERIOD[0], last_day: date = DEFAULT_PERIOD[1],
                              table: str | None = None) -> DataFrame:
    """Store the daily summaries of ``listing_ads`` and answer one period from them."""
    target = table or f"{job_dir(spark, 'listing_summaries')}/days"
    add_to_summaries(spark, target, tables.listing_ads(spark, tables_dir))
    return period_listing_counts(read_summaries(spark, target), first_day, last_day)
