"""Approximate counterparts of the distinct-count and median reports.

For feeds where exact distinct sets are too costly to shuffle: HyperLogLog++
sketches (``approx_count_distinct``) and Greenwald-Khanna summaries
(``percentile_approx``) are fixed-size partial aggregates, so a group holding a
third of the table costs one bounded sketch per task.  Group sets are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.functions.predicates import active_of_type, select_property_type
from domusight.operators.ranking import top_k
from domusight.plans.market import FP, recent_rows
from domusight.sources import tables

# Relative standard deviation of the distinct-count sketches: the 5% error
# bound of the reports is five standard deviations.
DISTINCT_RSD = 0.01
# Rank error of the median summaries is at most n / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000


def _estimate(column: str) -> F.Column:
    return F.approx_count_distinct(column, DISTINCT_RSD).cast("double")


def approx_portal_distribution(listings: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """Estimated distinct active listings per portal (exact set of portals, NULL included)."""
    counts = active_of_type(listings, property_type).groupBy("site").agg(_estimate(FP).alias("count_estimate"))
    return counts.orderBy(F.col("count_estimate").desc(), F.col("site").asc_nulls_last())


def approx_portal_distribution_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """Estimated distinct active listings per portal; reads ``listing_ads`` from ``tables_dir``."""
    return approx_portal_distribution(tables.listing_ads(spark, tables_dir), property_type)


def approx_top_agencies(listings: DataFrame, property_type: str | None = "apartment", k: int = 10) -> DataFrame:
    """The ``k`` agencies with the highest estimated distinct active listings (the empty name is an agency)."""
    counts = (
        active_of_type(listings, property_type).where(F.col("agency_name").isNotNull())
        .groupBy("agency_name").agg(_estimate(FP).alias("count_estimate"))
    )
    return top_k(counts, [F.col("count_estimate").desc(), F.col("agency_name").asc_nulls_last()], k)


def approx_top_agencies_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment", k: int = 10) -> DataFrame:
    """Estimated top agencies; reads ``listing_ads`` from ``tables_dir``."""
    return approx_top_agencies(tables.listing_ads(spark, tables_dir), property_type, k)


def approx_commune_median_price(listings: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """Per commune: exact number of priced active ads and an approximate median price per m² (a real value)."""
    rows = active_of_type(listings, property_type).where(
        F.col("commune_clean").isNotNull() & F.col("price_per_sqm").isNotNull())
    return rows.groupBy(F.col("commune_clean").alias("commune")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(F.col("price_per_sqm").cast("double"), 0.5, MEDIAN_ACCURACY).alias("median_estimate"),
    )


def approx_commune_median_price_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """Approximate commune medians; reads ``listing_ads`` from ``tables_dir``."""
    return approx_commune_median_price(tables.listing_ads(spark, tables_dir), property_type)


def approx_monthly_inventory(listings: DataFrame, property_type: str | None = "apartment", as_of=None,
                             months: int = 12) -> DataFrame:
    """Estimated distinct new listings per calendar month of the last twelve months (exact set of months)."""
    rows = recent_rows(select_property_type(listings, property_type), as_of, months)
    return rows.groupBy("month").agg(_estimate(FP).alias("new_listings_estimate")).orderBy("month")


def approx_monthly_inventory_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment",
                                 as_of=None) -> DataFrame:
    """Estimated monthly inventory; reads ``listing_ads`` from ``tables_dir``."""
    return approx_monthly_inventory(tables.listing_ads(spark, tables_dir), property_type, as_of)
