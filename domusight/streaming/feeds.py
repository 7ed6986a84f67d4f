"""The advertisement feed as a stream: current-ads table and live dashboard counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domusight.functions.predicates import PROPERTY_TYPES, is_active, is_named
from domusight.functions.timeutil import days_before
from domusight.operators import versioned
from domusight.plans.market import FP, recent_rows
from domusight.plans.snapshot import COMPACT_EVERY, append_ads_batch, read_current_ads
from domusight.session import job_dir
from domusight.sources.listings import LISTING_SCHEMA
from domusight.streaming.common import file_stream, run_to_end, start, table_stream, version_writer

def listing_feed(spark: SparkSession, folder: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered advertisements arriving as Parquet files in ``folder``."""
    return file_stream(spark, folder, LISTING_SCHEMA, pattern, max_files_per_trigger)


def current_ads_sink(table: str, compact_every: int = COMPACT_EVERY):
    """foreachBatch sink upserting each micro-batch into the current-ads table (cost of the batch)."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_ads_batch(batch.sparkSession, table, batch, compact_every=compact_every)

    return upsert


def load_current_ads(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                     compact_every: int = COMPACT_EVERY):
    """Start the stream keeping ``table`` equal to the latest version of every ad delivered."""
    return start(feed, checkpoint, current_ads_sink(table, compact_every), available_now=available_now)


def feed_of_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``listing_ads`` table of a tables folder read as a stream."""
    return table_stream(spark, tables_dir, "listing_ads", LISTING_SCHEMA)


def listing_ads_stream_load_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed into the current-ads table until caught up; return the table."""
    base = state_dir or job_dir(spark, "ads_stream")
    run_to_end(load_current_ads(spark, feed_of_tables(spark, tables_dir), f"{base}/ads", f"{base}/checkpoint"))
    return read_current_ads(spark, f"{base}/ads")


def monthly_inventory_counts(feed: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """Streaming distinct new listings per (type, month); the distinct set lives in the state store."""
    rows = recent_rows(feed.where(F.col("property_type").isin(*PROPERTY_TYPES)), as_of, months)
    return (
        rows.select("property_type", "month", FP)
        .dropDuplicates(["property_type", "month", FP])
        .groupBy("property_type", "month")
        .agg(F.count(FP).alias("new_listings"))
    )


def portal_counts(feed: DataFrame) -> DataFrame:
    """Streaming distinct active listings per (type, portal)."""
    rows = feed.where(is_active() & F.col("property_type").isin(*PROPERTY_TYPES))
    return (
        rows.select("property_type", "site", FP)
        .dropDuplicates(["property_type", "site", FP])
        .groupBy("property_type", "site")
        .agg(F.count(FP).alias("count"))
    )


def agency_trend_counts(feed: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Streaming agency trend per type: distinct new listings in the last period and the one before."""
    recent_from, previous_from = F.lit(days_before(as_of, days)), F.lit(days_before(as_of, 2 * days))
    rows = feed.where(
        F.col("property_type").isin(*PROPERTY_TYPES) & is_named() & (F.col("created_at") >= previous_from)
    ).select("property_type", "agency_name", FP, (F.col("created_at") >= recent_from).alias("_recent"))
    distinct = rows.dropDuplicates(["property_type", "agency_name", "_recent", FP])
    return distinct.groupBy("property_type", "agency_name").agg(
        F.count(F.when(F.col("_recent"), F.col(FP))).alias("recent"),
        F.count(F.when(~F.col("_recent"), F.col(FP))).alias("previous"),
    ).withColumn("change", F.col("recent") - F.col("previous"))


def run_aggregate(spark: SparkSession, counts: DataFrame, state_dir: str, schema: T.StructType) -> DataFrame:
    """Run a streaming aggregate until caught up, storing each complete result as a version."""
    query = start(counts, f"{state_dir}/checkpoint", version_writer(f"{state_dir}/result"), output_mode="complete")
    run_to_end(query)
    return versioned.read_latest(spark, f"{state_dir}/result", schema)


MONTHLY_SCHEMA = T.StructType([T.StructField("property_type", T.StringType()), T.StructField("month", T.StringType()),
                               T.StructField("new_listings", T.LongType())])
PORTAL_SCHEMA = T.StructType([T.StructField("property_type", T.StringType()), T.StructField("site", T.StringType()),
                              T.StructField("count", T.LongType())])
TREND_SCHEMA = T.StructType([T.StructField("property_type", T.StringType()),
                             T.StructField("agency_name", T.StringType()), T.StructField("recent", T.LongType()),
                             T.StructField("previous", T.LongType()), T.StructField("change", T.LongType())])


def monthly_inventory_stream_job(spark: SparkSession, tables_dir: str, as_of=None, state_dir: str | None = None) -> DataFrame:
    """Stream ``listing_ads`` of ``tables_dir`` into live monthly inventory per type; return the final counts."""
    base = state_dir or job_dir(spark, "monthly_inventory_stream")
    out = run_aggregate(spark, monthly_inventory_counts(feed_of_tables(spark, tables_dir), as_of), base, MONTHLY_SCHEMA)
    return out.orderBy("property_type", "month")


def portal_distribution_stream_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``listing_ads`` of ``tables_dir`` into live portal counts per type; return the final counts."""
    base = state_dir or job_dir(spark, "portal_distribution_stream")
    out = run_aggregate(spark, portal_counts(feed_of_tables(spark, tables_dir)), base, PORTAL_SCHEMA)
    return out.orderBy("property_type", F.col("count").desc(), F.col("site").asc_nulls_last())


def agency_trends_stream_job(spark: SparkSession, tables_dir: str, as_of=None, state_dir: str | None = None) -> DataFrame:
    """Stream ``listing_ads`` of ``tables_dir`` into the live agency trend per type; return the final trend."""
    base = state_dir or job_dir(spark, "agency_trends_stream")
    out = run_aggregate(spark, agency_trend_counts(feed_of_tables(spark, tables_dir), as_of), base, TREND_SCHEMA)
    return out.orderBy("property_type", F.col("change").desc(), F.col("agency_name").asc_nulls_last())


MONTHLY_INVENTORY_STREAM_SQL = """
SELECT property_type, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(DISTINCT listing_fingerprint)::BIGINT AS new_listings
FROM listing_ads
WHERE property_type IN ('apartment', 'house') AND created_at >= TIMESTAMPTZ '2023-01-31 00:00:00+00'
GROUP BY property_type, month ORDER BY property_type, month
"""

PORTAL_DISTRIBUTION_STREAM_SQL = """
SELECT property_type, site, count(DISTINCT listing_fingerprint)::BIGINT AS count
FROM listing_ads WHERE property_type IN ('apartment', 'house') AND status = 'active'
GROUP BY property_type, site ORDER BY property_type, count DESC, site NULLS LAST
"""

AGENCY_TRENDS_STREAM_SQL = """
WITH r AS (
  SELECT property_type, agency_name, listing_fingerprint,
         created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS is_recent
  FROM listing_ads
  WHERE property_type IN ('apartment', 'house') AND agency_name IS NOT NULL AND agency_name <> ''
    AND created_at >= TIMESTAMPTZ '2023-12-02 00:00:00+00')
SELECT property_type, agency_name,
       count(DISTINCT listing_fingerprint) FILTER (WHERE is_recent)::BIGINT AS recent,
       count(DISTINCT listing_fingerprint) FILTER (WHERE NOT is_recent)::BIGINT AS previous,
       (count(DISTINCT listing_fingerprint) FILTER (WHERE is_recent)
        - count(DISTINCT listing_fingerprint) FILTER (WHERE NOT is_recent))::BIGINT AS change
FROM r GROUP BY property_type, agency_name ORDER BY property_type, change DESC, agency_name
"""

LISTING_ADS_STREAM_LOAD_SQL = """
SELECT ad_id, ingested_at AT TIME ZONE 'UTC' AS ingested_at, property_type, listing_fingerprint, status,
       commune_clean, locality_clean, agency_name, site, url, title, price, price_per_sqm, area, bedrooms,
       energy_class, created_at AT TIME ZONE 'UTC' AS created_at, first_seen AT TIME ZONE 'UTC' AS first_seen
FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY ingested_at DESC) AS rn FROM listing_ads)
WHERE rn = 1
"""
