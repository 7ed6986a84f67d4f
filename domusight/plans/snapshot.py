"""Stored listing tables: the market snapshot and the current-ads table.

The snapshot is replaced whole by writing a new version beside the old one
(see ``operators.versioned``); a version becomes visible only once complete, so
a job stopped part-way leaves the previous snapshot in place and a rerun writes
a complete new one.

The current-ads table takes upserts at the cost of the batch: each batch is
committed as a numbered delta holding its latest version per ad, readers merge
the last compacted base with the deltas after it, and every few batches the
deltas are folded into a new base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.functions.predicates import PROPERTY_TYPES, is_active
from domusight.operators import versioned
from domusight.operators.latest import latest_per_key
from domusight.plans.market import commune_statistics
from domusight.session import checkpoint_dir, job_dir
from domusight.sources import tables
from domusight.sources.listings import LISTING_COLUMNS, LISTING_SCHEMA, check_listing_columns

COMMITTED = "_COMMITTED"
STATS_SCHEMA = (
    "commune string, active_listings bigint, median_price_per_sqm double, "
    "median_days_on_market double, property_type string"
)


def split_valid(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (known property type, a creation time) and the rest with a reason."""
    known = F.col("property_type").isin(*PROPERTY_TYPES)
    created = F.col("created_at").isNotNull()
    valid = listings.where(F.coalesce(known, F.lit(False)) & created)
    reason = F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_property_type")).otherwise(F.lit("missing_created_at"))
    rejected = listings.where(~(F.coalesce(known, F.lit(False)) & created)).withColumn("reason", reason)
    return valid, rejected


def refresh_market_snapshot(spark: SparkSession, listings: DataFrame, root: str, as_of=None) -> str:
    """Validate the feed and store listings and commune statistics as one new snapshot version.

    Listings are partitioned by property type and sorted by commune inside each
    file, so per-type reports read one folder and commune filters skip row
    groups.  The version is committed by a marker file written last.
    """
    check_listing_columns(listings)
    listings = listings.select(*LISTING_COLUMNS)
    valid, rejected = split_valid(listings)
    latest = versioned.latest_version(spark, root, marker=COMMITTED)
    number = 1 if latest is None else int(latest.rsplit("/v=", 1)[1].split("-", 1)[0]) + 1
    path = versioned.new_version_path(root, number)
    # Rebalance lets adaptive execution split the partition of a hot commune into
    # several files of normal size; files stay clustered and sorted by commune.
    (valid.hint("rebalance", "property_type", "commune_clean").sortWithinPartitions("commune_clean")
     .write.partitionBy("property_type").parquet(f"{path}/listings"))
    stored = read_snapshot_listings(spark, path)
    stats = commune_statistics(stored.where(is_active()), ["property_type"], as_of)
    stats.write.partitionBy("property_type").parquet(f"{path}/commune_stats")
    rejected.write.parquet(f"{path}/quarantine")
    versioned.write_marker(spark, f"{path}/{COMMITTED}")
    return path


def read_snapshot_listings(spark: SparkSession, version_path: str) -> DataFrame:
    """The listings of one stored snapshot version, with the listing schema."""
    return spark.read.schema(LISTING_SCHEMA).parquet(f"{version_path}/listings").select(*LISTING_COLUMNS)


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """The latest committed snapshot version under ``root``."""
    return versioned.latest_version(spark, root, marker=COMMITTED)


def market_snapshot_refresh_job(spark: SparkSession, tables_dir: str, root: str | None = None, as_of=None) -> DataFrame:
    """Refresh the snapshot from the feed and return its listings as stored."""
    target = root or f"{checkpoint_dir(spark)}/domusight/market_snapshot"
    path = refresh_market_snapshot(spark, tables.listing_ads(spark, tables_dir), target, as_of)
    return read_snapshot_listings(spark, path)


MARKET_SNAPSHOT_REFRESH_SQL = """
SELECT ad_id, ingested_at AT TIME ZONE 'UTC' AS ingested_at, property_type, listing_fingerprint, status,
       commune_clean, locality_clean, agency_name, site, url, title, price, price_per_sqm, area, bedrooms,
       energy_class, created_at AT TIME ZONE 'UTC' AS created_at, first_seen AT TIME ZONE 'UTC' AS first_seen
FROM listing_ads WHERE property_type IN ('apartment', 'house') AND created_at IS NOT NULL
"""


def upsert_ads(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the current ads: per ad id, the row with the latest ``ingested_at``.

    Idempotent and independent of batch order: the result is the latest version
    over everything delivered so far.
    """
    merged = current.select(*LISTING_COLUMNS).unionByName(batch.select(*LISTING_COLUMNS))
    return latest_per_key(merged, ["ad_id"], "ingested_at")


# Micro-batches between two compactions of the current-ads table.
COMPACT_EVERY = 16


def read_current_ads(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """The current-ads table: latest version per ad over the last base and the batches after it.

    ``upto`` reads the table as it stood after batch number ``upto``.
    """
    parts = versioned.layered_parts(spark, table, upto)
    if not parts:
        return spark.createDataFrame([], LISTING_SCHEMA)
    rows = spark.read.schema(LISTING_SCHEMA).parquet(*parts).select(*LISTING_COLUMNS)
    return rows if len(parts) == 1 else latest_per_key(rows, ["ad_id"], "ingested_at")


def compact_current_ads(spark: SparkSession, table: str, number: int) -> str:
    """Fold the batches up to ``number`` into a new base, so reads stop merging them."""
    return versioned.write_version(read_current_ads(spark, table, upto=number), f"{table}/base", number)


def append_ads_batch(spark: SparkSession, table: str, batch: DataFrame, number: int | None = None,
                     compact_every: int = COMPACT_EVERY) -> None:
    """Upsert a batch into the current-ads table at the cost of the batch, not the table.

    The batch's latest version per ad is committed as the next delta (or as delta
    ``number``); every ``compact_every`` deltas are folded into a new base.  A batch
    written again after a restart changes nothing, since readers keep the latest
    version of each ad.  One writer at a time may append to a table.
    """
    if number is None:
        number = versioned.next_number(spark, f"{table}/delta", f"{table}/base")
    latest = latest_per_key(batch.select(*LISTING_COLUMNS), ["ad_id"], "ingested_at")
    versioned.write_version(latest, f"{table}/delta", number)
    if compact_every and number % compact_every == 0:
        compact_current_ads(spark, table, number)


def listing_ads_upsert_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the delivered ads into a current-ads table and read it back."""
    target = table or f"{job_dir(spark, 'current_ads')}/ads"
    append_ads_batch(spark, target, tables.listing_ads(spark, tables_dir))
    return read_current_ads(spark, target)


LISTING_ADS_UPSERT_SQL = """
SELECT ad_id, ingested_at AT TIME ZONE 'UTC' AS ingested_at, property_type, listing_fingerprint, status,
       commune_clean, locality_clean, agency_name, site, url, title, price, price_per_sqm, area, bedrooms,
       energy_class, created_at AT TIME ZONE 'UTC' AS created_at, first_seen AT TIME ZONE 'UTC' AS first_seen
FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY ingested_at DESC) AS rn FROM listing_ads)
WHERE rn = 1
"""
