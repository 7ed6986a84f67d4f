"""Delivery checks on the advertisement feed: rule violations, copies, versions, spellings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domusight.functions.bands import ENERGY_AB, ENERGY_CD, ENERGY_EFG
from domusight.functions.text import normalized_name, strip
from domusight.functions.timeutil import as_instant
from domusight.operators.latest import latest_per_key
from domusight.operators.sequence import with_previous
from domusight.sources import tables

ROW_KEY = ["ad_id", "ingested_at"]


def _row_digest(df: DataFrame) -> F.Column:
    """A 64-bit digest of every column, NULLs included, to tell rows apart cheaply."""
    return F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])


def duplicate_ad_rows(listings: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in every column, with their number of copies.

    Copies share ``ad_id`` and ``ingested_at``; the digest of all columns separates
    rows that share those but differ elsewhere.  Only 24 bytes per row are shuffled,
    not the whole row.
    """
    counted = listings.groupBy(*ROW_KEY, _row_digest(listings).alias("_digest")).agg(
        F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select(*ROW_KEY, "copies")


DUPLICATE_AD_ROWS_SQL = """
SELECT ad_id, ingested_at AT TIME ZONE 'UTC' AS ingested_at, count(*)::BIGINT AS copies
FROM listing_ads
GROUP BY ALL_COLUMNS HAVING count(*) >= 2
""".replace("ALL_COLUMNS", "ad_id, ingested_at, property_type, listing_fingerprint, status, commune_clean, "
            "locality_clean, agency_name, site, url, title, price, price_per_sqm, area, bedrooms, energy_class, "
            "created_at, first_seen")


def duplicate_ad_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once, identical in every column, with their number of copies.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return duplicate_ad_rows(tables.listing_ads(spark, tables_dir))


def listing_version_changes(listings: DataFrame) -> DataFrame:
    """Status or price changes between successive delivered versions of each advertisement.

    Copies count once; each version is paired with the one before it by
    ``operators.sequence.with_previous``, which splits an advertisement with
    very many versions across tasks.
    """
    versions = listings.select(*ROW_KEY, "status", "price").distinct()
    paired = with_previous(versions, ["ad_id"], "ingested_at", ["status", "price"], prefix="old_")
    changed = ~F.col("old_status").eqNullSafe(F.col("status")) | ~F.col("old_price").eqNullSafe(F.col("price"))
    return paired.where(F.col("old_ingested_at").isNotNull() & changed).select(
        *ROW_KEY, "old_status", F.col("status").alias("new_status"), "old_price", F.col("price").alias("new_price"))


LISTING_VERSION_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT ad_id, ingested_at, status, price FROM listing_ads),
p AS (SELECT ad_id, ingested_at,
             lag(status) OVER w AS old_status, status AS new_status,
             lag(price) OVER w AS old_price, price AS new_price,
             row_number() OVER w AS rn
      FROM v WINDOW w AS (PARTITION BY ad_id ORDER BY ingested_at))
SELECT ad_id, ingested_at AT TIME ZONE 'UTC' AS ingested_at, old_status, new_status, old_price, new_price FROM p
WHERE rn > 1 AND (old_status IS DISTINCT FROM new_status OR old_price IS DISTINCT FROM new_price)
"""


def listing_version_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status or price changes between successive delivered versions of each advertisement.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return listing_version_changes(tables.listing_ads(spark, tables_dir))


QUALITY_RULES = [
    "null_fingerprint", "null_commune", "null_or_empty_agency", "null_site", "null_price", "zero_price",
    "null_area", "nonpositive_area", "null_bedrooms", "unknown_energy", "future_created", "future_first_seen",
    "first_seen_after_created", "inexact_status", "repeated_row",
]


def listing_quality_audit(listings: DataFrame, as_of=None) -> DataFrame:
    """Rows breaking each rule the reports depend on; every rule is reported, 0 included.

    All row rules are counted in one aggregate; repeated rows come from the copy
    counts of ``duplicate_ad_rows``.
    """
    t = F.lit(as_instant(as_of))
    c = F.col
    letters = ENERGY_AB + ENERGY_CD + ENERGY_EFG
    rules = {
        "null_fingerprint": c("listing_fingerprint").isNull(),
        "null_commune": c("commune_clean").isNull(),
        "null_or_empty_agency": c("agency_name").isNull() | (c("agency_name") == ""),
        "null_site": c("site").isNull(),
        "null_price": c("price").isNull(),
        "zero_price": c("price") == 0,
        "null_area": c("area").isNull(),
        "nonpositive_area": c("area") <= 0,
        "null_bedrooms": c("bedrooms").isNull(),
        "unknown_energy": c("energy_class").isNotNull() & (c("energy_class") != "") & ~c("energy_class").isin(letters),
        "future_created": c("created_at") > t,
        "future_first_seen": c("first_seen") > t,
        "first_seen_after_created": c("first_seen") > c("created_at"),
        "inexact_status": (c("status") != "active") & (F.lower(strip("status")) == "active"),
    }
    counts = listings.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias(n) for n, cond in rules.items()])
    repeated = duplicate_ad_rows(listings).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint"))
    wide = counts.withColumn("repeated_row", repeated.scalar())
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("rows")) for name in QUALITY_RULES
    ])))


LISTING_QUALITY_AUDIT_SQL = """
WITH r AS (
  SELECT
    count(*) FILTER (WHERE listing_fingerprint IS NULL) AS null_fingerprint,
    count(*) FILTER (WHERE commune_clean IS NULL) AS null_commune,
    count(*) FILTER (WHERE agency_name IS NULL OR agency_name = '') AS null_or_empty_agency,
    count(*) FILTER (WHERE site IS NULL) AS null_site,
    count(*) FILTER (WHERE price IS NULL) AS null_price,
    count(*) FILTER (WHERE price = 0) AS zero_price,
    count(*) FILTER (WHERE area IS NULL) AS null_area,
    count(*) FILTER (WHERE area <= 0) AS nonpositive_area,
    count(*) FILTER (WHERE bedrooms IS NULL) AS null_bedrooms,
    count(*) FILTER (WHERE energy_class IS NOT NULL AND energy_class <> '' AND energy_class NOT IN
        ('a', 'b', 'A', 'B', 'c', 'd', 'C', 'D', 'e', 'f', 'g', 'E', 'F', 'G')) AS unknown_energy,
    count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2024-01-31 00:00:00+00') AS future_created,
    count(*) FILTER (WHERE first_seen > TIMESTAMPTZ '2024-01-31 00:00:00+00') AS future_first_seen,
    count(*) FILTER (WHERE first_seen > created_at) AS first_seen_after_created,
    count(*) FILTER (WHERE status <> 'active' AND lower(trim(status)) = 'active') AS inexact_status
  FROM listing_ads),
d AS (SELECT coalesce(sum(n - 1), 0) AS repeated_row FROM (
        SELECT count(*) AS n FROM listing_ads GROUP BY ALL_COLUMNS))
SELECT rule, rows::BIGINT AS rows FROM (
  SELECT * FROM r, d) UNPIVOT (rows FOR rule IN (RULES))
""".replace("ALL_COLUMNS", "ad_id, ingested_at, property_type, listing_fingerprint, status, commune_clean, "
            "locality_clean, agency_name, site, url, title, price, price_per_sqm, area, bedrooms, energy_class, "
            "created_at, first_seen").replace("RULES", ", ".join(QUALITY_RULES))


def listing_quality_audit_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows breaking each rule the reports depend on; every rule is reported, 0 included.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return listing_quality_audit(tables.listing_ads(spark, tables_dir), as_of)


def name_variants(listings: DataFrame, column: str) -> DataFrame:
    """Exact spellings of a name whose stripped, lower-cased form has other spellings too."""
    counts = (
        listings.where(F.col(column).isNotNull() & (F.col(column) != ""))
        .groupBy(F.col(column).alias("variant"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .withColumn("normalized", normalized_name("variant"))
    )
    # One row per distinct spelling here, so the window sees only the spellings of one name.
    spread = counts.withColumn("_spellings", F.count(F.lit(1)).over(Window.partitionBy("normalized")))
    return spread.where(F.col("_spellings") >= 2).select("variant", "normalized", "rows").orderBy("normalized", "variant")


def agency_name_variants(listings: DataFrame) -> DataFrame:
    """Agency names written several ways, for review or merging."""
    return name_variants(listings, "agency_name")


def commune_name_variants(listings: DataFrame) -> DataFrame:
    """Commune names written several ways, for review or merging."""
    return name_variants(listings, "commune_clean")


_NAME_VARIANTS_SQL = """
WITH c AS (
  SELECT COLUMN AS variant, lower(regexp_replace(COLUMN, '^\\s+|\\s+$', '', 'g')) AS normalized,
         count(*)::BIGINT AS rows
  FROM listing_ads WHERE COLUMN IS NOT NULL AND COLUMN <> '' GROUP BY COLUMN)
SELECT variant, normalized, rows FROM c
WHERE normalized IN (SELECT normalized FROM c GROUP BY normalized HAVING count(*) >= 2)
ORDER BY normalized, variant
"""
AGENCY_NAME_VARIANTS_SQL = _NAME_VARIANTS_SQL.replace("COLUMN", "agency_name")
COMMUNE_NAME_VARIANTS_SQL = _NAME_VARIANTS_SQL.replace("COLUMN", "commune_clean")


def agency_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency spelling variants; reads ``listing_ads`` from ``tables_dir``."""
    return agency_name_variants(tables.listing_ads(spark, tables_dir))


def commune_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commune spelling variants; reads ``listing_ads`` from ``tables_dir``."""
    return commune_name_variants(tables.listing_ads(spark, tables_dir))


def stale_active_listings(listings: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Advertisements still active in their latest version but not delivered again for ``days`` days.

    Portals drop ads without notice; an active ad that scraping stopped seeing
    is probably gone and inflates the active counts.  The latest version per ad
    is a partial aggregate (``operators.latest``).
    """
    t = as_instant(as_of)
    current = latest_per_key(listings.select("ad_id", "ingested_at", "property_type", "commune_clean", "site", "url",
                                             "status"), ["ad_id"], "ingested_at")
    stale = current.where((F.col("status") == "active") & (F.col("ingested_at") < F.lit(t - timedelta(days=days))))
    return stale.select(
        "ad_id", "property_type", F.col("commune_clean").alias("commune"), "site", "url",
        F.col("ingested_at").alias("last_delivered_at"),
        ((F.lit(int(t.timestamp()) * 1_000_000 + t.microsecond) - F.unix_micros("ingested_at")) / F.lit(86_400_000_000.0))
        .alias("days_since_delivery"),
    )


STALE_ACTIVE_LISTINGS_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY ingested_at DESC) AS rn FROM listing_ads)
SELECT ad_id, property_type, commune_clean AS commune, site, url, ingested_at AT TIME ZONE 'UTC' AS last_delivered_at,
       (epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(ingested_at)) / 86400000000.0 AS days_since_delivery
FROM c WHERE rn = 1 AND status = 'active' AND ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
"""


def stale_active_listings_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Advertisements still active in their latest version but not delivered again for ``days`` days.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return stale_active_listings(tables.listing_ads(spark, tables_dir), as_of, days)
