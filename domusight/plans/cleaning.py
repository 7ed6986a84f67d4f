"""The clean listings table: current ads, one spelling per name, no invalid values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.functions.text import strip
from domusight.operators import versioned
from domusight.operators.latest import latest_per_key
from domusight.plans.matching import is_measured
from domusight.session import checkpoint_dir, materialize
from domusight.sources import tables
from domusight.sources.listings import LISTING_COLUMNS, LISTING_SCHEMA

NAMES = ["commune_clean", "agency_name"]


def _stripped(column: str) -> Column:
    return F.nullif(strip(column), F.lit(""))


def unify_names(df: DataFrame, column: str) -> DataFrame:
    """Write names that differ only in case and surrounding space in their most frequent spelling.

    Equally frequent spellings go by binary order.  ``column`` must be trimmed.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.lower(column).alias("_name"), F.col(column).alias("_spelling")).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("_name").agg(F.min(F.struct(-F.col("_n"), "_spelling"))["_spelling"].alias("_best"))
    return df.join(best, F.lower(column) == F.col("_name"), "left").select(*[F.col("_best").alias(c) if c == column else F.col(c) for c in df.columns])


def clean_listings(listings: DataFrame) -> DataFrame:
    """The current version of each ad with unified names; invalid prices, areas and energy classes are NULL."""
    current = latest_per_key(listings.select(*LISTING_COLUMNS), ["ad_id"], "ingested_at")
    energy = F.upper(strip("energy_class"))
    valid = {
        "status": F.lower(_stripped("status")), "energy_class": F.when(energy.rlike("^[A-G]$"), energy),
        **{name: _stripped(name) for name in NAMES}, **{c: F.when(F.col(c) > 0, F.col(c)) for c in ("price", "price_per_sqm")},
        "area": F.when(is_measured(), F.col("area")),
    }
    # Names are counted in the very rows that get them, so these are computed once.
    clean = materialize(current.withColumns(valid))
    for name in NAMES:
        clean = unify_names(clean, name)
    return clean


def clean_listings_build_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Store ``listing_ads`` as a clean table, replacing the former one whole, and read it back."""
    target = table or f"{checkpoint_dir(spark)}/domusight/clean_listings"
    number = versioned.next_number(spark, target)
    path = versioned.write_version(clean_listings(tables.listing_ads(spark, tables_dir)), target, number)
    return spark.read.schema(LISTING_SCHEMA).parquet(path)


CLEAN_LISTINGS_BUILD_SQL = r"""
WITH a AS (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY ingested_at DESC) AS rn FROM listing_ads),
t AS (
  SELECT * REPLACE (
    lower(nullif(regexp_replace(status, '^\s+|\s+$', '', 'g'), '')) AS status,
    upper(regexp_replace(energy_class, '^\s+|\s+$', '', 'g')) AS energy_class,
    nullif(regexp_replace(commune_clean, '^\s+|\s+$', '', 'g'), '') AS commune_clean,
    nullif(regexp_replace(agency_name, '^\s+|\s+$', '', 'g'), '') AS agency_name)
  FROM a WHERE rn = 1),
c AS (SELECT lower(commune_clean) AS k, first(commune_clean ORDER BY n DESC, commune_clean) AS best
      FROM (SELECT commune_clean, count(*) AS n FROM t GROUP BY 1) GROUP BY 1),
g AS (SELECT lower(agency_name) AS k, first(agency_name ORDER BY n DESC, agency_name) AS best
      FROM (SELECT agency_name, count(*) AS n FROM t GROUP BY 1) GROUP BY 1)
SELECT ad_id, ingested_at AT TIME ZONE 'UTC' AS ingested_at, property_type, listing_fingerprint, status, c.best AS commune_clean,
       locality_clean, g.best AS agency_name, site, url, title, CASE WHEN price > 0 THEN price END AS price,
       CASE WHEN price_per_sqm > 0 THEN price_per_sqm END AS price_per_sqm, CASE WHEN area > 0 AND isfinite(area) THEN area END AS area,
       bedrooms, CASE WHEN energy_class IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') THEN energy_class END AS energy_class,
       created_at AT TIME ZONE 'UTC' AS created_at, first_seen AT TIME ZONE 'UTC' AS first_seen
FROM t LEFT JOIN c ON c.k = lower(commune_clean) LEFT JOIN g ON g.k = lower(agency_name)
"""
