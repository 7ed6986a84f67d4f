"""Reports per commune: profile, agencies, portals, cheapest listings, prices.

Every report covers all communes in one job (the key becomes an output column);
an optional ``commune`` narrows it to one, as a filter pushed to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.functions.bands import age_bands, bedroom_bands, energy_bands, size_bands
from domusight.functions.predicates import PROPERTY_TYPES, active_of_type, is_active, select_property_type
from domusight.functions.timeutil import as_instant, utc_day_number, utc_day_of
from domusight.operators.latest import latest_per_key
from domusight.operators.quantiles import exact_quantiles
from domusight.operators.ranking import top_k_per_group
from domusight.plans.market import FP, _band_flags, _energy_band_columns, commune_statistics, recent_rows
from domusight.sources import tables


def _in_communes(listings: DataFrame, property_type: str | None, commune: str | None) -> DataFrame:
    rows = active_of_type(listings, property_type).where(F.col("commune_clean").isNotNull())
    if commune is not None:
        rows = rows.where(F.col("commune_clean") == F.lit(commune))
    return rows


def commune_profile(listings: DataFrame, property_type: str | None = "apartment", commune: str | None = None, as_of=None) -> DataFrame:
    """Active advertisements (rows, not listings) per bedroom, size, age and energy band."""
    bands: dict[str, Column] = {**bedroom_bands(), **size_bands(), **age_bands(as_instant(as_of)), **energy_bands()}
    rows = _in_communes(listings, property_type, commune)
    return rows.groupBy(F.col("commune_clean").alias("commune")).agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias(name) for name, cond in bands.items()],
        F.count(F.lit(1)).cast("bigint").alias("total_listings"),
    )


COMMUNE_PROFILE_SQL = """
SELECT commune_clean AS commune,
  count(*) FILTER (WHERE bedrooms = 1)::BIGINT AS bed_1,
  count(*) FILTER (WHERE bedrooms = 2)::BIGINT AS bed_2,
  count(*) FILTER (WHERE bedrooms = 3)::BIGINT AS bed_3,
  count(*) FILTER (WHERE bedrooms >= 4)::BIGINT AS bed_4plus,
  count(*) FILTER (WHERE area < 50)::BIGINT AS size_under_50,
  count(*) FILTER (WHERE area >= 50 AND area < 80)::BIGINT AS size_50_80,
  count(*) FILTER (WHERE area >= 80 AND area < 120)::BIGINT AS size_80_120,
  count(*) FILTER (WHERE area >= 120)::BIGINT AS size_120plus,
  count(*) FILTER (WHERE first_seen > TIMESTAMPTZ '2024-01-24 00:00:00+00')::BIGINT AS age_fresh,
  count(*) FILTER (WHERE first_seen > TIMESTAMPTZ '2024-01-01 00:00:00+00'
                     AND first_seen <= TIMESTAMPTZ '2024-01-24 00:00:00+00')::BIGINT AS age_recent,
  count(*) FILTER (WHERE first_seen > TIMESTAMPTZ '2023-11-02 00:00:00+00'
                     AND first_seen <= TIMESTAMPTZ '2024-01-01 00:00:00+00')::BIGINT AS age_stale,
  count(*) FILTER (WHERE first_seen <= TIMESTAMPTZ '2023-11-02 00:00:00+00')::BIGINT AS age_very_stale,
  count(*) FILTER (WHERE energy_class IN ('a', 'b', 'A', 'B'))::BIGINT AS energy_ab,
  count(*) FILTER (WHERE energy_class IN ('c', 'd', 'C', 'D'))::BIGINT AS energy_cd,
  count(*) FILTER (WHERE energy_class IN ('e', 'f', 'g', 'E', 'F', 'G'))::BIGINT AS energy_efg,
  count(*)::BIGINT AS total_listings
FROM listing_ads
WHERE property_type = 'apartment' AND status = 'active' AND commune_clean IS NOT NULL
GROUP BY commune_clean
"""


def commune_profile_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment",
                        commune: str | None = None, as_of=None) -> DataFrame:
    """Active advertisements (rows, not listings) per bedroom, size, age and energy band.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return commune_profile(tables.listing_ads(spark, tables_dir), property_type, commune, as_of)


def commune_top_agencies(listings: DataFrame, property_type: str | None = "apartment", commune: str | None = None,
                         k: int = 5) -> DataFrame:
    """Per commune, the agencies with most active advertisements; NULL and '' are agencies too."""
    counts = _in_communes(listings, property_type, commune).groupBy(
        F.col("commune_clean").alias("commune"), "agency_name"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    order = [F.col("count").desc(), F.col("agency_name").asc_nulls_last()]
    return top_k_per_group(counts, ["commune"], order, k).orderBy(F.col("commune"), *order)


COMMUNE_TOP_AGENCIES_SQL = """
SELECT commune, agency_name, count FROM (
  SELECT commune_clean AS commune, agency_name, count(*)::BIGINT AS count,
         row_number() OVER (PARTITION BY commune_clean ORDER BY count(*) DESC, agency_name NULLS LAST) AS rn
  FROM listing_ads
  WHERE property_type = 'apartment' AND status = 'active' AND commune_clean IS NOT NULL
  GROUP BY commune_clean, agency_name)
WHERE rn <= 5
ORDER BY commune, count DESC, agency_name NULLS LAST
"""


def commune_top_agencies_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment",
                             commune: str | None = None, k: int = 5) -> DataFrame:
    """Per commune, the agencies with most active advertisements; NULL and '' are agencies too.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return commune_top_agencies(tables.listing_ads(spark, tables_dir), property_type, commune, k)


def commune_portals(listings: DataFrame, property_type: str | None = "apartment", commune: str | None = None) -> DataFrame:
    """Distinct active listings per portal within each commune."""
    counts = _in_communes(listings, property_type, commune).groupBy(
        F.col("commune_clean").alias("commune"), "site"
    ).agg(F.count_distinct(FP).alias("count"))
    return counts.orderBy("commune", F.col("count").desc(), F.col("site").asc_nulls_last())


COMMUNE_PORTALS_SQL = """
SELECT commune_clean AS commune, site, count(DISTINCT listing_fingerprint)::BIGINT AS count
FROM listing_ads
WHERE property_type = 'apartment' AND status = 'active' AND commune_clean IS NOT NULL
GROUP BY commune_clean, site
ORDER BY commune, count DESC, site NULLS LAST
"""


def commune_portals_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment",
                        commune: str | None = None) -> DataFrame:
    """Distinct active listings per portal within each commune.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return commune_portals(tables.listing_ads(spark, tables_dir), property_type, commune)


def _nulls_last(*names: str) -> list[Column]:
    """Sort key fields for min(struct): each value preceded by its NULL flag, so NULL sorts last."""
    parts: list[Column] = []
    for name in names:
        parts += [F.col(name).isNull().alias(f"_{name}_null"), F.col(name).alias(name)]
    return parts


def commune_listings(listings: DataFrame, property_type: str | None = "apartment", commune: str | None = None,
                     site: str | None = None, k: int = 100) -> DataFrame:
    """Cheapest active advertisement of each listing, then the ``k`` cheapest listings per commune.

    The portal filter applies before deduplication.  Within a listing a NULL
    price loses; in the final order a NULL price counts as 0.  All advertisements
    without a fingerprint form one listing per commune.  The per-listing pick is
    a ``min`` over a struct (a partial aggregate, safe for hot keys); the per-commune
    cut is a group-limited window.
    """
    rows = _in_communes(listings, property_type, commune)
    if site:
        rows = rows.where(F.col("site") == F.lit(site))
    rows = rows.withColumnRenamed("locality_clean", "address")
    best = rows.groupBy(F.col("commune_clean").alias("commune"), FP).agg(
        F.min(F.struct(*_nulls_last("price", "url", "site", "bedrooms", "area", "address"))).alias("_best")
    )
    picked = best.select(
        "commune", *[F.col(f"_best.{c}").alias(c) for c in ("url", "site", "price", "bedrooms", "area", "address")], FP
    )
    order = [F.coalesce(F.col("price"), F.lit(0)).asc(), F.col(FP).asc_nulls_last()]
    return top_k_per_group(picked, ["commune"], order, k).orderBy("commune", *order)


COMMUNE_LISTINGS_SQL = """
WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY commune_clean, listing_fingerprint
             ORDER BY price ASC NULLS LAST, url NULLS LAST, site NULLS LAST, bedrooms NULLS LAST,
                      area NULLS LAST, locality_clean NULLS LAST) AS rn
  FROM listing_ads
  WHERE property_type = 'apartment' AND status = 'active' AND commune_clean IS NOT NULL),
c AS (
  SELECT commune_clean AS commune, url, site, price, bedrooms, area, locality_clean AS address, listing_fingerprint,
         row_number() OVER (PARTITION BY commune_clean
                            ORDER BY coalesce(price, 0), listing_fingerprint NULLS LAST) AS rk
  FROM b WHERE rn = 1)
SELECT commune, url, site, price, bedrooms, area, address, listing_fingerprint FROM c WHERE rk <= 100
ORDER BY commune, coalesce(price, 0), listing_fingerprint NULLS LAST
"""


def commune_listings_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment",
                         commune: str | None = None, site: str | None = None, k: int = 100) -> DataFrame:
    """Cheapest active advertisement of each listing, then the ``k`` cheapest listings per commune.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return commune_listings(tables.listing_ads(spark, tables_dir), property_type, commune, site, k)


def commune_monthly_inventory(listings: DataFrame, property_type: str | None = "apartment", as_of=None,
                              months: int = 12) -> DataFrame:
    """Distinct new listings per commune and calendar month of the last twelve months."""
    rows = recent_rows(select_property_type(listings, property_type), as_of, months)
    return (
        rows.where(F.col("commune_clean").isNotNull())
        .groupBy(F.col("commune_clean").alias("commune"), "month")
        .agg(F.count_distinct(FP).alias("new_listings"))
        .orderBy("commune", "month")
    )


COMMUNE_MONTHLY_INVENTORY_SQL = """
SELECT commune_clean AS commune, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(DISTINCT listing_fingerprint)::BIGINT AS new_listings
FROM listing_ads
WHERE property_type = 'apartment' AND created_at >= TIMESTAMPTZ '2023-01-31 00:00:00+00'
  AND commune_clean IS NOT NULL
GROUP BY commune_clean, month ORDER BY commune, month
"""


def commune_monthly_inventory_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment",
                                  as_of=None) -> DataFrame:
    """Distinct new listings per commune and calendar month of the last twelve months.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return commune_monthly_inventory(tables.listing_ads(spark, tables_dir), property_type, as_of)


def energy_distribution_by_commune(listings: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """Distinct active listings per energy band within each commune."""
    rows = _in_communes(listings, property_type, None).withColumnRenamed("commune_clean", "commune")
    return _band_flags(rows, ["commune"], _energy_band_columns())


ENERGY_DISTRIBUTION_BY_COMMUNE_SQL = """
SELECT commune_clean AS commune,
  count(DISTINCT listing_fingerprint) FILTER (WHERE energy_class IN ('a', 'b', 'A', 'B'))::BIGINT AS energy_ab,
  count(DISTINCT listing_fingerprint) FILTER (WHERE energy_class IN ('c', 'd', 'C', 'D'))::BIGINT AS energy_cd,
  count(DISTINCT listing_fingerprint) FILTER (WHERE energy_class IN ('e', 'f', 'g', 'E', 'F', 'G'))::BIGINT AS energy_efg,
  count(DISTINCT listing_fingerprint) FILTER (WHERE energy_class IS NULL OR energy_class = '')::BIGINT AS energy_unknown
FROM listing_ads
WHERE property_type = 'apartment' AND status = 'active' AND commune_clean IS NOT NULL
GROUP BY commune_clean
"""


def energy_distribution_by_commune_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """Distinct active listings per energy band within each commune.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return energy_distribution_by_commune(tables.listing_ads(spark, tables_dir), property_type)


def commune_price_quantiles(listings: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """Exact quartiles of stored price per m² over active advertisements per commune."""
    rows = _in_communes(listings, property_type, None).select(
        F.col("commune_clean").alias("commune"), F.col("price_per_sqm").cast("double").alias("price_per_sqm")
    )
    return exact_quantiles(rows, ["commune"], "price_per_sqm", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, count_name="n")


COMMUNE_PRICE_QUANTILES_SQL = """
SELECT commune_clean AS commune, count(*)::BIGINT AS n,
       quantile_cont(price_per_sqm::DOUBLE, 0.25) AS p25,
       quantile_cont(price_per_sqm::DOUBLE, 0.5) AS p50,
       quantile_cont(price_per_sqm::DOUBLE, 0.75) AS p75
FROM listing_ads
WHERE property_type = 'apartment' AND status = 'active' AND commune_clean IS NOT NULL
  AND price_per_sqm IS NOT NULL
GROUP BY commune_clean
"""


def commune_price_quantiles_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """Exact quartiles of stored price per m² over active advertisements per commune.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return commune_price_quantiles(tables.listing_ads(spark, tables_dir), property_type)


def house_apartment_commune_compare(listings: DataFrame) -> DataFrame:
    """Apartments and houses side by side per commune: distinct listings and median price per m²."""
    rows = (
        listings.where(is_active() & F.col("property_type").isin(*PROPERTY_TYPES) & F.col("commune_clean").isNotNull())
        .withColumnRenamed("commune_clean", "commune")
    )
    counts = rows.groupBy("commune", "property_type").agg(F.count_distinct(FP).alias("n"))
    medians = exact_quantiles(
        rows.select("commune", "property_type", F.col("price_per_sqm").cast("double").alias("v")),
        ["commune", "property_type"], "v", {"median": 0.5},
    )
    per_type = counts.join(medians, ["commune", "property_type"], "left")

    def pick(column: str, t: str) -> Column:
        return F.max(F.when(F.col("property_type") == t, F.col(column)))

    return per_type.groupBy("commune").agg(
        F.coalesce(pick("n", "apartment"), F.lit(0)).cast("bigint").alias("apartment_listings"),
        F.coalesce(pick("n", "house"), F.lit(0)).cast("bigint").alias("house_listings"),
        pick("median", "apartment").alias("apartment_median_ppsqm"),
        pick("median", "house").alias("house_median_ppsqm"),
    )


HOUSE_APARTMENT_COMMUNE_COMPARE_SQL = """
SELECT commune_clean AS commune,
  count(DISTINCT listing_fingerprint) FILTER (WHERE property_type = 'apartment')::BIGINT AS apartment_listings,
  count(DISTINCT listing_fingerprint) FILTER (WHERE property_type = 'house')::BIGINT AS house_listings,
  quantile_cont(price_per_sqm::DOUBLE, 0.5) FILTER (WHERE property_type = 'apartment') AS apartment_median_ppsqm,
  quantile_cont(price_per_sqm::DOUBLE, 0.5) FILTER (WHERE property_type = 'house') AS house_median_ppsqm
FROM listing_ads
WHERE status = 'active' AND commune_clean IS NOT NULL AND property_type IN ('apartment', 'house')
GROUP BY commune_clean
"""


def house_apartment_commune_compare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apartments and houses side by side per commune: distinct listings and median price per m².

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return house_apartment_commune_compare(tables.listing_ads(spark, tables_dir))


def commune_stats_reconciliation(stats: DataFrame, listings: DataFrame, as_of=None, tolerance: float = 0.01) -> DataFrame:
    """Published against listing-derived statistics per (property type, commune).

    Both types are derived in one pass over the listings.
    """
    derived = commune_statistics(
        listings.where(is_active() & F.col("property_type").isin(*PROPERTY_TYPES)), ["property_type"], as_of
    ).select("property_type", "commune", F.col("active_listings").alias("derived_active"),
             F.col("median_price_per_sqm").alias("derived_median"), F.lit(True).alias("_d"))
    published = stats.where(F.col("property_type").isin(*PROPERTY_TYPES)).select(
        "property_type", "commune", F.col("active_listings").alias("published_active"),
        F.col("median_price_per_sqm").alias("published_median"), F.lit(True).alias("_p"))
    both = published.join(derived, ["property_type", "commune"], "full")
    pm, dm = F.col("published_median"), F.col("derived_median")
    medians_agree = (pm.isNull() & dm.isNull()) | (F.abs(pm - dm) <= F.lit(tolerance))
    state = (
        F.when(F.col("_d").isNull(), F.lit("missing_derived"))
        .when(F.col("_p").isNull(), F.lit("missing_published"))
        .when((F.col("published_active") == F.col("derived_active")) & F.coalesce(medians_agree, F.lit(False)),
              F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return both.select("property_type", "commune", "published_active", "derived_active", "published_median",
                       "derived_median", state.alias("state"))


COMMUNE_STATS_RECONCILIATION_SQL = """
WITH d AS (
  SELECT property_type, commune_clean AS commune,
         count(DISTINCT listing_fingerprint)::BIGINT AS derived_active,
         quantile_cont(price_per_sqm::DOUBLE, 0.5) AS derived_median
  FROM listing_ads
  WHERE status = 'active' AND commune_clean IS NOT NULL AND property_type IN ('apartment', 'house')
  GROUP BY property_type, commune_clean),
p AS (
  SELECT property_type, commune, active_listings AS published_active, median_price_per_sqm AS published_median
  FROM commune_stats WHERE property_type IN ('apartment', 'house'))
SELECT coalesce(p.property_type, d.property_type) AS property_type, coalesce(p.commune, d.commune) AS commune,
       published_active, derived_active, published_median, derived_median,
       CASE WHEN d.commune IS NULL THEN 'missing_derived'
            WHEN p.commune IS NULL THEN 'missing_published'
            WHEN published_active = derived_active
                 AND ((published_median IS NULL AND derived_median IS NULL)
                      OR abs(published_median - derived_median) <= 0.01) THEN 'match'
            ELSE 'differs' END AS state
FROM p FULL OUTER JOIN d ON p.property_type = d.property_type AND p.commune = d.commune
"""


def commune_stats_reconciliation_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Published against listing-derived statistics per (property type, commune).

    Reads ``listing_ads`` and ``commune_stats`` from ``tables_dir``.
    """
    return commune_stats_reconciliation(tables.commune_stats(spark, tables_dir), tables.listing_ads(spark, tables_dir), as_of)


def commune_monthly_price(listings: DataFrame, property_type: str | None = "apartment", as_of=None,
                          months: int = 12) -> DataFrame:
    """Exact median asking price per m² of active ads per commune and month of publication.

    Follows price levels through the last twelve months (same cutoff as the
    monthly inventory); months without priced ads are omitted.
    """
    rows = recent_rows(_in_communes(listings, property_type, None), as_of, months).select(
        F.col("commune_clean").alias("commune"), "month", F.col("price_per_sqm").cast("double").alias("ppsqm"))
    return exact_quantiles(rows, ["commune", "month"], "ppsqm", {"median_price_per_sqm": 0.5}, count_name="n").orderBy(
        "commune", "month")


COMMUNE_MONTHLY_PRICE_SQL = """
SELECT commune_clean AS commune, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*)::BIGINT AS n,
       quantile_cont(price_per_sqm::DOUBLE, 0.5) AS median_price_per_sqm
FROM listing_ads
WHERE property_type = 'apartment' AND status = 'active' AND commune_clean IS NOT NULL
  AND price_per_sqm IS NOT NULL AND created_at >= TIMESTAMPTZ '2023-01-31 00:00:00+00'
GROUP BY commune_clean, month ORDER BY commune, month
"""


def commune_monthly_price_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment",
                              as_of=None) -> DataFrame:
    """Exact median asking price per m² of active ads per commune and month of publication.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return commune_monthly_price(tables.listing_ads(spark, tables_dir), property_type, as_of)


def days_on_market_by_commune(listings: DataFrame, as_of=None) -> DataFrame:
    """How long current active ads have been on the market, per property type and commune.

    Uses each ad's latest delivered version; days are UTC calendar days from
    ``first_seen`` to ``as_of`` (negative for a future first sighting).  Exact
    quartiles show market liquidity: slow communes have long-lived ads.
    """
    current = latest_per_key(listings.select(
        "ad_id", "ingested_at", "property_type", "status", "commune_clean", "first_seen"), ["ad_id"], "ingested_at")
    rows = current.where(is_active() & F.col("property_type").isin(*PROPERTY_TYPES) & F.col("commune_clean").isNotNull() & F.col("first_seen").isNotNull()).select(
        "property_type", F.col("commune_clean").alias("commune"),
        (F.lit(utc_day_of(as_of)) - utc_day_number("first_seen")).cast("double").alias("days"))
    return exact_quantiles(rows, ["property_type", "commune"], "days", {"p25": 0.25, "p50": 0.5, "p75": 0.75},
                           count_name="n")


DAYS_ON_MARKET_BY_COMMUNE_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY ingested_at DESC) AS rn
           FROM listing_ads),
d AS (SELECT property_type, commune_clean AS commune,
             (DATE '2024-01-31' - CAST(first_seen AT TIME ZONE 'UTC' AS DATE))::DOUBLE AS days
      FROM c WHERE rn = 1 AND status = 'active' AND property_type IN ('apartment', 'house')
        AND commune_clean IS NOT NULL AND first_seen IS NOT NULL)
SELECT property_type, commune, count(*)::BIGINT AS n, quantile_cont(days, 0.25) AS p25,
       quantile_cont(days, 0.5) AS p50, quantile_cont(days, 0.75) AS p75
FROM d GROUP BY property_type, commune
"""


def days_on_market_by_commune_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """How long current active ads have been on the market, per property type and commune.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return days_on_market_by_commune(tables.listing_ads(spark, tables_dir), as_of)
