"""Country dashboard for one property type: headline figures and distributions.

Counts over listings are of distinct listing fingerprints (NULL fingerprints are
not counted) among active advertisements.  Published commune statistics are an
input of their own; ``commune_stats_build`` derives the same figures from the
listings when they are missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domusight.functions.bands import bedroom_bands, energy_bands, energy_unknown
from domusight.functions.predicates import (
    PROPERTY_TYPES,
    active_of_type,
    is_active,
    select_property_type,
)
from domusight.functions.timeutil import months_before, utc_day_number, utc_day_of, utc_month
from domusight.operators.quantiles import exact_quantiles
from domusight.operators.ranking import ordered_array, top_k, top_k_per_group
from domusight.session import materialize, use_utc
from domusight.sources import tables

FP = "listing_fingerprint"


def _round_whole(c: Column) -> Column:
    """Round to a whole number, halves away from zero, as a bigint."""
    return F.round(c, 0).cast("bigint")


# --------------------------------------------------------------------------
# Commune statistics derived from listings
# --------------------------------------------------------------------------

def commune_statistics(active: DataFrame, keys: list[str], as_of=None) -> DataFrame:
    """Commune statistics of already-filtered active rows, grouped by ``keys`` and commune."""
    rows = active.where(F.col("commune_clean").isNotNull()).withColumnRenamed("commune_clean", "commune")
    group = [*keys, "commune"]
    counts = rows.groupBy(*group).agg(F.count_distinct(FP).alias("active_listings"))
    # One scan feeds both medians: each row becomes two (measure, value) rows.
    measures = rows.select(
        *group,
        F.inline(F.array(
            F.struct(F.lit("ppsqm").alias("measure"), F.col("price_per_sqm").cast("double").alias("value")),
            F.struct(F.lit("days").alias("measure"),
                     (F.lit(utc_day_of(as_of)) - utc_day_number("first_seen")).cast("double").alias("value")),
        )),
    )
    medians = exact_quantiles(measures, [*group, "measure"], "value", {"median": 0.5}).groupBy(*group).agg(
        F.max(F.when(F.col("measure") == "ppsqm", F.col("median"))).alias("median_price_per_sqm"),
        F.max(F.when(F.col("measure") == "days", F.col("median"))).alias("median_days_on_market"),
    )
    return counts.join(medians, group, "left").select(
        *group, "active_listings", "median_price_per_sqm", "median_days_on_market"
    )


def commune_stats_build(listings: DataFrame, property_type: str | None = "apartment", as_of=None) -> DataFrame:
    """Per commune: distinct active listings, median price per m², median days on market.

    Medians are over active rows (repeated rows count each time); days on market
    is the number of UTC calendar days from ``first_seen`` to ``as_of``.  Stands
    in for published statistics when they are missing.
    """
    return commune_statistics(active_of_type(listings, property_type), [], as_of)


COMMUNE_STATS_BUILD_SQL = """
SELECT commune_clean AS commune,
       count(DISTINCT listing_fingerprint)::BIGINT AS active_listings,
       quantile_cont(price_per_sqm::DOUBLE, 0.5) AS median_price_per_sqm,
       quantile_cont((DATE '2024-01-31' - CAST(first_seen AT TIME ZONE 'UTC' AS DATE))::DOUBLE, 0.5)
           AS median_days_on_market
FROM listing_ads
WHERE property_type = 'apartment' AND status = 'active' AND commune_clean IS NOT NULL
GROUP BY commune_clean
"""


def commune_stats_build_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment", as_of=None) -> DataFrame:
    """Per commune: distinct active listings, median price per m², median days on market.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return commune_stats_build(tables.listing_ads(spark, tables_dir), property_type, as_of)


# --------------------------------------------------------------------------
# Published statistics
# --------------------------------------------------------------------------

STATS_COLUMNS = ["commune", "active_listings", "median_price_per_sqm", "median_days_on_market", "refreshed_at"]


def communes_overview(stats: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """Every statistics row of one type, by commune in binary order."""
    return select_property_type(stats, property_type).select(*STATS_COLUMNS).orderBy(F.col("commune").asc_nulls_last())


COMMUNES_OVERVIEW_SQL = """
SELECT commune, active_listings, median_price_per_sqm, median_days_on_market,
       refreshed_at AT TIME ZONE 'UTC' AS refreshed_at
FROM commune_stats WHERE property_type = 'apartment'
ORDER BY commune NULLS LAST
"""


def communes_overview_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """Every statistics row of one type, by commune in binary order.

    Reads ``commune_stats`` from ``tables_dir``.
    """
    return communes_overview(tables.commune_stats(spark, tables_dir), property_type)


def _kpi_aggregates() -> list[Column]:
    return [
        F.sum("active_listings").cast("bigint").alias("total_listings"),
        _round_whole(F.avg("median_price_per_sqm")).alias("avg_price_per_sqm"),
        F.count(F.lit(1)).cast("bigint").alias("total_communes"),
        _round_whole(F.avg("median_days_on_market")).alias("avg_days_on_market"),
    ]


def country_kpis(stats: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """One row: summed listings, commune count and unweighted means of the commune medians."""
    return select_property_type(stats, property_type).agg(*_kpi_aggregates())


COUNTRY_KPIS_SQL = """
SELECT sum(active_listings)::BIGINT AS total_listings,
       round(avg(median_price_per_sqm))::BIGINT AS avg_price_per_sqm,
       count(*)::BIGINT AS total_communes,
       round(avg(median_days_on_market))::BIGINT AS avg_days_on_market
FROM commune_stats WHERE property_type = 'apartment'
"""


def country_kpis_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """One row: summed listings, commune count and unweighted means of the commune medians.

    Reads ``commune_stats`` from ``tables_dir``.
    """
    return country_kpis(tables.commune_stats(spark, tables_dir), property_type)


def country_kpis_from_listings(listings: DataFrame, property_type: str | None = "apartment", as_of=None) -> DataFrame:
    """The headline figures over listing-derived commune statistics."""
    return commune_stats_build(listings, property_type, as_of).agg(*_kpi_aggregates())


COUNTRY_KPIS_FROM_LISTINGS_SQL = f"""
WITH s AS ({COMMUNE_STATS_BUILD_SQL})
SELECT sum(active_listings)::BIGINT AS total_listings,
       round(avg(median_price_per_sqm))::BIGINT AS avg_price_per_sqm,
       count(*)::BIGINT AS total_communes,
       round(avg(median_days_on_market))::BIGINT AS avg_days_on_market
FROM s
"""


def country_kpis_from_listings_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment", as_of=None) -> DataFrame:
    """The headline figures over listing-derived commune statistics.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return country_kpis_from_listings(tables.listing_ads(spark, tables_dir), property_type, as_of)


def most_expensive_communes(stats: DataFrame, property_type: str | None = "apartment", k: int = 5) -> DataFrame:
    """Highest medians first; a NULL median counts as the largest."""
    order = [F.col("median_price_per_sqm").desc_nulls_first(), F.col("commune").asc_nulls_last()]
    return top_k(select_property_type(stats, property_type), order, k).select(
        "commune", "median_price_per_sqm", "active_listings"
    )


MOST_EXPENSIVE_COMMUNES_SQL = """
SELECT commune, median_price_per_sqm, active_listings FROM commune_stats
WHERE property_type = 'apartment'
ORDER BY median_price_per_sqm DESC NULLS FIRST, commune NULLS LAST LIMIT 5
"""


def most_expensive_communes_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment", k: int = 5) -> DataFrame:
    """Highest medians first; a NULL median counts as the largest.

    Reads ``commune_stats`` from ``tables_dir``.
    """
    return most_expensive_communes(tables.commune_stats(spark, tables_dir), property_type, k)


def cheapest_communes(stats: DataFrame, property_type: str | None = "apartment", k: int = 5) -> DataFrame:
    """Lowest medians first; NULL medians only fill up the list."""
    order = [F.col("median_price_per_sqm").asc_nulls_last(), F.col("commune").asc_nulls_last()]
    return top_k(select_property_type(stats, property_type), order, k).select(
        "commune", "median_price_per_sqm", "active_listings"
    )


CHEAPEST_COMMUNES_SQL = """
SELECT commune, median_price_per_sqm, active_listings FROM commune_stats
WHERE property_type = 'apartment'
ORDER BY median_price_per_sqm ASC NULLS LAST, commune NULLS LAST LIMIT 5
"""


def cheapest_communes_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment", k: int = 5) -> DataFrame:
    """Lowest medians first; NULL medians only fill up the list.

    Reads ``commune_stats`` from ``tables_dir``.
    """
    return cheapest_communes(tables.commune_stats(spark, tables_dir), property_type, k)


# --------------------------------------------------------------------------
# Distributions over listings
# --------------------------------------------------------------------------

def _agency_counts(active: DataFrame, keys: list[str]) -> DataFrame:
    return (
        active.where(F.col("agency_name").isNotNull())
        .groupBy(*keys, "agency_name")
        .agg(F.count_distinct(FP).alias("count"))
    )


def agency_order() -> list[Column]:
    """Most listings first, then agency name in binary order, NULL last."""
    return [F.col("count").desc(), F.col("agency_name").asc_nulls_last()]


def top_agencies(listings: DataFrame, property_type: str | None = "apartment", k: int = 10) -> DataFrame:
    """Agencies with most distinct active listings; the empty name is a group, NULL is not."""
    counts = _agency_counts(active_of_type(listings, property_type), [])
    return top_k(counts, agency_order(), k)


TOP_AGENCIES_SQL = """
SELECT agency_name, count(DISTINCT listing_fingerprint)::BIGINT AS count
FROM listing_ads
WHERE property_type = 'apartment' AND status = 'active' AND agency_name IS NOT NULL
GROUP BY agency_name ORDER BY count DESC, agency_name NULLS LAST LIMIT 10
"""


def top_agencies_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment", k: int = 10) -> DataFrame:
    """Agencies with most distinct active listings; the empty name is a group, NULL is not.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return top_agencies(tables.listing_ads(spark, tables_dir), property_type, k)


def site_order() -> list[Column]:
    """Most listings first, then portal name in binary order, NULL last."""
    return [F.col("count").desc(), F.col("site").asc_nulls_last()]


def portal_distribution(listings: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """Distinct active listings per portal; a listing on several portals counts in each."""
    counts = active_of_type(listings, property_type).groupBy("site").agg(F.count_distinct(FP).alias("count"))
    return counts.orderBy(*site_order())


PORTAL_DISTRIBUTION_SQL = """
SELECT site, count(DISTINCT listing_fingerprint)::BIGINT AS count
FROM listing_ads WHERE property_type = 'apartment' AND status = 'active'
GROUP BY site ORDER BY count DESC, site NULLS LAST
"""


def portal_distribution_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """Distinct active listings per portal; a listing on several portals counts in each.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return portal_distribution(tables.listing_ads(spark, tables_dir), property_type)


def _band_flags(active: DataFrame, keys: list[str], bands: dict[str, Column]) -> DataFrame:
    """Distinct fingerprints touching each band, as flags per fingerprint then counts.

    One shuffle on the fingerprint replaces one distinct count (and one Expand of
    every row) per band.  Rows without a fingerprint count in no band, but keep
    their keys with zeros.
    """
    flags = active.groupBy(*keys, FP).agg(
        *[F.max(F.col(FP).isNotNull() & F.coalesce(cond, F.lit(False))).alias(name) for name, cond in bands.items()]
    )
    return flags.groupBy(*keys).agg(*[F.count_if(F.col(name)).cast("bigint").alias(name) for name in bands])


def _energy_band_columns() -> dict[str, Column]:
    return {**energy_bands(), "energy_unknown": energy_unknown()}


def energy_distribution(listings: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """One row: distinct active listings in energy bands A-B, C-D, E-G and unknown."""
    return _band_flags(active_of_type(listings, property_type), [], _energy_band_columns())


ENERGY_DISTRIBUTION_SQL = """
WITH f AS (
  SELECT listing_fingerprint,
         bool_or(energy_class IN ('a', 'b', 'A', 'B')) AS ab,
         bool_or(energy_class IN ('c', 'd', 'C', 'D')) AS cd,
         bool_or(energy_class IN ('e', 'f', 'g', 'E', 'F', 'G')) AS efg,
         bool_or(energy_class IS NULL OR energy_class = '') AS unk
  FROM listing_ads
  WHERE property_type = 'apartment' AND status = 'active' AND listing_fingerprint IS NOT NULL
  GROUP BY listing_fingerprint)
SELECT count(*) FILTER (WHERE ab)::BIGINT AS energy_ab, count(*) FILTER (WHERE cd)::BIGINT AS energy_cd,
       count(*) FILTER (WHERE efg)::BIGINT AS energy_efg, count(*) FILTER (WHERE unk)::BIGINT AS energy_unknown
FROM f
"""


def energy_distribution_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """One row: distinct active listings in energy bands A-B, C-D, E-G and unknown.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return energy_distribution(tables.listing_ads(spark, tables_dir), property_type)


def bedroom_distribution(listings: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """One row: distinct active listings with 1, 2, 3 and 4+ bedrooms."""
    return _band_flags(active_of_type(listings, property_type), [], bedroom_bands())


BEDROOM_DISTRIBUTION_SQL = """
WITH f AS (
  SELECT listing_fingerprint,
         bool_or(bedrooms = 1) AS b1, bool_or(bedrooms = 2) AS b2,
         bool_or(bedrooms = 3) AS b3, bool_or(bedrooms >= 4) AS b4
  FROM listing_ads
  WHERE property_type = 'apartment' AND status = 'active' AND listing_fingerprint IS NOT NULL
  GROUP BY listing_fingerprint)
SELECT count(*) FILTER (WHERE b1)::BIGINT AS bed_1, count(*) FILTER (WHERE b2)::BIGINT AS bed_2,
       count(*) FILTER (WHERE b3)::BIGINT AS bed_3, count(*) FILTER (WHERE b4)::BIGINT AS bed_4plus
FROM f
"""


def bedroom_distribution_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """One row: distinct active listings with 1, 2, 3 and 4+ bedrooms.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return bedroom_distribution(tables.listing_ads(spark, tables_dir), property_type)


def recent_rows(listings: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """Rows of any status created at or after the same instant ``months`` earlier, with no upper bound."""
    use_utc(listings.sparkSession)
    cutoff = months_before(as_of, months)
    return listings.where(F.col("created_at") >= F.lit(cutoff)).withColumn("month", utc_month("created_at"))


def monthly_inventory(listings: DataFrame, property_type: str | None = "apartment", as_of=None, months: int = 12) -> DataFrame:
    """Distinct new listings per calendar month of ``created_at``; empty months are omitted."""
    rows = recent_rows(select_property_type(listings, property_type), as_of, months)
    return rows.groupBy("month").agg(F.count_distinct(FP).alias("new_listings")).orderBy("month")


MONTHLY_INVENTORY_SQL = """
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(DISTINCT listing_fingerprint)::BIGINT AS new_listings
FROM listing_ads
WHERE property_type = 'apartment' AND created_at >= TIMESTAMPTZ '2023-01-31 00:00:00+00'
GROUP BY month ORDER BY month
"""


def monthly_inventory_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment", as_of=None) -> DataFrame:
    """Distinct new listings per calendar month of ``created_at``; empty months are omitted.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return monthly_inventory(tables.listing_ads(spark, tables_dir), property_type, as_of)


# --------------------------------------------------------------------------
# The whole dashboard, both property types in one job
# --------------------------------------------------------------------------

KPI_TYPE = "struct<total_listings:bigint,avg_price_per_sqm:bigint,total_communes:bigint,avg_days_on_market:bigint>"
AGENCIES_TYPE = "array<struct<agency_name:string,count:bigint>>"
PORTALS_TYPE = "array<struct<site:string,count:bigint>>"
TIER_TYPE = "array<struct<commune:string,median_price_per_sqm:double,active_listings:bigint>>"
ENERGY_TYPE = "struct<energy_ab:bigint,energy_cd:bigint,energy_efg:bigint,energy_unknown:bigint>"
MONTHS_TYPE = "array<struct<month:string,new_listings:bigint>>"
BEDROOMS_TYPE = "struct<bed_1:bigint,bed_2:bigint,bed_3:bigint,bed_4plus:bigint>"


def _numbered(df: DataFrame, order: list[Column]) -> DataFrame:
    return df.withColumn("_pos", F.row_number().over(Window.partitionBy("property_type").orderBy(*order)))


def _nest(df: DataFrame, fields: list[str], name: str) -> DataFrame:
    return ordered_array(df, ["property_type"], ["_pos"], fields, name)


def _section_counts(typed: DataFrame, as_of) -> DataFrame:
    """Distinct fingerprints per (property type, section, key) for the dashboard sections.

    Each row is tagged with the (section, key) pairs it counts in: its agency
    and portal when active, its creation month when recent, and each band it
    touches when active.  A band's count is the number of fingerprints with a
    row in it, which is what the band reports count.  At most five tags per row.
    """
    active = is_active()
    recent = F.col("created_at") >= F.lit(months_before(as_of, 12))
    tags = [
        F.when(active & F.col("agency_name").isNotNull(),
               F.struct(F.lit("agency").alias("s"), F.col("agency_name").alias("k"))),
        F.when(active, F.struct(F.lit("portal").alias("s"), F.col("site").alias("k"))),
        F.when(recent, F.struct(F.lit("month").alias("s"), utc_month("created_at").alias("k"))),
        *[F.when(active & F.coalesce(cond, F.lit(False)), F.struct(F.lit("band").alias("s"), F.lit(name).alias("k")))
          for name, cond in {**_energy_band_columns(), **bedroom_bands()}.items()],
    ]
    tagged = typed.select(
        "property_type", FP,
        F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("_t"),
    )
    return tagged.groupBy("property_type", F.col("_t.s").alias("_section"), F.col("_t.k").alias("_key")).agg(
        F.count_distinct(FP).alias("_n"))


def country_overview(listings: DataFrame, stats: DataFrame, as_of=None, k_agencies: int = 10, k_tiers: int = 5) -> DataFrame:
    """Each dashboard section for both property types, nested in one row per type.

    Both types are computed together, and the listing sections share one scan
    and one distinct count (``_section_counts``).  The nested arrays hold
    bounded or aggregated rows only.
    """
    spark = listings.sparkSession
    types = spark.createDataFrame([(t,) for t in PROPERTY_TYPES], "property_type string")
    typed = listings.where(F.col("property_type").isin(*PROPERTY_TYPES))
    stats = stats.where(F.col("property_type").isin(*PROPERTY_TYPES))

    kpis = stats.groupBy("property_type").agg(*_kpi_aggregates()).select(
        "property_type",
        F.struct("total_listings", "avg_price_per_sqm", "total_communes", "avg_days_on_market").alias("kpis"),
    )
    expensive = top_k_per_group(
        stats, ["property_type"],
        [F.col("median_price_per_sqm").desc_nulls_first(), F.col("commune").asc_nulls_last()], k_tiers, "_pos")
    cheapest = top_k_per_group(
        stats, ["property_type"],
        [F.col("median_price_per_sqm").asc_nulls_last(), F.col("commune").asc_nulls_last()], k_tiers, "_pos")

    # Agencies, portals, months and bands are all "distinct fingerprints per
    # (type, section, key)", so one scan and one distinct count serve them all.
    # The counts are small (agencies, portals, months, bands) and read four
    # times, so they are computed once.
    counts = materialize(_section_counts(typed, as_of))

    def section(name: str, key: str, value: str) -> DataFrame:
        return counts.where(F.col("_section") == name).select(
            "property_type", F.col("_key").alias(key), F.col("_n").alias(value))

    agencies = top_k_per_group(section("agency", "agency_name", "count"), ["property_type"], agency_order(),
                               k_agencies, "_pos")
    portals = _numbered(section("portal", "site", "count"), site_order())
    months = _numbered(section("month", "month", "new_listings"), [F.col("month").asc()])
    band_names = [*_energy_band_columns(), *bedroom_bands()]
    bands = section("band", "_band", "_n").groupBy("property_type").agg(
        *[F.max(F.when(F.col("_band") == b, F.col("_n"))).alias(b) for b in band_names]
    ).select(
        "property_type",
        F.struct(*[F.coalesce(F.col(b), F.lit(0)).cast("bigint").alias(b)
                   for b in ("energy_ab", "energy_cd", "energy_efg", "energy_unknown")]).alias("energy"),
        F.struct(*[F.coalesce(F.col(b), F.lit(0)).cast("bigint").alias(b)
                   for b in ("bed_1", "bed_2", "bed_3", "bed_4plus")]).alias("bedrooms"),
    )

    tier_fields = ["commune", "median_price_per_sqm", "active_listings"]
    sections = [
        kpis,
        _nest(agencies, ["agency_name", "count"], "agencies"),
        _nest(portals, ["site", "count"], "portals"),
        _nest(expensive, tier_fields, "expensive"),
        _nest(cheapest, tier_fields, "cheapest"),
        bands,
        _nest(months, ["month", "new_listings"], "monthly_inventory"),
    ]
    out = types
    for section in sections:
        out = out.join(section, "property_type", "left")
    zero_energy = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in ("energy_ab", "energy_cd", "energy_efg", "energy_unknown")])
    zero_beds = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in ("bed_1", "bed_2", "bed_3", "bed_4plus")])
    empty_kpis = F.struct(
        F.lit(None).cast("bigint").alias("total_listings"), F.lit(None).cast("bigint").alias("avg_price_per_sqm"),
        F.lit(0).cast("bigint").alias("total_communes"), F.lit(None).cast("bigint").alias("avg_days_on_market"))

    def empty(t: str) -> Column:
        return F.array().cast(t)

    return out.select(
        "property_type",
        F.coalesce("kpis", empty_kpis).cast(KPI_TYPE).alias("kpis"),
        F.coalesce("agencies", empty(AGENCIES_TYPE)).alias("agencies"),
        F.coalesce("portals", empty(PORTALS_TYPE)).alias("portals"),
        F.coalesce("expensive", empty(TIER_TYPE)).alias("expensive"),
        F.coalesce("cheapest", empty(TIER_TYPE)).alias("cheapest"),
        F.coalesce("energy", zero_energy).cast(ENERGY_TYPE).alias("energy"),
        F.coalesce("monthly_inventory", empty(MONTHS_TYPE)).alias("monthly_inventory"),
        F.coalesce("bedrooms", zero_beds).cast(BEDROOMS_TYPE).alias("bedrooms"),
    ).orderBy("property_type")


def country_overview_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The whole dashboard per property type; reads ``listing_ads`` and ``commune_stats`` from ``tables_dir``."""
    """Each dashboard section for both property types, nested in one row per type.

    Reads ``listing_ads`` and ``commune_stats`` from ``tables_dir``.
    """
    return country_overview(tables.listing_ads(spark, tables_dir), tables.commune_stats(spark, tables_dir), as_of)


def select_property_type_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """Listings of one type, every column and repeated row unchanged."""
    return select_property_type(tables.listing_ads(spark, tables_dir), property_type)


SELECT_PROPERTY_TYPE_SQL = """
SELECT ad_id, ingested_at AT TIME ZONE 'UTC' AS ingested_at, property_type, listing_fingerprint, status,
       commune_clean, locality_clean, agency_name, site, url, title, price, price_per_sqm, area, bedrooms,
       energy_class, created_at AT TIME ZONE 'UTC' AS created_at, first_seen AT TIME ZONE 'UTC' AS first_seen
FROM listing_ads WHERE property_type = 'apartment'
"""

