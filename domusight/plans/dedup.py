"""Cross-portal deduplication: one listing behind many advertisements.

A listing fingerprint identifies the property behind an advertisement; the
same property is often advertised on several portals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.functions.predicates import active_of_type, is_active, is_named
from domusight.operators.components import connected_components
from domusight.plans.market import FP
from domusight.sources import tables


def canonical_listings(listings: DataFrame) -> DataFrame:
    """One canonical active advertisement per (property type, fingerprint).

    The canonical row has the lowest price (NULL last), then the smallest url and
    ad id.  The pick is a ``min`` over a struct, a partial aggregate, so a listing
    advertised millions of times is reduced before the shuffle.
    """
    rows = listings.where(is_active() & F.col(FP).isNotNull())
    best = rows.groupBy("property_type", FP).agg(
        F.min(F.struct(
            F.col("price").isNull().alias("_no_price"), "price", "url", "ad_id", "site"
        )).alias("_best"),
        F.count_distinct("ad_id").alias("n_ads"),
        # There are few portals, so their set is small; a second distinct count would copy every row.
        F.size(F.collect_set("site")).cast("bigint").alias("n_portals"),
    )
    return best.select("property_type", FP, "_best.ad_id", "_best.url", "_best.site", "_best.price", "n_ads", "n_portals")


CANONICAL_LISTINGS_SQL = """
WITH r AS (SELECT * FROM listing_ads WHERE status = 'active' AND listing_fingerprint IS NOT NULL),
b AS (SELECT property_type, listing_fingerprint, ad_id, url, site, price,
             row_number() OVER (PARTITION BY property_type, listing_fingerprint
                                ORDER BY price ASC NULLS LAST, url, ad_id, site NULLS LAST) AS rn
      FROM r),
n AS (SELECT property_type, listing_fingerprint, count(DISTINCT ad_id)::BIGINT AS n_ads,
             count(DISTINCT site)::BIGINT AS n_portals FROM r GROUP BY ALL)
SELECT b.property_type, b.listing_fingerprint, ad_id, url, site, price, n_ads, n_portals
FROM b JOIN n USING (property_type, listing_fingerprint) WHERE rn = 1
"""


def canonical_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical active advertisement per (property type, fingerprint).

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return canonical_listings(tables.listing_ads(spark, tables_dir))


def _portal_sets(listings: DataFrame, property_type: str | None) -> DataFrame:
    """The sorted set of portals carrying each active listing (bounded by the number of portals)."""
    rows = active_of_type(listings, property_type).where(F.col(FP).isNotNull())
    return rows.groupBy(FP).agg(F.array_sort(F.collect_set("site")).alias("sites"))


def cross_portal_overlap(listings: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """Distinct active listings carried by both portals of each pair of portals.

    Listings are first reduced to their set of portals and counted per distinct
    set; portal pairs are spelled out only for those few distinct sets.  A set
    holding every portal, counted zero times, makes pairs that share nothing appear
    with 0.
    """
    rows = active_of_type(listings, property_type)
    per_set = _portal_sets(listings, property_type).groupBy("sites").agg(F.count(F.lit(1)).alias("n"))
    every = rows.where(F.col("site").isNotNull()).agg(F.array_sort(F.collect_set("site")).alias("sites")).select(
        "sites", F.lit(0).cast("bigint").alias("n"))
    sets = per_set.unionByName(every)
    pairs = sets.select(
        "n",
        F.explode(F.flatten(F.transform(
            "sites",
            lambda x, i: F.transform(F.slice("sites", i + 2, F.size("sites")), lambda y: F.struct(x.alias("site_a"), y.alias("site_b"))),
        ))).alias("p"),
    )
    return pairs.groupBy(F.col("p.site_a").alias("site_a"), F.col("p.site_b").alias("site_b")).agg(
        F.sum("n").cast("bigint").alias("shared")).orderBy("site_a", "site_b")


CROSS_PORTAL_OVERLAP_SQL = """
WITH r AS (SELECT DISTINCT site, listing_fingerprint FROM listing_ads
           WHERE property_type = 'apartment' AND status = 'active' AND site IS NOT NULL),
s AS (SELECT DISTINCT site FROM r)
SELECT a.site AS site_a, b.site AS site_b,
       (SELECT count(*) FROM (SELECT listing_fingerprint FROM r WHERE site = a.site AND listing_fingerprint IS NOT NULL
                              INTERSECT SELECT listing_fingerprint FROM r WHERE site = b.site))::BIGINT AS shared
FROM s a JOIN s b ON a.site < b.site
ORDER BY site_a, site_b
"""


def cross_portal_overlap_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """Distinct active listings carried by both portals of each pair of portals.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return cross_portal_overlap(tables.listing_ads(spark, tables_dir), property_type)


def listing_portal_spread(listings: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """How many active listings are carried by 0, 1, 2, ... portals."""
    per_listing = active_of_type(listings, property_type).where(F.col(FP).isNotNull()).groupBy(FP).agg(
        F.count_distinct("site").alias("n_portals"))
    return per_listing.groupBy("n_portals").agg(F.count(F.lit(1)).cast("bigint").alias("listings")).orderBy("n_portals")


LISTING_PORTAL_SPREAD_SQL = """
SELECT n_portals, count(*)::BIGINT AS listings FROM (
  SELECT listing_fingerprint, count(DISTINCT site)::BIGINT AS n_portals FROM listing_ads
  WHERE property_type = 'apartment' AND status = 'active' AND listing_fingerprint IS NOT NULL
  GROUP BY listing_fingerprint)
GROUP BY n_portals ORDER BY n_portals
"""


def listing_portal_spread_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """How many active listings are carried by 0, 1, 2, ... portals.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return listing_portal_spread(tables.listing_ads(spark, tables_dir), property_type)


def _star_edges(pairs: DataFrame, group: str, node: str) -> DataFrame:
    """Link every node of a group to the group's smallest node: n - 1 edges, not all pairs."""
    distinct = pairs.select(group, node).distinct()
    centre = distinct.groupBy(group).agg(F.min(node).alias("_centre"))
    return distinct.join(centre, group).select(F.col(node).alias("a"), F.col("_centre").alias("b"))


def listing_identity_clusters(listings: DataFrame) -> DataFrame:
    """Advertisements that are one property through chains of shared fingerprints or urls."""
    ads = listings.select("ad_id", FP, "url")
    edges = _star_edges(ads.where(F.col(FP).isNotNull()), FP, "ad_id").unionByName(
        _star_edges(ads.where(F.col("url").isNotNull()), "url", "ad_id"))
    labels = connected_components(ads.select(F.col("ad_id").alias("node")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("ad_id"), F.col("component").alias("cluster_id"), "cluster_size")


def listing_identity_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertisements that are one property through chains of shared fingerprints or urls.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return listing_identity_clusters(tables.listing_ads(spark, tables_dir))


def agency_network_components(listings: DataFrame) -> DataFrame:
    """Agencies connected by co-listing the same properties, directly or through others."""
    named = listings.where(is_named()).select("agency_name", FP)
    edges = _star_edges(named.where(F.col(FP).isNotNull()), FP, "agency_name")
    labels = connected_components(named.select(F.col("agency_name").alias("node")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("agency_name"), "component", "component_size")


def agency_network_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agencies connected by co-listing the same properties, directly or through others.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return agency_network_components(tables.listing_ads(spark, tables_dir))
