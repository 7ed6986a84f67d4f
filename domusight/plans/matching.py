"""Match listings with each other: lost fingerprints, comparables for a valuation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domusight.functions.predicates import is_active
from domusight.operators.latest import latest_per_key
from domusight.operators.nearest import with_marked_neighbours, with_near_rows
from domusight.operators.ranking import top_k_per_group
from domusight.session import materialize
from domusight.sources import tables

FP = "listing_fingerprint"
PLACE = ["property_type", "commune_clean", "locality_clean", "bedrooms", "sqm"]


def is_measured(column: str = "area") -> Column:
    """A living area that is positive and finite."""
    c = F.col(column)
    return (c > 0) & ~F.isnan(c) & (c < float("inf"))


def fingerprint_recovery(listings: DataFrame) -> DataFrame:
    """The most likely listing behind each current ad that was delivered without a fingerprint.

    Candidates share its type, commune, locality, bedrooms and area in whole m²; the one closest in price
    wins, then the first fingerprint.  Prices are compared with the nearest ones on both sides in sorted
    order, so an address with very many ads is never matched pair by pair.
    """
    ads = materialize(latest_per_key(
        listings.select("ad_id", "ingested_at", FP, "property_type", "commune_clean", "locality_clean", "bedrooms", "area", "price"),
        ["ad_id"], "ingested_at").withColumn("sqm", F.when(is_measured(), F.round("area"))))
    located = ads.dropna(subset=PLACE)
    candidates = located.where(F.col(FP).isNotNull()).groupBy(*PLACE).agg(
        F.count_distinct(FP).alias("candidates"), F.min(FP).alias("_any"))
    prices = located.where(F.col("price").isNotNull()).groupBy(*PLACE, "price").agg(F.min(FP).alias("_at"))
    near = with_marked_neighbours(prices, PLACE, "price", "_at")

    def distance(side: str) -> Column:
        # The cheaper or dearer candidate, as (difference, fingerprint): the smaller one wins.
        return F.when(F.col(side).isNotNull(), F.struct(F.abs(F.col(f"{side}.price") - F.col("price")).alias("gap"), F.col(f"{side}._at").alias("found")))

    closest = near.select(*PLACE, "price", F.coalesce("_at", F.least(distance("before"), distance("after"))["found"]).alias("_closest"))
    lost = ads.where(F.col(FP).isNull()).select("ad_id", *PLACE, "price")
    return lost.join(candidates, PLACE, "left").join(closest, [*PLACE, "price"], "left").select(
        "ad_id", F.when(F.col("candidates") > 0, F.coalesce("_closest", "_any")).alias("recovered_fingerprint"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"))


def fingerprint_recovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely listing behind each ad of ``listing_ads`` without a fingerprint."""
    return fingerprint_recovery(tables.listing_ads(spark, tables_dir))


FINGERPRINT_RECOVERY_SQL = """
WITH a AS (
  SELECT *, CASE WHEN area > 0 AND isfinite(area) THEN round(area) END AS sqm
  FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY ingested_at DESC) AS rn FROM listing_ads) WHERE rn = 1),
p AS (
  SELECT l.ad_id, c.listing_fingerprint AS fp, abs(c.price - l.price) AS gap
  FROM a l JOIN a c USING (property_type, commune_clean, locality_clean, bedrooms, sqm)
  WHERE l.listing_fingerprint IS NULL AND c.listing_fingerprint IS NOT NULL),
b AS (SELECT ad_id, count(DISTINCT fp) AS n, first(fp ORDER BY gap NULLS LAST, fp) AS best FROM p GROUP BY ad_id)
SELECT ad_id, best AS recovered_fingerprint, coalesce(n, 0)::BIGINT AS candidates
FROM a LEFT JOIN b USING (ad_id) WHERE listing_fingerprint IS NULL
"""


def active_listings(listings: DataFrame, *columns: str, where: Column | None = None) -> DataFrame:
    """One row per property type and fingerprint on the market in a known commune: its cheapest current ad.

    Current ads that don't meet ``where`` are left out.  An unknown price comes last, and equal prices go by
    ``ad_id``.  Returns ``columns`` besides the key, commune and price.
    """
    needed = dict.fromkeys(["ad_id", "ingested_at", "status", "property_type", FP, "commune_clean", "price", *columns])
    current = latest_per_key(listings.select(*needed), ["ad_id"], "ingested_at")
    known = current.where(is_active() & F.col(FP).isNotNull() & F.col("commune_clean").isNotNull())
    known = known if where is None else known.where(where)
    kept = ["commune_clean", "price", *columns]
    cheapest = F.min(F.struct(F.col("price").isNull().alias("_none"), F.col("price").alias("_price"), "ad_id", F.struct(*kept).alias("ad")))
    return known.groupBy("property_type", FP).agg(cheapest.alias("_best")).select("property_type", FP, "_best.ad.*")


def comparable_listings(listings: DataFrame, k: int = 5) -> DataFrame:
    """For each active listing the ``k`` others of its type and commune that are closest in area.

    Of the listings with one area, only the first ``k + 1`` can be among anyone's comparables, and only the
    ``k`` next areas on either side matter.  So each area's list is made once, from its neighbours in sorted
    order, and shared by its listings.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    group = ["property_type", "commune_clean"]
    found = materialize(active_listings(listings, "area", where=(F.col("price") > 0) & is_measured()))
    first = top_k_per_group(found, [*group, "area"], [F.col(FP)], k + 1)
    areas = first.groupBy(*group, "area").agg(F.collect_list(F.struct(FP, "price")).alias("_members"))
    near = with_near_rows(areas, group, "area", ["area", "_members"], k, "_near")
    choices = F.flatten(F.transform("_near", lambda other: F.transform(other["_members"], lambda m: F.struct(
        F.abs(other["area"] - F.col("area")).alias("gap"), m[FP].alias("fp"), other["area"].alias("area"), m["price"].alias("price")))))
    best = near.select(*group, "area", F.slice(F.array_sort(choices), 1, k + 1).alias("_best"))
    others = F.slice(F.filter("_best", lambda other: other["fp"] != F.col(FP)), 1, k)
    return (
        found.join(best, [*group, "area"]).select("property_type", FP, F.posexplode(others).alias("_at", "_other"))
        .select("property_type", FP, (F.col("_at") + 1).alias("position"), F.col("_other.fp").alias("comparable_fingerprint"),
                F.col("_other.area").alias("comparable_area"), F.col("_other.price").alias("comparable_price"))
    )


def comparable_listings_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each active listing of ``listing_ads`` the ``k`` closest in area in its commune."""
    return comparable_listings(tables.listing_ads(spark, tables_dir), k)


COMPARABLE_LISTINGS_SQL = """
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY ingested_at DESC) AS rn FROM listing_ads)
  WHERE rn = 1 AND status = 'active' AND listing_fingerprint IS NOT NULL AND commune_clean IS NOT NULL
    AND price > 0 AND area > 0 AND isfinite(area)),
l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY property_type, listing_fingerprint ORDER BY price, ad_id) AS r FROM a)
  WHERE r = 1),
p AS (
  SELECT l.property_type, l.listing_fingerprint, row_number() OVER (
           PARTITION BY l.property_type, l.listing_fingerprint ORDER BY abs(o.area - l.area), o.listing_fingerprint) AS position,
         o.listing_fingerprint AS comparable_fingerprint, o.area AS comparable_area, o.price AS comparable_price
  FROM l JOIN l o ON l.property_type = o.property_type AND l.commune_clean = o.commune_clean
    AND l.listing_fingerprint <> o.listing_fingerprint)
SELECT property_type, listing_fingerprint, position::INTEGER AS position, comparable_fingerprint, comparable_area, comparable_price
FROM p WHERE position <= 5
"""


MIN_SIMILARITY = 0.75
FEW_MEMBERS = 32  # sets with at most so many listings are compared with all of them
_SET = ["property_type", "commune_clean", "words"]


def _closest_member(queries: DataFrame, members: DataFrame, few: int = FEW_MEMBERS) -> DataFrame:
    """For each query the other member of its word set that is closest in price, then first by fingerprint.

    Adds ``gap``, NULL if a price is unknown, and ``twin``.  Small sets are looked through whole.
    """
    sizes = members.groupBy(*_SET).agg(F.count(F.lit(1)).alias("_size"))
    small, large = (sizes.where(condition).select(*_SET) for condition in (F.col("_size") <= few, F.col("_size") > few))
    listed = members.join(small, _SET, "left_semi").groupBy(*_SET).agg(F.collect_list(F.struct(FP, "price")).alias("_members"))
    gap = F.transform(F.filter("_members", lambda m: m[FP] != F.col(FP)), lambda m: F.struct(
        F.isnull(m["price"] - F.col("price")).alias("none"), F.abs(m["price"] - F.col("price")).alias("gap"), m[FP].alias("twin")))
    near = queries.join(listed, _SET).select(*queries.columns, F.array_min(gap).alias("_best")).select(*queries.columns, "_best.gap", "_best.twin")
    return near.unionByName(_closest_in_order(queries.join(large, _SET, "left_semi"), members.join(large, _SET, "left_semi")))


def _closest_in_order(queries: DataFrame, members: DataFrame) -> DataFrame:
    """The same for sets of any size, from the neighbours in order of price."""
    def first_two(rows: DataFrame, by: list[str], name: str) -> DataFrame:
        # One of them is not the listing that asks.
        return top_k_per_group(rows, by, [F.col(FP)], 2).groupBy(*by).agg(F.array_sort(F.collect_list(FP)).alias(name))

    def other(found: str) -> Column:
        return F.get(F.filter(found, lambda name: name != F.col(FP)), F.lit(0))

    def choice(found: str, price: str) -> Column:
        return F.when(other(found).isNotNull(), F.struct(F.abs(F.col(price) - F.col("price")).alias("gap"), other(found).alias("twin")))

    key = [*_SET, "price"]
    priced = first_two(members.where(F.col("price").isNotNull()), key, "_at")
    asked = queries.where(F.col("price").isNotNull()).select(*key).distinct().withColumn("_at", F.lit(None).cast("array<string>"))
    near = with_marked_neighbours(priced.unionByName(asked).groupBy(*key).agg(F.max("_at").alias("_at")), _SET, "price", "_at")
    found = queries.join(near, key, "left").join(first_two(members, _SET, "_any"), _SET)
    best = F.least(choice("_at", "price"), choice("before._at", "before.price"), choice("after._at", "after.price"))
    return found.select(*queries.columns, best["gap"].alias("gap"), F.coalesce(best["twin"], other("_any")).alias("twin"))


def similar_sets(sets: DataFrame, others: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """For each of ``sets`` the most similar different ones among ``others`` of its type and commune.

    Similarity is the number of shared words over the number of all words.  Sets that reach ``min_similarity``
    share one of their few rarest words (prefix filtering), so only such pairs are compared, at the rarest word
    that they share.  ``words`` holds a set's words joined by spaces; returns it with ``partner`` and ``similarity``.
    """
    place = ["property_type", "commune_clean"]
    listed = others.select(*_SET, F.explode(F.split("words", " ")).alias("word"))
    frequency = listed.groupBy(*place, "word").agg(F.count(F.lit(1)).alias("n"))
    ordered = listed.join(frequency, [*place, "word"]).groupBy(*_SET).agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("_by_rarity"))
    size = F.size("_by_rarity")
    rarest = F.slice("_by_rarity", F.lit(1), (size - F.ceil(size * min_similarity) + 1).cast("int"))
    # Numbers are compared much faster than words.
    hashes = F.transform("_by_rarity", lambda w: F.xxhash64(w["word"]))
    sets_by_word = ordered.select(*_SET, hashes.alias("hashes"), F.transform(rarest, lambda w: w["word"]).alias("rarest"))
    keyed = materialize(sets_by_word.select(*_SET, "hashes", "rarest", F.posexplode("rarest").alias("at", "word")).select(
        *_SET, "hashes", F.slice("rarest", F.lit(1), F.col("at")).alias("rarer"), "word"))
    left = keyed.join(sets, _SET, "left_semi")
    right = keyed.withColumnsRenamed({"words": "partner", "hashes": "partner_hashes", "rarer": "partner_rarer"})
    sizes = F.size("hashes"), F.size("partner_hashes")
    alike = (F.col("partner") != F.col("words")) & (F.least(*sizes) >= F.greatest(*sizes) * min_similarity) & ~F.arrays_overlap("rarer", "partner_rarer")
    shared = F.size(F.array_intersect("hashes", "partner_hashes"))
    scored = left.join(right, [*place, "word"]).where(alike).select(*_SET, "partner", (shared / (sizes[0] + sizes[1] - shared)).alias("similarity"))
    best = Window.partitionBy(*_SET).orderBy(F.col("similarity").desc())
    return scored.where(F.col("similarity") >= min_similarity).withColumn("_rank", F.rank().over(best)).where("_rank = 1").drop("_rank")


def likely_duplicate_listings(listings: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """For each active listing the one in its commune whose title reads most alike, if alike enough.

    Listings with equal word sets are each other's twins; only sets held by one listing are compared with
    others.  Among equally similar titles the closest price decides.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))))
    titled = materialize(active_listings(listings, "title").withColumn("words", F.array_join(words, " ")).where("words <> ''").drop("title"))
    sets = titled.groupBy(*_SET).agg(F.count(F.lit(1)).alias("members"))
    partners = materialize(similar_sets(sets.where("members = 1"), sets, min_similarity))
    same = titled.join(sets.where("members > 1"), _SET, "left_semi").withColumn("similarity", F.lit(1.0))
    alone = titled.join(partners, _SET).drop("words").withColumnRenamed("partner", "words")
    closest = _closest_member(same.unionByName(alone), titled)
    best = F.min(F.struct(F.col("gap").isNull().alias("_none"), "gap", "twin", "similarity")).alias("_best")
    return closest.groupBy("property_type", FP).agg(best).select("property_type", FP, F.col("_best.twin").alias("twin_fingerprint"), "_best.similarity")


def likely_duplicate_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each active listing of ``listing_ads`` the one in its commune with the most similar title."""
    return likely_duplicate_listings(tables.listing_ads(spark, tables_dir))


LIKELY_DUPLICATE_LISTINGS_SQL = r"""
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY ingested_at DESC) AS rn FROM listing_ads)
  WHERE rn = 1 AND status = 'active' AND listing_fingerprint IS NOT NULL AND commune_clean IS NOT NULL),
l AS (
  SELECT property_type, listing_fingerprint, commune_clean, price, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+')) AS words
  FROM (SELECT *, row_number() OVER (PARTITION BY property_type, listing_fingerprint ORDER BY price NULLS LAST, ad_id) AS r FROM a) WHERE r = 1),
p AS (
  SELECT l.property_type, l.listing_fingerprint, o.listing_fingerprint AS twin, abs(o.price - l.price) AS gap,
         len(list_intersect(l.words, o.words)) AS shared, len(l.words) + len(o.words) AS total
  FROM l JOIN l o ON l.property_type = o.property_type AND l.commune_clean = o.commune_clean AND l.listing_fingerprint <> o.listing_fingerprint),
s AS (SELECT *, shared / (total - shared) AS similarity FROM p WHERE shared > 0)
SELECT property_type, listing_fingerprint, first(twin ORDER BY similarity DESC, gap NULLS LAST, twin) AS twin_fingerprint, max(similarity) AS similarity
FROM s WHERE similarity >= 0.75 GROUP BY property_type, listing_fingerprint
"""
