"""A fair price per m² for each active advertisement, to spot over- and under-priced ads.

The estimate starts from the median stored price per m² of the property type and is
refined segment by segment: commune, then size band, bedroom band and energy band.
At each step the segment's median counts with the number of its ads, and the estimate so
far with ``PRIOR_ADS``, so that a few odd ads move an estimate little.  Medians are
approximate (off by at most 1/10,000 of a segment's ads in rank), which lets every task
reduce its ads to small summaries before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.functions.bands import ENERGY_AB, ENERGY_CD, ENERGY_EFG
from domusight.functions.predicates import PROPERTY_TYPES, is_active
from domusight.operators.latest import latest_per_key
from domusight.operators.sequence import with_previous
from domusight.session import materialize
from domusight.sources import tables

# Segments from the broadest to the most specific; each adds a column to the one before.
SEGMENT_COLUMNS = ["property_type", "commune_clean", "_size", "_beds", "_energy"]
SEGMENTS = ["property_type", "commune", "commune_size", "commune_size_bedrooms", "commune_size_bedrooms_energy"]
PRIOR_ADS = 5
OVER, UNDER = 1.25, 0.8


def _bands(df: DataFrame) -> DataFrame:
    area, beds, energy = F.col("area"), F.col("bedrooms"), F.col("energy_class")
    size = (F.when(area < 50, "under_50").when(area < 80, "50_80").when(area < 120, "80_120")
            .when(area >= 120, "120plus"))
    bedroom = F.when(beds >= 4, F.lit("4plus")).when(beds >= 1, beds.cast("string"))
    band = (F.when(energy.isin(ENERGY_AB), "ab").when(energy.isin(ENERGY_CD), "cd")
            .when(energy.isin(ENERGY_EFG), "efg"))
    return df.withColumn("_size", size).withColumn("_beds", bedroom).withColumn("_energy", band)


def current_active_ads(listings: DataFrame) -> DataFrame:
    """The latest delivered version of every ad, kept when it is active."""
    latest = latest_per_key(listings, ["ad_id"], "ingested_at")
    return latest.where(is_active() & F.col("property_type").isin(*PROPERTY_TYPES))


def fit_price_model(ads: DataFrame) -> DataFrame:
    """Median price per m² and number of ads of every segment at every level, in one pass.

    Fitted on ads with a positive price per m².  An unknown band (no area, bedrooms or
    energy class) is a band of its own, so such ads are compared with each other.
    """
    levels = [SEGMENT_COLUMNS[:n] for n in range(1, len(SEGMENT_COLUMNS) + 1)]
    train = _bands(ads.where(F.col("price_per_sqm") > 0))
    medians = train.groupingSets(levels, *SEGMENT_COLUMNS).agg(
        F.grouping_id().alias("_left_out"),
        F.percentile_approx(F.col("price_per_sqm").cast("double"), 0.5, 10_000).alias("_median"),
        F.count(F.lit(1)).alias("_n"),
    )
    return materialize(medians)


def _same_segment(columns: list[str]) -> Column:
    return reduce(Column.__and__, [F.col(f"s.{c}").eqNullSafe(F.col(f"m.{c}")) for c in columns])


def segment_estimates(model: DataFrame, segments: DataFrame) -> DataFrame:
    """The estimate of each of the most specific ``segments``, refined from the broadest level on.

    Adds ``estimate_ppsqm``, the name of the narrowest ``segment`` with fitted ads and their
    number ``segment_ads``; all are NULL if not even the property type has any.
    """
    found = segments.withColumns({
        "estimate_ppsqm": F.lit(None).cast("double"), "segment": F.lit(None).cast("string"), "segment_ads": F.lit(None).cast("bigint")})
    for level, name in enumerate(SEGMENTS):
        left_out = 2 ** (len(SEGMENTS) - 1 - level) - 1  # one bit for each column that the level lacks
        medians = model.where(F.col("_left_out") == left_out)
        n, median, broader = F.col("_n"), F.col("_median"), F.col("estimate_ppsqm")
        refined = F.when(broader.isNull(), median).otherwise((n * median + PRIOR_ADS * broader) / (n + PRIOR_ADS))
        found = found.alias("s").join(medians.alias("m"), _same_segment(SEGMENT_COLUMNS[:level + 1]), "left").select(
            *[f"s.{c}" for c in SEGMENT_COLUMNS],
            F.coalesce(refined, broader).alias("estimate_ppsqm"),
            F.when(n.isNotNull(), F.lit(name)).otherwise(F.col("segment")).alias("segment"),
            F.coalesce(n, "segment_ads").alias("segment_ads"),
        )
    return found


def apply_price_model(model: DataFrame, ads: DataFrame) -> DataFrame:
    """Each ad with the estimate of its segment and a verdict.

    Estimates are worked out once per segment; ads are joined once, by all segment columns.
    """
    ads = _bands(ads)
    estimates = segment_estimates(model, ads.select(*SEGMENT_COLUMNS).distinct())
    stored = F.col("s.price_per_sqm").cast("double")
    out = ads.alias("s").join(estimates.alias("m"), _same_segment(SEGMENT_COLUMNS), "left").select(
        "s.ad_id", "s.property_type", F.col("s.commune_clean").alias("commune"), "s.area", "s.bedrooms", "s.energy_class",
        stored.alias("price_per_sqm"), "m.estimate_ppsqm", "m.segment", "m.segment_ads",
    )
    ratio = F.when(F.col("estimate_ppsqm") > 0, F.col("price_per_sqm") / F.col("estimate_ppsqm"))
    return out.withColumn("ratio", ratio).withColumn(
        "verdict",
        F.when(F.col("ratio").isNull(), F.lit(None).cast("string"))
        .when(F.col("ratio") > OVER, F.lit("over"))
        .when(F.col("ratio") < UNDER, F.lit("under"))
        .otherwise(F.lit("fair")),
    )


def price_per_sqm_estimate(listings: DataFrame) -> DataFrame:
    """Fair price per m² of every current active ad, fitted on the same ads."""
    columns = ["ad_id", "ingested_at", "status", "property_type", "commune_clean", "area", "bedrooms", "energy_class", "price_per_sqm"]
    ads = materialize(current_active_ads(listings.select(*columns)))
    return apply_price_model(fit_price_model(ads), ads)


def price_per_sqm_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fair price per m² of every current active ad, fitted on the same ads.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return price_per_sqm_estimate(tables.listing_ads(spark, tables_dir))


def listing_price_drops(listings: DataFrame) -> DataFrame:
    """Asking-price cuts between successive delivered versions of each advertisement.

    One row per version whose price is below the previous version's price;
    copies count once.  A buyer alert and a sign of a slow market.
    """
    versions = listings.select("ad_id", "ingested_at", "property_type", "commune_clean", "price").distinct()
    paired = with_previous(versions, ["ad_id"], "ingested_at", ["price"], prefix="old_")
    cut = paired.where(F.col("old_price") > F.col("price"))
    drop = F.col("old_price") - F.col("price")
    return cut.select(
        "ad_id", "ingested_at", "property_type", F.col("commune_clean").alias("commune"),
        "old_price", F.col("price").alias("new_price"), drop.alias("drop_amount"),
        (drop.cast("double") / F.col("old_price").cast("double")).alias("drop_ratio"),
    )


LISTING_PRICE_DROPS_SQL = """
WITH v AS (SELECT DISTINCT ad_id, ingested_at, property_type, commune_clean, price FROM listing_ads),
p AS (SELECT *, lag(price) OVER (PARTITION BY ad_id ORDER BY ingested_at) AS old_price FROM v)
SELECT ad_id, ingested_at AT TIME ZONE 'UTC' AS ingested_at, property_type, commune_clean AS commune,
       old_price, price AS new_price, old_price - price AS drop_amount,
       (old_price - price)::DOUBLE / old_price::DOUBLE AS drop_ratio
FROM p WHERE old_price > price
"""


def listing_price_drops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asking-price cuts between successive delivered versions of each advertisement.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return listing_price_drops(tables.listing_ads(spark, tables_dir))
