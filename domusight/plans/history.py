"""Advertisements over time: stock at past moments, periods of validity, time on the market.

Feeds deliver an ad again whenever it changes, so its past states are its earlier versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domusight.functions.predicates import is_active
from domusight.functions.timeutil import MICROS_PER_DAY, as_instant, months_before
from domusight.operators.derived import COMPACT_EVERY, merge_delivery, read_results
from domusight.operators.latest import latest_per_key
from domusight.operators.sequence import with_previous
from domusight.session import job_dir
from domusight.sources import tables
from domusight.sources.listings import LISTING_COLUMNS

FP = "listing_fingerprint"
STATE_COLUMNS = [c for c in LISTING_COLUMNS if c not in ("ad_id", "ingested_at")]


def active_stock_history(listings: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """Active ads and listings per type and commune at ``as_of`` and at each of the ``months`` months before.

    At each instant an ad counts with the last version delivered by then.  Only the last version before each
    instant matters, so an ad keeps at most one per instant; each is then counted at the instants up to the
    next one.
    """
    instants = [months_before(as_of, n) for n in range(months, -1, -1)]
    # The first instant that sees a version; later ones see it until another replaces it.
    slot = F.coalesce(*[F.when(F.col("ingested_at") <= F.lit(t), F.lit(n)) for n, t in enumerate(instants)])
    seen = listings.select("ad_id", "ingested_at", "status", "property_type", "commune_clean", FP, slot.alias("slot")).where("slot IS NOT NULL")
    last = latest_per_key(seen, ["ad_id", "slot"], "ingested_at")
    state = F.struct("slot", is_active().alias("active"), "property_type", F.col("commune_clean").alias("commune"), FP)
    states = last.groupBy("ad_id").agg(F.array_sort(F.collect_list(state)).alias("states"))
    ends = F.concat(F.transform(F.slice("states", 2, months + 1), lambda s: s["slot"]), F.array(F.lit(months + 1)))
    spans = states.select(F.explode(F.arrays_zip("states", ends.alias("end"))).alias("span"))
    on_market = spans.where("span.states.active AND span.states.commune IS NOT NULL")
    counted = on_market.select("span.states.*", F.explode(F.sequence(F.col("span.states.slot"), F.col("span.end") - 1)).alias("at"))
    moment = F.array(*[F.lit(t) for t in instants])[F.col("at")]
    return (
        counted.groupBy("at", "property_type", "commune")
        .agg(F.count(F.lit(1)).alias("active_ads"), F.count_distinct(FP).alias("active_listings"))
        .select(moment.alias("as_of_time"), "property_type", "commune", "active_ads", "active_listings")
    )


def active_stock_history_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Active ads and listings of ``listing_ads`` per type and commune, monthly over the last year."""
    return active_stock_history(tables.listing_ads(spark, tables_dir), as_of)


ACTIVE_STOCK_HISTORY_SQL = """
WITH t AS (SELECT TIMESTAMP '2024-01-31 00:00:00' - to_months(n::INTEGER) AS moment FROM range(13) r(n)),
s AS (
  SELECT t.moment, a.*, row_number() OVER (PARTITION BY t.moment, ad_id ORDER BY ingested_at DESC) AS rn
  FROM t JOIN listing_ads a ON a.ingested_at AT TIME ZONE 'UTC' <= t.moment)
SELECT moment AS as_of_time, property_type, commune_clean AS commune, count(*)::BIGINT AS active_ads,
       count(DISTINCT listing_fingerprint)::BIGINT AS active_listings
FROM s WHERE rn = 1 AND status = 'active' AND commune_clean IS NOT NULL GROUP BY ALL
"""


def ad_periods(versions: DataFrame) -> DataFrame:
    """The periods in which each ad stayed the same: ``valid_from``, ``valid_to`` (NULL for the last) and its state.

    Successive versions that differ only in their time of delivery form one period.  Repeated rows count once.
    Versions are compared by 128-bit hashes of their states, so whole rows are only moved to join the periods found.
    """
    version = ["ad_id", "ingested_at"]
    # Hashes skip NULLs, so where these are is hashed too.
    state = [*map(F.isnull, STATE_COLUMNS), *STATE_COLUMNS]
    hashes = versions.select(*version, F.xxhash64(*state).alias("hash"), F.xxhash64(F.lit(1), *state).alias("hash2"))
    paired = with_previous(hashes.groupBy(*version).agg(F.min("hash").alias("hash"), F.min("hash2").alias("hash2")), ["ad_id"], "ingested_at", ["hash", "hash2"])
    same = F.col("previous_ingested_at").isNotNull() & (F.col("hash") == F.col("previous_hash")) & (F.col("hash2") == F.col("previous_hash2"))
    starts = paired.where(~same).select(*version, (-F.unix_micros("ingested_at")).alias("back"))
    ended = with_previous(starts, ["ad_id"], "back", [], prefix="next_")
    periods = ended.select(*version, F.timestamp_micros(-F.col("next_back")).alias("valid_to"))
    states = versions.select(*LISTING_COLUMNS).dropDuplicates(version)
    return states.join(periods, version).select("ad_id", F.col("ingested_at").alias("valid_from"), "valid_to", *STATE_COLUMNS)


def apply_ad_delivery(spark: SparkSession, table: str, delivery: DataFrame, compact_every: int = COMPACT_EVERY) -> None:
    """Merge delivered ads into the history stored at ``table``; late versions correct existing periods."""
    merge_delivery(spark, table, "ad_id", delivery.select(*LISTING_COLUMNS), ad_periods, compact_every)


def read_ad_history(spark: SparkSession, table: str) -> DataFrame:
    """The stored periods of all ads."""
    return read_results(spark, table, "ad_id").drop("delivery")


def ad_history_build_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge ``listing_ads`` into a stored history of all ads and read it back."""
    target = table or f"{job_dir(spark, 'ad_history')}/ads"
    apply_ad_delivery(spark, target, tables.listing_ads(spark, tables_dir))
    return read_ad_history(spark, target)


AD_HISTORY_BUILD_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM listing_ads),
s AS (SELECT *, row({', '.join(STATE_COLUMNS)}) AS state FROM v),
p AS (SELECT *, lag(state) OVER w AS old, lag(ingested_at) OVER w AS before FROM s WINDOW w AS (PARTITION BY ad_id ORDER BY ingested_at)),
k AS (SELECT * FROM p WHERE before IS NULL OR state IS DISTINCT FROM old)
SELECT ad_id, ingested_at AT TIME ZONE 'UTC' AS valid_from,
       lead(ingested_at) OVER (PARTITION BY ad_id ORDER BY ingested_at) AT TIME ZONE 'UTC' AS valid_to,
       {', '.join(f"{c} AT TIME ZONE 'UTC' AS {c}" if c in ('created_at', 'first_seen') else c for c in STATE_COLUMNS)}
FROM k
"""


def time_on_market_curve(listings: DataFrame, as_of=None, commune: str | None = None) -> DataFrame:
    """Share of listings still for sale after each number of days (the Kaplan-Meier estimate).

    A listing starts when one of its ads was first seen.  It is still for sale if any of its ads is active,
    and then counts for the days up to ``as_of``; else it left at its last delivery.  ``commune`` keeps the ads
    of one commune.
    """
    now = F.lit(as_instant(as_of))
    columns = ["ad_id", "ingested_at", "property_type", FP, "status", "commune_clean", "first_seen"]
    ads = latest_per_key(listings.where(F.col("ingested_at") <= now).select(*columns), ["ad_id"], "ingested_at").where(F.col(FP).isNotNull())
    if commune is not None:
        ads = ads.where(F.col("commune_clean") == F.lit(commune))
    observed = ads.groupBy("property_type", FP).agg(
        F.min("first_seen").alias("start"), F.coalesce(F.max(is_active()), F.lit(False)).alias("for_sale"), F.max("ingested_at").alias("last"))
    end = F.when(F.col("for_sale"), now).otherwise(F.col("last"))
    aged = observed.where(F.col("start") <= end).withColumn(
        "days", F.floor((F.unix_micros(end) - F.unix_micros("start")) / F.lit(MICROS_PER_DAY)).cast("bigint"))
    # From here on there is one row per type and day of age, however many listings there are.
    ages = aged.groupBy("property_type", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("for_sale")).alias("left_market"))
    older = Window.partitionBy("property_type").orderBy(F.col("days").desc())
    left = ages.withColumn("at_risk", F.sum("n").over(older)).where("left_market > 0")
    so_far = Window.partitionBy("property_type").orderBy("days")
    share = F.product(1 - F.col("left_market") / F.col("at_risk")).over(so_far)
    return left.select("property_type", "days", "at_risk", "left_market", share.alias("share_remaining"))


def time_on_market_curve_job(spark: SparkSession, tables_dir: str, as_of=None, commune: str | None = None) -> DataFrame:
    """Share of the listings in ``listing_ads`` still for sale after each number of days."""
    return time_on_market_curve(tables.listing_ads(spark, tables_dir), as_of, commune)


TIME_ON_MARKET_CURVE_SQL = """
WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY ingested_at DESC) AS rn
    FROM listing_ads WHERE ingested_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00')
  WHERE rn = 1 AND listing_fingerprint IS NOT NULL),
l AS (
  SELECT property_type, min(first_seen) AS start, coalesce(bool_or(status = 'active'), false) AS for_sale, max(ingested_at) AS last
  FROM a GROUP BY property_type, listing_fingerprint),
d AS (
  SELECT property_type, for_sale, (epoch_us(stop) - epoch_us(start)) // 86400000000 AS days
  FROM (SELECT *, CASE WHEN for_sale THEN TIMESTAMPTZ '2024-01-31 00:00:00+00' ELSE last END AS stop FROM l) WHERE start <= stop),
g AS (
  SELECT e.property_type, e.days, count(*) FILTER (WHERE NOT e.for_sale) AS gone,
         (SELECT count(*) FROM d o WHERE o.property_type = e.property_type AND o.days >= e.days) AS at_risk
  FROM d e GROUP BY e.property_type, e.days)
SELECT property_type, days::BIGINT AS days, at_risk::BIGINT AS at_risk, gone::BIGINT AS left_market,
       product(1 - gone / at_risk) OVER (PARTITION BY property_type ORDER BY days) AS share_remaining
FROM g WHERE gone > 0
"""
