"""Reports per selling agency: leaderboard, trends, comparison and footprint.

A named agency has an ``agency_name`` that is neither NULL nor empty; names
are compared exactly, so case and surrounding spaces make different agencies
(``quality.agency_name_variants`` lists such spellings for review).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.functions.predicates import active_of_type, is_named, select_property_type
from domusight.functions.timeutil import MICROS_PER_DAY, as_instant, days_before
from domusight.operators.numbering import consecutive_index
from domusight.operators.ranking import ordered_array, top_k_per_group
from domusight.plans.market import FP, recent_rows
from domusight.sources import tables


def _mean_whole(column: str) -> Column:
    """Exact mean of non-NULL values rounded half away from zero.

    ``avg`` on decimals keeps only four extra digits, which can round a mean
    twice; dividing the exact sum by the count does not.
    """
    return F.round(F.try_divide(F.sum(column), F.count(column)), 0).cast("bigint")


def _named_active(listings: DataFrame, property_type: str | None) -> DataFrame:
    return active_of_type(listings, property_type).where(is_named())


def _agency_statistics(rows: DataFrame) -> DataFrame:
    return rows.groupBy("agency_name").agg(
        F.count_distinct(FP).alias("listings"),
        F.count_distinct("commune_clean").alias("communes_covered"),
        _mean_whole("price").alias("avg_price"),
    )


def agency_leaderboard(listings: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """Every named agency: distinct active listings, communes covered, rounded mean price."""
    return _agency_statistics(_named_active(listings, property_type)).orderBy(
        F.col("listings").desc(), F.col("agency_name").asc_nulls_last()
    )


AGENCY_LEADERBOARD_SQL = """
SELECT agency_name, count(DISTINCT listing_fingerprint)::BIGINT AS listings,
       count(DISTINCT commune_clean)::BIGINT AS communes_covered,
       round(sum(price) / count(price))::BIGINT AS avg_price
FROM listing_ads
WHERE property_type = 'apartment' AND status = 'active' AND agency_name IS NOT NULL AND agency_name <> ''
GROUP BY agency_name ORDER BY listings DESC, agency_name
"""


def agency_leaderboard_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """Every named agency: distinct active listings, communes covered, rounded mean price.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return agency_leaderboard(tables.listing_ads(spark, tables_dir), property_type)


def agency_totals(listings: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """Number of leaderboard agencies and the sum of their listing counts (0 when none)."""
    board = _agency_statistics(_named_active(listings, property_type))
    return board.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_agencies"),
        F.coalesce(F.sum("listings"), F.lit(0)).cast("bigint").alias("total_listings"),
    )


AGENCY_TOTALS_SQL = f"""
WITH b AS ({AGENCY_LEADERBOARD_SQL.replace('ORDER BY listings DESC, agency_name', '')})
SELECT count(*)::BIGINT AS total_agencies, coalesce(sum(listings), 0)::BIGINT AS total_listings FROM b
"""


def agency_totals_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """Number of leaderboard agencies and the sum of their listing counts (0 when none).

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return agency_totals(tables.listing_ads(spark, tables_dir), property_type)


def _trend_counts(flags: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count flagged fingerprints; rows without a fingerprint keep their agency with zeros."""
    has_fp = F.col(FP).isNotNull()
    return flags.groupBy(*keys).agg(
        F.count_if(has_fp & F.col("_recent")).cast("bigint").alias("recent"),
        F.count_if(has_fp & F.col("_previous")).cast("bigint").alias("previous"),
    ).withColumn("change", F.col("recent") - F.col("previous"))


def agency_trend_flags(rows: DataFrame, as_of, days: int, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, agency, fingerprint): created in the last period, and in the one before.

    One scan and a fingerprint-level aggregate replace two distinct counts and
    the join of their results.
    """
    recent_from, previous_from = F.lit(days_before(as_of, days)), F.lit(days_before(as_of, 2 * days))
    created = F.col("created_at")
    return (
        rows.where(is_named() & (created >= previous_from))
        .groupBy(*keys, "agency_name", FP)
        .agg(F.max(created >= recent_from).alias("_recent"), F.max(created < recent_from).alias("_previous"))
    )


def trend_order() -> list[Column]:
    """Largest gain first, then agency name in binary order."""
    return [F.col("change").desc(), F.col("agency_name").asc_nulls_last()]


def agency_trends(listings: DataFrame, property_type: str | None = "apartment", as_of=None, days: int = 30) -> DataFrame:
    """Distinct new listings per named agency: last ``days`` days against the ``days`` before."""
    flags = agency_trend_flags(select_property_type(listings, property_type), as_of, days)
    return _trend_counts(flags, ["agency_name"]).orderBy(*trend_order())


AGENCY_TRENDS_SQL = """
WITH r AS (
  SELECT agency_name, listing_fingerprint,
         created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS is_recent
  FROM listing_ads
  WHERE property_type = 'apartment' AND agency_name IS NOT NULL AND agency_name <> ''
    AND created_at >= TIMESTAMPTZ '2023-12-02 00:00:00+00')
SELECT agency_name,
       count(DISTINCT listing_fingerprint) FILTER (WHERE is_recent)::BIGINT AS recent,
       count(DISTINCT listing_fingerprint) FILTER (WHERE NOT is_recent)::BIGINT AS previous,
       (count(DISTINCT listing_fingerprint) FILTER (WHERE is_recent)
        - count(DISTINCT listing_fingerprint) FILTER (WHERE NOT is_recent))::BIGINT AS change
FROM r GROUP BY agency_name ORDER BY change DESC, agency_name
"""


def agency_trends_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment", as_of=None) -> DataFrame:
    """Distinct new listings per named agency: last ``days`` days against the ``days`` before.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return agency_trends(tables.listing_ads(spark, tables_dir), property_type, as_of)


_MASK_DAYS = 62  # days whose bits one integer holds


def _day_bits(low: Column, high: Column, first: int, last: int) -> Column:
    """An integer with the bits of the days from ``low`` to ``high`` that lie in ``first`` to ``last``."""
    low, high = F.greatest(low, F.lit(first)) - first, F.least(high, F.lit(last)) - first
    one = F.lit(1).cast("bigint")
    run = F.call_function("shiftleft", one, high - low + 1) - one
    return F.when(low <= high, F.call_function("shiftleft", run, low)).otherwise(F.lit(0).cast("bigint"))


def agency_trends_daily_series(listings: DataFrame, property_type: str | None = "apartment", as_of=None,
                               days: int = 30, period: int = 30) -> DataFrame:
    """``agency_trends`` as of each of the last ``days`` days, in one job.

    For the trend as of D = as_of - i days, a row is recent when created at or
    after D - period and previous when created in [D - 2 period, D - period).
    Both depend only on c = ceil((as_of - created_at) / 1 day): recent for
    i >= c - period, previous for c - 2 period <= i <= c - period - 1.  Each row
    holds its days as bits of a few integers, so a listing is one row in the shuffle
    however many days it counts in.
    """
    t = as_instant(as_of)
    as_of_micros = int(t.timestamp()) * 1_000_000 + t.microsecond
    rows = select_property_type(listings, property_type).where(
        is_named() & (F.col("created_at") >= F.lit(days_before(t, days - 1 + 2 * period)))
    )
    lag = F.lit(as_of_micros) - F.unix_micros("created_at")
    c = F.col("_c")
    marked = rows.select("agency_name", FP, (-F.floor(-lag / F.lit(MICROS_PER_DAY))).cast("int").alias("_c"))
    masks = {}
    for k, first in enumerate(range(0, days, _MASK_DAYS)):
        last = min(first + _MASK_DAYS, days) - 1
        masks[f"_recent{k}"] = _day_bits(c - period, F.lit(last), first, last)
        masks[f"_previous{k}"] = _day_bits(c - 2 * period, c - period - 1, first, last)
    per_listing = marked.groupBy("agency_name", FP).agg(*[F.bit_or(bits).alias(name) for name, bits in masks.items()])

    def on(kind: str, i: int) -> Column:
        return F.getbit(F.col(f"_{kind}{i // _MASK_DAYS}"), F.lit(i % _MASK_DAYS)) == 1

    has_fp = F.col(FP).isNotNull()
    per_agency = per_listing.groupBy("agency_name").agg(F.array(*[
        F.struct(
            F.count_if(has_fp & on("recent", i)).alias("recent"),
            F.count_if(has_fp & on("previous", i)).alias("previous"),
            F.max(on("recent", i) | on("previous", i)).alias("seen"),
        ) for i in range(days)
    ]).alias("_days"))
    counts = per_agency.select("agency_name", F.posexplode("_days").alias("i", "_day")).where("_day.seen")
    return counts.select(
        F.timestamp_micros(F.lit(as_of_micros) - F.col("i").cast("bigint") * F.lit(MICROS_PER_DAY)).alias("as_of_time"),
        "agency_name", "_day.recent", "_day.previous", (F.col("_day.recent") - F.col("_day.previous")).alias("change"),
    ).orderBy(F.col("as_of_time").desc(), *trend_order())


def agency_trends_daily_series_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment",
                                   as_of=None, days: int = 30) -> DataFrame:
    """``agency_trends`` as of each of the last ``days`` days, in one job.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return agency_trends_daily_series(tables.listing_ads(spark, tables_dir), property_type, as_of, days)


def agency_top_communes(listings: DataFrame, property_type: str | None = "apartment",
                        agencies: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """Per named agency, its ``k`` communes with most distinct active listings (NULL commune included)."""
    rows = _named_active(listings, property_type)
    if agencies is not None:
        rows = rows.where(F.col("agency_name").isin(*list(agencies)))
    return _communes_per_agency(rows, k)


def _commune_ranks(rows: DataFrame, k: int) -> DataFrame:
    """Each agency's ``k`` communes with most distinct listings, with their rank ``_pos``."""
    counts = rows.groupBy("agency_name", F.col("commune_clean").alias("commune")).agg(
        F.count_distinct(FP).alias("count")
    )
    order = [F.col("count").desc(), F.col("commune").asc_nulls_last()]
    return top_k_per_group(counts, ["agency_name"], order, k, rank="_pos")


def _communes_per_agency(rows: DataFrame, k: int) -> DataFrame:
    return _commune_ranks(rows, k).orderBy("agency_name", "_pos").drop("_pos")


AGENCY_TOP_COMMUNES_SQL = """
SELECT agency_name, commune, count FROM (
  SELECT agency_name, commune_clean AS commune, count(DISTINCT listing_fingerprint)::BIGINT AS count,
         row_number() OVER (PARTITION BY agency_name
                            ORDER BY count(DISTINCT listing_fingerprint) DESC, commune_clean NULLS LAST) AS rn
  FROM listing_ads
  WHERE property_type = 'apartment' AND status = 'active' AND agency_name IS NOT NULL AND agency_name <> ''
  GROUP BY agency_name, commune_clean)
WHERE rn <= 5 ORDER BY agency_name, count DESC, commune NULLS LAST
"""


def agency_top_communes_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment",
                            agencies: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """Per named agency, its ``k`` communes with most distinct active listings (NULL commune included).

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return agency_top_communes(tables.listing_ads(spark, tables_dir), property_type, agencies, k)


def agency_communes(listings: DataFrame, property_type: str | None = "apartment", agency: str | None = None,
                    k: int = 10) -> DataFrame:
    """An agency's footprint: its ``k`` communes with most distinct active listings; every agency when None."""
    rows = active_of_type(listings, property_type)
    rows = rows.where(is_named()) if agency is None else rows.where(F.col("agency_name") == F.lit(agency))
    return _communes_per_agency(rows, k)


AGENCY_COMMUNES_SQL = AGENCY_TOP_COMMUNES_SQL.replace("rn <= 5", "rn <= 10")


def agency_communes_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment",
                        agency: str | None = None, k: int = 10) -> DataFrame:
    """An agency's footprint: its ``k`` communes with most distinct active listings; every agency when None.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return agency_communes(tables.listing_ads(spark, tables_dir), property_type, agency, k)


def parse_agency_names(names: str) -> list[str]:
    """Split a comma-separated request, trim each piece, drop blanks; 1 to 5 names."""
    pieces = [p.strip() for p in names.split(",")]
    pieces = [p for p in pieces if p]
    if not 1 <= len(pieces) <= 5:
        raise ValueError("between 1 and 5 agency names are required")
    return pieces


def agency_compare(listings: DataFrame, names: str | Sequence[str] | None = None,
                   property_type: str | None = "apartment", k: int = 5) -> DataFrame:
    """Statistics of requested agencies side by side, in request order, with their top communes.

    ``names`` is a comma-separated request (1 to 5 names), a list of names, or
    None for every named agency (positions then follow the names in binary
    order).  Repeated names keep their positions; names without active rows are
    skipped.  Statistics are computed once per distinct name.
    """
    rows = active_of_type(listings, property_type)
    spark = listings.sparkSession
    if names is None:
        rows = rows.where(is_named())
    else:
        wanted = parse_agency_names(names) if isinstance(names, str) else [str(n) for n in names]
        rows = rows.where(F.col("agency_name").isin(*sorted(set(wanted))))
    stats = rows.groupBy("agency_name").agg(
        F.count_distinct(FP).alias("listings"),
        F.count_distinct("commune_clean").alias("communes_covered"),
        _mean_whole("price").alias("avg_price"),
        _mean_whole("price_per_sqm").alias("avg_price_per_sqm"),
    )
    top = ordered_array(_commune_ranks(rows, k), ["agency_name"], ["_pos"], ["commune", "count"], "top_communes")
    combined = stats.join(top, "agency_name", "left")
    if names is None:
        # Positions over every agency come from range slices, not one global window.
        positioned = consecutive_index(combined, [F.col("agency_name").asc()], "position").withColumn(
            "position", F.col("position").cast("int"))
    else:
        # The request list is bounded by the caller's parameters, so it is broadcast.
        requested = spark.createDataFrame(list(enumerate(wanted, start=1)), "position int, agency_name string")
        positioned = F.broadcast(requested).join(combined, "agency_name")
    return positioned.select(
        "position", "agency_name", "listings", "communes_covered", "avg_price", "avg_price_per_sqm",
        F.coalesce("top_communes", F.array().cast("array<struct<commune:string,count:bigint>>")).alias("top_communes"),
    ).orderBy("position")


def agency_compare_job(spark: SparkSession, tables_dir: str, names: str | Sequence[str] | None = None,
                       property_type: str = "apartment") -> DataFrame:
    """Statistics of requested agencies side by side, in request order, with their top communes.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return agency_compare(tables.listing_ads(spark, tables_dir), names, property_type)


def agency_commune_share(listings: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """Each named agency's share of the distinct active listings of a commune."""
    rows = active_of_type(listings, property_type).where(F.col("commune_clean").isNotNull()).withColumnRenamed(
        "commune_clean", "commune")
    totals = rows.groupBy("commune").agg(F.count_distinct(FP).alias("commune_listings"))
    per_agency = rows.where(is_named()).groupBy("commune", "agency_name").agg(
        F.count_distinct(FP).alias("agency_listings"))
    return per_agency.join(totals, "commune").select(
        "commune", "agency_name", "agency_listings", "commune_listings",
        F.when(F.col("commune_listings") != 0, F.col("agency_listings") / F.col("commune_listings")).alias("share"),
    )


AGENCY_COMMUNE_SHARE_SQL = """
WITH r AS (SELECT * FROM listing_ads
           WHERE property_type = 'apartment' AND status = 'active' AND commune_clean IS NOT NULL),
t AS (SELECT commune_clean, count(DISTINCT listing_fingerprint) AS n FROM r GROUP BY commune_clean),
a AS (SELECT commune_clean, agency_name, count(DISTINCT listing_fingerprint) AS n FROM r
      WHERE agency_name IS NOT NULL AND agency_name <> '' GROUP BY commune_clean, agency_name)
SELECT a.commune_clean AS commune, a.agency_name, a.n::BIGINT AS agency_listings, t.n::BIGINT AS commune_listings,
       CASE WHEN t.n <> 0 THEN a.n / t.n END AS share
FROM a JOIN t USING (commune_clean)
"""


def agency_commune_share_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment") -> DataFrame:
    """Each named agency's share of the distinct active listings of a commune.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return agency_commune_share(tables.listing_ads(spark, tables_dir), property_type)


def agency_monthly_inventory(listings: DataFrame, property_type: str | None = "apartment", as_of=None,
                             months: int = 12) -> DataFrame:
    """Distinct new listings per named agency and calendar month of the last twelve months."""
    rows = recent_rows(select_property_type(listings, property_type), as_of, months).where(is_named())
    return rows.groupBy("agency_name", "month").agg(F.count_distinct(FP).alias("new_listings")).orderBy(
        "agency_name", "month")


AGENCY_MONTHLY_INVENTORY_SQL = """
SELECT agency_name, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(DISTINCT listing_fingerprint)::BIGINT AS new_listings
FROM listing_ads
WHERE property_type = 'apartment' AND created_at >= TIMESTAMPTZ '2023-01-31 00:00:00+00'
  AND agency_name IS NOT NULL AND agency_name <> ''
GROUP BY agency_name, month ORDER BY agency_name, month
"""


def agency_monthly_inventory_job(spark: SparkSession, tables_dir: str, property_type: str = "apartment",
                                 as_of=None) -> DataFrame:
    """Distinct new listings per named agency and calendar month of the last twelve months.

    Reads ``listing_ads`` from ``tables_dir``.
    """
    return agency_monthly_inventory(tables.listing_ads(spark, tables_dir), property_type, as_of)


AGENCY_TRENDS_DAILY_SERIES_SQL = """
WITH d AS (SELECT TIMESTAMPTZ '2024-01-31 00:00:00+00' - i * INTERVAL 1 DAY AS as_of_time FROM range(30) t(i)),
r AS (SELECT agency_name, listing_fingerprint, created_at FROM listing_ads
      WHERE property_type = 'apartment' AND agency_name IS NOT NULL AND agency_name <> '')
SELECT d.as_of_time AT TIME ZONE 'UTC' AS as_of_time, agency_name,
       count(DISTINCT listing_fingerprint) FILTER (WHERE created_at >= as_of_time - INTERVAL 30 DAY)::BIGINT AS recent,
       count(DISTINCT listing_fingerprint) FILTER (WHERE created_at < as_of_time - INTERVAL 30 DAY)::BIGINT AS previous,
       (count(DISTINCT listing_fingerprint) FILTER (WHERE created_at >= as_of_time - INTERVAL 30 DAY)
        - count(DISTINCT listing_fingerprint) FILTER (WHERE created_at < as_of_time - INTERVAL 30 DAY))::BIGINT AS change
FROM d JOIN r ON r.created_at >= d.as_of_time - INTERVAL 60 DAY
GROUP BY d.as_of_time, agency_name
ORDER BY as_of_time DESC, change DESC, agency_name
"""

AGENCY_COMPARE_SQL = """
WITH r AS (SELECT * FROM listing_ads
           WHERE property_type = 'apartment' AND status = 'active' AND agency_name IS NOT NULL AND agency_name <> ''),
s AS (SELECT agency_name, count(DISTINCT listing_fingerprint)::BIGINT AS listings,
             count(DISTINCT commune_clean)::BIGINT AS communes_covered,
             round(sum(price) / count(price))::BIGINT AS avg_price,
             round(sum(price_per_sqm) / count(price_per_sqm))::BIGINT AS avg_price_per_sqm
      FROM r GROUP BY agency_name),
c AS (SELECT agency_name, commune_clean AS commune, count(DISTINCT listing_fingerprint)::BIGINT AS count,
             row_number() OVER (PARTITION BY agency_name
                                ORDER BY count(DISTINCT listing_fingerprint) DESC, commune_clean NULLS LAST) AS rn
      FROM r GROUP BY agency_name, commune_clean),
t AS (SELECT agency_name, list({'commune': commune, 'count': count} ORDER BY rn) AS top_communes
      FROM c WHERE rn <= 5 GROUP BY agency_name)
SELECT (row_number() OVER (ORDER BY s.agency_name))::INTEGER AS position, s.agency_name, listings, communes_covered,
       avg_price, avg_price_per_sqm, top_communes
FROM s JOIN t USING (agency_name) ORDER BY position
"""
