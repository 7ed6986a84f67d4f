"""Every report with a DuckDB SQL twin equals it on the same tables, including the odd set."""

import os

import pytest

from domusight.plans import agencies, cleaning, communes, dedup, deliveries, history, market, matching, pricing, quality, runs, snapshot
from domusight.streaming import silence
from tests.conftest import data_root
from tests.oracle import assert_same

REPORTS = [
    (market, "select_property_type"), (market, "commune_stats_build"), (market, "communes_overview"),
    (market, "country_kpis"), (market, "country_kpis_from_listings"), (market, "top_agencies"),
    (market, "portal_distribution"), (market, "most_expensive_communes"), (market, "cheapest_communes"),
    (market, "energy_distribution"), (market, "monthly_inventory"), (market, "bedroom_distribution"),
    (communes, "commune_profile"), (communes, "commune_top_agencies"), (communes, "commune_portals"),
    (communes, "commune_listings"), (communes, "commune_monthly_inventory"),
    (communes, "energy_distribution_by_commune"), (communes, "commune_price_quantiles"),
    (communes, "house_apartment_commune_compare"), (communes, "commune_stats_reconciliation"),
    (agencies, "agency_leaderboard"), (agencies, "agency_totals"), (agencies, "agency_trends"),
    (agencies, "agency_trends_daily_series"), (agencies, "agency_compare"), (agencies, "agency_top_communes"),
    (agencies, "agency_communes"), (agencies, "agency_commune_share"), (agencies, "agency_monthly_inventory"),
    (quality, "duplicate_ad_rows"), (quality, "listing_version_changes"), (quality, "listing_quality_audit"),
    (quality, "agency_name_variants"), (quality, "commune_name_variants"),
    (dedup, "canonical_listings"), (dedup, "cross_portal_overlap"), (dedup, "listing_portal_spread"),
    (runs, "run_log_ingest"), (runs, "recent_runs"), (runs, "run_durations"), (runs, "runs_per_hour"),
    (snapshot, "market_snapshot_refresh"), (snapshot, "listing_ads_upsert"),
    (pricing, "listing_price_drops"), (communes, "commune_monthly_price"),
    (runs, "run_error_summary"), (quality, "stale_active_listings"),
    (communes, "days_on_market_by_commune"),
    (cleaning, "clean_listings_build"), (deliveries, "scrape_delivery_reconciliation"),
    (history, "active_stock_history"), (history, "ad_history_build"), (history, "time_on_market_curve"),
    (matching, "fingerprint_recovery"), (matching, "comparable_listings"), (matching, "likely_duplicate_listings"),
    (silence, "silent_ad_alerts_stream"),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_report_matches_sql(spark, tables, module, name):
    d = os.path.join(data_root(), tables)
    sql = getattr(module, f"{name.upper()}_SQL")
    df = getattr(module, f"{name}_job")(spark, d)
    assert_same(df, sql, d, ordered="ORDER BY" in sql.split(")")[-1])


def test_house_selection_rule(spark, tiny_dir):
    listings = spark.read.parquet(f"{tiny_dir}/listing_ads.parquet")
    houses = market.select_property_type(listings, "house").count()
    flats = market.select_property_type(listings, "apartment").count()
    for other in ("House", " house", "studio", None):
        assert market.select_property_type(listings, other).count() == flats
    assert houses + flats == listings.where("property_type in ('apartment', 'house')").count()
