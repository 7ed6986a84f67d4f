"""Properties every report keeps: copies, partitioning and bulk-versus-single-key forms."""

import json
import os

import pytest
from pyspark.sql import functions as F

from domusight.functions.json import as_json_lines
from domusight.plans import agencies, communes, market, runs
from domusight.sources.run_log import read_run_log_export, write_run_log_export


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def ads(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/listing_ads.parquet")


DISTINCT_REPORTS = [
    market.top_agencies, market.portal_distribution, market.energy_distribution, market.bedroom_distribution,
    market.monthly_inventory, communes.commune_portals, agencies.agency_trends, agencies.agency_top_communes,
]


@pytest.mark.parametrize("report", DISTINCT_REPORTS, ids=[r.__name__ for r in DISTINCT_REPORTS])
def test_copies_do_not_change_distinct_counts(ads, report):
    assert rows(report(ads.unionByName(ads))) == rows(report(ads))


def test_copies_double_row_counts(ads):
    once = {r.commune: r.total_listings for r in communes.commune_profile(ads).collect()}
    twice = {r.commune: r.total_listings for r in communes.commune_profile(ads.unionByName(ads)).collect()}
    assert twice == {c: 2 * n for c, n in once.items()}


@pytest.mark.parametrize("report", [market.commune_stats_build, communes.commune_listings, agencies.agency_leaderboard],
                         ids=["commune_stats_build", "commune_listings", "agency_leaderboard"])
def test_partitioning_does_not_matter(ads, report):
    assert rows(report(ads.repartition(1))) == rows(report(ads.repartition(7, "url")))


def test_bulk_forms_narrow_to_single_key(ads):
    commune = ads.where("status = 'active' and property_type = 'apartment'").groupBy("commune_clean").count() \
        .orderBy(F.col("count").desc()).first().commune_clean
    assert rows(communes.commune_profile(ads, commune=commune)) == rows(
        communes.commune_profile(ads).where(F.col("commune") == commune))
    assert rows(communes.commune_listings(ads, commune=commune)) == rows(
        communes.commune_listings(ads).where(F.col("commune") == commune))
    agency = agencies.agency_leaderboard(ads).first().agency_name
    assert rows(agencies.agency_communes(ads, agency=agency)) == rows(
        agencies.agency_communes(ads).where(F.col("agency_name") == agency))


def test_json_rows_keep_nulls_and_nesting(spark):
    df = spark.createDataFrame([("a", None, [1, 2])], "name string, price double, tags array<int>")
    assert json.loads(as_json_lines(df).first().json) == {"name": "a", "price": None, "tags": [1, 2]}


def test_run_log_export_round_trip(spark, tiny_dir, scratch):
    docs = spark.read.parquet(f"{tiny_dir}/run_docs.parquet")
    path = os.path.join(scratch, "export")
    write_run_log_export(docs, path)
    again = read_run_log_export(spark, path)
    assert sorted(r.document for r in again.collect()) == sorted(r.document for r in docs.collect())
    assert rows(runs.run_log_ingest(again).select("_id")) == rows(runs.run_log_ingest(docs).select("_id"))


def test_reports_accept_empty_input(spark, tiny_dir):
    from domusight.plans import dedup, pricing, quality, registry

    none = spark.read.parquet(f"{tiny_dir}/listing_ads.parquet").where("false")
    stats = spark.read.parquet(f"{tiny_dir}/commune_stats.parquet").where("false")
    for report in (market.commune_stats_build, communes.commune_price_quantiles, communes.commune_listings,
                   agencies.agency_leaderboard, agencies.agency_trends_daily_series, quality.listing_version_changes,
                   quality.duplicate_ad_rows, dedup.cross_portal_overlap, dedup.canonical_listings,
                   pricing.price_per_sqm_estimate, pricing.listing_price_drops, communes.days_on_market_by_commune):
        assert report(none).count() == 0, report.__name__
    assert [tuple(r) for r in market.energy_distribution(none).collect()] == [(0, 0, 0, 0)]
    assert [tuple(r) for r in agencies.agency_totals(none).collect()] == [(0, 0)]
    assert [tuple(r) for r in market.country_kpis(stats).collect()] == [(None, None, 0, None)]
    assert all(r.rows == 0 for r in quality.listing_quality_audit(none).collect())
    lines = spark.createDataFrame([], "line_no bigint, line string")
    requests = spark.read.parquet(f"{tiny_dir}/registration_requests.parquet").where("false")
    new_registry, outcomes = registry.registry_upsert(registry.registry_entries(lines), requests)
    assert new_registry.count() == 0 and outcomes.count() == 0


def test_calendar_reports_ignore_the_session_time_zone(spark, tiny_dir):
    from tests.oracle import assert_same

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    ads = spark.read.parquet(f"{tiny_dir}/listing_ads.parquet")
    docs = spark.read.parquet(f"{tiny_dir}/run_docs.parquet")
    assert_same(market.monthly_inventory(ads), market.MONTHLY_INVENTORY_SQL, tiny_dir, ordered=True)
    assert_same(runs.runs_per_hour(runs.run_log_ingest(docs)), runs.RUNS_PER_HOUR_SQL, tiny_dir, ordered=True)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
