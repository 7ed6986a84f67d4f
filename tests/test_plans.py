"""Physical plans: no Python UDFs or pair-producing joins, filters reach the scan."""

import pytest

from domusight.plans import agencies, communes, dedup, market, quality, registry, runs

JOBS = [
    market.country_overview_job, market.commune_stats_build_job, market.top_agencies_job,
    communes.commune_listings_job, communes.commune_profile_job, communes.commune_stats_reconciliation_job,
    agencies.agency_trends_daily_series_job, agencies.agency_compare_job, agencies.agency_leaderboard_job,
    quality.listing_quality_audit_job, dedup.cross_portal_overlap_job, dedup.canonical_listings_job,
    runs.recent_runs_job, registry.registry_changes_job, registry.registry_suffix_conflicts_job,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_pair_joins(spark, tiny_dir, job):
    plan = plan_of(job(spark, tiny_dir))
    for op in FORBIDDEN:
        assert op not in plan


def test_type_and_status_filters_reach_the_scan(spark, tiny_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = plan_of(market.top_agencies_job(spark, tiny_dir))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(property_type,apartment)" in pushed and "EqualTo(status,active)" in pushed


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = plan_of(market.portal_distribution_job(spark, tiny_dir))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "title" not in schema and "url" not in schema
