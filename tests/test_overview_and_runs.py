"""The nested dashboard equals its parts; run-log parsing on hand-made documents."""

import json
from datetime import datetime

from domusight.plans import market, runs


def test_overview_equals_its_parts(spark, odd_dir):
    ads = spark.read.parquet(f"{odd_dir}/listing_ads.parquet")
    stats = spark.read.parquet(f"{odd_dir}/commune_stats.parquet")
    rows = {r.property_type: r for r in market.country_overview(ads, stats).collect()}
    assert sorted(rows) == ["apartment", "house"]
    for t, row in rows.items():
        assert tuple(row.kpis) == tuple(market.country_kpis(stats, t).first())
        assert [tuple(x) for x in row.agencies] == [tuple(x) for x in market.top_agencies(ads, t).collect()]
        assert [tuple(x) for x in row.portals] == [tuple(x) for x in market.portal_distribution(ads, t).collect()]
        assert [tuple(x) for x in row.expensive] == [tuple(x) for x in market.most_expensive_communes(stats, t).collect()]
        assert [tuple(x) for x in row.cheapest] == [tuple(x) for x in market.cheapest_communes(stats, t).collect()]
        assert tuple(row.energy) == tuple(market.energy_distribution(ads, t).first())
        assert [tuple(x) for x in row.monthly_inventory] == [tuple(x) for x in market.monthly_inventory(ads, t).collect()]
        assert tuple(row.bedrooms) == tuple(market.bedroom_distribution(ads, t).first())


def test_overview_of_empty_input(spark, tiny_dir):
    ads = spark.read.parquet(f"{tiny_dir}/listing_ads.parquet").where("false")
    stats = spark.read.parquet(f"{tiny_dir}/commune_stats.parquet").where("false")
    for row in market.country_overview(ads, stats).collect():
        assert tuple(row.kpis) == (None, None, 0, None)
        assert row.agencies == [] and row.portals == [] and row.monthly_inventory == []
        assert tuple(row.energy) == (0, 0, 0, 0) and tuple(row.bedrooms) == (0, 0, 0, 0)


# Made-up run-log documents for the test.
DOCS = [
    {"_id": {"$oid": "a"}, "run_started_at": {"$date": "2024-01-30T00:00:00Z"}, "started_at": "pending"},
    {"_id": {"$oid": "b"}, "run_started_at": {"$date": "2024-01-30T10:00:00.123Z"}, "stats": {"pages": 3}},
    {"_id": {"$oid": "c"}, "run_started_at": {"$date": "2024-01-29T23:59:59.999Z"}},
    {"_id": {"$oid": "d"}, "run_started_at": "2024-01-30T12:00:00"},
    {"_id": {"$oid": "e"}},
    {"_id": {"$oid": "f"}, "run_started_at": {"$date": {"$numberLong": "1706608800500"}},
     "started_at": {"$date": "2024-01-30T10:00:01Z"}, "finished_at": {"$date": "2024-01-30T09:59:59Z"}},
]


def _docs(spark, extra=()):
    lines = [(d["_id"]["$oid"], datetime(2024, 1, 31), json.dumps(d)) for d in DOCS] + list(extra)
    return spark.createDataFrame(lines, "oid string, exported_at timestamp, document string")


def test_recent_runs_on_hand_made_documents(spark):
    got = runs.recent_runs(runs.run_log_ingest(_docs(spark)), hours=24.0).collect()
    assert [(r._id, r.run_started_at, r.started_at, r["count"]) for r in got] == [
        ("f", "2024-01-30T10:00:00.500000", "2024-01-30T10:00:01", 3),
        ("b", "2024-01-30T10:00:00.123000", None, 3),
        ("a", "2024-01-30T00:00:00", "pending", 3),
    ]
    assert json.loads(got[1].document)["stats"] == {"pages": 3}


def test_latest_export_wins_and_bad_lines_are_quarantined(spark):
    rerun = {"_id": {"$oid": "a"}, "run_started_at": {"$date": "2024-01-30T00:00:00Z"},
             "started_at": {"$date": "2024-01-30T00:00:05Z"}, "finished_at": {"$date": "2024-01-30T00:10:05Z"}}
    # Made up for the test: a re-export, a truncated line and a line without an object id.
    extra = [("a", datetime(2024, 2, 1), json.dumps(rerun)), ("x", datetime(2024, 2, 1), '{"_id": {"$oid": "x"'),
             ("y", datetime(2024, 2, 1), '{"_id": "y"}')]
    docs = _docs(spark, extra)
    typed = {r._id: r for r in runs.run_log_ingest(docs).collect()}
    assert sorted(typed) == ["a", "b", "c", "d", "e", "f"]
    assert typed["a"].exported_at == datetime(2024, 2, 1) and typed["a"].started_at == datetime(2024, 1, 30, 0, 0, 5)
    assert typed["d"].run_started_at is None
    durations = {r._id: r.duration_seconds for r in runs.run_durations(runs.run_log_ingest(docs)).collect()}
    assert durations == {"a": 600.0, "f": -2.0}
    held = sorted((r.oid, r.reason) for r in runs.quarantined_lines(docs).collect())
    assert held == [("x", "not_json"), ("y", "no_oid")]


def test_runs_per_hour_counts_each_run_once(spark):
    twice = _docs(spark, [("b", datetime(2024, 1, 31), json.dumps(DOCS[1]))])
    hours = {r.hour: r.runs for r in runs.runs_per_hour(runs.run_log_ingest(twice)).collect()}
    assert hours == {datetime(2024, 1, 30, 0): 1, datetime(2024, 1, 30, 10): 2, datetime(2024, 1, 29, 23): 1}
