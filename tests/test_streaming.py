"""Streams over a split feed, stopped and restarted, end equal to the batch answers."""

import os

import pytest
from pyspark.sql import functions as F

from domusight.operators import versioned
from domusight.plans import registry, runs
from domusight.plans.snapshot import LISTING_ADS_UPSERT_SQL
from domusight.streaming import feeds, registrations, run_log
from domusight.streaming.common import run_to_end
from tests.conftest import data_root
from tests.oracle import assert_same

PARTS = 6


def stage(df, key, scratch, parts=PARTS):
    """Return (source folder, function writing part i of ``df`` into it).

    Parts are hash slices of the rows, delivered out of order, so later files
    hold older rows too.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(parts))
    source = os.path.join(scratch, "source")

    def deliver(i):
        df.where(bucket == i).coalesce(1).write.parquet(os.path.join(source, f"part{i}"))

    return source, deliver


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_feed_streams_survive_restart(spark, scratch, tables):
    d = os.path.join(data_root(), tables)
    ads = spark.read.parquet(f"{d}/listing_ads.parquet")
    source, deliver = stage(ads, ["ad_id", "ingested_at"], scratch)
    glob = os.path.join(source, "*")
    state = {name: os.path.join(scratch, name) for name in ("ads", "months", "portals", "trends")}

    def run_all():
        feed = feeds.listing_feed(spark, glob, pattern="*.parquet", max_files_per_trigger=1)
        run_to_end(feeds.load_current_ads(spark, feed, f"{state['ads']}/table", f"{state['ads']}/checkpoint",
                                          compact_every=2))
        feeds.run_aggregate(spark, feeds.monthly_inventory_counts(feed), state["months"], feeds.MONTHLY_SCHEMA)
        feeds.run_aggregate(spark, feeds.portal_counts(feed), state["portals"], feeds.PORTAL_SCHEMA)
        feeds.run_aggregate(spark, feeds.agency_trend_counts(feed), state["trends"], feeds.TREND_SCHEMA)

    for i in (5, 3, 1):
        deliver(i)
    run_all()
    for i in (0, 2, 4):
        deliver(i)
    run_all()
    assert_same(feeds.read_current_ads(spark, f"{state['ads']}/table"), LISTING_ADS_UPSERT_SQL, d)
    for name, sql, schema in [("months", feeds.MONTHLY_INVENTORY_STREAM_SQL, feeds.MONTHLY_SCHEMA),
                              ("portals", feeds.PORTAL_DISTRIBUTION_STREAM_SQL, feeds.PORTAL_SCHEMA),
                              ("trends", feeds.AGENCY_TRENDS_STREAM_SQL, feeds.TREND_SCHEMA)]:
        assert_same(versioned.read_latest(spark, f"{state[name]}/result", schema), sql, d)


@pytest.mark.parametrize("compact_every", [0, 2])
def test_replayed_upsert_batch_is_harmless(spark, scratch, tiny_dir, compact_every):
    ads = spark.read.parquet(f"{tiny_dir}/listing_ads.parquet")
    table = os.path.join(scratch, "ads")
    sink = feeds.current_ads_sink(table, compact_every)
    parts = ads.randomSplit([0.25, 0.25, 0.25, 0.25], seed=7)
    sink(parts[0], 0)
    sink(parts[1], 1)
    sink(parts[1], 1)  # the same micro-batch again, as after a restart
    sink(parts[2], 2)
    sink(parts[0], 3)  # an old batch delivered again, later
    sink(parts[3], 4)
    assert_same(feeds.read_current_ads(spark, table), LISTING_ADS_UPSERT_SQL, tiny_dir)
    bases = versioned.versions(spark, os.path.join(table, "base"))
    assert [n for n, _ in bases] == ([] if compact_every == 0 else [2, 4, 6])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_run_log_stream_survives_restart(spark, scratch, tables):
    d = os.path.join(data_root(), tables)
    docs = spark.read.parquet(f"{d}/run_docs.parquet")
    source, deliver = stage(docs, ["oid", "exported_at"], scratch)
    target = os.path.join(scratch, "runs")

    def run():
        run_to_end(run_log.ingest_run_log_stream(spark, os.path.join(source, "*"), target, f"{target}/checkpoint",
                                                 pattern="*.parquet", max_files_per_trigger=1, compact_every=2))

    for i in (4, 0, 2):
        deliver(i)
    run()
    for i in (1, 3, 5):
        deliver(i)
    run()
    assert_same(run_log.read_runs(spark, target), runs.RUN_LOG_INGEST_SQL, d)
    held = run_log.read_quarantine(spark, target)
    want = runs.quarantined_lines(docs)
    cols = ["oid", "exported_at", "document"]
    assert sorted(tuple(r) for r in held.select(cols).collect()) == sorted(tuple(r) for r in want.select(cols).collect())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_registration_stream_with_late_requests(spark, scratch, tables):
    d = os.path.join(data_root(), tables)
    requests = spark.read.parquet(f"{d}/registration_requests.parquet")
    lines = spark.read.parquet(f"{d}/registry_lines.parquet")
    source = os.path.join(scratch, "source")
    bounds = requests.agg(F.percentile_approx("seq", [0.25, 0.5, 0.75])).first()[0]
    cuts = [None, *bounds, None]

    def deliver(i):
        part = requests
        if cuts[i] is not None:
            part = part.where(F.col("seq") > cuts[i])
        if cuts[i + 1] is not None:
            part = part.where(F.col("seq") <= cuts[i + 1])
        part.coalesce(1).write.parquet(os.path.join(source, f"part{i}"))

    state = os.path.join(scratch, "state")

    def run():
        requests_stream = registrations.request_stream(spark, os.path.join(source, "*"), pattern="*.parquet",
                                                       max_files_per_trigger=1)
        run_to_end(registrations.start_registration_stream(spark, lines, requests_stream, state))

    # In seq order first, then a restart, then the earliest requests arrive last.
    for i in (1, 2):
        deliver(i)
    run()
    for i in (3, 0):
        deliver(i)
    run()
    whole_registry, whole_outcomes = registry.registry_upsert(registry.registry_entries(lines), requests)
    got_outcomes = registrations.read_outcomes(spark, state)
    got_registry = registrations.read_registry(spark, state)

    def rows(df, cols):
        return sorted(tuple(r) for r in df.select(cols).collect())

    ocols = [f.name for f in registry.OUTCOME_SCHEMA.fields]
    assert rows(got_outcomes, ocols) == rows(whole_outcomes, ocols)
    assert got_outcomes.count() == requests.count()
    assert rows(got_registry, registry.ENTRY_COLUMNS) == rows(whole_registry, registry.ENTRY_COLUMNS)


def test_stream_jobs_read_tables_stored_as_folders(spark, scratch, tiny_dir):
    tables_dir = os.path.join(scratch, "tables")
    spark.read.parquet(f"{tiny_dir}/listing_ads.parquet").repartition(3).write.parquet(
        os.path.join(tables_dir, "listing_ads.parquet"))
    out = feeds.portal_distribution_stream_job(spark, tables_dir, state_dir=os.path.join(scratch, "state"))
    assert_same(out, feeds.PORTAL_DISTRIBUTION_STREAM_SQL, tiny_dir)
