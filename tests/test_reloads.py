"""New data loaded into a stored table is never lost or hidden."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from domusight import session
from domusight.operators import versioned
from domusight.plans import quality, registry, runs, snapshot
from domusight.plans.pricing import current_active_ads
from domusight.sources.listings import LISTING_COLUMNS
from domusight.streaming import feeds
from domusight.streaming import run_log as run_log_stream
from domusight.streaming.common import run_to_end


@pytest.fixture
def halves(spark, tiny_dir, scratch):
    """Two table folders that share the advertisements between them."""
    ads = spark.read.parquet(f"{tiny_dir}/listing_ads.parquet")
    for k in range(2):
        ads.where(F.pmod("ad_id", F.lit(2)) == k).write.parquet(f"{scratch}/half{k}/listing_ads.parquet")
    return [f"{scratch}/half{k}" for k in range(2)], ads.select("ad_id").distinct().count()


def test_second_upsert_adds_to_the_table(spark, halves, scratch):
    (first, second), ads = halves
    for folder in (first, second, first):
        snapshot.listing_ads_upsert_job(spark, folder, f"{scratch}/ads")
    assert snapshot.read_current_ads(spark, f"{scratch}/ads").count() == ads


def test_new_checkpoint_and_batch_upsert_on_a_stream_fed_table(spark, halves, scratch):
    (first, second), ads = halves
    table = f"{scratch}/ads"
    for folder, checkpoint in ((first, "a"), (second, "b"), (second, "c")):
        feed = feeds.feed_of_tables(spark, folder)
        run_to_end(feeds.load_current_ads(spark, feed, table, f"{scratch}/{checkpoint}", compact_every=2))
    assert snapshot.read_current_ads(spark, table).count() == ads
    extra = spark.read.parquet(f"{first}/listing_ads.parquet").limit(1).withColumn("ad_id", F.lit(-5).cast("long"))
    snapshot.append_ads_batch(spark, table, extra)
    assert snapshot.read_current_ads(spark, table).count() == ads + 1


def test_reloads_become_the_latest_version(spark, tiny_dir, scratch):
    docs = spark.read.parquet(f"{tiny_dir}/run_docs.parquet")
    for rows in (docs, docs.limit(0), docs, docs.limit(0)):
        path, _ = runs.store_run_log(rows, scratch)
        assert versioned.latest_version(spark, f"{scratch}/runs").endswith(path)
    for _ in range(3):
        registry.registry_ingest_job(spark, tiny_dir, scratch)
    assert [n for n, _ in versioned.versions(spark, f"{scratch}/entries")] == [1, 2, 3]


def test_quarantine_holds_a_line_once(spark, scratch):
    bad = spark.createDataFrame([("a", dt.datetime(2024, 1, 1), "{broken")] * 2, run_log_stream.RUN_DOCS_SCHEMA)
    sink = run_log_stream.run_log_sink(scratch)
    sink(bad, 0)
    sink(bad, 0)
    sink(bad, 1)
    assert run_log_stream.read_quarantine(spark, scratch).count() == 1


def test_latest_version_decides_the_property_type(spark, tiny_dir):
    ad = spark.read.parquet(f"{tiny_dir}/listing_ads.parquet").where("status = 'active'").limit(1).select(*LISTING_COLUMNS)
    later = ad.withColumn("ingested_at", F.col("ingested_at") + F.expr("interval 1 day")).withColumn("property_type", F.lit("garage"))
    assert current_active_ads(ad).count() == 1
    assert current_active_ads(ad.unionByName(later)).count() == 0


def test_digest_tells_apart_where_nulls_stand(spark):
    rows = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    assert rows.select(quality._row_digest(rows)).distinct().count() == 2


def test_cluster_without_shared_folder_gets_an_error():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    cluster = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(cluster)
