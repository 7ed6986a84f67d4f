"""Stored snapshots: validated, complete or invisible, and the same after a rerun."""

import os

import pytest
from pyspark.sql import functions as F

from domusight.operators import versioned
from domusight.plans import market, snapshot
from domusight.sources.listings import LISTING_COLUMNS


def rows(df):
    return sorted((tuple(r) for r in df.select(*LISTING_COLUMNS).collect()), key=repr)


def test_rerun_gives_the_same_snapshot(spark, odd_dir, scratch):
    ads = spark.read.parquet(f"{odd_dir}/listing_ads.parquet")
    root = os.path.join(scratch, "snapshot")
    first = snapshot.refresh_market_snapshot(spark, ads, root)
    # A run stopped part-way: files written, never committed.
    partial = versioned.new_version_path(root, 99)
    ads.limit(3).write.parquet(f"{partial}/listings")
    def current():
        return os.path.basename(snapshot.current_snapshot(spark, root))

    assert current() == os.path.basename(first)
    second = snapshot.refresh_market_snapshot(spark, ads, root)
    assert current() == os.path.basename(second) != os.path.basename(first)
    assert rows(snapshot.read_snapshot_listings(spark, first)) == rows(snapshot.read_snapshot_listings(spark, second))


def test_invalid_rows_are_quarantined_with_a_reason(spark, tiny_dir, scratch):
    ads = spark.read.parquet(f"{tiny_dir}/listing_ads.parquet")
    # Rows made invalid for the test: an unknown property type and a missing creation time.
    bad = ads.limit(2).withColumn("property_type", F.lit("studio")).unionByName(
        ads.limit(1).withColumn("created_at", F.lit(None).cast("timestamp")))
    root = os.path.join(scratch, "snapshot")
    path = snapshot.refresh_market_snapshot(spark, ads.unionByName(bad), root)
    held = spark.read.parquet(f"{path}/quarantine")
    assert sorted(r.reason for r in held.collect()) == ["missing_created_at", "unknown_property_type",
                                                         "unknown_property_type"]
    assert snapshot.read_snapshot_listings(spark, path).count() == ads.count()
    stats = spark.read.parquet(f"{path}/commune_stats")
    assert set(r.property_type for r in stats.select("property_type").distinct().collect()) <= {"apartment", "house"}


def test_schema_is_checked(spark, tiny_dir, scratch):
    ads = spark.read.parquet(f"{tiny_dir}/listing_ads.parquet")
    with pytest.raises(ValueError, match="price"):
        snapshot.refresh_market_snapshot(spark, ads.withColumn("price", F.col("price").cast("double")),
                                         os.path.join(scratch, "s"))
    with pytest.raises(ValueError, match="missing column title"):
        snapshot.refresh_market_snapshot(spark, ads.drop("title"), os.path.join(scratch, "s"))


def test_upsert_ignores_batch_split_and_order(spark, tiny_dir):
    ads = spark.read.parquet(f"{tiny_dir}/listing_ads.parquet")
    whole = snapshot.upsert_ads(ads.where("false"), ads)
    parts = ads.randomSplit([0.3, 0.3, 0.4], seed=3)
    current = ads.where("false")
    for part in (parts[2], parts[0], parts[1], parts[0]):
        current = snapshot.upsert_ads(current, part)
    assert rows(current) == rows(whole)
    assert whole.count() == ads.select("ad_id").distinct().count()


def test_type_selection_prunes_snapshot_partitions(spark, tiny_dir, scratch):
    from domusight.functions.predicates import select_property_type

    ads = spark.read.parquet(f"{tiny_dir}/listing_ads.parquet")
    path = snapshot.refresh_market_snapshot(spark, ads, os.path.join(scratch, "snapshot"))
    houses = select_property_type(snapshot.read_snapshot_listings(spark, path), "house")
    plan = houses._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(property_type" in plan and "(property_type#" in plan
    assert houses.count() == ads.where("property_type = 'house'").count()


def test_stored_statistics_equal_the_report(spark, tiny_dir, scratch):
    ads = spark.read.parquet(f"{tiny_dir}/listing_ads.parquet")
    stats = spark.read.parquet(snapshot.refresh_market_snapshot(spark, ads, os.path.join(scratch, "snapshot")) + "/commune_stats")
    for kind in ("apartment", "house"):
        report = market.commune_stats_build(ads, property_type=kind)
        stored = stats.where(F.col("property_type") == kind).select(*report.columns)
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, report.collect()), key=repr) != []
