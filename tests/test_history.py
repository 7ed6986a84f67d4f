"""Ads over time: laws that must hold however deliveries are split, repeated or delayed."""

import os
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from domusight.operators import versioned
from domusight.plans import cleaning, deliveries, history, price_index, summaries
from domusight.plans.runs import run_log_ingest
from domusight.sources import tables
from domusight.sources.listings import LISTING_SCHEMA
from domusight.streaming import silence
from domusight.streaming.common import file_stream, run_to_end, start
from tests.ads import ads, day
from tests.oracle import assert_same, spark_rows


def same(left, right):
    return sorted(spark_rows(left), key=str) == sorted(spark_rows(right.select(*left.columns)), key=str)


def test_later_rows_leave_earlier_stock_unchanged(spark, odd_dir):
    listings = tables.listing_ads(spark, odd_dir)
    until = F.lit("2023-10-31").cast("timestamp")
    full = history.active_stock_history(listings).where(F.col("as_of_time") <= until)
    assert same(full, history.active_stock_history(listings.where(F.col("ingested_at") <= until)).where(F.col("as_of_time") <= until))


def test_history_does_not_depend_on_deliveries(spark, odd_dir, scratch):
    listings = tables.listing_ads(spark, odd_dir).where("ad_id % 40 < 2")
    for part in (2, 0, 1, 0):  # late, and one delivered again
        history.apply_ad_delivery(spark, scratch, listings.where(F.pmod(F.hash("ingested_at", "ad_id"), F.lit(3)) == part), compact_every=3)
    assert same(history.read_ad_history(spark, scratch), history.ad_periods(listings))


def test_late_version_splits_a_period(spark, scratch):
    rows = [{"ad_id": 1, "at": 0, "price": 5, "created_at": day(0)}, {"ad_id": 1, "at": 2, "price": 5, "created_at": day(0)}]
    history.apply_ad_delivery(spark, scratch, ads(spark, rows))
    assert history.read_ad_history(spark, scratch).count() == 1
    history.apply_ad_delivery(spark, scratch, ads(spark, [{"ad_id": 1, "at": 1, "price": 4, "created_at": day(0)}]))
    periods = history.read_ad_history(spark, scratch).orderBy("valid_from").select("price", "valid_to").collect()
    assert [(int(p.price), p.valid_to is None) for p in periods] == [(5, False), (4, False), (5, True)]


def test_whole_ads_move_once(spark, scratch):
    def moved(df):
        # Columns of every exchange, and of rows that an earlier step stored in between.
        plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        columns = re.findall(r"\) (?:Exchange|Scan ExistingRDD)[^\n]*\n(?:Input|Output) +\[\d+\]: \[(.*)\]", plan)
        return len(columns), sum(bool(re.search("(title|first|state)#", c)) for c in columns)

    spark.conf.set("spark.sql.maxToStringFields", "1000")
    ads(spark, [{"ad_id": 1, "price": 5}, {"ad_id": 1, "at": 1, "price": 4}, {"ad_id": 2}]).write.parquet(f"{scratch}/listing_ads.parquet")
    listings = tables.listing_ads(spark, scratch)
    steps, whole = moved(history.ad_periods(listings))
    assert steps > 1 and whole == 1
    history.apply_ad_delivery(spark, f"{scratch}/history", listings)
    assert moved(history.read_ad_history(spark, f"{scratch}/history")) == (0, 0)


def test_emptied_columns_start_a_period(spark):
    rows = [{"ad_id": 1, "at": n, "created_at": day(0), **state} for n, state in enumerate(
        [{"site": "a"}, {"agency_name": "a"}, {"agency_name": ""}, {}, {"area": 0.0}, {"area": -0.0}, {"area": float("nan")}, {"area": float("nan")}])]
    assert sorted(r.valid_from.day for r in history.ad_periods(ads(spark, rows)).collect()) == [1, 2, 3, 4, 5, 7]


def test_clean_listings_stay_as_they_are(spark, odd_dir):
    clean = cleaning.clean_listings(tables.listing_ads(spark, odd_dir))
    assert same(clean, cleaning.clean_listings(clean))


def test_repeated_log_lines_count_once(spark, odd_dir):
    runs, listings = tables.run_docs(spark, odd_dir), tables.listing_ads(spark, odd_dir)
    again = runs.unionByName(runs.withColumn("exported_at", F.col("exported_at") + F.expr("INTERVAL 1 DAY")))
    once = deliveries.scrape_delivery_reconciliation(run_log_ingest(runs), listings)
    assert same(once, deliveries.scrape_delivery_reconciliation(run_log_ingest(again), listings.unionByName(listings)))


def test_index_follows_planted_factors(spark):
    pick = random.Random(2)
    factor = {month: 1 + pick.random() for month in range(8)}
    rows = []
    for ad in range(120):
        worth = pick.randrange(100_000, 900_000)
        for month in pick.sample(range(8), 3):
            # June to August are never linked with the later months.
            if (month < 3) == (ad % 2 == 0):
                rows.append({"ad_id": ad, "at": 30.5 * month + 5, "price": worth * factor[month]})
    found = {r.month: r for r in price_index.asking_price_index(ads(spark, rows)).collect()}
    names = ["2023-06", "2023-07", "2023-08", "2023-09", "2023-10", "2023-11", "2023-12", "2024-01"]
    for month, name in enumerate(names):
        base = 0 if month < 3 else 3
        assert found[name].base_month == names[base]
        assert found[name]["index"] == pytest.approx(100 * factor[month] / factor[base], rel=1e-6)
    assert price_index.asking_price_index(ads(spark, rows).limit(0)).count() == 0


def test_estimates_stay_close_and_days_apart(spark, odd_dir, scratch):
    listings = tables.listing_ads(spark, odd_dir)
    first, last = date(2023, 9, 1), date(2024, 1, 31)
    late = F.to_date("created_at") == F.lit(date(2023, 12, 24))
    summaries.add_to_summaries(spark, scratch, listings.where(~late), compact_every=2)
    summaries.add_to_summaries(spark, scratch, listings.where(late), compact_every=0)
    newest = versioned.latest_version(spark, f"{scratch}/delta").removeprefix("file:")
    assert [name for name in os.listdir(newest) if name.startswith("day=")] == ["day=2023-12-24"]
    summaries.add_to_summaries(spark, scratch, listings, compact_every=3)  # merging again changes nothing
    found = summaries.period_listing_counts(summaries.read_summaries(spark, scratch), first, last)
    rows = listings.where(F.to_date("created_at").between(F.lit(first), F.lit(last)) & F.col("commune_clean").isNotNull())
    fp = F.count_distinct("listing_fingerprint")
    exact = {(r[0], r[1], r[2]): r.n for r in rows.groupBy("property_type", "commune_clean", "site").agg(fp.alias("n")).collect()}
    whole = {(r[0], r[1]): r.n for r in rows.groupBy("property_type", "commune_clean").agg(fp.alias("n")).collect()}
    found = {(r[0], r[1], r[2]): r for r in found.collect()}
    assert found.keys() == exact.keys()
    near = [abs(r.listings_estimate - exact[k]) <= 0.05 * exact[k] and abs(r.commune_estimate - whole[k[:2]]) <= 0.05 * whole[k[:2]] for k, r in found.items()]
    assert sum(near) >= 0.95 * len(near)


def test_alerts_survive_restarts_and_late_rows(spark, tiny_dir, scratch):
    listings = tables.listing_ads(spark, tiny_dir)
    feed, table = f"{scratch}/feed", f"{scratch}/alerts"
    # Made-up order of arrival: deliveries of all ages are spread over the files.
    for part in range(3):
        listings.where(F.pmod(F.hash("ad_id", "ingested_at"), F.lit(3)) == part).coalesce(2).write.mode("append").parquet(feed)
        # Each start takes up the stream where the last one stopped.
        stream = file_stream(spark, feed, LISTING_SCHEMA, max_files_per_trigger=1)
        run_to_end(start(stream, f"{scratch}/checkpoint", silence.silence_sink(table, compact_every=4)))
    assert_same(silence.read_silent_ad_alerts(spark, table), silence.SILENT_AD_ALERTS_STREAM_SQL, tiny_dir)


def test_curve_counts_unsold_listings(spark):
    rows = [{"ad_id": n, "listing_fingerprint": f"f{n}", "first_seen": day(0), "at": at, "status": status}
            for n, (at, status) in enumerate([(2, "sold"), (5, "sold"), (3, "active"), (5, "sold")])]
    found = history.time_on_market_curve(ads(spark, rows), as_of=day(4)).collect()
    assert [tuple(r)[1:] for r in found] == [(2, 2, 1, 0.5)]
