"""Alerts for active ads that stop being delivered, kept up to date from the ad feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.functions.predicates import is_active
from domusight.functions.timeutil import MICROS_PER_DAY
from domusight.operators.derived import COMPACT_EVERY, merge_delivery, read_events, read_results
from domusight.operators.sequence import with_previous
from domusight.session import job_dir
from domusight.streaming.common import run_to_end, start
from domusight.streaming.feeds import feed_of_tables

DAYS = 7


def silences(deliveries: DataFrame, days: int = DAYS) -> DataFrame:
    """Deliveries of active ads that no other delivery of the ad follows within ``days``.

    ``alert_at`` may still lie ahead; ``returned_at`` is the ad's next delivery, NULL if there is none yet.
    """
    rows = deliveries.dropDuplicates(["ad_id", "ingested_at"]).withColumn("back", -F.unix_micros("ingested_at"))
    followed = with_previous(rows, ["ad_id"], "back", [], prefix="next_")
    deadline = F.unix_micros("ingested_at") + days * MICROS_PER_DAY
    return followed.where("active").where(F.col("next_back").isNull() | (-F.col("next_back") > deadline)).select(
        "ad_id", F.col("ingested_at").alias("silent_since"), F.timestamp_micros(deadline).alias("alert_at"),
        F.timestamp_micros(-F.col("next_back")).alias("returned_at"), "site")


def silence_sink(table: str, days: int = DAYS, compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that renews the silences of the ads in each micro-batch.

    A late delivery that fills a silence thereby withdraws its alert, and a batch that is written again
    after a restart changes nothing.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("ad_id", "ingested_at", F.coalesce(is_active(), F.lit(False)).alias("active"), "site")
        merge_delivery(batch.sparkSession, table, "ad_id", rows, lambda events: silences(events, days), compact_every)

    return update


def read_silent_ad_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts raised so far: silences whose deadline is earlier than the latest delivery of any ad."""
    clock = read_events(spark, table).agg(F.max("ingested_at")).scalar()
    return read_results(spark, table, "ad_id").where(F.col("alert_at") < clock).drop("delivery")


def silent_ad_alerts_stream_job(spark: SparkSession, tables_dir: str, days: int = DAYS, state_dir: str | None = None) -> DataFrame:
    """Stream ``listing_ads`` into the stored alerts until caught up; return the alerts."""
    base = state_dir or job_dir(spark, "silent_ads")
    run_to_end(start(feed_of_tables(spark, tables_dir), f"{base}/checkpoint", silence_sink(f"{base}/alerts", days)))
    return read_silent_ad_alerts(spark, f"{base}/alerts")


SILENT_AD_ALERTS_STREAM_SQL = """
WITH d AS (SELECT DISTINCT ad_id, ingested_at, status, site FROM listing_ads),
n AS (SELECT *, lead(ingested_at) OVER (PARTITION BY ad_id ORDER BY ingested_at) AS following, ingested_at + INTERVAL 7 DAY AS deadline FROM d)
SELECT ad_id, ingested_at AT TIME ZONE 'UTC' AS silent_since, deadline AT TIME ZONE 'UTC' AS alert_at,
       following AT TIME ZONE 'UTC' AS returned_at, site
FROM n WHERE status = 'active' AND deadline < (SELECT max(ingested_at) FROM listing_ads) AND (following IS NULL OR following > deadline)
"""
