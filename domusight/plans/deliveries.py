"""Hold what scraping runs reported against the ads that arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.plans.runs import RUN_LOG_INGEST_SQL, run_log_ingest
from domusight.session import materialize
from domusight.sources import tables


def scrape_delivery_reconciliation(runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per day and portal: runs, failed runs, the new listings they reported, and the ads that arrived.

    ``runs`` are typed runs (see ``plans.runs``).  An ad arrives once, with its first delivery.  Days range from
    the first to the last run of the log; a portal that runs or delivers on a day gets a row.
    """
    v = F.parse_json("document")

    def typed(path: str, kind: str, as_type: str):
        found = F.try_variant_get(v, path, "variant")
        return F.when(F.schema_of_variant(found) == kind, F.try_variant_get(v, path, as_type))

    started = materialize(runs.where(F.col("run_started_at").isNotNull()).select(
        F.to_date("run_started_at").alias("day"), typed("$.source", "STRING", "string").alias("site"),
        F.coalesce(typed("$.status", "STRING", "string") == "failed", F.lit(False)).cast("bigint").alias("failed_runs"),
        F.coalesce(typed("$.stats.new_listings", "BIGINT", "bigint"), F.lit(0)).alias("reported_new")))
    first = listings.groupBy("ad_id").agg(F.min(F.struct("ingested_at", "site")).alias("first"))
    arrived = first.select(F.to_date("first.ingested_at").alias("day"), "first.site").where(
        F.col("day").between(started.agg(F.min("day")).scalar(), started.agg(F.max("day")).scalar()))
    zero = F.lit(0).cast("bigint")
    events = started.select("day", "site", F.lit(1).cast("bigint").alias("runs"), "failed_runs", "reported_new", zero.alias("delivered_new")).unionByName(
        arrived.select("day", "site", zero.alias("runs"), zero.alias("failed_runs"), zero.alias("reported_new"), F.lit(1).cast("bigint").alias("delivered_new")))
    return events.groupBy("day", "site").agg(*[F.sum(c).alias(c) for c in ("runs", "failed_runs", "reported_new", "delivered_new")])


def scrape_delivery_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the run log of ``run_docs`` with the ads of ``listing_ads`` per day and portal."""
    return scrape_delivery_reconciliation(run_log_ingest(tables.run_docs(spark, tables_dir)), tables.listing_ads(spark, tables_dir))


SCRAPE_DELIVERY_RECONCILIATION_SQL = f"""
WITH l AS ({RUN_LOG_INGEST_SQL}),
r AS (
  SELECT run_started_at::DATE AS day, CASE WHEN json_type(document, '$.source') = 'VARCHAR' THEN document->>'$.source' END AS site,
         coalesce(json_type(document, '$.status') = 'VARCHAR' AND document->>'$.status' = 'failed', false) AS failed,
         CASE WHEN json_type(document, '$.stats.new_listings') IN ('BIGINT', 'UBIGINT') THEN (document->>'$.stats.new_listings')::BIGINT ELSE 0 END AS n
  FROM l WHERE run_started_at IS NOT NULL),
a AS (
  SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS day, site
  FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY ingested_at) AS rn FROM listing_ads) WHERE rn = 1),
e AS (
  SELECT day, site, 1 AS runs, failed::INTEGER AS failed, n, 0 AS arrived FROM r
  UNION ALL SELECT day, site, 0, 0, 0, 1 FROM a WHERE day BETWEEN (SELECT min(day) FROM r) AND (SELECT max(day) FROM r))
SELECT day, site, sum(runs)::BIGINT AS runs, sum(failed)::BIGINT AS failed_runs, sum(n)::BIGINT AS reported_new, sum(arrived)::BIGINT AS delivered_new
FROM e GROUP BY day, site
"""
