"""Monitoring of scraping runs from the exported run log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domusight.functions.timeutil import as_instant, iso_text
from domusight.operators import versioned
from domusight.session import job_dir, use_utc
from domusight.sources import tables
from domusight.sources.run_log import TIME_FIELDS, date_field, field_text, parse_documents, quarantined_lines

RUNS_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("run_started_at", T.TimestampType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("document", T.StringType()),
])


def typed_runs(latest: DataFrame) -> DataFrame:
    """Type the time fields of one chosen line per run."""
    use_utc(latest.sparkSession)
    v = F.parse_json("document")
    return latest.select("_id", *[date_field(v, f).alias(f) for f in TIME_FIELDS], "exported_at", "document")


def latest_lines(lines: DataFrame) -> DataFrame:
    """The line with the latest export of each run; equal exports are equal lines.

    A ``max`` over (exported_at, document) is a partial aggregate, so a run
    re-exported many times is reduced before the shuffle.
    """
    best = lines.where(F.col("_id").isNotNull()).groupBy("_id").agg(
        F.max(F.struct("exported_at", "document")).alias("_line"))
    return best.select("_id", "_line.exported_at", "_line.document")


def run_log_ingest(run_docs: DataFrame) -> DataFrame:
    """One typed row per run, from its most recently exported readable line.

    Documents are parsed once to find their id; only the surviving line of
    each run is parsed again for its dates.
    """
    return typed_runs(latest_lines(parse_documents(run_docs)))


RUN_LOG_INGEST_SQL = """
WITH p AS (
  SELECT exported_at, document,
         CASE WHEN json_valid(document) AND json_type(document, '$._id."$oid"') = 'VARCHAR'
              THEN json_extract_string(document, '$._id."$oid"') END AS _id
  FROM run_docs),
l AS (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY exported_at DESC, document DESC) AS rn
  FROM p WHERE _id IS NOT NULL)
SELECT _id,
  DATE_OF(run_started_at) AS run_started_at, DATE_OF(started_at) AS started_at, DATE_OF(finished_at) AS finished_at,
  exported_at AT TIME ZONE 'UTC' AS exported_at, document
FROM l WHERE rn = 1
"""


def _duck_date(field: str) -> str:
    path = f"'$.{field}.\"$date\"'"
    nl = f"'$.{field}.\"$date\".\"$numberLong\"'"
    return (f"(CASE WHEN json_type(document, {path}) = 'VARCHAR' "
            f"THEN try_cast(json_extract_string(document, {path}) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
            f"WHEN json_type(document, {nl}) IS NOT NULL "
            f"THEN make_timestamp(try_cast(json_extract_string(document, {nl}) AS BIGINT) * 1000) END)")


for _f in TIME_FIELDS:
    RUN_LOG_INGEST_SQL = RUN_LOG_INGEST_SQL.replace(f"DATE_OF({_f})", _duck_date(_f))


def store_run_log(run_docs: DataFrame, table_dir: str, version: int | None = None) -> tuple[str, str]:
    """Write the typed runs table and the quarantine of unreadable lines as a new latest version each."""
    if version is None:
        version = versioned.next_number(run_docs.sparkSession, f"{table_dir}/runs", f"{table_dir}/quarantine")
    runs_path = versioned.write_version(run_log_ingest(run_docs), f"{table_dir}/runs", version)
    quarantine_path = versioned.write_version(quarantined_lines(run_docs), f"{table_dir}/quarantine", version)
    return runs_path, quarantine_path


def run_log_ingest_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the exported run log into a stored typed runs table (and quarantine) and read it back."""
    target = table_dir or job_dir(spark, "run_log")
    runs_path, _ = store_run_log(tables.run_docs(spark, tables_dir), target)
    return spark.read.schema(RUNS_SCHEMA).parquet(runs_path)


def recent_runs(runs: DataFrame, as_of=None, hours: float = 24.0, limit: int = 100) -> DataFrame:
    """The latest ``limit`` runs started within ``hours`` before ``as_of``, newest first, times as ISO text."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    use_utc(runs.sparkSession)
    cutoff = as_instant(as_of) - timedelta(hours=hours)
    order = [F.col("run_started_at").desc(), F.col("_id").asc_nulls_last()]
    latest = runs.where(F.col("run_started_at") >= F.lit(cutoff)).orderBy(*order).limit(limit)
    v = F.parse_json("document")

    def as_text(field: str):
        return F.when(F.col(field).isNotNull(), iso_text(field)).otherwise(field_text(v, field))

    # At most ``limit`` rows remain, so the count window is small.
    return latest.select(
        "_id", iso_text("run_started_at").alias("run_started_at"),
        as_text("started_at").alias("started_at"), as_text("finished_at").alias("finished_at"),
        "document", F.lit(float(hours)).alias("hours"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint").alias("count"),
        F.col("run_started_at").alias("_started"),
    ).orderBy(F.col("_started").desc(), F.col("_id").asc_nulls_last()).drop("_started")


def recent_runs_job(spark: SparkSession, tables_dir: str, as_of=None, hours: float = 24.0, limit: int = 100) -> DataFrame:
    """The latest ``limit`` runs started within ``hours`` before ``as_of``, newest first, times as ISO text.

    Reads ``run_docs`` from ``tables_dir``.
    """
    return recent_runs(run_log_ingest(tables.run_docs(spark, tables_dir)), as_of, hours, limit)


def run_durations(runs: DataFrame) -> DataFrame:
    """Seconds from start to finish of each run that has both (negative values kept)."""
    return runs.where(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()).select(
        "_id", "started_at", "finished_at",
        ((F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)).alias("duration_seconds"),
    )


def run_durations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from start to finish of each run that has both (negative values kept).

    Reads ``run_docs`` from ``tables_dir``.
    """
    return run_durations(run_log_ingest(tables.run_docs(spark, tables_dir)))


def runs_per_hour(runs: DataFrame) -> DataFrame:
    """Number of runs started in each UTC clock hour that has any."""
    use_utc(runs.sparkSession)
    return (
        runs.where(F.col("run_started_at").isNotNull())
        .groupBy(F.date_trunc("hour", "run_started_at").alias("hour"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("runs"))
        .orderBy("hour")
    )


def runs_per_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of runs started in each UTC clock hour that has any.

    Reads ``run_docs`` from ``tables_dir``.
    """
    return runs_per_hour(run_log_ingest(tables.run_docs(spark, tables_dir)))


RUN_DURATIONS_SQL = f"""
WITH r AS ({RUN_LOG_INGEST_SQL})
SELECT _id, started_at, finished_at, (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 AS duration_seconds
FROM r WHERE started_at IS NOT NULL AND finished_at IS NOT NULL
"""

RUNS_PER_HOUR_SQL = f"""
WITH r AS ({RUN_LOG_INGEST_SQL})
SELECT date_trunc('hour', run_started_at) AS hour, count(*)::BIGINT AS runs
FROM r WHERE run_started_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def _duck_iso(expr: str) -> str:
    return (f"(strftime({expr}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us({expr}) % 1000000 <> 0 "
            f"THEN '.' || lpad(CAST(epoch_us({expr}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END)")


def _duck_text(field: str) -> str:
    path = f"'$.{field}'"
    return (f"CASE WHEN {field} IS NOT NULL THEN {_duck_iso(field)} "
            f"WHEN json_type(document, {path}) IS NULL OR json_type(document, {path}) = 'NULL' THEN NULL "
            f"WHEN json_type(document, {path}) = 'VARCHAR' THEN json_extract_string(document, {path}) "
            f"ELSE json_extract(document, {path})::VARCHAR END")


RECENT_RUNS_SQL = f"""
WITH r AS ({RUN_LOG_INGEST_SQL}),
k AS (SELECT * FROM r WHERE run_started_at >= TIMESTAMP '2024-01-30 00:00:00'
      ORDER BY run_started_at DESC, _id LIMIT 100)
SELECT _id, {_duck_iso('run_started_at')} AS run_started_at, {_duck_text('started_at')} AS started_at,
       {_duck_text('finished_at')} AS finished_at, document, 24.0::DOUBLE AS hours,
       (count(*) OVER ())::BIGINT AS count
FROM k ORDER BY k.run_started_at DESC, _id
"""


def run_error_summary(runs: DataFrame) -> DataFrame:
    """Recurring scraping errors per portal: how many runs hit each error pattern.

    Error texts are grouped into patterns by replacing every digit run with
    ``#`` (page numbers, card numbers, timeouts).  ``runs`` counts runs, while
    ``occurrences`` counts every report of the error.
    """
    v = F.parse_json("document")
    errors = runs.select(
        "_id", "run_started_at",
        F.try_variant_get(v, "$.source", "string").alias("source"),
        F.explode(F.try_variant_get(v, "$.errors", "array<string>")).alias("error"),
    )
    per_run = errors.groupBy("source", F.regexp_replace("error", "[0-9]+", "#").alias("error_pattern"), "_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("run_started_at").alias("_started"))
    return per_run.groupBy("source", "error_pattern").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.sum("_n").cast("bigint").alias("occurrences"),
        F.max("_started").alias("last_seen"),
    ).orderBy("source", F.col("runs").desc(), "error_pattern")


def run_error_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring scraping errors per portal: how many runs hit each error pattern.

    Reads ``run_docs`` from ``tables_dir``.
    """
    return run_error_summary(run_log_ingest(tables.run_docs(spark, tables_dir)))


RUN_ERROR_SUMMARY_SQL = f"""
WITH r AS ({RUN_LOG_INGEST_SQL}),
e AS (SELECT _id, run_started_at, json_extract_string(document, '$.source') AS source,
             unnest(json_extract_string(document, '$.errors[*]')) AS error
      FROM r WHERE json_type(document, '$.errors') = 'ARRAY')
SELECT source, regexp_replace(error, '[0-9]+', '#', 'g') AS error_pattern, count(DISTINCT _id)::BIGINT AS runs,
       count(*)::BIGINT AS occurrences, max(run_started_at) AS last_seen
FROM e GROUP BY 1, 2 ORDER BY source, runs DESC, error_pattern
"""
