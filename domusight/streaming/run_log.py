"""The run-log export as a stream, upserted by run id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from domusight.operators import versioned
from domusight.plans.runs import RUNS_SCHEMA, latest_lines, typed_runs
from domusight.session import job_dir
from domusight.sources.run_log import parse_documents, quarantined_lines
from domusight.streaming.common import file_stream, run_to_end, start, table_stream

RUN_DOCS_SCHEMA = T.StructType([
    T.StructField("oid", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("document", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([*RUN_DOCS_SCHEMA.fields, T.StructField("reason", T.StringType())])


COMPACT_EVERY = 16


def read_runs(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    """The typed runs table: the latest export of each run over the base and the batches after it."""
    parts = versioned.layered_parts(spark, f"{table_dir}/runs", upto)
    if not parts:
        return spark.createDataFrame([], RUNS_SCHEMA)
    lines = spark.read.schema(RUNS_SCHEMA).parquet(*parts).select("_id", "exported_at", "document")
    return typed_runs(latest_lines(lines))


def read_quarantine(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    """Every unreadable line received, each once however often it was delivered."""
    parts = versioned.layered_parts(spark, f"{table_dir}/quarantine", upto)
    if not parts:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(*parts).distinct()


def run_log_sink(table_dir: str, compact_every: int = COMPACT_EVERY):
    """foreachBatch sink: each micro-batch adds its readable runs and its unreadable lines.

    A batch is committed as the next delta of the runs table and of the
    quarantine; a later export of a run wins when the table is read, never an
    earlier one.  A replayed batch adds equal rows, which readers merge.
    Every ``compact_every`` batches both tables are folded into a new base.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = (f"{table_dir}/{name}/{part}" for name in ("runs", "quarantine") for part in ("delta", "base"))
        number = versioned.next_number(spark, *tables)
        versioned.write_version(typed_runs(latest_lines(parse_documents(batch))), f"{table_dir}/runs/delta", number)
        versioned.write_version(quarantined_lines(batch), f"{table_dir}/quarantine/delta", number)
        if compact_every and number % compact_every == 0:
            versioned.write_version(read_runs(spark, table_dir, number), f"{table_dir}/runs/base", number)
            versioned.write_version(read_quarantine(spark, table_dir, number), f"{table_dir}/quarantine/base",
                                    number)

    return merge


def ingest_run_log_stream(spark: SparkSession, folder: str, table_dir: str, checkpoint: str,
                          pattern: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True, compact_every: int = COMPACT_EVERY):
    """Start streaming run-log files in ``folder`` into the runs table and quarantine under ``table_dir``."""
    source = file_stream(spark, folder, RUN_DOCS_SCHEMA, pattern, max_files_per_trigger)
    return start(source, checkpoint, run_log_sink(table_dir, compact_every), available_now=available_now)


def run_log_stream_ingest_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``run_docs`` of ``tables_dir`` into the typed runs table until caught up; return the table."""
    base = state_dir or job_dir(spark, "run_log_stream")
    source = table_stream(spark, tables_dir, "run_docs", RUN_DOCS_SCHEMA)
    run_to_end(start(source, f"{base}/checkpoint", run_log_sink(base)))
    return read_runs(spark, base)
