"""Registration requests applied to the registry as they arrive.

Requests are applied in ``seq`` order.  A micro-batch whose requests all follow
the ones already applied is applied to the stored registry; a batch holding a
late request (a ``seq`` below one already applied) is merged into the request
log and the registry is rebuilt from the initial one, since the late request
may change which addresses later machines received.  Either way the stored
registry and outcomes equal one batch upsert over every request received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domusight.operators import versioned
from domusight.plans.registry import ENTRY_SCHEMA, OUTCOME_SCHEMA, registry_entries, registry_upsert
from domusight.session import job_dir
from domusight.sources import tables
from domusight.streaming.common import file_stream, run_to_end, start, table_stream

REQUEST_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("public_key", T.StringType()),
    T.StructField("client_name", T.StringType()),
])


def _layered(spark: SparkSession, table: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    parts = versioned.layered_parts(spark, table, upto)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


def read_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    """One outcome per request applied so far."""
    return _layered(spark, f"{state_dir}/outcomes", OUTCOME_SCHEMA)


def read_registry(spark: SparkSession, state_dir: str) -> DataFrame:
    """The registry as left by the last applied micro-batch."""
    return versioned.read_latest(spark, f"{state_dir}/entries", ENTRY_SCHEMA)


def registration_sink(state_dir: str):
    """foreachBatch sink applying each micro-batch of requests.

    The registry is stored whole per batch (the next batch's addresses depend
    on it); the request log and the outcomes grow by one delta per batch, and a
    late request replaces the outcomes by a new base.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        entries_t, outcomes_t, log_t = (f"{state_dir}/{n}" for n in ("entries", "outcomes", "requests"))
        batch = batch.select(*REQUEST_SCHEMA.fieldNames())
        first_new = batch.agg(F.min("seq")).first()[0]
        if first_new is None:
            return
        log = _layered(spark, log_t, REQUEST_SCHEMA, upto=version - 1)
        applied_up_to = log.agg(F.max("seq")).first()[0]
        if applied_up_to is None or first_new > applied_up_to:
            registry = versioned.read_latest(spark, entries_t, ENTRY_SCHEMA, below=version)
            registry, fresh = registry_upsert(registry, batch)
            versioned.write_version(fresh, f"{outcomes_t}/delta", version)
        else:
            initial = versioned.read_latest(spark, entries_t, ENTRY_SCHEMA, below=1)
            registry, outcomes = registry_upsert(initial, log.unionByName(batch))
            versioned.write_version(outcomes, f"{outcomes_t}/base", version)
        versioned.write_version(registry, entries_t, version)
        versioned.write_version(batch, f"{log_t}/delta", version)

    return apply


def start_registration_stream(spark: SparkSession, lines: DataFrame, requests: DataFrame, state_dir: str,
                              available_now: bool = True):
    """Start applying the streaming ``requests`` to the registry parsed from ``lines``."""
    if versioned.latest_version(spark, f"{state_dir}/entries") is None:
        versioned.write_version(registry_entries(lines), f"{state_dir}/entries", 0)
    return start(requests, f"{state_dir}/checkpoint", registration_sink(state_dir), available_now=available_now)


def request_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Registration request files arriving in ``folder``."""
    return file_stream(spark, folder, REQUEST_SCHEMA, pattern, max_files_per_trigger)


def registration_stream_upsert_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``registration_requests`` of ``tables_dir`` into the registry parsed from ``registry_lines``;
    return one outcome per request."""
    base = state_dir or job_dir(spark, "registration_stream")
    requests = table_stream(spark, tables_dir, "registration_requests", REQUEST_SCHEMA)
    run_to_end(start_registration_stream(spark, tables.registry_lines(spark, tables_dir), requests, base))
    return read_outcomes(spark, base).orderBy("seq")
