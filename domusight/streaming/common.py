"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from domusight.operators import versioned
from domusight.session import use_utc


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (optionally only files matching ``pattern``) read as a stream."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


HEAP_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Exact distinct sets can outgrow executor memory: keep state in RocksDB unless a store was chosen.

    A restarted query keeps the store recorded in its checkpoint.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", HEAP_STATE_STORE) == HEAP_STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of a tables folder read as a stream, stored as one file or a folder of parts."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if versioned.is_directory(spark, path):
        return file_stream(spark, path, schema, None, max_files_per_trigger)
    return file_stream(spark, tables_dir, schema, f"{name}.parquet", max_files_per_trigger)


def start(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
          output_mode: str = "append", available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Run ``on_batch`` for each micro-batch, recovering progress from ``checkpoint``."""
    use_disk_backed_state(stream.sparkSession)
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def version_writer(table: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that stores each batch (a complete result) as version ``batch_id + 1``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch, table, batch_id + 1, partition_by)

    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query to finish (for ``availableNow`` triggers) and raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
