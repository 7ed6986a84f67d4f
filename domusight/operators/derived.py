"""Stored tables worked out per key from everything delivered about that key.

``<table>/events`` keeps what was delivered, since a late event can change earlier results.
``<table>/results`` keeps, for each delivery, the new results of the keys in it; readers take a key's
results from the last delivery that touched it.  Both are folded into a new base every few deliveries.

Rows can be wide, so they are moved as little as possible: what arrives is stored as it came, and only rows
of earlier deliveries are matched with the keys of later ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.operators import versioned

COMPACT_EVERY = 16


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """Everything delivered so far; an event delivered several times can appear several times."""
    return spark.read.parquet(*versioned.layered_parts(spark, f"{table}/events"))


def read_results(spark: SparkSession, table: str, key: str) -> DataFrame:
    """The current results of all keys, with the number of the ``delivery`` that made them."""
    *earlier, newest = versioned.layered_parts(spark, f"{table}/results")
    rows = spark.read.parquet(newest)
    if earlier:
        last = spark.read.parquet(*earlier, newest).groupBy(key).agg(F.max("delivery").alias("delivery"))
        rows = rows.unionByName(spark.read.parquet(*earlier).join(last, [key, "delivery"], "left_semi"))
    return rows.dropna("all", subset=[c for c in rows.columns if c not in (key, "delivery")])


def merge_delivery(spark: SparkSession, table: str, key: str, delivery: DataFrame, derive: Callable[[DataFrame], DataFrame],
                   compact_every: int = COMPACT_EVERY) -> None:
    """Add a delivery and renew the results of its keys: ``derive`` of all events of these keys.

    Results appear only once complete, and merging a delivery again changes nothing, so a stopped job is simply
    run again.  One writer at a time.
    """
    number = versioned.next_number(spark, *(f"{table}/{name}/{layer}" for name in ("events", "results") for layer in ("delta", "base")))
    versioned.write_version(delivery, f"{table}/events/delta", number)
    *earlier, newest = versioned.layered_parts(spark, f"{table}/events")
    events = spark.read.parquet(newest).dropna(subset=[key])
    touched = events.select(key).distinct()
    if earlier:
        events = events.unionByName(spark.read.parquet(*earlier).join(touched, key, "left_semi"))
    # A row with nothing but the key replaces earlier results of keys that have none any more.
    results = derive(events).unionByName(touched, allowMissingColumns=True)
    versioned.write_version(results.withColumn("delivery", F.lit(number)), f"{table}/results/delta", number)
    if compact_every and number % compact_every == 0:
        versioned.write_version(read_events(spark, table).distinct(), f"{table}/events/base", number)
        versioned.write_version(read_results(spark, table, key), f"{table}/results/base", number)
