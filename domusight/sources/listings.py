"""The advertisement feed: schema, validation and the per-type JDBC import."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType([
    T.StructField("ad_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("listing_fingerprint", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("commune_clean", T.StringType()),
    T.StructField("locality_clean", T.StringType()),
    T.StructField("agency_name", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DecimalType(14, 2)),
    T.StructField("price_per_sqm", T.DecimalType(14, 2)),
    T.StructField("area", T.DoubleType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("energy_class", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("first_seen", T.TimestampType()),
])
LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]


def check_listing_columns(df: DataFrame) -> None:
    """Raise ValueError naming every missing or mistyped listing column."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in LISTING_SCHEMA.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError("listing feed does not match the listing schema: " + "; ".join(problems))


def range_options(column: str, low: int | None, high: int | None, partitions: int) -> dict[str, str]:
    """Reader options that split a relation into ranges of ``column``; none for an empty relation."""
    if low is None or high is None:
        return {}
    return {"partitionColumn": column, "lowerBound": str(int(low)), "upperBound": str(int(high)), "numPartitions": str(partitions)}


def read_listings_jdbc(
    spark: SparkSession,
    url: str,
    relations: Mapping[str, str] | None = None,
    partition_column: str = "ad_id",
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 64,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the per-type listing relations of a SQL database in parallel ranges.

    ``relations`` maps a property type to its relation (default: ``apartments``
    and ``houses``).  Each relation is split on ``partition_column`` into
    ``num_partitions`` ranges read by separate tasks.  ``bounds`` only shapes the
    ranges (rows outside them are still read by the first and last range); by default
    they are the relation's smallest and largest key.
    The union is cast to the listing schema with ``property_type`` set from the
    relation.
    """
    relations = relations or {"apartment": "apartments", "house": "houses"}
    parts = []
    for property_type, table in relations.items():
        source = {"url": url, **(properties or {})}
        ends = f"(select min({partition_column}) as low_key, max({partition_column}) as high_key from {table}) ends"
        low, high = bounds or spark.read.format("jdbc").options(**{**source, "dbtable": ends}).load().first()
        ranges = range_options(partition_column, low, high, num_partitions)
        rows = spark.read.format("jdbc").options(**{**source, **ranges, "dbtable": table}).load()
        df = rows.withColumn("property_type", F.lit(property_type))
        parts.append(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA.fields]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
