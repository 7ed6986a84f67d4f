"""Exported run-log documents (one line of extended JSON per document).

Documents are schemaless: only ``_id`` and three time fields are typed; every
other field passes through in the document text.  Dates come as
``{"$date": "<ISO-8601>"}`` or ``{"$date": {"$numberLong": "<ms>"}}``; anything
else (plain text, null, a missing field) is not a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_FIELDS = ("run_started_at", "started_at", "finished_at")


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def document_id(v: Column) -> Column:
    """The ``$oid`` text of ``_id``, or NULL when the line is not a readable document."""
    path = "$['_id']['$oid']"
    return F.when(F.schema_of_variant(_field(v, path)) == "STRING", F.try_variant_get(v, path, "string"))


def date_field(v: Column, name: str) -> Column:
    """The instant of an extended-JSON date field, to the microsecond; NULL when not a date."""
    base = f"$['{name}']['$date']"
    as_text = F.try_variant_get(v, base, "string")
    millis = F.try_variant_get(v, f"{base}['$numberLong']", "string")
    kind = F.schema_of_variant(_field(v, base))
    return (
        F.when(kind == "STRING", as_text.try_cast("timestamp"))
        .when(millis.isNotNull(), F.timestamp_millis(millis.try_cast("bigint")))
    )


def field_text(v: Column, name: str) -> Column:
    """A field as it reads in a report: JSON strings as-is, other values as JSON text, NULL when null or missing."""
    value = _field(v, f"$['{name}']")
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when(kind == "STRING", F.try_variant_get(v, f"$['{name}']", "string"))
        .otherwise(F.to_json(value))
    )


def parse_documents(run_docs: DataFrame) -> DataFrame:
    """Every exported line with its document id (NULL when unreadable)."""
    return run_docs.select("oid", "exported_at", "document", document_id(F.try_parse_json("document")).alias("_id"))


def quarantined_lines(run_docs: DataFrame) -> DataFrame:
    """Lines that are not JSON objects with an ``{"$oid": text}`` id, with the reason."""
    v = F.try_parse_json("document")
    return run_docs.select(
        "oid", "exported_at", "document",
        F.when(v.isNull(), F.lit("not_json")).otherwise(F.lit("no_oid")).alias("reason"),
        document_id(v).alias("_id"),
    ).where(F.col("_id").isNull()).drop("_id")


def read_run_log_export(spark, path: str) -> DataFrame:
    """Run-log export files (one extended-JSON document per line) as run-document rows.

    ``oid`` is the document's own id (NULL for unreadable lines) and
    ``exported_at`` the export file's modification time.
    """
    raw = spark.read.text(path)
    return raw.select(
        document_id(F.try_parse_json("value")).alias("oid"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.col("value").alias("document"),
    )


def write_run_log_export(run_docs: DataFrame, path: str) -> None:
    """Write documents as JSON-lines text at a new ``path``."""
    run_docs.select("document").write.mode("errorifexists").text(path)
