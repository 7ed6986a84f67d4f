"""Turn raw documents into planned training batches.

Low-quality documents go first, then passages and documents that repeat others, then
documents that hold benchmark passages; what stays is packed into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domusight.llm.decontamination import decontaminate
from domusight.llm.line_dedup import drop_repeats
from domusight.llm.packing import pack_documents
from domusight.llm.quality_rules import clean_documents
from domusight.llm.simhash import one_per_group
from domusight.session import job_dir
from domusight.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove junk lines and reject documents that are mostly junk."""
    return clean_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document."""
    return drop_repeats(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold benchmark passages."""
    return decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Plan the training batches of the remaining documents."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored in the shared folder and read back."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
