"""Session-level settings the library relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All calendar logic (months, days, hours) is defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Jobs that store tables, stream checkpoints or cut lineage write under it,
    so on a cluster it must be on storage every executor sees (HDFS, S3, ...).
    A local-mode session without one gets a fresh scratch folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a scratch folder of its own is shared by all.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="domusight-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example hdfs:///tmp/checkpoints) before running stateful jobs"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/domusight/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and read it from there.

    For intermediates that a plan reads twice and that must be the very same
    rows both times: range slices are cut from a sample, and a recomputation
    (another branch of the plan, or a retry after a lost executor) could fetch
    shuffle blocks in another order and cut them differently.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
