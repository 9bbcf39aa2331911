"""Session-level helpers: shared work folders.

Fitted state (label indexes, vocabularies, models, factor tables), checkpoints
and job outputs live under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, unlike a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when none is configured.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: loomwork keeps fitted state and job "
            "outputs in that shared folder"
        )
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpointing at the shared folder (idempotent)."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def state_path(spark: SparkSession, *parts: str) -> str:
    """Stable location of a piece of stored, fitted state."""
    return "/".join([shared_root(spark), "loomwork-state", *parts])


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing output folder for one run of a job."""
    return f"{shared_root(spark)}/loomwork-out/{name}-{uuid.uuid4().hex}"


def stored_rows(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder in the shared folder and read it back.

    For wide rows with repeated text this takes a small part of the space of a checkpoint.
    """
    path = fresh_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Reliable (not local) checkpointing, so a lost executor does not lose it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
