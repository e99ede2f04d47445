"""Checkpoints and scratch paths on shared storage, so intermediate results survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tapemill-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage for reuse by downstream steps."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
