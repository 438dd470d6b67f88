"""Session settings that the jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_utc(spark: SparkSession) -> None:
    """All instants in this package are UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_batches(spark: SparkSession) -> None:
    """Bound the bytes of an Arrow batch, whatever the length of its texts; a size that the session names stays.

    Spark and its Python workers hold several whole batches for every running task.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "2m")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for written tables.

    On a cluster the session must name a shared folder in
    spark.checkpoint.dir: a folder local to one machine would not survive the
    loss of an executor. A local session without one gets a new temporary
    folder as its checkpoint root.
    """
    root = checkpoint_root(spark)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        import tempfile

        root = tempfile.mkdtemp(prefix="seastack-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")
