"""Session helpers: the shared folder for stored stages and streaming state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Stored stages, quarantine tables and streaming checkpoints live below it,
    so they survive the loss of any executor. When the setting is missing the
    folder is created only for a local session; a cluster must name one.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a folder every executor can reach"
        )
    # The setting itself cannot change in a running session; the context's
    # checkpoint folder can, and it is read back above on later calls.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="calltopics-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder, for one named job and input."""
    return "/".join([shared_dir(spark), *[p.strip("/") for p in parts if p]])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder."""
    return run_dir(spark, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")


def source_key(source_dir: str) -> str:
    """Short stable name for an input folder, used in stage locations."""
    import hashlib

    norm = os.path.normpath(source_dir)
    return hashlib.md5(norm.encode("utf-8")).hexdigest()[:12]
