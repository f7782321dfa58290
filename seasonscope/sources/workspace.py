"""Where jobs put intermediate tables, stream checkpoints and exports when the
caller gives no location: a fresh folder under the session's checkpoint
directory, which on a cluster is shared storage every executor can reach."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    It is read from ``spark.checkpoint.dir`` or the context.  Only when
    neither is set in a local session is a new local folder created and
    registered; on a cluster, executors could not share one, so it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="seasonscope-checkpoints-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions expose no SparkContext
        return None


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
