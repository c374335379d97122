"""Session-level helpers: the shared checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of text a side may hold and still be broadcast to every executor.
BROADCAST_MAX_BYTES = 128 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and the jobs' own output tables go there, so they
    survive the loss of an executor. The folder is read from the session; only
    a local-mode session, whose executors share one disk, gets a scratch one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session: every executor thread shares this disk.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sortie-ck-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a folder every "
        "executor can reach (for example on the cluster's shared file system)"
    )


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/sortie-output/{job}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring that ``df`` is small enough.

    The size is that of all rows written as JSON, added up where the rows are.
    Above the bound the plain DataFrame is returned and Spark plans a shuffle
    join instead, so a side that grows with the data never floods executors.
    """
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
