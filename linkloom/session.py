"""Session-level settings the jobs rely on: shared state folder and size checks."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a side may have to be broadcast.  Every broadcast in the library is
# behind a count against this bound; larger sides use a shuffle join.
DEFAULT_BROADCAST_ROWS = 200_000


def state_root(spark: SparkSession) -> str:
    """Shared folder for round state and stream checkpoints.

    It is ``spark.checkpoint.dir`` of the session.  Only a local session
    without that setting gets a fresh temporary folder (as tests do); a
    cluster session without it is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for round state")
        root = tempfile.mkdtemp(prefix="linkloom-state-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, *key_parts: object) -> str:
    """A stable folder under the state root for one job over one input."""
    digest = hashlib.sha1("\x1f".join(str(p) for p in key_parts).encode()).hexdigest()[:16]
    return os.path.join(state_root(spark), "linkloom", f"{job}-{digest}")


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side; otherwise leave it to the planner."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition when the input has fewer partitions than the cluster has cores.

    A few large landed files can arrive as fewer splits than cores; CPU-heavy
    per-line parsing then runs on a few tasks.  Inputs already split finer
    than the default parallelism are left alone, so no shuffle is added.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return it with a short plan.

    Used between the steps of iterative jobs, so a lost executor recomputes
    one step, not the whole chain.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(state_root(spark))
    return df.checkpoint(eager=True)
