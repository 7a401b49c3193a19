"""Where jobs that write data put it: the cluster's shared checkpoint folder.

The folder comes from the session setting ``spark.checkpoint.dir`` (or the
context's checkpoint directory); it must be storage every executor can reach.
Each run gets a fresh sub-folder, so a run never touches another run's output.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    return str(path).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/cobuy/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/cobuy/_checkpoints")
    return base


def run_all(actions, max_parallel: int = 4) -> list:
    """Run independent Spark actions (zero-argument callables) as concurrent jobs.

    Spark schedules jobs submitted from several driver threads side by side, so
    many small writes keep the cluster busy instead of running one by one.
    Errors are raised after all actions finish.
    """
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
