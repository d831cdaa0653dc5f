"""Shared folders for intermediate files, checkpoints and stream state.

Jobs that land files, checkpoint a plan or keep stream state need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``; each run takes a fresh
sub-folder of it, so runs never collide and nothing outside the run's own folder is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_plan_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a job's output folder, so that no output yet differs from a mistyped path."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
