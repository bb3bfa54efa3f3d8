"""Shared storage locations for job outputs, checkpoints and scratch tables.

Jobs that write (archives, quarantines, stream sinks and checkpoints) take
their folders as arguments.  When a caller gives none, a fresh folder is
made under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach; a machine-local temporary folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the job explicit output and "
            "checkpoint folders, or name a shared folder in spark.checkpoint.dir"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point Spark's reliable checkpoints at the session's shared checkpoint folder."""
    root = checkpoint_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session names a shared checkpoint folder."""
    if spark.conf.get("spark.checkpoint.dir", None):
        return True
    return bool(spark.sparkContext._jsc.sc().getCheckpointDir().isDefined())


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and let every later consumer read that copy.

    Used where several jobs, or several branches of one plan, consume the
    same intermediate result.  With a shared checkpoint folder the copy is
    written there: it survives the loss of an executor and cuts the
    lineage.  A session without one gets a persisted copy instead.
    """
    spark = df.sparkSession
    if has_checkpoint_dir(spark):
        ensure_checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "postpulse", kind, uuid.uuid4().hex)


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote under a ``fresh_dir`` and no longer reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path component of ``path`` once qualified by its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getPath().rstrip("/")
