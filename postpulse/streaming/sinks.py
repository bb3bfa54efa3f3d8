"""Durable, replay-safe sinks for Structured Streaming jobs.

* ``ChangelogSink`` appends each micro-batch's changed rows under
  ``batch_id=N``.  A micro-batch replayed after a failure overwrites its
  own folder, so nothing is counted twice; the final state is the latest
  row per key.  Ranking a large vocabulary reads this table instead of
  holding complete output in memory.
* ``VersionedTable`` keeps a table as numbered, immutable snapshots; a merge
  writes the next snapshot.  A snapshot numbered by a micro-batch id makes
  a replayed merge a no-op.  (Where a table format with ``MERGE INTO`` is
  available, it is the better home for these merges.)
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


class ChangelogSink:
    """foreachBatch target writing ``batch_id=N`` folders of changed rows."""

    def __init__(self, path: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None):
        self.path = path
        self.prepare = prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch, batch_id) if self.prepare else batch
        rows.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))

    def latest(self, spark: SparkSession, key: Sequence[str]) -> DataFrame:
        """The last emitted row of every key."""
        log = spark.read.parquet(self.path)
        values = [c for c in log.columns if c not in (*key, "batch_id")]
        return (
            log.groupBy(*key)
            .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
            .select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])
        )


class VersionedTable:
    """A table stored as numbered Parquet snapshots under ``root/v=<n>``."""

    def __init__(self, root: str):
        self.root = root

    def versions(self, spark: SparkSession) -> list[int]:
        """Numbers of all committed snapshots, ascending."""
        out = []
        for name in list_dirs(spark, self.root):
            if name.startswith("v=") and exists(spark, os.path.join(self.root, name, "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_before(self, spark: SparkSession, limit: int | None = None) -> int | None:
        """The newest committed snapshot numbered below ``limit`` (any, if None).

        Snapshots are checked newest first, so the cost does not grow with
        the number of older snapshots.
        """
        numbers = sorted((int(n[2:]) for n in list_dirs(spark, self.root) if n.startswith("v=")), reverse=True)
        for v in numbers:
            if (limit is None or v < limit) and exists(spark, os.path.join(self.root, f"v={v}", "_SUCCESS")):
                return v
        return None

    def current_version(self, spark: SparkSession) -> int | None:
        return self.latest_before(spark)

    def read(self, spark: SparkSession, schema: str | None = None, before: int | None = None) -> DataFrame | None:
        """The newest committed snapshot (numbered below ``before``, if given), or None."""
        v = self.latest_before(spark, before)
        if v is None:
            return None
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(os.path.join(self.root, f"v={v}"))

    def commit(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.root, f"v={version}"))
