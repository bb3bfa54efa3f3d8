"""Test-side staging of stream inputs, and (spark, folder) wrappers for stream jobs."""

from __future__ import annotations

import os
import tempfile

from postpulse.plans import streams
from postpulse.tables import read_table


def stage_parts(spark, folder: str, name: str, parts: int = 4) -> list[str]:
    """Write table ``name`` as ``parts`` separate Parquet folders; return their paths."""
    root = tempfile.mkdtemp(prefix=f"stage-{name}-")
    df = read_table(spark, folder, name)
    paths = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        p = os.path.join(root, f"part{i}")
        piece.write.parquet(p)
        paths.append(p)
    return paths


def stage_folder(spark, folder: str, name: str, parts: int = 4) -> str:
    """Table ``name`` as one folder of ``parts`` Parquet files."""
    root = tempfile.mkdtemp(prefix=f"stream-{name}-")
    read_table(spark, folder, name).repartition(parts).write.mode("overwrite").parquet(os.path.join(root, "in"))
    return os.path.join(root, "in")


def out_dir() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="stream-out-"), "job")


def _tweets_job(fn, **kw):
    def run(spark, folder):
        return fn(spark, stage_folder(spark, folder, "tweets"), out_dir(), max_files_per_trigger=1, **kw)
    return run


def _lexicon_job(fn):
    def run(spark, folder):
        return fn(spark, stage_folder(spark, folder, "tweets"), read_table(spark, folder, "lexicon"), out_dir(),
                  max_files_per_trigger=1)
    return run


def _merge(spark, folder):
    return streams.merge_post_snapshots(spark, read_table(spark, folder, "tweets"), out_dir())
