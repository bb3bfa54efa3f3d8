"""How much of a backlog of files one micro-batch takes."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: File bytes that a micro-batch may hold for each state partition.
BYTES_PER_PARTITION = 4 << 20


def batch_limit(spark: SparkSession, max_files: int | None = None) -> dict[str, int]:
    """Reader options that bound a micro-batch: by ``max_files``, if given, else by size.

    A micro-batch runs a task for every state partition, however few rows it
    has.  Its size therefore follows their number: over a whole backlog the
    tasks grow with the bytes read, not with files times partitions.
    """
    if max_files:
        return {"maxFilesPerTrigger": max_files}
    return {"maxBytesPerTrigger": BYTES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))}
