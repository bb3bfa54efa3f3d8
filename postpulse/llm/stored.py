"""Intermediate tables in the shared folder, and joins that move only the rows they need."""

from __future__ import annotations

import gc

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.storage import fresh_dir

#: Size of the filter that tells which ids may be wanted: 8 MiB, whatever the number of ids.
FILTER_BITS = 1 << 26


def written(df: DataFrame) -> DataFrame:
    """``df`` written as a compressed table in the cluster's shared folder, and read again."""
    path = fresh_dir(df.sparkSession, "corpus-tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_unused(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints that nothing refers to any more.

    It notices them when the driver's memory is collected, which may take half an
    hour, while a job of many steps leaves new ones with every step.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def only_ids(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` (``id, text``) whose id is in ``wanted`` (``id``, distinct).

    A filter of fixed size removes most other texts before the join, so they
    aren't shuffled.  With very many ids it lets more texts pass, and the join
    still removes them.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = (wanted.select(bit.alias("bit")).groupBy(F.expr("bit div 64").cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def passing(batches):
        for batch in batches:
            place = batch.column(2).to_numpy(zero_copy_only=False)
            there = (shared.value[place >> 6] >> (place & 63)) & 1 == 1
            yield batch.filter(pa.array(there)).select(["id", "text"])

    return (texts.select("id", "text", bit.alias("bit")).mapInArrow(passing, "id long, text string")
            .join(wanted, "id", "left_semi"))
