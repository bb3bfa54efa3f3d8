"""Whiten embeddings with distributed block matrices.

Vectors are put on a fixed grid first (``floor(256 * c)`` for each entry ``c``),
so that sums are exact whole numbers and equal vectors can be told.  The
principal components are fitted on each distinct vector once, because copies
would pull them towards themselves.  Centred rows lie in the blocks of a
distributed matrix: its product with its own transpose gives the scatter, which
is as small as the vectors are short and is decomposed in one place, and its
product with the whitening matrix projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.stored import written

GRID = 256
COMPONENTS = 4
ROWS_PER_BLOCK = 4096
#: Row blocks that one task multiplies when the scatter is summed up.
BLOCKS_AT_ONCE = 8
#: Directions with less than this share of the variance are rounding errors.
LEAST_SHARE = 1e-12


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows``, stored, with ``row``: numbers from 0 without gaps."""
    stored = written(rows.withColumn("_id", F.monotonically_increasing_id()))
    # The upper bits of the id number the task, the lower 33 the rows in it.
    task = F.shiftright("_id", 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored.groupBy(task.alias("_task")).count().select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return (stored.withColumn("_task", task).join(F.broadcast(tasks), "_task")
            .withColumn("row", F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_id", "_task", "_before"))


def _blocks(rows: DataFrame, sums: list[int], count: int) -> BlockMatrix:
    """The vectors ``x`` minus their mean ``sums / count`` as a block matrix; ``row`` is the index."""
    mean = F.array(*[F.lit(s / count) for s in sums])
    centred = rows.select("row", array_to_vector(F.zip_with("x", mean, lambda c, m: c - m)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), rows.count(), len(sums))
    return matrix.toBlockMatrix(ROWS_PER_BLOCK, 1024)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The product of the transposed matrix with itself."""
    # Split along the rows: without that, all blocks would meet in one task.
    splits = -(-matrix.numRowBlocks // BLOCKS_AT_ONCE)
    transposed = matrix.transpose()._java_matrix_wrapper
    product = transposed.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``id_column, component, n, deviation, whitened, explained, identity_error`` for each vector and component.

    Rows whose vector is null or holds null, infinite or undefined entries are
    left out.  ``n`` is the number of distinct vectors x on the grid and S their
    sum.  ``component`` counts from 1 by falling variance e, ``whitened`` is the
    projection of ``x - S / n`` over the root of e, and ``explained`` is e's share
    of the variance.  ``deviation`` is the squared length of ``n * x - S``, exact,
    and null beyond 64 bits.  ``identity_error`` tells how far the fitted
    vectors' covariance is from the identity after whitening.

    Directions without variance are no components, so a table with fewer than
    two distinct vectors gives no rows.  A vector that is shorter than the
    longest one counts as zero where it ends.  Ids may be missing or repeated:
    every row is projected by itself.  Extra columns are ignored.
    """
    spark = embeddings.sparkSession
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    grid = F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("long"))
    vectors = _numbered(embeddings.where(finite).select(F.col(id_column).alias("id"), grid.alias("x")))
    longest, shortest = vectors.agg(F.max(F.size("x")), F.min(F.size("x"))).first()
    if longest != shortest:
        vectors = vectors.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("x"))))

    fitted = _numbered(vectors.groupBy("x").agg(F.min("row").alias("first")))
    count = fitted.count()
    by_place = fitted.select(F.posexplode("x").alias("place", "c")).groupBy("place").agg(F.sum("c").alias("s"))
    sums = [r["s"] for r in by_place.orderBy("place").collect()]
    names = [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kind = dict(embeddings.dtypes)[id_column]
    if count < 2 or not sums:
        return spark.createDataFrame([], f"`{id_column}` {kind}, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")

    variances, directions = np.linalg.eigh(_scatter(_blocks(fitted, sums, count)) / count)
    total = float(variances.sum())
    best = [i for i in np.argsort(variances)[::-1][:components] if variances[i] > LEAST_SHARE * total]
    whitening = directions[:, best] / np.sqrt(variances[best])
    blocks = spark.sparkContext.parallelize([
        ((k, 0), DenseMatrix(*part.shape, part.ravel(order="F")))
        for k, part in enumerate(np.split(whitening, range(1024, len(sums), 1024)))])
    projected = _blocks(vectors, sums, count).multiply(BlockMatrix(blocks, 1024, 1024, len(sums), len(best))).toIndexedRowMatrix()
    rows = projected.rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    whitened = written(spark.createDataFrame(rows, "row long, z array<double>"))

    pairs = [(i, j) for i in range(len(best)) for j in range(i + 1)]
    of_fitted = whitened.join(fitted.select(F.col("first").alias("row")), "row", "left_semi")
    products = of_fitted.agg(*[F.sum(F.col("z")[i] * F.col("z")[j]) for i, j in pairs]).first()
    error = max(abs(p / count - (i == j)) for p, (i, j) in zip(products, pairs, strict=True))

    # The squared length of n * x - S, from three sums that are exact.
    exact = lambda c: c.cast("decimal(38,0)")
    add = lambda total, c: total + c
    squares = F.aggregate("x", F.lit(0).cast("long"), lambda total, c: total + c * c)
    cross = F.aggregate(F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in sums]), lambda c, s: c * s), F.lit(0).cast("long"), add)
    deviation = (exact(squares) * count - exact(cross) * 2) * count + F.lit(sum(s * s for s in sums)).cast("decimal(38,0)")
    shares = F.array(*[F.lit(float(variances[i] / total)) for i in best])
    return (vectors.select("row", "id", deviation.try_cast("long").alias("deviation")).join(whitened, "row")
            .select(F.col("id").alias(id_column), "deviation", F.posexplode("z").alias("place", "whitened"))
            .withColumn("component", F.col("place") + 1).withColumn("n", F.lit(count).cast("long"))
            .withColumn("explained", F.get(shares, F.col("place"))).withColumn("identity_error", F.lit(float(error))).select(*names))
