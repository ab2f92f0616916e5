"""Whiten embeddings: uncorrelated components of equal variance, strongest first.

The centred vectors are rows of a distributed block matrix. Its product with its own transpose
is the scatter matrix, as small as one vector squared, whose eigenvectors are found locally;
a second block product projects every row on them.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.store import written
from millrace.llm.vectors import finite_vectors

#: Rows of one matrix block, and blocks that one task multiplies and adds up.
BLOCK_ROWS = 2048
BLOCKS_PER_TASK = 16

#: Components with less than this part of the whole variance are rounding errors.
LEAST_VARIANCE = 1e-12

_EXACT = "decimal(38,0)"


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows of a written table with `index`, gapless from 0, without moving them."""
    place = rows.withColumn("task", F.spark_partition_id()).withColumn("index", F.monotonically_increasing_id())
    kept = written(place.withColumn("index", F.col("index").bitwiseAND(F.lit((1 << 33) - 1))), "numbered-vectors")
    before = F.sum("rows").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each task that wrote, so a single ordered window is small.
    begins = kept.groupBy("task").agg(F.count("*").alias("rows")).select("task", F.coalesce(before, F.lit(0)).alias("begin"))
    return kept.join(F.broadcast(begins), "task").withColumn("index", F.col("begin") + F.col("index")).drop("task", "begin")


def _blocks(rows: DataFrame, column: str, n: int, width: int) -> BlockMatrix:
    indexed = rows.select("index", array_to_vector(column).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), n, width).toBlockMatrix(BLOCK_ROWS, width)


def scatter(rows: BlockMatrix) -> np.ndarray:
    """The transpose of `rows` times `rows`.

    The result is a single block. Its terms are added up in many tasks first, since one task
    would otherwise receive all rows; this option of the JVM's method has no Python name.
    """
    tasks = max(1, -(-rows.numRowBlocks // BLOCKS_PER_TASK))
    other = rows._java_matrix_wrapper._java_model
    product = rows.transpose()._java_matrix_wrapper.call("multiply", other, tasks)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def _deviation(n: int, sums: list[int]) -> Column:
    """Sum over dimensions of (n * x - sum)^2 in whole numbers."""
    totals = F.array(*[F.lit(s).cast(_EXACT) for s in sums])
    far = F.zip_with("x", totals, lambda x, s: (x.cast("decimal(19,0)") * F.lit(n).cast("decimal(18,0)") - s).cast("decimal(19,0)"))
    return F.aggregate(far, F.lit(0).cast(_EXACT), lambda a, d: (a + d * d).cast(_EXACT))


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """Each vector's first whitened components: vec_id, component, n, deviation, whitened, explained, identity_error.

    Entries c count as x = floor(scale * c) + offset. `n` is how many vectors there are and
    `deviation` the exact sum of (n * x - sum of x)^2, null where a long cannot hold it. `whitened`
    is the centred vector along the component over its standard deviation, `explained` the
    component's part of the whole variance, and `identity_error` how far the covariance of the
    whitened values is from the identity.

    Null and empty vectors and those with null or non-finite entries are left out; short ones end
    in zeros, as embeddings. Components without variance are not returned: there are fewer than
    asked for where the vectors span fewer, and no rows for none or equal vectors. Repeated rows
    count each.
    """
    whole = F.transform("v", lambda c: (F.floor(c * scale) + offset).cast("long"))
    rows = written(_numbered(finite_vectors(vectors).select("vec_id", whole.alias("x"))), "whole-vectors")
    width = (rows.select(F.size("x")).first() or [0])[0]
    n, *sums = rows.agg(F.count("*"), *[F.sum(F.get("x", F.lit(i))) for i in range(width)]).first()
    spark, schema = vectors.sparkSession, "component int, explained double"
    result = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    means = F.array(*[F.lit(s / n) for s in sums])
    centred = _blocks(rows.withColumn("centred", F.zip_with("x", means, lambda x, m: x - m)), "centred", n, width) if n else None
    values, axes = np.linalg.eigh(scatter(centred) / n) if n else (np.zeros(0), np.zeros((0, 0)))
    order = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > LEAST_VARIANCE * values.sum()]
    if not order:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")

    onto = (axes[:, order] / np.sqrt(values[order])).astype(float)
    k = len(order)
    local = spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, k, onto.ravel(order="F").tolist()))], 1)
    projected = centred.multiply(BlockMatrix(local, width, k)).toIndexedRowMatrix()
    found = projected.rows.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("index long, w array<double>")
    found = written(found, "whitened-vectors")
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    covariances = found.agg(*[F.covar_pop(F.get("w", F.lit(i)), F.get("w", F.lit(j))) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs))
    explained = F.array(*[F.lit(float(values[i] / values.sum())) for i in order])
    own = rows.select("index", "vec_id", _deviation(n, sums).try_cast("long").alias("deviation"))
    return (
        own.join(found, "index")
        .select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
            F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
        )
        .select(*result)
    )
