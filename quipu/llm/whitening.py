"""Whitening of vectors as products of distributed block matrices.

Whitened vectors have no mean, unit variance along each component and no
correlation.  The rows lie in a ``BlockMatrix`` of tall blocks.  Its transpose
times itself is the scatter; the eigenvectors of that small matrix, each divided
by the root of its variance, whiten the rows in a second product.

Both products spread over the cluster.  The scatter is one small block, so the
products of row blocks are summed in groups first.  For the projection the row
blocks stand in a square grid and the whitening matrix repeats on the diagonal of
the right factor, because Spark divides a product by the rows and columns of its
blocks: a single column of blocks would end up in few tasks.

Vectors are whole numbers, so sums, means and deviations are exact.  Defined
results: rows whose vector is null, empty or holds a null are left out, as are
vectors of another length than most (of equally frequent lengths the longest
counts).  Components without variance are left out.  No vectors, no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quipu.session import scratch_path

BLOCK_ROWS = 1024
# Variances below this part of the largest one are rounding errors.
LEAST_VARIANCE = 1e-12


@dataclass
class Whitening:
    """Means and components of some vectors."""

    n: int
    sums: list[int]
    components: np.ndarray  # one unit vector in each column, by falling variance
    variances: np.ndarray
    explained: np.ndarray   # each variance as a part of all variance


def to_grid(vector: Column | str, step: float) -> Column:
    """Vectors of fractions as whole numbers of steps; null if an entry is null or no finite number."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") / step)))


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number and exact sums of the vectors that have the most frequent length."""
    entries = vectors.select(F.size("x").alias("size"), F.posexplode("x").alias("at", "entry"))
    by_size = (entries.groupBy("size", "at").agg(F.count(F.lit(1)).alias("n"), F.sum("entry").alias("total"))
               .groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("at", "total"))).alias("sums")))
    first = by_size.orderBy(F.desc("n"), F.desc("size")).first()
    return (first["n"], [s["total"] for s in first["sums"]]) if first else (0, [])


def _store_blocks(vectors: DataFrame, path: str, key: str) -> DataFrame:
    """Rows packed into numbered blocks, written once: their keys and their vectors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nth, held, size = 0, [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, BLOCK_ROWS - size)
                batch = batch.slice(part.num_rows)
                held.append(part)
                size += part.num_rows
                if size == BLOCK_ROWS:
                    yield block(nth, held)
                    nth, held, size = nth + 1, [], 0
        if held:
            yield block(nth, held)

    def block(nth: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        keys, x = (rows[c].combine_chunks() for c in (key, "x"))
        return pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([nth], pa.int64()),
             pa.ListArray.from_arrays([0, len(keys)], keys), pa.array([np.asarray(x.flatten(), "<i8").tobytes()])],
            names=["task", "nth", "keys", "x"])

    kind = vectors.schema[key].dataType.simpleString()
    vectors.select(key, "x").mapInArrow(pack, f"task long, nth long, keys array<{kind}>, x binary").write.parquet(path)
    stored = vectors.sparkSession.read.parquet(path)
    tasks = stored.agg(F.max("task")).first()[0] + 1
    return stored.select((F.col("nth") * tasks + F.col("task")).alias("block"), "keys", "x")


def _centred(packed: bytes, n: int, sums: np.ndarray) -> np.ndarray:
    """The rows of a block less the mean; exact until the division."""
    return (np.frombuffer(packed, "<i8").reshape(-1, len(sums)) * n - sums) / n


def _matrix(blocks: RDD, last: int, columns: int, wide: int = 1) -> BlockMatrix:
    """Arrays with numbers up to ``last`` as a block matrix, ``wide`` blocks in each of its rows.

    Numbers may be missing and blocks may be short: each only ever meets itself
    or the small block of the other factor.
    """
    def place(block: tuple[int, np.ndarray]):
        number, rows = block
        return (number // wide, number % wide), DenseMatrix(len(rows), columns, rows.ravel("F"))

    return BlockMatrix(blocks.map(place), BLOCK_ROWS, columns, (last // wide + 1) * BLOCK_ROWS, wide * columns)


def _scatter(matrix: BlockMatrix, groups: int) -> np.ndarray:
    """The transpose of a tall matrix times the matrix, summed in some groups of blocks first.

    Only the Java method takes the number of groups; without it one task
    would multiply all blocks.
    """
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _components(scatter: np.ndarray, n: int, sums: list[int], most: int) -> Whitening:
    variances, vectors = np.linalg.eigh(scatter / n)
    order = np.argsort(-variances, kind="stable")
    total = variances.sum()
    order = order[variances[order] > LEAST_VARIANCE * max(variances.max(), 0)][:most]
    return Whitening(n, sums, vectors[:, order], variances[order], variances[order] / total)


def _covariance_error(whitened: DataFrame, n: int, width: int) -> float:
    """Largest distance of the whitened rows' covariance from the identity, measured on all rows."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for packed in batch.column(0):
                rows = np.frombuffer(packed.as_py(), "<f8").reshape(-1, width)
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width), pa.int32()), pa.array(total.ravel())],
                                         names=["at", "value"])

    sums = (whitened.select("whitened").mapInArrow(products, "at int, value double")
            .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect())
    covariance = np.array([s["value"] for s in sums]).reshape(width, width) / n
    return float(np.abs(covariance - np.eye(width)).max())


def whiten(vectors: DataFrame, key: str, vector: str, most: int = 32) -> DataFrame:
    """Whitened vectors of whole numbers, one row for each of at most ``most`` components.

    Columns: the key; ``component`` from 1, by falling variance; ``n``, the number
    of vectors; ``deviation``, the exact sum of (n * entry - sum of the
    dimension) squared; ``whitened``; ``explained``, the component's part of all
    variance; and ``identity_error``, how far the covariance of all whitened rows
    is from the identity at most.  Rows with equal keys stay apart.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[key].dataType.simpleString()
    ddl = (f"`{key}` {kind}, component int, n long, deviation decimal(38,0), whitened double, "
           "explained double, identity_error double")
    rows = vectors.select(F.col(key), F.col(vector).alias("x")).filter(
        F.forall("x", lambda c: c.isNotNull()) & (F.size("x") > 0))
    n, sums = _sums(rows)
    if not n:
        return spark.createDataFrame([], ddl)
    width, totals = len(sums), np.array(sums, np.int64)
    stored = _store_blocks(rows.filter(F.size("x") == width), scratch_path(spark, "vector-blocks"), key)
    blocks = stored.select("block", "x").rdd.map(lambda b: (b["block"], _centred(b["x"], n, totals)))
    last = stored.agg(F.max("block")).first()[0]
    groups = max(blocks.getNumPartitions(), spark.sparkContext.defaultParallelism)
    model = _components(_scatter(_matrix(blocks, last, width), groups), n, sums, most)
    kept = len(model.variances)
    if not kept:
        return spark.createDataFrame([], ddl)

    wide = math.isqrt(last) + 1
    basis = model.components / np.sqrt(model.variances)
    diagonal = spark.sparkContext.range(wide).map(
        lambda i: ((i, i), DenseMatrix(width, kept, basis.ravel("F"))))
    projected = _matrix(blocks, last, width, wide).multiply(BlockMatrix(diagonal, width, kept)).blocks
    path = scratch_path(spark, "whitened-blocks")
    spark.createDataFrame(projected.map(lambda b: (b[0][0] * wide + b[0][1], bytearray(b[1].toArray().tobytes()))),
                          "block long, whitened binary").join(stored, "block").write.parquet(path)
    whitened = spark.read.parquet(path)
    error = _covariance_error(whitened, n, kept)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, keys, x in zip(batch["whitened"], batch["keys"], batch["x"]):
                keys = keys.values
                values = np.frombuffer(packed.as_py(), "<f8").reshape(-1, kept)[:len(keys)]
                away = np.frombuffer(x.as_py(), "<i8").reshape(-1, width) * n - totals
                exact = [sum(d * d for d in row) for row in away.tolist()]
                row = np.repeat(np.arange(len(keys)), kept)
                many = len(row)
                yield pa.RecordBatch.from_arrays([
                    keys.take(pa.array(row)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(keys))),
                    pa.array(np.full(many, n)), pa.array(exact, pa.decimal128(38, 0)).take(pa.array(row)),
                    pa.array(values.ravel()), pa.array(np.tile(model.explained, len(keys))),
                    pa.array(np.full(many, error))],
                    names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whitened.select("whitened", "keys", "x").mapInArrow(unpack, ddl)
