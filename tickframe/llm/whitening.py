"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Centred rows are indexed into the blocks of an MLlib ``BlockMatrix`` A. The product A^T A is the scatter matrix, whose
size depends only on the dimension and whose eigenvectors are computed on the driver. A second product, of A and the
whitening matrix, projects the rows. Centring is done first to avoid losing precision when the mean is large.

MLlib partitions a product by the shape of its result, which for a tall-and-skinny matrix would put most rows in a
few tasks. Both products are therefore laid out so that each task holds a bounded number of blocks.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tickframe.functions.numbers import quoted
from tickframe.llm.scratch import Scratch, stored
from tickframe.schemas import DOUBLE, LONG, build_schema

# The scatter matrix is collected to the driver, and takes 128 MB at this dimension.
MAX_DIMENSIONS = 4_096
BLOCK_ROWS = 1_024
_TASK_BYTES = 32 << 20
# MLlib collects a product's block indices, so larger matrices are multiplied in panels of about this many blocks.
_PANEL_BLOCKS = 1 << 16


class Whitening(NamedTuple):
    """The ``mean`` of ``n_rows`` vectors and their principal ``components`` as columns, by descending variance."""

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix that centred rows are multiplied by."""
        return self.components / np.sqrt(self.variances)


def whiten(
    rows: DataFrame,
    n_components: int | None = None,
    column: str = "embedding",
    keep: Sequence[str] = ("vec_id",),
) -> tuple[Whitening, DataFrame]:
    """Fit a whitening transform on all valid vectors, and return it with their ``keep`` and ``whitened`` columns.

    A vector is invalid if it is null or empty, has a null, NaN or infinite entry, or differs from the most common
    length (ties go to the shorter). Covariance uses the divisor n. Zero-variance directions can't be scaled and are
    dropped, so there may be fewer than ``n_components``. Each component's largest-magnitude entry is positive; for
    equal variances, the orthonormal basis is arbitrary. Rows with null ids and duplicate rows are all counted, and
    other columns aren't read. If no vectors are valid, the result has no components and no rows.
    """
    n_rows, mean = _count_and_mean(rows, column)
    with Scratch(rows.sparkSession, "centred") as scratch:
        centred = _CentredBlockMatrix(rows, column, keep, mean, n_rows, scratch)
        whitening = _compute_principal_components(
            n_rows, mean, centred.scatter() / max(n_rows, 1), n_components
        )
        return whitening, centred.times(whitening.matrix)


def apply_whitening(
    rows: DataFrame,
    whitening: Whitening,
    column: str = "embedding",
    keep: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Apply a transform fitted by ``whiten`` to new rows, such as queries. Vectors of another length are dropped."""
    with Scratch(rows.sparkSession, "centred") as scratch:
        return _CentredBlockMatrix(
            rows, column, keep, whitening.mean, rows.count(), scratch
        ).times(whitening.matrix)


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity; 0 if empty."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_components + 1, n_components + 1))
        for batch in batches:
            values = np.column_stack(
                [np.ones(len(batch)), _as_matrix(batch["whitened"], n_components)]
            )
            sums += np.einsum("ri,rj->ij", values, values)
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    sums_df = (
        whitened.select("whitened")
        .mapInArrow(sum_moments, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    sums = np.array([total for _, total in sorted(sums_df.collect())])
    if not sums.any():
        return 0.0
    means = sums.reshape(n_components + 1, -1) / sums[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def is_finite_vector(vector: Column) -> Column:
    """Return true if a numeric array has no null, NaN or infinite entries, and false or null otherwise."""
    return ~F.arrays_overlap(vector, F.lit([math.nan, math.inf, -math.inf]))


class _BlockGroup(NamedTuple):
    """A panel of blocks multiplied together, each with a zero-based ``block`` index, ``matrix`` and ``kept`` rows."""

    blocks: DataFrame
    n_blocks: int


class _CentredBlockMatrix:
    """Mean-centred valid vectors, stored in blocks of ``BLOCK_ROWS``. Each partition's last block is zero-padded."""

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        keep: Sequence[str],
        mean: np.ndarray,
        n_rows: int,
        scratch: Scratch,
    ):
        self._spark = rows.sparkSession
        self._width = len(mean)
        valid_df = _filter_valid_vectors(rows, column, keep).where(
            F.size("vector") == self._width
        )
        self._kept_type = valid_df.schema["kept"].dataType
        blocks_df = scratch.keep(
            _build_centred_blocks(
                valid_df.coalesce(self._n_tasks(n_rows / BLOCK_ROWS)), mean
            )
        )

        tasks, counts = (
            np.array(sorted(blocks_df.groupBy("task").count().collect()), np.int64)
            .reshape(-1, 2)
            .T
        )
        panel_ids = (counts.cumsum() - 1) // _PANEL_BLOCKS
        self._panels = []
        for panel_id in np.unique(panel_ids):
            panel_tasks = tasks[panel_ids == panel_id].tolist()
            sizes = counts[panel_ids == panel_id]
            offsets_df = self._spark.createDataFrame(
                pa.table({"task": panel_tasks, "first": sizes.cumsum() - sizes})
            )
            panel_df = blocks_df.where(
                F.col("task").between(panel_tasks[0], panel_tasks[-1])
            ).join(F.broadcast(offsets_df), "task")
            self._panels.append(
                _BlockGroup(
                    panel_df.withColumn("block", F.expr("first + number")),
                    int(sizes.sum()),
                )
            )

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix A^T A. The result is a single block, so work is split on the inner dimension."""
        total = np.zeros((self._width, self._width))
        for panel in self._panels:
            with self._block_matrix(panel, n_columns=1) as matrix:
                product = _to_java_matrix(matrix.transpose()).multiply(
                    _to_java_matrix(matrix), self._n_tasks(panel.n_blocks)
                )
                total += (
                    BlockMatrix(product, self._width, self._width)
                    .toLocalMatrix()
                    .toArray()
                )
                product.blocks().cleanShuffleDependencies(True)
        return total

    def times(self, weights: np.ndarray) -> DataFrame:
        """Multiply each row by ``weights``, returning its passthrough columns and the product as ``whitened``."""
        schema = build_schema(kept=self._kept_type, whitened=ArrayType(DOUBLE))
        result_dfs = [self._spark.createDataFrame([], schema).limit(0)]
        for panel in self._panels:
            if weights.size:
                result_dfs.append(self._projected(panel, weights, schema))
            else:
                empty_vectors_df = panel.blocks.selectExpr(
                    "explode(kept) AS kept",
                    "CAST(array() AS array<double>) AS whitened",
                )
                result_dfs.append(stored(empty_vectors_df, "whitened"))
        return reduce(DataFrame.union, result_dfs).select("kept.*", "whitened")

    def _projected(
        self, panel: _BlockGroup, weights: np.ndarray, schema: StructType
    ) -> DataFrame:
        """Arrange the blocks in a square grid, and multiply it by a block-diagonal matrix of ``weights``."""
        grid_size = math.isqrt(panel.n_blocks - 1) + 1
        n_outputs = weights.shape[1]
        sc = self._spark.sparkContext
        broadcast_weights = sc.broadcast(
            DenseMatrix(*weights.shape, weights.ravel("F"))
        )
        indices_rdd = sc.range(grid_size, numSlices=self._n_tasks(panel.n_blocks))
        diagonal_rdd = indices_rdd.map(lambda i: ((i, i), broadcast_weights.value))
        diagonal = BlockMatrix(
            diagonal_rdd, *weights.shape, grid_size * self._width, grid_size * n_outputs
        )

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                block for batch in batches for block in batch.to_struct_array()
            ):
                passthrough = block["kept"].values
                order = "C" if block["isTransposed"].as_py() else "F"
                values = (
                    block["values"]
                    .values.to_numpy()
                    .reshape((-1, n_outputs), order=order)[: len(passthrough)]
                )
                offsets = np.arange(len(passthrough) + 1, dtype=np.int32) * n_outputs
                yield pa.record_batch(
                    {
                        "kept": passthrough,
                        "whitened": pa.ListArray.from_arrays(offsets, values.ravel()),
                    }
                )

        with self._block_matrix(panel, n_columns=grid_size) as matrix:
            product_df = callMLlibFunc(
                "getMatrixBlocks", _to_java_matrix(matrix.multiply(diagonal))
            ).select(
                F.expr(f"_1._1 * {grid_size}L + _1._2 AS block"),
                F.unwrap_udt("_2").alias("product"),
            )
            joined_df = product_df.join(
                panel.blocks.select("block", "kept").hint("merge"), "block"
            )
            result_df = joined_df.select(
                "kept", "product.values", "product.isTransposed"
            ).mapInArrow(unpack_blocks, schema)
            return stored(result_df, "whitened")

    @contextmanager
    def _block_matrix(
        self, panel: _BlockGroup, n_columns: int
    ) -> Iterator[BlockMatrix]:
        """Yield a cached ``BlockMatrix`` of the panel's blocks, ``n_columns`` blocks wide.

        It is built directly from the DataFrame. With an RDD, PySpark would convert every value to a Python object.
        """
        index = F.expr(f"struct(block DIV {n_columns}, block % {n_columns})")
        block_shape = BLOCK_ROWS, self._width
        shape = (
            math.ceil(panel.n_blocks / n_columns) * BLOCK_ROWS,
            n_columns * self._width,
        )
        java_matrix = callMLlibFunc(
            "createBlockMatrix",
            panel.blocks.select(index, "matrix"),
            *block_shape,
            *shape,
        )
        try:
            yield BlockMatrix(java_matrix, *block_shape).cache()
        finally:
            java_matrix.blocks().unpersist(False)

    def _n_tasks(self, n_blocks: float) -> int:
        n_bytes = n_blocks * BLOCK_ROWS * self._width * 8
        return math.ceil(
            max(
                min(n_blocks, self._spark.sparkContext.defaultParallelism),
                n_bytes / _TASK_BYTES,
                1,
            )
        )


def _to_java_matrix(matrix: BlockMatrix):
    """Return the JVM matrix, since PySpark's wrapper lacks the ``multiply`` that splits the inner dimension."""
    return matrix._java_matrix_wrapper._java_model


def _filter_valid_vectors(
    rows: DataFrame, column: str, keep: Sequence[str] = ()
) -> DataFrame:
    vector = F.col(quoted(column)).cast("array<double>").alias("vector")
    vectors_df = rows.select(vector, F.struct(*map(quoted, keep)).alias("kept"))
    return vectors_df.where(is_finite_vector(F.col("vector")) & (F.size("vector") > 0))


def _count_and_mean(rows: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Return the count and mean of the valid vectors."""
    entries_df = _filter_valid_vectors(rows, column).select(
        F.size("vector").alias("width"), F.posexplode("vector")
    )
    means_df = entries_df.groupBy("width", "pos").agg(
        F.count("*").alias("n"), F.avg("col").alias("mean")
    )
    top_stats = means_df.orderBy(F.desc("n"), "width", "pos").take(MAX_DIMENSIONS)
    if not top_stats:
        return 0, np.empty(0)
    if top_stats[0].width > MAX_DIMENSIONS:
        raise ValueError(
            f"The vectors have {top_stats[0].width} dimensions, more than {MAX_DIMENSIONS}"
        )
    return top_stats[0].n, np.array(
        [row.mean for row in top_stats[: top_stats[0].width]]
    )


def _build_centred_blocks(valid_df: DataFrame, mean: np.ndarray) -> DataFrame:
    """Centre and pack each partition's rows into MLlib dense matrices, indexed by ``number`` within each ``task``."""
    matrix_type = to_arrow_type(MatrixUDT())
    block_rows = BLOCK_ROWS

    def build_block(rows: pa.RecordBatch, block_index: int) -> pa.RecordBatch:
        values = np.zeros((block_rows, len(mean)))
        values[: len(rows)] = _as_matrix(rows["vector"], len(mean)) - mean
        dense = {
            "type": 1,
            "numRows": block_rows,
            "numCols": len(mean),
            "values": values.ravel(),
            "isTransposed": True,
        }
        return pa.record_batch(
            {
                "task": [TaskContext.get().partitionId()],
                "number": [block_index],
                "kept": pa.ListArray.from_arrays([0, len(rows)], rows["kept"]),
                "matrix": pa.array([dense], matrix_type),
            }
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, block_index = None, 0
        for batch in batches:
            pending = batch if pending is None else pa.concat_batches([pending, batch])
            while len(pending) >= block_rows:
                yield build_block(pending[:block_rows], block_index)
                pending = pending[block_rows:]
                block_index = block_index + 1
        if pending:
            yield build_block(pending, block_index)

    passthrough_type = ArrayType(valid_df.schema["kept"].dataType)
    return valid_df.mapInArrow(
        pack_blocks,
        build_schema(task=LONG, number=LONG, kept=passthrough_type, matrix=MatrixUDT()),
    )


def _as_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), n_dims)


def _compute_principal_components(
    n_rows: int, mean: np.ndarray, covariance: np.ndarray, n_components: int | None
) -> Whitening:
    variances, components = np.linalg.eigh(covariance)
    # Variances below the tolerance are rounding error from the eigendecomposition or from subtracting the mean.
    precision = len(mean) * np.finfo(float).eps
    tolerance = max(
        16 * precision * variances.max(initial=0),
        (16 * precision * np.abs(mean).max(initial=0)) ** 2,
    )
    selected = np.flatnonzero(variances > tolerance)[::-1][:n_components]
    signs = [np.sign(max(component, key=abs)) for component in components.T[selected]]
    return Whitening(
        n_rows,
        mean,
        components[:, selected] * signs,
        variances[selected],
        float(np.trace(covariance)),
    )
