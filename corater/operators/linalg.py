"""Linear algebra on item-by-item matrices.

Graph and regression jobs first aggregate over users in a single pass over the ratings. The result is the size
of the item model regardless of the number of users. It is processed in memory or as a broadcast if it passes
the size check in `collect_dense_matrix`, and with distributed joins otherwise.

Matrices have the columns `item_a`, `item_b`, `weight`. Vectors have `vector_id`, `item_id`, `value`, reference
only items in the matrix, and are sparse (zeros are omitted).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
)

from corater.functions.vectors import vectors_to_matrix, matrix_to_vectors, vector_sum
from corater.operators.dense import ItemMatrix, collect_dense_matrix
from corater.operators.partitioning import lookup_join
from corater.sources.workspace import materialize

VECTOR_ENTRY_KEY = ["vector_id", "item_id"]

_MAX_GRADIENT_STEPS = 1000
_OVERSAMPLING_DIMS = 8


def multiply(matrix: DataFrame, vectors: DataFrame) -> DataFrame:
    """Multiply each vector by the matrix: the result for item b is the sum of value(a) * weight(a, b)."""
    terms = (
        vectors.select(*VECTOR_ENTRY_KEY, "value")
        .withColumnRenamed("item_id", "item_a")
        .join(matrix, "item_a")
    )
    grouped = terms.groupBy("vector_id", col("item_b").alias("item_id"))
    return grouped.agg(F.sum(col("value") * col("weight")).alias("value"))


def iterate_with_restart(
    matrix: DataFrame, vectors: DataFrame, steps: int
) -> DataFrame:
    """Run `steps` iterations of multiplying the vectors by the matrix and adding their `restart` column."""

    def iterate_dense(
        weights: np.ndarray, values: np.ndarray, restart: np.ndarray
    ) -> np.ndarray:
        for _ in range(steps):
            values = values @ weights + restart
        return values

    matrix, dense = _materialize_matrix(matrix)
    if dense:
        return _map_vectors(dense, vectors, ["value", "restart"], iterate_dense)
    current = vectors = materialize(vectors, "vectors")
    for _ in range(steps):
        terms = multiply(matrix, current).union(
            vectors.select(*VECTOR_ENTRY_KEY, "restart")
        )
        current = materialize(
            terms.groupBy(*VECTOR_ENTRY_KEY).agg(F.sum("value").alias("value")),
            "vectors",
        )
    return current.select(*VECTOR_ENTRY_KEY, "value")


def solve_linear_system(
    matrix: DataFrame, target: DataFrame, tolerance: float
) -> DataFrame:
    """Solve a symmetric positive definite system to within `tolerance` of `target`, returning `item_id`, `value`."""
    target = target.select(lit(0).alias("vector_id"), "item_id", "value")
    matrix, dense = _materialize_matrix(matrix)
    if dense:
        solution = _map_vectors(
            dense,
            target,
            ["value"],
            lambda weights, values: np.linalg.solve(weights, values.T).T,
        )
    else:
        solution = _solve_conjugate_gradient(matrix, target, tolerance)
    return solution.drop("vector_id")


def compute_leading_factors(
    matrix: DataFrame, rank: int, tolerance: float = 1e-6, max_steps: int = 300
) -> DataFrame:
    """Return a `vector` of `rank` factors per `item_id`, whose dot products best approximate a symmetric matrix.

    The factors are the leading eigenvectors, each scaled by the square root of its eigenvalue. The matrix must be
    positive semi-definite, such as a cosine similarity matrix. At any size, each eigenpair's residual is at most
    `tolerance` times the largest eigenvalue. Raises `RuntimeError` if it does not converge within `max_steps`.
    """
    matrix, dense = _materialize_matrix(matrix)
    if dense is None:
        return _run_lobpcg(matrix, rank, tolerance, max_steps)
    eigenvalues, eigenvectors = _compute_leading_eigenpairs(dense.values, rank)
    vectors = matrix_to_vectors(eigenvectors * np.sqrt(eigenvalues))
    return matrix.sparkSession.createDataFrame(
        pa.table({"item_id": dense.items, "vector": vectors})
    )


def _materialize_matrix(matrix: DataFrame) -> tuple[DataFrame, ItemMatrix | None]:
    """Return the materialized matrix and, if it is small enough, a dense in-memory copy."""
    matrix = materialize(matrix.select("item_a", "item_b", "weight"), "matrix")
    return matrix, collect_dense_matrix(
        matrix, matrix.withColumnRenamed("item_a", "item_id")
    )


def _map_vectors(
    matrix: ItemMatrix, vectors: DataFrame, columns: list[str], func: Callable
) -> DataFrame:
    """Transform each batch of vectors with `func`, passing it the broadcast matrix and one dense array per column."""
    broadcast_matrix = vectors.sparkSession.sparkContext.broadcast(
        (matrix.items, matrix.values)
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = broadcast_matrix.value
        for batch in batches:
            item_ids, *fields = batch["entries"].flatten().flatten()
            arrays = np.zeros((len(fields), len(batch), len(items)))
            arrays[
                :,
                batch["entries"].value_parent_indices(),
                np.searchsorted(items, item_ids),
            ] = fields
            values = func(weights, *arrays)
            row, column = np.nonzero(values)
            yield pa.record_batch(
                [batch["vector_id"].take(row), items[column], values[row, column]],
                [*VECTOR_ENTRY_KEY, "value"],
            )

    grouped = vectors.groupBy(col("vector_id").cast("long").alias("vector_id"))
    grouped = grouped.agg(collect_list(struct("item_id", *columns)).alias("entries"))
    return materialize(
        grouped.mapInArrow(
            map_batches, "vector_id bigint, item_id bigint, value double"
        ),
        "vectors",
    )


def _solve_conjugate_gradient(
    matrix: DataFrame, target: DataFrame, tolerance: float
) -> DataFrame:
    """Solve the system using the conjugate gradient method with a Jacobi (diagonal) preconditioner."""
    diagonal = (
        matrix.filter("item_a = item_b")
        .select("item_a", "weight")
        .toDF("item_id", "scale")
    )
    solution, residual, direction, image, scale = map(
        col, ["solution", "residual", "direction", "image", "scale"]
    )
    state = (
        diagonal.join(target, "item_id", "left")
        .fillna(0)
        .withColumnRenamed("value", "residual")
    )
    state = state.withColumns({"solution": lit(0.0), "direction": residual / scale})
    for _ in range(_MAX_GRADIENT_STEPS):
        products = multiply(
            matrix, state.withColumn("value", direction)
        ).withColumnRenamed("value", "image")
        state = materialize(
            state.drop("image").join(products, VECTOR_ENTRY_KEY), "gradients"
        )
        sums = F.sum(residual**2), F.sum(residual**2 / scale), F.sum(direction * image)
        residual_norm_sq, rho, curvature = state.agg(*sums).first()
        if (residual_norm_sq or 0) <= tolerance**2:
            return state.select(*VECTOR_ENTRY_KEY, solution.alias("value"))
        alpha = rho / curvature
        state = state.withColumns(
            {
                "solution": solution + alpha * direction,
                "residual": residual - alpha * image,
            }
        )
        beta = state.agg(F.sum(residual**2 / scale)).first()[0] / rho
        state = state.withColumn("direction", residual / scale + beta * direction)
    raise RuntimeError(
        f"No solution within {tolerance} after {_MAX_GRADIENT_STEPS} steps."
    )


def _run_lobpcg(
    matrix: DataFrame, rank: int, tolerance: float, max_steps: int
) -> DataFrame:
    """Compute the leading factors with Knyazev's LOBPCG eigensolver.

    Each iteration finds Ritz vectors in the span of the current estimates, their last update and their residuals.
    An item's `vector` holds its row of that basis followed by its row of the matrix-basis product. Only their Gram
    matrix, whose dimension is a small multiple of `rank`, is collected to the driver.
    """
    block_size = rank + _OVERSAMPLING_DIMS
    initial_vector = expr(
        f"transform(sequence(1, {block_size}), seed -> xxhash64(seed, item_a) / power(2, 63))"
    )
    basis = (
        matrix.select("item_a")
        .distinct()
        .select(col("item_a").alias("item_id"), initial_vector.alias("vector"))
    )
    n_retained = 0
    for _ in range(max_steps):
        basis = _append_matrix_products(
            matrix, materialize(basis, "basis"), n_retained, block_size
        )
        basis_size = n_retained + block_size
        gram = _compute_gram_matrix(basis, 2 * basis_size)
        ritz_values, ritz_vectors = _compute_ritz_pairs(
            gram[:basis_size, :basis_size], gram[:basis_size, basis_size:], block_size
        )
        residuals = np.vstack([-ritz_vectors * ritz_values, ritz_vectors])
        if (residuals * (gram @ residuals)).sum(axis=0)[:rank].max() <= (
            tolerance * ritz_values[0]
        ) ** 2:
            return _transform_vectors(
                basis,
                np.vstack(
                    [ritz_vectors * np.sqrt(ritz_values), np.zeros_like(ritz_vectors)]
                )[:, :rank],
            )
        directions = ritz_vectors * (np.arange(basis_size) >= block_size)[:, None]
        retained = np.hstack([ritz_vectors, directions])
        zeros = np.zeros((basis_size, 2 * block_size))
        basis = _transform_vectors(
            basis,
            np.hstack(
                [np.vstack([retained, zeros]), residuals, np.vstack([zeros, retained])]
            ),
        )
        n_retained = 2 * block_size
    raise RuntimeError(f"No eigenvectors within {tolerance} after {max_steps} steps.")


def _append_matrix_products(
    matrix: DataFrame, basis: DataFrame, start: int, width: int
) -> DataFrame:
    """Multiply the matrix by the `width` basis columns at offset `start` and append the result to each `vector`."""
    block = basis.select(
        col("item_id").alias("item_a"),
        F.slice("vector", start + 1, width).alias("fresh"),
    )
    terms = lookup_join(
        matrix, block, ["item_a"], ["item_b"], size_of=block.select(explode("fresh"))
    )
    products = terms.groupBy(col("item_b").alias("item_id")).agg(
        vector_sum("fresh", width, "weight").alias("image")
    )
    return materialize(
        basis.join(products, "item_id").selectExpr(
            "item_id", "concat(vector, image) AS vector"
        ),
        "images",
    )


def _compute_ritz_pairs(
    gram: np.ndarray, projected: np.ndarray, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading Ritz values and vectors, in the coordinates of a basis that need not be orthonormal."""
    norms = np.where(gram.diagonal() > 0, gram.diagonal(), np.inf) ** 0.5
    gram_eigenvalues, gram_eigenvectors = _compute_leading_eigenpairs(
        gram / np.outer(norms, norms), len(gram)
    )
    # Drop near-singular directions: they contain only numerical noise, which normalising would amplify.
    orthonormal = (
        gram_eigenvectors
        / norms[:, None]
        / np.where(gram_eigenvalues > 1e-9, gram_eigenvalues, np.inf) ** 0.5
    )
    values, vectors = _compute_leading_eigenpairs(
        orthonormal.T @ projected @ orthonormal, n_pairs
    )
    return values, orthonormal @ vectors


def _compute_leading_eigenpairs(
    symmetric: np.ndarray, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `n_pairs` largest eigenvalues, clipped at zero, and their eigenvectors, zero-padded if needed."""
    values, vectors = np.linalg.eigh(symmetric)
    padding = (0, max(n_pairs - len(values), 0))
    return np.pad(values[::-1][:n_pairs].clip(0), padding), np.pad(
        vectors[:, ::-1][:, :n_pairs], ((0, 0), padding)
    )


def _compute_gram_matrix(df: DataFrame, width: int) -> np.ndarray:
    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            vectors = vectors_to_matrix(batch["vector"], width)
            gram += vectors.T @ vectors
        yield pa.record_batch({"cell": np.flatnonzero(gram), "value": gram[gram != 0]})

    sums = (
        df.mapInArrow(compute_partial_gram, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), width**2).reshape(
        width, width
    )


def _transform_vectors(df: DataFrame, transform_matrix: np.ndarray) -> DataFrame:
    @arrow_udf("array<double>")
    def apply_transform(vectors: pa.Array) -> pa.Array:
        return matrix_to_vectors(
            vectors_to_matrix(vectors, len(transform_matrix)) @ transform_matrix
        )

    return df.withColumn("vector", apply_transform("vector"))
