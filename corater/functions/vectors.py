"""Operations on short, fixed-length vectors stored as `array<double>`."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two columns, unrolled so that it stays in whole-stage codegen."""
    return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)))


def vector_sum(vector: str, length: int, weight_expr: str = "1") -> Column:
    """Aggregate a vector column by element-wise sum, scaling each row by the SQL expression `weight_expr`."""
    return expr(
        f"array({', '.join(f'sum({vector}[{i}] * ({weight_expr}))' for i in range(length))})"
    )


def vectors_to_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Convert an Arrow column of vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(-1, length)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
