"""Rating prediction from biases and latent factors, fitted by alternating least squares (ALS).

Normal equations are additive, so each task computes partial sums and none has to collect all of an item's raters.
MLlib's ALS would hold a popular item's ratings in a single block, and does not support 64-bit ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    xxhash64,
)

from corater.concurrency import map_concurrently
from corater.functions.arithmetic import clamp
from corater.functions.vectors import (
    dot,
    vectors_to_matrix,
    matrix_to_vectors,
    vector_sum,
)
from corater.learning.regression import fit_biases
from corater.operators.dense import (
    iter_history_blocks,
    pack_histories,
    collect_small_catalog,
)
from corater.operators.partitioning import lookup_join
from corater.operators.ratings import USER_ITEM_KEY, RATING_SCALE, USER_KEY
from corater.sources.stored import write_table
from corater.sources.workspace import materialize

_INIT_SCALE = 0.5


@dataclass(frozen=True)
class RatingModel:
    """Predicts a rating as the global `mean`, plus the user and item `bias`, plus the dot product of their `factors`."""

    mean: float
    rank: int
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = 8,
        sweeps: int = 5,
        bias_penalty: float = 2,
        factor_penalty: float = 10,
    ) -> "RatingModel":
        """Fit the biases exactly, then fit the factors to the residuals."""
        biases = fit_biases(ratings, bias_penalty)
        users = materialize(biases.users.select("user_id", "bias"), "user-biases")
        items = biases.items.select("item_id", "bias")
        joined = lookup_join(
            ratings, items.toDF("item_id", "item_bias"), ["item_id"], USER_KEY
        ).join(users, "user_id")
        error = col("rating") - biases.mean - col("bias") - col("item_bias")
        errors = joined.select(*USER_ITEM_KEY, error.alias("error"))

        initial_vector = array(
            *(_INIT_SCALE * xxhash64("item_id", lit(i)) / 2.0**63 for i in range(rank))
        )
        fit_als = (
            _fit_als_with_joins
            if collect_small_catalog(items) is None
            else _fit_als_in_blocks
        )
        initial_factors = items.select("item_id", initial_vector.alias("factors"))
        user_factors, item_factors = fit_als(
            errors, initial_factors, rank, sweeps, factor_penalty
        )
        return cls(
            biases.mean,
            rank,
            users.join(user_factors, "user_id"),
            items.join(item_factors, "item_id"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Load a model written to `path` by `save`."""
        settings, users, items = map_concurrently(
            spark, spark.read.parquet, _get_table_paths(path)
        )
        return cls(*settings.first(), users, items)

    def save(self, path: str) -> None:
        """Save the model as three Parquet tables under `path`."""
        spark = self.users.sparkSession
        settings = spark.createDataFrame(
            pa.table({"mean": [self.mean], "rank": [self.rank]})
        )
        outputs = zip(
            (settings, self.users, self.items), _get_table_paths(path), strict=True
        )
        map_concurrently(spark, lambda output: write_table(*output), outputs)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `predicted` column, clamped to the rating scale. Terms for unknown users or items default to 0."""
        joined = pairs.join(
            self.users.toDF("user_id", "user_bias", "user_factors"), "user_id", "left"
        )
        items = self.items.toDF("item_id", "item_bias", "item_factors")
        joined = lookup_join(
            joined,
            items,
            ["item_id"],
            USER_KEY,
            "left",
            size_of=items.select(explode("item_factors")),
        )
        terms = (
            col("user_bias"),
            col("item_bias"),
            dot("user_factors", "item_factors", self.rank),
        )
        prediction = self.mean + sum(coalesce(term, lit(0.0)) for term in terms)
        return joined.select(
            *pairs.columns, clamp(prediction, *RATING_SCALE).alias("predicted")
        )


def _get_table_paths(path: str) -> list[str]:
    return [f"{path}/{name}" for name in ("settings", "users", "items")]


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Solve a batch of normal equations, each an augmented matrix with the right-hand side as its last column."""
    regularized_gram = equations[..., :-1] + penalty * np.eye(equations.shape[1])
    return np.linalg.solve(regularized_gram, equations[..., -1:])[..., 0]


def _fit_als_with_joins(
    errors: DataFrame, item_factors: DataFrame, rank: int, sweeps: int, penalty: float
) -> tuple[DataFrame, DataFrame]:
    errors = materialize(errors, "errors")

    @arrow_udf("array<double>")
    def solve_equations(equations: pa.Array) -> pa.Array:
        return matrix_to_vectors(
            _solve_ridge(
                vectors_to_matrix(equations, rank + 1).reshape(-1, rank, rank + 1),
                penalty,
            )
        )

    def update_factors(
        group_key: str, join_key: str, fixed_factors: DataFrame
    ) -> DataFrame:
        terms = lookup_join(
            errors,
            fixed_factors,
            [join_key],
            [group_key],
            size_of=fixed_factors.select(explode("factors")),
        )
        terms = terms.withColumn("extended", array_append("factors", col("error")))
        equations = concat(
            *(vector_sum("extended", rank + 1, f"extended[{i}]") for i in range(rank))
        )
        return materialize(
            terms.groupBy(group_key).agg(solve_equations(equations).alias("factors")),
            "factors",
        )

    for _ in range(sweeps):
        item_factors = update_factors(
            "item_id", "user_id", update_factors("user_id", "item_id", item_factors)
        )
    return update_factors("user_id", "item_id", item_factors), item_factors


def _fit_als_in_blocks(
    errors: DataFrame, first_factors: DataFrame, rank: int, sweeps: int, penalty: float
) -> tuple[DataFrame, DataFrame]:
    """Run ALS with all item factors in memory. Each task fits its users and sums the item equations in one pass."""
    histories = materialize(pack_histories(errors, USER_KEY, col("error")), "histories")
    initial_table = first_factors.toArrow().sort_by("item_id")
    item_ids, item_factors = initial_table["item_id"].to_numpy(), vectors_to_matrix(
        initial_table["factors"].combine_chunks(), rank
    )

    def fit_user_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block in iter_history_blocks(batches, item_ids):
            equations = np.zeros((len(block.owners), rank, rank + 1))
            for rows, columns, values in block.by_length():
                rated_factors = item_factors[columns]
                equations[rows] = rated_factors.mT @ np.dstack([rated_factors, values])
            yield block, _solve_ridge(equations, penalty)

    def sum_item_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        equations = np.zeros((len(item_ids), rank, rank + 1))
        for block, user_factors in fit_user_blocks(batches):
            augmented = np.vstack([user_factors[block.row].T, block.value])
            for i, j in np.ndindex(rank, rank + 1):
                equations[:, i, j] += np.bincount(
                    block.column, augmented[i] * augmented[j], len(item_ids)
                )
        yield pa.record_batch(
            {"cell": np.arange(equations.size), "value": equations.ravel()}
        )

    def compute_user_factors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            block.owners.append_column("factors", matrix_to_vectors(factors))
            for block, factors in fit_user_blocks(batches)
        )

    for _ in range(sweeps):
        sums = (
            histories.mapInArrow(sum_item_equations, "cell bigint, value double")
            .groupBy("cell")
            .sum("value")
        )
        item_factors = _solve_ridge(
            sums.toArrow().sort_by("cell")[1].to_numpy().reshape(-1, rank, rank + 1),
            penalty,
        )
    return (
        histories.mapInArrow(
            compute_user_factors, "user_id bigint, factors array<double>"
        ),
        errors.sparkSession.createDataFrame(
            pa.table({"item_id": item_ids, "factors": matrix_to_vectors(item_factors)})
        ),
    )
