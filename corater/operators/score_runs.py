"""Ranking of stored scores that are packed into runs, so Spark shuffles one row per user instead of one per score."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from corater.operators.partitioning import get_parallelism, spread
from corater.operators.ranking import to_descending_sort_keys
from corater.sources.layouts import RECOMMENDATIONS
from corater.sources.lists import (
    CELL_DTYPE,
    Batches,
    BatchStep,
    UserRange,
    rebatch_by_user,
)
from corater.sources.workspace import materialize


def rank_runs(
    runs: DataFrame | Sequence[UserRange],
    ratings: DataFrame,
    *,
    finish: BatchStep | None = None
) -> DataFrame:
    """Rank the output of `read_score_runs`, equivalent to `exclude_seen` then `rank_items`. See `rank_unseen` for `finish`.

    A user may have any number of runs, but only one score and one rating per item, so task memory is bounded by the
    catalog size. A single shuffle co-locates scores and ratings and, if `finish` specifies an order, sorts the users.
    With the output of `read_score_ranges` instead, only the ratings are shuffled, and users stay in lexicographic id order.
    """
    postprocess, schema, order = finish or BatchStep(
        iter, "user_id bigint, item_id bigint, score double, rnk bigint"
    )
    rated = ratings.select(
        "user_id", lit(b"").alias("cells"), col("item_id").alias("rated")
    )
    if isinstance(runs, Sequence):
        partitioned = _gather_sections(runs, rated)
    elif order is None:
        partitioned = spread(
            rated.unionByName(runs, allowMissingColumns=True), "user_id"
        ).sortWithinPartitions("user_id")
    else:
        # Range partitioning scans the runs an extra time to sample boundaries; materialize to avoid re-parsing the text.
        combined = rated.unionByName(
            materialize(runs, "runs"), allowMissingColumns=True
        )
        partitioned = combined.repartitionByRange(
            get_parallelism(combined), order
        ).sortWithinPartitions(order)

    def rank_partition(batches: Batches) -> Batches:
        return postprocess(
            filter(
                len,
                map(
                    _rank_batch,
                    rebatch_by_user(batches, lambda rows: _count_cells(rows) + 1),
                ),
            )
        )

    return partitioned.mapInArrow(rank_partition, schema)


def _gather_sections(user_ranges: Sequence[UserRange], rated: DataFrame) -> DataFrame:
    """Build one partition per user range, containing its runs and the matching range of the sorted ratings."""
    key_expr = RECOMMENDATIONS.key_text()
    key_col = col("key")
    sorted_ratings = materialize(
        rated.withColumn("key", key_expr).orderBy("key"), "rated"
    )

    def build_partition(user_range: UserRange) -> DataFrame:
        range_ratings = sorted_ratings.filter(key_col >= user_range.start)
        range_ratings = (
            range_ratings
            if user_range.stop is None
            else range_ratings.filter(key_col < user_range.stop)
        )
        return (
            range_ratings.drop("key")
            .unionByName(user_range.runs, allowMissingColumns=True)
            .coalesce(1)
        )

    # Spark would run a union of single-partition inputs as one task, so add an empty input with different partitioning.
    empty_df = rated.sparkSession.range(0).select(
        *(lit(None).cast(dtype).alias(name) for name, dtype in rated.dtypes)
    )
    return _union_balanced(
        [*map(build_partition, user_ranges), empty_df]
    ).sortWithinPartitions(key_expr)


def _union_balanced(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames as a balanced tree to avoid quadratic query planning time."""
    mid = len(dfs) // 2
    return (
        _union_balanced(dfs[:mid]).union(_union_balanced(dfs[mid:])) if mid else dfs[0]
    )


def _count_cells(rows: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(rows["cells"]).to_numpy() // CELL_DTYPE.itemsize


def _rank_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Rank unseen items for a batch of complete users, preserving user order. An owner is the index of a user's first row."""
    users = rows["user_id"].to_numpy()
    is_rating = rows["rated"].is_valid().to_numpy(zero_copy_only=False)
    row_owners = _find_run_starts(users)
    cells = np.frombuffer(b"".join(rows["cells"].to_pylist()), CELL_DTYPE)
    cell_owners = np.repeat(row_owners, _count_cells(rows))
    items, item_idx = np.unique(
        np.append(cells["item_id"], rows["rated"].drop_null()), return_inverse=True
    )
    scored_keys, rated_keys = np.split(
        np.append(cell_owners, row_owners[is_rating]) * len(items) + item_idx,
        [len(cells)],
    )
    order = np.lexsort(
        (scored_keys, to_descending_sort_keys(cells["score"]), cell_owners)
    )
    order = order[~np.isin(scored_keys, rated_keys)[order]]
    return pa.record_batch(
        {
            "user_id": users[cell_owners[order]],
            "item_id": cells["item_id"][order],
            "score": cells["score"][order].astype(float),
            "rnk": np.arange(len(order)) - _find_run_starts(cell_owners[order]) + 1,
        }
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    return np.maximum.accumulate(
        np.where(values != np.roll(values, 1), np.arange(len(values)), 0)
    )
