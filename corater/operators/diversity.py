"""Greedy diversity re-ranking that penalizes near-duplicate recommendations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, greatest, lit

from corater.operators.dense import collect_dense_matrix
from corater.operators.dense_scoring import (
    ScoreBlock,
    select_top_k_cells,
    build_score_schema,
    map_scores,
)
from corater.operators.ranking import rank_within_groups
from corater.operators.ratings import USER_ITEM_KEY, USER_KEY, union_all
from corater.operators.scoring import rank_unseen
from corater.sources.workspace import materialize


def diversify(
    ratings: DataFrame, weights: DataFrame, pool_size: int, top_k: int
) -> DataFrame:
    """Greedily select `top_k` items from each user's top `pool_size` candidates with a positive score.

    Each step selects the item with the highest `gain`: score * (1 - max weight from any previously selected item).
    """
    model = collect_dense_matrix(weights, ratings)
    if model is None:
        weights = materialize(weights, "weights")
        return _diversify_by_joins(
            rank_unseen(ratings, weights, pool_size).filter("score > 0"), weights, top_k
        )

    def diversify_partition(blocks: Iterator[ScoreBlock]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            yield from _diversify_block(block, pool_size, top_k)

    return map_scores(
        ratings,
        model,
        USER_KEY,
        diversify_partition,
        build_score_schema(ratings, USER_KEY, "gain double", "rnk bigint"),
    )


def _diversify_block(
    block: ScoreBlock, pool_size: int, top_k: int
) -> Iterator[pa.RecordBatch]:
    positive_block = block._replace(offered=block.offered & (block.scores > 0))
    row, column, pool_rank = select_top_k_cells(positive_block.sort_keys(), pool_size)
    pool = np.full((len(block.owners), pool_size), -1)
    pool[row, pool_rank] = column
    # Sort by item so that argmax breaks ties by lowest item ID.
    pool.sort(axis=1)
    remaining = pool >= 0
    scores = np.take_along_axis(block.scores, pool, axis=1)
    max_similarity = np.zeros(pool.shape)
    for rank in range(1, top_k + 1):
        gains = np.where(remaining, scores * (1 - max_similarity), -np.inf)
        row = np.flatnonzero(remaining.any(axis=1))
        best_idx = gains[row].argmax(axis=1)
        selected = pool[row, best_idx]
        yield block.rows(
            row, selected, gain=gains[row, best_idx], rnk=np.full(len(row), rank)
        )
        remaining[row, best_idx] = False
        max_similarity[row] = np.maximum(
            max_similarity[row], block.model.values[selected[:, None], pool[row]]
        )


def _diversify_by_joins(
    candidates: DataFrame, weights: DataFrame, top_k: int
) -> DataFrame:
    weights = weights.select("item_a", "item_b", "weight").toDF(
        "picked", "item_id", "weight"
    )
    remaining = candidates.withColumn("likeness", lit(0.0))
    selections = []
    for rank in range(1, top_k + 1):
        gains = remaining.select(
            *USER_ITEM_KEY,
            "score",
            "likeness",
            (col("score") * (1 - col("likeness"))).alias("gain")
        )
        ranked = materialize(
            rank_within_groups(
                gains, USER_KEY, [desc("gain"), "item_id"], name="place"
            ),
            "pools",
        )
        selected = ranked.filter("place = 1")
        selections.append(
            selected.select(
                *USER_ITEM_KEY, "score", "gain", lit(rank).cast("long").alias("rnk")
            )
        )
        remaining = (
            ranked.filter("place > 1")
            .join(selected.select(*USER_ITEM_KEY).toDF("user_id", "picked"), "user_id")
            .join(weights, ["picked", "item_id"], "left")
            .withColumn("likeness", greatest("likeness", "weight"))
        )
    return union_all(selections)
