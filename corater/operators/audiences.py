"""Audience selection: the top-scoring users for each item."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from corater.operators.dense import ItemMatrix, collect_dense_matrix
from corater.operators.dense_scoring import ScoreBlock, build_score_schema, map_scores
from corater.operators.ranking import rank_within_groups
from corater.operators.ratings import USER_KEY
from corater.operators.scoring import score_candidates_by_joins
from corater.sources.workspace import materialize


def get_top_users(ratings: DataFrame, weights: DataFrame, top_k: int) -> DataFrame:
    """Return each item's `top_k` users by score. `reach` is the number of users with the item as a candidate."""
    model = collect_dense_matrix(weights, ratings)
    if model is None:
        candidates = score_candidates_by_joins(ratings, weights).withColumn(
            "stands_for", lit(1)
        )
    else:
        candidates = _prune_candidates(ratings, model, top_k)
    candidates = materialize(candidates, "contenders")
    reach = candidates.groupBy("item_id").agg(F.sum("stands_for").alias("reach"))
    ranked = rank_within_groups(
        candidates, ["item_id"], [desc("score"), "user_id"], top_k
    )
    return ranked.join(reach, "item_id").select(
        "item_id", "user_id", "score", "rnk", "reach"
    )


def _prune_candidates(ratings: DataFrame, model: ItemMatrix, top_k: int) -> DataFrame:
    """Keep candidates that reach the `top_k`-th best score their task has seen so far for the item.

    Each block also keeps one candidate per item regardless of score, to carry its candidate count in `stands_for`.
    """

    def prune_blocks(blocks: Iterator[ScoreBlock]) -> Iterator[pa.RecordBatch]:
        top_scores = None
        for block in blocks:
            if top_scores is None:
                top_scores = np.full(
                    (top_k, block.scores.shape[1]), -np.inf, dtype=np.float32
                )
            combined_scores = np.vstack(
                [top_scores, np.where(block.offered, block.scores, -np.inf)]
            )
            top_scores = np.partition(combined_scores, -top_k, axis=0)[-top_k:]
            counts = np.zeros(block.scores.shape, dtype=np.int64)
            np.put_along_axis(
                counts,
                block.offered.argmax(axis=0)[None],
                block.offered.sum(axis=0),
                axis=0,
            )
            meets_threshold = block.offered & ~(block.scores < top_scores[0])
            row, column = np.nonzero(meets_threshold | (counts > 0))
            yield block.rows(row, column, stands_for=counts[row, column])

    return map_scores(
        ratings,
        model,
        USER_KEY,
        prune_blocks,
        build_score_schema(ratings, USER_KEY, "stands_for bigint"),
    )
