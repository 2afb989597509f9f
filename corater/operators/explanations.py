"""Recommendation explanations: the user's ratings that contribute most to each recommended item."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from corater.operators.dense import collect_dense_matrix
from corater.operators.dense_scoring import (
    ScoreBlock,
    select_top_k_cells,
    build_score_schema,
    map_scores,
)
from corater.operators.ranking import rank_within_groups
from corater.operators.ratings import USER_ITEM_KEY, USER_KEY
from corater.operators.scoring import rank_unseen, join_source_items
from corater.sources.workspace import materialize


def explained_lists(
    ratings: DataFrame, weights: DataFrame, top_k: int, n_reasons: int
) -> DataFrame:
    """Return each user's recommendations with their top `n_reasons` reasons by `contribution`, one row per reason.

    A reason is a rated item (`source_item`) with a positive weight to the recommended item. `reason_rnk` ranks the
    reasons, breaking ties by lowest item ID.
    """
    model = collect_dense_matrix(weights, ratings)
    if model is None:
        return _explain_by_joins(
            ratings, materialize(weights, "weights"), top_k, n_reasons
        )

    def explain_partition(blocks: Iterator[ScoreBlock]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            yield pa.concat_batches(_explain_block(block, top_k, n_reasons))

    schema = build_score_schema(
        ratings,
        USER_KEY,
        "rnk bigint",
        "source_item bigint",
        "contribution double",
        "reason_rnk bigint",
    )
    return map_scores(ratings, model, USER_KEY, explain_partition, schema)


def _explain_by_joins(
    ratings: DataFrame, weights: DataFrame, top_k: int, n_reasons: int
) -> DataFrame:
    recommendations = rank_unseen(ratings, weights, top_k)
    score_terms = join_source_items(
        recommendations, ratings, weights.filter("weight > 0")
    )
    reasons = score_terms.select(
        *recommendations.columns,
        "source_item",
        (col("weight") * col("rating")).alias("contribution")
    )
    return rank_within_groups(
        reasons,
        USER_ITEM_KEY,
        [desc("contribution"), "source_item"],
        n_reasons,
        "reason_rnk",
    )


def _explain_block(
    block: ScoreBlock, top_k: int, n_reasons: int
) -> Iterator[pa.RecordBatch]:
    user_idx, item_idx, rank = select_top_k_cells(block.sort_keys(), top_k)
    for rows, columns, ratings in block.histories.by_length():
        group_rec_idx = np.flatnonzero(np.isin(user_idx, rows))
        history_idx = np.searchsorted(rows, user_idx[group_rec_idx])
        weights = block.model.values[
            columns[history_idx], item_idx[group_rec_idx, None]
        ]
        contributions = weights * ratings[history_idx]
        top_reason_idx = np.argsort(
            np.where(weights > 0, -contributions, np.nan), axis=1, kind="stable"
        )[:, :n_reasons]
        local_idx, reason_rank = np.nonzero(
            np.take_along_axis(weights, top_reason_idx, axis=1) > 0
        )
        rec_idx = group_rec_idx[local_idx]
        reason_idx = top_reason_idx[local_idx, reason_rank]
        yield block.rows(
            user_idx[rec_idx],
            item_idx[rec_idx],
            rnk=rank[rec_idx] + 1,
            source_item=block.model.items[columns[history_idx[local_idx], reason_idx]],
            contribution=contributions[local_idx, reason_idx],
            reason_rnk=reason_rank + 1,
        )
