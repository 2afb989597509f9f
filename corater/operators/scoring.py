"""Item scoring and ranking from ratings and an item-item model.

A user's score for item b is the sum of weight(a, b) * rating(a) over the items a they rated.
The owner of a ranked list is usually a user, but `by` may name another id, such as a request id,
followed by any non-null pass-through columns. Ratings have one row per owner and item,
and weights have one row per ordered item pair.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, struct, when

from corater.functions.arithmetic import round_to_float32
from corater.operators.dense import ItemMatrix, collect_dense_matrix
from corater.operators.dense_scoring import (
    ScoreBlock,
    select_top_k_cells,
    build_score_schema,
    map_scores,
)
from corater.operators.partitioning import (
    fits_broadcast,
    lookup_join,
    salted_join,
    repartition_with_salting,
)
from corater.operators.ranking import rank_within_groups
from corater.operators.ratings import USER_KEY
from corater.operators.stripes import sum_top_k_stripes
from corater.operators.tiled_scoring import score_all_items
from corater.operators.tiles import chunk_groups
from corater.sources.lists import BatchStep


def partial_products(
    weights: DataFrame, ratings: DataFrame, by: Sequence[str] = USER_KEY
) -> DataFrame:
    """Multiply each rating by its item's outgoing weights, returning `source_item`, `item_id` and `contribution`."""
    ratings = ratings.select(*by, col("item_id").alias("source_item"), "rating")
    weights = weights.select("item_a", "item_b", "weight").toDF(
        "source_item", "item_id", "weight"
    )
    if fits_broadcast(weights):
        # Co-locate each owner's ratings so their products are aggregated map-side before being shuffled.
        terms = repartition_with_salting(ratings, by, ["source_item"]).join(
            broadcast(weights), "source_item"
        )
    else:
        terms = salted_join(ratings, weights, ["source_item"], by)
    return terms.select(
        *by,
        "source_item",
        "item_id",
        (col("weight") * col("rating")).alias("contribution"),
    )


def score_items(contributions: DataFrame, by: Sequence[str] = USER_KEY) -> DataFrame:
    """Sum contributions into one `score` per owner and item."""
    return contributions.groupBy(*by, "item_id").agg(
        F.sum("contribution").alias("score")
    )


def exclude_seen(
    scores: DataFrame, ratings: DataFrame, by: Sequence[str] = USER_KEY
) -> DataFrame:
    """Drop scores for items the owner has already rated, regardless of the rating value."""
    join_key = [*by, "item_id"]
    return scores.join(ratings.select(*join_key), join_key, "left_anti")


def rank_items(
    scores: DataFrame, top_k: int | None = None, by: Sequence[str] = USER_KEY
) -> DataFrame:
    """Add a 1-based `rnk` per owner, ordered by score descending, then item id ascending."""
    return rank_within_groups(scores, by, [desc("score"), "item_id"], top_k)


def rank_unseen(
    ratings: DataFrame,
    weights: DataFrame,
    top_k: int | None = None,
    *,
    by: Sequence[str] = USER_KEY,
    every_item: DataFrame | None = None,
    blocked: DataFrame | None = None,
    depth: str | None = None,
    finish: BatchStep | None = None,
) -> DataFrame:
    """Return each owner's candidates with `score` and `rnk`. Each list's rows are contiguous and in rank order.

    Candidates are unrated items with an incoming weight from a rated item. If `every_item` is given, it must
    include the rated items; all its unrated items are then candidates, scoring 0 without such a weight. `blocked`
    contains `item_id` and a subset of the `by` columns, and excludes those items for the matching owners.
    `depth` names a `by` column that limits the length of each owner's list. `finish` post-processes each
    partition's lists, and its output is returned instead.
    """
    model = (
        collect_dense_matrix(weights, ratings)
        if every_item is None
        else collect_dense_matrix(weights, every_item, complete=True)
    )
    if model is not None:
        return rank_by_matrix(
            ratings, model, top_k, by=by, blocked=blocked, depth=depth, finish=finish
        )
    if every_item is not None:
        scores = score_all_items(
            ratings, weights, every_item, by, top_k if blocked is None else None
        )
    elif top_k is not None and len(by) == 1 and blocked is None:
        scores = _score_unseen_items(
            _compute_top_k_contributions(weights, ratings, by, top_k), ratings, by
        )
    else:
        scores = score_candidates_by_joins(ratings, weights, by)
    if blocked is not None:
        scores = scores.join(blocked, blocked.columns, "left_anti").select(
            *scores.columns
        )
    ranked = rank_items(scores, top_k, by)
    ranked = ranked.filter(col("rnk") <= col(depth)) if depth else ranked
    return finish.on(ranked, "rnk") if finish else ranked


def rank_by_matrix(
    ratings: DataFrame,
    model: ItemMatrix,
    top_k: int | None = None,
    *,
    by: Sequence[str] = USER_KEY,
    blocked: DataFrame | None = None,
    depth: str | None = None,
    finish: BatchStep | None = None,
) -> DataFrame:
    """Rank candidates like `rank_unseen`, broadcasting the dense model of a small catalog."""

    def rank_blocks(blocks: Iterator[ScoreBlock]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            row_idx, col_idx, rank_idx = select_top_k_cells(block.sort_keys(), top_k)
            within_depth = (
                rank_idx < block.owners[depth].to_numpy()[row_idx]
                if depth
                else slice(None)
            )
            yield block.rows(
                row_idx[within_depth],
                col_idx[within_depth],
                rnk=rank_idx[within_depth] + 1,
            )

    postprocess, schema, order = finish or BatchStep(
        iter, build_score_schema(ratings, by, "rnk bigint")
    )
    options = {"blocked": blocked, "long_output": top_k is None, "owner_order": order}
    return map_scores(
        ratings,
        model,
        by,
        lambda blocks: postprocess(rank_blocks(blocks)),
        schema,
        **options,
    )


def candidate_scores(
    ratings: DataFrame,
    weights: DataFrame,
    *,
    keep_rated: bool = False,
    finish: BatchStep | None = None,
) -> DataFrame:
    """Return the same per-user candidates as `rank_unseen`, with their `score` but no rank.

    `keep_rated` also scores a user's rated items that have an incoming weight. See `rank_unseen` for `finish`; if it
    sorts the users, each user's items are in lexicographic id order.
    """
    model = collect_dense_matrix(weights, ratings)
    if model is None:
        scores = score_items(partial_products(weights, ratings)).withColumn(
            "score", round_to_float32(col("score"))
        )
        scores = scores if keep_rated else exclude_seen(scores, ratings)
        return finish.on(scores, col("item_id").cast("string")) if finish else scores
    postprocess, schema, order = finish or BatchStep(
        iter, build_score_schema(ratings, USER_KEY)
    )
    column_order = np.argsort(model.items if order is None else model.items.astype(str))

    def emit_scores(blocks: Iterator[ScoreBlock]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            row_idx, sorted_col_idx = np.nonzero(block.offered[:, column_order])
            yield block.rows(row_idx, column_order[sorted_col_idx])

    options = {"keep_rated": keep_rated, "long_output": True, "owner_order": order}
    return map_scores(
        ratings,
        model,
        USER_KEY,
        lambda blocks: postprocess(emit_scores(blocks)),
        schema,
        **options,
    )


def rank_target_items(ratings: DataFrame, weights: DataFrame) -> DataFrame:
    """Return `n_candidates` and the target item's `rnk` among them for each user and `target` (a column of `ratings`).

    The rank is null if the target is not a candidate. Users with no candidates may be omitted.
    """
    owner_key = ["user_id", "target"]
    model = collect_dense_matrix(weights, ratings)
    if model is None:
        target_rank = F.max(when(col("item_id") == col("target"), col("rnk")))
        ranked = rank_items(
            score_candidates_by_joins(ratings, weights, owner_key), by=owner_key
        )
        return ranked.groupBy(*owner_key).agg(
            count("*").alias("n_candidates"), target_rank.alias("rnk")
        )

    def emit_target_ranks(blocks: Iterator[ScoreBlock]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            sort_keys = block.sort_keys()
            is_target = block.offered & (
                block.model.items == block.owners["target"].to_numpy()[:, None]
            )
            ranks = (
                sort_keys
                <= np.take_along_axis(
                    sort_keys, is_target.argmax(axis=1, keepdims=True), axis=1
                )
            ).sum(axis=1)
            with_counts = block.owners.append_column(
                "n_candidates", pa.array(block.offered.sum(axis=1))
            )
            yield with_counts.append_column(
                "rnk", pa.array(ranks, mask=~is_target.any(axis=1))
            )

    return map_scores(
        ratings,
        model,
        owner_key,
        emit_target_ranks,
        "user_id bigint, target bigint, n_candidates bigint, rnk bigint",
    )


def score_candidates_by_joins(
    ratings: DataFrame, weights: DataFrame, by: Sequence[str] = USER_KEY
) -> DataFrame:
    """Score unrated items with an incoming weight from a rated item. Uses only joins, so the model can be any size."""
    return _score_unseen_items(partial_products(weights, ratings, by), ratings, by)


def join_source_items(
    targets: DataFrame, ratings: DataFrame, weights: DataFrame
) -> DataFrame:
    """Join each user and item in `targets` to every other rated `source_item`, with its `rating` and row of `weights`.

    `weights` should be cheap to count.
    """
    histories = ratings.select("user_id", col("item_id").alias("source_item"), "rating")
    weights = weights.filter("item_a != item_b").withColumnsRenamed(
        {"item_a": "source_item", "item_b": "item_id"}
    )
    pairs = salted_join(histories, targets, USER_KEY, ["source_item"])
    return lookup_join(pairs, weights, ["source_item", "item_id"], USER_KEY)


def _score_unseen_items(
    contributions: DataFrame, ratings: DataFrame, by: Sequence[str]
) -> DataFrame:
    return exclude_seen(score_items(contributions, by), ratings, by).withColumn(
        "score", round_to_float32(col("score"))
    )


def _compute_top_k_contributions(
    weights: DataFrame, ratings: DataFrame, by: Sequence[str], top_k: int
) -> DataFrame:
    """Return contributions that sum to the correct score for every item that could be in an owner's `top_k`."""
    weight_chunks = chunk_groups(weights, ["item_a"], struct("item_b", "weight"))
    weight_chunks = weight_chunks.select(
        "item_a", "entries.item_b", "entries.weight"
    ).toDF("excluded", "items", "weights")
    rated = ratings.select(*by, "item_id", "rating").toDF("owner", "excluded", "rating")
    if fits_broadcast(weights):
        stripes = repartition_with_salting(rated, ["owner"], ["excluded"]).join(
            broadcast(weight_chunks), "excluded", "left"
        )
    else:
        stripes = salted_join(rated, weight_chunks, ["excluded"], ["owner"], "left")
        stripes = repartition_with_salting(
            stripes, ["owner"], ["excluded"], sizes=rated.withColumn("n_rows", lit(1))
        )
    return sum_top_k_stripes(stripes, top_k).toDF(*by, "item_id", "contribution")
