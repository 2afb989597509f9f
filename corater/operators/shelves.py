"""Home page shelves: each user's top genres, with the highest-scoring unrated items in each."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, dense_rank, desc

from corater.operators.dense import ItemMatrix, is_in_catalog, collect_dense_matrix
from corater.operators.dense_scoring import (
    ScoreBlock,
    select_top_k_cells,
    compute_group_sort_keys,
    build_score_schema,
    map_scores,
)
from corater.operators.ratings import USER_KEY
from corater.operators.scoring import score_candidates_by_joins, rank_items
from corater.settings import MAX_DENSE_ITEMS


def build_genre_shelves(
    ratings: DataFrame,
    weights: DataFrame,
    genres: DataFrame,
    n_shelves: int,
    top_k: int,
) -> DataFrame:
    """Return each user's `top_k` candidates in each of their top `n_shelves` genres, ranking genres by maximum score.

    `genres` has one row per `item_id` and `genre`. Ties are broken by genre name in byte order.
    """
    model = collect_dense_matrix(weights, ratings)
    genre_columns = _collect_genre_columns(genres, model) if model else None
    if genre_columns:
        shelves = _build_shelves_in_blocks(
            ratings, model, genre_columns, n_shelves, top_k
        )
    else:
        shelves = _build_shelves_by_windows(
            score_candidates_by_joins(ratings, weights).join(genres, "item_id"),
            n_shelves,
            top_k,
        )
    return shelves.select("user_id", "genre", "shelf", "item_id", "score", "rnk")


def _build_shelves_by_windows(
    candidates: DataFrame, n_shelves: int, top_k: int
) -> DataFrame:
    ranked = rank_items(candidates, top_k, ["user_id", "genre"])
    ranked = ranked.withColumn(
        "best", F.max("score").over(Window.partitionBy("user_id", "genre"))
    )
    shelf_rank = dense_rank().over(
        Window.partitionBy("user_id").orderBy(desc("best"), "genre")
    )
    return ranked.withColumn("shelf", shelf_rank.cast("long")).filter(
        col("shelf") <= n_shelves
    )


def _collect_genre_columns(
    genres: DataFrame, model: ItemMatrix
) -> dict[str, np.ndarray] | None:
    """Return each genre's column indices in the model, sorted by genre, or None if there are too many genres to collect."""
    limit = MAX_DENSE_ITEMS.of(genres)
    genre_items = (
        genres.filter(is_in_catalog(model.items))
        .groupBy("genre")
        .agg(collect_set("item_id"))
        .take(limit + 1)
    )
    if len(genre_items) > limit:
        return None
    return {
        genre: np.searchsorted(model.items, items)
        for genre, items in sorted(genre_items)
    }


def _build_shelves_in_blocks(
    ratings: DataFrame,
    model: ItemMatrix,
    genre_columns: dict[str, np.ndarray],
    n_shelves: int,
    top_k: int,
) -> DataFrame:
    def emit_shelves(blocks: Iterator[ScoreBlock]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            sort_keys = block.sort_keys()
            user_idx, genre_idx, shelf_idx = select_top_k_cells(
                compute_group_sort_keys(sort_keys, genre_columns.values()), n_shelves
            )
            for i, (genre, columns) in enumerate(genre_columns.items()):
                genre_entries = np.flatnonzero(genre_idx == i)
                row_idx, col_idx, rank_idx = select_top_k_cells(
                    sort_keys[np.ix_(user_idx[genre_entries], columns)], top_k
                )
                entries = genre_entries[row_idx]
                yield block.rows(
                    user_idx[entries],
                    col_idx,
                    genre=pa.repeat(genre, len(entries)),
                    shelf=shelf_idx[entries] + 1,
                    rnk=rank_idx + 1,
                )

    schema = build_score_schema(
        ratings, USER_KEY, "genre string", "shelf bigint", "rnk bigint"
    )
    return map_scores(ratings, model, USER_KEY, emit_shelves, schema)
