"""Latent factors from implicit feedback: which items each user rated, ignoring the rating values."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, sqrt, transform

from corater.concurrency import map_concurrently, run_concurrently
from corater.functions.vectors import vectors_to_matrix, vector_sum
from corater.operators.linalg import compute_leading_factors
from corater.operators.partitioning import lookup_join
from corater.operators.ranking import to_descending_sort_keys
from corater.operators.ratings import (
    USER_ITEM_KEY,
    USER_KEY,
    count_raters_per_item,
    union_all,
)
from corater.operators.scoring import rank_items
from corater.operators.similarity import cosine_model
from corater.operators.tiles import (
    TileSide,
    apply_in_tiles,
    count_blocks,
    choose_block_count,
)
from corater.settings import TILE_ROWS
from corater.sources.stored import write_table
from corater.sources.workspace import materialize

_USERS_PER_TILE = 10_000
_USER_BATCH_SIZE = 1024
_SCORE_SCHEMA = pa.schema(
    {"user_id": pa.int64(), "item_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class PreferenceModel:
    """Predicts a user's preference for an item as the dot product of their `factors`."""

    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, rank: int = 32) -> "PreferenceModel":
        """Fit a truncated SVD of the column-normalized user-item matrix, whose Gram matrix holds the cosine similarities.

        Normalization stops popular items from dominating the factors, and is reversed afterwards. A preference then
        estimates the fraction of item a's raters who also rate the candidate, summed over the user's items a.
        """
        items = compute_leading_factors(cosine_model(ratings), rank).join(
            count_raters_per_item(ratings), "item_id"
        )
        items = materialize(items, "item-vectors")
        vector_elements = items.select(explode("vector"))
        histories = lookup_join(
            ratings, items, ["item_id"], USER_KEY, size_of=vector_elements
        ).groupBy("user_id")
        return cls(
            histories.agg(
                vector_sum("vector", rank, "1 / sqrt(n_raters)").alias("factors")
            ),
            items.select(
                "item_id",
                transform("vector", lambda x: x * sqrt("n_raters")).alias("factors"),
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreferenceModel":
        """Load a model written to `path` by `save`."""
        return cls(
            *map_concurrently(
                spark, spark.read.parquet, [f"{path}/users", f"{path}/items"]
            )
        )

    def save(self, path: str) -> None:
        """Save the model as two Parquet tables under `path`."""
        run_concurrently(
            self.users.sparkSession,
            lambda: write_table(self.users, f"{path}/users"),
            lambda: write_table(self.items, f"{path}/items"),
        )

    def recommend(self, seen: DataFrame, top_k: int) -> DataFrame:
        """Return each user's `top_k` highest-scoring items not in `seen`, with `score` and `rnk`.

        Each pair of user and item blocks is scored in one task, which emits only its local top k per user. Scores
        are rounded to 32-bit floats, so items with the same raters tie exactly and are ordered by id.
        """
        # Spark converts a long run of null arrays to Arrow far more slowly than a run of empty ones.
        users = union_all(
            [self.users, seen.select(*USER_ITEM_KEY, array().alias("factors"))]
        )
        n_item_blocks = count_blocks(self.items.count(), 16 * TILE_ROWS.of(seen))
        candidates = apply_in_tiles(
            TileSide(users, "user_id", choose_block_count(self.users, _USERS_PER_TILE)),
            TileSide(self.items, "item_id", n_item_blocks),
            lambda user_rows, item_rows: _get_top_k_in_tile(
                user_rows, item_rows, top_k
            ),
            "user_id bigint, item_id bigint, score double",
        )
        return rank_items(candidates, top_k)


def _get_top_k_in_tile(
    user_rows: pa.Table, item_rows: pa.Table, top_k: int
) -> pa.Table:
    """Return the tile's `top_k` unseen items per user. Each row of `user_rows` holds either factors or one seen item."""
    users = user_rows.filter(user_rows["item_id"].is_null()).sort_by("user_id")
    if not len(users) or not len(item_rows):
        return _SCORE_SCHEMA.empty_table()
    items = item_rows.sort_by("item_id")
    user_ids = users["user_id"].to_numpy()
    item_ids = items["item_id"].to_numpy()
    rank = len(items["factors"][0])
    user_factors, item_factors = (
        vectors_to_matrix(table["factors"].combine_chunks(), rank)
        for table in (users, items)
    )

    seen = user_rows.select(USER_ITEM_KEY).drop_null()
    seen = seen.filter(
        np.isin(seen["user_id"], user_ids) & np.isin(seen["item_id"], item_ids)
    )
    seen_row = np.searchsorted(user_ids, seen["user_id"])
    seen_column = np.searchsorted(item_ids, seen["item_id"])

    k = min(top_k, len(items))
    candidates = []
    for start in range(0, len(users), _USER_BATCH_SIZE):
        scores = (
            user_factors[start : start + _USER_BATCH_SIZE] @ item_factors.T
        ).astype(np.float32)
        in_batch = seen_row // _USER_BATCH_SIZE == start // _USER_BATCH_SIZE
        scores[seen_row[in_batch] - start, seen_column[in_batch]] = -np.inf
        sort_keys = to_descending_sort_keys(scores).astype(np.int64) << 32 | np.arange(
            len(items)
        )
        top_indices = np.partition(sort_keys, k - 1, axis=1)[:, :k].astype(np.int32)
        row, position = np.nonzero(
            np.take_along_axis(scores, top_indices, axis=1) > -np.inf
        )
        column = top_indices[row, position]
        candidates.append(
            pa.table(
                [user_ids[start + row], item_ids[column], scores[row, column]],
                schema=_SCORE_SCHEMA,
            )
        )
    return pa.concat_tables(candidates)
