"""Score every item for every owner when the catalog is too large to broadcast the weight matrix.

Each tile pairs a block of rating histories with the weights for a block of target items. A tile holds all terms of its
scores, so products and zeros never pass through an aggregation, and rated items are dropped without a join.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from corater.operators.dense_scoring import (
    select_top_k_cells,
    build_score_schema,
    sort_keys,
)
from corater.operators.ratings import union_all
from corater.operators.tiles import (
    TileSide,
    count_blocks,
    stream_tiles,
    choose_block_count,
)
from corater.settings import TILE_ROWS
from corater.sources.workspace import materialize

# Rows per block of ratings or weights, as a multiple of TILE_ROWS squared: two million rows by default.
_SQUARES_PER_BLOCK = 32

# Approximate number of scores, and of score terms, that a task holds in memory at a time.
_CELLS_AT_ONCE = 1 << 18


def score_all_items(
    ratings: DataFrame,
    weights: DataFrame,
    every_item: DataFrame,
    by: Sequence[str],
    top_k: int | None = None,
) -> DataFrame:
    """Compute each owner's `score` for unrated items that are in `every_item` or have a weight from a rated item.

    `top_k` limits the results per owner and item block, so the caller must still rank and apply the final limit.
    `ratings` should be cheap to count.
    """
    block_rows = _SQUARES_PER_BLOCK * TILE_ROWS.of(ratings) ** 2
    ratings = ratings.select(*by, "item_id", col("rating").cast("double"))
    # A null `item_a` marks an item as a candidate for every owner.
    catalog_items = every_item.select(col("item_id").alias("item_b")).distinct()
    columns = materialize(
        union_all([weights.select("item_a", "item_b", "weight"), catalog_items]),
        "columns",
    )
    owner_side = TileSide(ratings, by[0], choose_block_count(ratings, block_rows))
    item_side = TileSide(columns, "item_b", count_blocks(columns.count(), block_rows))
    return stream_tiles(
        owner_side,
        item_side,
        partial(_score_tile, by=list(by), top_k=top_k),
        build_score_schema(ratings, by),
    )


class _ItemBlock:
    """A block of target `items` in ascending order, with their weights as a sparse matrix sorted by source item."""

    def __init__(self, columns: pa.Table):
        self.items = np.unique(columns["item_b"])
        self._listed = np.isin(
            self.items, columns["item_b"].filter(columns["item_a"].is_null())
        )
        self._source, target, self._weight = (
            column.to_numpy() for column in columns.drop_null().sort_by("item_a")
        )
        self._column = np.searchsorted(self.items, target)

    def score(
        self, row: np.ndarray, rated_items: np.ndarray, rating: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score matrix and candidate mask. Expects complete rating histories, sorted by `row`."""
        n_items = len(self.items)
        is_candidate = np.tile(self._listed, (row[-1] + 1, 1))
        scores = np.zeros(is_candidate.shape)
        weight_offsets = np.searchsorted(self._source, rated_items)
        n_terms = (
            np.searchsorted(self._source, rated_items, side="right") - weight_offsets
        )
        split_points = np.flatnonzero(np.diff(np.cumsum(n_terms) // _CELLS_AT_ONCE)) + 1
        for chunk in np.split(np.arange(len(row)), split_points):
            counts = n_terms[chunk]
            weight_idx = np.arange(counts.sum()) + np.repeat(
                weight_offsets[chunk] + counts - np.cumsum(counts), counts
            )
            cell_idx = (
                np.repeat(row[chunk] * n_items, counts) + self._column[weight_idx]
            )
            np.add.at(
                scores.ravel(),
                cell_idx,
                self._weight[weight_idx] * np.repeat(rating[chunk], counts),
            )
            is_candidate.ravel()[cell_idx] = True
        column = np.searchsorted(self.items, rated_items).clip(max=n_items - 1)
        is_in_block = self.items[column] == rated_items
        is_candidate[row[is_in_block], column[is_in_block]] = False
        return scores.astype(np.float32), is_candidate


def _score_tile(
    ratings: pa.Table, columns: pa.Table, by: list[str], top_k: int | None
) -> Iterator[pa.RecordBatch]:
    block, ratings = _ItemBlock(columns), ratings.sort_by(
        [(by[0], "ascending"), ("item_id", "ascending")]
    )
    _, owner_offsets, owner_idx = np.unique(
        ratings[by[0]], return_index=True, return_inverse=True
    )
    rated_items = ratings["item_id"].to_numpy()
    rating = ratings["rating"].to_numpy()
    owners = {name: ratings[name].take(owner_offsets).combine_chunks() for name in by}
    batch_size = max(_CELLS_AT_ONCE // len(block.items), 1)
    for start in range(0, len(owner_offsets), batch_size):
        batch_slice = slice(*np.searchsorted(owner_idx, [start, start + batch_size]))
        with np.errstate(over="ignore", invalid="ignore"):
            scores, is_candidate = block.score(
                owner_idx[batch_slice] - start,
                rated_items[batch_slice],
                rating[batch_slice],
            )
        row, column = (
            np.nonzero(is_candidate)
            if top_k is None
            else select_top_k_cells(sort_keys(scores, is_candidate), top_k)[:2]
        )
        score_columns = {
            "item_id": block.items[column].astype(np.int64),
            "score": scores[row, column].astype(np.float64),
        }
        yield pa.record_batch(
            {name: values.take(start + row) for name, values in owners.items()}
            | score_columns
        )
