"""Batched scoring of user histories against a broadcast item matrix."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_set

from corater.operators.dense import (
    HistoryBlock,
    ItemMatrix,
    iter_history_blocks,
    is_in_catalog,
    pack_histories,
    pack_sorted_histories,
)
from corater.operators.partitioning import lookup_join, get_parallelism
from corater.operators.ranking import to_descending_sort_keys
from corater.sources.workspace import materialize

# A sort key encodes the score in its upper 32 bits and the column index in its lower 32 bits.
_COLUMN_MASK = 0xFFFFFFFF
_MAX_SORT_KEY = np.iinfo(np.int64).max


class ScoreBlock(NamedTuple):
    """Scores of all items for a block of histories. `offered` is a boolean mask of eligible candidates."""

    model: ItemMatrix
    histories: HistoryBlock
    scores: np.ndarray
    offered: np.ndarray

    @property
    def owners(self) -> pa.RecordBatch:
        """The key columns that identify each history."""
        return self.histories.owners

    def sort_keys(self) -> np.ndarray:
        """Return the sort key of every cell in the block."""
        return sort_keys(self.scores, self.offered)

    def rows(
        self, row: np.ndarray, column: np.ndarray, **extra_columns: np.ndarray
    ) -> pa.RecordBatch:
        """Return the given cells as a record batch of the history key, `item_id`, `score` and `extra_columns`."""
        key_columns = {
            name: self.owners[name].take(row) for name in self.owners.column_names
        }
        scores = self.scores[row, column].astype(np.float64)
        return pa.record_batch(
            {
                **key_columns,
                "item_id": self.model.items[column],
                "score": scores,
                **extra_columns,
            }
        )


def sort_keys(scores: np.ndarray, candidate_mask: np.ndarray) -> np.ndarray:
    """Build integer keys that sort by descending score, then ascending column index, with non-candidates last."""
    keys = to_descending_sort_keys(scores).astype(np.int64) << 32 | np.arange(
        scores.shape[1]
    )
    return np.where(candidate_mask, keys, _MAX_SORT_KEY)


def select_top_k_cells(
    keys: np.ndarray, top_k: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, column index and 0-based rank of each row's top candidates, ordered by row and rank.

    `keys` may be the full sort key matrix or a subset of its columns.
    """
    if top_k is not None and top_k < keys.shape[1]:
        keys = np.partition(keys, max(top_k, 0), axis=1)[:, : max(top_k, 0)]
    keys = np.sort(keys, axis=1)
    row, rank = np.nonzero(keys != _MAX_SORT_KEY)
    return row, keys[row, rank] & _COLUMN_MASK, rank


def compute_group_sort_keys(
    keys: np.ndarray, groups: Iterable[np.ndarray]
) -> np.ndarray:
    """Build sort keys that order column groups by their highest score, then by group index."""
    best_keys = np.stack([keys[:, columns].min(axis=1) for columns in groups], axis=1)
    return np.where(
        best_keys == _MAX_SORT_KEY,
        _MAX_SORT_KEY,
        (best_keys & ~_COLUMN_MASK) | np.arange(best_keys.shape[1]),
    )


def build_score_schema(
    ratings: DataFrame, by: Sequence[str], *extra_fields: str
) -> str:
    """Build the DDL schema for the output of `ScoreBlock.rows`, appending the definitions in `extra_fields`."""
    key_fields = (
        f"{name} {data_type}" for name, data_type in ratings.select(*by).dtypes
    )
    return ", ".join([*key_fields, "item_id bigint", "score double", *extra_fields])


def map_scores(
    ratings: DataFrame,
    model: ItemMatrix,
    by: Sequence[str],
    process_blocks: Callable[[Iterator[ScoreBlock]], Iterator[pa.RecordBatch]],
    schema: str,
    *,
    blocked: DataFrame | None = None,
    keep_rated: bool = False,
    long_output: bool = False,
    owner_order: Column | None = None,
) -> DataFrame:
    """Score every history and apply `process_blocks` to each partition's score blocks.

    The ratings are shuffled once, by history key. Set `long_output` if `process_blocks` produces far more rows than
    the input has. If `owner_order` is given, the same shuffle sorts the histories by it, so the output is ordered
    without being shuffled itself.
    """
    catalog_ratings = ratings.filter(is_in_catalog(model.items))
    if owner_order is None:
        histories = pack_histories(
            catalog_ratings,
            by,
            col("rating"),
            get_parallelism(catalog_ratings) if long_output else None,
        )
    else:
        histories = pack_sorted_histories(
            catalog_ratings,
            by,
            col("rating"),
            owner_order,
            get_parallelism(catalog_ratings),
        )
    if blocked is not None:
        join_keys = [name for name in blocked.columns if name != "item_id"]
        blocked = materialize(blocked.filter(is_in_catalog(model.items)), "blocked")
        blocklists = blocked.groupBy(*join_keys).agg(
            collect_set("item_id").alias("blocked")
        )
        histories = lookup_join(
            histories, blocklists, join_keys, by, "left", size_of=blocked
        )
        histories = histories.select(
            *by, "entries", coalesce("blocked", array()).alias("blocked")
        )
        histories = histories if owner_order is None else histories.orderBy(owner_order)
    broadcast_model = ratings.sparkSession.sparkContext.broadcast(tuple(model))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = ItemMatrix(*broadcast_model.value)
        return process_blocks(
            score_block(matrix, block, keep_rated)
            for block in iter_history_blocks(batches, matrix.items)
        )

    return histories.mapInArrow(score_partition, schema)


def score_block(
    model: ItemMatrix, block: HistoryBlock, keep_rated: bool = False
) -> ScoreBlock:
    """Score a block of histories. Candidates exclude `blocked` items and, unless `keep_rated` is set, rated items."""
    owners = block.owners
    scores = np.zeros((len(owners), len(model.items)), dtype=np.float32)
    candidate_mask = np.zeros(scores.shape, dtype=bool)
    with np.errstate(over="ignore", invalid="ignore"):
        for rows, columns, ratings in block.by_length():
            scores[rows] = (ratings[:, None, :] @ model.values[columns])[:, 0]
            candidate_mask[rows] = model.stored[columns].any(axis=1)
    candidate_mask[block.row, block.column] &= keep_rated
    if "blocked" in owners.column_names:
        blocked = owners["blocked"]
        candidate_mask[
            blocked.value_parent_indices(),
            np.searchsorted(model.items, blocked.flatten()),
        ] = False
        block = block._replace(owners=owners.drop_columns("blocked"))
    return ScoreBlock(model, block, scores, candidate_mask)
