"""Dense matrix utilities for catalogs whose item-by-item matrix fits in each task's memory.

The number of users is unbounded, but the catalog size usually is not. When the catalog passes a size check,
Spark partitions the histories and each task runs the matrix arithmetic in NumPy, so item pairs and partial
products are never expanded into rows. Every caller has a join-based fallback for larger catalogs.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from corater.settings import MAX_DENSE_ITEMS

# Approximate limit on entries * items per block, which bounds the size of a task's temporary arrays.
_MAX_BLOCK_CELLS = 1 << 22


class ItemMatrix(NamedTuple):
    """A square matrix indexed by ascending `items`. The `stored` mask distinguishes explicit zeros from missing cells."""

    items: np.ndarray
    values: np.ndarray
    stored: np.ndarray


class HistoryBlock(NamedTuple):
    """A block of histories as a sparse COO matrix sorted by row, with histories as rows and items as columns."""

    owners: pa.RecordBatch
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def by_length(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Group non-empty rows by length and yield their indices with 2D arrays of their columns and values."""
        lengths = np.bincount(self.row, minlength=len(self.owners))
        offsets = np.cumsum(lengths) - lengths
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            entry_idx = offsets[rows, None] + np.arange(length)
            yield rows, self.column[entry_idx], self.value[entry_idx]


def collect_small_catalog(df: DataFrame) -> np.ndarray | None:
    """Collect the sorted distinct item IDs, or return None if there are none or too many for a dense matrix."""
    limit = MAX_DENSE_ITEMS.of(df)
    items = sorted(item for (item,) in df.select("item_id").distinct().take(limit + 1))
    return np.array(items, np.int64) if 0 < len(items) <= limit else None


def build_cosine_matrix(items: np.ndarray, counts: np.ndarray) -> ItemMatrix:
    """Compute single-precision cosine similarities from a co-occurrence matrix with rater counts on its diagonal."""
    rater_counts = np.maximum(counts.diagonal(), 1)
    cosines = (counts / np.sqrt(np.outer(rater_counts, rater_counts))).astype(
        np.float32
    )
    return ItemMatrix(items, cosines.astype(np.float64), counts > 0)


def collect_dense_matrix(
    weights: DataFrame, required_items: DataFrame, complete: bool = False
) -> ItemMatrix | None:
    """Collect (`item_a`, `item_b`, `weight`) rows into a dense matrix, or return None if it is empty or too large.

    `required_items` holds the `item_id` values the matrix is needed for. If these alone exceed the size limit,
    `weights` is never evaluated. With `complete`, each required item gets a full column, with missing cells stored
    as explicit zeros.
    """
    limit = MAX_DENSE_ITEMS.of(weights)
    catalog = collect_small_catalog(required_items)
    if catalog is None:
        return None
    zero_filled_items = catalog if complete else catalog[:0]
    table = weights.select("item_a", "item_b", "weight").limit(limit**2 + 1).toArrow()
    item_a, item_b, weight = (column.to_numpy() for column in table.columns)
    items = np.unique(np.concatenate([item_a, item_b, zero_filled_items]))
    if not 0 < len(items) <= limit or len(table) > limit**2:
        return None
    shape = (len(items), len(items))
    matrix = ItemMatrix(items, np.zeros(shape), np.zeros(shape, dtype=bool))
    cell_idx = np.searchsorted(items, item_a), np.searchsorted(items, item_b)
    np.add.at(matrix.values, cell_idx, weight)
    matrix.stored[cell_idx] = True
    matrix.stored[:, np.searchsorted(items, zero_filled_items)] = True
    return matrix


def is_in_catalog(items: np.ndarray) -> Column:
    """Return a predicate that checks whether `item_id` is in the small catalog `items`."""
    return expr(f"item_id IN ({', '.join(f'{item}L' for item in items)})")


def pack_histories(
    df: DataFrame, by: Sequence[str], value: Column, n_partitions: int | None = None
) -> DataFrame:
    """Collect each `by` group into an `entries` array, whose size is bounded by the caller's catalog size check.

    Rows are repartitioned before aggregation because partial lists would not reduce the shuffle size. Only the first
    `by` column is used as the partition key, so the shuffle can be skipped after a join on that column.
    """
    partitioned = (
        df.repartition(n_partitions, by[0]) if n_partitions else df.repartition(by[0])
    )
    return partitioned.groupBy(*by).agg(_entries(value))


def pack_sorted_histories(
    df: DataFrame, by: Sequence[str], value: Column, sort_key: Column, n_partitions: int
) -> DataFrame:
    """Pack histories like `pack_histories`, globally sorted by ascending `sort_key` in a single shuffle.

    Range partitioning scans `df` a second time to find the boundaries, so it should be materialized.
    """
    partitioned = df.withColumn("owner_key", sort_key).repartitionByRange(
        n_partitions, "owner_key"
    )
    return (
        partitioned.groupBy("owner_key", *by)
        .agg(_entries(value))
        .sortWithinPartitions("owner_key")
        .drop("owner_key")
    )


def iter_history_blocks(
    batches: Iterable[pa.RecordBatch], items: np.ndarray
) -> Iterator[HistoryBlock]:
    """Split packed histories into bounded-size blocks indexed by `items`, summing duplicate entries in each history."""
    for batch in batches:
        lengths = batch["entries"].value_lengths().to_numpy()
        block_ids = (np.cumsum(lengths) - lengths) * len(items) // _MAX_BLOCK_CELLS
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)]
        ):
            histories = batch.slice(start, stop - start)
            item_ids, values = (
                field.to_numpy() for field in histories["entries"].flatten().flatten()
            )
            row = np.repeat(np.arange(len(histories)), lengths[start:stop])
            flat_idx, inverse_idx = np.unique(
                row * len(items) + np.searchsorted(items, item_ids), return_inverse=True
            )
            yield HistoryBlock(
                histories.drop_columns("entries"),
                *np.divmod(flat_idx, len(items)),
                np.bincount(inverse_idx, values),
            )


def _entries(value: Column) -> Column:
    return collect_list(struct("item_id", value.cast("double").alias("value"))).alias(
        "entries"
    )
