"""Item co-occurrence counts over rating histories."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)

from corater.operators.dense import (
    iter_history_blocks,
    pack_histories,
    collect_small_catalog,
)
from corater.operators.partitioning import lookup_join, spread
from corater.operators.ratings import USER_ITEM_KEY, USER_KEY, tagged_union
from corater.operators.tiles import build_group_tiles, explode_tiles
from corater.settings import TILE_ROWS
from corater.sources.workspace import materialize

ITEM_PAIR = ["item_a", "item_b"]


def cooccurrence(
    ratings: DataFrame,
    anchors: DataFrame | None = None,
    *,
    by: Sequence[str] = USER_KEY,
) -> DataFrame:
    """Count the histories containing each item pair, including both orderings and the diagonal.

    Returns `item_a`, `item_b` and `cnt`. A history is a group of rows with the same `by` key and should have one
    row per item. Duplicates multiply the counts, so prefer `repeated_cooccurrence` for such input. If `anchors`
    is given, `item_a` is restricted to its `item_id` values.
    """
    if anchors is not None:
        anchors = anchors.select("item_id").distinct()
        matching_keys = (
            lookup_join(ratings, anchors, ["item_id"], by, "left_semi")
            .select(*by)
            .distinct()
        )
        ratings = materialize(
            ratings.join(matching_keys, list(by), "left_semi"), "anchored"
        )
    return _to_counts(_compute_pair_totals(ratings, by, lit(1), lit(1), anchors))


def cooccurrence_matrix(ratings: DataFrame, items: np.ndarray) -> np.ndarray:
    """Return co-occurrence counts as a square matrix.

    `items` is a catalog from `collect_small_catalog` and must include every rated item.
    """
    pair_totals = _sum_in_matrices(
        pack_histories(ratings, USER_KEY, lit(1)), lit(1), items
    ).toArrow()
    item_a, item_b, total = (column.to_numpy() for column in pair_totals.columns)
    counts = np.zeros((len(items), len(items)))
    counts[np.searchsorted(items, item_a), np.searchsorted(items, item_b)] = total
    return counts


def repeated_cooccurrence(
    entry_counts: DataFrame, by: Sequence[str] = USER_KEY
) -> DataFrame:
    """Compute co-occurrence counts where each row represents `n_lines` occurrences.

    `cnt` is a double because it can overflow a 64-bit integer.
    """
    totals = _compute_pair_totals(
        entry_counts, by, col("n_lines").cast("double"), lit(1), None
    )
    return totals.withColumnRenamed("total", "cnt")


def weighted_cooccurrence(
    ratings: DataFrame, weight: Column, by: Sequence[str] = USER_KEY
) -> DataFrame:
    """Sum the weights of the histories containing each item pair.

    Returns `item_a`, `item_b` and `weight`. The `weight` argument must be an expression over the `by` columns.
    """
    return _compute_pair_totals(ratings, by, lit(1), weight, None).withColumnRenamed(
        "total", "weight"
    )


def cooccurrence_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the nonzero `cnt` deltas for user histories that change from `before` to `after`."""
    signed = tagged_union(
        {-1: before.select(*USER_ITEM_KEY), 1: after.select(*USER_ITEM_KEY)}, "sign"
    )
    return _to_counts(
        _compute_pair_totals(signed, ["user_id", "sign"], lit(1), col("sign"), None)
    ).filter("cnt != 0")


def vector_cooccurrence(vectors: DataFrame) -> DataFrame:
    """Compute co-occurrence counts with one history per user vector row. Duplicate entries multiply the counts."""
    histories = vectors.select(
        monotonically_increasing_id().alias("history"),
        col("prefs.item_id").alias("items"),
    )
    histories = materialize(histories, "histories")
    entries = histories.select("history", explode("items").alias("item_id"))
    items = collect_small_catalog(entries)
    if items is None:
        entry_counts = materialize(
            entries.groupBy("history", "item_id").count(), "entries"
        )
        return _to_counts(
            _sum_in_tiles(entry_counts, ["history"], col("count"), lit(1), None)
        )
    unit_entries = transform(
        "items", lambda item: struct(item.alias("item_id"), lit(1.0).alias("value"))
    )
    return _to_counts(
        _sum_in_matrices(histories.select(unit_entries.alias("entries")), lit(1), items)
    )


def item_pairs(vectors: DataFrame) -> DataFrame:
    """Return `user_id`, `item_a` and `item_b` for all h * h ordered pairs in each user vector of length h.

    Long vectors are split into slices, and each pair of slices forms a tile. This distributes the pairs across
    tasks without sending the full vector to any of them. The models do not use this function; it is for
    statistics that need the individual pairs.
    """
    slice_size = TILE_ROWS.of(vectors)
    histories = vectors.select("user_id", col("prefs.item_id").alias("items")).filter(
        size("items") > 0
    )
    slices = explode(
        expr(
            f"transform(sequence(1, size(items), {slice_size}), start -> slice(items, start, {slice_size}))"
        )
    )
    tiles = (
        histories.withColumn("left", slices).withColumn("right", slices).drop("items")
    )
    left_exploded = spread(tiles).select(
        "user_id", explode("left").alias("item_a"), "right"
    )
    return left_exploded.select("user_id", "item_a", explode("right").alias("item_b"))


def _compute_pair_totals(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    weight: Column,
    anchors: DataFrame | None,
) -> DataFrame:
    """Compute each item pair's `total`: the sum over histories of the history weight times both item values."""
    items = collect_small_catalog(df)
    if items is None:
        return _sum_in_tiles(df, by, value, weight, anchors)
    totals = _sum_in_matrices(pack_histories(df, by, value), weight, items)
    return (
        totals
        if anchors is None
        else totals.join(anchors.toDF("item_a"), "item_a", "left_semi")
    )


def _sum_in_matrices(
    histories: DataFrame, weight: Column, items: np.ndarray
) -> DataFrame:
    """Sum pair totals, pre-aggregating each partition in a dense matrix so that only nonzero cells are shuffled."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(items) ** 2)
        for block in iter_history_blocks(batches, items):
            weights = block.owners["weight"].to_numpy()
            for rows, columns, values in block.by_length():
                flat_idx = columns[:, :, None] * len(items) + columns[:, None, :]
                products = (weights[rows, None] * values)[:, :, None] * values[
                    :, None, :
                ]
                np.add.at(totals, flat_idx.ravel(), products.ravel())
        nonzero_idx = np.flatnonzero(totals)
        a_idx, b_idx = np.divmod(nonzero_idx, len(items))
        yield pa.record_batch(
            {
                "item_a": items[a_idx],
                "item_b": items[b_idx],
                "total": totals[nonzero_idx],
            }
        )

    weighted = histories.select(weight.cast("double").alias("weight"), "entries")
    subtotals = weighted.mapInArrow(
        aggregate_partition, "item_a bigint, item_b bigint, total double"
    )
    return subtotals.groupBy(*ITEM_PAIR).agg(F.sum("total").alias("total"))


def _sum_in_tiles(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    weight: Column,
    anchors: DataFrame | None,
) -> DataFrame:
    if anchors is not None:
        df = lookup_join(
            df, anchors.withColumn("is_anchor", lit(True)), ["item_id"], by, "left"
        )
        weight = when(col("is_anchor"), weight)
    entry = struct("item_id", value.alias("value"), (value * weight).alias("weighted"))
    pairs = explode_tiles(build_group_tiles(df, by, entry)).filter(
        isnotnull("a.weighted")
    )
    grouped_pairs = pairs.groupBy(
        col("a.item_id").alias("item_a"), col("b.item_id").alias("item_b")
    )
    return materialize(
        grouped_pairs.agg(F.sum(col("a.weighted") * col("b.value")).alias("total")),
        "pair-totals",
    )


def _to_counts(totals: DataFrame) -> DataFrame:
    return totals.select(*ITEM_PAIR, col("total").cast("long").alias("cnt"))
