"""Frequent itemset mining over user rating histories."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, array_remove, col, element_at

from corater.functions.vectors import vectors_to_matrix
from corater.operators.cooccurrence import ITEM_PAIR, cooccurrence
from corater.operators.partitioning import lookup_join
from corater.operators.ratings import (
    USER_ITEM_KEY,
    USER_KEY,
    count_raters_per_item,
    union_all,
)
from corater.operators.tiles import (
    TileSide,
    apply_in_tiles,
    count_blocks,
    choose_block_count,
)
from corater.sources.workspace import materialize

_RATINGS_PER_TILE = 250_000
_SETS_PER_TILE = 100_000
_WORDS_PER_BATCH = 1 << 16


def find_frequent_itemsets(
    ratings: DataFrame, min_users: int, max_size: int
) -> DataFrame:
    """Find all itemsets of size 2 to `max_size` rated by at least `min_users` users.

    Returns `items` in ascending order and their support count, `n_users`. As in Apriori, itemsets grow one item at a
    time and are counted only if all their subsets are frequent. Support is computed by intersecting rater bitmaps
    instead of enumerating each history's subsets, so long histories cost no more than short ones.
    """
    frequent_items = materialize(
        count_raters_per_item(ratings).filter(col("n_raters") >= min_users), "items"
    )
    ratings = materialize(
        lookup_join(ratings, frequent_items, ["item_id"], USER_KEY).select(
            *USER_ITEM_KEY
        ),
        "ratings",
    )
    n_user_blocks = choose_block_count(ratings, _RATINGS_PER_TILE)

    pairs = cooccurrence(ratings).filter("item_a < item_b")
    support_counts = pairs.select(
        array(*ITEM_PAIR).alias("items"), col("cnt").alias("n_users")
    )
    levels = [materialize(support_counts.filter(col("n_users") >= min_users), "sets")]
    for size in range(3, max_size + 1):
        candidates = materialize(
            _generate_candidates(levels[-1].select("items"), size), "candidates"
        )
        support_counts = _count_raters(ratings, n_user_blocks, candidates, size)
        levels.append(
            materialize(support_counts.filter(col("n_users") >= min_users), "sets")
        )
    return union_all(levels)


def _generate_candidates(frequent_subsets: DataFrame, size: int) -> DataFrame:
    """Generate the itemsets of length `size` whose subsets of length `size - 1` are all in `frequent_subsets`."""
    prefixes = frequent_subsets.select(
        "items", F.slice("items", 2, size - 2).alias("middle")
    )
    suffixes = frequent_subsets.select(
        F.slice("items", 1, size - 2).alias("middle"),
        element_at("items", -1).alias("last"),
    )
    candidates = prefixes.join(suffixes, "middle").select(
        array_append("items", col("last")).alias("items")
    )
    for drop_idx in range(1, size - 1):
        subset = array_remove("items", col("items")[drop_idx])
        candidates = candidates.withColumn("subset", subset).join(
            frequent_subsets.toDF("subset"), "subset", "left_semi"
        )
    return candidates.select("items")


def _count_raters(
    ratings: DataFrame, n_user_blocks: int, itemsets: DataFrame, size: int
) -> DataFrame:
    def count_tile_support(tile_ratings: pa.Table, tile_itemsets: pa.Table) -> pa.Table:
        itemset_matrix = vectors_to_matrix(
            tile_itemsets["items"].combine_chunks(), size
        )
        bitmaps, itemset_matrix = _build_rater_bitmaps(tile_ratings, itemset_matrix)
        batch_size = max(_WORDS_PER_BATCH // bitmaps.shape[1], 1)
        n_users = np.zeros(len(itemset_matrix), dtype=np.int64)
        for start in range(0, len(itemset_matrix), batch_size):
            common_raters = np.bitwise_and.reduce(
                bitmaps[itemset_matrix[start : start + batch_size]], axis=1
            )
            n_users[start : start + batch_size] = np.bitwise_count(common_raters).sum(
                axis=1
            )
        return pa.table({"items": tile_itemsets["items"], "n_users": n_users}).filter(
            n_users > 0
        )

    sides = TileSide(ratings, "user_id", n_user_blocks), TileSide(
        itemsets, "items", count_blocks(itemsets.count(), _SETS_PER_TILE)
    )
    partial_counts = apply_in_tiles(
        *sides, count_tile_support, "items array<bigint>, n_users bigint"
    )
    return partial_counts.groupBy("items").agg(F.sum("n_users").alias("n_users"))


def _build_rater_bitmaps(
    tile_ratings: pa.Table, itemset_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitmap of the tile's raters for each item in `itemset_matrix`, and the matrix encoded as bitmap indices."""
    items, bitmap_idx = np.unique(itemset_matrix, return_inverse=True)
    tile_ratings = tile_ratings.filter(np.isin(tile_ratings["item_id"], items))
    users, user_idx = np.unique(tile_ratings["user_id"], return_inverse=True)
    bitmaps = np.zeros((len(items), len(users) // 64 + 1), dtype=np.uint64)
    bit_masks = np.uint64(1) << (user_idx % 64).astype(np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (np.searchsorted(items, tile_ratings["item_id"]), user_idx // 64),
        bit_masks,
    )
    return bitmaps, bitmap_idx
