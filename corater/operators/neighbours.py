"""Item nearest neighbours by cosine similarity."""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)

from corater.functions.arithmetic import cosine, hash_bucket
from corater.functions.vectors import vectors_to_matrix
from corater.operators.cooccurrence import ITEM_PAIR
from corater.operators.dense import collect_small_catalog
from corater.operators.partitioning import lookup_join, get_parallelism, salted_join
from corater.operators.ranking import number_rows, rank_within_groups
from corater.operators.ratings import USER_KEY, count_items_per_user
from corater.operators.similarity import cosine_model
from corater.operators.stripes import is_in_top_k
from corater.operators.tiles import (
    TileSide,
    apply_in_tiles,
    count_blocks,
    build_group_tiles,
)
from corater.settings import TILE_ROWS
from corater.sources.workspace import materialize

# A history is "giant" if it is longer than this many tiles and its pair count is at least this fraction of the total
# for shorter histories. One bit per item is then cheaper than generating its pairs. The longest get bits first.
_GIANT_HISTORY_TILES = 4
_GIANT_HISTORY_SHARE = 1 / 1024
_MAX_GIANT_BITS = 4096

# Work on more pairs than this, such as those of a very popular item, is split across tasks.
_BLOCK_TERMS = 1 << 22

# Approximate bytes of history data sorted per task, and approximate number of pairs counted per batch.
_TASK_BYTES = 1 << 28
_TERMS_PER_BATCH = 1 << 19

# Below this many raters, one additional rater always changes a cosine by more than its rounding error.
_RESOLVED_RATERS = 1 << 21


class _PopularityIndex(NamedTuple):
    """The last item number for each distinct rater count, with items numbered by ascending `n_raters`."""

    last_numbers: np.ndarray
    n_raters: np.ndarray

    def of(self, item_numbers: np.ndarray) -> np.ndarray:
        """Return the rater count for each item number."""
        return self.n_raters[np.searchsorted(self.last_numbers, item_numbers)]


def select_top_neighbours(weights: DataFrame, top_k: int) -> DataFrame:
    """Keep each `item_a`'s `top_k` other items by positive weight, ranked in `rnk`, breaking ties by lowest id."""
    candidates = weights.filter((col("item_a") != col("item_b")) & (col("weight") > 0))
    return rank_within_groups(candidates, ["item_a"], [desc("weight"), "item_b"], top_k)


def nearest_items(
    ratings: DataFrame, top_k: int, by: Sequence[str] = USER_KEY
) -> DataFrame:
    """Return the exact result of `select_top_neighbours` on the cosine model, with each pair's `cnt`.

    For a large catalog, the full model is never built. Tasks count pairs and keep only each item's top candidates.
    Giant histories, such as a wholesaler's, are not expanded into pairs: each item has a bitmask of the giant
    histories that contain it, and the number of bits two items share is added to their co-occurrence count.
    """
    if collect_small_catalog(ratings) is not None:
        return select_top_neighbours(cosine_model(ratings, by), top_k)

    sizes = materialize(count_items_per_user(ratings, by), "sizes")
    tile_rows = TILE_ROWS.of(ratings)
    giant_table, n_terms = _find_giant_histories(
        sizes, by, _GIANT_HISTORY_TILES * tile_rows
    )
    words = [f"giants_{word}" for word in range(math.ceil(len(giant_table) / 64))]
    giant_histories = broadcast(ratings.sparkSession.createDataFrame(giant_table))

    tagged = ratings.select(*by, "item_id").join(giant_histories, list(by), "left")
    masks = (
        expr(f"bit_or(if(giant DIV 64 = {n}, 1L << giant, 0)) AS {word}")
        for n, word in enumerate(words)
    )
    items = tagged.groupBy("item_id").agg(count("*").alias("n_raters"), *masks)
    # Count pairs by item number, which is more compact than the id and also determines the rater count.
    items = number_rows(items, ["n_raters", "item_id"], "number")
    regular_ratings = lookup_join(
        tagged.filter("giant IS NULL"),
        items,
        ["item_id"],
        by,
        size_of=_explode_mask_words(items, words),
    )
    long_histories = sizes.filter(col("n_items") > tile_rows).join(
        giant_histories, list(by), "left_anti"
    )
    long_histories = long_histories.select(
        *by, ceil(col("n_items") / tile_rows).alias("blocks")
    )
    tiles = build_group_tiles(
        regular_ratings, by, struct("number", "n_raters", *words), long_histories
    )
    partial_counts = _count_top_k_candidates(
        tiles, by, n_terms, top_k, _build_popularity_index(items), words
    )
    if words:
        partial_counts = partial_counts.union(
            _find_giant_only_pairs(
                items.withColumn("item_id", col("number")), top_k, words
            )
        )

    item_lookup = items.select("number", struct("item_id", "n_raters", *words))
    counts = partial_counts.groupBy(*ITEM_PAIR).agg(F.sum("cnt").alias("cnt"))
    counts = counts.join(item_lookup.toDF("item_b", "b"), "item_b").join(
        item_lookup.toDF("item_a", "a"), "item_a"
    )
    total_count = expr(
        " + ".join(["cnt", *(f"bit_count(a.{word} & b.{word})" for word in words)])
    )
    weights = counts.select(
        "a.item_id",
        "b.item_id",
        total_count,
        cosine(total_count, col("a.n_raters"), col("b.n_raters")),
    )
    return select_top_neighbours(weights.toDF(*ITEM_PAIR, "cnt", "weight"), top_k)


def _build_popularity_index(items: DataFrame) -> _PopularityIndex:
    """Collect the popularity index. It is small: n ratings yield fewer than sqrt(2n) distinct rater counts."""
    counts = (
        items.groupBy("n_raters")
        .agg(F.max("number").alias("last"))
        .toArrow()
        .sort_by("n_raters")
    )
    return _PopularityIndex(counts["last"].to_numpy(), counts["n_raters"].to_numpy())


def _explode_mask_words(items: DataFrame, words: list[str]) -> DataFrame:
    return items.select(explode(array("n_raters", *words))) if words else items


def _find_giant_histories(
    sizes: DataFrame, by: Sequence[str], min_items: int
) -> tuple[pa.Table, float]:
    """Return the giant histories, with their bit index in `giant`, and the total pair count of all other histories."""
    n_pairs = F.pow("n_items", 2)
    is_long = col("n_items") > min_items
    total_pairs, short_history_pairs = (
        total or 0
        for total in sizes.agg(F.sum(n_pairs), F.sum(when(~is_long, n_pairs))).first()
    )
    giant_histories = sizes.filter(
        is_long & (n_pairs >= _GIANT_HISTORY_SHARE * short_history_pairs)
    ).orderBy(desc("n_items"), *by)
    giant_histories = giant_histories.limit(_MAX_GIANT_BITS).toArrow()
    indexed = giant_histories.select(by).append_column(
        "giant", pa.array(range(len(giant_histories)), pa.int32())
    )
    return indexed, total_pairs - sum(
        size**2 for size in giant_histories["n_items"].to_pylist()
    )


def _count_top_k_candidates(
    tiles: DataFrame,
    by: Sequence[str],
    n_terms: float,
    top_k: int,
    popularity: _PopularityIndex,
    words: list[str],
) -> DataFrame:
    """Return partial `cnt` values from non-giant histories for item-number pairs that may be in an item's `top_k`.

    Each item on a tile's left is the `owner` of a stripe with the `others` on its right. Spark sorts the stripes by
    owner, so a task holds only a few at a time. An item with too many raters for one task is salted by history.
    """
    fits_int32 = popularity.last_numbers.max(initial=0) <= np.iinfo(np.int32).max
    n_tasks = get_parallelism(tiles)
    most_raters = _BLOCK_TERMS // TILE_ROWS.of(tiles)
    n_tasks *= count_blocks(
        n_terms * ((4 if fits_int32 else 8) + 8 * len(words)), n_tasks * _TASK_BYTES
    )
    others = (
        col("right.number")
        .cast("array<int>" if fits_int32 else "array<bigint>")
        .alias("others")
    )
    projected = tiles.select(
        *by, "left", others, *(col(f"right.{word}").alias(word) for word in words)
    )
    stripes = projected.select(*by, explode("left").alias("owner"), "others", *words)
    partition_id = hash_bucket(
        n_tasks,
        "owner.number",
        hash_bucket(ceil(col("owner.n_raters") / most_raters), *by),
    )
    stripes = (
        stripes.withColumn("task", partition_id)
        .drop(*by)
        .repartitionById(n_tasks, "task")
        .drop("task")
    )
    count_pairs = partial(
        _count_stripes,
        top_k=top_k,
        most_raters=most_raters,
        popularity=popularity,
        words=words,
    )
    return stripes.sortWithinPartitions("owner.number").mapInArrow(
        count_pairs, "item_a bigint, item_b bigint, cnt bigint"
    )


def _count_stripes(
    batches: Iterator[pa.RecordBatch],
    top_k: int,
    most_raters: int,
    popularity: _PopularityIndex,
    words: list[str],
) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences in sorted stripes and keep each owner's `top_k` candidates.

    Owners that are split across tasks or may span slices keep all their pairs, as their counts may be incomplete.
    """
    for stripes in _slice_stripes(batches):
        owner_numbers = stripes["owner"].field("number")
        owners, first_stripe_idx, owner_idx = np.unique(
            owner_numbers, return_index=True, return_inverse=True
        )
        others = stripes["others"].flatten().to_numpy()
        lengths = stripes["others"].value_lengths().to_numpy()
        n_bits = int(others.max()).bit_length()
        pair_keys = np.repeat(owner_idx << n_bits, lengths) | others
        unique_keys, *first_key_idx, counts = np.unique(
            pair_keys, return_index=bool(words), return_counts=True
        )
        a = unique_keys >> n_bits
        b = unique_keys & ((1 << n_bits) - 1)
        n_common = counts
        for word in words:
            owner_bits = stripes["owner"].field(word).to_numpy()
            other_bits = stripes[word].flatten().to_numpy()
            n_common = n_common + np.bitwise_count(
                (owner_bits[first_stripe_idx][a] & other_bits[first_key_idx[0]]).view(
                    np.uint64
                )
            )
        n_raters = popularity.of(owners)
        is_partial = n_raters > most_raters
        is_partial[[0, -1]] = True

        # An item with one common rater cannot outrank the owner's first `top_k` candidates, barring rounding ties.
        in_first_k = (
            np.arange(len(a)) <= (np.searchsorted(a, np.arange(len(owners))) + top_k)[a]
        )
        may_tie = b > popularity.last_numbers[
            popularity.n_raters < _RESOLVED_RATERS
        ].max(initial=0)
        candidate_idx = np.flatnonzero(
            (owners[a] != b) & (is_partial[a] | (n_common > 1) | in_first_k | may_tie)
        )
        a = a[candidate_idx]
        b = b[candidate_idx]
        n_common = n_common[candidate_idx]
        counts = counts[candidate_idx]
        cosines = n_common / np.sqrt(n_raters[a].astype(np.float64) * popularity.of(b))
        keep_mask = is_partial[a] | is_in_top_k(
            a, cosines, np.ones(len(a), bool), top_k
        )
        yield pa.record_batch(
            {
                "item_a": owners[a[keep_mask]],
                "item_b": b[keep_mask],
                "cnt": counts[keep_mask],
            }
        )


def _slice_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of stripes into slices of about `_TERMS_PER_BATCH` pairs."""
    for batch in batches:
        slice_ids = (
            np.cumsum(batch["others"].value_lengths().to_numpy()) // _TERMS_PER_BATCH
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )


def _find_giant_only_pairs(items: DataFrame, top_k: int, words: list[str]) -> DataFrame:
    """Return every pair that may be in an item's `top_k` through giant histories alone, with a `cnt` of 0.

    Among items with the same bitmask, those with the fewest raters have the highest cosine with any other item, and
    non-giant histories can only increase it. The first `top_k` + 1 therefore outrank the rest. The top candidates
    are then selected once per distinct bitmask and reused for all items that share it.
    """
    masked_items = items.filter(" OR ".join(f"{word} != 0" for word in words))
    masked_items = masked_items.select(
        "item_id", "n_raters", array(*words).alias("mask")
    )
    least_rated = rank_within_groups(
        masked_items, ["mask"], ["n_raters", "item_id"], top_k + 1
    ).drop("rnk")
    candidates = least_rated.union(
        masked_items.filter(col("n_raters") >= _RESOLVED_RATERS)
    ).distinct()
    candidates = materialize(candidates, "contenders")
    masks = materialize(candidates.select("mask").distinct(), "masks")
    tile_rows = math.isqrt(_BLOCK_TERMS)
    top_per_tile = apply_in_tiles(
        TileSide(masks, "mask", count_blocks(masks.count(), tile_rows)),
        TileSide(candidates, "item_id", count_blocks(candidates.count(), tile_rows)),
        lambda mask_block, candidate_block: _select_top_candidates(
            mask_block, candidate_block, top_k, len(words)
        ),
        "mask array<bigint>, item_b bigint, n_raters bigint, common bigint",
    )
    top_candidates = rank_within_groups(
        top_per_tile, ["mask", "common", "n_raters"], ["item_b"], top_k + 1
    ).select("mask", "item_b")
    pairs = salted_join(
        masked_items.withColumnRenamed("item_id", "item_a"),
        top_candidates,
        ["mask"],
        ["item_a"],
    )
    return pairs.select(*ITEM_PAIR, lit(0).alias("cnt"))


def _select_top_candidates(
    masks: pa.Table, candidates: pa.Table, top_k: int, n_words: int
) -> pa.Table:
    """Return the best `top_k` + 1 candidates for each mask, plus any that could tie with them after rounding."""
    mask_bits, candidate_bits = (
        vectors_to_matrix(table["mask"].combine_chunks(), n_words).view(np.uint64)
        for table in (masks, candidates)
    )
    n_common = np.zeros((len(mask_bits), len(candidate_bits)), np.int64)
    for word in range(n_words):
        n_common += np.bitwise_count(mask_bits[:, word, None] & candidate_bits[:, word])
    item_ids = candidates["item_id"].to_numpy()
    n_raters = candidates["n_raters"].to_numpy()
    similarity = n_common / np.sqrt(n_raters)
    thresholds = np.sort(similarity, axis=1)[:, -top_k - 1 :][:, :1]
    row, column = np.nonzero(
        (n_common > 0) & (similarity >= thresholds * (1 - 1 / _RESOLVED_RATERS))
    )
    selected = {
        "item_b": item_ids[column],
        "n_raters": n_raters[column],
        "common": n_common[row, column],
    }
    return pa.table({"mask": masks["mask"].take(row), **selected})
