"""Similarity search over user histories. Avoids comparing all co-rating pairs, since one popular item can link all users."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from corater.functions.arithmetic import cosine, explode_range, hash_bucket
from corater.operators.partitioning import lookup_join, salted_join, spread
from corater.operators.ranking import (
    to_descending_sort_keys,
    number_rows,
    rank_within_groups,
)
from corater.operators.ratings import USER_ITEM_KEY, USER_KEY
from corater.operators.tiles import count_blocks, build_group_tiles, explode_tiles
from corater.settings import TILE_ROWS
from corater.sources.workspace import materialize

USER_PAIR_KEY = ["user_a", "user_b"]
_RUN_PAIR_COLUMNS = ["run", *USER_PAIR_KEY, "n_a", "n_b"]

# With these LSH parameters, two histories share a band with probability 99.9% at Jaccard similarity 0.8, and 2.6% at 0.4.
_MIN_JACCARD = Fraction(4, 5)
_BANDS = 40
_HASHES_PER_BAND = 8

_HASHES_PER_ORDERING = 12
_ITEMS_PER_BATCH = 4096


def find_near_duplicate_users(ratings: DataFrame, min_items: int) -> DataFrame:
    """Find pairs `user_a` < `user_b` with Jaccard similarity of at least 0.8, with their exact `n_common` and `jaccard`.

    Identical histories are deduplicated to one representative user, so each distinct history is searched once.
    Representatives that collide in a MinHash LSH band are then verified exactly.
    """
    digest = struct(
        *(
            bit_xor(xxhash64(lit(seed), "item_id")).alias(f"half_{seed}")
            for seed in range(2)
        )
    )
    users = ratings.groupBy("user_id").agg(
        count("*").alias("n_items"), digest.alias("digest")
    )
    users = materialize(users.filter(col("n_items") >= min_items), "users")
    deduplicated = users.groupBy("digest", "n_items").agg(
        F.min("user_id").alias("user_id"), count("*").alias("copies")
    )
    deduplicated = materialize(deduplicated, "histories")
    user_items = materialize(
        ratings.select(*USER_ITEM_KEY).join(
            deduplicated.select("user_id", "n_items"), "user_id"
        ),
        "entries",
    )

    def meets_threshold(numerator: str, denominator: str) -> str:
        return f"{_MIN_JACCARD.denominator} * {numerator} >= {_MIN_JACCARD.numerator} * ({denominator})"

    candidates = (
        _find_lsh_candidates(user_items)
        .filter(meets_threshold("least(n_a, n_b)", "greatest(n_a, n_b)"))
        .distinct()
    )
    near_duplicates = _with_common_item_count(
        materialize(candidates, "candidates"), user_items
    )
    near_duplicates = near_duplicates.filter(
        meets_threshold("n_common", "n_a + n_b - n_common")
    ).selectExpr(
        *USER_PAIR_KEY, "n_common", "n_common / (n_a + n_b - n_common) AS jaccard"
    )
    exact_duplicates = deduplicated.filter("copies > 1").select(
        "user_id", "user_id", "n_items", lit(1.0)
    )
    representatives = deduplicated.select(
        "digest", col("user_id").alias("representative")
    )
    members = lookup_join(users, representatives, ["digest"], USER_KEY).select(
        "representative", "user_id"
    )
    return _expand_representative_pairs(
        near_duplicates.union(exact_duplicates), materialize(members, "members")
    )


def find_nearest_users(
    ratings: DataFrame, top_k: int, orderings: int = 4, window: int = 512
) -> DataFrame:
    """Find each user's `top_k` approximate nearest neighbours, with their exact cosine `similarity`.

    Every user gets fixed-size MinHash signatures, and sorting by each signature places similar histories close
    together. Users are compared exactly within runs of about `window` users, split by sort position, so the
    result depends only on the ratings. Users with too few neighbours are backfilled from the raters with the
    shortest histories for each of their items. Every user therefore gets `top_k` neighbours, or as many as exist.
    """
    min_hashes = [
        expr(f"min(hash({seed}, item_id))")
        for seed in range(orderings * _HASHES_PER_ORDERING)
    ]
    signatures = array(
        *(array(*min_hashes[ordering::orderings]) for ordering in range(orderings))
    )
    users = ratings.groupBy("user_id").agg(
        count("*").alias("n_items"), signatures.alias("signatures")
    )
    users = materialize(users, "signatures")
    user_items = ratings.select(*USER_ITEM_KEY).join(
        users.drop("signatures"), "user_id"
    )
    neighbours = materialize(
        _select_top_users(
            _find_neighbours_in_runs(ratings, users, top_k, window), top_k
        ),
        "neighbours",
    )

    complete_users = neighbours.filter(col("rnk") == top_k).select("user_id")
    to_backfill = user_items.join(complete_users, "user_id", "left_anti").toDF(
        "user_a", "item_id", "n_a"
    )
    if to_backfill.isEmpty():
        return neighbours
    least_active_raters = rank_within_groups(
        user_items, ["item_id"], ["n_items", "user_id"], top_k + 1
    ).drop("rnk")
    candidates = salted_join(
        to_backfill,
        least_active_raters.toDF("user_b", "item_id", "n_b"),
        ["item_id"],
        ["user_a"],
    )
    candidates = materialize(
        candidates.filter("user_a != user_b").drop("item_id").distinct(), "offers"
    )
    return _select_top_users(
        neighbours.drop("rnk").union(
            _compute_similarities(_with_common_item_count(candidates, ratings))
        ),
        top_k,
    )


def _find_lsh_candidates(user_items: DataFrame) -> DataFrame:
    """Return pairs `user_a` < `user_b` with their item counts `n_a` and `n_b`, once per matching LSH band."""
    banded = spread(user_items, "user_id").withColumn("band", explode_range(_BANDS))
    min_hashes = (
        F.min(xxhash64("band", lit(seed), "item_id"))
        for seed in range(_HASHES_PER_BAND)
    )
    buckets = banded.groupBy("user_id", "n_items", "band").agg(
        xxhash64(*min_hashes).alias("bucket")
    )
    pairs = explode_tiles(
        build_group_tiles(
            materialize(buckets, "buckets"), ["bucket"], struct("user_id", "n_items")
        )
    )
    return (
        pairs.select("a.*", "b.*")
        .toDF("user_a", "n_a", "user_b", "n_b")
        .filter("user_a < user_b")
    )


def _with_common_item_count(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add `n_common` to distinct pairs of users, dropping those without a common item."""
    user_items = ratings.select(*USER_ITEM_KEY)
    user_b_items = salted_join(
        pairs, user_items.toDF("user_b", "item_id"), ["user_b"], ["user_a"]
    )
    common_items = user_b_items.join(
        user_items.toDF("user_a", "item_id"), ["user_a", "item_id"], "left_semi"
    )
    return common_items.groupBy(*pairs.columns).agg(count("*").alias("n_common"))


def _expand_representative_pairs(
    representative_pairs: DataFrame, members: DataFrame
) -> DataFrame:
    """Expand pairs of representatives into all the user pairs they represent."""
    left_expanded = salted_join(
        members.toDF("user_a", "first"), representative_pairs, ["user_a"], ["first"]
    )
    expanded = salted_join(
        members.toDF("user_b", "second"), left_expanded, ["user_b"], ["second"]
    )
    return expanded.filter("user_a != user_b OR first < second").selectExpr(
        "least(first, second) AS user_a",
        "greatest(first, second) AS user_b",
        "n_common",
        "jaccard",
    )


def _select_top_users(neighbours: DataFrame, top_k: int) -> DataFrame:
    ranked = rank_within_groups(
        spread(neighbours, *USER_KEY).distinct(),
        USER_KEY,
        [desc("similarity"), "neighbour_id"],
        top_k,
    )
    return ranked.select("user_id", "rnk", "neighbour_id", "similarity")


def _compute_similarities(pairs: DataFrame) -> DataFrame:
    similarity = cosine(col("n_common"), col("n_a"), col("n_b"))
    return pairs.select(*USER_PAIR_KEY, similarity).toDF(
        "user_id", "neighbour_id", "similarity"
    )


def _find_neighbours_in_runs(
    ratings: DataFrame, users: DataFrame, top_k: int, window: int
) -> DataFrame:
    """Return at least each user's `top_k` nearest neighbours within every run that contains the user.

    A run with very long histories is split by item into `slices`, so no task holds such a history in full.
    """
    n_users = max(users.count(), 1)
    signatures = users.select(
        "user_id", "n_items", posexplode("signatures").alias("ordering", "signature")
    )
    numbered = number_rows(signatures, ["ordering", "signature", "user_id"], "seq")
    run_id = expr(f"(seq - 1) * {count_blocks(n_users, window)} DIV {n_users}")
    members = numbered.select("user_id", "n_items", run_id.alias("run"))
    n_slices = ceil(
        F.sum("n_items").over(Window.partitionBy("run"))
        / (window * TILE_ROWS.of(users))
    )
    user_items = salted_join(
        ratings.select(*USER_ITEM_KEY),
        members.withColumn("slices", n_slices),
        USER_KEY,
        ["item_id"],
    )
    tiles = spread(
        user_items.withColumn("slice", hash_bucket(col("slices"), "item_id")),
        "run",
        "slice",
    )
    schema = ", ".join(f"{name} bigint" for name in (*_RUN_PAIR_COLUMNS, "n_common"))
    counts = tiles.groupBy("run", "slice").applyInArrow(
        lambda tile: _count_common_items_in_run(tile, top_k), schema
    )
    return _compute_similarities(
        counts.groupBy(*_RUN_PAIR_COLUMNS).agg(F.sum("n_common").alias("n_common"))
    )


def _count_common_items_in_run(tile: pa.Table, top_k: int) -> pa.Table:
    users, first_idx, row_idx = np.unique(
        tile["user_id"], return_index=True, return_inverse=True
    )
    items, col_idx = np.unique(tile["item_id"], return_inverse=True)
    sizes = tile["n_items"].to_numpy()[first_idx]

    n_common = np.zeros((len(users), len(users)))
    for start in range(0, len(items), _ITEMS_PER_BATCH):
        interactions = np.zeros(
            (len(users), min(_ITEMS_PER_BATCH, len(items) - start)), dtype=np.float32
        )
        in_batch = (col_idx >= start) & (col_idx < start + _ITEMS_PER_BATCH)
        interactions[row_idx[in_batch], col_idx[in_batch] - start] = 1
        n_common += interactions @ interactions.T
    np.fill_diagonal(n_common, 0)

    if tile["slices"][0].as_py() == 1 and top_k < len(users):
        sort_keys = to_descending_sort_keys(
            n_common / np.sqrt(np.outer(sizes, sizes))
        ).astype(np.int64) << 32 | np.arange(len(users))
        n_common[
            sort_keys >= np.partition(sort_keys, top_k, axis=1)[:, top_k, None]
        ] = 0
    a, b = np.nonzero(n_common)
    columns = [
        np.full(len(a), tile["run"][0].as_py()),
        users[a],
        users[b],
        sizes[a],
        sizes[b],
    ]
    return pa.table(
        [*columns, n_common[a, b].astype(np.int64)], [*_RUN_PAIR_COLUMNS, "n_common"]
    )
