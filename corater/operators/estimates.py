"""Statistics that bound their cost by using approximate sketches or pruning infrequent pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_format,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    posexplode,
    sort_array,
    sqrt,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    trunc,
)

from corater.functions.arithmetic import hash_bucket
from corater.functions.instants import to_utc_date
from corater.operators.cooccurrence import ITEM_PAIR, cooccurrence
from corater.operators.partitioning import lookup_join, spread
from corater.operators.ratings import (
    USER_KEY,
    count_items_per_user,
    count_raters_per_item,
    union_all,
)
from corater.operators.tiles import count_blocks
from corater.settings import TILE_ROWS
from corater.sources.workspace import materialize

# A theta sketch retains the 2 ** 13 smallest user hashes: at most 64 KiB, with a standard error of 1.1%.
_SKETCH_BITS = 13

# Approximate limit on the total sketch size of each block of items being compared.
_BLOCK_BYTES = 1 << 22


def build_monthly_rater_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable `sketch` of distinct users per item and UTC month (`period`)."""
    by_item_month = events.groupBy(
        "item_id", trunc(to_utc_date("rated_at"), "month").alias("period")
    )
    sketches = by_item_month.agg(
        theta_sketch_agg("user_id", _SKETCH_BITS).alias("sketch")
    )
    return sketches.withColumn("period", date_format("period", "yyyy-MM"))


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `raters` for each sketch, plus a per-item total (period `all`) from the merged sketches."""
    overall = sketches.groupBy("item_id").agg(
        lit("all").alias("period"),
        theta_union_agg("sketch", _SKETCH_BITS).alias("sketch"),
    )
    return sketches.unionByName(overall).select(
        "item_id", "period", theta_sketch_estimate("sketch").alias("raters")
    )


def estimate_cosine_similarity(
    ratings: DataFrame,
    sketch_bits: int = _SKETCH_BITS,
    n_hashes: int = 96,
    skipped_share: float = 0.02,
) -> DataFrame:
    """Estimate cosine similarity (`weight`) for candidate pairs `item_a` < `item_b` without self-joining histories.

    Each item gets two fixed-size signatures. A pair is a candidate if any of its `n_hashes` MinHash values match,
    which misses at most 2% of pairs at a cosine similarity of 0.25. The number of common raters is then estimated
    from theta sketches of all raters, which retain the `2 ** sketch_bits` smallest hashes.

    A user who rated the entire catalog could make all items collide. Raters with the longest histories are therefore
    excluded from MinHash as long as they make up less than `skipped_share` of an item's raters, which is too few to
    make it similar to another item. Set `skipped_share` to 0 to include all raters.
    """
    sketch = theta_sketch_agg("user_id", sketch_bits).alias("sketch")
    items = materialize(
        ratings.groupBy("item_id").agg(count("*").alias("n_raters"), sketch), "sketches"
    )
    buckets = materialize(
        _compute_min_hashes(ratings, n_hashes, skipped_share), "buckets"
    )
    pairs = (
        cooccurrence(buckets, by=["bucket"])
        .filter("item_a < item_b")
        .select(*ITEM_PAIR)
    )
    return _compare_sketches(materialize(pairs, "candidates"), items)


def _compare_sketches(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate the cosine similarity (`weight`) of each pair from its item sketches.

    The pairs between two item blocks form a tile, stored in one row along with the sketches they need. Each sketch
    is therefore shuffled once per tile rather than once per pair.
    """
    n_items, n_bytes = items.agg(count("*"), F.sum(length("sketch"))).first()
    n_blocks = max(
        count_blocks(n_items, TILE_ROWS.of(items)),
        count_blocks(n_bytes or 0, _BLOCK_BYTES),
    )
    tile_key = sort_array(
        array(*(hash_bucket(n_blocks, item_col) for item_col in ITEM_PAIR))
    ).alias("tile")
    tile_items = pairs.select(
        tile_key, explode(array(*ITEM_PAIR)).alias("item_id")
    ).distinct()
    tile_sketches = tile_items.join(items, "item_id").selectExpr(
        "tile", "struct(item_id, struct(n_raters, sketch)) AS item"
    )
    tile_inputs = spread(
        union_all(
            [pairs.select(tile_key, struct(*ITEM_PAIR).alias("pair")), tile_sketches]
        ),
        "tile",
    )
    tiles = tile_inputs.groupBy("tile").agg(
        collect_list("pair").alias("pairs"),
        map_from_entries(collect_list("item")).alias("items"),
    )

    def add_similarity(pair: Column) -> Column:
        a, b = (col("items")[pair[item_col]] for item_col in ITEM_PAIR)
        n_common = least(
            theta_sketch_estimate(theta_intersection(a.sketch, b.sketch)),
            a.n_raters,
            b.n_raters,
        )
        return pair.withField(
            "weight", n_common / sqrt(a.n_raters.cast("double") * b.n_raters)
        )

    return tiles.select(inline(transform("pairs", add_similarity)))


def _compute_min_hashes(
    ratings: DataFrame, n_hashes: int, skipped_share: float
) -> DataFrame:
    """Compute each item's MinHash values, returning one `bucket` row per hash function."""
    ratings_with_sizes = ratings.join(count_items_per_user(ratings), "user_id")
    min_hashes = expr(
        f"array({', '.join(f'min(xxhash64({seed}, user_id))' for seed in range(n_hashes))})"
    )
    length_bins = ratings_with_sizes.groupBy(
        "item_id", floor(log2("n_items")).alias("length_class")
    )
    length_bins = length_bins.agg(count("*").alias("n"), min_hashes.alias("minima"))
    item_window = Window.partitionBy("item_id")
    cumulative_share = F.sum("n").over(
        item_window.orderBy(desc("length_class"))
    ) / F.sum("n").over(item_window)
    retained_bins = length_bins.withColumn("share", cumulative_share).filter(
        col("share") >= skipped_share
    )
    return (
        retained_bins.select("item_id", posexplode("minima"))
        .groupBy("item_id", "pos")
        .agg(F.min("col").alias("bucket"))
    )


def find_frequent_pairs(ratings: DataFrame, min_share: float) -> DataFrame:
    """Return the pairs `item_a` < `item_b` whose `cnt` is at least `min_share` of the `total` over all pairs.

    The total is derived from the history lengths. A pair cannot be more frequent than either of its items,
    so only pairs of items that meet the threshold themselves are counted. Among users with more than
    one item, there are at most 2 / `min_share` such items, regardless of catalog size.
    """
    history_sizes = materialize(
        count_items_per_user(ratings).filter("n_items > 1"), "sizes"
    )
    total = (
        history_sizes.agg(F.sum(expr("n_items * (n_items - 1) DIV 2"))).first()[0] or 0
    )
    multi_item_ratings = ratings.join(history_sizes, "user_id", "left_semi")
    frequent_items = materialize(
        count_raters_per_item(multi_item_ratings).filter(
            col("n_raters") >= min_share * total
        ),
        "heavy-items",
    )
    counts = cooccurrence(
        lookup_join(ratings, frequent_items, ["item_id"], USER_KEY, "left_semi")
    )
    frequent_pairs = counts.filter(
        (col("item_a") < col("item_b")) & (col("cnt") >= min_share * total)
    )
    return frequent_pairs.withColumn("total", lit(total).cast("long"))
