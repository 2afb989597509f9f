"""Standalone jobs for the stages of the main pipeline, each reading and writing folders of text files.

Every `write_*` function skips malformed lines, overwrites its output folder and returns the rows it wrote. Where
sorting is optional, `ordered` sorts the output by the layout's key. With `verify`, the output is read back once and
marked complete only if it matches the computed rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from corater.functions.arithmetic import round_to_float32
from corater.operators.cooccurrence import vector_cooccurrence
from corater.operators.ratings import (
    USER_ITEM_KEY,
    dedupe_ratings,
    item_ratings,
    user_vectors,
)
from corater.operators.scoring import (
    candidate_scores,
    exclude_seen,
    partial_products,
    rank_items,
    score_items,
)
from corater.operators.similarity import (
    Policy,
    cosine_similarity,
    count_weights,
    dense_similarity,
    deduplicate_item_pairs,
    item_support,
)
from corater.plans.inputs import load_scoring_inputs
from corater.sources.archive import restore
from corater.sources.layouts import (
    COOCCURRENCE,
    ITEM_RATINGS,
    MODEL_SCORES,
    PARTIALS,
    RECOMMENDATIONS,
    SCORES,
    USER_VECTORS,
    WEIGHTS,
    Layout,
)
from corater.sources.lists import write_score_blocks
from corater.sources.text import (
    order_for_export,
    read_catalog,
    read_ratings,
    read_stage,
    write_stage,
)
from corater.sources.workspace import materialize, scratch_path


def write_user_vectors(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    *,
    dedupe: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Write one rating vector per user, sorted by numeric user id; `dedupe` keeps only an item's highest rating."""
    ratings = read_ratings(spark, ratings_path, "drop")
    vectors = materialize(
        user_vectors(dedupe_ratings(ratings) if dedupe else ratings), "vectors"
    )
    write_stage(
        order_for_export(vectors, USER_VECTORS),
        output_path,
        USER_VECTORS,
        verify=verify,
    )
    return vectors


def write_cooccurrence(
    spark: SparkSession,
    vectors_path: str,
    output_path: str,
    *,
    ordered: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Count item co-occurrences in stored user vectors."""
    counts = vector_cooccurrence(read_stage(spark, vectors_path, USER_VECTORS, "drop"))
    return _write(counts, output_path, COOCCURRENCE, ordered, verify)


def write_item_ratings(
    spark: SparkSession, vectors_path: str, output_path: str, *, verify: bool = False
) -> DataFrame:
    """Explode stored user vectors into one row per rating, sorted by numeric item id."""
    ratings = materialize(
        item_ratings(read_stage(spark, vectors_path, USER_VECTORS, "drop")),
        "item-ratings",
    )
    # Tiebreakers reduce skew: a popular item, and even duplicates of one rating, can span several files.
    sorted_ratings = order_for_export(
        ratings, ITEM_RATINGS, "user_id", "_metadata.row_index"
    )
    write_stage(sorted_ratings, output_path, ITEM_RATINGS, verify=verify)
    return ratings


def write_count_weights(
    spark: SparkSession,
    counts_path: str,
    output_path: str,
    *,
    ordered: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Rewrite stored counts, line for line and uncompressed, as an unnormalised weight matrix."""
    counts = read_stage(spark, counts_path, COOCCURRENCE, "drop")
    _write(counts, output_path, COOCCURRENCE, ordered, verify, compression="none")
    return count_weights(counts)


def write_cosine_weights(
    spark: SparkSession,
    counts_path: str,
    catalog_path: str | None,
    output_path: str,
    *,
    policy: Policy = "standard",
    ordered: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Normalise stored counts into a cosine similarity matrix: dense with a catalog, otherwise sparse."""
    counts = deduplicate_item_pairs(
        read_stage(spark, counts_path, COOCCURRENCE, "drop").filter("cnt > 0"), "cnt"
    )
    if catalog_path is not None:
        weights = dense_similarity(
            counts, read_catalog(spark, catalog_path, "drop"), policy
        )
    elif policy == "standard":
        counts = materialize(counts, "counts")
        weights = cosine_similarity(counts, item_support(counts))
    else:
        raise ValueError("Only the standard policy can do without a catalog.")
    return _write(weights, output_path, WEIGHTS, ordered, verify)


def write_partial_products(
    spark: SparkSession,
    ratings_path: str,
    weights_path: str,
    output_path: str,
    *,
    ordered: bool = False,
    verify: bool = False,
    keep_sources: bool = True,
) -> DataFrame:
    """Join stored ratings to stored weights on the source item and multiply them.

    The text format omits `source_item`, so the join is materialized once for both the export and the result.
    Without `keep_sources`, that column is dropped and the products are written directly from the join.
    """
    ratings, weights = load_scoring_inputs(spark, ratings_path, weights_path)
    products = partial_products(weights, ratings)
    if not keep_sources:
        return _write(
            products.drop("source_item"), output_path, PARTIALS, ordered, verify
        )
    partials = materialize(products, "partials")
    write_stage(
        order_for_export(partials, PARTIALS) if ordered else partials,
        output_path,
        PARTIALS,
        verify=verify,
    )
    return partials


def write_scores(
    spark: SparkSession,
    partials_path: str,
    output_path: str,
    *,
    ordered: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Sum stored partial products into one score per user and item."""
    scores = materialize(
        score_items(read_stage(spark, partials_path, PARTIALS, "drop")), "scores"
    )
    write_stage(
        order_for_export(scores, SCORES) if ordered else scores,
        output_path,
        SCORES,
        verify=verify,
    )
    return scores


def write_model_scores(
    spark: SparkSession,
    ratings_path: str,
    weights_path: str,
    output_path: str,
    *,
    ordered: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Compute scores from stored ratings and weights in one step, without materializing the partial products."""
    score_fn = partial(
        candidate_scores,
        *load_scoring_inputs(spark, ratings_path, weights_path),
        keep_rated=True,
    )
    write_score_blocks(score_fn, output_path, ordered=ordered, verify=verify)
    return read_stage(spark, output_path, MODEL_SCORES)


def write_ranked_scores(
    spark: SparkSession,
    scores_path: str,
    ratings_path: str,
    output_path: str,
    *,
    verify: bool = False,
) -> DataFrame:
    """Drop rated items from stored scores and rank the rest; the output is sorted lexicographically by user id."""
    scores = read_stage(spark, scores_path, SCORES, "drop")
    scores = scores.groupBy(*USER_ITEM_KEY).agg(
        round_to_float32(F.max("score")).alias("score")
    )
    seen = read_ratings(spark, ratings_path, "drop").select(*USER_ITEM_KEY).distinct()
    recommendations = materialize(rank_items(exclude_seen(scores, seen)), "lists")
    write_stage(
        order_for_export(recommendations, RECOMMENDATIONS),
        output_path,
        RECOMMENDATIONS,
        verify=verify,
    )
    return recommendations


def build_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: build one vector per user from the ratings files, without deduplication.

    Columns: `user_id`, `prefs` (sorted by item and rating), `n_entries` (the size of `prefs`).
    """
    vectors = write_user_vectors(
        spark, *restore(spark, data_dir, "ratings"), scratch_path(spark, "user-vectors")
    )
    return vectors.withColumn("n_entries", size("prefs").cast("long"))


def count_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: count item co-occurrences in the archived user vectors.

    Each line is a separate vector, and duplicate entries multiply the counts. Columns: `item_a`, `item_b`, `cnt`.
    """
    return write_cooccurrence(
        spark,
        *restore(spark, data_dir, USER_VECTORS),
        scratch_path(spark, "cooccurrence"),
    )


def transpose_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: explode the archived user vectors into ratings keyed by item.

    Returns one row per entry, without deduplication. Columns: `item_id`, `user_id`, `rating`.
    """
    return write_item_ratings(
        spark,
        *restore(spark, data_dir, USER_VECTORS),
        scratch_path(spark, "item-ratings"),
    )


def counts_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optional stage: convert the archived counts to weights.

    Returns one row per well-formed line, without deduplicating or symmetrising. Columns: `item_a`, `item_b`, `weight`.
    """
    return write_count_weights(
        spark, *restore(spark, data_dir, COOCCURRENCE), scratch_path(spark, "weights")
    )


def normalise_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4: build a dense cosine similarity matrix from the archived counts and the catalog.

    Duplicate pairs keep the highest positive count. Columns: `item_a`, `item_b`, `weight` (0 if the pair or
    either item's diagonal entry has no positive count).
    """
    counts_path, catalog_path = restore(spark, data_dir, COOCCURRENCE, "catalog")
    return write_cosine_weights(
        spark, counts_path, catalog_path, scratch_path(spark, "weights")
    )


def multiply_partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 5: multiply the archived item ratings by the archived weights.

    Duplicate ratings and weights keep the highest value. Columns: `user_id`, `source_item`, `item_id`,
    `contribution`.
    """
    ratings_path, weights_path = restore(spark, data_dir, ITEM_RATINGS, WEIGHTS)
    return write_partial_products(
        spark, ratings_path, weights_path, scratch_path(spark, "partials")
    )


def sum_partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 6: sum the archived partial products into scores.

    Duplicate lines are kept, since two items can contribute the same amount. Columns: `user_id`, `item_id`, `score`.
    """
    return write_scores(
        spark, *restore(spark, data_dir, PARTIALS), scratch_path(spark, "scores")
    )


def filter_and_rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final stage: rank each user's unrated items by their archived scores.

    Duplicate scores keep the highest value. Columns: `user_id`, `item_id`, `score`, `rnk`.
    """
    scores_path, ratings_path = restore(spark, data_dir, SCORES, "ratings")
    return write_ranked_scores(
        spark, scores_path, ratings_path, scratch_path(spark, "lists")
    )


def _write(
    rows: DataFrame,
    path: str,
    layout: Layout,
    ordered: bool,
    verify: bool,
    compression: str = "gzip",
) -> DataFrame:
    """Write a stage and read it back. If `ordered`, materialize first, since a range sort scans its input twice."""
    output_df = (
        order_for_export(materialize(rows, layout.name), layout) if ordered else rows
    )
    verified_df = write_stage(output_df, path, layout, compression, verify=verify)
    return verified_df if verify else read_stage(rows.sparkSession, path, layout)
