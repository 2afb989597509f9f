"""Data quality checks for catalogs and stored models, to be reviewed before a run depends on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    explode,
    isnull,
    least,
    when,
)

from corater.operators.cooccurrence import ITEM_PAIR
from corater.operators.neighbours import nearest_items, select_top_neighbours
from corater.operators.ratings import tagged_union, deduplicate_ratings
from corater.operators.similarity import item_support
from corater.plans.inputs import load_event_ratings, load_stored_weights
from corater.sources.archive import (
    read_archived_catalog,
    read_archived_ratings,
    read_archived_stage,
)
from corater.sources.layouts import COOCCURRENCE
from corater.sources.workspace import materialize


def audit_catalog_status(
    deduplicated_ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each rated or listed item's counts and `status`: `unlisted`, `unrated`, `repeated` or `ok`."""
    listing_counts = catalog.groupBy("item_id").agg(F.count("*").alias("n_listings"))
    rating_counts = deduplicated_ratings.groupBy("item_id").agg(
        F.sum("n_lines").alias("n_lines"), F.count("*").alias("n_raters")
    )
    status = (
        when(col("n_listings") == 0, "unlisted")
        .when(col("n_lines") == 0, "unrated")
        .when(col("n_listings") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        listing_counts.join(rating_counts, "item_id", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def find_cooccurrence_violations(counts: DataFrame) -> DataFrame:
    """Return one row per item pair and violated co-occurrence constraint. A valid matrix produces no rows."""
    pairs = counts.groupBy(*ITEM_PAIR).agg(
        F.max("cnt").alias("cnt"),
        F.min("cnt").alias("lowest"),
        F.count("*").alias("n_lines"),
    )
    pairs = materialize(pairs, "counts")
    support = item_support(pairs)
    enriched_pairs = (
        pairs.join(
            pairs.select("item_b", "item_a", "cnt").toDF(*ITEM_PAIR, "mirrored"),
            ITEM_PAIR,
            "left",
        )
        .join(support.toDF("item_a", "n_a"), "item_a", "left")
        .join(support.toDF("item_b", "n_b"), "item_b", "left")
    )
    count = col("cnt")
    violation_conditions = {
        "repeated": col("n_lines") > 1,
        "conflicting": col("lowest") < count,
        "not_positive": count < 1,
        "asymmetric": ~count.eqNullSafe(col("mirrored")),
        "no_support": isnull("n_a") | isnull("n_b"),
        "above_support": count > least("n_a", "n_b"),
    }
    violations = array_compact(
        array(
            *(when(condition, name) for name, condition in violation_conditions.items())
        )
    )
    return enriched_pairs.select(*ITEM_PAIR, explode(violations).alias("fault"), "cnt")


def compute_neighbour_overlap(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Count each item's neighbours in each model and in both, and compute their Jaccard `overlap`."""
    pairs = tagged_union(
        {"stored": stored.select(*ITEM_PAIR), "fresh": fresh.select(*ITEM_PAIR)}
    ).groupBy(*ITEM_PAIR)
    pairs = pairs.agg(
        *(bool_or(col("source") == model).alias(model) for model in ("stored", "fresh"))
    )
    n_common = count_if(col("stored") & col("fresh"))
    return pairs.groupBy(col("item_a").alias("item_id")).agg(
        count_if("stored").alias("n_stored"),
        count_if("fresh").alias("n_fresh"),
        n_common.alias("n_common"),
        (n_common / F.count("*")).alias("overlap"),
    )


def audit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ratings files with the catalog to find unlisted, unrated and duplicate items.

    Columns: `item_id`, `n_listings`, `n_lines`, `n_raters`, `status`.
    """
    return audit_catalog_status(
        deduplicate_ratings(read_archived_ratings(spark, data_dir)),
        read_archived_catalog(spark, data_dir),
    )


def validate_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations in the archived co-occurrence matrix before a job resumes from it.

    Columns: `item_a`, `item_b`, `fault` (see `find_cooccurrence_violations`), and the pair's maximum `cnt`.
    """
    return find_cooccurrence_violations(
        read_archived_stage(spark, data_dir, COOCCURRENCE)
    )


def stored_model_drift(
    spark: SparkSession, data_dir: str, n_neighbours: int = 10
) -> DataFrame:
    """Measure per-item neighbour drift between the archived model and current ratings, to decide when to rebuild.

    Columns: `item_id`, `n_stored`, `n_fresh`, `n_common`, and `overlap`, from 0 (disjoint) to 1 (identical).
    """
    stored = select_top_neighbours(load_stored_weights(spark, data_dir), n_neighbours)
    return compute_neighbour_overlap(
        stored, nearest_items(load_event_ratings(spark, data_dir), n_neighbours)
    )
