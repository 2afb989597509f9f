"""Impact and root cause analysis for migrating recommendations from the legacy policy to true cosine similarity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from corater.concurrency import map_concurrently
from corater.operators.cooccurrence import ITEM_PAIR
from corater.operators.ratings import USER_ITEM_KEY, deduplicate_ratings
from corater.operators.recommender import item_weights
from corater.operators.scoring import rank_unseen, join_source_items
from corater.operators.similarity import Policy
from corater.plans.audits import audit_catalog_status
from corater.plans.inputs import LIST_LENGTH
from corater.sources.archive import read_archived_catalog, read_archived_ratings
from corater.sources.workspace import materialize

# Maps each catalog status to a data quality fault. If a pair has several faults, the first takes precedence.
_CATALOG_FAULTS = {
    "unrated": "unrated_item",
    "unlisted": "unlisted_item",
    "repeated": "repeated_listing",
}
FAULTS = (*_CATALOG_FAULTS.values(), "repeated_rating")


def compare_policies(ratings: DataFrame, catalog: DataFrame, top_k: int) -> DataFrame:
    """Return one row per user with both policies' recommendations, how much they differ, and the root `cause`.

    For items whose rank differs, the score difference is attributed to the contributing item pairs and
    their data quality faults. Each `*_shift` column sums one fault's absolute contributions; `cause`
    is the fault with the largest total, or null if the lists match.
    """
    deduplicated = materialize(deduplicate_ratings(ratings), "ratings")
    status = materialize(
        audit_catalog_status(deduplicated, catalog).select("item_id", "status"),
        "status",
    )

    def compute_weights_and_ranks(policy: Policy) -> tuple[DataFrame, DataFrame]:
        weights = materialize(
            item_weights(deduplicated, catalog, policy=policy).select(
                *ITEM_PAIR, "weight"
            ),
            policy,
        )
        recommendations = rank_unseen(
            deduplicated,
            weights,
            top_k,
            every_item=status if policy == "standard" else None,
        )
        return weights.withColumnRenamed("weight", policy), recommendations.select(
            *USER_ITEM_KEY, col("rnk").alias(policy)
        )

    (standard_weights, standard_ranks), (legacy_weights, legacy_ranks) = (
        map_concurrently(
            ratings.sparkSession, compute_weights_and_ranks, ("standard", "legacy")
        )
    )
    ranks = materialize(
        standard_ranks.join(legacy_ranks, USER_ITEM_KEY, "full"), "places"
    )
    differences = ranks.groupBy("user_id").agg(
        _collect_ranked_items("standard").alias("standard_items"),
        _collect_ranked_items("legacy").alias("legacy_items"),
        count_if(isnotnull("standard") & isnotnull("legacy")).alias("n_common"),
        count_if(col("standard") != col("legacy")).alias("n_moved"),
    )

    rank_mismatches = ranks.filter(~col("standard").eqNullSafe(col("legacy"))).select(
        *USER_ITEM_KEY
    )
    contributions = join_source_items(
        rank_mismatches,
        deduplicated,
        materialize(
            _compute_weight_diffs(standard_weights, legacy_weights, status), "gaps"
        ),
    )
    shift = F.abs(col("weight") * col("rating"))
    shifts = contributions.groupBy("user_id").agg(
        *(
            F.sum(when(col("fault") == fault, shift)).alias(f"{fault}_shift")
            for fault in FAULTS
        )
    )
    max_shift = greatest(
        *(
            struct(col(f"{f}_shift").alias("shift"), lit(f).alias("fault"))
            for f in FAULTS
        )
    )
    report = differences.join(shifts, "user_id", "left").fillna(0.0)
    return report.withColumn("cause", when(max_shift["shift"] > 0, max_shift["fault"]))


def compare_legacy_lists(
    spark: SparkSession, data_dir: str, top_k: int = LIST_LENGTH
) -> DataFrame:
    """Build the migration report from the ratings and catalog files, showing how and why each user's list changes.

    Columns: `user_id`, `standard_items`, `legacy_items`, `n_common`, `n_moved`, one `*_shift` per fault, `cause`.
    """
    return compare_policies(
        read_archived_ratings(spark, data_dir),
        read_archived_catalog(spark, data_dir),
        top_k,
    )


def _collect_ranked_items(place: str) -> Column:
    entry = when(isnotnull(place), struct(place, "item_id"))
    return sort_array(collect_list(entry))["item_id"]


def _compute_weight_diffs(
    standard_weights: DataFrame, legacy_weights: DataFrame, status: DataFrame
) -> DataFrame:
    """Return the item pairs whose weights differ between policies, with the difference as `weight` and its `fault`."""
    pairs = (
        standard_weights.join(legacy_weights, ITEM_PAIR, "full")
        .fillna(0.0)
        .filter("legacy != standard")
        .join(status.toDF("item_a", "status_a"), "item_a")
        .join(status.toDF("item_b", "status_b"), "item_b")
    )
    statuses = array("status_a", "status_b")
    fault_cases = [
        when(array_contains(statuses, status), fault)
        for status, fault in _CATALOG_FAULTS.items()
    ]
    fault = coalesce(*fault_cases, lit(FAULTS[-1]))
    return pairs.select(
        *ITEM_PAIR,
        (col("legacy") - col("standard")).alias("weight"),
        fault.alias("fault"),
    )
