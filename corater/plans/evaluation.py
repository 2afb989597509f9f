"""Offline evaluation of recommendation quality, for choosing a weighting, a model size and a retraining schedule."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import accumulate
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    struct,
    try_divide,
    when,
)

from corater.concurrency import map_concurrently
from corater.functions.instants import utc_midnight
from corater.learning.implicit import PreferenceModel
from corater.learning.regression import fit_item_weights
from corater.operators.lists import recommend_popular_items, rank_by_popularity
from corater.operators.neighbours import nearest_items
from corater.operators.ratings import (
    USER_ITEM_KEY,
    deduplicate_with_first_timestamp,
    count_raters_per_item,
    tagged_union,
)
from corater.operators.scoring import rank_target_items, rank_unseen
from corater.operators.similarity import cosine_model, count_weights
from corater.plans.inputs import (
    LIST_LENGTH,
    TEST_FROM,
    load_dated_events,
    load_event_ratings,
)
from corater.sources.workspace import materialize

Variant = TypeVar("Variant")

MODEL_DATES = (date(2024, 2, 1), date(2024, 5, 1), date(2024, 8, 1), TEST_FROM)


@dataclass(frozen=True)
class Holdout:
    """A temporal train/test split of ratings.

    Only `users` present in both sets can be evaluated, so `served` holds only their training ratings.
    """

    training: DataFrame
    tests: DataFrame
    users: DataFrame
    served: DataFrame
    n_users: int

    @classmethod
    def at(cls, events: DataFrame, day: date) -> "Holdout":
        """Split user-item pairs into a training set (first rated before `day`) and a test set (the rest).

        Each training pair keeps its highest rating from before the cutoff.
        """
        training_rating = when(col("rated_at") < utc_midnight(day), col("rating"))
        pairs = materialize(
            deduplicate_with_first_timestamp(
                events.withColumn("rating", training_rating)
            ),
            "pairs",
        )
        user_counts = pairs.groupBy("user_id").agg(
            count("*").alias("n"), count_if(isnull("rating")).alias("n_tests")
        )
        users = materialize(
            user_counts.filter("n_tests BETWEEN 1 AND n - 1").drop("n"), "tested-users"
        )
        training = pairs.filter(isnotnull("rating"))
        test_pairs = pairs.filter(isnull("rating")).select(*USER_ITEM_KEY)
        return cls(
            training,
            test_pairs,
            users,
            training.join(users, "user_id", "left_semi"),
            users.count(),
        )

    def entries(
        self,
        name: str,
        variants: Sequence[Variant],
        recommend: Callable[[Variant], DataFrame],
    ) -> DataFrame:
        """Union the recommendations of all variants, labelled in column `name`, and flag test set matches as `hit`."""
        recommendations = map_concurrently(self.tests.sparkSession, recommend, variants)
        entries = tagged_union(
            {
                v: df.select(*USER_ITEM_KEY, "rnk")
                for v, df in zip(variants, recommendations, strict=True)
            },
            name,
        )
        return entries.join(
            self.tests.withColumn("hit", lit(True)), USER_ITEM_KEY, "left"
        ).fillna({"hit": False})

    def report(self, totals: DataFrame, variants: Sequence[object]) -> DataFrame:
        """Add `n_users` to `totals` and zero-fill missing variants. The first column must be the variant key."""
        variant_col, *metric_cols = totals.columns
        all_variants = totals.sparkSession.createDataFrame(
            pa.table({variant_col: list(variants)}), totals.select(variant_col).schema
        )
        filled = all_variants.join(totals, variant_col, "left").fillna(0, metric_cols)
        return filled.select(
            variant_col, lit(self.n_users).cast("long").alias("n_users"), *metric_cols
        )

    def compare(
        self, methods: Mapping[str, Callable[[], DataFrame]], top_k: int
    ) -> DataFrame:
        """Compute `hit_rate`, `recall` and `ndcg` for each recommendation `method`, averaged over `n_users`."""
        hits = self.entries(
            "method", list(methods), lambda method: methods[method]()
        ).filter("hit")
        per_user = hits.groupBy("method", "user_id").agg(
            count("*").alias("n_hits"), F.sum(1 / log2(col("rnk") + 1)).alias("gain")
        )
        ideal_dcg_by_rank = lit(
            list(accumulate(1 / math.log2(rank + 1) for rank in range(1, top_k + 1)))
        )
        ideal_dcg = element_at(
            ideal_dcg_by_rank, least("n_tests", lit(top_k)).cast("int")
        )
        totals = (
            per_user.join(self.users, "user_id")
            .groupBy("method")
            .agg(
                count("*").alias("hit_rate"),
                F.sum(col("n_hits") / col("n_tests")).alias("recall"),
                F.sum(col("gain") / ideal_dcg).alias("ndcg"),
            )
        )
        means = {
            name: try_divide(name, "n_users") for name in ("hit_rate", "recall", "ndcg")
        }
        return self.report(totals, list(methods)).withColumns(means)


def evaluate_weightings(
    spark: SparkSession, data_dir: str, top_k: int = LIST_LENGTH
) -> DataFrame:
    """Compare cosine weights, raw counts and a popularity baseline on held-out ratings.

    Columns: `method`, `n_users`, `hit_rate`, `recall`, `ndcg`. See `Holdout` for the split.
    """
    holdout = Holdout.at(load_dated_events(spark, data_dir), TEST_FROM)
    model = materialize(cosine_model(holdout.training), "weights")
    methods = {
        "cosine": lambda: rank_unseen(holdout.served, model, top_k),
        "count": lambda: rank_unseen(holdout.served, count_weights(model), top_k),
        "popularity": lambda: recommend_popular_items(
            holdout.users, holdout.served, rank_by_popularity(holdout.training), top_k
        ),
    }
    return holdout.compare(methods, top_k)


def evaluate_learned_models(
    spark: SparkSession, data_dir: str, top_k: int = LIST_LENGTH
) -> DataFrame:
    """Compute the `evaluate_weightings` metrics for the learned models, for comparison with the cosine baseline.

    The methods are `regression` (`fit_item_weights`) and `factors` (`PreferenceModel`).
    """
    holdout = Holdout.at(load_dated_events(spark, data_dir), TEST_FROM)

    def recommend_from_factors() -> DataFrame:
        model = PreferenceModel.fit(holdout.training)
        test_user_factors = materialize(
            model.users.join(holdout.users, "user_id", "left_semi"), "user-factors"
        )
        return replace(model, users=test_user_factors).recommend(holdout.served, top_k)

    methods = {
        "regression": lambda: rank_unseen(
            holdout.served, fit_item_weights(holdout.training), top_k
        ),
        "factors": recommend_from_factors,
    }
    return holdout.compare(methods, top_k)


def evaluate_neighbour_counts(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (5, 10, 20, 50),
    top_k: int = LIST_LENGTH,
) -> DataFrame:
    """Measure holdout hits and catalog coverage when the model is pruned to each item's `k` nearest neighbours.

    Columns: `k`, `n_users`, `n_users_hit`, `n_hits`, `n_items` (distinct items recommended).
    """
    holdout = Holdout.at(load_dated_events(spark, data_dir), TEST_FROM)
    model = materialize(nearest_items(holdout.training, max(sizes)), "neighbours")
    entries = holdout.entries(
        "k",
        sizes,
        lambda k: rank_unseen(holdout.served, model.filter(model.rnk <= k), top_k),
    )
    totals = entries.groupBy("k").agg(
        count_distinct(when(col("hit"), col("user_id"))).alias("n_users_hit"),
        count_if("hit").alias("n_hits"),
        count_distinct("item_id").alias("n_items"),
    )
    return holdout.report(totals, sizes)


def backtest_model_age(
    spark: SparkSession,
    data_dir: str,
    model_dates: Sequence[date] = MODEL_DATES,
    top_k: int = LIST_LENGTH,
) -> DataFrame:
    """Backtest models with different training cutoffs against the same users and held-out ratings.

    Columns: `model_date`, `n_users`, `n_served` (users who receive recommendations), `n_users_hit`, `n_hits`.
    """
    holdout = Holdout.at(load_dated_events(spark, data_dir), TEST_FROM)

    def recommend_for_model_date(day: date) -> DataFrame:
        model = cosine_model(
            holdout.training.filter(col("first_at") < utc_midnight(day))
        )
        return rank_unseen(holdout.served, model, top_k)

    totals = (
        holdout.entries("model_date", model_dates, recommend_for_model_date)
        .groupBy("model_date", "user_id")
        .agg(count_if("hit").alias("hits"))
        .groupBy("model_date")
        .agg(
            count("*").alias("n_served"),
            count_if(col("hits") > 0).alias("n_users_hit"),
            F.sum("hits").alias("n_hits"),
        )
    )
    return holdout.report(totals, model_dates)


def evaluate_last_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a leave-last-out evaluation: hold out each user's latest item by first rating time and report its rank.

    Only users with at least two items are evaluated. Columns: `user_id`, the held-out `item_id`, `n_candidates`,
    `rnk` (null if the item is not a candidate).
    """
    pairs = materialize(
        deduplicate_with_first_timestamp(load_dated_events(spark, data_dir)), "pairs"
    )
    latest = pairs.groupBy("user_id").agg(
        F.max(struct("first_at", "item_id"))["item_id"].alias("target"),
        count("*").alias("n_items"),
    )
    training = materialize(
        pairs.join(latest, "user_id").filter("n_items = 1 OR item_id != target"),
        "known",
    )
    test_user_ratings = training.filter("n_items > 1")
    join_keys = ["user_id", "target"]
    results = (
        test_user_ratings.select(*join_keys)
        .distinct()
        .join(
            rank_target_items(test_user_ratings, cosine_model(training)),
            join_keys,
            "left",
        )
    )
    return results.fillna({"n_candidates": 0}).withColumnRenamed("target", "item_id")


def item_exposure(
    spark: SparkSession, data_dir: str, top_k: int = LIST_LENGTH
) -> DataFrame:
    """Measure catalog coverage and popularity bias from each rated item's recommendation frequency and rank.

    Columns: `item_id`, `n_raters`, `n_lists` (times recommended), `n_first` (times ranked first), `mean_rnk`,
    `share` (fraction of all recommendations).
    """
    ratings = load_event_ratings(spark, data_dir)
    item_stats = (
        rank_unseen(ratings, cosine_model(ratings), top_k)
        .groupBy("item_id")
        .agg(
            count("*").alias("n_lists"),
            count_if(col("rnk") == 1).alias("n_first"),
            avg("rnk").alias("mean_rnk"),
        )
    )
    item_stats = materialize(item_stats, "exposure")
    n_recommendations = item_stats.agg(F.sum("n_lists")).first()[0] or 1
    exposure = (
        count_raters_per_item(ratings)
        .join(item_stats, "item_id", "left")
        .fillna(0, ["n_lists", "n_first"])
    )
    return exposure.withColumn("share", col("n_lists") / n_recommendations)
