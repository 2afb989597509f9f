"""Model training and inference on the rating event log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from corater.functions.instants import utc_midnight
from corater.learning.factors import RatingModel
from corater.learning.implicit import PreferenceModel
from corater.learning.openings import OpeningModel, add_impression_features
from corater.learning.regression import fit_biases, fit_item_weights
from corater.learning.suspects import score_accounts
from corater.learning.tastes import fit_taste_clusters
from corater.operators.graph import union_as_nodes
from corater.operators.linalg import compute_leading_factors
from corater.operators.ratings import (
    USER_ITEM_KEY,
    RATING_SCALE,
    dedupe_ratings,
    count_raters_per_item,
    filter_valid_ratings,
)
from corater.operators.similarity import cosine_model
from corater.plans.inputs import (
    LIST_LENGTH,
    TEST_FROM,
    load_dated_events,
    load_event_ratings,
)
from corater.sources.layouts import WEIGHTS
from corater.sources.stored import publish
from corater.sources.tables import read_table
from corater.sources.text import write_stage
from corater.sources.workspace import materialize, scratch_path


def learn_rating_biases(
    spark: SparkSession, data_dir: str, penalty: float = 3
) -> DataFrame:
    """Fit user and item biases, which separate a user's rating tendency from an item's quality.

    Uses the latest in-range rating per user and item. Columns: `kind`, `node_id`, `n_ratings`, `bias`.
    """
    biases = fit_biases(_latest_valid_ratings(spark, data_dir), penalty)
    return union_as_nodes(biases.users, biases.items)


def learn_rating_factors(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train and save a latent factor model on ratings before `test_from`, then predict the held-out ratings.

    Columns: `user_id`, `item_id`, `rating`, `predicted`.
    """
    ratings = _latest_valid_ratings(spark, data_dir)
    is_train = col("rated_at") < utc_midnight(test_from)
    model_path = scratch_path(spark, "rating-model")
    RatingModel.fit(ratings.filter(is_train)).save(model_path)
    return RatingModel.load(spark, model_path).predict(
        ratings.filter(~is_train).select(*USER_ITEM_KEY, "rating")
    )


def learn_implicit_lists(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    top_k: int = LIST_LENGTH,
) -> DataFrame:
    """Train and save an implicit feedback model on events before `test_from`, then recommend unseen items per user.

    Columns: `user_id`, `rnk`, `item_id`, `score`.
    """
    train_events = load_dated_events(spark, data_dir).filter(
        col("rated_at") < utc_midnight(test_from)
    )
    rated = materialize(train_events.select(*USER_ITEM_KEY).distinct(), "ratings")
    model_path = scratch_path(spark, "preference-model")
    PreferenceModel.fit(rated).save(model_path)
    return (
        PreferenceModel.load(spark, model_path)
        .recommend(rated, top_k)
        .select("user_id", "rnk", "item_id", "score")
    )


def learn_item_weights(
    spark: SparkSession, data_dir: str, penalty: float = 100
) -> DataFrame:
    """Fit item-item weights by regression and write them as a weights folder that the scoring stages can read.

    Columns: `item_a`, `item_b`, `weight`, for all pairs of distinct items. Weights can be negative and
    asymmetric.
    """
    weights = fit_item_weights(load_event_ratings(spark, data_dir), penalty)
    write_stage(weights, scratch_path(spark, "learnt-weights"), WEIGHTS)
    return weights


def learn_item_vectors(spark: SparkSession, data_dir: str, rank: int = 16) -> DataFrame:
    """Compute low-rank item embeddings whose dot products approximate the cosine similarity matrix.

    Columns: `item_id`, `n_raters`, `vector`.
    """
    ratings = load_event_ratings(spark, data_dir)
    return count_raters_per_item(ratings).join(
        compute_leading_factors(cosine_model(ratings), rank), "item_id"
    )


def learn_taste_groups(
    spark: SparkSession, data_dir: str, n_groups: int = 12
) -> DataFrame:
    """Cluster users by taste, save the centroids and return each user's cluster assignment.

    Columns: `user_id`, `n_items`, `group_id`, `distance` (squared distance to the centroid).
    """
    clusters = fit_taste_clusters(load_event_ratings(spark, data_dir), n_groups)
    publish(clusters.means, scratch_path(spark, "taste-means"))
    return clusters.users


def learn_open_probability(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train and save an open probability model on data available before `test_from`, then score later impressions.

    Columns: `impression_id`, `opened` (the observed label), `probability`.
    """
    cutoff = utc_midnight(test_from)
    received = filter_valid_ratings(
        read_table(spark, data_dir, "rating_events")
    ).filter(col("received_at") < cutoff)
    ratings = materialize(dedupe_ratings(received), "ratings")
    impressions = read_table(spark, data_dir, "impressions").distinct()
    features = materialize(add_impression_features(impressions, ratings), "features")
    model_path = scratch_path(spark, "opening-model")
    OpeningModel.fit(
        features.filter((col("shown_at") < cutoff) & isnotnull("opened"))
    ).save(spark, model_path)
    predictions = OpeningModel.load(spark, model_path).predict(
        features.filter(col("shown_at") >= cutoff)
    )
    return predictions.select("impression_id", "opened", "probability")


def learn_suspect_raters(
    spark: SparkSession, data_dir: str, threshold: float = 1.5
) -> DataFrame:
    """Score each account for signs of a shilling attack, so that suspect accounts can be excluded from the model.

    Columns: `user_id`, `n_ratings`, `target_item`, the signals of `score_accounts`, `is_member`, `score`, `is_suspect`.
    """
    members = read_table(spark, data_dir, "members")
    return score_accounts(
        _latest_valid_ratings(spark, data_dir),
        members,
        RATING_SCALE[1] - 0.5,
        threshold,
    )


def _latest_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_events = load_dated_events(spark, data_dir).filter(
        col("rating").between(*RATING_SCALE)
    )
    latest = dedupe_ratings(
        valid_events.select(*USER_ITEM_KEY, "rating", "rated_at", "event_id"),
        order_by=["rated_at", "event_id"],
    )
    return materialize(latest.drop("event_id"), "grades")
