"""Recommendation lists built from the rating log with the cosine similarity model."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from corater.operators.audiences import get_top_users
from corater.operators.diversity import diversify
from corater.operators.explanations import explained_lists
from corater.operators.lists import (
    answer_requests,
    complete_baskets,
    rank_eligible_items,
    explode_item_genres,
    rank_with_fallback,
    predict_ratings,
)
from corater.operators.neighbours import nearest_items
from corater.operators.ratings import USER_ITEM_KEY, apply_time_decay, has_user_and_item
from corater.operators.recommender import recommend_tallied
from corater.operators.scoring import rank_unseen
from corater.operators.shelves import build_genre_shelves
from corater.operators.similarity import cosine_model
from corater.plans.inputs import (
    LIST_LENGTH,
    LoadResult,
    load_dated_events,
    load_event_ratings,
    load_ratings,
)
from corater.sources.stored import publish
from corater.sources.tables import RATING_TYPES, enforce_schema, read_table
from corater.sources.workspace import materialize, scratch_path


def publish_top_lists(
    events: DataFrame, table_path: str, top_k: int = LIST_LENGTH
) -> LoadResult:
    """Validate the rating schema, `publish` all users' recommendations, and return them with the invalid row count."""
    ratings, n_invalid = load_ratings(enforce_schema(events, RATING_TYPES))
    return LoadResult(
        publish(recommend_tallied(ratings, top_k=top_k), table_path), n_invalid
    )


def recommend_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job that publishes each user's top ten unrated items as a table.

    Candidates must share a rater with an item the user has rated. Columns: `user_id`, `item_id`, `score`,
    `rnk`.
    """
    return publish_top_lists(
        read_table(spark, data_dir, "rating_events"), scratch_path(spark, "top-ten")
    ).rows


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested number of recommendations for each request, using a model built on all users.

    A request with a null `top_k` gets all candidates, and one without a known user gets none. Columns: `request_id`,
    `user_id`, `item_id`, `score`, `rnk`.
    """
    ratings = load_event_ratings(spark, data_dir)
    return answer_requests(
        read_table(spark, data_dir, "list_requests"), ratings, cosine_model(ratings)
    )


def recommend_for_baskets(
    spark: SparkSession, data_dir: str, top_k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend items for each request's basket, without requiring an account or a rating history.

    The score sums the cosine similarities to the basket's distinct items. Columns: `request_id`, `item_id`, `score`,
    `rnk`.
    """
    weights = cosine_model(load_event_ratings(spark, data_dir))
    return complete_baskets(
        read_table(spark, data_dir, "list_requests"), weights, top_k
    )


def recommend_from_neighbours(
    spark: SparkSession, data_dir: str, n_neighbours: int = 20, top_k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend items from a stored model pruned to each item's nearest neighbours.

    Columns: `user_id`, `item_id`, `score`, `rnk`.
    """
    ratings = load_event_ratings(spark, data_dir)
    model = publish(
        nearest_items(ratings, n_neighbours), scratch_path(spark, "neighbours")
    )
    return rank_unseen(ratings, model, top_k)


def recommend_recent_tastes(
    spark: SparkSession,
    data_dir: str,
    half_life_days: int = 90,
    top_k: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend items from time-decayed ratings, so that recent preferences carry more weight.

    Age is relative to the user's own latest rating, so inactive users keep their recommendations. Columns:
    `user_id`, `item_id`, `score`, `rnk`.
    """
    ratings = materialize(
        apply_time_decay(
            load_dated_events(spark, data_dir), timedelta(days=half_life_days)
        ),
        "ratings",
    )
    return rank_unseen(ratings, cosine_model(ratings), top_k)


def explain_recommendations(
    spark: SparkSession, data_dir: str, n_reasons: int = 3, top_k: int = LIST_LENGTH
) -> DataFrame:
    """Return the rated items that contribute most to each recommendation, for 'because you rated' explanations.

    Columns: `user_id`, `item_id`, `score`, `rnk`, and per reason `source_item`, `contribution`, `reason_rnk`.
    """
    ratings = load_event_ratings(spark, data_dir)
    return explained_lists(ratings, cosine_model(ratings), top_k, n_reasons)


def recommend_with_fallback(
    spark: SparkSession, data_dir: str, top_k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend `top_k` items per member, falling back to popular items when their history is sparse or empty.

    Columns: `user_id`, `item_id`, `origin`, `score`, `rnk`. `origin` is `personal`, or `popular` for fallback
    items, which have a null score.
    """
    ratings = load_event_ratings(spark, data_dir)
    return rank_with_fallback(
        ratings, cosine_model(ratings), read_table(spark, data_dir, "members"), top_k
    )


def recommend_eligible(
    spark: SparkSession, data_dir: str, top_k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend only titles that are available and not in any of the user's muted genres.

    Items missing from `titles` are excluded. Columns: `user_id`, `item_id`, `score`, `rnk`.
    """
    ratings = load_event_ratings(spark, data_dir)
    titles = read_table(spark, data_dir, "titles")
    members = read_table(spark, data_dir, "members")
    return rank_eligible_items(ratings, cosine_model(ratings), titles, members, top_k)


def recommend_genre_shelves(
    spark: SparkSession, data_dir: str, n_shelves: int = 3, top_k: int = 5
) -> DataFrame:
    """Build each user's home page shelves: their highest-scoring genres, with the top unrated titles in each.

    Columns: `user_id`, `genre`, `shelf` (genre rank), `item_id`, `score`, `rnk`. A title can be on several shelves.
    """
    ratings = load_event_ratings(spark, data_dir)
    genres = explode_item_genres(read_table(spark, data_dir, "titles"))
    return build_genre_shelves(ratings, cosine_model(ratings), genres, n_shelves, top_k)


def diversify_lists(
    spark: SparkSession, data_dir: str, pool_size: int = 30, top_k: int = LIST_LENGTH
) -> DataFrame:
    """Greedily re-rank each user's top candidates for diversity, avoiding near-duplicate recommendations.

    Columns: `user_id`, `item_id`, `score`, `gain` (marginal gain when selected), `rnk` (selection order).
    """
    ratings = load_event_ratings(spark, data_dir)
    return diversify(ratings, cosine_model(ratings), pool_size, top_k)


def item_audiences(spark: SparkSession, data_dir: str, top_k: int = 100) -> DataFrame:
    """Return the `top_k` users to target in a campaign for each item.

    Columns: `item_id`, `user_id`, `score`, `rnk`, `reach` (the item's total number of candidate users before
    the `top_k` limit).
    """
    ratings = load_event_ratings(spark, data_dir)
    return get_top_users(ratings, cosine_model(ratings), top_k)


def predict_shown_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of each title shown to a user as the similarity-weighted mean of their other ratings.

    Columns: `user_id`, `item_id`, `n_sources`, `predicted` (null if the user has rated no similar item).
    """
    ratings = load_event_ratings(spark, data_dir)
    impressions = (
        read_table(spark, data_dir, "impressions")
        .filter(has_user_and_item())
        .select(*USER_ITEM_KEY)
    )
    return predict_ratings(
        impressions, ratings, materialize(cosine_model(ratings), "weights")
    )
