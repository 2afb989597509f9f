"""Offer allocation and title selection under capacity constraints."""

from pyspark.sql import DataFrame, SparkSession

from corater.operators.allocation import allocate
from corater.operators.coverage import select_greedy_cover
from corater.operators.scoring import candidate_scores
from corater.operators.similarity import compute_target_cosines
from corater.plans.inputs import load_event_ratings
from corater.sources.tables import read_table


def allocate_offers(
    spark: SparkSession, data_dir: str, quota: int | None = None
) -> DataFrame:
    """Allocate featured titles by descending score, with at most one offer per user and an equal quota per title.

    A user is eligible for a title if it is one of their candidates with a positive score. The default quota divides
    the eligible users evenly among those titles. Columns: `user_id`, `item_id`, `score`, `quota`.
    """
    ratings = load_event_ratings(spark, data_dir)
    weights = compute_target_cosines(
        ratings, read_table(spark, data_dir, "titles").filter("featured")
    )
    return allocate(candidate_scores(ratings, weights).filter("score > 0"), quota)


def choose_starter_titles(
    spark: SparkSession, data_dir: str, n_titles: int = 20
) -> DataFrame:
    """Greedily select titles for new users to rate, each covering the most users who rated no earlier selection.

    Columns: `rnk`, `item_id`, `n_raters`, `n_new` (newly covered users), and the cumulative user `coverage`.
    """
    return select_greedy_cover(load_event_ratings(spark, data_dir), n_titles)
