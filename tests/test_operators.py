"""Unit tests for each operator of the recommendation job, using the example dataset."""

import pytest

import corater
from tests.comparison import rows
from tests.examples import (
    CATALOG,
    RATINGS,
    collect_ranked_lists,
    make_catalog_df,
    make_ratings_df,
)

COUNTS = {
    (101, 101): 4,
    (101, 102): 2,
    (101, 103): 2,
    (102, 102): 2,
    (102, 103): 1,
    (103, 103): 2,
    (104, 104): 1,
}
COSINES = {
    **dict.fromkeys(COUNTS, 1.0),
    (101, 102): 0.707107,
    (101, 103): 0.707107,
    (102, 103): 0.5,
}
CANDIDATES = {
    1: [(103, 5.03553)],
    3: [(102, 3.41421)],
    4: [(102, 1.06066), (103, 1.06066)],
}
COMPLETE_LISTS = {
    1: [(103, 5.03553), (104, 0)],
    2: [(104, 0)],
    3: [(102, 3.41421), (104, 0)],
    4: [(102, 1.06066), (103, 1.06066), (104, 0)],
    10: [(101, 0), (102, 0), (103, 0)],
}


def symmetrize(cells):
    return cells | {(b, a): value for (a, b), value in cells.items()}


def collect_cells(matrix, value_col="weight"):
    return {
        (a, b): value for a, b, value in rows(matrix, "item_a", "item_b", value_col)
    }


def test_user_vectors_preserve_duplicates_and_round_trip(spark):
    ratings = [*RATINGS, (1, 101, 5.0), (1, 101, 1.0)]
    vectors = corater.user_vectors(make_ratings_df(spark, ratings))
    assert dict(rows(vectors))[1] == [(101, 1.0), (101, 5.0), (101, 5.0), (102, 3.0)]
    assert rows(
        corater.item_ratings(vectors), "user_id", "item_id", "rating"
    ) == sorted(ratings)


def test_item_pair_counts_match_cooccurrence(either_spark):
    ratings = make_ratings_df(either_spark)
    counts = (
        corater.item_pairs(corater.user_vectors(ratings))
        .groupBy("item_a", "item_b")
        .count()
    )
    assert (
        collect_cells(counts, "count")
        == collect_cells(corater.cooccurrence(ratings), "cnt")
        == symmetrize(COUNTS)
    )


def test_duplicate_ratings_multiply_counts(either_spark):
    counts = collect_cells(
        corater.cooccurrence(make_ratings_df(either_spark, [*RATINGS, (1, 101, 1.0)])),
        "cnt",
    )
    assert counts == symmetrize(COUNTS | {(101, 101): 7, (101, 102): 3})


def test_anchors_filter_item_a(either_spark):
    counts = corater.cooccurrence(
        make_ratings_df(either_spark), make_catalog_df(either_spark, [102, 102, 999])
    )
    assert rows(counts) == [(102, 101, 2), (102, 102, 2), (102, 103, 1)]


def test_chained_stages_produce_ranked_candidates(either_spark):
    ratings = make_ratings_df(either_spark)
    counts = corater.cooccurrence(ratings)
    support = corater.item_support(counts)
    weights = corater.cosine_similarity(counts, support)
    partials = corater.partial_products(weights, ratings)
    scores = corater.score_items(partials)
    assert rows(support) == [(101, 4), (102, 2), (103, 2), (104, 1)]
    assert collect_cells(weights) == pytest.approx(symmetrize(COSINES), abs=1e-6)
    assert (partials.count(), scores.count()) == (25, 13)
    assert (
        collect_ranked_lists(corater.rank_items(corater.exclude_seen(scores, ratings)))
        == CANDIDATES
    )


@pytest.mark.parametrize("policy", ["standard", "legacy"])
def test_policies_agree_on_valid_catalog(spark, policy):
    weights = corater.dense_similarity(
        corater.cooccurrence(make_ratings_df(spark)), make_catalog_df(spark), policy
    )
    zeros = {(a, b): 0 for a in CATALOG for b in CATALOG}
    assert collect_cells(weights) == pytest.approx(
        zeros | symmetrize(COSINES), abs=1e-6
    )


@pytest.mark.parametrize("top_k", [None, 4])
def test_extreme_scores_follow_spark_sort_order(either_spark, top_k):
    cells = [
        (1, 2, 0.0),
        (1, 3, -0.0),
        (1, 4, 0.0),
        (1, 5, 1e30),
        (1, 6, -1e30),
        (1, 7, float("nan")),
    ]
    weights = either_spark.createDataFrame(
        cells, "item_a bigint, item_b bigint, weight double"
    )
    ranked = corater.rank_unseen(
        make_ratings_df(either_spark, [(9, 1, 1e30)]), weights, top_k
    )
    assert [item for _, item in rows(ranked, "rnk", "item_id")] == [7, 5, 2, 3, 4, 6][
        :top_k
    ]


def test_dedupe_keeps_highest_or_latest_rating(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 9.0, None), (1, 1, 2.0, 5), (1, 1, 3.0, 5), (1, 1, 4.0, 1)],
        "user_id bigint, item_id bigint, rating double, at int",
    )
    assert rows(corater.dedupe_ratings(ratings)) == [(1, 1, 9.0)]
    assert rows(corater.dedupe_ratings(ratings, order_by=["at"])) == [(1, 1, 3.0, 5)]


def test_tagged_union_fills_missing_columns(spark):
    union = corater.tagged_union(
        {"S": make_ratings_df(spark, RATINGS[:1]), "C": make_catalog_df(spark, [7, 7])}
    )
    assert rows(union) == [
        ("C", None, 7, None),
        ("C", None, 7, None),
        ("S", 1, 101, 5.0),
    ]
