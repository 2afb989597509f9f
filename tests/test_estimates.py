"""Test the approximate operators on inputs large enough to trigger approximation."""

import numpy as np
import pyarrow as pa
import pytest

from corater.operators.audiences import get_top_users
from corater.operators.estimates import (
    find_frequent_pairs,
    build_monthly_rater_sketches,
    estimate_distinct_raters,
    estimate_cosine_similarity,
)
from corater.operators.quantiles import compute_score_quantiles
from corater.operators.similar_users import (
    find_nearest_users,
    find_near_duplicate_users,
)
from corater.settings import MAX_BROADCAST_ROWS, TILE_ROWS
from tests.brute_force import cosines
from tests.comparison import rows
from tests.examples import make_ratings_df


@pytest.fixture(scope="module")
def rated():
    """Return an interaction matrix of 20,000 users by 12 items of decreasing popularity, with two taste clusters."""
    rng = np.random.default_rng(0)
    same_cluster = np.arange(20_000)[:, None] % 2 == np.arange(12) % 2
    return (
        rng.random(same_cluster.shape)
        < np.where(same_cluster, 0.9, 0.05) * 0.8 ** np.arange(12)
    ).astype(float)


@pytest.fixture
def small_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    session.conf.set(TILE_ROWS.key, "1")
    return session


def make_user_items_df(spark, interaction_matrix):
    users, items = np.nonzero(interaction_matrix)
    return spark.createDataFrame(pa.table({"user_id": users, "item_id": items}))


def make_single_weight_df(spark):
    return spark.createDataFrame(
        [(1, 2, 1.0)], "item_a bigint, item_b bigint, weight double"
    )


def shuffled_bytes(plan):
    """Return the total uncompressed bytes shuffled by the Exchange nodes of an executed plan."""
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        shuffled_bytes(plan.children().apply(n)) for n in range(plan.children().size())
    )


def test_sketches_stay_small_and_merge_across_months(spark):
    months = "explode(array(timestamp'2024-01-15 00:00:00Z', timestamp'2024-02-15 00:00:00Z')) AS rated_at"
    sketches_df = build_monthly_rater_sketches(
        spark.range(100_000).selectExpr("id AS user_id", "1L AS item_id", months)
    )
    assert max(len(row.sketch) for row in sketches_df.collect()) < 70_000
    estimates = dict(rows(estimate_distinct_raters(sketches_df), "period", "raters"))
    assert estimates == pytest.approx(
        dict.fromkeys(["2024-01", "2024-02", "all"], 100_000), rel=0.05
    )


def test_estimated_cosine_similarity_is_within_tolerance(spark, rated):
    exact = cosines(rated.T)
    estimates = {
        (a, b): weight
        for a, b, weight in rows(
            estimate_cosine_similarity(make_user_items_df(spark, rated), 11)
        )
    }
    similar_pairs = {
        (a, b): exact[a, b] for a, b in np.argwhere(np.triu(exact, 1) >= 0.25)
    }
    assert {pair: estimates[pair] for pair in similar_pairs} == pytest.approx(
        similar_pairs, rel=0.2
    )


def test_sketches_are_not_shuffled_per_item_pair(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS.key, 0)
    # All 60 items have the same 2,000 raters. Their sketches total 1 MB;
    # shuffling one sketch for each of the 1,770 pairs would take 28 MB.
    similarity_df = estimate_cosine_similarity(
        session.range(60 * 2000).selectExpr(
            "id DIV 60 AS user_id", "id % 60 AS item_id"
        )
    )
    assert rows(similarity_df) == [
        (a, b, 1.0) for a in range(60) for b in range(a + 1, 60)
    ]
    plan = similarity_df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    assert 0 < shuffled_bytes(plan) < 4_000_000


def test_user_rating_entire_catalog_does_not_cause_pair_explosion(spark):
    # Items 2k and 2k + 1 share 150 raters. One extra user rates all 2,500 items, giving three million possible pairs.
    user_items_df = spark.range(2500 * 150).selectExpr(
        "id DIV 300 * 150 + id % 150 AS user_id", "id DIV 150 AS item_id"
    )
    similarity_pdf = estimate_cosine_similarity(
        user_items_df.union(spark.range(2500).selectExpr("-1L", "id"))
    ).toPandas()
    assert len(similarity_pdf) < 30_000
    assert sorted(similarity_pdf[similarity_pdf.weight > 0.15].values.tolist()) == [
        [k, k + 1, 1.0] for k in range(0, 2500, 2)
    ]


def test_item_pruning_preserves_frequent_pairs(spark, rated):
    counts = np.triu(rated.T @ rated, 1)
    assert rated.sum(axis=0).min() < 0.03 * counts.sum()
    expected = [
        (a, b, counts[a, b], counts.sum())
        for a, b in np.argwhere(counts >= 0.03 * counts.sum())
    ]
    assert (
        rows(find_frequent_pairs(make_user_items_df(spark, rated), 0.03))
        == expected
        != []
    )


def test_quantiles_are_within_tolerance_when_scores_exceed_summary_size(small_batches):
    ratings_df = small_batches.range(1, 50_001).selectExpr(
        "id AS user_id", "1L AS item_id", "double(id) AS rating"
    )
    quantiles = rows(
        compute_score_quantiles(
            ratings_df, make_single_weight_df(small_batches), [0, 50, 99, 100]
        )
    )
    assert [row[:3] for row in quantiles] == [
        (2, pct, 50_000) for pct in (0, 50, 99, 100)
    ]
    assert [row[3] for row in quantiles] == pytest.approx(
        [0, 25_000, 49_500, 50_000], abs=125
    )


def test_audiences_are_exact_across_many_blocks(small_batches):
    ratings_df = small_batches.range(5000).selectExpr(
        "id AS user_id", "1L AS item_id", "double(id DIV 2) AS rating"
    )
    audience_df = get_top_users(ratings_df, make_single_weight_df(small_batches), 3)
    assert rows(audience_df, "rnk", "user_id", "reach") == [
        (1, 4998, 5000),
        (2, 4999, 5000),
        (3, 4996, 5000),
    ]


def test_finds_all_pairs_in_large_group_of_near_duplicate_users(spark):
    ratings = [
        (user, item, 1.0) for user in range(60) for item in range(10 if user else 11)
    ]
    counts_df = (
        find_near_duplicate_users(make_ratings_df(spark, ratings), 10)
        .distinct()
        .groupBy("n_common", "jaccard")
        .count()
    )
    assert rows(counts_df) == [(10, 10 / 11, 59), (10, 1.0, 59 * 58 // 2)]


def test_returns_all_available_neighbours_up_to_k(either_spark):
    ratings = [(user, 0, 1.0) for user in range(20)] + [
        (0, 1, 1.0),
        (20, 1, 1.0),
        (21, 2, 1.0),
    ]
    neighbours_df = find_nearest_users(
        make_ratings_df(either_spark, ratings), 5, orderings=1, window=3
    )
    assert dict(rows(neighbours_df.groupBy("user_id").count())) == {
        **dict.fromkeys(range(20), 5),
        20: 1,
    }
    assert rows(neighbours_df.where("user_id = 20")) == [
        (20, 1, 0, float(np.float32(0.5**0.5)))
    ]


def test_users_with_identical_long_histories_are_mutual_nearest_neighbours(
    either_spark,
):
    identical_histories = [
        (user, item, 1.0) for user in (-1, 5000) for item in range(3000)
    ]
    other_histories = [
        (user, item, 1.0) for user in range(1500) for item in (0, user % 50)
    ]
    neighbours_df = find_nearest_users(
        make_ratings_df(either_spark, identical_histories + other_histories), 3
    )
    assert rows(neighbours_df.where("user_id IN (-1, 5000) AND rnk = 1")) == [
        (-1, 1, 5000, 1.0),
        (5000, 1, -1, 1.0),
    ]
