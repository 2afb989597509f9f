"""Test that estimates and fitted models depend only on the ratings, not on size limits or partition count."""

import numpy as np
import pyarrow as pa
import pytest

from corater.concurrency import map_concurrently
from corater.learning.factors import RatingModel
from corater.learning.implicit import PreferenceModel
from corater.learning.tastes import fit_taste_clusters
from corater.operators.estimates import estimate_cosine_similarity
from corater.operators.linalg import compute_leading_factors
from corater.operators.quantiles import compute_score_quantiles
from corater.operators.similar_users import find_nearest_users
from corater.operators.similarity import cosine_model
from corater.sources.workspace import materialize
from tests.comparison import rows
from tests.conftest import LARGE_SCALE_SETTINGS


def dot_products(ratings):
    vectors = np.array(
        [
            vector
            for _, vector in rows(compute_leading_factors(cosine_model(ratings), 6))
        ]
    )
    return vectors @ vectors.T


RESULTS = {
    "nearest users": lambda ratings: rows(find_nearest_users(ratings, 5, window=40)),
    "item vectors": dot_products,
    "preference lists": lambda ratings: rows(
        PreferenceModel.fit(ratings, rank=4).recommend(ratings, 3)
    ),
    "taste groups": lambda ratings: rows(
        fit_taste_clusters(ratings, 5, iterations=2).users
    ),
    "rating factors": lambda ratings: rows(
        RatingModel.fit(ratings, 2, 2, factor_penalty=1).predict(ratings)
    ),
    "score cutoffs": lambda ratings: rows(
        compute_score_quantiles(ratings, cosine_model(ratings), [50, 90])
    ),
    "similar items": lambda ratings: rows(
        estimate_cosine_similarity(ratings, sketch_bits=5)
    ),
}


@pytest.fixture(scope="module")
def table():
    """Return an Arrow table of ratings for 300 users and 80 items, with four taste clusters."""
    rng = np.random.default_rng(0)
    same_cluster = np.arange(300)[:, None] % 4 == np.arange(80) % 4
    users, items = np.nonzero(
        rng.random(same_cluster.shape) < np.where(same_cluster, 0.5, 0.03)
    )
    return pa.table(
        {
            "user_id": users,
            "item_id": items,
            "rating": rng.integers(1, 11, len(users)).astype(float),
        }
    )


@pytest.mark.parametrize("name", RESULTS)
def test_results_are_invariant_to_size_limits_and_partitioning(spark, table, name):
    session = spark.newSession()
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in (LARGE_SCALE_SETTINGS | shuffle_conf).items():
        session.conf.set(key, value)
    inputs = [
        spark.createDataFrame(table),
        session.createDataFrame(table[::-1]).repartition(5),
    ]
    expected, actual = map_concurrently(
        spark, lambda ratings: RESULTS[name](materialize(ratings, "ratings")), inputs
    )
    assert len(expected)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-4)


def test_raises_when_eigenvectors_do_not_converge(large_scale_spark, table):
    with pytest.raises(RuntimeError, match="No eigenvectors within"):
        compute_leading_factors(
            cosine_model(large_scale_spark.createDataFrame(table)), 6, max_steps=2
        )
