"""Brute-force reference checks, using dense matrices, for jobs that cannot be expressed in SQL.

`check_<job>` takes the job's result as a pandas DataFrame and the directory of its input tables.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd

from corater.plans import batch_sql, inputs_sql
from corater.plans.inputs_sql import EVENT_RATINGS, TEST_FROM, build_query
from tests.comparison import run_sql

_SPLIT_RATINGS_SQL = f"""SELECT user_id, item_id, rating, rated_at < {TEST_FROM} AS is_training FROM dated
    WHERE rating BETWEEN 1 AND 10
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, event_id DESC) = 1"""


class Matrix(NamedTuple):
    """Dense user-item rating matrix; `rated` is 1 where a rating exists and 0 elsewhere."""

    users: np.ndarray
    items: np.ndarray
    rated: np.ndarray
    ratings: np.ndarray

    @classmethod
    def of(cls, data_dir: str, sql: str = "SELECT * FROM ratings") -> "Matrix":
        df = query(data_dir, sql)
        users, user_idx = np.unique(df.user_id, return_inverse=True)
        items, item_idx = np.unique(df.item_id, return_inverse=True)
        rated, ratings = np.zeros((2, len(users), len(items)))
        rated[user_idx, item_idx], ratings[user_idx, item_idx] = 1, df.rating
        return cls(users, items, rated, ratings)

    def rows(self, user_ids) -> np.ndarray:
        return np.searchsorted(self.users, user_ids)

    def columns(self, item_ids) -> np.ndarray:
        return np.searchsorted(self.items, item_ids)

    def cosines(self) -> np.ndarray:
        return cosines(self.rated.T)

    def scores(self) -> np.ndarray:
        """Return the user-item recommendation scores, with NaN for items that are not candidates."""
        weights = self.cosines()
        return np.where(
            (self.rated @ weights > 0) & (self.rated == 0),
            round_to_float32(self.ratings @ weights),
            np.nan,
        )

    def nodes(self, result: pd.DataFrame) -> pd.DataFrame:
        """Return the result sorted with users before items, asserting that its nodes match the matrix exactly."""
        nodes = result.sort_values(["kind", "node_id"], ascending=[False, True])
        assert nodes.kind.tolist() == ["user"] * len(self.users) + ["item"] * len(
            self.items
        )
        assert nodes.node_id.tolist() == [*self.users, *self.items]
        return nodes


def query(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(build_query(EVENT_RATINGS, sql), data_dir).to_pandas()


def round_to_float32(values: np.ndarray) -> np.ndarray:
    return values.astype(np.float32).astype(np.float64)


def cosines(indicators: np.ndarray) -> np.ndarray:
    sizes = indicators.sum(axis=1)
    return round_to_float32(indicators @ indicators.T / np.sqrt(np.outer(sizes, sizes)))


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def check_diversify_lists(result, data_dir):
    matrix = Matrix.of(data_dir)
    weights, expected = matrix.cosines(), []
    for user, scores in zip(matrix.users, matrix.scores(), strict=True):
        candidates = sorted(
            sorted(np.flatnonzero(scores > 0), key=(-scores).__getitem__)[:30]
        )
        selected = []
        while candidates and len(selected) < 10:
            gains = scores[candidates] * (
                1 - weights[np.ix_(selected, candidates)].max(axis=0, initial=0)
            )
            selected.append(candidates.pop(gains.argmax()))
            expected.append(
                (
                    user,
                    matrix.items[selected[-1]],
                    scores[selected[-1]],
                    gains.max(),
                    len(selected),
                )
            )
    assert (
        list(result.sort_values(["user_id", "rnk"]).itertuples(index=False)) == expected
    )


def check_compare_legacy_lists(result, data_dir):
    def get_top_items(sql):
        ranked = run_sql(
            f"FROM ({sql}) WHERE rnk <= 10 ORDER BY rnk", data_dir
        ).to_pandas()
        return ranked.groupby("user_id").item_id.agg(list).to_dict()

    standard = get_top_items(batch_sql.ALL_UNSEEN_ITEMS)
    legacy = get_top_items(batch_sql.LEGACY_UNSEEN_ITEMS)
    assert sorted(result.user_id) == sorted(standard)
    for row in result.itertuples():
        new, old = standard[row.user_id], legacy.get(row.user_id, [])
        common = set(new) & set(old)
        assert (list(row.standard_items), list(row.legacy_items)) == (new, old)
        assert (row.n_common, row.n_moved) == (
            len(common),
            sum(new.index(i) != old.index(i) for i in common),
        )
        assert (row.cause is None) == (new == old)


def check_rating_core(result, data_dir):
    core = query(data_dir, "SELECT * FROM ratings")
    previous_size = None
    while previous_size != len(core):
        previous_size = len(core)
        for key in ("user_id", "item_id"):
            core = core[core.groupby(key).rating.transform("size") >= 3]
    assert sorted(result.itertuples(index=False)) == sorted(
        core.itertuples(index=False)
    )


def check_rating_graph_rank(result, data_dir):
    matrix = Matrix.of(data_dir)
    edges = matrix.rated
    n_nodes = sum(matrix.rated.shape)
    user_ranks, item_ranks = (np.full(count, 1 / n_nodes) for count in edges.shape)
    for _ in range(20):
        to_users = edges @ (item_ranks / edges.sum(axis=0))
        to_items = (user_ranks / edges.sum(axis=1)) @ edges
        user_ranks = 0.15 / n_nodes + 0.85 * to_users
        item_ranks = 0.15 / n_nodes + 0.85 * to_items
    np.testing.assert_allclose(
        matrix.nodes(result).mass, [*user_ranks, *item_ranks], rtol=1e-9
    )


def check_featured_walks(result, data_dir):
    matrix = Matrix.of(data_dir)
    seeds = np.intersect1d(
        query(data_dir, "SELECT item_id FROM titles WHERE featured").item_id,
        matrix.items,
    )
    edges = matrix.rated
    mass = restart = np.eye(len(matrix.items))[matrix.columns(seeds)]
    for _ in range(10):
        mass = (
            0.85 * ((mass / edges.sum(axis=0)) @ edges.T / edges.sum(axis=1)) @ edges
            + 0.15 * restart
        )
    seed_idx, item_idx = np.nonzero(mass)
    result = result.sort_values(["seed_item", "item_id"])
    assert (result.seed_item.tolist(), result.item_id.tolist()) == (
        list(seeds[seed_idx]),
        list(matrix.items[item_idx]),
    )
    np.testing.assert_allclose(result.mass, mass[seed_idx, item_idx], rtol=1e-9)


def check_approx_item_support(result, data_dir):
    exact = query(
        data_dir,
        """SELECT item_id, period, count(DISTINCT user_id) AS n
        FROM (SELECT *, unnest([strftime(rated_at, '%Y-%m'), 'all']) AS period FROM dated) GROUP BY 1, 2""",
    )
    joined = exact.merge(result, validate="1:1")
    assert len(joined) == len(exact) == len(result)
    assert ((joined.raters - joined.n).abs() <= np.maximum(0.05 * joined.n, 2)).all()


def check_approx_similarity(result, data_dir):
    matrix = Matrix.of(data_dir)
    weights = matrix.cosines()
    exact = weights[matrix.columns(result.item_a), matrix.columns(result.item_b)]
    assert (
        (result.item_a < result.item_b).all()
        and result.weight.between(0.15, 1).all()
        and (exact > 0).all()
    )
    assert (exact >= 0.25).sum() >= 0.95 * (np.triu(weights, 1) >= 0.25).sum()
    assert ((result.weight - exact).abs() <= 0.2 * exact).mean() >= 0.95


def check_approx_frequent_pairs(result, data_dir):
    matrix = Matrix.of(data_dir)
    counts = np.triu(matrix.rated.T @ matrix.rated, 1)
    total = counts.sum()
    expected = [
        (*matrix.items[pair], counts[*pair], total)
        for pair in np.argwhere(counts >= 0.00025 * total)
    ]
    assert sorted(result.itertuples(index=False)) == expected


def check_approx_score_quantiles(result, data_dir):
    matrix = Matrix.of(data_dir)
    scores = {
        item: column[~np.isnan(column)]
        for item, column in zip(matrix.items, matrix.scores().T, strict=True)
    }
    expected = [
        (item, pct, len(values))
        for item, values in scores.items()
        if len(values)
        for pct in (50, 90, 99)
    ]
    assert (
        sorted(result[["item_id", "pct", "n_users"]].itertuples(index=False))
        == expected
    )
    for row in result.itertuples():
        values = scores[row.item_id]
        assert row.cutoff in values
        assert 100 * (values <= row.cutoff).mean() >= row.pct - 0.5
        assert 100 * (values < row.cutoff).mean() <= row.pct + 0.5


def check_approx_twin_users(result, data_dir):
    matrix = Matrix.of(
        data_dir,
        "SELECT * FROM ratings QUALIFY count(*) OVER (PARTITION BY user_id) >= 10",
    )
    intersection = matrix.rated @ matrix.rated.T
    sizes = matrix.rated.sum(axis=1)
    union = sizes[:, None] + sizes - intersection
    pairs = np.argwhere(np.triu(5 * intersection >= 4 * union, 1))
    expected = {
        (*matrix.users[pair], intersection[*pair], intersection[*pair] / union[*pair])
        for pair in pairs
    }
    actual = set(result.itertuples(index=False))
    assert len(actual) == len(result) >= 0.95 * len(expected)
    assert {row for row in expected if row[-1] == 1} <= actual <= expected


def check_approx_nearest_users(result, data_dir):
    matrix = Matrix.of(data_dir)
    exact = cosines(matrix.rated)
    np.fill_diagonal(exact, 0)
    result = result.sort_values(
        ["user_id", "similarity", "neighbour_id"], ascending=[True, False, True]
    )
    user_idx = matrix.rows(result.user_id)
    neighbour_idx = matrix.rows(result.neighbour_id)
    assert not result.duplicated(["user_id", "neighbour_id"]).any()
    assert (result.similarity > 0).all() and (
        result.similarity == exact[user_idx, neighbour_idx]
    ).all()
    assert (result.rnk == result.groupby("user_id").cumcount() + 1).all()
    assert (
        np.bincount(user_idx, minlength=len(exact))
        == np.minimum((exact > 0).sum(axis=1), 10)
    ).all()
    similarity_ratio = result.similarity.sum() / np.sort(exact, axis=1)[:, -10:].sum()
    assert similarity_ratio >= 0.9
    return similarity_ratio


def check_learn_rating_biases(result, data_dir):
    matrix = Matrix.of(data_dir, _SPLIT_RATINGS_SQL)
    rated = matrix.rated
    errors = matrix.ratings - rated * matrix.ratings.sum() / rated.sum()
    user_errors = errors.sum(axis=1)
    item_errors = errors.sum(axis=0)
    n_user = rated.sum(1)
    n_item = rated.sum(0)
    item_biases = np.zeros(len(matrix.items))
    for _ in range(500):
        user_biases = (user_errors - rated @ item_biases) / (n_user + 3)
        item_biases = (item_errors - user_biases @ rated) / (n_item + 3)
    nodes = matrix.nodes(result)
    assert nodes.n_ratings.tolist() == [*n_user, *n_item]
    np.testing.assert_allclose(nodes.bias, [*user_biases, *item_biases], atol=2e-3)


def check_learn_rating_factors(result, data_dir):
    ratings = query(data_dir, _SPLIT_RATINGS_SQL)
    train = ratings[ratings.is_training]
    test = ratings[~ratings.is_training]
    assert len(result) == len(test) == len(test.merge(result))
    assert result.predicted.between(1, 10).all()
    rmse_ratio = np.linalg.norm(result.rating - result.predicted) / np.linalg.norm(
        result.rating - train.rating.mean()
    )
    assert len(train) < 5000 or rmse_ratio <= 0.9
    return rmse_ratio


def check_learn_implicit_lists(result, data_dir):
    pairs = query(
        data_dir,
        f"SELECT user_id, item_id, min(rated_at) < {TEST_FROM} AS trains FROM dated GROUP BY 1, 2",
    )
    matrix = Matrix.of(data_dir, f"SELECT * FROM dated WHERE rated_at < {TEST_FROM}")
    result = result.sort_values(["user_id", "rnk"])
    recommended = np.zeros(matrix.rated.shape)
    recommended[matrix.rows(result.user_id), matrix.columns(result.item_id)] = 1
    assert recommended.sum() == len(result) and not (recommended * matrix.rated).any()
    assert (
        recommended.sum(axis=1) == np.minimum((1 - matrix.rated).sum(axis=1), 10)
    ).all()
    assert (result.rnk == result.groupby("user_id").cumcount() + 1).all()
    assert (
        np.isfinite(result.score).all()
        and not (result.groupby("user_id").score.diff() > 0).any()
    )

    test = pairs[
        ~pairs.trains
        & pairs.user_id.isin(matrix.users)
        & pairs.item_id.isin(matrix.items)
    ]
    held_out = np.zeros(matrix.rated.shape)
    held_out[matrix.rows(test.user_id), matrix.columns(test.item_id)] = 1
    popular = np.argsort(
        (matrix.rated - 1) * matrix.rated.sum(axis=0), axis=1, kind="stable"
    )[:, :10]
    lift = (recommended * held_out).any(axis=1).sum() / np.take_along_axis(
        held_out, popular, axis=1
    ).any(axis=1).sum()
    assert matrix.rated.sum() < 5000 or lift > 1
    return lift


def check_learn_item_weights(result, data_dir):
    matrix = Matrix.of(data_dir)
    n_items = len(matrix.items)
    assert (
        len(result)
        == len(result.drop_duplicates(["item_a", "item_b"]))
        == n_items * (n_items - 1)
    )
    weights = np.zeros((n_items, n_items))
    weights[matrix.columns(result.item_a), matrix.columns(result.item_b)] = (
        result.weight
    )
    gram = matrix.rated.T @ matrix.rated
    gradient = gram @ weights + 100 * weights - gram
    assert not weights.diagonal().any()
    np.testing.assert_allclose(gradient[~np.eye(n_items, dtype=bool)], 0, atol=1e-5)


def check_evaluate_learned_models(result, data_dir):
    matrix = Matrix.of(data_dir, f"SELECT * FROM dated WHERE rated_at < {TEST_FROM}")
    test = query(
        data_dir,
        f"SELECT user_id, item_id FROM dated GROUP BY 1, 2 HAVING min(rated_at) >= {TEST_FROM}",
    )
    test = test[test.user_id.isin(matrix.users)].groupby("user_id").item_id.agg(set)
    inverse = np.linalg.inv(
        matrix.rated.T @ matrix.rated + 100 * np.eye(len(matrix.items))
    )
    eigenvalues, eigenvectors = (
        part[..., -32:] for part in np.linalg.eigh(matrix.cosines())
    )
    item_norms = np.sqrt(matrix.rated.sum(axis=0))
    models = {
        "regression": -inverse / inverse.diagonal(),
        "factors": eigenvectors
        * eigenvalues
        @ eigenvectors.T
        * item_norms
        / item_norms[:, None],
    }
    rated = matrix.rated[matrix.rows(test.index)]
    assert sorted(result.method) == sorted(models)
    for row in result.itertuples():
        scores = (rated @ models[row.method]).astype(np.float32)
        top_items = matrix.items[
            np.argsort(np.where(rated, np.inf, -scores), kind="stable")[:, :10]
        ]
        hits = np.array(
            [
                len(held_out.intersection(items))
                for held_out, items in zip(test, top_items, strict=True)
            ]
        )
        assert row.n_users == len(test)
        expected = (hits > 0).mean(), (hits / test.map(len)).mean()
        np.testing.assert_allclose((row.hit_rate, row.recall), expected, atol=0.02)
    return result.to_dict("records")


def check_learn_item_vectors(result, data_dir):
    matrix = Matrix.of(data_dir)
    result = result.sort_values("item_id")
    assert (result.item_id.tolist(), result.n_raters.tolist()) == (
        list(matrix.items),
        list(matrix.rated.sum(axis=0)),
    )
    weights = matrix.cosines()
    vectors = np.stack(result.vector)
    assert vectors.shape[1] == 16
    error_reduction = (weights**2).sum() - ((weights - vectors @ vectors.T) ** 2).sum()
    approximation_ratio = (
        error_reduction / (np.linalg.eigvalsh(weights)[-16:] ** 2).sum()
    )
    assert approximation_ratio >= 0.95
    return approximation_ratio


def check_learn_taste_groups(result, data_dir):
    matrix = Matrix.of(data_dir)
    result = result.sort_values("user_id")
    sizes = matrix.rated.sum(axis=1)
    cluster_ids = result.group_id.to_numpy()
    assert (result.user_id.tolist(), result.n_items.tolist()) == (
        list(matrix.users),
        list(sizes),
    )
    assert result.group_id.between(0, 11).all()
    assert len(np.unique(np.c_[matrix.rated, cluster_ids], axis=0)) == len(
        np.unique(matrix.rated, axis=0)
    )
    vectors = pd.DataFrame(matrix.rated / np.sqrt(sizes)[:, None])
    distances = ((vectors - vectors.groupby(cluster_ids).transform("mean")) ** 2).sum(
        axis=1
    )
    np.testing.assert_allclose(result.distance, distances, atol=1e-9)
    inertia_ratio = distances.sum() / ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    assert inertia_ratio <= 0.9
    return inertia_ratio


def check_learn_open_probability(result, data_dir):
    impressions = query(
        data_dir,
        f"SELECT DISTINCT *, shown_at < {TEST_FROM} AS is_earlier FROM impressions",
    )
    test = impressions[~impressions.is_earlier].merge(result)
    assert len(test) == len(result) == (~impressions.is_earlier).sum()
    assert result.probability.between(0, 1).all()
    labelled = test[test.opened.notna()]
    opened = labelled.opened.astype(bool)
    n_train = impressions[impressions.is_earlier].opened.count()
    auc = area_under_curve(labelled.probability, opened)
    baseline_auc = area_under_curve(-labelled.slot.fillna(1e9), opened)
    assert n_train < 2000 or auc >= 0.6
    assert n_train < 30000 or auc > baseline_auc
    return auc


def check_learn_suspect_raters(result, data_dir):
    counts = query(data_dir, _SPLIT_RATINGS_SQL).groupby("user_id").size()
    assert sorted(result[["user_id", "n_ratings"]].itertuples(index=False)) == list(
        counts.items()
    )
    assert np.isfinite(result.score).all()
    assert result.is_suspect.mean() <= 0.03
    return result.is_suspect.mean()


def allocate_greedily(offers, quota):
    """Allocate (user, item, score) offers by descending score, with at most one per user and `quota` per item."""
    allocations, item_counts = {}, Counter()
    for user, item, score in sorted(offers, key=lambda offer: (-offer[2], *offer[:2])):
        if user not in allocations and item_counts[item] < quota:
            allocations[user] = (user, item, score, quota)
            item_counts[item] += 1
    return sorted(allocations.values())


def check_allocate_offers(result, data_dir):
    offers_sql = "SELECT user_id, item_id, score FROM lists JOIN titles USING (item_id) WHERE featured AND score > 0"
    ctes = EVENT_RATINGS, inputs_sql.cosines(), inputs_sql.build_ranking_cte()
    offers = run_sql(build_query(*ctes, offers_sql), data_dir).to_pandas()
    quota = -(-offers.user_id.nunique() // offers.item_id.nunique())
    assert sorted(result.itertuples(index=False)) == allocate_greedily(
        offers.itertuples(index=False), quota
    )
