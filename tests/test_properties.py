"""Property-based tests of invariants that hold for any ratings."""

import math
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

import corater
from corater.sources.layouts import LAYOUTS, USER_VECTORS
from tests.comparison import rows
from tests.examples import make_ratings_df

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)

half_steps = st.integers(-2, 20).map(lambda steps: steps / 2)
any_ratings = st.lists(
    st.tuples(st.integers(-2, 5), st.integers(-2, 7), half_steps),
    min_size=8,
    max_size=50,
)
any_id = st.integers(-(2**63), 2**63 - 1)


def round_to_float32(value):
    return float(np.float32(value))


def reference_lists(ratings):
    histories = defaultdict(dict)
    raters = defaultdict(set)
    for user, item, rating in sorted(ratings):
        histories[user][item] = rating
        raters[item].add(user)

    def cosine(a, b):
        return round_to_float32(
            len(raters[a] & raters[b]) / math.sqrt(len(raters[a]) * len(raters[b]))
        )

    for user, history in histories.items():
        candidates = [
            b for b in raters if b not in history and any(cosine(a, b) for a in history)
        ]
        scores = {
            b: round_to_float32(
                sum(cosine(a, b) * rating for a, rating in history.items())
            )
            for b in candidates
        }
        for rank, (item, score) in enumerate(
            sorted(scores.items(), key=lambda entry: (-entry[1], entry[0])), 1
        ):
            yield user, item, score, rank


@few_examples
@given(any_ratings)
def test_model_is_symmetric_bounded_and_complete(spark, ratings):
    pairs = sorted({(user, item, 1.0) for user, item, _ in ratings})
    model = {
        (a, b): (count, weight)
        for a, b, count, weight in rows(
            corater.cosine_model(make_ratings_df(spark, pairs))
        )
    }
    assert all(
        model[b, a] == cell and 0 < cell[1] <= 1 for (a, b), cell in model.items()
    )
    assert all(model[item, item][1] == 1 for _, item, _ in pairs)
    history_lengths = np.unique([user for user, _, _ in pairs], return_counts=True)[1]
    assert sum(count for count, _ in model.values()) == (history_lengths**2).sum()


@few_examples
@given(
    st.lists(
        st.tuples(
            any_id, any_id, st.floats(width=32, allow_nan=False, allow_infinity=False)
        ),
        min_size=20,
    )
)
def test_all_layouts_round_trip(spark, records):
    for layout in LAYOUTS.values():
        df = make_ratings_df(spark, records)
        if "cnt" in layout.columns:
            df = df.withColumn("rating", df.user_id)
        df = (
            corater.user_vectors(df)
            if layout is USER_VECTORS
            else df.toDF(*layout.columns)
        )
        assert rows(layout.rows(df.select(layout.line().alias("line")))) == rows(df)
