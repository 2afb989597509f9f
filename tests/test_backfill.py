"""Test the impression backfill against hand-computed results and a reference model rebuilt for each day."""

from datetime import UTC, date, datetime, timedelta

import numpy as np

from corater.operators import replay
from corater.plans.backfill import backfill_impressions
from corater.sources.workspace import materialize
from tests.brute_force import cosines
from tests.comparison import rows


def day(day_of_month, microseconds=0):
    return datetime(2024, 3, day_of_month, tzinfo=UTC) + timedelta(
        microseconds=microseconds
    )


def test_backfill_uses_only_ratings_received_before_impression_date(either_spark):
    events = [
        *(
            (1, 10, 2.0, day(1)),
            (2, 10, 4.0, day(1)),
            (2, 11, 1.0, day(2, -1)),
            (3, 13, 5.0, day(1)),
        ),
        *(
            (1, 10, 8.0, day(2)),
            (4, 10, 1.0, day(2)),
            (4, 12, 1.0, day(2)),
            (2, 12, 1.0, day(2)),
        ),
        *((1, 10, 3.0, day(3)), (1, 12, 1.0, day(3)), (1, 11, float("nan"), day(1))),
    ]
    sqrt_half, sqrt_third = (
        float(np.float32(fraction**0.5)) for fraction in (1 / 2, 1 / 3)
    )
    cases = [
        (1, 11, 1, "unknown_user", None, None),
        (None, 11, 2, "unknown_user", None, None),
        (1, None, 2, "unknown_item", None, None),
        (1, 12, 2, "unknown_item", None, None),
        (1, 10, 2, "rated", None, None),
        (1, 13, 2, "unrelated", None, None),
        (1, 11, 2, "candidate", 2 * sqrt_half, 1),
        *[(1, 11, 3, "candidate", 8 * sqrt_third, 2)] * 40,
        (1, 11, 4, "candidate", float(np.float32(9 * sqrt_third)), 1),
    ]
    impressions = [
        (i, user, item, day(day_no, i))
        for i, (user, item, day_no, *_) in enumerate(cases)
    ]
    result_df = backfill_impressions(
        either_spark.createDataFrame(
            impressions * 2,
            "impression_id long, user_id long, item_id long, shown_at timestamp",
        ),
        either_spark.createDataFrame(
            events * 2,
            "user_id long, item_id long, rating double, received_at timestamp",
        ),
    )
    assert rows(result_df) == [
        (i, date(2024, 3, day_no), *rest)
        for i, (_, _, day_no, *rest) in enumerate(cases)
    ]


def test_small_catalog_batches_count_increments_by_day_not_by_pair(
    many_tasks, monkeypatch
):
    materialized, rng = {}, np.random.default_rng(0)
    monkeypatch.setattr(
        replay,
        "materialize",
        lambda df, label: materialized.setdefault(label, materialize(df, label)),
    )
    # A third of the ratings arrive on the first day, and the latest arrive after the last impression.
    # Only every other day has impressions.
    is_rated = rng.random((200, 30)) < 0.3
    known_from = rng.integers(-30, 30, (200, 30)).clip(min=-10)
    expected = []
    for day_no in range(-9, 25, 2):
        snapshot = (is_rated & (known_from <= day_no)).astype(float)
        scores = (snapshot @ cosines(snapshot.T)).astype(np.float32) * (1 - snapshot)
        for user in rng.choice(200, 3, replace=False).tolist():
            ranked = [
                item
                for item in np.argsort(-scores[user], kind="stable").tolist()
                if scores[user, item]
            ]
            expected += [
                (user, day_no, item, "candidate", scores[user, item], n + 1)
                for n, item in enumerate(ranked)
            ]

    ratings = [
        (user, item, 1.0, int(known_from[user, item]))
        for user, item in np.argwhere(is_rated).tolist()
    ]
    result_df = replay.compute_point_in_time_ranks(
        many_tasks.createDataFrame(
            [row[:3] for row in expected], "user_id long, day long, item_id long"
        ),
        many_tasks.createDataFrame(
            ratings, "user_id long, item_id long, rating double, known_from long"
        ),
    )
    assert rows(result_df) == sorted(expected)
    assert materialized["increments"].count() < 60
