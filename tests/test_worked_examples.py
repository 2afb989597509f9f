"""Tests that compare job output on small tables with hand-computed results, including ties.

The ratings come from `examples`. Items 101 to 104 have 4, 2, 2 and 1 raters, giving the cosine similarities
W(101, 102) = W(101, 103) = `R` and W(102, 103) = 1/2. Item 104 shares no raters with any other item.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

import pytest

from corater.cli import discover_table_jobs
from corater.plans.migration import FAULTS, compare_policies
from corater.sources.tables import TABLE_COLUMNS
from tests.comparison import rows
from tests.examples import (
    CATALOG,
    RATING_LINES,
    RATINGS,
    make_catalog_df,
    make_ratings_df,
)
from tests.odd_tables import write_rows

R = math.sqrt(1 / 2)


class Case(NamedTuple):
    """A job test case: expected rows in sorted order, job options and overrides for the default input tables."""

    expected: list[tuple]
    options: dict = {}
    tables: dict = {}


def make_event_tables(*monthly_ratings):
    """Build the rating events table from (month, ratings) pairs, spacing each month's events 30 minutes apart."""
    events = [
        (*rating, datetime(2024, month, 1, tzinfo=UTC) + timedelta(minutes=30 * index))
        for month, ratings in monthly_ratings
        for index, rating in enumerate(ratings)
    ]
    return {
        "rating_events": [
            (event_id, *event, event[-1]) for event_id, event in enumerate(events)
        ]
    }


def make_line_rows(source_name, lines):
    return [(source_name, line_no, line) for line_no, line in enumerate(lines)]


TABLES = make_event_tables((1, RATINGS)) | {
    "list_requests": [
        (1, 4, 1, [102, 102, None, 103]),
        (2, 4, None, [101]),
        (3, 1, 0, []),
        (4, None, 5, [104, 999]),
    ],
    "members": [(1, None, ["drama"]), (4, None, None), (77, None, [])],
    "titles": [
        (101, ["comedy"], False),
        (102, ["comedy"], False),
        (103, ["drama", "comedy", "drama"], True),
    ],
    "impressions": [(1, 1, 103), (2, 1, 103), (3, 2, 101), (4, 4, 104), (5, None, 101)],
}

# In the holdout period (from November), user 4 has a hit at rank 2 (item 103), user 1 at rank 1, and user 3 has none.
# Before April, only 101 and 102 had a common rater.
HOLDOUT = make_event_tables(
    (1, [rating for rating in RATINGS if rating[1] != 103]),
    (4, [rating for rating in RATINGS if rating[1] == 103]),
    (
        11,
        [
            (4, 103, 1.0),
            (1, 103, 1.0),
            (1, 104, 1.0),
            (3, 104, 1.0),
            (2, 101, 9.0),
            (50, 101, 1.0),
        ],
    ),
)
RANK_2_DISCOUNT = 1 / math.log2(3)
MODEL_METRICS = (
    3,
    2 / 3,
    (1 + 1 / 2) / 3,
    (RANK_2_DISCOUNT + 1 / (1 + RANK_2_DISCOUNT)) / 3,
)

RATING_VALUES = {1: (1, 2, 3), 2: (1, 3, 2), 3: (5, 5, 5), 4: (9, 1)}
COUNTS = ["1:1\t2", "2:2\t3", "2:2\t3", "1:2\t3", "2:1\t3", "2:1\t1", "1:3\t0", "cut"]

CASES = {
    # W(1, 3) is R, and the unrated item 20 has weight 1 with both. Lexicographically, 10 precedes 2 and 20 precedes 3.
    "build_stage_folders": Case(
        [
            *(("cooccurrence", 1, 1, 2, 3), ("cooccurrence", 3, 3, 2, 2)),
            *(("item_ratings", 1, 1, 2, 6), ("item_ratings", 3, 3, 1, 1)),
            *(
                ("recommendations", 2, 2, 2, 4 + 4 * R),
                ("recommendations", 10, 1, 1, 3),
            ),
            *(("scores", 2, 4, 3, 8 + 4 * R), ("scores", 10, 1, 3, 6 + 3 * R)),
            *(("user_vectors", 2, 1, 1, 4), ("user_vectors", 10, 2, 1, 3)),
            *(
                ("weights", 1, 1, 3, 2 + R),
                ("weights", 3, 6, 3, 2 + R),
                ("weights", 20, 4, 2, 2),
            ),
        ],
        tables={
            "rating_lines": make_line_rows("ratings", ["2,1,4", "10,1,2", "10,3,1"]),
            "catalog_lines": list(enumerate(["1", "3", "20"])),
        },
    ),
    "choose_starter_titles": Case([(1, 101, 4, 4, 0.8), (2, 104, 1, 1, 1.0)]),
    "pearson_similarity": Case(
        [(1, 2, 3, 0.5), (1, 3, 3, None), (2, 3, 3, None)],
        tables=make_event_tables(
            (
                1,
                [
                    (user, item, float(rating))
                    for item in RATING_VALUES
                    for user, rating in enumerate(RATING_VALUES[item])
                ],
            )
        ),
    ),
    "association_rules": Case(
        [(101, b, 2, 0.5, 1.25, 0.5) for b in (102, 103)]
        + [(a, 101, 2, 1.0, 1.25, 0.5) for a in (102, 103)],
        {"min_raters": 2},
    ),
    "next_items": Case(
        [(101, 102, 2, 2 / 3, 1), (101, 103, 1, 1 / 3, 2), (102, 103, 1, 1.0, 1)]
    ),
    "session_similar_items": Case(
        [(1, 2, 1, R, 1), (1, 3, 1, R, 2), (2, 1, 1, R, 1), (3, 1, 1, R, 1)],
        tables=make_event_tables(
            (1, [(7, 3, 1.0), (7, 1, 1.0), (7, 1, 2.0)]),
            (2, [(7, 1, 1.0), (7, 2, 1.0)]),
        ),
    ),
    "frequent_item_sets": Case(
        [("101,102", 2, 2), ("101,103", 2, 2)], {"min_users": 2}
    ),
    "item_families": Case(
        [(101, 101, 3, 2), (102, 101, 3, 1), (103, 101, 3, 1), (104, 104, 1, 0)]
    ),
    "recommend_for_requests": Case(
        [(1, 4, 102, 1.5 * R, 1), (2, 4, 102, 1.5 * R, 1), (2, 4, 103, 1.5 * R, 2)]
    ),
    "recommend_for_baskets": Case([(1, 101, 2 * R, 1), (2, 102, R, 1), (2, 103, R, 2)]),
    # User 1 rated 101 two half-lives before 102.
    "recommend_recent_tastes": Case(
        [
            (1, 103, 5 / 4 * R + 1.5, 1),
            (3, 102, 2 * R + 2, 1),
            (4, 102, 1.5 * R, 1),
            (4, 103, 1.5 * R, 2),
        ],
        tables=make_event_tables((1, RATINGS[:1]), (8, RATINGS[1:])),
    ),
    "recommend_with_fallback": Case(
        [
            *[(1, 103, "personal", 5 * R + 1.5, 1), (1, 104, "popular", None, 2)],
            *[(4, 102, "personal", 1.5 * R, 1), (4, 103, "personal", 1.5 * R, 2)],
            *[(77, 101, "popular", None, 1), (77, 102, "popular", None, 2)],
        ],
        {"top_k": 2},
    ),
    "recommend_eligible": Case([(4, 103, 1.5 * R, 1)]),
    "recommend_genre_shelves": Case(
        [
            *[
                (1, "comedy", 1, 103, 5 * R + 1.5, 1),
                (1, "drama", 2, 103, 5 * R + 1.5, 1),
            ],
            *[(3, "comedy", 1, 102, 2 * R + 2, 1), (4, "comedy", 1, 102, 1.5 * R, 1)],
            *[(4, "comedy", 1, 103, 1.5 * R, 2), (4, "drama", 2, 103, 1.5 * R, 1)],
        ]
    ),
    "explain_recommendations": Case(
        [
            *[
                (1, 103, 5 * R + 1.5, 1, 101, 5 * R, 1),
                (1, 103, 5 * R + 1.5, 1, 102, 1.5, 2),
            ],
            *[
                (3, 102, 2 * R + 2, 1, 101, 2 * R, 2),
                (3, 102, 2 * R + 2, 1, 103, 2.0, 1),
            ],
            (4, 102, 1.5 * R, 1, 101, 1.5 * R, 1),
        ],
        {"top_k": 1},
    ),
    "predict_shown_ratings": Case(
        [(1, 103, 2, (5 * R + 1.5) / (R + 0.5)), (2, 101, 2, 1.5), (4, 104, 0, None)]
    ),
    "audit_catalog": Case(
        [
            *[
                (101, 1, 5, 4, "ok"),
                (102, 2, 2, 2, "repeated"),
                (103, 0, 2, 2, "unlisted"),
            ],
            *[(104, 1, 1, 1, "ok"), (105, 2, 0, 0, "unrated")],
        ],
        tables={
            "rating_lines": make_line_rows("file", [*RATING_LINES, "1,101,1", "1,105"]),
            "catalog_lines": list(
                enumerate(["101", "102,a", "0102", "103\tb", "104", "105", "105"])
            ),
        },
    ),
    "validate_stored_counts": Case(
        [
            *[
                (1, 2, "above_support", 3),
                (1, 3, "asymmetric", 0),
                (1, 3, "no_support", 0),
                (1, 3, "not_positive", 0),
            ],
            *[
                (2, 1, "above_support", 3),
                (2, 1, "conflicting", 3),
                (2, 1, "repeated", 3),
                (2, 2, "repeated", 3),
            ],
        ],
        tables={"model_lines": make_line_rows("cooccurrence", COUNTS)},
    ),
    "stored_model_drift": Case(
        [(101, 1, 1, 1, 1.0), (102, 1, 1, 0, 0.0), (103, 0, 1, 0, 0.0)],
        {"n_neighbours": 1},
        {
            "model_lines": make_line_rows(
                "weights",
                [
                    "101:103\t.5",
                    "101:102\t.5",
                    "101:101\t1",
                    "102:103\t1",
                    "103:101\t0",
                ],
            )
        },
    ),
    "evaluate_weightings": Case(
        [
            ("cosine", *MODEL_METRICS),
            ("count", *MODEL_METRICS),
            ("popularity", 3, 1.0, 1.0, (1 + 2 * RANK_2_DISCOUNT) / 3),
        ],
        {},
        HOLDOUT,
    ),
    "evaluate_neighbour_counts": Case(
        [(1, 3, 0, 0, 1), (2, 3, 2, 2, 2)], {"sizes": (1, 2)}, HOLDOUT
    ),
    "backtest_model_age": Case(
        [
            (date(2024, 1, 1), 3, 0, 0, 0),
            (date(2024, 4, 1), 3, 2, 0, 0),
            (date(2024, 5, 1), 3, 3, 2, 2),
        ],
        {"model_dates": [date(2024, month, 1) for month in (1, 4, 5)]},
        HOLDOUT,
    ),
    # With the last items held out, only user 2 has rated both 101 and 102, and 103 has no ratings.
    "evaluate_last_item": Case([(1, 102, 1, 1), (2, 103, 0, None), (3, 103, 1, None)]),
    "item_exposure": Case(
        [
            (101, 4, 0, 0, None, 0.0),
            (102, 2, 2, 2, 1.0, 0.5),
            (103, 2, 2, 1, 1.5, 0.5),
            (104, 1, 0, 0, None, 0.0),
        ]
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases concurrently and yield their futures, keyed by job name."""

    def run_case(name, data_dir):
        for table, table_rows in (TABLES | CASES[name].tables).items():
            write_rows(
                data_dir,
                table,
                [
                    dict(zip(TABLE_COLUMNS[table], row, strict=False))
                    for row in table_rows
                ],
            )
        return rows(
            discover_table_jobs()[name](spark, str(data_dir), **CASES[name].options)
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(name, results):
    assert results[name].result() == [
        pytest.approx(row) for row in CASES[name].expected
    ]


@pytest.mark.parametrize(
    ("extra", "catalog", "user", "standard", "legacy", "shifts"),
    [
        # W(101, 105) is 1 instead of 0.
        ([], [*CATALOG, 105], 4, [102, 103], [105, 102], {"unrated_item": 1.5}),
        # W(103, 104) is 1 instead of 0, and W(103, 102) is 0 instead of 1/2.
        ([], [101, 102, 104], 3, [102, 104], [104, 102], {"unlisted_item": 4 + 2}),
        # W(101, 102) is divided by an extra factor of 2.
        (
            [],
            [*CATALOG, 102],
            4,
            [102, 103],
            [103, 102],
            {"repeated_listing": 1.5 * R / 2},
        ),
        # W(101, 102) is 3 / sqrt(4 * 5).
        (
            [(1, 102, 1.0)],
            CATALOG,
            4,
            [102, 103],
            [103, 102],
            {"repeated_rating": 1.5 * (R - 3 / math.sqrt(20))},
        ),
        # The fault with the larger score shift is reported as the cause.
        (
            [],
            [*CATALOG, 102, 105],
            4,
            [102, 103],
            [105, 103],
            {"repeated_listing": 1.5 * R / 2, "unrated_item": 1.5},
        ),
        ([], CATALOG, 4, [102, 103], [102, 103], {}),
    ],
)
def test_compare_policies_reports_cause_of_legacy_mismatch(
    spark, extra, catalog, user, standard, legacy, shifts
):
    report = compare_policies(
        make_ratings_df(spark, RATINGS + extra), make_catalog_df(spark, catalog), 2
    )
    (row,) = (row for row in report.collect() if row.user_id == user)
    assert (row.standard_items, row.legacy_items) == (standard, legacy)
    assert [row[f"{fault}_shift"] for fault in FAULTS] == pytest.approx(
        [shifts.get(f, 0) for f in FAULTS], abs=1e-6
    )
    assert row.cause == max(shifts, key=shifts.get, default=None)
