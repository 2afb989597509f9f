"""Test allocation and coverage against sequential reference implementations."""

import math
import random

import pytest

from corater.operators.allocation import allocate
from corater.operators.coverage import select_greedy_cover
from tests.brute_force import allocate_greedily
from tests.comparison import rows

OFFER_SCHEMA = "user_id bigint, item_id bigint, score double"


def test_allocates_next_best_offer_when_item_quota_is_reached(spark):
    offers = [
        (1, 7, 9.0),
        (2, 7, 8.0),
        (3, 7, 8.0),
        (3, 8, 2.0),
        (4, 7, 5.0),
        (1, 8, 3.0),
    ]
    assert rows(allocate(spark.createDataFrame(offers, OFFER_SCHEMA))) == [
        (1, 7, 9.0, 2),
        (2, 7, 8.0, 2),
        (3, 8, 2.0, 2),
    ]


@pytest.mark.parametrize("quota", [None, 9])
def test_allocation_matches_sequential_greedy_with_tied_scores(spark, quota):
    rng = random.Random(0)
    pairs = [(user, item) for user in range(150) for item in rng.sample(range(5), 3)]
    offers = [(user, item, float(rng.randint(1, 3 + item))) for user, item in pairs]
    allocations_df = allocate(spark.createDataFrame(offers, OFFER_SCHEMA), quota)
    assert rows(allocations_df) == allocate_greedily(
        offers, quota or math.ceil(150 / 5)
    )


def test_allocation_rejects_zero_quota(spark):
    with pytest.raises(ValueError, match="at least 1"):
        allocate(spark.createDataFrame([(1, 1, 1.0)], OFFER_SCHEMA), 0)


@pytest.mark.parametrize("shortlist", [1, 3, 128])
def test_cover_matches_sequential_greedy_for_any_shortlist_size(spark, shortlist):
    rng = random.Random(0)
    raters = {
        item: set(rng.sample(range(30), rng.randint(3, 12))) for item in range(14)
    }
    raters[-1] = raters[20] = max(raters.values(), key=len)
    all_users, covered, expected = set().union(*raters.values()), set(), []
    while covered != all_users:
        item = min(raters, key=lambda item: (-len(raters[item] - covered), item))
        n_new, covered = len(raters[item] - covered), covered | raters[item]
        expected.append(
            (
                len(expected) + 1,
                item,
                len(raters[item]),
                n_new,
                len(covered) / len(all_users),
            )
        )
    pairs = [(user, item) for item, users in raters.items() for user in users]
    assert (
        rows(
            select_greedy_cover(
                spark.createDataFrame(pairs, "user_id bigint, item_id bigint"),
                20,
                shortlist,
            )
        )
        == expected
    )
