"""Tests for key-ordered score and list output and for ranking stored scores, checked against a Python sort."""

import gzip
import math
import random
import re
from functools import partial

import pytest

from corater.operators.score_runs import rank_runs
from corater.operators.scoring import candidate_scores, rank_unseen
from corater.plans import restart
from corater.sources import lists
from corater.sources.layouts import RECOMMENDATIONS
from corater.sources.lists import (
    BatchStep,
    read_score_runs,
    write_lists,
    write_score_blocks,
)
from tests.examples import (
    with_row_counter,
    read_folder_lines,
    make_ratings_df,
    write_file,
)

# These IDs have different numeric and lexicographic orders.
USERS = [-(2**63), -10, -1, 0, 1, 2, 10, 11, 100, 2**63 - 1]
ITEMS = [-3, 1, 2, 10, 21, 2**60 + 1]
RATED = [
    (user, ITEMS[index % len(ITEMS)], float(index - 3))
    for index, user in enumerate(USERS)
]
WEIGHTS = {(a, b): (a + b) % 3 / 2 + 0.5 for a in ITEMS for b in ITEMS}
SCORED = [(user, b, WEIGHTS[a, b] * rating) for user, a, rating in RATED for b in ITEMS]


def make_weights_df(spark):
    cells = [(*pair, weight) for pair, weight in WEIGHTS.items()]
    return spark.createDataFrame(cells, "item_a bigint, item_b bigint, weight double")


def format_score_lines(scores):
    return [
        f"{user}\t{item},{score}".replace("inf", "Infinity").replace("nan", "NaN")
        for user, item, score in scores
    ]


def reference_lists(scored, rated):
    """Return unrated items' scores, sorted by user ID as a string, score descending (NaN first), then item ID."""
    seen = {row[:2] for row in rated}
    unseen = [row for row in scored if row[:2] not in seen]
    return sorted(
        unseen,
        key=lambda row: (str(row[0]), [] if math.isnan(row[2]) else [-row[2]], row[1]),
    )


def test_scores_and_lists_are_written_in_key_order(either_spark, tmp_path):
    inputs = make_ratings_df(either_spark, RATED), make_weights_df(either_spark)
    write_score_blocks(
        partial(candidate_scores, *inputs, keep_rated=True),
        str(tmp_path / "scores"),
        ordered=True,
    )
    assert read_folder_lines(tmp_path / "scores") == format_score_lines(
        sorted(SCORED, key=lambda row: f"{row[0]},{row[1]}")
    )
    blocked = make_ratings_df(either_spark, [(10, 2, 0.0)]).drop("rating")
    write_lists(
        partial(rank_unseen, *inputs, blocked=blocked),
        str(tmp_path / "lists"),
        ordered=True,
    )
    assert read_folder_lines(tmp_path / "lists") == format_score_lines(
        reference_lists(SCORED, [*RATED, (10, 2)])
    )


@pytest.mark.parametrize("operator", [candidate_scores, rank_unseen])
def test_small_catalog_shuffles_ratings_but_not_scores(spark, operator):
    final_step = BatchStep(iter, "user_id bigint", RECOMMENDATIONS.key_text())
    result = operator(
        make_ratings_df(spark, RATED), make_weights_df(spark), finish=final_step
    )
    downstream, upstream = (
        result._jdf.queryExecution().executedPlan().toString().split("MapInArrow")
    )
    assert (
        "Exchange" not in downstream
        and upstream.count("Exchange") == upstream.count("rangepartitioning") == 1
    )


@pytest.mark.parametrize("ordered", [False, True])
def test_score_runs_across_files_are_parsed_once_and_ranked(
    large_scale_spark, tmp_path, ordered
):
    spark, rng = large_scale_spark, random.Random(5)
    values = [-math.inf, -2.5, -0.0, 0.0, 1.0, 7.25, math.inf, math.nan]
    # Long IDs make each file exceed one parser block, so a block boundary falls inside a run.
    long_ids = range(2**60, 2**60 + 8000)
    scored = [
        (user, item, rng.choice(values))
        for user in USERS[1:]
        for item in [*range(-4000, 0), *long_ids]
    ]
    # The first user has ratings but no scores, and the last has rated everything.
    rated = {
        row[:2] for row in [(USERS[0], 1), *rng.sample(scored, 300), *scored[-12000:]]
    }
    for index in range(2):
        write_file(
            tmp_path / "scores" / f"part-{index}", format_score_lines(scored[index::2])
        )
    n_runs = spark.sparkContext.accumulator(0)
    runs = with_row_counter(read_score_runs(spark, str(tmp_path / "scores")), n_runs)
    rank_fn = partial(
        rank_runs, runs, make_ratings_df(spark, [(*pair, 1.0) for pair in rated])
    )

    write_lists(rank_fn, str(tmp_path / "lists"), ordered=ordered, verify=True)

    output_lines = read_folder_lines(tmp_path / "lists")
    sorted_lines = (
        output_lines
        if ordered
        else sorted(output_lines, key=lambda line: line.split("\t")[0])
    )
    assert sorted_lines == format_score_lines(reference_lists(scored, rated))
    assert n_runs.value == 2 * (len(USERS[1:]) + 1)


def test_ordered_run_ranks_stored_scores_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_write(rank_fn, *args, **kwargs):
        rank_fn(
            finish=BatchStep(iter, "user_id bigint", RECOMMENDATIONS.key_text())
        ).explain("formatted")
        write_lists(rank_fn, *args, **kwargs)

    monkeypatch.setattr(restart, "write_lists", explain_and_write)
    ratings_path = write_file(
        tmp_path / "ratings", ["1,5,2", "2,5,4", "10,5,6", "3,5,1", "3,6,1"]
    )
    restart.run_stages(
        spark, ratings_path, str(tmp_path / "work"), ordered=True, keep_scores=True
    )
    plan = capsys.readouterr().out
    assert "Scan binaryFile" in plan and not re.search(r"\) Exchange", plan)
    assert read_folder_lines(tmp_path / "work" / "recommendations") == [
        "1\t6,1.0",
        "10\t6,3.0",
        "2\t6,2.0",
    ]


def test_score_ranges_keep_users_together_with_one_partition_per_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lists, "_FILE_BLOCKS", 1)
    # Each of three tasks writes two files, whose line counts are not multiples of the six lines per user.
    rated = [
        (user, ITEMS[user % 6], float(user % 7 + 1)) for user in range(-5000, 19_000)
    ]
    scored = [
        (user, b, WEIGHTS[a, b] * rating) for user, a, rating in rated for b in ITEMS
    ]
    ratings = make_ratings_df(spark, rated)
    scores_dir = tmp_path / "scores"
    score_fn = partial(
        candidate_scores, ratings, make_weights_df(spark), keep_rated=True
    )
    write_score_blocks(score_fn, str(scores_dir), ordered=True)
    (scores_dir / "part-00000-.gz").write_bytes(gzip.compress(b""))

    ranges = lists.read_score_ranges(spark, str(scores_dir))
    write_lists(
        partial(rank_runs, ranges, ratings), str(tmp_path / "lists"), ordered=True
    )

    assert read_folder_lines(tmp_path / "lists") == format_score_lines(
        reference_lists(scored, rated)
    )
    assert (
        len(list(scores_dir.glob("part-*")))
        > len(ranges)
        == rank_runs(ranges, ratings).rdd.getNumPartitions()
        == 3
    )
    write_score_blocks(score_fn, str(scores_dir))
    assert lists.read_score_ranges(spark, str(scores_dir)) == []
