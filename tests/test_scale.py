"""Tests for query plans and scalability with hot keys, very long user histories and long graph chains."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    size,
    spark_partition_id,
)

import corater
from corater.operators import components, k_core, neighbours, tiled_scoring
from corater.operators.dense import collect_dense_matrix
from corater.operators.partitioning import salted_join
from corater.operators.ranking import number_rows
from corater.operators.tiles import (
    build_group_tiles,
    explode_tiles,
    explode_upper_triangle,
)
from corater.plans.summaries import latest_ratings
from corater.settings import MAX_DENSE_ITEMS
from corater.sources.archive import read_archived_stage
from corater.sources.layouts import SCORES
from corater.sources.workspace import materialize
from corater.streaming.outcomes import match_latest_impressions
from tests.brute_force import cosines
from tests.comparison import rows
from tests.examples import make_ratings_df


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("top_k", "withheld"), [(None, None), (3, None), (3, 0)])
def test_tiled_scoring_matches_dense_reference(
    large_scale_spark, monkeypatch, top_k, withheld
):
    monkeypatch.setattr(tiled_scoring, "_SQUARES_PER_BLOCK", 4)
    monkeypatch.setattr(tiled_scoring, "_CELLS_AT_ONCE", 16)
    session = large_scale_spark
    rng = np.random.default_rng(0)
    # User 0 rated nearly every item. Items 30 and up are not in the catalog, so they need a weight to be candidates.
    rated, has_weight, in_catalog = (
        rng.random((40, 36)) < 0.1,
        rng.random((36, 36)) < 0.15,
        np.arange(36) < 30,
    )
    rated[0, 1:] = True
    rated &= in_catalog
    values = rng.integers(-2, 6, rated.shape) * rated
    weights = rng.integers(-4, 5, has_weight.shape) / 4 * has_weight
    scores = values @ weights
    eligible = (in_catalog | rated @ has_weight) & ~rated & (np.arange(36) != withheld)
    expected = []
    for user in np.flatnonzero(rated.any(axis=1)):
        top_items = [
            item
            for item in np.argsort(-scores[user], kind="stable")
            if eligible[user, item]
        ][:top_k]
        expected += [
            (user, index + 1, item, scores[user, item])
            for index, item in enumerate(top_items)
        ]

    ratings = make_ratings_df(
        session, [(u, i, float(values[u, i])) for u, i in np.argwhere(rated).tolist()]
    )
    cells = [(a, b, float(weights[a, b])) for a, b in np.argwhere(has_weight).tolist()]
    model = session.createDataFrame(
        cells, "item_a bigint, item_b bigint, weight double"
    )
    items = session.range(30).toDF("item_id")
    blocked = None if withheld is None else items.filter(items.item_id == withheld)
    ranked = corater.rank_unseen(
        ratings, model, top_k, every_item=items, blocked=blocked
    )
    assert rows(ranked, "user_id", "rnk", "item_id", "score") == expected


def test_impression_matching_spreads_hot_key_across_partitions(many_tasks):
    # Impressions 0 to 9 and ratings 10 to 19,999 all belong to user 0. The other users have no impressions.
    key_exprs = ["if(id < 20000, 0, id) AS user_id", "1L AS item_id"]
    time_exprs = ["0L AS period", "timestamp_seconds(least(id, 9)) AS at"]
    matches = match_latest_impressions(
        many_tasks.range(30_000).selectExpr(
            *key_exprs, *time_exprs, "id >= 10 AS is_rating", "id"
        )
    )
    assert rows(matches.groupBy("impression_id", "delay_seconds").count()) == [
        (9, 0, 19_990)
    ]
    assert max(n for _, n in rows(matches.groupBy(spark_partition_id()).count())) < 8000


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_root, plan_of):
    data_dir = str(data_root / "sf0.001")
    assert re.search(
        r"PushedFilters: .*EqualTo\(folder,scores\)",
        plan_of(read_archived_stage(spark, data_dir, SCORES)),
    )
    plan = plan_of(latest_ratings(spark, data_dir))
    assert (
        re.search(r"PushedFilters: .*IsNotNull\(user_id\)", plan)
        and "received_at" not in plan
    )


def test_salted_join_spreads_hot_key_across_partitions(many_tasks):
    skewed = many_tasks.range(30_000).selectExpr("id", "if(id < 10000, 0, id) AS key")
    lookup = many_tasks.range(20_000).selectExpr("id AS key", "1 AS found")
    joined = salted_join(skewed, lookup, ["key"], ["id"], "left")
    stats = (
        joined.groupBy(spark_partition_id())
        .agg(count("*").alias("n"), F.sum("found").alias("found"))
        .collect()
    )
    assert (sum(row.n for row in stats), sum(row.found for row in stats)) == (
        30_000,
        20_000,
    )
    assert max(row.n for row in stats) < 4000


def test_large_group_is_split_into_small_tiles(spark):
    tiles = build_group_tiles(
        spark.range(2000).selectExpr("id", "if(id < 1990, 0, 1) AS owner"),
        ["owner"],
        col("id"),
    )
    assert tiles.agg(F.max(size("left"))).first()[0] < 320
    assert tuple(
        explode_tiles(tiles).agg(count("*"), count_if(expr("a = b"))).first()
    ) == (1990**2 + 10**2, 2000)


@pytest.mark.parametrize("n_giants", [0, 1, 12, 70])
def test_nearest_items_are_exact_with_heavy_users(
    large_scale_spark, n_giants, monkeypatch
):
    # Use a block size small enough to split the most popular item across blocks.
    monkeypatch.setattr(neighbours, "_BLOCK_TERMS", 900)
    rng = random.Random(n_giants)
    histories = [rng.sample(range(120), rng.randint(40, 100)) for _ in range(n_giants)]
    histories += [
        {0, item, *rng.sample(range(120), rng.randint(0, 7))}
        for item in [*range(120)] * 2
    ]
    rated = np.zeros((120, len(histories)))
    for user, items in enumerate(histories):
        rated[list(items), user] = 1
    weights = cosines(rated) * (1 - np.eye(120))
    top_items = np.argsort(-weights, axis=1, kind="stable")[:, :3]
    expected = [
        (a, b, weights[a, b])
        for a in range(120)
        for b in sorted(top_items[a])
        if weights[a, b]
    ]

    ratings = make_ratings_df(
        large_scale_spark,
        [(user, i, 1.0) for user, items in enumerate(histories) for i in items],
    )
    assert (
        rows(neighbours.nearest_items(ratings, 3), "item_a", "item_b", "weight")
        == expected
    )


def test_nearest_items_are_exact_without_grouped_map(spark, plan_of):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set(MAX_DENSE_ITEMS.key, 0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    # Most pairs have one common rater, which produces many ties. The hot item's raters span several Arrow batches.
    rated = rng.random((300, 400)) < 0.015
    ids = (np.arange(300) - 150) * 2**55
    rated[7] = True
    weights = cosines(rated.astype(float)) * (1 - np.eye(300))
    top_items = np.argsort(-weights, axis=1, kind="stable")[:, :5]
    expected = [
        (ids[a], ids[b], weights[a, b])
        for a in range(300)
        for b in sorted(top_items[a])
        if weights[a, b] > 0
    ]

    ratings = make_ratings_df(
        session,
        [(user, int(ids[item]), 1.0) for item, user in np.argwhere(rated).tolist()],
    )
    result = neighbours.nearest_items(ratings, 5)
    assert "FlatMapGroups" not in plan_of(result)
    assert rows(result, "item_a", "item_b", "weight") == expected


def test_counts_ten_million_pairs_in_bounded_memory():
    other_items = pa.ListArray.from_arrays(
        np.arange(0, 10**7 + 1, 250), np.arange(10**7, dtype=np.int32)
    )
    stripe_keys = pa.StructArray.from_arrays(
        [np.arange(len(other_items)) // 4], ["number"]
    )
    stripes = pa.record_batch({"owner": stripe_keys, "others": other_items})
    popularity = neighbours._PopularityIndex(np.array([10**7]), np.array([4]))
    tracemalloc.start()
    n_output_rows = sum(
        map(len, neighbours._count_stripes([stripes], 3, 100, popularity, []))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert 30_000 <= n_output_rows < 70_000 and peak_bytes < 50 << 20


def test_nearest_items_avoid_pair_explosion_for_heavy_user(spark):
    # Generating this user's five billion pairs would take far longer than the whole test suite.
    ratings = spark.range(70_000).selectExpr("0L AS user_id", "id AS item_id")
    counts = neighbours.nearest_items(ratings, 2).groupBy("item_b").count()
    assert rows(counts) == [(0, 69_999), (1, 69_999), (2, 2)]


def test_nearest_items_avoid_pair_explosion_for_overlapping_heavy_users(spark):
    # User u rates the items whose ID has bit u set, giving ten billion pairs. IDs 4,096 apart have the same raters.
    user_items = spark.range(60_000).selectExpr(
        "explode(sequence(0L, 11L)) AS user_id", "id AS item_id"
    )
    result = neighbours.nearest_items(
        user_items.filter("getbit(item_id, user_id) = 1"), 2
    )
    assert rows(result.groupBy("weight", expr("(item_a - item_b) % 4096")).count()) == [
        (1.0, 0, 2 * (60_000 - 15))
    ]


def test_upper_triangle_of_large_group_has_each_pair_once(spark):
    tiles = build_group_tiles(
        spark.range(1000).selectExpr("id", "if(id < 990, 0, 1) AS owner"),
        ["owner"],
        col("id"),
    )
    counts = (
        explode_upper_triangle(tiles)
        .agg(count("*"), count_distinct("a", "b"), count_if(expr("a < b")))
        .first()
    )
    assert set(counts) == {990 * 989 // 2 + 10 * 9 // 2}


def test_pairs_of_long_user_vector_are_spread_across_partitions(many_tasks, plan_of):
    vector = many_tasks.sql(
        "SELECT 1L AS user_id, transform(sequence(1L, 3000L), item_id -> struct(item_id)) AS prefs"
    )
    pairs = corater.item_pairs(
        vector.withColumn("prefs", col("prefs").cast("array<struct<item_id: bigint>>"))
    )
    stats = rows(
        pairs.groupBy(spark_partition_id()).agg(
            count("*"), F.sum(expr("item_a * item_b"))
        )
    )
    assert (
        sum(total for *_, total in stats) == (3000 * 3001 // 2) ** 2
        and max(n for _, n, _ in stats) < 700_000
    )
    assert "items" not in re.search(r"\) Exchange\nInput .*", plan_of(pairs))[0]


def test_oversized_history_error_identifies_user(spark):
    skewed = spark.range(100_000).selectExpr(
        "if(id < 30000, 7, id) AS user_id", "id % 3 AS item_id", "1D AS rating"
    )
    assert (
        corater.user_vectors(skewed, 30_000).agg(F.max(size("prefs"))).first()[0]
        == 30_000
    )
    with pytest.raises(PySparkException, match="30000 ratings of user 7 do not fit"):
        corater.user_vectors(skewed, 29_999).collect()


def test_depth_limit_is_applied_inside_map_in_arrow(spark, plan_of):
    ratings = make_ratings_df(spark).withColumn("depth", lit(1))
    ranked = corater.rank_unseen(
        ratings, corater.cosine_model(ratings), by=["user_id", "depth"], depth="depth"
    )
    assert re.match(r".*\n.*\n\+- MapInArrow", plan_of(ranked))
    assert rows(ranked, "user_id", "item_id") == [(1, 103), (3, 102), (4, 102)]


def test_dense_matrix_is_not_collected_for_large_catalog(large_scale_spark):
    failing_df = large_scale_spark.sql(
        "SELECT 1L AS item_a, 1L AS item_b, double(raise_error('computed')) AS weight"
    )
    assert collect_dense_matrix(failing_df, make_ratings_df(large_scale_spark)) is None


def test_rows_are_numbered_across_partitions(many_tasks):
    numbered = number_rows(many_tasks.range(1000), [desc("id")], "place")
    assert rows(numbered) == [(n, 1000 - n) for n in range(1000)]


def test_connected_components_of_long_chains_across_partitions(many_tasks, monkeypatch):
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 40)
    nodes = random.Random(0).sample(range(300), 299)
    chains = [nodes[:200], nodes[200:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    edges = many_tasks.createDataFrame(edges, "item_a bigint, item_b bigint")
    expected = {node: node for node in range(300)} | {
        node: min(chain) for chain in chains for node in chain
    }
    assert (
        dict(
            rows(
                components.connected_components(
                    many_tasks.range(300).toDF("item_id"), edges
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("session", "length", "edges_at_once"),
    [("spark", 2000, 10**6), ("many_tasks", 200, 10**6), ("spark", 4, 6)],
)
def test_k_core_prunes_chain_without_materializing_ratings(
    request, monkeypatch, session, length, edges_at_once
):
    calls = []
    monkeypatch.setattr(k_core, "_EDGES_AT_ONCE", edges_at_once)
    monkeypatch.setattr(
        k_core, "materialize", lambda *args: calls.append(args) or materialize(*args)
    )
    core = [(user, item, 1.0) for user in (-1, -2) for item in (-1, 0)]
    chain = [(user, user + offset, 1.0) for user in range(length) for offset in (0, 1)]
    assert rows(
        k_core.compute_k_core(
            make_ratings_df(request.getfixturevalue(session), core + chain), 2
        )
    ) == sorted(core)
    labels = [label for _, label in calls]
    assert (
        not any("rating" in df.columns for df, _ in calls)
        and labels.count("users") == 2
    )
    assert labels.count("frail-edges") == 2 or edges_at_once < len(chain)


def test_k_core_pruning_cascades_to_popular_item(spark):
    core = [(user, item, 1.0) for user in (-1, -2) for item in (-1, -2)]
    periphery = [(user, item, 1.0) for user in range(1, 30) for item in (0, user)] + [
        (-1, 0, 1.0)
    ]
    assert rows(
        k_core.compute_k_core(make_ratings_df(spark, core + periphery), 2)
    ) == sorted(core)
