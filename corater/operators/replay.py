"""Point-in-time replay of the cosine model, using only the ratings that were known on each past day.

The model is not rebuilt for each day. Two items rated by a user count as a pair from the day the later rating is known,
so one pass over the histories gives the daily increments of all co-occurrence counts. For a small catalog, each day's
increments are packed into one row. A task iterates over a date range, adds each day's increments to a running matrix and
scores that day's users with it. For a large catalog, only the model rows that a day's users need are aggregated and joined.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from corater.concurrency import run_concurrently
from corater.functions.arithmetic import (
    cosine,
    explode_range,
    hash_bucket,
    round_to_float32,
)
from corater.operators.cooccurrence import ITEM_PAIR
from corater.operators.dense import (
    build_cosine_matrix,
    iter_history_blocks,
    is_in_catalog,
    pack_histories,
    collect_small_catalog,
)
from corater.operators.dense_scoring import select_top_k_cells, score_block
from corater.operators.partitioning import (
    lookup_join,
    get_parallelism,
    salted_join,
    spread,
    repartition_with_salting,
)
from corater.operators.ratings import (
    USER_ITEM_KEY,
    USER_KEY,
    has_user_and_item,
    union_all,
)
from corater.operators.scoring import exclude_seen, rank_items, score_items
from corater.operators.tiles import build_group_tiles, explode_tiles
from corater.sources.workspace import materialize

_VISIT_KEY = ["user_id", "day"]
_IMPRESSION_KEY = [*_VISIT_KEY, "item_id"]

# Count increments, effective from `day`, for cells in the upper triangle of a small catalog's flattened matrix.
_PACKED_SCHEMA = "day bigint, cells array<int>, counts array<bigint>"

# Every date range starts from the sum of all earlier increments, so more ranges would repeat more work than they save.
_N_DATE_RANGES = 16


def compute_point_in_time_ranks(
    impressions: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Add the point-in-time `status`, `score` and `rnk` to distinct rows of `user_id`, `day` and `item_id`.

    `ratings` must be valid ratings, each with a `known_from` day; days are integers. The status is the first match among
    `unknown_user`, `unknown_item`, `rated`, `unrelated` and `candidate`. Only a candidate has a score and a rank among
    all of the user's candidates. A null user or item counts as unknown. `impressions` should be materialized.
    """
    spark = impressions.sparkSession
    valid_impressions = impressions.filter(has_user_and_item())
    versions = materialize(_build_rating_versions(ratings), "versions")
    first_ratings = versions.filter("is_first").select(*USER_ITEM_KEY, "known_from")
    items, item_first_seen = run_concurrently(
        spark,
        lambda: collect_small_catalog(first_ratings),
        lambda: materialize(
            first_ratings.groupBy("item_id").agg(
                F.min("known_from").alias("item_from")
            ),
            "debuts",
        ),
    )
    histories = salted_join(
        versions,
        valid_impressions.select(*_VISIT_KEY).distinct(),
        USER_KEY,
        ["item_id"],
    )
    histories = histories.filter(
        "known_from <= day AND (day < known_until OR known_until IS NULL)"
    )
    histories = histories.select(*_IMPRESSION_KEY, "rating")
    if items is None:
        ranks = _rank_visits_by_joins(
            histories, materialize(_compute_increments(first_ratings), "increments")
        )
    else:
        increments = materialize(
            _compute_packed_increments(first_ratings, items), "increments"
        )
        ranks = _rank_visits_by_matrix(histories, increments, valid_impressions, items)

    user_first_seen = first_ratings.groupBy("user_id").agg(
        F.min("known_from").alias("user_from")
    )
    enriched = lookup_join(
        impressions, item_first_seen, ["item_id"], _VISIT_KEY, "left"
    ).join(user_first_seen, "user_id", "left")
    enriched = enriched.join(first_ratings, USER_ITEM_KEY, "left").join(
        ranks, _IMPRESSION_KEY, "left"
    )
    status = (
        when(~_is_on_or_before_day("user_from"), "unknown_user")
        .when(~_is_on_or_before_day("item_from"), "unknown_item")
        .when(_is_on_or_before_day("known_from"), "rated")
        .when(isnull("rnk"), "unrelated")
        .otherwise("candidate")
    )
    return enriched.select(*_IMPRESSION_KEY, status.alias("status"), "score", "rnk")


def _is_on_or_before_day(day: str) -> Column:
    return coalesce(col(day) <= col("day"), lit(False))


def _build_rating_versions(ratings: DataFrame) -> DataFrame:
    """Return each version of a user's highest rating for an item, valid from `known_from` to `known_until` (exclusive)."""
    daily_max = ratings.groupBy(*USER_ITEM_KEY, "known_from").agg(
        F.max("rating").alias("rating")
    )
    window = Window.partitionBy(*USER_ITEM_KEY).orderBy("known_from")
    with_prev_max = daily_max.withColumn(
        "before",
        F.max("rating").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    versions = with_prev_max.withColumn("is_first", isnull("before")).filter(
        "is_first OR rating > before"
    )
    return versions.withColumn("known_until", lead("known_from").over(window)).drop(
        "before"
    )


def _compute_increments(first_ratings: DataFrame) -> DataFrame:
    """For each pair `item_a` <= `item_b` and `known_from` day, count the users newly known to have rated both as `cnt`."""
    cells = explode_tiles(
        build_group_tiles(first_ratings, USER_KEY, struct("item_id", "known_from"))
    ).filter("a.item_id <= b.item_id")
    pairs = cells.select(
        "a.item_id", "b.item_id", greatest("a.known_from", "b.known_from")
    )
    return (
        pairs.toDF(*ITEM_PAIR, "known_from")
        .groupBy(*ITEM_PAIR, "known_from")
        .agg(F.count("*").alias("cnt"))
    )


def _compute_packed_increments(
    first_ratings: DataFrame, items: np.ndarray
) -> DataFrame:
    """Like `_compute_increments` for a small catalog, packed into one row per day, or several if too large for one task."""
    histories = pack_histories(
        first_ratings, USER_KEY, col("known_from"), get_parallelism(first_ratings)
    )
    partial_increments = histories.mapInArrow(
        partial(_iter_packed_increments, items=items), _PACKED_SCHEMA
    )
    sizes = first_ratings.selectExpr("known_from AS day", "1 AS n_rows")
    return _sum_daily_increments(
        repartition_with_salting(partial_increments, ["day"], ["cells"], sizes), items
    )


def _iter_packed_increments(
    batches: Iterator[pa.RecordBatch], items: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the packed increments for each block of histories. The history values are `known_from` days."""
    n_cells = len(items) ** 2
    for block in iter_history_blocks(batches, items):
        key_chunks = []
        for _, columns, known_from in block.by_length():
            a, b = np.triu_indices(columns.shape[1])
            pair_known_from = np.maximum(known_from[:, a], known_from[:, b]).astype(
                np.int64
            )
            key_chunks.append(
                (
                    pair_known_from * n_cells
                    + columns[:, a] * len(items)
                    + columns[:, b]
                ).ravel()
            )
        day_cell_keys, counts = np.unique(
            np.concatenate(key_chunks), return_counts=True
        )
        cell_days, cells = np.divmod(day_cell_keys, n_cells)
        yield _build_packed_batch(
            *np.unique(cell_days, return_index=True), cells, counts
        )


def _sum_daily_increments(increments: DataFrame, items: np.ndarray) -> DataFrame:
    """Sum the packed increments by day within each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for day, runs in groupby(
            _runs(batches, "day"), lambda run: run["day"][0].as_py()
        ):
            totals = np.zeros(len(items) ** 2, np.int64)
            for run in runs:
                _add_increments(totals, run)
            cells = np.flatnonzero(totals)
            yield _build_packed_batch([day], [0], cells, totals[cells])

    return increments.sortWithinPartitions("day").mapInArrow(
        sum_partition, _PACKED_SCHEMA
    )


def _build_packed_batch(
    days: ArrayLike, offsets: ArrayLike, cells: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    split_by_day = partial(pa.ListArray.from_arrays, np.append(offsets, len(cells)))
    return pa.record_batch(
        {
            "day": days,
            "cells": split_by_day(cells.astype(np.int32)),
            "counts": split_by_day(counts),
        }
    )


def _add_increments(totals: np.ndarray, rows: pa.RecordBatch) -> None:
    np.add.at(
        totals.ravel(),
        rows["cells"].flatten().to_numpy(),
        rows["counts"].flatten().to_numpy(),
    )


def _rank_visits_by_joins(histories: DataFrame, increments: DataFrame) -> DataFrame:
    """Compute `score` and `rnk` for all candidates of each visit."""
    histories = materialize(histories, "histories")
    mirrored = increments.filter("item_a < item_b").selectExpr(
        "item_b", "item_a", "known_from", "cnt"
    )

    def compute_cumulative_counts(
        cells: DataFrame, required_rows: DataFrame
    ) -> DataFrame:
        joined = salted_join(
            cells,
            required_rows.toDF("day", "item_a").distinct(),
            ["item_a"],
            ["item_b", "known_from"],
        )
        counts = (
            joined.filter("known_from <= day")
            .groupBy("day", *ITEM_PAIR)
            .agg(F.sum("cnt").alias("cnt"))
        )
        return materialize(counts, "counts")

    weights = compute_cumulative_counts(
        increments.union(mirrored), histories.select("day", "item_id")
    )
    rater_counts = compute_cumulative_counts(
        increments.filter("item_a = item_b"), weights.select("day", "item_b")
    ).drop("item_b")
    for item_col, count_col in zip(ITEM_PAIR, ("n_a", "n_b")):
        weights = lookup_join(
            weights,
            rater_counts.toDF("day", item_col, count_col),
            ["day", item_col],
            ITEM_PAIR,
        )
    weight = cosine(col("cnt"), col("n_a"), col("n_b")).alias("weight")
    weights = weights.select("day", "item_a", col("item_b").alias("item_id"), weight)
    terms = salted_join(
        histories.withColumnRenamed("item_id", "item_a"),
        weights,
        ["day", "item_a"],
        USER_KEY,
    )
    scores = score_items(
        terms.withColumn("contribution", col("weight") * col("rating")), _VISIT_KEY
    )
    candidates = exclude_seen(scores, histories, _VISIT_KEY).withColumn(
        "score", round_to_float32(col("score"))
    )
    return rank_items(candidates, by=_VISIT_KEY)


def _rank_visits_by_matrix(
    histories: DataFrame,
    increments: DataFrame,
    impressions: DataFrame,
    items: np.ndarray,
) -> DataFrame:
    """Compute `score` and `rnk` for the candidates shown in each visit."""
    shown_items = (
        impressions.filter(is_in_catalog(items))
        .groupBy(*_VISIT_KEY)
        .agg(collect_list("item_id").alias("shown"))
    )
    date_ranges, n_tasks = _plan_date_partitions(shown_items)
    assigned_range = inline(
        F.slice(
            F.filter(date_ranges, lambda date_range: date_range.last_day >= col("day")),
            1,
            1,
        )
    )
    visits = (
        pack_histories(histories, _VISIT_KEY, col("rating"))
        .join(shown_items, _VISIT_KEY)
        .select("*", assigned_range)
    )
    visits = visits.withColumn(
        "task", col("first_task") + hash_bucket(col("n_tasks"), "user_id")
    )

    # Each task receives daily increments for its own date range and one pre-aggregated sum for each earlier range.
    daily_increments = increments.select("*", assigned_range)
    range_totals = _sum_daily_increments(
        spread(
            daily_increments.selectExpr("last_day AS day", "cells", "counts"), "day"
        ),
        items,
    )
    counts = daily_increments.union(
        range_totals.select("*", inline(date_ranges)).filter("day < first_day")
    )
    counts = counts.withColumn("task", explode_range(col("n_tasks")))
    counts = counts.selectExpr("first_task + task AS task", *increments.columns)

    events = union_all([counts, visits.select("task", *_VISIT_KEY, "shown", "entries")])
    # Passing consecutive null arrays to Python takes quadratic time; empty arrays have no such overhead.
    events = events.withColumns(
        {
            name: coalesce(name, array())
            for name in ("cells", "counts", "shown", "entries")
        }
    )
    sorted_events = events.repartitionById(n_tasks, "task").sortWithinPartitions(
        "task", "day", isnotnull("user_id")
    )
    schema = "user_id bigint, day bigint, item_id bigint, score double, rnk bigint"
    return sorted_events.mapInArrow(partial(_replay_partition, items=items), schema)


def _plan_date_partitions(visits: DataFrame) -> tuple[Column, int]:
    """Return date ranges with roughly equal visit counts, each with its share of the tasks, and the total task count.

    Only one count per day is collected to the driver. A high-volume day becomes a range with many tasks.
    """
    daily_counts = sorted(visits.groupBy("day").count().collect()) or [(0, 1)]
    *offsets, total = accumulate((count for _, count in daily_counts), initial=0)
    parallelism = get_parallelism(visits)
    date_ranges = []
    total_tasks = 0
    for _, group in groupby(
        zip(offsets, daily_counts),
        lambda entry: entry[0] * min(parallelism, _N_DATE_RANGES) // total,
    ):
        days, counts = zip(*(day_count for _, day_count in group))
        n_tasks = max(round(parallelism * sum(counts) / total), 1)
        date_ranges.append(f"({days[0]}L, {days[-1]}L, {total_tasks}, {n_tasks})")
        total_tasks += n_tasks
    fields = "first_day: bigint, last_day: bigint, first_task: int, n_tasks: int"
    return (
        expr(f"CAST(array({', '.join(date_ranges)}) AS array<struct<{fields}>>)"),
        total_tasks,
    )


def _replay_partition(
    batches: Iterator[pa.RecordBatch], items: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replay each task's increments and visits in day order. A day's increments must precede its visits."""
    for _, day_batches in groupby(
        _runs(batches, "task", "day"), lambda run: run["task"][0].as_py()
    ):
        upper_triangle = np.zeros((len(items), len(items)), np.int64)
        for batch in day_batches:
            _add_increments(upper_triangle, batch)
            if not len(
                visits := batch.slice(batch["user_id"].null_count).select(
                    [*_VISIT_KEY, "shown", "entries"]
                )
            ):
                continue
            model = build_cosine_matrix(
                items, np.maximum(upper_triangle, upper_triangle.T).astype(np.float64)
            )
            for block in iter_history_blocks([visits], items):
                shown_items = block.owners["shown"]
                scored = score_block(
                    model, block._replace(owners=block.owners.drop_columns("shown"))
                )
                is_shown = np.zeros_like(scored.offered)
                is_shown[
                    shown_items.value_parent_indices(),
                    np.searchsorted(items, shown_items.flatten()),
                ] = True
                row_idx, col_idx, rank_idx = select_top_k_cells(
                    scored.sort_keys(), None
                )
                mask = is_shown[row_idx, col_idx]
                yield scored.rows(row_idx[mask], col_idx[mask], rnk=rank_idx[mask] + 1)


def _runs(batches: Iterator[pa.RecordBatch], *key: str) -> Iterator[pa.RecordBatch]:
    """Split each batch into runs of consecutive rows with the same key."""
    for batch in filter(len, batches):
        key_changed = np.logical_or.reduce(
            [np.diff(batch[name].to_numpy()) != 0 for name in key]
        )
        yield from (
            batch[start:stop]
            for start, stop in pairwise(
                [0, *np.flatnonzero(key_changed) + 1, len(batch)]
            )
        )
