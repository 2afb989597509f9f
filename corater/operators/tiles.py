"""Split inherently quadratic workloads into tiles of bounded size, which Spark distributes evenly across tasks."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
)

from corater.functions.arithmetic import explode_range, hash_bucket
from corater.operators.partitioning import fits_broadcast, get_parallelism, spread
from corater.settings import TILE_ROWS
from corater.sources.workspace import materialize

_BLOCK_COLUMNS = ["left_block", "right_block"]


class TileSide(NamedTuple):
    """One input of a tiled operation: `rows`, hash-partitioned on `key` into the given number of `blocks`."""

    rows: DataFrame
    key: str
    blocks: int


def count_blocks(n_rows: int, block_rows: int) -> int:
    """Return the number of blocks of about `block_rows` rows needed to hold `n_rows`, with a minimum of one."""
    return max(1, math.ceil(n_rows / block_rows))


def choose_block_count(df: DataFrame, max_rows: int) -> int:
    """Choose a block count for at most about `max_rows` per block, using smaller blocks if tasks would be idle."""
    n_rows = df.count()
    return max(
        count_blocks(n_rows, max_rows),
        min(get_parallelism(df), count_blocks(n_rows, max_rows // 10)),
    )


def apply_in_tiles(
    left: TileSide,
    right: TileSide,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to every pair of `left` and `right` blocks, without broadcasting either side."""
    left_tiles, right_tiles = (
        tiles.groupBy("tile") for tiles in _assign_tiles(left, right)
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(func, schema)


def stream_tiles(
    left: TileSide,
    right: TileSide,
    func: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like `apply_in_tiles`, but stream output too large for task memory. `func` never receives an empty block."""
    left_columns = left.rows.columns
    right_columns = right.rows.columns

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        left_block = tile.select(left_columns).filter(tile["is_left"].is_valid())
        right_block = tile.select(right_columns).filter(tile["is_left"].is_null())
        if len(left_block) and len(right_block):
            yield from func(left_block, right_block)

    left_tiles, right_tiles = _label_tiles(left, right)
    tiles = left_tiles.withColumn("is_left", lit(True)).unionByName(
        right_tiles, allowMissingColumns=True
    )
    return (
        tiles.repartitionById(get_parallelism(tiles), "tile")
        .groupBy("tile")
        .applyInArrow(process_tile, schema)
    )


def tiled_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join `left` and `right`, for results that are inherently dense matrices.

    The first column of each side is its row key. `right` is broadcast if its row count is small enough. Otherwise
    the join runs tile by tile to balance the load across tasks.
    """
    if fits_broadcast(right):
        return spread(left, left.columns[0]).crossJoin(broadcast(right))
    sides = (
        TileSide(df, df.columns[0], count_blocks(df.count(), TILE_ROWS.of(df)))
        for df in (left, right)
    )
    left_tiles, right_tiles = _assign_tiles(*sides)
    return left_tiles.join(right_tiles.hint("merge"), "tile").drop("tile")


def find_oversized_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the groups with more than `TILE_ROWS` rows and the number of `blocks` to split each into."""
    block_counts = df.groupBy(*by).agg(
        ceil(count("*") / TILE_ROWS.of(df)).alias("blocks")
    )
    return materialize(block_counts.filter("blocks > 1"), "long-groups")


def chunk_groups(df: DataFrame, by: Sequence[str], entry: Column) -> DataFrame:
    """Collect each group's `entries` into arrays of at most about `TILE_ROWS`; oversized groups produce several."""
    small_groups, chunks = _split_groups(df, by, entry, find_oversized_groups(df, by))
    return (
        small_groups
        if chunks is None
        else small_groups.union(chunks.select(*by, "entries"))
    )


def build_group_tiles(
    df: DataFrame, by: Sequence[str], entry: Column, oversized: DataFrame | None = None
) -> DataFrame:
    """Build `left` and `right` arrays of `entry` so that each ordered pair in a group occurs in exactly one row.

    A small group is a single tile. An oversized group is split into blocks, with one tile per pair of blocks,
    so no row or task holds the entire group. Pass the result of `find_oversized_groups` as `oversized`
    to avoid recomputing it.
    """
    small_groups, chunks = _split_groups(
        df, by, entry, find_oversized_groups(df, by) if oversized is None else oversized
    )
    tiles = small_groups.select(
        *by, col("entries").alias("left"), col("entries").alias("right")
    )
    if chunks is None:
        return tiles
    replicated = chunks.select(*by, "entries", "block", explode_range(col("blocks")))
    left = spread(replicated.toDF(*by, "left", *_BLOCK_COLUMNS), *by, *_BLOCK_COLUMNS)
    right = replicated.toDF(*by, "right", *reversed(_BLOCK_COLUMNS))
    return tiles.unionByName(
        left.join(right.hint("merge"), [*by, *_BLOCK_COLUMNS]).drop(*_BLOCK_COLUMNS)
    )


def explode_tiles(tiles: DataFrame) -> DataFrame:
    """Explode each tile into all entry pairs (`a`, `b`). Aggregate or filter them before the next shuffle."""
    return tiles.select(explode("left").alias("a"), "right").select(
        "a", explode("right").alias("b")
    )


def explode_upper_triangle(tiles: DataFrame) -> DataFrame:
    """Like `explode_tiles`, but generate only the pairs with `a` < `b`. Entries must be unique within a group.

    A diagonal tile emits one triangle. Of two mirrored tiles, only one emits its pairs, each ordered so `a` < `b`.
    """
    upper_tiles = tiles.filter("left <= right").selectExpr(
        "sort_array(left) AS left", "sort_array(right) AS right"
    )
    left_entries = upper_tiles.selectExpr(
        "left[0] = right[0] AS on_diagonal", "right", "posexplode(left) AS (place, x)"
    )
    pairs = left_entries.selectExpr(
        "x", "explode(slice(right, if(on_diagonal, place + 2, 1), size(right))) AS y"
    )
    return pairs.selectExpr("least(x, y) AS a", "greatest(x, y) AS b")


def _split_groups(
    df: DataFrame, by: Sequence[str], entry: Column, oversized: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the `entries` per small group, and per `block` of the oversized groups (None if there are none)."""
    entries = collect_list(entry).alias("entries")
    if oversized.isEmpty():
        return spread(df, *by).groupBy(*by).agg(entries), None
    small_group_rows = spread(df.join(oversized, list(by), "left_anti"), *by)
    bucketed_rows = df.join(oversized, list(by)).withColumn(
        "block", hash_bucket(col("blocks"), entry)
    )
    return small_group_rows.groupBy(*by).agg(entries), spread(
        bucketed_rows, *by, "block"
    ).groupBy(*by, "blocks", "block").agg(entries)


def _assign_tiles(left: TileSide, right: TileSide) -> list[DataFrame]:
    """Label both sides with `tile` IDs and distribute the tiles round-robin across partitions."""
    return [
        tiles.repartitionById(get_parallelism(tiles), "tile")
        for tiles in _label_tiles(left, right)
    ]


def _label_tiles(left: TileSide, right: TileSide) -> list[DataFrame]:
    """Replicate both sides and add `tile` IDs so that each pair of left and right keys shares exactly one tile."""

    def add_tile_ids(
        side: TileSide, block_col: str, other_block_col: str, n_other_blocks: int
    ) -> DataFrame:
        df = side.rows.withColumn(block_col, hash_bucket(side.blocks, side.key))
        df = df.withColumn(other_block_col, explode_range(n_other_blocks))
        return df.withColumn(
            "tile", col(_BLOCK_COLUMNS[0]) * right.blocks + col(_BLOCK_COLUMNS[1])
        ).drop(*_BLOCK_COLUMNS)

    return [
        add_tile_ids(left, *_BLOCK_COLUMNS, right.blocks),
        add_tile_ids(right, *reversed(_BLOCK_COLUMNS), left.blocks),
    ]
