"""Distributed inversion of an item-by-item matrix. The inverse is dense even when the input is sparse."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit, posexplode, size

from corater.functions.arithmetic import explode_range, hash_bucket
from corater.functions.vectors import matrix_to_vectors
from corater.operators.partitioning import spread
from corater.operators.ratings import tagged_union, union_all
from corater.operators.tiles import count_blocks
from corater.settings import TILE_ROWS
from corater.sources.workspace import materialize

# The tile at block row i and block column j stores its row and column item IDs and its cells in row-major order.
_TILE_SCHEMA = (
    "i int, j int, items_a array<bigint>, items_b array<bigint>, cells array<double>"
)


def invert_matrix(matrix: DataFrame) -> DataFrame:
    """Invert a positive definite matrix and return every cell as (`item_a`, `item_b`, `weight`).

    Uses block Gauss-Jordan elimination on dense tiles. Each pass eliminates one block of items. Updating a tile
    requires only three other tiles, so a task holds at most four at a time.
    """
    matrix = materialize(matrix.select("item_a", "item_b", "weight"), "matrix")
    diagonal = matrix.filter("item_a = item_b")
    n_blocks = count_blocks(diagonal.count(), 4 * TILE_ROWS.of(matrix))
    i = hash_bucket(n_blocks, "item_a").alias("i")
    j = hash_bucket(n_blocks, "item_b").alias("j")

    def replicate_along(axis: str, rows: DataFrame) -> DataFrame:
        return rows.withColumn(axis, explode_range(n_blocks))

    def apply_per_tile(
        rows: DataFrame, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return materialize(
            spread(rows, "i", "j").groupBy("i", "j").applyInArrow(func, _TILE_SCHEMA),
            "tiles",
        )

    # Each tile receives its row and column item IDs in addition to its cells.
    labels = [
        replicate_along("j", diagonal.select("item_a", i)),
        replicate_along("i", diagonal.select("item_b", j)),
    ]
    tiles = apply_per_tile(
        union_all([matrix.select("*", i, j), *labels]), _assemble_tile
    )
    for (pivot_block,) in sorted(tiles.filter("i = j").select("i").collect()):
        in_pivot_row = col("i") == pivot_block
        in_pivot_column = col("j") == pivot_block
        tiles_by_role = {
            "own": tiles,
            "column": replicate_along("j", tiles.filter(in_pivot_column)),
            "pivot": replicate_along(
                "i", replicate_along("j", tiles.filter(in_pivot_row & in_pivot_column))
            ),
            "row": replicate_along("i", tiles.filter(in_pivot_row)),
        }
        tiles = apply_per_tile(
            tagged_union(tiles_by_role, "role").withColumn("block", lit(pivot_block)),
            _eliminate_tile,
        )

    width = size("items_b")
    rows = tiles.select(
        "items_b", "cells", posexplode("items_a").alias("row", "item_a")
    )
    rows = rows.select(
        "item_a",
        "items_b",
        F.slice("cells", col("row") * width + 1, width).alias("cells"),
    )
    return rows.select(
        "item_a", inline(arrays_zip("items_b", "cells")).alias("item_b", "weight")
    )


def _assemble_tile(rows: pa.Table) -> pa.Table:
    items_a, items_b = (
        np.unique(rows[name].drop_null()) for name in ("item_a", "item_b")
    )
    entries = rows.drop_null()
    cells = np.zeros((len(items_a), len(items_b)))
    cells[
        np.searchsorted(items_a, entries["item_a"]),
        np.searchsorted(items_b, entries["item_b"]),
    ] = entries["weight"]
    arrays = (
        matrix_to_vectors(values.reshape(1, -1)) for values in (items_a, items_b, cells)
    )
    return pa.table(
        [rows["i"][:1], rows["j"][:1], *arrays],
        ["i", "j", "items_a", "items_b", "cells"],
    )


def _eliminate_tile(tiles: pa.Table) -> pa.Table:
    tiles_by_role = {
        role: tiles.slice(idx, 1) for idx, role in enumerate(tiles["role"].to_pylist())
    }
    current, pivot_column, pivot, pivot_row = (
        _tile_to_numpy(tiles_by_role[role])
        for role in ("own", "column", "pivot", "row")
    )
    in_pivot_row, in_pivot_column = (
        tiles[axis][0].as_py() == tiles["block"][0].as_py() for axis in ("i", "j")
    )
    scaled_row = (
        np.linalg.inv(pivot) if in_pivot_column else np.linalg.solve(pivot, pivot_row)
    )
    cells = (
        scaled_row
        if in_pivot_row
        else (0 if in_pivot_column else current) - pivot_column @ scaled_row
    )
    labels = tiles_by_role["own"].select(["i", "j", "items_a", "items_b"])
    return labels.append_column("cells", matrix_to_vectors(cells.reshape(1, -1)))


def _tile_to_numpy(tile: pa.Table) -> np.ndarray:
    return (
        tile["cells"][0]
        .values.to_numpy()
        .reshape(len(tile["items_a"][0]), len(tile["items_b"][0]))
    )
