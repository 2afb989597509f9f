"""Per-group ranking and global row numbering."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from corater.sources.workspace import materialize


def rank_within_groups(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    top_k: int | None = None,
    name: str = "rnk",
) -> DataFrame:
    """Assign 1-based row numbers within each group, optionally keeping only the first `top_k`.

    When `top_k` is set, Spark applies the limit map-side, so skewed groups are reduced before the shuffle.
    """
    ranked = df.withColumn(
        name, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    if top_k is not None:
        ranked = ranked.filter(col(name) <= top_k)
    return ranked.withColumn(name, col(name).cast("long"))


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Assign consecutive 1-based row numbers without moving all rows to a single partition.

    Rows are range-partitioned, sorted and materialized with their position, so retries cannot change the
    sampled range boundaries. Each partition's offset is then derived from the per-partition row counts.
    """
    indexed = df.orderBy(*order_by).withColumns(
        {"range_no": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    indexed = materialize(indexed, "sorted")
    partition_stats = sorted(
        indexed.groupBy("range_no").agg(F.min("place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1].range_no + 1 if partition_stats else 1)
    next_number = 1
    for partition_id, first_row_id, n_rows in partition_stats:
        offsets[partition_id] = next_number - first_row_id
        next_number += n_rows
    return indexed.select(
        *df.columns, (col("place") + get(lit(offsets), "range_no")).alias(name)
    )


def to_descending_sort_keys(scores: np.ndarray) -> np.ndarray:
    """Encode scores as int32 keys for in-task ranking. Ascending keys match Spark's descending float32 order."""
    with np.errstate(over="ignore"):
        canonical = scores.astype(np.float32, copy=False) + 0
    # Adding zero normalises -0.0 to 0.0. Spark treats NaN as the largest value, so its sign bit must be cleared.
    canonical[np.isnan(canonical)] = np.nan
    bits = canonical.view(np.int32)
    return ~(bits ^ ((bits >> 31) & 0x7FFFFFFF))
