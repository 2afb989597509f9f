"""Repartitioning and join helpers for handling row fan-out and data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, xxhash64

from corater.functions.arithmetic import explode_range, hash_bucket
from corater.settings import MAX_BROADCAST_ROWS, TILE_ROWS

# Give hot keys extra salt buckets, because some buckets will hash to the same partition.
_SALTS_PER_SHARE = 4


def get_parallelism(rows: DataFrame) -> int:
    """Return the target number of partitions for a stage."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition by `key`, or round-robin without one, before a step whose output is much larger than its input.

    Adaptive query execution sizes partitions by their input, so it would give such a step too few tasks.
    """
    return rows.repartition(get_parallelism(rows), *key)


def repartition_with_salting(
    rows: DataFrame,
    key: Sequence[str],
    salt_by: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Repartition like `spread`, but salt groups too large for one task by `salt_by` and flag them with `is_split`.

    Pass `sizes` to avoid a scan of `rows`. Its `n_rows` column must sum to the approximate group size for each key.
    """
    hot_keys = (
        _find_hot_keys(rows, key)
        if sizes is None
        else _find_hot_keys(sizes, key, col("n_rows"))
    )
    if hot_keys is None:
        return spread(rows, *key).withColumn("is_split", lit(False))
    salted = spread(_with_salt(rows, hot_keys, key, salt_by), *key, "salt")
    return salted.withColumn("is_split", col("salts") > 1).drop("salts", "salt")


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast. It should be narrow and cheap to count."""
    return lookup.count() <= MAX_BROADCAST_ROWS.of(lookup)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    size_of: DataFrame | None = None,
) -> DataFrame:
    """Join skewed rows to a lookup table, using a broadcast join if it `fits_broadcast` and `salted_join` otherwise.

    For a lookup table with array columns, pass `size_of` with one row per array element to use for the size check.
    """
    if fits_broadcast(lookup if size_of is None else size_of):
        return rows.join(broadcast(lookup), list(key), how)
    return salted_join(rows, lookup, key, salt_by, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting each hot key of `rows` across several tasks.

    A hot key's rows are salted by their `salt_by` columns and its `lookup` rows are replicated to every salt
    bucket. Other keys are not replicated. Neither side is ever broadcast, because these joins fan out and
    often follow steps whose output size the planner underestimates.
    """
    hot_keys = _find_hot_keys(rows, key)
    if hot_keys is None:
        return spread(rows, *key).join(lookup.hint("merge"), list(key), how)
    salted = spread(
        _with_salt(rows, hot_keys, key, salt_by).drop("salts"), *key, "salt"
    )
    replicated = _with_salt_count(lookup, hot_keys, key).withColumn(
        "salt", explode_range(col("salts"))
    )
    return salted.join(replicated.hint("merge"), [*key, "salt"], how).drop(
        "salts", "salt"
    )


def _find_hot_keys(
    rows: DataFrame, key: Sequence[str], n_rows: Column | int = 1
) -> DataFrame | None:
    """Return `key_hash` and `salts` for keys larger than both half an average partition and `TILE_ROWS`, or None.

    Only a few keys can exceed this threshold, so they are safe to collect.
    """
    max_hot_keys = 2 * get_parallelism(rows)
    keys = rows.select(xxhash64(*key).alias("key_hash"), lit(n_rows).alias("n_rows"))
    counts = keys.rollup("key_hash").agg(F.sum("n_rows").alias("n_rows"))
    top_counts = dict(counts.orderBy(desc("n_rows")).take(max_hot_keys + 1))
    threshold = max(top_counts.pop(None, 0) / max_hot_keys, TILE_ROWS.of(rows))
    salt_counts = {
        key_hash: _SALTS_PER_SHARE * math.ceil(n / threshold)
        for key_hash, n in top_counts.items()
        if n > threshold
    }
    if not salt_counts:
        return None
    values = ", ".join(f"({key_hash}L, {n}L)" for key_hash, n in salt_counts.items())
    return rows.sparkSession.sql(f"VALUES {values} AS hot(key_hash, salts)")


def _with_salt_count(
    rows: DataFrame, hot_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    joined = rows.withColumn("key_hash", xxhash64(*key)).join(
        broadcast(hot_keys), "key_hash", "left"
    )
    return joined.drop("key_hash").fillna({"salts": 1})


def _with_salt(
    rows: DataFrame, hot_keys: DataFrame, key: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    return _with_salt_count(rows, hot_keys, key).withColumn(
        "salt", hash_bucket(col("salts"), *salt_by)
    )
