"""DataFrame helpers shared by corpus operators."""

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    transform,
    xxhash64,
)

from corater.operators.partitioning import get_parallelism
from corater.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage and read it back, letting Spark clean up its shuffle files immediately.

    Text shuffles are as large as the corpus and would otherwise accumulate until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_with_row_id(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint `df` with a unique `row_id`, a join key that avoids skew from duplicate rows and null ids."""
    return checkpoint(df.withColumn("row_id", monotonically_increasing_id()), label)


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the sum of `weight` over all preceding rows. `order_by` must define a total order.

    Rows are range-partitioned and summed within each partition; only one total per partition is collected to the
    driver. Sampling the range boundaries scans `df` a second time, so checkpoint it first.
    """
    n_partitions = get_parallelism(df)
    partitioned = df.repartitionByRange(n_partitions, *order_by).withColumn(
        "range_no", spark_partition_id()
    )
    window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = partitioned.repartitionById(n_partitions, "range_no").withColumn(
        output_col, F.sum(weight).over(window)
    )
    local_sums = checkpoint(local_sums, "ranges")
    partition_totals = dict(
        local_sums.groupBy("range_no").agg(F.max(output_col)).collect()
    )
    offsets = integer_array(
        accumulate((partition_totals.get(i, 0) for i in range(n_partitions)), initial=0)
    )
    return local_sums.withColumn(
        output_col, offsets[col("range_no")] + col(output_col) - weight
    ).drop("range_no")


def sample_texts(
    docs: DataFrame, candidates: DataFrame, limit: int, inverse_weight: Column | int = 1
) -> DataFrame:
    """Sample up to `limit` rows of `candidates`, which must be unique on `doc_id`, and join their `text` from `docs`.

    Selection probability is inversely proportional to `inverse_weight`. Sampling uses a hash of the id, so it does
    not depend on row order. If an id has multiple texts, the lexicographically smallest is used.
    """
    sampling_key = (
        shiftrightunsigned(xxhash64("doc_id"), 1).cast("double") * inverse_weight
    )
    sampled = candidates.orderBy(sampling_key, "doc_id").limit(limit)
    sampled_docs = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return sampled_docs.groupBy(*candidates.columns).agg(F.min("text").alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    The optimizer would otherwise inline the expression at every reference, even inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def integer_array(values: Iterable[int]) -> Column:
    """Build an `array<bigint>` literal with a single `F.expr` call, regardless of length."""
    return expr(f"CAST(array({', '.join(map(str, values))}) AS array<bigint>)")
