"""Connected components of a graph of items."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from corater.operators.partitioning import lookup_join
from corater.operators.tiles import count_blocks
from corater.sources.workspace import materialize

# Approximate number of edges a task collapses per chunk.
_EDGES_AT_ONCE = 1_000_000


def connected_components(
    items: DataFrame, links: DataFrame, join_fn: Callable = lookup_join
) -> DataFrame:
    """Add `component` to `items`: the smallest `item_id` reachable via the undirected `links` (`item_a`, `item_b`).

    Tasks first collapse edges locally, a million at a time. Alternating large-star and small-star steps (Kiveris et
    al., 2014) then merge components across tasks in a roughly logarithmic number of iterations, even for long chains.
    Node lookups use `join_fn`; pass `salted_join` to avoid broadcasts entirely.
    """
    edges = links.select(
        greatest("item_a", "item_b").alias("high"),
        least("item_a", "item_b").alias("low"),
    )
    while True:
        edges = materialize(edges.filter("high != low"), "edges")
        n_tasks = count_blocks(edges.count(), _EDGES_AT_ONCE)
        edges = materialize(
            edges.coalesce(n_tasks).mapInArrow(
                collapse_edges, "high bigint, low bigint"
            ),
            "edges",
        )
        if n_tasks == 1 or _is_star_forest(edges):
            break
        edges = _small_star(
            materialize(_large_star(edges, join_fn), "edges"), join_fn
        ).distinct()
    labelled = items.join(edges.toDF("item_id", "component"), "item_id", "left")
    return labelled.withColumn("component", coalesce("component", "item_id"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return nodes.filter("points = 1 AND degree > 1").isEmpty()


def _large_star(edges: DataFrame, join_fn: Callable) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _find_smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_fn(edges, min_neighbours, ["low"], ["high"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, join_fn: Callable) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_smallest_neighbours(edges)
    relinked = join_fn(edges, min_neighbours, ["high"], ["low"]).select(
        "low", "smallest"
    )
    return relinked.union(min_neighbours).toDF("high", "low")


def _find_smallest_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("high").agg(F.min("low").alias("smallest")), "smallest"
    )


def collapse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with edges from each node to the smallest node in its component within the chunk."""
    for first_batch in batches:
        chunk, n_edges = [first_batch], len(first_batch)
        while n_edges < _EDGES_AT_ONCE and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            n_edges += len(batch)
        nodes, endpoints = np.unique(
            pa.Table.from_batches(chunk).columns, return_inverse=True
        )
        root = np.arange(len(nodes))
        while not np.array_equal(*(endpoint_roots := root[endpoints])):
            np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
        is_non_root = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"high": nodes[is_non_root], "low": nodes[root[is_non_root]]}
        )
