"""Near-duplicate detection using SimHash fingerprints, BK-tree search and connected components."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    row_number,
    struct,
    xxhash64,
)

from corater.functions.arithmetic import explode_range, hash_bucket
from corater.llm import bk_trees
from corater.llm.corpus import document_key, map_texts, sanitized_text
from corater.llm.frames import checkpoint
from corater.llm.ragged import flatten_lists, list_array, lengths_to_offsets, owners
from corater.operators.components import collapse_edges, connected_components
from corater.operators.partitioning import lookup_join, salted_join, spread

_SHINGLE_BATCH_SIZE = 1 << 16

# Target average number of unrelated fingerprints per bucket. Determines how many bits the bucket key needs.
_MEAN_BUCKET_SIZE = 64
_MAX_MATCHING_BLOCKS = 4


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    seed: int = 42,
    shard_size: int = 1024,
) -> DataFrame:
    """Return each `doc_id`, its 64-bit `fingerprint` and `component_id`, the smallest ID in its connected component.

    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the text's shingles, after ASCII
    lowercasing. Fingerprints are linked if their Hamming distance is at most `max_distance`, with no false negatives.
    Each BK-tree is limited to roughly `shard_size` fingerprints; this limit does not affect the result.

    A text with too few words forms a single shingle. Null and blank texts have fingerprint zero and are matched like
    any other. Returns one row per input row, including duplicates. `component_id` is null only if every ID in the
    component is null. Long texts use all of their shingles. Other columns are ignored, and empty input produces empty
    output.
    """
    fingerprints, components = _find_components(
        docs, shingle_words, max_distance, seed, shard_size
    )
    labelled = salted_join(fingerprints, components, ["fingerprint"], ["key"])
    return labelled.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    seed: int = 42,
    shard_size: int = 1024,
) -> DataFrame:
    """Keep one row per `near_duplicates` component, choosing the smallest ID and preserving all columns."""
    _, components = _find_components(
        docs, shingle_words, max_distance, seed, shard_size
    )
    canonical_keys = components.select(
        col("first").dropFields("lacks_id").alias("key")
    ).distinct()
    rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    deduplicated = rows.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("key"))
    ).filter("copy = 1")
    return deduplicated.join(canonical_keys.hint("merge"), "key", "left_semi").select(
        "row.*"
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges (`item_a`, `item_b`) with the same connected components as the graph of all near-duplicate pairs.

    The input fingerprints must be distinct and materialized. Each bucket shard is indexed in a BK-tree and queried
    locally with its own members. In buckets with multiple shards, each tree is also queried by the later shards. Those
    trees are broadcast if their node count is small enough; otherwise a shuffle join is used.
    """
    if not 0 <= max_distance < 64 - _MAX_MATCHING_BLOCKS:
        raise ValueError(f"max_distance must be from 0 to {63 - _MAX_MATCHING_BLOCKS}.")
    shards = _shard_buckets(distinct_fingerprints, max_distance, shard_size)
    schema = "bucket bigint, shard int, n_shards bigint, members array<bigint>, parents array<int>"
    trees = checkpoint(shards.mapInArrow(_build_bk_trees, schema), "trees")
    searches = trees.select("members", "parents", col("members").alias("queries"))
    if not (
        shared_trees := trees.filter("shard < n_shards - 1").drop("n_shards")
    ).isEmpty():
        queries = trees.filter("shard > 0").select(
            "bucket", explode_range(col("shard")), "members"
        )
        queries = spread(queries.toDF("bucket", "shard", "queries"))
        nodes = shared_trees.select(explode("members"))
        cross_shard_searches = lookup_join(
            queries, shared_trees, ["bucket", "shard"], ["queries"], size_of=nodes
        )
        searches = searches.union(cross_shard_searches.select(*searches.columns))
    edges = searches.mapInArrow(
        lambda batches: collapse_edges(_find_near_pairs(batches, max_distance)),
        "high bigint, low bigint",
    )
    return edges.toDF("item_a", "item_b")


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int, seed: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and a lookup from fingerprint to its component's `first` key."""
    keyed_docs = docs.select(
        document_key().alias("key"), sanitized_text().alias("text")
    )
    fingerprints = map_texts(
        keyed_docs,
        partial(_compute_fingerprints, shingle_words=shingle_words, seed=seed),
        "fingerprint bigint",
    )
    fingerprints = checkpoint(fingerprints, "fingerprints")
    min_key = F.min(
        struct(col("key.doc_id").isNull().alias("lacks_id"), "key.*")
    ).alias("first")
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(min_key), "distinct"
    )
    edges = link_fingerprints(distinct_fingerprints, max_distance, shard_size)
    nodes = connected_components(
        distinct_fingerprints.withColumnRenamed("fingerprint", "item_id").hint("merge"),
        edges,
        salted_join,
    )
    nodes = checkpoint(nodes, "components")
    canonical_keys = nodes.groupBy("component").agg(F.min("first").alias("first"))
    labelled = salted_join(
        nodes.drop("first"), canonical_keys, ["component"], ["item_id"]
    )
    return fingerprints, labelled.select(col("item_id").alias("fingerprint"), "first")


def _compute_fingerprints(strings: pa.Array, shingle_words: int, seed: int) -> dict:
    bits = np.zeros((len(strings), 64), dtype=bool)
    for row_idx, text in enumerate(strings.cast(pa.binary()).to_pylist()):
        # On bytes, lower() only affects A-Z and split() only splits on the six ASCII whitespace characters.
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
        votes = np.zeros(64, np.int64)
        for hashes in batched(
            map(xxhash.xxh64_intdigest, shingles, repeat(seed)), _SHINGLE_BATCH_SIZE
        ):
            bit_counts = (
                np.unpackbits(np.array(hashes, np.uint64).view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            votes += 2 * bit_counts - len(hashes)
        bits[row_idx] = votes > 0
    return {"fingerprint": np.packbits(bits).view(np.int64)}


def bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed integer bit masks such that any two fingerprints within `max_distance` match on at least one.

    When the bits are split into `max_distance + k` blocks, at least `k` blocks must be identical (Manku, Jain and
    Das Sarma, 2007). Larger corpora use a larger `k`, which produces more and smaller buckets.
    """
    required_bits = math.log2(max(n_fingerprints, 1) / _MEAN_BUCKET_SIZE)
    candidate_counts = (
        k
        for k in range(1, _MAX_MATCHING_BLOCKS)
        if 64 * k / (max_distance + k) >= required_bits
    )
    n_matching_blocks = next(candidate_counts, _MAX_MATCHING_BLOCKS)
    n_blocks = max_distance + n_matching_blocks
    bits = [1 << bit for bit in range(63)] + [-(1 << 63)]
    return list(
        map(
            sum,
            combinations(
                [sum(bits[block::n_blocks]) for block in range(n_blocks)],
                n_matching_blocks,
            ),
        )
    )


def _shard_buckets(
    distinct_fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Collect fingerprints into `members` by `bucket` and `shard`, dropping buckets with a single fingerprint."""
    masks = bucket_masks(distinct_fingerprints.count(), max_distance)
    buckets = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    entries = distinct_fingerprints.select(
        "fingerprint", explode(buckets).alias("bucket")
    )
    shard_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / shard_size).alias("n_shards")
    )
    entries = lookup_join(
        entries,
        checkpoint(shard_counts.filter("n_shards > 1"), "crowded"),
        ["bucket"],
        ["fingerprint"],
        "left",
    )
    entries = entries.fillna({"n_shards": 1}).withColumn(
        "shard", hash_bucket(col("n_shards"), "fingerprint")
    )
    shards = entries.groupBy("bucket", "shard", "n_shards").agg(
        collect_list("fingerprint").alias("members")
    )
    return shards.filter("size(members) > 1 OR n_shards > 1")


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, sizes = flatten_lists(batch["members"])
        parents = bk_trees.build_trees(values, sizes) - np.repeat(
            lengths_to_offsets(sizes)[:-1], sizes
        )
        yield batch.append_column(
            "parents", list_array(parents.astype(np.int32), lengths_to_offsets(sizes))
        )


def _find_near_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (values, sizes), (queries, n_queries) = flatten_lists(
            batch["members"]
        ), flatten_lists(batch["queries"])
        parents = flatten_lists(batch["parents"])[0] + np.repeat(
            lengths_to_offsets(sizes)[:-1], sizes
        )
        for query, matches in bk_trees.search(
            values, parents, sizes, queries, owners(n_queries), max_distance
        ):
            if (is_distinct := query != matches).any():
                yield pa.record_batch(
                    {"high": query[is_distinct], "low": matches[is_distinct]}
                )
