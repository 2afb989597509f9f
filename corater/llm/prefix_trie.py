"""Build a trie of shared conversation prefixes and count the tokens saved by storing each prefix once.

Turns are dictionary-encoded to avoid shuffling text. The id sequences are range-partitioned and sorted, and each shard
is loaded into a ternary search tree that is traversed to aggregate members, leaves and savings. Only nodes on a shard's
first and last paths can also appear in another shard; these boundary nodes are merged afterwards. This handles skew: a
first turn or entire conversation common to a third of all conversations is still spread across many tasks.

Long conversations are split into full segments and a final partial one. Segments that follow the same prefix form a
separate subtree, so row size and tree size do not grow with conversation length.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from corater.llm.frames import checkpoint, checkpoint_with_row_id
from corater.llm.ragged import slice_by_weight
from corater.llm.records import to_record_batch, iter_records
from corater.llm.ternary_trees import HEAD, TernaryTree
from corater.llm.turns import (
    PIECE_KEY,
    select_conversation_turns,
    split_into_pieces,
    turn_digest,
)
from corater.operators.partitioning import lookup_join, get_parallelism

_TOTAL_COLUMNS = ["n_children", "n_leaves", "saved_tokens"]
_NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "turn_id",
    "n_convs",
    *_TOTAL_COLUMNS,
]
_SEGMENT_ORDER = ["piece", "beginning", "ids", "conv_id"]

_PART_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_NODE_COLUMNS, "n_tokens", "shard"], pa.int64()),
        **dict.fromkeys(["key", "parent_key"], pa.binary()),
        "is_leaf": pa.bool_(),
        "members": pa.list_(pa.int64()),
    }
)


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix of turns, keyed by `depth` and the smallest member `conv_id`."""

    # Per node: `parent_conv_id`, the last turn's `turn_id`, `n_convs` and `n_children`. Aggregated over its subtree,
    # including itself: `n_leaves` and `saved_tokens`, the sum of each node's token count * (member count - 1).
    nodes: DataFrame
    # The conversations (`members`) that end at each node, in ascending order. Long lists are split across rows.
    ends: DataFrame
    # The turn dictionary: `turn_id`, `role`, `text`. The ids are only valid for this trie.
    turns: DataFrame


def build_prefix_trie(
    messages: DataFrame,
    conversations: DataFrame | None = None,
    *,
    segment_turns: int = 1024,
    shard_turns: int = 1 << 16,
) -> PrefixTrie:
    """Build a prefix trie from messages with `conv_id`, `turn`, `role` and `text`. A token is one UTF-8 byte of text.

    `conversations` optionally lists additional `conv_id`s; those with no turns end at the root, which has depth 0 and
    no parent or turn. Each row holds at most `segment_turns` turns and each tree about `shard_turns`. Neither setting
    affects the result.

    Null turn numbers sort first, and ties are broken by a hash of role and text. Null roles and texts are treated as
    empty, and texts are compared in full. A duplicate row counts as another turn. Rows with a null `conv_id` and extra
    columns are ignored. If there are no conversations, the trie has no nodes.
    """
    turns = select_conversation_turns(messages).withColumn("digest", turn_digest())
    hashed = turns.select(
        "conv_id",
        "turn",
        "digest",
        octet_length("text").cast("bigint").alias("n_tokens"),
    )
    hashed = checkpoint_with_row_id(hashed, "turns").withColumnRenamed(
        "row_id", "own_id"
    )
    dictionary = hashed.groupBy("digest").agg(
        F.min("own_id").alias("turn_id"), count("*").alias("n_uses")
    )
    # A turn that occurs only once uses its row id as its turn id, so it needs no lookup entry.
    turn_lookup = checkpoint(
        dictionary.where("n_uses > 1").drop("n_uses"), "dictionary"
    )

    unsplit_turns, split_turns = split_into_pieces(
        hashed, ["turn", "digest"], segment_turns
    )
    segments = _build_segments(unsplit_turns, turn_lookup)
    if conversations is not None:
        conv_ids = (
            conversations.select(col("conv_id").cast("bigint")).dropna().distinct()
        )
        empty_convs = conv_ids.join(
            hashed.select("conv_id").distinct(), "conv_id", "left_anti"
        )
        segments = segments.unionByName(empty_convs, allowMissingColumns=True)
    build_subtrees = partial(
        _build_subtrees, segment_turns=segment_turns, shard_turns=shard_turns
    )
    if split_turns is not None:
        split_segments = checkpoint(
            _with_prefix_hashes(
                _build_segments(split_turns, turn_lookup), segment_turns
            ),
            "long-segments",
        )
        subtrees, _ = build_subtrees(split_segments.where("piece > 0"))
        segments = segments.unionByName(
            _with_subtree_totals(split_segments, subtrees, segment_turns),
            allowMissingColumns=True,
        )
    nodes, ends = build_subtrees(segments)
    turn_texts = (
        turns.select("digest", "role", "text").distinct().join(dictionary, "digest")
    )
    return PrefixTrie(
        nodes.where("turn_id IS NOT NULL OR depth = 0"),
        ends,
        turn_texts.select("turn_id", "role", "text"),
    )


def _build_segments(turns: DataFrame, turn_lookup: DataFrame) -> DataFrame:
    """Return one row per conversation segment, with the `ids` and `sizes` of its turns."""
    encoded = lookup_join(turns, turn_lookup, ["digest"], ["own_id"], "left")
    entry = struct(
        "turn", "digest", coalesce("turn_id", "own_id").alias("id"), "n_tokens"
    )
    grouped = encoded.groupBy(*PIECE_KEY).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return grouped.selectExpr(
        *PIECE_KEY, "entries.id AS ids", "entries.n_tokens AS sizes"
    )


def _with_prefix_hashes(segments: DataFrame, segment_turns: int) -> DataFrame:
    """Append an empty segment if the last one is full, and add `beginning`, a 128-bit hash of any earlier segments."""
    lengths = segments.groupBy("conv_id").agg(F.sum(F.size("ids")).alias("n_turns"))
    empty_segments = lengths.where(f"n_turns % {segment_turns} = 0")
    empty_segments = empty_segments.selectExpr(
        "conv_id", f"n_turns div {segment_turns} AS piece"
    )
    segments = segments.unionByName(empty_segments, allowMissingColumns=True)
    prefix_window = (
        Window.partitionBy("conv_id")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hash_halves = (
        bit_xor(xxhash64(lit(seed), "piece", "ids")).over(prefix_window)
        for seed in range(2)
    )
    return segments.withColumn(
        "beginning", nullif(concat_ws(":", *hash_halves), lit(""))
    )


def _with_subtree_totals(
    segments: DataFrame, subtrees: DataFrame, segment_turns: int
) -> DataFrame:
    """Add the totals of the subtree below each segment's last node. Subtrees roll up through their smallest member."""
    roots = subtrees.where("turn_id IS NULL").selectExpr(
        "conv_id", f"depth div {segment_turns} - 1 AS piece", *_TOTAL_COLUMNS
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(desc("piece"))
    running_totals = {
        name: F.sum(name).over(suffix_window) for name in ("n_leaves", "saved_tokens")
    }
    return segments.join(roots, PIECE_KEY, "left").withColumns(running_totals)


def _build_subtrees(
    segments: DataFrame, segment_turns: int, shard_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Build the segments' subtrees and return their nodes and ends. Subtree roots have a null `turn_id`."""

    def build_part_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        to_row = attrgetter(*_PART_SCHEMA.names)
        for batch in batches:
            for shard in slice_by_weight(
                batch["ids"].value_lengths().to_numpy() + 1, shard_turns
            ):
                parts = _build_shard_parts(
                    list(iter_records([batch[shard]])), segment_turns
                )
                yield to_record_batch(list(map(to_row, parts)), _PART_SCHEMA)

    defaults = {
        "piece": 0,
        "beginning": "",
        "continues": False,
        "ids": [],
        "sizes": [],
        **dict.fromkeys(_TOTAL_COLUMNS, 0),
    }
    filled_cols = {
        name: coalesce(name, lit(value)) if name in segments.columns else lit(value)
        for name, value in defaults.items()
    }
    checkpointed = checkpoint(segments.withColumns(filled_cols), "segments")
    ordered = checkpointed.repartitionByRange(
        get_parallelism(checkpointed), *_SEGMENT_ORDER
    ).sortWithinPartitions(*_SEGMENT_ORDER)
    indexed = ordered.withColumn("place", monotonically_increasing_id())
    parts = checkpoint(
        indexed.mapInArrow(build_part_batches, from_arrow_schema(_PART_SCHEMA)), "parts"
    )
    boundary_nodes = checkpoint(
        _merge_boundaries(parts.where("key IS NOT NULL")), "boundaries"
    )
    nodes = (
        parts.where("key IS NULL").select(*boundary_nodes.columns).union(boundary_nodes)
    )
    ends = parts.where(F.size("members") > 0)
    return (
        _resolve_boundary_ids(
            nodes, boundary_nodes, "parent_key", "parent_conv_id"
        ).select(*_NODE_COLUMNS),
        _resolve_boundary_ids(ends, boundary_nodes, "key", "conv_id").select(
            "conv_id", "depth", "members"
        ),
    )


@dataclass(slots=True)
class _Part:
    """A node's partial aggregates within one shard. Only boundary nodes have a `key`, which is stable across shards."""

    shard: int
    parent: "_Part | None"
    turn_id: int | None
    depth: int
    n_tokens: int
    conv_id: float = math.inf
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    is_leaf: bool = True
    members: list[int] = field(default_factory=list)
    key: bytes | None = None

    @property
    def parent_conv_id(self) -> float | None:
        return self.parent and self.parent.conv_id

    @property
    def parent_key(self) -> bytes | None:
        return self.parent and self.parent.key


def _build_shard_parts(segments: list[tuple], segment_turns: int) -> list[_Part]:
    """Build a tree from consecutive segments and aggregate its nodes. Each path starts with its subtree's index."""
    subtrees = list(
        dict.fromkeys((segment.piece, segment.beginning) for segment in segments)
    )
    subtree_indices = {subtree: idx for idx, subtree in enumerate(subtrees)}
    sizes = {
        turn_id: size
        for segment in segments
        for turn_id, size in zip(segment.ids, segment.sizes)
    }
    tree = TernaryTree(
        [
            [subtree_indices[segment.piece, segment.beginning], *segment.ids]
            for segment in segments
        ]
    )

    shard, parts = segments[0].place, {}
    for node, parent in tree.walk():
        symbol = tree.symbol[node]
        if parent == HEAD:
            parts[node] = _Part(
                shard, None, None, subtrees[symbol][0] * segment_turns, 0
            )
        else:
            parts[node] = _Part(
                shard, parts[parent], symbol, parts[parent].depth + 1, sizes[symbol]
            )

    for segment, node in zip(segments, tree.last_nodes):
        _add_to_totals(part := parts[node], segment, 1, segment.n_children)
        if len(segment.ids) == segment_turns:
            part.is_leaf = False
        else:
            part.members.append(segment.conv_id)
    for part in reversed(parts.values()):
        part.n_leaves += part.is_leaf
        part.saved_tokens += (part.n_convs - 1) * part.n_tokens
        if part.parent:
            _add_to_totals(part.parent, part, part.n_convs, 1)
            part.parent.is_leaf = False
    for boundary_idx in (0, -1):
        _mark_boundary(parts[tree.last_nodes[boundary_idx]], segments[boundary_idx])
    return list(parts.values())


def _add_to_totals(
    part: _Part, source: _Part | tuple, n_convs: int, n_children: int
) -> None:
    """Update a node's totals from a child node or a segment that ends at the node."""
    part.conv_id = min(part.conv_id, source.conv_id)
    part.n_convs += n_convs
    part.n_children += n_children
    part.n_leaves += source.n_leaves
    part.saved_tokens += source.saved_tokens


def _mark_boundary(last_part: _Part, segment: tuple) -> None:
    """Assign each node on the segment's path a key derived only from its prefix."""
    path = [last_part]
    while path[-1].parent:
        path.append(path[-1].parent)
    digest = hashlib.sha256(f"{segment.piece} {segment.beginning}".encode())
    for part in reversed(path):
        digest.update(f" {part.turn_id}".encode())
        part.key = digest.digest()


def _merge_boundaries(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per boundary node.

    The nodes a shard shares with the next one form a single path. Both shards count that path's edges, both exclude
    one member per node from the savings, and the first may miscount the path's last node as a leaf. After correcting
    the first shard's parts, all totals can simply be summed.
    """
    in_later_shard = col("shard") < F.max("shard").over(Window.partitionBy("key"))
    bottom_up_window = Window.partitionBy("shard", "recurs").orderBy(desc("depth"))
    corrections = {
        "n_children": -(row_number().over(bottom_up_window) > 1).cast("int"),
        "n_leaves": -first("is_leaf").over(bottom_up_window).cast("int"),
        "saved_tokens": F.sum("n_tokens").over(bottom_up_window),
    }
    corrected = parts.withColumn("recurs", in_later_shard).withColumns(
        {
            name: col(name) + when(col("recurs"), delta).otherwise(0)
            for name, delta in corrections.items()
        }
    )
    return corrected.groupBy("key", "parent_key", "depth", "turn_id").agg(
        *(F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")),
        *(F.sum(name).alias(name) for name in ("n_convs", *_TOTAL_COLUMNS)),
    )


def _resolve_boundary_ids(
    df: DataFrame, boundary_nodes: DataFrame, key_col: str, id_col: str
) -> DataFrame:
    """Where `key_col` references a boundary node, set `id_col` to that node's smallest member `conv_id`."""
    id_lookup = boundary_nodes.select(
        col("key").alias(key_col), col("conv_id").alias("merged_id")
    )
    resolved = lookup_join(
        df.where(isnotnull(key_col)), id_lookup, [key_col], ["conv_id"]
    )
    return df.where(isnull(key_col)).unionByName(
        resolved.withColumn(id_col, col("merged_id")).drop("merged_id")
    )
