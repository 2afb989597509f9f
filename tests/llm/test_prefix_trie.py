"""Test the prefix trie against a brute-force enumeration of all prefixes. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import explode

from corater.llm import build_prefix_trie
from corater.llm.jobs import prefix_report
from corater.llm.ternary_trees import HEAD, TernaryTree
from tests.comparison import rows
from tests.llm.corpora import (
    to_message_rows,
    make_conversations_df,
    sort_nulls_first,
    sha256,
)

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def reference_nodes(chats):
    """Yield each node's `COLUMNS` values, followed by the IDs of the conversations that end at that node."""
    ids_by_prefix = defaultdict(list)
    for conv_id, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            ids_by_prefix[tuple(chat[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    internal_nodes = set(parents)
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
            for node in subtree
            if node
        )
        counts = (
            len(ids),
            parents.count(prefix),
            sum(node not in internal_nodes for node in subtree),
            saved_tokens,
        )
        terminal_ids = [
            conv_id for conv_id in ids if len(chats[conv_id]) == len(prefix)
        ]
        yield ids[0], len(prefix), (
            ids_by_prefix[prefix[:-1]][0] if prefix else None
        ), *counts, terminal_ids


def reference_report(chats):
    return sort_nulls_first(
        (*node, sha256(",".join(map(str, terminal_ids))))
        for *node, terminal_ids in reference_nodes(chats)
    )


def make_branching_chats(seed, n_chats):
    """Generate chats by extending prefixes of earlier ones, covering duplicates, prefixes, branches and empty chats."""
    rng, chats = random.Random(seed), {0: []}
    turns = [
        ("user", "a"),
        ("assistant", "a"),
        ("user", "héllo"),
        ("user", ""),
        ("usera", ""),
    ]
    for conv_id in rng.sample(range(-500, 500), n_chats):
        prefix = rng.choice(list(chats.values()))[: rng.randint(0, 12)]
        chats[conv_id] = prefix + rng.choices(turns, k=rng.choice([0, 0, 1, 2, 5]))
    return chats


@pytest.mark.parametrize(
    ("segment_turns", "shard_turns"), [(1024, 1 << 16), (1024, 1), (3, 11), (1, 5)]
)
def test_trie_matches_reference_across_segment_and_shard_sizes(
    spark, segment_turns, shard_turns
):
    chats = make_branching_chats(segment_turns + shard_turns, 120)
    conv_ids = spark.createDataFrame(
        [(conv_id,) for conv_id in chats], "conv_id bigint"
    )
    messages = make_conversations_df(spark, to_message_rows(chats))
    trie = build_prefix_trie(
        messages, conv_ids, segment_turns=segment_turns, shard_turns=shard_turns
    )
    expected = list(reference_nodes(chats))
    assert rows(trie.nodes, *COLUMNS) == sort_nulls_first(
        node[:-1] for node in expected
    )
    terminals = trie.ends.select("conv_id", "depth", explode("members"))
    assert rows(terminals) == sorted(
        (*node[:2], member) for node in expected for member in node[-1]
    )
    node_turns = rows(
        trie.nodes.join(trie.turns, "turn_id"), "conv_id", "depth", "role", "text"
    )
    assert node_turns == sorted(
        (node[0], node[1], *chats[node[0]][node[1] - 1]) for node in expected if node[1]
    )


def test_splits_frequent_and_long_conversations_across_tasks(large_scale_spark):
    chats = {
        conv_id: [("user", "hi"), ("assistant", "hello")] for conv_id in range(300)
    }
    chats[300] = [("user", "hi"), *(("user", f"turn {i % 7}") for i in range(300))]
    chats[301] = chats[300][:200]
    trie = build_prefix_trie(
        make_conversations_df(large_scale_spark, to_message_rows(chats)),
        segment_turns=16,
        shard_turns=90,
    )
    assert rows(trie.nodes, *COLUMNS) == sort_nulls_first(
        node[:-1] for node in reference_nodes(chats)
    )
    assert max(len(members) for (members,) in rows(trie.ends, "members")) <= 31


def test_handles_edge_case_rows(large_scale_spark):
    long_text = "é" * 300_000
    messages = [
        *((1, 5, "user", long_text), (1, None, None, None)),
        *((2, 0, "", ""), (2, 1, "user", long_text), (2, 1, "user", long_text)),
        *((3, 0, "", ""), (3, 1, "user", long_text + ".")),
        *(
            (4, 7, "user", "x"),
            (4, 7, "user", "y"),
            (5, None, "user", "y"),
            (5, None, "user", "x"),
        ),
        *((conv_id, 0, "user", "hi") for conv_id in range(8, 200)),
        (None, 0, "user", "in no conversation"),
    ]
    chats = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text)],
        3: [("", ""), ("user", long_text + ".")],
        **dict.fromkeys([4, 5], [("user", "x"), ("user", "y")]),
        6: [],
        **dict.fromkeys(range(8, 200), [("user", "hi")]),
    }
    conv_ids = large_scale_spark.createDataFrame(
        [(6,), (6,), (1,), (None,)], "conv_id int"
    )
    assert rows(
        prefix_report(make_conversations_df(large_scale_spark, messages), conv_ids)
    ) == reference_report(chats)


def test_empty_table_has_no_nodes_and_empty_conversations_have_only_root(spark):
    empty_df = make_conversations_df(spark, [])
    assert rows(prefix_report(empty_df, empty_df)) == []
    assert rows(prefix_report(empty_df, spark.range(9, 11).toDF("conv_id"))) == [
        (9, 0, None, 2, 0, 1, 0, sha256("9,10"))
    ]


def test_ternary_tree_balances_siblings_and_avoids_recursion():
    tree = TernaryTree([[i] for i in range(1023)])
    level, height = [tree.equal[HEAD]], 0
    while level:
        level = [
            child
            for node in level
            for child in (tree.lower[node], tree.higher[node])
            if child != HEAD
        ]
        height += 1
    assert height == 10
    assert sum(1 for _ in TernaryTree([[7] * 50_000]).walk()) == 50_000
