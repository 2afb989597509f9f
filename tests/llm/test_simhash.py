"""Test SimHash fingerprints, BK-trees and connected components against brute-force pairwise comparison."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
import xxhash

from corater.llm import bk_trees, drop_near_duplicates, jobs, near_duplicates
from corater.llm.simhash import bucket_masks, link_fingerprints
from corater.operators.components import connected_components
from tests.comparison import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    collect_retained_docs,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, radius=3):
    """Map each key in `fingerprints` to the smallest key in its connected component."""
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += [
                    key
                    for key in fingerprints
                    if ((fingerprints[key] ^ fingerprints[node]) % 2**64).bit_count()
                    <= radius
                ]
    return components


def random_walk_fingerprints(seed, count, max_bit_flips):
    """Generate distinct signed fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(3)]
    while len(values) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips))
        )
        values.append(rng.choice(values) ^ flip_mask)
    return np.array(list(dict.fromkeys(values)), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_search_returns_exactly_the_values_within_radius(radius):
    trees = [
        random_walk_fingerprints(0, 150, 4),
        np.array([0, -1]),
        random_walk_fingerprints(0, 40, 4),
        np.array([5]),
    ]
    values = np.concatenate(trees)
    sizes = np.array([len(tree) for tree in trees])
    queries = values ^ 2
    tree_ids = np.repeat(np.arange(len(trees)), sizes)
    match_batches = bk_trees.search(
        values, bk_trees.build_trees(values, sizes), sizes, queries, tree_ids, radius
    )
    pairs = [
        (query, value)
        for query, tree_id in zip(queries, tree_ids)
        for value in trees[tree_id]
    ]
    expected = [
        (query, value)
        for query, value in pairs
        if (int(query ^ value) % 2**64).bit_count() <= radius
    ]
    assert sorted(pair for batch in match_batches for pair in zip(*batch)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(0, 4), (10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_similar_fingerprints_share_bucket_for_any_corpus_size(n_fingerprints, n_masks):
    masks = bucket_masks(n_fingerprints, 3)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(difference & mask == 0 for mask in masks)


@pytest.mark.parametrize(("radius", "shard_size"), [(3, 1024), (3, 5), (0, 5)])
def test_sharding_preserves_connected_components(either_spark, radius, shard_size):
    values = random_walk_fingerprints(1, 300, 4).tolist()
    fingerprints_df = either_spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    components_df = connected_components(
        fingerprints_df.toDF("item_id"),
        link_fingerprints(fingerprints_df, radius, shard_size),
    )
    assert dict(rows(components_df)) == reference_components(
        {value: value for value in values}, radius
    )


def test_edge_case_long_and_near_duplicate_texts_match_reference(large_scale_spark):
    base = random_text("base", 400)
    edited = [base.replace(word, "changed") for word in base.split()[:40]]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited,
        base.upper(),
        "two words",
        "TWO\nwords",
        "É",
        "é",
        random_text("long", 70_000),
    ]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    actual = rows(
        near_duplicates(make_documents_df(large_scale_spark, enumerate(texts)))
    )
    assert {doc_id: value % 2**64 for doc_id, value, _ in actual} == fingerprints
    assert {
        doc_id: component for doc_id, _, component in actual
    } == reference_components(fingerprints)


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    a, b, c = (random_text(seed, 30) for seed in "abc")
    docs_df = make_documents_df(
        spark,
        [(None, a), (4, a), (4, a), (9, a), (4, b), (None, c), (8, None), (7, " ")],
    )
    expected = [(None, None), (None, 4), (4, 4), (4, 4), (4, 4), (7, 7), (8, 7), (9, 4)]
    assert rows(near_duplicates(docs_df), "doc_id", "component_id") == expected
    assert collect_retained_docs(drop_near_duplicates(docs_df)) == [
        (None, c),
        *sorted([(4, a), (4, b)]),
        (7, " "),
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        rows(near_duplicates(make_documents_df(spark, [])))
        == collect_retained_docs(drop_near_duplicates(make_documents_df(spark, [])))
        == []
    )


def test_near_duplicate_groups_match_reference(spark, data_dir, given_texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in given_texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in reference_components(fingerprints).items()
    ]
    assert rows(jobs.near_duplicate_groups(spark, data_dir)) == sorted(expected)
