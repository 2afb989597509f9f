"""Test suffix arrays against a naive sort, and substring deduplication against a brute-force sliding window."""

import hashlib
import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corater.llm import find_repeats, jobs, remove_repeats, repeats
from corater.llm.bwt import build_suffix_array
from tests.comparison import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_nulls_first,
    random_text,
    collect_retained_docs,
)


def brute_force(texts, min_bytes):
    """Map each document ID to its byte length, removed spans and retained bytes. Earlier texts take precedence."""
    seen, results = set(), {}
    for doc_id, text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(window)
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            retained,
        )
    return results


def assert_matches_brute_force(spark, texts, min_bytes, **options):
    repeats_df = find_repeats(
        make_documents_df(spark, texts[::-1]), min_bytes=min_bytes, **options
    )
    assert rows(repeats_df) == sort_nulls_first(
        (doc_id, *rest) for doc_id, rest in brute_force(texts, min_bytes).items()
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("abé", max_size=9).map(str.encode), min_size=1, max_size=7),
    st.sampled_from([1, 2, 5, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort_for_any_block_size(strings, block_rows):
    delimited = b"".join(b"\xff" + string for string in strings)
    suffixes = [
        (string[offset:], -len(string))
        for string in strings
        for offset in range(len(string) + 1)
    ]
    suffixes = sorted((*suffix, start) for start, suffix in enumerate(suffixes, 1))
    suffix_array, lcp_array = build_suffix_array(
        np.frombuffer(delimited, np.uint8), block_rows
    )
    assert suffix_array.tolist() == [start for *_, start in suffixes]
    assert lcp_array.tolist() == [
        0,
        *(len(os.path.commonprefix([a, b])) for (a, *_), (b, *_) in pairwise(suffixes)),
    ]


@pytest.mark.parametrize(
    ("min_bytes", "max_group"), [(1, 4096), (7, 2), (12, 4096), (26, 1)]
)
def test_overlapping_repeats_match_brute_force(large_scale_spark, min_bytes, max_group):
    rng = random.Random(min_bytes)
    fragments = ["a", "b", "é", "abab", "aaaaaaaa", "the same stretch again"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(120)),
    ]
    assert_matches_brute_force(
        large_scale_spark, list(enumerate(texts, -5)), min_bytes, max_group=max_group
    )


@pytest.mark.parametrize("min_bytes", [100, 300])
def test_handles_min_bytes_boundary_and_long_texts(spark, min_bytes):
    passage = random_text("passage", 200)
    long_text = random_text("long", 30_000)
    lengths = [min_bytes - 1, min_bytes, min_bytes + 1, 2 * min_bytes]
    texts = [
        f"{random_text(n, 20)}<{passage[n : n + length]}>{random_text(-n, 9)}"
        for n, length in enumerate(lengths * 3)
    ]
    texts += [
        long_text + long_text[500:70_000],
        long_text[::-1],
        long_text,
        "ab" * 5000,
        passage[:50],
        passage[50:],
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), min_bytes)


def test_skew_from_shared_line_is_split_into_bounded_groups(spark, monkeypatch):
    group_sizes = []

    def spy_spread(segments_df, key):
        group_sizes.extend(
            size for _, size in segments_df.groupBy(key).count().collect()
        )
        return segments_df.repartition(key)

    monkeypatch.setattr(repeats, "spread", spy_spread)
    line = random_text("line", 40)
    texts = [
        f"{random_text(n, 25)}{line[: (60, 97, 130)[n % 3]]}{random_text(-n, 25)}"
        for n in range(1, 200)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 100, max_group=10)
    assert 1 < max(group_sizes) <= 10


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    first = random_text(1, 40)
    second = random_text(2, 40)
    docs = [(None, first), (5, first), (5, first), (7, f"{second}!"), (7, f"{second}?")]
    retained_lengths = rows(
        find_repeats(make_documents_df(spark, docs)).selectExpr(
            "doc_id", "length(kept)"
        )
    )
    assert retained_lengths == [
        (None, 0),
        (5, len(first)),
        (5, len(first)),
        (7, 1),
        (7, len(second) + 1),
    ]


def test_removal_preserves_valid_utf8_and_drops_emptied_documents(spark):
    # The duplicate span starts and ends inside the multi-byte characters next to the brackets.
    docs = [
        (1, "(ä shared 🌟)"),
        (2, "[Ĥ shared 🌞]"),
        (3, "(ä shared 🌟)"),
        (4, None),
        (5, ""),
        (6, "Ȥ shared 🌝"),
    ]
    deduplicated_df = remove_repeats(make_documents_df(spark, docs), min_bytes=8)
    assert collect_retained_docs(deduplicated_df) == [
        (1, "(ä shared 🌟)"),
        (2, "[]"),
        (4, ""),
        (5, ""),
    ]


def test_empty_input_returns_no_repeats(spark):
    assert (
        rows(find_repeats(make_documents_df(spark, [])))
        == collect_retained_docs(remove_repeats(make_documents_df(spark, [])))
        == []
    )


def test_repeat_report_matches_brute_force(spark, data_dir, given_texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained) in brute_force(
            sorted(given_texts.items()), 100
        ).items()
    ]
    assert rows(jobs.repeat_report(spark, data_dir)) == expected
