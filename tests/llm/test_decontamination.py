"""Test contamination detection against a full edit-distance reference. The texts are corrupted on purpose."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corater.llm import MatchRule, decontamination, drop_contaminated, find_leaks, jobs
from tests.comparison import rows
from tests.examples import with_row_counter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_nulls_first,
    random_text,
    collect_retained_docs,
)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    text_chars = np.array(list(text), dtype="U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (text_chars != char))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def apply_random_edits(rng, text, n_edits):
    edit_ops = rng.choice(
        [[(0, "x")], [(1, "")], [(1, "x")], [(0, "a"), (1, ""), (1, "b")]]
    )
    for _ in range(n_edits):
        position, (n_deleted, inserted) = rng.randrange(len(text)), rng.choice(edit_ops)
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


def make_fuzzy_match_cases(rule):
    """Return benchmark items, texts with copies near the edit limit, and expected (doc_id, item_id, edits) rows."""
    rng = random.Random(rule.q)

    def random_string(min_length, max_length):
        return "".join(rng.choices("abcé", k=rng.randint(min_length, max_length)))

    items = [
        *(random_string(32, rule.passage_chars) for _ in range(7)),
        "a" * rule.passage_chars,
    ]
    copies = [
        apply_random_edits(rng, item, rule.max_edits(len(item)) + rng.randint(-1, 2))
        for item in items * 25
    ]
    texts = [
        random_string(0, 30 * (n % 2)) + copy + random_string(0, 30 * (n % 3))
        for n, copy in enumerate(copies)
    ]
    pairs = [
        (d, i, substring_edit_distance(item, text))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    return (
        items,
        texts,
        [
            (d, i, edits)
            for d, i, edits in pairs
            if edits <= rule.max_edits(len(items[i]))
        ],
    )


@pytest.mark.parametrize(
    "rule",
    [MatchRule(), MatchRule(chars_per_edit=5, q=3), MatchRule(chars_per_edit=99, q=20)],
)
def test_leaks_match_edit_distance_reference(spark, rule):
    items, texts, expected = make_fuzzy_match_cases(rule)
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
        rule,
        block_bytes=1000,
    )
    assert rows(leaks, "doc_id", "item_id", "edits") == expected
    assert 50 < len(expected) < len(texts)


def test_small_hit_batches_preserve_all_matches(monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 300)
    items, texts, expected = make_fuzzy_match_cases(MatchRule())
    blocks = [pa.table({"item_id": range(len(items)), "text": items})]
    (matches,) = decontamination._scan(
        [pa.record_batch({"key": range(len(texts)), "text": texts})],
        blocks,
        MatchRule(),
    )
    assert (
        list(zip(*matches.select(["key", "item_id", "edits"]).to_pydict().values()))
        == expected
    )


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(chars_per_edit=4, q=10)])
def test_finds_short_items_within_edit_limit(spark, rule):
    rng = random.Random(0)
    items = ["".join(rng.choices("abcd日本", k=length)) for length in range(1, 34)]
    copies = [
        apply_random_edits(rng, item, rng.randint(0, rule.max_edits(len(item)) + 1))
        for item in items * 4
    ]
    texts = [f"{'ab' * (n % 3)}{copy}{'c' * (n % 2)}" for n, copy in enumerate(copies)]
    pairs = [
        (d, i, substring_edit_distance(item, text), len(item))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
        rule,
    )
    expected = [pair for pair in pairs if pair[2] <= rule.max_edits(pair[3])]
    assert rows(leaks, "doc_id", "item_id", "edits", "item_chars") == expected


def test_reports_first_best_match_for_short_questions(spark):
    items = ["What is the capital of France?", "日本の首都はどこですか？", "abcdefghij"]
    texts = [f"Quiz: {item} Again: {item}" for item in items] + [
        "abcdeXghij abcdefghij"
    ]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
    )
    expected = [(0, 0, 6, 35), (1, 1, 6, 17), (2, 2, 6, 16), (3, 2, 11, 21)]
    assert rows(leaks, "doc_id", "item_id", "start", "end") == expected


@pytest.mark.parametrize(("broadcast_bytes", "n_scans"), [(1 << 26, 1), (3000, 2)])
def test_scans_documents_once_per_broadcast(
    spark, monkeypatch, broadcast_bytes, n_scans
):
    monkeypatch.setattr(decontamination, "_BROADCAST_BYTES", broadcast_bytes)
    items = [
        (item_id, random_text(item_id, 30).replace(" ", "")[:44])
        for item_id in range(20)
    ]
    docs = with_row_counter(
        make_documents_df(spark, items).select("doc_id", "text"),
        rows_read := spark.sparkContext.accumulator(0),
    )
    leaks = find_leaks(docs, make_benchmark_df(spark, items), block_bytes=1000)
    assert rows(leaks, "doc_id", "item_id") == [
        (item_id, item_id) for item_id in range(20)
    ]
    assert rows_read.value == 20 * n_scans


def test_locates_reformatted_and_partial_leaks(spark):
    item = random_text("item", 80)[:320].strip()
    filler = random_text("filler", 60_000)
    reformatted = item.upper().replace(" ", ",\n  ")
    docs = make_documents_df(
        spark,
        [(1, f"🌟 {filler} {reformatted} end"), (2, f"{item[:125]} {filler[:500]}")],
    )
    full_match, partial_match = sorted(
        find_leaks(docs, make_benchmark_df(spark, [(9, f" ({item}.) ")])).collect()
    )
    assert full_match == (
        1,
        9,
        7,
        1.0,
        0,
        len(filler) + 3,
        len(filler) + 3 + len(reformatted),
        len(item),
    )
    assert partial_match[:3] == (2, 9, 2) and partial_match.start == 0


def test_finds_excerpts_at_any_offset(spark):
    item = random_text("item", 60).replace(" ", "")[:215]
    excerpts = [
        item[start : start + length]
        for length in (71, 72, 90)
        for start in range(len(item) - length + 1)
    ]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(excerpts)),
        make_benchmark_df(spark, [(1, item)]),
    )
    expected = [
        (doc_id, max(80 - len(excerpt), 0))
        for doc_id, excerpt in enumerate(excerpts)
        if len(excerpt) >= 72
    ]
    assert rows(leaks, "doc_id", "edits") == expected


def test_edited_excerpts_report_distance_to_nearest_window(spark):
    # The excerpts are synthetic and corrupted on purpose.
    rng = random.Random(0)
    item = random_text("item", 60, "abcé").replace(" ", "")[:175]
    texts = [
        apply_random_edits(rng, item[start : start + 84], rng.randint(6, 13))
        for start in range(92)
    ]
    min_distances = [
        min(
            substring_edit_distance(item[start : start + 80], text)
            for start in range(96)
        )
        for text in texts
    ]
    expected = [
        (doc_id, edits) for doc_id, edits in enumerate(min_distances) if edits <= 8
    ]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, item)]),
    )
    assert rows(leaks, "doc_id", "edits") == expected
    assert 20 < len(expected) < len(texts)


def test_handles_edge_case_documents_and_benchmark_items(either_spark):
    item = random_text("item", 12)
    items = make_benchmark_df(
        either_spark,
        [(None, item), (None, item), (1, None), (2, ""), (3, "a"), (4, "?" * 99)],
    )
    halves = [(20, item[: len(item) // 2]), (21, item[len(item) // 2 :])]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *halves,
        (30, "clean"),
        (30, "clean"),
        (None, "clean"),
    ]
    docs = make_documents_df(
        either_spark, [*clean_rows, (30, item), (30, item), (None, item)]
    )
    leaks = find_leaks(docs, items)
    assert rows(leaks.filter("item_chars > 1"), "doc_id", "item_id") == [
        (None, None),
        (30, None),
        (30, None),
    ]
    assert rows(leaks.filter("item_id = 3"), "doc_id") == rows(
        docs.filter("lower(text) LIKE '%a%'"), "doc_id"
    )
    assert collect_retained_docs(
        drop_contaminated(docs, items, MatchRule(min_chars=2))
    ) == sort_nulls_first(clean_rows)


def test_handles_empty_tables(spark):
    records = [(1, random_text(1, 30))]
    assert (
        rows(
            find_leaks(make_documents_df(spark, []), make_benchmark_df(spark, records))
        )
        == []
    )
    assert (
        collect_retained_docs(
            drop_contaminated(
                make_documents_df(spark, records), make_benchmark_df(spark, [])
            )
        )
        == records
    )


def test_rejects_rule_incompatible_with_qgram_filter():
    with pytest.raises(ValueError, match="no q-gram"):
        MatchRule(chars_per_edit=1)


def test_leaks_match_substring_search_on_sample_corpus(spark, data_dir, given_texts):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = {
        row["item_id"]: normalize(row["text"])
        for row in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    }
    texts = {doc_id: normalize(text) for doc_id, text in given_texts.items()}
    expected = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    leaks = jobs.benchmark_leaks(spark, data_dir)
    assert rows(leaks, "doc_id", "item_id") == sorted(expected) != []
