"""Test quality statistics against Python and SQL references, and learned rules on held-out documents."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from corater.functions.arithmetic import hash_bucket
from corater.llm import (
    filter_quality,
    jobs,
    jobs_sql,
    judge_quality,
    learn_quality_rules,
)
from corater.llm.corpus import CORPUS_COLUMNS, read_corpus_table
from corater.llm.decision_lists import Condition, Rule, first_match, learn_decision_list
from tests.comparison import assert_same_rows, rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_nulls_first,
    random_text,
    has_python_operator,
    collect_retained_docs,
    with_conflicting_columns,
)


def counts(text):
    def split_words(string):
        return re.findall(r"[^\x20\x09-\x0D]+", string)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
        not failed,
        None,
    )


def make_labels_df(spark, labels):
    return with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id bigint, quality int")
    )


def test_counts_match_reference_for_edge_case_long_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive = [
        "".join(rng.choices(["a ", "b ", "c\n", "\r\n", "🌟 "], k=length))
        for length in range(90)
    ]
    half_repeated = [
        f"{random_text(1, 25)} {random_text(2, n_filler)} {random_text(1, 25)}"
        for n_filler in (49, 50)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive,
        *half_repeated,
        random_text(3, 49),
        random_text(3, 50),
        random_text(4, 100_000, "ab"),
    ]
    docs = [*enumerate(texts), (None, "no id"), (-1, "twice"), (-1, "twice")]
    verdicts_df = judge_quality(make_documents_df(spark, docs), [])
    assert rows(verdicts_df) == sort_nulls_first(
        (doc_id, *counts(text or "")) for doc_id, text in docs
    )
    assert not has_python_operator(verdicts_df)


def test_first_matching_rule_rejects_document(spark):
    symbols = Condition("symbols_per_word", True, 0.5)
    capitals = Condition("capital_share", True, 0.5)
    rules = [Rule((symbols, capitals)), Rule((capitals,))]
    clean_text = random_text(0, 60)
    docs_df = make_documents_df(
        spark,
        enumerate(
            [
                clean_text,
                clean_text.upper(),
                clean_text.upper().replace(" ", "# "),
                "SHORT",
                None,
            ]
        ),
    )
    expected_rules = [
        None,
        "capital_share > 0.5",
        "symbols_per_word > 0.5 AND capital_share > 0.5",
        None,
        None,
    ]
    assert rows(judge_quality(docs_df, rules), "doc_id", "rule") == list(
        enumerate(expected_rules)
    )
    assert collect_retained_docs(filter_quality(docs_df, rules)) == [(0, clean_text)]


def test_filter_computes_word_counts_once_for_multiple_rules(spark):
    rules = [
        Rule((Condition("mean_word_length", True, length),)) for length in (9, 8, 7)
    ]
    plan = (
        filter_quality(make_documents_df(spark, [(1, "a")]), rules)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("sequence(0") == 1


def test_sequential_covering_recovers_conjunction_despite_label_noise(spark):
    rng = random.Random(0)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(3000)]
    ground_truth = [(x, y, z, x > 0.85 or (y > 0.6 and z <= 0.4)) for x, y, z in points]
    noisy_rows = [
        (*point, label != (rng.random() < 0.03))
        for *point, label in ground_truth[:2000]
    ]
    schema = "x double, y double, z double, positive boolean"
    rules = learn_decision_list(
        spark.createDataFrame(noisy_rows, schema).coalesce(1).cache(), ["x", "y", "z"]
    )
    held_out_df = spark.createDataFrame(ground_truth[2000:], schema)
    assert (
        held_out_df.filter(
            first_match(rules).isNotNull() != held_out_df.positive
        ).count()
        < 20
    )
    assert len(rules) <= 4 and any(
        {"y", "z"} <= {condition.statistic for condition in rule.conditions}
        for rule in rules
    )


def reference_decision_list(examples, statistics):
    """Learn a decision list by sequential covering in pure Python. Each row must include its `fold`."""

    def filter_covered(conditions, subset):
        return [
            row
            for row in subset
            if all((row[c.statistic] > c.threshold) == c.above for c in conditions)
        ]

    def count_positives(subset):
        return sum(row.positive for row in subset)

    def laplace_precision(subset):
        return (count_positives(subset) + 1) / (len(subset) + 2)

    def score_candidates(subset):
        for name in statistics:
            values = sorted({row[name] for row in subset})
            for low, high in pairwise(values):
                for condition in (
                    Condition(name, above, low + (high - low) / 2)
                    for above in (False, True)
                ):
                    if p := count_positives(
                        covered := filter_covered([condition], subset)
                    ):
                        gain = round(
                            p
                            * math.log2(
                                p
                                * len(subset)
                                / (len(covered) * count_positives(subset))
                            ),
                            9,
                        )
                        yield (
                            -gain,
                            (low - high) / (values[-1] - values[0]),
                            name,
                            low,
                            condition.above,
                        ), condition

    def is_acceptable(conditions):
        covered = filter_covered(conditions, examples)
        n_bounds = len({(c.statistic, c.above) for c in conditions})
        bits_saved = count_positives(covered) * math.log2(
            laplace_precision(covered) / laplace_precision(examples)
        )
        reduces_description_length = bits_saved > n_bounds * math.log2(
            2 * len(statistics) * len(examples)
        )
        return laplace_precision(covered) >= 0.8 and (
            reduces_description_length
            or laplace_precision(filter_covered(conditions, prune_set)) > 0.5
        )

    rules, fold, n_failures = [], 0, 0
    while n_failures < 3 and count_positives(examples):
        grow_set, prune_set = (
            [row for row in examples if (row.fold == fold) == held_out]
            for held_out in (False, True)
        )
        grown, fold, n_failures = [], (fold + 1) % 3, n_failures + 1
        while (
            best := min(score_candidates(filter_covered(grown, grow_set)), default=None)
        ) and best[0][0] < 0:
            grown.append(best[1])
        if not grown:
            continue
        if prefixes := [
            grown[: n + 1] for n in range(len(grown)) if is_acceptable(grown[: n + 1])
        ]:
            pruned = max(
                prefixes,
                key=lambda prefix: laplace_precision(filter_covered(prefix, prune_set)),
            )
            rules.append(Rule(tuple(pruned)).simplified())
            examples, n_failures = [
                row for row in examples if not filter_covered(pruned, [row])
            ], 0
        else:
            examples = [
                row
                for row in examples
                if not (row.positive and filter_covered(grown, [row]))
            ]
    return rules


def test_learned_rules_match_reference(spark):
    rng = random.Random(1)
    points = [(rng.randrange(12) / 4, rng.randrange(12) / 4) for _ in range(400)]
    noisy_rows = [
        (x, y, (x > 2.2 or (x < 1 < y < 2) or x + y < 0.8) != (rng.random() < 0.03))
        for x, y in points
    ]
    examples_df = (
        spark.createDataFrame(noisy_rows, "x double, y double, positive boolean")
        .coalesce(1)
        .cache()
    )
    expected = reference_decision_list(
        examples_df.withColumn("fold", hash_bucket(3, "x", "y")).collect(), "xy"
    )
    assert (
        learn_decision_list(examples_df, ["x", "y"]) == expected and len(expected) >= 2
    )


def test_learns_twenty_disjoint_positive_regions(spark):
    rng = random.Random(0)
    points = [
        (band + rng.random() / 2, rng.random(), band % 2 == 1)
        for band in range(40)
        for _ in range(30)
    ]
    examples_df = (
        spark.createDataFrame(points, "x double, y double, positive boolean")
        .coalesce(1)
        .cache()
    )
    rejected_df = examples_df.filter(
        first_match(learn_decision_list(examples_df, ["x", "y"])).isNotNull()
    )
    assert (
        rejected_df.filter("positive").count() >= 0.95 * 600
        and rejected_df.filter("NOT positive").count() <= 0.03 * 600
    )


def test_learning_tolerates_null_conflicting_and_unmatched_labels(spark):
    docs = [
        (n, random_text(n, 60).replace(" ", " | " if n % 2 else " ")) for n in range(40)
    ]
    edge_case_labels = [(None, 0), (0, None), (2, 0), (3, 0), (99, 0), (50, 0)]
    docs_df = make_documents_df(spark, [*docs, *docs[:5], (50, None), (None, None)])
    rules = learn_quality_rules(
        docs_df,
        make_labels_df(
            spark, [*((n, 1 - n % 2) for n in range(30)), *edge_case_labels]
        ),
        max_examples=28,
    )
    assert (
        collect_retained_docs(filter_quality(make_documents_df(spark, docs), rules))
        == docs[::2]
    )


@pytest.mark.parametrize(
    "given", [[], [(n, 0) for n in range(9)], [(n, 1) for n in range(9)]]
)
def test_learns_no_rules_without_both_classes(spark, given):
    assert (
        learn_quality_rules(
            make_documents_df(spark, [(n, random_text(n, 60)) for n in range(9)]),
            make_labels_df(spark, given),
        )
        == []
    )


def test_empty_input_returns_no_verdicts(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        rows(
            judge_quality(
                empty_df, learn_quality_rules(empty_df, make_labels_df(spark, [(1, 0)]))
            )
        )
        == []
    )


def test_quality_report_matches_sql(spark, data_dir):
    expected = run_sql(jobs_sql.QUALITY_COUNTS, data_dir, CORPUS_COLUMNS)
    assert_same_rows(
        jobs.quality_report(spark, data_dir).select(*expected.column_names).toArrow(),
        expected,
    )


def test_rules_generalize_to_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    verdicts_df = judge_quality(
        docs_df, learn_quality_rules(docs_df, labels_df.filter("doc_id % 3 != 0"))
    )
    predictions = dict(
        rows(verdicts_df.filter("NOT base_failed AND doc_id % 3 = 0"), "doc_id", "kept")
    )
    held_out = [
        row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in held_out
    ) >= 0.98 * len(held_out)
