"""Test license phrase matching against SQL, and the filtered join against a brute-force block/template comparison."""

import random

import pytest

from corater.llm import jobs, jobs_sql, scan_licenses
from corater.llm.corpus import CORPUS_COLUMNS
from tests.comparison import assert_same_rows, rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_filtered_join_matches_brute_force(either_spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(30)]
    templates = {
        " ".join(rng.sample(vocabulary[:20], size)): f"t{size}" for size in range(3, 12)
    }
    texts = [
        rng.choices(vocabulary, range(30, 0, -1), k=length) for length in range(70)
    ]

    def reference_matches(words):
        blocks = {
            start: set(words[start : start + 16]) for start in range(0, len(words), 8)
        }
        containment_scores = [
            (start, label, len(block & set(template.split())) / len(template.split()))
            for start, block in blocks.items()
            for template, label in templates.items()
        ]
        return sorted(match for match in containment_scores if match[2] >= threshold)

    docs = make_documents_df(either_spark, enumerate(map(" ".join, texts)))
    actual = rows(
        scan_licenses(docs, {}, templates, threshold=threshold, block_words=16),
        "doc_id",
        "matches",
    )
    assert actual == list(enumerate(map(reference_matches, texts))) and any(
        map(reference_matches, texts)
    )


def test_detects_phrases_and_reworded_notices(spark):
    wrapped_notice = " * Permission is hereby granted,\n * free of charge, to any person getting a copy\n * of this software"
    texts = [
        "CC-BY, cc_by; ALL rights\nreserved. Écc by",
        f"{random_text(0, 50_000)}\n{wrapped_notice} and associated documentation files",
        "This work is licensed under the GNU General Public License, version 3.",
        "rights all reserved cc",
        "by the general public",
    ]
    assert rows(
        scan_licenses(make_documents_df(spark, enumerate(texts)).coalesce(1)).drop(
            "matches"
        )
    ) == [
        (0, 9, 3, 0, 4, "cc-by,reserved", "cc-by,reserved", 1.0),
        (1, 50_020, 0, None, None, "", "mit", 18 / 19),
        (2, 12, 1, 7, 7, "gpl", "gpl,gpl-3.0", 1.0),
        (3, 4, 0, None, None, "", "", 0.0),
        (4, 4, 0, None, None, "", "", 0.0),
    ]


def test_handles_edge_case_and_duplicate_rows(spark, tmp_path):
    docs = make_documents_df(spark, enumerate([*EDGE_CASE_TEXTS, "cc by"]))
    docs.select("doc_id", "text").toPandas().to_parquet(tmp_path / "documents.parquet")
    expected = run_sql(jobs_sql.LICENSE_PHRASES, str(tmp_path), ["documents"])
    assert_same_rows(
        scan_licenses(docs).select(*expected.column_names).toArrow(), expected
    )

    notice = "Released under the MIT License"
    duplicate_id_docs = make_documents_df(
        spark, [(1, notice), (1, notice), (1, "other"), (None, notice)]
    )
    assert rows(scan_licenses(duplicate_id_docs), "doc_id", "labels") == [
        (None, "mit"),
        (1, ""),
        (1, "mit"),
        (1, "mit"),
    ]


def test_handles_empty_table_and_empty_patterns(spark):
    assert rows(scan_licenses(make_documents_df(spark, []))) == []
    assert rows(
        scan_licenses(make_documents_df(spark, [(1, "cc by")]), {}, {}),
        "n_words",
        "labels",
    ) == [(2, "")]


def test_report_matches_sql_on_sample_corpus(spark, data_dir, given_texts):
    report = jobs.license_report(spark, data_dir)
    expected = run_sql(jobs_sql.LICENSE_PHRASES, data_dir, CORPUS_COLUMNS)
    assert_same_rows(report.select(*expected.column_names).toArrow(), expected)
    for doc_id, labels in rows(report, "doc_id", "labels"):
        assert ("mit" in labels.split(",")) == (
            "Released under the MIT License" in given_texts[doc_id]
        )
