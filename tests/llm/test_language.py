"""Test held-out language identification accuracy and calibration on synthetic languages and the sample corpus."""

import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import batched

import numpy as np
import pandas as pd
import pytest

from corater.llm import identify_languages, jobs, train_language_classifier
from corater.llm.language import Ftrl
from tests.comparison import rows
from tests.llm.corpora import make_documents_df, random_text, with_conflicting_columns

ALPHABETS = {"aa": "aaabcdeeefg", "bb": "abbbcdddefg", "el": "αβγδεζηθ"}


def make_corpus(start, stop):
    languages = {doc_id: list(ALPHABETS)[doc_id % 3] for doc_id in range(start, stop)}
    return [
        (doc_id, random_text(doc_id, 30, ALPHABETS[lang]), lang)
        for doc_id, lang in languages.items()
    ]


def make_labelled_df(spark, records):
    return with_conflicting_columns(
        spark.createDataFrame(records, "doc_id bigint, text string, lang string")
    )


@pytest.fixture(scope="module")
def classifier(spark):
    edge_cases = [
        (None, "abc", "aa"),
        (900, None, "aa"),
        (901, "", "bb"),
        (902, "abc", None),
        (0, "αβγ", "el"),
    ]
    return train_language_classifier(
        make_labelled_df(
            spark, [*make_corpus(0, 300), *make_corpus(0, 20), *edge_cases]
        ),
        max_examples=200,
    )


def test_predicts_language_of_unseen_texts(spark, classifier):
    test_rows = make_corpus(1000, 1150)
    predictions = identify_languages(make_labelled_df(spark, test_rows), classifier)
    assert rows(predictions, "doc_id", "lang_pred") == [
        (doc_id, lang) for doc_id, _, lang in test_rows
    ]


def test_handles_edge_case_long_and_duplicate_rows(spark, classifier):
    mostly_greek = f"{random_text(0, 500, ALPHABETS['aa'])} {random_text(0, 80_000, ALPHABETS['el'])}"
    docs = [
        *enumerate([None, "", "12 ... 🌟 Ⅷ", mostly_greek]),
        (None, "ΑΒΓ ΔΕΖ"),
        (4, "αβγ"),
        (4, "αβγ"),
    ]
    predictions = rows(identify_languages(make_documents_df(spark, docs), classifier))
    assert [lang for _, lang, _ in predictions] == [
        "el",
        "und",
        "und",
        "und",
        "el",
        "el",
        "el",
    ]
    assert all(
        score == 0 if lang == "und" else 1 / 3 < score <= 1
        for _, lang, score in predictions
    )


def test_predictions_are_independent_of_row_order_and_partitioning(spark, classifier):
    docs = [(doc_id, random_text(doc_id, doc_id % 4, "abcdeα")) for doc_id in range(60)]
    baseline = identify_languages(
        make_documents_df(spark, docs).coalesce(1), classifier
    )
    assert rows(baseline) == rows(
        identify_languages(
            make_documents_df(spark, docs[::-1]).repartition(7), classifier
        )
    )


def test_scores_are_calibrated_under_label_noise(spark):
    rng = random.Random(0)
    noisy_rows = [
        (*doc, rng.choice(list(ALPHABETS)) if rng.random() < 0.3 else lang)
        for *doc, lang in make_corpus(0, 4000)
    ]
    model = train_language_classifier(make_labelled_df(spark, noisy_rows[:3000]))
    predictions = rows(
        identify_languages(make_labelled_df(spark, noisy_rows[3000:]), model)
    )
    accuracy = np.mean(
        [
            predicted[1] == labelled[2]
            for predicted, labelled in zip(predictions, noisy_rows[3000:])
        ]
    )
    assert accuracy > 0.75
    assert np.mean([score for *_, score in predictions]) == pytest.approx(
        accuracy, abs=0.06
    )


def test_l1_penalty_produces_sparse_weights(spark):
    docs = make_labelled_df(spark, make_corpus(0, 90))
    dense, sparse = (
        train_language_classifier(docs, ftrl=Ftrl(l1=l1, passes=1)).weights
        for l1 in (0, 0.2)
    )
    assert 0 < np.count_nonzero(sparse) < np.count_nonzero(dense) / 3


def train_reference_model(examples, languages, ftrl):
    """Compute n-gram IDFs, weights and temperature in pure Python from rows with `draw` and `held_back` columns."""

    def count_hashed_ngrams(text):
        counts = Counter()
        for gram in (
            text[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(text) - size + 1)
        ):
            gram_hash = 0
            for char in gram:
                gram_hash = (gram_hash + ord(char)) * 0x9E3779B1 % 2**32
            counts[gram_hash >> 15] += 1
        return counts

    def vectorize(text):
        tfidf = {
            gram: (1 + math.log(count)) * idf[gram]
            for gram, count in count_hashed_ngrams(text).items()
        }
        return {
            gram: value / math.hypot(*tfidf.values()) for gram, value in tfidf.items()
        }

    def get_weight(key):
        thresholded = math.copysign(max(abs(z[key]) - ftrl.l1, 0), -z[key])
        return thresholded / ((ftrl.beta + math.sqrt(n[key])) / ftrl.alpha + ftrl.l2)

    def compute_logits(text):
        return {
            lang: sum(
                value * get_weight((gram, lang))
                for gram, value in vectorize(text).items()
            )
            for lang in languages
        }

    def softmax(logits, temperature=1.0):
        exp_logits = {
            lang: math.exp(logit / temperature) for lang, logit in logits.items()
        }
        return [
            (lang, exp_logit / sum(exp_logits.values()))
            for lang, exp_logit in exp_logits.items()
        ]

    doc_frequencies = Counter(
        gram for row in examples for gram in count_hashed_ngrams(row.text)
    )
    idf = {
        gram: 1 + math.log((1 + len(examples)) / (1 + count))
        for gram, count in doc_frequencies.items()
    }
    z, n = defaultdict(float), defaultdict(float)
    train_rows = sorted(
        (row for row in examples if not row.held_back), key=lambda row: row.draw
    )
    for batch in [*batched(train_rows, 8)] * ftrl.passes:
        gradient = defaultdict(float)
        for row in batch:
            for lang, probability in softmax(compute_logits(row.text)):
                for gram, value in vectorize(row.text).items():
                    gradient[gram, lang] += value * (probability - (lang == row.lang))
        for key, grad in gradient.items():
            z[key] += grad - (
                math.sqrt(n[key] + grad**2) - math.sqrt(n[key])
            ) / ftrl.alpha * get_weight(key)
            n[key] += grad**2
    calibration_set = [
        (row.lang, compute_logits(row.text)) for row in examples if row.held_back
    ]

    def compute_loss(temperature):
        outcomes = (
            (lang == label, p)
            for label, logits in calibration_set
            for lang, p in softmax(logits, temperature)
        )
        return -sum(
            (len(calibration_set) * is_target + 1) * math.log(p)
            for is_target, p in outcomes
        )

    weights = [[get_weight((gram, lang)) for lang in languages] for gram in sorted(idf)]
    return (
        idf,
        weights,
        min((2 ** (step / 16) for step in range(-96, 97)), key=compute_loss),
    )


def test_training_matches_reference(spark):
    docs = make_labelled_df(spark, make_corpus(0, 60))
    ftrl = Ftrl(alpha=0.7, beta=0.9, l1=0.05, l2=0.6, passes=2)
    examples = docs.selectExpr(
        "*",
        "xxhash64(doc_id, lang) AS draw",
        "pmod(xxhash64(text), 10) = 0 AS held_back",
    )
    idf, weights, temperature = train_reference_model(
        examples.collect(), list(ALPHABETS), ftrl
    )
    model = train_language_classifier(docs, ftrl=ftrl)
    assert dict(
        zip(model.features.tolist(), model.idf[model.features])
    ) == pytest.approx(idf)
    np.testing.assert_allclose(model.weights, weights, atol=1e-5)
    assert model.temperature == pytest.approx(temperature) and temperature != 1


def test_ties_resolve_to_first_language(spark, classifier):
    zero_weight_model = replace(classifier, weights=classifier.weights * 0)
    assert rows(
        identify_languages(make_documents_df(spark, [(1, "αβγ")]), zero_weight_model)
    ) == [(1, "aa", pytest.approx(1 / 3))]


def test_learns_300_languages_and_enforces_max_weights(spark):
    records = [
        (
            n,
            random_text(n, 12, chr(0x4E00 + n % 300) + chr(0x5E00 + n % 300)),
            f"l{n % 300}",
        )
        for n in range(1800)
    ]
    docs = make_labelled_df(spark, records[300:])
    predictions = identify_languages(
        make_labelled_df(spark, records[:300]),
        train_language_classifier(docs, ftrl=Ftrl(passes=1)),
    )
    assert rows(predictions, "doc_id", "lang_pred") == [
        (doc_id, lang) for doc_id, _, lang in records[:300]
    ]
    with pytest.raises(ValueError, match="300 languages"):
        train_language_classifier(docs, max_weights=100_000)


def test_predicts_undetermined_without_usable_training_examples(spark):
    for records in ([], [(1, "abc", None)], [(1, None, "aa"), (2, "123", "bb")]):
        empty_model = train_language_classifier(make_labelled_df(spark, records))
        assert rows(
            identify_languages(make_documents_df(spark, [(1, "abc")]), empty_model)
        ) == [(1, "und", 0.0)]
    assert rows(identify_languages(make_documents_df(spark, []), empty_model)) == []


def test_held_out_documents_are_classified_accurately_and_excluded_from_training(
    spark, data_dir, tmp_path
):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )
    held_out = docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0)
    report = jobs.language_report(spark, data_dir).orderBy("doc_id").toPandas()
    assert report.held_out.equals(held_out)
    assert (report.lang_pred == docs.lang)[held_out].mean() >= 0.97

    modified_docs = docs.assign(
        lang=docs.lang.mask(held_out, "xx"), text=docs.text.mask(held_out, "the other")
    )
    modified_docs.to_parquet(tmp_path / "documents.parquet")
    rerun_report = (
        jobs.language_report(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    )
    pd.testing.assert_frame_equal(rerun_report[~held_out], report[~held_out])
