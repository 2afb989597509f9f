"""Test PII detection against regex and pattern-bootstrapping references. All addresses and numbers are synthetic."""

import random
import re
import time
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from corater.llm import Trust, find_personal_data
from corater.llm.identifiers import (
    IDENTIFIER_KINDS,
    find_mentions,
    find_validated_spans,
)
from corater.llm.jobs import personal_data_report
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, sha256

PII_REGEXES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, candidate):
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and (sum(doubled) + sum(digits[::-2])) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text):
    candidates = (
        (kind, match)
        for kind, regex in PII_REGEXES.items()
        for match in re.finditer(regex, text)
    )
    return [
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    ]


def reference_bootstrap(texts, thresholds):
    """Return the confidence of each value discovered by bootstrapping, in millionths."""
    values_by_pattern, seeds = defaultdict(set), {}
    for mention in (mention for text in texts for mention in find_mentions(text)):
        if mention.kind:
            seeds[mention.value] = 10**6
        for pattern in mention.patterns:
            values_by_pattern[pattern].add(mention.value)
    discovered = {}
    while True:
        known, previous_count = {**discovered, **seeds}, len(discovered)
        for values in values_by_pattern.values():
            confidence = sum(known.get(value, 0) for value in values) // (
                len(values) + 1
            )
            if (
                confidence >= thresholds.min_confidence * 10**6
                and len(values & known.keys()) >= thresholds.min_support
            ):
                discovered |= {
                    value: max(confidence, discovered.get(value, 0))
                    for value in values - seeds.keys()
                }
        if len(discovered) == previous_count:
            return discovered


def collect_discovered_spans(spark, texts, *args):
    """Return (text, kind, confidence, pattern) for each detected span not confirmed by format validation."""
    return [
        (texts[doc_id][span.start : span.end], span.kind, span.confidence, span.pattern)
        for doc_id, spans in sorted(
            find_personal_data(
                make_documents_df(spark, enumerate(texts)), *args
            ).collect()
        )
        for span in spans
        if not span.is_proven
    ]


FRAGMENTS = [
    *"a@.-+( )é🌟0",
    "b.c",
    "x@y.z",
    "1.2",
    ".255",
    ".256",
    "+49 30",
    "4111 1111",
    "1111-1111",
    "12345",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_validated_spans_match_regex_reference(text):
    assert list(find_validated_spans(text)) == reference_spans(text)


def test_report_matches_reference_on_sample_corpus(spark, data_dir, given_texts):
    report = personal_data_report(spark, data_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(given_texts)
    for row in report:
        validated = reference_spans(given_texts[row.doc_id])
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in validated) for kind in IDENTIFIER_KINDS
        )
        assert row.base_sha256 == sha256(
            ",".join("{}:{}:{}".format(*span) for span in validated)
        )
        spans = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        ]
        assert set(validated) <= set(spans) and spans == sorted(
            spans, key=lambda span: (IDENTIFIER_KINDS.index(span[0]), span[1])
        )
    assert any(row.spans for row in report)


def test_bootstrap_learns_patterns_iteratively_and_ignores_unrelated_numbers(
    either_spark,
):
    local_numbers = [f"(020) 7946-{number:04}" for number in range(20)]
    texts = [
        *(f"Ring me on +44 20 5550 {number:04} tonight." for number in range(300)),
        *(f"🌟 Ring me on {number}, or fax {number}!" for number in local_numbers),
        "Write, or fax 555-0199.",
        "Somebody scribbled 555 0199 here.",
        *(f"Write to: user{number}@example.org" for number in range(9)),
        "Write to: kim [at] example [dot] org",
        *(
            f"Order number 7946-{number:04} has shipped in 2024."
            for number in range(30)
        ),
    ]
    spans = collect_discovered_spans(either_spark, texts)
    expected = [
        *(number for number in local_numbers for _ in range(2)),
        "555-0199",
        "555 0199",
    ]
    assert [row[:2] for row in spans] == [
        *((n, "phone") for n in expected),
        ("kim [at] example [dot] org", "email"),
    ]
    assert {pattern for text, _, _, pattern in spans if "0199" in text} == {
        "or fax <*>"
    }


def test_confidences_match_reference_bootstrap(spark):
    rng, thresholds = random.Random(3), Trust(0.62, 3)
    values = [
        *(f"10.0.0.{number}" for number in range(40)),
        *(f"id{number:05}" for number in range(60)),
    ]
    words = [first + second for first in "abcde" for second in "abcdef"]
    indices = [rng.randrange(100) for _ in range(400)]
    texts = [
        f"{words[index // 4 + rng.randrange(5)]} {values[index]} {rng.choice(words)}"
        for index in indices
    ]
    expected = reference_bootstrap(texts, thresholds)
    assert 5 < len(expected) < 50
    assert {
        text: round(score * 10**6)
        for text, _, score, _ in collect_discovered_spans(
            spark, texts, None, thresholds
        )
    } == expected


def test_custom_seeds_add_new_kind_and_duplicates_add_no_support(spark):
    texts = [
        *(f"Patient no. MR-{number:05}" for number in range(10)),
        *["Host 10.0.0.1"] * 50,
        "Host build-77",
    ]
    seeds = [
        *(("record", f"mr-{number:05}") for number in range(9)),
        (None, "build-77"),
        ("record", None),
    ]
    spans = collect_discovered_spans(
        spark, texts, spark.createDataFrame(seeds, "kind string, value string")
    )
    assert [row[:2] for row in spans] == [
        (f"MR-{number:05}", "record") for number in range(10)
    ]
    assert [row[2] for row in spans] == [1.0] * 9 + [0.9 - 0.007439]


def test_handles_edge_case_rows_and_empty_table(spark):
    address = "🌟 a@example.org"
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, address),
        (50, address),
        (50, address),
        (51, "x " * 300_000 + address),
    ]
    results = find_personal_data(make_documents_df(spark, records)).collect()
    spans = [(doc_id, [span[:3] for span in spans]) for doc_id, spans in results]
    assert sorted(spans, key=str) == sorted(
        ((doc_id, reference_spans(text or "")) for doc_id, text in records), key=str
    )
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_scans_adversarial_inputs_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "@", "a@", "@a.", "+1 ", " ", "(at)"):
        find_mentions(fragment * 100_000 + "@ 123456 " + fragment * 100_000)
    assert time.process_time() - start_time < 20
