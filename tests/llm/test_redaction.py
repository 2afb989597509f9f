"""Test PII redaction. All addresses and numbers are synthetic."""

from collections import Counter

from corater.llm import redact_personal_data

COLUMNS = "doc_id bigint, text string, spans string, row int, `a.b` int"

TEXTS = {
    **{
        f"Write to: user{number}@example.org 🌟": "Write to: [EMAIL] 🌟"
        for number in range(9)
    },
    "Write to: kim [at] example [dot] org": "Write to: [EMAIL]",
    "é 10.0.0.1, root@10.0.0.2 and 10.0.0.3@example.org": "é [IP], [EMAIL] and [EMAIL]",
    "+44 20 5550 0001@example.org is 4111 1111 1111 1111": "[PHONE] is [CARD]",
    "x " * 200_000 + "a@example.org": "x " * 200_000 + "[EMAIL]",
    **{text: text for text in (None, "", "Order 7946-0001 has shipped.")},
}


def test_replaces_pii_with_placeholders_and_preserves_other_data(either_spark):
    input_rows = [
        (doc_id, text, "mine", 1, 2) for text in TEXTS for doc_id in (None, 5, 5)
    ]
    redacted_df = redact_personal_data(
        docs_df := either_spark.createDataFrame(input_rows, COLUMNS)
    )
    assert redacted_df.dtypes == docs_df.dtypes
    assert Counter(map(tuple, redacted_df.collect())) == Counter(
        (doc_id, TEXTS[text], *rest) for doc_id, text, *rest in input_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(spark.createDataFrame([], COLUMNS)).collect() == []
