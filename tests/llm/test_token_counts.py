"""Test token counts against the `tokenizers` library."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corater.llm import chunks, count_tokens, jobs, read_tokenizer
from corater.llm.token_counts import RankMerger
from tests.comparison import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_nulls_first,
    random_text,
)

_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "a",
    "aa",
    "the",
    "'s",
    "'",
    ".",
    "!",
    "1",
    "<|endoftext|>",
]
_TEXTS = st.lists(st.sampled_from(_FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer(jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_json):
    spec = json.loads(tokenizer_json)
    return chunks.ChunkEncoder(spec, RankMerger(spec).encode)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(_TEXTS, min_size=1, max_size=4))
def test_chunked_encoding_matches_reference_token_ids(encoder, library_ids, texts):
    ids, offsets = encoder.ids(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library_ids, texts))


def test_chunk_cache_eviction_does_not_change_counts(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(chunks, "_MAX_KNOWN_BYTES", 500)
    for text in (random_text(seed % 3, 30) for seed in range(8)):
        assert encoder.counts(pa.array([text])).tolist() == [len(library_ids(text))]


def test_handles_edge_case_long_and_duplicate_rows(spark, tokenizer_json, library_ids):
    long_texts = [
        random_text(0, 50_000),
        "ab" * 100_000,
        random_text(1, 2000).replace(" ", ""),
        " " * 5000,
    ]
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in docs
    ]
    assert rows(
        count_tokens(make_documents_df(spark, docs), tokenizer_json)
    ) == sort_nulls_first(expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, tokenizer_json, library_ids
):
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert rows(count_tokens(invalid_utf8_df, tokenizer_json)) == [
        (1, 5, len(library_ids("a�b")))
    ]


def test_empty_input_returns_no_counts(spark, tokenizer_json):
    assert rows(count_tokens(make_documents_df(spark, []), tokenizer_json)) == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []), read_tokenizer(jobs.PACKING_TOKENIZER)
        )


def test_token_report_matches_reference(spark, data_dir, given_texts, library_ids):
    counts = [
        (doc_id, len(text.encode()), len(library_ids(text)))
        for doc_id, text in given_texts.items()
    ]
    assert rows(jobs.token_report(spark, data_dir)) == sorted(
        (*row, row[2] > 512) for row in counts
    )
