"""Test that sequence packing round-trips token IDs and that Hilbert ordering clusters similar documents."""

import json
import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from corater.llm import assemble_sequences, jobs, pack_documents, read_tokenizer
from corater.llm.packing import hilbert_keys
from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer(jobs.PACKING_TOKENIZER)


def reference_token_ids(tokenizer_json, texts):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by document or sequence in offset order, asserting that each group is contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group[:-1]),
        ]
    return groups


def assert_full_sequences(pieces, length):
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    *full_lengths, last_length = (
        sum(piece.length for piece in sequences[i]) for i in range(len(sequences))
    )
    assert set(full_lengths) <= {length} and 0 < last_length <= length


def unpack_token_ids(pieces):
    buffers = {
        doc_id: b"".join(piece.ids for piece in group)
        for doc_id, group in group_contiguous_pieces(pieces, "doc_id", "start").items()
    }
    return {
        doc_id: np.frombuffer(ids, "<u4").tolist() for doc_id, ids in buffers.items()
    }


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_orders_documents_by_hilbert_key_of_projected_token_counts(
    spark, tokenizer_json
):
    texts = {doc_id: random_text(doc_id % 70, 20) for doc_id in range(100)}
    rng = np.random.default_rng(0)
    vocab_size = max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    buckets = rng.integers(512, size=vocab_size, dtype=np.int16)
    projection = rng.standard_normal((512, 4))

    def reference_hilbert_key(ids):
        counts = Counter(buckets[token] for token in ids)
        point = sum(
            math.sqrt(count / len(ids)) * projection[bucket]
            for bucket, count in counts.items()
        )
        return hilbert_keys(
            np.array([[int(32767 / (1 + math.exp(-value))) for value in point]]), 15
        )[0]

    keys = {
        doc_id: reference_hilbert_key(ids[:-1])
        for doc_id, ids in reference_token_ids(tokenizer_json, texts).items()
    }
    pieces = pack_documents(
        make_documents_df(spark, texts.items()), tokenizer_json, length=100
    ).filter("start = 0")
    packed_doc_ids = [
        doc_id for *_, doc_id in rows(pieces, "sequence_id", "offset", "doc_id")
    ]
    assert packed_doc_ids == sorted(texts, key=lambda doc_id: (keys[doc_id], doc_id))


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, jobs.COUNTING_TOKENIZER])
def test_edge_case_and_long_texts_round_trip(spark, name):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, random_text(0, 60_000), "same", "same"])
    ) | {None: "no id"}
    pieces = pack_documents(
        make_documents_df(spark, texts.items()), read_tokenizer(name), length=100
    ).collect()
    assert unpack_token_ids(pieces) == reference_token_ids(read_tokenizer(name), texts)
    assert_full_sequences(pieces, 100)


def test_unrecognized_tokenizer_encodes_unsplit_texts(spark, tokenizer_json):
    space_remover = {"type": "Replace", "pattern": {"String": " "}, "content": ""}
    custom_json = json.dumps(json.loads(tokenizer_json) | {"normalizer": space_remover})
    texts = {1: "note book key board"}
    assert unpack_token_ids(
        pack_documents(make_documents_df(spark, texts.items()), custom_json).collect()
    ) == reference_token_ids(custom_json, texts)


def test_packing_preserves_duplicates_and_is_independent_of_partitioning(
    spark, large_scale_spark, tokenizer_json
):
    records = [(1, "the same row")] * 50 + [
        (doc_id, random_text(doc_id, 9)) for doc_id in range(30)
    ]
    baseline = pack_documents(
        make_documents_df(spark, records), tokenizer_json, length=16
    )
    repartitioned = pack_documents(
        make_documents_df(large_scale_spark, records[::-1]).repartition(5),
        tokenizer_json,
        length=16,
    )
    assert rows(baseline) == rows(repartitioned)
    assert baseline.filter("start = 0").count() == len(records)
    assert_full_sequences(baseline.collect(), 16)


def test_clusters_documents_by_topic(spark, tokenizer_json):
    rng = np.random.default_rng(0)
    records = [
        (doc_id, " ".join(rng.choice(random_text(doc_id % 8, 30).split(), 200)))
        for doc_id in range(240)
    ]
    ordered_pieces = rows(
        pack_documents(make_documents_df(spark, records), tokenizer_json),
        "sequence_id",
        "offset",
        "doc_id",
    )
    # In a random order, about 7/8 of adjacent documents would have different topics.
    assert np.mean(np.diff([doc_id % 8 for *_, doc_id in ordered_pieces]) != 0) < 0.2


@pytest.mark.parametrize(
    ("n_empty", "last"), [(11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1, 1, 1, 1])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, tokenizer_json, n_empty, last
):
    pieces = pack_documents(
        make_documents_df(spark, enumerate([""] * n_empty)), tokenizer_json, length=8
    )
    sequences = rows(assemble_sequences(pieces, length=8, pad_id=9))
    assert [np.frombuffer(ids, "<u4").tolist() for *_, ids in sequences] == [
        [1] * 8,
        last,
    ]
    assert sequences[0][:3] == (0, list(range(8)), 8)


def test_empty_table_produces_no_sequences(spark, tokenizer_json):
    assert (
        rows(
            assemble_sequences(
                pack_documents(make_documents_df(spark, []), tokenizer_json)
            )
        )
        == []
    )


def test_checksums_match_reference_on_sample_corpus(
    spark, data_dir, given_texts, tokenizer_json
):
    pieces = jobs.packed_pieces(spark, data_dir).collect()
    expected = reference_token_ids(tokenizer_json, given_texts)
    assert_full_sequences(pieces, 2048)
    assert group_contiguous_pieces(pieces, "doc_id", "start").keys() == expected.keys()
    assert sum(piece.length for piece in pieces) == sum(map(len, expected.values()))
    for piece in pieces:
        ids = np.array(expected[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[piece.start :][: piece.length]),
        )
