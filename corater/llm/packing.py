"""Pack documents into training sequences in Hilbert curve order, so that similar documents share a sequence."""

import json
import re
from collections.abc import Iterator
from functools import cached_property, partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from corater.llm.chunks import (
    CHUNKED_SLICE_BYTES,
    ChunkEncoder,
    splits_on_word_boundaries,
)
from corater.llm.corpus import ROW_BYTES, SLICE_BYTES, SPACE, map_texts, select_texts
from corater.llm.frames import checkpoint_with_row_id, with_running_total
from corater.llm.ragged import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    owners,
    slice_by_weight,
    concat_ranges,
)

_HASHED_DIMENSIONS = 512
_KEY_BITS = 60

# Code points below this cover the Latin, Greek and Cyrillic letters, which never compose with one another.
_FIRST_COMPLEX_SCRIPT = 0x530

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    length: int = 2048,
    end_id: int = 1,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Concatenate documents in Hilbert curve order and split them into sequences of `length` tokens.

    Each document is encoded as its token ids followed by `end_id`. Its hashed token counts are randomly projected
    down to `dimensions` coordinates, and documents are range-sorted by that point's Hilbert key. Only the last
    sequence can be partial. Each output row is a piece of `doc_id`, located at `offset` in `sequence_id`. `ids` holds
    `length` of the document's `doc_tokens` token ids, beginning at `start`, as little-endian 32-bit integers.

    Null or empty texts encode to just `end_id`, and long texts span as many sequences as needed. Ties on the Hilbert
    key are broken by id (nulls first), then by content. Rows are not deduplicated. Other columns are ignored.
    """
    if length < 1 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"Packing needs a positive length and 2 to {_KEY_BITS} dimensions."
        )
    encoder = _HilbertEncoder(tokenizer_json, end_id, dimensions, seed)
    texts = select_texts(docs).withColumns(
        {"doc_id": col("doc_id").cast("bigint"), "version": xxhash64("text")}
    )
    tokens = map_texts(
        texts,
        encoder,
        "curve_key bigint, doc_tokens bigint, ids binary",
        CHUNKED_SLICE_BYTES,
    )
    tokens = checkpoint_with_row_id(tokens, "tokens")
    sort_keys = ["curve_key", "doc_id", "version", "row_id"]
    positions = with_running_total(
        tokens.select(*sort_keys, "doc_tokens"),
        sort_keys,
        col("doc_tokens"),
        "position",
    )
    # Build the hash table on the narrow side, so the token ids are shuffled once and never sorted.
    positioned = tokens.join(
        positions.select("row_id", "position").hint("shuffle_hash"), "row_id"
    )
    split_docs = partial(
        _split_at_sequence_boundaries, length=length, id_type=encoder.id_type
    )
    return positioned.select("doc_id", "doc_tokens", "position", "ids").mapInArrow(
        split_docs, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, *, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with `sequence_id`, `doc_ids`, `n_tokens` and `ids`.

    `ids` is padded to `length` with `pad_id`, unless `n_tokens` is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, 4 * length, lit(pad_id.to_bytes(4, "little")))
    ids = when(bit_count("n_tokens") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        "n_tokens",
        ids.alias("ids"),
    )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below `2 ** bits` (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            should_reflect = (axis >> bit & 1) == 1
            swap_mask = np.where(should_reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_reflect, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code, so XOR each with the previous decoded bit.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


class _HilbertEncoder:
    """Tokenizes texts and computes their Hilbert keys within a task."""

    def __init__(self, tokenizer_json: str, end_id: int, dimensions: int, seed: int):
        self._tokenizer_json = tokenizer_json
        self._end_id = end_id
        max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self.id_type = np.min_scalar_type(max_id).newbyteorder("<")
        rng = np.random.default_rng(seed)
        self._slots = rng.integers(_HASHED_DIMENSIONS, size=max_id + 1, dtype=np.int16)
        self._projection = rng.standard_normal((_HASHED_DIMENSIONS, dimensions))

    @cached_property
    def _encoder(self) -> ChunkEncoder:
        spec = json.loads(self._tokenizer_json)
        return ChunkEncoder(
            spec, _WordTokenizer(self._tokenizer_json, splits_on_word_boundaries(spec))
        )

    def __call__(self, strings: pa.Array) -> dict:
        ids, offsets = self._encoder.ids(strings)
        lengths = np.diff(offsets)
        terminated_ids = np.insert(ids.astype(self.id_type), offsets[1:], self._end_id)
        keys = self._curve_keys(ids, lengths)
        return {
            "curve_key": keys,
            "doc_tokens": lengths + 1,
            "ids": binary_array(terminated_ids, lengths_to_offsets(lengths + 1)),
        }

    def _curve_keys(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        flat_idx = (
            np.repeat(np.arange(len(lengths)) * _HASHED_DIMENSIONS, lengths)
            + self._slots[ids]
        )
        counts = np.bincount(
            flat_idx, minlength=len(lengths) * _HASHED_DIMENSIONS
        ).reshape(len(lengths), -1)
        # Square roots of relative frequencies downweight common tokens and form unit vectors,
        # so their random projection is standard normal.
        vectors = np.sqrt(counts / np.maximum(lengths, 1)[:, None])
        points = (
            1 + np.tanh(np.einsum("dh,hk->dk", vectors, self._projection) / 2)
        ) / 2
        bits = _KEY_BITS // points.shape[1]
        return hilbert_keys(points * ((1 << bits) - 1), bits)


class _WordTokenizer:
    """Encodes chunks with `tokenizers`. Plain words go directly to the model, which takes a third of the time."""

    def __init__(self, tokenizer_json: str, splits_words: bool):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Precompute the normalised, pre-tokenized form of the space and of each character that normalises to letters.
        self._spelling = {}
        for code_point in range(_FIRST_COMPLEX_SCRIPT if splits_words else 0):
            normalised = (
                tokenizer.normalizer.normalize_str(chr(code_point))
                if tokenizer.normalizer
                else chr(code_point)
            )
            if normalised.isalpha() or code_point == SPACE:
                self._spelling[code_point] = "".join(
                    part
                    for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
                )
        letters = "".join(map(chr, self._spelling)).strip()
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")

    def __call__(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_plain = self._plain_word.fullmatch
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        ids, end_offsets = [], []
        for chunk in chunks:
            if is_plain(chunk):
                ids += map(get_id, tokenize(chunk.translate(self._spelling)))
            else:
                ids += self._tokenizer.encode(chunk, add_special_tokens=False).ids
            end_offsets.append(len(ids))
        return np.array(ids, np.uint32), np.diff(end_offsets, prepend=0)


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], length: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Split documents wherever their global token `position` crosses a multiple of `length`."""
    for input_batch in batches:
        for row_slice in slice_by_weight(
            input_batch["doc_tokens"].to_numpy() + ROW_BYTES, SLICE_BYTES
        ):
            batch = input_batch[row_slice]
            doc_starts = batch["position"].to_numpy()
            doc_lengths = batch["doc_tokens"].to_numpy()
            n_pieces = (
                (doc_starts + doc_lengths - 1) // length - doc_starts // length + 1
            )
            doc_idx = owners(n_pieces)
            sequence_ids = concat_ranges(doc_starts // length, n_pieces)
            piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * length)
            piece_lengths = (
                np.minimum(
                    (doc_starts + doc_lengths)[doc_idx], (sequence_ids + 1) * length
                )
                - piece_starts
            )
            ids = byte_view(batch["ids"])[0].view(id_type).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": piece_starts - doc_starts[doc_idx],
                    "length": piece_lengths,
                    "doc_tokens": doc_lengths[doc_idx],
                    "sequence_id": sequence_ids,
                    "offset": piece_starts % length,
                    "ids": binary_array(ids, lengths_to_offsets(piece_lengths)),
                }
            )
