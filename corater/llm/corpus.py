"""Corpus table schemas and shared helpers for reading, batching and normalizing text."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.types import StructType

from corater.llm.ragged import byte_view, lengths_to_offsets, slice_by_weight
from corater.sources.tables import enforce_schema

CORPUS_COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

# Tasks process about this much text at a time, which keeps their arrays small enough for the CPU cache.
SLICE_BYTES = 1 << 18

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 256

SPACE = ord(" ")


class NormalizedTexts(NamedTuple):
    """Texts as lowercase code points, with each run of non-word characters collapsed to one space."""

    symbols: np.ndarray
    offsets: np.ndarray
    # Character offset of each symbol in the concatenated original texts.
    origins: np.ndarray


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `data_dir/name.parquet` and validate its schema."""
    return enforce_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), CORPUS_COLUMNS[name]
    )


def sanitized_text() -> Column:
    """Return `text` as all operators read it: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and the sanitized `text`, to avoid name collisions with an operator's own columns."""
    return docs.select("doc_id", sanitized_text().alias("text"))


def document_key() -> Column:
    """Build a null-safe join key that matches duplicate rows but distinguishes different texts with the same id."""
    return struct("doc_id", xxhash64(sanitized_text()).alias("version"))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding about `slice_bytes` bytes of `text`. Individual texts are never split."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, slice_bytes
        ):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], dict],
    added_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of texts and replace `text` with the resulting columns, declared in `added_ddl`."""
    passthrough_schema = df.drop("text").schema

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, slice_bytes):
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_schema.names},
                    **func(batch["text"]),
                }
            )

    return df.mapInArrow(
        map_batches, StructType([*passthrough_schema, *StructType.fromDDL(added_ddl)])
    )


def fold(texts: pa.Array) -> NormalizedTexts:
    """Normalize case, punctuation and whitespace. Letters, marks and digits of any script are word characters."""
    code_points = np.frombuffer(
        str(byte_view(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    translation_table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    translation_table[code_points] = SPACE
    for code_point in np.flatnonzero(translation_table).tolist():
        if unicodedata.category(chr(code_point))[0] in "LMN":
            translation_table[code_point] = ord(chr(code_point).casefold()[0])
    symbols = translation_table[code_points]
    is_word_char = symbols != SPACE
    keep_mask = np.append(is_word_char, True)
    keep_mask[1:] |= is_word_char
    keep_mask[offsets] = True
    source_positions = np.flatnonzero(keep_mask[:-1])
    return NormalizedTexts(
        symbols[source_positions],
        np.searchsorted(source_positions, offsets),
        source_positions,
    )
