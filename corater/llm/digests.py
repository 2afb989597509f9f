"""Checksums of texts that span multiple rows."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from corater.llm.records import to_record_batch, iter_records

EMPTY_SHA256 = hashlib.sha256().hexdigest()

_BATCH_ROWS = 4096


def sha256_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    part: Column,
    separator: str,
) -> DataFrame:
    """Compute a hex `sha256` per key over its `part` values, sorted by `order_by` and joined with `separator`.

    Key columns must be integers. SHA-256 cannot be parallelized, so a single task hashes all parts of a key. It
    streams them from Spark's external sort without materializing the concatenated text.
    """
    schema = pa.schema({**dict.fromkeys(key_cols, pa.int64()), "sha256": pa.string()})

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(iter_records(batches), lambda row: row[:-1]):
            digest = hashlib.sha256(next(rows).part)
            for row in rows:
                digest.update(separator.encode() + row.part)
            yield *key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(batch, schema)
            for batch in batched(iter_digests(batches), _BATCH_ROWS)
        )

    parts = df.select(
        *key_cols, struct(*order_by).alias("place"), part.cast("binary").alias("part")
    )
    sorted_parts = (
        parts.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "place")
        .drop("place")
    )
    return sorted_parts.mapInArrow(
        hash_partition,
        ", ".join([*(f"{name} bigint" for name in key_cols), "sha256 string"]),
    )
