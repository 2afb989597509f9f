"""Read and write ranked lists and their candidate scores as gzipped `user<TAB>item,score` lines.

Lists have one line per user and item, so they are serialized and parsed in blocks, and Spark transfers blocks instead
of rows. A block contains complete lists, and a file a bounded number of blocks. Ranks can therefore be derived from
each file's line order alone, and a file is small enough to load whole, regardless of the folder size. Files are
streamed to Python in small chunks, so it holds only a few megabytes at a time.
"""

import gzip
import io
import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    length,
    lit,
    sequence,
    substring,
    transform,
)

from corater.concurrency import map_concurrently
from corater.settings import MAX_COPIED_BYTES
from corater.sources.folders import children, write_small_file
from corater.sources.layouts import RECOMMENDATIONS
from corater.sources.text import verify_and_mark_complete, write_lines
from corater.sources.workspace import materialize

Batches = Iterator[pa.RecordBatch]

# Binary layout of an item and its score in the `cells` column of a run (consecutive lines for one user).
CELL_DTYPE = np.dtype([("item_id", "<i8"), ("score", "<f4")])

# A file has about four million lines, or 35 MB.
_BLOCK_LINES = 1 << 15
_FILE_BLOCKS = 1 << 7
_PARSED_BYTES = 1 << 20

# At this chunk size, Spark's default Arrow batch of 10,000 rows is 5 MB.
_CHUNK_BYTES = 1 << 9

# A range covers a few files, so one task can sort it in memory. Only huge folders get more, to bound the plan size.
_FILES_PER_RANGE = 4
_MAX_USER_RANGES = 512

# Marks a score folder that is sorted by user id as a string, with no user split across files.
_SORTED_MARKER = "_SORTED"

_ARROW_SCHEMA = pa.schema(
    {"user_id": pa.int64(), "item_id": pa.int64(), "score": pa.float32()}
)
_LIST_SCHEMA = "user_id bigint, item_id bigint, score double, rnk bigint"
_BLOCK_SCHEMA = "digest bigint, line string"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class BatchStep(NamedTuple):
    """Arguments for `mapInArrow`, which an upstream Python operator can apply itself before returning to the JVM."""

    apply: Callable[[Batches], Batches]
    schema: str
    # Key for sorting list owners globally across tasks. An operator can sort its input by it, but not its output.
    owner_order: Column | None = None

    def on(self, rows: DataFrame, secondary_key: Column | str) -> DataFrame:
        """Apply the step to `rows`. If `owner_order` is set, first materialize and sort by it and `secondary_key`."""
        if (key := self.owner_order) is not None:
            rows = (
                materialize(rows, "unsorted")
                .repartitionByRange(key)
                .sortWithinPartitions(key, secondary_key)
            )
        return rows.mapInArrow(self.apply, self.schema)


class UserRange(NamedTuple):
    """All `runs` for users whose id, as a string, is in [`start`, `stop`). A `stop` of None means no upper bound."""

    runs: DataFrame
    start: str
    stop: str | None


def write_lists(
    lists: DataFrame | Callable[..., DataFrame],
    path: str,
    *,
    ordered: bool = False,
    single_file: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Overwrite the folder at `path` with the lists and return the rows read back from it, without rescoring.

    `lists` is the result of `rank_unseen` or, preferably, that function with its arguments bound, so its own tasks can
    serialize the lists. `ordered` sorts users by id as a string. So does `single_file`, which is for small results only.
    `verify` parses the output and raises unless it matches the computed users, items, scores and ranks. Only then is
    the folder marked complete. For output up to `MAX_COPIED_BYTES`, that pass also materializes the returned rows;
    larger lists are stored only as text.
    """
    sort_key = RECOMMENDATIONS.key_text() if ordered or single_file else None
    encode_step = BatchStep(_spell, _BLOCK_SCHEMA, sort_key)
    blocks = (
        lists(finish=encode_step) if callable(lists) else encode_step.on(lists, "rnk")
    )
    spark = blocks.sparkSession
    written = _write_blocks(blocks, path, verify, single_file)
    if not verify:
        return read_lists(spark, path)
    if _folder_bytes(spark, path) > MAX_COPIED_BYTES.of(blocks):
        _read_and_verify(
            spark, path, written, BatchStep(_parse_to_digests, "digest bigint")
        )
        return read_lists(spark, path)
    verified = _read_and_verify(
        spark,
        path,
        written,
        BatchStep(_parse_and_serialize, "digest bigint, entries binary"),
    )
    return verified.select("entries").mapInArrow(_deserialize_batches, _LIST_SCHEMA)


def read_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_lists` and add `rnk`, without a shuffle."""
    return _read_file_chunks(spark, path).mapInArrow(_parse, _LIST_SCHEMA)


def write_score_blocks(
    score_fn: Callable[..., DataFrame],
    path: str,
    *,
    ordered: bool = False,
    verify: bool = False,
) -> None:
    """Like `write_lists`, for `candidate_scores` with its arguments bound. `ordered` sorts by the text `user,item`."""

    def compute_digests(batches: Batches) -> Batches:
        return (
            pa.record_batch({"digest": [_compute_digest(entries.drop_columns("rnk"))]})
            for entries in _parse(batches)
        )

    encode_step = BatchStep(
        _spell, _BLOCK_SCHEMA, RECOMMENDATIONS.key_text() if ordered else None
    )
    blocks = score_fn(finish=encode_step)
    spark = blocks.sparkSession
    written = _write_blocks(blocks, path, verify)
    if verify:
        _read_and_verify(
            spark, path, written, BatchStep(compute_digests, "digest bigint")
        )
    if ordered:
        write_small_file(spark, f"{path}/{_SORTED_MARKER}", "")


def read_score_runs(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the output of `write_score_blocks` as `user_id` and packed `cells`, one row per run of a user's lines."""
    return _read_file_chunks(spark, path).mapInArrow(
        _parse_runs, "user_id bigint, cells binary"
    )


def read_score_ranges(spark: SparkSession, path: str) -> list[UserRange]:
    """Read score runs in ascending user ranges. Return an empty list unless `write_score_blocks` sorted the folder."""
    names = children(spark, path)
    files = [f"{path}/{name}" for name in names if not name.startswith(("_", "."))]
    if _SORTED_MARKER not in names or not files:
        return []
    target_ranges = max(
        math.ceil(len(files) / _FILES_PER_RANGE), spark.sparkContext.defaultParallelism
    )
    n_ranges = min(target_ranges, len(files), _MAX_USER_RANGES)
    split_indices = [len(files) * i // n_ranges for i in range(1, n_ranges)]
    first_lines = map_concurrently(
        spark, lambda index: spark.read.text(files[index]).first(), split_indices
    )
    bounds = [
        (index, line.value.partition("\t")[0])
        for index, line in zip(split_indices, first_lines)
        if line
    ]
    return [
        UserRange(read_score_runs(spark, files[start_index:end_index]), start, stop)
        for (start_index, start), (end_index, stop) in pairwise(
            [(0, ""), *bounds, (len(files), None)]
        )
    ]


def read_run_stats(spark: SparkSession, path: str) -> DataFrame:
    """Return statistics for each run of a user's lines in a list or score folder. A long run may yield several rows.

    Columns are `file_name`, `lead_id` (the user), `place` (the run's zero-based line offset in the file), `n_lines`
    and `total` (the sum of absolute scores).
    """
    schema = (
        "file_name string, lead_id bigint, place bigint, n_lines bigint, total double"
    )
    return _read_file_chunks(spark, path).mapInArrow(_compute_run_stats, schema)


def rebatch_by_user(
    batches: Batches, sizes: Callable[[pa.RecordBatch], np.ndarray] | None = None
) -> Batches:
    """Rebatch into blocks of about `_BLOCK_LINES` rows, split only at `user_id` boundaries. `sizes` weights the rows."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        users = rows["user_id"].to_numpy()
        starts = np.flatnonzero(users[1:] != users[:-1]) + 1
        cumulative_sizes = np.cumsum(sizes(rows))[starts - 1] if sizes else starts
        split_indices = [
            0,
            *starts[np.diff(cumulative_sizes // _BLOCK_LINES, prepend=0) > 0],
        ]
        yield from (rows[start:stop] for start, stop in pairwise(split_indices))
        pending = [rows[split_indices[-1] :]]
    yield from filter(len, pending)


def _files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _read_file_chunks(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read each file's `content` as consecutive chunks, since a batch of whole files grows with the task's input."""

    def split_chunks(content: Column) -> Column:
        starts = sequence(lit(0), length(content), lit(_CHUNK_BYTES))
        return transform(
            starts, lambda start: substring(content, start + 1, _CHUNK_BYTES)
        )

    # Passing the content as a lambda argument extracts it from the row once instead of once per chunk.
    return _files(spark, path).select(
        "path", explode(transform(array("content"), split_chunks)[0]).alias("content")
    )


class _ChunkReader(io.RawIOBase):
    """A file-like reader that lazily consumes an iterator of byte chunks."""

    def __init__(self, parts: Iterator[bytes]):
        self._parts = filter(None, parts)
        self._part = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if n_read := self._part.readinto(buffer):
            return n_read
        self._part = io.BytesIO(next(self._parts, b""))
        return self._part.readinto(buffer)


def _open_files(batches: Batches) -> Iterator[tuple[str, io.BufferedIOBase]]:
    """Yield the path and a decompressed stream for each file in the output of `_read_file_chunks`.

    Each stream must be consumed before advancing to the next.
    """
    parts = (
        (path, b"".join(content for _, content in chunks))
        for batch in batches
        for path, chunks in groupby(
            zip(*(column.to_numpy(False) for column in batch.columns)), itemgetter(0)
        )
    )
    for path, file_parts in groupby(parts, itemgetter(0)):
        raw = io.BufferedReader(_ChunkReader(part for _, part in file_parts))
        yield path, gzip.open(raw) if path.endswith(".gz") else raw


def _folder_bytes(spark: SparkSession, path: str) -> int:
    return (
        spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0] or 0
    )


def _write_blocks(
    blocks: DataFrame, path: str, verify: bool, single_file: bool = False
) -> Observation:
    """Write the blocks as text. With `verify`, observe their digest and do not mark the folder complete."""
    written = Observation()
    lines = (
        blocks.observe(written, F.sum("digest").alias("digest")) if verify else blocks
    ).select("line")
    write_lines(
        lines,
        path,
        single_file=single_file,
        file_rows=0 if single_file else _FILE_BLOCKS,
        mark=not verify,
    )
    return written


def _read_and_verify(
    spark: SparkSession, path: str, written: Observation, read_back: BatchStep
) -> DataFrame:
    """Parse the files with `read_back`, verify the digest against `written` and return the materialized result."""
    digest_sum = F.sum("digest").alias("digest")
    parsed = Observation()
    parsed_df = _read_file_chunks(spark, path).mapInArrow(
        read_back.apply, read_back.schema
    )
    materialized = materialize(parsed_df.observe(parsed, digest_sum), "read-back")
    verify_and_mark_complete(spark, path, written, parsed)
    return materialized


def _spell(batches: Batches) -> Batches:
    return map(_encode_block, rebatch_by_user(batches))


def _encode_block(entries: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {"digest": [_compute_digest(entries)], "line": _format_lines(entries)}
    )


def _format_lines(entries: pa.RecordBatch) -> pa.Array:
    """Format the entries as a single newline-delimited string."""
    user, item, score = (
        entries[field.name].cast(field.type).cast(pa.string())
        for field in _ARROW_SCHEMA
    )
    if not pc.all(pc.is_finite(entries["score"])).as_py():
        score = pc.replace_substring(
            pc.replace_substring(score, "inf", "Infinity"), "nan", "NaN"
        )
    decimal_suffix = pc.if_else(
        pc.ascii_is_decimal(pc.ascii_ltrim(score, "-")), ".0", ""
    )
    lines = pc.binary_join_element_wise(
        user, "\t", item, ",", score, decimal_suffix, ""
    )
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")


def _parse(batches: Batches) -> Batches:
    return (
        entries for _, text in _open_files(batches) for entries in _parse_file(text)
    )


def _parse_file(text: io.BufferedIOBase) -> Batches:
    """Parse a file block by block and assign ranks. This module wrote it, so the casts are sufficient validation."""
    read_options = csv.ReadOptions(column_names=_ARROW_SCHEMA.names, use_threads=False)
    convert_options = csv.ConvertOptions(column_types=_ARROW_SCHEMA, null_values=[])
    last_user, last_rank = 0, 0
    while block := text.read(_PARSED_BYTES) + text.readline():
        table = csv.read_csv(
            pa.BufferReader(block.replace(b"\t", b",")),
            read_options,
            None,
            convert_options,
        )
        (users, items, scores), indices = (
            column.to_numpy() for column in table.columns
        ), np.arange(len(table))
        list_start = np.maximum.accumulate(
            np.where(users != np.append(last_user, users[:-1]), indices, -last_rank)
        )
        ranks = indices - list_start + 1
        last_user, last_rank = users[-1], ranks[-1]
        yield pa.record_batch(
            {
                "user_id": users,
                "item_id": items,
                "score": scores.astype(float),
                "rnk": ranks,
            }
        )


def _parse_runs(batches: Batches) -> Batches:
    for entries in _parse(batches):
        cells = np.rec.fromarrays(
            [entries[name].to_numpy() for name in CELL_DTYPE.names], CELL_DTYPE
        )
        starts = _run_starts(entries)
        offsets = (np.append(starts, len(cells)) * CELL_DTYPE.itemsize).astype(np.int32)
        runs = pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, *map(pa.py_buffer, (offsets, cells.tobytes()))],
        )
        yield pa.record_batch(
            {"user_id": entries["user_id"].take(starts), "cells": runs}
        )


def _compute_run_stats(batches: Batches) -> Batches:
    for path, text in _open_files(batches):
        line_offset = 0
        for entries in _parse_file(text):
            starts = _run_starts(entries)
            yield pa.record_batch(
                {
                    "file_name": pa.repeat(path, len(starts)),
                    "lead_id": entries["user_id"].take(starts),
                    "place": line_offset + starts,
                    "n_lines": np.diff(starts, append=len(entries)),
                    "total": np.add.reduceat(
                        np.abs(entries["score"].to_numpy()), starts
                    ),
                }
            )
            line_offset += len(entries)


def _run_starts(entries: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each user's run in a parsed block. The block itself may begin mid-run."""
    return np.union1d(0, np.flatnonzero(entries["rnk"].to_numpy() == 1))


def _parse_to_digests(batches: Batches) -> Batches:
    return (
        pa.record_batch({"digest": [_compute_digest(entries)]})
        for entries in _parse(batches)
    )


def _parse_and_serialize(batches: Batches) -> Batches:
    """Yield each parsed block's digest and its entries serialized as Arrow IPC."""
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for entries in _parse(batches):
        with pa.ipc.new_stream(
            buffer := io.BytesIO(), entries.schema, options=options
        ) as stream:
            stream.write_batch(entries)
        yield pa.record_batch(
            {"digest": [_compute_digest(entries)], "entries": [buffer.getvalue()]}
        )


def _deserialize_batches(batches: Batches) -> Batches:
    for batch in batches:
        for payload in batch["entries"]:
            yield from pa.ipc.open_stream(
                payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
            )


def _compute_digest(entries: pa.RecordBatch) -> int:
    """Sum the signed 32-bit hashes of the entries, so the overall digest is independent of block boundaries."""
    scores = entries["score"].to_numpy().astype(np.float32)
    # Normalize NaNs, since the text format does not preserve their sign.
    scores[np.isnan(scores)] = np.nan
    hashes = np.zeros(len(entries), np.uint64)
    int_columns = (
        entries[name]
        for name in ("user_id", "rnk", "item_id")
        if name in entries.column_names
    )
    for column in (*int_columns, scores.view(np.uint32)):
        hashes = (hashes ^ np.asarray(column).astype(np.uint64)) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return int(((hashes * _HASH_MULTIPLIER).view(np.int64) >> 32).sum())
