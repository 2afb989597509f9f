"""Exact substring deduplication using suffix arrays.

A *window* is a substring of `min_bytes` bytes. A single task cannot sort every window in a corpus, so windows are
partitioned by *anchor* (a minimizer): the substring of about a third of the window's length with the smallest hash.
Equal windows have equal anchors. Consecutive windows usually share one and are shuffled together as a *segment*.

1. Filter out exact duplicates of earlier texts; all of their windows are repeats.
2. Shuffle only the anchors. A unique anchor rules out a repeat, so its bytes are never sorted.
3. Extract the remaining segments from their texts and deduplicate them, keeping the earliest occurrence.
4. Group segments by anchor, and split oversized groups by the bytes surrounding the anchor.
5. Build suffix arrays over a few thousand segments at a time. Suffixes that start with the same window are adjacent,
   and the earliest of them is the first occurrence. All other windows from step 3 are repeats.

Full texts are compared by SHA-256. Other hashes only affect partitioning, never whether a segment is a duplicate.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    length,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from corater.llm.bwt import END_MARK, build_suffix_array
from corater.llm.corpus import iter_text_slices, sanitized_text
from corater.llm.frames import let, checkpoint
from corater.llm.ragged import (
    binary_array,
    byte_view,
    list_array,
    lengths_to_offsets,
    find_sequence_indices,
    owners,
    slice_by_weight,
    concat_ranges,
    find_run_offsets,
    struct_array,
)
from corater.operators.partitioning import (
    lookup_join,
    get_parallelism,
    salted_join,
    spread,
)

# Composite sort and join key for texts.
_DOC_KEY = ["doc", "version"]
_RUN_SCHEMA = "doc bigint, version int, start int, n_windows int"

# Record layout for shuffling a run of windows by anchor. There is about one run per 35 bytes of text, so the records
# are packed into binary payloads rather than shuffled as individual rows.
_RUN_FIELDS = [
    ("doc", "<i8"),
    ("version", "<i4"),
    ("start", "<i4"),
    ("n_windows", "<i4"),
    ("anchor_at", "<i4"),
]
_ROUTED_RUN_DTYPE = np.dtype([*_RUN_FIELDS, ("is_shared", "?"), ("route", "<u8")])

# Prefix of the short ID that replaces an anchor in a suffix array. This byte never occurs in valid UTF-8.
_ANCHOR_ID_MARK = 0xFE
_ANCHOR_ID_BYTES = 3

_ANCHOR_SLICE_BYTES = 1 << 23
_HASH_BATCH_SIZE = 1 << 14
_POSITION_MASK = np.uint64((1 << 20) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT_BATCH_SIZE = 4096
_RUN_BATCH_SIZE = 1 << 18


def find_repeats(
    docs: DataFrame, *, min_bytes: int = 100, max_group: int = 4096
) -> DataFrame:
    """Find bytes covered by a `min_bytes` substring that also starts earlier in its text or in a lower `doc_id`.

    Returns `doc_id`, `n_bytes`, `spans` (maximal covered ranges, as `start` and `end` UTF-8 byte offsets) and `kept`,
    the remaining bytes. Occurrences may overlap but never cross text boundaries. A task processes at most `max_group`
    distinct segments per anchor group; this limit does not affect the result.

    Null texts are treated as empty, and texts shorter than `min_bytes` are kept in full. Null IDs sort last. Rows with
    the same ID and text count as one document and each receive its result; different texts with the same ID are ordered
    by hash. Long texts are searched in full. Other columns are ignored, and empty input produces empty output.
    """
    annotated_docs = _with_spans(docs, min_bytes, max_group)
    remaining_text = let(
        col("text").cast("binary"), lambda data: _remove_spans(data, col("spans"))
    )
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    return annotated_docs.select(
        "rest.doc_id", n_bytes, "spans", remaining_text.cast("binary").alias("kept")
    )


def remove_repeats(
    docs: DataFrame, *, min_bytes: int = 100, max_group: int = 4096
) -> DataFrame:
    """Remove the spans reported by `find_repeats` and drop documents that become empty as a result.

    Partially covered characters are removed entirely. Null texts become empty; all other columns are unchanged.
    """
    annotated_docs = _with_spans(docs, min_bytes, max_group)
    text = let(
        col("text").cast("binary"),
        lambda data: let(_align_to_char_boundaries(data), partial(_remove_spans, data)),
    )
    remaining_text = explode(
        F.filter(array(text), lambda value: (value != "") | (size("spans") == 0))
    )
    return annotated_docs.select(
        *(
            (remaining_text if name == "text" else col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def _with_spans(docs: DataFrame, min_bytes: int, max_group: int) -> DataFrame:
    """Return each row's `text` and duplicate `spans`, with its other columns in the `rest` struct."""
    if not 1 <= min_bytes <= _HASH_BATCH_SIZE:
        raise ValueError(f"min_bytes must be from 1 to {_HASH_BATCH_SIZE}.")
    rows = docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("doc"),
        F.hash(sanitized_text()).alias("version"),
        sanitized_text().alias("text"),
        struct("*").dropFields("text").alias("rest"),
    )
    keyed_docs = rows.drop("rest")
    digests = keyed_docs.selectExpr(
        *_DOC_KEY,
        "bigint(octet_length(text)) AS n_bytes",
        "unhex(sha2(text, 256)) AS digest",
    )
    digests = checkpoint(digests.where(col("n_bytes") >= min_bytes), "digests")
    exact_duplicates = checkpoint(_find_exact_duplicates(digests), "copies")

    anchor_bytes = 1 << (max(min_bytes // 3, 1).bit_length() - 1)
    n_buckets = max(
        (digests.agg(F.sum("n_bytes")).first()[0] or 0) // _ANCHOR_SLICE_BYTES,
        get_parallelism(docs),
    )
    original_docs = lookup_join(
        keyed_docs, exact_duplicates, _DOC_KEY, _DOC_KEY, "left_anti"
    )
    candidates = checkpoint(
        _find_shared_anchor_runs(original_docs, min_bytes, anchor_bytes, n_buckets),
        "suspects",
    )

    spans = checkpoint(
        _find_duplicate_spans(
            candidates, keyed_docs, min_bytes, anchor_bytes, max_group
        ),
        "spans",
    )
    annotated_docs = rows.join(
        spans.union(exact_duplicates).hint("shuffle_hash"), _DOC_KEY, "left"
    )
    return annotated_docs.withColumn("spans", coalesce("spans", array()))


def _find_duplicate_spans(
    candidates: DataFrame,
    keyed_docs: DataFrame,
    min_bytes: int,
    anchor_bytes: int,
    max_group: int,
) -> DataFrame:
    """Use suffix arrays to find the `spans` covered by candidate windows that are not first occurrences."""
    extract_segments = partial(_extract_segments, min_bytes=min_bytes)
    segments = keyed_docs.join(candidates.hint("shuffle_hash"), _DOC_KEY).mapInArrow(
        extract_segments, f"{_RUN_SCHEMA}, anchor_at int, segment binary"
    )
    grouped = reduce(
        DataFrame.unionByName,
        _iter_bounded_groups(segments, min_bytes, anchor_bytes, max_group),
    )
    find_first_occurrences = partial(
        _find_first_occurrences, min_bytes=min_bytes, anchor_bytes=anchor_bytes
    )
    first_occurrences = (
        spread(grouped, "group")
        .sortWithinPartitions("group")
        .mapInArrow(find_first_occurrences, _RUN_SCHEMA)
    )
    first_occurrences = first_occurrences.groupBy(*_DOC_KEY).agg(
        collect_list(struct("start", "n_windows")).alias("firsts")
    )
    schema = "doc bigint, version int, spans array<struct<start: bigint, end: bigint>>"
    return candidates.join(first_occurrences, _DOC_KEY, "left").mapInArrow(
        partial(_compute_covered_spans, min_bytes=min_bytes), schema
    )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return exact duplicates of earlier texts, each with a single span covering the entire text."""
    first_docs = digests.groupBy("digest").agg(F.min(struct(*_DOC_KEY)).alias("first"))
    duplicates = salted_join(digests, first_docs, ["digest"], _DOC_KEY).where(
        struct(*_DOC_KEY) != col("first")
    )
    return duplicates.selectExpr(
        *_DOC_KEY, "array(named_struct('start', 0L, 'end', n_bytes)) AS spans"
    ).distinct()


def _find_shared_anchor_runs(
    keyed_docs: DataFrame, min_bytes: int, anchor_bytes: int, n_buckets: int
) -> DataFrame:
    """Return each text's `runs` of windows whose anchor also occurs elsewhere."""

    def pack_runs_by_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _ANCHOR_SLICE_BYTES):
            runs = _build_routed_runs(batch, min_bytes, anchor_bytes)
            sort_keys = np.sort(
                (runs["route"] >> 8) % n_buckets << 32
                | np.arange(len(runs), dtype=np.uint64)
            )
            bucket = (sort_keys >> 32).astype(np.int32)
            order = sort_keys.astype(np.uint32)
            offsets = find_run_offsets(bucket)
            payloads = binary_array(
                runs.take(order).view(np.uint8), offsets * runs.itemsize
            )
            yield pa.record_batch({"bucket": bucket[offsets[:-1]], "parcel": payloads})

    def filter_shared_runs(payloads: pa.Table) -> pa.Table:
        runs = byte_view(payloads["parcel"].combine_chunks())[0].view(_ROUTED_RUN_DTYPE)
        shared_runs = runs[
            runs["is_shared"] | pd.Index(runs["route"]).duplicated(keep=False)
        ]
        return pa.table({name: shared_runs[name].copy() for name, _ in _RUN_FIELDS})

    # Shuffle keys depend on which texts share a batch, so a retried task must read its texts in the same order.
    packed_runs = keyed_docs.sortWithinPartitions(*_DOC_KEY).mapInArrow(
        pack_runs_by_bucket, "bucket int, parcel binary"
    )
    buckets = packed_runs.repartitionById(
        get_parallelism(keyed_docs), "bucket"
    ).groupBy("bucket")
    candidate_runs = buckets.applyInArrow(
        filter_shared_runs, f"{_RUN_SCHEMA}, anchor_at int"
    ).repartition(*_DOC_KEY)
    return candidate_runs.groupBy(*_DOC_KEY).agg(
        collect_set(struct("start", "n_windows", "anchor_at")).alias("runs")
    )


def _build_routed_runs(
    batch: pa.RecordBatch, min_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Build runs of windows that share an anchor, with a `route` shuffle key that co-locates runs by anchor.

    Runs with the same anchor within a batch are already known to be shared, so only one is keyed by the anchor hash.
    The rest are salted so that a passage appearing in every text does not create a hot key.
    """
    data, offsets = byte_view(batch["text"])
    if not (chunk_starts := range(0, len(data) - min_bytes + 1, _HASH_BATCH_SIZE)):
        return np.empty(0, _ROUTED_RUN_DTYPE)
    chunk_runs = [
        _find_anchor_runs(chunk_start, data, offsets, min_bytes, anchor_bytes)
        for chunk_start in chunk_starts
    ]
    start, n_windows, anchor_offset, anchor_hash = map(np.concatenate, zip(*chunk_runs))
    is_duplicate, is_shared = (
        pd.Index(anchor_hash).duplicated(keep) for keep in ("first", False)
    )
    shuffle_key = anchor_hash + is_duplicate * (
        np.arange(len(anchor_hash), dtype=np.uint64) * _HASH_MULTIPLIER
        + anchor_hash.sum()
    )
    text_idx = find_sequence_indices(offsets, start)
    doc_keys = [batch[name].to_numpy()[text_idx] for name in _DOC_KEY]
    return np.rec.fromarrays(
        [
            *doc_keys,
            start - offsets[text_idx],
            n_windows,
            anchor_offset,
            is_shared,
            shuffle_key,
        ],
        _ROUTED_RUN_DTYPE,
    )


def _find_anchor_runs(
    chunk_start: int,
    data: np.ndarray,
    offsets: np.ndarray,
    min_bytes: int,
    anchor_bytes: int,
) -> tuple:
    """Return the start, window count, anchor offset and anchor hash of each run that starts in a chunk of text."""
    # Look back one window to detect a run starting at the chunk boundary, and read ahead to complete the last run.
    scan_start = max(chunk_start - 1, 0)
    hashes = data[scan_start : chunk_start + _HASH_BATCH_SIZE + 2 * min_bytes].astype(
        np.uint64
    )
    for level in range(anchor_bytes.bit_length() - 1):
        mixed = hashes[: -(1 << level)] * _HASH_MULTIPLIER
        hashes = (mixed ^ mixed >> 29) + hashes[1 << level :]
    hashes *= _HASH_MULTIPLIER
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    while step := min(n_covered, min_bytes - anchor_bytes + 1 - n_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step

    first_text_idx, last_text_idx = find_sequence_indices(
        offsets, [scan_start, scan_start + len(minimizers) - 1]
    )
    text_ends = offsets[first_text_idx + 1 : last_text_idx + 2] - scan_start
    boundaries = np.union1d(
        find_run_offsets(minimizers),
        np.clip([text_ends, text_ends - min_bytes + 1], 0, len(minimizers)),
    )
    # Texts shorter than a window only add boundaries among windows that span multiple texts, which are dropped here.
    start = boundaries[:-1]
    n_windows = np.diff(boundaries)
    fits_in_text = (
        start + min_bytes <= text_ends[np.searchsorted(text_ends, start, side="right")]
    )
    keep_mask = (
        fits_in_text
        & (start + scan_start >= chunk_start)
        & (start + scan_start < chunk_start + _HASH_BATCH_SIZE)
    )
    start = start[keep_mask]
    n_windows = n_windows[keep_mask]
    anchor_start = (minimizers[start] & _POSITION_MASK).astype(np.int64)
    return start + scan_start, n_windows, anchor_start - start, hashes[anchor_start]


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's runs along with the bytes covered by their windows."""
    for batch in iter_text_slices(batches):
        (data, offsets), runs = byte_view(batch["text"]), batch["runs"].flatten()
        text_idx, data = (
            owners(batch["runs"].value_lengths().to_numpy()),
            data.tobytes(),
        )
        start = offsets[text_idx] + runs.field("start").to_numpy()
        end = start + runs.field("n_windows").to_numpy() + min_bytes - 1
        columns = {name: batch[name].take(text_idx) for name in _DOC_KEY} | {
            name: runs.field(name) for name in runs.type.names
        }
        for batch_idx, byte_slices in enumerate(
            batched(map(slice, start, end), _SEGMENT_BATCH_SIZE)
        ):
            metadata = pa.record_batch(columns).slice(
                batch_idx * _SEGMENT_BATCH_SIZE, len(byte_slices)
            )
            yield metadata.append_column(
                "segment",
                pa.array([data[byte_slice] for byte_slice in byte_slices], pa.binary()),
            )


def _iter_bounded_groups(
    segments: DataFrame, min_bytes: int, anchor_bytes: int, max_group: int
) -> Iterator[DataFrame]:
    """Yield distinct segments in groups of at most `max_group`, keeping equal windows in the same `group`.

    A group's windows can start at `width` offsets relative to the anchor. If many texts contain its common bytes, the
    group is oversized and is split using a smaller width. At width 1, all of its windows are equal and only one is kept.
    """
    max_width = min_bytes - anchor_bytes + 1
    for width in (max_width, math.isqrt(max_width), 1):
        segments = checkpoint(
            _deduplicate_segments(segments, min_bytes, width), "segments"
        )
        oversized_groups = (
            segments.groupBy("group")
            .count()
            .where(col("count") > max_group)
            .select("group")
        )
        if (
            width == 1
            or (oversized_groups := checkpoint(oversized_groups, "crowded")).isEmpty()
        ):
            yield segments
            return
        yield lookup_join(
            segments, oversized_groups, ["group"], ["segment"], "left_anti"
        )
        segments = lookup_join(
            segments, oversized_groups, ["group"], ["segment"], "left_semi"
        )


def _deduplicate_segments(segments: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Split segments into bands of `width` windows, counting back from the anchor, and keep the earliest duplicate.

    `group` is a hash of the band index and the bytes common to every window in that band.
    """
    bands = segments.selectExpr(
        "*",
        f"explode(sequence(int((anchor_at - n_windows + 1) div {width}), int(anchor_at div {width}))) AS band",
    )
    common_start = col("anchor_at") - col("band") * width
    band_start = greatest(common_start - width + 1, lit(0))
    n_windows = least(common_start + 1, col("n_windows")) - band_start
    band_segments = bands.select(
        xxhash64(
            "band", substring("segment", common_start + 1, min_bytes - width + 1)
        ).alias("group"),
        substring("segment", band_start + 1, n_windows + min_bytes - 1).alias(
            "segment"
        ),
        (col("anchor_at") - band_start).alias("anchor_at"),
        n_windows.alias("n_windows"),
        struct(*_DOC_KEY, (col("start") + band_start).alias("start")).alias("place"),
    )
    dedup_keys = ["group", "segment", "anchor_at", "n_windows"]
    return (
        band_segments.groupBy(*dedup_keys)
        .agg(F.min("place").alias("place"))
        .select(*dedup_keys, "place.*")
    )


def _find_first_occurrences(
    rows: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows with no earlier occurrence. Input segments must be sorted by group."""
    for batch in _align_batches_to_groups(rows):
        group_sizes = np.diff(find_run_offsets(batch["group"].to_numpy()))
        # Windows in the same segment contain the anchor at different offsets, so they are all distinct.
        is_singleton = np.repeat(group_sizes == 1, group_sizes)
        yield batch.select([*_DOC_KEY, "start", "n_windows"]).filter(is_singleton)
        remaining_segments = batch.filter(~is_singleton)
        offsets = lengths_to_offsets(group_sizes[group_sizes > 1])
        for group_slice in slice_by_weight(np.diff(offsets), _SEGMENT_BATCH_SIZE):
            yield _find_earliest_windows(
                remaining_segments[
                    offsets[group_slice.start] : offsets[group_slice.stop]
                ],
                min_bytes,
                anchor_bytes,
            )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = find_run_offsets(batch["group"].to_numpy())[-2]
        yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def _find_earliest_windows(
    segments: pa.RecordBatch, min_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    encoded = _encode_anchors(segments, anchor_bytes)
    window_bytes = min_bytes - anchor_bytes + _ANCHOR_ID_BYTES
    marker_offsets = np.append(np.flatnonzero(encoded == END_MARK), len(encoded))
    suffix_starts, lcp = build_suffix_array(encoded)
    segment_idx = owners(np.diff(marker_offsets))[suffix_starts - 1]
    is_window = suffix_starts + window_bytes <= marker_offsets[segment_idx + 1]
    window_starts, segment_idx, match_offsets = (
        suffix_starts[is_window],
        segment_idx[is_window],
        find_run_offsets(np.cumsum(lcp < window_bytes)[is_window]),
    )

    doc_keys = np.column_stack([segments[name].to_numpy() for name in _DOC_KEY])
    text_rank = np.unique(doc_keys, axis=0, return_inverse=True)[1]
    offset_shift = segments["start"].to_numpy() - marker_offsets[:-1] - 1
    sort_keys = text_rank[segment_idx] << 32 | window_starts + offset_shift[segment_idx]
    earliest_starts = np.sort(
        window_starts[
            sort_keys
            == np.repeat(
                np.minimum.reduceat(sort_keys, match_offsets[:-1]),
                np.diff(match_offsets),
            )
        ]
    )

    run_offsets = find_run_offsets(earliest_starts - np.arange(len(earliest_starts)))
    run_starts = earliest_starts[run_offsets[:-1]]
    segment_idx = find_sequence_indices(marker_offsets, run_starts)
    run_columns = {
        "start": (run_starts + offset_shift[segment_idx]).astype(np.int32),
        "n_windows": np.diff(run_offsets).astype(np.int32),
    }
    return pa.record_batch(
        {name: segments[name].take(segment_idx) for name in _DOC_KEY} | run_columns
    )


def _encode_anchors(segments: pa.RecordBatch, anchor_bytes: int) -> np.ndarray:
    """Concatenate segments, prefixing each with an end marker and replacing each distinct anchor with a short ID.

    Every window contains its entire anchor, so window equality is preserved. Sort cost is quadratic in string length.
    """
    data, offsets = byte_view(segments["segment"])
    delimited = np.insert(data, offsets[:-1], END_MARK)
    segment_idx = np.arange(len(segments))
    anchor_starts = offsets[:-1] + segment_idx + 1 + segments["anchor_at"].to_numpy()
    anchor_byte_idx = concat_ranges(
        anchor_starts, np.full_like(anchor_starts, anchor_bytes)
    )
    anchor_ids = np.unique(
        delimited[anchor_byte_idx].view(f"V{anchor_bytes}"), return_inverse=True
    )[1]
    encoded_ids = np.column_stack(
        [
            np.full_like(anchor_ids, _ANCHOR_ID_MARK),
            *np.unravel_index(anchor_ids, (_ANCHOR_ID_MARK, _ANCHOR_ID_MARK)),
        ]
    )
    return np.insert(
        np.delete(delimited, anchor_byte_idx),
        np.repeat(anchor_starts - segment_idx * anchor_bytes, _ANCHOR_ID_BYTES),
        encoded_ids.ravel(),
    )


def _compute_covered_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte spans covered by windows in a text's `runs` but not in its `firsts`, skipping texts with none."""
    for input_batch in batches:
        for row_slice in slice_by_weight(
            input_batch["runs"].value_lengths().to_numpy(), _RUN_BATCH_SIZE
        ):
            batch = input_batch[row_slice]
            # `firsts` are contained in `runs`, so the boundaries of their difference occur an odd number of times.
            boundaries, counts = np.unique(
                np.append(
                    _pack_run_boundaries(batch["runs"]),
                    _pack_run_boundaries(batch["firsts"]),
                ),
                return_counts=True,
            )
            start, end = boundaries[counts % 2 == 1].reshape(-1, 2).T
            end = end + min_bytes - 1
            merge_offsets = find_run_offsets(np.cumsum(start > np.roll(end, 1)))
            (text_idx, start), end = np.divmod(start[merge_offsets[:-1]], 1 << 32), end[
                merge_offsets[1:] - 1
            ] % (1 << 32)
            offsets = find_run_offsets(text_idx)
            spans = list_array(struct_array(start=start, end=end), offsets)
            yield batch.select(_DOC_KEY).take(text_idx[offsets[:-1]]).append_column(
                "spans", spans
            )


def _pack_run_boundaries(run_lists: pa.Array) -> np.ndarray:
    """Return the start and end offsets of all runs, with the row index packed into the upper 32 bits."""
    runs = run_lists.flatten()
    start = (
        owners(run_lists.value_lengths().fill_null(0).to_numpy()) << 32
        | runs.field("start").to_numpy()
    )
    return np.append(start, start + runs.field("n_windows").to_numpy())


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside all spans as a string, which may not be valid UTF-8."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")


def _align_to_char_boundaries(data: Column) -> Column:
    """Expand `spans` to the nearest UTF-8 character boundaries."""

    def is_boundary(offset: Column) -> Column:
        return ~substring(data, offset + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

    def find_boundary(span: Column, field: str, max_shift: int) -> Column:
        return F.filter(sequence(span[field], span[field] + max_shift), is_boundary)[
            0
        ].alias(field)

    return transform(
        "spans",
        lambda span: struct(
            find_boundary(span, "start", -3), find_boundary(span, "end", 3)
        ),
    )
