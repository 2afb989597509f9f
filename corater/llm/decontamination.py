"""Benchmark contamination detection by fuzzy matching, using a q-gram filter and banded alignment.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a passage of `m` characters and a text within `k` edits of it share
at least `m - q + 1 - k * q` q-grams, and those lie on `k + 1` adjacent diagonals of the edit matrix. Counting shared
q-grams in overlapping bands of diagonals (Rasmussen, Stoye and Myers, 2006) therefore filters out nearly all of a text
with no false negatives. The remaining candidate bands are verified by alignment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from corater.functions.arithmetic import hash_bucket
from corater.llm.corpus import (
    ROW_BYTES,
    SPACE,
    document_key,
    fold,
    iter_text_slices,
    sanitized_text,
)
from corater.llm.frames import checkpoint
from corater.llm.ragged import (
    lengths_to_offsets,
    find_sequence_indices,
    owners,
    slice_by_weight,
    concat_ranges,
    find_run_offsets,
)
from corater.operators.partitioning import lookup_join

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 1 << 20
_BAND_BATCH_SIZE = 4096
_BROADCAST_BYTES = 1 << 26

# With multiple benchmark blocks, each block is re-indexed once per corpus chunk of this many characters.
_CHARS_PER_CHUNK = 1 << 24

_LEAK_COLUMN_TYPES = {
    **dict.fromkeys(["item_id", "n_passages"], "bigint"),
    "coverage": "double",
    **dict.fromkeys(["edits", "start", "end", "item_chars"], "bigint"),
}


@dataclass(frozen=True)
class MatchRule:
    """Leak matching criteria. Lengths are in characters after normalizing case, punctuation and whitespace."""

    # Longer items are matched with a sliding window of this length, which also detects partial leaks.
    passage_chars: int = 80
    # Increase this to ignore short items such as "yes", which occur in many uncontaminated texts.
    min_chars: int = 1
    # One edit is allowed per this many passage characters.
    chars_per_edit: int = 10
    # Maximum q-gram length. Affects performance but not results.
    q: int = 8

    def __post_init__(self):
        if self.q < 1 or self.chars_per_edit < 2:
            raise ValueError(
                "Some matches would share no q-gram with their passage; raise q or allow fewer edits."
            )
        if min(self.min_chars, self.passage_chars) < 1:
            raise ValueError("A passage needs at least one character.")

    def max_edits(self, length: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return length // self.chars_per_edit

    def gram_chars(self, length: np.ndarray) -> np.ndarray:
        """Return the largest q-gram length, up to `q`, at which the allowed edits leave at least one q-gram intact."""
        return np.minimum(self.q, length // (self.max_edits(length) + 1))

    def min_shared(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a passage shares with any match within the allowed edit distance."""
        return length + 1 - (self.max_edits(length) + 1) * self.gram_chars(length)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return one row per document and benchmark item where any item window matches within the allowed edit distance.

    Each item is split into passages with 50% overlap, and each window is assigned to its nearest passage.
    `n_passages` and `coverage` are the number and fraction of the item's passages matched, and `edits` is the lowest
    edit distance. `start` and `end` span the best match of every matched passage, as character offsets in the original
    text; `start` is accurate to within the edit distance. Ties go to the nearest window, then to the first match.
    Items of any length are searched by default; callers can filter trivial ones on `item_chars`, the normalized length.

    The corpus is scanned once without a shuffle. The benchmark is sized and broadcast, and tasks index it one block of
    about `block_bytes` at a time. A benchmark over 64 MiB takes one corpus scan per 64 MiB part.

    On either side, a text that is null or has no letters or digits never matches, and long texts are not truncated.
    Benchmark items are deduplicated, but documents are not. Null ids are treated as ordinary ids, and other columns
    are ignored. If either table is empty, so is the result.
    """
    return _detect_leaks(docs, benchmark, rule, block_bytes).select(
        "key.doc_id", *_LEAK_COLUMN_TYPES
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` detects a leak, preserving all columns."""
    contaminated_keys = checkpoint(
        _detect_leaks(docs, benchmark, rule, block_bytes).select("key").distinct(),
        "leaky",
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return lookup_join(
        keyed_docs, contaminated_keys, ["key"], ["key"], "left_anti"
    ).select("row.*")


def _detect_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, block_bytes: int
) -> DataFrame:
    keyed_docs = docs.select(
        document_key().alias("key"), sanitized_text().alias("text")
    )
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitized_text().alias("text")
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1)
        / block_bytes
    )
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [keyed_docs.dtypes[0], *_LEAK_COLUMN_TYPES.items()]
    )

    def find_block_leaks(block_ids: tuple[int, ...]) -> DataFrame:
        bucketed_items = items.withColumn(
            "block", hash_bucket(n_blocks, "item_id", "text")
        )
        block_items = (
            bucketed_items.filter(col("block").between(block_ids[0], block_ids[-1]))
            .distinct()
            .toArrow()
        )
        blocks = docs.sparkSession.sparkContext.broadcast(
            [block_items.filter(pc.field("block") == n) for n in block_ids]
        )
        try:
            return checkpoint(
                keyed_docs.mapInArrow(
                    lambda batches: _scan(batches, blocks.value, rule), schema
                ),
                "leaks",
            )
        finally:
            blocks.unpersist()

    return reduce(
        DataFrame.union,
        map(
            find_block_leaks,
            batched(range(n_blocks), max(_BROADCAST_BYTES // block_bytes, 1)),
        ),
    )


def _build_passage_indexes(items: pa.Table, rule: MatchRule) -> list["_PassageIndex"]:
    """Build one passage index for each q-gram length required by a block of items."""
    symbols, offsets, _ = fold(items["text"].combine_chunks())
    symbols = np.append(symbols, np.zeros(rule.passage_chars, symbols.dtype))
    begin = offsets[:-1] + (symbols[offsets[:-1]] == SPACE)
    end = offsets[1:] - (symbols[offsets[1:] - 1] == SPACE)
    gram_chars = rule.gram_chars(np.clip(end - begin, 0, rule.passage_chars)) * (
        end - begin >= rule.min_chars
    )
    groups = ((q, gram_chars == q) for q in np.unique(gram_chars).tolist() if q)
    ids = items["item_id"].combine_chunks()
    return [
        _PassageIndex(
            ids.filter(mask), symbols, begin[mask], end[mask], replace(rule, q=q)
        )
        for q, mask in groups
    ]


def _step_bits(rule: MatchRule) -> int:
    """Return log2 of the band step. Bands are two steps wide, so any `k + 1` adjacent diagonals fit in one band."""
    return max(rule.max_edits(rule.passage_chars) - 1, 0).bit_length()


def _margin(rule: MatchRule) -> int:
    """Return a padding length that no band of any passage's windows can span."""
    return rule.passage_chars + (rule.passage_chars + 1) // 2 + (4 << _step_bits(rule))


class _PassageIndex:
    """An inverted index from q-grams to their positions in the span of each benchmark passage's windows."""

    def __init__(
        self,
        item_ids: pa.Array,
        symbols: np.ndarray,
        begin: np.ndarray,
        end: np.ndarray,
        rule: MatchRule,
    ):
        self.rule = rule
        self.item_ids = item_ids
        self.item_chars = end - begin
        max_offset = np.maximum(end - begin - rule.passage_chars, 0)
        stride = (rule.passage_chars + 1) // 2
        self.n_passages = 1 + (max_offset + stride - 1) // stride
        self.item = owners(self.n_passages)
        self.lengths = (end - begin - max_offset)[self.item]
        passage_idx = concat_ranges(np.zeros_like(begin), self.n_passages)
        prev_offset, offset, next_offset = (
            np.clip((passage_idx + n) * stride, 0, max_offset[self.item])
            for n in (-1, 0, 1)
        )
        # A passage's first window starts `_lead` characters before it, and its last starts `_slack` after the first.
        self._lead = (offset - prev_offset) // 2
        self._slack = self._lead + np.maximum(next_offset - offset - 1, 0) // 2
        self._symbols, self._starts = symbols, begin[self.item] + offset - self._lead

        # Hash collisions add false positives, making the filter slightly less selective, but no false negatives.
        n_grams = self.lengths + self._slack - rule.q + 1
        self._slot_bits = int(n_grams.sum()).bit_length() + 2
        slots = self._slots(symbols)[concat_ranges(self._starts, n_grams)]
        self._slot_sizes = np.bincount(slots, minlength=1 << self._slot_bits).astype(
            np.int32
        )
        self._slot_starts = lengths_to_offsets(self._slot_sizes).astype(np.int32)
        # Adding a hit's text position to its entry gives the passage (high 32 bits) and diagonal (low 32 bits).
        self._entries = (
            (owners(n_grams) << 32) - concat_ranges(np.zeros_like(n_grams), n_grams)
        )[np.argsort(slots)]
        self._step_bits, self._min_shared = _step_bits(rule), rule.min_shared(
            self.lengths
        )

    def matches(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (passage, edit distance, shift from passage, end) for matching windows. Texts must be zero-padded."""
        slots = self._slots(text)
        places = np.flatnonzero(
            (self._slot_sizes.take(slots) > 0) & (text[: len(slots)] > 0)
        )
        slots = slots[places]
        for hit_slice in slice_by_weight(self._slot_sizes[slots], _HITS_AT_ONCE):
            hit_slice = slice(
                hit_slice.start,
                np.searchsorted(
                    places, places[hit_slice.stop - 1] + _margin(self.rule)
                ),
            )
            passage, diagonal = self._holding_cores(
                text, *self._promising_bands(places[hit_slice], slots[hit_slice])
            )
            for bands in slice_by_weight(self._slack[passage] + 1, _BAND_BATCH_SIZE):
                yield self._best_windows(text, passage[bands], diagonal[bands])

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(symbols) - self.rule.q + 1, np.uint32)
        for shift in range(self.rule.q):
            hashes += symbols[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> (32 - self._slot_bits)

    def _promising_bands(
        self, places: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and first diagonal of each candidate band that meets the shared q-gram threshold."""
        sizes = self._slot_sizes[slots]
        hits = self._entries[
            concat_ranges(self._slot_starts[slots], sizes)
        ] + np.repeat(places, sizes)
        steps, hit_counts = np.unique(hits >> self._step_bits, return_counts=True)
        hit_counts[:-1] += hit_counts[1:] * (np.diff(steps) == 1)
        passage, diagonal = np.divmod(steps << self._step_bits, 1 << 32)
        is_candidate = hit_counts >= self._min_shared[passage]
        return passage[is_candidate], diagonal[is_candidate]

    def _holding_cores(
        self, text: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> tuple:
        """Keep bands that match the substring common to all their passage's windows. No other band can match."""
        has_core_match = np.zeros(len(passage), bool)
        for batch_start in range(0, len(passage), _BAND_BATCH_SIZE):
            bands = slice(batch_start, batch_start + _BAND_BATCH_SIZE)
            starts, lengths, slack = (
                values[passage[bands]]
                for values in (self._starts, self.lengths, self._slack)
            )
            edits, _ = self._align(
                text, starts + slack, lengths - slack, diagonal[bands] + slack
            )
            has_core_match[bands] = edits <= self.rule.max_edits(lengths)
        return passage[has_core_match], diagonal[has_core_match]

    def _best_windows(
        self, text: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> tuple:
        """Align every window of each band's passage and keep the best if it is within the allowed edit distance."""
        n_windows = self._slack[passage] + 1
        band = owners(n_windows)
        offset = concat_ranges(np.zeros_like(passage), n_windows)
        passage = passage[band]
        edits, end = self._align(
            text,
            self._starts[passage] + offset,
            self.lengths[passage],
            diagonal[band] + offset,
        )
        shift = np.abs(offset - self._lead[passage])
        best = np.lexsort([end, shift, edits, band])[lengths_to_offsets(n_windows)[:-1]]
        matched = best[edits[best] <= self.rule.max_edits(self.lengths[passage[best]])]
        return passage[matched], edits[matched], shift[matched], end[matched]

    def _align(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        diagonal: np.ndarray,
    ) -> tuple:
        """Return the edit distance and end offset of the best match for each item substring.

        The edit matrix is computed one row at a time, vectorized across substrings.
        """
        # An alignment can deviate from the diagonals of its shared q-grams by up to its edit distance.
        step = 1 << self._step_bits
        diagonal = diagonal - step
        width = 4 * step
        height = lengths.max()
        window = text.take(diagonal + np.arange(height + width)[:, None], mode="clip")
        costs, final_costs = np.zeros((2, width, len(starts)), np.int16)
        for row, pattern_symbols in enumerate(
            self._symbols[starts + np.arange(height)[:, None]]
        ):
            deletion_costs = costs[1:] + 1
            costs += window[row : row + width] != pattern_symbols
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for n_insertions in (1 << bit for bit in range(self._step_bits + 1)):
                np.minimum(
                    costs[n_insertions:],
                    costs[:-n_insertions] + n_insertions,
                    out=costs[n_insertions:],
                )
            final_costs[:, lengths == row + 1] = costs[:, lengths == row + 1]
        return (
            final_costs.min(axis=0).astype(np.int64),
            diagonal + final_costs.argmin(axis=0) + lengths,
        )


class _TextBatch(NamedTuple):
    """A batch of normalized documents, concatenated with zero padding. `begins` holds their start offsets."""

    keys: pa.Array
    symbols: np.ndarray
    begins: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray


def _scan(
    batches: Iterator[pa.RecordBatch], blocks: list[pa.Table], rule: MatchRule
) -> Iterator[pa.RecordBatch]:
    """Normalize each text once and match it against every block, caching only one block's indexes at a time."""
    get_indexes = lru_cache(maxsize=1)(
        lambda block_idx: _build_passage_indexes(blocks[block_idx], rule)
    )
    for chunk in _iter_text_chunks(
        batches, _margin(rule), _CHARS_PER_CHUNK if len(blocks) > 1 else 0
    ):
        for block_idx in range(len(blocks)):
            for index in get_indexes(block_idx):
                for texts in chunk:
                    if match_batches := [
                        matches
                        for matches in index.matches(texts.symbols)
                        if len(matches[0])
                    ]:
                        yield _summarize_matches(
                            texts, index, *map(np.concatenate, zip(*match_batches))
                        )


def _iter_text_chunks(
    batches: Iterator[pa.RecordBatch], padding: int, n_chars: int
) -> Iterator[list[_TextBatch]]:
    chunk = []
    for batch in iter_text_slices(batches):
        normalized, offsets, source_positions = fold(batch["text"])
        padded_starts = offsets + padding * np.arange(1, len(offsets) + 1)
        symbols = np.zeros(padded_starts[-1], normalized.dtype)
        symbols[concat_ranges(padded_starts[:-1], np.diff(offsets))] = normalized
        chunk.append(
            _TextBatch(
                batch["key"],
                symbols,
                padded_starts,
                offsets,
                source_positions.astype(np.int32),
            )
        )
        if sum(len(texts.symbols) for texts in chunk) > n_chars:
            yield chunk
            chunk.clear()
    if chunk:
        yield chunk


def _summarize_matches(
    texts: _TextBatch, index: _PassageIndex, *matches: np.ndarray
) -> pa.RecordBatch:
    """Aggregate the best match of each passage into one row per document and item."""
    (keys, _, padded_starts, offsets, source_positions), (
        passage,
        edits,
        shift,
        end,
    ) = (texts, matches)
    doc = find_sequence_indices(padded_starts, end)
    order = np.lexsort([end, shift, edits, passage, doc])
    best = order[find_run_offsets(doc[order], passage[order])[:-1]]
    doc = doc[best]
    passage = passage[best]
    edits = edits[best]
    end = end[best]
    last_pos = np.minimum(end - padded_starts[doc] + offsets[doc], offsets[doc + 1]) - 1
    first_pos = np.maximum(last_pos + 1 - index.lengths[passage], offsets[doc])
    group_offsets = find_run_offsets(doc, index.item[passage])
    group_starts = group_offsets[:-1]
    n_matched = np.diff(group_offsets)
    item = index.item[passage[group_starts]]
    doc_start = source_positions[offsets[doc[group_starts]]].astype(np.int64)
    return pa.record_batch(
        {
            "key": keys.take(doc[group_starts]),
            "item_id": index.item_ids.take(item),
            "n_passages": n_matched,
            "coverage": n_matched / index.n_passages[item],
            "edits": np.minimum.reduceat(edits, group_starts),
            "start": source_positions[np.minimum.reduceat(first_pos, group_starts)]
            - doc_start,
            "end": source_positions[np.maximum.reduceat(last_pos, group_starts)]
            + 1
            - doc_start,
            "item_chars": index.item_chars[item],
        }
    )
