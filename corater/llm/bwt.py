"""Suffix array construction for a collection of strings, one column of symbols at a time.

Implements the algorithm of Bauer, Cox and Rosone (2011), with longest common prefix (LCP) values as in Cox, Garofalo,
Rosone and Sciortino (2016). Each pass extends every string's current suffix by one symbol and inserts it into the
collection's Burrows-Wheeler transform (BWT). During a pass, memory holds the strings, one entry per string and one
block of rows. The rows are spilled to files, which each pass reads and writes once, sequentially.
"""

import os
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import BinaryIO, NamedTuple

import numpy as np

# Sentinel that precedes each string. It never occurs in UTF-8 and matches no symbol, including itself.
END_MARK = 0xFF

_BLOCK_ROWS = 1 << 17
_BYTES = np.arange(256, dtype=np.uint8)


class SuffixBlock(NamedTuple):
    """A block of consecutive suffixes in sorted order."""

    # BWT entry: the symbol preceding the suffix.
    symbol: np.ndarray
    # LCP length with the suffix in the previous row.
    common: np.ndarray


def build_suffix_array(
    data: np.ndarray, block_rows: int = _BLOCK_ROWS
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes, including empty ones, of the strings in `data`, each preceded by an `END_MARK`.

    Returns the start offset of each suffix and its LCP length with the previous suffix. Ties between equal suffixes
    are broken by string length, longest first, then by input order.
    """
    sentinel_positions = np.flatnonzero(data == END_MARK)
    ends = np.append(sentinel_positions[1:], len(data))
    longest_first = np.argsort(sentinel_positions - ends, kind="stable")
    ends, sizes = ends[longest_first], (ends - sentinel_positions)[longest_first]
    bwt = _compute_bwt(data, ends, sizes, block_rows)
    return _recover_suffix_starts(bwt.symbol, ends), bwt.common


def _compute_bwt(
    data: np.ndarray, ends: np.ndarray, sizes: np.ndarray, block_rows: int
) -> SuffixBlock:
    """Compute the BWT and LCP arrays. Shorter strings start in later passes, so no pass carries finished strings."""
    dtypes = (data.dtype, np.min_scalar_type(int(sizes[0])))
    (rank, start), (prev_lcp, next_lcp), n_active = (
        np.empty((2, 0), np.int64),
        np.empty((2, 0), dtypes[1]),
        0,
    )
    with ExitStack() as stack:
        src, dst = (
            [stack.enter_context(_open_spill_file()) for _ in dtypes] for _ in range(2)
        )
        for remaining in range(sizes[0], 0, -1):
            # Empty suffixes sort first and have an LCP of zero with their neighbours.
            new_ids = np.arange(
                n_active, n_active := np.count_nonzero(sizes >= remaining)
            )
            row, start = np.append(new_ids, n_active + rank), np.append(
                ends[new_ids], start
            )
            prev_lcp, next_lcp = (
                np.append(np.zeros_like(new_ids, dtypes[1]), lcp)
                for lcp in (prev_lcp, next_lcp)
            )
            inserted = SuffixBlock(data[start - 1], prev_lcp)
            blocks = _write_through_blocks(
                _merged(_read_blocks(src, dtypes, block_rows), inserted, row, next_lcp),
                dst,
            )
            rank, prev_lcp, next_lcp = _extend_suffixes(
                blocks, row, inserted.symbol, dtypes[1]
            )
            order = np.argsort(inserted.symbol, kind="stable")
            rank, prev_lcp, next_lcp, start, src, dst = (
                rank[order],
                prev_lcp[order],
                next_lcp[order],
                start[order] - 1,
                dst,
                src,
            )
        return next(_read_blocks(src, dtypes, len(data)))


def _recover_suffix_starts(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Recover suffix start offsets by following the last-to-first (LF) mapping backwards from each string's end."""
    lf_mapping, starts = np.empty((2, len(symbols)), np.int64)
    lf_mapping[np.argsort(symbols, kind="stable")] = len(ends) + np.arange(len(symbols))
    row, start = np.arange(len(ends)), ends
    while len(row):
        starts[row] = start
        is_active = symbols[row] != END_MARK
        row = lf_mapping[row[is_active]]
        start = start[is_active] - 1
    return starts


def _merged(
    blocks: Iterable[SuffixBlock],
    inserted: SuffixBlock,
    row: np.ndarray,
    next_lcp: np.ndarray,
) -> Iterator[SuffixBlock]:
    """Merge `inserted` into `blocks` at the indices in `row`, setting each following row's LCP from `next_lcp`."""
    n_old_before = row - np.arange(len(row))
    block_offset = n_inserted = 0
    for block in blocks:
        end = np.searchsorted(n_old_before, block_offset + len(block.symbol))
        positions = row[n_inserted:end] - block_offset - n_inserted
        is_old = np.ones(len(block.symbol) + len(positions), dtype=bool)
        is_old[positions] = False
        merged = SuffixBlock(*(np.empty(len(is_old), column.dtype) for column in block))
        for target, old, new in zip(merged, block, inserted):
            target[is_old] = old
            target[positions] = new[n_inserted:end]
        merged.common[positions + 1] = next_lcp[n_inserted:end]
        yield merged
        block_offset, n_inserted = block_offset + len(block.symbol), end
    if n_inserted < len(row):
        yield SuffixBlock(*(column[n_inserted:] for column in inserted))


def _extend_suffixes(
    blocks: Iterable[SuffixBlock],
    row: np.ndarray,
    symbol: np.ndarray,
    lcp_dtype: np.dtype,
) -> tuple:
    """Prepend `symbol` to the suffixes in `row` and return their new ranks and LCPs with both neighbours.

    The new neighbours extend the nearest previous and next rows with the same symbol, so each LCP is one more than
    the minimum LCP over the range to that row. To handle block boundaries, each block is prefixed with the last
    earlier row of each symbol, which holds the minimum LCP of the rows it summarizes.
    """
    rank, (prev_lcp, next_lcp) = np.zeros(len(row), np.int64), np.zeros(
        (2, len(row)), lcp_dtype
    )
    symbols = np.empty(0, np.uint8)
    lcp = np.empty(0, lcp_dtype)
    (query_rows, query_ids), symbol_counts, block_offset = (
        np.empty((2, 0), np.int64),
        np.zeros(256, np.int64),
        0,
    )
    for block in blocks:
        new_ids = np.arange(
            *np.searchsorted(row, [block_offset, block_offset + len(block.symbol)])
        )
        query_rows = np.append(query_rows, row[new_ids] - block_offset + len(symbols))
        query_ids = np.append(query_ids, new_ids)
        symbols = np.append(symbols, block.symbol)
        lcp = np.concatenate([lcp, block.common, np.zeros(1, lcp_dtype)])
        order = np.argsort(symbols, kind="stable")
        bucket_offsets = np.append(
            np.searchsorted(symbols, _BYTES, sorter=order), len(order)
        )

        is_query = np.zeros(len(symbols), dtype=bool)
        sorted_pos = np.empty_like(query_rows)
        bucket = symbols[query_rows]
        is_query[query_rows] = True
        sorted_pos[np.argsort(bucket, kind="stable")] = np.flatnonzero(
            is_query.take(order)
        )
        rank[query_ids] = symbol_counts[bucket] + sorted_pos - bucket_offsets[bucket]
        has_neighbour = sorted_pos > bucket_offsets[bucket]
        prev_lcp[query_ids[has_neighbour]] = 1 + _range_min_lcp(
            lcp, order[sorted_pos[has_neighbour] - 1], query_rows[has_neighbour]
        )
        has_neighbour = sorted_pos + 1 < bucket_offsets[1:][bucket]
        next_lcp[query_ids[has_neighbour]] = 1 + _range_min_lcp(
            lcp, query_rows[has_neighbour], order[sorted_pos[has_neighbour] + 1]
        )

        bucket_sizes = np.diff(bucket_offsets)
        last_rows = np.sort(order[bucket_offsets[1:][bucket_sizes > 0] - 1])
        symbols = symbols[last_rows]
        lcp = np.minimum.reduceat(lcp[:-1], np.append(0, last_rows[:-1] + 1))
        query_rows = np.searchsorted(last_rows, query_rows[~has_neighbour])
        query_ids = query_ids[~has_neighbour]
        symbol_counts = symbol_counts + np.maximum(bucket_sizes - 1, 0)
        block_offset = block_offset + len(block.symbol)
    symbol_counts[symbols] += 1
    return (np.cumsum(symbol_counts) - symbol_counts)[symbol] + rank, prev_lcp, next_lcp


def _range_min_lcp(
    lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each row pair. Pairs must be ascending; reducing in reverse skips the gaps between them."""
    return np.minimum.reduceat(
        lcp, np.column_stack([start_rows, end_rows])[::-1].ravel() + 1
    )[::2][::-1]


def _read_blocks(
    files: list[BinaryIO], dtypes: tuple[np.dtype, ...], n_rows: int
) -> Iterator[SuffixBlock]:
    for file in files:
        file.seek(0)
    while True:
        block = SuffixBlock(
            *(
                np.frombuffer(file.read(n_rows * dtype.itemsize), dtype)
                for file, dtype in zip(files, dtypes)
            )
        )
        if not len(block.symbol):
            return
        yield block


def _write_through_blocks(
    blocks: Iterable[SuffixBlock], files: list[BinaryIO]
) -> Iterator[SuffixBlock]:
    """Write each block to `files` and yield it. The previous content is shorter, so it is fully overwritten."""
    for file in files:
        file.seek(0)
    for block in blocks:
        for file, column in zip(files, block):
            file.write(column)
        yield block


def _open_spill_file() -> BinaryIO:
    """Open an anonymous temp file in Spark's spill directory. It is private to the task, and retries rebuild it."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )
