"""Byte-level BPE token counting, with merges vectorised across pre-tokens."""

import json
import re
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers.pre_tokenizers import ByteLevel

from corater.llm.chunks import CHUNKED_SLICE_BYTES, ChunkEncoder, is_plain_special
from corater.llm.corpus import map_texts, select_texts
from corater.llm.ragged import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_run_offsets,
)


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each document using a byte-level BPE tokenizer, without a shuffle.

    Counts match the `tokenizers` library with no special tokens added; a special token that appears in the text counts
    as one token. Null or empty text has zero tokens. Each input row produces one output row, including duplicates and
    rows with a null id, so empty input produces empty output. Long texts are not truncated. Long runs of letters with
    no spaces are slow because each distinct merge takes one iteration. Other columns are ignored.
    """
    _require_byte_level_bpe(json.loads(tokenizer_json))
    texts = select_texts(docs).withColumn(
        "n_bytes", octet_length("text").cast("bigint")
    )
    return map_texts(
        texts, _TokenCounter(tokenizer_json), "n_tokens bigint", CHUNKED_SLICE_BYTES
    )


class RankMerger:
    """Applies the merge table of a byte-level BPE tokenizer to batches of strings."""

    def __init__(self, spec: dict):
        vocabulary = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        # A pair's position in this index is its merge rank.
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            dtype=np.int64,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], dtype=np.int64
        )
        self._no_rank = len(merges)
        # Pre-tokens use one character per byte. Each special token is assigned an additional code point.
        symbols = {ord(char): vocabulary[char] for char in ByteLevel.alphabet()}
        special_tokens = dict(enumerate(spec["added_tokens"], start=max(symbols) + 1))
        symbols |= {
            code_point: token["id"] for code_point, token in special_tokens.items()
        }
        self._symbols = np.array(
            [symbols.get(code_point, -1) for code_point in range(max(symbols) + 1)]
        )
        self._specials = {
            token["content"]: chr(code_point)
            for code_point, token in special_tokens.items()
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False, use_regex=True)

    def encode(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each string."""
        pre_tokenized = [self._pre_tokens(string) for string in strings]
        pre_tokens = [
            pre_token
            for string_pre_tokens in pre_tokenized
            for pre_token in string_pre_tokens
        ]
        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        symbols = self._merge(self._symbols[code_points], lengths)
        is_token = symbols >= 0
        offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(np.fromiter(map(len, pre_tokenized), np.int64))
        ]
        return symbols[is_token], np.diff(lengths_to_offsets(is_token)[offsets])

    def _pre_tokens(self, string: str) -> list[str]:
        pre_tokens = []
        for part in self._around_specials.split(string):
            if part in self._specials:
                pre_tokens.append(self._specials[part])
            else:
                pre_tokens += [
                    pre_token for pre_token, _ in self._splitter.pre_tokenize_str(part)
                ]
        return pre_tokens

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges, returning each token id at the position of its first byte and -1 elsewhere.

        On each iteration, every sequence merges all occurrences of its lowest-ranked pair. Sequences with no mergeable
        pair are dropped from the working arrays, so they are not reprocessed while a long sequence finishes.
        """
        result = np.full(len(symbols), -1)
        seq_ids, positions = owners(lengths), np.arange(len(symbols))
        ranks = self._ranks(symbols, seq_ids, positions)
        while len(symbols):
            offsets = find_run_offsets(seq_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks < self._no_rank
            result[positions[~is_active]] = symbols[~is_active]
            left = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[left] = self._merged[ranks[left]]
            is_active[left + 1] = False
            remaining = np.flatnonzero(is_active)
            symbols, seq_ids, positions, ranks = (
                array[remaining] for array in (symbols, seq_ids, positions, ranks)
            )
            merged = np.searchsorted(remaining, left)
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[changed] = self._ranks(symbols, seq_ids, changed)
        return result

    def _ranks(
        self, symbols: np.ndarray, seq_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Look up the merge ranks of the pairs starting at the indices in `left`."""
        right = np.minimum(left + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(symbols[left] << 32 | symbols[right])
        return np.where(
            (ranks >= 0) & (right > left) & (seq_ids[left] == seq_ids[right]),
            ranks,
            self._no_rank,
        )


class _TokenCounter:
    """Counts tokens within a task, building the lookup tables lazily."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer_json = tokenizer_json

    @cached_property
    def _encoder(self) -> ChunkEncoder:
        spec = json.loads(self._tokenizer_json)
        return ChunkEncoder(spec, RankMerger(spec).encode)

    def __call__(self, strings: pa.Array) -> dict:
        return {"n_tokens": self._encoder.counts(strings)}


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the first, in each run of overlapping pairs such as `aaaa`."""
    run_lengths = np.diff(find_run_offsets(pair_starts - np.arange(len(pair_starts))))
    return pair_starts[concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0]


def _require_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or spec["normalizer"]
        or [pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        != ["ByteLevel", True, False]
        or not all(map(is_plain_special, spec["added_tokens"]))
    ):
        raise ValueError(
            "Tokens can be counted only for plain byte-level BPE without a normalizer."
        )
