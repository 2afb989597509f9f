"""Cached tokenization: split texts at boundaries no token can span and encode each distinct word once."""

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from corater.llm.corpus import SPACE
from corater.llm.ragged import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
)

# Larger than the default slice size, because each slice is dictionary-encoded together with all cached chunks.
CHUNKED_SLICE_BYTES = 1 << 22

_MAX_KNOWN_BYTES = 1 << 23

_SPACES = b" \t\n\v\f\r"
# ASCII punctuation that cannot follow a letter inside a special token.
_PUNCTUATION = b"!\"#$%&'()*+,-.:;<=?@[\\^`{}~"
_LETTERS = bytes(byte for byte in range(128) if chr(byte).isalpha())

# Possible leading bytes of a UTF-8 whitespace character.
_SPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"

# Tokenizer pipeline steps that give the same result whether chunks are processed together or separately.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPECIAL_TOKEN_PATTERN = re.compile(r"<[|/\w]+>|\[\w+\]")

Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a `tokenizers` file as a JSON string to ship with tasks. `folder` defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class ChunkEncoder:
    """Produces the same token ids as `encode` does on full texts, but calls it only for uncached chunks.

    `encode` takes a list of strings and returns their token ids and per-string token counts. A chunk is roughly a word
    with its leading space. If the tokenizer `spec` does not guarantee that splitting is safe, each text is one chunk.
    """

    def __init__(self, spec: dict, encode: Encode):
        self._encode = encode
        self._can_cut = splits_on_word_boundaries(spec)
        # Trailing whitespace is tokenized differently, and a special token terminates the preceding text.
        self._openers = _SPACE_LEAD_BYTES + bytes(
            token["content"].encode()[0] for token in spec["added_tokens"]
        )
        self._forget()

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        chunk_ids, offsets = self._look_up(texts)
        return np.diff(lengths_to_offsets(self._lengths[chunk_ids])[offsets])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        chunk_ids, offsets = self._look_up(texts)
        lengths = self._lengths[chunk_ids]
        return (
            self._ids[
                concat_ranges(lengths_to_offsets(self._lengths)[chunk_ids], lengths)
            ],
            lengths_to_offsets(lengths)[offsets],
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids, self._lengths = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache index of each chunk and per-text offsets, encoding and caching any new chunks."""
        if self._known.nbytes > _MAX_KNOWN_BYTES:
            self._forget()
        data, offsets = byte_view(texts)
        boundaries = self._cuts(data, offsets)
        n_cached = len(self._known)
        dict_array = pa.concat_arrays(
            [self._known, binary_array(data, boundaries)]
        ).dictionary_encode()
        self._known = dict_array.dictionary
        if len(self._known) > n_cached:
            ids, lengths = self._encode(
                self._known[n_cached:].cast(pa.string()).to_pylist()
            )
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
            self._lengths = np.concatenate([self._lengths, lengths])
        return dict_array.indices.to_numpy()[n_cached:], np.searchsorted(
            boundaries, offsets
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of chunk boundaries.

        Splits at text boundaries, before the last whitespace preceding a word, and between a letter and punctuation.
        Only a plain space attaches to the next word, so a line break or tab is split on both sides.
        """
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        if self._can_cut and len(data):
            is_boundary[:-2] = _byte_membership_mask(
                data[:-1], _SPACES
            ) & ~_byte_membership_mask(data[1:], self._openers)
            is_boundary[offsets - 1] = False
            is_boundary[1:] |= is_boundary[:-1] & (data != SPACE)
            is_boundary[1:-1] |= _byte_membership_mask(
                data[:-1], _LETTERS
            ) & _byte_membership_mask(data[1:], _PUNCTUATION)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


def _byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))),
        dtype=bool,
    )


def splits_on_word_boundaries(spec: dict) -> bool:
    """Return whether the tokenizer is known to emit one pre-token per run of letters, regardless of context."""
    pre_tokenizers = _get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers")
    byte_level_steps = [
        step
        for step in pre_tokenizers
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _get_pipeline_steps(spec["normalizer"], "normalizers")
        )
        and all(
            step == _WORD_SPLIT or step in byte_level_steps for step in pre_tokenizers
        )
        and any(step == _WORD_SPLIT or step.get("use_regex") for step in pre_tokenizers)
        and all(
            is_plain_special(token)
            and _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in spec["added_tokens"]
        )
    )


def is_plain_special(added: dict) -> bool:
    """Return whether an added token matches exactly its literal content, regardless of context."""
    return not any(
        added[option] for option in ("lstrip", "rstrip", "single_word", "normalized")
    )


def _get_pipeline_steps(step: dict | None, members: str) -> list[dict]:
    return step.get(members, [step]) if step else []
