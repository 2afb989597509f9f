"""License scanning by exact phrase matching and an exact set-similarity join of text blocks with notice templates.

The join orders tokens by their block frequency in the corpus, and prunes candidates with the prefix, length and
positional filters of Xiao, Wang, Lin and Yu (2008). These filters never drop a pair that meets the threshold.
"""

import math
import re
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
)

from corater.llm.corpus import map_texts, select_texts
from corater.llm.frames import integer_array, checkpoint_with_row_id
from corater.llm.ragged import (
    binary_array,
    byte_view,
    list_array,
    find_sequence_indices,
    find_run_offsets,
    struct_array,
)
from corater.operators.partitioning import lookup_join

# License phrases, matched as consecutive words, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices for common public licenses, mapped to their labels.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted": "isc",
    "Subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under the GNU General Public License, version 2": "gpl-2.0",
    "Licensed under the GNU General Public License, version 3": "gpl-3.0",
    "Under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "Under the GNU Lesser General Public License": "lgpl",
    "Under the GNU Affero General Public License": "agpl",
    "Licensed under a Creative Commons Attribution License": "cc-by",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 Public Domain Dedication": "cc0",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")

# Translation table that lowercases A-Z and maps non-word bytes to zero.
_WORD_BYTES = b"".join(
    byte if _WORD_PATTERN.match(byte := bytes([value]).lower()) else b"\0"
    for value in range(256)
)

_SCAN_SCHEMA = (
    "n_words bigint, places array<struct<word: bigint, label: string>>,"
    " blocks array<struct<block_word: bigint, tokens: array<int>>>"
)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    *,
    threshold: float = 0.9,
    block_words: int = 64,
) -> DataFrame:
    """Detect the licenses in each document. Words are runs of digits, a-z and non-ASCII, after lowercasing A-Z.

    `n_base` counts occurrences of `phrases`, `first_word` and `last_word` are the start positions of the first and
    last occurrence, and `base_labels` concatenates their labels. Blocks are sliding windows of `block_words` words
    with 50% overlap, so a notice of up to half that length fits in one block regardless of line wrapping. `matches`
    lists every block containing at least a `threshold` fraction of a template's distinct words. `labels` combines
    phrase and template labels, and `score` is the highest containment: 1 for a phrase match, 0 for no match.

    Null or empty texts have no words and empty labels. Each input row produces one output row, including duplicates
    and null ids, so empty input gives empty output. Long texts are scanned in full. Other columns are ignored.
    """
    words_by_text = {
        text: _WORD_PATTERN.findall(text.encode().lower())
        for text in (*phrases, *templates)
    }
    if not 0 < threshold <= 1 or block_words < 2 or not all(words_by_text.values()):
        raise ValueError(
            "The threshold must lie in (0, 1], a block needs two words, and a phrase or template one."
        )
    vocabulary = {
        word: token
        for token, word in enumerate(sorted(set().union(*words_by_text.values())))
    }
    tokens_by_text = {
        text: [vocabulary[word] for word in words]
        for text, words in words_by_text.items()
    }
    phrase_tokens = [
        (tokens_by_text[phrase], label) for phrase, label in phrases.items()
    ]
    scan = partial(
        _scan,
        vocabulary=pa.array(vocabulary, pa.binary()),
        phrases=phrase_tokens,
        stride=block_words // 2,
    )
    scanned = checkpoint_with_row_id(
        map_texts(select_texts(docs), scan, _SCAN_SCHEMA), "blocks"
    )

    template_sets = [
        (set(tokens_by_text[template]), label) for template, label in templates.items()
    ]
    pairs = _containment_join(
        scanned.select("row_id", inline("blocks")),
        template_sets,
        len(vocabulary),
        threshold,
    )
    matches = sort_array(collect_set(struct("block_word", "label", "containment")))
    doc_matches = scanned.drop("blocks").join(
        pairs.groupBy("row_id").agg(matches.alias("matches")), "row_id", "left"
    )
    return doc_matches.withColumn("matches", coalesce("matches", array())).select(
        "doc_id",
        "n_words",
        size("places").cast("bigint").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        _concat_distinct_labels(col("places.label")).alias("base_labels"),
        _concat_distinct_labels(concat("places.label", "matches.label")).alias(
            "labels"
        ),
        greatest(
            array_max("matches.containment"), (size("places") > 0).cast("double")
        ).alias("score"),
        "matches",
    )


def _containment_join(
    blocks: DataFrame,
    template_sets: list[tuple[set, str]],
    n_tokens: int,
    threshold: float,
) -> DataFrame:
    """Return blocks whose `tokens` cover at least `threshold` of a template, with its `label` and the `containment`."""
    frequency = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    token_ranks = np.argsort(
        np.argsort(
            [frequency.get(token, 0) for token in range(n_tokens)], kind="stable"
        )
    ).tolist()
    templates = [
        (
            label,
            sorted(token_ranks[token] for token in tokens),
            math.ceil(threshold * len(tokens) - 1e-9),
        )
        for tokens, label in template_sets
    ]
    # Prefix filter: two sorted sets sharing `min_overlap` tokens share one before the last `min_overlap - 1` of each.
    postings = [
        (label, ranks, min_overlap, position, ranks[position])
        for label, ranks, min_overlap in templates
        for position in range(len(ranks) - min_overlap + 1)
    ]
    schema = "label string, template array<bigint>, need int, template_place int, rank bigint"
    inverted_index = blocks.sparkSession.createDataFrame(postings, schema)
    global_min_overlap = min((min_overlap for *_, min_overlap in templates), default=1)
    ranks = sort_array(
        transform("tokens", lambda token: integer_array(token_ranks)[token])
    )
    ranked_blocks = (
        blocks.filter(size("tokens") >= global_min_overlap)
        .withColumn("ranks", ranks)
        .drop("tokens")
    )
    prefix = F.slice("ranks", 1, size("ranks") - global_min_overlap + 1)
    probes = ranked_blocks.select("*", posexplode_outer(prefix).alias("place", "rank"))
    return (
        lookup_join(probes, inverted_index, ["rank"], ["row_id"])
        # Length filter, then positional filter: the overlap cannot exceed the tokens remaining on either side.
        .filter(
            "size(ranks) >= need AND least(size(ranks) - place, size(template) - template_place) >= need"
        )
        .withColumn("shared", array_intersect("template", "ranks"))
        # Accept each pair only at its rarest shared token, which deduplicates without a shuffle.
        .filter("size(shared) >= need AND array_min(shared) >= rank")
        .select(
            "row_id",
            "block_word",
            "label",
            (size("shared") / size("template")).alias("containment"),
        )
    )


def _concat_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _scan(
    strings: pa.Array,
    vocabulary: pa.Array,
    phrases: list[tuple[list[int], str]],
    stride: int,
) -> dict:
    """Return the word count, phrase positions and token blocks of each text.

    Out-of-vocabulary words cannot contribute to an overlap, so they are counted and then dropped.
    """
    data, offsets = byte_view(strings)
    lowercased = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    is_word_byte = lowercased != 0
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    words = binary_array(
        lowercased[is_word_byte],
        np.flatnonzero(np.append(is_word_start[is_word_byte], True)),
    )
    tokens = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    positions = _find_phrase_positions(tokens, offsets, phrases)
    blocks = _build_token_blocks(tokens, offsets, stride)
    return {"n_words": np.diff(offsets), "places": positions, "blocks": blocks}


def _find_phrase_positions(
    tokens: np.ndarray, offsets: np.ndarray, phrases: list[tuple[list[int], str]]
) -> pa.Array:
    starts_by_phrase = [np.empty(0, np.int64)]
    labels = []
    for phrase, label in phrases:
        starts = np.flatnonzero(tokens == phrase[0])
        starts = starts[
            starts + len(phrase) <= offsets[find_sequence_indices(offsets, starts) + 1]
        ]
        for shift, token in enumerate(phrase):
            starts = starts[tokens[starts + shift] == token]
        starts_by_phrase.append(starts)
        labels += [label] * len(starts)
    starts = np.concatenate(starts_by_phrase)
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    label = pa.array(labels, pa.string()).take(order)
    positions = struct_array(
        word=starts - offsets[find_sequence_indices(offsets, starts)], label=label
    )
    return list_array(positions, np.searchsorted(starts, offsets))


def _build_token_blocks(
    tokens: np.ndarray, offsets: np.ndarray, stride: int
) -> pa.Array:
    """Return each text's blocks that contain a vocabulary token, as a start word index and distinct tokens."""
    word_idx = np.flatnonzero(tokens >= 0)
    text_starts = offsets[find_sequence_indices(offsets, word_idx)]
    stride_starts = word_idx - (word_idx - text_starts) % stride
    covering_blocks = np.stack(
        [np.maximum(stride_starts - stride, text_starts), stride_starts]
    )
    keys = np.sort(covering_blocks << 32 | tokens[word_idx], axis=None)
    block_ids, token_ids = np.divmod(keys[find_run_offsets(keys)[:-1]], 1 << 32)
    run_offsets = find_run_offsets(block_ids)
    starts = block_ids[run_offsets[:-1]]
    block_tokens = list_array(token_ids.astype(np.int32), run_offsets)
    blocks = struct_array(
        block_word=starts - offsets[find_sequence_indices(offsets, starts)],
        tokens=block_tokens,
    )
    return list_array(blocks, np.searchsorted(starts, offsets))
