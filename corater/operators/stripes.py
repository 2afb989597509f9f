"""Sparse matrix multiplication with per-row top-k pruning, for catalogs of any size.

A stripe is a short array of `items` that all get a term from one `owner`, as in the "stripes" pattern of
Lin and Dyer (2010). Spark sorts the stripes by owner; each task sums the terms in a batch and
prunes the cells that cannot reach the top k.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corater.operators.ranking import to_descending_sort_keys


def sum_top_k_stripes(stripes: DataFrame, top_k: int) -> DataFrame:
    """Return partial sums (`owner`, `item_id`, `total`) that add up exactly for each owner's `top_k` candidates.

    `stripes` must come from `repartition_with_salting` by `owner`. A stripe's terms are its `weights` times its
    `rating`, and `excluded` holds one item to exclude for that owner. Owners whose stripes may span batches keep
    all their candidates, so the caller must still aggregate, apply exclusions and rank.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _sum_stripe_batch(batch, top_k)
            for batch in batches
            if len(batch["items"].flatten())
        )

    return stripes.sortWithinPartitions("owner").mapInArrow(
        aggregate_batches, "owner bigint, item_id bigint, total double"
    )


def _sum_stripe_batch(stripes: pa.RecordBatch, top_k: int) -> pa.RecordBatch:
    owners, first_stripe_idx, stripe_owner_idx = np.unique(
        stripes["owner"], return_index=True, return_inverse=True
    )
    may_span_batches = stripes["is_split"].to_numpy(zero_copy_only=False)[
        first_stripe_idx
    ]
    may_span_batches[[0, -1]] = True

    items = pa.concat_arrays(
        [stripes["excluded"], stripes["items"].flatten()]
    ).dictionary_encode()
    excluded_item_idx, term_item_idx = np.split(
        items.indices.to_numpy(), [len(stripes)]
    )
    term_stripe_idx = stripes["items"].value_parent_indices().to_numpy()
    term_keys = stripe_owner_idx[term_stripe_idx] << 32 | term_item_idx
    order = np.argsort(term_keys)
    cell_offsets = np.flatnonzero(np.diff(term_keys[order], prepend=-1))
    cell_keys = term_keys[order[cell_offsets]]
    terms = (
        stripes["weights"].flatten().to_numpy()
        * stripes["rating"].to_numpy()[term_stripe_idx]
    )
    totals = np.add.reduceat(terms[order], cell_offsets)

    excluded_keys = stripe_owner_idx << 32 | excluded_item_idx
    match_idx = np.searchsorted(cell_keys, excluded_keys).clip(max=len(cell_keys) - 1)
    is_candidate = np.ones(len(cell_keys), dtype=bool)
    is_candidate[match_idx[cell_keys[match_idx] == excluded_keys]] = False
    owner_idx = cell_keys >> 32
    selected_idx = np.flatnonzero(
        is_candidate
        & (
            may_span_batches[owner_idx]
            | is_in_top_k(owner_idx, totals, is_candidate, top_k)
        )
    )
    return pa.record_batch(
        {
            "owner": owners[owner_idx[selected_idx]],
            "item_id": items.dictionary.take(cell_keys[selected_idx].astype(np.int32)),
            "total": totals[selected_idx].astype(np.float64),
        }
    )


def is_in_top_k(
    owner_idx: np.ndarray, scores: np.ndarray, is_candidate: np.ndarray, top_k: int
) -> np.ndarray:
    """Flag cells scoring at least as high as their owner's `top_k`-th candidate. Input must be sorted by owner."""
    keys = (owner_idx << 32) + np.where(
        is_candidate, to_descending_sort_keys(scores), np.iinfo(np.int32).max
    )
    sizes = np.bincount(owner_idx)
    thresholds = np.sort(keys)[np.cumsum(sizes) - sizes + np.minimum(sizes, top_k) - 1]
    return keys <= thresholds[owner_idx]
