"""Item-based collaborative filtering on Spark."""

import sys

from pyspark import cloudpickle

from corater.operators.cooccurrence import cooccurrence, item_pairs
from corater.operators.neighbours import nearest_items
from corater.operators.ratings import (
    dedupe_ratings,
    item_ratings,
    tagged_union,
    user_vectors,
)
from corater.operators.scoring import (
    exclude_seen,
    partial_products,
    rank_items,
    rank_unseen,
    score_items,
)
from corater.operators.similarity import (
    cosine_model,
    cosine_similarity,
    count_weights,
    dense_similarity,
    item_support,
)
from corater.sources.text import (
    order_for_export,
    read_catalog,
    read_ratings,
    read_stage,
    write_stage,
)
from corater.sources.workspace import temporary_scratch

__all__ = [
    "cooccurrence",
    "cosine_model",
    "cosine_similarity",
    "count_weights",
    "dedupe_ratings",
    "dense_similarity",
    "exclude_seen",
    "item_pairs",
    "item_ratings",
    "item_support",
    "nearest_items",
    "order_for_export",
    "partial_products",
    "rank_items",
    "rank_unseen",
    "read_catalog",
    "read_ratings",
    "read_stage",
    "score_items",
    "tagged_union",
    "temporary_scratch",
    "user_vectors",
    "write_stage",
]

# Pickle the few functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
