"""Loaders for the cleaned inputs shared across jobs."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from corater.concurrency import run_concurrently
from corater.operators.ratings import (
    filter_dated_ratings,
    dedupe_ratings,
    is_valid_rating,
    deduplicate_ratings,
    filter_valid_ratings,
)
from corater.operators.similarity import deduplicate_item_pairs
from corater.sources.archive import read_archived_stage
from corater.sources.layouts import ITEM_RATINGS, WEIGHTS
from corater.sources.tables import read_table
from corater.sources.text import (
    RATING_COLUMNS,
    OnMalformed,
    parse_valid_catalog,
    parse_catalog,
    parse_ratings,
    parse_valid_ratings,
    read_lines,
    read_stage,
)
from corater.sources.workspace import materialize

logger = logging.getLogger(__name__)

LIST_LENGTH = 10

# Train/test cutoff: models under evaluation are trained on events before this UTC date.
TEST_FROM = date(2024, 11, 1)


class LoadResult(NamedTuple):
    """The rows loaded from an input and the number of rows skipped."""

    rows: DataFrame
    n_skipped: int


def load_event_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the highest valid rating per user and item from the rating events, materialized for reuse."""
    return materialize(
        dedupe_ratings(
            filter_valid_ratings(read_table(spark, data_dir, "rating_events"))
        ),
        "ratings",
    )


def load_dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rating events that have a non-null `rated_at`."""
    return filter_dated_ratings(read_table(spark, data_dir, "rating_events"))


def load_stored_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived weight matrix, keeping the highest weight per ordered item pair."""
    return deduplicate_item_pairs(
        read_archived_stage(spark, data_dir, WEIGHTS), "weight"
    )


def load_ratings(ratings: DataFrame) -> LoadResult:
    """Apply `deduplicate_ratings` to the valid rows and count the invalid ones.

    Invalid rows are grouped under a null key in the same aggregation, giving an exact count without a second scan.
    """
    masked = ratings.select(
        *(when(is_valid_rating(), col(name)).alias(name) for name in RATING_COLUMNS)
    )
    deduplicated = materialize(deduplicate_ratings(masked), "ratings")
    n_skipped = sum(
        row.n_lines for row in deduplicated.filter(isnull("user_id")).collect()
    )
    _log_skipped_rows("ratings", n_skipped)
    return LoadResult(deduplicated.filter(isnotnull("user_id")), n_skipped)


def load_ratings_file(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "drop"
) -> LoadResult:
    """Parse headerless ratings files and clean them with `load_ratings`."""
    lines = read_lines(spark, path)
    return load_ratings(
        parse_ratings(lines)
        if on_malformed == "drop"
        else parse_valid_ratings(lines, on_malformed)
    )


def load_catalog_file(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "drop"
) -> LoadResult:
    """Load one `item_id` per listing from a headerless catalog file."""
    lines = read_lines(spark, path)
    n_skipped = parse_catalog(lines).filter(isnull("item_id")).count()
    _log_skipped_rows("catalog", n_skipped)
    return LoadResult(parse_valid_catalog(lines, on_malformed), n_skipped)


def load_item_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Load the highest rating per user and item from an item ratings folder, materialized for reuse."""
    return materialize(
        dedupe_ratings(read_stage(spark, path, ITEM_RATINGS, "drop")), "ratings"
    )


def load_weights_folder(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "drop"
) -> DataFrame:
    """Load the highest weight per ordered item pair from a weights folder, materialized for reuse."""
    return materialize(
        deduplicate_item_pairs(
            read_stage(spark, path, WEIGHTS, on_malformed), "weight"
        ),
        "weights",
    )


def load_scoring_inputs(
    spark: SparkSession, ratings_path: str, weights_path: str
) -> list[DataFrame]:
    """Run `load_item_ratings` and `load_weights_folder` concurrently."""
    return run_concurrently(
        spark,
        lambda: load_item_ratings(spark, ratings_path),
        lambda: load_weights_folder(spark, weights_path),
    )


def _log_skipped_rows(dataset: str, n_skipped: int) -> None:
    logger.info("Skipped %d malformed or unusable rows of the %s.", n_skipped, dataset)
