"""Last-write-wins resolution of rating updates for each user and item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from corater.operators.ratings import (
    USER_ITEM_KEY,
    filter_dated_ratings,
    dedupe_ratings,
    is_valid_rating,
    has_user_and_item,
)

# An update upserts or deletes a rating, and comes from either the rating log or a later change.
RATING_UPDATE_SCHEMA = (
    "user_id bigint, item_id bigint, updated_at timestamp, is_change boolean, source_id bigint, "
    "removed boolean, rating double"
)


def is_valid_change() -> Column:
    """Check that a change has a user and an item, and is either a removal or a finite rating."""
    return (has_user_and_item() & col("removed")) | is_valid_rating()


def events_to_updates(events: DataFrame) -> DataFrame:
    """Convert valid, timestamped rating log events to rating updates."""
    return _to_updates(
        filter_dated_ratings(events).withColumn("removed", lit(False)),
        "rated_at",
        False,
        "event_id",
    )


def changes_to_updates(changes: DataFrame) -> DataFrame:
    """Convert valid changes to rating updates."""
    return _to_updates(
        changes.filter(is_valid_change()), "changed_at", True, "change_id"
    )


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest update per user and item. Timestamp ties go to changes over log events, then to the higher id.

    The result is unaffected by row order or duplicates, so batches can arrive late or be replayed.
    """
    return dedupe_ratings(verdicts, order_by=["updated_at", "is_change", "source_id"])


def _to_updates(
    df: DataFrame, timestamp_col: str, is_change: bool, source_id_col: str
) -> DataFrame:
    return df.select(
        *USER_ITEM_KEY,
        col(timestamp_col).alias("updated_at"),
        lit(is_change).alias("is_change"),
        col(source_id_col).alias("source_id"),
        "removed",
        "rating",
    )
