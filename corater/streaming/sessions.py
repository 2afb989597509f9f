"""Streaming sessionization of the rating log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from corater.functions.instants import period_number
from corater.operators.ratings import USER_ITEM_KEY, USER_KEY, filter_dated_ratings
from corater.operators.sessions import SESSION_TIMEOUT, compute_session_changes
from corater.sources.stored import KeyedTable
from corater.sources.workspace import scratch_path
from corater.streaming.job import (
    StreamJob,
    deduplicate_stream,
    replay,
    build_overlap_filter,
)

_DAY = timedelta(days=1)


class RatingSessions(StreamJob):
    """Maintains a sessions table in which a late event can extend a session or merge two.

    Spark's built-in session windows cannot do this, as they emit a session only after the watermark has closed it.
    """

    inputs = ("rating_events",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        base_schema = "user_id bigint, started_at timestamp, ended_at timestamp, n_events bigint, item_ids array<bigint>"
        # Parquet has no statistics for Spark's default timestamp encoding, so also store day numbers for data skipping.
        schema = f"{base_schema}, first_day bigint, last_day bigint"
        self.sessions = KeyedTable(
            spark,
            f"{path}/sessions",
            schema,
            ["user_id", "started_at"],
            sort_by="first_day",
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return deduplicate_stream(
            filter_dated_ratings(events).select("event_id", *USER_ITEM_KEY, "rated_at"),
            ["event_id"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        time_bounds = batch.select(
            explode(
                array(
                    batch.rated_at - SESSION_TIMEOUT, batch.rated_at + SESSION_TIMEOUT
                )
            ).alias("at")
        )
        # A row that replaces or deletes a stored session covers at least the same days, so it also passes this filter.
        if (
            overlap_filter := build_overlap_filter(
                time_bounds.select(period_number("at", _DAY)), "first_day", "last_day"
            )
        ) is None:
            return
        day_columns = {
            "first_day": period_number("started_at", _DAY),
            "last_day": period_number("ended_at", _DAY),
        }
        existing = self.sessions.read(
            before=batch_id,
            matching=batch.select(*USER_KEY).distinct(),
            where=overlap_filter,
        )
        self.sessions.commit(
            batch_id,
            compute_session_changes(existing.drop(*day_columns), batch).withColumns(
                day_columns
            ),
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("first_day", "last_day")


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full rating log and return all sessions, including open ones.

    Output columns: `user_id`, `started_at`, `ended_at`, `n_events`, and the distinct `item_ids` in ascending order.
    """
    return replay(RatingSessions(spark, scratch_path(spark, "sessions")), data_dir)
