"""Sessionization of user ratings by inactivity gap. Sessions are the baskets for session-level co-occurrence."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    count,
    count_if,
    explode,
    posexplode,
    some,
    sort_array,
    when,
)

from corater.functions.instants import to_micros, micros_between, period_number
from corater.operators.ratings import tagged_union

SESSION_TIMEOUT = timedelta(minutes=30)

SESSION_KEY = ("user_id", "session_no")


def get_session_items(events: DataFrame) -> DataFrame:
    """Return one row per `SESSION_KEY` and `item_id` rated in that session."""
    return (
        _number_sessions(_merge_events_into_spans(events))
        .select(*SESSION_KEY, explode("item_ids").alias("item_id"))
        .distinct()
    )


def compute_session_changes(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return upserts for the `sessions` that new events create or update, plus `deleted` rows for superseded start times."""
    spans = _number_sessions(
        tagged_union(
            {False: sessions, True: _merge_events_into_spans(events)}, "is_new"
        )
    )
    span_items = spans.select("*", posexplode("item_ids").alias("place", "item_id"))
    merged = span_items.groupBy(*SESSION_KEY).agg(
        F.min("started_at").alias("start"),
        F.max("ended_at").alias("ended_at"),
        F.sum(when(col("place") == 0, col("n_events"))).alias("n_events"),
        sort_array(collect_set("item_id")).alias("item_ids"),
        collect_set(when(~col("is_new"), col("started_at"))).alias("old_starts"),
        some("is_new").alias("is_altered"),
    )
    start_times = explode(array_union(array("start"), "old_starts"))
    changes = merged.filter("is_altered").withColumn("started_at", start_times)
    return changes.select(
        *sessions.columns, (col("started_at") != col("start")).alias("deleted")
    )


def _merge_events_into_spans(events: DataFrame) -> DataFrame:
    """Aggregate events by user and `SESSION_TIMEOUT` time bucket. Events in one bucket always share a session.

    Aggregating before the sort limits each user to one row per bucket, regardless of their event volume.
    """
    return events.groupBy(
        "user_id", period_number("rated_at", SESSION_TIMEOUT).alias("period")
    ).agg(
        F.min("rated_at").alias("started_at"),
        F.max("rated_at").alias("ended_at"),
        count("*").alias("n_events"),
        collect_set("item_id").alias("item_ids"),
    )


def _number_sessions(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy("user_id").orderBy("started_at")
    prev_ended_at = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "follows_pause",
        micros_between(prev_ended_at, "started_at") > to_micros(SESSION_TIMEOUT),
    )
    return flagged.withColumn("session_no", count_if("follows_pause").over(window))
