"""Streaming last-touch attribution of ratings to impressions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, spark_partition_id, struct, when

from corater.functions.arithmetic import floor_divide
from corater.functions.instants import to_micros, micros_between, period_number
from corater.operators.ratings import (
    USER_ITEM_KEY,
    filter_dated_ratings,
    has_user_and_item,
    tagged_union,
)
from corater.sources.folders import children
from corater.sources.stored import KeyedTable
from corater.sources.workspace import materialize, scratch_path
from corater.streaming.job import StreamJob, replay, build_overlap_filter

MAX_DELAY = timedelta(hours=24)

_PAIR_PERIOD_KEY = [*USER_ITEM_KEY, "period"]
_TIMELINE_SCHEMA = "user_id bigint, item_id bigint, period bigint, at timestamp, is_rating boolean, id bigint"
_PERIODS_PER_BUCKET = 14


class ImpressionOutcomes(StreamJob):
    """Matches ratings to impressions, and updates a match when a more recent impression arrives late.

    Both streams are written to one timeline table, where `period` is the index of the row's `MAX_DELAY` interval. The
    table is append-only Parquet, partitioned by period bucket (`stretch`). Duplicate rows do not affect matches, so a
    micro-batch that is retried after a restart can safely append its rows again.
    """

    inputs = ("impressions", "rating_events")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "event_id bigint, impression_id bigint, user_id bigint, item_id bigint, delay_seconds bigint"
        self.timeline_path = f"{path}/timeline"
        self.matches = KeyedTable(spark, f"{path}/matches", schema, ["event_id"])

    def prepare(self, impressions: DataFrame, events: DataFrame) -> DataFrame:
        impression_events = (
            impressions.filter(has_user_and_item())
            .select(*USER_ITEM_KEY, "shown_at", "impression_id")
            .toDF(*USER_ITEM_KEY, "at", "id")
        )
        rating_events = (
            filter_dated_ratings(events)
            .select(*USER_ITEM_KEY, "rated_at", "event_id")
            .toDF(*USER_ITEM_KEY, "at", "id")
        )
        timeline = tagged_union(
            {False: impression_events, True: rating_events}, "is_rating"
        )
        return timeline.withColumn("period", period_number("at", MAX_DELAY))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A new rating needs its own period and the previous one; a new impression affects its own and the next.
        # An older rating read without its previous period is either rematched correctly or keeps its stored match.
        adjacent_period = col("period") + when(col("is_rating"), -1).otherwise(1)
        lookup_keys = batch.select(
            *USER_ITEM_KEY, explode(array("period", adjacent_period)).alias("period")
        ).distinct()
        if batch.isEmpty() or self.matches.has(batch_id):
            return
        new_events = (
            batch.distinct().select("*", _period_bucket()).hint("rebalance", "stretch")
        )
        new_events.sortWithinPartitions("stretch", "period").write.parquet(
            self.timeline_path, "append", "stretch"
        )
        events = self.timeline(lookup_keys.select("period")).join(
            lookup_keys, _PAIR_PERIOD_KEY, "left_semi"
        )
        self.matches.upsert(batch_id, match_latest_impressions(events).distinct())

    def timeline(self, periods: DataFrame) -> DataFrame:
        """Read the timeline rows around one or more `period`s. Other partitions are pruned before file listing."""
        required_partitions = {
            f"stretch={bucket}"
            for (bucket,) in periods.select(_period_bucket()).distinct().collect()
        }
        partitions = required_partitions.intersection(
            children(self.spark, self.timeline_path)
        )
        events = self.spark.read.schema(_TIMELINE_SCHEMA).parquet(
            *(f"{self.timeline_path}/{name}" for name in partitions)
        )
        return events.filter(build_overlap_filter(periods, "period", "period"))

    def result(self) -> DataFrame:
        return self.matches.read()


def match_latest_impressions(events: DataFrame) -> DataFrame:
    """As-of join each rating to the latest impression of the same user and item at most `MAX_DELAY` earlier.

    Events are range-partitioned evenly, and the last preceding impression is carried into each partition. This spreads
    even a single hot user, item and timestamp across tasks, and the global window sees only one row per partition.
    """
    partitioned = events.repartitionByRange(
        *USER_ITEM_KEY, "at", "is_rating", "id"
    ).withColumn("range_no", spark_partition_id())
    # Materialize so that the sampled range boundaries cannot change on retry.
    events = materialize(partitioned, "moments")
    impression = when(
        ~col("is_rating"), struct(*_PAIR_PERIOD_KEY, "at", "is_rating", "id")
    )
    last_per_range = events.groupBy("range_no").agg(F.max(impression).alias("last"))
    preceding_ranges = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = (
        last_per_range.withColumn("last", F.max("last").over(preceding_ranges))
        .dropna()
        .select("range_no", "last.*")
    )
    running_window = (
        Window.partitionBy(*USER_ITEM_KEY, "range_no")
        .orderBy("at", "is_rating")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_impression = F.max(when(~col("is_rating"), struct("at", "id"))).over(
        running_window
    )
    delay = micros_between("showing.at", "at")
    matched = events.unionByName(carryover).withColumn("showing", latest_impression)
    return matched.filter(col("is_rating") & (delay <= to_micros(MAX_DELAY))).select(
        col("id").alias("event_id"),
        col("showing.id").alias("impression_id"),
        *_PAIR_PERIOD_KEY,
        floor_divide(delay, to_micros(timedelta(seconds=1))).alias("delay_seconds"),
    )


def stream_impression_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all impressions and the full rating log, and return the rating-to-impression matches.

    Output columns: `event_id`, `impression_id`, `user_id`, `item_id`, `delay_seconds`.
    """
    return replay(ImpressionOutcomes(spark, scratch_path(spark, "outcomes")), data_dir)


def _period_bucket() -> Column:
    return floor_divide(col("period"), _PERIODS_PER_BUCKET).alias("stretch")
