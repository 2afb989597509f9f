"""Streaming jobs that maintain item similarities and per-user recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    current_timestamp,
    inline,
    size,
    sort_array,
    struct,
)

from corater.operators.cooccurrence import ITEM_PAIR, cooccurrence_change
from corater.operators.ratings import (
    USER_ITEM_KEY,
    USER_KEY,
    dedupe_ratings,
    union_all,
    filter_valid_ratings,
)
from corater.operators.scoring import rank_unseen
from corater.operators.similarity import cosine_similarity, item_support
from corater.plans.inputs import LIST_LENGTH, load_stored_weights
from corater.sources.stored import KeyedTable, LogTable
from corater.sources.workspace import materialize, scratch_path
from corater.streaming.job import StreamJob, deduplicate_stream, replay


class LiveSimilarity(StreamJob):
    """Incrementally updates co-occurrence counts with the item pairs formed by each micro-batch's new ratings.

    The state store holds each user's items with the timestamp of the micro-batch that added them, and emits the full
    history of every user in the current micro-batch. Updates do not read any stored table.
    """

    inputs = ("rating_events",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.counts = LogTable(
            spark,
            f"{path}/counts",
            "item_a bigint, item_b bigint, cnt bigint",
            _sum_counts,
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        user_items = deduplicate_stream(
            filter_valid_ratings(events).select(*USER_ITEM_KEY), USER_ITEM_KEY
        ).withColumn("since", current_timestamp())
        histories = user_items.groupBy(*USER_KEY).agg(
            collect_list(struct("item_id", "since")).alias("entries")
        )
        entries = histories.select(*USER_KEY, inline("entries"))
        return entries.select(
            *USER_ITEM_KEY, (col("since") == current_timestamp()).alias("is_new")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.commit(
            batch_id, cooccurrence_change(batch.filter("NOT is_new"), batch)
        )

    def result(self) -> DataFrame:
        diagonal = self.counts.read(where=col("item_a") == col("item_b"))
        return cosine_similarity(self.counts.read(), item_support(diagonal))


class LiveLists(StreamJob):
    """Recomputes a user's stored recommendations whenever they rate an item, using a fixed weight matrix.

    The state store holds each user's distinct ratings, and emits the full history of every user in the micro-batch.
    """

    inputs = ("rating_events",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        weights: DataFrame,
        top_k: int = LIST_LENGTH,
    ):
        super().__init__(spark, path)
        self.weights = weights
        self.top_k = top_k
        schema = "user_id bigint, entries array<struct<rnk: bigint, item_id: bigint, score: double>>"
        self.lists = KeyedTable(spark, f"{path}/lists", schema, USER_KEY)

    def prepare(self, events: DataFrame) -> DataFrame:
        entries = collect_set(struct("item_id", "rating")).alias("entries")
        return (
            filter_valid_ratings(events)
            .groupBy(*USER_KEY)
            .agg(entries)
            .select(*USER_KEY, inline("entries"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        users = batch.select(*USER_KEY).distinct()
        ranked = rank_unseen(dedupe_ratings(batch), self.weights, self.top_k)
        # Users with no remaining candidates still need a tombstone row to delete their previous recommendations.
        entries = union_all(
            [
                users,
                ranked.select(
                    *USER_KEY, struct("rnk", "item_id", "score").alias("entry")
                ),
            ]
        )
        recommendations = entries.groupBy(*USER_KEY).agg(
            sort_array(collect_list("entry")).alias("entries")
        )
        self.lists.commit(
            batch_id, recommendations.withColumn("deleted", size("entries") == 0)
        )

    def result(self) -> DataFrame:
        return (
            self.lists.read()
            .select("user_id", inline("entries"))
            .select(*USER_ITEM_KEY, "score", "rnk")
        )


def stream_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full rating log and return co-occurrence counts and cosine similarities.

    Output columns: `item_a`, `item_b`, `cnt`, `weight`. The result matches the batch computation.
    """
    return replay(LiveSimilarity(spark, scratch_path(spark, "similarity")), data_dir)


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full rating log and return each user's top 10 items, scored with the stored weight matrix.

    Output columns: `user_id`, `item_id`, `score`, `rnk`.
    """
    weights = materialize(load_stored_weights(spark, data_dir), "weights")
    return replay(LiveLists(spark, scratch_path(spark, "lists"), weights), data_dir)


def _sum_counts(increments: DataFrame) -> DataFrame:
    return increments.groupBy(*ITEM_PAIR).agg(F.sum("cnt").alias("cnt"))
