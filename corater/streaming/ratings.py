"""Streaming jobs that maintain ratings tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from corater.operators.changes import changes_to_updates, latest_verdicts
from corater.operators.ratings import USER_ITEM_KEY
from corater.plans.ingestion import TYPED_RATINGS_SCHEMA
from corater.sources.stored import KeyedTable, LogTable
from corater.sources.text import parse_ratings
from corater.sources.workspace import scratch_path
from corater.streaming.job import StreamJob, replay


class IngestRatings(StreamJob):
    """Ingests each line exactly once: valid lines are parsed into `ratings`, invalid ones go as is to `quarantine`."""

    inputs = ("rating_lines",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.ratings = LogTable(spark, f"{path}/ratings", TYPED_RATINGS_SCHEMA)
        self.quarantine = LogTable(
            spark,
            f"{path}/quarantine",
            "line_no bigint, file_name string, line string, reason string",
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_ratings(lines).withColumn(
            "line", when(isnotnull("reason"), col("line"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.ratings.commit(batch_id, batch.filter(isnull("reason")))
        self.quarantine.commit(batch_id, batch.filter(isnotnull("reason")))

    def result(self) -> DataFrame:
        return self.ratings.read()


class CurrentRatings(StreamJob):
    """Maintains the current rating per user and item from out-of-order updates and deletes.

    The state store holds the latest change per key, including tombstones; the table holds only active ratings.
    """

    inputs = ("rating_changes",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "user_id bigint, item_id bigint, rating double, changed_at timestamp, change_id bigint"
        self.ratings = KeyedTable(spark, f"{path}/ratings", schema, USER_ITEM_KEY)

    def prepare(self, changes: DataFrame) -> DataFrame:
        column_mapping = {
            "updated_at": "changed_at",
            "source_id": "change_id",
            "removed": "deleted",
        }
        return latest_verdicts(changes_to_updates(changes)).withColumnsRenamed(
            column_mapping
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.ratings.commit(batch_id, batch)

    def result(self) -> DataFrame:
        return self.ratings.read()


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all rating lines and return the parsed ratings, one row per well-formed line.

    Output columns: `line_no`, `file_name`, `user_id`, `item_id`, `rating`.
    """
    return replay(IngestRatings(spark, scratch_path(spark, "ingest")), data_dir)


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all rating changes into an empty table and return the current ratings.

    Output columns: `user_id`, `item_id`, and the latest change's `rating`, `changed_at`, `change_id`.
    """
    return replay(
        CurrentRatings(spark, scratch_path(spark, "current-ratings")), data_dir
    )
