"""Rating count and mean rating per item over sliding seven-day windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, when

from corater.concurrency import run_concurrently
from corater.functions.arithmetic import explode_range
from corater.functions.instants import to_micros, micros_between, to_utc_date
from corater.operators.ratings import filter_dated_ratings
from corater.sources.stored import LogTable
from corater.sources.tables import table_schema
from corater.sources.workspace import scratch_path
from corater.streaming.job import StreamJob, deduplicate_stream, replay

WINDOW_DAYS = 7
MAX_DELAY = timedelta(hours=24)


class ItemTrends(StreamJob):
    """Aggregates deduplicated events into sliding `windows`, and routes late events to the `late` table.

    Lateness depends only on an event's own `rated_at` and `received_at`. With a watermark, it would depend on the
    other events in the micro-batch, and the aggregates would depend on arrival order.
    """

    inputs = ("rating_events",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "item_id bigint, window_start date, n_ratings bigint, total double"
        self.windows = LogTable(spark, f"{path}/windows", schema, _sum_window_totals)
        self.late = LogTable(spark, f"{path}/late", table_schema("rating_events"))

    def prepare(self, events: DataFrame) -> DataFrame:
        is_late = micros_between("rated_at", "received_at") > to_micros(MAX_DELAY)
        # Only the `late` table needs `review`, so null it out for on-time events to reduce shuffle size.
        flagged = filter_dated_ratings(events).withColumns(
            {"is_late": is_late, "review": when(is_late, col("review"))}
        )
        return deduplicate_stream(flagged, ["event_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        daily = batch.filter("NOT is_late").groupBy(
            "item_id", to_utc_date("rated_at").alias("day")
        )
        daily = daily.agg(count("*").alias("n_ratings"), F.sum("rating").alias("total"))
        partial_totals = daily.withColumn("age", explode_range(WINDOW_DAYS))
        window_totals = _sum_window_totals(
            partial_totals.withColumn("window_start", date_sub("day", "age"))
        )
        run_concurrently(
            self.spark,
            lambda: self.windows.commit(batch_id, window_totals),
            lambda: self.late.commit(batch_id, batch.filter("is_late")),
        )

    def result(self) -> DataFrame:
        return (
            self.windows.read()
            .withColumn("mean_rating", col("total") / col("n_ratings"))
            .drop("total")
        )


def stream_item_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full rating log and return seven-day aggregates per item and window start date.

    Output columns: `item_id`, `window_start`, `n_ratings`, `mean_rating`.
    """
    return replay(ItemTrends(spark, scratch_path(spark, "trends")), data_dir)


def _sum_window_totals(shares: DataFrame) -> DataFrame:
    grouped = shares.groupBy("item_id", "window_start")
    return grouped.agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("total").alias("total")
    )
