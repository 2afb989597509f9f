"""Shared infrastructure for streaming jobs: the file source, exactly-once output and replay of stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from corater.concurrency import map_concurrently
from corater.functions.arithmetic import hash_bucket
from corater.sources.folders import children, make_folder, move
from corater.sources.tables import read_table, table_schema
from corater.sources.workspace import scratch_path, temporary_scratch

# Streams keep state for every key they have seen, so the state store must not be limited by heap size.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_RANGES = 64


class StreamJob(ABC):
    """A streaming query whose checkpoint and output tables are stored under one `path`.

    Spark retries an incomplete micro-batch with the same id, and table commits are idempotent per id. A job can
    therefore be stopped or killed at any time without data loss or duplicates. The checkpoint and
    the tables must stay in sync: to start from scratch, use a new path.
    """

    # Input table names, in the same order as the folders passed to `start`.
    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming transformations, including any stateful operators."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of prepared rows to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(
        self, *input_dirs: str, interval: str | None = None, files_per_batch: int = 1000
    ) -> StreamingQuery:
        """Start streaming Parquet files from `input_dirs`.

        Trigger every `interval` or, without one, process all available files and stop. The state store defaults to
        RocksDB unless the session configures one.
        """
        for key, value in _STATE_DEFAULTS.items():
            self.spark.conf.set(key, self.spark.conf.get(key, value))
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        sources = zip(self.inputs, input_dirs, strict=True)
        streams = [
            reader.schema(table_schema(name)).parquet(input_dir)
            for name, input_dir in sources
        ]
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            writer.option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so streaming state is updated exactly once, however often `apply` reads the rows.
        with temporary_scratch(self.spark):
            path = scratch_path(self.spark, "batch")
            batch.write.parquet(path)
            self.apply(self.spark.read.schema(batch.schema).parquet(path), batch_id)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, emitting each key in the first micro-batch that contains it. State stores only the keys.

    `dropDuplicates` alone would shuffle every duplicate to the same task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            yield batch.take(
                indexed_keys.group_by(keys)
                .aggregate([("place", "min")])["place_min"]
                .to_numpy()
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def build_overlap_filter(periods: DataFrame, start: str, end: str) -> Column | None:
    """Build a filter for rows whose `start` to `end` columns span a value in `periods`. Return None if it is empty.

    The filter uses a few ranges, split at the widest gaps, so it is pushed down to the Parquet scan and a late event
    adds only nearby rows to the read. The values index time periods, so their count is bounded by the calendar.
    """
    indices = sorted(index for (index,) in periods.distinct().collect())
    if not indices:
        return None
    gaps = sorted(
        (gap for gap in pairwise(indices) if gap[1] - gap[0] > 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            indices[0],
            *(bound for gap in gaps[: _MAX_RANGES - 1] for bound in gap),
            indices[-1],
        ]
    )
    return reduce(
        or_,
        (
            (col(end) >= low) & (col(start) <= high)
            for low, high in zip(bounds[::2], bounds[1::2])
        ),
    )


def replay(job: StreamJob, data_dir: str, n_deliveries: int = 3) -> DataFrame:
    """Run a job over entire stored tables, as in a backfill, and return its result.

    Rows are hash-partitioned into `n_deliveries` deliveries and reach the input folders in no particular order. The
    job starts and stops once per delivery, so every delivery after the first resumes from the checkpoint.
    """
    spark = job.spark
    staging_dir = scratch_path(spark, "waiting")
    input_dir = scratch_path(spark, "inbox")

    def stage_table(name: str) -> None:
        table = read_table(spark, data_dir, name)
        bucketed = table.withColumn(
            "delivery", hash_bucket(n_deliveries, *table.columns)
        )
        bucketed.write.partitionBy("delivery").parquet(f"{staging_dir}/{name}")
        make_folder(spark, f"{input_dir}/{name}")

    map_concurrently(spark, stage_table, job.inputs)
    for partition in (f"delivery={i}" for i in range(n_deliveries)):
        for name in job.inputs:
            if partition in children(spark, f"{staging_dir}/{name}"):
                move(
                    spark,
                    f"{staging_dir}/{name}/{partition}",
                    f"{input_dir}/{name}/{partition}",
                )
        job.start(*(f"{input_dir}/{name}" for name in job.inputs)).awaitTermination()
    return job.result()
