"""Scratch space that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from corater.sources.folders import temporary_folder

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Put scratch paths created in this context under a temporary folder, and delete it on exit.

    Use this for work that writes all its results before exiting, such as one micro-batch of a long-running stream.
    """
    with temporary_folder(spark, _scratch_folder(spark)) as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once, write it as Parquet to the shared folder and return a scan of it.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the table
    supports column pruning and counts from footer metadata, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _scratch_folder(spark: SparkSession) -> str:
    return _temporary_folder.get() or _shared_folder(spark).rstrip("/")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="corater-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
