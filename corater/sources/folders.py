"""File and folder helpers built on the Hadoop FileSystem API, so they support any URI that Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"
_NO_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# File name prefixes of data files and output committer metadata.
_OUTPUT_PREFIXES = ("part-", "_", ".part-", "._")


def replace_folder(
    rows: DataFrame, folder: str, file_format: str, *, mark: bool = True, **options: str
) -> None:
    """Overwrite `folder` with `rows`, and write a `_SUCCESS` marker once every task has committed.

    Raises `FileExistsError` if an unmarked folder contains unrelated files, so a mistyped path cannot cause data loss.
    Callers that still need to validate the output should pass `mark=False` and write the marker themselves.
    """
    spark = rows.sparkSession
    names_to_check = [] if is_complete(spark, folder) else children(spark, folder)
    if unexpected_names := [
        name for name in names_to_check if not name.startswith(_OUTPUT_PREFIXES)
    ]:
        raise FileExistsError(
            f"Will not replace {folder}: {unexpected_names[0]} is not the output of a job."
        )
    rows.write.save(
        folder, file_format, "overwrite", **(options if mark else options | _NO_MARKER)
    )
    # The output committer may be configured not to write a marker.
    if mark and not is_complete(spark, folder):
        mark_complete(spark, folder)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the `_SUCCESS` marker, creating the folder if needed."""
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/{_MARKER}")
    file_system.create(marker).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a `_SUCCESS` marker."""
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/{_MARKER}")
    return file_system.exists(marker)


def write_small_file(spark: SparkSession, file: str, text: str) -> None:
    """Create a small file containing `text`."""
    file_system, path = _resolve_hadoop_path(spark, file)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_small_file(spark: SparkSession, file: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, file)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def iter_complete_partitions(
    spark: SparkSession, parent: str, prefix: str
) -> Iterator[int]:
    """Yield N for each complete partition `parent/prefix=N` in descending order, checking markers lazily."""
    names = (
        name
        for name in children(spark, parent)
        if re.fullmatch(rf"{prefix}=-?[0-9]+", name)
    )
    partition_values = sorted(
        (int(name.removeprefix(f"{prefix}=")) for name in names), reverse=True
    )
    return (n for n in partition_values if is_complete(spark, f"{parent}/{prefix}={n}"))


def children(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the entries directly under `parent`, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, parent)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def depth(spark: SparkSession, folder: str) -> int:
    """Return the number of components in a folder's absolute path."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).depth()


def file_size(spark: SparkSession, file_uri: str) -> int:
    """Return the size in bytes of the file at `file_uri`."""
    file_system, path = _resolve_hadoop_path(spark, unquote(file_uri))
    return file_system.getFileStatus(path).getLen()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder."""
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete it when the context exits."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
