"""Read and write any number of text datasets in one job, each a file or subfolder of a common parent."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sha2,
    split,
    url_decode,
)

from corater.sources.folders import children, depth, mark_complete, move

# Sort columns from `read_datasets` that restore a dataset's original line order.
LINE_ORDER = ("file_path", "file_block_start", "place")


def read_datasets(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read each `line` with its dataset `name` and the `LINE_ORDER` columns, optionally filtering to `names`."""
    segment = split(
        regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?/", ""), "/"
    )[depth(spark, path)]
    name = url_decode(replace(segment, lit("+"), lit("%2B")))
    lines = spark.read.text(path, recursiveFileLookup=True)
    return (lines if names is None else lines.filter(name.isin(list(names)))).select(
        name.alias("name"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )


def write_datasets(
    lines: DataFrame,
    order: Sequence[str],
    names: Sequence[str],
    path: str,
    compression: str,
) -> None:
    """Create `path` with one subfolder per entry in `names`, holding the lines with that `name` sorted by `order`.

    Lines are range-partitioned, so a large dataset is spread across many tasks. Empty datasets get an empty subfolder.
    """
    spark, order = lines.sparkSession, ["key", *order]
    keyed_lines = lines.withColumn("key", sha2("name", 256)).drop("name")
    sorted_lines = (
        keyed_lines.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("key", "line")
    )
    sorted_lines.write.partitionBy("key").text(path, compression)
    written_partitions = set(children(spark, path))
    for name in names:
        if (
            partition := f"key={hashlib.sha256(name.encode()).hexdigest()}"
        ) in written_partitions:
            move(spark, f"{path}/{partition}", f"{path}/{name}")
        mark_complete(spark, f"{path}/{name}")
