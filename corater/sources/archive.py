"""Text files that are archived as tables, one row per line.

The lines can be parsed directly from the tables, or restored to files for jobs that take paths.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, sha2, when

from corater.concurrency import map_concurrently
from corater.functions.parsing import matches
from corater.sources.datasets import write_datasets
from corater.sources.layouts import COOCCURRENCE, WEIGHTS, Layout
from corater.sources.tables import read_table
from corater.sources.text import parse_valid_catalog, parse_valid_ratings, write_lines
from corater.sources.workspace import materialize, scratch_path

InputFile = Literal["ratings", "catalog"]

_INPUT_TABLES = {"ratings": "rating_lines", "catalog": "catalog_lines"}


def read_archived_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived ratings files into typed rows, dropping malformed lines."""
    return parse_valid_ratings(read_table(spark, data_dir, "rating_lines"), "drop")


def read_archived_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived catalog file into typed rows, dropping malformed lines."""
    return parse_valid_catalog(read_table(spark, data_dir, "catalog_lines"), "drop")


def read_archived_lines(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    """Read the raw lines of the archived stage folder for `layout`."""
    table = "model_lines" if layout in (COOCCURRENCE, WEIGHTS) else "stage_lines"
    return read_table(spark, data_dir, table).filter(col("folder") == layout.name)


def read_archived_stage(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    """Parse an archived stage folder into typed rows, dropping malformed lines."""
    return layout.rows(read_archived_lines(spark, data_dir, layout))


def restore(
    spark: SparkSession,
    data_dir: str,
    *datasets: Layout | InputFile,
    parent: str | None = None,
) -> list[str]:
    """Write each dataset as text to a folder named after it, and return the folder paths.

    Ratings and the catalog are uncompressed; stages use gzip. `parent` defaults to a new scratch directory.
    """
    parent = parent or scratch_path(spark, "restored")

    def write_dataset(dataset: Layout | InputFile) -> str:
        if isinstance(dataset, Layout):
            name = dataset.name
            lines = read_archived_lines(spark, data_dir, dataset)
            compression = "gzip"
        else:
            name = dataset
            lines = read_table(spark, data_dir, _INPUT_TABLES[dataset])
            compression = "none"
        write_lines(lines.select(_validated_line()), f"{parent}/{name}", compression)
        return f"{parent}/{name}"

    return map_concurrently(spark, write_dataset, datasets)


def restore_datasets(
    lines: DataFrame, name_col: str, path: str, compression: str
) -> DataFrame:
    """Write one dataset per value of `name_col` and return the mapping from `archived_name` to dataset `name`.

    Names that could be invalid or collide on some file systems are replaced with a hash; the rest are unchanged.
    """
    is_safe_name = matches(col(name_col), "[a-z0-9][a-z0-9_.-]{0,62}")
    name = (
        when(is_safe_name, col(name_col)).otherwise(sha2(name_col, 256)).alias("name")
    )
    names = materialize(
        lines.select(name_col)
        .distinct()
        .select(col(name_col).alias("archived_name"), name),
        "names",
    )
    dataset_names = [row.name for row in names.collect()]
    write_datasets(
        lines.select(name, "line_no", _validated_line()),
        ["line_no"],
        dataset_names,
        path,
        compression,
    )
    return names


def _validated_line() -> Column:
    """Replace line breaks and BOMs with U+FFFD, so that a reader cannot split the row or strip a leading BOM."""
    return regexp_replace(
        "line", "[\r\n\N{BYTE ORDER MARK}]", "\N{REPLACEMENT CHARACTER}"
    ).alias("line")
