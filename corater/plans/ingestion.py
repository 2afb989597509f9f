"""Jobs that ingest text files into typed tables and quarantine malformed lines."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from corater.concurrency import map_concurrently, run_concurrently
from corater.operators.partitioning import lookup_join
from corater.sources.archive import restore
from corater.sources.stored import LogTable, write_table
from corater.sources.tables import read_table
from corater.sources.text import (
    RATING_COLUMNS,
    parse_catalog,
    parse_ratings,
    read_lines,
    read_numbered_lines,
)
from corater.sources.workspace import materialize, scratch_path

logger = logging.getLogger(__name__)

TYPED_RATINGS_SCHEMA = (
    "line_no bigint, file_name string, user_id bigint, item_id bigint, rating double"
)


class IngestionResult(NamedTuple):
    """DataFrames of the typed rows a load accepted and the lines it quarantined."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rating_lines(lines: DataFrame) -> IngestionResult:
    """Split (`line_no`, `file_name`, `line`) rows into typed ratings and raw rejected lines with a `reason`."""
    parsed = parse_ratings(lines)
    return IngestionResult(
        parsed.filter(isnull("reason")).select("line_no", "file_name", *RATING_COLUMNS),
        parsed.filter(isnotnull("reason")).select(
            "line_no", "file_name", "line", "reason"
        ),
    )


def load_rating_lines(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> IngestionResult:
    """Overwrite the ratings and quarantine tables, and reconcile their row counts against the input."""
    spark = lines.sparkSession
    accepted, rejected = validate_rating_lines(lines)
    written = run_concurrently(
        spark,
        lambda: write_table(accepted, table_path),
        lambda: write_table(rejected, quarantine_path),
    )
    n_accepted, n_rejected, n_read = map_concurrently(
        spark, lambda df: df.count(), [*written, lines]
    )
    if n_accepted + n_rejected != n_read:
        raise RuntimeError(
            f"Read {n_read} lines, but accepted {n_accepted} and rejected {n_rejected}."
        )
    logger.info("Accepted %d and rejected %d rating lines.", n_accepted, n_rejected)
    return IngestionResult(*written)


def load_valid_files(lines: DataFrame, table: LogTable, rejects_path: str) -> DataFrame:
    """Append new, fully valid files to a `TYPED_RATINGS_SCHEMA` table and return a validation result per file.

    The first malformed line of each rejected file is written to `rejects_path`.
    """
    parsed = parse_ratings(lines)
    validation_results = parsed.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count("reason").alias("n_malformed"),
        F.min(when(isnotnull("reason"), col("line_no"))).alias("first_bad_line"),
        (count("reason") == 0).alias("accepted"),
    )
    validation_results = materialize(validation_results, "verdicts")

    first_errors = validation_results.filter(~col("accepted")).select(
        "file_name", col("first_bad_line").alias("line_no")
    )
    rejected_lines = lines.join(first_errors, ["file_name", "line_no"], "left_semi")
    write_table(validate_rating_lines(rejected_lines).rejected, rejects_path)

    existing_files = table.read().select("file_name").distinct()
    new_files = (
        validation_results.filter("accepted")
        .select("file_name")
        .join(existing_files, "file_name", "left_anti")
    )
    table.commit(
        table.next_number(),
        parse_ratings(lookup_join(lines, new_files, ["file_name"], ["line_no"])),
    )

    loaded_counts = table.read().groupBy("file_name").agg(count("*").alias("n_loaded"))
    return validation_results.join(loaded_counts, "file_name", "left").fillna(
        {"n_loaded": 0}
    )


def load_rating_files(
    spark: SparkSession,
    ratings_path: str,
    table_path: str,
    rejects_path: str,
    *,
    strict: bool = False,
) -> None:
    """Load valid lines from ratings files into a typed table. If `strict`, append only new, fully valid files."""
    lines = read_numbered_lines(spark, ratings_path)
    if strict:
        load_valid_files(
            lines, LogTable(spark, table_path, TYPED_RATINGS_SCHEMA), rejects_path
        )
    else:
        load_rating_lines(lines, table_path, rejects_path)


def load_catalog(
    spark: SparkSession, catalog_path: str, table_path: str, quarantine_path: str
) -> IngestionResult:
    """Overwrite the typed catalog table (one row per listing) and the quarantine table (raw malformed lines)."""
    parsed = parse_catalog(read_lines(spark, catalog_path))
    return IngestionResult(
        write_table(parsed.filter(isnotnull("item_id")).select("item_id"), table_path),
        write_table(parsed.filter(isnull("item_id")).select("line"), quarantine_path),
    )


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating lines and return each line's parsed values or rejection reason.

    Columns: `line_no`, `user_id`, `item_id`, `rating`, `reason`. See `parse_ratings` for the reasons.
    """
    lines = read_table(spark, data_dir, "rating_lines")
    accepted, rejected = load_rating_lines(
        lines, scratch_path(spark, "ratings"), scratch_path(spark, "quarantine")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "line_no", *RATING_COLUMNS, "reason"
    )


def ingest_ratings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ratings, rejecting any file that contains a malformed line, and return a validation result per file.

    Columns: `file_name`, `n_lines`, `n_malformed`, `first_bad_line`, `accepted`, `n_loaded` (the file's row count
    in the target table).
    """
    table = LogTable(spark, scratch_path(spark, "ratings"), TYPED_RATINGS_SCHEMA)
    return load_valid_files(
        read_table(spark, data_dir, "rating_lines"),
        table,
        scratch_path(spark, "refusals"),
    )


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the catalog file into a typed table of item ids, keeping duplicate listings.

    Malformed lines are quarantined unchanged.
    """
    output_paths = scratch_path(spark, "catalog"), scratch_path(spark, "quarantine")
    return load_catalog(
        spark, *restore(spark, data_dir, "catalog"), *output_paths
    ).accepted
