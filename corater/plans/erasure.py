"""Erase closed accounts from stored ratings files and stage folders.

Each dataset containing lines from a closed account gets a clean copy, published only after read-back validation.
The originals are never modified or deleted, so an interrupted run cannot lose data. Erasure is complete only once the
data owner has replaced the originals with the copies.
"""

import logging
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    substring_index,
    when,
)

from corater.concurrency import map_concurrently
from corater.functions.parsing import parse_integer, pushdown_barrier
from corater.operators.partitioning import lookup_join
from corater.operators.ratings import tagged_union
from corater.sources.archive import restore_datasets
from corater.sources.datasets import LINE_ORDER, read_datasets, write_datasets
from corater.sources.folders import children, move, temporary_folder
from corater.sources.layouts import ITEM_RATINGS
from corater.sources.tables import read_table
from corater.sources.workspace import materialize, scratch_path

logger = logging.getLogger(__name__)

Source = Literal["ratings", "stages"]

_COMPRESSION = {"ratings": "none", "stages": "gzip"}
_ARCHIVES = {
    "ratings": ("rating_lines", "file_name"),
    "stages": ("stage_lines", "folder"),
}
_COUNT_COLUMNS = ("n_kept", "n_erased", "n_accounts")


def write_clean_copies(
    folders: Mapping[Source, str], members: DataFrame, output_path: str
) -> DataFrame:
    """Copy each dataset containing lines from non-members to `output_path/source/name`, omitting those lines.

    A dataset is a file or subfolder of one of the `folders`. The user ID is a line's first field (second in the
    `item_ratings` stage), even if the rest is malformed. Lines without a user ID are retained. Line text and order
    are preserved. A rerun writes only the unfinished outputs, and fails if the existing copies are stale.

    Returns one row per non-empty dataset: `source`, `name`, `n_kept`, `n_erased`, `n_accounts` (accounts erased), and
    the `path` of its clean version, which is the original if nothing was erased.
    """
    member_ids = members.select("user_id").distinct()

    def clean_source(source: Source) -> tuple[Source, DataFrame]:
        return source, _erase_from_source(
            source, folders[source], member_ids, output_path
        )

    return tagged_union(
        dict(map_concurrently(members.sparkSession, clean_source, folders)), "source"
    )


def erase_accounts(
    spark: SparkSession,
    members_path: str,
    output_path: str,
    ratings_path: str | None,
    stages_path: str | None,
) -> DataFrame:
    """Copy ratings files and stage folders, omitting users who are not in the Parquet members table.

    See `write_clean_copies`. The originals are left unchanged.
    """
    folders = {
        source: path
        for source, path in (("ratings", ratings_path), ("stages", stages_path))
        if path
    }
    if not folders:
        raise ValueError("Name a folder of ratings files, a folder of stages, or both.")
    return write_clean_copies(folders, spark.read.parquet(members_path), output_path)


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of erasing closed accounts on each archived ratings file and stage folder.

    Columns: `source`, `name`, `n_kept`, `n_erased`, `n_accounts`, from a run of `write_clean_copies`.
    """
    restore_path = scratch_path(spark, "stored")
    folders = {source: f"{restore_path}/{source}" for source in _ARCHIVES}

    def restore_source(source: Source) -> tuple[Source, DataFrame]:
        table, column = _ARCHIVES[source]
        lines = read_table(spark, data_dir, table)
        return source, restore_datasets(
            lines, column, folders[source], _COMPRESSION[source]
        )

    name_mapping = tagged_union(
        dict(map_concurrently(spark, restore_source, folders)), "source"
    )
    report = write_clean_copies(
        folders, read_table(spark, data_dir, "members"), scratch_path(spark, "clean")
    )
    return report.join(name_mapping, ["source", "name"]).select(
        "source", col("archived_name").alias("name"), *_COUNT_COLUMNS
    )


def _erase_from_source(
    source: Source, path: str, member_ids: DataFrame, output_path: str
) -> DataFrame:
    spark = member_ids.sparkSession
    target_path = f"{output_path}/{source}"
    user_summary = materialize(
        _summarise_by_user(
            _with_user_id(read_datasets(spark, path), source), member_ids
        ),
        "tally",
    )
    report = materialize(_summarise_by_dataset(user_summary), "datasets")
    # Safe to collect: at most one row per file, and Spark has already listed the files on the driver.
    affected = {
        row.name: (row.n_kept, 0, row.digest)
        for row in report.filter("n_erased > 0").collect()
    }

    def validate_copies(folder: str) -> None:
        actual_stats = _summarise_by_dataset(
            _summarise_by_user(
                _with_user_id(read_datasets(spark, folder), source), member_ids
            )
        ).collect()
        default_stats = dict.fromkeys(
            set(affected) & set(children(spark, folder)), (0, 0, 0)
        )
        if (
            default_stats
            | {row.name: (row.n_kept, row.n_erased, row.digest) for row in actual_stats}
            != affected
        ):
            raise RuntimeError(
                f"{folder} does not hold exactly the lines to be kept; choose a new output folder."
            )

    if affected and source in children(spark, output_path):
        validate_copies(target_path)
    elif affected:
        closed_accounts = materialize(
            user_summary.filter("is_closed").select("user_id").distinct(), "closed"
        )
        lines = _with_user_id(read_datasets(spark, path, list(affected)), source)
        retained_lines = lookup_join(
            lines, closed_accounts, ["user_id"], LINE_ORDER, "left_anti"
        )
        with temporary_folder(spark, output_path) as staging:
            write_datasets(
                retained_lines,
                LINE_ORDER,
                list(affected),
                f"{staging}/{source}",
                _COMPRESSION[source],
            )
            validate_copies(f"{staging}/{source}")
            move(spark, f"{staging}/{source}", target_path)
    for name in affected:
        logger.info("Replace %s/%s with %s/%s.", path, name, target_path, name)
    base_path = when(col("n_erased") > 0, target_path).otherwise(path)
    return report.select(
        "name", *_COUNT_COLUMNS, concat_ws("/", base_path, "name").alias("path")
    )


def _with_user_id(lines: DataFrame, source: Source) -> DataFrame:
    field = substring_index(substring_index("line", "\t", 1), ",", 1)
    if source == "stages":
        field = when(
            col("name") == ITEM_RATINGS.name, get(split("line", "[\t,:]", 3), 1)
        ).otherwise(field)
    return lines.select("*", pushdown_barrier(user_id=parse_integer(field)))


def _summarise_by_user(lines: DataFrame, member_ids: DataFrame) -> DataFrame:
    """Return `n_lines`, a checksum of their text (`digest`) and an `is_closed` flag per dataset and user."""
    line_stats = lines.groupBy("name", "user_id").agg(
        count("*").alias("n_lines"), F.sum(F.hash("line")).alias("digest")
    )
    with_membership = line_stats.join(
        member_ids.withColumn("is_member", lit(True)), "user_id", "left"
    )
    return with_membership.select(
        *line_stats.columns,
        (isnotnull("user_id") & isnull("is_member")).alias("is_closed"),
    )


def _summarise_by_dataset(user_summary: DataFrame) -> DataFrame:
    return user_summary.groupBy("name").agg(
        expr("sum(if(is_closed, 0, n_lines)) AS n_kept"),
        expr("sum(if(is_closed, n_lines, 0)) AS n_erased"),
        expr("count_if(is_closed) AS n_accounts"),
        expr("sum(if(is_closed, 0, digest)) AS digest"),
    )
