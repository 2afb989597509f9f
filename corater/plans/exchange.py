"""Jobs that import and export stage datasets between text folders and typed tables."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from corater.concurrency import map_concurrently
from corater.operators.ranking import number_rows
from corater.operators.ratings import USER_ITEM_KEY, item_ratings, tagged_union
from corater.plans.inputs import LoadResult
from corater.sources.archive import read_archived_lines, restore
from corater.sources.folders import children
from corater.sources.layouts import (
    COOCCURRENCE,
    ITEM_RATINGS,
    LAYOUTS,
    PARTIALS,
    SCORES,
    USER_VECTORS,
    WEIGHTS,
    Layout,
)
from corater.sources.lists import read_run_stats
from corater.sources.stored import write_table
from corater.sources.text import (
    order_for_export,
    read_lines,
    read_numbered_lines,
    read_ratings,
    read_stage,
    write_lines,
    write_stage,
)
from corater.sources.workspace import materialize, scratch_path

logger = logging.getLogger(__name__)

_ARCHIVED_LAYOUTS: Sequence[Layout] = (
    USER_VECTORS,
    ITEM_RATINGS,
    PARTIALS,
    SCORES,
    COOCCURRENCE,
    WEIGHTS,
)


def import_stages(
    spark: SparkSession, stages_path: str, tables_path: str
) -> dict[str, LoadResult]:
    """Write a typed table for each subfolder of `stages_path` that is named after a layout; ignore the others.

    Returns the table and its malformed line count, keyed by folder name.
    """

    def import_stage(name: str) -> LoadResult:
        lines = read_lines(spark, f"{stages_path}/{name}")
        table = write_table(LAYOUTS[name].rows(lines), f"{tables_path}/{name}")
        n_malformed = lines.count() - table.count()
        logger.info("Folder %s has %d malformed lines.", name, n_malformed)
        return LoadResult(table, n_malformed)

    names = [name for name in children(spark, stages_path) if name in LAYOUTS]
    return dict(zip(names, map_concurrently(spark, import_stage, names), strict=True))


def export_stage(
    lines: DataFrame, layout: Layout, output_path: str, *, single_file: bool = False
) -> DataFrame:
    """Export the valid (`line_no`, `line`) rows globally sorted by the layout's key, with ids in plain decimal.

    Ties are broken by `line_no`. Returns each line's `sort_key` and 1-based output position `seq`.
    """
    parsed = materialize(layout.rows(lines, "line_no"), layout.name)
    numbered = number_rows(parsed, [*layout.order(), "line_no"], "seq")
    write_lines(
        numbered.orderBy("seq").select(layout.line()),
        output_path,
        single_file=single_file,
    )
    return numbered.select("line_no", layout.key_text().alias("sort_key"), "seq")


def export_stages(
    folders: Mapping[Layout, DataFrame], output_path: str, *, single_file: bool = False
) -> DataFrame:
    """Run `export_stage` for each dataset and union the results, tagged by `folder`.

    Each dataset is written to the subfolder named after its layout.
    """

    def export_folder(layout: Layout) -> tuple[str, DataFrame]:
        folder = f"{output_path}/{layout.name}"
        return layout.name, export_stage(
            folders[layout], layout, folder, single_file=single_file
        )

    spark = next(iter(folders.values())).sparkSession
    return tagged_union(dict(map_concurrently(spark, export_folder, folders)), "folder")


def sort_stages(
    spark: SparkSession,
    stages_path: str,
    output_path: str,
    *,
    single_file: bool = False,
) -> None:
    """Copy the valid lines of each subfolder that is named after a layout to `output_path`, sorted by key."""

    def sort_stage(name: str) -> None:
        parsed = LAYOUTS[name].rows(
            read_numbered_lines(spark, f"{stages_path}/{name}"), "file_name", "line_no"
        )
        sorted_df = order_for_export(parsed, name, "file_name", "line_no")
        write_stage(sorted_df, f"{output_path}/{name}", name, single_file=single_file)

    map_concurrently(
        spark,
        sort_stage,
        [name for name in children(spark, stages_path) if name in LAYOUTS],
    )


def index_stage(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Index a folder of gzip files by the leading id of each line.

    Columns: `lead_id`, `first_line`, `n_lines`, `total` (sum of absolute values). Lines are numbered from 1 across
    all files in file name order. Only the aggregates are shuffled.
    """
    # Gzip is not splittable, so one task reads each file and its lines get consecutive ids.
    position_exprs = ["_metadata.file_name", "monotonically_increasing_id() AS place"]
    parsed = layout.parse(
        spark.read.text(path).selectExpr(*position_exprs, "value AS line")
    )
    leading_col, *_, value_col = layout.columns
    abs_value_expr = (
        "aggregate(prefs, 0D, (sum, entry) -> sum + abs(entry.rating))"
        if value_col == "prefs"
        else f"abs({value_col})"
    )
    partial_stats = parsed.groupBy("file_name", col(leading_col).alias("lead_id")).agg(
        F.min("place").alias("place"),
        count("*").alias("n_lines"),
        expr(f"sum(double({abs_value_expr}))").alias("total"),
    )
    return _build_index(partial_stats)


def index_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Index `write_lists` or `write_score_blocks` output like `index_stage`, without creating a row per line."""
    return _build_index(read_run_stats(spark, path))


def read_tagged(spark: SparkSession, ratings_path: str, scores_path: str) -> DataFrame:
    """Union the valid lines of a ratings folder and a scores folder, with `tag` set to `S` and `W` respectively."""
    ratings = read_ratings(spark, ratings_path, "drop")
    scores = read_stage(spark, scores_path, SCORES, "drop")
    return tagged_union(
        {
            "S": ratings.toDF(*USER_ITEM_KEY, "value"),
            "W": scores.toDF(*USER_ITEM_KEY, "value"),
        },
        "tag",
    )


def load_stage_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived stage folders into one typed, long-format table with a row per line or history entry.

    Columns: `folder`, `user_id`, `item_id`, `other_item`, `value`. `user_id` is null for matrix rows, and
    `other_item` is null for all other rows.
    """
    stages_path = scratch_path(spark, "stages")
    restore(spark, data_dir, *_ARCHIVED_LAYOUTS, parent=stages_path)
    tables = import_stages(spark, stages_path, scratch_path(spark, "tables"))
    combined = tagged_union(
        {name: _to_common_schema(table.rows) for name, table in tables.items()},
        "folder",
    )
    return combined.select("folder", *USER_ITEM_KEY, "other_item", "value")


def export_sorted_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived stages in the key order downstream readers expect, and return each line's position.

    Partial products have no required order and are excluded. Columns: `folder`, `line_no`, `sort_key`, `seq`.
    """
    folders = {
        layout: read_archived_lines(spark, data_dir, layout)
        for layout in _ARCHIVED_LAYOUTS
        if layout is not PARTIALS
    }
    return export_stages(folders, scratch_path(spark, "export"))


def tag_ratings_and_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union observed ratings (tagged `S`) and stored scores (tagged `W`) into one long-format table.

    Columns: `tag`, `user_id`, `item_id`, `value`. There is one row per valid line, with no join or deduplication.
    """
    return read_tagged(spark, *restore(spark, data_dir, "ratings", SCORES))


def _build_index(partial_stats: DataFrame) -> DataFrame:
    """Merge partial aggregates by `lead_id` and convert per-file positions to global line numbers."""
    partial_stats = materialize(partial_stats, "index")
    file_stats = partial_stats.groupBy("file_name").agg(
        F.min("place").alias("start"), F.sum("n_lines").alias("size")
    )
    offsets = file_stats.selectExpr(
        "file_name", "sum(size) OVER (ORDER BY file_name) - size - start + 1 AS shift"
    )
    totals = (F.sum(name).alias(name) for name in ("n_lines", "total"))
    return (
        partial_stats.join(offsets, "file_name")
        .groupBy("lead_id")
        .agg(expr("min(place + shift) AS first_line"), *totals)
    )


def _to_common_schema(df: DataFrame) -> DataFrame:
    flattened = item_ratings(df) if "prefs" in df.columns else df
    *id_cols, value_col = flattened.columns
    column_mapping = {"item_a": "item_id", "item_b": "other_item"}
    return flattened.select(
        *id_cols, col(value_col).cast("double").alias("value")
    ).withColumnsRenamed(column_mapping)
