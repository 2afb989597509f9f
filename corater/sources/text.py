"""Text readers and writers for ratings files, catalog files and stage folders."""

from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    raise_error,
    replace,
    size,
    split,
    substring_index,
    when,
)

from corater.functions.arithmetic import is_finite
from corater.functions.parsing import parse_integer, parse_number, pushdown_barrier
from corater.sources.folders import file_size, mark_complete, replace_folder
from corater.sources.layouts import LAYOUTS, Layout
from corater.sources.workspace import materialize

OnMalformed = Literal["fail", "drop"]

RATING_COLUMNS = ("user_id", "item_id", "rating")

# The fastest compression level cuts the time to write lists by 20% and increases their size by 10%.
_FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}

# Unlike the text writer, the CSV writer buffers before compressing, which saves a third of the time. No layout
# contains the separator. Override the session's maxRecordsPerFile so that no list is split across files.
_LINE_WRITE_OPTIONS = {
    "sep": "|",
    "lineSep": "\n",
    "maxRecordsPerFile": "0",
    **_FAST_GZIP,
}

_FEW_FILES = 64
_LARGE_GZIP_BYTES = 1 << 20


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a folder recursively, as one row per `line`. Compression is inferred from the extension.

    Gzip files are not splittable, but decompression is much faster than parsing. If there are too few large
    ones to keep the cluster busy, the lines are repartitioned across all tasks, which does not preserve order.
    """
    lines = _scan(spark, path).select(col("value").alias("line"))
    n_tasks = spark.sparkContext.defaultParallelism
    gzip_files = [file for file in lines.inputFiles() if file.endswith(".gz")]
    if len(gzip_files) > _FEW_FILES:
        return lines
    n_large = sum(file_size(spark, file) > _LARGE_GZIP_BYTES for file in gzip_files)
    return lines.repartition(n_tasks) if 0 < n_large < n_tasks / 2 else lines


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return `file_name` (a full URI), `line_no` (1-based per file) and `line`. Large files are read in parallel."""
    metadata_exprs = [
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
    ]
    lines = _scan(spark, path).selectExpr(
        *metadata_exprs, "monotonically_increasing_id() AS place", "value AS line"
    )
    lines = materialize(lines, "lines")
    splits = lines.groupBy("file_name", "split").agg(
        F.max("place").alias("last_place"), count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = splits.select(
        "file_name", "split", (last_line_no - col("last_place")).alias("shift")
    )
    return lines.join(offsets, ["file_name", "split"]).selectExpr(
        "file_name", "place + shift AS line_no", "line"
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Add `user_id`, `item_id`, `rating` and `reason` to lines of `user,item,rating[,anything]`.

    Tabs and commas both end a field. A malformed line has the first `reason` that applies (`short`,
    `user`, `item` or `rating`) and nulls in the three typed columns.
    """
    with_fields = lines.withColumn(
        "fields", split(replace("line", lit("\t"), lit(",")), ",", 4)
    )
    typed = with_fields.select(
        *lines.columns,
        pushdown_barrier(
            is_short=size("fields") < 3,
            user_id=parse_integer(get("fields", 0)),
            item_id=parse_integer(get("fields", 1)),
            rating=parse_number(get("fields", 2)),
        ),
    )
    reason = (
        when(col("is_short"), "short")
        .when(isnull("user_id"), "user")
        .when(isnull("item_id"), "item")
        .when(isnull("rating") | ~is_finite("rating"), "rating")
    )
    values = [when(reason.isNull(), col(name)).alias(name) for name in RATING_COLUMNS]
    return typed.select(*lines.columns, *values, reason.alias("reason"))


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Add `item_id`, parsed from the integer before the first comma, or null if the line is malformed."""
    return lines.select(
        "*", pushdown_barrier(item_id=parse_integer(substring_index("line", ",", 1)))
    )


def parse_valid_ratings(
    lines: DataFrame, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Return one typed rating per well-formed line."""
    parsed = parse_ratings(lines).withColumn("well_formed", isnull("reason"))
    return _handle_malformed(parsed, "ratings", on_malformed).select(*RATING_COLUMNS)


def parse_valid_catalog(
    lines: DataFrame, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Return one `item_id` per well-formed line, without deduplicating."""
    parsed = parse_catalog(lines).withColumn("well_formed", isnotnull("item_id"))
    return _handle_malformed(parsed, "catalog", on_malformed).select("item_id")


def read_ratings(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read headerless ratings files into `user_id`, `item_id` and `rating`."""
    return parse_valid_ratings(read_lines(spark, path), on_malformed)


def read_catalog(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read a headerless catalog file into `item_id`."""
    return parse_valid_catalog(read_lines(spark, path), on_malformed)


def read_stage(
    spark: SparkSession,
    path: str,
    layout: Layout | str,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Read a stage folder into the typed columns of its layout."""
    layout = _get_layout(layout)
    return _handle_malformed(
        layout.parse(read_lines(spark, path)), layout.name, on_malformed
    ).select(*layout.columns)


def order_for_export(
    rows: DataFrame, layout: Layout | str, *tie_breakers: str
) -> DataFrame:
    """Range-partition and sort rows so that the output files, in name order, are sorted by the layout's key."""
    return rows.orderBy(*_get_layout(layout).order(), *tie_breakers)


def write_stage(
    rows: DataFrame,
    path: str,
    layout: Layout | str,
    compression: str = "gzip",
    single_file: bool = False,
    verify: bool = False,
) -> DataFrame | None:
    """Overwrite the folder at `path` with the rows formatted as lines, preserving their order.

    `single_file` supports consumers that accept only one file. It writes everything in one task, so it is
    for small results only. `verify` reads the folder back and raises, without marking it complete, if the parsed rows
    differ from `rows`. The verified rows are materialized and returned, so callers do not have to parse them again.
    """
    layout = _get_layout(layout)
    spark = rows.sparkSession
    written = Observation()
    parsed = Observation()
    lines = (_observe_digest(rows, layout, written) if verify else rows).select(
        layout.line()
    )
    options = {"compression": compression, **_LINE_WRITE_OPTIONS}
    replace_folder(
        lines.coalesce(1) if single_file else lines,
        path,
        "csv",
        mark=not verify,
        **options,
    )
    if not verify:
        return None
    materialized = materialize(
        _observe_digest(read_stage(spark, path, layout, "drop"), layout, parsed),
        layout.name,
    )
    verify_and_mark_complete(spark, path, written, parsed)
    return materialized


def write_lines(
    lines: DataFrame,
    path: str,
    compression: str = "gzip",
    single_file: bool = False,
    file_rows: int = 0,
    mark: bool = True,
) -> None:
    """Overwrite `path` with the single string column of `lines`. `file_rows` caps rows per file; 0 means no limit."""
    options = {
        "compression": compression,
        "maxRecordsPerFile": str(file_rows),
        **_FAST_GZIP,
    }
    replace_folder(
        lines.coalesce(1) if single_file else lines, path, "text", mark=mark, **options
    )


def verify_and_mark_complete(
    spark: SparkSession, path: str, written: Observation, parsed: Observation
) -> None:
    """Mark a folder complete if the digests observed on write and on read match; otherwise raise `RuntimeError`."""
    if parsed.get != written.get:
        raise RuntimeError(
            f"The files in {path} do not read back as the rows that were written."
        )
    mark_complete(spark, path)


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """Read text recursively. By default Spark skips subfolders, such as a cleaned copy that replaced a ratings file."""
    return spark.read.option("recursiveFileLookup", True).text(path)


def _observe_digest(rows: DataFrame, layout: Layout, digest: Observation) -> DataFrame:
    """Attach an observation that sums the row hashes, leaving the rows unchanged."""
    hashed = rows.withColumn("row_hash", F.hash(*layout.values()))
    return hashed.observe(digest, F.sum("row_hash").alias("digest")).drop("row_hash")


def _get_layout(layout: Layout | str) -> Layout:
    if isinstance(layout, Layout):
        return layout
    if layout not in LAYOUTS:
        raise ValueError(
            f"Unknown layout {layout!r}; choose from {', '.join(LAYOUTS)}."
        )
    return LAYOUTS[layout]


def _handle_malformed(
    parsed: DataFrame, dataset: str, on_malformed: OnMalformed
) -> DataFrame:
    if on_malformed == "drop":
        return parsed.filter("well_formed")
    if on_malformed == "fail":
        failure = raise_error(concat(lit(f"Malformed {dataset} line: "), "line"))
        return parsed.filter(when(col("well_formed"), True).otherwise(failure))
    raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}.")
