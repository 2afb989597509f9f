"""A nine-row sample dataset that can be verified by hand at every stage, and helpers for text file directories."""

import gzip
from pathlib import Path

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

# User 4 has tied scores, item 104 co-occurs with no other item, and user 10 sorts differently as a string.
RATINGS = [
    (1, 101, 5.0),
    (1, 102, 3.0),
    (2, 101, 4.0),
    (2, 102, 2.0),
    (2, 103, 1.0),
    (3, 101, 2.0),
    (3, 103, 4.0),
    (4, 101, 1.5),
    (10, 104, 5.0),
]
RATING_LINES = [",".join(map(str, rating)) for rating in RATINGS]
CATALOG = [101, 102, 103, 104]


def make_ratings_df(spark: SparkSession, ratings=RATINGS) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            [*map(list, zip(*ratings, strict=True))], ["user_id", "item_id", "rating"]
        )
    )


def make_catalog_df(spark: SparkSession, items=CATALOG) -> DataFrame:
    return spark.createDataFrame(pa.table({"item_id": pa.array(items, pa.int64())}))


def collect_ranked_lists(
    recommendations: DataFrame,
) -> dict[int, list[tuple[int, float]]]:
    """Collect each user's items and scores (rounded to five decimals), asserting that ranks are consecutive from 1."""
    items_by_user = {}
    for row in sorted(recommendations.collect(), key=lambda row: row.rnk):
        items_by_user.setdefault(row.user_id, []).append(
            (row.item_id, round(row.score, 5))
        )
        assert row.rnk == len(items_by_user[row.user_id])
    return items_by_user


def with_row_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Pass rows through unchanged, adding their count to the accumulator each time they are computed."""
    return df.mapInArrow(
        lambda batches: (counter.add(len(batch)) or batch for batch in batches),
        df.schema,
    )


def write_file(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def read_folder_lines(directory: Path) -> list[str]:
    """Read the lines of a directory's part files in filename order, without using Spark."""
    lines = []
    for file in sorted(directory.glob("part-*")):
        content = (
            gzip.decompress(file.read_bytes())
            if file.suffix == ".gz"
            else file.read_bytes()
        )
        lines += content.decode().splitlines()
    return lines


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }
