"""Tests for reading and writing the text formats. The malformed lines are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import spark_partition_id

from corater.sources import text
from corater.sources.layouts import SCORES
from tests.comparison import rows
from tests.examples import with_row_counter, read_folder_lines, write_file

ACCEPTED = {
    "1\t102\t3.0": (1, 102, 3.0),
    "2\t101,4.0": (2, 101, 4.0),
    "2,102,2.0,extra": (2, 102, 2.0),
    "6,101,-1": (6, 101, -1.0),
    "007,0101,7.5E-1": (7, 101, 0.75),
    " 5 ,+101, 2.0 ": (5, 101, 2.0),
    "3000000000,101,1.0": (3_000_000_000, 101, 1.0),
}
REJECTED = {
    "": "short",
    "3,101": "short",
    "user_id,item_id,rating": "user",
    "9223372036854775808,1,1": "user",
    "3,,4.0": "item",
    '3,"1",4.0': "item",
    "3,101,": "rating",
    "8,101,NaN": "rating",
    "8,101,1e999": "rating",
    "8,101,1d": "rating",
}


def test_parse_ratings_returns_values_or_rejection_reason(spark, tmp_path):
    path = write_file(tmp_path / "ratings.csv", [*ACCEPTED, *REJECTED])
    parsed = {
        line: tuple(fields)
        for line, *fields in text.parse_ratings(text.read_lines(spark, path)).collect()
    }
    assert parsed == {
        **{line: (*values, None) for line, values in ACCEPTED.items()},
        **{line: (None, None, None, reason) for line, reason in REJECTED.items()},
    }


@pytest.mark.parametrize(
    ("read", "line", "expected"),
    [
        (text.read_ratings, "1,101,5", (1, 101, 5.0)),
        (text.read_catalog, '0101,"A title, quoted"', (101,)),
        (
            lambda spark, path, *mode: text.read_stage(spark, path, "scores", *mode),
            "1\t101,44.0",
            (1, 101, 44.0),
        ),
    ],
)
def test_malformed_line_raises_unless_dropped(spark, tmp_path, read, line, expected):
    path = write_file(tmp_path / "input", ["a header", line])
    assert rows(read(spark, path, "drop")) == [expected]
    with pytest.raises(PySparkException, match="Malformed .* line: a header"):
        read(spark, path).count()


def test_read_ratings_handles_crlf_line_endings(spark, tmp_path):
    path = write_file(tmp_path / "ratings.csv", ["1,2,3\r", "4,5,6\r"])
    assert rows(text.read_ratings(spark, path)) == [(1, 2, 3.0), (4, 5, 6.0)]


def test_large_gzip_file_is_repartitioned_to_default_parallelism(spark, tmp_path):
    scores = spark.range(100_000).selectExpr(
        "xxhash64(id) AS user_id", "xxhash64(-id) AS item_id", "1D AS score"
    )
    text.write_stage(scores, str(tmp_path / "a folder"), SCORES, single_file=True)
    loaded_scores = text.read_stage(spark, str(tmp_path / "a folder"), SCORES)
    partition_sizes = [
        count for _, count in rows(loaded_scores.groupBy(spark_partition_id()).count())
    ]
    assert (
        len(partition_sizes) == spark.sparkContext.defaultParallelism
        and sum(partition_sizes) == 100_000
    )


def test_lines_are_numbered_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    for name in "ab":
        write_file(tmp_path / name, range(1, 301))
    expected = [
        (f"file:{tmp_path}/{name}", line_no, str(line_no))
        for name in "ab"
        for line_no in range(1, 301)
    ]
    assert rows(text.read_numbered_lines(session, str(tmp_path))) == expected


def test_weights_are_formatted_as_floats_except_zero_and_one(spark, tmp_path):
    weight_rows = [(1, 1, 1.0), (1, 2, 0.5**0.5), (10, 5, 0.0)]
    weights = spark.createDataFrame(
        weight_rows, "item_a bigint, item_b bigint, weight double"
    )
    text.write_stage(
        text.order_for_export(weights, "weights"), str(tmp_path), "weights"
    )
    assert read_folder_lines(tmp_path) == ["10:5\t0", "1:1\t1", "1:2\t0.70710677"]


@pytest.mark.parametrize(("single_file", "n_files"), [(False, 3), (True, 1)])
def test_part_files_preserve_global_sort_order(spark, tmp_path, single_file, n_files):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scores = session.range(200).selectExpr(
        "id AS user_id", "5 AS item_id", "1.5D AS score"
    )
    text.write_stage(
        text.order_for_export(scores, SCORES),
        str(tmp_path),
        SCORES,
        single_file=single_file,
    )
    assert read_folder_lines(tmp_path) == [
        f"{user}\t5,1.5" for user in sorted(map(str, range(200)))
    ]
    assert len(list(tmp_path.glob("part-*.gz"))) == n_files


@pytest.mark.parametrize("layout", [SCORES, "recommendations"])
def test_verification_detects_extra_line_added_twice(
    spark, tmp_path, monkeypatch, layout
):
    original_replace_folder = text.replace_folder

    def write_and_corrupt(*args, **kwargs):
        original_replace_folder(*args, **kwargs)
        write_file(tmp_path / "part-99999", ["1\t1,1.0"] * 2)

    monkeypatch.setattr(text, "replace_folder", write_and_corrupt)
    scores = spark.range(3).selectExpr("id AS user_id", "5 AS item_id", "1.5D AS score")
    with pytest.raises(RuntimeError, match="do not read back"):
        text.write_stage(scores, str(tmp_path), layout, verify=True)


def test_verification_detects_unparseable_value(spark, tmp_path):
    scores = spark.sql(
        "SELECT 1L AS user_id, 5L AS item_id, double('Infinity') AS score"
    )
    with pytest.raises(RuntimeError, match="do not read back"):
        text.write_stage(scores, str(tmp_path), SCORES, verify=True)


@pytest.mark.parametrize("layout", [SCORES, "recommendations"])
def test_verified_write_scans_output_once_across_actions(
    spark, tmp_path, monkeypatch, layout
):
    n_read = spark.sparkContext.accumulator(0)
    read_text = DataFrameReader.text
    monkeypatch.setattr(
        DataFrameReader,
        "text",
        lambda reader, path: with_row_counter(read_text(reader, path), n_read),
    )
    scores = spark.range(30).selectExpr(
        "id AS user_id", "5L AS item_id", "1.5D AS score"
    )
    verified_scores = text.write_stage(scores, str(tmp_path), layout, verify=True)
    assert (
        rows(verified_scores, *scores.columns) == rows(scores)
        and verified_scores.count() == n_read.value == 30
    )


def test_unknown_options_raise_value_error(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown layout"):
        text.read_stage(spark, str(tmp_path), "ranks")
    with pytest.raises(ValueError, match="on_malformed"):
        text.read_ratings(spark, str(tmp_path), "ignore")
