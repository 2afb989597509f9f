"""Test the output, overwrite behaviour and reporting of file-based jobs. Malformed lines are synthetic."""

import math
import re
from pathlib import Path

import pytest
from corater.plans import exchange, ingestion, restart, stages
from corater.sources.layouts import ITEM_RATINGS, SCORES
from corater.sources.stored import LogTable
from corater.sources.text import read_numbered_lines, read_stage
from tests.comparison import rows
from tests.examples import (
    CATALOG,
    RATING_LINES,
    with_row_counter,
    get_file_mtimes,
    read_folder_lines,
    write_file,
)

CANDIDATE_LINES = [
    "1\t103,5.035534",
    "3\t102,3.4142137",
    "4\t102,1.0606601",
    "4\t103,1.0606601",
]


@pytest.fixture
def ratings_path(tmp_path):
    return write_file(tmp_path / "ratings.csv", ["user,item,rating", "", *RATING_LINES])


def test_does_not_overwrite_path_containing_unrelated_files(
    spark, tmp_path, ratings_path
):
    mtimes_before = get_file_mtimes(tmp_path)
    for output_path in (str(tmp_path), ratings_path):
        with pytest.raises(FileExistsError, match="ratings.csv"):
            stages.write_user_vectors(spark, ratings_path, output_path)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_stages_run_end_to_end_via_text_folders(spark, tmp_path, ratings_path):
    names = (
        "vectors",
        "counts",
        "by_item",
        "raw",
        "weights",
        "partials",
        "scores",
        "lists",
    )
    vectors, counts, by_item, raw, weights, partials, scores, lists = (
        str(tmp_path / name) for name in names
    )
    stages.write_user_vectors(spark, ratings_path, vectors)
    stages.write_cooccurrence(spark, vectors, counts)
    stages.write_item_ratings(spark, vectors, by_item)
    stages.write_count_weights(spark, counts, raw)
    stages.write_cosine_weights(
        spark, counts, write_file(tmp_path / "catalog.csv", CATALOG), weights
    )
    stages.write_partial_products(spark, by_item, weights, partials)
    stages.write_scores(spark, partials, scores)
    stages.write_ranked_scores(spark, scores, ratings_path, lists)

    lines = {name: read_folder_lines(tmp_path / name) for name in names}
    assert [len(lines[name]) for name in names] == [5, 10, 9, 10, 16, 36, 20, 11]
    assert (lines["vectors"][0], lines["vectors"][-1]) == (
        "1\t101:5.0,102:3.0",
        "10\t104:5.0",
    )
    assert (lines["by_item"][0], lines["by_item"][-1]) == ("101\t1:5.0", "104\t10:5.0")
    assert "101:102\t2" in lines["counts"] and sorted(lines["raw"]) == sorted(
        lines["counts"]
    )
    assert not list((tmp_path / "raw").glob("*.gz"))
    assert "1\t101,5.0" in lines["partials"] and "4\t101,1.5" in lines["scores"]
    assert [
        line.split("\t")[0] for line in lines["lists"]
    ] == "1 1 10 10 10 2 3 3 4 4 4".split()
    assert [
        line for line in lines["lists"] if not line.endswith(",0.0")
    ] == CANDIDATE_LINES


@pytest.mark.parametrize("n_finished", range(1, 5))
def test_restart_skips_completed_stages_and_reruns_incomplete_stage(
    spark, tmp_path, ratings_path, n_finished
):
    names = [stage for stage in restart.STAGES if stage != "scores"]
    work_dir = tmp_path / "work"
    completed = names[:n_finished]
    remaining = names[n_finished:]
    assert restart.run_stages(
        spark, ratings_path, str(work_dir), stop_after=completed[-1]
    ) == list(completed)
    mtimes_before = get_file_mtimes(tmp_path)
    write_file(work_dir / remaining[0] / "part-00000", ["101:104\t9", "104\t1:9.0"])

    assert restart.run_stages(spark, ratings_path, str(work_dir)) == list(remaining)
    assert sorted(read_folder_lines(work_dir / "recommendations")) == CANDIDATE_LINES
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert restart.run_stages(spark, ratings_path, str(work_dir)) == []


def test_staged_run_ranks_persisted_scores(either_spark, tmp_path, ratings_path):
    work_dir = tmp_path / "work"
    restart.run_stages(
        either_spark, ratings_path, str(work_dir), keep_scores=True, stop_after="scores"
    )
    write_file(work_dir / "scores" / "part-99999", ["10\t101,7.0"])
    assert restart.run_stages(
        either_spark, ratings_path, str(work_dir), keep_scores=True
    ) == ["recommendations"]
    assert sorted(read_folder_lines(work_dir / "recommendations")) == sorted(
        [*CANDIDATE_LINES, "10\t101,7.0"]
    )
    assert "4\t101,1.5" in read_folder_lines(work_dir / "scores")


@pytest.mark.parametrize("ordered", [False, True])
def test_partial_products_are_joined_once(spark, tmp_path, monkeypatch, ordered):
    n_joined = spark.sparkContext.accumulator(0)
    original_fn = stages.partial_products
    monkeypatch.setattr(
        stages,
        "partial_products",
        lambda *args: with_row_counter(original_fn(*args), n_joined),
    )
    ratings = write_file(tmp_path / "by_item", ["1\t7:2.0", "1\t8:3.0"])
    weights = write_file(tmp_path / "weights", ["1:1\t1", "1:2\t0.5"])
    partials_df = stages.write_partial_products(
        spark, ratings, weights, str(tmp_path / "out"), ordered=ordered
    )
    assert rows(partials_df) == [
        (7, 1, 1, 2.0),
        (7, 1, 2, 1.0),
        (8, 1, 1, 3.0),
        (8, 1, 2, 1.5),
    ]
    assert len(read_folder_lines(tmp_path / "out")) == n_joined.value == 4


def test_partial_products_without_sources_skip_materialization(
    spark, tmp_path, monkeypatch
):
    n_joined = spark.sparkContext.accumulator(0)
    original_fn = stages.partial_products
    monkeypatch.setattr(
        stages,
        "partial_products",
        lambda *args: with_row_counter(original_fn(*args), n_joined),
    )
    monkeypatch.delattr(stages, "materialize")
    ratings = write_file(tmp_path / "by_item", ["1\t7:2.0", "2\t7:4.0"])
    weights = write_file(tmp_path / "weights", ["1:3\t1", "2:3\t0.5"])
    partials_df = stages.write_partial_products(
        spark, ratings, weights, str(tmp_path / "out"), keep_sources=False
    )
    assert (
        rows(partials_df) == [(7, 3, 2.0)] * 2
        and read_folder_lines(tmp_path / "out") == ["7\t3,2.0"] * 2
    )
    assert n_joined.value == 2


def test_every_stage_can_write_in_key_order(many_tasks, tmp_path):
    vectors = write_file(
        tmp_path / "vectors" / "part-0",
        [f"{user}\t1:1,10:2,2:3,{user}:4" for user in (1, 10, 2, 21)],
    )
    names = ("counts", "raw", "weights", "partials", "scores")
    counts, raw, weights, partials, scores = (str(tmp_path / name) for name in names)
    stages.write_item_ratings(many_tasks, vectors, str(tmp_path / "by_item"))
    stages.write_cooccurrence(many_tasks, vectors, counts, ordered=True)
    stages.write_count_weights(many_tasks, counts, raw, ordered=True)
    stages.write_cosine_weights(many_tasks, counts, None, weights, ordered=True)
    stages.write_partial_products(
        many_tasks, str(tmp_path / "by_item"), weights, partials, ordered=True
    )
    stages.write_scores(many_tasks, partials, scores, ordered=True)
    for name in names:
        separator = "," if name in ("partials", "scores") else ":"
        keys = [
            separator.join(re.split("[\t:,]", line)[:2])
            for line in read_folder_lines(tmp_path / name)
        ]
        assert keys == sorted(keys) and len(set(keys)) == 16


def test_sort_stages_orders_lines_by_key(spark, tmp_path):
    write_file(
        tmp_path / "in" / "cooccurrence" / "part-0",
        ["1:5\t2", "cut", "010:5\t1", "1:5\t1"],
    )
    exchange.sort_stages(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert read_folder_lines(tmp_path / "out" / "cooccurrence") == [
        "10:5\t1",
        "1:5\t2",
        "1:5\t1",
    ]


def test_stage_failure_aborts_run(spark, tmp_path, ratings_path, monkeypatch):
    def raise_disk_full(*args, **kwargs):
        raise OSError("disk full")

    monkeypatch.setattr(restart, "write_cooccurrence", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        restart.run_stages(spark, ratings_path, str(tmp_path / "work"))
    assert [folder.name for folder in (tmp_path / "work").iterdir()] == ["user_vectors"]


def test_reload_overwrites_table_and_quarantine(spark, tmp_path, ratings_path):
    table = str(tmp_path / "table")
    quarantine = str(tmp_path / "quarantine")
    for _ in range(2):
        ingestion.load_rating_files(spark, ratings_path, table, quarantine)
    assert spark.read.parquet(table).count() == len(RATING_LINES)
    rejected = [
        (1, f"file:{ratings_path}", "user,item,rating", "user"),
        (2, f"file:{ratings_path}", "", "short"),
    ]
    assert rows(spark.read.parquet(quarantine)) == rejected


def test_strict_load_ingests_each_valid_file_once(spark, tmp_path):
    table = LogTable(spark, str(tmp_path / "table"), ingestion.TYPED_RATINGS_SCHEMA)

    def load():
        lines_df = read_numbered_lines(spark, str(tmp_path / "in"))
        report_df = ingestion.load_valid_files(
            lines_df, table, str(tmp_path / "refused")
        )
        return [
            (Path(file).name, n_loaded)
            for file, n_loaded in rows(report_df, "file_name", "n_loaded")
        ]

    write_file(tmp_path / "in" / "good", ["1,1,1", "1,1,1"])
    write_file(tmp_path / "in" / "mixed", ["2,2,2", "2,x,2", "2"])
    assert load() == load() == [("good", 2), ("mixed", 0)]
    assert rows(spark.read.parquet(str(tmp_path / "refused"))) == [
        (2, f"file:{tmp_path}/in/mixed", "2,x,2", "item")
    ]
    write_file(tmp_path / "in" / "mixed", ["2,2,2"])
    assert load() == [("good", 2), ("mixed", 1)]


def test_strict_load_distinguishes_same_file_name_in_different_folders(spark, tmp_path):
    table = str(tmp_path / "table")
    files = [write_file(tmp_path / n / "ratings.csv", [f"{n},1,1"]) for n in "12"]
    for file in files * 2:
        ingestion.load_rating_files(
            spark, file, table, str(tmp_path / "refused"), strict=True
        )
    assert rows(
        LogTable(spark, table, ingestion.TYPED_RATINGS_SCHEMA).read(), "user_id"
    ) == [(1,), (2,)]


def test_malformed_catalog_lines_are_quarantined_unchanged(spark, tmp_path):
    path = write_file(tmp_path / "catalog.csv", [" id ,title", "05,a", "5", "6\tb"])
    loaded = ingestion.load_catalog(
        spark, path, str(tmp_path / "table"), str(tmp_path / "quarantine")
    )
    assert (rows(loaded.accepted), rows(loaded.rejected)) == (
        [(5,), (5,)],
        [(" id ,title",), ("6\tb",)],
    )


def test_import_infers_layout_from_folder_name(spark, tmp_path):
    for folder in ("cooccurrence", "weights", "notes"):
        write_file(
            tmp_path / "stages" / folder / "part-0", ["1:2\t3", "1:2\t0.5", "cut"]
        )
    loaded = exchange.import_stages(
        spark, str(tmp_path / "stages"), str(tmp_path / "tables")
    )
    assert {name: table.n_skipped for name, table in loaded.items()} == {
        "cooccurrence": 2,
        "weights": 1,
    }
    assert rows(spark.read.parquet(str(tmp_path / "tables" / "weights"))) == [
        (1, 2, 0.5),
        (1, 2, 3.0),
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_export_normalizes_ids_and_sorts_by_key(spark, tmp_path, single_file):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stage_dfs = {
        layout: session.createDataFrame(
            list(enumerate(lines)), "line_no bigint, line string"
        )
        for layout, lines in {
            SCORES: ["2\t5,1", "010\t5,9", "cut", "10\t 5,2"],
            ITEM_RATINGS: ["10\t1:1", "2\t9:1", "+2\t1:1"],
        }.items()
    }
    unrelated_file = write_file(tmp_path / "weights" / "part-0", ["1:1\t1"])
    exchange.export_stages(stage_dfs, str(tmp_path), single_file=single_file)
    assert read_folder_lines(tmp_path / "scores") == [
        "10\t5,9.0",
        "10\t5,2.0",
        "2\t5,1.0",
    ]
    assert read_folder_lines(tmp_path / "item_ratings") == [
        "2\t9:1.0",
        "2\t1:1.0",
        "10\t1:1.0",
    ]
    assert (len(list((tmp_path / "scores").glob("part-*"))) == 1) == single_file
    assert unrelated_file in map(str, get_file_mtimes(tmp_path))
