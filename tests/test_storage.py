"""Tests for stored tables, scratch space and incremental update jobs."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from corater.plans import maintenance
from corater.plans.lists import publish_top_lists
from corater.sources import workspace
from corater.sources.folders import is_complete, replace_folder
from corater.sources.stored import KeyedTable, LogTable, publish, read_published
from corater.sources.tables import SchemaError, table_schema
from tests.comparison import rows
from tests.examples import RATINGS, get_file_mtimes, make_ratings_df


def day(day_of_month):
    return datetime(2025, 1, day_of_month, tzinfo=UTC)


def make_events_df(spark):
    events = [(n, *rating, day(10), day(10), None) for n, rating in enumerate(RATINGS)]
    return spark.createDataFrame(events, table_schema("rating_events"))


def make_changes_df(spark, *changes):
    """Build rating changes from (batch, day, user, item, rating) tuples. A rating of None marks a delete."""
    records = [
        (n, user, item, r, r is None, day(at), batch)
        for n, (batch, at, user, item, r) in enumerate(changes)
    ]
    return spark.createDataFrame(records, table_schema("rating_changes"))


def each_once(frame):
    return frame.drop("commit_no").distinct()


def with_injected_failure(frame):
    return frame.filter(raise_error("lost the cluster").cast("boolean"))


def test_failed_publish_preserves_previous_table(spark, tmp_path):
    path = str(tmp_path)
    invalid_ratings = [(None, 1, 1.0), (1, None, 1.0), (1, 1, float("nan"))]
    assert (
        publish_top_lists(
            make_ratings_df(spark, RATINGS + invalid_ratings), path
        ).n_skipped
        == 3
    )
    with pytest.raises(PySparkException):
        publish(with_injected_failure(spark.range(5)), path)
    with pytest.raises(SchemaError):
        publish_top_lists(spark.range(5), path)
    assert read_published(spark, path).count() == 4
    publish_top_lists(make_ratings_df(spark), path, top_k=1)
    assert read_published(spark, path).count() == 3


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), "id bigint")
    assert rows(table.read()) == []
    with pytest.raises(PySparkException):
        table.commit(3, with_injected_failure(spark.range(5)))
    assert not table.has(3) and rows(table.read()) == []
    table.commit(3, spark.range(2))
    table.commit(3, spark.range(9))
    with pytest.raises(ValueError, match="cannot follow"):
        table.commit(2, spark.range(9))
    assert rows(table.read()) == [(0,), (1,)]


def test_compaction_reduces_folders_read_without_changing_results(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], max_folders=3
    )
    commits = [
        [(1, 1, False), (2, 1, False)],
        [(1, 2, True)],
        [(2, None, False)],
        [(3, 4, False)],
        [(1, 5, False)],
    ]
    for commit_no, records in enumerate(commits):
        table.commit(
            commit_no,
            spark.createDataFrame(records, "key int, value int, deleted boolean"),
        )
    assert rows(table.read()) == [(1, 5), (2, None), (3, 4)]
    assert rows(table.read(before=2)) == [(2, 1)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "commits=0..3",
        "commit=4",
    }


def test_append_only_table_writes_each_row_once(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), "id bigint", max_folders=4)
    for commit_no in range(100):
        table.commit(commit_no, spark.range(commit_no, commit_no + 1, numPartitions=1))
    assert rows(table.read()) == [(commit_no,) for commit_no in range(100)]
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 100
    )


def test_compaction_bounds_folder_count_and_write_amplification(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), "id bigint", each_once, max_folders=4)
    for commit_no in range(24):
        table.commit(commit_no, spark.range(commit_no, commit_no + 1, numPartitions=1))
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert rows(table.read()) == [(commit_no,) for commit_no in range(24)]
    assert rows(table.added_since(21)) == [(21,), (22,), (23,)]
    assert spark.read.parquet(*map(str, tmp_path.glob("commits=*"))).count() <= 3 * 24


def test_read_scans_one_snapshot_and_subsequent_commits(spark, tmp_path):
    def get_input_folders(frame):
        return {Path(file).parent.name for file in frame.inputFiles()}

    table = LogTable(spark, str(tmp_path), "id bigint", each_once, max_folders=3)
    for commit_no in range(-1, 7):
        table.commit(commit_no, spark.range(commit_no, commit_no + 1, numPartitions=1))
    (tmp_path / "commits=-1..6").mkdir()
    assert get_input_folders(table.read()) == {"commits=-1..5", "commit=6"}
    assert get_input_folders(table.read(before=5)) == {
        "commits=-1..2",
        "commit=3",
        "commit=4",
    }
    for before in range(-1, 8):
        assert rows(table.read(before=before)) == [
            (commit_no,) for commit_no in range(-1, before)
        ]
    assert get_input_folders(table.added_since(-1)) == {
        f"commit={commit_no}" for commit_no in range(-1, 7)
    }


def test_catch_up_handles_partial_and_out_of_order_batches(spark, tmp_path):
    changes = make_changes_df(
        spark,
        (1, 20, 1, 101, 1.0),
        (2, 21, 1, 102, None),
        (2, 21, 1, 103, 2.0),
        (2, 9, 1, None, 2.0),
    )
    store = maintenance.RatingStore(spark, str(tmp_path))
    store.load_base(make_events_df(spark))
    for predicate in (
        "change_id IN (1, 3)",
        "change_id = 2",
        "batch_no = 1",
        "batch_no = 2",
    ):
        assert store.catch_up(changes.filter(predicate)) == 1
    assert rows(store.ratings().filter("user_id = 1"), "item_id", "rating") == [
        (101, 1.0),
        (103, 2.0),
    ]
    assert rows(store.quarantine.read(), "change_id") == [(3,)]


def test_counts_recover_from_interruption_after_ratings_merge(spark, tmp_path):
    store = maintenance.CountStore(spark, str(tmp_path))
    store.load_base(make_events_df(spark))
    store.histories.merge(make_changes_df(spark, (2, 20, 10, 104, None)))
    store.apply(make_changes_df(spark, (1, 20, 11, 105, 1.0)))
    assert rows(store.counts.read().filter("item_a > 103")) == [(105, 105, 1)]


def test_folder_is_marked_complete_when_committer_omits_success_marker(spark, tmp_path):
    stub_df = SimpleNamespace(
        sparkSession=spark, write=SimpleNamespace(save=lambda *args: None)
    )
    replace_folder(stub_df, str(tmp_path), "parquet")
    assert is_complete(spark, str(tmp_path))


def test_merge_resumes_at_first_unfinished_batch(spark, tmp_path):
    changes = make_changes_df(
        spark,
        (1, 20, 1, 101, None),
        (1, 20, None, 101, 1.0),
        (2, 15, 1, 101, 9.0),
        (3, 10, 1, 102, 7.0),
    )
    store = maintenance.RatingStore(spark, str(tmp_path))
    store.load_base(make_events_df(spark))
    store.merge(changes.filter("batch_no = 1"))

    resumed = maintenance.RatingStore(spark, str(tmp_path))
    assert resumed.catch_up(changes) == 2
    mtimes = get_file_mtimes(tmp_path)
    resumed.merge(changes.filter("batch_no = 2"))
    assert resumed.catch_up(changes) == 0 and get_file_mtimes(tmp_path) == mtimes
    assert rows(resumed.ratings().filter("user_id = 1"), "item_id", "rating") == [
        (102, 7.0)
    ]
    assert rows(resumed.quarantine.read(), "change_id") == [(1,)]


def test_count_update_writes_only_affected_pairs(spark, tmp_path):
    store = maintenance.CountStore(spark, str(tmp_path))
    store.load_base(make_events_df(spark))
    initial_counts = set(rows(store.counts.read()))
    changes = make_changes_df(
        spark, (1, 20, 10, 104, None), (1, 20, 10, 101, 1.0), (1, 20, 1, 102, 9.0)
    )
    for batch in (changes, changes, changes.union(changes)):
        store.apply(batch)
        assert set(rows(store.counts.read())) ^ initial_counts == {
            (104, 104, 1),
            (101, 101, 4),
            (101, 101, 5),
        }
    assert [
        spark.read.parquet(f"{tmp_path}/counts/commit={commit_no}").count()
        for commit_no in (1, 2)
    ] == [2, 0]


def test_merging_list_changes_produces_new_lists(spark, tmp_path):
    schema = "user_id bigint, item_id bigint, rnk bigint"
    table = maintenance.open_list_table(spark, str(tmp_path))
    table.upsert(0, spark.createDataFrame([(1, 1, 1), (1, 2, 2), (1, 3, 3)], schema))
    new_rows = [(1, 1, 1), (1, 3, 2), (1, 4, 3)]
    changes = maintenance.refresh_lists(table, spark.createDataFrame(new_rows, schema))
    assert rows(changes, "item_id", "change") == [
        (2, "delete"),
        (3, "move"),
        (4, "insert"),
    ]
    assert rows(table.read()) == new_rows
    maintenance.merge_list_changes(table, changes)
    assert rows(table.read()) == new_rows


def test_temporary_scratch_removes_only_its_own_files(spark):
    outer_df = workspace.materialize(spark.range(3), "kept")
    with workspace.temporary_scratch(spark):
        temp_file = Path(
            workspace.materialize(spark.range(3), "gone")
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert temp_file.exists() and temp_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not temp_file.exists() and outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.scratch_path(stub_session, "ratings")
