"""Tests for streaming jobs with late and duplicate rows, and a crash between a batch's write and its checkpoint."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from corater.sources.stored import LogTable
from corater.streaming.models import LiveLists, LiveSimilarity
from corater.streaming.outcomes import ImpressionOutcomes
from corater.streaming.ratings import CurrentRatings, IngestRatings
from corater.streaming.sessions import RatingSessions
from corater.streaming.trends import ItemTrends
from tests.comparison import rows
from tests.odd_tables import write_rows


def minute(offset):
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=offset)


def make_event(event_id, user=1, item=1, rating=5.0, at=0, delay=0):
    timestamps = {"rated_at": minute(at), "received_at": minute(at + delay)}
    return {
        "event_id": event_id,
        "user_id": user,
        "item_id": item,
        "rating": rating,
        **timestamps,
    }


def run(job, *input_batches):
    """Run the job on each input batch and return its result. Each batch fails once after committing and is replayed."""
    input_dirs = {name: Path(job.path, "inbox", name) for name in job.inputs}
    original_apply = job.apply

    def apply_and_crash(batch, batch_id):
        original_apply(batch, batch_id)
        raise OSError("killed")

    for index, input_batch in enumerate(input_batches):
        tables = (
            input_batch
            if isinstance(input_batch, dict)
            else {job.inputs[0]: input_batch}
        )
        for name, input_dir in input_dirs.items():
            write_rows(input_dir, name, tables.get(name, []), f"delivery-{index}")
        with patch.object(job, "apply", apply_and_crash), pytest.raises(
            StreamingQueryException, match="killed"
        ):
            job.start(*map(str, input_dirs.values())).awaitTermination()
        job.start(*map(str, input_dirs.values())).awaitTermination()
    return job.result()


def test_ingest_appends_each_line_exactly_once(spark, tmp_path):
    lines = [
        {"line_no": n, "file_name": "f", "line": line}
        for n, line in enumerate(["1,2,3", " cut,", "1,2,3"])
    ]
    job = IngestRatings(spark, str(tmp_path))
    assert rows(run(job, lines[:2], lines[2:])) == [
        (0, "f", 1, 2, 3.0),
        (2, "f", 1, 2, 3.0),
    ]
    assert rows(job.quarantine.read()) == [(1, "f", " cut,", "short")]


def test_stale_update_does_not_restore_deleted_rating(spark, tmp_path):
    def make_change(change_id, item, at, rating=None):
        ids = {"change_id": change_id, "user_id": 1, "item_id": item}
        return {
            **ids,
            "rating": rating,
            "removed": rating is None,
            "changed_at": minute(at),
        }

    batch_1 = [make_change(1, 1, 9), make_change(2, 2, 1, 4.0), make_change(3, 3, 1)]
    batch_2 = [
        make_change(4, 1, 5, 8.0),
        make_change(5, 2, 1),
        make_change(6, 3, 2, 6.0),
    ]
    assert rows(
        run(CurrentRatings(spark, str(tmp_path)), batch_1, batch_2), "item_id", "rating"
    ) == [(3, 6.0)]


def test_batch_writes_only_new_pairs(spark, tmp_path):
    job = LiveSimilarity(spark, str(tmp_path))
    result = run(
        job,
        [make_event(1), make_event(2, user=2)],
        [make_event(3), make_event(4, item=2)],
    )
    assert rows(result, "item_a", "item_b", "cnt") == [
        (1, 1, 2),
        (1, 2, 1),
        (2, 1, 1),
        (2, 2, 1),
    ]
    assert rows(
        spark.read.parquet(f"{job.counts.path}/commit=1"), "item_a", "item_b"
    ) == [(1, 2), (2, 1), (2, 2)]


def test_rated_item_is_removed_from_recommendations(spark, tmp_path):
    weights = spark.createDataFrame(
        [(1, 2, 0.5)], "item_a bigint, item_b bigint, weight double"
    )
    batch_1 = [make_event(n, user=n) for n in (1, 2, 3, 4)]
    batch_2 = [
        make_event(5, user=1, item=2),
        make_event(6, user=2, rating=8.0),
        make_event(7, user=3, rating=1.0),
    ]
    result = run(LiveLists(spark, str(tmp_path), weights), batch_1, batch_2)
    assert rows(result) == [(2, 2, 4.0, 1), (3, 2, 2.5, 1), (4, 2, 2.5, 1)]


def test_trends_quarantine_late_events_and_drop_duplicates(spark, tmp_path):
    on_time = make_event(1, delay=24 * 60)
    late = make_event(2, delay=24 * 60 + 1)
    job = ItemTrends(spark, str(tmp_path))
    result = run(job, [on_time, late], [on_time, late, make_event(3, rating=7.0)])
    assert rows(result) == [
        (1, minute(0).date() - timedelta(days=age), 2, 6.0) for age in range(6, -1, -1)
    ]
    assert rows(job.late.read(), "event_id") == [(2,)]


def test_late_event_merges_two_sessions(spark, tmp_path):
    batch_1 = [make_event(1, at=0), make_event(2, item=2, at=60), make_event(3, at=500)]
    batch_2 = [make_event(1, at=0), make_event(4, item=3, at=30), make_event(5, at=490)]
    result = (
        run(RatingSessions(spark, str(tmp_path)), batch_1, batch_2)
        .toArrow()
        .sort_by("started_at")
    )
    sessions = [tuple(session.values()) for session in result.to_pylist()]
    assert sessions == [
        (1, minute(0), minute(60), 3, [1, 2, 3]),
        (1, minute(490), minute(500), 2, [1]),
    ]


def test_late_impression_updates_attribution(spark, tmp_path):
    def make_impression(impression_id, at):
        return {
            "impression_id": impression_id,
            "user_id": 1,
            "item_id": 1,
            "shown_at": minute(at),
        }

    events = [make_event(1, at=10), make_event(2, at=-500), make_event(3, at=1435)]
    batch_1 = {"impressions": [make_impression(1, -600)], "rating_events": events}
    result = run(
        ImpressionOutcomes(spark, str(tmp_path)),
        batch_1,
        {"impressions": [make_impression(2, -5), make_impression(3, -700)]},
    )
    assert rows(result, "event_id", "impression_id", "delay_seconds") == [
        (1, 2, 900),
        (2, 1, 6000),
        (3, 2, 86400),
    ]


@pytest.mark.parametrize(
    "kind", [LiveSimilarity, LiveLists, RatingSessions, ImpressionOutcomes]
)
def test_batch_reads_stay_bounded_as_history_grows(spark, tmp_path, monkeypatch, kind):
    session, batch_stats = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("parquet.page.row.count.limit", "100")
    weights = session.createDataFrame(
        [(1, 2, 0.5)], "item_a bigint, item_b bigint, weight double"
    )
    job = kind(session, str(tmp_path), *[weights] * (kind is LiveLists))
    original_read = LogTable.read
    original_timeline = ImpressionOutcomes.timeline
    original_apply = job.apply
    for table in vars(job).values():
        if isinstance(table, LogTable):
            table.max_folders = 3

    def record_scan_metrics(scan):
        scan.collect()
        metrics = (
            scan._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
        )
        folders = {file.rpartition("/")[0] for file in scan.inputFiles()}
        batch_stats[-1].update(
            rows=metrics.apply("numOutputRows").value(), folders=len(folders)
        )
        return scan

    def instrumented_read(table, before=None, matching=None, where=None):
        record_scan_metrics(table._scan(table._runs(before)).filter(where))
        return original_read(table, before, matching, where)

    def instrumented_apply(batch, batch_id):
        batch_stats.append(Counter(rows=batch.count()))
        original_apply(batch, batch_id)

    # Each week adds 100 new users and one late event timestamped on the first day.
    for week in range(10):
        events = [
            make_event(n, user=n, at=week * 7 * 1440)
            for n in range(100 * week + 1, 100 * week + 101)
        ]
        write_rows(
            tmp_path / "rating_events",
            "rating_events",
            [*events, make_event(-week, item=week)],
            f"week-{week}",
        )
    write_rows(tmp_path / "impressions", "impressions", [])
    monkeypatch.setattr(LogTable, "read", instrumented_read)
    monkeypatch.setattr(
        ImpressionOutcomes,
        "timeline",
        lambda *args: record_scan_metrics(original_timeline(*args)),
    )
    monkeypatch.setattr(job, "apply", instrumented_apply)
    query = job.start(*(str(tmp_path / name) for name in job.inputs), files_per_batch=1)
    query.awaitTermination()
    assert len(batch_stats) == 10
    # A batch reads its own rows and at most two Parquet pages per folder, although the history exceeds 1,000 rows.
    assert (
        max(stats["rows"] for stats in batch_stats) <= 700
        and max(stats["folders"] for stats in batch_stats) <= 3
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("timeline/*/*.parquet")
        )
        <= 10 * 101
    )
    assert all(
        "rocksdb" in str(state.customMetrics)
        for state in query.lastProgress.stateOperators
    )
