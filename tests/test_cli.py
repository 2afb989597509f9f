"""Test the command-line interface."""

from pathlib import Path

import pytest

from corater import cli
from corater.streaming.ratings import IngestRatings
from tests.comparison import rows
from tests.examples import CATALOG, RATING_LINES, get_file_mtimes, write_file
from tests.odd_tables import write_rows


def test_recommend_then_show(spark, tmp_path, capsys):
    ratings = write_file(tmp_path / "r.csv", RATING_LINES)
    catalog = write_file(tmp_path / "c.csv", [*CATALOG, 105])
    checkpoints_before = get_file_mtimes(Path(spark.conf.get("spark.checkpoint.dir")))
    options = [
        "--catalog-path",
        catalog,
        "--policy",
        "legacy",
        "--top-k",
        "1",
        "--single-file",
    ]
    cli.main(["recommend", ratings, str(tmp_path / "out"), *options])
    cli.main(["show", str(tmp_path / "out"), "--lines", "3"])
    assert capsys.readouterr().out.splitlines() == [
        "1\t105,8.0",
        "10\t105,5.0",
        "2\t105,7.0",
    ]
    new_files = (
        get_file_mtimes(Path(spark.conf.get("spark.checkpoint.dir"))).keys()
        - checkpoints_before.keys()
    )
    assert not [file for file in new_files if file.suffix == ".parquet"]


def test_run_passes_options_to_job(spark, tmp_path, data_root):
    data_dir = str(data_root / "sf0.001")
    dates = ["2024-03-01", "2024-09-01"]
    cli.main(
        ["run", "backtest_model_age", data_dir, str(tmp_path), "--model-dates", *dates]
    )
    assert [
        str(day) for (day,) in rows(spark.read.parquet(str(tmp_path)), "model_date")
    ] == dates


def test_watch_processes_existing_files(spark, tmp_path):
    write_rows(
        tmp_path / "inbox",
        "rating_lines",
        [{"line_no": 1, "file_name": "f", "line": "1,2,3"}],
    )
    cli.main(["watch", "ingest", str(tmp_path / "job"), str(tmp_path / "inbox")])
    assert rows(IngestRatings(spark, str(tmp_path / "job")).result()) == [
        (1, "f", 1, 2, 3.0)
    ]


def test_every_command_prints_help(capsys):
    for command in [
        [],
        ["run"],
        *([name] for name in cli.COMMANDS),
        *(["run", name] for name in cli.discover_table_jobs()),
    ]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*command, "--help"])
        assert capsys.readouterr().out.startswith("usage: corater")
