"""Tests that a verified stage is marked complete only if its read-back check passes. File corruption is simulated."""

import math

import pytest

from corater.plans import restart
from corater.plans.exchange import index_blocks, index_stage
from corater.sources import text
from corater.sources.folders import is_complete
from corater.sources.layouts import MODEL_SCORES
from tests.comparison import rows
from tests.examples import RATING_LINES, read_folder_lines, write_file


@pytest.fixture
def ratings_path(tmp_path):
    return write_file(tmp_path / "ratings.csv", RATING_LINES)


def test_stage_that_fails_verification_is_recomputed_on_next_run(
    spark, tmp_path, ratings_path, monkeypatch
):
    work_dir = tmp_path / "work"
    original_replace_folder = text.replace_folder
    corrupted_folders = []

    def duplicate_line_on_first_write(lines, folder, *args, **kwargs):
        original_replace_folder(lines, folder, *args, **kwargs)
        assert not is_complete(spark, folder)
        if folder not in corrupted_folders:
            corrupted_folders.append(folder)
            write_file(
                work_dir / folder / "part-99999",
                read_folder_lines(work_dir / folder)[:1],
            )

    monkeypatch.setattr(text, "replace_folder", duplicate_line_on_first_write)
    options = {"keep_scores": True, "ordered": True, "verify": True}
    for n_completed, stage in enumerate(restart.STAGES):
        with pytest.raises(RuntimeError, match=f"{stage} do not read back"):
            restart.run_stages(spark, ratings_path, str(work_dir), **options)
        completed_stages = tuple(
            name for name in restart.STAGES if is_complete(spark, str(work_dir / name))
        )
        assert completed_stages == restart.STAGES[:n_completed]
    assert restart.run_stages(spark, ratings_path, str(work_dir), **options) == [
        "recommendations"
    ]
    expected = [
        "1\t103,5.035534",
        "3\t102,3.4142137",
        "4\t102,1.0606601",
        "4\t103,1.0606601",
    ]
    assert read_folder_lines(work_dir / "recommendations") == expected


def test_run_stages_succeeds_with_no_ratings(spark, tmp_path):
    header_only_path = write_file(tmp_path / "ratings.csv", ["user,item,rating"])
    work_dir = str(tmp_path / "work")
    assert restart.run_stages(
        spark, header_only_path, work_dir, keep_scores=True, verify=True
    ) == list(restart.STAGES)
    assert (
        restart.run_stages(
            spark, header_only_path, work_dir, keep_scores=True, verify=True
        )
        == []
    )


def test_block_based_index_matches_line_based_index(spark, tmp_path):
    # The second user's lines span two parsed blocks and two files.
    data = [
        (-1, 1, "-Infinity"),
        *((2**62, item, item % 5 - 2.5) for item in range(60_000)),
        (3, 1, 0.0),
        (3, 2, 4.0),
    ]
    lines = [f"{user}\t{item},{score}" for user, item, score in data]
    for part_index, part_lines in enumerate([lines[:50_000], [], lines[50_000:]]):
        write_file(tmp_path / f"part-{part_index}", part_lines)
    expected = [(-1, 1, 1, math.inf), (3, 60_002, 2, 4.0), (2**62, 2, 60_000, 78_000.0)]
    assert (
        rows(index_blocks(spark, str(tmp_path)))
        == rows(index_stage(spark, str(tmp_path), MODEL_SCORES))
        == expected
    )
