"""Test which data user erasure copies, retains and leaves unchanged. Accounts and malformed lines are synthetic."""

import shutil

import pytest

from corater.plans import erasure
from corater.sources.text import read_numbered_lines, read_ratings
from tests.comparison import rows
from tests.examples import get_file_mtimes, read_folder_lines, write_file

SPECIAL_CHARS_FILE_NAME = "größe +50% [1].csv"


def members(spark, *user_ids):
    return spark.createDataFrame([(user_id,) for user_id in user_ids], "user_id bigint")


def test_copies_only_affected_datasets_preserving_text_and_order(
    either_spark, tmp_path
):
    part_lines = [f"{i % 3},{-i},1" for i in range(300)]
    write_file(
        tmp_path / "ratings" / SPECIAL_CHARS_FILE_NAME,
        ["user,item", " 007 ,cut", "2\t9,1", "", "7", "+1,7,3", "8:1,1,1"],
    )
    write_file(tmp_path / "ratings" / "item_ratings", ["1,7,1"])
    # Spark reads the larger file first.
    write_file(tmp_path / "ratings" / "parts" / "part-0", part_lines[:50])
    write_file(tmp_path / "ratings" / "parts" / "part-1", part_lines[50:])
    write_file(
        tmp_path / "stages" / "item_ratings" / "part-0",
        ["7\t1:5.0", "1\t7:5.0", "1\t8", "9"],
    )
    write_file(tmp_path / "stages" / "scores" / "part-0", ["7\t1,0.5", "7\t1,0.5"])
    write_file(tmp_path / "stages" / "weights" / "part-0", ["7:8\t1"])
    mtimes_before = get_file_mtimes(tmp_path)
    out = tmp_path / "out"
    folders = {source: str(tmp_path / source) for source in ("ratings", "stages")}

    report_df = erasure.write_clean_copies(
        folders, members(either_spark, 1, 2, 2, None), str(out)
    )

    assert sorted(map(tuple, report_df.collect())) == [
        (
            "ratings",
            SPECIAL_CHARS_FILE_NAME,
            5,
            2,
            1,
            f"{out}/ratings/{SPECIAL_CHARS_FILE_NAME}",
        ),
        ("ratings", "item_ratings", 1, 0, 0, f"{tmp_path}/ratings/item_ratings"),
        ("ratings", "parts", 200, 100, 1, f"{out}/ratings/parts"),
        ("stages", "item_ratings", 2, 2, 2, f"{out}/stages/item_ratings"),
        ("stages", "scores", 0, 2, 1, f"{out}/stages/scores"),
        ("stages", "weights", 1, 0, 0, f"{tmp_path}/stages/weights"),
    ]
    assert {
        str(folder.relative_to(out)): read_folder_lines(folder)
        for folder in out.glob("*/*/")
    } == {
        f"ratings/{SPECIAL_CHARS_FILE_NAME}": [
            "user,item",
            "2\t9,1",
            "",
            "+1,7,3",
            "8:1,1,1",
        ],
        "ratings/parts": [line for line in part_lines if not line.startswith("0,")],
        "stages/item_ratings": ["7\t1:5.0", "9"],
        "stages/scores": [],
    }
    assert {file.suffix for file in out.glob("stages/*/part-*")} == {".gz"}
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_readers_accept_clean_copy_folder_in_place_of_original_file(spark, tmp_path):
    write_file(tmp_path / "in" / "a.csv", ["1,5,3", "2,5,4"])
    erasure.write_clean_copies(
        {"ratings": str(tmp_path / "in")}, members(spark, 1), str(tmp_path / "out")
    )
    write_file(tmp_path / "swapped" / "b.csv", ["1,6,2"])
    shutil.copytree(
        tmp_path / "out" / "ratings" / "a.csv", tmp_path / "swapped" / "a.csv"
    )
    assert rows(read_ratings(spark, str(tmp_path / "swapped"))) == [
        (1, 5, 3.0),
        (1, 6, 2.0),
    ]
    assert rows(read_numbered_lines(spark, str(tmp_path / "swapped")), "line") == [
        ("1,5,3",),
        ("1,6,2",),
    ]


def test_invalid_copy_is_not_published_and_rerun_succeeds(
    many_tasks, tmp_path, monkeypatch
):
    lines = [f"{i % 3},{-i},1" for i in range(90)]
    write_file(tmp_path / "in" / "ratings.csv", lines)
    original_write = erasure.write_datasets
    out = tmp_path / "out"

    def run_erasure(*member_ids, folder=tmp_path / "in"):
        return erasure.write_clean_copies(
            {"ratings": str(folder)}, members(many_tasks, *member_ids), str(out)
        )

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="lines to be kept"
    ):
        patch.setattr(
            erasure,
            "write_datasets",
            lambda df, *args: original_write(df.filter("line != '1,-1,1'"), *args),
        )
        run_erasure(1, 2)
    assert not list(out.iterdir())

    assert rows(run_erasure(1, 2), "n_kept", "n_erased") == [(60, 30)]
    assert read_folder_lines(out / "ratings" / "ratings.csv") == [
        line for line in lines if not line.startswith("0,")
    ]
    assert len(list(out.glob("ratings/ratings.csv/part-*"))) > 1
    mtimes_after_publish = get_file_mtimes(tmp_path)
    assert rows(run_erasure(1, 2), "n_kept", "n_erased") == [(60, 30)]
    assert rows(run_erasure(1, 2, folder=out / "ratings"), "n_kept", "n_erased") == [
        (60, 0)
    ]
    with pytest.raises(RuntimeError, match="new output folder"):
        run_erasure(1)
    assert get_file_mtimes(tmp_path) == mtimes_after_publish
