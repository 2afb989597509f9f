"""Tests that a staged run resumes only when its inputs and options match those of its completed stages."""

import os
import shutil

import pytest

from corater.plans.restart import run_stages
from corater.sources.origins import fingerprint
from tests.examples import (
    CATALOG,
    RATING_LINES,
    get_file_mtimes,
    read_folder_lines,
    write_file,
)

N_UNSEEN = 11


@pytest.fixture(scope="module")
def stopped_run(spark, tmp_path_factory):
    """Run the pipeline through the weights stage and return the run's keyword arguments."""
    base_dir = tmp_path_factory.mktemp("stopped")
    run_kwargs = {
        "ratings_path": write_file(base_dir / "ratings.csv", RATING_LINES),
        "catalog_path": write_file(base_dir / "catalog.csv", CATALOG),
        "work_path": str(base_dir / "work"),
    }
    run_stages(spark, **run_kwargs, stop_after="weights")
    return run_kwargs


@pytest.fixture
def copy_of_run(stopped_run, tmp_path):
    """Return a factory that copies the work directory, ignoring the given patterns, and returns updated arguments."""

    def copy_run(*ignore_patterns):
        shutil.copytree(
            stopped_run["work_path"],
            tmp_path / "work",
            ignore=shutil.ignore_patterns(*ignore_patterns),
        )
        return stopped_run | {"work_path": str(tmp_path / "work")}

    return copy_run


def test_resume_rejects_changed_inputs_or_options_before_writing(
    spark, tmp_path, copy_of_run
):
    run_kwargs = copy_of_run("item_ratings")
    other_path = write_file(tmp_path / "other.csv", ["1,101,5.0"])
    cases = [
        ({"ratings_path": other_path}, "user_vectors was made with ratings"),
        (
            {"policy": "legacy"},
            "user_vectors was made with policy 'standard', not 'legacy'",
        ),
        ({"ordered": True}, "cooccurrence was made with ordered False"),
        ({"catalog_path": other_path}, "weights was made with catalog"),
        ({"catalog_path": None}, "weights was made with catalog .*, not 'none'"),
    ]
    mtimes = get_file_mtimes(tmp_path)
    for overrides, expected_error in cases:
        with pytest.raises(ValueError, match=expected_error):
            run_stages(spark, **run_kwargs | overrides)
    assert get_file_mtimes(tmp_path) == mtimes
    assert run_stages(spark, **run_kwargs) == ["item_ratings", "recommendations"]


def test_catalog_can_change_before_weights_are_written(spark, tmp_path, copy_of_run):
    overrides = {"catalog_path": write_file(tmp_path / "catalog.csv", [*CATALOG, 105])}
    assert run_stages(spark, **copy_of_run("weights") | overrides) == [
        "weights",
        "recommendations",
    ]
    assert (
        sum(
            "\t105," in line
            for line in read_folder_lines(tmp_path / "work" / "recommendations")
        )
        == 5
    )


@pytest.mark.parametrize(
    ("name", "check_origin"), [("expired.csv", True), ("copied.csv", False)]
)
def test_resumes_when_ratings_are_missing_or_origin_check_is_disabled(
    spark, tmp_path, copy_of_run, name, check_origin
):
    write_file(tmp_path / "copied.csv", RATING_LINES)
    run_kwargs = copy_of_run() | {
        "ratings_path": str(tmp_path / name),
        "check_origin": check_origin,
    }
    assert run_stages(spark, **run_kwargs) == ["recommendations"]
    assert len(read_folder_lines(tmp_path / "work" / "recommendations")) == N_UNSEEN


def test_external_user_vectors_replace_ratings_input(spark, tmp_path, copy_of_run):
    overrides = {"ratings_path": write_file(tmp_path / "ratings.csv", ["4,101,1.5"])}
    run_kwargs = copy_of_run("user_vectors", "item_ratings") | overrides
    write_file(tmp_path / "work" / "user_vectors" / "part-0", ["4\t101:1.5"])
    write_file(tmp_path / "work" / "user_vectors" / "_SUCCESS", [])
    assert run_stages(spark, **run_kwargs) == ["item_ratings", "recommendations"]
    assert read_folder_lines(tmp_path / "work" / "recommendations") == [
        "4\t102,1.0606601",
        "4\t103,1.0606601",
        "4\t104,0.0",
    ]


def test_fingerprint_detects_new_nested_files_and_same_size_edits(spark, tmp_path):
    fingerprints = [fingerprint(spark, str(tmp_path))]
    for mtime, (name, line) in enumerate(
        [("a", "1,1,1"), ("parts/b", "1,1,1"), ("a", "1,1,2")]
    ):
        os.utime(write_file(tmp_path / name, [line]), (mtime, mtime))
        fingerprints.append(fingerprint(spark, str(tmp_path)))
    assert (
        len(set(fingerprints)) == 4
        and fingerprint(spark, f"{tmp_path}/*") == fingerprints[-1]
    )
    assert fingerprint(spark, str(tmp_path / "missing")) is None
