"""Test writing ranked lists and reading them back. Corrupted lines are synthetic."""

import gzip
import math

import numpy as np
import pyarrow as pa
import pytest

from corater import rank_items, read_stage
from corater.settings import MAX_COPIED_BYTES
from corater.sources import lists
from corater.sources.folders import is_complete
from corater.sources.workspace import materialize
from tests.comparison import rows
from tests.examples import with_row_counter, read_folder_lines, write_file


def make_ranked_df(spark, n_entries=1000):
    """Build ranked lists of up to 150 entries for users 8 and up, with tied, integer, tiny, huge and infinite scores."""
    score = "CASE id WHEN 0 THEN 1e39 WHEN 1 THEN -1e39 WHEN 2 THEN -3 ELSE power(id % 7 - 3, 41) / 3e9 END"
    select_exprs = (
        "id DIV 150 + 8 AS user_id",
        "id AS item_id",
        f"double(float({score})) AS score",
    )
    return rank_items(spark.range(n_entries).selectExpr(*select_exprs))


@pytest.fixture
def small_files(monkeypatch):
    for name, value in {
        "_BLOCK_LINES": 100,
        "_FILE_BLOCKS": 1,
        "_PARSED_BYTES": 500,
    }.items():
        monkeypatch.setattr(lists, name, value)


@pytest.mark.parametrize(
    "options",
    [{}, {"verify": True}, {"ordered": True}, {"single_file": True, "verify": True}],
)
def test_round_trip_preserves_lists_and_ranks(
    large_scale_spark, tmp_path, small_files, options
):
    ranked_df = make_ranked_df(large_scale_spark)
    assert rows(lists.write_lists(ranked_df, str(tmp_path), **options)) == rows(
        ranked_df
    )
    assert rows(
        read_stage(large_scale_spark, str(tmp_path), "recommendations")
    ) == rows(ranked_df.drop("rnk"))
    assert {"8\t0,Infinity", "8\t1,-Infinity", "8\t2,-3.0", "8\t3,0.0"} <= set(
        read_folder_lines(tmp_path)
    )


def test_files_are_size_limited_and_sorted_without_splitting_lists(
    spark, tmp_path, small_files
):
    lists.write_lists(make_ranked_df(spark, 900), str(tmp_path), ordered=True)
    lines_per_file = [
        gzip.decompress(file.read_bytes()).splitlines()
        for file in sorted(tmp_path.glob("part-*"))
    ]
    users_per_file = [
        [int(line.split()[0]) for line in lines] for lines in lines_per_file
    ]
    assert users_per_file == [[user] * 150 for user in (10, 11, 12, 13, 8, 9)]


def test_large_file_is_sent_to_python_in_small_batches(
    large_scale_spark, tmp_path, monkeypatch
):
    def parse_with_size_check(batches):
        batches = list(batches)
        assert max(batch.nbytes for batch in batches) < 100_000
        return original_parse(batches)

    original_parse = lists._parse
    scores = np.random.default_rng(0).integers(10**6, size=50_000).tolist()
    expected = [
        (n // 20_000, n, float(score), n % 20_000 + 1) for n, score in enumerate(scores)
    ]
    text = "".join(f"{user}\t{item},{score}\n" for user, item, score, _ in expected)
    for name, content in {
        "part-0.gz": "",
        "part-1.gz": text,
        "part-2.gz": "9\t1,0.5\n",
    }.items():
        (tmp_path / name).write_bytes(gzip.compress(content.encode()))
    monkeypatch.setattr(lists, "_parse", parse_with_size_check)
    result_df = lists.read_lists(large_scale_spark, str(tmp_path))
    assert rows(result_df) == [*expected, (9, 1, 0.5, 1)]


def test_round_trip_preserves_digest_for_edge_case_scores():
    scores = [-math.nan, 2.0**100, 2.0**-140, -0.0]
    batch = pa.record_batch(
        {
            "user_id": [-1] * 4,
            "item_id": [5, 6, 7, 8],
            "score": scores,
            "rnk": [1, 2, 3, 4],
        }
    )
    (block,) = lists._spell([batch])
    (parsed,) = lists._parse(
        [
            pa.record_batch(
                {"path": ["part-0"], "content": block["line"].cast(pa.binary())}
            )
        ]
    )
    assert (
        block["line"][0].as_py().startswith("-1\t5,NaN\n")
        and lists._compute_digest(parsed) == block["digest"][0].as_py()
    )


def test_verified_lists_are_parsed_once_across_actions(spark, tmp_path, monkeypatch):
    n_fetched = spark.sparkContext.accumulator(0)
    read_files = lists._files
    monkeypatch.setattr(
        lists, "_files", lambda *args: with_row_counter(read_files(*args), n_fetched)
    )
    verified_df = lists.write_lists(make_ranked_df(spark), str(tmp_path), verify=True)
    assert verified_df.count() == len(verified_df.collect()) == 1000
    assert n_fetched.value == len(list(tmp_path.glob("part-*")))


@pytest.mark.parametrize(
    "tamper",
    [
        lambda lines: lines + ["1\t1,1.0"] * 2,
        lambda lines: lines[:-1],
        lambda lines: [lines[1], lines[0], *lines[2:]],
        lambda lines: [line.replace(",-3.0", ",-3.0000002") for line in lines],
    ],
    ids=["added twice", "lost", "swapped", "changed in the last bit"],
)
def test_verification_detects_corrupted_output(spark, tmp_path, monkeypatch, tamper):
    def read_tampered_copy(session, path):
        return read_files(
            session,
            write_file(
                tmp_path / "copy" / "part-0",
                tamper(read_folder_lines(tmp_path / "out")),
            ),
        )

    read_files = lists._files
    monkeypatch.setattr(lists, "_files", read_tampered_copy)
    with pytest.raises(RuntimeError, match="do not read back"):
        lists.write_lists(make_ranked_df(spark), str(tmp_path / "out"), verify=True)


def test_large_verified_lists_are_stored_only_as_text(spark, tmp_path, monkeypatch):
    def materialize_spy(df, label):
        materialized_columns.append(df.columns)
        return materialize(df, label)

    session = spark.newSession()
    materialized_columns = []
    out = str(tmp_path / "out")
    read_files = lists._files
    session.conf.set(MAX_COPIED_BYTES.key, 100)
    monkeypatch.setattr(lists, "materialize", materialize_spy)
    assert rows(lists.write_lists(make_ranked_df(session), out, verify=True)) == rows(
        make_ranked_df(session)
    )
    assert materialized_columns == [["digest"]] and is_complete(session, out)

    truncated_path = write_file(
        tmp_path / "copy" / "part-0", read_folder_lines(tmp_path / "out")[:-1]
    )
    monkeypatch.setattr(lists, "_files", lambda *_: read_files(session, truncated_path))
    with pytest.raises(RuntimeError, match="do not read back"):
        lists.write_lists(make_ranked_df(session), out, verify=True)
    assert not is_complete(session, out)
