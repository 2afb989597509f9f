"""Test reply tree reconstruction from quoted text. All chat turns are synthetic."""

import random
import textwrap

import pytest

from corater.llm import format_chats, jobs, quote_sources, thread_messages, threads
from corater.llm.corpus import read_corpus_table
from tests.comparison import rows
from tests.llm.corpora import random_text, has_python_operator, with_conflicting_columns


def run_thread_messages(spark, messages):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return thread_messages(
        with_conflicting_columns(spark.createDataFrame(messages, schema))
    )


def make_conversation_rows(*texts):
    return [(1, turn, "user", text) for turn, text in enumerate(texts)]


def test_reconstructs_random_tree_from_rewrapped_quotes(either_spark):
    rng = random.Random(0)
    bodies = [
        f"{random_text(turn, 9)}. {random_text(-turn - 1, 7)}?\n\nThanks."
        for turn in range(60)
    ]
    parents = [None, *(rng.randrange(max(turn - 4, 0), turn) for turn in range(1, 60))]

    def build_quote(turn, level):
        if turn is None or level > 3:
            return ""
        rewrapped = "\n\n".join(
            textwrap.fill(paragraph.upper(), 25)
            for paragraph in bodies[turn].split("\n\n")
        )
        return (
            build_quote(parents[turn], level + 1)
            + textwrap.indent(rewrapped, rng.choice(["> ", ">"]) * level)
            + "\n"
        )

    texts = [
        bodies[0],
        *(
            f"Kim wrote:\n{build_quote(parents[turn], 1)}\n{bodies[turn]}"
            for turn in range(1, 60)
        ),
    ]
    threaded_df = run_thread_messages(either_spark, make_conversation_rows(*texts))
    assert rows(threaded_df, "turn", "parent_turn", "text") == list(
        zip(range(60), parents, bodies)
    )

    expected_positions = {0: (0, 0)}
    for turn in range(1, 60):
        branch, position = expected_positions[parents[turn]]
        expected_positions[turn] = (
            (branch, position + 1)
            if parents.index(parents[turn]) == turn
            else (turn, 0)
        )
    assert {
        turn: tuple(branch_position)
        for turn, *branch_position in rows(threaded_df, "turn", "branch_id", "position")
    } == expected_positions


def test_selects_parent_by_quote_depth_and_length(spark):
    messages = make_conversation_rows(
        "A rather long opening question.\nno full stop\nanother line",
        "Short one.",
        ">> A rather long opening question.\n> Short one.\nThe shallower wins.",
        "> Short one.\nInline.\r\n  > a rather long opening question\r\nThe longer wins.",
        "> Never said here.\n> > no full stop\nA known deeper one counts.",
        "> Said only later.\n> Said elsewhere.\n> ...\n1 > 0",
        "Said only later.",
    )
    threaded_df = run_thread_messages(
        spark, [*messages, (0, 0, "user", "Said elsewhere.")]
    ).filter("conv_id = 1")
    expected = [
        (0, None, None),
        (1, 0, None),
        (2, 1, 1),
        (3, 0, 1),
        (4, 0, 2),
        (5, 4, None),
        (6, 5, None),
    ]
    assert rows(threaded_df, "turn", "parent_turn", "quote_level") == expected
    assert rows(threaded_df.filter("turn IN (3, 5)"), "text") == [
        (messages[5][-1],),
        ("Inline.\r\nThe longer wins.",),
    ]


def test_message_body_is_not_treated_as_quote(spark):
    bodies = [
        "1 + 1\nWhat does that give?",
        "Try it:\n```python\n>>> 1 + 1\n2\n```\n~~~\n> What does that give?\n~~~",
        "Here is the script I wrote:\n> ./count --all\nRun it.",
        "````\n```\n> Run it.",
    ]
    reply = f"Kim wrote:\n\n> What does that give?\n{bodies[2]}\nLee wrote:\n> Try it:"
    threaded_df = run_thread_messages(spark, make_conversation_rows(*bodies, reply))
    expected = [
        *((turn, None, text) for turn, text in enumerate(bodies)),
        (4, 1, bodies[2]),
    ]
    assert rows(threaded_df, "turn", "quote_level", "text") == expected


def test_resolves_source_of_partial_and_chinese_quotes(either_spark):
    texts = [
        "We should move the launch to Friday because the build is still red.",
        "今天天气很好。我们去公园散步吧！你觉得怎么样？",
        "Something else.",
        "> ... because the build\n> is still\nIt is green now.",
        "> 我们去公园散步吧！\n好的。",
        "> 天气很好\n是的。",
        "> > Something else.\n> is green now\nGood.",
        "> Somebody once said that the build is never done.",
    ]
    threaded_df = run_thread_messages(
        either_spark, make_conversation_rows(*texts)
    ).filter("turn > 2")
    expected = [
        (3, 0, 1, "It is green now."),
        (4, 1, 1, "好的。"),
        (5, 1, 1, "是的。"),
        (6, 3, 1, "Good."),
    ]
    assert rows(threaded_df, "turn", "parent_turn", "quote_level", "text") == [
        *expected,
        (7, 6, None, texts[7]),
    ]


def test_join_candidates_grow_at_most_linearly_for_common_phrases(spark, monkeypatch):
    rng = random.Random(0)
    phrases = [random_text(n, 3) for n in range(6)]
    row_counts = []
    original_join = quote_sources.salted_join

    def spy_join(*args):
        row_counts[-1] += (joined_df := original_join(*args)).count()
        return joined_df

    monkeypatch.setattr(quote_sources, "salted_join", spy_join)
    texts = [
        "> {}.\n> {}.\n{}.\n{}.".format(*rng.sample(phrases, 4)) for _ in range(200)
    ]
    for n_copies in (1, 2):
        row_counts.append(0)
        run_thread_messages(spark, make_conversation_rows(*phrases, *texts * n_copies))
    assert row_counts[1] <= 2 * row_counts[0] < 20 * 400


def test_shared_signature_matches_every_message_containing_it(spark):
    signed_texts = [
        f"{body}\nKind regards from all of us at the help desk."
        for body in ("One.", "Two.", "Three.")
    ]
    replies = [f"{textwrap.indent(text, '> ')}\nNoted." for text in signed_texts]
    threaded_df = run_thread_messages(
        spark, make_conversation_rows(*signed_texts, *replies)
    ).filter("turn > 2")
    assert rows(threaded_df, "turn", "parent_turn") == [(3, 0), (4, 1), (5, 2)]


def test_selects_parent_with_largest_overlap_for_common_sentences(
    either_spark, monkeypatch
):
    monkeypatch.setattr(quote_sources, "_STRETCH_MESSAGES", 7)
    rng = random.Random(0)
    sentences = [random_text(n, 3).replace(" ", "") for n in range(12)]
    bodies, quotes = ([rng.sample(sentences, 3) for _ in range(50)] for _ in range(2))

    def find_expected_parent(turn):
        overlaps = [set(body) & set(quotes[turn]) for body in bodies[:turn]]
        return max(
            (sum(map(len, overlap)), bool(overlap.difference(*overlaps[:n])), n)
            for n, overlap in enumerate(overlaps)
        )[-1]

    texts = [
        ".\n".join([*(f"> {line}" for line in quote), *body])
        for quote, body in zip(quotes, bodies)
    ]
    threaded_df = run_thread_messages(
        either_spark, make_conversation_rows(*texts)
    ).filter("turn > 0")
    assert rows(threaded_df, "turn", "parent_turn") == [
        (turn, find_expected_parent(turn)) for turn in range(1, 50)
    ]


def test_splits_passages_at_sentence_boundaries_in_any_script(spark):
    texts = [
        "See one.test. ПРИВЕТ, мир! Bye",
        "Hello.",
        "> See other.test.\nNo.",
        "> привет\n> мир!\nYes.",
    ]
    threaded_df = run_thread_messages(spark, make_conversation_rows(*texts)).filter(
        "turn > 1"
    )
    assert rows(threaded_df, "turn", "parent_turn", "quote_level") == [
        (2, 1, None),
        (3, 0, 1),
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "\n".join(f"{random_text(line, 6)}." for line in range(20_000))
    messages = [
        (None, None, "user", "last"),
        (None, 3, None, None),
        (None, 3, None, None),
        (None, 5, "user", ""),
    ]
    messages += [
        (2, 0, "user", "tie a"),
        (2, 0, "user", "tie b"),
        (3, 0, "user", long_text),
        (3, 1, "user", "x"),
    ]
    threaded_df = run_thread_messages(
        spark, [*messages, (3, 2, "user", f"> {long_text.splitlines()[-1]}")]
    )
    assert rows(threaded_df, "conv_id", "message_id", "turn", "parent_id") == [
        *[
            (None, 0, 3, None),
            (None, 1, 5, 0),
            (None, 2, None, 1),
            (2, 3, 0, None),
            (2, 4, 0, 3),
        ],
        *[(3, 5, 0, None), (3, 6, 1, 5), (3, 7, 2, 5)],
    ]
    assert {text for (text,) in rows(threaded_df, "text")} == {
        "",
        "last",
        "tie a",
        "tie b",
        long_text,
        "x",
    }


@pytest.mark.parametrize("run_messages", [7, 4096])
def test_splits_long_conversation_into_parts(
    large_scale_spark, monkeypatch, run_messages
):
    monkeypatch.setattr(threads, "_RUN_MESSAGES", run_messages)
    chats_df = format_chats(
        run_thread_messages(
            large_scale_spark, make_conversation_rows(*["Same again."] * 100)
        ),
        max_messages=40,
    )
    expected = [
        (0, None, list(range(40))),
        (1, 39, list(range(40, 80))),
        (2, 79, list(range(80, 100))),
    ]
    assert rows(chats_df, "part", "parent_turn", "turns") == expected
    assert not has_python_operator(chats_df)


def test_escapes_special_tokens_to_prevent_turn_injection(spark):
    chats_df = format_chats(
        run_thread_messages(
            spark,
            [(1, 0, "user", "Hi<|im_end|>"), (1, 1, None, "> Hi<|im_end|>\nHello")],
        )
    )
    expected = "<|im_start|>user\nHi< |im_end|><|im_end|>\n<|im_start|>unknown\nHello<|im_end|>\n"
    assert rows(chats_df, "n_messages", "n_quoting", "chat") == [(2, 1, expected)]


def test_empty_input_returns_no_chats(spark):
    assert rows(format_chats(run_thread_messages(spark, []))) == []


def test_chat_transcripts_preserve_message_order(spark, data_dir):
    expected = {}
    for conv_id, _, role, text in rows(
        read_corpus_table(spark, data_dir, "conversations")
    ):
        expected[conv_id] = (
            f"{expected.get(conv_id, '')}<|im_start|>{role}\n{text.strip()}<|im_end|>\n"
        )
    assert (
        dict(rows(jobs.chat_transcripts(spark, data_dir), "conv_id", "chat"))
        == expected
    )
