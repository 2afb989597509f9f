"""Test conversation repair against an exhaustive search over edit scripts. All chat turns are synthetic."""

import heapq
import random
import re
from collections import namedtuple
from itertools import count, cycle, islice, pairwise, product

import pytest

from corater.llm import (
    EditCosts,
    repair_conversations,
    repaired_messages,
    summarise_repairs,
)
from corater.llm.jobs import repair_report
from corater.llm.viterbi import STATES, Decoder
from tests.comparison import rows
from tests.llm.corpora import make_conversations_df, sha256

Turn = namedtuple("Turn", "role fault text", defaults=[None, ""])


def min_cost_edit_script(turns, costs=EditCosts()):
    """Return the cost, audit string and repaired turns of the cheapest edit script, breaking ties by audit string."""
    frontier, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(frontier)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if (position, role_codes) in visited or not re.fullmatch(
            "s?(ua)*u?", role_codes
        ):
            continue
        visited.add((position, role_codes))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, list(repaired)
        transitions = [
            (costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")
        ]
        for role, fault, text in turns[position : position + 1]:
            transitions.append((costs.delete, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                transitions.append((penalty, "K", 1, [(role, text)]))
                transitions += [
                    (costs.rerole + penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, action_code, n_consumed, emitted in transitions:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    audit + action_code,
                    position + n_consumed,
                    (*repaired, *emitted),
                ),
            )


def reference_repair(messages):
    """Return the summary fields, then the repaired turns, for one conversation's (turn, role, text) rows."""
    ordered = sorted(
        (turn is not None, turn, role or "", text or "")
        for turn, role, text in messages
    )
    turns = []
    turn_numbers = {turn for turn, _, _ in messages if turn is not None}
    for *_, role, text in ordered:
        last_char = "".join(re.findall(r"[^\x20\x09-\x0D]", text)[-1:])
        is_duplicate = any(
            (role, text) == (earlier.role, earlier.text) for earlier in turns
        )
        fault = (
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else None if last_char in ".!?" else "truncated"
            )
        )
        turns.append(Turn(role, fault, text))
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = (
        sum(turn.fault == fault for turn in turns)
        for fault in ("blank", "duplicate", "truncated")
    )
    n_illegal_transitions = sum(
        a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    return gaps, *fault_counts, n_illegal_transitions, *min_cost_edit_script(turns)


def reference_report(messages, conv_ids):
    for conv_id in sorted(conv_ids):
        *summary, repaired = reference_repair(
            [row[1:] for row in messages if row[0] == conv_id]
        )
        yield conv_id, *summary, sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired)
        )


def summarize_edits(decoded):
    edits = [edit for _, edit in decoded]
    return sum(edit.cost for edit in edits), "".join(
        edit.action[0].upper() for edit in edits
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 9, 1, 7)]
)
def test_decoder_finds_min_cost_script_with_and_without_chunking(costs):
    turn_types = [
        Turn(role, fault)
        for role in ("system", "user", "assistant", "tool")
        for fault in (None, "truncated")
    ]
    turn_types.append(Turn("user", "blank"))
    decoder, rng = Decoder(costs), random.Random(1)
    short_cases = (
        list(turns)
        for length in range(4)
        for turns in product(turn_types, repeat=length)
    )
    long_cases = (
        rng.choices(rng.sample(turn_types, rng.randint(1, 9)), k=rng.randint(4, 14))
        for _ in range(150)
    )
    for turns in (*short_cases, *long_cases):
        expected = min_cost_edit_script(turns, costs)[:2]
        assert summarize_edits(decoder.decode(turns)) == expected
        chunks = [turns[start : start + 3] for start in range(0, len(turns), 3)]
        entry_states = decoder.route(
            {state: decoder.crossing(chunk, state) for state in STATES}
            for chunk in chunks
        )
        decode_args = zip(chunks, entry_states, [*entry_states[1:], None])
        assert (
            summarize_edits(
                edit for args in decode_args for edit in decoder.decode(*args)
            )
            == expected
        )


def test_decoder_streams_edits_from_unbounded_input():
    read_counter = count()
    turns = (
        Turn(role)
        for role, _ in zip(
            cycle(["user", "assistant", "user", "user", "assistant"]), read_counter
        )
    )
    n_edited = sum(
        turn is not None
        for turn, _ in islice(Decoder(EditCosts()).decode(turns), 10_000)
    )
    assert next(read_counter) - n_edited < 10


@pytest.mark.parametrize(("length", "opening"), [(20_000, "KRKR"), (20_001, "KIKR")])
def test_long_running_tie_is_broken_lexicographically(length, opening):
    assert summarize_edits(Decoder(EditCosts()).decode([Turn("user")] * length))[
        1
    ].startswith(opening)


@pytest.mark.parametrize(
    ("session", "piece_turns"), [("spark", 8192), ("large_scale_spark", 3)]
)
def test_edits_and_summaries_match_reference(request, session, piece_turns):
    rng = random.Random(piece_turns)
    roles = ["user", "assistant"] * 3 + ["system", "sage", "", None]
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "cut",
        "é\N{NO-BREAK SPACE}",
        "Why? \n",
        *(f"Line {n}." for n in range(14)),
    ]
    messages = [
        (
            conv_id,
            rng.choice([None, *range(-2, 14)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in range(60)
        for _ in range(rng.randint(1, 14))
    ]
    messages += [(0, 3, "user", "Again.")] * 40
    conversations_df = make_conversations_df(request.getfixturevalue(session), messages)
    edits_df = repair_conversations(
        conversations_df, piece_turns=piece_turns
    ).checkpoint()
    expected = {
        conv_id: reference_repair([row[1:] for row in messages if row[0] == conv_id])
        for conv_id in range(60)
    }
    assert rows(summarise_repairs(edits_df)) == [
        (conv_id, *repair[:-1]) for conv_id, repair in expected.items()
    ]
    repaired = [(row[0], *row[3:]) for row in rows(repaired_messages(edits_df))]
    assert repaired == [
        (conv_id, *turn) for conv_id, repair in expected.items() for turn in repair[-1]
    ]
    chunk_counts_df = (
        edits_df.filter("action != 'insert'").groupBy("conv_id", "piece").count()
    )
    assert max(size for (size,) in rows(chunk_counts_df, "count")) <= piece_turns


def test_long_turns_with_unresolved_tie_are_chunked_by_byte_size(many_tasks):
    rng, piece_turns = random.Random(7), 16
    lengths = [300_000, *(rng.choice([10, 9_000, 60_000]) for _ in range(12))]
    rng.shuffle(lengths)
    messages = [
        (1, turn // 2, "user", f"{'é' * (length // 2)} {turn}.")
        for turn, length in enumerate(lengths)
    ]
    edits_df = repair_conversations(
        make_conversations_df(many_tasks, messages), piece_turns=piece_turns
    ).checkpoint()
    *summary, repaired = reference_repair([row[1:] for row in messages])
    assert rows(summarise_repairs(edits_df)) == [(1, *summary)]
    assert [row[3:] for row in rows(repaired_messages(edits_df))] == repaired
    sizes_by_chunk = {}
    for chunk_id, _, text in rows(
        edits_df.filter("action != 'insert'"), "piece", "step", "text"
    ):
        sizes_by_chunk.setdefault(chunk_id, []).append(len(text.encode()))
    assert (
        list(sizes_by_chunk) == list(range(len(sizes_by_chunk)))
        and len(sizes_by_chunk) > 2
    )
    assert all(
        sum(sizes[:-1]) < piece_turns * 8192 for sizes in sizes_by_chunk.values()
    )


def test_repair_report_handles_edge_case_rows(large_scale_spark):
    long_text = "word " * 200_000
    messages = [
        *(
            (1, 0, "user", long_text + "?"),
            (1, 0, "user", long_text + "?"),
            (1, 4, "user", long_text),
        ),
        *(
            (2, None, None, None),
            (3, None, "system", "Alone."),
            (None, 0, "user", "In no conversation."),
        ),
        *(
            (5, turn, ["user", "assistant"][turn % 2], f"Turn {turn}.")
            for turn in range(150)
        ),
    ]
    conv_ids_df = large_scale_spark.range(1, 6).toDF("conv_id")
    report = rows(
        repair_report(make_conversations_df(large_scale_spark, messages), conv_ids_df)
    )
    assert report == list(reference_report(messages, range(1, 6)))
    assert report[0][1:-1] == (3, 0, 1, 1, 2, 10, "KDR") and report[3] == (
        4,
        0,
        0,
        0,
        0,
        0,
        0,
        "",
        sha256(""),
    )


def test_gap_overflow_returns_null_and_empty_input_returns_no_rows(spark):
    extremes_df = make_conversations_df(
        spark, [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hello.")]
    )
    assert rows(
        summarise_repairs(repair_conversations(extremes_df)), "gaps", "audit"
    ) == [(None, "KK")]
    assert rows(repair_report(extremes_df.limit(0), extremes_df.limit(0))) == []


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
