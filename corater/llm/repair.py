"""Repair conversations whose turns are missing, blank, duplicated, truncated or assigned to the wrong role.

Each task streams the sorted turns of its conversations through the Viterbi decoder. Long conversations are first split
into pieces. The transition costs of each piece are computed for every entry state, and this small summary determines
the states at the piece boundaries. The pieces are then decoded in parallel, with the same result as a single pass.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    lag,
    left,
    lit,
    right,
    row_number,
    rtrim,
    size,
    sort_array,
    struct,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from corater.llm.corpus import ROW_BYTES
from corater.llm.frames import checkpoint, checkpoint_with_row_id
from corater.llm.records import to_record_batch, iter_records
from corater.llm.turns import (
    PIECE_KEY,
    TURN_ORDER,
    select_conversation_turns,
    split_into_pieces,
    turn_digest,
)
from corater.llm.viterbi import START, STATES, Decoder, EditCosts
from corater.operators.partitioning import salted_join

FAULTS = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
# Allowed pairs of consecutive roles, abbreviated to their initials.
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# Default values for inserted turns. Other edits copy these columns from the source turn.
_INSERTED_TURN = {
    "turn": None,
    "role": None,
    "text": "",
    "fault": None,
    "illegal": False,
}

_BATCH_BYTES = 1 << 22

# The decoder buffers turns until a tie is resolved, so a turn's weight increases by one per this many bytes of text.
_TURN_BYTES = 1 << 13

_EDIT_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*PIECE_KEY, "step"], pa.int64()),
        "action": pa.string(),
        "cost": pa.int64(),
        "repaired_role": pa.string(),
        "turn": pa.int64(),
        **dict.fromkeys(["role", "text", "fault"], pa.string()),
        "illegal": pa.bool_(),
    }
)
_FRONTIER_TYPE = pa.list_(pa.struct({"state": pa.string(), "cost": pa.int64()}))
_TRANSITION_SCHEMA = pa.schema(
    {
        **dict.fromkeys(PIECE_KEY, pa.int64()),
        "last_role": pa.string(),
        "fronts": pa.list_(_FRONTIER_TYPE),
    }
)
_ROUTE_COLUMNS = ["entry", "goal", "role_before"]
_ROUTE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(PIECE_KEY, pa.int64()),
        **dict.fromkeys(_ROUTE_COLUMNS, pa.string()),
    }
)


def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts(), *, piece_turns: int = 8192
) -> DataFrame:
    """Compute the minimum-cost edits that make each conversation (`conv_id`, `turn`, `role`, `text`) well-formed.

    Returns one row per input or inserted turn, sequenced by `piece` and `step`. Each row has the `action` (keep,
    rerole, delete or insert), its `cost` and the `repaired_role`, which is null for deletes. `fault` is the first match
    among `blank`, `duplicate` (same role and text as an earlier turn) and `truncated` (no terminal punctuation); the
    first two force a delete. A turn is `illegal` if its role cannot follow the previous turn's role. Inserts have empty
    text and a null turn and role. Cost ties are broken by the alphabetical order of the actions.
    A task receives at most `piece_turns` turns of a conversation, with a budget of 8 KiB of text per turn plus one
    extra text: about 64 MiB by default. This limit does not affect the result.

    Null turn numbers sort first, and equal turn numbers are ordered by role and text. Null roles and texts are treated
    as empty. Texts are retained and compared in full regardless of length. Repeated rows count as duplicates. Rows with
    a null `conv_id` and any extra columns are ignored. Empty input produces no edits.
    """
    weight = expr(f"1 + octet_length(text) div {_TURN_BYTES}")
    unsplit_turns, split_turns = split_into_pieces(
        select_conversation_turns(messages), TURN_ORDER, piece_turns, weight
    )
    turns = unsplit_turns.withColumns(
        {
            "seen": lit(False),
            **{name: lit(None).cast("string") for name in _ROUTE_COLUMNS},
        }
    )
    if split_turns is not None:
        turns = turns.unionByName(
            _with_routes(_flag_cross_piece_duplicates(split_turns), costs)
        )
    validated_turns = _validate_turns(turns, col("role_before")).select(
        *PIECE_KEY, "entry", "goal", *_INSERTED_TURN
    )
    return validated_turns.mapInArrow(
        partial(_decode, costs=costs), from_arrow_schema(_EDIT_SCHEMA)
    )


def repaired_messages(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations as `conv_id`, `role` and `text`, sequenced by `piece` and `step`."""
    return edits.where("action != 'delete'").select(
        *PIECE_KEY, "step", col("repaired_role").alias("role"), "text"
    )


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """Aggregate edits per conversation: missing turn numbers (`gaps`), counts of each fault and of `illegal` turns,
    total `cost`, and an `audit` string of uppercase action initials. `gaps` is null on 64-bit overflow.
    """

    def build_audit_string(order_by: str, letters: Column) -> Column:
        entries = sort_array(collect_list(struct(order_by, letters.alias("letters"))))
        return array_join(entries["letters"], "").alias("audit")

    piece_stats = edits.groupBy(*PIECE_KEY).agg(
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        size(collect_set("turn")).alias("n_numbers"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
        count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        build_audit_string("step", upper(left("action", lit(1)))),
    )
    overlaps_previous = col("first_turn") == lag("last_turn").over(
        Window.partitionBy("conv_id").orderBy("piece")
    )
    piece_stats = piece_stats.withColumn(
        "n_numbers", col("n_numbers") - when(overlaps_previous, 1).otherwise(0)
    )
    n_missing = (
        F.max("last_turn").cast("decimal(20)")
        - F.min("first_turn")
        + 1
        - F.sum("n_numbers")
    )
    return piece_stats.groupBy("conv_id").agg(
        coalesce(n_missing, lit(0)).try_cast("bigint").alias("gaps"),
        *(F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost")),
        build_audit_string("piece", col("audit")),
    )


def _validate_turns(turns: DataFrame, previous_role: Column) -> DataFrame:
    """Add the `fault` and `illegal` columns, with turns partitioned by piece and sorted within each partition."""
    duplicate_window = Window.partitionBy(*PIECE_KEY, "role", "text").orderBy("turn")
    turn_window = Window.partitionBy(*PIECE_KEY).orderBy(*TURN_ORDER, "seen")
    last_character = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(last_character == "", "blank")
        .when(col("seen"), "duplicate")
        .when(~last_character.isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    role_pair = coalesce(lag("role").over(turn_window), previous_role), col("role")
    is_illegal = coalesce(
        ~concat(*(left(role, lit(1)) for role in role_pair)).isin(
            *_VALID_ROLE_TRANSITIONS
        ),
        lit(False),
    )
    flagged_turns = turns.repartition(*PIECE_KEY).withColumn(
        "seen", col("seen") | (row_number().over(duplicate_window) > 1)
    )
    return flagged_turns.withColumns(
        {"fault": fault, "illegal": is_illegal}
    ).sortWithinPartitions(*PIECE_KEY, *TURN_ORDER, "seen")


def _flag_cross_piece_duplicates(split_turns: DataFrame) -> DataFrame:
    """Add a `seen` flag for turns whose role and text appear in an earlier piece of the same conversation."""
    hashed_turns = checkpoint_with_row_id(
        split_turns.withColumn("digest", turn_digest()), "hashed-turns"
    )
    join_keys = ["conv_id", "digest"]
    first_pieces = hashed_turns.groupBy(*join_keys).agg(
        F.min("piece").alias("first_piece")
    )
    joined = salted_join(hashed_turns, first_pieces, join_keys, ["row_id"])
    return checkpoint(
        joined.select(*split_turns.columns, expr("first_piece < piece AS seen")),
        "compared-turns",
    )


def _with_routes(split_turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each piece's `entry` and `goal` states on the optimal path, and the preceding role as `role_before`."""

    def compute_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(costs)
        for piece_key, (*turns,) in groupby(
            iter_records(batches), attrgetter(*PIECE_KEY)
        ):
            frontiers = [decoder.crossing(turns, entry) for entry in STATES]
            yield to_record_batch(
                [(*piece_key, turns[-1].role[:1], frontiers)], _TRANSITION_SCHEMA
            )

    def resolve_boundary_states(conversation: pa.Table) -> pa.Table:
        pieces = conversation.sort_by("piece")
        entry_states = Decoder(costs).route(
            {
                entry: [tuple(state_cost.values()) for state_cost in frontier]
                for entry, frontier in zip(STATES, frontiers.as_py())
            }
            for frontiers in pieces["fronts"]
        )
        columns = (
            entry_states,
            [*entry_states[1:], None],
            [None, *pieces["last_role"].to_pylist()[:-1]],
        )
        return pa.table(
            [*pieces.select(PIECE_KEY).columns, *columns], schema=_ROUTE_SCHEMA
        )

    faults = _validate_turns(split_turns, lit(None)).select(*PIECE_KEY, "role", "fault")
    transitions = faults.mapInArrow(
        compute_transitions, from_arrow_schema(_TRANSITION_SCHEMA)
    )
    routes = transitions.groupBy("conv_id").applyInArrow(
        resolve_boundary_states, from_arrow_schema(_ROUTE_SCHEMA)
    )
    return split_turns.join(checkpoint(routes, "routes"), PIECE_KEY)


def _decode(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(costs)
    get_turn_fields = attrgetter(*_INSERTED_TURN)
    rows = []
    buffered_bytes = 0
    for (*piece_key, entry, goal), turns in groupby(
        iter_records(batches), attrgetter(*PIECE_KEY, "entry", "goal")
    ):
        for step, (turn, edit) in enumerate(
            decoder.decode(turns, entry or START, goal)
        ):
            role = (
                None
                if edit.action == "delete"
                else turn.role if edit.action == "keep" else edit.state
            )
            rows.append(
                (
                    *piece_key,
                    step,
                    edit.action,
                    edit.cost,
                    role,
                    *(get_turn_fields(turn) if turn else _INSERTED_TURN.values()),
                )
            )
            if (
                buffered_bytes := buffered_bytes
                + ROW_BYTES
                + (len(turn.text) if turn else 0)
            ) > _BATCH_BYTES:
                yield to_record_batch(rows, _EDIT_SCHEMA)
                rows, buffered_bytes = [], 0
    yield to_record_batch(rows, _EDIT_SCHEMA)
