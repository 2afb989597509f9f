"""Splitting conversations into bounded pieces to limit how much of one conversation a task processes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    least,
    length,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)

from corater.llm.corpus import sanitized_text
from corater.llm.frames import checkpoint, checkpoint_with_row_id, with_running_total
from corater.operators.partitioning import lookup_join
from corater.operators.ranking import number_rows

PIECE_KEY = ["conv_id", "piece"]
TURN_ORDER = ["turn", "role", "text"]


class Pieces(NamedTuple):
    """Turns with a zero-based `piece` index within each conversation."""

    # Conversations smaller than one piece.
    whole: DataFrame
    # The remaining conversations, or None if there are none. Cheap to re-read.
    cut: DataFrame | None

    def together(self) -> DataFrame:
        """Return the union of the split and unsplit conversations."""
        return self.whole if self.cut is None else self.whole.unionByName(self.cut)


def select_conversation_turns(messages: DataFrame) -> DataFrame:
    """Select `conv_id`, `turn`, `role` and `text` where `conv_id` is not null. Null roles and texts become empty."""
    role = make_valid_utf8(coalesce("role", lit(""))).alias("role")
    key_columns = (col(name).cast("bigint") for name in ("conv_id", "turn"))
    return messages.select(*key_columns, role, sanitized_text().alias("text")).filter(
        "conv_id IS NOT NULL"
    )


def turn_digest() -> Column:
    """Return the SHA-256 digest of a turn's `role` and `text`, used to compare turns."""
    return unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))


def split_into_pieces(
    turns: DataFrame,
    order: Sequence[str],
    piece_size: int,
    weight: Column | None = None,
) -> Pieces:
    """Split each conversation, sorted ascending by `order`, into pieces of `piece_size` turns.

    If a positive `weight` is given, each turn counts as that many turns and is assigned to the piece where it starts.

    Only conversations that need splitting are shuffled. They are numbered by a range-partitioned sort, which
    distributes even identical rows across tasks.
    """
    if piece_size < 1:
        raise ValueError("A piece must hold at least one turn.")
    # Avoid a literal: the optimizer would fold it out of some partition keys but not others, causing extra shuffles.
    piece_zero = {"piece": col("conv_id").bitwiseAND(0)}
    # Cap the weight at the piece size so that no piece is empty.
    turn_size = lit(1) if weight is None else least(weight, lit(piece_size))
    conv_sizes = turns.groupBy("conv_id").agg(F.sum(turn_size).alias("size"))
    long_ids = checkpoint(
        conv_sizes.filter(col("size") >= piece_size).drop("size"), "long-ids"
    )
    if long_ids.isEmpty():
        return Pieces(turns.withColumns(piece_zero), None)
    numbered = checkpoint_with_row_id(
        lookup_join(turns, long_ids, ["conv_id"], order, "left_semi"), "long-turns"
    )
    total_order = ["conv_id", *order, "row_id"]
    if weight is None:
        numbered = number_rows(numbered, total_order, "number")
    else:
        numbered = with_running_total(numbered, total_order, turn_size, "number")
    starts = checkpoint(
        numbered.groupBy("conv_id").agg(F.min("number").alias("start")), "starts"
    )
    piece = expr(f"(number - start) div {piece_size} AS piece")
    split_turns = lookup_join(numbered, starts, ["conv_id"], ["number"]).select(
        *turns.columns, piece
    )
    return Pieces(
        lookup_join(turns, long_ids, ["conv_id"], order, "left_anti").withColumns(
            piece_zero
        ),
        split_turns,
    )
