"""Chat formatting for messages that quote each other, as in email and forum threads. Uses no Python UDFs.

No step collects a conversation into a single partition: messages are numbered by a range-partitioned sort and replies
are ordered by pointer doubling, so conversation sizes can be arbitrarily skewed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from corater.llm.corpus import sanitized_text
from corater.llm.frames import checkpoint, checkpoint_with_row_id
from corater.llm.quotations import split_segments, strip_quotations
from corater.llm.quote_sources import trace_quotations
from corater.operators.partitioning import lookup_join
from corater.operators.ranking import number_rows

# Window partition size. Within a partition, a run of consecutive direct replies is resolved in a single step.
_RUN_MESSAGES = 4096


def thread_messages(messages: DataFrame) -> DataFrame:
    """Link each message (`conv_id`, `turn`, `role`, `text`) to its parent and strip quoted text.

    Lines starting with `>` outside a code fence are quotes, with one nesting level per marker. Their sentences and
    lines, or word shingles as a fallback, are normalised, hashed and joined to earlier messages in the same
    conversation. The parent is the message that matches the most quoted text, by length, at the shallowest
    `quote_level`. Ties go to a message that introduced some of that text, then to the latest. A message with no matched
    quote is linked to the previous message and has a null `quote_level`.

    A block of quoted lines is removed, along with a preceding line ending in `wrote:`, only if part of it matches an
    earlier message. Unmatched quotes are kept because they are the only copy of their text.

    `message_id` numbers all messages by conversation and turn; `parent_id` and `parent_turn` are null for the first
    message of a conversation. A message's first reply continues its branch, and each later reply starts a new branch.
    `branch_id` is the id of the branch's first message and `position` is the offset from it, so sorting by both puts
    every reply after its parent.

    Null text is treated as empty and null roles are preserved. Null turns sort last, ties on turn are broken by a hash,
    and rows with a null `conv_id` form one conversation. Rows are deduplicated and other columns are ignored. Long
    texts are parsed in full, in linear time. Empty input produces empty output.
    """
    segments = split_segments(sanitized_text()).alias("segments")
    parsed = checkpoint_with_row_id(
        messages.select(_message_key().alias("message"), "role", segments), "messages"
    )
    deduplicated = parsed.groupBy("message").agg(F.min("row_id").alias("row_id"))
    numbered = number_rows(deduplicated, ["message"], "message_id").withColumn(
        "message_id", col("message_id") - 1
    )
    quoted, untraced = trace_quotations(parsed, numbered)
    parents = checkpoint(_with_parents(numbered, quoted), "parents")
    with_branches = parents.join(_assign_branches(parents), "message_id")
    texts = lookup_join(
        parsed,
        untraced,
        ["row_id"],
        ["row_id"],
        "left",
        size_of=untraced.select(explode("untraced")),
    )
    texts = texts.select(
        "row_id",
        "role",
        strip_quotations(col("segments"), col("untraced")).alias("text"),
    )
    # Build the hash table on the narrow side so the texts are shuffled without being sorted.
    threaded = texts.join(with_branches.hint("shuffle_hash"), "row_id")
    thread_columns = [
        "message_id",
        "parent_id",
        "parent_turn",
        "quote_level",
        "branch_id",
        "position",
    ]
    return threaded.select(
        "message.conv_id", "message.turn", "role", "text", *thread_columns
    )


def format_chats(threaded: DataFrame, *, max_messages: int = 256) -> DataFrame:
    """Format each branch from `thread_messages` as a ChatML `chat`, in `part`s of at most `max_messages` messages.

    `turns` lists the part's turns, `parent_turn` is the parent of its first message, and `n_quoting` counts messages
    linked by a quote. Null roles become `unknown`. `<|` is escaped as `< |` in roles and texts to prevent injection of
    turn delimiters.
    """
    content = concat_ws("\n", coalesce("role", lit("unknown")), "text")
    block = concat(
        lit("<|im_start|>"),
        replace(content, lit("<|"), lit("< |")),
        lit("<|im_end|>\n"),
    )
    entry = struct("position", "turn", "parent_turn", block.alias("block"))
    parts = threaded.groupBy(
        "conv_id", "branch_id", expr(f"position div {max_messages}").alias("part")
    ).agg(
        count("*").alias("n_messages"),
        count("quote_level").alias("n_quoting"),
        sort_array(collect_list(entry)).alias("entries"),
    )
    chat_columns = {
        "parent_turn": col("entries")[0]["parent_turn"],
        "turns": col("entries.turn"),
        "chat": array_join("entries.block", ""),
    }
    return parts.withColumns(chat_columns).drop("entries")


def _message_key() -> Column:
    """Build a message's deduplication and sort key. Struct equality is null-safe on the fields."""
    content_hash = xxhash64(col("role").isNull(), "role", sanitized_text())
    return struct(
        "conv_id",
        col("turn").isNull().alias("lacks_turn"),
        "turn",
        content_hash.alias("content"),
    )


def _with_parents(numbered: DataFrame, quoted: DataFrame) -> DataFrame:
    """Add `parent_id`, `parent_turn` and `quote_level` from the quoted message, falling back to the previous one."""
    parent_struct = struct(
        col("message_id").alias("parent_id"), col("message.turn").alias("parent_turn")
    )
    lagged = numbered.select(
        expr("message_id + 1 AS message_id"),
        "message.conv_id",
        parent_struct.alias("before"),
    )
    joined = numbered.join(quoted, "message_id", "left").join(
        lagged, "message_id", "left"
    )
    previous = when(col("conv_id").eqNullSafe(col("message.conv_id")), col("before"))
    joined = joined.withColumn("parent", coalesce("quoted", previous))
    return joined.select(
        *numbered.columns, "parent.*", col("level").alias("quote_level")
    )


def _assign_branches(parents: DataFrame) -> DataFrame:
    """Compute `branch_id` and `position` for each `message_id` by pointer doubling.

    Each initial pointer skips the run of direct replies leading to its message. Until it reaches the start of the
    branch (`arrived`), it points `position` messages back and is replaced by its target's pointer on each iteration.
    Branches are linear chains, so only messages in the same run share a target.
    """
    first_replies = (
        parents.dropna(subset="parent_id")
        .groupBy("parent_id")
        .agg(F.min("message_id").alias("message_id"))
    )
    is_run_start = expr(
        f"NOT parent_id <=> message_id - 1 OR message_id % {_RUN_MESSAGES} = 0"
    )
    window = Window.partitionBy(expr(f"message_id div {_RUN_MESSAGES}")).orderBy(
        "message_id"
    )
    run_start = F.max(when(is_run_start, struct("message_id", "parent_id"))).over(
        window
    )
    pointers = (
        parents.select("message_id")
        .join(first_replies, "message_id", "left")
        .withColumn("opener", run_start)
    )
    pointers = pointers.selectExpr(
        "message_id",
        "coalesce(opener.parent_id, opener.message_id) AS branch_id",
        "message_id - opener.message_id + if(opener.parent_id IS NULL, 0, 1) AS position",
        "opener.parent_id IS NULL AS arrived",
    )
    resolved = []
    while True:
        pointers = checkpoint(pointers, "pointers")
        resolved.append(pointers.filter("arrived"))
        unresolved = pointers.filter("NOT arrived")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, resolved).drop("arrived")
        targets = reduce(DataFrame.union, resolved, unresolved).toDF(
            "branch_id", "further", "more", "arrives"
        )
        pointers = unresolved.join(targets, "branch_id").selectExpr(
            "message_id",
            "further AS branch_id",
            "position + more AS position",
            "arrives AS arrived",
        )
