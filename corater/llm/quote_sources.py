"""Match quoted passages to their earlier source messages. Uses no Python UDFs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from corater.llm.frames import checkpoint
from corater.llm.quotations import hash_sentences, hash_shingles
from corater.operators.partitioning import lookup_join, salted_join

_PASSAGE_KEY = ["conversation", "hash"]
# A layer is the set of lines in one quotation that have the same nesting level.
_LAYER_KEY = ["row_id", "segment", "level"]
_CANDIDATE_KEY = ["message_id", "level", "parent_id", "parent_turn"]

# A trimmed quotation matches if at least this fraction of its shingles appears in earlier messages.
_MATCH_RATIO_THRESHOLD = 0.5

# Bucket size that limits each window partition to this many consecutive messages.
_STRETCH_MESSAGES = 4096


def trace_quotations(
    parsed: DataFrame, numbered: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Find the earlier message that each message quotes most, and the quotations with no source.

    `parsed` holds the `segments` of each `row_id`, and `numbered` holds the `message_id` of the rows to match. Returns
    two DataFrames: `message_id` with the `quoted` message and its `level`, and `row_id` with the indices of its
    `untraced` segments.
    """

    def with_message_ids(passages: DataFrame) -> DataFrame:
        ids = numbered.select("row_id", "message_id", "message.turn")
        return checkpoint(passages.join(ids.hint("shuffle_hash"), "row_id"), "passages")

    conversation = xxhash64("message.conv_id").alias("conversation")
    segments = parsed.select(
        "row_id", conversation, posexplode("segments").alias("segment", "content")
    )
    segments = segments.select("row_id", "conversation", "segment", "content.*")
    passages = with_message_ids(hash_sentences(segments))
    matches = _match_quoted_passages(passages)
    layers = passages.filter("level > 0").select("conversation", *_LAYER_KEY).distinct()
    unmatched = checkpoint(layers.join(matches, _LAYER_KEY, "left_anti"), "missed")
    if not unmatched.isEmpty():
        # Shingling produces many rows, so limit it to conversations with unmatched layers.
        fallback_segments = lookup_join(
            segments,
            unmatched.select("conversation").distinct(),
            ["conversation"],
            ["row_id"],
        )
        shingles = hash_shingles(fallback_segments).join(
            unmatched.withColumn("is_missed", lit(True)), unmatched.columns, "left"
        )
        shingles = with_message_ids(
            shingles.filter("level = 0 OR is_missed").drop("is_missed")
        )
        shingle_matches = _match_quoted_passages(shingles).join(
            shingles.filter("level > 0").groupBy(*_LAYER_KEY).count(), _LAYER_KEY
        )
        shingle_matches = shingle_matches.withColumn(
            "share",
            F.sum("n_found").over(Window.partitionBy(*_LAYER_KEY)) / col("count"),
        )
        matches = matches.union(
            checkpoint(
                shingle_matches.filter(col("share") >= _MATCH_RATIO_THRESHOLD).select(
                    *matches.columns
                ),
                "found",
            )
        )
        passages = passages.unionByName(shingles)

    quote_flags = parsed.select(
        "row_id", posexplode("segments.is_quotation").alias("segment", "is_quotation")
    )
    untraced = quote_flags.filter("is_quotation").join(
        matches, ["row_id", "segment"], "left_anti"
    )
    untraced = checkpoint(
        untraced.groupBy("row_id").agg(collect_list("segment").alias("untraced")),
        "untraced",
    )
    return _select_most_quoted(matches, _get_source_passages(passages)), untraced


def _get_source_passages(passages: DataFrame) -> DataFrame:
    return passages.filter("level = 0").selectExpr(
        *_PASSAGE_KEY, "message_id AS parent_id", "turn AS parent_turn"
    )


def _match_quoted_passages(passages: DataFrame) -> DataFrame:
    """Match each layer's quoted passages to the earliest messages that contain them unquoted.

    Each row aggregates `n_found` passages and their total `length`. Passages with a single source occurrence are
    grouped under a null `hash`, while each passage with `n_said` > 1 gets its own row.
    """
    earliest_aggs = F.min("parent_id").alias("parent_id"), min_by(
        "parent_turn", "parent_id"
    ).alias("parent_turn")
    originals = (
        _get_source_passages(passages)
        .groupBy(*_PASSAGE_KEY)
        .agg(*earliest_aggs, count("*").alias("n_said"))
    )
    quotes = passages.filter("level > 0").drop("turn")
    matches = salted_join(quotes, originals, _PASSAGE_KEY, ["message_id"]).filter(
        "parent_id < message_id"
    )
    matches = matches.withColumn("hash", when(col("n_said") > 1, col("hash")))
    grouped = matches.groupBy(
        "row_id", "segment", *_CANDIDATE_KEY, *_PASSAGE_KEY, "n_said"
    )
    return checkpoint(
        grouped.agg(count("*").alias("n_found"), F.sum("length").alias("length")),
        "found",
    )


def _select_most_quoted(matches: DataFrame, source_passages: DataFrame) -> DataFrame:
    outermost = matches.withColumn(
        "shallowest", F.min("level").over(Window.partitionBy("message_id"))
    )
    outermost = checkpoint(outermost.filter("level = shallowest"), "votes")
    unique_length = expr("sum(if(n_said = 1, length, 0)) AS length")
    scores = outermost.groupBy(*_CANDIDATE_KEY).agg(
        unique_length, lit(True).alias("is_original")
    )
    repeated = outermost.filter("n_said > 1")
    if not repeated.isEmpty():
        scores = _score_repeated_passages(scores, repeated, source_passages)
    rank_key = struct(
        "length",
        "is_original",
        struct("parent_id", "parent_turn").alias("quoted"),
        "level",
    )
    return (
        scores.groupBy("message_id")
        .agg(F.max(rank_key).alias("best"))
        .select("message_id", "best.quoted", "best.level")
    )


def _score_repeated_passages(
    originals: DataFrame, repeated: DataFrame, source_passages: DataFrame
) -> DataFrame:
    """Add `repeated` passages to the scores of the `originals` containing them, and append higher-scoring sources.

    Alternative sources are pruned by prefix filtering: each must contain a passage whose length, plus that of all more
    frequent passages in the quotation, exceeds the best original's score. A common signature at the end of a quotation
    therefore generates no candidates.
    """
    repeated = repeated.groupBy("message_id", "level", *_PASSAGE_KEY, "n_said").agg(
        F.sum("length").alias("length")
    )
    repeated = checkpoint(repeated, "repeated")
    sources = lookup_join(
        source_passages,
        repeated.select(*_PASSAGE_KEY).distinct(),
        _PASSAGE_KEY,
        ["parent_id"],
        "left_semi",
    )
    sources = checkpoint(sources.distinct(), "sayers")
    candidates = originals.drop("length").join(repeated, ["message_id", "level"])
    matches = candidates.join(
        sources, [*_PASSAGE_KEY, "parent_id"], "left_semi"
    ).select(*originals.columns)
    scores = (
        originals.union(matches)
        .groupBy(*_CANDIDATE_KEY, "is_original")
        .agg(F.sum("length").alias("length"))
    )
    scores = checkpoint(scores, "scores")

    best_scores = scores.groupBy("message_id").agg(F.max("length").alias("to_beat"))
    message_window = Window.partitionBy("message_id")
    ambiguous = repeated.join(best_scores, "message_id").withColumns(
        {
            "is_telling": F.sum("length").over(
                message_window.orderBy(desc("n_said"), "hash")
            )
            > col("to_beat"),
            "is_contested": F.sum("length").over(message_window) > col("to_beat"),
            "quote_class": bit_xor(xxhash64(*_PASSAGE_KEY, "length", "to_beat")).over(
                message_window
            ),
        }
    )
    ambiguous = checkpoint(ambiguous.filter("is_contested"), "contested")
    return (
        scores
        if ambiguous.isEmpty()
        else scores.unionByName(_find_alternative_sources(ambiguous, sources))
    )


def _find_alternative_sources(quotes: DataFrame, sources: DataFrame) -> DataFrame:
    """For each quotation, return the latest preceding message from each source class that could be its best match.

    Messages containing the same repeated passages form an equivalence class, as do identical quotations. Joining and
    scoring only classes avoids a pairwise join of messages, however often common phrases appear or are quoted.
    """
    source_class = bit_xor(xxhash64(*_PASSAGE_KEY)).over(
        Window.partitionBy("parent_id")
    )
    sources = checkpoint(sources.withColumn("sayer_class", source_class), "classes")
    source_passages = sources.groupBy("sayer_class", *_PASSAGE_KEY).agg(
        F.min("parent_id").alias("first_id")
    )
    quoted_passages = quotes.drop("message_id", "level").distinct()
    pairs = salted_join(
        quoted_passages.filter("is_telling"),
        source_passages,
        _PASSAGE_KEY,
        ["quote_class"],
    )
    pairs = pairs.select("quote_class", "sayer_class", "first_id").distinct()
    overlap = pairs.join(quoted_passages, "quote_class").join(
        source_passages, ["sayer_class", *_PASSAGE_KEY], "left_semi"
    )
    scores = (
        overlap.groupBy(*pairs.columns, "to_beat")
        .agg(F.sum("length").alias("length"))
        .filter("length > to_beat")
    )
    # A class cannot be the best match if an earlier class has a higher score.
    running_max = F.max("length").over(
        Window.partitionBy("quote_class").orderBy("first_id")
    )
    top_classes = scores.withColumn("record", running_max).filter("length = record")
    quoting_messages = quotes.select("message_id", "level", "quote_class").distinct()
    candidates = salted_join(
        quoting_messages, top_classes, ["quote_class"], ["message_id"]
    ).filter("first_id < message_id")
    alternatives = _with_latest_member(checkpoint(candidates, "candidates"), sources)
    return alternatives.select(
        "message_id", "level", "member.*", "length", lit(False).alias("is_original")
    )


def _with_latest_member(candidates: DataFrame, sources: DataFrame) -> DataFrame:
    """As-of join each candidate to the latest earlier `member` of its `sayer_class`, forward-filling across buckets."""
    member = struct("parent_id", "parent_turn").alias("member")
    members = sources.select(
        "sayer_class", col("parent_id").alias("message_id"), member
    ).distinct()
    events = candidates.unionByName(members, allowMissingColumns=True)
    events = events.withColumn("stretch", expr(f"message_id div {_STRETCH_MESSAGES}"))
    bucket_key = ["sayer_class", "stretch"]
    preceding = (Window.unboundedPreceding, -1)
    latest_before_bucket = F.max(F.max("member")).over(
        Window.partitionBy("sayer_class").orderBy("stretch").rowsBetween(*preceding)
    )
    latest_in_bucket = F.max("member").over(
        Window.partitionBy(*bucket_key).orderBy("message_id").rangeBetween(*preceding)
    )
    joined = events.join(
        events.groupBy(*bucket_key).agg(latest_before_bucket.alias("carried")),
        bucket_key,
    )
    return joined.withColumn("member", coalesce(latest_in_bucket, "carried")).filter(
        "length IS NOT NULL"
    )
