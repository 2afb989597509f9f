"""Quality filtering: two fixed rules, then a decision list learned from labelled documents. Uses no Python UDFs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from corater.llm.corpus import sanitized_text
from corater.llm.decision_lists import Rule, first_match, learn_decision_list
from corater.llm.frames import let, sample_texts, checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_REPORT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Features available to learned rules, as (numerator, denominator) pairs of count columns.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules to reject documents that pass the fixed rules but have a `quality` of 0 in `labels`.

    The rules are fitted on at most `max_examples` labelled documents, sampled by a hash of the id. Null labels and
    labels with no matching document are ignored, and conflicting labels resolve to the highest. Returns no rules
    unless both classes are present.
    """
    targets = (
        labels.groupBy("doc_id").agg((F.max("quality") == 0).alias("positive")).dropna()
    )
    sample = sample_texts(
        docs, targets.join(docs.select("doc_id"), "doc_id", "left_semi"), max_examples
    )
    examples = (
        _compute_quality_metrics(sample, col("positive"))
        .filter("NOT base_failed")
        .select("positive", *_RATIOS)
    )
    # The sample is bounded, so coalesce to one partition to avoid shuffles in the many small aggregations.
    return learn_decision_list(
        checkpoint(examples, "examples").coalesce(1),
        list(_RATIOS),
        min_precision=min_precision,
    )


def judge_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return quality metrics and a pass/fail result for each document's full text, without a shuffle.

    `word_chars` counts characters in words, `n_symbols` counts characters in `#*$%&|<>`, `n_dup_lines` counts non-blank
    lines that duplicate an earlier line, and `n_repeat_words` counts words covered by a repeated word trigram.
    `base_failed` is true if there are fewer than 50 words or over half are repeated. For the remaining documents,
    `rule` is the first learned rule that rejects them. `kept` is true if no fixed or learned rule rejects the document.

    Null or empty texts have zero counts and fail. Each input row produces one output row, even if it is a duplicate or
    has a null id, so empty input produces empty output. Long texts cost a sort of their words. Extra columns are ignored.
    """
    return _apply_quality_rules(docs, col("doc_id"), rules).select(
        "doc_id", *_REPORT_COLUMNS, "base_failed", "kept", "rule"
    )


def filter_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows of `docs` that pass `judge_quality`, preserving all columns."""
    return (
        _apply_quality_rules(docs, struct("*").alias("row"), rules)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough_col: Column, rules: Sequence[Rule]
) -> DataFrame:
    evaluated = _compute_quality_metrics(docs, passthrough_col).withColumn(
        "rule", when(~col("base_failed"), first_match(rules))
    )
    return evaluated.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _compute_quality_metrics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return `passthrough_col`, the counts and ratios computed from `text`, and `base_failed`."""
    # Use a generator so the counts are evaluated once, however many downstream expressions and filters reference them.
    counts = docs.select(
        passthrough_col,
        inline_outer(transform(array(sanitized_text()), _compute_text_counts)),
    )
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    fail_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counts.withColumns({**ratios, "base_failed": expr(fail_condition)})


def _compute_text_counts(text: Column) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[!-@\[-`{-~]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in count_exprs.items())
        )

    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram, using two sorts to avoid quadratic cost on long texts.

    The first sort is over integers that pack each n-gram's hash with its start index. The few n-grams with duplicate
    hashes are then sorted and compared by their text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    packed_hashes = transform(
        starts, lambda start: xxhash64(*ngram_at(start)).bitwiseAND(-(1 << 32)) + start
    )
    candidates = _find_duplicates(packed_hashes, lambda packed: shiftright(packed, 32))
    duplicates = _find_duplicates(
        transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    covered_indices = transform(
        duplicates,
        lambda ngram: sequence(ngram["start"], ngram["start"] + _WINDOW_WORDS - 1),
    )
    return size(array_distinct(flatten(covered_indices)))


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all array elements whose `key` is not unique. Sorting `values` must make equal keys adjacent."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_adjacent_duplicate(value: Column, idx: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, idx - 1)), key(get(sorted_values, idx + 1))
            )

        return F.filter(sorted_values, has_adjacent_duplicate)

    return let(sort_array(values), keep_duplicates)
