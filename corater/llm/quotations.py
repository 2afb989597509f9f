"""Split messages into quoted and unquoted segments, and hash their passages for matching."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    instr,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

# The start of a quoted line, optionally preceded by an attribution such as "On Monday, Kim wrote:".
_QUOTE_START_PATTERN = r"(?:[ \t]*+|(?![ \t]*+>).*+(?<=wrote:[ \t\r]{0,8})\n\s*+)>"
_QUOTATION_PATTERN = rf"{_QUOTE_START_PATTERN}.*+\n?(?:[ \t]*+>.*+\n?)*+"
# As in Markdown, an unclosed code fence extends to the end of the text.
_FENCED_BLOCK_PATTERN = (
    r"[ \t]*+(?<fence>`{3,}+|~{3,}+)[^`\n]*+\n(?:(?![ \t]*+\k<fence>).*+\n)*+.*+\n?"
)
_SEGMENT_PATTERN = rf"(?d){_QUOTATION_PATTERN}|(?:{_FENCED_BLOCK_PATTERN}|(?!{_QUOTE_START_PATTERN})(?:.++\n?|\n))++"
# Consecutive non-blank lines with the same number of leading quote markers.
_PARAGRAPH_PATTERN = r"(?md)^(>*+).++(?:\n\1(?!>).++)*+"

_SENTENCE_END_PATTERN = r"[.!?](?!\S)"
_FULL_WIDTH_STOPS = "。！？"
# Marks the end of a sentence in normalised text.
_SENTENCE_DELIMITER = "\f"
# Listing a-z first skips the Unicode category lookup for most characters.
_NON_ALNUM_PATTERN = rf"[^a-z{_SENTENCE_DELIMITER}\n\p{{L}}\p{{N}}]"

# In scripts written without spaces, each character is treated as a word.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_WORD_PATTERN = rf"[{_UNSPACED_SCRIPTS}]|[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]++"
_SHINGLE_WORDS = 3


def split_segments(text: Column) -> Column:
    """Split the full text into consecutive segments, each a struct of `text` and `is_quotation`."""

    def to_struct(segment: Column) -> Column:
        return struct(
            segment.alias("text"),
            segment.rlike(rf"(?d)\A{_QUOTE_START_PATTERN}").alias("is_quotation"),
        )

    return transform(regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0), to_struct)


def strip_quotations(segments: Column, keep_indices: Column) -> Column:
    """Return the trimmed message text without quoted segments, except those in `keep_indices`, which may be null."""
    unquoted_indices = array_compact(
        transform(segments, lambda segment, idx: when(~segment["is_quotation"], idx))
    )
    indices = sort_array(concat(unquoted_indices, coalesce(keep_indices, array())))
    return btrim(
        array_join(transform(indices, lambda idx: segments[idx]["text"]), ""),
        lit(" \t\r\n"),
    )


def hash_sentences(segments: DataFrame) -> DataFrame:
    """Explode segments into lines and sentences, returning the quote `level`, `hash` and `length` of each.

    Only letters and digits are used. Sentences are extracted from paragraphs, so line rewrapping does not affect them.
    """
    delimited = _replace_chars(
        regexp_replace(lower("text"), _SENTENCE_END_PATTERN, _SENTENCE_DELIMITER),
        _FULL_WIDTH_STOPS,
        _SENTENCE_DELIMITER,
    )
    paragraphs = _split_paragraphs(segments, _replace_chars(delimited, " \t\r", ""))
    cleaned = paragraphs.withColumn(
        "paragraph", regexp_replace("paragraph", _NON_ALNUM_PATTERN, "")
    )
    splits = (
        split(replace("paragraph", lit(other_sep)), sep)
        for sep, other_sep in (("\n", _SENTENCE_DELIMITER), (_SENTENCE_DELIMITER, "\n"))
    )
    return _hash_passages(
        cleaned, array_remove(array_union(*splits), ""), F.length("passage")
    )


def hash_shingles(segments: DataFrame) -> DataFrame:
    """Like `hash_sentences`, for three-word shingles, which also match trimmed quotes. `length` is the first word's."""
    paragraphs = _split_paragraphs(
        segments, regexp_replace(lower("text"), r"(?md)(?<=^|>)[ \t\r]++", "")
    )
    words = paragraphs.withColumn(
        "paragraph", regexp_extract_all("paragraph", lit(_WORD_PATTERN), 0)
    )
    n_shingles = size("paragraph") - _SHINGLE_WORDS + 1
    starts = when(n_shingles > 0, sequence(lit(1), n_shingles))
    shingles = transform(
        starts,
        lambda start: array_join(F.slice("paragraph", start, _SHINGLE_WORDS), " "),
    )
    return _hash_passages(words, shingles, instr("passage", " ") - 1)


def _replace_chars(text: Column, chars: str, replacement: str) -> Column:
    """Replace each of `chars` with `replacement`. Much faster than a regex or `translate`."""
    return reduce(
        lambda acc, char: replace(acc, lit(char), lit(replacement)), chars, text
    )


def _split_paragraphs(segments: DataFrame, text: Column) -> DataFrame:
    """Return one row per `paragraph` with its quote `level`, dropping attribution lines.

    `text` must have no spaces or tabs around its quote markers.
    """
    paragraphs = segments.withColumn(
        "paragraph", explode(regexp_extract_all(text, lit(_PARAGRAPH_PATTERN), 0))
    )
    n_markers = octet_length("paragraph") - octet_length(ltrim("paragraph", lit(">")))
    paragraphs = paragraphs.withColumn(
        "level", when(col("is_quotation"), n_markers).otherwise(0)
    )
    return paragraphs.filter("level > 0 OR NOT is_quotation").drop(
        "text", "is_quotation"
    )


def _hash_passages(
    paragraphs: DataFrame, passages: Column, length: Column
) -> DataFrame:
    exploded = paragraphs.withColumn("passage", explode(passages))
    return exploded.withColumns({"hash": xxhash64("passage"), "length": length}).drop(
        "paragraph", "passage"
    )
