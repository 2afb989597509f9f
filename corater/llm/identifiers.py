"""Detect validated identifiers and unvalidated candidates in a text, and extract their context patterns.

All searches run in linear time in the text length, regardless of content.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Match the email domain first and then extend left, since most words are not followed by `@`.
_LOCAL_PART_CHARS = f"{ascii_letters}{digits}._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]+)+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")

# A candidate is a word containing a digit or `@`, a grouped number, or an address obfuscated with [at] and [dot].
_CANDIDATE_END_PATTERN = re.compile(
    r"(?=[0-9@\[(])(?:[0-9@]|[\[(](?i:at)[\])] ?)"
    r"(?:[A-Za-z0-9_]++|[@.:%+-]{1,2}(?=[A-Za-z0-9])|(?<=[0-9])[ ()-]{1,3}(?=[0-9])| ?[\[(](?i:at|dot)[\])] ?)*"
)
_CANDIDATE_LENGTHS = range(6, 129)
_GROUPED_NUMBER_PATTERN = re.compile(r"[0-9 ()+-]+")

# Every identifier and candidate contains a match for this pattern.
PREFILTER_PATTERN = r"[0-9@]|[\[(](?i:at)[\])]"

_CONTEXT_CHARS = 64
_TWO_WORDS_PATTERN = re.compile(r"(\W*+\w++)(\W++\w++)?")
_TOKEN_PATTERN = re.compile(r"\w+|\S")
_DIGITS_PATTERN = re.compile(r"\d+")


class Mention(NamedTuple):
    """A span in code points, with its normalised `value` and context `patterns`. `kind` is None for candidates."""

    kind: str | None
    start: int
    end: int
    value: str
    patterns: list[str]


def find_mentions(text: str) -> list[Mention]:
    """Return the validated identifiers in a text, plus the candidates that do not overlap them."""
    spans, covered = list(find_validated_spans(text)), bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    spans += [
        (None, start, end)
        for start, end in _find_candidate_spans(text)
        if not any(covered[start:end])
    ]
    return [
        Mention(
            *span,
            normalise(text[span[1] : span[2]]),
            _extract_context_patterns(text, *span[1:]),
        )
        for span in spans
    ]


def find_validated_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each kind's leftmost non-overlapping matches, dropping any that fail validation."""
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start()
        if start < cursor:
            yield "email", start, (cursor := domain.end())
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def normalise(value: str) -> str:
    """Return the canonical form for comparing mentions: digits only for grouped numbers, otherwise lowercase."""
    return (
        _NON_DIGIT_PATTERN.sub("", value)
        if _GROUPED_NUMBER_PATTERN.fullmatch(value)
        else value.lower()
    )


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    number = _NON_DIGIT_PATTERN.sub("", match)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(number))
    )
    return 16 <= len(number) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    cursor = 0
    for match in _CANDIDATE_END_PATTERN.finditer(text):
        preceding = text[cursor : match.start()]
        if match[0][0] in "[(":
            preceding = preceding.removesuffix(" ")
        prefix = preceding[len(preceding.rstrip(_LOCAL_PART_CHARS)) :].lstrip("._%-")
        start = cursor + len(preceding) - len(prefix)
        cursor = match.end()
        if preceding.endswith("(") and match[0].count(")") > match[0].count("("):
            start -= 1
        if cursor - start in _CANDIDATE_LENGTHS:
            yield start, cursor


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the span's contexts, with punctuation: one word before, two before, one on each side, and two after."""
    left_one, left_two = (
        words[::-1]
        for words in _get_first_words(
            text[max(start - _CONTEXT_CHARS, 0) : start][::-1]
        )
    )
    right_one, right_two = _get_first_words(text[end : end + _CONTEXT_CHARS])
    contexts = dict.fromkeys(
        [(left_one, ""), (left_two, ""), (left_one, right_one), ("", right_two)]
    )
    return [
        " ".join([*_tokenize(left), "<*>", *_tokenize(right)])
        for left, right in contexts
        if left or right
    ]


def _get_first_words(text: str) -> tuple[str, str]:
    match = _TWO_WORDS_PATTERN.match(text)
    return (match[1], match[0]) if match else ("", "")


def _tokenize(words: str) -> list[str]:
    return _TOKEN_PATTERN.findall(_DIGITS_PATTERN.sub("0", words.lower()))
