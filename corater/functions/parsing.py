"""Strict integer and number parsing for the text formats.

Spark's casts alone are too permissive: they accept control characters, `NaN`, hexadecimal and `1.5d`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, when

# Integers are ASCII digits with an optional sign. Numbers also allow a fraction and an exponent.
INTEGER_PATTERN = r" *+[+-]?[0-9]++ *+"
NUMBER_PATTERN = r" *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Anchoring with `$` would allow a trailing line separator."""
    return text.rlike(rf"\A{pattern}\z")


def parse_integer(text: Column) -> Column:
    """Parse the field as a 64-bit integer, or return null if it is invalid."""
    return when(matches(text, INTEGER_PATTERN), text.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse the field as a double, or return null if it is invalid. Out-of-range values overflow to infinity."""
    return when(matches(text, NUMBER_PATTERN), text.try_cast("double"))


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns in a generator to block predicate pushdown, for use in `select`.

    A downstream filter cannot be pushed through a generator, so it reads the parsed values instead of
    parsing every line a second time.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
