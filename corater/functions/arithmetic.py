"""Numeric expressions shared by models and scoring."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every other number."""
    return F.abs(value) < math.inf


def round_to_float32(value: Column) -> Column:
    """Round to the nearest 32-bit float and return it as a double.

    Weights and scores are stored at this precision. It leaves enough headroom in their double-precision sums
    that the nondeterministic order of addition does not affect the rankings.
    """
    return value.cast("float").cast("double")


def cosine(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Compute the cosine similarity of two sets from their sizes and the size of their intersection."""
    return round_to_float32(intersection_size / sqrt(size_a.cast("double") * size_b))


def clamp(value: Column | str, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to the given bounds."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without the precision loss of floating-point division."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def hash_bucket(n_buckets: Column | int, *key_columns: Column | str) -> Column:
    """Hash the key to a bucket from 0 to `n_buckets` - 1. The result is deterministic across task retries."""
    return pmod(xxhash64(*key_columns), lit(n_buckets)).cast("int")


def explode_range(count: Column | int) -> Column:
    """Generate one row for each integer from 0 to `count` - 1."""
    return explode(sequence(lit(0), lit(count).cast("int") - 1))
