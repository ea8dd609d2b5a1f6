"""Arithmetic that stays defined on dirty values."""

import json
import sys
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    exp,
    from_json,
    lit,
    nanvl,
    try_divide,
    when,
)

# A decimal number as text, with an optional exponent. Words such as NaN or Infinity don't match.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def as_column(value: Column | str) -> Column:
    """A column, given either itself or its name."""
    return col(value) if isinstance(value, str) else value


def nested_lit(value: list | tuple | dict, data_type: str) -> Column:
    """A nested literal, built in one call whatever its size. Catalyst folds it before execution."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def finite(value: Column | str) -> Column:
    """The value, or null if it is NaN or infinite."""
    return when(F.abs(value) <= sys.float_info.max, as_column(value))


def ratio(part: Column | str, whole: Column | str) -> Column:
    """`part / whole`, taking a share of nothing as 0."""
    return coalesce(try_divide(part, whole), lit(0.0))


def integer_divide(count: Column, divisor: int) -> Column:
    """Integer division, exact for any non-negative count."""
    return call_function("div", count, lit(divisor))


def floor_fraction(count: Column, share: float | Fraction) -> Column:
    """`floor(count * share)` in integer arithmetic, so that 0.8 means exactly four fifths."""
    exact = Fraction(str(share))
    return integer_divide(count * exact.numerator, exact.denominator)


def sigmoid(log_odds: Column) -> Column:
    """The probability for given log-odds. Overflows in both directions at once count as even odds."""
    return 1 / (1 + exp(-nanvl(log_odds, lit(0.0))))


def is_valid_label(value: Column | str) -> Column:
    """Whether the value says fraud (1) or legitimate (0)."""
    return as_column(value).isin(0, 1)


def is_probability(value: Column | str) -> Column:
    """Whether the value lies in [0, 1]. NaN sorts above every number, so it does not."""
    return as_column(value).between(0.0, 1.0)
