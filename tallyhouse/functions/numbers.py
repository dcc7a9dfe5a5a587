"""Strict number parsing, exact means, growth rates and number formatting.

All functions return null on invalid values instead of raising, with or without ANSI mode.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, signum, try_divide, when

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*+\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def parse_int(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer. Whitespace padding or overflow yields null."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal notation. Unlike a plain cast, reject `1d` and `0x1p3`."""
    return when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def rounded_mean(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half away from zero to 2 places, or null if `count` is 0.

    The division uses decimals: with doubles, an exact tie would round up or down depending on
    the order in which the partitions were summed.
    """
    return F.round(try_divide(total.cast("decimal(38,15)"), count), 2).cast("double")


def relative_growth(start: Column, end: Column) -> Column:
    """Return `(end - start) / start`.

    If `start` is 0, the result is infinity with the sign of `end`, or null if `end` is also 0.
    """
    return when(start != 0, try_divide(end - start, start)).when(
        (start == 0) & (end != 0), signum(end) * math.inf
    )


def compound_growth(first: Column, last: Column, steps: Column) -> Column:
    """Return the compound growth rate per step from `first` to `last`.

    The result is 0 if `first` is not positive. Otherwise it is null if there are no steps or the
    calculation would take the root of a negative number.
    """
    rate = F.pow(try_divide(last, first), try_divide(lit(1.0), steps)) - 1
    is_defined = (steps == 1) | ((steps > 1) & (last >= 0))
    return when(first <= 0, 0.0).when(is_defined, rate)


def label(value: Column, template: str) -> Column:
    """Format a value with a `printf` template, preserving nulls.

    Rounding is half-up, applied to the value's shortest decimal representation.
    """
    # Adding zero normalizes -0.0 to 0.0, so it is not printed with a minus sign.
    return when(value.isNotNull(), format_string(template, value + 0.0))
