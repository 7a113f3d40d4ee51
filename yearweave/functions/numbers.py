"""Numeric helpers for missing values, safe division and exact decimal formatting."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from yearweave.functions.columns import column

# Integers up to _BIGINT_RANGE fit in a bigint, as does a doubled group of _GROUP_DIGITS digits.
_BIGINT_RANGE = 9e18
_GROUP_DIGITS = 18

# Below 1000 times this limit, every half-integer is exactly representable as a double.
_PLAIN_FORMAT_LIMIT = 1e12


def present(value: str | Column) -> Column:
    """Return the value as a double, replacing NaN with null."""
    return F.nanvl(column(value), F.lit(None))


def is_finite(value: str | Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(column(value)) < math.inf


def is_positive(*values: str | Column) -> Column:
    """Check that all values are finite and positive, so their logarithms are defined."""
    condition = F.lit(True)
    for value in map(column, values):
        condition &= (value > 0) & (value < math.inf)
    return condition


def safe_ratio(numerator: Column, denominator: Column, factor: float = 1.0) -> Column:
    """Return `factor * numerator / denominator`, or null if the denominator is zero."""
    return F.try_divide(numerator * factor, denominator)


def format_fixed(value: Column) -> Column:
    """Format a double with three decimal places, exactly matching C's `%.3f`.

    Spark's built-in formatters round the shortest decimal representation of a double rather than
    its binary value, so they print 1.0005 as 1.001 where C prints 1.000. Null and NaN return null.
    """
    magnitude = F.abs(value)
    is_negative = (value < 0) | ((value == 0) & (F.pow(value, -1) < 0))
    digits = (
        F.when(magnitude < _BIGINT_RANGE, _format_three_decimals(magnitude))
        .when(
            magnitude < math.inf,
            F.concat(_format_large_double(magnitude), F.lit(".000")),
        )
        .otherwise("inf")
    )
    # Fast path for most values: rounding the scaled value is correct unless it lands on a tie.
    scaled = value * 1000.0
    use_fast_path = (
        (value > 0)
        & (value < _PLAIN_FORMAT_LIMIT)
        & (F.abs(scaled - F.rint(scaled)) < 0.5)
    )
    thousandths = F.rint(scaled).cast("bigint")
    integer_part = F.call_function("div", thousandths, F.lit(1000)).cast("string")
    decimals = F.substring((thousandths % 1000 + 1000).cast("string"), 2, 3)
    return F.when(use_fast_path, F.concat(integer_part, F.lit("."), decimals)).when(
        magnitude <= math.inf, F.concat(F.when(is_negative, "-").otherwise(""), digits)
    )


def _format_three_decimals(magnitude: Column) -> Column:
    fraction = magnitude - F.floor(magnitude)
    scaled = fraction * 1000
    # Floating-point multiplication can produce a false tie. Since 1000 = 1024 - 16 - 8, these
    # subtractions are all exact and recover the product's rounding error, whose sign breaks the tie.
    error = fraction * 1024 - scaled - fraction * 16 - fraction * 8
    adjusted = F.when(scaled % 1 == 0.5, scaled + F.signum(error) / 4).otherwise(scaled)
    integer_part = F.floor(magnitude) + (fraction >= 0.9995).cast("bigint")
    decimals = F.substring((F.rint(adjusted).cast("int") + 1000).cast("string"), 2, 3)
    return F.concat(integer_part.cast("string"), F.lit("."), decimals)


def _format_large_double(magnitude: Column) -> Column:
    """Format a large double by halving it to fit a bigint, then doubling it in digit groups."""
    base = 10**_GROUP_DIGITS
    exponent = (F.log2(magnitude) - 55).cast("int")
    zeros = F.array_repeat(
        F.lit(0).cast("bigint"), sys.float_info.max_10_exp // _GROUP_DIGITS
    )
    initial_groups = F.array_append(
        zeros, (magnitude / F.pow(F.lit(2), exponent)).cast("bigint")
    )

    def double_groups(acc: Column, _: Column) -> Column:
        def double_with_carry(group: Column, index: Column) -> Column:
            return group * 2 % base + F.when(
                F.get(acc, index + 1) * 2 >= base, 1
            ).otherwise(0)

        return F.transform(acc, double_with_carry)

    groups = F.aggregate(F.sequence(F.lit(1), exponent), initial_groups, double_groups)
    padded = F.transform(
        groups, lambda group: F.lpad(group.cast("string"), _GROUP_DIGITS, "0")
    )
    return F.ltrim(F.array_join(padded, ""), F.lit("0"))
