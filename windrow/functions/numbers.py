"""Helpers for doubles: finiteness checks, exact decimal formatting, and constant lookup arrays."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    call_function,
    col,
    concat,
    from_json,
    get,
    lit,
    log2,
    lpad,
    ltrim,
    sequence,
    transform,
    when,
)

_LIMB_DIGITS = 18
_MAX_DOUBLE_LIMBS = 18


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a single array constant from a list of any length."""
    return from_json(lit(json.dumps(values)), f"ARRAY<{element_type}>")


def format_two_decimals(value: Column | str) -> Column:
    """Format a double's exact binary value to two decimals, rounding half to even and preserving the sign.

    Returns null for non-finite values. Spark's built-in formatters start from the shortest decimal that
    identifies the double, so they pad large values with zeros instead of their true digits.
    """
    value = col(value) if isinstance(value, str) else value
    magnitude = F.abs(finite_or_null(value))
    # Any fraction large enough to affect rounding is a multiple of 2^-60, so once scaled it fits a decimal exactly.
    scaled_cents = (magnitude % 1 * 2.0**60).cast("long").cast("decimal(19, 0)") * 100
    remainder = (scaled_cents % 2**60).cast("long")
    floor_cents = call_function("div", scaled_cents, lit(2**60))
    cents = floor_cents + (remainder + floor_cents % 2 > 2**59).cast("long")
    int_part = when(
        magnitude < 2.0**62,
        (magnitude.cast("long") + (cents == 100).cast("long")).cast("string"),
    )
    sign = when((value < 0) | (F.pow(value, -1) < 0), "-").otherwise("")
    decimals = lpad((cents % 100).cast("string"), 2, "0")
    return concat(
        sign,
        int_part.when(magnitude.isNotNull(), _format_large_double(magnitude)),
        lit("."),
        decimals,
    )


def _format_large_double(magnitude: Column) -> Column:
    """Format a double too large for a long by repeatedly doubling its mantissa in an array of decimal limbs."""
    base = 10**_LIMB_DIGITS
    exponent = log2(magnitude).cast("int") - 54
    mantissa = (magnitude / F.pow(2.0, exponent)).cast("long")

    def double_limbs(limbs: Column, step: Column) -> Column:
        def get_carry(index: Column) -> Column:
            return when(get(limbs, index + 1) >= base // 2, 1).otherwise(0)

        return transform(limbs, lambda limb, index: limb * 2 % base + get_carry(index))

    initial_limbs = array_append(
        array_repeat(lit(0).cast("long"), _MAX_DOUBLE_LIMBS - 1), mantissa
    )
    limbs = aggregate(sequence(lit(1), exponent), initial_limbs, double_limbs)
    padded = transform(limbs, lambda limb: lpad(limb.cast("string"), _LIMB_DIGITS, "0"))
    return ltrim(array_join(padded, ""), lit("0"))
