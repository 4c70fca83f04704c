"""Division helpers with exact half-up rounding.

Floating-point division can round ties incorrectly: 23/40 is 0.575, but the nearest double is
slightly smaller. These functions round the exact quotient, with ties away from zero, and return
null instead of raising on division by zero. Operands may have up to six decimal places.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PLACES = 6

# Integers up to this magnitude convert to a double without loss of precision.
_MAX_EXACT_DOUBLE_INT = 2**53


def to_wide_decimal(value: Column) -> Column:
    """Cast to ``decimal(38,0)`` for sums and products that may overflow 64 bits."""
    return value.cast("decimal(38,0)")


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the quotient truncated towards zero."""
    return F.call_function("div", numerator, F.lit(denominator))


def decimal_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the rounded quotient as a decimal, for use in further exact arithmetic."""
    if not 0 <= places <= MAX_PLACES:
        raise ValueError(f"places must be between 0 and {MAX_PLACES}, not {places}")
    # Decimal division rounds implicitly, which can cause double-rounding errors. Subtracting the
    # remainder first makes the division exact, with one guard digit for the final rounding.
    dividend = numerator.cast(f"decimal(38,{MAX_PLACES})") * 10 ** (places + 1)
    divisor = denominator.cast(f"decimal(38,{MAX_PLACES})")
    scaled = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor).cast(
        "decimal(30,0)"
    )
    return F.round(scaled * F.lit(Decimal(1).scaleb(-places - 1)), places)


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the rounded quotient as a bigint when ``places`` is 0, otherwise as a double."""
    return _rounded_ratio(numerator, denominator, places, factor=1)


def percent(part: Column, total: Column, places: int) -> Column:
    """Return ``100 * part / total`` with the same rounding and result type as :func:`ratio`."""
    return _rounded_ratio(part, total, places, factor=100)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def _rounded_ratio(
    numerator: Column, denominator: Column, places: int, factor: int
) -> Column:
    """Divide and round with 64-bit integers where possible, since decimals are much slower."""
    exact = decimal_ratio(
        numerator.cast(f"decimal(38,{MAX_PLACES})") * factor, denominator, places
    )
    scale = 10**places
    use_fast_path = (
        _is_integer_within(numerator, _MAX_EXACT_DOUBLE_INT // (scale * factor))
        & _is_integer_within(denominator, _MAX_EXACT_DOUBLE_INT)
        & (denominator != 0)
    )
    dividend = numerator.cast("bigint") * (scale * factor)
    divisor = denominator.cast("bigint")
    # trunc(2x) - trunc(x) is x rounded half away from zero.
    scaled = integer_divide(dividend * 2, divisor) - integer_divide(dividend, divisor)
    if places == 0:
        return F.when(use_fast_path, scaled).otherwise(exact.cast("bigint"))
    return F.when(use_fast_path, scaled / scale).otherwise(exact.cast("double"))


def _is_integer_within(value: Column, limit: int) -> Column:
    return value.between(-limit, limit) & (F.floor(value) == value)
