"""Strict parsing and rounding of measures. Invalid and non-finite numbers parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data type of the volume and energy columns in loaded tables.
MEASURE_TYPE = "decimal(10,2)"

_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_integer(text: Column) -> Column:
    """Check whether ``text`` is ASCII digits with an optional sign and surrounding spaces."""
    return text.rlike(_INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Like :func:`is_integer`, but a decimal point and an exponent are allowed."""
    return text.rlike(_NUMBER_PATTERN)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null, as they are not valid measurements."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse an integer, returning null if it is invalid or overflows ``integer_type``."""
    return F.when(is_integer(text), text).try_cast(integer_type)


def parse_number(text: Column) -> Column:
    """Parse a double, rejecting forms such as ``1d`` or ``inf`` that a plain cast accepts."""
    return F.when(is_number(text), finite(text.try_cast("double")))


def parse_measure(text: Column) -> Column:
    """Parse directly to a two-place decimal, rounding half away from zero; null if abs >= 1e8."""
    # Handle very small and very large values first to avoid extreme exponents in the decimal cast.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = F.when(magnitude < 1e-3, F.lit("0")).when(magnitude < 1e9, text)
    return F.when(is_number(text), bounded_text).try_cast(MEASURE_TYPE)


def hundredths(value: Column | str) -> Column:
    """Scale a measure to a whole number of hundredths, rounding half away from zero.

    The result stays a double: integer-valued doubles sum exactly in any order up to 2**53, and an
    extreme value cannot overflow a sum and fail the job.
    """
    return F.rint(F.round(value, 2) * 100)


def signed_sum(value: Column, sign: Column) -> Column:
    """Sum values, treating a ``sign`` of -1 as a retraction; return null if no values remain.

    Decimal arithmetic makes retractions exact. Extreme values are summed separately so that they
    leave no rounding error once retracted.
    """
    is_extreme = F.abs(value) >= 1e15
    in_range_sum = F.sum(
        F.when(~is_extreme, (sign * value).cast("decimal(27,12)"))
    ).cast("double")
    extreme_sum = F.when(
        F.sum(F.when(is_extreme, sign)) > 0, F.sum(F.when(is_extreme, sign * value))
    )
    has_values = F.sum(F.when(value.isNotNull(), sign)) > 0
    return F.when(has_values, F.zeroifnull(in_range_sum) + F.zeroifnull(extreme_sum))
