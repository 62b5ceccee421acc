"""Numeric column expressions that are safe for values of any magnitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    log1p,
    pmod,
    signum,
)
from pyspark.sql.types import DecimalType, StructField

# Wide enough to sum 10^19 64-bit values without overflow.
EXACT_INTEGER_TYPE = DecimalType(38, 0)

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def exact_sum(value: Column | str) -> Column:
    """Aggregate function: like ``sum_or_zero``, for integers whose sum may overflow 64 bits."""
    column = col(value) if isinstance(value, str) else value
    return sum_or_zero(column.cast(EXACT_INTEGER_TYPE))


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinity, null for null, and true otherwise."""
    return F.abs(value.cast("double")) < float("inf")


def fits_field_type(field: StructField) -> Column:
    """Check that the column named by ``field`` is null or can be cast to the field's type.

    For an integer field, the column must be numeric.
    """
    value = col(field.name)
    if bits := _INTEGER_BITS.get(field.dataType.simpleString()):
        # A range predicate is pushed down, whereas each failed try_cast costs an exception.
        return value.isNull() | value.between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
    return value.isNull() | value.try_cast(field.dataType).isNotNull()


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down (toward negative infinity) to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division without converting to double."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def log_bucket(value: Column, relative_width: float) -> Column:
    """Map a finite value to a log-scale bucket. The mapping is monotonically non-decreasing.

    There are at most ``1420 / relative_width`` buckets, regardless of the input.
    """
    return signum(value) * floor(log1p(F.abs(value)) / relative_width)
