"""Missing-value predicates. Null and NaN count as missing; empty strings and infinity do not."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DoubleType, FloatType, StructField


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type, which can hold NaN and infinity."""
    return isinstance(field.dataType, (FloatType, DoubleType))


def is_complete(fields: Iterable[StructField]) -> Column:
    """Return a non-null predicate that is true when none of the columns is null or NaN.

    Unlike ``DataFrame.dropna``, its null checks are pushed down to file and database sources.
    """
    predicates = []
    for field in fields:
        predicates.append(f"`{field.name}` IS NOT NULL")
        if is_floating(field):
            predicates.append(f"NOT isnan(`{field.name}`)")
    return expr(" AND ".join(predicates))


def is_missing(field: StructField) -> Column:
    """Return a non-null predicate that is true when the column is null or NaN."""
    return ~is_complete([field])
