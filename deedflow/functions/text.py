"""String predicates and expressions. Only U+0020 is treated as a space."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    ltrim,
    octet_length,
    trim,
    when,
)


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces. Null input returns null."""
    return trim(text) == ""


def is_digits(text: Column, length: int | None = None) -> Column:
    """Check that a string is all ASCII digits: exactly ``length`` if given, else at least one."""
    has_valid_length = text != "" if length is None else octet_length(text) == length
    return has_valid_length & (ltrim(text, lit(string.digits)) == "")


def normalize_text(text: Column) -> Column:
    """Trim and lowercase a string for person matching. Blank strings become null."""
    return when(~is_blank(text), lower(trim(text)))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated in order, or '' if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )
