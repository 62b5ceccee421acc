"""Strict JSON validation and parsing.

Spark's JSON functions ignore trailing content after the first value, cannot distinguish ``1.5``
from ``"1.5"`` when a key is duplicated, and round numbers to doubles. Here, flat objects (the
common case) are matched with a regex. Other input is preprocessed so that Spark's parser loses no
information.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = f"{_NUMBER}|{_STRING}|true|false|null"
_WHITESPACE = r"[ \t\r\n]*+"
_STRING_OR_NUMBER = rf'"((?:[^"\\]++|\\.)*+)"|({_NUMBER})'
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}


def _flat_object_pattern(field_names: Sequence[str] = ()) -> str:
    """Build a regex for a flat object with word-character keys, capturing the named fields."""
    colon = f"{_WHITESPACE}:{_WHITESPACE}"
    capture_patterns = [f'"{name}"{colon}({_SCALAR})' for name in field_names]
    field_pattern = "|".join([*capture_patterns, rf'"\w*+"{colon}(?:{_SCALAR})'])
    comma_or_end = rf',{_WHITESPACE}(?=")|(?=\}})'
    return rf"\A{_WHITESPACE}\{{{_WHITESPACE}(?:(?:{field_pattern}){_WHITESPACE}(?:{comma_or_end}))*+\}}{_WHITESPACE}\z"


def is_json(text: Column) -> Column:
    """Return true if the text is exactly one valid JSON value; false otherwise, including for null.

    The text is wrapped in an object whose last field is a digest of the text, so the parser only
    reaches the digest if it consumes the entire input. Extra key-value pairs could still follow the
    value, so the text is parsed again inside an array, where such pairs are invalid.
    """
    digest = md5(text)

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit('{"value":' + prefix), text, lit(suffix + ',"end":"'), digest, lit('"}')
        )
        return from_json(wrapped, "end string", _STRICT_JSON_OPTIONS)["end"] == digest

    is_valid = parses_when_wrapped("", "") & parses_when_wrapped("[", "]")
    return when(text.rlike(_flat_object_pattern()), True).otherwise(
        is_valid.eqNullSafe(True)
    )


def extract_numeric_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Extract the named top-level fields of a JSON object as an array of raw numeric strings.

    An element is null if the field is missing or non-numeric. Duplicate keys use the last value.
    The array is null for invalid JSON. Field names must contain only letters.
    """

    def extract_numbers(values: Iterable[Column]) -> Column:
        leading_number_pattern = lit(rf"\A({_NUMBER})")
        return array(
            *(
                get(regexp_extract_all(value, leading_number_pattern), 0)
                for value in values
            )
        )

    flat_pattern = _flat_object_pattern(field_names)
    regex_values = extract_numbers(
        regexp_extract(text, flat_pattern, group + 1)
        for group in range(len(field_names))
    )

    # Tag "abc" as "|abc" and 1.50 as "1.50|" so numbers keep their exact digits and remain
    # distinguishable from strings.
    tagged = regexp_replace(text, _STRING_OR_NUMBER, '"$2|$1"')
    parsed = from_json(
        tagged,
        ", ".join(f"`|{name}` string" for name in field_names),
        _STRICT_JSON_OPTIONS,
    )
    parsed_values = extract_numbers(parsed[f"|{name}"] for name in field_names)

    return when(text.rlike(flat_pattern), regex_values).when(
        is_json(text), parsed_values
    )
