"""Strict JSON parsing that rejects NaN and Infinity and preserves numbers as their source text."""

import json

INVALID = object()


class Number(str):
    """The source text of a JSON number."""


def _reject_constant(constant):
    raise ValueError(constant)


def parse_json(text):
    try:
        return json.loads(
            text, parse_int=Number, parse_float=Number, parse_constant=_reject_constant
        )
    except (TypeError, ValueError):
        return INVALID
