"""Column expressions for parsing and canonicalizing URLs.

A null URL, or one without ``://``, has an empty host, path and canonical form.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Matches empty query parameters and tracking parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = r"^((utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|\z)|\z)"


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    Strips the scheme, credentials, ``www.``, default port, duplicate and trailing slashes, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return concat_ws("?", concat(host, path), query)


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group_index), lit(""))
