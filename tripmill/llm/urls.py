"""Extract URL components without validating or decoding them.

A URL that is null or lacks ``://`` has an empty host, path and query.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.llm.expressions import ascii_lower

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _extract_url_part(url, 2)


def url_query(url: Column) -> Column:
    """Extract the query string (after the path, up to ``#``), including the leading ``?``."""
    return _extract_url_part(url, 3)
