"""Column expressions that extract a URL's host and path without validation or decoding."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?``, ``#`` or the end, lowercasing A-Z. Empty if absent."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host to ``?``, ``#`` or the end. Empty if the URL is null or lacks ``://``."""
    return _part(url, 2)


def _part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, group)
