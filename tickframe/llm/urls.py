"""Column expressions that parse and canonicalize URLs without failing on malformed input."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only identify the traffic source.
_TRACKING_PARAMETER = r"(?i)\A(utm_[^=]*|fbclid|gclid)(=|\z)"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if null or no ``://``."""
    return ascii_lower(_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _part(url, 2)


def url_section(url: Column) -> Column:
    """Extract the top-level directory of the path, such as ``/blog/``; empty if there is none."""
    return F.regexp_extract(url_path(url), r"\A/[^/]*/", 0)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    As in web archive indexes, HTTP and HTTPS are equivalent, and credentials, ``www.``, the default port, the fragment
    and tracking parameters are removed. The remaining query parameters are sorted. The path's case is preserved.
    """
    scheme = ascii_lower(F.trim(F.substring_index(url, "://", 1)))
    default_port = (
        F.when(scheme == "http", r":(80)?\z")
        .when(scheme == "https", r":(443)?\z")
        .otherwise(r":\z")
    )
    host = F.regexp_replace(
        F.regexp_replace(url_host(url), r"(?s)\A(.*@)?(www\.)?", ""),
        default_port,
        F.lit(""),
    )
    query_params = F.filter(
        F.split(_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER),
    )
    base_url = F.concat(
        F.when(scheme.isin("http", "https"), "").otherwise(
            F.concat(scheme, F.lit("://"))
        ),
        host,
        F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/")),
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", base_url, query))


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _AFTER_SCHEME, group)
