"""Lenient URL parsing, since crawled URLs can be too malformed for `parse_url`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)

_ORIGIN_AND_TARGET = r"(?s)^(.*?://[^/?#]*)(.*)"


def url_origin(url: Column) -> Column:
    """Return the lowercased scheme, host and port, or null if the URL has no `://`."""
    return when(url.contains("://"), lower(regexp_extract(url, _ORIGIN_AND_TARGET, 1)))


def url_target(url: Column) -> Column:
    """Return the percent-decoded part of the URL after the origin, or `/` if it is empty."""
    target = regexp_extract(url, _ORIGIN_AND_TARGET, 2)
    return when(target == "", "/").otherwise(percent_decode(target))


def percent_decode(text: Column) -> Column:
    """Decode UTF-8 percent escapes, leaving plus signs and malformed escapes unchanged."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    decoded = url_decode(replace(escaped, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)
