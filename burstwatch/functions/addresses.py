"""Expressions for parsing URLs and host addresses. Both are untrusted and often malformed."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

from burstwatch.functions.columns import as_column

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_PLAIN_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_HOST_PORT_PATTERN = r"\A(?:([0-9.]+):[0-9]+|\[([^\]]+)\](?::[0-9]+)?)\z"


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_site(url: Column | str) -> Column:
    """Return the lowercase hostname after the first ``://``, without port, or null if absent."""
    return nullif(lower_ascii(regexp_extract(url, "://([^/:?#]*)", 1)), lit(""))


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def extract_subnet(ip: Column | str) -> Column:
    """Return the /24 subnet of a plain IPv4 address (e.g. ``192.0.2.0/24``), otherwise null."""
    network = concat(substring_index(ip, ".", 3), lit(".0/24"))
    return when(as_column(ip).rlike(_PLAIN_IPV4), network)


def normalize_host(ip: Column | str) -> Column:
    """Return the trimmed, lowercase client address without its port or forwarding proxies.

    Placeholders such as ``unknown``, which contain neither a dot nor a colon, become null.
    """
    client_address = lower_ascii(trim(substring_index(ip, ",", 1)))
    without_port = regexp_replace(client_address, _HOST_PORT_PATTERN, "$1$2")
    return when(client_address.rlike("[.:]"), without_port)
