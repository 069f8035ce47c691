"""Column expressions for URL paths, query strings and referrers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SITE_HOST = "www.site.example"
ASSET_PATH_PREFIX = "/static/"
API_PATH_PREFIX = "/api/"


def without_query(url: Column | str) -> Column:
    """Strip the query string from a path or referrer, starting at the first '?'."""
    return F.substring_index(url, "?", 1)


def substring_after(text: Column | str, separator: str) -> Column:
    """Return the text after the first ``separator``, or an empty string if there is none."""
    return F.substr(
        text, F.length(F.substring_index(text, separator, 1)) + len(separator) + 1
    )


def split_path_segments(path: Column | str) -> Column:
    """Split a path into its non-empty segments."""
    return F.array_remove(F.split(path, "/"), "")


def normalize_route(path: Column | str) -> Column:
    """Strip the query string and replace every all-digit path segment with ':id'."""
    return F.regexp_replace(without_query(path), "(?<![^/])[0-9]++(?![^/])", ":id")


def is_content(path: Column) -> Column:
    """Check whether the path is a content page rather than a static asset or API call."""
    return ~(path.startswith(ASSET_PATH_PREFIX) | path.startswith(API_PATH_PREFIX))


def is_direct(referrer: Column) -> Column:
    """Check whether the request is direct traffic, i.e. its referrer is empty or '-'."""
    return referrer.isin("", "-")


def extract_host(referrer: Column | str) -> Column:
    """Extract the host of an HTTP(S) URL, lowercasing ASCII letters; empty if there is no host."""
    host = F.regexp_extract(referrer, r"\A(?i:https?)://([^/?#:]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def decode_query_value(value: Column) -> Column:
    """URL-decode a query value once, leaving it unchanged if its escapes or UTF-8 are invalid."""
    # The decoder emits U+FFFD for invalid bytes. Mask any U+FFFD already in the value, so that
    # finding one after decoding always indicates invalid UTF-8.
    masked = F.regexp_replace(value, "(?i)%EF%BF%BD|\ufffd", "_")
    is_valid = ~value.rlike("%(?![0-9A-Fa-f]{2})") & ~F.try_url_decode(masked).contains(
        "\ufffd"
    )
    return (
        F.when(~value.contains("%"), F.replace(value, F.lit("+"), F.lit(" ")))
        .when(is_valid, F.try_url_decode(value))
        .otherwise(value)
    )
