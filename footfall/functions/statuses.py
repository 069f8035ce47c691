"""HTTP status predicates. A status is a string whose first character identifies its class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 403 Forbidden and 404 Not Found.
FORBIDDEN_OR_NOT_FOUND_STATUSES = ("403", "404")


def in_status_class(*classes: int) -> Column:
    """Check whether ``status`` starts with one of the given digits; null if the status is null."""
    digits = ", ".join(f"'{digit:d}'" for digit in classes)
    return F.expr(f"left(status, 1) IN ({digits})")


def is_success() -> Column:
    """Check whether the request succeeded (2xx)."""
    return in_status_class(2)


def is_error() -> Column:
    """Check whether the request failed with a client (4xx) or server (5xx) error."""
    return in_status_class(4, 5)


def is_forbidden_or_not_found() -> Column:
    """Check whether the status is 403 or 404, the typical responses to scanner probes."""
    return F.col("status").isin(*FORBIDDEN_OR_NOT_FOUND_STATUSES)
