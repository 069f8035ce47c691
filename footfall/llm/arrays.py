"""Array expressions that Spark does not provide, composed from built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_sum(values: Column) -> Column:
    """Return the inclusive running sum of an array."""
    return _scan(values, lambda x, acc: x + F.coalesce(acc, F.lit(0)))


def cumulative_max(values: Column) -> Column:
    """Return the inclusive running maximum of an array."""
    return _scan(values, F.greatest)


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass.

    Appending one result at a time would take quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(acc, lambda x, i: combine(x, F.get(acc, i - stride)))

    def scan(items: Column) -> Column:
        last_level = F.length(F.bin(F.size(items))) - 1
        return F.aggregate(F.sequence(F.lit(0), last_level), items, scan_step)

    return let(values, scan)
