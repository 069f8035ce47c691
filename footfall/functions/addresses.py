"""IPv4 address expressions. Conversions return null for any non-IPv4 client value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def is_ipv4(address: Column) -> Column:
    """Check whether the address is exactly four octets (0-255) without leading zeros."""
    return address.rlike(_IPV4)


def ipv4_to_number(address: Column) -> Column:
    """Convert an IPv4 address to an integer below 2^32."""
    number = F.lit(0)
    for position in range(1, 5):
        octet = F.substring_index(F.substring_index(address, ".", position), ".", -1)
        number = number * 256 + octet.try_cast("bigint")
    return F.when(is_ipv4(address), number)


def ipv4_subnet(address: Column) -> Column:
    """Return the /24 network address by zeroing the last octet."""
    return F.when(
        is_ipv4(address), F.concat(F.substring_index(address, ".", 3), F.lit(".0"))
    )
