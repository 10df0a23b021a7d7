"""IPv4 addresses as text and as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Four numbers from 0 to 255 without leading zeros, joined by dots, and nothing else.
IPV4_PATTERN = rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}\z"


def ipv4_number(address: Column) -> Column:
    """The address as a number from 0 to 2^32 - 1; give it text that fits ``IPV4_PATTERN`` only."""
    parts = F.split(address, r"\.")
    return sum(parts[i].cast("bigint") * (1 << (24 - 8 * i)) for i in range(4))


def ipv4_text(number: Column) -> Column:
    """The dotted text of an address number."""
    return F.concat_ws(".", *[(F.shiftright(number, s) % 256).cast("string") for s in (24, 16, 8, 0)])
