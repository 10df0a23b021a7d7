"""Derived-feature expressions for one flow row.

Each function maps input columns to one derived column and keeps the
NULL behaviour the detectors depend on:

* ``byte_ratio`` uses -1.0 as a sentinel when there is no positive reply,
  and that sentinel is *included* in later means;
* ``internal_address`` is a plain text-prefix rule, not an RFC 1918 test;
* ``port_category`` never returns NULL (a NULL port falls to 'ephemeral').
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address prefixes that count as internal, compared against the stored text.
INTERNAL_PREFIXES = ("192.168.", "10.0.")

# Off-hours are the hours 00 to 06 inclusive (00:00:00-06:59:59).
OFF_HOURS = (0, 6)

# Destination port bands: below 1024 well-known, below 49152 registered.
WELL_KNOWN_BELOW = 1024
REGISTERED_BELOW = 49152


def hour_of_day(ts: Column) -> Column:
    """Hour of the day, 0-23, in the session time zone (UTC for flows)."""
    return F.hour(ts).cast("int")


def day_of_week(ts: Column) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(ts).cast("int")


def is_off_hours(hour: Column, off_hours: tuple[int, int] = OFF_HOURS) -> Column:
    """1 when the hour lies in the off-hours band, 0 otherwise, NULL with the hour."""
    return hour.between(off_hours[0], off_hours[1]).cast("int")


def byte_ratio(sent: Column, received: Column) -> Column:
    """sent / received as a double when received > 0, else the -1.0 sentinel."""
    return F.when(received > 0, sent.cast("double") / received.cast("double")).otherwise(
        F.lit(-1.0)
    )


def bytes_per_packet(sent: Column, packets: Column) -> Column:
    """sent / packets as a double when packets > 0, else 0.0."""
    return F.when(packets > 0, sent.cast("double") / packets.cast("double")).otherwise(
        F.lit(0.0)
    )


def internal_address(address: Column, prefixes: Sequence[str] = INTERNAL_PREFIXES) -> Column:
    """1 when the stored address text starts with an internal prefix, else 0; NULL stays NULL."""
    test = None
    for prefix in prefixes:
        cond = address.startswith(prefix)
        test = cond if test is None else (test | cond)
    return test.cast("int")


def side_of(address: Column, prefixes: Sequence[str] = INTERNAL_PREFIXES) -> Column:
    """'internal', 'external' or 'unknown' (NULL address) by the prefix rule."""
    return (
        F.when(address.isNull(), F.lit("unknown"))
        .when(internal_address(address, prefixes) == 1, F.lit("internal"))
        .otherwise(F.lit("external"))
    )


def port_category(port: Column) -> Column:
    """'well_known' below 1024, 'registered' below 49152, else 'ephemeral'."""
    return (
        F.when(port < WELL_KNOWN_BELOW, F.lit("well_known"))
        .when(port < REGISTERED_BELOW, F.lit("registered"))
        .otherwise(F.lit("ephemeral"))
    )
