"""Strict parsing of the flow timestamp text.

Collectors write ``yyyy-MM-dd HH:mm:ss`` with no zone.  Anything else -
padding, a ``T`` separator, fractions, impossible dates such as February 30
or hour 25, other layouts, junk - becomes NULL and the row is kept.
``try_to_timestamp`` never throws under ANSI mode; the shape check in
front of it makes the accepted text exactly 19 characters of that layout.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Exactly the fixed layout: four-digit year, two-digit fields, one blank.
_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_flow_time(text: Column) -> Column:
    """TIMESTAMP for well-formed text, NULL for anything else (never raises)."""
    return F.when(
        text.rlike(_SHAPE), F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    ).cast("timestamp")
