"""Column expressions: pure, JVM-side building blocks for the operators."""

from flowsentinel.functions.features import (
    bytes_per_packet,
    byte_ratio,
    day_of_week,
    hour_of_day,
    internal_address,
    is_off_hours,
    port_category,
    side_of,
)
from flowsentinel.functions.timestamps import TIMESTAMP_FORMAT, parse_flow_time

__all__ = [
    "TIMESTAMP_FORMAT",
    "byte_ratio",
    "bytes_per_packet",
    "day_of_week",
    "hour_of_day",
    "internal_address",
    "is_off_hours",
    "parse_flow_time",
    "port_category",
    "side_of",
]
