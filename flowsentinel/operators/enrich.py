"""Parsing and enrichment of flow rows, and the detectors' row filters.

``enrich_flows`` appends seven derived columns to the twelve parsed
columns, in three groups: time features, network features and port
features.  All of it is one projection over the scan: no shuffle, no
Python, one whole-stage-codegen stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentinel.functions import features as fx
from flowsentinel.functions.timestamps import parse_flow_time
from flowsentinel.schema import FLOW_COLUMNS


def parse_timestamp(flows: DataFrame) -> DataFrame:
    """Replace the timestamp text by a TIMESTAMP; malformed text becomes NULL."""
    if dict(flows.dtypes).get("timestamp") != "string":
        return flows
    return flows.withColumn("timestamp", parse_flow_time(F.col("timestamp")))


def add_time_features(flows: DataFrame, off_hours: tuple[int, int] = fx.OFF_HOURS) -> DataFrame:
    """Append hour (0-23), day_of_week (1 = Sunday) and is_off_hours (0/1)."""
    hour = fx.hour_of_day(F.col("timestamp"))
    return flows.withColumns(
        {
            "hour": hour,
            "day_of_week": fx.day_of_week(F.col("timestamp")),
            "is_off_hours": fx.is_off_hours(hour, off_hours),
        }
    )


def add_network_features(
    flows: DataFrame, internal_prefixes: Sequence[str] = fx.INTERNAL_PREFIXES
) -> DataFrame:
    """Append ratio_bytes, bytes_per_packet and is_internal_src."""
    return flows.withColumns(
        {
            "ratio_bytes": fx.byte_ratio(F.col("bytes_sent"), F.col("bytes_received")),
            "bytes_per_packet": fx.bytes_per_packet(F.col("bytes_sent"), F.col("packets")),
            "is_internal_src": fx.internal_address(F.col("src_ip"), internal_prefixes),
        }
    )


def add_port_features(flows: DataFrame) -> DataFrame:
    """Append port_category ('well_known', 'registered' or 'ephemeral'; never NULL)."""
    return flows.withColumn("port_category", fx.port_category(F.col("dst_port")))


def enrich_flows(
    flows: DataFrame,
    off_hours: tuple[int, int] = fx.OFF_HOURS,
    internal_prefixes: Sequence[str] = fx.INTERNAL_PREFIXES,
) -> DataFrame:
    """Parsed flows plus the seven derived features: 19 columns, same rows.

    Accepts flows whose timestamp is still text and parses it first.
    """
    return (
        parse_timestamp(flows.select(*FLOW_COLUMNS, *[c for c in flows.columns if c not in FLOW_COLUMNS]))
        .transform(add_time_features, off_hours)
        .transform(add_network_features, internal_prefixes)
        .transform(add_port_features)
    )


def filter_off_hours(enriched: DataFrame) -> DataFrame:
    """Rows that started off-hours; a NULL flag (unparsed time) drops out."""
    return enriched.where(F.col("is_off_hours") == 1)


def filter_internal_off_hours(enriched: DataFrame) -> DataFrame:
    """Off-hours rows from internal sources; a NULL in either flag drops the row."""
    return enriched.where((F.col("is_off_hours") == 1) & (F.col("is_internal_src") == 1))
