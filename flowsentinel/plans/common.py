"""Shared steps of the query entry points: load, parse and enrich."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentinel.operators.enrich import enrich_flows, parse_timestamp
from flowsentinel.session import use_utc
from flowsentinel.sources.tables import load_flow_log


def parsed_flow_log(spark: SparkSession, folder: str) -> DataFrame:
    """flow_log of ``folder`` with its timestamp parsed (UTC session)."""
    use_utc(spark)
    return parse_timestamp(load_flow_log(spark, folder))


def enriched_flow_log(spark: SparkSession, folder: str) -> DataFrame:
    """flow_log of ``folder`` parsed and enriched: the 19-column flow table."""
    use_utc(spark)
    return enrich_flows(load_flow_log(spark, folder))
