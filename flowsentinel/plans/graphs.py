"""Query entry points for graph views of the flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentinel.operators import campaigns
from flowsentinel.plans.common import enriched_flow_log
from flowsentinel.session import use_utc
from flowsentinel.sources.tables import load_flow_log


def address_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the communication graph of flow_log."""
    use_utc(spark)
    return campaigns.host_graph_components(load_flow_log(spark, folder))


def scanner_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest directed hops from any flagged scanner to each address, up to three."""
    return campaigns.scanner_reach_hops(enriched_flow_log(spark, folder))


def scan_campaign_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-hour scan alerts linked into campaigns by shared victims."""
    return campaigns.scan_campaigns(enriched_flow_log(spark, folder))
