"""Graph views of flow traffic: host islands, scanner reach and scan campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentinel.operators import detectors as det
from flowsentinel.operators.graph import component_sizes, connected_components, reach_within_hops


def _address_edges(flows: DataFrame) -> DataFrame:
    return flows.where(F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull()).select(
        F.col("src_ip").alias("src"), F.col("dst_ip").alias("dst")
    )


def host_graph_components(flows: DataFrame) -> DataFrame:
    """Per address: its component (smallest address text connected) and component size."""
    nodes = flows.select(F.col("src_ip").alias("node")).unionByName(
        flows.select(F.col("dst_ip").alias("node"))
    ).where(F.col("node").isNotNull())
    labels = connected_components(nodes, _address_edges(flows))
    return component_sizes(labels).select(
        F.col("node").alias("address"), "component", "component_size"
    )


def scanner_reach_hops(enriched: DataFrame, max_hops: int = 3) -> DataFrame:
    """Per address reachable from a flagged scanner: fewest hops and number of scanners."""
    seeds = det.detect_port_scan(enriched, ordered=False, one_pass=True).where(
        F.col("src_ip").isNotNull()
    ).select(F.col("src_ip").alias("node"))
    return reach_within_hops(seeds, _address_edges(enriched), max_hops).select(
        F.col("node").alias("address"), "hops", "seeds"
    )


def scan_campaigns(enriched: DataFrame) -> DataFrame:
    """Calendar-hour scan alerts linked into campaigns through shared victims.

    One row per alert source: its campaign (smallest source in the
    component), the component's distinct sources and victims, and the
    alert rows of those sources.
    """
    spec = det.spec("port_scan", "window_start")
    alerts = det.detect_port_scan(enriched, time_key="window_start", ordered=False, one_pass=True).select(
        "src_ip", "window_start"
    ).where(F.col("src_ip").isNotNull())
    rows = det.detector_rows(enriched, spec)
    victims = (
        rows.join(alerts, ["src_ip", "window_start"], "left_semi")
        .where(F.col("dst_ip").isNotNull())
        .select("src_ip", "dst_ip")
        .distinct()
    )
    sources = alerts.select(F.col("src_ip").alias("node")).distinct()
    nodes = sources.unionByName(victims.select(F.col("dst_ip").alias("node")))
    edges = victims.select(F.col("src_ip").alias("src"), F.col("dst_ip").alias("dst"))
    labels = connected_components(nodes, edges)
    alert_counts = alerts.groupBy("src_ip").agg(F.count(F.lit(1)).alias("_alerts"))
    source_comp = labels.join(alert_counts, labels["node"] == alert_counts["src_ip"])
    victim_comp = labels.join(victims.select(F.col("dst_ip").alias("node")).distinct(), "node")
    per_comp = source_comp.groupBy("comp").agg(
        F.min("node").alias("campaign"),
        F.count(F.lit(1)).alias("sources"),
        F.sum("_alerts").alias("alerts"),
    )
    victims_per_comp = victim_comp.groupBy("comp").agg(F.count(F.lit(1)).alias("victims"))
    return (
        source_comp.select("src_ip", "comp")
        .join(per_comp, "comp")
        .join(victims_per_comp, "comp", "left")
        .select(
            "src_ip",
            "campaign",
            "sources",
            F.coalesce("victims", F.lit(0)).cast("bigint").alias("victims"),
            F.col("alerts").cast("bigint"),
        )
    )
