"""Address blocks that a firewall can deny without cutting off anyone else."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentinel.functions.addresses import IPV4_PATTERN, ipv4_number, ipv4_text
from flowsentinel.functions.features import internal_address
from flowsentinel.operators.alerts import alert_flow_drilldown
from flowsentinel.session import materialize

WIDEST_BLOCK = 24


def attacking_addresses(enriched: DataFrame) -> DataFrame:
    """The distinct external sources (``src_ip``) behind port-scan and flood alerts."""
    return (alert_flow_drilldown(enriched).where(F.col("detector").isin("port_scan", "ddos"))
            .where(internal_address(F.col("src_ip")) == 0).select("src_ip").distinct())


def firewall_block_list(flows: DataFrame, attackers: DataFrame, path: str) -> DataFrame:
    """The widest blocks, up to a /24, that hold attackers and no other address seen in ``flows``.

    A block around an attacker may grow until it meets another host.  The one it
    meets first is a neighbour in numeric order, so each address is compared with
    the nearest others on both sides, among the 256 of its /24 at most.  Text that
    isn't a plain IPv4 address is left out.  Writes the blocks to ``path`` as
    text, one a line, and returns them with their attackers and flows.
    """
    pairs = flows.groupBy("src_ip", "dst_ip").agg(F.count(F.lit(1)).alias("n"))
    ends = F.array(F.struct(F.col("src_ip").alias("address"), F.col("n").alias("n")),
                   F.struct(F.col("dst_ip").alias("address"), F.lit(0).cast("bigint").alias("n")))
    seen = pairs.select(F.inline(ends)).where(F.col("address").rlike(IPV4_PATTERN)).groupBy("address").agg(
        F.sum("n").alias("flows"))
    marked = seen.join(attackers.select(F.col("src_ip").alias("address"), F.lit(True).alias("attacks")), "address", "left")
    span = 1 << (32 - WIDEST_BLOCK)
    near = Window.partitionBy(F.floor(F.col("number") / span)).orderBy("number")
    other = F.when(F.col("attacks").isNull(), F.col("number"))
    below = F.last(other, ignorenulls=True).over(near.rowsBetween(Window.unboundedPreceding, -1))
    above = F.first(other, ignorenulls=True).over(near.rowsBetween(1, Window.unboundedFollowing))
    # The highest bit in which two addresses differ says how wide a block can be that parts them.
    apart = F.least(F.col("number").bitwiseXOR(F.col("below")), F.col("number").bitwiseXOR(F.col("above")), F.lit(span))
    bits = (33 - F.length(F.bin(apart))).cast("int")
    blocks = (
        marked.withColumn("number", ipv4_number(F.col("address")))
        .withColumns({"below": below, "above": above}).where("attacks")
        .withColumn("bits", bits)
        .withColumn("low", F.expr("shiftleft(shiftright(number, 32 - bits), 32 - bits)"))
        .groupBy("low", "bits").agg(F.count(F.lit(1)).alias("attackers"), F.sum("flows").alias("flows"))
        .select(F.concat(ipv4_text(F.col("low")), F.lit("/"), F.col("bits").cast("string")).alias("block"),
                "attackers", "flows")
    )
    stored = materialize(blocks, "blocks")
    stored.select("block").write.mode("overwrite").text(path)
    return stored
