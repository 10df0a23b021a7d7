"""Traffic reports over (enriched) flows: volumes by time, port, side and host.

All reports are single group-bys with map-side partial aggregation; the
top-k reports rank with a row-number filter that Spark turns into a
per-task group limit before the shuffle, so a task never holds more than
k rows of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentinel.functions import features as fx
from flowsentinel.functions.timestamps import parse_flow_time
from flowsentinel.schema import FLOW_COLUMNS, LABELS, PROTOCOLS, TCP_FLAGS


def _sum(c: str) -> Column:
    return F.sum(c).alias(f"total_{c}")


def hourly_traffic_profile(enriched: DataFrame) -> DataFrame:
    """Per hour of day (NULL a row): flows, bytes sent, distinct sources, off-hours flag."""
    return enriched.groupBy("hour").agg(
        F.count(F.lit(1)).alias("flows"),
        _sum("bytes_sent"),
        F.count_distinct("src_ip").alias("distinct_sources"),
    ).withColumn("off_hours", fx.is_off_hours(F.col("hour")))


def day_of_week_traffic(enriched: DataFrame) -> DataFrame:
    """Per day of week (1 = Sunday, NULL a row): flows, off-hours flows, bytes, host pairs."""
    return enriched.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("is_off_hours") == 1).alias("off_hours_flows"),
        _sum("bytes_sent"),
        F.count_distinct("src_ip", "dst_ip").alias("distinct_pairs"),
    )


def port_category_traffic(enriched: DataFrame) -> DataFrame:
    """Per (port_category, protocol): flows, bytes both ways, distinct destinations."""
    return enriched.groupBy("port_category", "protocol").agg(
        F.count(F.lit(1)).alias("flows"),
        _sum("bytes_sent"),
        _sum("bytes_received"),
        F.count_distinct("dst_ip").alias("distinct_destinations"),
    )


def label_by_hour(enriched: DataFrame) -> DataFrame:
    """Per (hour, label): flows and their share of the hour's flows (4 decimals).

    The per-hour totals have at most 25 rows (hours 0-23 and NULL), a size
    bound that holds at any scale, so they are broadcast to the join.
    """
    counts = enriched.groupBy("hour", "label").agg(F.count(F.lit(1)).alias("flows"))
    totals = counts.groupBy(F.col("hour").alias("_hour")).agg(F.sum("flows").alias("_hour_flows"))
    joined = counts.join(F.broadcast(totals), F.col("hour").eqNullSafe(F.col("_hour")))
    return joined.select(
        "hour",
        "label",
        "flows",
        F.round(F.col("flows") / F.col("_hour_flows"), 4).alias("share"),
    )


def internal_external_matrix(parsed: DataFrame) -> DataFrame:
    """Per (src_side, dst_side): flows, bytes both ways and off-hours flows."""
    hour = fx.hour_of_day(F.col("timestamp"))
    return (
        parsed.withColumns({"src_side": fx.side_of(F.col("src_ip")),
                            "dst_side": fx.side_of(F.col("dst_ip"))})
        .groupBy("src_side", "dst_side")
        .agg(
            F.count(F.lit(1)).alias("flows"),
            _sum("bytes_sent"),
            _sum("bytes_received"),
            F.count_if(hour.between(0, 6)).alias("off_hours_flows"),
        )
    )


def host_pair_volume(enriched: DataFrame) -> DataFrame:
    """Per (src_ip, dst_ip): flows, bytes, off-hours bytes, mean byte ratio, first and last seen."""
    off_bytes = F.when(F.col("is_off_hours") == 1, F.col("bytes_sent"))
    return enriched.groupBy("src_ip", "dst_ip").agg(
        F.count(F.lit(1)).alias("flows"),
        _sum("bytes_sent"),
        _sum("bytes_received"),
        F.coalesce(F.sum(off_bytes), F.lit(0).cast("bigint")).alias("off_hours_bytes_sent"),
        F.avg("ratio_bytes").alias("avg_ratio_bytes"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def top_talkers(flows: DataFrame, k: int = 20) -> DataFrame:
    """The k sources with the most bytes sent (NULL sums last, ties by address)."""
    per_source = (
        flows.where(F.col("src_ip").isNotNull())
        .groupBy("src_ip")
        .agg(
            _sum("bytes_sent"),
            F.count(F.lit(1)).alias("flows"),
            F.count_distinct("dst_ip").alias("distinct_destinations"),
        )
    )
    order = [F.col("total_bytes_sent").desc_nulls_last(), F.col("src_ip").asc()]
    top = per_source.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "src_ip", "total_bytes_sent", "flows", "distinct_destinations",
    )


def top_flood_targets(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Per hour of day, the k destinations reached by the most distinct sources."""
    per_target = (
        enriched.where(F.col("hour").isNotNull() & F.col("dst_ip").isNotNull())
        .groupBy("hour", "dst_ip")
        .agg(
            F.count_distinct("src_ip").alias("distinct_sources"),
            _sum("bytes_received").alias("total_bytes_sent_back"),
        )
    )
    w = Window.partitionBy("hour").orderBy(F.col("distinct_sources").desc(), F.col("dst_ip").asc())
    return (
        per_target.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("hour", "rank", "dst_ip", "distinct_sources", "total_bytes_sent_back")
    )


def duplicate_flow_report(flows: DataFrame) -> DataFrame:
    """Per protocol: rows, distinct row values, extra copies and the most copies of one row.

    Rows compare on all twelve columns with NULL equal to NULL, which is
    exactly Spark's grouping semantics.
    """
    copies = flows.groupBy(*FLOW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("protocol").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("extra_copies"),
        F.max("_copies").alias("max_copies"),
    )


def _domain_checks(parsed_time: Column) -> list[tuple[str, Column, Column]]:
    """(check name, violation test, violating value) for each declared domain."""
    ts_text = F.col("timestamp")
    return [
        ("timestamp_unparsed", ts_text.isNotNull() & parsed_time.isNull(), ts_text),
        ("src_port_range", ~F.col("src_port").between(0, 65535), F.col("src_port")),
        ("dst_port_range", ~F.col("dst_port").between(0, 65535), F.col("dst_port")),
        ("bytes_sent_negative", F.col("bytes_sent") < 0, F.col("bytes_sent")),
        ("bytes_received_negative", F.col("bytes_received") < 0, F.col("bytes_received")),
        ("packets_zero", F.col("packets") <= 0, F.col("packets")),
        ("protocol_domain", ~F.col("protocol").isin(*PROTOCOLS), F.col("protocol")),
        ("flag_domain", ~F.col("flag").isin(*TCP_FLAGS), F.col("flag")),
        ("label_domain", ~F.col("label").isin(*LABELS), F.col("label")),
    ]


def flow_domain_violations(raw_flows: DataFrame) -> DataFrame:
    """Per check: violating rows and the smallest violating value as text.

    ``raw_flows`` still carries the timestamp text.  One global aggregate
    computes every check in a single scan; NULL values never violate.
    """
    checks = _domain_checks(parse_flow_time(F.col("timestamp")))
    aggs = []
    for name, test, value in checks:
        hit = F.coalesce(test, F.lit(False))
        aggs.append(F.count_if(hit).alias(f"{name}__n"))
        aggs.append(F.min(F.when(hit, value.cast("string"))).alias(f"{name}__ex"))
    wide = raw_flows.agg(*aggs)
    rows = ", ".join(f"'{n}', `{n}__n`, `{n}__ex`" for n, _, _ in checks)
    return wide.selectExpr(f"stack({len(checks)}, {rows}) AS (check, violations, example)")


def preview_features(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The first k enriched rows in a fixed full-row order, showing the derived columns."""
    order = [F.col(c).asc_nulls_last() for c in FLOW_COLUMNS]
    return enriched.orderBy(*order).limit(k).select(
        "timestamp", "hour", "is_off_hours", "ratio_bytes", "bytes_per_packet",
        "is_internal_src", "port_category", "label",
    )
