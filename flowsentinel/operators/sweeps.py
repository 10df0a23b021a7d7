"""Sweeps over time: what is open or in use at any instant, per host.

A sweep turns intervals into changes at instants and adds these up in time
order.  A busy host may hold a large share of all rows, so the running sums are
taken in two steps: within slices of time, which are spread over tasks, and over
the few totals of a host's slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentinel.operators.detectors import PORT_SCAN_MIN_PORTS
from flowsentinel.schema import FLOW_COLUMNS
from flowsentinel.session import materialize

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def running_totals(changes: DataFrame, key: str, values: list[str], slice_width: int) -> DataFrame:
    """``changes`` plus ``next_at`` and, for each of ``values``, its ``_total`` up to and including the row.

    ``changes`` is a stored table with one row per ``key`` and whole number
    ``at``; ``next_at`` is the key's next one, null for the last.
    """
    sliced = changes.withColumn("_slice", F.floor(F.col("at") / slice_width))
    earlier = Window.partitionBy(key).orderBy("_slice")
    slices = sliced.groupBy(key, "_slice").agg(
        F.min("at").alias("_first"), *[F.sum(v).alias(v) for v in values]
    ).select(key, "_slice", F.lead("_first").over(earlier).alias("_next_first"), *[
        F.coalesce(F.sum(v).over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_{v}_before")
        for v in values])
    within = Window.partitionBy(key, "_slice").orderBy("at")
    return sliced.join(slices, [key, "_slice"]).select(
        *changes.columns, F.coalesce(F.lead("at").over(within), "_next_first").alias("next_at"),
        *[(F.col(f"_{v}_before") + F.sum(v).over(within)).alias(f"{v}_total") for v in values])


def concurrent_connections(parsed: DataFrame) -> DataFrame:
    """Per host: its connections, the most open at one instant and when, and how long any was open.

    A connection is open from its timestamp for ``duration_ms``, both ends
    included, at its source and its destination.  Rows equal in every column are
    one connection delivered twice.
    """
    connections = parsed.select(*FLOW_COLUMNS).where(
        F.col("timestamp").isNotNull() & (F.col("duration_ms") >= 0)).distinct()
    start = F.unix_millis("timestamp")
    spans = connections.select(F.explode(F.array_distinct(F.array("src_ip", "dst_ip"))).alias("host"), start.alias("start"),
                               (start + F.col("duration_ms")).alias("end")).where(F.col("host").isNotNull())
    ends = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                   F.struct(F.col("end").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    changes = spans.select("host", F.inline(ends)).groupBy("host", "at").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    swept = running_totals(materialize(changes, "connection-ends"), "host", ["opened", "closed"], HOUR_SECONDS * 1000)
    left_open = F.col("opened_total") - F.col("closed_total")
    return swept.groupBy("host").agg(
        F.sum("opened").alias("connections"),
        F.max(F.struct((left_open + F.col("closed")).alias("open"), (-F.col("at")).alias("before"))).alias("peak"),
        F.coalesce(F.sum(F.when(left_open > 0, F.col("next_at") - F.col("at"))), F.lit(0)).alias("busy_ms"),
    ).select("host", "connections", F.col("peak.open").alias("peak_connections"),
             F.timestamp_millis(-F.col("peak.before")).alias("peak_at"), "busy_ms")


def slow_port_scans(parsed: DataFrame, min_ports: int = PORT_SCAN_MIN_PORTS) -> DataFrame:
    """Sources that touch more than ``min_ports`` distinct ports within any 24 hours.

    A port is in use from each row that touches it until the source touches it
    again or 24 hours have passed, so it counts once at any instant.  ``slow``
    marks sources that no calendar hour would give away.
    """
    uses = materialize(
        parsed.dropna(subset=["timestamp", "src_ip", "dst_port"])
        .groupBy("src_ip", F.unix_seconds("timestamp").alias("at"), "dst_port").agg(F.count(F.lit(1)).alias("rows")),
        "port-uses")
    wide = uses.select("src_ip", "dst_port").distinct().groupBy("src_ip").count().where(F.col("count") > min_ports)
    uses = uses.join(wide.select("src_ip"), "src_ip", "left_semi")
    again = F.lead("at").over(Window.partitionBy("src_ip", "dst_port").orderBy("at"))
    expires = F.col("at") + DAY_SECONDS

    def change(at, ports, rows, ends_window):
        return F.struct(at.alias("at"), F.lit(ports).alias("ports"), rows.alias("rows"), F.lit(ends_window).alias("ends_window"))

    none = F.lit(0).cast("bigint")
    changes = uses.withColumn("until", F.least(again, expires)).select("src_ip", F.inline(F.array(
        change(F.col("at"), 1, F.col("rows"), True), change(F.col("until"), -1, none, False),
        change(expires, 0, -F.col("rows"), False),
    ))).groupBy("src_ip", "at").agg(
        F.sum("ports").alias("ports"), F.sum("rows").alias("rows"), F.max("ends_window").alias("ends_window"))
    swept = running_totals(materialize(changes, "port-changes"), "src_ip", ["ports", "rows"], HOUR_SECONDS)
    widest = swept.where(F.col("ends_window") & (F.col("ports_total") > min_ports)).groupBy("src_ip").agg(
        F.max(F.struct("ports_total", (-F.col("at")).alias("before"), "rows_total")).alias("window"))
    hour = F.floor(F.col("at") / HOUR_SECONDS).alias("hour")
    hourly = uses.select("src_ip", hour, "dst_port").distinct().groupBy("src_ip", "hour").count().groupBy(
        "src_ip").agg(F.max("count").alias("hourly_ports"))
    return widest.join(hourly, "src_ip").select(
        "src_ip", F.col("window.ports_total").alias("distinct_ports"),
        F.timestamp_seconds(-F.col("window.before")).alias("window_end"),
        F.col("window.rows_total").alias("total_connections"), "hourly_ports",
        (F.col("hourly_ports") <= min_ports).alias("slow"))
