"""Sessions of continuous traffic from one host to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["src_ip", "dst_ip"]
MAX_GAP = "30 minutes"
# Flow times are whole seconds, so half a second more lets a gap of exactly 30 minutes continue a session.
WINDOW_GAP = "30 minutes 500 milliseconds"


def pair_sessions(parsed: DataFrame) -> DataFrame:
    """One row per session: a host pair's flows without a gap of more than 30 minutes between them."""
    rows = parsed.dropna(subset=["timestamp", *PAIR])
    return rows.groupBy(*PAIR, F.session_window("timestamp", WINDOW_GAP)).agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("flows"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bytes_sent", "bytes_received")],
    ).drop("session_window")


def join_sessions(parts: DataFrame) -> DataFrame:
    """Whole sessions from those of separate batches, whatever their order: a late flow may close a gap."""
    in_order = Window.partitionBy(*PAIR).orderBy("session_start", "session_end")
    latest = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("session_start") > latest + F.expr(f"INTERVAL {MAX_GAP}"), F.lit(False))
    numbered = parts.withColumn("_starts", starts.cast("int")).withColumn(
        "_session", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PAIR, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("flows", "bytes_sent", "bytes_received")]).drop("_session")
