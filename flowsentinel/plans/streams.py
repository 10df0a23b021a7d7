"""Query entry points that run the streaming jobs over the tables as streams.

Each function reads its tables as a stream, runs the query until every
available input is consumed (``availableNow``), and returns what the
sink holds.  Checkpoints and sinks live in fresh folders under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowsentinel.plans.detection import (
    CALENDAR_HOUR_DDOS_ALERTS_SQL,
    CALENDAR_HOUR_PORT_SCAN_ALERTS_SQL,
    NIGHTLY_EXFILTRATION_ALERTS_SQL,
)
from flowsentinel.session import scratch_path, use_utc
from flowsentinel.sources.tables import load_flow_lines
from flowsentinel.streaming import detectors as sdet
from flowsentinel.streaming.ingest import run_enriched_flow_sink, run_landed_file_ingest
from flowsentinel.streaming.sources import run_to_end, stream_table
from flowsentinel.streaming.traffic import run_sensor_hourly_volume, run_watermarked_traffic


def _flows(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, folder, "flow_log")


def enriched_flow_stream(spark: SparkSession, folder: str) -> DataFrame:
    """flow_log as a stream, enriched and appended to a protocol-partitioned table."""
    base = scratch_path(spark, "stream-enrich")
    return run_enriched_flow_sink(_flows(spark, folder), f"{base}/table", f"{base}/checkpoint")


def hourly_scan_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Port-scan alerts over hourly event-time windows of the flow stream."""
    return sdet.run_stream_detector(_flows(spark, folder), "port_scan",
                                    scratch_path(spark, "stream-port-scan"))


def hourly_flood_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Flood alerts over hourly event-time windows of the flow stream."""
    return sdet.run_stream_detector(_flows(spark, folder), "ddos",
                                    scratch_path(spark, "stream-ddos"))


def nightly_exfiltration_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Exfiltration alerts per night of the flow stream."""
    return sdet.run_stream_detector(_flows(spark, folder), "exfiltration",
                                    scratch_path(spark, "stream-exfiltration"))


def stream_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Alert counts of the three streaming detectors, kept current per batch."""
    base = scratch_path(spark, "stream-summary")
    for name in ("port_scan", "ddos", "exfiltration"):
        sdet.run_stream_detector(_flows(spark, folder), name, f"{base}/{name}", f"{base}/summary")
    return sdet.detection_summary(spark, f"{base}/summary")


def strongest_stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten strongest alerts of each streaming detector, kept current per batch."""
    base = scratch_path(spark, "stream-ranking")
    for name, detector in sdet.STREAM_DETECTORS.items():
        run_to_end(sdet.start_stream_detector(_flows(spark, folder), detector, f"{base}/{name}",
                                              ranking_dir=f"{base}/ranking"))
    return sdet.top_stream_alerts(spark, f"{base}/ranking")


def _landings(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, folder, "flow_files")


def landed_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files ingested as they land, once per file name, enriched."""
    base = scratch_path(spark, "ingest")
    return run_landed_file_ingest(_landings(spark, folder), partial(load_flow_lines, folder=folder),
                                  f"{base}/table", f"{base}/checkpoint")


def sensor_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Flows and bytes per sensor and traffic hour, maintained as files land."""
    base = scratch_path(spark, "sensor-hourly")
    return run_sensor_hourly_volume(_landings(spark, folder), partial(load_flow_lines, folder=folder),
                                    f"{base}/table", f"{base}/checkpoint")


def watermarked_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly traffic windows emitted once the two-hour lateness bound has passed."""
    base = scratch_path(spark, "watermarked")
    return run_watermarked_traffic(_flows(spark, folder), f"{base}/table", f"{base}/checkpoint")


# Once the whole stream is consumed, the streaming detectors equal the
# calendar-time batch detectors.
STREAM_SUMMARY_SQL = f"""
SELECT 'port_scan' AS anomaly_type,
       (SELECT count(*) FROM ({CALENDAR_HOUR_PORT_SCAN_ALERTS_SQL})) AS cases_detected
UNION ALL SELECT 'ddos', (SELECT count(*) FROM ({CALENDAR_HOUR_DDOS_ALERTS_SQL}))
UNION ALL SELECT 'exfiltration', (SELECT count(*) FROM ({NIGHTLY_EXFILTRATION_ALERTS_SQL}))"""

# The ranking of the same calendar-time alerts.
STRONGEST_STREAM_ALERTS_SQL = f"""
WITH alerts AS (
  SELECT 'port_scan' AS detector, src_ip, NULL AS dst_ip, window_start::TIMESTAMP AS alert_start,
         distinct_ports::BIGINT AS measure, total_connections, label
  FROM ({CALENDAR_HOUR_PORT_SCAN_ALERTS_SQL})
  UNION ALL
  SELECT 'ddos', NULL, dst_ip, window_start::TIMESTAMP, distinct_sources, total_connections, label
  FROM ({CALENDAR_HOUR_DDOS_ALERTS_SQL})
  UNION ALL
  SELECT 'exfiltration', src_ip, dst_ip, night::TIMESTAMP, total_bytes_sent, total_connections, label
  FROM ({NIGHTLY_EXFILTRATION_ALERTS_SQL}))
SELECT detector, (row_number() OVER strongest)::INTEGER AS rank, src_ip, dst_ip, alert_start, measure,
       total_connections, label
FROM alerts
WINDOW strongest AS (PARTITION BY detector ORDER BY measure DESC, src_ip NULLS FIRST,
                     dst_ip NULLS FIRST, alert_start NULLS FIRST)
QUALIFY row_number() OVER strongest <= 10"""
