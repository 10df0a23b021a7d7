"""Query entry points for parsing, enrichment and the three detectors.

Each function takes a session and the folder holding the flow tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results
in DuckDB SQL over views of the raw tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentinel.operators import detectors as det
from flowsentinel.operators.enrich import (
    add_network_features,
    add_port_features,
    add_time_features,
    filter_internal_off_hours,
    filter_off_hours,
)
from flowsentinel.plans.common import enriched_flow_log, parsed_flow_log
from flowsentinel.plans.sql_common import ENRICHED_FLOWS_CTE, PARSED_FLOWS_CTE, label_mode_cte
from flowsentinel.schema import FLOW_COLUMNS


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """flow_log with its timestamp text parsed; malformed times become NULL."""
    return parsed_flow_log(spark, folder)


def time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed flows plus hour, day_of_week and is_off_hours."""
    return add_time_features(parsed_flow_log(spark, folder))


def network_features(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed flows plus ratio_bytes, bytes_per_packet and is_internal_src."""
    return add_network_features(parsed_flow_log(spark, folder))


def port_features(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed flows plus port_category."""
    return add_port_features(parsed_flow_log(spark, folder))


def _with_feature(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return enriched_flow_log(spark, folder).select(*FLOW_COLUMNS, column)


def hour_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed flows plus hour of day (0-23, UTC)."""
    return _with_feature(spark, folder, "hour")


def day_of_week_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed flows plus day of week (1 = Sunday .. 7 = Saturday)."""
    return _with_feature(spark, folder, "day_of_week")


def off_hours_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed flows plus the off-hours flag (hours 0-6)."""
    return _with_feature(spark, folder, "is_off_hours")


def byte_ratio_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed flows plus the sent/received byte ratio (-1.0 without a positive reply)."""
    return _with_feature(spark, folder, "ratio_bytes")


def bytes_per_packet_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed flows plus bytes per packet (0.0 without packets)."""
    return _with_feature(spark, folder, "bytes_per_packet")


def internal_source_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed flows plus the internal-source flag (prefix rule)."""
    return _with_feature(spark, folder, "is_internal_src")


def port_category_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed flows plus the destination port category."""
    return _with_feature(spark, folder, "port_category")


def enriched_flows(spark: SparkSession, folder: str) -> DataFrame:
    """The 19-column enriched flow table."""
    return enriched_flow_log(spark, folder)


def off_hours_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched flows that started off-hours."""
    return filter_off_hours(enriched_flow_log(spark, folder))


def internal_off_hours_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched off-hours flows from internal sources."""
    return filter_internal_off_hours(enriched_flow_log(spark, folder))


def port_scan_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Port-scan alerts over flow_log at default thresholds."""
    return det.detect_port_scan(enriched_flow_log(spark, folder))


def ddos_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flood alerts over flow_log at default thresholds."""
    return det.detect_ddos(enriched_flow_log(spark, folder))


def exfiltration_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Exfiltration alerts over flow_log at default thresholds."""
    return det.detect_exfiltration(enriched_flow_log(spark, folder))


def all_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The three alert tables as one table tagged by detector."""
    return det.detect_all(enriched_flow_log(spark, folder))


def alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert groups per detector, zeros included."""
    return det.detection_summary(
        det.detect_each(enriched_flow_log(spark, folder), ordered=False, one_pass=True))


def strongest_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most severe alerts of each detector, ranked."""
    return det.top_alerts(det.detect_each(enriched_flow_log(spark, folder), ordered=False))


def calendar_hour_port_scan_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Port-scan alerts per calendar hour instead of hour of day."""
    return det.detect_port_scan(enriched_flow_log(spark, folder), time_key="window_start")


def calendar_hour_ddos_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flood alerts per calendar hour, so a reply on another day no longer hides a flood."""
    return det.detect_ddos(enriched_flow_log(spark, folder), time_key="window_start")


def nightly_exfiltration_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Exfiltration alerts per night instead of over all nights together."""
    return det.detect_exfiltration(enriched_flow_log(spark, folder), time_key="night")


PARSED_FLOWS_SQL = f"WITH {PARSED_FLOWS_CTE} SELECT * FROM parsed"

ENRICHED_FLOWS_SQL = f"WITH {ENRICHED_FLOWS_CTE} SELECT * FROM enriched"

TIME_FEATURES_SQL = f"""WITH {ENRICHED_FLOWS_CTE}
SELECT timestamp, src_ip, dst_ip, src_port, dst_port, protocol, bytes_sent, bytes_received,
       duration_ms, packets, flag, label, hour, day_of_week, is_off_hours FROM enriched"""

NETWORK_FEATURES_SQL = f"""WITH {ENRICHED_FLOWS_CTE}
SELECT timestamp, src_ip, dst_ip, src_port, dst_port, protocol, bytes_sent, bytes_received,
       duration_ms, packets, flag, label, ratio_bytes, bytes_per_packet, is_internal_src FROM enriched"""

PORT_FEATURES_SQL = f"""WITH {ENRICHED_FLOWS_CTE}
SELECT timestamp, src_ip, dst_ip, src_port, dst_port, protocol, bytes_sent, bytes_received,
       duration_ms, packets, flag, label, port_category FROM enriched"""

OFF_HOURS_FLOWS_SQL = f"WITH {ENRICHED_FLOWS_CTE} SELECT * FROM enriched WHERE is_off_hours = 1"

INTERNAL_OFF_HOURS_FLOWS_SQL = f"""WITH {ENRICHED_FLOWS_CTE}
SELECT * FROM enriched WHERE is_off_hours = 1 AND is_internal_src = 1"""


def _time_column(time_expr: str | None, time_name: str) -> str:
    return f", {time_expr} AS {time_name}" if time_expr else ""


def _port_scan_groups_sql(time_expr: str | None, time_name: str, where: str = "TRUE") -> str:
    return f"""WITH {ENRICHED_FLOWS_CTE},
rows_ AS (SELECT *{_time_column(time_expr, time_name)} FROM enriched WHERE {where}),
{label_mode_cte("labels_", "rows_", ["src_ip", time_name])},
groups_ AS (
  SELECT src_ip, {time_name}, count(DISTINCT dst_port) AS distinct_ports,
         count(*) AS total_connections, avg(bytes_sent) AS avg_bytes_sent
  FROM rows_ GROUP BY src_ip, {time_name}
)
SELECT g.src_ip, g.{time_name}, g.distinct_ports, g.total_connections, g.avg_bytes_sent, l.label
FROM groups_ g LEFT JOIN labels_ l
  ON g.src_ip IS NOT DISTINCT FROM l.src_ip AND g.{time_name} IS NOT DISTINCT FROM l.{time_name}
WHERE g.distinct_ports > 50"""


def _ddos_groups_sql(time_expr: str | None, time_name: str) -> str:
    return f"""WITH {ENRICHED_FLOWS_CTE},
rows_ AS (SELECT *{_time_column(time_expr, time_name)} FROM enriched WHERE is_off_hours = 1),
{label_mode_cte("labels_", "rows_", ["dst_ip", time_name])},
groups_ AS (
  SELECT dst_ip, {time_name}, count(DISTINCT src_ip) AS distinct_sources,
         CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_received,
         CAST(sum(bytes_received) AS BIGINT) AS total_bytes_sent_back,
         count(*) AS total_connections
  FROM rows_ GROUP BY dst_ip, {time_name}
)
SELECT g.*, l.label
FROM groups_ g LEFT JOIN labels_ l
  ON g.dst_ip IS NOT DISTINCT FROM l.dst_ip AND g.{time_name} IS NOT DISTINCT FROM l.{time_name}
WHERE g.distinct_sources > 400 AND g.total_bytes_received > 1000000 AND g.total_bytes_sent_back = 0"""


def _exfiltration_groups_sql(extra_key: str = "") -> str:
    keys = ["src_ip", "dst_ip"] + ([extra_key] if extra_key else [])
    k = ", ".join(keys)
    on = " AND ".join(f"g.{c} IS NOT DISTINCT FROM l.{c}" for c in keys)
    night = ", CAST(timestamp AS DATE) AS night" if extra_key else ""
    return f"""WITH {ENRICHED_FLOWS_CTE},
rows_ AS (SELECT *{night} FROM enriched WHERE is_off_hours = 1 AND is_internal_src = 1),
{label_mode_cte("labels_", "rows_", keys)},
groups_ AS (
  SELECT {k}, CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_sent,
         avg(ratio_bytes) AS avg_ratio_bytes, count(*) AS total_connections
  FROM rows_ GROUP BY {k}
)
SELECT g.*, l.label FROM groups_ g LEFT JOIN labels_ l ON {on}
WHERE g.total_bytes_sent > 100000000 AND g.avg_ratio_bytes > 100"""


PORT_SCAN_ALERTS_SQL = _port_scan_groups_sql(None, "hour")

CALENDAR_HOUR_PORT_SCAN_ALERTS_SQL = _port_scan_groups_sql(
    "date_trunc('hour', timestamp)", "window_start", "timestamp IS NOT NULL"
)

DDOS_ALERTS_SQL = _ddos_groups_sql(None, "hour")

CALENDAR_HOUR_DDOS_ALERTS_SQL = _ddos_groups_sql("date_trunc('hour', timestamp)", "window_start")

EXFILTRATION_ALERTS_SQL = _exfiltration_groups_sql()

NIGHTLY_EXFILTRATION_ALERTS_SQL = _exfiltration_groups_sql("night")

ALL_ALERTS_SQL = f"""
SELECT 'port_scan' AS detector, src_ip, CAST(NULL AS VARCHAR) AS dst_ip, hour, distinct_ports,
       CAST(NULL AS BIGINT) AS distinct_sources, CAST(NULL AS BIGINT) AS total_bytes_sent,
       CAST(NULL AS BIGINT) AS total_bytes_received, CAST(NULL AS BIGINT) AS total_bytes_sent_back,
       avg_bytes_sent, CAST(NULL AS DOUBLE) AS avg_ratio_bytes, total_connections, label
FROM ({PORT_SCAN_ALERTS_SQL})
UNION ALL
SELECT 'ddos', NULL, dst_ip, hour, NULL, distinct_sources, NULL, total_bytes_received,
       total_bytes_sent_back, NULL, NULL, total_connections, label
FROM ({DDOS_ALERTS_SQL})
UNION ALL
SELECT 'exfiltration', src_ip, dst_ip, NULL, NULL, NULL, total_bytes_sent, NULL, NULL, NULL,
       avg_ratio_bytes, total_connections, label
FROM ({EXFILTRATION_ALERTS_SQL})"""

ALERT_COUNTS_SQL = f"""
SELECT 'port_scan' AS anomaly_type, (SELECT count(*) FROM ({PORT_SCAN_ALERTS_SQL})) AS cases_detected
UNION ALL SELECT 'ddos', (SELECT count(*) FROM ({DDOS_ALERTS_SQL}))
UNION ALL SELECT 'exfiltration', (SELECT count(*) FROM ({EXFILTRATION_ALERTS_SQL}))"""

STRONGEST_ALERTS_SQL = f"""
SELECT detector, CAST(rank AS INTEGER) AS rank, src_ip, dst_ip, hour, distinct_ports,
       distinct_sources, total_bytes_sent, total_bytes_received, total_bytes_sent_back,
       avg_bytes_sent, avg_ratio_bytes, total_connections, label
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY detector
    ORDER BY coalesce(distinct_ports, distinct_sources, total_bytes_sent) DESC,
             src_ip ASC NULLS FIRST, dst_ip ASC NULLS FIRST, hour ASC NULLS FIRST) AS rank
  FROM ({ALL_ALERTS_SQL})
) WHERE rank <= 10"""


def _feature_sql(column: str) -> str:
    return f"""WITH {ENRICHED_FLOWS_CTE}
SELECT timestamp, src_ip, dst_ip, src_port, dst_port, protocol, bytes_sent, bytes_received,
       duration_ms, packets, flag, label, {column} FROM enriched"""


HOUR_FEATURE_SQL = _feature_sql("hour")
DAY_OF_WEEK_FEATURE_SQL = _feature_sql("day_of_week")
OFF_HOURS_FEATURE_SQL = _feature_sql("is_off_hours")
BYTE_RATIO_FEATURE_SQL = _feature_sql("ratio_bytes")
BYTES_PER_PACKET_FEATURE_SQL = _feature_sql("bytes_per_packet")
INTERNAL_SOURCE_FEATURE_SQL = _feature_sql("is_internal_src")
PORT_CATEGORY_FEATURE_SQL = _feature_sql("port_category")
