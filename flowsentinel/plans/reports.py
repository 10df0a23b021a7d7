"""Query entry points for ingest profiling and traffic reports over flow_log.

Each function takes a session and the folder holding the flow tables.
The ``*_SQL`` constants state the same results in DuckDB SQL over views
of the raw tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentinel.operators import profiling, traffic
from flowsentinel.plans.common import enriched_flow_log, parsed_flow_log
from flowsentinel.plans.sql_common import ENRICHED_FLOWS_CTE, PARSE_TIME_SQL, PARSED_FLOWS_CTE
from flowsentinel.schema import FLOW_COLUMNS, VOLUME_COLUMNS
from flowsentinel.session import use_utc
from flowsentinel.sources.tables import load_flow_log


def label_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percent of each label text in flow_log."""
    return profiling.profile_labels(load_flow_log(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every parsed column, one row."""
    return profiling.profile_nulls(parsed_flow_log(spark, folder))


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, min and max of the four volume columns."""
    return profiling.profile_numeric(load_flow_log(spark, folder))


def overview_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column layout of the parsed table with its row count."""
    return profiling.profile_overview(parsed_flow_log(spark, folder))


def anomaly_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Table size, per-label counts and the percent of flows not labeled normal."""
    return profiling.profile_anomaly_mix(load_flow_log(spark, folder))


def flow_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest quality report of flow_log as one long table."""
    return profiling.quality_report(parsed_flow_log(spark, folder))


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per hour of day, pooled over all days."""
    return traffic.hourly_traffic_profile(enriched_flow_log(spark, folder))


def weekday_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per day of week."""
    return traffic.day_of_week_traffic(enriched_flow_log(spark, folder))


def port_category_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per destination port category and protocol."""
    return traffic.port_category_traffic(enriched_flow_log(spark, folder))


def labels_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Ground-truth label counts and shares per hour of day."""
    return traffic.label_by_hour(enriched_flow_log(spark, folder))


def side_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Flows and bytes between internal and external sides."""
    return traffic.internal_external_matrix(parsed_flow_log(spark, folder))


def pair_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic totals per source and destination pair."""
    return traffic.host_pair_volume(enriched_flow_log(spark, folder))


def heaviest_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty sources that sent the most bytes."""
    use_utc(spark)
    return traffic.top_talkers(load_flow_log(spark, folder))


def busiest_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day, the five destinations reached by the most sources."""
    return traffic.top_flood_targets(enriched_flow_log(spark, folder))


def repeated_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeat rows of flow_log per protocol."""
    return traffic.duplicate_flow_report(load_flow_log(spark, folder))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside each column's declared domain."""
    use_utc(spark)
    return traffic.flow_domain_violations(load_flow_log(spark, folder))


def feature_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten enriched rows in a fixed order, derived columns beside time and label."""
    return traffic.preview_features(enriched_flow_log(spark, folder))


LABEL_PROFILE_SQL = """
SELECT label, count(*) AS count,
       round(count(*) * 100.0 / (SELECT count(*) FROM flow_log), 2) AS pct
FROM flow_log GROUP BY label"""

NULL_PROFILE_SQL = f"WITH {PARSED_FLOWS_CTE} SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in FLOW_COLUMNS
) + " FROM parsed"

NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max
FROM flow_log"""
    for c in VOLUME_COLUMNS
)

_LAYOUT = [
    ("timestamp", "timestamp"), ("src_ip", "string"), ("dst_ip", "string"), ("src_port", "int"),
    ("dst_port", "int"), ("protocol", "string"), ("bytes_sent", "bigint"),
    ("bytes_received", "bigint"), ("duration_ms", "int"), ("packets", "int"),
    ("flag", "string"), ("label", "string"),
]

OVERVIEW_PROFILE_SQL = "SELECT position::INTEGER AS position, \"column\", type, TRUE AS nullable, " \
    "(SELECT count(*) FROM flow_log) AS rows FROM (VALUES " + ", ".join(
        f"({i + 1}, '{n}', '{t}')" for i, (n, t) in enumerate(_LAYOUT)
    ) + ") AS t(position, \"column\", type)"

ANOMALY_MIX_SQL = """
SELECT count(*) AS total,
  count(*) FILTER (WHERE label = 'normal') AS normal,
  count(*) FILTER (WHERE label = 'port_scan') AS port_scan,
  count(*) FILTER (WHERE label = 'ddos') AS ddos,
  count(*) FILTER (WHERE label = 'exfiltration') AS exfiltration,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE round(
    count(*) FILTER (WHERE label IS NULL OR label <> 'normal') * 100.0 / count(*), 2) END
    AS pct_anomalous
FROM flow_log"""

FLOW_QUALITY_REPORT_SQL = f"""WITH {PARSED_FLOWS_CTE}
SELECT 'overview' AS section, 'rows' AS name, 'count' AS metric, count(*)::DOUBLE AS value FROM parsed
UNION ALL SELECT 'label', label, 'count', count::DOUBLE FROM ({LABEL_PROFILE_SQL})
UNION ALL SELECT 'label', label, 'pct', pct::DOUBLE FROM ({LABEL_PROFILE_SQL})
""" + "".join(
    f"UNION ALL SELECT 'nulls', '{c}', 'count', (count(*) FILTER (WHERE {c} IS NULL))::DOUBLE FROM parsed\n"
    for c in FLOW_COLUMNS
) + "".join(
    f"UNION ALL SELECT 'numeric', '{c}', '{m}', {e}::DOUBLE FROM parsed\n"
    for c in VOLUME_COLUMNS
    for m, e in [("count", f"count({c})"), ("mean", f"avg({c}::DOUBLE)"),
                 ("stddev", f"stddev_samp({c}::DOUBLE)"), ("min", f"min({c})"), ("max", f"max({c})")]
)

HOURLY_TRAFFIC_SQL = f"""WITH {ENRICHED_FLOWS_CTE}
SELECT hour, count(*) AS flows, sum(bytes_sent)::BIGINT AS total_bytes_sent,
       count(DISTINCT src_ip) AS distinct_sources,
       CAST(hour BETWEEN 0 AND 6 AS INTEGER) AS off_hours
FROM enriched GROUP BY hour"""

WEEKDAY_TRAFFIC_SQL = f"""WITH {ENRICHED_FLOWS_CTE}
SELECT day_of_week, count(*) AS flows, count(*) FILTER (WHERE is_off_hours = 1) AS off_hours_flows,
       sum(bytes_sent)::BIGINT AS total_bytes_sent,
       count(DISTINCT (src_ip, dst_ip)) FILTER (WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL)
         AS distinct_pairs
FROM enriched GROUP BY day_of_week"""

PORT_CATEGORY_VOLUME_SQL = f"""WITH {ENRICHED_FLOWS_CTE}
SELECT port_category, protocol, count(*) AS flows, sum(bytes_sent)::BIGINT AS total_bytes_sent,
       sum(bytes_received)::BIGINT AS total_bytes_received,
       count(DISTINCT dst_ip) AS distinct_destinations
FROM enriched GROUP BY port_category, protocol"""

LABELS_PER_HOUR_SQL = f"""WITH {ENRICHED_FLOWS_CTE},
c AS (SELECT hour, label, count(*) AS flows FROM enriched GROUP BY hour, label)
SELECT hour, label, flows,
       round(flows::DOUBLE / sum(flows) OVER (PARTITION BY hour), 4) AS share
FROM c"""

SIDE_MATRIX_SQL = f"""WITH {PARSED_FLOWS_CTE},
s AS (
  SELECT *,
    CASE WHEN src_ip IS NULL THEN 'unknown'
         WHEN starts_with(src_ip, '192.168.') OR starts_with(src_ip, '10.0.') THEN 'internal'
         ELSE 'external' END AS src_side,
    CASE WHEN dst_ip IS NULL THEN 'unknown'
         WHEN starts_with(dst_ip, '192.168.') OR starts_with(dst_ip, '10.0.') THEN 'internal'
         ELSE 'external' END AS dst_side
  FROM parsed)
SELECT src_side, dst_side, count(*) AS flows, sum(bytes_sent)::BIGINT AS total_bytes_sent,
       sum(bytes_received)::BIGINT AS total_bytes_received,
       count(*) FILTER (WHERE hour(timestamp) BETWEEN 0 AND 6) AS off_hours_flows
FROM s GROUP BY src_side, dst_side"""

PAIR_VOLUME_SQL = f"""WITH {ENRICHED_FLOWS_CTE}
SELECT src_ip, dst_ip, count(*) AS flows, sum(bytes_sent)::BIGINT AS total_bytes_sent,
       sum(bytes_received)::BIGINT AS total_bytes_received,
       coalesce(sum(bytes_sent) FILTER (WHERE is_off_hours = 1), 0)::BIGINT AS off_hours_bytes_sent,
       avg(ratio_bytes) AS avg_ratio_bytes, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM enriched GROUP BY src_ip, dst_ip"""

HEAVIEST_SOURCES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_bytes_sent DESC NULLS LAST, src_ip) AS INTEGER) AS rank,
       src_ip, total_bytes_sent, flows, distinct_destinations
FROM (SELECT src_ip, sum(bytes_sent)::BIGINT AS total_bytes_sent, count(*) AS flows,
             count(DISTINCT dst_ip) AS distinct_destinations
      FROM flow_log WHERE src_ip IS NOT NULL GROUP BY src_ip)
ORDER BY rank LIMIT 20"""

BUSIEST_TARGETS_SQL = f"""WITH {ENRICHED_FLOWS_CTE}
SELECT hour, rank, dst_ip, distinct_sources, total_bytes_sent_back FROM (
  SELECT hour, dst_ip, distinct_sources, total_bytes_sent_back,
    CAST(row_number() OVER (PARTITION BY hour ORDER BY distinct_sources DESC, dst_ip) AS INTEGER) AS rank
  FROM (SELECT hour, dst_ip, count(DISTINCT src_ip) AS distinct_sources,
               sum(bytes_received)::BIGINT AS total_bytes_sent_back
        FROM enriched WHERE hour IS NOT NULL AND dst_ip IS NOT NULL GROUP BY hour, dst_ip))
WHERE rank <= 5"""

REPEATED_FLOWS_SQL = f"""
SELECT protocol, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS extra_copies, max(n) AS max_copies
FROM (SELECT {", ".join(FLOW_COLUMNS)}, count(*) AS n FROM flow_log GROUP BY ALL)
GROUP BY protocol"""

_CHECKS_SQL = [
    ("timestamp_unparsed", "timestamp IS NOT NULL AND ts IS NULL", "timestamp"),
    ("src_port_range", "src_port NOT BETWEEN 0 AND 65535", "src_port"),
    ("dst_port_range", "dst_port NOT BETWEEN 0 AND 65535", "dst_port"),
    ("bytes_sent_negative", "bytes_sent < 0", "bytes_sent"),
    ("bytes_received_negative", "bytes_received < 0", "bytes_received"),
    ("packets_zero", "packets <= 0", "packets"),
    ("protocol_domain", "protocol NOT IN ('TCP', 'UDP', 'ICMP')", "protocol"),
    ("flag_domain", "flag NOT IN ('ACK', 'PSH-ACK', 'SYN', 'SYN-ACK', 'FIN', 'RST', 'N/A')", "flag"),
    ("label_domain", "label NOT IN ('normal', 'port_scan', 'ddos', 'exfiltration')", "label"),
]

DOMAIN_VIOLATIONS_SQL = f"""WITH r AS (SELECT *, {PARSE_TIME_SQL} AS ts FROM flow_log)
""" + " UNION ALL ".join(
    f"SELECT '{n}' AS check, count(*) FILTER (WHERE coalesce({t}, FALSE)) AS violations, "
    f"min(CAST({v} AS VARCHAR)) FILTER (WHERE coalesce({t}, FALSE)) AS example FROM r"
    for n, t, v in _CHECKS_SQL
)

FEATURE_PREVIEW_SQL = f"""WITH {ENRICHED_FLOWS_CTE}
SELECT timestamp, hour, is_off_hours, ratio_bytes, bytes_per_packet, is_internal_src,
       port_category, label
FROM enriched
ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in FLOW_COLUMNS)}
LIMIT 10"""
