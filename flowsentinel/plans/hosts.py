"""Query entry points for what single hosts, host pairs and networks do over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentinel.operators import centrality, host_patterns, sessions, sweeps
from flowsentinel.plans.common import parsed_flow_log
from flowsentinel.plans.sql_common import PARSED_FLOWS_CTE
from flowsentinel.session import scratch_path, use_utc
from flowsentinel.sources.tables import load_flow_log
from flowsentinel.streaming.sessions import run_pair_sessions
from flowsentinel.streaming.sources import stream_table


def open_connections(spark: SparkSession, folder: str) -> DataFrame:
    """How many connections each host has open at once, and when most."""
    return sweeps.concurrent_connections(parsed_flow_log(spark, folder))


def port_scans_within_a_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sources that touch many ports within any 24 hours."""
    return sweeps.slow_port_scans(parsed_flow_log(spark, folder))


def host_pair_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of continuous traffic from one host to another."""
    return sessions.pair_sessions(parsed_flow_log(spark, folder))


def streamed_pair_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The same sessions from the flow log read as a stream."""
    use_utc(spark)
    base = scratch_path(spark, "stream-sessions")
    return run_pair_sessions(stream_table(spark, folder, "flow_log"), f"{base}/table", f"{base}/checkpoint")


def heavy_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Networks and hosts that send the most flows, each without what already stands out in it."""
    return host_patterns.heavy_address_prefixes(load_flow_log(spark, folder))


def shifted_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sources whose daily number of flows shifted for good."""
    return host_patterns.changed_hosts(parsed_flow_log(spark, folder))


def common_port_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Ports that hosts use together within an hour."""
    return host_patterns.ports_used_together(parsed_flow_log(spark, folder))


def host_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """How central each host is in the graph of who contacts whom."""
    return centrality.central_hosts(load_flow_log(spark, folder))


# Counts the connections around each start directly; covered time adds up what each one adds to those before it.
OPEN_CONNECTIONS_SQL = f"""WITH {PARSED_FLOWS_CTE},
connections AS (SELECT DISTINCT * FROM parsed WHERE timestamp IS NOT NULL AND duration_ms >= 0),
spans AS (
  SELECT src_ip AS host, epoch_ms(timestamp) AS s, epoch_ms(timestamp) + duration_ms AS e FROM connections WHERE src_ip IS NOT NULL
  UNION ALL
  SELECT dst_ip, epoch_ms(timestamp), epoch_ms(timestamp) + duration_ms FROM connections
  WHERE dst_ip IS NOT NULL AND dst_ip IS DISTINCT FROM src_ip),
loads AS (SELECT t.host, t.s, count(*) AS n FROM (SELECT DISTINCT host, s FROM spans) t
          JOIN spans o ON o.host = t.host AND o.s <= t.s AND o.e >= t.s GROUP BY ALL),
peaks AS (SELECT host, n, s FROM loads QUALIFY row_number() OVER (PARTITION BY host ORDER BY n DESC, s) = 1),
covered AS (SELECT host, greatest(e - greatest(s, coalesce(max(e) OVER (
              PARTITION BY host ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s)), 0) AS ms FROM spans)
SELECT host, count(*), any_value(n), make_timestamp(any_value(peaks.s) * 1000), sum(ms)::BIGINT
FROM covered JOIN peaks USING (host) GROUP BY host"""

PORT_SCANS_WITHIN_A_DAY_SQL = f"""WITH {PARSED_FLOWS_CTE},
used AS (SELECT src_ip, timestamp AS t, dst_port FROM parsed
         WHERE timestamp IS NOT NULL AND src_ip IS NOT NULL AND dst_port IS NOT NULL),
windows AS (SELECT w.src_ip, w.t, count(DISTINCT r.dst_port) AS ports, count(*) AS n
            FROM (SELECT DISTINCT src_ip, t FROM used) w
            JOIN used r ON r.src_ip = w.src_ip AND r.t <= w.t AND r.t > w.t - INTERVAL 24 HOUR GROUP BY ALL),
hourly AS (SELECT src_ip, max(ports) AS ports FROM (
             SELECT src_ip, count(DISTINCT dst_port) AS ports FROM used GROUP BY src_ip, date_trunc('hour', t)) GROUP BY ALL)
SELECT src_ip, w.ports, w.t, w.n, h.ports, h.ports <= 50 FROM windows w JOIN hourly h USING (src_ip)
WHERE w.ports > 50 QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY w.ports DESC, w.t) = 1"""

HOST_PAIR_SESSIONS_SQL = f"""WITH {PARSED_FLOWS_CTE},
marked AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER pair > INTERVAL 30 MINUTE, false)::INTEGER AS starts
           FROM parsed WHERE timestamp IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
           WINDOW pair AS (PARTITION BY src_ip, dst_ip ORDER BY timestamp)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY src_ip, dst_ip ORDER BY timestamp) AS number FROM marked)
SELECT src_ip, dst_ip, min(timestamp), max(timestamp), count(*), coalesce(sum(bytes_sent), 0)::BIGINT,
       coalesce(sum(bytes_received), 0)::BIGINT
FROM numbered GROUP BY src_ip, dst_ip, number"""

_BLOCK_SQL = "((address // {size}) * {size})"
HEAVY_PREFIXES_SQL = """WITH split AS (
  SELECT string_split(src_ip, '.')::BIGINT[] AS p FROM (SELECT src_ip FROM flow_log WHERE regexp_full_match(
    src_ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])[.]){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])'))),
a32 AS (SELECT p[1] * 16777216 + p[2] * 65536 + p[3] * 256 + p[4] AS address FROM split),
bound AS (SELECT count(*) AS n FROM a32)""" + "".join(f""",
h{bits} AS (SELECT {_BLOCK_SQL.format(size=1 << (32 - bits))} AS low, count(*) AS own FROM a{bits} GROUP BY 1
            HAVING own * 100 >= (SELECT n FROM bound)),
a{bits - 8} AS (SELECT address FROM a{bits} WHERE {_BLOCK_SQL.format(size=1 << (32 - bits))} NOT IN (SELECT low FROM h{bits}))"""
    for bits in (32, 24, 16, 8)) + """,
heavy AS (SELECT 32 AS bits, 1 AS size, * FROM h32 UNION ALL SELECT 24, 256, * FROM h24
          UNION ALL SELECT 16, 65536, * FROM h16 UNION ALL SELECT 8, 16777216, * FROM h8)
SELECT concat_ws('.', low // 16777216, low // 65536 % 256, low // 256 % 256, low % 256) || '/' || bits, own,
       (SELECT count(*) FROM a32 WHERE address BETWEEN low AND low + size - 1), own / (SELECT n FROM bound)
FROM heavy"""

SHIFTED_SOURCES_SQL = f"""WITH {PARSED_FLOWS_CTE},
rows_ AS (SELECT src_ip, timestamp::DATE AS day FROM parsed WHERE timestamp IS NOT NULL AND src_ip IS NOT NULL),
days AS (SELECT unnest(generate_series((SELECT min(day) FROM rows_), (SELECT max(day) FROM rows_), INTERVAL 1 DAY))::DATE AS day),
series AS (SELECT s.src_ip, d.day, count(r.day) AS x FROM (SELECT DISTINCT src_ip FROM rows_) s CROSS JOIN days d
           LEFT JOIN rows_ r ON r.src_ip = s.src_ip AND r.day = d.day GROUP BY ALL),
sums AS (SELECT *, row_number() OVER w AS k, sum(x) OVER w AS sent, sum(x) OVER p AS total, count(*) OVER p AS n,
                stddev_pop(x) OVER p AS spread
         FROM series WINDOW w AS (PARTITION BY src_ip ORDER BY day), p AS (PARTITION BY src_ip)),
best AS (SELECT *, abs(n * sent - k * total) AS excess FROM sums WHERE spread > 0
         QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY excess DESC, k) = 1)
SELECT src_ip, (day + INTERVAL 1 DAY)::DATE, sent / k, (total - sent) / (n - k), excess / n / (spread * sqrt(n)) AS score
FROM best WHERE score > 1.36"""
