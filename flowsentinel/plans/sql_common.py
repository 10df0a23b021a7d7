"""Reference SQL fragments (DuckDB dialect) shared by the query checks.

Each check reads the tables as views named ``flow_log``, ``flow_files``
and ``flow_csv_lines``.  DuckDB differs from Spark in a few places the
fragments absorb: ``dayofweek`` counts Sunday as 0, ``hour`` is BIGINT,
sums of BIGINT are HUGEINT and ``-1.0`` is DECIMAL.
"""

# The timestamp text parsed strictly as yyyy-MM-dd HH:mm:ss (NULL otherwise).
PARSE_TIME_SQL = """CASE WHEN regexp_full_match(timestamp,
    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END"""

# flow_log with the timestamp text parsed.
PARSED_FLOWS_CTE = f"""
parsed AS (
  SELECT
    {PARSE_TIME_SQL} AS timestamp,
    src_ip, dst_ip, src_port, dst_port, protocol, bytes_sent, bytes_received,
    duration_ms, packets, flag, label
  FROM flow_log
)"""

# The 19-column enriched flow table.
ENRICHED_FLOWS_CTE = PARSED_FLOWS_CTE + """,
enriched AS (
  SELECT *,
    CAST(hour(timestamp) AS INTEGER) AS hour,
    CAST(dayofweek(timestamp) + 1 AS INTEGER) AS day_of_week,
    CAST(hour(timestamp) BETWEEN 0 AND 6 AS INTEGER) AS is_off_hours,
    CASE WHEN bytes_received > 0 THEN CAST(bytes_sent AS DOUBLE) / CAST(bytes_received AS DOUBLE)
         ELSE CAST(-1.0 AS DOUBLE) END AS ratio_bytes,
    CASE WHEN packets > 0 THEN CAST(bytes_sent AS DOUBLE) / CAST(packets AS DOUBLE)
         ELSE CAST(0.0 AS DOUBLE) END AS bytes_per_packet,
    CAST(starts_with(src_ip, '192.168.') OR starts_with(src_ip, '10.0.') AS INTEGER) AS is_internal_src,
    CASE WHEN dst_port < 1024 THEN 'well_known' WHEN dst_port < 49152 THEN 'registered'
         ELSE 'ephemeral' END AS port_category
  FROM parsed
)"""


def label_mode_cte(name: str, source: str, keys: list[str]) -> str:
    """CTE ``name`` with one row per group: its most frequent non-NULL label, ties to the smallest."""
    k = ", ".join(keys)
    return f"""
{name} AS (
  SELECT {k}, label FROM (
    SELECT {k}, label,
      row_number() OVER (PARTITION BY {k} ORDER BY n DESC, label) AS rn
    FROM (SELECT {k}, label, count(*) AS n FROM {source} WHERE label IS NOT NULL GROUP BY ALL)
  ) WHERE rn = 1
)"""
