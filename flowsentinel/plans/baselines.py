"""Query entry points for how hosts usually behave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentinel.operators import baselines
from flowsentinel.plans.common import parsed_flow_log
from flowsentinel.plans.sql_common import PARSED_FLOWS_CTE


def daily_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's daily traffic beside its own preceding week."""
    return baselines.host_daily_baseline(parsed_flow_log(spark, folder))


def contact_rhythms(spark: SparkSession, folder: str) -> DataFrame:
    """How regularly each source contacts each destination."""
    return baselines.periodic_contacts(parsed_flow_log(spark, folder))


DAILY_BASELINES_SQL = f"""WITH {PARSED_FLOWS_CTE},
flows AS (SELECT *, timestamp::DATE AS day FROM parsed WHERE timestamp IS NOT NULL AND src_ip IS NOT NULL),
known AS (SELECT src_ip, dst_ip, min(day) AS first_day FROM flows WHERE dst_ip IS NOT NULL GROUP BY ALL),
fresh AS (SELECT src_ip, first_day AS day, count(*) AS new_peers FROM known GROUP BY ALL),
daily AS (SELECT src_ip, day, count(*) AS flows, coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent,
                 count(DISTINCT dst_ip) AS peers FROM flows GROUP BY ALL),
earlier AS (SELECT d.src_ip, d.day, p.day::DATE AS past FROM daily d,
            generate_series(d.day - INTERVAL 7 DAY, d.day - INTERVAL 1 DAY, INTERVAL 1 DAY) AS p(day)
            WHERE p.day >= (SELECT min(day) FROM flows)),
base AS (SELECT e.src_ip, e.day, count(*) AS n, avg(coalesce(b.bytes_sent, 0)) AS mean,
                max(coalesce(b.bytes_sent, 0)) AS most
         FROM earlier e LEFT JOIN daily b ON b.src_ip = e.src_ip AND b.day = e.past GROUP BY ALL)
SELECT src_ip, day, flows, bytes_sent, peers, coalesce(new_peers, 0), coalesce(n, 0), mean, most,
       CASE WHEN mean <> 0 THEN bytes_sent / mean END
FROM daily LEFT JOIN fresh USING (src_ip, day) LEFT JOIN base USING (src_ip, day)"""

CONTACT_RHYTHMS_SQL = f"""WITH {PARSED_FLOWS_CTE},
contacts AS (SELECT src_ip, dst_ip, timestamp, sum(bytes_sent) AS bytes FROM parsed
             WHERE timestamp IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL GROUP BY ALL),
gaps AS (SELECT *, epoch(timestamp) - lag(epoch(timestamp)) OVER (
                     PARTITION BY src_ip, dst_ip ORDER BY timestamp) AS gap FROM contacts)
SELECT src_ip, dst_ip, count(*), min(timestamp), max(timestamp), median(gap), mad(gap),
       coalesce(sum(bytes), 0)::BIGINT
FROM gaps GROUP BY src_ip, dst_ip HAVING count(*) >= 3"""
