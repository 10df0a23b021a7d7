"""Detection run day by day over all files landed so far, with a log of what each run changed.

A run first brings the flow archive up to date, which reads only what landed
since, and then detects over the whole archive.  The log gets a part of its own
per run date with the alerts that are new, gone or measured differently; adding
the parts up gives the alerts standing, which each run writes out as a table.

A run sees no landing of a later date and replaces its own part of the log
alone, so repeating it, or finishing one that was cut off, changes nothing else.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentinel.operators.detectors import detect_each, tag_alerts
from flowsentinel.operators.enrich import enrich_flows
from flowsentinel.plans.upsert import apply_landings, read_archive
from flowsentinel.schema import FLOW_COLUMNS
from flowsentinel.session import scratch_path, use_utc
from flowsentinel.sources.tables import load_flow_files, load_flow_lines
from flowsentinel.streaming.sources import create_table

ALERT_KEYS = ["detector", "src_ip", "dst_ip", "hour"]
VALUES = ["measure", "total_connections"]
LOG_SCHEMA = ("detector string, src_ip string, dst_ip string, hour int, change string, measure bigint, "
              "total_connections bigint, run_date date")


def measured_alerts(flows: DataFrame) -> DataFrame:
    """Alerts over parsed flows with one ``measure``: distinct ports, distinct sources or bytes sent."""
    alerts = tag_alerts(detect_each(enrich_flows(flows), ordered=False, one_pass=True))
    measure = F.coalesce("distinct_ports", "distinct_sources", "total_bytes_sent")
    return alerts.select(*ALERT_KEYS, measure.cast("bigint").alias("measure"), "total_connections")


def read_log(spark: SparkSession, base: str) -> DataFrame:
    """Every change of every run under ``base``."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{base}/log")


def _standing(log: DataFrame) -> DataFrame:
    """The alerts left after all changes of ``log``: the last of each, unless it was withdrawn."""
    last = log.groupBy(*ALERT_KEYS).agg(F.max(F.struct("run_date", "change", *VALUES)).alias("last"))
    return last.where(F.col("last.change") != "withdrawn").select(*ALERT_KEYS, *[f"last.{v}" for v in VALUES])


def changed_alerts(before: DataFrame, now: DataFrame) -> DataFrame:
    """Alerts raised, withdrawn or changed from one run to the next; null keys match null keys."""
    old, new = (alerts.select(*ALERT_KEYS, F.struct(*VALUES).alias(name)) for alerts, name in ((before, "old"), (now, "new")))
    both = old.unionByName(new, allowMissingColumns=True)
    paired = both.groupBy(*ALERT_KEYS).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").when(
        F.col("old") != F.col("new"), "changed")
    return paired.select(*ALERT_KEYS, change.alias("change"), F.coalesce("new", "old").alias("values")).where(
        F.col("change").isNotNull()).select(*ALERT_KEYS, "change", "values.*")


def run_detection_for(spark: SparkSession, base: str, run_date: date, files: DataFrame, lines: DataFrame) -> None:
    """The run at the end of ``run_date``; its archive, log and table of standing alerts lie under ``base``."""
    end = datetime.combine(run_date, time()) + timedelta(days=1)
    apply_landings(spark, f"{base}/archive", files.where(F.col("landed_at") < F.lit(end)), lines)
    create_table(spark, LOG_SCHEMA, f"{base}/log", "run_date")
    before = _standing(read_log(spark, base).where(F.col("run_date") < F.lit(run_date)))
    now = measured_alerts(read_archive(spark, f"{base}/archive", end).select(*FLOW_COLUMNS))
    changed_alerts(before, now).coalesce(1).write.mode("overwrite").parquet(f"{base}/log/run_date={run_date}")
    _standing(read_log(spark, base)).write.mode("overwrite").parquet(f"{base}/alerts")


def daily_detection(spark: SparkSession, folder: str) -> DataFrame:
    """The log of one run for each date on which files landed, in order."""
    use_utc(spark)
    files, lines, base = load_flow_files(spark, folder), load_flow_lines(spark, folder), scratch_path(spark, "daily")
    days = files.select(F.to_date("landed_at").alias("day")).distinct().orderBy("day").collect()
    create_table(spark, LOG_SCHEMA, f"{base}/log", "run_date")
    for row in days:
        run_detection_for(spark, base, row.day, files, lines)
    return read_log(spark, base).select("run_date", *ALERT_KEYS, "change", *VALUES)
