"""Exact streaming detectors over event-time windows.

Spark cannot count distinct values in a streaming aggregation, so each
micro-batch is summed at a finer grain that includes the counted column
(for example (window, src_ip, dst_port, label)) and the sums are stored in
``<state>/log/day=D/batch_id=N``.  A batch that runs again after a stop
replaces its own sums.  The alerts are a batch query over the log, which
adds the sums up and applies the detector's thresholds.  Nothing is kept in
streaming state, and no flow is dropped for arriving late.

An optional summary folder keeps one row per detector with its current
alert count.  After each batch only the days that batch touched are
recounted (new flows mostly touch the latest windows), their counts are
rewritten in ``<state>/day_counts``, and the summary is the sum of those
per-day counts, so the work per batch does not grow with the history.

A ranking folder keeps each detector's strongest alerts in the same way: the
strongest of each touched day are found anew in ``<state>/day_ranking``, and the
ranking is taken from those of all days.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsentinel.operators import detectors as det
from flowsentinel.operators.enrich import enrich_flows
from flowsentinel.schema import FLOW_SCHEMA
from flowsentinel.streaming.sources import create_table, run_to_end, write_batch


@dataclass(frozen=True)
class StreamDetector:
    name: str
    time_key: str
    group_keys: tuple[str, ...]
    counted: str
    grain_measures: Callable[[], list[Column]]
    final_measures: Callable[[], list[Column]]
    condition: Callable[[], Column]
    columns: tuple[str, ...]

    @property
    def grain(self) -> list[str]:
        return [self.time_key, *self.group_keys, self.counted, "label"]

    @property
    def keys(self) -> list[str]:
        return [*self.group_keys, self.time_key]


def _safe_ratio(num: str, den: str) -> Column:
    return F.when(F.sum(den) > 0, F.sum(num).cast("double") / F.sum(den).cast("double"))


PORT_SCAN = StreamDetector(
    "port_scan", "window_start", ("src_ip",), "dst_port",
    lambda: [F.count(F.lit(1)).alias("n"), F.sum("bytes_sent").alias("s"),
             F.count("bytes_sent").alias("c")],
    lambda: [F.count_distinct("dst_port").alias("distinct_ports"),
             F.sum("n").alias("total_connections"), _safe_ratio("s", "c").alias("avg_bytes_sent")],
    det.port_scan_condition,
    ("src_ip", "window_start", "distinct_ports", "total_connections", "avg_bytes_sent", "label"),
)

DDOS = StreamDetector(
    "ddos", "window_start", ("dst_ip",), "src_ip",
    lambda: [F.count(F.lit(1)).alias("n"), F.sum("bytes_sent").alias("sb"),
             F.sum("bytes_received").alias("sr")],
    lambda: [F.count_distinct("src_ip").alias("distinct_sources"),
             F.sum("sb").alias("total_bytes_received"), F.sum("sr").alias("total_bytes_sent_back"),
             F.sum("n").alias("total_connections")],
    det.ddos_condition,
    ("dst_ip", "window_start", "distinct_sources", "total_bytes_received",
     "total_bytes_sent_back", "total_connections", "label"),
)

EXFILTRATION = StreamDetector(
    "exfiltration", "night", ("src_ip",), "dst_ip",
    lambda: [F.count(F.lit(1)).alias("n"), F.sum("bytes_sent").alias("sb"),
             F.sum("ratio_bytes").alias("rs"), F.count("ratio_bytes").alias("rc")],
    lambda: [F.sum("sb").alias("total_bytes_sent"), _safe_ratio("rs", "rc").alias("avg_ratio_bytes"),
             F.sum("n").alias("total_connections")],
    det.exfiltration_condition,
    ("src_ip", "dst_ip", "night", "total_bytes_sent", "avg_ratio_bytes", "total_connections",
     "label"),
)

SUMMARY_SCHEMA = "cases_detected bigint, anomaly_type string"

# What alerts of a detector are ranked by, and how many are kept.
STRENGTH = {"port_scan": "distinct_ports", "ddos": "distinct_sources", "exfiltration": "total_bytes_sent"}
TOP_ALERTS = 10
_RANKED = ("src_ip string, dst_ip string, alert_start timestamp, measure bigint, "
           "total_connections bigint, label string")
RANKING_SCHEMA = f"rank int, {_RANKED}, detector string"

STREAM_DETECTORS = {d.name: d for d in (PORT_SCAN, DDOS, EXFILTRATION)}


def _final_keys(d: StreamDetector) -> list[str]:
    # Exfiltration groups by (src_ip, dst_ip, night): its counted column is a key too.
    return [*d.group_keys, d.counted, d.time_key] if d.name == "exfiltration" else d.keys


def grain_rows(flows: DataFrame, d: StreamDetector) -> DataFrame:
    """Enriched stream rows under the detector's row filter, with its time key."""
    enriched = enrich_flows(flows).where(F.col("timestamp").isNotNull())
    spec = det.spec(d.name)
    rows = spec.row_filter(enriched) if spec.row_filter else enriched
    if d.time_key == "window_start":
        return rows.withColumn("window_start", F.window("timestamp", "1 hour").start)
    return rows.withColumn("night", F.to_date("timestamp"))


def grain_sums(rows: DataFrame, d: StreamDetector) -> DataFrame:
    """One row of sums per grain key and day, as the log stores them."""
    return rows.groupBy(*d.grain).agg(*d.grain_measures()).withColumn("day", _day(d))


def log_schema(spark: SparkSession, d: StreamDetector) -> StructType:
    sums = grain_sums(grain_rows(spark.createDataFrame([], FLOW_SCHEMA), d), d)
    return sums.withColumn("batch_id", F.lit(0).cast("bigint")).schema


def read_log(spark: SparkSession, state_dir: str, d: StreamDetector) -> DataFrame:
    """Everything the detector has stored so far, one set of sums per batch."""
    return spark.read.schema(log_schema(spark, d)).parquet(f"{state_dir}/log")


def alerts_from_log(log: DataFrame, d: StreamDetector) -> DataFrame:
    """The detector's alerts over the flows summed in ``log``."""
    keys = _final_keys(d)
    groups = log.groupBy(*keys).agg(*d.final_measures())
    labels = det.label_mode(log, keys)
    on = [groups[k].eqNullSafe(labels[k]) for k in keys]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    joined = groups.join(labels, cond, "left").select(groups["*"], labels["label"])
    return joined.where(d.condition()).select(*d.columns)


def _day(d: StreamDetector) -> Column:
    return F.to_date(F.col(d.time_key))


def _touched_alerts(spark: SparkSession, state_dir: str, d: StreamDetector,
                    batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The days a batch touched, and all alerts of those days."""
    log = read_log(spark, state_dir, d)
    touched = log.where(F.col("batch_id") == batch_id).select("day").distinct()
    # The semi-join on the partition column prunes the other day folders.
    return touched, alerts_from_log(log.join(touched, "day", "left_semi"), d)


def _refresh_ranking(spark: SparkSession, state_dir: str, ranking_dir: str,
                     d: StreamDetector, batch_id: int) -> None:
    touched, alerts = _touched_alerts(spark, state_dir, d, batch_id)
    strongest_first = [F.col("measure").desc(), "src_ip", "dst_ip", "alert_start"]
    known = {"alert_start": F.col(d.time_key).cast("timestamp"), "measure": F.col(STRENGTH[d.name])}
    ranked = alerts.select(_day(d).alias("day"), *[
        known.get(name, F.col(name) if name in d.columns else F.lit(None)).cast(kind).alias(name)
        for name, kind in (column.split() for column in _RANKED.split(", "))])
    place = F.row_number().over(Window.partitionBy("day").orderBy(*strongest_first))
    top = ranked.withColumn("_place", place).where(F.col("_place") <= TOP_ALERTS).drop("_place")
    # A day whose alerts are all undone keeps one row without a measure.
    (
        touched.join(top, "day", "left").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(f"{state_dir}/day_ranking")
    )
    best = (spark.read.schema(f"{_RANKED}, day date").parquet(f"{state_dir}/day_ranking")
            .where(F.col("measure").isNotNull()).orderBy(*strongest_first).limit(TOP_ALERTS))
    rank = F.row_number().over(Window.orderBy(*strongest_first))  # of ten rows at most
    best.select(rank.alias("rank"), *[c.split()[0] for c in _RANKED.split(", ")]).write.mode(
        "overwrite").parquet(f"{ranking_dir}/detector={d.name}")


def _refresh_summary(spark: SparkSession, state_dir: str, summary_dir: str,
                     d: StreamDetector, batch_id: int) -> None:
    touched, alerts = _touched_alerts(spark, state_dir, d, batch_id)
    per_day = alerts.groupBy(_day(d).alias("day")).agg(F.count(F.lit(1)).alias("alerts"))
    counts = touched.join(per_day, "day", "left").select(
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"), "day")
    (
        counts.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(f"{state_dir}/day_counts")
    )
    total = spark.read.schema("alerts bigint, day date").parquet(f"{state_dir}/day_counts").agg(
        F.coalesce(F.sum("alerts"), F.lit(0)).cast("bigint").alias("cases_detected"))
    total.write.mode("overwrite").parquet(f"{summary_dir}/anomaly_type={d.name}")


def start_stream_detector(flows: DataFrame, d: StreamDetector, state_dir: str,
                          summary_dir: str | None = None, available_now: bool = True,
                          ranking_dir: str | None = None):
    """Start the streaming detector ``d`` on the flow stream; returns the query.

    Checkpoint, update log and (optionally) the live alert count and ranking
    are kept under the given folders; restarting with the same folders resumes.
    """
    spark = flows.sparkSession
    create_table(spark, log_schema(spark, d), f"{state_dir}/log", "day", "batch_id")
    if summary_dir is not None:
        create_table(spark, SUMMARY_SCHEMA, summary_dir, "anomaly_type")
    if ranking_dir is not None:
        create_table(spark, RANKING_SCHEMA, ranking_dir, "detector")

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(grain_sums(batch, d), f"{state_dir}/log", batch_id, "day")
        if summary_dir is not None:
            _refresh_summary(spark, state_dir, summary_dir, d, batch_id)
        if ranking_dir is not None:
            _refresh_ranking(spark, state_dir, ranking_dir, d, batch_id)

    writer = (
        grain_rows(flows, d)
        .writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(store)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_stream_detector(flows: DataFrame, name: str, state_dir: str,
                        summary_dir: str | None = None) -> DataFrame:
    """Consume the whole flow stream with detector ``name``; return its alerts."""
    run_to_end(start_stream_detector(flows, STREAM_DETECTORS[name], state_dir, summary_dir))
    return stream_alerts(flows.sparkSession, state_dir, name)


def stream_alerts(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """Current alerts of the streaming detector ``name`` kept under ``state_dir``."""
    d = STREAM_DETECTORS[name]
    return alerts_from_log(read_log(spark, state_dir, d), d)


def top_stream_alerts(spark: SparkSession, ranking_dir: str) -> DataFrame:
    """The live ranking: up to ten alerts per detector, strongest first."""
    return spark.read.schema(RANKING_SCHEMA).parquet(ranking_dir).select(
        "detector", "rank", *[c.split()[0] for c in _RANKED.split(", ")])


def detection_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The live summary: one row per detector, 0 where it has no alerts yet."""
    names = spark.createDataFrame([(n,) for n in det.DETECTOR_NAMES], "anomaly_type string")
    counts = spark.read.schema(SUMMARY_SCHEMA).parquet(summary_dir)
    return names.join(counts, "anomaly_type", "left").select(
        "anomaly_type", F.coalesce("cases_detected", F.lit(0)).cast("bigint").alias("cases_detected")
    )
