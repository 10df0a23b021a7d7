"""Threshold detectors for port scans, floods (DDoS) and data exfiltration.

The three detectors share one shape - row filter, group keys, measures,
threshold, severity order - so each is described as data
(``DetectorSpec``) and compiled by ``group_measures`` / ``detect``.

Plan shape per detector: one scan, a projection, a partial aggregate,
then the shuffles of an exact distinct count.  The first shuffle of a
distinct count is keyed by the group keys *and* the counted column, so a
flooded destination (a hot key by definition) still spreads over many
tasks.  An alert's label is the most frequent non-NULL label of its rows,
lowest value on ties, so it never depends on row order.  Few groups become
alerts, so labels are counted for those alone, in a second scan of the keys
and labels.  ``one_pass=True`` takes every group's label in the first scan
instead: for inputs that are costly to read again, and for callers that only
count alerts (Spark then leaves the label out).

Time keys
    ``hour``          hour of day, pooled over all days (the default)
    ``window_start``  calendar hour: the timestamp truncated to the hour
    ``night``         calendar date (for the nightly exfiltration variant)
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentinel.operators.enrich import filter_internal_off_hours, filter_off_hours

# Default thresholds (every comparison is strict).
PORT_SCAN_MIN_PORTS = 50
DDOS_MIN_SOURCES = 400
DDOS_MIN_BYTES = 1_000_000
DDOS_REPLY_BYTES = 0
EXFIL_MIN_BYTES = 100_000_000
EXFIL_MIN_RATIO = 100.0

DETECTOR_NAMES = ("port_scan", "ddos", "exfiltration")

# Column order of the single tagged alert table.
ALERT_COLUMNS = [
    "detector",
    "src_ip",
    "dst_ip",
    "hour",
    "distinct_ports",
    "distinct_sources",
    "total_bytes_sent",
    "total_bytes_received",
    "total_bytes_sent_back",
    "avg_bytes_sent",
    "avg_ratio_bytes",
    "total_connections",
    "label",
]


@dataclass(frozen=True)
class DetectorSpec:
    """One detector: which rows, which keys, which measures, which order."""

    name: str
    row_filter: Callable[[DataFrame], DataFrame] | None
    address_keys: tuple[str, ...]
    measures: Callable[[], list[Column]]
    severity: str
    time_key: str | None = "hour"

    @property
    def keys(self) -> list[str]:
        return list(self.address_keys) + ([self.time_key] if self.time_key else [])


def _label_mode() -> Column:
    return F.mode(F.col("label"), deterministic=True).alias("label")


def _port_scan_measures() -> list[Column]:
    return [
        F.count_distinct("dst_port").alias("distinct_ports"),
        F.count(F.lit(1)).alias("total_connections"),
        F.avg("bytes_sent").alias("avg_bytes_sent"),
    ]


def _ddos_measures() -> list[Column]:
    return [
        F.count_distinct("src_ip").alias("distinct_sources"),
        # The victim's view: what the sources sent is what the target received.
        F.sum("bytes_sent").alias("total_bytes_received"),
        F.sum("bytes_received").alias("total_bytes_sent_back"),
        F.count(F.lit(1)).alias("total_connections"),
    ]


def _exfiltration_measures() -> list[Column]:
    return [
        F.sum("bytes_sent").alias("total_bytes_sent"),
        # A mean of per-flow ratios; the -1.0 "no reply" sentinel is included.
        F.avg("ratio_bytes").alias("avg_ratio_bytes"),
        F.count(F.lit(1)).alias("total_connections"),
    ]


def spec(name: str, time_key: str | None = None) -> DetectorSpec:
    """The detector called ``name`` with its default or the given time key."""
    if name == "port_scan":
        return DetectorSpec(name, None, ("src_ip",), _port_scan_measures, "distinct_ports",
                            time_key or "hour")
    if name == "ddos":
        return DetectorSpec(name, filter_off_hours, ("dst_ip",), _ddos_measures,
                            "distinct_sources", time_key or "hour")
    if name == "exfiltration":
        key = None if time_key in (None, "none") else time_key
        return DetectorSpec(name, filter_internal_off_hours, ("src_ip", "dst_ip"),
                            _exfiltration_measures, "total_bytes_sent", key)
    raise ValueError(f"unknown detector {name!r}; use one of {DETECTOR_NAMES}")


def with_time_key(enriched: DataFrame, time_key: str | None) -> DataFrame:
    """Add the calendar time key a variant groups by (hour is already there)."""
    if time_key == "window_start":
        return enriched.withColumn("window_start", F.date_trunc("hour", "timestamp"))
    if time_key == "night":
        return enriched.withColumn("night", F.to_date("timestamp"))
    return enriched


def detector_rows(enriched: DataFrame, detector: DetectorSpec) -> DataFrame:
    """The rows a detector groups: its row filter, and a known time for calendar keys."""
    rows = detector.row_filter(enriched) if detector.row_filter else enriched
    rows = with_time_key(rows, detector.time_key)
    if detector.time_key in ("window_start", "night"):
        rows = rows.where(F.col("timestamp").isNotNull())
    return rows


def group_measures(
    enriched: DataFrame, detector: DetectorSpec, extra: list[Column] | None = None
) -> DataFrame:
    """Every group of a detector with its measures, before any threshold.

    ``extra`` aggregates are computed in the same pass (for scoring and sweeps).
    """
    rows = detector_rows(enriched, detector)
    aggs = detector.measures()
    if "label" in rows.columns:
        aggs.append(_label_mode())
    return rows.groupBy(*detector.keys).agg(*aggs, *(extra or []))


def label_mode(counts: DataFrame, keys: list[str], count_col: str = "n") -> DataFrame:
    """keys and the label with the most rows among (keys, label, count) rows; ties to the smallest."""
    per_label = counts.groupBy(*keys, "label").agg(F.sum(count_col).alias("_n"))
    rank = F.when(F.col("label").isNotNull(), F.struct((-F.col("_n")).alias("k"), F.col("label")))
    return per_label.groupBy(*keys).agg(F.min_by("label", rank).alias("label"))


def with_labels(alerts: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``alerts`` plus the most frequent label among the ``rows`` of each."""
    keyed = rows.select(*[F.col(k).alias(f"_{k}") for k in keys], "label")
    same = reduce(and_, [F.col(f"_{k}").eqNullSafe(F.col(k)) for k in keys])
    counts = keyed.join(alerts, same).groupBy(*alerts.columns, "label").agg(F.count(F.lit(1)).alias("n"))
    return label_mode(counts, alerts.columns)


def condition(name: str, **thresholds) -> Column:
    """The default (or given) alert condition of the detector ``name``."""
    builders = {
        "port_scan": port_scan_condition,
        "ddos": ddos_condition,
        "exfiltration": exfiltration_condition,
    }
    return builders[name](**thresholds)


def port_scan_condition(min_ports: int = PORT_SCAN_MIN_PORTS) -> Column:
    return F.col("distinct_ports") > min_ports


def ddos_condition(
    min_sources: int = DDOS_MIN_SOURCES,
    min_bytes: int = DDOS_MIN_BYTES,
    reply_bytes: int = DDOS_REPLY_BYTES,
) -> Column:
    # A NULL reply sum fails the equality, as it should: nothing proves silence.
    return (
        (F.col("distinct_sources") > min_sources)
        & (F.col("total_bytes_received") > min_bytes)
        & (F.col("total_bytes_sent_back") == reply_bytes)
    )


def exfiltration_condition(
    min_bytes: int = EXFIL_MIN_BYTES, min_ratio: float = EXFIL_MIN_RATIO
) -> Column:
    return (F.col("total_bytes_sent") > min_bytes) & (F.col("avg_ratio_bytes") > min_ratio)


def _alerts(enriched: DataFrame, detector: DetectorSpec, condition: Column,
            ordered: bool, one_pass: bool) -> DataFrame:
    # Sort only the few groups over the threshold; keys break ties (NULL first).
    if one_pass or "label" not in enriched.columns:
        alerts = group_measures(enriched, detector).where(condition)
    else:
        alerts = with_labels(group_measures(enriched.drop("label"), detector).where(condition),
                             detector_rows(enriched, detector), detector.keys)
    if not ordered:
        return alerts
    order = [F.col(detector.severity).desc()] + [F.col(k).asc_nulls_first() for k in detector.keys]
    return alerts.orderBy(*order)


def detect_port_scan(
    enriched: DataFrame, min_ports: int = PORT_SCAN_MIN_PORTS, time_key: str = "hour",
    ordered: bool = True, one_pass: bool = False,
) -> DataFrame:
    """Sources touching more than ``min_ports`` distinct ports in one time bucket."""
    det = spec("port_scan", time_key)
    return _alerts(enriched, det, port_scan_condition(min_ports), ordered, one_pass)


def detect_ddos(
    enriched: DataFrame,
    min_sources: int = DDOS_MIN_SOURCES,
    min_bytes: int = DDOS_MIN_BYTES,
    reply_bytes: int = DDOS_REPLY_BYTES,
    time_key: str = "hour",
    ordered: bool = True,
    one_pass: bool = False,
) -> DataFrame:
    """Destinations flooded off-hours by many sources with no reply at all."""
    det = spec("ddos", time_key)
    return _alerts(enriched, det, ddos_condition(min_sources, min_bytes, reply_bytes), ordered, one_pass)


def detect_exfiltration(
    enriched: DataFrame,
    min_bytes: int = EXFIL_MIN_BYTES,
    min_ratio: float = EXFIL_MIN_RATIO,
    time_key: str | None = None,
    ordered: bool = True,
    one_pass: bool = False,
) -> DataFrame:
    """Internal sources sending large, lopsided volumes off-hours to one destination."""
    det = spec("exfiltration", time_key)
    return _alerts(enriched, det, exfiltration_condition(min_bytes, min_ratio), ordered, one_pass)


def detect_each(enriched: DataFrame, ordered: bool = True, one_pass: bool = False) -> dict[str, DataFrame]:
    """The three alert tables at default thresholds, keyed by detector name.

    ``ordered=False`` skips the final sort, for alert tables that only feed
    joins, counts or top-k selections.
    """
    return {
        "port_scan": detect_port_scan(enriched, ordered=ordered, one_pass=one_pass),
        "ddos": detect_ddos(enriched, ordered=ordered, one_pass=one_pass),
        "exfiltration": detect_exfiltration(enriched, ordered=ordered, one_pass=one_pass),
    }


def detect_all(enriched: DataFrame, alerts: dict[str, DataFrame] | None = None) -> DataFrame:
    """All alerts in one table tagged by ``detector``; missing columns are NULL."""
    return tag_alerts(alerts or detect_each(enriched))


def tag_alerts(alerts: dict[str, DataFrame]) -> DataFrame:
    """The alert tables as one, tagged by ``detector``; missing columns are NULL."""
    tagged = None
    for name in DETECTOR_NAMES:
        part = alerts[name].withColumn("detector", F.lit(name))
        tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
    for col in ALERT_COLUMNS:
        if col not in tagged.columns:
            tagged = tagged.withColumn(col, F.lit(None))
    return tagged.select(*[c for c in ALERT_COLUMNS if c in tagged.columns])


def detection_summary(alerts: dict[str, DataFrame]) -> DataFrame:
    """Three rows: anomaly_type and cases_detected (alert groups, zeros included)."""
    counts = None
    for name in DETECTOR_NAMES:
        part = alerts[name].agg(F.count(F.lit(1)).alias("cases_detected")).select(
            F.lit(name).alias("anomaly_type"), "cases_detected"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def top_alerts(alerts: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` most severe alerts of each detector, ranked 1..k.

    Each detector's top-k is a bounded ``TakeOrderedAndProject``: every task
    keeps at most ``k`` rows, so no task ever holds a whole alert table.
    """
    ranked = None
    for name in DETECTOR_NAMES:
        det = spec(name)
        order = [F.col(det.severity).desc()] + [F.col(c).asc_nulls_first() for c in det.keys]
        top = alerts[name].orderBy(*order).limit(k).withColumn("detector", F.lit(name))
        ranked = top if ranked is None else ranked.unionByName(top, allowMissingColumns=True)
    # At most 3k rows remain; the window ranks them in one small task.
    w = Window.partitionBy("detector").orderBy(
        F.coalesce(F.col("distinct_ports"), F.col("distinct_sources"), F.col("total_bytes_sent")).desc(),
        F.col("src_ip").asc_nulls_first(),
        F.col("dst_ip").asc_nulls_first(),
        F.col("hour").asc_nulls_first(),
    )
    ranked = ranked.withColumn("rank", F.row_number().over(w))
    cols = ["detector", "rank"] + [c for c in ALERT_COLUMNS if c != "detector"]
    for col in cols:
        if col not in ranked.columns:
            ranked = ranked.withColumn(col, F.lit(None))
    return ranked.select(*cols)
