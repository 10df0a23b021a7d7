"""Properties: results ignore partitioning and row order; raising a threshold never adds alerts."""

import collections

from pyspark.sql import functions as F

from flowsentinel.operators import detectors as det
from flowsentinel.operators.enrich import enrich_flows
from flowsentinel.sources.tables import load_flow_log


def _bag(df):
    return collections.Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                               for r in df.collect())


def test_alerts_ignore_partitioning_and_order(spark, sf_small):
    flows = load_flow_log(spark, sf_small)
    reordered = flows.repartition(5).orderBy(F.xxhash64("src_ip", "timestamp", "bytes_sent"))
    base = det.detect_all(enrich_flows(flows))
    other = det.detect_all(enrich_flows(reordered))
    assert _bag(base) == _bag(other)


def test_thresholds_are_strict(spark, sf_small):
    enriched = enrich_flows(load_flow_log(spark, sf_small))
    groups = det.group_measures(enriched, det.spec("port_scan"))
    top = groups.agg(F.max("distinct_ports")).first()[0]
    assert det.detect_port_scan(enriched, min_ports=top).count() == 0
    assert det.detect_port_scan(enriched, min_ports=top - 1).count() >= 1
