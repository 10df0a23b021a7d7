"""Physical plans: no Python evaluation, pruned scans, skew-spreading distinct counts."""

import re

from flowsentinel.operators import detectors as det
from flowsentinel.plans import detection, reports
from flowsentinel.plans.common import enriched_flow_log


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_detectors_stay_in_the_jvm(spark, sf_small):
    for query in (detection.port_scan_alerts, detection.ddos_alerts, detection.exfiltration_alerts,
                  detection.all_alerts):
        plan = _plan(query(spark, sf_small))
        assert "EvalPython" not in plan and "ArrowEval" not in plan


def test_port_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(detection.port_scan_alerts(spark, sf_small))
    # One scan finds the alerts, the other the labels of their rows.
    assert sorted(re.findall("ReadSchema: (.*)", plan)) == [
        "struct<timestamp:string,src_ip:string,dst_port:int,bytes_sent:bigint>",
        "struct<timestamp:string,src_ip:string,label:string>"]


def test_flood_distinct_count_shuffles_on_keys_and_sources(spark, sf_small):
    import re

    plan = _plan(det.detect_ddos(enriched_flow_log(spark, sf_small), ordered=False))
    assert re.search(r"hashpartitioning\(dst_ip#\d+, hour#\d+, src_ip#\d+", plan)


def test_per_hour_top_k_is_limited_before_the_shuffle(spark, sf_small):
    df = reports.busiest_targets(spark, sf_small)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_internal_prefix_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(detection.exfiltration_alerts(spark, sf_small))
    assert "StringStartsWith(src_ip,192.168.)" in plan and "StringStartsWith(src_ip,10.0.)" in plan
