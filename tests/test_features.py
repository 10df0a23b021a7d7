"""Feature and timestamp edge cases on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowsentinel.functions.timestamps import parse_flow_time
from flowsentinel.operators.enrich import enrich_flows
from flowsentinel.schema import ENRICHED_COLUMNS, FLOW_SCHEMA


def _flows(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(f.name for f in FLOW_SCHEMA.fields)
        base.update(r)
        full.append(tuple(base[f.name] for f in FLOW_SCHEMA.fields))
    return spark.createDataFrame(full, FLOW_SCHEMA)


@pytest.mark.parametrize("text,expected", [
    ("2024-03-11 02:14:07", dt.datetime(2024, 3, 11, 2, 14, 7)),
    ("2024-02-29 01:00:00", dt.datetime(2024, 2, 29, 1, 0, 0)),
    ("2026-02-29 01:00:00", None),
    ("2024-02-30 01:00:00", None),
    ("2024-03-11T02:00:00", None),
    ("2024-03-11 02:00:00.5", None),
    (" 2024-03-11 02:00:00", None),
    ("2024-03-11 02:00:00 ", None),
    ("2024-03-11 25:00:00", None),
    ("11/03/2024 02:00:00", None),
    ("junk", None),
    ("", None),
    (None, None),
])
def test_parse_flow_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_flow_time(F.col("t"))).first()[0] == expected


def test_time_features(spark):
    rows = [{"timestamp": t} for t in
            ["2024-03-10 00:00:00", "2024-03-16 06:59:59", "2024-03-11 07:00:00",
             "2024-03-11 23:59:59", None]]
    got = [(r.hour, r.day_of_week, r.is_off_hours)
           for r in enrich_flows(_flows(spark, rows)).collect()]
    assert got == [(0, 1, 1), (6, 7, 1), (7, 2, 0), (23, 2, 0), (None, None, None)]


def test_network_features(spark):
    pairs = [(1, 2, 2), (1, 0, 0), (1, None, None), (1, -5, 2), (None, 2, 2), (3, 2, 0)]
    rows = [{"bytes_sent": s, "bytes_received": r, "packets": p} for s, r, p in pairs]
    got = [(r.ratio_bytes, r.bytes_per_packet) for r in enrich_flows(_flows(spark, rows)).collect()]
    assert got == [(0.5, 0.5), (-1.0, 0.0), (-1.0, 0.0), (-1.0, 0.5), (None, None), (1.5, 0.0)]


def test_internal_source(spark):
    ips = ["192.168.7.1", "10.0.3.1", "10.1.0.1", "172.16.0.1", " 10.0.3.1", None]
    got = [r.is_internal_src for r in enrich_flows(_flows(spark, [{"src_ip": i} for i in ips])).collect()]
    assert got == [1, 1, 0, 0, 0, None]


def test_port_category(spark):
    ports = [-1, 0, 1023, 1024, 49151, 49152, 70000, None]
    got = [r.port_category for r in enrich_flows(_flows(spark, [{"dst_port": p} for p in ports])).collect()]
    assert got == ["well_known"] * 3 + ["registered"] * 2 + ["ephemeral"] * 3


def test_enrich_keeps_rows_and_layout(spark):
    rows = [{"timestamp": "2024-03-11 02:14:07", "src_ip": "10.0.0.1"}] * 3 + [{}]
    out = enrich_flows(_flows(spark, rows))
    assert out.columns == ENRICHED_COLUMNS
    assert out.count() == 4
