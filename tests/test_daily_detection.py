"""Day-by-day detection against detection over each day's files from scratch."""

import os
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from flowsentinel.plans import daily
from flowsentinel.plans.jobs import scan_landed_flows
from flowsentinel.session import scratch_path
from flowsentinel.sources.tables import load_flow_files, load_flow_lines
from tests.conftest import data_root, rows_of


def plain_log(files, lines):
    """The log from full detection runs, compared as dictionaries."""
    rows, before = [], {}
    for day in sorted({row.landed_at.date() for row in files.select("landed_at").collect()}):
        end = datetime.combine(day, time()) + timedelta(days=1)
        flows = scan_landed_flows(files.where(F.col("landed_at") < F.lit(end)), lines)
        now = {tuple(r)[:4]: tuple(r)[4:] for r in daily.measured_alerts(flows).collect()}
        for key in before.keys() | now.keys():
            if before.get(key) != now.get(key):
                change = "raised" if key not in before else "changed" if key in now else "withdrawn"
                rows.append((day, *key, change, *(now.get(key) or before[key])))
        before = now
    return rows, before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_equals_full_runs(spark, folder):
    folder = os.path.join(data_root(), folder)
    want, _ = plain_log(load_flow_files(spark, folder), load_flow_lines(spark, folder))
    assert rows_of(daily.daily_detection(spark, folder)) == sorted(want, key=lambda r: tuple((v is None, str(v)) for v in r))


def _scan(file_id, name, day, ports):
    """A made-up landing whose one source touches ``ports`` ports within an hour."""
    lines = [(file_id, 1, "timestamp,src_ip,dst_ip,src_port,dst_port,protocol,bytes_sent,bytes_received,duration_ms,packets,flag,label")]
    lines += [(file_id, n + 2, f"2026-02-02 10:00:00,198.51.100.7,192.168.1.5,4000,{n + 1},TCP,40,0,1,1,SYN,port_scan")
              for n in range(ports)]
    return (file_id, name, "a", datetime(2026, 2, day, 12)), lines


def test_alerts_are_raised_changed_withdrawn_and_raised_again(spark):
    landings = [_scan(1, "x.csv", 2, 60), _scan(2, "x.csv", 3, 70), _scan(3, "x.csv", 4, 5), _scan(4, "x.csv", 5, 60)]
    files = spark.createDataFrame([f for f, _ in landings], "file_id long, file_name string, sensor string, landed_at timestamp")
    lines = spark.createDataFrame([line for _, ls in landings for line in ls], "file_id long, line_no int, line string")
    base = scratch_path(spark, "test-daily")

    def run(day):
        daily.run_detection_for(spark, base, date(2026, 2, day), files, lines)
        return rows_of(daily.read_log(spark, base)), rows_of(spark.read.parquet(f"{base}/alerts"))

    for day in (2, 3, 4, 5):
        log, alerts = run(day)
        assert run(day) == (log, alerts)
    assert sorted((r[7].day, r[4], r[5]) for r in log) == [(2, "raised", 60), (3, "changed", 70), (4, "withdrawn", 70), (5, "raised", 60)]
    assert [(r[1], r[4], r[5]) for r in alerts] == [("198.51.100.7", 60, 60)]
    assert run(3) == (log, alerts)  # an earlier run, repeated after later ones
