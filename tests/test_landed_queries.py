"""Landed-file queries against plain-Python statements of the same rules."""

import collections
import os

import pytest

from flowsentinel.plans import landed as q
from tests import brute
from tests.conftest import data_root


def _bag(rows):
    return collections.Counter(tuple(r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_scan_permissive(spark, folder):
    got = _bag(q.landed_flows(spark, folder).collect())
    assert got == _bag(brute.scan(folder))


def test_scan_dropmalformed(spark, folder):
    got = _bag(q.landed_flows_strict(spark, folder).collect())
    assert got == _bag(brute.scan(folder, strict=True))


def test_malformed_counts(spark, folder):
    files = brute.table(folder, "flow_files")
    by_file = brute.data_lines(brute.table(folder, "flow_csv_lines"))
    want = {}
    for f in files:
        n = bf = bn = nt = 0
        for _, line in by_file.get(f["file_id"], []):
            row, fields, bad = brute.parse(line)
            n += 1
            bf += fields != 12
            bn += fields == 12 and bad
            nt += brute.parse_time(row["timestamp"]) is None
        want[f["file_id"]] = (f["file_name"], n, bf, bn, nt)
    got = {r.file_id: (r.file_name, r.data_lines, r.bad_field_count, r.bad_number, r.null_timestamp)
           for r in q.malformed_lines_per_file(spark, folder).collect()}
    assert got == want


def test_quarantine_reasons(spark, folder):
    files = brute.latest_landings(brute.table(folder, "flow_files"))
    by_file = brute.data_lines(brute.table(folder, "flow_csv_lines"))
    want = set()
    for f in files:
        for line_no, line in by_file.get(f["file_id"], []):
            row, fields, bad = brute.parse(line)
            reason = ("field_count" if fields != 12 else "bad_number" if bad else
                      "bad_timestamp" if row["timestamp"] is not None
                      and brute.parse_time(row["timestamp"]) is None else None)
            if reason:
                want.add((f["file_name"], line_no, line, reason))
    got = {tuple(r) for r in q.quarantined_lines(spark, folder).collect()}
    assert got == want


def test_landing_lateness(spark, folder):
    files = brute.table(folder, "flow_files")
    by_file = brute.data_lines(brute.table(folder, "flow_csv_lines"))
    order = sorted(files, key=lambda f: (f["landed_at"], f["file_id"]))
    seen = collections.Counter()
    want = {}
    for f in order:
        seen[f["file_name"]] += 1
        times = [brute.parse_time(brute.parse(line)[0]["timestamp"])
                 for _, line in by_file.get(f["file_id"], [])]
        times = [t for t in times if t is not None]
        newest = max(times) if times else None
        landed = f["landed_at"].replace(tzinfo=None)
        late = None if newest is None else int((landed - newest).total_seconds() // 1)
        want[f["file_id"]] = (newest, late, seen[f["file_name"]])
    got = {r.file_id: (r.max_flow_time, r.lateness_seconds, r.landing_number)
           for r in q.landing_lateness(spark, folder).collect()}
    assert got == want


def _landing_stats(folder):
    files = brute.table(folder, "flow_files")
    by_file = brute.data_lines(brute.table(folder, "flow_csv_lines"))
    stats = {}
    for f in files:
        times = [brute.parse_time(brute.parse(line)[0]["timestamp"])
                 for _, line in by_file.get(f["file_id"], [])]
        times = [t for t in times if t is not None]
        newest = max(times) if times else None
        late = None if newest is None else (f["landed_at"].replace(tzinfo=None) - newest).total_seconds()
        stats[f["file_id"]] = (len(by_file.get(f["file_id"], [])), late)
    return files, by_file, stats


def test_sensor_profile(spark, folder):
    files, _, stats = _landing_stats(folder)
    want = {}
    for f in files:
        s = want.setdefault(f["sensor"], {"files": 0, "names": set(), "header": 0, "lines": 0, "late": 0})
        n, late = stats[f["file_id"]]
        s["files"] += 1
        s["names"].add(f["file_name"])
        s["header"] += n == 0
        s["lines"] += n
        s["late"] += late is not None and late > 21600
    want = {k: (v["files"], len(v["names"]), v["files"] - len(v["names"]), v["header"], v["lines"],
                v["late"]) for k, v in want.items()}
    got = {r.sensor: (r.files, r.distinct_names, r.redeliveries, r.header_only, r.data_lines,
                      r.late_files) for r in q.sensor_profile(spark, folder).collect()}
    assert got == want


def test_redelivery_archive(spark, folder):
    files, by_file, _ = _landing_stats(folder)
    want = collections.Counter()
    for f in brute.latest_landings(files):
        for _, line in by_file.get(f["file_id"], []):
            row = brute.parse(line)[0]
            row["timestamp"] = brute.parse_time(row["timestamp"])
            want[(f["file_name"], f["file_id"]) + tuple(row[c] for c in brute.COLUMNS)] += 1
    got = collections.Counter(
        (r.file_name, r.file_id) + tuple(r[c] for c in brute.COLUMNS)
        for r in q.redelivery_archive(spark, folder).collect())
    assert got == want


def test_sensor_hourly_stream(spark, folder):
    from flowsentinel.plans import streams

    files, by_file, _ = _landing_stats(folder)
    first = {}
    for f in sorted(files, key=lambda f: (f["landed_at"], f["file_id"])):
        first.setdefault(f["file_name"], f)
    want = {}
    for f in first.values():
        for _, line in by_file.get(f["file_id"], []):
            row = brute.parse(line)[0]
            ts = brute.parse_time(row["timestamp"])
            if ts is None:
                continue
            key = (f["sensor"], ts.replace(minute=0, second=0))
            flows, total = want.get(key, (0, None))
            b = row["bytes_sent"]
            want[key] = (flows + 1, total if b is None else (total or 0) + b)
    got = {(r.sensor, r.window_start): (r.flows, r.total_bytes_sent)
           for r in streams.sensor_hourly_stream(spark, folder).collect()}
    assert got == want
