"""Export, sinks and archive jobs: layouts, overwrite, reruns and round trips."""

import collections
import glob
import os
import pathlib

from pyspark.sql import functions as F

from flowsentinel.operators.enrich import enrich_flows, parse_timestamp
from flowsentinel.operators.landing import check_headers
from flowsentinel.plans import jobs
from flowsentinel.plans.upsert import apply_landings, copy_archive, read_archive
from flowsentinel.schema import FLOW_COLUMNS, FLOW_SCHEMA
from flowsentinel.sources.csv_files import read_flow_csv, scan_flow_files
from flowsentinel.sources.sinks import write_flow_csv
from flowsentinel.sources.tables import load_flow_files, load_flow_lines, load_flow_log


def _bag(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_export_layout_and_rerun(spark, sf_small, tmp_path):
    flows = load_flow_log(spark, sf_small)
    out = str(tmp_path / "export")
    first = sorted(tuple(r) for r in jobs.export_flows(flows, out).collect())
    assert [r[0] for r in first] == sorted(["port_scan", "ddos", "exfiltration"])
    enriched = spark.read.parquet(f"{out}/flows")
    assert enriched.columns[-1] == "protocol"
    assert enriched.count() == flows.count()
    assert os.path.isdir(f"{out}/flows/protocol=__HIVE_DEFAULT_PARTITION__") == (
        flows.where(F.col("protocol").isNull()).count() > 0)
    assert len(glob.glob(f"{out}/summary/part-*.csv")) == 1
    for name in ("port_scan", "ddos", "exfiltration"):
        assert os.path.isdir(f"{out}/{name}")
    alerts_before = _bag(spark.read.parquet(f"{out}/port_scan").collect())
    second = sorted(tuple(r) for r in jobs.export_flows(flows, out).collect())
    assert second == first
    assert _bag(spark.read.parquet(f"{out}/port_scan").collect()) == alerts_before


def test_export_of_header_only_input(spark, tmp_path):
    empty = spark.createDataFrame([], FLOW_SCHEMA)
    rows = jobs.export_flows(empty, str(tmp_path / "empty")).collect()
    assert sorted((r.anomaly_type, r.cases_detected) for r in rows) == [
        ("ddos", 0), ("exfiltration", 0), ("port_scan", 0)]


def test_flow_csv_round_trip(spark, sf_small, tmp_path):
    parsed = parse_timestamp(load_flow_log(spark, sf_small))
    path = str(tmp_path / "csv")
    write_flow_csv(parsed, path)
    back = parse_timestamp(read_flow_csv(spark, path))
    blank_to_null = parsed.select(*[
        F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
        if dict(parsed.dtypes)[c] == "string" else F.col(c) for c in FLOW_COLUMNS])
    assert _bag(back.collect()) == _bag(blank_to_null.collect())
    times = [r.timestamp for r in spark.read.option("header", True).csv(path).collect()]
    known = [t for t in times if t is not None]
    assert known == sorted(known)


def test_quarantine_and_loaded_rows_cover_every_line(spark, sf_small, tmp_path):
    files = load_flow_files(spark, sf_small)
    lines = load_flow_lines(spark, sf_small)
    quarantine = jobs.quarantine_lines(files, lines, str(tmp_path / "flows"), str(tmp_path / "q"))
    loaded = spark.read.parquet(str(tmp_path / "flows"))
    total = jobs.scan_landed_flows(files, lines).count()
    assert loaded.count() + quarantine.count() == total
    assert set(r.reason for r in quarantine.collect()) <= {"field_count", "bad_number", "bad_timestamp"}


def test_archive_replay_is_idempotent(spark, sf_small, tmp_path):
    files = load_flow_files(spark, sf_small)
    lines = load_flow_lines(spark, sf_small)
    path = str(tmp_path / "archive")
    first = _bag(apply_landings(spark, path, files, lines).collect())
    ordered = sorted(files.collect(), key=lambda r: (r.landed_at, r.file_id))
    oldest = spark.createDataFrame([ordered[0]], files.schema)
    replay = _bag(apply_landings(spark, path, oldest, lines).collect())
    assert replay == first
    names = {r.file_name for r in files.collect()}
    archived = read_archive(spark, path)
    assert {r.file_name for r in archived.select("file_name").distinct().collect()} <= names
    newest = {}
    for r in ordered:
        newest[r.file_name] = r.file_id
    assert {r.file_id for r in archived.select("file_id").distinct().collect()} <= set(newest.values())


def test_enrich_ignores_partitioning(spark, sf_small):
    flows = load_flow_log(spark, sf_small)
    a = _bag(enrich_flows(flows).collect())
    b = _bag(enrich_flows(flows.repartition(7)).collect())
    assert a == b


def test_archive_drops_rows_replaced_by_a_header_only_landing(spark, tmp_path):
    import datetime as dt

    # Made-up landings: one file, then a later header-only landing of the same name.
    files = spark.createDataFrame(
        [(1, "s/2026/02/02/flows_0100.csv", "s", dt.datetime(2026, 2, 2, 2, 0)),
         (2, "s/2026/02/02/flows_0100.csv", "s", dt.datetime(2026, 2, 3, 2, 0))],
        "file_id bigint, file_name string, sensor string, landed_at timestamp")
    header = "timestamp,src_ip,dst_ip,src_port,dst_port,protocol,bytes_sent,bytes_received," \
             "duration_ms,packets,flag,label"
    lines = spark.createDataFrame(
        [(1, 1, header), (1, 2, "2026-02-02 01:00:00,10.0.0.1,10.0.0.2,1,2,TCP,3,4,5,6,ACK,normal"),
         (2, 1, header)], "file_id bigint, line_no int, line string")
    path = str(tmp_path / "archive")
    assert apply_landings(spark, path, files.where("file_id = 1"), lines).count() == 1
    assert apply_landings(spark, path, files.where("file_id = 2"), lines).count() == 0
    before = set(pathlib.Path(path).rglob("flows/*.parquet"))
    assert apply_landings(spark, path, files.where("file_id = 1"), lines).count() == 0
    assert before <= set(pathlib.Path(path).rglob("flows/*.parquet"))  # nothing is rewritten


def test_archive_copy_leaves_replaced_rows_behind(spark, sf_small, tmp_path):
    files, lines = load_flow_files(spark, sf_small), load_flow_lines(spark, sf_small)
    # A made-up re-delivery of every file, 30 days later.
    again = files.withColumn("file_id", F.col("file_id") + 10**6).withColumn("landed_at", F.expr("landed_at + INTERVAL 30 DAYS"))
    again_lines = lines.withColumn("file_id", F.col("file_id") + 10**6)
    path, copy = str(tmp_path / "archive"), str(tmp_path / "copy")
    apply_landings(spark, path, files, lines)
    want = _bag(apply_landings(spark, path, again, again_lines).collect())
    assert _bag(copy_archive(spark, path, copy).collect()) == want
    assert spark.read.parquet(f"{copy}/flows").count() == sum(want.values()) < spark.read.parquet(f"{path}/flows").count()
    assert _bag(apply_landings(spark, copy, files, lines).collect()) == want


def test_line_one_is_the_header_even_if_blank(spark, tmp_path):
    # Made-up files: a blank first line, a blank second line, one line alone, nothing at all, and one in several splits.
    line = "2026-02-02 13:00:00,10.0.0.1,10.0.0.2,1,{},TCP,3,4,5,6,ACK,normal\n"
    texts = {"a": "\n" + line.format(1) + line.format(2), "b": "header\n\n" + line.format(3), "c": line.format(4), "d": "",
             "e": "\r\n" + line.format(5), "f": "header\n" + "".join(line.format(n) for n in range(100, 400))}
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text, newline="")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (split, "5000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert sorted(r.dst_port for r in scan_flow_files(spark, str(tmp_path)).collect()) == [1, 2, 3, 5, *range(100, 400)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_export_from_a_folder_of_csv_files(spark, tmp_path):
    # Made-up files for the test: one host probes 60 ports; a stray quote and a carriage return in one line.
    header = ",".join(FLOW_COLUMNS)
    probes = [f"2026-02-02 13:00:00,10.0.0.1,10.0.0.2,1,{p},TCP,3,4,5,6,ACK,port_scan" for p in range(60)]
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "a.csv").write_text("\n".join([header, *probes[:30]]) + "\n")
    (tmp_path / "in" / "deep" / "b.csv").write_text("\n".join([header, *probes[30:]]) + "\n")
    (tmp_path / "in" / "c.csv").write_text(header + "\n" + '2026-02-02 13:00:00,"10.0.0.5,x,1,2\r\n' + probes[0] + "\n")
    (tmp_path / "in" / "d.csv").write_text(header + "\n")
    out = str(tmp_path / "out")
    [alert] = jobs.export_csv_files(spark, str(tmp_path / "in"), out).collect()
    assert (alert.detector, alert.src_ip, alert.hour, alert.distinct_ports, alert.total_connections, alert.label) == (
        "port_scan", "10.0.0.1", 13, 60, 61, "port_scan")
    assert jobs.exported_flows(spark, out).count() == 62
    assert {n: t.count() for n, t in jobs.exported_alerts(spark, out).items()} == {
        "port_scan": 1, "ddos": 0, "exfiltration": 0}
    assert {tuple(r) for r in jobs.read_summary(spark, f"{out}/summary").collect()} == {
        ("port_scan", 1), ("ddos", 0), ("exfiltration", 0)}
    assert spark.read.parquet(f"{out}/quality").count() > 0


def test_headers_are_checked_by_position(spark):
    names = ",".join(FLOW_COLUMNS)
    # Made-up headers for the test, with the wrong columns and extra fields expected of each.
    cases = [(names, 0, 0), ("\ufeff" + names.upper() + "\r", 0, 0), (names + ",", 0, 1), ("", 12, 0),
             (names.replace("src_ip,dst_ip", "dst_ip,src_ip"), 2, 0), (names.replace("flag", " flag"), 1, 0),
             ("timestamp,src_ip", 10, 0)]
    files = spark.createDataFrame([(i, f"f{i}") for i in range(len(cases) + 1)], "file_id bigint, file_name string")
    lines = spark.createDataFrame([(i, n, t) for i, c in enumerate(cases) for n, t in ((1, c[0]), (2, "x"), (3, "\r"))],
                                  "file_id bigint, line_no int, line string")
    got = {r.file_id: (r.wrong_columns, r.extra_fields, r.valid, r.data_lines) for r in check_headers(files, lines).collect()}
    want = {i: (wrong, extra, wrong + extra == 0, 1) for i, (_, wrong, extra) in enumerate(cases)}
    assert got == want | {len(cases): (12, 0, False, 0)}
