"""Streaming jobs: restarts resume without loss or repeats, late rows count,
and a watermark drops rows that arrive after their window closed."""

import collections
import datetime as dt
import os
from functools import partial

from pyspark.sql import functions as F

from flowsentinel.operators import detectors as det
from flowsentinel.operators.enrich import enrich_flows
from flowsentinel.plans import streams
from flowsentinel.schema import FLOW_COLUMNS, FLOW_SCHEMA
from flowsentinel.sources.tables import load_flow_files, load_flow_lines, load_flow_log
from flowsentinel.streaming import detectors as sdet
from flowsentinel.streaming.ingest import (
    read_ingested_files, run_enriched_flow_sink, run_landed_file_ingest, start_landed_file_ingest,
)
from flowsentinel.streaming.sources import run_to_end, stream_table
from flowsentinel.streaming.traffic import run_watermarked_traffic
from tests.conftest import assert_same_rows


def _bag(rows):
    return collections.Counter(tuple(r) for r in rows)


def _stage(df, folder, part):
    """Drop one more flow_log file into the folder the stream watches."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging-{part}")
    [name] = [f for f in os.listdir(f"{folder}/staging-{part}") if f.endswith(".parquet")]
    os.rename(f"{folder}/staging-{part}/{name}", f"{folder}/flow_log-{part}.parquet")


def _halves(spark, sf_small):
    flows = load_flow_log(spark, sf_small).withColumn("_h", F.xxhash64(*FLOW_COLUMNS) % 2 == 0)
    return flows.where("_h").drop("_h"), flows.where("NOT _h").drop("_h"), flows.drop("_h")


def test_stream_detector_restart_equals_batch(spark, sf_small, tmp_path):
    source = str(tmp_path / "source")
    first, second, whole = _halves(spark, sf_small)
    _stage(first, source, 1)
    state = str(tmp_path / "state")
    sdet.run_stream_detector(stream_table(spark, source, "flow_log"), "ddos", state)
    _stage(second, source, 2)
    got = sdet.run_stream_detector(stream_table(spark, source, "flow_log"), "ddos", state)
    want = det.detect_ddos(enrich_flows(whole), time_key="window_start", ordered=False)
    assert _bag(got.collect()) == _bag(want.select(*got.columns).collect())


def test_port_scan_stream_counts_late_rows(spark, sf_small, tmp_path):
    source = str(tmp_path / "source")
    flows = load_flow_log(spark, sf_small)
    newest_first = flows.withColumn("_late", F.col("timestamp") < "2026-02-15")
    _stage(newest_first.where("NOT _late OR _late IS NULL").drop("_late"), source, 1)
    state = str(tmp_path / "state")
    sdet.run_stream_detector(stream_table(spark, source, "flow_log"), "port_scan", state)
    _stage(newest_first.where("_late").drop("_late"), source, 2)
    got = sdet.run_stream_detector(stream_table(spark, source, "flow_log"), "port_scan", state)
    want = det.detect_port_scan(enrich_flows(flows), time_key="window_start", ordered=False)
    assert _bag(got.collect()) == _bag(want.select(*got.columns).collect())


def test_enriched_sink_restart_has_no_repeats(spark, sf_small, tmp_path):
    source = str(tmp_path / "source")
    first, second, whole = _halves(spark, sf_small)
    _stage(first, source, 1)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    run_enriched_flow_sink(stream_table(spark, source, "flow_log"), table, ckpt)
    run_enriched_flow_sink(stream_table(spark, source, "flow_log"), table, ckpt)
    _stage(second, source, 2)
    got = run_enriched_flow_sink(stream_table(spark, source, "flow_log"), table, ckpt)
    assert _bag(got.collect()) == _bag(enrich_flows(whole).collect())


def test_landed_ingest_once_per_name(spark, sf_small, tmp_path):
    files = load_flow_files(spark, sf_small)
    lines = partial(load_flow_lines, folder=sf_small)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    stream = stream_table(spark, sf_small, "flow_files")
    got = run_landed_file_ingest(stream, lines, table, ckpt)
    again = run_landed_file_ingest(stream_table(spark, sf_small, "flow_files"), lines, table, ckpt)
    assert got.count() == again.count()
    from flowsentinel.sources.csv_lines import first_landings, landed_lines, parse_flow_lines
    want = parse_flow_lines(landed_lines(lines(spark), first_landings(files))).count()
    assert again.count() == want


def test_watermark_drops_rows_after_their_window_closed(spark, tmp_path):
    source = str(tmp_path / "source")
    base = dt.datetime(2026, 2, 2, 10, 0, 0)

    def rows(times):
        # Made-up flows for the test: one source, one destination, given start times.
        data = [(t.strftime("%Y-%m-%d %H:%M:%S"), "10.0.0.1", "10.0.0.2", 1, 2, "TCP", 100, 1, 1, 1,
                 "ACK", "normal") for t in times]
        return spark.createDataFrame(data, FLOW_SCHEMA)

    _stage(rows([base, base + dt.timedelta(hours=5)]), source, 1)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    run_watermarked_traffic(stream_table(spark, source, "flow_log"), table, ckpt, "1 hour")
    # A flow for the 10:00 window arriving after the watermark passed 14:00 is dropped.
    _stage(rows([base + dt.timedelta(minutes=5), base + dt.timedelta(hours=9)]), source, 2)
    got = run_watermarked_traffic(stream_table(spark, source, "flow_log"), table, ckpt, "1 hour")
    flows = {r.window_start: r.flows for r in got.collect()}
    assert flows.get(dt.datetime(2026, 2, 2, 10, 0)) == 1


def test_summary_is_maintained_across_restarts(spark, sf_small, tmp_path):
    source = str(tmp_path / "source")
    first, second, whole = _halves(spark, sf_small)
    summary = str(tmp_path / "summary")

    def run():
        for name in ("port_scan", "ddos", "exfiltration"):
            sdet.run_stream_detector(stream_table(spark, source, "flow_log"), name,
                                     str(tmp_path / name), summary)
        return {r.anomaly_type: r.cases_detected for r in sdet.detection_summary(spark, summary).collect()}

    _stage(first, source, 1)
    run()
    _stage(second, source, 2)
    got = run()
    enriched = enrich_flows(whole)
    want = {
        "port_scan": det.detect_port_scan(enriched, time_key="window_start", ordered=False).count(),
        "ddos": det.detect_ddos(enriched, time_key="window_start", ordered=False).count(),
        "exfiltration": det.detect_exfiltration(enriched, time_key="night", ordered=False).count(),
    }
    assert got == want


# Made-up landings for the tests: file id, name, sensor and the day it landed.
LANDING = "file_id bigint, file_name string, sensor string, landed_at timestamp"
LINE = "file_id bigint, line_no int, line string"


def _land(spark, folder, file_id, name, day, data_lines):
    """Add a file's lines, then its landing, to the tables a running stream watches."""
    lines = ["header"] + [f"2026-02-02 01:00:00,10.0.0.{file_id},10.0.0.9,1,{i},TCP,3,4,5,6,ACK,normal"
                          for i in range(data_lines)]
    spark.createDataFrame([(file_id, i + 1, line) for i, line in enumerate(lines)], LINE).coalesce(1).write.mode(
        "append").parquet(f"{folder}/flow_csv_lines.parquet")
    spark.createDataFrame([(file_id, name, "s", dt.datetime(2026, 2, day))], LANDING).coalesce(1).write.mode(
        "append").parquet(f"{folder}/flow_files.parquet")


def test_files_that_land_while_the_ingest_runs_arrive_once(spark, tmp_path):
    folder, table, ckpt = (str(tmp_path / n) for n in ("source", "table", "ckpt"))

    def start(available_now):
        return start_landed_file_ingest(stream_table(spark, folder, "flow_files"), partial(load_flow_lines, folder=folder),
                                        table, ckpt, available_now)

    def rows():
        return collections.Counter(r.file_name for r in read_ingested_files(spark, table).collect())

    _land(spark, folder, 1, "a.csv", 3, 2)
    query = start(available_now=False)
    query.processAllAvailable()
    _land(spark, folder, 2, "b.csv", 4, 3)
    _land(spark, folder, 3, "a.csv", 5, 2)  # delivered again
    query.processAllAvailable()
    query.stop()
    assert rows() == {"a.csv": 2, "b.csv": 3}
    _land(spark, folder, 4, "c.csv", 6, 1)
    start(available_now=True).awaitTermination()
    assert rows() == {"a.csv": 2, "b.csv": 3, "c.csv": 1}


def test_ingest_of_header_only_files_gives_an_empty_table(spark, tmp_path):
    folder = str(tmp_path / "source")
    _land(spark, folder, 1, "a.csv", 3, 0)
    got = run_landed_file_ingest(stream_table(spark, folder, "flow_files"), partial(load_flow_lines, folder=folder),
                                 str(tmp_path / "table"), str(tmp_path / "ckpt"))
    assert got.count() == 0


def test_summary_is_zero_when_no_flow_passes_a_row_filter(spark, tmp_path):
    source, summary = str(tmp_path / "source"), str(tmp_path / "summary")
    # A made-up flow at noon, which the off-hours filter drops.
    noon = [("2026-02-02 12:00:00", "10.0.0.1", "10.0.0.2", 1, 2, "TCP", 100, 1, 1, 1, "ACK", "normal")]
    _stage(spark.createDataFrame(noon, FLOW_SCHEMA), source, 1)
    for name in ("port_scan", "ddos", "exfiltration"):
        sdet.run_stream_detector(stream_table(spark, source, "flow_log"), name, str(tmp_path / name), summary)
    assert {r.cases_detected for r in sdet.detection_summary(spark, summary).collect()} == {0}


def test_ranking_matches_the_calendar_alerts(spark, sf_mid):
    assert_same_rows(streams.strongest_stream_alerts(spark, sf_mid), streams.STRONGEST_STREAM_ALERTS_SQL, sf_mid)


def test_an_undone_alert_leaves_the_ranking(spark, tmp_path):
    # Made-up flows: two hosts are flooded at night by 401 and 402 sources; later the stronger case turns out answered.
    def flow(src, dst, received):
        return ("2026-02-02 01:00:00", f"203.0.{src // 250}.{src % 250}", dst, 1, 80, "TCP", 5000, received, 5, 6, "SYN", "ddos")

    def run(rows, part):
        typed = spark.createDataFrame(rows, FLOW_SCHEMA)
        _stage(typed, source, part)
        run_to_end(sdet.start_stream_detector(stream_table(spark, source, "flow_log"), sdet.DDOS, str(tmp_path / "state"),
                                              ranking_dir=ranking))
        return [(r.rank, r.dst_ip, r.measure) for r in sdet.top_stream_alerts(spark, ranking).orderBy("rank").collect()]

    source, ranking = str(tmp_path / "source"), str(tmp_path / "ranking")
    floods = [flow(i, "10.0.0.1", 0) for i in range(401)] + [flow(i, "10.0.0.2", 0) for i in range(402)]
    assert run(floods, 1) == [(1, "10.0.0.2", 402), (2, "10.0.0.1", 401)]
    assert run([flow(1, "10.0.0.2", 9)], 2) == [(1, "10.0.0.1", 401)]
    assert run([flow(1, "10.0.0.1", 9)], 3) == []
