"""Queries about hosts over time, against reference SQL and plain versions."""

import os
from collections import Counter
from itertools import combinations

import pytest

from flowsentinel.operators import sweeps
from flowsentinel.plans import hosts as q
from flowsentinel.plans.common import parsed_flow_log
from flowsentinel.schema import FLOW_SCHEMA
from flowsentinel.session import materialize
from flowsentinel.streaming.sessions import run_pair_sessions
from flowsentinel.streaming.sources import stream_table
from tests.conftest import _key, assert_same_rows, data_root, rows_of

CASES = [
    (q.open_connections, q.OPEN_CONNECTIONS_SQL),
    (q.port_scans_within_a_day, q.PORT_SCANS_WITHIN_A_DAY_SQL),
    (q.host_pair_sessions, q.HOST_PAIR_SESSIONS_SQL),
    (q.streamed_pair_sessions, q.HOST_PAIR_SESSIONS_SQL),
    (q.heavy_prefixes, q.HEAVY_PREFIXES_SQL),
    (q.shifted_sources, q.SHIFTED_SOURCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    folder = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, folder), sql, folder)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_totals_carry_over_slices(spark, width):
    rows = [(host, at, (at * 7) % 5 - 2) for host in "ab" for at in range(0, 60, 3)]
    changes = materialize(spark.createDataFrame(rows, "host string, at long, n long"), "test-changes")
    want, totals = [], Counter()
    for host, at, n in rows:
        totals[host] += n
        want.append((host, at, n, at + 3 if at < 57 else None, totals[host]))
    assert rows_of(sweeps.running_totals(changes, "host", ["n"], width)) == sorted(want, key=_key)


def test_port_sets_equal_plain_counting(spark, sf_mid):
    baskets = {}
    for row in parsed_flow_log(spark, sf_mid).dropna(subset=["timestamp", "src_ip", "dst_port"]).collect():
        baskets.setdefault((row.src_ip, row.timestamp.replace(minute=0, second=0)), set()).add(row.dst_port)
    baskets = [b for b in baskets.values() if len(b) > 1]
    single = Counter(port for b in baskets for port in b)
    kept = [sorted(port for port in b if single[port] * 100 >= len(baskets)) for b in baskets]
    want, size = {}, 2
    while True:
        found = {s: n for s, n in Counter(s for b in kept for s in combinations(b, size)).items() if n * 100 >= len(baskets)}
        if not found:
            break
        want |= found
        size += 1
    got = {tuple(r.ports): (r.baskets, r.share) for r in q.common_port_sets(spark, sf_mid).collect()}
    assert want and got == {s: (n, n / len(baskets)) for s, n in want.items()}


def test_centrality_equals_a_plain_solution(spark, sf_mid):
    edges = {(r.src_ip, r.dst_ip) for r in parsed_flow_log(spark, sf_mid).select("src_ip", "dst_ip").distinct().collect()
             if None not in tuple(r) and r.src_ip != r.dst_ip}
    nodes, out, into = sorted({n for e in edges for n in e}), Counter(u for u, _ in edges), Counter(v for _, v in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(150):
        idle = sum(scores[n] for n in nodes if not out[n])
        step = dict.fromkeys(nodes, (0.15 + 0.85 * idle) / len(nodes))
        for u, v in edges:
            step[v] += 0.85 * scores[u] / out[u]
        scores = step
    got = q.host_centrality(spark, sf_mid).collect()
    assert sorted(r.address for r in got) == nodes and abs(sum(r.score for r in got) - 1) < 1e-9
    for r in got:
        assert abs(r.score / scores[r.address] - 1) < 1e-3
        assert (r.in_peers, r.out_peers) == (into[r.address], out[r.address])


def test_late_flows_join_sessions_over_restarts(spark, tmp_path):
    # Made-up flows of one pair; the third stretch arrives last and closes the gap between the first two.
    def flows(*times):
        return spark.createDataFrame(
            [(f"2026-02-02 {t}", "10.0.0.1", "10.0.0.2", 1, 2, "TCP", 100, None, 1, 1, "ACK", "normal") for t in times], FLOW_SCHEMA)

    table, checkpoint, source = (str(tmp_path / name) for name in ("table", "checkpoint", "flow_log.parquet"))

    def land_and_read(*times):
        flows(*times).coalesce(1).write.mode("append").parquet(source)
        found = run_pair_sessions(stream_table(spark, str(tmp_path), "flow_log"), table, checkpoint)
        return sorted((f"{r.session_start:%H:%M:%S}", f"{r.session_end:%H:%M:%S}", r.flows, r.bytes_sent, r.bytes_received)
                      for r in found.collect())

    assert land_and_read("10:00:00", "10:30:00") == [("10:00:00", "10:30:00", 2, 200, 0)]
    assert land_and_read("11:00:01") == [("10:00:00", "10:30:00", 2, 200, 0), ("11:00:01", "11:00:01", 1, 100, 0)]
    assert land_and_read("10:45:00") == [("10:00:00", "11:00:01", 4, 400, 0)]
