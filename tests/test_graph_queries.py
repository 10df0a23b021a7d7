"""Graph queries against plain-Python union-find and breadth-first search."""

import collections
import os

import pytest

from flowsentinel.plans import detection, graphs
from tests import brute
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_host_graph_components(spark, folder):
    rows = brute.table(folder, "flow_log")
    nodes = {r[c] for r in rows for c in ("src_ip", "dst_ip") if r[c] is not None}
    edges = [(r["src_ip"], r["dst_ip"]) for r in rows
             if r["src_ip"] is not None and r["dst_ip"] is not None]
    want = _components(nodes, edges)
    got = {r.address: (r.component, r.component_size)
           for r in graphs.address_components(spark, folder).collect()}
    assert got == want


def test_scanner_reach(spark, folder):
    seeds = {r.src_ip for r in detection.port_scan_alerts(spark, folder).collect()
             if r.src_ip is not None}
    rows = brute.table(folder, "flow_log")
    out = collections.defaultdict(set)
    for r in rows:
        if r["src_ip"] is not None and r["dst_ip"] is not None:
            out[r["src_ip"]].add(r["dst_ip"])
    best = {}
    reach = collections.defaultdict(set)
    for s in seeds:
        dist = {s: 0}
        frontier = [s]
        for hop in (1, 2, 3):
            nxt = []
            for u in frontier:
                for v in out[u]:
                    if v not in dist:
                        dist[v] = hop
                        nxt.append(v)
            frontier = nxt
        for node, d in dist.items():
            best[node] = min(best.get(node, d), d)
            reach[node].add(s)
    want = {n: (best[n], len(reach[n])) for n in best}
    got = {r.address: (r.hops, r.seeds) for r in graphs.scanner_reach(spark, folder).collect()}
    assert got == want


def test_scan_campaigns_cover_every_alert_source(spark, folder):
    alerts = detection.calendar_hour_port_scan_alerts(spark, folder).collect()
    sources = {r.src_ip for r in alerts if r.src_ip is not None}
    got = graphs.scan_campaign_groups(spark, folder).collect()
    assert {r.src_ip for r in got} == sources
    per_source = collections.Counter(r.src_ip for r in alerts if r.src_ip is not None)
    by_campaign = collections.defaultdict(list)
    for r in got:
        by_campaign[r.campaign].append(r)
        assert r.campaign <= r.src_ip
    for campaign, members in by_campaign.items():
        assert campaign == min(m.src_ip for m in members)
        assert all(m.sources == len(members) for m in members)
        assert all(m.alerts == sum(per_source[x.src_ip] for x in members) for m in members)
