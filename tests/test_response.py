"""Triage, incidents, block lists and shareable flows, against reference SQL and plain versions."""

import ipaddress
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowsentinel.operators import blocking, pseudonyms


def _plain_incidents(enriched):
    """(detector, src, dst, start) -> (first, last, members, hosts) by comparing every pair of alerts."""
    groups = defaultdict(list)
    for r in enriched.where("timestamp IS NOT NULL").collect():
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        groups["port_scan", r.src_ip, None, hour].append(r)
        if r.is_off_hours == 1:
            groups["ddos", None, r.dst_ip, hour].append(r)
            if r.is_internal_src == 1:
                groups["exfiltration", r.src_ip, r.dst_ip, hour.replace(hour=0)].append(r)

    def total(rows, column):
        return sum(getattr(r, column) or 0 for r in rows)

    def alarming(name, rows):
        if name == "port_scan":
            return len({r.dst_port for r in rows} - {None}) > 50
        if name == "ddos":
            return (len({r.src_ip for r in rows} - {None}) > 400 and total(rows, "bytes_sent") > 1_000_000
                    and total(rows, "bytes_received") == 0 and any(r.bytes_received is not None for r in rows))
        return total(rows, "bytes_sent") > 100_000_000 and total(rows, "ratio_bytes") / len(rows) > 100

    alerts = {k: (min(r.timestamp for r in rows), max(r.timestamp for r in rows),
                  {h for r in rows for h in (r.src_ip, r.dst_ip)} - {None})
              for k, rows in groups.items() if alarming(k[0], rows)}
    found, left = {}, set(alerts)
    while left:
        members, todo = set(), [left.pop()]
        while todo:
            at = todo.pop()
            members.add(at)
            first, last, hosts = alerts[at]
            near = {o for o in left if hosts & alerts[o][2] and alerts[o][0] - last <= timedelta(hours=24)
                    and first - alerts[o][1] <= timedelta(hours=24)}
            left -= near
            todo += near
        whole = (min(alerts[m][0] for m in members), max(alerts[m][1] for m in members), frozenset(members),
                 len(set().union(*(alerts[m][2] for m in members))))
        found |= {m: (*alerts[m][:2], *whole) for m in members}
    return found


def _assert_incidents(found, enriched):
    rows, members = found.collect(), defaultdict(set)
    for r in rows:
        members[r.incident].add((r.detector, r.src_ip, r.dst_ip, r.alert_start))
    got = {(r.detector, r.src_ip, r.dst_ip, r.alert_start): (
        r.first_flow, r.last_flow, r.incident_start, r.incident_end, frozenset(members[r.incident]), r.incident_hosts)
        for r in rows}
    assert len(got) == len(rows) and got == _plain_incidents(enriched)
    assert all(r.incident_alerts == len(members[r.incident]) for r in rows)
    return got


def _scan(source, target, at):
    return [(f"{at:%Y-%m-%d %H:%M:%S}", source, target, 1, port, "TCP", 1, 1, 1, 1, "SYN", "port_scan") for port in range(51)]


def test_blocks_hold_attackers_alone(spark, tmp_path):
    # Made-up flows: attackers .0 to .3 and .200 of one network with a bystander at .5, and one alone in its network.
    attackers = [f"198.18.7.{n}" for n in (0, 1, 2, 3, 200)] + ["203.0.113.9"]
    flows = spark.createDataFrame(
        [(a, "198.18.7.5") for a in attackers] * 2 + [(" 198.18.7.201", None), ("198.18.7.0201", "::1")], "src_ip string, dst_ip string")
    marked = spark.createDataFrame([(a,) for a in attackers], "src_ip string")
    path = str(tmp_path / "blocks")
    got = {tuple(r) for r in blocking.firewall_block_list(flows, marked, path).collect()}
    assert got == {("198.18.7.0/30", 4, 8), ("198.18.7.128/25", 1, 2), ("203.0.113.0/24", 1, 2)}
    assert {r.value for r in spark.read.text(path).collect()} == {block for block, _, _ in got}


def test_pseudonyms_keep_shared_bits(spark):
    texts = ["10.0.0.1", "10.0.0.2", "10.0.1.1", "10.128.0.1", "192.168.1.10", "192.168.1.11", "0.0.0.0", "255.255.255.255",
             " 10.0.0.1", "10.0.0.01", "::1", "", "10.0.0.256", "10.0.0.1\n"]
    flows = spark.createDataFrame([(a, b) for a in texts for b in texts] + [(None, None)], "src_ip string, dst_ip string")
    names = {}
    for real, got in zip(flows.collect(), pseudonyms.pseudonymize(flows, "a key made up for the test").collect()):
        for text, name in zip(real, got):
            assert names.setdefault(text, name) == name
    assert names.pop(None) is None and len(set(names.values())) == len(texts)
    numbers = {t: int(ipaddress.IPv4Address(names[t])) for t in texts[:8]}
    for a in numbers:
        for b in numbers:
            real = int(ipaddress.IPv4Address(a)) ^ int(ipaddress.IPv4Address(b))
            assert real.bit_length() == (numbers[a] ^ numbers[b]).bit_length()
    for text in texts[8:]:
        with pytest.raises(ValueError):
            ipaddress.IPv4Address(names[text])
    other = pseudonyms.pseudonymize(flows, "another one").where(F.col("src_ip").isin(list(names.values())))
    assert other.count() == 0


def test_pseudonyms_stay_the_same_under_a_key(spark):
    """Data published before must go on matching; addresses and key are made up."""
    texts = ["10.0.0.1", "192.168.1.10", "255.255.255.255", "::1", "", "é", None]
    flows = spark.createDataFrame([(t,) for t in texts], "src_ip string")
    got = pseudonyms.pseudonymize(flows.coalesce(1), "made up", ("src_ip",))
    assert [r.src_ip for r in got.collect()] == [
        "66.44.107.117", "179.152.241.151", "156.145.219.3",
        "host-22603bd306a76f902eff0947c83e07fe67529235bdc654e78a549c650acee8fe",
        "host-4887908e9ab94f019bcf272ef728c1fec5b969017a3f4ec78ca4db3d64a9737e",
        "host-083317b1a7c195ea88e01def4f69389881b62e424728710f0cc0b592196f3462", None]
    # One step per bit would make an expression that Spark can't compile and evaluates a thousand times slower.
    assert len(got._jdf.queryExecution().optimizedPlan().toString()) < 2_000
