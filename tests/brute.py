"""Plain-Python statements of the landed-file rules, for checking the Spark jobs.

They read the small test tables into memory and apply the rules line by
line with the standard csv module; they are only meant for tiny inputs.
"""

from __future__ import annotations

import csv
import datetime as dt
import re

import pyarrow.parquet as pq

COLUMNS = ["timestamp", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "bytes_sent",
           "bytes_received", "duration_ms", "packets", "flag", "label"]
INT_BITS = {"src_port": 32, "dst_port": 32, "bytes_sent": 64, "bytes_received": 64,
            "duration_ms": 32, "packets": 32}
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parse_time(text):
    if text is None or not _TS.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def number(text, bits):
    if text is None:
        return None
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    lim = 1 << (bits - 1)
    return v if -lim <= v < lim else None


def split(line):
    return next(csv.reader([line], quotechar='"')) if line else [""]


def parse(line):
    """(row dict, n_fields, bad_number) of one data line."""
    fields = split(line)
    row = {}
    bad_number = False
    for i, c in enumerate(COLUMNS):
        raw = fields[i] if i < len(fields) else None
        if raw == "":
            raw = None
        if c in INT_BITS:
            v = number(raw, INT_BITS[c])
            if raw is not None and v is None:
                bad_number = True
            row[c] = v
        else:
            row[c] = raw
    return row, len(fields), bad_number


def data_lines(lines):
    """file_id -> [(line_no, line)] of non-blank lines after the header."""
    out = {}
    for r in lines:
        if r["line_no"] <= 1:
            continue
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if text == "":
            continue
        out.setdefault(r["file_id"], []).append((r["line_no"], text))
    return out


def latest_landings(files):
    best = {}
    for f in files:
        key = (f["landed_at"], f["file_id"])
        if f["file_name"] not in best or key > best[f["file_name"]][0]:
            best[f["file_name"]] = (key, f)
    return [v[1] for v in best.values()]


def scan(folder, strict=False):
    files = table(folder, "flow_files")
    by_file = data_lines(table(folder, "flow_csv_lines"))
    rows = []
    for f in latest_landings(files):
        for _, line in by_file.get(f["file_id"], []):
            row, n, bad = parse(line)
            if strict and (n != 12 or bad):
                continue
            rows.append(tuple(row[c] for c in COLUMNS))
    return rows
