"""Reading dirty CSV lines and files: permissive, drop-malformed and fail-fast modes."""

import pytest

from flowsentinel.sources.csv_lines import parse_flow_lines, split_flow_lines
from flowsentinel.sources.csv_files import read_flow_csv

# Made-up flow lines for the test, several deliberately broken.
LINES = [
    '2024-03-11 02:14:07,192.168.1.2,203.10.1.4,51234,443,TCP,2980,22026,300,3,ACK,normal',
    '"2024-03-11 02:14:08","10.0.0.5","203.10.1.4",51235,443,"TCP",1,2,3,4,"ACK,PSH",""',
    '2024-03-11 02:14:09,10.0.0.5,,abc,3000000000,UDP, 7,+8,1.5,0x1B,N/A,normal',
    '2024-03-11 02:14:10,10.0.0.5,203.10.1.4,1,2',
    '2024-03-11 02:14:11,10.0.0.5,203.10.1.4,1,2,TCP,3,4,5,6,SYN,ddos,extra,more',
    'junk,10.0.0.6,203.10.1.4,1,2,TCP,3,4,5,6,SYN,normal',
]


def _lines(spark):
    return spark.createDataFrame([(i + 2, line) for i, line in enumerate(LINES)],
                                 "line_no int, line string")


def test_permissive_keeps_every_line(spark):
    rows = parse_flow_lines(_lines(spark)).collect()
    assert len(rows) == len(LINES)
    quoted = rows[1]
    assert quoted.flag == "ACK,PSH" and quoted.label is None
    bad = rows[2]
    assert bad.dst_ip is None and bad.src_port is None and bad.dst_port is None
    assert (bad.bytes_sent, bad.bytes_received, bad.duration_ms, bad.packets) == (None, 8, None, None)
    assert bad.flag == "N/A"
    short = rows[3]
    assert short.dst_port == 2 and short.protocol is None and short.label is None
    assert rows[4].label == "ddos"
    assert rows[5].timestamp == "junk"


def test_diagnostics(spark):
    flags = [(r.n_fields, r.bad_field_count, r.bad_number, r.bad_timestamp)
             for r in split_flow_lines(_lines(spark)).orderBy("line_no").collect()]
    assert flags == [(12, False, False, False), (12, False, False, False),
                     (12, False, True, False), (5, True, False, False),
                     (14, True, False, False), (12, False, False, True)]


def test_dropmalformed(spark):
    kept = parse_flow_lines(_lines(spark), "DROPMALFORMED").select("src_port").collect()
    assert [r.src_port for r in kept] == [51234, 51235, 1]


def test_failfast(spark):
    with pytest.raises(Exception):
        parse_flow_lines(_lines(spark), "FAILFAST").collect()


def test_unknown_mode(spark):
    with pytest.raises(ValueError):
        parse_flow_lines(_lines(spark), "LENIENT")


def test_file_reader_binds_by_position(spark, tmp_path):
    path = tmp_path / "flows.csv"
    path.write_text("a,b,c,d,e,f,g,h,i,j,k,l\n" + "\n".join(LINES[:2]) + "\n")
    rows = read_flow_csv(spark, str(path)).collect()
    assert [r.src_port for r in rows] == [51234, 51235]
    assert rows[1].flag == "ACK,PSH"


def test_header_only_file(spark, tmp_path):
    path = tmp_path / "empty.csv"
    path.write_text("timestamp,src_ip,dst_ip,src_port,dst_port,protocol,bytes_sent,"
                    "bytes_received,duration_ms,packets,flag,label\n")
    assert read_flow_csv(spark, str(path)).count() == 0


def test_file_reader_strict_mode_drops_malformed_lines(spark, tmp_path):
    path = tmp_path / "mixed.csv"
    path.write_text("h\n" + "\n".join(LINES) + "\n")
    permissive = read_flow_csv(spark, str(path)).count()
    # Reading all twelve columns, so Spark checks every field of every line.
    strict = read_flow_csv(spark, str(path), mode="DROPMALFORMED").collect()
    assert permissive == len(LINES)
    assert sorted(r.src_port for r in strict) == [1, 51234, 51235]
