"""Random dirty CSV lines: the Spark parser agrees with the plain-Python reading."""

import collections

from hypothesis import given, settings
from hypothesis import strategies as st

from flowsentinel.sources.csv_lines import split_flow_lines
from tests import brute

# Made-up field values of the kinds collectors produce, broken ones included.
TEXT = st.sampled_from(["10.0.0.1", " 192.168.1.2", "TCP", "tcp", "N/A", "ACK", "normal",
                        "2026-02-02 01:00:00", "2026-02-30 01:00:00", "junk", "x y", ""])
NUMBER = st.sampled_from(["0", "443", "-1", "+7", "70000", "3000000000", "99999999999999999999",
                          "abc", "1.5", "0x1BB", " 5", "", "2147483647", "-2147483648"])
QUOTED = st.sampled_from(['"ACK,PSH"', '""', '"TCP"', '"2026-02-02 01:00:00"', '"a,b,c"'])


def field(i):
    plain = NUMBER if i in (3, 4, 6, 7, 8, 9) else TEXT
    return st.one_of(plain, QUOTED)


@st.composite
def line(draw):
    n = draw(st.integers(min_value=1, max_value=15))
    text = ",".join(draw(field(i)) for i in range(n))
    return text + draw(st.sampled_from(["", "", "\r"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(line(), min_size=1, max_size=12))
def test_parser_matches_plain_python(spark, lines):
    data = [(i + 2, raw[:-1] if raw.endswith("\r") else raw) for i, raw in enumerate(lines)]
    data = [(n, text) for n, text in data if text != ""]
    if not data:
        return
    df = spark.createDataFrame(data, "line_no int, line string")
    got = {r.line_no: (tuple(r[c] for c in brute.COLUMNS), r.n_fields, r.bad_number)
           for r in split_flow_lines(df).collect()}
    for n, text in data:
        row, fields, bad = brute.parse(text)
        assert got[n] == (tuple(row[c] for c in brute.COLUMNS), fields, bad), text
