"""Grammar edge cases, each a one-change variant of a base line, and a
brute-force comparison with a plain-Python implementation of the grammar."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from compare import data_dir
from hotspot_analytics.operators import parsing as P
from line_scanner import scan

# An invented firewall line for the tests.
BASE = ("Mar 14 09:26:53 cafe.example.net srcnat: in:lan1 out:wan0, connection-state:new "
        "src-mac 02:00:00:00:00:2a, proto TCP (SYN), 10.1.0.42:50123->203.0.113.7:443, len 60")

# (case, line, strict outcome, lenient outcome); "ok" means the line parses.
CASES = [
    ("base", BASE, "ok", "ok"),
    ("padded day", BASE.replace("Mar 14", "Mar  4"), "ok", "ok"),
    ("outer whitespace", "\t" + BASE + "\r", "ok", "ok"),
    ("trailing text", BASE + " extra", "ok", "ok"),
    ("no flags", BASE.replace("TCP (SYN)", "UDP"), "ok", "ok"),
    ("upper-case mac", BASE.replace("2a,", "2A,"), "ok", "ok"),
    ("large port", BASE.replace(":50123->", ":70000->"), "ok", "ok"),
    ("blank", "   \t ", "blank", "blank"),
    ("spaced interface", BASE.replace("out:wan0,", "out:(unknown 0),"), "format", "ok"),
    ("missing commas", BASE.replace("(SYN),", "(SYN)").replace(":443,", ":443"), "format", "ok"),
    ("several flags", BASE.replace("TCP (SYN)", "TCP (ACK,FIN)"), "format", "format"),
    ("several states", BASE.replace("new src-mac", "established,snat src-mac"), "format", "format"),
    ("icmp", BASE.replace("TCP (SYN), 10.1.0.42:50123->203.0.113.7:443",
                          "ICMP (type 8, code 0), 10.1.0.42->203.0.113.7"), "format", "format"),
    ("nat clause", BASE.replace(", len", ", NAT (10.1.0.42:1->1.2.3.4:2), len"), "format", "format"),
    ("other chain", BASE.replace("srcnat:", "dstnat:"), "format", "format"),
    ("no mac", BASE.replace("src-mac 02:00:00:00:00:2a, ", ""), "format", "format"),
    ("priority prefix", "<134>" + BASE, "format", "format"),
    ("unknown month", BASE.replace("Mar 14", "Tem 14"), "timestamp", "timestamp"),
    ("lower-case month", BASE.replace("Mar 14", "mar 14"), "ok", "ok"),
    ("leap day", BASE.replace("Mar 14", "Feb 29"), "timestamp", "timestamp"),
    ("hour 24", BASE.replace("09:26:53", "24:26:53"), "timestamp", "timestamp"),
    ("second 60", BASE.replace("09:26:53", "09:26:60"), "timestamp", "timestamp"),
    ("no ports", BASE.replace("10.1.0.42:50123->203.0.113.7:443", "10.1.0.42->203.0.113.7"),
     "endpoints", "endpoints"),
    ("ipv6", BASE.replace("10.1.0.42:50123->203.0.113.7:443",
                          "[2001:db8::1]:5->[2001:db8::2]:443"), "endpoints", "endpoints"),
    ("separator inside", BASE + " \u0001 junk", "ok", "ok"),
]


def _lines(spark, rows):
    data = [("/logs/a/x.log", "a", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), i + 1, r)
            for i, r in enumerate(rows)]
    return spark.createDataFrame(
        data, "file string, directory string, mtime timestamp, line_no bigint, line string")


@pytest.mark.parametrize("lenient", [False, True])
def test_edge_cases(spark, lenient):
    lines = _lines(spark, [c[1] for c in CASES])
    got = {r["line_no"]: r["parse_status"]
           for r in P.parse_stage(lines, 2023, lenient=lenient).collect()}
    for i, (name, _, strict, tolerant) in enumerate(CASES):
        assert got[i + 1] == (tolerant if lenient else strict), name


def test_base_line_fields(spark):
    row = P.parse_connections(_lines(spark, [BASE]), 2024).collect()[0]
    assert row["timestamp"] == dt.datetime(2024, 3, 14, 9, 26, 53)
    assert (row["hotspot_name"], row["in_interface"], row["out_interface"]) == (
        "cafe.example.net", "lan1", "wan0")
    assert (row["connection_state"], row["src_mac"], row["protocol"]) == (
        "new", "02:00:00:00:00:2a", "TCP (SYN)")
    assert (row["src_ip"], row["src_port"], row["dst_ip"], row["dst_port"], row["packet_size"]) == (
        "10.1.0.42", 50123, "203.0.113.7", 443, 60)
    assert row["raw_line"] == BASE


def test_refusals(spark):
    rows = [BASE.replace("10.1.0.42:", "10.1.0.300:"),
            BASE.replace("TCP (SYN)", "UDPLITE (X)"),
            BASE.replace("len 60", "len 99999999999"),
            BASE]
    parsed = P.parse_connections(_lines(spark, rows), 2024)
    got = {r["line_no"]: r["reject_reason"] for r in P.validate_connections(parsed).collect()}
    assert got == {1: "invalid_ip", 2: "too_long", 3: "overflow", 4: None}


def test_lenient_longest_protocol(spark):
    line = BASE.replace("(SYN),", "(SYN)").replace(":443,", ":443")
    row = P.parse_connections(_lines(spark, [line]), 2024, lenient=True).collect()[0]
    assert row["protocol"] == "TCP (SYN)"
    assert row["dst_port"] == 443


def test_blank_values_and_long_junk(spark):
    blank_protocol = BASE.replace("proto TCP (SYN),", "proto  ,")
    blank_pair = BASE.replace(" 10.1.0.42:50123->203.0.113.7:443,", "  ,")
    assert "proto  ," in blank_protocol and "  , len" in blank_pair
    status = [r["parse_status"] for r in P.parse_stage(_lines(spark, [blank_protocol, blank_pair]), 2025)
              .orderBy("line_no").collect()]
    assert status == ["ok", "endpoints"]
    junk = BASE[:BASE.index("TCP")] + "x y " * 8_000
    start = time.perf_counter()
    assert P.parse_stage(_lines(spark, [junk]), 2025, lenient=True).first()["parse_status"] == "format"
    assert time.perf_counter() - start < 5


def test_matches_scanner_on_table(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/log_lines.parquet")
    got = {(r["file"], r["line_no"]): r["parse_status"]
           for r in P.parse_stage(lines, 2025).select("file", "line_no", "parse_status").collect()}
    for r in lines.collect():
        assert got[(r["file"], r["line_no"])] == scan(r["line"])[0], r["line"]


def test_year_inferred_from_reference_date(spark):
    rows = [BASE.replace("Mar 14", "Dec 31"), BASE.replace("Mar 14", "Jan  2")]
    got = sorted(r["timestamp"] for r in
                 P.parse_connections(_lines(spark, rows), dt.date(2025, 1, 5)).collect())
    assert [t.date() for t in got] == [dt.date(2024, 12, 31), dt.date(2025, 1, 2)]
