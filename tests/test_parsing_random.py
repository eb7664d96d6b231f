"""Randomised lines: the Spark parser agrees with a field-by-field scanner on
every status and field of both grammars."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hotspot_analytics.operators import parsing as P
from line_scanner import scan

def random_line(rng: random.Random) -> str:
    def ws():
        return rng.choice([" ", " ", " ", "  ", "\t", " \t "])

    month = rng.choice(["Jan", "Feb", "May", "Jun", "jun", "MAY", "Haz", "Şub", "Ma1", "Sep"])
    day = rng.choice(["1", " 2", "02", "29", "30", "31", "0", "7"])
    clock = rng.choice(["09:26:53", "23:59:59", "24:00:00", "12:60:00", "00:00:60", "7:00:00"])
    host = rng.choice(["cafe.example.net", "İSKELE", "hotspot_1", "a,b", "x y"])
    out = rng.choice(["wan0,", "wan0", "(unknown 0),", "(unknown 0)", "pppoe-out1,"])
    state = rng.choice(["new,", "new", "established,snat", "related,"])
    mac = rng.choice(["02:00:00:00:00:2a,", "02:00:00:00:00:2A", "aa:bb,"])
    proto = rng.choice(["TCP (SYN),", "UDP,", "TCP (ACK,FIN),", "UDP", "ICMP (type 8, code 0),",
                        "UDPLITE (X),", "TCP  (SYN),", " ,"])
    src = rng.choice(["10.1.0.42:50123", "10.1.0.300:5", "10.1.0.42", "1.2.3.4:99999999999",
                      "[2001:db8::1]:5"])
    dst = rng.choice(["203.0.113.7:443", "203.0.113.7", "8.8.8.8:70000"])
    ep_tail = rng.choice([",", "", ", NAT (1.1.1.1:1->2.2.2.2:2),"])
    length = rng.choice(["60", "0", "99999999999", "1500", "x"])
    tail = rng.choice(["", " extra", " junk " * rng.randint(1, 40), " � text"])
    parts = [month, ws(), day, ws(), clock, ws(), host, ws(), "srcnat:", ws(), "in:lan1", ws(),
             "out:", out, ws(), "connection-state:", state, ws(), "src-mac", ws(), mac, ws(),
             "proto", ws(), proto, ws(), src, "->", dst, ep_tail, ws(), "len", ws(), length, tail]
    line = "".join(parts)
    if rng.random() < 0.05:
        line = "<134>" + line
    if rng.random() < 0.1:
        line = rng.choice(["\t", "  "]) + line + rng.choice(["\r", " "])
    return line


@pytest.mark.parametrize("lenient", [False, True])
def test_random_lines_agree_with_python(spark, lenient):
    rng = random.Random(7 + lenient)
    # Made-up log lines for the test, mutated at random.
    lines = [random_line(rng) for _ in range(3000)]
    df = spark.createDataFrame(
        [("/logs/a/x.log", "a", dt.datetime(2025, 1, 1), i + 1, line) for i, line in enumerate(lines)],
        "file string, directory string, mtime timestamp, line_no bigint, line string")
    got = {r["line_no"]: r for r in P.parse_stage(df, 2025, lenient=lenient).collect()}
    statuses = set()
    for i, line in enumerate(lines):
        want = scan(line, lenient)
        r = got[i + 1]
        statuses.add(want[0])
        assert r["parse_status"] == want[0], line
        if want[0] == "ok":
            mine = (r["timestamp"], r["hotspot_name"], r["in_interface"], r["out_interface"],
                    r["connection_state"], r["src_mac"], r["protocol"], r["src_ip"], r["src_port"],
                    r["dst_ip"], r["dst_port"], r["packet_size"])
            assert mine == want[1:], line
    assert statuses == {"ok", "format", "timestamp", "endpoints"}
