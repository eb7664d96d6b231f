"""Loading files and the store: numbering, trees, replays, split loads, ledger,
retention and deletes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hotspot_analytics.sources import logs as LG
from hotspot_analytics.sources import store as S
from pyspark.sql import functions as F

UTC = dt.timezone.utc
# An invented firewall line for the tests.
LINE = ("Mar 14 09:26:{s:02d} {host} srcnat: in:lan1 out:wan0, connection-state:new "
        "src-mac 02:00:00:00:00:{m:02x}, proto TCP (SYN), 10.1.0.42:50123->203.0.113.7:443, len 60")
HOTSPOTS = ("id bigint, name string, location string, ip_range string, created_at timestamp, "
            "updated_at timestamp, status string, description string, contact_info string")


def write_file(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_line_numbers_across_splits(spark, workdir):
    lines = [LINE.format(s=i % 60, host="cafe", m=i % 256) for i in range(3000)]
    lines[5] = ""
    write_file(f"{workdir}/cafe/big.log", lines)
    write_file(f"{workdir}/cafe/small.log", lines[:7])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = LG.read_log_lines(spark, f"{workdir}/cafe")
        got = {(os.path.basename(r["file"]), r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 3007
    for i, text in enumerate(lines):
        assert got[("big.log", i + 1)] == text
    assert got[("small.log", 7)] == lines[6]


def test_tree_reading(spark, workdir):
    write_file(f"{workdir}/a/x.log", ["one"])
    write_file(f"{workdir}/a/old/y.log", ["two"])
    write_file(f"{workdir}/a/z.txt", ["three"])
    write_file(f"{workdir}/top.log", ["four"])
    flat = LG.read_log_tree(spark, [workdir, f"{workdir}/missing"])
    assert sorted((os.path.basename(r["file"]), r["directory"]) for r in flat.collect()) == [
        ("x.log", "a")]
    deep = LG.read_log_tree(spark, workdir, recursive=True)
    assert sorted((os.path.basename(r["file"]), r["directory"]) for r in deep.collect()) == [
        ("x.log", "a"), ("y.log", "a")]
    assert [r["directory"] for r in LG.list_log_directories(spark, workdir).collect()] == ["a"]


def _store(spark, root):
    h = spark.createDataFrame([(1, "cafe", "Central", None, None, None, "active", None, None)],
                              HOTSPOTS)
    S.write_snapshot(h, root, "hotspots")


def _numbered(spark, rows, file="/logs/cafe/a.log"):
    return spark.createDataFrame(
        [(file, "cafe", dt.datetime(2025, 1, 1, tzinfo=UTC), i + 1, r) for i, r in enumerate(rows)],
        "file string, directory string, mtime timestamp, line_no bigint, line string")


def _tables(spark, root):
    facts = sorted(tuple(r) for r in S.read_facts(spark, root).select("file", "line_no", "hotspot_id").collect())
    users = sorted((r["mac_address"], r["hotspot_id"], r["total_connections"], r["total_bytes"])
                   for r in S.read_snapshot(spark, root, "users").collect())
    hots = sorted((r["id"], r["name"]) for r in S.read_snapshot(spark, root, "hotspots").collect())
    return facts, users, hots


def test_retention_and_cascade_rewrite_only_touched_partitions(spark, workdir):
    conns = spark.createDataFrame(
        [(1, 7, dt.datetime(2024, 1, 5, tzinfo=UTC)), (2, 1, dt.datetime(2024, 2, 14, tzinfo=UTC)),
         (3, 1, dt.datetime(2024, 2, 15, tzinfo=UTC)), (4, 7, dt.datetime(2024, 3, 1, tzinfo=UTC)),
         (5, None, dt.datetime(2024, 4, 1, tzinfo=UTC)), (6, 8, dt.datetime(2024, 3, 2, tzinfo=UTC)),
         (7, 9, dt.datetime(2024, 3, 3, tzinfo=UTC))],
        "id bigint, hotspot_id bigint, timestamp timestamp")
    root = f"{workdir}/store"
    S.write_facts(conns, root)
    before = S.latest_commit(spark, root)["facts"]
    S.retain_facts(spark, root, dt.datetime(2026, 2, 15, tzinfo=UTC), 2)
    assert sorted(r["id"] for r in S.read_facts(spark, root).collect()) == [3, 4, 5, 6, 7]
    assert {f for f in before if f > "month=2024_03"} <= set(S.latest_commit(spark, root)["facts"])
    S.cascade_delete(spark, root, [7])
    S.cascade_delete(spark, root, [8])
    assert sorted(r["id"] for r in S.read_facts(spark, root).collect()) == [3, 5, 7]
    S.cascade_delete(spark, root, [9])
    rows = S.read_facts(spark, root).collect()
    assert {(r["id"], r["month"]) for r in rows} == {(3, "2024_02"), (5, "2024_04")}


def test_second_of_two_changes_from_one_commit_fails(spark, workdir):
    root = f"{workdir}/store"
    _store(spark, root)
    base = S.latest_commit(spark, root)
    S.publish(spark, root, base, loads=["a"])
    with pytest.raises(RuntimeError):
        S.publish(spark, root, base, loads=["b"])
    assert S.latest_commit(spark, root)["loads"] == ["a"]


def test_csv_and_json_files_hold_the_stored_values(spark, workdir):
    # Made-up values with spaces, quotes and line breaks.
    rows = [(1, " pad "), (2, 'say "hi", twice'), (3, "two\nlines"), (4, "")]
    df = spark.createDataFrame(rows, "id int, text string")
    S.write_csv(df, f"{workdir}/csv")
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", "").schema("id int, text string").csv(f"{workdir}/csv"))
    assert sorted((r.id, r.text or "") for r in back.collect()) == rows
    docs = spark.createDataFrame([("2025-01-01", "t1", " a "), ("2025-01-02", "t2", "b")],
                                 "day string, timestamp_text string, hotspot_name string")
    S.write_search_documents(docs, f"{workdir}/docs")
    S.write_search_documents(docs.where("day = '2025-01-02'"), f"{workdir}/docs")
    got = spark.read.json(f"{workdir}/docs").select("timestamp_text", "hotspot_name").collect()
    assert sorted(tuple(r) for r in got) == [("t1", " a "), ("t2", "b")]


def test_retention_of_summaries_and_raw_lines(spark):
    as_of = dt.datetime(2025, 6, 15, tzinfo=UTC)
    days = spark.createDataFrame([(dt.date(2020, 6, 14),), (dt.date(2020, 6, 15),)], "date date")
    assert [r.date.day for r in S.retain_summaries(days, as_of).collect()] == [15]
    months = spark.createDataFrame([(2020, 5), (2020, 6)], "year int, month int")
    assert [r.month for r in S.retain_summaries(months, as_of).collect()] == [6]
    lines = spark.createDataFrame([(dt.datetime(2024, 6, 14, tzinfo=UTC),), (as_of,)], "mtime timestamp")
    assert S.retain_log_lines(lines, as_of).count() == 1


def test_invalid_bytes_and_crlf(spark, workdir):
    # Made-up bytes for the test: an invalid UTF-8 sequence inside a line, CRLF endings.
    path = f"{workdir}/cafe/raw.log"
    os.makedirs(os.path.dirname(path))
    good = LINE.format(s=1, host="cafe", m=1).encode()
    with open(path, "wb") as f:
        f.write(good + b"\r\n" + b"junk \xff\xfe text\r\n" + good + b"\r\n")
    rows = sorted((r["line_no"], r["line"]) for r in LG.read_log_lines(spark, path).collect())
    assert [n for n, _ in rows] == [1, 2, 3]
    assert rows[0][1] == good.decode() and rows[2][1] == good.decode()
    assert "�" in rows[1][1] and rows[1][1].startswith("junk ")


def test_round_trip_render_write_read_parse(spark, workdir):
    from compare import data_dir
    from hotspot_analytics.operators import parsing as P
    conns = spark.read.parquet(f"{data_dir('sf0.01')}/connections.parquet")
    plain = r"^[^\s,]+$"
    rows = conns.where(
        (F.year("timestamp") == 2025) & F.col("src_port").isNotNull() & F.col("dst_port").isNotNull()
        & F.col("packet_size").isNotNull() & F.col("protocol").rlike(r"^[^,]+$")
        & F.col("in_interface").rlike(plain) & F.col("out_interface").rlike(plain)
        & F.col("connection_state").rlike(plain) & F.col("src_mac").rlike(plain))
    line = F.format_string(
        "%s %s srcnat: in:%s out:%s, connection-state:%s src-mac %s, proto %s, %s:%d->%s:%d, len %d",
        F.date_format("timestamp", "MMM d HH:mm:ss"), F.lit("cafe"), "in_interface",
        "out_interface", "connection_state", "src_mac", "protocol", "src_ip", "src_port",
        "dst_ip", "dst_port", "packet_size")
    rendered = rows.select("id", line.alias("line"))
    rendered.select("line").coalesce(2).write.text(f"{workdir}/cafe")
    read = LG.read_log_lines(spark, f"{workdir}/cafe", glob="*.txt")
    parsed = P.parse_connections(read, 2025).select(
        "timestamp", "in_interface", "out_interface", "connection_state", "src_mac", "protocol",
        "src_ip", "src_port", "dst_ip", "dst_port", "packet_size")
    original = rows.select(
        F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / 1_000_000)).alias("timestamp"),
        "in_interface", "out_interface", "connection_state", "src_mac", "protocol", "src_ip",
        "src_port", "dst_ip", "dst_port", "packet_size")
    assert rows.count() > 1000
    assert parsed.exceptAll(original).count() == 0 and original.exceptAll(parsed).count() == 0


def test_every_line_is_accounted_for(spark):
    from compare import data_dir
    from hotspot_analytics.operators import parsing as P
    lines = spark.read.parquet(f"{data_dir('odd')}/log_lines.parquet")
    audit = P.ingest_audit(lines, 2025).collect()
    for r in audit:
        assert r["lines_read"] == r["blank_lines"] + r["stored"] + r["rejected"]
        assert r["rejected"] == (r["format_rejects"] + r["timestamp_rejects"]
                                 + r["endpoint_rejects"] + r["refused_rows"])
    assert sum(r["lines_read"] for r in audit) == lines.count()
    assert sum(r["stored"] for r in audit) == P.accepted_connections(lines, 2025).count()


def _data_folders(root):
    """Folders with data files below the store, and the commits."""
    return {os.path.relpath(folder, root) for folder, _, files in os.walk(root)
            if any(name.endswith(".parquet") for name in files)} | {
        f"commits/{name}" for name in os.listdir(f"{root}/commits") if name.endswith(".json")}


def test_expired_lines_and_facts_leave_the_disk(spark, workdir):
    days = [dt.datetime(2024, 1, 5, tzinfo=UTC), dt.datetime(2025, 6, 15, tzinfo=UTC),
            dt.datetime(2025, 6, 15, 0, 0, 1, tzinfo=UTC), dt.datetime(2025, 7, 1, tzinfo=UTC)]
    lines = spark.createDataFrame([(f"/logs/cafe/{i}.log", "cafe", day, 1, " \t") for i, day in enumerate(days)],
                                  "file string, directory string, mtime timestamp, line_no bigint, line string")
    S.add_log_lines(lines, workdir)
    S.write_facts(spark.createDataFrame([(i, 1, day) for i, day in enumerate(days)],
                                        "id bigint, hotspot_id bigint, timestamp timestamp"), workdir)
    foreign = f"{workdir}/facts/month=2024_01/load=of-another-process"
    os.makedirs(foreign)
    S.retain_facts(spark, workdir, dt.datetime(2026, 6, 15, 0, 0, 1, tzinfo=UTC), 1)
    S.expire_log_lines(spark, workdir, dt.datetime(2026, 6, 15, 0, 0, 1, tzinfo=UTC))
    commit = S.latest_commit(spark, workdir)
    assert sorted(row["file"][-5] for row in S.read_log_lines(spark, workdir).collect()) == ["2", "3"]
    assert sorted(row["id"] for row in S.read_facts(spark, workdir).collect()) == [2, 3]
    assert _data_folders(workdir) == {f"commits/{commit['number']:010d}.json",
                                      *(f"facts/{folder}" for folder in commit["facts"]),
                                      *(f"raw_logs/{folder}" for folder in commit["raw_logs"])}
    assert os.path.isdir(foreign)
    S.expire_log_lines(spark, workdir, dt.datetime(2026, 6, 15, 0, 0, 1, tzinfo=UTC))
    assert sorted(row["file"][-5] for row in S.read_log_lines(spark, workdir).collect()) == ["2", "3"]
