"""Streams equal batch results, also across a restart in the middle."""

from __future__ import annotations

import os

from compare import data_dir, sort_key, spark_rows
from hotspot_analytics.operators import reports as R
from hotspot_analytics.sources import store as S
from hotspot_analytics.streaming import jobs as J
from pyspark.sql import functions as F


def _split_facts(spark, workdir, parts=4):
    conns = spark.read.parquet(f"{data_dir('sf0.001')}/connections.parquet")
    src = f"{workdir}/facts"
    conns.withColumn("_b", F.col("id") % parts).write.partitionBy("_b").parquet(f"{workdir}/tmp")
    for i in range(parts):
        spark.read.parquet(f"{workdir}/tmp/_b={i}").write.parquet(f"{src}/part{i}")
    return conns, src


def _stream(spark, src, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")


def test_user_state_survives_restart(spark, workdir, monkeypatch):
    monkeypatch.setattr(J, "EPOCHS_PER_LEVEL", 2)
    conns, src = _split_facts(spark, workdir, parts=3)
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    q = J.start_user_state(_stream(spark, src, conns.schema), out, ck, trigger=None)
    q.awaitTermination()
    first = spark_rows(J.user_state_table(spark, out))
    q = J.start_user_state(_stream(spark, src, conns.schema), out, ck, trigger=None)
    q.awaitTermination()
    again = spark_rows(J.user_state_table(spark, out))
    assert sorted(first, key=sort_key) == sorted(again, key=sort_key)
    expected = (conns.where("hotspot_id is not null").groupBy("src_mac", "hotspot_id")
                .agg(F.count(F.lit(1)).alias("n")).collect())
    got = {(r["mac_address"], r["hotspot_id"]): r["total_connections"]
           for r in J.user_state_table(spark, out).collect()}
    assert got == {(r["src_mac"], r["hotspot_id"]): r["n"] for r in expected}
    # Three epochs: the first two were merged, the third stands beside them with its own devices only.
    assert sorted(os.listdir(f"{out}/level=1")) == ["epoch=1"]
    third = spark.read.parquet(f"{out}/level=0/epoch=2").count()
    assert third < len(got)


def test_daily_stats_stream_equals_batch(spark, workdir):
    conns, src = _split_facts(spark, workdir)
    out = f"{workdir}/daily"
    J.start_daily_stats(_stream(spark, src, conns.schema), out, f"{workdir}/ck2",
                        trigger=None).awaitTermination()
    got = spark.read.parquet(f"{out}/stats").select(
        "connection_date", "hotspot_id", "connection_count", "unique_users", "total_bytes")
    want = R.daily_connection_stats(conns, "2100-01-01", 365 * 300)
    assert sorted(spark_rows(got), key=sort_key) == sorted(spark_rows(want), key=sort_key)


def test_dashboard_stream_equals_batch(spark, workdir):
    conns, src = _split_facts(spark, workdir)
    out = f"{workdir}/dash"
    J.start_dashboard(_stream(spark, src, conns.schema), out, f"{workdir}/ck3",
                      trigger=None).awaitTermination()
    row = J.dashboard_row(spark, out).collect()[0]
    assert row["total_connections"] == conns.count()
    assert row["unique_devices"] == conns.select("src_mac").distinct().count()
    newest = [r["id"] for r in conns.orderBy(F.col("timestamp").desc(), F.col("id").desc())
              .limit(10).collect()]
    assert row["newest_ids"] == newest
    assert sum(p["count"] for p in row["protocol_counts"]) == conns.count()


def test_log_ingest_stream_from_files(spark, workdir):
    # Invented log lines for the test.
    line = ("Jun {d:2d} 10:00:{s:02d} {host} srcnat: in:lan1 out:(unknown 0), "
            "connection-state:new src-mac 02:00:00:00:00:01, proto UDP, "
            "10.1.0.42:5->203.0.113.7:53, len 60")
    root = f"{workdir}/logs"
    for host in ("cafe", "Stadium"):
        os.makedirs(f"{root}/{host}", exist_ok=True)
        with open(f"{root}/{host}/srcnat-1.log", "w") as f:
            f.write("\n".join(line.format(d=3, s=i, host=host) for i in range(4)) + "\n\n")
    store = f"{workdir}/store"
    hotspots = spark.createDataFrame(
        [(1, "stadium.example.net", None, None, None, None, "active", None, None)],
        "id bigint, name string, location string, ip_range string, created_at timestamp, "
        "updated_at timestamp, status string, description string, contact_info string")
    S.write_snapshot(hotspots, store, "hotspots")
    aliases = spark.createDataFrame([("stadium", "stadium.example.net", None)],
                                    "alias string, hotspot_name string, display_name string")

    def poll():
        J.stream_ingest(spark, [f"{workdir}/missing", root], store, f"{workdir}/ck4", 2025, aliases, trigger=None,
                        glob="*.log*").awaitTermination()
        return S.read_facts(spark, store).count()

    assert poll() == 8
    # Lines added to a known file, the last one unfinished, and a new file; the query starts anew.
    with open(f"{root}/cafe/srcnat-1.log", "a") as f:
        f.write(line.format(d=3, s=7, host="cafe") + "\n" + line.format(d=3, s=8, host="cafe")[:40])
    with open(f"{root}/cafe/srcnat-2.log", "w") as f:
        f.write(line.format(d=4, s=1, host="cafe") + "\n")
    assert poll() == 10
    # The rest of the line arrives; then rotation renames the file, which adds nothing.
    with open(f"{root}/cafe/srcnat-1.log", "a") as f:
        f.write(line.format(d=3, s=8, host="cafe")[40:] + "\n")
    assert poll() == 11
    os.rename(f"{root}/cafe/srcnat-1.log", f"{root}/cafe/srcnat-1.log.1")
    assert poll() == 11
    facts = S.read_facts(spark, store).collect()
    assert {r["hotspot_name"] for r in facts} == {"cafe", "stadium.example.net"}
    assert {r["hotspot_id"] for r in facts if r["hotspot_name"] == "stadium.example.net"} == {1}
    assert sorted(r["line_no"] for r in facts if r["file"].endswith("cafe/srcnat-1.log")) == [1, 2, 3, 4, 6, 7]


def test_log_ingest_replay_after_crash_changes_nothing(spark, workdir):
    from hotspot_analytics.operators import entities as E
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/log_lines.parquet")
    src = f"{workdir}/lines"
    for i in range(3):
        lines.where(F.pmod(F.xxhash64("file"), F.lit(3)) == i).write.parquet(f"{src}/part{i}")
    store = f"{workdir}/store"
    S.write_snapshot(spark.read.parquet(f"{data_dir('sf0.001')}/hotspots.parquet"), store,
                     "hotspots")
    users = spark.read.parquet(f"{data_dir('sf0.001')}/users.parquet").select(*E.USER_COLUMNS)
    S.write_snapshot(users, store, "users")
    aliases = spark.read.parquet(f"{data_dir('sf0.001')}/host_aliases.parquet")
    ck = f"{workdir}/ck"

    def run():
        stream = _stream(spark, src, lines.schema)
        J.start_log_ingest(stream, store, ck, 2025, aliases, trigger=None).awaitTermination()

    def tables():
        facts = sorted((tuple(r) for r in S.read_facts(spark, store)
                        .select("file", "line_no", "hotspot_id", "timestamp").collect()), key=sort_key)
        devices = sorted((tuple(r) for r in S.read_snapshot(spark, store, "users")
                          .select("mac_address", "hotspot_id", "total_connections").collect()),
                         key=sort_key)
        return facts, devices

    run()
    first = tables()
    commits = sorted(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    assert len(commits) == 3
    last = commits[-1]
    def drop_commit():
        for name in (str(last), f".{last}.crc"):
            if os.path.exists(f"{ck}/commits/{name}"):
                os.remove(f"{ck}/commits/{name}")

    # Crash after the side effects but before the commit: the batch is replayed.
    drop_commit()
    run()
    assert tables() == first
    # Crash before the batch was published: its last commit does not exist yet.
    drop_commit()
    newest = max(n for n in os.listdir(f"{store}/commits") if n.endswith(".json"))
    os.remove(f"{store}/commits/{newest}")
    run()
    assert tables() == first
    assert len(first[0]) == lines.count() - spark.read.parquet(
        f"{store}/quarantine").count() - sum(
        1 for r in lines.collect() if not r["line"].strip())


def test_growing_files_are_read_in_parts(tmp_path, monkeypatch):
    """Offsets end at whole lines, parts of a file meet at lines, and a replaced file starts anew."""
    from hotspot_analytics.sources import growing_logs as G
    monkeypatch.setattr(G, "PART_BYTES", 7)
    log = tmp_path / "cafe" / "a.log"
    log.parent.mkdir()
    lines = [b"one", b"", b"a longer line than a part", b"x\xff", b"two words"]
    log.write_bytes(b"\n".join(lines) + b"\r\nunfinished")
    reader = G.GrowingLogReader([str(tmp_path), str(tmp_path / "missing")], "*.log", 3600)

    def new_lines(start, end):
        return [value for part in reader.partitions(start, end) for batch in reader.read(part)
                for value in batch.column("value").to_pylist()]

    first = reader.latestOffset()
    assert new_lines({}, first) == lines
    with log.open("ab") as file:
        file.write(b" no more\nlast\n")
    second = reader.latestOffset()
    assert new_lines(first, second) == [b"unfinished no more", b"last"] and new_lines(second, second) == []
    log.write_bytes(b"new content\n" * 20)
    assert new_lines(second, reader.latestOffset()) == [b"new content"] * 20
