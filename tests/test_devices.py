"""Device histories and record keeping on small, made-up facts."""

from __future__ import annotations

import datetime as dt

from hotspot_analytics.operators import devices, parsing, records, reports
from hotspot_analytics.plans import hotspot_merge
from hotspot_analytics.sources import store
from pyspark.sql import functions as F
from test_parsing import BASE

START = dt.datetime(2025, 1, 31, 22, 0, tzinfo=dt.timezone.utc)


def facts(spark, rows):
    """Facts (seconds after START, MAC, source address, destination) at hotspot 1."""
    return spark.createDataFrame(
        [(i, 1, START + dt.timedelta(seconds=s), mac, ip, dst, 10) for i, (s, mac, ip, dst) in enumerate(rows)],
        "id long, hotspot_id long, timestamp timestamp, src_mac string, src_ip string, dst_ip string, packet_size int")


def test_sessions_end_after_more_than_the_gap(spark):
    rows = [(0, "a", "i", "x"), (3600, "a", "i", "y"), (7200, "a", "i", "x"), (10801, "a", "i", "x")]
    got = devices.device_sessions(facts(spark, rows)).orderBy("session_start").collect()
    assert [(r.duration_seconds, r.connections, r.destinations, r.total_bytes) for r in got] == [
        (7200, 3, 2, 30), (0, 1, 1, 10)]


def test_address_periods_run_over_midnight(spark):
    rows = [(0, "a", "i", "x"), (1, "b", "i", "x"), (2, "a", "i", "x"), (9000, "a", "i", "x"), (9001, "b", "i", "x"),
            (200_000, "b", "i", "x"), (400_000, "a", "i", "x")]
    got = devices.source_address_history(facts(spark, rows)).orderBy("period").collect()
    assert [(r.period, r.src_mac, r.connections) for r in got] == [
        (1, "a", 1), (2, "b", 1), (3, "a", 2), (4, "b", 2), (5, "a", 1)]


def test_periods_of_an_unknown_device_run_over_midnight(spark):
    rows = [(0, None, "i", "x"), (8000, None, "i", "x"), (9000, "a", "i", "x"), (100_000, None, "i", "x")]
    got = devices.source_address_history(facts(spark, rows)).orderBy("period").collect()
    assert [(r.period, r.src_mac, r.connections) for r in got] == [(1, None, 2), (2, "a", 1), (3, None, 1)]


def test_changed_lines_break_the_seal(spark):
    lines = spark.createDataFrame([("f", i, f"line {i}") for i in range(1, 2500)] + [("g", 1, "")],
                                  "file string, line_no long, line string")
    seals = records.seal_log_files(lines)
    dated = seals.withColumn("sealed_at", F.lit(START))
    assert records.broken_seals(records.seal_log_files(lines.repartition(7)), dated).count() == 0
    for changed in (lines.where("line_no <> 2499"), lines.replace("line 1500", "line 1500 "),
                    lines.withColumn("line_no", F.when(F.col("line_no").isin(7, 8), 15 - F.col("line_no"))
                                     .otherwise(F.col("line_no")))):
        assert [r.file for r in records.broken_seals(records.seal_log_files(changed), dated).collect()] == ["f"]


def test_monthly_devices_lie_near_the_exact_count(spark):
    conns = facts(spark, [(i * 60, f"m{i % 3000}", "i", "x") for i in range(9000)])
    sketches = reports.daily_device_sketches(conns, ["hotspot_id"])
    exact = {r.month: r.n for r in conns.groupBy(F.month(F.to_utc_timestamp("timestamp", "UTC")).alias("month"))
             .agg(F.count_distinct("src_mac").alias("n")).collect()}
    for row in reports.approx_monthly_unique_devices(sketches).collect():
        assert abs(row.unique_devices_estimate - exact[row.month]) <= 0.1 * exact[row.month]


def test_hotspots_merge_once(spark, tmp_path):
    root = str(tmp_path / "store")
    hotspots = spark.createDataFrame([(1, "Cafe"), (2, "cafe"), (3, "Park")], "id long, name string")
    store.write_snapshot(hotspots, root, "hotspots")
    users = spark.createDataFrame([(i, "m", i, START, START, 2, 5, None, START, START) for i in (1, 2, 3)],
                                  "id long, mac_address string, hotspot_id long, first_seen timestamp, "
                                  "last_seen timestamp, total_connections long, total_bytes long, device_info string, "
                                  "created_at timestamp, updated_at timestamp")
    store.write_snapshot(users, root, "users")
    conns = facts(spark, [(i, "m", "i", "x") for i in range(9)]).withColumn("protocol", F.lit("TCP")).withColumn(
        "hotspot_id", F.col("id") % 3 + 1)
    store.write_facts(conns, root)
    store.write_snapshot(reports.daily_summaries(conns), root, "daily_summaries")
    for _ in range(2):
        hotspot_merge.merge_case_variants(spark, root)
        assert {r.id for r in store.read_snapshot(spark, root, "hotspots").collect()} == {1, 3}
        assert {(r.hotspot_id, r.total_connections) for r in store.read_snapshot(spark, root, "users").collect()} == {
            (1, 4), (3, 2)}
        assert {(r.hotspot_id, r["count"]) for r in store.read_facts(spark, root).groupBy("hotspot_id").count()
                .collect()} == {(1, 6), (3, 3)}
        assert {(r.hotspot_id, r.total_connections) for r in
                store.read_snapshot(spark, root, "daily_summaries").collect()} == {(1, 6), (3, 3)}


def test_overlap_and_lost_devices_lie_near_the_exact_counts(spark):
    rows = spark.range(40_000).select(
        "id", (F.col("id") % 2 + 1).alias("hotspot_id"), F.concat(F.lit("m"), F.floor(F.col("id") / 4)).alias("src_mac"),
        F.when(F.col("id") < 30_000, F.lit("2025-01-05")).otherwise(F.lit("2025-02-05")).cast("timestamp").alias("timestamp"))
    # Hotspot 3 sees 2,000 devices of the others and 1,000 of its own; hotspot 4 shares none.
    others = spark.range(3_001).select(
        "id", F.when(F.col("id") < 3_000, 3).otherwise(4).cast("long").alias("hotspot_id"),
        F.concat(F.lit("m"), F.col("id") + 8_000).alias("src_mac"), F.lit("2025-02-05").cast("timestamp").alias("timestamp"))
    sets = devices.monthly_device_sets(rows.unionByName(others))
    got = {(r.hotspot_a, r.hotspot_b): (r.all_devices_estimate, r.shared_devices_estimate)
           for r in devices.hotspot_overlap(sets).collect()}
    exact = {(1, 2): (10_000, 10_000), (1, 3): (11_000, 2_000), (2, 3): (11_000, 2_000),
             (1, 4): (10_001, 0), (2, 4): (10_001, 0), (3, 4): (3_001, 0)}
    assert got.keys() == exact.keys()
    for pair, (either, both) in exact.items():
        assert abs(got[pair][0] - either) <= 0.05 * either and abs(got[pair][1] - both) <= 0.05 * either
    lost = devices.lost_devices(sets.where("month = '2025-01-01'"), sets.where("month = '2025-02-01'")).collect()
    assert len(lost) == 2 and all(abs(r.lost_devices_estimate - 7_500) < 400 for r in lost)


def test_requests_without_an_answer_are_listed(spark):
    requests = spark.createDataFrame([("203.0.113.7", 443, t) for t in ("2025-01-01 10:05:00", "2025-01-01 10:05:01")],
                                     "dst_ip string, dst_port int, at string").withColumn(
        "requested_at", F.col("at").cast("timestamp")).drop("at")
    conns = spark.createDataFrame([("203.0.113.7", 443, "02:00:00:00:00:01", None)],
                                  "dst_ip string, dst_port int, src_mac string, hotspot_id bigint").withColumn(
        "timestamp", F.lit("2025-01-01 10:00:00").cast("timestamp"))
    answers = devices.answer_requests(conns, requests)
    assert [row.connections for row in answers.collect()] == [1]
    assert [row.requested_at.second for row in devices.unanswered_requests(requests, answers).collect()] == [1]


def test_refreshed_summaries_equal_a_rebuild(spark, tmp_path):
    from compare import data_dir
    from hotspot_analytics.plans.summaries import refresh_summaries
    conns = spark.read.parquet(f"{data_dir('sf0.001')}/connections.parquet")
    root = str(tmp_path / "store")
    late = F.col("timestamp") >= F.lit("2025-06-29").cast("timestamp")
    store.write_facts(conns.where(~late), root)
    refresh_summaries(spark, root)
    store.write_facts(conns.where(late), root)
    changed = refresh_summaries(spark, root)
    assert changed.count() == reports.daily_summaries(conns.where(late)).count()
    newest = store.latest_commit(spark, root)["changes"]["daily_summaries"][-1][1]
    assert store.read_folder(spark, root, newest).where("date < '2025-06-29'").isEmpty()
    for table, whole in (("daily_summaries", reports.daily_summaries(conns)), ("monthly_summaries", reports.monthly_summaries(conns))):
        stored = store.read_snapshot(spark, root, table).select(*whole.columns)
        assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
    assert refresh_summaries(spark, root) is None


def test_missing_facts_shuffle_facts_and_events_once(spark, capsys):
    lines = spark.createDataFrame([("f", i, BASE) for i in (3, 1, 2)], "file string, line_no long, line string")
    host = parsing.accepted_connections(lines, 2025).first().hotspot_name
    hotspots = spark.createDataFrame([(7, host)], "id long, name string")
    conns = parsing.accepted_connections(lines, 2025).where("line_no > 1").withColumn("hotspot_id", F.lit(7).cast("long"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        missing = records.missing_facts(lines, hotspots, conns, 2025)
        missing.explain()
        shuffles = [step for step in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in step]
        assert len([step for step in shuffles if "src_mac" in step]) == 1
        # Two of three equal events are stored; the last one is missing.
        assert [(row.file, row.line_no) for row in missing.collect()] == [("f", 3)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
