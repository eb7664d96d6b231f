"""Small hand-built scenarios: fan-out, roaming, late lines, ties, window edges,
empty tables, nulls, case, reactivation, search, ranges, labels, estimates."""

from __future__ import annotations

import datetime as dt

from compare import data_dir
from hotspot_analytics.functions.labels import format_bytes
from hotspot_analytics.operators import entities as E
from hotspot_analytics.operators import lookups as L
from hotspot_analytics.operators import reports as R
from pyspark.sql import functions as F

UTC = dt.timezone.utc
CONN = ("id bigint, hotspot_id bigint, timestamp timestamp, src_mac string, src_ip string, "
        "src_port int, dst_ip string, dst_port int, protocol string, packet_size int, "
        "connection_state string, in_interface string, out_interface string, raw_line string, "
        "created_at timestamp")
USERS = ("id bigint, mac_address string, hotspot_id bigint, first_seen timestamp, "
         "last_seen timestamp, total_connections bigint, total_bytes bigint, device_info string, "
         "created_at timestamp, updated_at timestamp")
HOTSPOTS = ("id bigint, name string, location string, ip_range string, created_at timestamp, "
            "updated_at timestamp, status string, description string, contact_info string")


def t(h, m=0, s=0, day=14):
    return dt.datetime(2024, 3, day, h, m, s, tzinfo=UTC)


def conn(spark, rows):
    full = []
    for r in rows:
        i, hid, ts, mac = r[:4]
        extra = dict(r[4]) if len(r) > 4 else {}
        full.append((i, hid, ts, mac, extra.get("src_ip", "10.1.0.42"), 5000,
                     extra.get("dst_ip", "203.0.113.7"), 443, extra.get("protocol", "TCP (SYN)"),
                     extra.get("size", 100), "new", "lan1", "wan0", None, ts))
    return spark.createDataFrame(full, CONN)


def hotspots(spark, rows):
    return spark.createDataFrame(
        [(i, n, "Central", None, None, None, st, None, None) for i, n, st in rows], HOTSPOTS)


def users(spark, rows):
    return spark.createDataFrame(
        [(i, mac, hid, t(1), t(2), 1, 0, None, None, None) for i, mac, hid in rows], USERS)


def test_fan_out(spark):
    h = hotspots(spark, [(1, "lobby", "active")])
    u = users(spark, [(1, "02:00:00:00:00:01", 1), (2, "02:00:00:00:00:02", 1)])
    c = conn(spark, [(i, 1, t(9, i), "02:00:00:00:00:01") for i in range(3)])
    true = R.hotspot_statistics(h, u, c).collect()[0]
    assert (true["total_connections"], true["total_bytes"]) == (3, 300)
    fan = R.hotspot_statistics(h, u, c, fan_out=True).collect()[0]
    assert (fan["total_connections"], fan["total_bytes"]) == (6, 600)


def test_roaming_counts_twice_and_follows_latest(spark):
    c = conn(spark, [(1, 1, t(9), "02:00:00:00:00:01"), (2, 2, t(10), "02:00:00:00:00:01")])
    daily = R.daily_stats(c, dt.date(2024, 3, 30)).collect()
    assert daily[0]["total_unique_users"] == 2
    devices = E.upsert_roaming_devices(c).collect()
    assert len(devices) == 1 and devices[0]["hotspot_id"] == 2
    roam = R.roaming_devices_per_day(c).collect()
    assert roam[0]["hotspot_count"] == 2 and roam[0]["first_hotspot_id"] == 1


def test_late_line_keeps_event_time(spark):
    c = conn(spark, [(1, 1, t(10), "02:00:00:00:00:01"), (2, 1, t(9), "02:00:00:00:00:01")])
    empty = spark.createDataFrame([], USERS)
    row = E.upsert_users(empty, c).collect()[0]
    assert (row["first_seen"], row["last_seen"], row["total_connections"]) == (
        t(9).replace(tzinfo=None), t(10).replace(tzinfo=None), 2)


def test_upsert_adds_to_stored_state(spark):
    u = users(spark, [(7, "02:00:00:00:00:01", 1), (8, "02:00:00:00:00:09", None)])
    c = conn(spark, [(1, 1, t(3), "02:00:00:00:00:01"), (2, 2, t(4), "02:00:00:00:00:01")])
    rows = {(r["mac_address"], r["hotspot_id"]): r for r in E.upsert_users(u, c).collect()}
    assert set(rows) == {("02:00:00:00:00:01", 1), ("02:00:00:00:00:01", 2)}
    kept = rows[("02:00:00:00:00:01", 1)]
    assert kept["id"] == 7 and kept["total_connections"] == 2 and kept["total_bytes"] == 100
    assert kept["last_seen"] == t(3).replace(tzinfo=None)
    assert rows[("02:00:00:00:00:01", 2)]["id"] > 8  # above every stored id


def test_ties_go_to_greatest_id(spark):
    c = conn(spark, [(i, 1, t(9), "02:00:00:00:00:01") for i in (1, 2, 3)])
    assert [r["id"] for r in L.recent_connections(c, 2).collect()] == [3, 2]


def test_window_edge(spark):
    c = conn(spark, [(1, 1, dt.datetime(2024, 2, 29, tzinfo=UTC), "m"),
                     (2, 1, dt.datetime(2024, 2, 28, 23, 59, 59, tzinfo=UTC), "m")])
    rows = R.daily_connection_stats(c, dt.date(2024, 3, 30), 30).collect()
    assert [r["connection_count"] for r in rows] == [1]


def test_empty_tables_give_one_row_of_zeros(spark):
    row = R.global_statistics(spark.createDataFrame([], HOTSPOTS), spark.createDataFrame([], USERS),
                              spark.createDataFrame([], CONN)).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0, 0)]


def test_nulls(spark):
    c = conn(spark, [(1, None, t(9), "m", {"protocol": None}), (2, 1, t(9), "m")])
    groups = {r["protocol"]: r["count"] for r in R.protocol_distribution(c).collect()}
    assert groups == {None: 1, "TCP (SYN)": 1}
    named = E.with_hotspot_name(c, hotspots(spark, [(1, "lobby", "active")])).collect()
    assert [r["id"] for r in named] == [2]


def test_case_sensitive_resolution(spark):
    h = hotspots(spark, [(1, "LOBBY", "active")])
    parsed = spark.createDataFrame([("f", 1, "lobby")], "file string, line_no bigint, hotspot_name string")
    assert E.resolve_hotspot_ids(parsed, h).count() == 0
    assert E.resolve_hotspot_ids(parsed, h, ignore_case=True).collect()[0]["hotspot_id"] == 1


def test_dotted_capital_does_not_fold_to_plain_i(spark):
    h = hotspots(spark, [(1, "İSKELE", "active"), (2, "iskele", "active")])
    parsed = spark.createDataFrame([("f", 1, "ISKELE")], "file string, line_no bigint, hotspot_name string")
    assert E.resolve_hotspot_ids(parsed, h, ignore_case=True).collect()[0]["hotspot_id"] == 2


def test_reactivation(spark):
    h = hotspots(spark, [(1, "lobby", "inactive")])
    facts = spark.createDataFrame([("lobby", t(9))], "hotspot_name string, timestamp timestamp")
    assert E.register_hotspots(h, facts).collect()[0]["status"] == "inactive"
    names = spark.createDataFrame([("lobby",), ("new-dir",)], "name string")
    rows = {r["name"]: r for r in E.upsert_discovered_hotspots(h, names, t(12)).collect()}
    assert rows["lobby"]["status"] == "active"
    assert rows["new-dir"]["location"] == "new-dir" and rows["new-dir"]["id"] == 2


def test_search_terms(spark):
    h = hotspots(spark, [(1, "cafe.example.net", "active")])
    c = conn(spark, [(1, 1, t(9), "02:00:00:00:00:2a")])
    assert L.search_connections(c, h, "syn").count() == 1
    assert L.search_connections(c, h, "10.1._.42").count() == 1
    assert L.search_connections(c, h, "/32").count() == 0
    try:
        L.search_connections(c, h, "")
        raise AssertionError("empty term accepted")
    except ValueError:
        pass


def test_overlapping_ranges(spark):
    ranges = spark.createDataFrame(
        [(1, "10.1.0.0/16", "wide", "A"), (2, "10.1.0.0/24", "narrow", "B"),
         (3, "0.0.0.0/0", "any", "C"), (4, "10.1.0.0/24", "dup", "D")],
        "range_id bigint, network string, location string, isp string")
    c = conn(spark, [(1, 1, t(9), "m"), (2, 1, t(9), "m", {"src_ip": "10.1.9.1"}),
                     (3, 1, t(9), "m", {"src_ip": "10.1.0.300"})])
    rows = {r["id"]: r["range_id"] for r in E.enrich_by_cidr(c.select("id", "src_ip"), ranges).collect()}
    assert rows == {1: 2, 2: 1, 3: None}


def test_byte_labels(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1023, 1024, 1536, 1048575)], "b long")
    assert [r[0] for r in df.select(format_bytes("b")).collect()] == [
        "0 B", "1023 B", "1 KB", "1.5 KB", "1024 KB"]


def test_distinct_estimates_within_ten_percent(spark):
    conns = spark.read.parquet(f"{data_dir('sf0.01')}/connections.parquet")
    exact = {r["date"]: r["n"] for r in conns.groupBy(
        R.utc_date("timestamp").alias("date")).agg(R.F.count_distinct("src_mac").alias("n")).collect()}
    for r in R.approx_daily_unique_devices(conns).collect():
        assert abs(r["unique_devices_estimate"] - exact[r["date"]]) <= 0.1 * exact[r["date"]]
    exact_h = {r["hotspot_id"]: r["n"] for r in conns.where("hotspot_id is not null").groupBy(
        "hotspot_id").agg(R.F.count_distinct("src_mac").alias("n")).collect()}
    for r in R.approx_hotspot_unique_devices(conns).collect():
        assert abs(r["unique_devices_estimate"] - exact_h[r["hotspot_id"]]) <= 0.1 * exact_h[r["hotspot_id"]]


def test_usage_trend_does_not_bridge_gaps(spark):
    monthly = spark.createDataFrame(
        [(1, 2024, 1, 10, 2, 100), (1, 2024, 2, 20, 4, 0), (1, 2024, 4, 5, 1, 50)],
        "hotspot_id bigint, year int, month int, total_connections bigint, unique_users bigint, "
        "total_bytes bigint")
    rows = {(r["month"]): r for r in R.usage_trend(monthly).collect()}
    assert rows[2]["connections_change"] == 1.0 and rows[2]["bytes_change"] == -1.0
    assert rows[4]["prev_connections"] is None and rows[4]["connections_change"] is None


def test_display_names(spark):
    h = hotspots(spark, [(1, "stadium.example.net", "active"), (2, "kiosk", None)])
    aliases = spark.createDataFrame([("Stadium", "stadium.example.net", "Stadium")],
                                    "alias string, hotspot_name string, display_name string")
    rows = {r["id"]: (r["display_name"], r["status_label"])
            for r in L.list_hotspots(h, aliases).collect()}
    assert rows == {1: ("Stadium", "active"), 2: ("kiosk", "passive")}


def test_upsert_users_matches_brute_force_on_odd_tables(spark):
    from compare import duckdb_rows, plain_rows, sort_key, spark_rows
    tables = data_dir("odd")
    users = spark.read.parquet(f"{tables}/users.parquet")
    conns = spark.read.parquet(f"{tables}/connections.parquet")
    merged = E.upsert_users(users, conns).select(
        "mac_address", "hotspot_id", "first_seen", "last_seen", "total_connections", "total_bytes")
    _, want = duckdb_rows("""
        WITH b AS (SELECT src_mac AS mac_address, hotspot_id, min("timestamp") AS f,
                          max("timestamp") AS l, count(*) AS n,
                          CAST(coalesce(sum(packet_size), 0) AS BIGINT) AS s
                   FROM connections WHERE hotspot_id IS NOT NULL GROUP BY 1, 2),
             u AS (SELECT * FROM users WHERE hotspot_id IS NOT NULL)
        SELECT coalesce(u.mac_address, b.mac_address), coalesce(u.hotspot_id, b.hotspot_id),
               CASE WHEN u.first_seen IS NULL THEN b.f WHEN b.f IS NULL THEN u.first_seen
                    ELSE least(u.first_seen, b.f) END,
               CASE WHEN u.last_seen IS NULL THEN b.l WHEN b.l IS NULL THEN u.last_seen
                    ELSE greatest(u.last_seen, b.l) END,
               coalesce(u.total_connections, 0) + coalesce(b.n, 0),
               coalesce(u.total_bytes, 0) + coalesce(b.s, 0)
        FROM u FULL OUTER JOIN b ON u.mac_address = b.mac_address AND u.hotspot_id = b.hotspot_id
    """, tables)
    assert sorted(spark_rows(merged), key=sort_key) == sorted(plain_rows(want), key=sort_key)
    stored = {(r["mac_address"], r["hotspot_id"]): r["id"]
              for r in users.where("hotspot_id is not null").collect()}
    for r in E.upsert_users(users, conns).collect():
        key = (r["mac_address"], r["hotspot_id"])
        assert r["id"] == stored.get(key, r["id"])


def test_anomaly_flags_a_spike(spark):
    rows = []
    i = 0
    for day in range(1, 22):
        for k in range(10 if day < 21 else 100):
            i += 1
            rows.append((i, 1, dt.datetime(2024, 3, day, 9, 0, k % 60, tzinfo=UTC),
                         f"02:00:00:00:00:{k % 5:02x}" if day % 2 else "02:00:00:00:00:01"))
    flagged = R.traffic_anomalies(conn(spark, rows)).collect()
    hot = [r for r in flagged if r["entity_type"] == "hotspot"]
    assert [(r["entity"], r["date"]) for r in hot] == [("1", dt.date(2024, 3, 21))]


def test_weekly_estimates_from_merged_sketches(spark):
    conns = spark.read.parquet(f"{data_dir('sf0.01')}/connections.parquet")
    d = R.utc_date("timestamp")
    exact = {r["w"]: (r["n"], r["c"]) for r in conns.groupBy(R.F.trunc(d, "week").alias("w")).agg(
        R.F.count_distinct("src_mac").alias("n"), R.F.count(R.F.lit(1)).alias("c")).collect()}
    rows = R.approx_weekly_unique_devices(R.daily_device_sketches(conns)).collect()
    assert {r["week_start"] for r in rows} == set(exact)
    for r in rows:
        n, c = exact[r["week_start"]]
        assert r["connections"] == c
        assert abs(r["unique_devices_estimate"] - n) <= 0.1 * n


def test_pages_and_grains(spark):
    h = hotspots(spark, [(1, "lobby", "active")])
    c = conn(spark, [(i, 1, t(9, i), "m") for i in range(1, 8)])
    pages = [[r["id"] for r in L.browse_connections(c, h, hotspot_id=1, page=p, page_size=3).collect()]
             for p in (1, 2, 3, 4)]
    assert pages == [[7, 6, 5], [4, 3, 2], [1], []]
    assert {r["total_pages"] for r in L.browse_connections(c, h, page=1, page_size=3).collect()} == {3}
    days = R.period_report(c, "day", "2024-03-14", "2024-03-14").collect()
    months = R.period_report(c, "month", "2024-03-01", "2024-03-31").collect()
    assert [(r["period_start"], r["connections"]) for r in days] == [(dt.date(2024, 3, 14), 7)]
    assert [(r["period_start"], r["connections"]) for r in months] == [(dt.date(2024, 3, 1), 7)]
    for bad in (lambda: R.period_report(c, "year", "2024-01-01", "2024-12-31"),
                lambda: L.paginate(c, ["id"], page=0)):
        try:
            bad()
            raise AssertionError("accepted")
        except ValueError:
            pass


def test_roaming_devices_of_two_batches_equal_one(spark):
    mac = "02:00:00:00:00:01"
    one = conn(spark, [(1, 1, t(9), mac), (2, 2, t(10), mac)])
    two = conn(spark, [(3, 2, t(11), mac), (4, 3, t(12), mac)])
    both = one.unionByName(two)
    users = both.select(F.col("src_mac").alias("mac_address"), "hotspot_id").distinct()
    merged = E.upsert_roaming_devices(two, E.upsert_roaming_devices(one), users)
    whole = E.upsert_roaming_devices(both)
    assert merged.select(*whole.columns).collect() == whole.collect()


def test_a_deleted_hotspot_id_is_not_given_to_a_seed(spark):
    stored = hotspots(spark, [(1, "cafe", "active")])
    seeds = spark.createDataFrame([("kiosk", None, None, None)],
                                  "name string, location string, ip_range string, description string")
    assert {r["id"] for r in E.seed_hotspots(stored, seeds, highest_id=7).collect()} == {1, 8}
