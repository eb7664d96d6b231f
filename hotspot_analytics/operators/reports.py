"""Statistics, summaries and compliance reports over connection facts.

All of them are aggregations that Spark runs as partial (map-side) plus final
aggregation, so a hotspot or device holding a large share of the facts reaches
the reducers as one partial row per task. Exact distinct counts are planned by
Spark as a second grouping on the distinct key, which spreads a busy group over
its distinct values. Joins happen after aggregation, never before, so counts
are not multiplied by the rows of the other side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import first_word
from ..functions.time import as_date, retention_cutoff, ts_lit, utc, utc_date


def _bytes_or_zero(col: str = "packet_size") -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def global_statistics(hotspots: DataFrame, users: DataFrame, conns: DataFrame) -> DataFrame:
    """One row: hotspots (any status), distinct device MACs, connections and bytes.

    Each table is reduced to one row on its own; the rows are combined by a
    union and a final one-row aggregate, so there is always exactly one row.
    """
    h = hotspots.agg(F.count(F.lit(1)).alias("hotspot_count"))
    u = users.agg(F.count_distinct("mac_address").alias("unique_users"))
    c = conns.agg(F.count(F.lit(1)).alias("total_connections"),
                  _bytes_or_zero().alias("total_bytes"))
    parts = h.unionByName(u, allowMissingColumns=True).unionByName(c, allowMissingColumns=True)
    return parts.agg(
        F.coalesce(F.max("hotspot_count"), F.lit(0)).cast("long").alias("hotspot_count"),
        F.coalesce(F.max("unique_users"), F.lit(0)).cast("long").alias("unique_users"),
        F.coalesce(F.max("total_connections"), F.lit(0)).cast("long").alias("total_connections"),
        F.coalesce(F.max("total_bytes"), F.lit(0)).cast("long").alias("total_bytes"))


def protocol_distribution(conns: DataFrame) -> DataFrame:
    """Connections per exact protocol string; null protocol is one group."""
    return conns.groupBy("protocol").agg(F.count(F.lit(1)).alias("count"))


def hotspot_statistics(hotspots: DataFrame, users: DataFrame, conns: DataFrame,
                       hotspot_id: int | None = None, fan_out: bool = False) -> DataFrame:
    """Per active hotspot: distinct devices, connections, bytes, last activity.

    Devices and facts are aggregated per hotspot first and then joined to the
    (small) active hotspots. ``fan_out=True`` reproduces the older view that
    joined before aggregating and so multiplied facts by device rows.
    """
    active = hotspots.where(F.col("status") == "active")
    if hotspot_id is not None:
        active = active.where(F.col("id") == hotspot_id)
    u = users.where(F.col("hotspot_id").isNotNull()).groupBy("hotspot_id").agg(
        F.count_distinct("mac_address").alias("unique_users"),
        F.count(F.lit(1)).alias("_user_rows"))
    c = conns.where(F.col("hotspot_id").isNotNull()).groupBy("hotspot_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("packet_size").alias("_bytes"),
        F.max("timestamp").alias("last_activity"))
    out = (active.select("id", "name", "location")
           .join(u, active["id"] == u["hotspot_id"], "left").drop("hotspot_id")
           .join(c, active["id"] == c["hotspot_id"], "left").drop("hotspot_id"))
    mult = F.greatest(F.coalesce(F.col("_user_rows"), F.lit(0)), F.lit(1)) if fan_out else F.lit(1)
    return out.select(
        "id", "name", "location",
        F.coalesce(F.col("unique_users"), F.lit(0)).cast("long").alias("unique_users"),
        (F.coalesce(F.col("_n"), F.lit(0)) * mult).cast("long").alias("total_connections"),
        (F.coalesce(F.col("_bytes"), F.lit(0)) * mult).cast("long").alias("total_bytes"),
        "last_activity")


def window_start(as_of: dt.datetime | dt.date | str, days: int) -> dt.datetime:
    """Midnight (UTC) ``days`` days before the date of ``as_of``."""
    return utc(as_date(as_of) - dt.timedelta(days=days))


def daily_connection_stats(conns: DataFrame, as_of: dt.datetime | dt.date | str,
                           days: int = 30) -> DataFrame:
    """Per (UTC date, hotspot) since midnight ``days`` days back: count, devices, bytes.

    There is no upper bound; a null hotspot is its own group; bytes are null
    when every size is null.
    """
    since = window_start(as_of, days)
    df = conns.where(F.col("timestamp") >= ts_lit(since))
    return (df.groupBy(utc_date("timestamp").alias("connection_date"), "hotspot_id")
            .agg(F.count(F.lit(1)).alias("connection_count"),
                 F.count_distinct("src_mac").alias("unique_users"),
                 F.sum("packet_size").cast("long").alias("total_bytes")))


def daily_stats(conns: DataFrame, as_of: dt.datetime | dt.date | str, days: int = 30) -> DataFrame:
    """Per date: connections, per-hotspot distinct devices summed, and bytes.

    A device seen at two hotspots on one day counts twice, as in the per-hotspot
    view it sums; ``period_report`` gives the true distinct count.
    """
    per_hotspot = daily_connection_stats(conns, as_of, days)
    return (per_hotspot.groupBy("connection_date")
            .agg(F.sum("connection_count").cast("long").alias("total_connections"),
                 F.sum("unique_users").cast("long").alias("total_unique_users"),
                 F.sum("total_bytes").cast("long").alias("total_bytes"))
            .orderBy(F.col("connection_date").desc()))


GRAINS = ("day", "week", "month")


def period_report(conns: DataFrame, grain: str, start: dt.date | str,
                  end: dt.date | str) -> DataFrame:
    """Connections, distinct devices and bytes per day, week (Monday) or month.

    Both dates are whole UTC days and inclusive.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    lo = utc(as_date(start))
    hi = utc(as_date(end)) + dt.timedelta(days=1)
    df = conns.where((F.col("timestamp") >= ts_lit(lo)) & (F.col("timestamp") < ts_lit(hi)))
    d = utc_date("timestamp")
    period = d if grain == "day" else F.trunc(d, "week" if grain == "week" else "month")
    return (df.groupBy(period.alias("period_start"))
            .agg(F.count(F.lit(1)).alias("connections"),
                 F.count_distinct("src_mac").alias("unique_devices"),
                 F.sum("packet_size").cast("long").alias("total_bytes")))


def port_traffic(conns: DataFrame) -> DataFrame:
    """Per protocol family (text before the first space) and destination port."""
    return (conns.groupBy(first_word("protocol").alias("protocol_family"), "dst_port")
            .agg(F.count(F.lit(1)).alias("connections"),
                 F.count_distinct("src_mac").alias("unique_devices"),
                 F.sum("packet_size").cast("long").alias("total_bytes")))


def location_statistics(conns: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Per stored location (exact text, null a group) of hotspots with facts.

    Facts are first reduced per (hotspot, device) so the join to the hotspot
    dimension carries far fewer rows than the fact table.
    """
    per = (conns.where(F.col("hotspot_id").isNotNull())
           .groupBy("hotspot_id", "src_mac")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("packet_size").alias("_b")))
    dim = hotspots.select(F.col("id").alias("hotspot_id"), "location")
    joined = per.join(dim, "hotspot_id", "inner")
    return (joined.groupBy("location")
            .agg(F.count_distinct("hotspot_id").alias("hotspots"),
                 F.sum("_n").cast("long").alias("connections"),
                 F.count_distinct("src_mac").alias("unique_devices"),
                 F.sum("_b").cast("long").alias("total_bytes")))


def device_usage(conns: DataFrame) -> DataFrame:
    """Per exact MAC: connections, bytes, active days, hotspots, destinations, first/last."""
    # The distinct counts copy each row once per count, so facts are reduced first.
    visits = (conns.groupBy("src_mac", utc_date("timestamp").alias("day"), "hotspot_id", "dst_ip")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("packet_size").alias("bytes"),
                   F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    return (visits.groupBy("src_mac")
            .agg(F.sum("n").alias("connections"), F.sum("bytes").cast("long").alias("total_bytes"),
                 F.count_distinct("day").alias("active_days"),
                 F.count_distinct("hotspot_id").alias("hotspot_count"),
                 F.count_distinct("dst_ip").alias("destination_count"),
                 F.min("first").alias("first_seen"), F.max("last").alias("last_seen")))


def retention_compliance(conns: DataFrame, as_of: dt.datetime | str, years: int = 2) -> DataFrame:
    """Per hotspot: oldest/newest record, days covered and missing, rows past the limit."""
    cutoff = ts_lit(retention_cutoff(as_of, years))
    agg = (conns.where(F.col("hotspot_id").isNotNull()).groupBy("hotspot_id")
           .agg(F.min("timestamp").alias("oldest"), F.max("timestamp").alias("newest"),
                F.count_distinct(utc_date("timestamp")).alias("days_covered"),
                F.count_if(F.col("timestamp") < cutoff).alias("rows_past_limit")))
    span = F.datediff(utc_date("newest"), utc_date("oldest")) + 1
    return agg.select("hotspot_id", "oldest", "newest", "days_covered",
                      (span - F.col("days_covered")).cast("long").alias("days_missing"),
                      "rows_past_limit")


FACT_CONTENT = ["hotspot_id", "timestamp", "src_mac", "src_ip", "src_port", "dst_ip",
                "dst_port", "protocol", "packet_size", "connection_state", "in_interface",
                "out_interface", "raw_line"]


def replayed_fact_groups(conns: DataFrame) -> DataFrame:
    """Groups of facts with identical content (all but id and created_at), size >= 2.

    Lists them only; they may also be genuine repeated events.
    """
    content = [c for c in conns.columns if c not in ("id", "created_at")]
    return (conns.groupBy(*content)
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                 F.max("created_at").alias("last_stored"))
            .where(F.col("copies") >= 2)
            .select("first_id", "copies", "hotspot_id", "timestamp", "src_mac", "last_stored"))


def roaming_devices_per_day(conns: DataFrame) -> DataFrame:
    """(date, MAC) pairs seen at two or more hotspots that day."""
    return (conns.where(F.col("hotspot_id").isNotNull())
            .groupBy(utc_date("timestamp").alias("date"), "src_mac")
            .agg(F.count_distinct("hotspot_id").alias("hotspot_count"),
                 F.count(F.lit(1)).alias("connections"),
                 F.min_by("hotspot_id", F.struct("timestamp", "id")).alias("first_hotspot_id"))
            .where(F.col("hotspot_count") >= 2))


def top_values_per_day(conns: DataFrame, column: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent non-null values per (hotspot, UTC date), ranked.

    Ties go to the smaller value in binary order. Counting happens first, so
    the window only ranks one row per distinct value, and Spark applies the
    rank limit per task before the window's shuffle.
    """
    counted = (conns.where(F.col("hotspot_id").isNotNull() & F.col(column).isNotNull())
               .groupBy("hotspot_id", utc_date("timestamp").alias("date"),
                        F.col(column).cast("string").alias("value"))
               .agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("hotspot_id", "date").orderBy(F.col("count").desc(), F.col("value"))
    return (counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("hotspot_id", "date", F.col("rank").cast("int"), "value", "count"))


def daily_summaries(conns: DataFrame, top_n: int = 5) -> DataFrame:
    """Per (hotspot, UTC date): connections, devices, bytes, top protocols and destinations.

    The top lists are arrays of ``(value, count)`` structs, most frequent first.
    """
    facts = conns.where(F.col("hotspot_id").isNotNull())
    base = (facts.groupBy("hotspot_id", utc_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("total_connections"),
                 F.count_distinct("src_mac").alias("unique_users"),
                 _bytes_or_zero().alias("total_bytes")))

    def top_array(column: str, name: str) -> DataFrame:
        ranked = top_values_per_day(facts, column, top_n)
        return (ranked.groupBy("hotspot_id", "date")
                .agg(F.array_sort(F.collect_list(F.struct("rank", "value", "count")))
                     .alias("_t"))
                .select("hotspot_id", "date",
                        F.transform("_t", lambda s: F.struct(
                            s["value"].alias("value"), s["count"].alias("count"))).alias(name)))

    empty = F.array().cast("array<struct<value:string,count:bigint>>")
    out = (base.join(top_array("protocol", "top_protocols"), ["hotspot_id", "date"], "left")
           .join(top_array("dst_ip", "top_destinations"), ["hotspot_id", "date"], "left"))
    return out.select("hotspot_id", "date", "total_connections", "unique_users", "total_bytes",
                      F.coalesce("top_protocols", empty).alias("top_protocols"),
                      F.coalesce("top_destinations", empty).alias("top_destinations"))


def monthly_summaries(conns: DataFrame) -> DataFrame:
    """Per (hotspot, UTC month): connections, distinct devices over the month, bytes,
    and the floor of connections per day with traffic."""
    d = utc_date("timestamp")
    return (conns.where(F.col("hotspot_id").isNotNull())
            .groupBy("hotspot_id", F.year(d).alias("year"), F.month(d).alias("month"))
            .agg(F.count(F.lit(1)).alias("total_connections"),
                 F.count_distinct("src_mac").alias("unique_users"),
                 _bytes_or_zero().alias("total_bytes"),
                 F.count_distinct(d).alias("_days"))
            .select("hotspot_id", F.col("year").cast("int"), F.col("month").cast("int"),
                    "total_connections", "unique_users", "total_bytes",
                    F.floor(F.col("total_connections") / F.col("_days")).cast("long")
                    .alias("avg_daily_connections")))


def usage_trend(monthly: DataFrame) -> DataFrame:
    """Month-over-month change per hotspot; null when the previous calendar month
    has no row or its value is 0.

    The window runs over monthly rows (one per hotspot and month), not facts.
    """
    w = Window.partitionBy("hotspot_id").orderBy("year", "month")
    idx = F.col("year") * 12 + F.col("month")
    prev_idx = F.lag(idx).over(w)
    adjacent = prev_idx == idx - 1

    def prev(col: str) -> Column:
        return F.when(adjacent, F.lag(col).over(w))

    def change(cur: str, p: Column) -> Column:
        return F.when(p != 0, (F.col(cur) - p) / p).cast("double")

    staged = monthly.select(
        "hotspot_id", "year", "month", "total_connections", "unique_users", "total_bytes",
        prev("total_connections").alias("prev_connections"),
        prev("unique_users").alias("_prev_users"), prev("total_bytes").alias("_prev_bytes"))
    return staged.select(
        "hotspot_id", "year", "month", "total_connections",
        F.col("prev_connections").cast("long").alias("prev_connections"),
        change("total_connections", F.col("prev_connections")).alias("connections_change"),
        change("unique_users", F.col("_prev_users")).alias("users_change"),
        change("total_bytes", F.col("_prev_bytes")).alias("bytes_change"))


def late_arrivals(conns: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per (hotspot, UTC event date): facts, facts stored more than
    ``late_after_seconds`` after their event time, and the largest delay.

    Late storage points at files that were re-read or delivered late, which
    also shows up as replayed facts.
    """
    delay = (F.unix_micros("created_at") - F.unix_micros("timestamp")) / 1_000_000
    return (conns.groupBy("hotspot_id", utc_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.count_if(delay > late_after_seconds).alias("late_facts"),
                 F.max(delay).cast("long").alias("max_delay_seconds")))


# --- approximate distinct counts ------------------------------------------

# HLL sketch size: 2^14 registers give a relative standard error near 0.8%,
# so a 10% bound is more than ten standard errors away.
HLL_LG_K = 14


def daily_device_sketches(conns: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per UTC date (and ``keys``): exact facts and a mergeable HLL sketch of device MACs.

    Sketches of several days (or hotspots) merge with ``hll_union_agg``.
    """
    return (conns.groupBy(*keys, utc_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("connections"),
                 F.hll_sketch_agg("src_mac", HLL_LG_K).alias("devices_sketch")))


def approx_daily_unique_devices(conns: DataFrame) -> DataFrame:
    """Per UTC date: exact facts and an estimate of distinct devices (all hotspots)."""
    return daily_device_sketches(conns).select(
        "date", "connections",
        F.hll_sketch_estimate("devices_sketch").cast("double").alias("unique_devices_estimate"))


def approx_weekly_unique_devices(daily_sketches: DataFrame) -> DataFrame:
    """Per week (starting Monday): facts and distinct devices estimated by merging
    the daily sketches, so longer periods never rescan the facts."""
    return (daily_sketches.groupBy(F.trunc("date", "week").alias("week_start"))
            .agg(F.sum("connections").cast("long").alias("connections"),
                 F.hll_sketch_estimate(F.hll_union_agg("devices_sketch"))
                 .cast("double").alias("unique_devices_estimate")))


def approx_monthly_unique_devices(daily_sketches: DataFrame) -> DataFrame:
    """Per hotspot and UTC month: facts and distinct devices, by merging daily sketches.

    The relative standard error is about 0.8 %.
    """
    return (daily_sketches.groupBy("hotspot_id", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.sum("connections").alias("connections"),
                 F.hll_sketch_estimate(F.hll_union_agg("devices_sketch"))
                 .cast("double").alias("unique_devices_estimate")))


def approx_hotspot_unique_devices(conns: DataFrame) -> DataFrame:
    """Per hotspot over all history: exact facts and an estimate of distinct devices."""
    return (conns.where(F.col("hotspot_id").isNotNull()).groupBy("hotspot_id")
            .agg(F.count(F.lit(1)).alias("connections"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("src_mac", HLL_LG_K))
                 .cast("double").alias("unique_devices_estimate")))


# --- anomalies ------------------------------------------------------------

def traffic_anomalies(conns: DataFrame, baseline_days: int = 28, min_history: int = 7,
                      threshold: float = 3.0) -> DataFrame:
    """Hotspot-days and device-days whose traffic departs from their own history.

    For each entity and UTC day, connections and bytes are compared with the
    mean and standard deviation of the same entity over the preceding
    ``baseline_days`` days; only days with traffic form the baseline (no
    zero days are imputed). A day is flagged when it has at least
    ``min_history`` baseline days and its connections lie more than
    ``threshold`` spreads from the mean, the spread being the standard
    deviation but at least the square root of the mean. The window runs over
    daily aggregates, so each partition holds one row per entity and day.
    """
    def score(entity_type: str, key: Column, facts: DataFrame) -> DataFrame:
        daily = (facts.groupBy(key.alias("entity"), utc_date("timestamp").alias("date"))
                 .agg(F.count(F.lit(1)).alias("connections"),
                      F.coalesce(F.sum("packet_size"), F.lit(0)).cast("long").alias("bytes")))
        day_no = F.unix_date("date")
        w = (Window.partitionBy("entity").orderBy(day_no)
             .rangeBetween(-baseline_days, -1))
        s = daily.select(
            "*",
            F.count(F.lit(1)).over(w).alias("history_days"),
            F.avg("connections").over(w).alias("mean_connections"),
            F.stddev_samp("connections").over(w).alias("std_connections"),
            F.avg("bytes").over(w).alias("mean_bytes"))
        # Counts vary at least as much as a Poisson count would, so the spread
        # has a floor of sqrt(mean) (and 1): a flat history still yields a score.
        spread = F.greatest(F.coalesce(F.col("std_connections"), F.lit(0.0)),
                            F.sqrt(F.col("mean_connections")), F.lit(1.0))
        z = F.when(F.col("history_days") > 0,
                   (F.col("connections") - F.col("mean_connections")) / spread)
        return s.select(
            F.lit(entity_type).alias("entity_type"), F.col("entity").cast("string").alias("entity"),
            "date", "connections", "bytes", "history_days", "mean_connections",
            "std_connections", z.alias("z_score"),
            ((F.col("history_days") >= min_history) & (F.abs(z) > threshold))
            .alias("is_anomaly"))

    hot = score("hotspot", F.col("hotspot_id"), conns.where(F.col("hotspot_id").isNotNull()))
    dev = score("device", F.col("src_mac"), conns)
    return hot.unionByName(dev).where(F.col("is_anomaly"))
