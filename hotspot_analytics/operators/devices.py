"""What devices do over time: visits, addresses, returns, and their stored state.

One device or address may hold a large share of all facts. Facts are therefore
reduced per key and stretch of time first; what has to be put in order per key
alone is one row per stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date


def device_sessions(conns: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Visits of a device (exact MAC) to a hotspot.

    A fact more than ``gap_seconds`` after the one before it starts a new
    visit; midnight and other hotspots do not. Facts without a hotspot are skipped.

    All facts within one stretch of ``gap_seconds`` on the clock belong to the same visit, so
    only stretches are put in order.
    """
    gap = gap_seconds * 1_000_000
    device = ["src_mac", "hotspot_id"]
    parts = (conns.where(F.col("hotspot_id").isNotNull())
             .groupBy(*device, F.floor(F.unix_micros("timestamp") / gap).alias("stretch"), "dst_ip")
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
                  F.count(F.lit(1)).alias("n"), F.sum("packet_size").alias("bytes")))
    in_order = Window.partitionBy(*device).orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    stretches = (parts.groupBy(*device, "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                 .withColumn("opens", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("first")))
                 .select(*device, "stretch", F.max("opens").over(in_order).alias("session_start")))
    return (parts.join(stretches, [*device, "stretch"]).groupBy(*device, "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("n").alias("connections"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
                 F.count_distinct("dst_ip").alias("destinations"))
            .select(*device, "session_start", "session_end",
                    F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000)
                    .alias("duration_seconds"), "connections", "total_bytes", "destinations"))


def source_address_history(conns: DataFrame) -> DataFrame:
    """Which device used a source address at a hotspot, from when to when.

    One row per unbroken run of facts with the same exact MAC, in order of time and
    id, numbered from 1 per address. Facts without a hotspot are skipped.

    Runs are found per day and then joined over midnight, so that only one row
    per day has to be put in order for an address.
    """
    address = ["hotspot_id", "src_ip"]
    facts = conns.where(F.col("hotspot_id").isNotNull()).select(
        *address, utc_date("timestamp").alias("day"), "timestamp", "id", "src_mac")
    in_day = Window.partitionBy(*address, "day").orderBy("timestamp", "id")
    changed = ~F.col("src_mac").eqNullSafe(F.lag("src_mac").over(in_day)) | (F.row_number().over(in_day) == 1)
    runs = (facts.withColumn("changed", changed.cast("long"))
            .withColumn("run", F.sum("changed").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*address, "day", "run", "src_mac")
            .agg(F.min("timestamp").alias("used_from"), F.max("timestamp").alias("used_to"),
                 F.count(F.lit(1)).alias("n")))
    by_day = Window.partitionBy(*address).orderBy("day")
    days = (runs.groupBy(*address, "day")
            .agg(F.max("run").alias("runs"), F.min_by("src_mac", "run").alias("opener"),
                 F.max_by("src_mac", "run").alias("closer"))
            .withColumn("continued", (F.col("opener").eqNullSafe(F.lag("closer").over(by_day))
                                      & (F.row_number().over(by_day) > 1)).cast("long"))
            .withColumn("before", F.sum(F.col("runs") - F.col("continued")).over(by_day) - F.col("runs"))
            .select(*address, "day", "before"))
    return (runs.join(days, [*address, "day"])
            .groupBy(*address, (F.col("before") + F.col("run")).alias("period"), "src_mac")
            .agg(F.min("used_from").alias("used_from"), F.max("used_to").alias("used_to"),
                 F.sum("n").alias("connections")))


def returning_devices(conns: DataFrame) -> DataFrame:
    """Per hotspot and UTC month: active, new, returning and lapsed devices (exact MACs).

    A device lapses in the month after one with facts if it has none there; months
    without any fact at the hotspot have no row.
    """
    day = utc_date("timestamp")
    seen = (conns.where(F.col("hotspot_id").isNotNull())
            .select("hotspot_id", "src_mac", (F.year(day) * 12 + F.month(day) - 1).alias("at")).distinct())
    months = Window.partitionBy("hotspot_id", "src_mac").orderBy("at")
    marked = seen.select("hotspot_id", "at", F.lag("at").over(months).isNull().alias("new"),
                         F.coalesce(F.lead("at").over(months) > F.col("at") + 1, F.lit(True)).alias("leaves"))
    monthly = marked.groupBy("hotspot_id", "at").agg(
        F.count(F.lit(1)).alias("active_devices"), F.count_if("new").alias("new_devices"),
        F.count_if("leaves").alias("leaving"))
    hotspot = Window.partitionBy("hotspot_id").orderBy("at")
    lapsed = F.when(F.lag("at").over(hotspot) == F.col("at") - 1, F.lag("leaving").over(hotspot))
    return monthly.select(
        "hotspot_id", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).alias("month"),
        "active_devices", "new_devices", (F.col("active_devices") - F.col("new_devices")).alias("returning_devices"),
        F.coalesce(lapsed, F.lit(0)).cast("long").alias("lapsed_devices"))


def device_state_differences(users: DataFrame, conns: DataFrame) -> DataFrame:
    """Pairs of device and hotspot whose stored state is not what the facts give.

    ``status`` is ``no_state``, ``no_facts`` or ``differs``. Rows without a hotspot are skipped.
    """
    pair = ["mac_address", "hotspot_id"]

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("long")

    stored = users.where(F.col("hotspot_id").isNotNull()).groupBy(*pair).agg(
        F.min("first_seen").alias("stored_first_seen"), F.max("last_seen").alias("stored_last_seen"),
        total("total_connections").alias("stored_connections"), total("total_bytes").alias("stored_bytes"))
    facts = conns.where(F.col("hotspot_id").isNotNull()).groupBy(
        F.col("src_mac").alias("mac_address"), "hotspot_id").agg(
        F.min("timestamp").alias("fact_first_seen"), F.max("timestamp").alias("fact_last_seen"),
        F.count(F.lit(1)).alias("fact_connections"), total("packet_size").alias("fact_bytes"))
    values = ["first_seen", "last_seen", "connections", "bytes"]
    same = F.lit(True)
    for value in values:
        same = same & F.col(f"stored_{value}").eqNullSafe(F.col(f"fact_{value}"))
    status = (F.when(F.col("stored_connections").isNull(), "no_state")
              .when(F.col("fact_connections").isNull(), "no_facts").otherwise("differs"))
    return (stored.join(facts, pair, "full").where(~same)
            .select(*pair, status.alias("status"), *(f"{side}_{value}" for value in values for side in ("stored", "fact"))))


def peak_devices(conns: DataFrame, idle_seconds: int = 3600) -> DataFrame:
    """Per hotspot and UTC date: the most devices online at once, and when that was first so.

    A device is online from each of its facts for less than ``idle_seconds``. Only the times of facts
    on the date are looked at, but devices of the evening before count until they are idle.

    Visits become one step up and one down. Each day sums its own steps from what the days before
    it left, so a busy hotspot is spread over its days.
    """
    sessions = device_sessions(conns, idle_seconds)
    idle = F.make_interval(secs=F.lit(idle_seconds))
    first_facts = (conns.where(F.col("hotspot_id").isNotNull())
                   .groupBy("hotspot_id", utc_date("timestamp").alias("date")).agg(F.min("timestamp").alias("at")))
    steps = (sessions.select("hotspot_id", F.col("session_start").alias("at"), F.lit(1).alias("step"), F.lit(True).alias("fact"))
             .unionByName(sessions.select("hotspot_id", (F.col("session_end") + idle).alias("at"), F.lit(-1).alias("step"),
                                          F.lit(False).alias("fact")))
             .unionByName(first_facts.select("hotspot_id", "at", F.lit(0).alias("step"), F.lit(True).alias("fact")))
             .groupBy("hotspot_id", "at").agg(F.sum("step").alias("step"), F.max("fact").alias("fact"))
             .withColumn("date", utc_date("at")))
    earlier = Window.partitionBy("hotspot_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = (steps.groupBy("hotspot_id", "date").agg(F.sum("step").alias("left"))
            .select("hotspot_id", "date", F.coalesce(F.sum("left").over(earlier), F.lit(0)).alias("before")))
    online = F.sum("step").over(Window.partitionBy("hotspot_id", "date").orderBy("at"))
    return (steps.withColumn("online", online).where("fact").join(days, ["hotspot_id", "date"])
            .groupBy("hotspot_id", "date")
            .agg(F.max(F.col("online") + F.col("before")).cast("long").alias("peak_devices"),
                 F.min_by("at", F.struct((-F.col("online")).alias("less"), "at")).alias("peak_at")))


def _requested(requests: DataFrame, minutes: int) -> DataFrame:
    """Each request under the stretches of time that its answers may lie in."""
    stretch = F.floor(F.unix_micros("requested_at") / (minutes * 60_000_000))
    return (requests.select("dst_ip", "dst_port", "requested_at").where("dst_port is not null").distinct()
            .withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1))))


def answer_requests(conns: DataFrame, requests: DataFrame, minutes: int = 5) -> DataFrame:
    """Devices that connected to a destination around a time, for requests of authorities.

    ``requests`` has dst_ip, dst_port and requested_at. Clocks may differ by up to ``minutes``. One row per
    request, device and hotspot (null for facts that lost theirs), with the number of connections, the first and the
    last. Facts meet requests by destination and stretch of time, so only near ones are compared.
    """
    near = F.abs(F.unix_micros("timestamp") - F.unix_micros("requested_at")) <= minutes * 60_000_000
    stretch = F.floor(F.unix_micros("timestamp") / (minutes * 60_000_000))
    return (conns.select("dst_ip", "dst_port", "timestamp", "src_mac", "hotspot_id", stretch.alias("stretch"))
            .join(_requested(requests, minutes), ["dst_ip", "dst_port", "stretch"]).where(near)
            .groupBy("dst_ip", "dst_port", "requested_at", "src_mac", "hotspot_id")
            .agg(F.count(F.lit(1)).alias("connections"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def unanswered_requests(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """The requests for which ``answer_requests`` named no device."""
    match = [requests[name].eqNullSafe(answers[name]) for name in ("dst_ip", "dst_port", "requested_at")]
    return requests.join(answers, match, "left_anti")


#: Hashes that a device sketch keeps, as a power of two. The relative standard error of a union is 0.8 %.
SKETCH_LG_ENTRIES = 14


def monthly_device_sets(conns: DataFrame) -> DataFrame:
    """One theta sketch of devices (exact MACs) per hotspot and UTC month.

    These sketches merge over months, and also intersect and subtract.
    """
    return (conns.where(F.col("hotspot_id").isNotNull())
            .groupBy("hotspot_id", F.trunc(utc_date("timestamp"), "month").alias("month"))
            .agg(F.theta_sketch_agg("src_mac", SKETCH_LG_ENTRIES).alias("devices")))


def hotspot_overlap(device_sets: DataFrame) -> DataFrame:
    """Estimated devices at either and at both of two hotspots, for every pair, from stored monthly sketches.

    Both estimates are off by about 0.8 % of the devices at either hotspot (one standard error).
    Choose months before the call to compare periods.
    """
    whole = device_sets.groupBy("hotspot_id").agg(F.theta_union_agg("devices", SKETCH_LG_ENTRIES).alias("devices"))
    a, b = (whole.select(F.col("hotspot_id").alias(f"hotspot_{side}"), F.col("devices").alias(side)) for side in "ab")
    return a.join(b, F.col("hotspot_a") < F.col("hotspot_b")).select(
        "hotspot_a", "hotspot_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_LG_ENTRIES)).cast("double").alias("all_devices_estimate"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("shared_devices_estimate"))


def lost_devices(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per hotspot, the estimated number of devices in the monthly sketches ``earlier`` that ``later`` has not."""
    def merged(sets: DataFrame, name: str) -> DataFrame:
        return sets.groupBy("hotspot_id").agg(F.theta_union_agg("devices", SKETCH_LG_ENTRIES).alias(name))

    both = merged(earlier, "a").join(merged(later, "b"), "hotspot_id", "left")
    left = F.when(F.col("b").isNull(), F.col("a")).otherwise(F.theta_difference("a", "b"))
    return both.select("hotspot_id", F.theta_sketch_estimate(left).cast("double").alias("lost_devices_estimate"))
