"""Hotspot and device tables: registration, id resolution, merges and enrichment.

Upserts are set-based merges (anti/outer joins plus unions) producing a new
snapshot; nothing is updated in place. Whether the hotspot dimension is broadcast
is left to Spark, which knows its size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.network import cidr_network, cidr_prefix, ipv4_to_long, network_key
from ..functions.time import ts_lit
from ..session import checkpoint_root

HOTSPOT_COLUMNS = ["id", "name", "location", "ip_range", "created_at", "updated_at",
                   "status", "description", "contact_info"]


def with_hotspot_name(df: DataFrame, hotspots: DataFrame, key: str = "hotspot_id",
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``hotspot_name`` (and ``extra`` hotspot columns) by an inner join on the id.

    Rows with a null or unknown hotspot id are dropped; inactive hotspots are kept.
    """
    dim = hotspots.select(F.col("id").alias("_hid"), F.col("name").alias("hotspot_name"),
                          *[F.col(c) for c in extra])
    dim = dim
    return df.join(dim, df[key] == dim["_hid"], "inner").drop("_hid")


def _next_ids(new_rows: DataFrame, existing_ids: DataFrame, order: list[str], highest_id: int = 0) -> DataFrame:
    """Number ``new_rows`` in ``order``, from the first id above ``highest_id`` and all existing ones.

    The numbering is distributed: rows are range-partitioned and sorted on
    ``order``, each partition counts its rows (one small row per partition),
    and a row's id is the base plus its partition's offset plus its position
    in the partition. The tagged rows are checkpointed first, so the counts
    and the ids see the same partitions even if a task is recomputed.
    ``order`` must be unique per row (names are).
    """
    spark = new_rows.sparkSession
    base = max(highest_id, existing_ids.agg(F.max("id")).first()[0] or 0)
    parts = max(1, spark.sparkContext.defaultParallelism)
    tagged = (new_rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    checkpoint_root(spark)
    tagged = tagged.withColumn(
        "_idx", F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)).checkpoint()
    counts = sorted((r["_pid"], r["_n"]) for r in
                    tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    if not counts:
        return tagged.withColumn("id", F.lit(None).cast("long")).drop("_pid", "_pos", "_idx")
    offsets, total = [], 0
    for pid, n in counts:
        offsets += [F.lit(pid), F.lit(total)]
        total += n
    offset = F.element_at(F.create_map(*offsets), F.col("_pid"))
    return (tagged.withColumn("id", (F.lit(base) + offset + F.col("_idx") + 1).cast("long"))
            .drop("_pid", "_pos", "_idx"))


def assign_hotspot_ids(parsed: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Add ``hotspot_id`` to parsed facts by exact host name.

    ``hotspots`` must already hold every host name (see ``register_hotspots``,
    which gives unseen names fresh ids).
    """
    dim = hotspots.select(F.col("name").alias("_name"),
                                            F.col("id").alias("hotspot_id"))
    return parsed.join(dim, parsed["hotspot_name"] == dim["_name"], "left").drop("_name")


def register_hotspots(hotspots: DataFrame, facts: DataFrame, highest_id: int = 0) -> DataFrame:
    """Stored hotspots plus one ``active`` row per host name not stored yet.

    A new row's ``created_at`` is the earliest event of its lines; existing rows
    do not change, so an inactive hotspot that logs again stays inactive.
    """
    seen = facts.groupBy(F.col("hotspot_name").alias("name")).agg(
        F.min("timestamp").alias("created_at"))
    new = seen.join(hotspots.select("name"), "name", "left_anti")
    new = _next_ids(new, hotspots, ["name"], highest_id)
    new_rows = new.select(
        "id", "name", F.lit(None).cast("string").alias("location"),
        F.lit(None).cast("string").alias("ip_range"), "created_at",
        F.col("created_at").alias("updated_at"), F.lit("active").alias("status"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("string").alias("contact_info"))
    return hotspots.select(*HOTSPOT_COLUMNS).unionByName(new_rows)


def with_display_name(df: DataFrame, aliases: DataFrame, col: str = "name") -> DataFrame:
    """Add ``display_name``: the friendly label of the alias whose stored name or
    spelling equals ``col``, else ``col`` itself."""
    by_alias = aliases.select(F.col("alias").alias("_k"), "display_name")
    by_name = aliases.select(F.col("hotspot_name").alias("_k"), "display_name")
    labels = (by_alias.unionByName(by_name).where(F.col("display_name").isNotNull())
              .groupBy("_k").agg(F.min("display_name").alias("_label")))
    labels = labels
    return (df.join(labels, df[col] == labels["_k"], "left")
            .withColumn("display_name", F.coalesce(F.col("_label"), F.col(col)))
            .drop("_k", "_label"))


def resolve_hotspot_ids(parsed: DataFrame, hotspots: DataFrame, ignore_case: bool = False,
                        keep_unknown: bool = False) -> DataFrame:
    """Map each parsed line's host to a stored hotspot id.

    Exact by default; with ``ignore_case`` both sides are compared after Unicode
    lower-casing and the smallest matching id wins, even over an exact match.
    Unknown hosts are dropped unless ``keep_unknown`` (then the id is null).
    """
    key = F.lower if ignore_case else (lambda c: c)
    dim = (hotspots.where(F.col("name").isNotNull())
           .groupBy(key(F.col("name")).alias("_key"))
           .agg(F.min("id").alias("hotspot_id")))
    dim = dim
    joined = parsed.join(dim, key(parsed["hotspot_name"]) == dim["_key"],
                         "left" if keep_unknown else "inner")
    return joined.drop("_key")


def upsert_discovered_hotspots(hotspots: DataFrame, names: DataFrame,
                               as_of: dt.datetime, highest_id: int = 0) -> DataFrame:
    """Insert directories not stored as hotspots; reactivate stored ones.

    A new hotspot takes its name as location, status ``active`` and ``as_of``
    as both timestamps. A stored hotspot whose name is a directory becomes
    ``active`` with ``updated_at = as_of``; all other hotspots are unchanged.
    """
    now = ts_lit(as_of)
    found = names.select("name").where(F.col("name").isNotNull()).distinct()
    flagged = hotspots.select(*HOTSPOT_COLUMNS).join(
        found.withColumn("_found", F.lit(True)), "name", "left")
    touched = F.coalesce(F.col("_found"), F.lit(False))
    existing = flagged.select(
        "id", "name", "location", "ip_range", "created_at",
        F.when(touched, now).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(touched, F.lit("active")).otherwise(F.col("status")).alias("status"),
        "description", "contact_info")
    new = _next_ids(found.join(hotspots.select("name"), "name", "left_anti"), hotspots, ["name"], highest_id)
    new_rows = new.select(
        "id", "name", F.col("name").alias("location"),
        F.lit(None).cast("string").alias("ip_range"), now.alias("created_at"),
        now.alias("updated_at"), F.lit("active").alias("status"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("string").alias("contact_info"))
    return existing.unionByName(new_rows)


def seed_hotspots(hotspots: DataFrame, seeds: DataFrame,
                  as_of: dt.datetime | None = None, highest_id: int = 0) -> DataFrame:
    """Stored hotspots plus curated seeds whose names are not stored (case-sensitive).

    New ids lie above all stored ones and above ``highest_id``, the highest ever given out.
    """
    now = ts_lit(as_of) if as_of else F.lit(None).cast("timestamp")
    new = seeds.join(hotspots.select("name"), "name", "left_anti")
    new = _next_ids(new, hotspots, ["name"], highest_id)
    new_rows = new.select(
        "id", "name", "location", "ip_range", now.alias("created_at"), now.alias("updated_at"),
        F.lit("active").alias("status"), "description",
        F.lit(None).cast("string").alias("contact_info"))
    return hotspots.select(*HOTSPOT_COLUMNS).unionByName(new_rows)


def discover_hotspots(directories: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Directory names (column ``directory``) that equal no stored hotspot name."""
    found = directories.select(F.col("directory").alias("name")).where(
        F.col("name").isNotNull()).distinct()
    return found.join(hotspots.select("name"), "name", "left_anti")


# --- device state ----------------------------------------------------------

USER_COLUMNS = ["id", "mac_address", "hotspot_id", "first_seen", "last_seen",
                "total_connections", "total_bytes", "device_info", "created_at", "updated_at"]

def with_new_ids(df: DataFrame, highest: int) -> DataFrame:
    """Give every row an id above ``highest``, without counting or sorting the rows.

    The n-th rows of all partitions share a stretch of 2^20 ids, so a load uses up ids by its
    largest partition only. They are settled once the result is written.
    """
    place = F.monotonically_increasing_id()  # partition number in the upper bits, place in the lower 33
    within, partition = place.bitwiseAND(F.lit((1 << 33) - 1)), F.shiftright(place, 33)
    return df.withColumn("id", F.lit(highest + 1) + within * F.lit(1 << 20) + partition)


def batch_device_totals(facts: DataFrame) -> DataFrame:
    """Per ``(src_mac, hotspot_id)`` of a batch: min/max time, facts and bytes.

    Partial aggregation runs before the shuffle, so a busy device or hotspot
    reaches the reducers as one row per map task.
    """
    return (facts.where(F.col("hotspot_id").isNotNull())
            .groupBy(F.col("src_mac").alias("mac_address"), "hotspot_id")
            .agg(F.min("timestamp").alias("b_first"), F.max("timestamp").alias("b_last"),
                 F.count(F.lit(1)).alias("b_count"),
                 F.coalesce(F.sum("packet_size"), F.lit(0)).cast("long").alias("b_bytes")))


def device_changes(facts: DataFrame, as_of: dt.datetime | None = None, highest_id: int = 0) -> DataFrame:
    """What a batch of facts adds to the device table, as rows that ``merged_devices`` merges into it."""
    now = ts_lit(as_of) if as_of else F.current_timestamp()
    return with_new_ids(batch_device_totals(facts), highest_id).select(
        "id", "mac_address", "hotspot_id", F.col("b_first").alias("first_seen"), F.col("b_last").alias("last_seen"),
        F.col("b_count").alias("total_connections"), F.col("b_bytes").alias("total_bytes"),
        F.lit(None).cast("string").alias("device_info"), now.alias("created_at"), now.alias("updated_at"))


def merged_devices(rows: DataFrame) -> DataFrame:
    """Device rows of the same ``(mac_address, hotspot_id)`` as one: the first id stays, counts and bytes add up.

    Rows without a hotspot are separate devices and stay as they are.
    """
    merged = (rows.where(F.col("hotspot_id").isNotNull()).groupBy("mac_address", "hotspot_id")
              .agg(F.min("id").alias("id"), F.min("first_seen").alias("first_seen"),
                   F.max("last_seen").alias("last_seen"),
                   F.coalesce(F.sum("total_connections"), F.lit(0)).cast("long").alias("total_connections"),
                   F.coalesce(F.sum("total_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
                   F.max("device_info").alias("device_info"), F.min("created_at").alias("created_at"),
                   F.max("updated_at").alias("updated_at")))
    return merged.select(*USER_COLUMNS).unionByName(rows.where(F.col("hotspot_id").isNull()).select(*USER_COLUMNS))


def upsert_users(users: DataFrame, facts: DataFrame, as_of: dt.datetime | None = None,
                 highest_id: int = 0) -> DataFrame:
    """Merge a batch of facts into the per-device, per-hotspot state table.

    Per ``(mac_address, hotspot_id)``: first seen is the earlier of stored and
    batch minimum, last seen the later (event time, not arrival), counts and
    bytes add. Stored ids are kept, new pairs get ids above all stored ones and
    above ``highest_id``, touched rows get ``updated_at``. Rows with a null hotspot id are not part of the result.
    """
    now = ts_lit(as_of) if as_of else F.current_timestamp()
    stored = users.where(F.col("hotspot_id").isNotNull()).select(*USER_COLUMNS)
    batch = batch_device_totals(facts)
    m = stored.join(batch, ["mac_address", "hotspot_id"], "full_outer")
    highest_id = max(highest_id, users.agg(F.max("id")).first()[0] or 0)
    in_batch = F.col("b_count").isNotNull()
    return m.select(
        F.coalesce(F.col("id"), F.lit(highest_id + 1) + F.monotonically_increasing_id()).alias("id"),
        "mac_address", "hotspot_id",
        F.least("first_seen", "b_first").alias("first_seen"),
        F.greatest("last_seen", "b_last").alias("last_seen"),
        (F.coalesce(F.col("total_connections"), F.lit(0))
         + F.coalesce(F.col("b_count"), F.lit(0))).cast("long").alias("total_connections"),
        (F.coalesce(F.col("total_bytes"), F.lit(0))
         + F.coalesce(F.col("b_bytes"), F.lit(0))).cast("long").alias("total_bytes"),
        "device_info",
        F.coalesce(F.col("created_at"), now).alias("created_at"),
        F.when(in_batch, now).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def upsert_roaming_devices(facts: DataFrame, devices: DataFrame | None = None,
                           users: DataFrame | None = None) -> DataFrame:
    """One row per MAC across hotspots, following the hotspot of its latest fact.

    ``hotspot_id`` comes from the fact with the greatest ``(timestamp, id)``;
    counts span all hotspots. With a stored ``devices`` table the batch is
    merged into it (the stored latest hotspot wins only when it is later). The number of
    hotspots then comes from ``users``, the table per device and hotspot with the batch merged in.
    """
    f = facts.where(F.col("hotspot_id").isNotNull())
    order = F.struct("timestamp", "id") if "id" in facts.columns else F.struct("timestamp")
    batch = f.groupBy(F.col("src_mac").alias("mac_address")).agg(
        F.max_by("hotspot_id", order).alias("hotspot_id"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("total_connections"),
        F.coalesce(F.sum("packet_size"), F.lit(0)).cast("long").alias("total_bytes"),
        F.count_distinct("hotspot_id").alias("hotspot_count"))
    if devices is None:
        return batch
    if users is None:
        raise ValueError("the device table per hotspot is needed to count hotspots over several batches")
    hotspots = (users.where(F.col("hotspot_id").isNotNull()).groupBy("mac_address")
                .agg(F.count_distinct("hotspot_id").alias("hotspot_count")))
    m = devices.alias("d").join(batch.alias("b"), "mac_address", "full_outer")
    later = F.col("b.last_seen") >= F.coalesce(F.col("d.last_seen"), F.col("b.last_seen"))
    merged = m.select(
        "mac_address",
        F.when(F.col("b.hotspot_id").isNotNull() & later, F.col("b.hotspot_id"))
        .otherwise(F.col("d.hotspot_id")).alias("hotspot_id"),
        F.least("d.first_seen", "b.first_seen").alias("first_seen"),
        F.greatest("d.last_seen", "b.last_seen").alias("last_seen"),
        (F.coalesce(F.col("d.total_connections"), F.lit(0))
         + F.coalesce(F.col("b.total_connections"), F.lit(0))).alias("total_connections"),
        (F.coalesce(F.col("d.total_bytes"), F.lit(0))
         + F.coalesce(F.col("b.total_bytes"), F.lit(0))).alias("total_bytes"))
    return merged.join(hotspots, "mac_address", "left")


def cascade_delete_counts(hotspots: DataFrame, users: DataFrame, connections: DataFrame,
                          ids: list[int]) -> DataFrame:
    """Per table: rows before and rows a cascading delete of ``ids`` removes."""
    id_lit = [F.lit(i) for i in ids]

    def counts(df: DataFrame, name: str, key: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows_before"),
                      F.count_if(F.col(key).isin(*id_lit)).alias("rows_removed")).select(
            F.lit(name).alias("table_name"), "rows_before", "rows_removed")

    return (counts(hotspots, "hotspots", "id")
            .unionByName(counts(users, "users", "hotspot_id"))
            .unionByName(counts(connections, "connections", "hotspot_id")))


def without_hotspots(df: DataFrame, ids: list[int], key: str = "hotspot_id") -> DataFrame:
    """Rows whose ``key`` is not one of ``ids``; null keys are kept."""
    return df.where(F.col(key).isNull() | ~F.col(key).isin(*[F.lit(i) for i in ids]))


# --- address enrichment ----------------------------------------------------

def enrich_by_cidr(conns: DataFrame, ranges: DataFrame, ip_col: str = "src_ip") -> DataFrame:
    """Tag each row with the most specific matching range (longest prefix wins).

    Every distinct address is resolved once: it is tried at each prefix length
    that occurs in ``ranges`` (at most 33) by one equi-join on length and
    network, and the longest hit is joined back to the rows. Equal networks go
    to the smallest ``range_id``; unmatched rows stay.
    """
    r = ranges.select("range_id", "network", "location", "isp",
                      cidr_prefix("network").alias("_p"), cidr_network("network").alias("_net"))
    r = (r.where(F.col("_p").isNotNull()).groupBy("_p", "_net")
         .agg(F.min_by(F.struct("range_id", "network", "location", "isp"), "range_id").alias("_r")))
    prefixes = sorted(row[0] for row in r.select("_p").distinct().collect())
    if not prefixes:
        none = F.lit(None)
        return conns.select(*conns.columns, none.cast("long").alias("range_id"), none.cast("string").alias("network"),
                            none.cast("string").alias("location"), none.cast("string").alias("isp"))
    ip = ipv4_to_long(ip_col)
    tried = F.explode(F.array(*[F.struct(F.lit(p).cast("int").alias("_p"), network_key(ip, p).cast("long").alias("_net"))
                                for p in prefixes]))
    hits = (conns.select(F.col(ip_col).alias("_address")).distinct()
            .withColumnRenamed("_address", ip_col).select(F.col(ip_col).alias("_address"), tried.alias("_try"))
            .select("_address", "_try._p", "_try._net")
            .join(r.select(F.col("_p").cast("int").alias("_p"), F.col("_net").cast("long").alias("_net"), "_r"),
                  ["_p", "_net"])
            .groupBy("_address").agg(F.max_by("_r", "_p").alias("_best")))
    return conns.join(hits, conns[ip_col] == hits["_address"], "left").select(
        *[conns[c] for c in conns.columns], "_best.range_id", "_best.network", "_best.location", "_best.isp")
