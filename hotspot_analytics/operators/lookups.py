"""Lookups over connections, devices and hotspots: filters, search, pages, top-k.

Every ordering ends with ``id`` so that limits and pages are deterministic.
A ``limit`` after ``orderBy`` plans as ``TakeOrderedAndProject``: each task
keeps its own top rows and only those reach the final merge.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import first_word, like_escape
from ..functions.time import as_date, month_labels_between, ts_lit, utc, utc_date
from .entities import with_hotspot_name

def newest_first() -> list:
    """Timestamp descending, then id descending."""
    return [F.col("timestamp").desc(), F.col("id").desc()]


def _month_pruned(conns: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Restrict a month-partitioned fact table to the months overlapping [start, end]."""
    if "month" in conns.columns:
        return conns.where(F.col("month").isin(month_labels_between(start, end)))
    return conns


def filter_connections(conns: DataFrame, hotspots: DataFrame, hotspot_id: int | None = None,
                       start: dt.datetime | None = None, end: dt.datetime | None = None,
                       limit: int = 100) -> DataFrame:
    """Newest connections matching all given filters, with the hotspot name.

    Both bounds are inclusive instants; a date-only ``end`` means its midnight.
    """
    df = conns
    if hotspot_id is not None:
        df = df.where(F.col("hotspot_id") == hotspot_id)
    if start is not None:
        df = df.where(F.col("timestamp") >= ts_lit(start))
    if end is not None:
        df = df.where(F.col("timestamp") <= ts_lit(end))
    if start is not None and end is not None:
        df = _month_pruned(df, start, end)
    df = with_hotspot_name(df, hotspots)
    return df.orderBy(*newest_first()).limit(limit).select(
        "id", "hotspot_id", "hotspot_name", "timestamp", "src_mac", "src_ip", "src_port",
        "dst_ip", "dst_port", "protocol", "packet_size")


def search_connections(conns: DataFrame, hotspots: DataFrame, term: str,
                       limit: int = 100) -> DataFrame:
    """Case-insensitive substring search over MAC, addresses, protocol and hotspot name.

    ``%`` and ``_`` in the term are wildcards; a backslash is literal.
    Addresses are matched as bare text. An empty term is an error.
    """
    if term is None or term == "":
        raise ValueError("search term must not be empty")
    pattern = f"%{like_escape(term)}%"
    df = with_hotspot_name(conns, hotspots)
    hit = (F.col("src_mac").ilike(pattern) | F.col("src_ip").ilike(pattern)
           | F.col("dst_ip").ilike(pattern) | F.col("protocol").ilike(pattern)
           | F.col("hotspot_name").ilike(pattern))
    return df.where(hit).orderBy(*newest_first()).limit(limit).select(
        "id", "hotspot_name", "timestamp", "src_mac", "src_ip", "dst_ip", "protocol")


def get_hotspot(hotspots: DataFrame, hotspot_id: int) -> DataFrame:
    """The stored row of one hotspot, or no row when the id is absent."""
    return hotspots.where(F.col("id") == hotspot_id)


def user_activity(users: DataFrame, hotspots: DataFrame, mac: str | None = None,
                  limit: int = 100) -> DataFrame:
    """Stored device state with hotspot names, latest first.

    With a MAC (exact, case-sensitive) every matching row is returned;
    without one, the first ``limit`` rows of all devices.
    """
    df = users if mac is None else users.where(F.col("mac_address") == mac)
    df = with_hotspot_name(df, hotspots).orderBy(F.col("last_seen").desc(), F.col("id").desc())
    if mac is None:
        df = df.limit(limit)
    return df.select("id", "mac_address", "hotspot_id", "hotspot_name", "first_seen",
                     "last_seen", "total_connections", "total_bytes")


def paginate(df: DataFrame, order: list, page: int = 1, page_size: int = 50) -> DataFrame:
    """One 1-based page of ``df`` in ``order``, with ``total_pages`` on every row.

    The total is one distributed count; the page itself is a bounded top-k.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be positive")
    total = df.count()
    pages = math.ceil(total / page_size)
    return (df.orderBy(*order).offset((page - 1) * page_size).limit(page_size)
            .withColumn("total_pages", F.lit(pages).cast("long")))


def state_label(col: str = "connection_state"):
    """``new`` for new connections, else ``active``."""
    return F.when(F.col(col) == "new", "new").otherwise("active")


def hotspot_status_label(col: str = "status"):
    """``active`` for active hotspots, else ``passive``."""
    return F.when(F.col(col) == "active", "active").otherwise("passive")


def browse_connections(conns: DataFrame, hotspots: DataFrame, src_ip: str | None = None,
                       protocol: str | None = None, date: dt.date | str | None = None,
                       hotspot_id: int | None = None, page: int = 1,
                       page_size: int = 50) -> DataFrame:
    """Exact-filter browsing: source address, protocol family, UTC day, hotspot."""
    df = conns
    if hotspot_id is not None:
        df = df.where(F.col("hotspot_id") == hotspot_id)
    if src_ip is not None:
        df = df.where(F.col("src_ip") == src_ip)
    if protocol is not None:
        df = df.where(first_word("protocol") == protocol)
    if date is not None:
        d = as_date(date)
        lo = utc(d)
        hi = lo + dt.timedelta(days=1)
        df = df.where((F.col("timestamp") >= ts_lit(lo)) & (F.col("timestamp") < ts_lit(hi)))
        df = _month_pruned(df, lo, lo)
    df = with_hotspot_name(df, hotspots).select(
        "id", "timestamp", "hotspot_name", "src_mac", "src_ip", "dst_ip", "dst_port",
        "protocol", "packet_size", state_label().alias("state_label"))
    return paginate(df, newest_first(), page, page_size)


def browse_users(users: DataFrame, conns: DataFrame, hotspots: DataFrame,
                 as_of: dt.datetime, mac: str | None = None, hotspot_id: int | None = None,
                 date: dt.date | str | None = None, page: int = 1,
                 page_size: int = 50) -> DataFrame:
    """Paged devices with their latest source address and recent activity.

    ``latest_src_ip`` comes from the device's fact with the greatest
    ``(timestamp, id)`` at that hotspot; only facts of the page's devices are
    aggregated (the page is at most ``page_size`` rows, so it is broadcast).
    ``is_active`` means last seen within the 24 hours up to ``as_of``.
    """
    df = users
    if hotspot_id is not None:
        df = df.where(F.col("hotspot_id") == hotspot_id)
    if mac is not None:
        df = df.where(F.col("mac_address") == mac)
    if date is not None:
        df = df.where(utc_date("last_seen") == F.lit(as_date(date)))
    df = with_hotspot_name(df, hotspots)
    paged = paginate(df, [F.col("last_seen").desc(), F.col("id").desc()], page, page_size)
    # The page holds at most page_size rows, so both hints below are bounded.
    keys = F.broadcast(paged.select(F.col("mac_address").alias("src_mac"),
                                    F.col("hotspot_id").alias("_h")).distinct())
    facts = conns if hotspot_id is None else conns.where(F.col("hotspot_id") == hotspot_id)
    latest = (facts.join(keys, (facts["src_mac"] == keys["src_mac"])
                         & (facts["hotspot_id"] == keys["_h"]), "left_semi")
              .groupBy("src_mac", "hotspot_id")
              .agg(F.max_by("src_ip", F.struct("timestamp", "id")).alias("latest_src_ip")))
    latest = F.broadcast(latest.select(F.col("src_mac").alias("_mac"),
                                       F.col("hotspot_id").alias("_hid"), "latest_src_ip"))
    out = paged.join(latest, (paged["mac_address"] == latest["_mac"])
                     & (paged["hotspot_id"] == latest["_hid"]), "left")
    now = ts_lit(as_of)
    active = (F.col("last_seen") >= now - F.expr("INTERVAL 24 HOURS")) & (F.col("last_seen") <= now)
    return out.select(
        "id", "mac_address", "hotspot_name", "first_seen", "last_seen", "total_connections",
        "latest_src_ip", F.coalesce(active, F.lit(False)).alias("is_active"), "total_pages")


def legal_report(conns: DataFrame, hotspots: DataFrame, start: dt.date | str,
                 end: dt.date | str, mac: str | None = None, ip: str | None = None) -> DataFrame:
    """Every connection of a device (or address) over whole UTC days, time-ordered.

    No limit; on a month-partitioned store only overlapping months are read.
    """
    lo = utc(as_date(start))
    hi = utc(as_date(end)) + dt.timedelta(days=1)
    df = conns.where((F.col("timestamp") >= ts_lit(lo)) & (F.col("timestamp") < ts_lit(hi)))
    df = _month_pruned(df, lo, hi - dt.timedelta(microseconds=1))
    if mac is not None:
        df = df.where(F.col("src_mac") == mac)
    if ip is not None:
        df = df.where(F.col("src_ip") == ip)
    df = with_hotspot_name(df, hotspots, extra=("location",))
    return df.orderBy("timestamp", "id").select(
        "id", "timestamp", "hotspot_name", "location", "src_mac", "src_ip", "src_port",
        "dst_ip", "dst_port", "protocol")


def list_hotspots(hotspots: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """All hotspots by name (binary order), then id.

    With ``aliases`` a ``display_name`` and a ``status_label`` (active or
    passive) are added for display.
    """
    cols = ["id", "name", "location", "ip_range", "status", "created_at", "updated_at"]
    if aliases is None:
        return hotspots.orderBy("name", "id").select(*cols)
    from .entities import with_display_name
    return (with_display_name(hotspots, aliases)
            .withColumn("status_label", hotspot_status_label())
            .orderBy("name", "id").select(*cols, "display_name", "status_label"))


def recent_connections(conns: DataFrame, limit: int = 10) -> DataFrame:
    """The newest connections, ties to the greatest id."""
    return conns.orderBy(*newest_first()).limit(limit).select(
        "id", "hotspot_id", "src_ip", "src_mac", "protocol", "timestamp")


def recent_users(users: DataFrame, limit: int = 10) -> DataFrame:
    """The most recently seen devices, ties to the greatest id."""
    return users.orderBy(F.col("last_seen").desc(), F.col("id").desc()).limit(limit).select(
        "id", "mac_address", "hotspot_id", "first_seen", "last_seen", "total_connections")


def recent_activity(conns: DataFrame, hotspots: DataFrame, limit: int = 5) -> DataFrame:
    """The newest connections at known hotspots, with hotspot names."""
    return with_hotspot_name(conns, hotspots).orderBy(*newest_first()).limit(limit).select(
        "id", "hotspot_name", "src_ip", "dst_ip", "timestamp")


def export_connections_rows(conns: DataFrame, hotspots: DataFrame, hotspot_id: int,
                            start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Connections of one hotspot over whole UTC days, for a CSV export."""
    lo = utc(as_date(start))
    hi = utc(as_date(end)) + dt.timedelta(days=1)
    df = conns.where((F.col("hotspot_id") == hotspot_id) & (F.col("timestamp") >= ts_lit(lo))
                     & (F.col("timestamp") < ts_lit(hi)))
    df = _month_pruned(df, lo, hi - dt.timedelta(microseconds=1))
    dim = hotspots.select(F.col("id").alias("_hid"),
                                            F.col("name").alias("hotspot_name"))
    df = df.join(dim, df["hotspot_id"] == dim["_hid"], "left")
    return df.select("id", "timestamp", "hotspot_name", "src_mac", "src_ip", "src_port",
                     "dst_ip", "dst_port", "protocol", "packet_size", "connection_state")


def export_users_rows(users: DataFrame, hotspots: DataFrame, hotspot_id: int) -> DataFrame:
    """Device state rows of one hotspot, for a CSV export."""
    df = users.where(F.col("hotspot_id") == hotspot_id)
    dim = hotspots.select(F.col("id").alias("_hid"),
                                            F.col("name").alias("hotspot_name"))
    df = df.join(dim, df["hotspot_id"] == dim["_hid"], "left")
    return df.select("id", "mac_address", "hotspot_name", "first_seen", "last_seen",
                     "total_connections", "total_bytes")
