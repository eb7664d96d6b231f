"""Lookup jobs behind the dashboard and search screens."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import lookups as L
from ..sources.tables import load_table

UTC = dt.timezone.utc


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def filter_connections(spark: SparkSession, tables_dir: str, hotspot_id: int = 1,
                       start: dt.datetime = dt.datetime(2025, 3, 1, tzinfo=UTC),
                       end: dt.datetime = dt.datetime(2025, 3, 31, tzinfo=UTC),
                       limit: int = 100) -> DataFrame:
    """Newest connections of one hotspot between two instants (both inclusive)."""
    return L.filter_connections(_t(spark, tables_dir, "connections"),
                                _t(spark, tables_dir, "hotspots"), hotspot_id, start, end, limit)


def search_connections(spark: SparkSession, tables_dir: str, term: str = "203.0.113.1_",
                       limit: int = 100) -> DataFrame:
    """Free-text search over MAC, addresses, protocol and hotspot name."""
    return L.search_connections(_t(spark, tables_dir, "connections"),
                                _t(spark, tables_dir, "hotspots"), term, limit)


def get_hotspot(spark: SparkSession, tables_dir: str, hotspot_id: int = 42) -> DataFrame:
    """One hotspot with all its stored attributes."""
    return L.get_hotspot(_t(spark, tables_dir, "hotspots"), hotspot_id)


def user_activity(spark: SparkSession, tables_dir: str,
                  mac: str | None = "02:ff:ee:00:00:01") -> DataFrame:
    """Stored state of one device at every hotspot where it was seen."""
    return L.user_activity(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "hotspots"), mac)


def browse_connections(spark: SparkSession, tables_dir: str, hotspot_id: int = 1,
                       protocol: str = "TCP", date: str = "2025-06-15", src_ip: str | None = None,
                       page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of connections filtered by address, protocol family, day and hotspot."""
    return L.browse_connections(_t(spark, tables_dir, "connections"),
                                _t(spark, tables_dir, "hotspots"), src_ip, protocol, date,
                                hotspot_id, page, page_size)


def browse_users(spark: SparkSession, tables_dir: str, hotspot_id: int = 1,
                 as_of: dt.datetime = dt.datetime(2025, 6, 30, tzinfo=UTC),
                 page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of a hotspot's devices with latest address and recent activity."""
    return L.browse_users(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "connections"),
                          _t(spark, tables_dir, "hotspots"), as_of, hotspot_id=hotspot_id,
                          page=page, page_size=page_size)


def legal_report(spark: SparkSession, tables_dir: str, start: str = "2025-06-01",
                 end: str = "2025-06-07", mac: str | None = "02:ff:ee:00:00:01",
                 ip: str | None = None) -> DataFrame:
    """Every connection of a device over whole days, for an authority."""
    return L.legal_report(_t(spark, tables_dir, "connections"), _t(spark, tables_dir, "hotspots"),
                          start, end, mac, ip)


def list_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hotspot with its main attributes, by name."""
    return L.list_hotspots(_t(spark, tables_dir, "hotspots"))


def recent_connections(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The newest stored connections."""
    return L.recent_connections(_t(spark, tables_dir, "connections"), limit)


def recent_users(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The most recently seen devices."""
    return L.recent_users(_t(spark, tables_dir, "users"), limit)


def recent_activity(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """The newest connections with hotspot names, as a service monitor shows them."""
    return L.recent_activity(_t(spark, tables_dir, "connections"),
                             _t(spark, tables_dir, "hotspots"), limit)


def hotspot_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hotspot with its friendly display name and an active/passive label."""
    return L.list_hotspots(_t(spark, tables_dir, "hotspots"),
                           _t(spark, tables_dir, "host_aliases")).select(
        "id", "name", "display_name", "status_label")
