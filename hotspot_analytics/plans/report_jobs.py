"""Statistics and summary jobs over the stored facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as R
from ..session import new_work_dir
from ..sources import store as S
from ..sources.tables import load_table

UTC = dt.timezone.utc
AS_OF = dt.date(2025, 6, 30)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def global_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row dashboard totals."""
    return R.global_statistics(_t(spark, tables_dir, "hotspots"), _t(spark, tables_dir, "users"),
                               _t(spark, tables_dir, "connections"))


def protocol_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections per exact protocol string."""
    return R.protocol_distribution(_t(spark, tables_dir, "connections"))


def hotspot_statistics(spark: SparkSession, tables_dir: str, fan_out: bool = False) -> DataFrame:
    """Per active hotspot: devices, connections, bytes and last activity."""
    return R.hotspot_statistics(_t(spark, tables_dir, "hotspots"), _t(spark, tables_dir, "users"),
                                _t(spark, tables_dir, "connections"), fan_out=fan_out)


def daily_connection_stats(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                           days: int = 30) -> DataFrame:
    """Per day and hotspot over the last ``days`` days."""
    return R.daily_connection_stats(_t(spark, tables_dir, "connections"), as_of, days)


def daily_stats(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                days: int = 30) -> DataFrame:
    """Per day over the last ``days`` days, per-hotspot devices summed."""
    return R.daily_stats(_t(spark, tables_dir, "connections"), as_of, days)


def period_report(spark: SparkSession, tables_dir: str, grain: str = "week",
                  start: str = "2025-01-01", end: str = "2025-06-30") -> DataFrame:
    """Connections, distinct devices and bytes per period between two dates."""
    return R.period_report(_t(spark, tables_dir, "connections"), grain, start, end)


def port_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per protocol family and destination port."""
    return R.port_traffic(_t(spark, tables_dir, "connections"))


def location_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per hotspot location."""
    return R.location_statistics(_t(spark, tables_dir, "connections"),
                                 _t(spark, tables_dir, "hotspots"))


def device_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: connections, bytes, active days, hotspots and destinations."""
    return R.device_usage(_t(spark, tables_dir, "connections"))


def retention_compliance(spark: SparkSession, tables_dir: str,
                         as_of: dt.datetime = dt.datetime(2026, 2, 15, tzinfo=UTC)) -> DataFrame:
    """Per hotspot: record span, daily coverage gaps and rows past two years."""
    return R.retention_compliance(_t(spark, tables_dir, "connections"), as_of, 2)


def replayed_fact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts stored more than once with identical content."""
    return R.replayed_fact_groups(_t(spark, tables_dir, "connections"))


def roaming_devices_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices seen at two or more hotspots on the same day."""
    return R.roaming_devices_per_day(_t(spark, tables_dir, "connections"))


def top_protocols_per_day(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The most frequent protocols per hotspot and day."""
    return R.top_values_per_day(_t(spark, tables_dir, "connections"), "protocol", n)


def top_destinations_per_day(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The most frequent destination addresses per hotspot and day."""
    return R.top_values_per_day(_t(spark, tables_dir, "connections"), "dst_ip", n)


def rebuild_daily_summaries(spark: SparkSession, tables_dir: str, top_n: int = 5) -> DataFrame:
    """The daily summary table, written partitioned by date."""
    root = new_work_dir(spark, "daily")
    S.write_summaries(R.daily_summaries(_t(spark, tables_dir, "connections"), top_n),
                      f"{root}/daily_summaries", ["date"])
    return spark.read.parquet(f"{root}/daily_summaries").select(
        "hotspot_id", "date", "total_connections", "unique_users", "total_bytes",
        "top_protocols", "top_destinations")


def rebuild_monthly_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly summary table, written partitioned by year and month."""
    root = new_work_dir(spark, "monthly")
    S.write_summaries(R.monthly_summaries(_t(spark, tables_dir, "connections")),
                      f"{root}/monthly_summaries", ["year", "month"])
    return spark.read.parquet(f"{root}/monthly_summaries").select(
        "hotspot_id", "year", "month", "total_connections", "unique_users", "total_bytes",
        "avg_daily_connections")


def usage_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change per hotspot."""
    return R.usage_trend(R.monthly_summaries(_t(spark, tables_dir, "connections")))


def approx_daily_unique_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: facts and an HLL estimate of distinct devices."""
    return R.approx_daily_unique_devices(_t(spark, tables_dir, "connections"))


def approx_hotspot_unique_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotspot: facts and an HLL estimate of distinct devices."""
    return R.approx_hotspot_unique_devices(_t(spark, tables_dir, "connections"))


def traffic_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotspot-days and device-days far from their own recent history."""
    return R.traffic_anomalies(_t(spark, tables_dir, "connections"))


def late_arrival_report(spark: SparkSession, tables_dir: str,
                        late_after_seconds: int = 86_400) -> DataFrame:
    """Per hotspot and event day: facts, facts stored over a day late, largest delay."""
    return R.late_arrivals(_t(spark, tables_dir, "connections"), late_after_seconds)


def approx_weekly_unique_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: facts and distinct devices estimated from merged daily sketches."""
    daily = R.daily_device_sketches(_t(spark, tables_dir, "connections"))
    return R.approx_weekly_unique_devices(daily)
