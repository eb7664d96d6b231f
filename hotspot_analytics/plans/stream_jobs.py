"""Streaming jobs run to completion over the stored tables.

Each job reads a table as a file stream, runs the streaming query with an
``availableNow`` trigger (every available file, then stop) under a fresh
checkpoint, and returns the table the query maintains. In production the
same ``start_*`` functions run with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import second_floor, ts_lit
from ..operators import entities as E
from ..session import new_work_dir
from ..sources import store as S
from ..sources.tables import load_table, table_path
from ..streaming import jobs as J
from . import ingest as I

YEAR = 2025
UTC = dt.timezone.utc


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of its parquet files."""
    schema = load_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(tables_dir, name) + "*")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_user_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device, per-hotspot state kept current as facts stream in."""
    work = new_work_dir(spark, "user-state")
    _run(J.start_user_state(table_stream(spark, tables_dir, "connections"), f"{work}/out",
                            f"{work}/checkpoint", trigger=None))
    return J.user_state_table(spark, f"{work}/out")


def recent_connection_state(spark: SparkSession, tables_dir: str,
                            as_of: dt.datetime = dt.datetime(2025, 6, 30, 12, tzinfo=UTC),
                            ttl: str = "1 hour") -> DataFrame:
    """The one-hour cache of the latest fact per device and second, as of ``as_of``."""
    work = new_work_dir(spark, "cache")
    conns = table_stream(spark, tables_dir, "connections").where(
        second_floor("timestamp") <= ts_lit(as_of))
    _run(J.start_connection_cache(conns, f"{work}/out", f"{work}/checkpoint", ttl, trigger=None))
    cache = J.latest_epoch_table(spark, f"{work}/out")
    return J.cache_as_of(cache, as_of, ttl).drop("second")


def stream_daily_connection_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and hotspot statistics maintained as facts stream in."""
    work = new_work_dir(spark, "daily-stream")
    _run(J.start_daily_stats(table_stream(spark, tables_dir, "connections"), f"{work}/out",
                             f"{work}/checkpoint", trigger=None))
    return spark.read.parquet(f"{work}/out/stats").select(
        "connection_date", "hotspot_id", "connection_count", "unique_users", "total_bytes")


def stream_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard row maintained over the fact stream."""
    work = new_work_dir(spark, "dashboard")
    _run(J.start_dashboard(table_stream(spark, tables_dir, "connections"), f"{work}/out",
                           f"{work}/checkpoint", trigger=None))
    return J.dashboard_row(spark, f"{work}/out")


def stream_search_export(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Search documents emitted as log lines stream in, read back from the sink."""
    work = new_work_dir(spark, "search-stream")
    _run(J.start_search_export(table_stream(spark, tables_dir, "log_lines"), f"{work}/docs",
                               f"{work}/checkpoint", year, trigger=None))
    return spark.read.schema(J.SEARCH_DOC_SCHEMA).json(f"{work}/docs").select(
        "file", "line_no", "day", "timestamp_text", "hotspot_name", "in_interface",
        "out_interface", "connection_state", "src_mac", "protocol", "src_ip", "dst_ip",
        "packet_size")


def stream_ingest_logs(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Facts stored by the streaming log loader, read back from its store."""
    work = new_work_dir(spark, "ingest-stream")
    root = f"{work}/store"
    S.write_snapshot(load_table(spark, tables_dir, "hotspots"), root, "hotspots")
    S.write_snapshot(load_table(spark, tables_dir, "users").select(*E.USER_COLUMNS), root,
                     "users")
    aliases = load_table(spark, tables_dir, "host_aliases")
    _run(J.start_log_ingest(table_stream(spark, tables_dir, "log_lines"), root,
                            f"{work}/checkpoint", year, aliases,
                            as_of=dt.datetime(2025, 7, 1, tzinfo=UTC), trigger=None))
    return S.read_facts(spark, root).select(*[c for c in I.FACT_COLUMNS if c != "raw_line"])
