"""Jobs on the behaviour of devices and on the completeness of the records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import devices as D
from ..operators import entities as E
from ..operators import parsing as P
from ..operators import records
from ..operators import reports as R
from ..session import new_work_dir
from ..sources import store as S
from ..sources.tables import load_table, load_tables
from . import ingest as I
from .summaries import refresh_summaries

YEAR = 2025
AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each device to each hotspot, an hour's pause apart."""
    return D.device_sessions(load_table(spark, tables_dir, "connections"))


def source_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which device used each source address, from when to when."""
    return D.source_address_history(load_table(spark, tables_dir, "connections"))


def returning_devices_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, returning and lapsed devices per hotspot and month."""
    return D.returning_devices(load_table(spark, tables_dir, "connections"))


def reconcile_device_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose stored state disagrees with the facts."""
    return D.device_state_differences(*load_tables(spark, tables_dir, "users", "connections"))


def approx_monthly_unique_devices_per_hotspot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly devices per hotspot, from the stored sketches of each day."""
    root = new_work_dir(spark, "sketches")
    S.write_snapshot(R.daily_device_sketches(
        load_table(spark, tables_dir, "connections").where("hotspot_id is not null"), ["hotspot_id"]), root, "sketches")
    return R.approx_monthly_unique_devices(S.read_snapshot(spark, root, "sketches"))


def peak_concurrent_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most devices online at once per hotspot and day, an hour after their last connection at most."""
    return D.peak_devices(load_table(spark, tables_dir, "connections"))


def answer_authority_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that reached a destination within five minutes of a reported time.

    Every destination and minute with a connection is asked about.
    """
    conns = load_table(spark, tables_dir, "connections")
    minute = F.timestamp_micros(F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(60_000_000)))
    return D.answer_requests(conns, conns.select("dst_ip", "dst_port", minute.alias("requested_at")))


def hotspot_device_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that each pair of hotspots shares, from stored monthly sketches."""
    root = new_work_dir(spark, "device-sets")
    S.write_snapshot(D.monthly_device_sets(load_table(spark, tables_dir, "connections")), root, "device_sets")
    return D.hotspot_overlap(S.read_snapshot(spark, root, "device_sets"))


def refresh_summaries_after_load(spark: SparkSession, tables_dir: str,
                                 last_refresh: dt.datetime = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Daily figures that facts stored after the last refresh changed; the stored summaries follow."""
    conns = load_table(spark, tables_dir, "connections")
    is_new = F.coalesce(F.col("created_at") > F.lit(last_refresh), F.lit(False))
    root = new_work_dir(spark, "summaries")
    S.write_facts(conns.where(~is_new), root)
    refresh_summaries(spark, root)
    S.write_facts(conns.where(is_new), root)
    changed = refresh_summaries(spark, root)
    if changed is None:
        return spark.createDataFrame([], "hotspot_id bigint, date date, prev_connections bigint, total_connections bigint, "
                                         "prev_users bigint, unique_users bigint, prev_bytes bigint, total_bytes bigint")
    return changed


def seal_log_files(spark: SparkSession, tables_dir: str, root: str | None = None,
                   as_of: dt.datetime = AS_OF) -> DataFrame:
    """Digests of all log files, added to the seals that the store at ``root`` keeps.

    Files that changed since their last seal are listed in its table ``broken_seals``.
    """
    root = root or new_work_dir(spark, "seals")
    seals = S.read_folder(spark, root, S.stage_table(
        records.seal_log_files(load_table(spark, tables_dir, "log_lines")), root, "seals_now"))
    dated = seals.withColumn("sealed_at", F.lit(as_of))
    earlier = S.read_snapshot(spark, root, "seals")
    if earlier is not None:
        S.write_snapshot(records.broken_seals(seals, earlier), root, "broken_seals")
        dated = earlier.unionByName(dated)
    S.write_snapshot(dated, root, "seals")
    return seals


def expire_raw_logs(spark: SparkSession, tables_dir: str,
                    as_of: dt.datetime = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The stored log lines after the files last changed over a year ago were deleted."""
    root = new_work_dir(spark, "raw-logs")
    S.add_log_lines(load_table(spark, tables_dir, "log_lines"), root)
    S.expire_log_lines(spark, root, as_of)
    return S.read_log_lines(spark, root).select("file", "line_no", "mtime", "line")


def _device_store(spark: SparkSession, tables_dir: str, name: str) -> str:
    root = new_work_dir(spark, name)
    hotspots, users = load_tables(spark, tables_dir, "hotspots", "users")
    S.write_snapshot(hotspots, root, "hotspots")
    S.write_snapshot(users.select(*E.USER_COLUMNS), root, "users")
    return root


def backfill_missing_facts(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Log lines without a stored fact; they are loaded like any other batch."""
    lines, hotspots, conns = load_tables(spark, tables_dir, "log_lines", "hotspots", "connections")
    root = _device_store(spark, tables_dir, "backfill")
    S.write_snapshot(records.missing_facts(lines, hotspots, conns, year), root, "missing")
    missing = S.read_snapshot(spark, root, "missing")
    I.ingest_batch(spark, lines.join(missing.select("file", "line_no"), ["file", "line_no"], "left_semi"),
                   root, year, "backfill", as_of=AS_OF, again=True)
    return missing


def follow_log_tree(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Load what is new in a tree of growing log files, and report it per file."""
    lines, ledger, aliases = load_tables(spark, tables_dir, "log_lines", "file_ledger", "host_aliases")
    root = _device_store(spark, tables_dir, "follow")
    S.write_snapshot(ledger, root, "file_ledger")
    I.incremental_load(spark, lines, root, year, "poll", lenient=True, aliases=aliases, as_of=AS_OF,
                       discovered=lines.select(F.col("directory").alias("name")))
    loaded = P.audit_staged(spark.read.parquet(f"{root}/staging/batch=poll"))
    counts = {"lines_read": "lines_new", "blank_lines": "blank_lines", "stored": "stored", "rejected": "quarantined"}
    return I.file_state(lines).join(loaded, "file", "left").select(
        "file", "directory", "mtime", F.col("line_count").alias("lines_done"),
        *(F.coalesce(name, F.lit(0)).alias(label) for name, label in counts.items()))
