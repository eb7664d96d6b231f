"""Jobs over raw log lines: parsing, quarantine, ingest, ledger and inventory.

Each job reads the stored tables from ``tables_dir`` and returns a DataFrame.
Jobs with side effects (a quarantine table, a store) write into a fresh
folder under the session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import ts_lit
from ..operators import entities as E
from ..operators import parsing as P
from ..operators import reports as R
from ..session import new_work_dir
from ..sources import store as S
from ..sources.logs import log_file_inventory as _inventory
from ..sources.tables import load_table
from . import ingest as I

YEAR = 2025
UTC = dt.timezone.utc


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "log_lines")


def parse_connections_strict(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Typed connection fields of every line the strict grammar reads."""
    return P.parse_connections(_lines(spark, tables_dir), year)


def parse_connections_lenient(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Tolerant parse with host spellings mapped through the alias table."""
    aliases = load_table(spark, tables_dir, "host_aliases")
    return P.parse_connections_lenient(_lines(spark, tables_dir), aliases, year).select(
        *[c for c in P.PARSED_COLUMNS if c != "raw_line"])


def rejected_lines(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Unreadable lines with their first failing reason, written to a quarantine table."""
    rows = P.rejected_lines(_lines(spark, tables_dir), year)
    root = new_work_dir(spark, "quarantine")
    S.write_quarantine(rows, root, "rejected")
    return spark.read.parquet(f"{root}/quarantine/batch=rejected")


def validate_connections(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Parsed lines the fact table would refuse, with the reason; written to quarantine."""
    parsed = P.parse_connections(_lines(spark, tables_dir), year)
    rows = P.refused_lines(parsed)
    root = new_work_dir(spark, "refused")
    S.write_quarantine(rows, root, "refused")
    return spark.read.parquet(f"{root}/quarantine/batch=refused")


def preview_parse(spark: SparkSession, tables_dir: str, n: int = 10, year: int = YEAR) -> DataFrame:
    """Dry run: the first ``n`` lines of each file, parsed; nothing is written."""
    return P.preview_parse(_lines(spark, tables_dir), year, n)


def ingest_audit(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Per file counts of a load; the rows are appended to the audit log as JSON.

    The counts (one row per file) are checkpointed once, so the audit write
    and the returned rows do not parse the lines twice.
    """
    root = new_work_dir(spark, "audit")
    audit = P.ingest_audit(_lines(spark, tables_dir), year).checkpoint()
    S.append_audit(P.audit_log_rows(audit, ts_lit(dt.datetime(2025, 7, 1, tzinfo=UTC))),
                   root, "audit")
    return audit


def log_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotspot directory: files, newest file and the start of its last line."""
    return _inventory(_lines(spark, tables_dir))


def _seed_store(spark: SparkSession, tables_dir: str, name: str) -> str:
    root = new_work_dir(spark, name)
    S.write_snapshot(load_table(spark, tables_dir, "hotspots"), root, "hotspots")
    S.write_snapshot(load_table(spark, tables_dir, "users").select(*E.USER_COLUMNS), root, "users")
    return root


def ingest_log_batch(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Load all log lines into a fresh store and return the stored facts."""
    root = _seed_store(spark, tables_dir, "ingest")
    I.ingest_batch(spark, _lines(spark, tables_dir), root, year, "batch-1",
                   as_of=dt.datetime(2025, 7, 1, tzinfo=UTC))
    return S.read_facts(spark, root).select(*I.FACT_COLUMNS)


def raw_lines_to_daily_stats(spark: SparkSession, tables_dir: str, year: int = YEAR,
                             as_of: dt.date = dt.date(2025, 6, 30), days: int = 30) -> DataFrame:
    """From raw lines to connections, summed per-hotspot devices and bytes per day.

    Hotspot ids map one-to-one to exact host names, so the per-hotspot device
    counts are taken per host name without joining the hotspot table.
    """
    facts = P.accepted_connections(_lines(spark, tables_dir), year)
    since = R.window_start(as_of, days)
    facts = facts.where(F.col("timestamp") >= ts_lit(since))
    from ..functions.time import utc_date
    per = (facts.groupBy(utc_date("timestamp").alias("connection_date"), "hotspot_name")
           .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("src_mac").alias("u"),
                F.sum("packet_size").alias("b")))
    return (per.groupBy("connection_date")
            .agg(F.sum("n").cast("long").alias("total_connections"),
                 F.sum("u").cast("long").alias("total_unique_users"),
                 F.sum("b").cast("long").alias("total_bytes")))


def incremental_log_load(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Lines not yet loaded according to the file ledger.

    The job also loads them into a fresh store and publishes the new ledger
    with the facts.
    """
    lines = _lines(spark, tables_dir)
    ledger = load_table(spark, tables_dir, "file_ledger")
    todo = I.unprocessed_lines(lines, ledger).select("file", "line_no", "line")
    root = _seed_store(spark, tables_dir, "incremental")
    S.write_snapshot(ledger, root, "file_ledger")
    I.incremental_load(spark, lines, root, year, "incremental-1",
                       as_of=dt.datetime(2025, 7, 1, tzinfo=UTC))
    return todo


def unregistered_host_traffic(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Traffic of logged hosts that match no stored hotspot name exactly.

    ``case_match_id`` points at the stored hotspot the host matches after
    lower-casing, when there is one, as a hint for adding an alias.
    """
    parsed = P.parse_connections(_lines(spark, tables_dir), year)
    hotspots = load_table(spark, tables_dir, "hotspots")
    unknown = parsed.join(hotspots.select(F.col("name").alias("hotspot_name")),
                          "hotspot_name", "left_anti")
    per_host = (unknown.groupBy(F.col("hotspot_name").alias("host"))
                .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("src_mac").alias("devices"),
                     F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    folded = (hotspots.groupBy(F.lower("name").alias("_k"))
              .agg(F.min("id").alias("case_match_id")))
    folded = folded
    return (per_host.join(folded, F.lower(per_host["host"]) == folded["_k"], "left")
            .drop("_k"))
