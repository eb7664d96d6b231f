"""The parquet store: fact partitions, table snapshots, exports and retention.

Layout under a store root::

    commits/<n>.json                     what is live after the n-th change
    facts/month=YYYY_MM/load=<id>/       connection facts
    raw_logs/day=YYYY-MM-DD/load=<id>/   log lines as read, by the day their file last changed
    <table>/<id>/                        snapshots (hotspots, users, devices...) and changes to them
    staging/batch=<id>/                  every line of a load with its parse outcome
    quarantine/batch=<id>/               refused and unreadable lines
    audit/batch=<id>/                    one audit row per file and load

Every change writes new folders, then one commit file that names all live fact
folders, the snapshot of each table, the loads taken in and the highest ids
given out. Readers and writers start from the newest commit. A change that
stops early has no commit and no effect; of two changes from the same commit,
the second fails. Folders that expired or were replaced stay on disk, and earlier
commits readable, until ``sweep`` removes those that this process wrote.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import day_label, iso_text, month_label, retention_cutoff, utc_date


#: Folders and commit files that this process wrote, by store root. Only these may be removed.
_written_here: dict[str, set[str]] = {}


# --- file system helpers (Hadoop API, so any cluster file system works) ----

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


# --- commits -----------------------------------------------------------------

def latest_commit(spark: SparkSession, root: str) -> dict:
    """The newest commit of the store; an empty one before the first change."""
    names = [n for n in _names(spark, f"{root}/commits") if n.endswith(".json")]
    if not names:
        return {"number": 0, "tables": {}, "facts": [], "loads": [], "highest_ids": {}}
    rows = spark.read.text(f"{root}/commits/{names[-1]}", wholetext=True).collect()
    return json.loads(rows[0][0])


def publish(spark: SparkSession, root: str, base: dict, **changes) -> dict:
    """Write the commit after ``base`` with ``changes`` to its entries.

    The file is complete before it gets its name. Raises if another change
    followed ``base`` first.
    """
    new = {**base, **changes, "number": base["number"] + 1}
    # A new snapshot of a table contains the changes to its old one.
    new["changes"] = {table: folders for table, folders in new.get("changes", {}).items()
                      if new["tables"].get(table) == base["tables"].get(table)}
    fs, final = _fs(spark, f"{root}/commits/{new['number']:010d}.json")
    _, draft = _fs(spark, f"{root}/commits/_{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(new).encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"the store changed since commit {base['number']}; read it again and retry")
    _written_here.setdefault(root, set()).add(f"commits/{new['number']:010d}.json")
    return new


def _folders(commit: dict) -> set[str]:
    """All folders that a commit names, below the root."""
    changes = (folder for folders in commit.get("changes", {}).values() for _, folder in folders)
    return {*commit["tables"].values(), *changes, *(f"facts/{folder}" for folder in commit["facts"]),
            *(f"raw_logs/{folder}" for folder in commit.get("raw_logs", []))}


def sweep(spark: SparkSession, root: str) -> list[str]:
    """Free the disk of what earlier commits named and the newest one does not.

    Removes only folders, and commits, that this process wrote itself; what other runs left
    behind stays. Folders that a load is still writing are in no commit yet and stay too.
    Readers of an earlier commit must have finished. Returns the removed paths below the root.
    """
    here = _written_here.get(root, set())
    live = latest_commit(spark, root)
    newest = f"{live['number']:010d}.json"
    old = [f"commits/{name}" for name in _names(spark, f"{root}/commits")
           if name < newest and f"commits/{name}" in here]
    if not old:
        return []
    named: set[str] = set()
    for row in spark.read.text([f"{root}/{name}" for name in old], wholetext=True).toLocalIterator():
        named |= _folders(json.loads(row[0]))
    removed = sorted((named - _folders(live)) & here) + old
    for path in removed:
        fs, folder = _fs(spark, f"{root}/{path}")
        fs.delete(folder, True)
        here.discard(path)
    return removed


# --- snapshots ---------------------------------------------------------------

def stage_table(df: DataFrame, root: str, table: str) -> str:
    """Write a snapshot that no commit names yet; returns its folder below the root."""
    path = f"{table}/{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/{path}")
    _written_here.setdefault(root, set()).add(path)
    return path


def read_folder(spark: SparkSession, root: str, path: str) -> DataFrame:
    """What ``stage_table`` wrote to this folder."""
    return spark.read.parquet(f"{root}/{path}")


def write_snapshot(df: DataFrame, root: str, table: str) -> None:
    """Replace ``table`` by ``df``."""
    spark = df.sparkSession
    base = latest_commit(spark, root)
    path = stage_table(df, root, table)
    publish(spark, root, base, tables={**base["tables"], table: path})


def read_snapshot(spark: SparkSession, root: str, table: str, commit: dict | None = None) -> DataFrame | None:
    """``table`` as of the commit (the newest by default), or None when there is none."""
    commit = commit or latest_commit(spark, root)
    changes = [folder for _, folder in commit.get("changes", {}).get(table, [])]
    folders = [folder for folder in (commit["tables"].get(table), *changes) if folder]
    if not folders:
        return None
    rows = _merged(table, [read_folder(spark, root, folder) for folder in folders])
    return rows.drop("version")


#: Changes of one size that are kept side by side before they are merged into one.
CHANGES_PER_LEVEL = 8
SUMMARY_KEYS = {"daily_summaries": ["hotspot_id", "date"], "monthly_summaries": ["hotspot_id", "year", "month"]}


def _merged(table: str, parts: list[DataFrame]) -> DataFrame:
    """A snapshot and the changes to it as one table.

    Device rows of the same key add up; of summary rows, the one of the newest version counts.
    """
    from ..operators.entities import merged_devices
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if len(parts) > 1 and table == "users":
        return merged_devices(rows)
    if len(parts) > 1 and table in SUMMARY_KEYS:
        newest = F.max_by(F.struct(*rows.columns), F.coalesce("version", F.lit(0))).alias("newest")
        return rows.groupBy(*SUMMARY_KEYS[table]).agg(newest).select("newest.*")
    return rows


def stage_change(rows: DataFrame, root: str, table: str, base: dict) -> dict:
    """Write rows that change ``table``, without writing the table again; returns the entry ``changes`` of the commit.

    Whenever enough changes of one level stand side by side, they are merged into one of the
    next. So each row is written once per level, and readers find few folders.
    """
    spark = rows.sparkSession
    changes = [*base.get("changes", {}).get(table, []), [0, stage_table(rows, root, table)]]
    while len(same := [change for change in changes if change[0] == changes[-1][0]]) >= CHANGES_PER_LEVEL:
        parts = [read_folder(spark, root, folder) for _, folder in same]
        changes = changes[:-len(same)] + [[same[0][0] + 1, stage_table(_merged(table, parts), root, table)]]
    return {**base.get("changes", {}), table: changes}


# --- facts -----------------------------------------------------------------

def with_month(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    return df.withColumn("month", month_label(ts_col))


def stage_facts(facts: DataFrame, root: str) -> list[str]:
    """Write facts as ``month=*/load=<new id>`` folders that no commit names yet.

    Range partitioning on (month, hotspot, time) splits a busy month over many
    tasks; each file is sorted by hotspot and time, which keeps parquet min/max
    statistics tight for time and hotspot filters. Returns the folders.
    """
    return _stage_parts(with_month(facts), root, "facts", "month", ["hotspot_id", "timestamp"])


def _stage_parts(rows: DataFrame, root: str, area: str, part: str, order: list[str]) -> list[str]:
    """Write rows as ``<part>=*/load=<new id>`` folders below ``<root>/<area>``; returns these folders."""
    load = uuid.uuid4().hex
    (rows.withColumn("load", F.lit(load)).repartitionByRange(part, *order).sortWithinPartitions(part, *order)
     .write.mode("append").partitionBy(part, "load").parquet(f"{root}/{area}"))
    fs, pattern = _fs(rows.sparkSession, f"{root}/{area}/{part}=*/load={load}")
    folders = sorted(f"{status.getPath().getParent().getName()}/load={load}" for status in fs.globStatus(pattern) or [])
    _written_here.setdefault(root, set()).update(f"{area}/{folder}" for folder in folders)
    return folders


def write_facts(facts: DataFrame, root: str) -> None:
    """Add facts to the store."""
    spark = facts.sparkSession
    base = latest_commit(spark, root)
    folders = stage_facts(facts, root)
    publish(spark, root, base, facts=base["facts"] + folders)


def read_folders(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """The facts in these folders, with their month."""
    return (spark.read.option("basePath", f"{root}/facts")
            .parquet(*[f"{root}/facts/{folder}" for folder in folders]))


def read_facts(spark: SparkSession, root: str) -> DataFrame:
    """All live facts. Raises if none were ever stored."""
    folders = latest_commit(spark, root)["facts"]
    if folders:
        return read_folders(spark, root, folders)
    return spark.read.parquet(f"{root}/facts").limit(0)


def partition_by_month(conns: DataFrame, path: str) -> None:
    """Lay facts out as ``month=YYYY_MM`` partitions, ordered by hotspot and time."""
    (with_month(conns).repartitionByRange("month", "hotspot_id", "timestamp")
     .sortWithinPartitions("month", "hotspot_id", "timestamp")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def _rewritten(spark: SparkSession, root: str, folders: list[str], keep) -> list[str]:
    """New folders with only the rows of ``folders`` for which ``keep`` holds."""
    if not folders:
        return []
    return stage_facts(read_folders(spark, root, folders).where(keep).drop("month", "load"), root)


def retain_facts(spark: SparkSession, root: str, as_of: dt.datetime | str, years: int = 2) -> None:
    """Expire facts older than the retention period; one exactly at the cut-off stays.

    Months wholly before it leave the commit unread, its own month is
    rewritten, later months are untouched.
    """
    cutoff = retention_cutoff(as_of, years)
    month = f"month={cutoff.year:04d}_{cutoff.month:02d}"
    base = latest_commit(spark, root)
    cut = [f for f in base["facts"] if f.split("/")[0] == month]
    later = [f for f in base["facts"] if f.split("/")[0] > month]
    publish(spark, root, base, facts=later + _rewritten(spark, root, cut, F.col("timestamp") >= F.lit(cutoff)))


def retain_log_lines(lines: DataFrame, as_of: dt.datetime | str, years: int = 1) -> DataFrame:
    """The raw lines of files modified on or after the cut-off."""
    return lines.where(F.col("mtime") >= F.lit(retention_cutoff(as_of, years)))


def add_log_lines(lines: DataFrame, root: str) -> None:
    """Keep log lines as they were read, in one folder per day on which their file last changed."""
    spark = lines.sparkSession
    base = latest_commit(spark, root)
    folders = _stage_parts(lines.withColumn("day", F.date_format(utc_date("mtime"), "yyyy-MM-dd")), root, "raw_logs", "day",
                           ["file", "line_no"])
    publish(spark, root, base, raw_logs=base.get("raw_logs", []) + folders)


def read_log_lines(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    """The kept log lines, or those in these folders."""
    folders = latest_commit(spark, root).get("raw_logs", []) if folders is None else folders
    paths = [f"{root}/raw_logs/{folder}" for folder in folders]
    rows = spark.read.option("basePath", f"{root}/raw_logs").parquet(*paths or [f"{root}/raw_logs"])
    return (rows if paths else rows.limit(0)).drop("day", "load")


def expire_log_lines(spark: SparkSession, root: str, as_of: dt.datetime | str, years: int = 1) -> None:
    """Delete the lines of files last changed before the cut-off, and free their disk space.

    Days before it go as whole folders, unread. Only the day of the cut-off is written again.
    """
    cutoff = retention_cutoff(as_of, years)
    day = f"day={cutoff:%Y-%m-%d}"
    base = latest_commit(spark, root)
    kept = [folder for folder in base.get("raw_logs", []) if folder.split("/")[0] > day]
    cut = [folder for folder in base.get("raw_logs", []) if folder.split("/")[0] == day]
    if cut:
        rows = retain_log_lines(read_log_lines(spark, root, cut), as_of, years)
        kept += _stage_parts(rows.withColumn("day", F.lit(day[4:])), root, "raw_logs", "day", ["file", "line_no"])
    if set(kept) != set(base.get("raw_logs", [])):
        publish(spark, root, base, raw_logs=kept)
    sweep(spark, root)


def retain_summaries(summaries: DataFrame, as_of: dt.datetime | str, years: int = 5) -> DataFrame:
    """Summary rows that end on or after the cut-off date: by ``date``, else by ``year`` and ``month``."""
    cutoff = retention_cutoff(as_of, years).date()
    if "date" in summaries.columns:
        return summaries.where(F.col("date") >= F.lit(cutoff))
    return summaries.where(F.last_day(F.make_date("year", "month", F.lit(1))) >= F.lit(cutoff))


def retain_snapshots(spark: SparkSession, root: str, as_of: dt.datetime | str, years: int = 5) -> None:
    """Apply the summary retention to the store's daily and monthly summaries."""
    base = latest_commit(spark, root)
    tables = dict(base["tables"])
    for table in {"daily_summaries", "monthly_summaries"} & tables.keys():
        kept = retain_summaries(read_snapshot(spark, root, table, base), as_of, years)
        tables[table] = stage_table(kept, root, table)
    publish(spark, root, base, tables=tables)


def cascade_delete(spark: SparkSession, root: str, ids: list[int]) -> None:
    """Remove hotspots ``ids`` with their devices, facts and summaries, in one commit.

    Tables get a new snapshot; of the facts only the folders that hold such
    rows are rewritten.
    """
    from ..operators.entities import without_hotspots
    base = latest_commit(spark, root)
    tables, highest = dict(base["tables"]), dict(base["highest_ids"])
    for table in sorted(tables.keys() | base.get("changes", {}).keys()):
        df = read_snapshot(spark, root, table, base)
        key = "id" if table == "hotspots" else "hotspot_id"
        if table in ("hotspots", "users"):  # a deleted id is never given out again
            highest[table] = max(highest.get(table, 0), df.agg(F.max("id")).first()[0] or 0)
        if key in df.columns:
            tables[table] = stage_table(without_hotspots(df, ids, key), root, table)
    touched: set[str] = set()
    if base["facts"]:
        rows = read_folders(spark, root, base["facts"]).where(F.col("hotspot_id").isin(ids))
        # One row per folder reaches the driver.
        touched = {f"month={r.month}/load={r.load}" for r in rows.select("month", "load").distinct().collect()}
    keep = F.col("hotspot_id").isNull() | ~F.col("hotspot_id").isin(ids)
    facts = [f for f in base["facts"] if f not in touched]
    publish(spark, root, base, tables=tables, highest_ids=highest,
            facts=facts + _rewritten(spark, root, sorted(touched), keep))


# --- exports ---------------------------------------------------------------

SEARCH_FIELDS = ["in_interface", "out_interface", "connection_state", "src_mac", "protocol",
                 "src_ip", "dst_ip", "packet_size"]


def search_documents(facts: DataFrame) -> DataFrame:
    """Search documents: day label, ISO time, hotspot name and eight fact fields
    (no ports, no raw line)."""
    return facts.select(
        *[c for c in ("id", "file", "line_no") if c in facts.columns],
        day_label("timestamp").alias("day"), iso_text("timestamp").alias("timestamp_text"),
        "hotspot_name", *SEARCH_FIELDS)


def write_search_documents(docs: DataFrame, path: str) -> None:
    """JSON documents in one folder per day label; rewriting a day replaces its folder.

    Range partitioning on (day, time) splits a busy day over several tasks
    instead of sending each day to one.
    """
    (docs.repartitionByRange("day", "timestamp_text").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").json(path))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; nulls as empty fields; RFC 4180 quoting of text that holds
    a comma, quote or line break."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""')
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def write_summaries(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write a summary table partitioned by ``partition_cols``; rerun partitions
    are replaced, others are left alone."""
    (df.repartition(*partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path))


def write_quarantine(rows: DataFrame, root: str, batch_id: str) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")


def append_audit(rows: DataFrame, root: str, batch_id: str) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/audit/batch={batch_id}")
