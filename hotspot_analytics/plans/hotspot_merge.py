"""Merging hotspots that were registered more than once in a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import entities as E
from ..operators import reports as R
from ..sources import store as S


def case_variants(hotspots: DataFrame) -> DataFrame:
    """Rows (id, kept_id) for hotspots whose lower-cased name belongs to a smaller id as well.

    Hotspots without a name stay apart.
    """
    kept = F.min("id").over(Window.partitionBy(F.lower("name")))
    return hotspots.where("name is not null").select("id", kept.alias("kept_id")).where("id <> kept_id").distinct()


def _moved(rows: DataFrame, variants: DataFrame) -> DataFrame:
    """The rows with the kept id for their hotspot."""
    renamed = variants.select(F.col("id").alias("hotspot_id"), "kept_id")
    return (rows.join(renamed, "hotspot_id", "left")
            .withColumn("hotspot_id", F.coalesce("kept_id", "hotspot_id")).select(*rows.columns))


def merge_devices(users: DataFrame, variants: DataFrame) -> DataFrame:
    """One row per device and hotspot after the merge; ``merged_rows`` counts what it was made of."""
    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)

    return (_moved(users.where("hotspot_id is not null"), variants).groupBy("mac_address", "hotspot_id")
            .agg(F.min("id").alias("id"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 total("total_connections"), total("total_bytes"),
                 F.max_by("device_info", "updated_at").alias("device_info"), F.min("created_at").alias("created_at"),
                 F.max("updated_at").alias("updated_at"), F.count(F.lit(1)).alias("merged_rows")))


def merge_case_variants(spark: SparkSession, root: str) -> None:
    """Merge hotspots whose names differ only in case, in one commit.

    The smallest id stays. Devices, facts and summaries move to it; of the facts,
    only folders that hold a replaced id are rewritten. The table ``merged_users``
    keeps the device rows with the number of rows merged into each.
    """
    base = S.latest_commit(spark, root)
    tables = dict(base["tables"])

    def stage(table: str, rows: DataFrame) -> DataFrame:
        tables[table] = S.stage_table(rows, root, table)
        return S.read_folder(spark, root, tables[table])

    hotspots, users = (S.read_snapshot(spark, root, name, base) for name in ("hotspots", "users"))
    variants = stage("merged_hotspots", case_variants(hotspots))
    stage("hotspots", hotspots.join(variants, "id", "left_anti"))
    merged = stage("merged_users", merge_devices(users, variants))
    stage("users", merged.select(*E.USER_COLUMNS).unionByName(
        users.where("hotspot_id is null").select(*E.USER_COLUMNS)))
    folders = base["facts"]
    if folders:
        gone = variants.select(F.col("id").alias("hotspot_id"))
        # One row per folder reaches the driver.
        touched = {f"month={r.month}/load={r.load}" for r in S.read_folders(spark, root, folders)
                   .join(gone, "hotspot_id", "left_semi").select("month", "load").distinct().collect()}
        if touched:
            facts = S.read_folders(spark, root, sorted(touched)).drop("month", "load")
            folders = [f for f in folders if f not in touched] + S.stage_facts(_moved(facts, variants), root)
        changed = gone.unionByName(variants.select(F.col("kept_id").alias("hotspot_id"))).distinct()
        facts = S.read_folders(spark, root, folders).join(changed, "hotspot_id", "left_semi")
        for table, summaries in (("daily_summaries", R.daily_summaries), ("monthly_summaries", R.monthly_summaries)):
            if table in tables:
                old = S.read_snapshot(spark, root, table, base)
                stage(table, old.join(changed, "hotspot_id", "left_anti").unionByName(summaries(facts)))
    S.publish(spark, root, base, tables=tables, facts=folders)
