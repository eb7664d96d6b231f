"""Daily and monthly summaries that follow the facts of a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..operators import reports as R
from ..sources import store as S

FIGURES = {"connections": "total_connections", "users": "unique_users", "bytes": "total_bytes"}


def refresh_summaries(spark: SparkSession, root: str) -> DataFrame | None:
    """Bring the store's summaries up to date with its facts, in one commit; returns the changed figures.

    A commit names the fact folders that its summaries cover. Folders that came since hold the
    hotspots and days to compute again; of the other facts, only those of the same months are read. The new
    rows are written beside the old ones and replace them on reading.

    One row per hotspot and day with new facts: its former and present connections, devices and bytes. None
    when there is nothing new.
    """
    base = S.latest_commit(spark, root)
    new = sorted(set(base["facts"]) - set(base.get("summarised", [])))
    if not new:
        return None
    day = utc_date("timestamp").alias("date")
    touched = (S.read_folders(spark, root, new).where("hotspot_id is not null").select("hotspot_id", "month", day)
               .distinct())
    months = {folder.split("/")[0] for folder in new}
    facts = S.read_folders(spark, root, [folder for folder in base["facts"] if folder.split("/")[0] in months])
    of_days = facts.withColumn("date", utc_date("timestamp")).join(touched, ["hotspot_id", "month", "date"], "left_semi")
    of_months = facts.join(touched, ["hotspot_id", "month"], "left_semi")
    version = F.lit(base["number"] + 1)
    before = S.read_snapshot(spark, root, "daily_summaries", base)
    changes = base.get("changes", {})
    for table, rows in (("daily_summaries", R.daily_summaries(of_days)),
                        ("monthly_summaries", R.monthly_summaries(of_months))):
        changes = S.stage_change(rows.withColumn("version", version), root, table, {**base, "changes": changes})
    commit = S.publish(spark, root, base, changes=changes, summarised=base["facts"])
    after = S.read_snapshot(spark, root, "daily_summaries", commit).join(
        touched.select("hotspot_id", "date"), ["hotspot_id", "date"])
    if before is None:
        before = after.limit(0)
    before = before.select("hotspot_id", "date", *(F.col(name).alias(f"prev_{short}") for short, name in FIGURES.items()))
    figures = [column for short, name in FIGURES.items()
               for column in (F.coalesce(f"prev_{short}", F.lit(0)).cast("long").alias(f"prev_{short}"), F.col(name))]
    return after.join(before, ["hotspot_id", "date"], "left").select("hotspot_id", "date", *figures)
