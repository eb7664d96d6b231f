"""Expose the stored tables and the two statistics views to ad-hoc SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as R
from ..sources.tables import load_table

VIEW_TABLES = ["hotspots", "users", "connections"]


def register_views(spark: SparkSession, tables_dir: str,
                   as_of: dt.date = dt.date(2025, 6, 30), days: int = 30) -> list[str]:
    """Register the tables and the ``hotspot_statistics`` and
    ``daily_connection_stats`` views as temporary views; returns their names."""
    frames = {t: load_table(spark, tables_dir, t) for t in VIEW_TABLES}
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    R.hotspot_statistics(frames["hotspots"], frames["users"], frames["connections"]) \
        .createOrReplaceTempView("hotspot_statistics")
    R.daily_connection_stats(frames["connections"], as_of, days) \
        .createOrReplaceTempView("daily_connection_stats")
    return VIEW_TABLES + ["hotspot_statistics", "daily_connection_stats"]


def register_sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the views and return, through SQL over them, each view's row count."""
    names = register_views(spark, tables_dir)
    sql = " UNION ALL ".join(
        f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names)
    return spark.sql(sql)
