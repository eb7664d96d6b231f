"""Time labels and calendar keys: exact text, and independent of the session zone."""

from __future__ import annotations

import datetime as dt

from compare import data_dir, sort_key, spark_rows
from hotspot_analytics.functions import time as T
from hotspot_analytics.operators import reports as R

UTC = dt.timezone.utc


def test_labels(spark):
    rows = [(dt.datetime(2024, 2, 29, 23, 59, 59, 250000, tzinfo=UTC),),
            (dt.datetime(2024, 3, 1, 0, 0, 0, tzinfo=UTC),)]
    df = spark.createDataFrame(rows, "ts timestamp").select(
        T.iso_text("ts").alias("iso"), T.day_label("ts").alias("day"),
        T.month_label("ts").alias("month"), T.compact_text("ts").alias("compact"),
        T.utc_date("ts").alias("date"))
    got = [tuple(r) for r in df.collect()]
    assert got == [("2024-02-29T23:59:59.250000", "2024.02.29", "2024_02", "20240229235959",
                    dt.date(2024, 2, 29)),
                   ("2024-03-01T00:00:00", "2024.03.01", "2024_03", "20240301000000",
                    dt.date(2024, 3, 1))]


def test_calendar_arithmetic():
    assert T.add_months(dt.datetime(2024, 3, 31, tzinfo=UTC), -1) == dt.datetime(2024, 2, 29, tzinfo=UTC)
    assert T.retention_cutoff("2026-02-15T00:00:00+00:00", 2) == dt.datetime(2024, 2, 15, tzinfo=UTC)
    assert T.month_labels_between(dt.datetime(2024, 11, 5), dt.datetime(2025, 2, 1)) == [
        "2024_11", "2024_12", "2025_01", "2025_02"]


def test_results_do_not_depend_on_session_zone(spark):
    conns = spark.read.parquet(f"{data_dir('sf0.001')}/connections.parquet")

    def run():
        return sorted(spark_rows(R.daily_connection_stats(conns, "2025-06-30", 30)), key=sort_key)

    utc_rows = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo_rows = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tokyo_rows == utc_rows
