"""Physical plans: partition pruning, pushed filters, broadcasts, no Python UDFs."""

from __future__ import annotations

from compare import data_dir
from hotspot_analytics.operators import lookups as L
from hotspot_analytics.plans import log_jobs, lookup_jobs
from hotspot_analytics.sources import store as S


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_legal_report_reads_only_overlapping_months(spark, workdir):
    tables = data_dir("sf0.001")
    conns = spark.read.parquet(f"{tables}/connections.parquet")
    hotspots = spark.read.parquet(f"{tables}/hotspots.parquet")
    S.partition_by_month(conns, f"{workdir}/facts")
    stored = spark.read.parquet(f"{workdir}/facts")
    df = L.legal_report(stored, hotspots, "2025-06-01", "2025-06-07", mac="02:ff:ee:00:00:01")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(month" in text and "2025_06" in text
    assert "2025_05" not in text.split("PartitionFilters")[1].split("]")[0]
    assert "PushedFilters: [IsNotNull(timestamp), IsNotNull(src_mac)" in text


def test_dimension_joins_are_broadcast(spark):
    tables = data_dir("sf0.001")
    for df in (lookup_jobs.search_connections(spark, tables), lookup_jobs.recent_activity(spark, tables)):
        assert "BroadcastHashJoin" in plan_text(df)


def test_scan_reads_only_needed_columns(spark):
    df = log_jobs.raw_lines_to_daily_stats(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in text
