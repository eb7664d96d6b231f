"""Reading the stored tables of a folder (one parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ["log_lines", "connections", "users", "file_ledger", "hotspots", "ip_ranges",
          "host_aliases", "hotspot_seeds"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, tables_dir, n) for n in names]
