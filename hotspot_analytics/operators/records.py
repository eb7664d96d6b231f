"""Keeping the legal records whole: digests of log files, and facts that loads lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .parsing import accepted_connections

EVENT = ["hotspot_id", "timestamp", "src_mac", "src_ip", "src_port", "dst_ip", "dst_port", "protocol", "packet_size"]


def seal_log_files(lines: DataFrame, block_lines: int = 1000) -> DataFrame:
    """Per file its number of lines and a SHA-256 that any change to them changes.

    Every ``block_lines`` line numbers form a block. A block's digest is that of its
    lines, each with a line feed; the file's is that of its block digests in order.
    So one huge file is hashed by many tasks.
    """
    rows = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    text = F.array_join(F.transform("rows", lambda r: F.concat(r["line"], F.lit("\n"))), "")
    blocks = (lines.groupBy("file", F.floor((F.col("line_no") - 1) / block_lines).alias("block"))
              .agg(rows.alias("rows"))
              .select("file", "block", F.size("rows").alias("n"), F.sha2(text, 256).alias("digest")))
    return (blocks.groupBy("file")
            .agg(F.sum("n").alias("lines"), F.array_sort(F.collect_list(F.struct("block", "digest"))).alias("blocks"))
            .select("file", "lines", F.sha2(F.array_join("blocks.digest", ""), 256).alias("sha256")))


def broken_seals(seals: DataFrame, earlier: DataFrame) -> DataFrame:
    """Files whose digest is not that of their latest ``earlier`` seal (file, sha256, sealed_at)."""
    last = earlier.groupBy("file").agg(F.max_by("sha256", "sealed_at").alias("sealed_sha256"))
    return seals.join(last, "file").where("sha256 <> sealed_sha256")


def missing_facts(lines: DataFrame, hotspots: DataFrame, conns: DataFrame, year: int) -> DataFrame:
    """Accepted log lines without a stored fact.

    Of n equal events with m equal facts, the first m by file and line count as
    stored. A host that is no stored hotspot has no facts.
    """
    names = hotspots.groupBy(F.col("name").alias("hotspot_name")).agg(F.min("id").alias("hotspot_id"))
    events = accepted_connections(lines, year).join(names, "hotspot_name", "left")
    # Facts and events are shuffled once, into the same groups; in each the facts come first.
    stored = conns.where(F.col("hotspot_id").isNotNull()).select(*EVENT, F.lit(1).alias("stored"))
    rows = (events.select("file", "line_no", "hotspot_name", *EVENT, F.lit(0).alias("stored"))
            .unionByName(stored, allowMissingColumns=True))
    alike = Window.partitionBy(*EVENT).orderBy(F.desc("stored"), "file", "line_no")
    so_far = alike.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("place", F.row_number().over(alike)).withColumn("facts", F.sum("stored").over(so_far))
            .where("stored = 0 and place - facts > facts")
            .select("file", "line_no", "hotspot_name", *EVENT[1:]))
