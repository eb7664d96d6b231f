"""Knowing log files again by their content.

A load notes how many lines of each log it took in and a digest of them. The digest
is the sum of one hash per line and line number, so the digests of all beginnings
of a file come out of one running sum. A file whose first ``n`` lines have the digest of
a log of ``n`` lines is that log, whatever its name, time stamp or compression
now; its further lines are new.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written

KNOWN_COLUMNS = ["log", "directory", "file", "mtime", "lines", "digest"]
KNOWN_SCHEMA = ("log string, directory string, file string, mtime timestamp, lines bigint, "
                "digest decimal(38,0)")

#: Lines whose running sum one task computes; larger files are spread over tasks.
BLOCK_LINES = 100_000


def line_digest() -> Column:
    """Hash of a line at its place, as a number that sums without overflow."""
    return F.xxhash64("line_no", F.regexp_replace("line", "\r$", "")).cast("decimal(38,0)")


def age_order(file: str, mtime: str) -> list[Column]:
    """Oldest first: by time stamp, then by rotation number (``.3`` is older than ``.2``), then by name."""
    number = F.regexp_extract(file, r"\.log\.(\d+)", 1).try_cast("int")
    return [F.col(mtime), F.coalesce(number, F.lit(0)).desc(), F.col(file)]


def _beginnings(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Digest of each file up to each of its lines; a batch that starts inside a file continues the known digest."""
    rows = lines.select("file", "directory", "mtime", "line_no", line_digest().alias("_one"),
                        F.floor(F.col("line_no") / BLOCK_LINES).alias("_block"))
    blocks = rows.groupBy("file", "_block").agg(
        F.min("line_no").alias("_from"), F.sum("_one").cast("decimal(38,0)").alias("_sum"))
    first = Window.partitionBy("file").orderBy("_block")
    blocks = blocks.select(
        "file", "_block", (F.min("_from").over(Window.partitionBy("file")) - 1).alias("lines"),
        F.coalesce(F.sum("_sum").over(first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    continued = known.groupBy("file", "lines").agg(F.max_by("digest", "mtime").alias("_known"))
    blocks = (blocks.join(continued, ["file", "lines"], "left")
              .select("file", "_block", (F.col("_before") + F.coalesce("_known", F.lit(0))).alias("_before")))
    within = Window.partitionBy("file", "_block").orderBy("line_no")
    return (rows.withColumn("_sum", F.sum("_one").over(within)).join(blocks, ["file", "_block"])
            .select("file", "directory", "mtime", F.col("line_no").alias("lines"),
                    (F.col("_before") + F.col("_sum")).cast("decimal(38,0)").alias("digest")))


def recognise(lines: DataFrame, known: DataFrame) -> DataFrame:
    """The files of ``lines`` that begin like a known log of their directory: ``file, log, lines, digest``.

    Each known log is found in one file at most, so logs with equal lines stay apart: of several candidates, a file
    takes the longest log, and of equal ones the oldest file takes the oldest. A batch may also
    start in the middle of a file, where an earlier one ended.
    """
    starts = lines.groupBy("file").agg(F.first("directory").alias("directory"), F.max("mtime").alias("mtime"),
                                       (F.min("line_no") - 1).alias("lines"))
    continued = starts.where("lines > 0").join(known.select("file", "lines", "digest", "log"), ["file", "lines"])
    columns = ["directory", "file", "mtime", "lines", "digest", "log"]
    claims = (_beginnings(lines, known).join(known.select("directory", "lines", "digest", "log"),
                                             ["directory", "lines", "digest"])
              .select(*columns).unionByName(continued.select(*columns)))
    ages = known.groupBy("log").agg(F.min("mtime").alias("log_age"), F.max("file").alias("log_file"))
    claims = written(claims.distinct().join(ages, "log"), "log-claims")
    found: list[DataFrame] = []
    while not claims.isEmpty():
        # Files and logs of the same longest beginning pair up by age.
        top = claims.withColumn("_most", F.max("lines").over(Window.partitionBy("file"))).where("lines = _most")
        alike = Window.partitionBy("directory", "lines", "digest")
        pairs = (top.withColumn("_file", F.dense_rank().over(alike.orderBy(*age_order("file", "mtime"))))
                 .withColumn("_log", F.dense_rank().over(alike.orderBy(*age_order("log_file", "log_age"), "log")))
                 .where("_file = _log").select("file", "log", "lines", "digest"))
        # Two beginnings may ask for different stages of the same log: the longer one has it.
        first = Window.partitionBy("log").orderBy(F.desc("lines"), "file")
        pairs = written(pairs.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n"), "log-pairs")
        found.append(pairs)
        # Whoever asked for a log that is gone looks at its next shorter one.
        claims = written(claims.join(pairs.select("file"), "file", "left_anti")
                         .join(pairs.select("log"), "log", "left_anti"), "log-claims")
    if not found:
        return lines.sparkSession.createDataFrame([], "file string, log string, lines bigint, digest decimal(38,0)")
    return reduce(DataFrame.unionByName, found)


def unseen_lines(lines: DataFrame, recognised: DataFrame) -> DataFrame:
    """The lines behind the known beginning of their file."""
    seen = recognised.select("file", F.col("lines").alias("_seen"))
    return (lines.join(seen, "file", "left").where(F.col("line_no") > F.coalesce("_seen", F.lit(0)))
            .drop("_seen").select(*lines.columns))


def grown_logs(new_lines: DataFrame, recognised: DataFrame, load: str) -> DataFrame:
    """What to note of each log after its new lines are stored (``KNOWN_COLUMNS``)."""
    grown = new_lines.groupBy("file").agg(
        F.first("directory").alias("directory"), F.max("mtime").alias("mtime"), F.max("line_no").alias("lines"),
        F.sum(line_digest()).cast("decimal(38,0)").alias("_added"))
    before = recognised.select("file", "log", F.col("digest").alias("_before"))
    return grown.join(before, "file", "left").select(
        F.coalesce("log", F.concat_ws(":", F.lit(load), "file")).alias("log"), "directory", "file", "mtime", "lines",
        (F.coalesce("_before", F.lit(0)) + F.col("_added")).cast("decimal(38,0)").alias("digest"))
