"""Reading log files as numbered lines, and file-level inventory.

Text sources have no row index, so physical line numbers are rebuilt
without moving the lines themselves:

1. each line is tagged at the scan with its file, the start offset of its
   split and ``monotonically_increasing_id()``, which is contiguous within a
   split (a split is read by one task, in order);
2. one small aggregate counts lines per (file, split); a running sum over the
   splits of a file gives each split's first line number;
3. that table (one row per split) joins back to the lines.

A file larger than one split is numbered by several tasks in parallel, and
no shuffle by file is needed, so one huge file cannot pile up in one task.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


LINE_COLUMNS = ["file", "directory", "mtime", "line_no", "line"]


def _path_text(col):
    """A file URI as a plain path for local files; other schemes stay URIs."""
    return F.regexp_replace(col, r"^file:(//)?", "")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def number_lines(raw: DataFrame) -> DataFrame:
    """Give scanned text rows (``line``, ``file``, ``mtime``, ``_block``, ``_pos``)
    their 1-based physical line number per file."""
    splits = (raw.groupBy("file", "_block")
              .agg(F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    splits = splits.select("file", "_block", "_first_pos", "_offset")
    numbered = raw.join(splits, ["file", "_block"], "inner")
    return numbered.withColumn(
        "line_no", (F.col("_offset") + F.col("_pos") - F.col("_first_pos") + 1).cast("long"))


def scan_text(spark: SparkSession, paths: list[str], recursive: bool = False,
              glob: str = "*.log") -> DataFrame:
    """Raw text rows of the files under ``paths`` with scan metadata."""
    reader = spark.read.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(paths)
    return df.select(
        F.make_valid_utf8("value").alias("line"),
        _path_text(F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.file_modification_time").alias("mtime"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"))


def read_log_lines(spark: SparkSession, paths: list[str] | str, glob: str = "*.log",
                   drop_blank: bool = False) -> DataFrame:
    """Lines of the given log files or folders, numbered from 1 per file.

    Invalid UTF-8 bytes become U+FFFD. ``directory`` is the file's parent
    folder name. Blank lines are kept (they count as lines) unless
    ``drop_blank``.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = scan_text(spark, paths, glob=glob)
    out = number_lines(raw).select(
        "file", F.regexp_extract("file", r"([^/]+)/[^/]+$", 1).alias("directory"),
        "mtime", "line_no", "line")
    if drop_blank:
        from ..functions.text import is_blank
        out = out.where(~is_blank("line"))
    return out


def read_log_tree(spark: SparkSession, roots: list[str] | str, recursive: bool = False,
                  glob: str = "*.log") -> DataFrame:
    """Lines of ``<root>/<hotspot directory>/*.log`` for every existing root.

    ``directory`` is the hotspot folder right below the root; with
    ``recursive`` files in its sub-folders belong to it as well. Missing
    roots are skipped.
    """
    if isinstance(roots, str):
        roots = [roots]
    frames = []
    for root in roots:
        if not _exists(spark, root):
            continue
        base = root.rstrip("/")
        if recursive:
            raw = scan_text(spark, [f"{base}/*/"], recursive=True, glob=glob)
            plain = re.sub(r"^file:(//)?", "", base)
            if "://" not in plain:
                plain = os.path.abspath(plain)
            below = F.expr(f"substring(file, {len(plain) + 2})")
            raw = raw.where(F.instr(below, "/") > 0)
            rel = F.split(below, "/").getItem(0)
        else:
            raw = scan_text(spark, [f"{base}/*/{glob}"], glob=glob)
            rel = F.regexp_extract("file", r"([^/]+)/[^/]+$", 1)
        frames.append(number_lines(raw).select(
            "file", rel.alias("directory"), "mtime", "line_no", "line"))
    if not frames:
        schema = "file string, directory string, mtime timestamp, line_no bigint, line string"
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def log_file_inventory(lines: DataFrame) -> DataFrame:
    """Per directory: file count, newest file (by mtime, then path), its mtime and
    the first 100 characters of its last line.

    Lines reduce to one row per file first (keeping the line with the largest
    line number), then files reduce to one row per directory.
    """
    files = (lines.groupBy("directory", "file")
             .agg(F.max("mtime").alias("mtime"), F.max_by("line", "line_no").alias("last_line")))
    return (files.groupBy("directory")
            .agg(F.count(F.lit(1)).alias("file_count"),
                 F.max_by(F.struct("file", "mtime", "last_line"), F.struct("mtime", "file"))
                 .alias("_newest"))
            .select("directory", "file_count", F.col("_newest.file").alias("newest_file"),
                    F.col("_newest.mtime").alias("newest_mtime"),
                    F.substring(F.col("_newest.last_line"), 1, 100).alias("last_line_head")))


def list_log_directories(spark: SparkSession, roots: list[str] | str) -> DataFrame:
    """Hotspot directory names under the roots that hold at least one ``.log`` file.

    Lists files with the ``binaryFile`` source without reading their content.
    """
    if isinstance(roots, str):
        roots = [roots]
    frames = []
    for root in roots:
        if not _exists(spark, root):
            continue
        df = (spark.read.format("binaryFile").option("pathGlobFilter", "*.log")
              .load(f"{root.rstrip('/')}/*/*.log").select("path"))
        frames.append(df.select(
            F.regexp_extract(_path_text(F.col("path")), r"([^/]+)/[^/]+$", 1).alias("directory")))
    if not frames:
        return spark.createDataFrame([], "directory string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()
