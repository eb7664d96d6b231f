"""A streaming source for log files that are still written to.

Spark's own file streams take each file once. This one remembers how far each file
was read, in bytes, and goes on from there at the next trigger. A batch ends
after the last complete line of each file. New directories and files are picked up, and
missing roots are skipped until they appear. A file that was replaced, which shows in its size or
in the bytes before the old end, is read from its start.
"""

from __future__ import annotations

import datetime as dt
import fnmatch
import gzip
import io
import json
import time
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: Bytes of a file that one task reads, and rows that it hands over at once.
PART_BYTES, PART_ROWS = 64 << 20, 20_000
#: Bytes before the end of what was read, by which a replaced file is told from a grown one.
SEAL_BYTES = 256


class FilePart(InputPartition):
    """The lines that start between two bytes of a file."""

    def __init__(self, file: str, directory: str, mtime: float, start: int, end: int, first: int, last: int):
        self.file, self.directory, self.mtime = file, directory, mtime
        self.start, self.end, self.first, self.last = start, end, first, last


class GrowingLogs(DataSource):
    """Options: ``roots`` (JSON list of folders), ``glob`` and ``settle_seconds``."""

    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return "file string, directory string, mtime timestamp, _block bigint, _pos bigint, value binary"

    def streamReader(self, schema) -> GrowingLogReader:
        return GrowingLogReader(json.loads(self.options["roots"]), self.options.get("glob", "*.log"),
                                float(self.options.get("settle_seconds", 60)))


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


class GrowingLogReader(DataSourceStreamReader):
    """Offsets hold, per file, the end of its last complete line and a checksum of the bytes before it."""

    def __init__(self, roots: list[str], glob: str, settle_seconds: float):
        self.roots, self.glob, self.settle_seconds = roots, glob, settle_seconds
        self.unchanged: dict[str, tuple] = {}

    def initialOffset(self) -> dict:
        return {}

    def _files(self) -> Iterator[tuple[str, str, fs.FileSystem, fs.FileInfo]]:
        """Files ``<root>/<directory>/<name>`` of all roots that exist."""
        for root in self.roots:
            system, base = _opened(root)
            prefix = root.rstrip("/")
            for folder in system.get_file_info(fs.FileSelector(base, allow_not_found=True)):
                if folder.type != fs.FileType.Directory:
                    continue
                for info in system.get_file_info(fs.FileSelector(folder.path, allow_not_found=True)):
                    if info.type == fs.FileType.File and fnmatch.fnmatchcase(info.base_name, self.glob):
                        yield f"{prefix}/{folder.base_name}/{info.base_name}", folder.base_name, system, info

    def latestOffset(self) -> dict:
        offset = {}
        for name, _, system, info in self._files():
            state = (info.size, info.mtime_ns)
            before = self.unchanged.get(name)
            if before is None or before[0] != state:
                settled = time.time() - info.mtime.timestamp() >= self.settle_seconds
                with system.open_input_file(info.path) as file:
                    end = info.size if settled or name.endswith(".gz") else _last_line_end(file, info.size)
                    before = (state, {"end": end, "seal": _seal(file, end)})
                if end == info.size:
                    self.unchanged[name] = before
            offset[name] = before[1]
        return dict(sorted(offset.items()))

    def partitions(self, start: dict, end: dict) -> list[FilePart]:
        parts = []
        infos = {name: found for name, *found in self._files()} if start != end else {}
        for name, now in end.items():
            before = start.get(name, {"end": 0})
            if before == now or name not in infos:
                continue
            directory, system, info = infos[name]
            first = before["end"]
            packed = name.endswith(".gz")
            if first:
                with system.open_input_file(info.path) as file:
                    if packed or first > now["end"] or _seal(file, first) != before["seal"]:
                        first = 0
            step = now["end"] if packed else PART_BYTES
            parts += [FilePart(name, directory, info.mtime.timestamp(), at, min(at + step, now["end"]), first, now["end"])
                      for at in range(first, now["end"], max(step, 1))]
        return parts

    def read(self, part: FilePart) -> Iterator[pa.RecordBatch]:
        system, path = _opened(part.file)
        mtime = dt.datetime.fromtimestamp(part.mtime, dt.timezone.utc)
        with system.open_input_file(path) as file:
            if part.file.endswith(".gz"):
                lines = gzip.GzipFile(fileobj=file)
                place, end = 0, float("inf")
            else:
                place, end = part.start, part.end
                file.seek(place - (place > part.first))
                lines = io.BufferedReader(file, 1 << 20)
                if place > part.first:  # the line around the border belongs to the part before
                    place += len(lines.readline()) - 1
            rows, number = [], 0
            while place < end:
                line = lines.readline() if end == float("inf") else lines.readline(part.last - place)
                if not line:
                    break
                place += len(line)
                number += 1
                rows.append(line.removesuffix(b"\n").removesuffix(b"\r"))
                if len(rows) == PART_ROWS:
                    yield _batch(part, mtime, number, rows)
                    rows = []
            yield _batch(part, mtime, number, rows)


def _last_line_end(file: pa.NativeFile, size: int) -> int:
    """The position behind the last line feed, 0 if there is none."""
    end = size
    while end:
        start = max(end - (1 << 16), 0)
        file.seek(start)
        found = file.read(end - start).rfind(b"\n")
        if found >= 0:
            return start + found + 1
        end = start
    return 0


def _seal(file: pa.NativeFile, end: int) -> int:
    start = max(end - SEAL_BYTES, 0)
    file.seek(start)
    return zlib.crc32(file.read(end - start))


def _batch(part: FilePart, mtime: dt.datetime, number: int, rows: list[bytes]) -> pa.RecordBatch:
    n = len(rows)
    return pa.RecordBatch.from_arrays(
        [pa.array([part.file] * n, pa.string()), pa.array([part.directory] * n, pa.string()),
         pa.array([mtime] * n, pa.timestamp("us", "UTC")), pa.array([part.start] * n, pa.int64()),
         pa.array(range(number - n, number), pa.int64()), pa.array(rows, pa.binary())],
        ["file", "directory", "mtime", "_block", "_pos", "value"])


def growing_log_stream(spark: SparkSession, roots: list[str], glob: str = "*.log",
                       settle_seconds: float = 60) -> DataFrame:
    """What is written to ``<root>/<directory>/<glob>``, as a stream of raw lines.

    A last line without a line feed is read once its file rests for ``settle_seconds``. Files ending in ``.gz``
    are unpacked. Roots are paths that all executors see, or URIs of a shared file system.
    """
    spark.dataSource.register(GrowingLogs)
    return (spark.readStream.format("growing_logs").option("roots", json.dumps(roots)).option("glob", glob)
            .option("settle_seconds", settle_seconds).load()
            .select("file", "directory", "mtime", "_block", "_pos",
                    F.make_valid_utf8(F.col("value").cast("string")).alias("line")))


def number_new_lines(batch: DataFrame, known: DataFrame | None) -> DataFrame:
    """The lines of a micro-batch with their number in the file.

    ``known`` tells how many lines each file had when it was last loaded; a file read from its start begins at 1.
    """
    from .logs import LINE_COLUMNS, number_lines
    numbered = number_lines(batch)
    if known is None:
        return numbered.select(*LINE_COLUMNS)
    before = (batch.groupBy("file").agg(F.min("_block").alias("_from")).where("_from > 0")
              .join(known.groupBy("file").agg(F.max_by("lines", F.struct("mtime", "lines")).alias("_before")), "file")
              .select("file", "_before"))
    return (numbered.join(before, "file", "left")
            .withColumn("line_no", F.col("line_no") + F.coalesce("_before", F.lit(0))).select(*LINE_COLUMNS))
