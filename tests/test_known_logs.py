"""Log files known again by content: replays, renamed, grown, equal and rotated files.

The log lines are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from hotspot_analytics.operators import known_logs as K
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def tree(spark, **files):
    """Numbered lines of files in one directory; names stand in order of age, oldest first."""
    rows = [(f"/logs/cafe/{name}", "cafe", dt.datetime(2025, 1, 1 + age, tzinfo=UTC), number, line)
            for age, (name, lines) in enumerate(files.items()) for number, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file string, directory string, mtime timestamp, line_no bigint, line string")


def load(spark, lines, known, name):
    """New lines per file, and what is known afterwards."""
    found = K.recognise(lines, known)
    new = K.unseen_lines(lines, found)
    counts = {row["file"].split("/")[-1]: row["count"] for row in new.groupBy("file").count().collect()}
    grown = K.grown_logs(new, found, name).collect()
    return counts, known.unionByName(spark.createDataFrame(grown, K.KNOWN_SCHEMA))


def test_rotation_keeps_logs_apart(spark, monkeypatch):
    monkeypatch.setattr(K, "BLOCK_LINES", 3)
    same = ["x", "y", "x", "y", "x"]
    nothing = spark.createDataFrame([], K.KNOWN_SCHEMA)
    counts, known = load(spark, tree(spark, b=same, a=same, log=same[:2]), nothing, "1")
    assert counts == {"b": 5, "a": 5, "log": 2}
    # Everything moves on by one name, the last file has grown, and an equal one follows.
    moved = tree(spark, c=same, b=same, a=same, log=same)
    counts, known = load(spark, moved, known, "2")
    assert counts == {"a": 3, "log": 5}
    assert load(spark, moved, known, "3")[0] == {}
    # A changed line makes a file new; so does a further copy beside the known ones.
    counts, _ = load(spark, tree(spark, d=["x", "Y"], c=same, b=same, a=same, log=same, copy=same), known, "4")
    assert counts == {"d": 2, "copy": 5}
