"""Exact nearest vectors by inner product, with a vector-approximation file.

The file keeps every vector twice: exactly, and as the cell of a coarse grid that it
lies in. The cells alone bound each score from above and below. A search scans the cells first
and then reads exact vectors, those with the best bounds first, until no other
one can enter the best `k` any more. Nothing is approximate about the result.

Queries are answered in groups of bounded size. Each group is broadcast and scanned
against the whole file by a few tasks, which return their best `k` per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotspot_analytics.session import written

#: Cells per dimension and block; each dimension's values in a block are cut into equal parts.
CELLS = 32
#: Queries that are broadcast together (16 MB at 64 dimensions), and tasks that scan the file for them.
GROUP_QUERIES, GROUP_TASKS = 32_768, 16
#: Groups searched in one job.
GROUPS_AT_ONCE = 8
#: Queries compared with a block of vectors at a time, which bounds a task's memory.
TILE = 512
#: Widens the bounds by more than floating-point sums can be off.
ROUNDING = 1e-9
#: Largest absolute component.
LARGEST = 1 << 28


def approximation_file(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors with their cells, written to the shared folder.

    Takes rows (id long, vector array<long>). Each output row, a numbered `block`, holds up to one Arrow batch of
    vectors: `ids`, `exact` (int32), `dims`, and per dimension the `lowest` value and the `width` of its `cells` (bytes).
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            for dims in np.unique(sizes):
                rows = np.flatnonzero(sizes == dims)
                exact = flat[starts[rows][:, None] + np.arange(dims)].astype(np.int32)
                lowest = exact.min(axis=0)
                width = (exact.max(axis=0).astype(np.int64) - lowest) // CELLS + 1
                cells = ((exact.astype(np.int64) - lowest) // width).astype(np.uint8)
                number += 1
                yield pa.RecordBatch.from_pydict({
                    "block": [number], "ids": [ids[rows].astype(np.int64).tobytes()], "exact": [exact.tobytes()], "dims": [int(dims)],
                    "lowest": [lowest.astype(np.int64).tobytes()], "width": [width.tobytes()], "cells": [cells.tobytes()]})

    return written(vectors.select("id", "vector").mapInArrow(
        blocks, "block long, ids binary, exact binary, dims long, lowest binary, width binary, cells binary"), "vector-file")


class Best:
    """The best `k` (score, id) of each query so far; more is better, then the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.iinfo(np.int64).max)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in candidates; `rows` names the query of each."""
        touched, place = np.unique(rows, return_inverse=True)
        keys = np.r_[np.repeat(np.arange(len(touched)), self.k), place]
        scores, ids = np.r_[self.scores[touched].ravel(), scores], np.r_[self.ids[touched].ravel(), ids]
        order = np.lexsort((ids, -scores, keys))
        starts = np.searchsorted(keys[order], np.arange(len(touched)))
        first = order[starts[:, None] + np.arange(self.k)]
        self.scores[touched], self.ids[touched] = scores[first], ids[first]


class Block:
    """One row of the file, with equal vectors joined: each is scored once, whatever its number of copies."""

    def __init__(self, row: dict, k: int):
        dims = row["dims"]
        ids = np.frombuffer(row["ids"], np.int64)
        exact = np.frombuffer(row["exact"], np.int32).reshape(len(ids), dims)
        order = np.lexsort((ids, _row_keys(exact)))
        fresh = np.r_[True, (exact[order[1:]] != exact[order[:-1]]).any(axis=1)]
        first = order[fresh]
        self.ids, self.exact = ids[order], exact[first].astype(np.int64)
        self.starts = np.flatnonzero(fresh)
        # One more than k, as the query's own row does not count.
        self.copies = np.minimum(np.diff(np.r_[self.starts, len(ids)]), k + 1)
        width = np.frombuffer(row["width"], np.int64)
        self.reach = (width - 1) / 2
        cells = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), dims)[first]
        self.middles = cells * width + np.frombuffer(row["lowest"], np.int64) + self.reach


def _row_keys(rows: np.ndarray) -> np.ndarray:
    """A number per row, equal for equal rows, so that these sort together."""
    factors = np.random.default_rng(7).integers(1, 1 << 62, rows.shape[1], np.int64) | 1
    with np.errstate(over="ignore"):
        return (rows.astype(np.int64) * factors).sum(axis=1)


def search_block(block: Block, queries: np.ndarray, own_ids: np.ndarray, best: Best, first: int) -> None:
    """Let the block's vectors compete for the best of queries `first` and following."""
    dims = min(queries.shape[1], block.exact.shape[1])
    queries = queries[:, :dims]
    # Scores at the cells' middles are off by half a cell per dimension at most.
    slack = np.abs(queries) @ (block.reach[:dims] + ROUNDING * np.abs(block.middles[:, :dims]).max(axis=0))
    bounds = queries.astype(np.float64) @ block.middles[:, :dims].T + slack[:, None]
    rows_of_tile = np.arange(first, first + len(queries))
    least = best.scores[rows_of_tile, -1].astype(np.float64)
    unfilled = np.flatnonzero(best.ids[rows_of_tile, -1] == np.iinfo(np.int64).max)
    if len(unfilled) and bounds.shape[1] > best.k + 1:
        # So many vectors reach at least the lower bound of the (k + 1)th best, one of them perhaps the query.
        kth = -np.partition(-bounds[unfilled], best.k, axis=1)[:, best.k]
        least[unfilled] = np.maximum(least[unfilled], kth - 2 * slack[unfilled])
    open_rows, places = np.nonzero(bounds >= least[:, None])
    order = np.lexsort((-bounds[open_rows, places], open_rows))
    open_rows, places = open_rows[order], places[order]
    limits = bounds[open_rows, places]
    while len(open_rows):
        # The next k vectors of each query, by bound.
        starts = np.searchsorted(open_rows, open_rows)
        now = np.arange(len(open_rows)) - starts < best.k
        rows, vectors = open_rows[now], places[now]
        scores = np.einsum("ij,ij->i", queries[rows], block.exact[vectors][:, :dims])
        copies = block.copies[vectors]
        each = np.repeat(np.arange(len(rows)), copies)
        within = np.arange(len(each)) - np.repeat(np.cumsum(copies) - copies, copies)
        ids = block.ids[block.starts[vectors][each] + within]
        others = ids != own_ids[rows[each]]
        best.add(rows[each][others] + first, scores[each][others], ids[others])
        left = ~now & (limits >= best.scores[rows_of_tile, -1][open_rows])
        open_rows, places, limits = open_rows[left], places[left], limits[left]


def _search_group(file: DataFrame, queries: list, k: int) -> DataFrame:
    """The best `k` of each query among the vectors that each task scans."""
    shared = file.sparkSession.sparkContext.broadcast(
        [(row["ids"], row["exact"], row["dims"]) for row in queries])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for ids, exact, dims in shared.value:
            ids = np.frombuffer(ids, np.int64)
            parts.append((ids, np.frombuffer(exact, np.int32).reshape(len(ids), dims).astype(np.int64),
                          Best(len(ids), k)))
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, k)
                for ids, exact, best in parts:
                    for first in range(0, len(ids), TILE):
                        search_block(block, exact[first:first + TILE], ids[first:first + TILE], best, first)
        for part, (ids, _, best) in enumerate(parts):
            rows, ranks = np.nonzero(best.ids < np.iinfo(np.int64).max)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array((rows << 20) + part), pa.array(best.ids[rows, ranks]),
                 pa.array(best.scores[rows, ranks])], ["query_id", "query", "id", "score"])

    return file.coalesce(GROUP_TASKS).mapInArrow(scan, "query_id long, query long, id long, score long")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The `k` rows of `vectors` with the greatest inner product with each query; ties go to the smaller id.

    Both tables have the columns id (long) and vector (array of whole numbers up to 2^28 in size); others are
    ignored. Returns (query_id, rank from 1, id, score). A query does not find rows with its own id. Rows whose id
    or vector is null, or whose vector holds a null or a larger number, take no part. Repeated rows are found, and answered, as often as they
    occur. Of vectors of different length, the longer one's last components do not count. Fewer than `k`
    candidates are all returned; without queries or vectors the result is empty.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"))
                .where(f"id is not null and forall(vector, x -> x is not null and abs(x) <= {LARGEST})"))

    file = approximation_file(usable(vectors))
    asked = approximation_file(usable(queries)).select("block", "ids", "exact", "dims")
    sizes = [(row["block"], row["n"]) for row in
             asked.select("block", (F.length("ids") / 8).cast("long").alias("n")).orderBy("block").toLocalIterator()]
    groups: list[list[int]] = []
    room = 0
    for block, count in sizes:
        if room < count:
            groups.append([])
            room = max(GROUP_QUERIES, count)
        groups[-1].append(block)
        room -= count
    found = None
    for at in range(0, len(groups), GROUPS_AT_ONCE):
        scans = [_search_group(file, asked.where(F.col("block").isin(group)).collect(), k)
                 .withColumn("group", F.lit(at + number))
                 for number, group in enumerate(groups[at:at + GROUPS_AT_ONCE])]
        part = written(_ranked(reduce(DataFrame.unionByName, scans), k), "vector-matches")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return file.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    return found


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    """The best `k` of the matches that the tasks found for each query."""
    order = Window.partitionBy("group", "query").orderBy(F.desc("score"), "id")
    return (matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
