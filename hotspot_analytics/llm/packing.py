"""Packing tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.llm.tokens import TextEncoder
from hotspot_analytics.session import written

#: Pieces packed by one task: enough to fill sequences well, small enough for its memory.
GROUP_PIECES = 50_000
END_ID = 0


def sum_of_squares_packing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every size, placed from large to small.

    Each size goes where the sum, over all residual gaps, of the squared number
    of open bins with that gap becomes smallest; a full bin counts no more. Ties
    go to the smaller gap, and to an open bin before a new one.
    """
    bins = np.zeros(len(sizes), np.int64)
    offsets = np.zeros(len(sizes), np.int64)
    open_bins = np.zeros(capacity + 1, np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        gaps = np.flatnonzero(open_bins[size:capacity]) + size
        best, gap = 2 * open_bins[capacity - size] + 1 if size < capacity else 0, capacity
        if len(gaps):
            after = open_bins[gaps - size]
            change = np.where(gaps == size, 0, 2 * after + 1) - 2 * open_bins[gaps] + 1
            place = int(change.argmin())
            if change[place] <= best:
                gap = int(gaps[place])
        if gap == capacity:
            target, used = used, used + 1
        else:
            target = by_gap[gap].pop()
            open_bins[gap] -= 1
        bins[item], offsets[item] = target, capacity - gap
        if gap > size:
            by_gap[gap - size].append(target)
            open_bins[gap - size] += 1
    return bins, offsets


def _pieces(tokenizer: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(tokenizer), END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text) + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc, piece, start, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in
                 zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Per piece of a document its place in a sequence of at most `capacity` tokens.

    A document is its token ids and an end id 0; a null or empty text is the end
    id alone. Only documents longer than a sequence are cut. Columns: doc_id,
    piece, start (in the document), length, ids_crc32 of the piece's ids,
    sequence_id, offset (in the sequence). Each input row is packed by itself, also
    if its doc_id is null or repeated; other columns are ignored.

    Pieces are dealt at random into groups of about GROUP_PIECES, and each group
    is packed by one task, so only a group's last few sequences stay part empty.
    """
    pieces = written(docs.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer, capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long")
        .withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def pack(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row")
        bins, offsets = sum_of_squares_packing(group["length"].to_numpy(), capacity)
        return group.drop(columns=["row", "pack"]).assign(sequence_id=bins * groups + key[0], offset=offsets)

    return (pieces.withColumn("pack", F.pmod(F.xxhash64("row"), F.lit(groups)))
            .groupBy("pack").applyInPandas(pack, "doc_id long, piece int, start long, length long, "
                                           "ids_crc32 long, sequence_id long, offset long"))
