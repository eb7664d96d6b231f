"""Files of token ids in a canonical, length-limited Huffman code.

A file set is a folder of Parquet files whose rows are blocks in ascending
doc_id order, and `code.parquet` beside it with the code length of each id.
A block holds whole documents and decodes on its own: `docs` and `counts` name
its documents and their ids, `bits` is the code stream, `checkpoints` the bit
offset of every 64th id. `part` and `start` give the block's place: the number of its
file and the ids before it in that file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotspot_analytics.llm.tokens import TextEncoder, load_tokenizer
from hotspot_analytics.session import written

END_ID = 0
#: A block closes at the first document that brings it to this many ids.
BLOCK_IDS = 1 << 18
CHECKPOINT_IDS = 64
LONGEST_CODE = 16
BLOCK_SCHEMA = ("part int, start long, docs array<long>, counts array<long>, n_ids long, "
                "checkpoints array<long>, bits binary")


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal prefix-code lengths of at most `longest` bits (package-merge).

    Ids with count 0 get length 0. The limit grows if there are too many ids for it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(weights))
        merged = merged[rank]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    wanted = 2 * len(order) - 2
    for is_id in reversed(levels):
        ids = int(is_id[:wanted].sum())
        lengths[order[:ids]] += 1
        wanted = 2 * (wanted - ids)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each id, and the ids in code order: by length, then by id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=1))
    steps = np.int64(1) << (longest - lengths[order])
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (longest - lengths[order])
    return codes, order


def encode_ids(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit stream of the ids (most significant bit first) and its checkpoints."""
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    words = starts >> 5
    # A code starts in one 32-bit word and may run into the next; no two codes share a bit.
    shifted = codes[ids].astype(np.uint64) << (64 - (starts & 31) - sizes).astype(np.uint64)
    total = int(ends[-1] >> 5) + 2 if len(ids) else 0
    stream = np.bincount(words, (shifted >> np.uint64(32)).astype(np.float64), total)
    stream += np.bincount(words + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), total)
    return stream.astype(">u4").tobytes(), starts[::CHECKPOINT_IDS]


class Decoder:
    """Decodes blocks with one table of all bit patterns of the longest code's width."""

    def __init__(self, lengths: np.ndarray):
        self.longest = int(lengths.max(initial=1))
        _, order = canonical_codes(lengths)
        spans = np.int64(1) << (self.longest - lengths[order])
        self.ids = np.zeros(1 << self.longest, np.uint32)
        self.sizes = np.zeros(1 << self.longest, np.int64)
        self.ids[:spans.sum()] = np.repeat(order, spans)
        self.sizes[:spans.sum()] = np.repeat(lengths[order], spans)

    def decode(self, bits: bytes, checkpoints: np.ndarray, n_ids: int) -> np.ndarray:
        """All ids of a block: the runs between checkpoints advance side by side."""
        stream = np.frombuffer(bits, ">u4").astype(np.uint64)
        place = checkpoints.copy()
        out = np.zeros((len(place), CHECKPOINT_IDS), np.uint32)
        for step in range(CHECKPOINT_IDS):
            live = len(place) - int((len(place) - 1) * CHECKPOINT_IDS + step >= n_ids)
            at = place[:live]
            word = at >> 5
            window = (stream[word] << np.uint64(32)) | stream[word + 1]
            window = (window << (at & 31).astype(np.uint64)) >> np.uint64(64 - self.longest)
            out[:live, step] = self.ids[window]
            place[:live] += self.sizes[window]
        return out.reshape(-1)[:n_ids]


def _encoded(tokenizer: str, id_type: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(tokenizer), END_ID.to_bytes(4, "little")
        for batch in batches:
            ids = [np.frombuffer(encoder.encode(text) + end, "<u4").astype(id_type).tobytes()
                   for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())],
                                             names=["doc_id", "ids"])
    return run


def _id_counts(id_type: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), id_type), minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())],
                                         names=["id", "n"])
    return run


def _blocks(lengths: np.ndarray, id_type: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, _ = canonical_codes(lengths)
        part, start = TaskContext.get().partitionId(), 0
        docs, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            bits, checkpoints = encode_ids(ids, codes, lengths)
            row = {"part": part, "start": start, "docs": docs, "counts": [len(t) for t in texts],
                   "n_ids": len(ids), "checkpoints": checkpoints, "bits": bits}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("start", pa.int64()), ("docs", pa.list_(pa.int64())),
                ("counts", pa.list_(pa.int64())), ("n_ids", pa.int64()),
                ("checkpoints", pa.list_(pa.int64())), ("bits", pa.binary())]))

        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                docs.append(doc)
                texts.append(np.frombuffer(ids.as_py(), id_type))
                size += len(texts[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    start += size
                    docs, texts, size = [], [], 0
        if docs:
            yield block()
    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Tokenise `docs` (doc_id, text) and write the file set to the new folder `path`.

    Each document is its ids and an end id 0; a null or empty text is the end id
    alone. Rows with a null doc_id come first, rows with equal ones side by side.
    """
    # Ids are stored and shuffled in two bytes each where the vocabulary allows it.
    id_type = "<u2" if max(load_tokenizer(tokenizer).get_vocab().values()) < 1 << 16 else "<u4"
    encoded = written(docs.select("doc_id", "text").mapInArrow(
        _encoded(tokenizer, id_type), "doc_id long, ids binary"), "token-ids")
    # One row per id of the vocabulary: bounded, whatever the number of documents.
    counts = (encoded.select("ids").mapInArrow(_id_counts(id_type), "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    totals[counts["id"]] = counts["n"]
    lengths = code_lengths(totals)
    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_blocks(lengths, id_type), BLOCK_SCHEMA).write.parquet(f"{path}/blocks.parquet"))
    encoded.sparkSession.createDataFrame([(lengths.tolist(),)], "lengths array<long>").write.parquet(
        f"{path}/code.parquet")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a file set: doc_id, start (ids of all documents before it), ids (32-bit)."""
    return _read(spark, path, lambda ids: pa.array([i.tobytes() for i in ids], pa.binary()), "ids binary")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a file set: doc_id, start, n_tokens and the CRC-32 of its decoded ids."""
    return _read(spark, path, lambda ids: pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64()),
                 "ids_crc32 long").select("doc_id", "start", "n_tokens", "ids_crc32")


def _read(spark: SparkSession, path: str, digest, column: str) -> DataFrame:
    lengths = np.array(spark.read.parquet(f"{path}/code.parquet").first().lengths, np.int64)
    blocks = spark.read.parquet(f"{path}/blocks.parquet")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                checkpoints = np.array(one["checkpoints"].values, np.int64)
                ids = decoder.decode(one["bits"].as_py(), checkpoints, one["n_ids"].as_py())
                counts = np.array(one["counts"].values, np.int64)
                ends = np.cumsum(counts)
                parts = np.split(ids.astype("<u4"), ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one["part"].as_py()] * len(counts), pa.int32()), one["docs"].values,
                     pa.array(ends - counts + one["start"].as_py()), pa.array(counts), digest(parts)],
                    names=["part", "doc_id", "start", "n_tokens", column.split()[0]])

    # One row per file.
    files = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()
    before, total = [], 0
    for file in sorted(files, key=lambda f: f.part):
        before.append((file.part, total))
        total += file.n
    places = F.broadcast(spark.createDataFrame(before, "part int, before long"))
    return (blocks.mapInArrow(run, f"part int, doc_id long, start long, n_tokens long, {column}")
            .join(places, "part").withColumn("start", F.col("start") + F.col("before"))
            .drop("part", "before"))
