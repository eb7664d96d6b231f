"""Near-duplicate documents by one-permutation MinHash, star-shaped candidates and an exact search of what they leave."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.llm.components import connected_components
from hotspot_analytics.llm.shingles import WordHashes, mix, shingle_set
from hotspot_analytics.session import written

#: Bins of the one-permutation hash, and how many neighbouring bins form one band.
#: A pair at similarity 0.8 shares at least one of the 42 bands with probability 0.999997.
BINS = 256
BAND_BINS = 6
_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
#: Texts of a band that are compared by one task at a time, and the bits that their parity maps may take together.
BLOCK_TEXTS = 1024
BLOCK_BITS = 1 << 28


def minhash(shingles: np.ndarray) -> np.ndarray:
    """One minimum per bin over one hash of each shingle (sorted, not empty).

    The top bits choose the bin. An empty bin copies a full one, found by hashing
    (bin, attempt) until one is hit, so that all texts choose alike (optimal
    densification).
    """
    bins = (shingles >> _BIN_SHIFT).astype(np.int64)
    first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    values = np.zeros(BINS, np.uint64)
    full = np.zeros(BINS, bool)
    values[bins[first]] = shingles[first]
    full[bins[first]] = True
    empty, attempt = np.flatnonzero(~full), 0
    while len(empty):
        source = (mix((empty + BINS * attempt).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        hit = full[source]
        values[empty[hit]] = values[source[hit]]
        empty, attempt = empty[~hit], attempt + 1
    return values


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash per band of the signature; the band's number is part of it."""
    rows = signature[:BINS // BAND_BINS * BAND_BINS].reshape(-1, BAND_BINS)
    code = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for column in rows.T:
        code = mix(code * np.uint64(31) + column)
    return code.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sizes, sets, codes = [], [], []
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(text, hashes)
            sizes.append(len(shingles))
            # Sum and sum of remixed hashes: 128 bits that equal sets share.
            sets.append(None if not len(shingles) else
                        np.array([shingles.sum(), mix(shingles + np.uint64(1)).sum()]).tobytes())
            codes.append(bands(minhash(shingles)) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
             pa.array(sets, pa.binary()), pa.array(codes, pa.list_(pa.int64()))],
            names=["doc_id", "text_hash", "n_shingles", "node", "bands"])


def _confirm(numerator: int, denominator: int):
    """Keeps the pairs of texts whose whole shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, name, centre = WordHashes(), None, None
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(*(batch.column(c).to_pylist() for c in ("b", "text_a", "text_b"))):
                if b != name:
                    name, centre = b, shingle_set(text_b, hashes)
                other = shingle_set(text_a, hashes)
                common = len(np.intersect1d(other, centre, assume_unique=True))
                keep.append(denominator * common >= numerator * (len(other) + len(centre) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def parity_map(shingles: np.ndarray, level: int) -> bytes:
    """4 * 2**level bits, at least 64: whether an odd number of shingles fall on each.

    Two sets differ by at least as many shingles as their maps differ by bits.
    """
    width = max(6, level + 2)
    places = (shingles >> np.uint64(64 - width)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=1 << width) & 1).astype(bool)).tobytes()


def _mapped(numerator: int, denominator: int):
    """Adds to each text its parity maps: one for each level, a doubling of the set size, that may hold similar texts.

    Of two similar texts, the larger has a map at the level of the smaller.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows, levels, sizes, maps = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                shingles = shingle_set(text, hashes)
                least = max(1, -(-len(shingles) * numerator // denominator))
                for level in range(least.bit_length() - 1, len(shingles).bit_length()):
                    rows.append(row)
                    levels.append(level)
                    sizes.append(len(shingles))
                    maps.append(parity_map(shingles, level))
            texts = batch.select(["node", "class"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*texts.columns, pa.array(levels, pa.int32()), pa.array(sizes, pa.int64()), pa.array(maps, pa.binary())],
                names=["node", "class", "level", "size", "map"])
    return run


def _compared(numerator: int, denominator: int):
    """Pairs of texts of different classes, one of each block, whose parity maps do not rule out that they are similar."""
    def opened(block: pa.ListScalar) -> tuple[np.ndarray, ...]:
        rows = block.values
        maps = np.frombuffer(b"".join(rows.field("map").to_pylist()), np.uint64).reshape(len(rows), -1)
        return (np.array(rows.field("node").to_pylist(), object), rows.field("class").to_numpy(),
                rows.field("size").to_numpy(), np.ascontiguousarray(maps.T))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two in zip(batch.column("one"), batch.column("two")):
                nodes, classes, sizes, maps = opened(one)
                others, other_classes, other_sizes, other_maps = opened(two)
                a, b = [], []
                for place, other in enumerate(others):
                    differ = np.bitwise_count(maps ^ other_maps[:, place:place + 1]).sum(axis=0, dtype=np.uint32)
                    # Similar sets have numerator / denominator of their union in common and differ by the rest.
                    total = sizes + other_sizes[place]
                    near = nodes[(classes != other_classes[place])
                                 & ((total - differ) * (numerator + denominator) >= 2 * numerator * total)]
                    a += [min(node, other) for node in near]
                    b += [max(node, other) for node in near]
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])
    return run


def _pairs_apart(starred: DataFrame, classes: DataFrame, texts: DataFrame,
                 numerator: int, denominator: int) -> DataFrame:
    """All pairs (a, b) of different classes that share a band and may be similar.

    Every two nodes of a band are compared by parity maps, which rule out only pairs that are not
    similar. Large bands are cut into blocks, and each two blocks are a row of their own, so that
    neither the memory nor the time of a task grows with the band.
    """
    crowded = _outside_centre(starred, classes).select("band").distinct()
    members = starred.join(crowded, "band", "left_semi").select("band", "node")
    nodes = (members.select("node").distinct().join(classes, "node", "left")
             .select("node", F.xxhash64(F.coalesce("component", "node")).alias("class")))
    maps = written(nodes.join(texts, "node").mapInArrow(
        _mapped(numerator, denominator), "node binary, class long, level int, size long, map binary"), "maps")
    placed = members.join(maps, "node")
    room = F.greatest(F.lit(1), F.least(F.lit(BLOCK_TEXTS), F.floor(BLOCK_BITS / F.pow(F.lit(2), F.col("level") + 2))))
    groups = (placed.groupBy("band", "level")
              .agg(F.count("*").alias("n"), F.min("class").alias("first"), F.max("class").alias("last"))
              .where("first <> last").select("band", "level", F.ceil(F.col("n") / room).alias("blocks")))
    blocks = written(placed.join(groups, ["band", "level"])
                     .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
                     .groupBy("band", "level", "blocks", "block")
                     .agg(F.collect_list(F.struct("node", "class", "size", "map")).alias("texts")), "blocks")
    earlier = blocks.select("band", "level", F.explode(F.expr("sequence(block, blocks - 1)")).alias("block"),
                            F.col("texts").alias("one"))
    return (earlier.join(blocks.withColumnRenamed("texts", "two"), ["band", "level", "block"]).select("one", "two")
            .mapInArrow(_compared(numerator, denominator), "a binary, b binary").distinct())


def _outside_centre(starred: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows of `starred` whose node is not in the class of its band's centre."""
    centre_class = classes.select(F.col("node").alias("centre"), F.col("component").alias("centre_class"))
    return (starred.join(classes, "node", "left").join(centre_class, "centre", "left")
            .where("coalesce(component, node) <> coalesce(centre_class, centre)").select("band", "node", "reach"))


def near_duplicates(docs: DataFrame, numerator: int = 80, denominator: int = 100,
                    rounds: int = 2) -> DataFrame:
    """Per document its class of near copies: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of 5-word shingles overlap by at least
    numerator/denominator of their union. component_id is the smallest doc_id
    reachable over links; kept marks the one document to keep of each class.

    Equal sets form one node before any search. Nodes that share a band are
    candidates, but a band's nodes are only compared with its centre, the node
    that shares bands with most others: a band of n nodes gives n - 1 pairs. Nodes that
    stay apart from their centre get a new centre in each further round. In bands that hold
    several classes after the last round, every two nodes of different classes are compared, so
    that no link within a band is lost. Every link is confirmed on the whole sets.

    A document without words is linked with nothing. Rows with a null doc_id come
    back with a null component and kept = true, and link nothing. Rows that repeat a doc_id
    are judged by their own text. Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    documents = written(docs.mapInArrow(
        _signatures, "doc_id long, text_hash long, n_shingles long, node binary, bands array<long>"),
        "signatures")
    nodes = (documents.where("node is not null and doc_id is not null").groupBy("node")
             .agg(F.min(F.struct("doc_id", "text_hash", "bands")).alias("first")))
    members = nodes.select("node", "first.doc_id", "first.text_hash", F.explode("first.bands").alias("band"))
    sizes = members.groupBy("band").count().where("count > 1")
    shared = written(members.join(sizes, "band"), "bands")
    reach = shared.groupBy("node").agg(F.sum("count").alias("reach"), F.first("doc_id").alias("doc_id"),
                                       F.first("text_hash").alias("text_hash"))
    texts = written(docs.join(reach, ["doc_id", "text_hash"]).select("node", "text")
                    .dropDuplicates(["node"]), "texts")
    open_bands = shared.select("band", "node").join(reach.select("node", "reach"), "node")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return written(
            pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(_confirm(numerator, denominator), "a binary, b binary"), "links")

    links, tested, first_stars = None, None, None
    for _ in range(rounds):
        centres = open_bands.groupBy("band").agg(F.max(F.struct("reach", "node")).alias("centre"))
        starred = open_bands.join(centres.select("band", F.col("centre.node").alias("centre")), "band")
        first_stars = starred if first_stars is None else first_stars
        pairs = starred.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = written(pairs, "pairs")
        found = confirmed(pairs)
        links = found if links is None else links.unionByName(found)
        tested = pairs if tested is None else tested.unionByName(pairs)
        classes = connected_components(links)
        open_bands = _outside_centre(starred, classes)
    pairs = written(_pairs_apart(first_stars, classes, texts, numerator, denominator), "pairs")
    classes = connected_components(links.unionByName(confirmed(pairs)))
    named = (nodes.select("node", F.col("first.doc_id").alias("doc_id"))
             .join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    return (documents.join(named, "node", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
