"""Toxicity: averaged subword embeddings under a linear softmax, trained in numpy."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.session import written

BUCKETS = 1 << 16
DIMENSIONS = 6
#: Words of one segment. A document is as toxic as its most toxic segment. A word that a
#: segment repeats counts once in its average, so that no text of one repeated word stands out.
SEGMENT_WORDS = 2
#: Bounds of the training sample: documents of each label, and evenly spread segments of each document.
TRAINING_DOCUMENTS = 3_000
TRAINING_SEGMENTS = 400
STEPS = 200
#: Subwords of fewer words than this, over all documents of the sample, teach nothing.
LEAST_SEEN = 25
#: Pull of the subword vectors towards zero.
DECAY = 3e-4
#: Letters of an n-gram, word ends included.
GRAM_LETTERS = 4
#: Longer words are cut at marks, and into overlapping parts of this many letters, so that an insult inside stands out.
LONG_WORD = 40
_MARKS = ".,;:!?\"'()[]{}<>#*$%&|-_/\\"


def words_of(text: str | None) -> list[str]:
    """The words of a text, without losing a letter of very long ones, as in scripts without spaces."""
    words = (text or "").split()
    if max(map(len, words), default=0) <= LONG_WORD:
        return words
    found = []
    for word in words:
        parts = [word] if len(word) <= LONG_WORD else re.findall(r"[^\W_]+|[\W_]+", word)
        for part in parts:
            found += [part[i:i + LONG_WORD] for i in range(0, max(len(part) - LONG_WORD // 2, 1), LONG_WORD // 2)]
    return found


def subwords(word: str) -> set[int]:
    """Buckets of the whole word and of its n-grams, ends marked."""
    # Two bytes a letter, so that accented letters count as one.
    raw = f"<{word.strip(_MARKS).lower()}>".encode("utf-16-le", "surrogatepass")
    size = 2 * GRAM_LETTERS
    found = {zlib.crc32(raw[i:i + size]) % BUCKETS for i in range(0, len(raw) - size + 1, 2)}
    found.add(zlib.crc32(raw) % BUCKETS)
    return found


def segments(words: list[str]) -> list[set[str]]:
    """The distinct words of each SEGMENT_WORDS neighbouring words, from every word on."""
    return [set(words[i:i + SEGMENT_WORDS]) for i in range(max(len(words) - SEGMENT_WORDS + 1, min(len(words), 1)))]


class Training:
    """Joint gradient descent on subword vectors and the softmax over them.

    Each step uses the segment of every document that scores highest so far, so
    that a few insults in a long text are not averaged away.
    """

    def __init__(self, texts: list[list[str]], labels: list[int]):
        random = np.random.default_rng(0)
        names: dict[str, int] = {}
        self.sizes = np.array([run.count(" ") + 1 for text in texts for run in text])
        self.words = np.fromiter((names.setdefault(w, len(names)) for text in texts for run in text
                                  for w in run.split(" ")), np.int64, self.sizes.sum())
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.document = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        self.first = np.searchsorted(self.document, np.arange(len(texts)))
        in_documents = np.unique(self.words + len(names) * np.repeat(self.document, self.sizes)) % len(names)
        # Buckets fit into 16 bits, which keeps the sample's words small in memory.
        grams = [np.array(sorted(subwords(word)), np.uint16) for word in names]
        seen = np.zeros(BUCKETS, np.int64)
        for word, count in enumerate(np.bincount(in_documents, minlength=len(names)).tolist()):
            seen[grams[word]] += count
        self.known = seen >= LEAST_SEEN
        self.gram_sizes = np.array([len(g) for g in grams])
        # Unknown subwords stay zero: they count in a word's average, but need no sums.
        grams = [found[self.known[found]] for found in grams]
        self.gram_counts = np.array([len(g) for g in grams])
        self.grams = np.concatenate(grams).astype(np.int64)
        self.gram_starts = np.cumsum(self.gram_counts) - self.gram_counts
        self.gram_words = np.repeat(np.arange(len(names)), self.gram_counts)
        self.labels = np.array(labels, float)
        self.vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)) * self.known[:, None]
        self.softmax = random.normal(0, 1, (DIMENSIONS, 2))
        self.bias = np.zeros(2)

    def margins(self) -> np.ndarray:
        """Toxic minus clean score of every segment."""
        subword_scores = self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])
        scores = np.bincount(self.gram_words, subword_scores[self.grams], len(self.gram_sizes)) / self.gram_sizes
        return np.add.reduceat(scores[self.words], self.starts) / SEGMENT_WORDS

    def top_segments(self) -> np.ndarray:
        order = np.lexsort((-self.margins(), self.document))
        return order[self.first]

    def fit(self) -> None:
        weight = np.where(self.labels == 1, 0.5 / max(1, self.labels.sum()),
                          0.5 / max(1, (1 - self.labels).sum()))
        moments: dict[str, list[np.ndarray]] = {}
        target = np.stack([1 - self.labels, self.labels], axis=1)
        chosen = self.first + np.random.default_rng(1).integers(0, np.diff(np.r_[self.first, len(self.document)]))
        for step in range(1, STEPS + 1):
            if step > 20 and step % 5 == 1:
                chosen = self.top_segments()
            sizes = self.sizes[chosen]
            owner = np.repeat(np.arange(len(chosen)), sizes)
            words = self.words[np.arange(len(owner)) + np.repeat(
                self.starts[chosen] - np.cumsum(sizes) + sizes, sizes)]
            used, words = np.unique(words, return_inverse=True)
            gram_sizes, counts = self.gram_sizes[used], self.gram_counts[used]
            gram_owner = np.repeat(np.arange(len(used)), counts)
            grams = self.grams[np.arange(len(gram_owner)) + np.repeat(
                self.gram_starts[used] - np.cumsum(counts) + counts, counts)]
            vectors = _sums(self.vectors[grams], gram_owner, len(used)) / gram_sizes[:, None]
            means = _sums(vectors[words], owner, len(chosen)) / SEGMENT_WORDS
            logits = means @ self.softmax + self.bias
            chances = np.exp(logits - logits.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            error = (chances - target) * weight[:, None]
            back = (error @ self.softmax.T) / SEGMENT_WORDS
            back = _sums(back[owner], words, len(used)) / gram_sizes[:, None]
            self._move(moments, "softmax", means.T @ error, step)
            self._move(moments, "bias", error.sum(axis=0), step)
            self._move(moments, "vectors",
                       (_sums(back[gram_owner], grams, BUCKETS) + DECAY * self.vectors) * self.known[:, None], step)

    def _move(self, moments: dict, name: str, gradient: np.ndarray, step: int, rate: float = 0.05) -> None:
        """One Adam step on the named parameter."""
        mean, square = moments.get(name, [np.zeros_like(gradient)] * 2)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        moments[name] = [mean, square]
        change = (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        setattr(self, name, getattr(self, name) - rate * change)


def _sums(rows: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    return np.stack([np.bincount(owner, column, count) for column in rows.T], axis=1)


class WordMargins(dict):
    """What a word adds to the toxic side. Averaging is linear, so words can be scored once."""

    def __init__(self, bucket_margins: np.ndarray, limit: int = 400_000):
        super().__init__()
        self.bucket_margins, self.limit = bucket_margins.tolist(), limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        plain = word.strip(_MARKS).lower()
        if plain != word:
            value = self[plain]
        else:
            found = subwords(word)
            value = sum(map(self.bucket_margins.__getitem__, found)) / len(found)
        self[word] = value
        return value


def score_text(text: str | None, margins: WordMargins, bias: float) -> float:
    """Toxicity of the most toxic segment; that of the bias alone for a text without words."""
    words = words_of(text)
    values = np.zeros(max(len(words), SEGMENT_WORDS))
    values[:len(words)] = list(map(margins.__getitem__, words))
    values = np.sort(np.lib.stride_tricks.sliding_window_view(values, SEGMENT_WORDS), axis=1)
    # Equal words have equal margins, and count once.
    values[:, 1:][values[:, 1:] == values[:, :-1]] = 0
    top = float(values.sum(axis=1).max()) / SEGMENT_WORDS if words else 0.0
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, top + bias))))


def _training_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [segments(words_of(text)) for text in batch.column("text").to_pylist()]
        picked = [[" ".join(sorted(runs_[int(i)])) for i in
                   np.unique(np.linspace(0, len(runs_) - 1, TRAINING_SEGMENTS).astype(int))] for runs_ in runs]
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.array(picked, pa.list_(pa.string()))], names=["toxic", "runs"])


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Per document: doc_id, score (0 to 1), predicted (1 from the threshold on).

    `labels` (doc_id, toxic 0/1) names the documents that the model learns from: about
    TRAINING_DOCUMENTS of each label at most, thinned by a hash of the id before their texts are looked up. Rows
    with a null text or label teach nothing. Texts are scored whole, however long they or their words are.
    A null or empty text scores as a text without any toxic word. Rows stay as they
    come; other columns are ignored. Without labels of both kinds every score is 0.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    found = labels.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    share = F.when(F.col("toxic") == 1, TRAINING_DOCUMENTS / max(1, found.toxic or 0)).otherwise(
        TRAINING_DOCUMENTS / max(1, found.clean or 0))
    # Written first, so that Spark knows how few they are and joins them without moving the documents.
    chosen = written(labels.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) < share * (1 << 20)),
                     "toxicity-sample")
    sample = (docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("text", "toxic")
              .mapInArrow(_training_segments, "toxic int, runs array<string>").toArrow().to_pylist())
    sample = [row for row in sample if row["runs"] and row["runs"][0]]
    margins, bias = np.zeros(BUCKETS), -50.0
    if len({row["toxic"] for row in sample}) == 2:
        model = Training([row["runs"] for row in sample], [row["toxic"] for row in sample])
        model.fit()
        margins = model.vectors @ (model.softmax[:, 1] - model.softmax[:, 0])
        bias = float(model.bias[1] - model.bias[0])
    shared = docs.sparkSession.sparkContext.broadcast(margins)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordMargins(shared.value)
        for batch in batches:
            scores = [score_text(text, words, bias) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return (docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
