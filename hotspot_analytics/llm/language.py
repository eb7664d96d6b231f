"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
#: Labelled documents that training reads at most; more are thinned by a hash of their id.
TRAINING_DOCUMENTS = 200_000
#: Characters scored at once.
CHUNK = 1 << 20
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """Whether each code point below 65,536 is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(1 << 16)), bool, 1 << 16)


def ngrams(text: str, is_letter: np.ndarray) -> np.ndarray:
    """Bucket numbers of the text's character pairs and triples; none if it has no letter.

    Letters are lower-cased and everything else is a space; n-grams of spaces alone are left out.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    letters = is_letter[np.minimum(codes, len(is_letter) - 1)]
    rare = np.flatnonzero(codes >= len(is_letter))  # emoji, but also letters of some scripts
    if len(rare):
        letters[rare] = [chr(code).isalpha() for code in codes[rare]]
    if not letters.any():
        return np.empty(0, np.int64)
    codes = np.where(letters, codes, np.uint32(32))
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    some = letters[:-1] | letters[1:]
    found = np.concatenate([pairs[some], triples[some[:-1] | letters[2:]]])
    return ((found ^ (found >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_letter, total = letter_table(), {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            total[lang] = total.get(lang, 0) + np.bincount(ngrams(text, is_letter), minlength=BUCKETS)
    for lang, counts in total.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                                          pa.array(counts[used], pa.int64())], names=["lang", "bucket", "n"])


def train_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability per bucket, from rows (doc_id, text, lang).

    Rows with a null text or lang teach nothing.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labelled.count()))
    counts = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
              .mapInArrow(_counts, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def score_texts(texts: list[str | None], table: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    """Sum of log-probabilities per text and language; nan for a text without letters."""
    out = np.full((len(texts), table.shape[1]), np.nan)
    for row, text in enumerate(texts):
        grams = ngrams(text or "", is_letter)
        if len(grams):
            out[row] = sum(table[grams[i:i + CHUNK]].sum(axis=0, dtype=np.float64)
                           for i in range(0, len(grams), CHUNK))
    return out


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per document: doc_id, lang_pred, score (the language's posterior, even priors).

    `labelled` (doc_id, text, lang) is what the model learns from. A null text or one without a letter
    is "und" with score 0, and so is every text if there is nothing to learn from.
    Rows stay as they come; other columns are ignored.
    """
    languages, table = train_languages(labelled)
    model = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_letter = letter_table()
        for batch in batches:
            names, scores = [], []
            for sums in score_texts(batch.column("text").to_pylist(), model.value, is_letter):
                known = len(sums) > 0 and not np.isnan(sums[0])
                best = int(sums.argmax()) if known else 0
                names.append(languages[best] if known else UNKNOWN)
                scores.append(float(1 / np.exp(sums - sums[best]).sum()) if known else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
