"""Quality rules: plain text statistics and how well a public vocabulary fits a text."""

from __future__ import annotations

import struct
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.llm.shingles import WordHashes, mix
from hotspot_analytics.session import written

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Bands around a language's median: least share of its letters per token, and
#: greatest excess of the byte-fallback share and of missing entropy.
LEAST_LETTERS = 0.86
MOST_FALLBACK = 0.15
LEAST_ENTROPY = 0.7

#: Tokens over which entropy is taken. Each longer run would repeat more, whatever the text.
ENTROPY_TOKENS = 256

#: Longer words of ASCII alone are names of files, keys and links. A text may hold some, but
#: if they make up more than this share of its tokens, they are judged with the rest.
LONGEST_WORD_BYTES = 24
MOST_LINKS = 0.5
#: Longer words hardly come twice, and are not remembered.
REMEMBERED_BYTES = 64

_SPACE = b" \t\n\v\f\r"
#: Bytes that start no letter: ASCII other than letters, and UTF-8 continuation bytes.
_NO_LETTER = bytes(b for b in range(192) if not chr(b).isalpha() or b > 127)
_TEXT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "n_tokens", "letters_per_token", "fallback_share", "entropy"]


class WordPieces(dict):
    """Token ids of a word (bytes) as 32-bit integers, under a sentencepiece model."""

    def __init__(self, model_file: str, limit: int = 400_000):
        super().__init__()
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=model_file)
        self.limit = limit
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])

    def __missing__(self, word: bytes) -> bytes:
        ids = self.model.encode(word.decode("utf-8", "replace"))
        ids = struct.pack(f"={len(ids)}I", *ids)
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a 3-word window found at least twice in the text."""
    if len(codes) < 4:
        return 0
    windows = mix(codes[:-2] + np.uint64(3) * mix(codes[1:-1] + np.uint64(3) * mix(codes[2:])))
    _, place, found = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(codes), bool)
    twice = found[place] > 1
    for shift in range(3):
        covered[shift:len(codes) - 2 + shift] |= twice
    return int(covered.sum())


def repeated_lines(lines: list[bytes]) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in lines if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def relative_entropy(ids: np.ndarray) -> float:
    """Entropy of runs of ENTROPY_TOKENS tokens, relative to runs without repetition, averaged.

    The last run ends with the text, so that every token counts. A shorter text is one run.
    """
    if len(ids) < 2:
        return 1.0
    width = min(ENTROPY_TOKENS, len(ids))
    runs = ids[:len(ids) // width * width].reshape(-1, width)
    if len(ids) % width:
        runs = np.vstack([runs, ids[-width:]])
    runs = np.sort(runs, axis=1)
    first = np.ones(runs.shape, bool)
    first[:, 1:] = runs[:, 1:] != runs[:, :-1]
    counts = np.diff(np.r_[np.flatnonzero(first), runs.size])
    return 1.0 - float((counts * np.log2(counts)).sum()) / runs.size / float(np.log2(width))


def measure(text: str | None, pieces: WordPieces, hashes: WordHashes) -> tuple:
    """The values of _TEXT_COLUMNS for one text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return (0, 0, sum(map((text or "").count, SYMBOLS)), 0, 0, 0, 0.0, 0.0, 0.0)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    found = list(map(pieces.__getitem__, words))
    ids = np.frombuffer(b"".join(found), np.uint32)
    letters, n_tokens = len(raw.translate(None, _NO_LETTER)), len(ids)
    links = [(word, own) for word, own in zip(words, found) if len(word) > LONGEST_WORD_BYTES and word.isascii()]
    link_tokens = sum(len(own) for _, own in links) // ids.itemsize
    if link_tokens <= MOST_LINKS * n_tokens:
        letters -= len(b"".join(word for word, _ in links).translate(None, _NO_LETTER))
        n_tokens -= link_tokens
    return (len(words), len(text) - sum(map(text.count, _SPACE.decode())),
            sum(map(text.count, SYMBOLS)), repeated_lines(raw.split(b"\n")), repeated_words(codes), len(ids),
            letters / max(1, n_tokens),
            float(pieces.is_byte[ids].mean()) if len(ids) else 0.0,
            relative_entropy(ids))


@lru_cache(maxsize=1 << 16)
def script(letter: str) -> str:
    """The script of a letter, as its Unicode name begins ("LATIN", "CJK"); empty for other characters."""
    return unicodedata.name(letter, "").split(" ")[0] if letter.isalpha() else ""


def main_script(text: str | None) -> str:
    """The script of most letters of the text; on ties the first by name, "und" without letters."""
    counts = Counter()
    for letter, n in Counter(text or "").items():
        counts[script(letter)] += n
    del counts[""]
    return min(counts, key=lambda name: (-counts[name], name), default="und")


def _measures(model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, hashes = WordPieces(model_file), WordHashes()
        for batch in batches:
            rows = [measure(text, pieces, hashes) for text in batch.column("text").to_pylist()]
            columns = [pa.array(list(c), pa.int64() if i < 6 else pa.float64())
                       for i, c in enumerate(zip(*rows) if rows else [[]] * len(_TEXT_COLUMNS))]
            languages = [main_script(text) if language is None else language for language, text in
                         zip(batch.column("language").to_pylist(), batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), *columns],
                                             names=["doc_id", "language", *_TEXT_COLUMNS])
    return run


def quality_verdicts(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document its text statistics, base_failed and kept.

    A document fails the base rules with fewer than 50 words, or if more than half
    of its words lie in repeated 3-word windows. The others are held against
    bands around the median of their language (column ``lang``; where it is null
    or absent, the script of most letters): letters per token, share of tokens that are single fallback
    bytes, and entropy of the tokens relative to a text without any repetition, taken
    over runs of equal length so that long texts are held to the same band. Markup,
    symbols and mangled text need more tokens per letter than the language does.

    Medians are taken over all documents with enough words. A null text has no
    words. Rows stay as they come, also with null or repeated ids.
    """
    language = (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")
    measured = written(docs.select("doc_id", language.alias("language"), "text").mapInArrow(
        _measures(model_file), "doc_id long, language string, " + ", ".join(
            f"{name} {'long' if i < 6 else 'double'}" for i, name in enumerate(_TEXT_COLUMNS)))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))), "quality")
    # One row per language. Once written its size is known, so that Spark need not
    # shuffle the documents by language, most of which may be in one.
    medians = written(measured.where("not base_failed").groupBy("language").agg(
        *[F.percentile_approx(name, 0.5).alias(f"usual_{name}")
          for name in ("letters_per_token", "fallback_share", "entropy")]), "medians")
    fits = ((F.col("letters_per_token") >= LEAST_LETTERS * F.col("usual_letters_per_token"))
            & (F.col("fallback_share") <= F.col("usual_fallback_share") + MOST_FALLBACK)
            & (F.col("entropy") >= LEAST_ENTROPY * F.col("usual_entropy")))
    return (measured.join(medians, "language", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(True)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "letters_per_token", "fallback_share", "entropy"))
