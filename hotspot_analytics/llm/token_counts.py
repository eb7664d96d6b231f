"""Exact token counts without tokenising what the vocabulary holds whole."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.llm.tokens import LONGEST_KEPT, TextEncoder, load_tokenizer


def whole_tokens(tokenizer: str) -> list[str]:
    """Vocabulary strings of the form space + word that the library encodes as one token.

    Merge rules can keep a vocabulary string from ever being reached, so each one
    is proven by encoding it. The list is no longer than the vocabulary. The space is left out.
    """
    library = load_tokenizer(tokenizer)
    words = {library.decode([i]) for i in library.get_vocab().values()}
    words = sorted(w for w in words if len(w) > 1 and w[0] == " " and not w[1].isspace() and " " not in w[1:])
    found = library.encode_batch(words, add_special_tokens=False)
    return [word[1:] for word, encoding in zip(words, found) if len(encoding.ids) == 1]


class PieceCounts(dict):
    """Tokens of a piece of text after a space: 1 where proven, else merged once and kept."""

    def __init__(self, tokenizer: str, proven: list[str], limit: int = 600_000):
        super().__init__(dict.fromkeys(proven, 1))
        self.encoder = TextEncoder(tokenizer, limit=limit // 4)
        self.proven, self.limit = proven, limit

    def __missing__(self, piece: str) -> int:
        count = len(self.encoder[piece]) // 4
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
                self.update(dict.fromkeys(self.proven, 1))
            self[piece] = count
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.encoder.by_piece:
            return len(self.encoder.whole(text)) // 4
        first, *rest = self.encoder.split(text)
        return len(self.encoder.line_start[first]) // 4 + sum(map(self.__getitem__, rest))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit).

    Counts are those of the tokenizers library without tokens added around the
    text; a special token's string inside a text counts as that token. A null
    text counts as empty. Rows stay as they come; other columns are ignored.
    """
    proven = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(tokenizer, proven.value)
        for batch in batches:
            found = [counts.count(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(found, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
            .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
