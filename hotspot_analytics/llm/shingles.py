"""Words and word shingles of texts as numpy hashes, the same on every machine."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
#: Odd 64-bit multipliers, one per word position, so that word order counts.
_POSITION = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                      0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WordHashes(dict):
    """64-bit hash of a word given as bytes; keeps recent short words, at most `limit`."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's 5-word shingles.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A text
    of one to four words is one shingle; a null text or one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(codes))
    count = len(codes) - width + 1
    total = np.full(count, width, np.uint64)
    for place in range(width):
        total += codes[place:place + count] * _POSITION[place]
    return np.unique(mix(total))
