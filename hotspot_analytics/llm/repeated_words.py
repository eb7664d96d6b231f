"""Words that a text repeats over and over: all maximal periodic runs.

A run is a stretch of words that repeats its first `period` words at least four times
and that no neighbouring word extends. Runs are found with a suffix automaton of the
text. Its suffix links form a tree in which every prefix of the text is a node, and
each substring lies on the way from a prefix to the root. Every appended word gives
the way of its prefix the colour of its position, so stretches of one colour tell
where the substrings ending here ended last. If one ended `period` words ago and is
at least as long, the text repeats itself here. A link-cut tree keeps the stretches,
which makes a recolouring cost a logarithm of the text's length on average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Least number of repetitions, and of words, of a run.
LEAST_REPEATS, LEAST_WORDS = 4, 6


def automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links, longest lengths, and the state of each prefix. State 1 is the root, 0 none."""
    link, length, after, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        state = len(link)
        link.append(1)
        length.append(length[last] + 1)
        after.append({})
        at = last
        while at and word not in after[at]:
            after[at][word] = state
            at = link[at]
        if at:
            target = after[at][word]
            if length[target] != length[at] + 1:
                copy = len(link)
                link.append(link[target])
                length.append(length[at] + 1)
                after.append(after[target].copy())
                link[target] = copy
                while at and after[at].get(word) == target:
                    after[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        prefixes.append(state)
        last = state
    return link, length, prefixes


class ColouredPaths:
    """A link-cut tree over fixed links whose preferred paths each have one colour.

    Each path is a splay tree ordered by depth; its root has the colour and points to the
    path above.
    """

    def __init__(self, links: list[int]):
        self.above = links[:]
        self.upper, self.lower = [0] * len(links), [0] * len(links)
        self.colour = [-1] * len(links)

    def _splay(self, node: int) -> None:
        above, upper, lower = self.above, self.upper, self.lower

        def rotate(child: int, parent: int) -> None:
            top = above[parent]
            if upper[parent] == child:
                moved = upper[parent] = lower[child]
                lower[child] = parent
            else:
                moved = lower[parent] = upper[child]
                upper[child] = parent
            if moved:
                above[moved] = parent
            above[parent], above[child] = child, top
            if top:
                if upper[top] == parent:
                    upper[top] = child
                elif lower[top] == parent:
                    lower[top] = child

        while True:
            parent = above[node]
            if not parent or (upper[parent] != node and lower[parent] != node):
                return
            top = above[parent]
            if not top or (upper[top] != parent and lower[top] != parent):
                self.colour[node] = self.colour[parent]
                rotate(node, parent)
                return
            self.colour[node] = self.colour[top]
            if (upper[top] == parent) == (upper[parent] == node):
                rotate(parent, top)
            else:
                rotate(node, parent)
                parent = top
            rotate(node, parent)

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the way from `node` to the root; returns (deepest node, colour) of each old stretch."""
        found, below = [], 0
        while node:
            self._splay(node)
            found.append((node, self.colour[node]))
            cut = self.lower[node]
            if cut:
                self.colour[cut] = self.colour[node]
            self.lower[node] = below
            below, node = node, self.above[node]
        self.colour[below] = colour
        return found


def runs_of(words: list[int]) -> dict[tuple[int, int], int]:
    """(start, period) of every run in a list of word numbers, with the position of its last word."""
    links, length, prefixes = automaton(words)
    paths = ColouredPaths(links)
    runs: dict[tuple[int, int], int] = {}
    for place, state in enumerate(prefixes):
        for node, last in paths.recolour(state, place):
            period = place - last
            if last >= 0 and length[node] + period >= max(LEAST_WORDS, LEAST_REPEATS * period):
                runs[last - length[node] + 1, period] = place
    return runs


def repetitive_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (from, to) that may hold runs; no run lies outside or reaches over a border.

    In a run, each three words past its first period occurred at most a period before.
    So three words whose last occurrence is too far back for the length of the
    stretch around them belong to no run. Taking them away splits stretches,
    which may rule out more.
    """
    if len(words) < LEAST_WORDS:
        return []
    codes = words.astype(np.uint64)
    triples = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
    order = np.argsort(triples, kind="stable")
    same = triples[order[1:]] == triples[order[:-1]]
    back = np.full(len(triples), len(words), np.int64)
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    kept = np.flatnonzero(back <= len(words) // LEAST_REPEATS)
    while len(kept):
        borders = np.flatnonzero(np.diff(kept) > 1) + 1
        starts, ends = np.r_[0, borders], np.r_[borders, len(kept)]
        # A run of period q has at least (repeats - 1) * q - 2 such triples, one of few words at least 3.
        sizes = ends - starts
        longest = np.where(sizes >= LEAST_WORDS - 3, (sizes + 2) // (LEAST_REPEATS - 1), 0)
        fits = back[kept] <= np.repeat(longest, sizes)
        if fits.all():
            return _merged(sorted((max(int(kept[a]) - int(q), 0), int(kept[b - 1]) + 3)
                                  for a, b, q in zip(starts, ends, longest)))
        kept = kept[fits]
    return []


def _merged(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join stretches that overlap, so that none cuts a run of another."""
    joined: list[tuple[int, int]] = []
    for first, end in stretches:
        if joined and first < joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((first, end))
    return joined


def text_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of a text, in this order."""
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    return sorted((first + start, last - start + 1, period)
                  for first, end in repetitive_stretches(codes)
                  for (start, period), last in runs_of(codes[first:end].tolist()).items())


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without the repetitions: of each run only the first period stays."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)] if runs else words


def find_repeated_words(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_words, runs, collapsed): the runs of each text, and the text without repetitions.

    `runs` is an array of (start, length, period), counted in words from 0 and sorted. Words are
    separated by ASCII white space; `collapsed` joins those that stay by one space. A null or
    blank text has no words and no runs. Repeated rows and ids are treated one by one. Long texts are read
    whole; memory grows with their longest repetitive stretch, by about a kilobyte a word.
    """
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, texts = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                runs = text_runs(words)
                counts.append(len(words))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(collapsed(words, runs)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, run),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
                "runs array<struct<start:long,length:long,period:long>>, collapsed string")
