"""Personal data in texts: exact patterns, and a semi-Markov CRF for other spellings."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Documents whose numbers and addresses the model learns from, and how many islands it takes.
TRAINING_DOCUMENTS = 20_000
TRAINING_ISLANDS = 600
EPOCHS = 12
#: Longest entity, in tokens.
LONGEST = 16

_SOME = re.compile("[0-9@]")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match ends with its run of digits, so none starts inside one.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.DOTALL)
#: Words with a digit or an at sign, and white space between them.
_ISLAND = re.compile(r"\S*(?:\s+[^\s0-9@]*+[0-9@]\S*)*")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the digits pass the check-sum of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches per kind, as (kind, start, end) in code points.

    Addresses with a part above 255, card numbers without 16 to 19 digits and a
    right check-sum, and phone numbers without 8 to 15 digits are dropped.
    """
    found: list[Span] = []
    if not _SOME.search(text):
        return found
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = digits_of(match[0]) if 16 <= match.end() - match.start() < 38 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


def islands(text: str) -> Iterator[tuple[int, int]]:
    """Runs of words that hold a digit or an at sign: where entities can be."""
    place = 0
    while some := _SOME.search(text, place):
        start = some.start()
        while start > place and not text[start - 1].isspace():
            start -= 1
        place = max(_ISLAND.match(text, start).end(), some.end())
        yield start, place


def span_features(kind: str, text: str, before: str) -> list[str]:
    """What speaks for or against the whole span being an entity of this kind."""
    digits = digits_of(text)
    groups = re.findall("[0-9]+", text)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "0", text))
    size = len(digits)
    values = ["any", f"shape {shape[:12]}", f"groups {'-'.join(str(len(g)) for g in groups[:6])}",
              f"digits {size if size < 20 else 20}", f"check {16 <= size <= 19 and luhn(digits)}",
              f"bytes {len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)}",
              f"domain {bool(re.fullmatch(r'[^@\s]+@[^@\s]+[.][^@\s]*[^\W\d_]', text))}",
              f"before {before.strip()[-1:]!r}", f"edge {text[0].isalnum()} {text[-1].isalnum()}"]
    return [f"{kind} {value}" for value in values]


class SpanModel:
    """Semi-Markov CRF: entities are scored as whole spans, anything else token by token."""

    def __init__(self, weights: dict[str, float] | None = None):
        self.weights = weights or {}

    def candidates(self, text: str) -> tuple[list[int], list[tuple[int, int, str, list[str]]]]:
        """Token borders of an island, and (first, last token, kind, features) of its possible entities."""
        borders = [m.start() for m in _TOKEN.finditer(text)] + [len(text)]
        spans = []
        for i in range(len(borders) - 1):
            if text[borders[i]].isspace() or (i and text[borders[i]].isalnum() and text[borders[i] - 1].isalnum()):
                continue
            digits = 0
            for j in range(i, min(i + LONGEST, len(borders) - 1)):
                piece = text[borders[j]:borders[j + 1]]
                digits += len(piece) if piece[0] in "0123456789" else 0
                if digits > 24:
                    break
                if not piece[-1].isalnum() or (digits < 7 and "@" not in text[borders[i]:borders[j]]):
                    continue
                if borders[j + 1] < len(text) and text[borders[j + 1]].isalnum():
                    continue
                span = text[borders[i]:borders[j + 1]]
                kinds = ("email",) if "@" in span else ("ip", "card", "phone")
                spans += [(i, j + 1, kind, span_features(kind, span, text[:borders[i]][-2:])) for kind in kinds]
        return borders, spans

    def score(self, features: list[str]) -> float:
        return sum(self.weights.get(f, 0.0) for f in features)

    def best(self, text: str) -> list[Span]:
        """The jointly best boundaries and kinds of an island, by dynamic programming."""
        borders, spans = self.candidates(text)
        if not spans:
            return []
        ending = defaultdict(list)
        for first, last, kind, features in spans:
            ending[last].append((self.score(features), first, kind))
        total, choice = [0.0], [None]
        for last in range(1, len(borders)):
            options = [(total[last - 1], last - 1, None)]
            options += [(total[first] + score, first, kind) for score, first, kind in ending[last]]
            top = max(options, key=lambda o: o[0])
            total.append(top[0])
            choice.append(top[1:])
        found, last = [], len(borders) - 1
        while last:
            first, kind = choice[last]
            if kind:
                found.append((kind, borders[first], borders[last]))
            last = first
        return found[::-1]

    def fit(self, examples: list[tuple[str, list[Span]]]) -> None:
        """Raise the likelihood of the examples' spans among all ways to split each island."""
        prepared = []
        for text, gold in examples:
            borders, spans = self.candidates(text)
            wanted = {(kind, start, end) for kind, start, end in gold}
            prepared.append((len(borders), spans, [(k, borders[i], borders[j]) in wanted for i, j, k, _ in spans]))
        order = random.Random(0)
        for epoch in range(EPOCHS):
            order.shuffle(prepared)
            for size, spans, gold in prepared:
                scores = [self.score(f) for *_, f in spans]
                forward, backward = [0.0] * size, [0.0] * size
                by_end, by_start = defaultdict(list), defaultdict(list)
                for (first, last, _, _), score in zip(spans, scores):
                    by_end[last].append((first, score))
                    by_start[first].append((last, score))
                for i in range(1, size):
                    forward[i] = _log_sum([forward[i - 1], *(forward[a] + s for a, s in by_end[i])])
                for i in range(size - 2, -1, -1):
                    backward[i] = _log_sum([backward[i + 1], *(backward[b] + s for b, s in by_start[i])])
                for (first, last, _, features), score, right in zip(spans, scores, gold):
                    chance = math.exp(forward[first] + score + backward[last] - forward[-1])
                    for feature in features:
                        old = self.weights.get(feature, 0.0)
                        self.weights[feature] = old + 0.3 / (1 + epoch / 4) * (right - chance - 1e-3 * old)


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def variations(text: str, gold: list[Span]) -> list[tuple[str, list[Span]]]:
    """The island, and the same with its one entity in spellings that the patterns miss."""
    out = [(text, gold)]
    if len(gold) == 1:
        kind, start, end = gold[0]
        span, other = text[start:end], []
        if kind == "phone":
            local = span.split(" ", 1)[-1]
            plain = "-".join(re.findall("[0-9]+", local))
            other = [local, plain, plain.replace("-", "."), "00" + span[1:]] if len(digits_of(local)) > 8 else []
        elif kind == "card":
            digits = digits_of(span)
            fours = [digits[i:i + 4] for i in range(0, len(digits), 4)]
            other = [".".join(fours), "/".join(fours), "  ".join(fours)]
        elif kind == "email":
            other = [span.replace("@", " @ "), span.replace("@", "(@)")]
        elif kind == "ip":
            other = [span.replace(".", "[.]"), span.replace(".", " . ")]
        out += [(text[:start] + o + text[end:], [(kind, start, start + len(o))]) for o in other]
    return out


def other_numbers(count: int = 60) -> list[tuple[str, list[Span]]]:
    """Dates, versions, codes and keys: islands that hold no personal data."""
    pick = random.Random(1)
    out = []
    for _ in range(count):
        day = [f"{pick.randint(1900, 2099)}", f"{pick.randint(1, 12):02}", f"{pick.randint(1, 28):02}"]
        mark = pick.choice("-./")
        out += [mark.join(day), mark.join(day[::-1]), f"{'-'.join(day)}T{pick.randint(10, 23)}:{pick.randint(10, 59)}:07",
                "".join(pick.choices("0123456789abcdef", k=pick.choice((16, 32, 40)))),
                "".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=4)) + str(pick.randint(10 ** 7, 10 ** 14)),
                f"{pick.randint(1, 20)}.{pick.randint(0, 40)}.{pick.randint(1000, 10 ** 6)}",
                f"{pick.randint(1, 999)},{pick.randint(100, 999)},{pick.randint(100, 999)}",
                str(pick.randint(10 ** 6, 10 ** 13))]
    return [(text, []) for text in out]


def train_span_model(docs: DataFrame) -> SpanModel:
    """Learn from islands of a bounded sample of documents, labelled by the exact patterns."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text[start:end] for text in batch.column("text").to_pylist()
                     for start, end in list(islands(text))[:8] if end - start < 120]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["island"])

    docs = docs.where("text is not null").select("doc_id", "text")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, docs.count()))
    rows = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
            .mapInArrow(sample, "island string").distinct()
            .orderBy(F.xxhash64("island")).limit(TRAINING_ISLANDS).collect())
    model = SpanModel()
    model.fit([example for row in rows for example in variations(row.island, base_spans(row.island))]
              + other_numbers())
    return model


def all_spans(text: str | None, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The spans of the exact patterns, and those with the model's further spans added."""
    base = base_spans(text or "")
    taken = sorted((start, end) for _, start, end in base)
    more, place = [], 0
    for start, end in islands(text or ""):
        for kind, a, b in model.best(text[start:end]):
            a, b = a + start, b + start
            while place < len(taken) and taken[place][1] <= a:
                place += 1
            if place == len(taken) or taken[place][0] >= b:
                more.append((kind, a, b))
    order = lambda span: (KINDS.index(span[0]), span[1])
    return sorted(base, key=order), sorted(base + more, key=order)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Per document: doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans.

    Counts and base_spans are those of the exact patterns; spans adds what the model finds
    beside them. Both list kind:start:end by kind, then start, joined by commas; a null text has none.
    Rows stay as they come; other columns are ignored.
    """
    weights = (model or train_span_model(docs)).weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SpanModel(weights)
        for batch in batches:
            found = [all_spans(text, finder) for text in batch.column("text").to_pylist()]
            counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS]
            lists = [pa.array([listed(pair[i]) for pair in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, *lists], names=[
                "doc_id", *(f"n_{kind}" for kind in KINDS), "base_spans", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string")


def mask_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """The same rows and columns with every span in ``text`` replaced by its kind in angle brackets."""
    weights = (model or train_span_model(docs)).weights
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SpanModel(weights)
        for batch in batches:
            texts = [masked(text, all_spans(text, finder)[1]) for text in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced; where spans overlap, the first one names them all."""
    out, place = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        if start >= place:
            out += [text[place:start], f"<{kind}>"]
        place = max(place, end)
    return text if not spans else "".join(out) + text[place:]
