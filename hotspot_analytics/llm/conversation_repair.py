"""Cheapest repair of chat transcripts, so that speakers alternate again.

A repaired conversation is empty or has an optional system message and then user
and assistant messages in turn, starting with the user and ending with the
assistant. Edits keep a message (K, free), give it the other speaker (R, 1), delete
it (D, 2) or insert an empty message (I, 5). Blank messages and repetitions must go;
keeping a message that breaks off costs 5 more. Among equally cheap repairs, the
one whose letters come first in ASCII order wins.

The search is a Viterbi search over who spoke last. The best edits that lead to
each speaker form a tree with shared beginnings. As soon as all of them share
their first edits, these are final and leave the tree, so memory holds only what is
still undecided, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOBODY, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Who may speak after whom.
NEXT = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
RENAME_COST, DELETE_COST, INSERT_COST, BROKEN_COST = 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
DELETED = ("D", None, None)


class Trail:
    """Edits that one or several candidate repairs have in common, after those of `parent`."""

    __slots__ = ("parent", "users", "edits")

    def __init__(self, parent: Trail | None, edits: list):
        self.parent, self.users, self.edits = parent, 1, edits
        if parent is not None:
            parent.users += 1

    def release(self) -> None:
        """One user less; trails that nobody uses any more go, up to the first shared one."""
        trail = self
        while trail is not None:
            trail.users -= 1
            if trail.users:
                return
            trail = trail.parent

    def path(self) -> list[Trail]:
        trails, trail = [], self
        while trail is not None:
            trails.append(trail)
            trail = trail.parent
        return trails[::-1]


def comes_first(a: Trail, a_next: str, b: Trail, b_next: str) -> bool:
    """Whether trail `a` and then edit `a_next` stand before `b` and `b_next` in ASCII order.

    The branches of a trail start with different letters, so the first trails that
    differ decide, however many edits lie behind them.
    """
    left, right = a.path(), b.path()
    shared = 0
    while shared < len(left) and shared < len(right) and left[shared] is right[shared]:
        shared += 1
    return ((left[shared].edits[0][0] if shared < len(left) else a_next)
            < (right[shared].edits[0][0] if shared < len(right) else b_next))


class Repair:
    """The search over one conversation; `add` and `finish` return the edits that became final."""

    def __init__(self):
        self.ends = {NOBODY: (0, Trail(None, []))}
        self._insert()

    def _insert(self) -> None:
        """Let missing messages be inserted after every candidate."""
        for last in (NOBODY, SYSTEM, ASSISTANT, USER):
            if last not in self.ends:
                continue
            cost, trail = self.ends[last]
            speaker = NEXT[last]
            if self._better(cost + INSERT_COST, trail, "I", self.ends.get(speaker)):
                old = self.ends.get(speaker)
                self.ends[speaker] = (cost + INSERT_COST, Trail(trail, [("I", NAMES[speaker], "")]))
                if old is not None:
                    old[1].release()

    @staticmethod
    def _better(cost: int, trail: Trail, letter: str, other: tuple | None, other_letter: str = "") -> bool:
        if other is None or cost != other[0]:
            return other is None or cost < other[0]
        return comes_first(trail, letter, other[1], other_letter)

    def add(self, role: str, text: str, must_go: bool, broken: bool) -> list:
        """Take in the next message."""
        best: dict[int, tuple] = {}
        for last, (cost, trail) in self.ends.items():
            options = [(last, cost + DELETE_COST, DELETED)]
            if not must_go:
                kept = cost + BROKEN_COST * broken
                speaker = NEXT[last]
                if role[:1] == NAMES[speaker][0]:
                    options.append((speaker, kept, ("K", role, text)))
                else:
                    options.append((speaker, kept + RENAME_COST, ("R", NAMES[speaker], text)))
                if last == NOBODY and role[:1] == "s":
                    options.append((SYSTEM, kept, ("K", role, text)))
            for speaker, total, edit in options:
                other = best.get(speaker)
                if self._better(total, trail, edit[0], other, other[2][0] if other else ""):
                    best[speaker] = (total, trail, edit)
        before = self.ends
        self.ends = {speaker: (cost, Trail(trail, [edit])) for speaker, (cost, trail, edit) in best.items()}
        for _, trail in before.values():
            trail.release()
        self._insert()
        self._drop_hopeless()
        return self._settled()

    def _drop_hopeless(self) -> None:
        """End candidates that one ending with the assistant beats whatever follows.

        The same edits may follow both, except that only a conversation without any
        message can still keep a system message; deleting that one costs 2.
        """
        cost = self.ends[ASSISTANT][0]
        for last, saved in ((NOBODY, DELETE_COST), (SYSTEM, 0)):
            if last in self.ends and cost + saved < self.ends[last][0]:
                self.ends.pop(last)[1].release()

    def _settled(self) -> list:
        """Join trails that no longer branch; take what all candidates share out of the tree."""
        for _, trail in self.ends.values():
            while trail.parent is not None:
                parent = trail.parent
                if parent.users == 1:
                    parent.edits.extend(trail.edits)
                    trail.edits, trail.parent = parent.edits, parent.parent
                else:
                    trail = parent
        edits, trail.edits = trail.edits, []
        return edits

    def finish(self) -> tuple[int, list]:
        """Cost of the best repair, and its edits that were not final yet."""
        cost, trail = self.ends[ASSISTANT]
        other = self.ends.get(NOBODY)
        if other is not None and not self._better(cost, trail, "", other):
            cost, trail = other
        return cost, [edit for part in trail.path() for edit in part.edits]


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Per conversation the events ("edit", conversation, edit) and then ("end", conversation, counts)."""
    open_id, repair, counts = None, None, {}
    for batch in batches:
        for conv_id, turn, role, text, repeats in zip(*(column.to_pylist() for column in batch.columns)):
            role, text = " " if role is None else role, " " if text is None else text
            if repair is None or conv_id != open_id:
                if repair is not None:
                    yield from _closed(open_id, repair, counts)
                open_id, repair = conv_id, Repair()
                counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
                before = turn_before = None
            row = (turn, role, text)
            shown = text.rstrip(SPACE)
            fault = ("blank" if not shown.lstrip(SPACE) else "duplicate" if repeats or row == before
                     else "truncated" if shown[-1] not in ".!?" else None)
            if fault:
                counts[fault] += 1
            if before is not None and before[1][:1] + role[:1] not in ("su", "ua", "au"):
                counts["illegal"] += 1
            if turn is not None and turn_before is not None:
                counts["gaps"] += max(turn - turn_before - 1, 0)
            before, turn_before = row, turn
            for edit in repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated"):
                yield "edit", conv_id, edit
    if repair is not None:
        yield from _closed(open_id, repair, counts)


def _closed(conv_id: int | None, repair: Repair, counts: dict) -> Iterator[tuple]:
    cost, edits = repair.finish()
    for edit in edits:
        yield "edit", conv_id, edit
    yield "end", conv_id, {**counts, "cost": cost}


def _in_order(conversations: DataFrame) -> DataFrame:
    """Messages sorted within their conversation, each with a mark if its words were said before.

    Only messages that occur twice in a conversation are joined, so that the
    search need not remember what was said.
    """
    said = F.sha2(F.concat(F.length(F.coalesce("role", F.lit(" "))), F.lit(":"), F.coalesce("role", F.lit(" ")),
                           F.coalesce("text", F.lit(" "))), 256)
    when = F.struct(F.col("turn").isNotNull(), "turn")
    rows = conversations.select("conv_id", "turn", "role", "text")
    first = (rows.groupBy(F.col("conv_id").alias("c"), said.alias("said"))
             .agg(F.min(when).alias("first"), F.count("*").alias("n")).where("n > 1"))
    return (rows.join(first, F.col("conv_id").eqNullSafe(F.col("c")) & (said == F.col("said")), "left")
            .select("conv_id", "turn", "role", "text", F.coalesce(when > F.col("first"), F.lit(False)).alias("repeats"))
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the result.

    Takes the columns conv_id, turn, role and text; others are ignored. Messages are read by
    turn (nulls first), then role and text. A null role or text counts as one space. Each message has
    its first fault only: blank, duplicate (same role and text earlier), truncated (no final `.`, `!` or `?`).
    `gaps` counts missing turn numbers, `illegal` neighbours that cannot follow each other, `audit` holds the
    edits' letters and `digest` is the SHA-256 of the repaired `role:text` lines. An empty table gives no rows.
    Messages of one conversation pass through one task, one after the other, as the digest needs them in order.
    """
    fields = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, letters, digest, lines = [], [], hashlib.sha256(), 0
        for kind, conv_id, what in _conversations(batches):
            if kind == "edit":
                letter, role, text = what
                letters.append(letter)
                if letter != "D":
                    digest.update((("\n" if lines else "") + role + ":" + text).encode("utf-8", "surrogatepass"))
                    lines += 1
                continue
            rows.append({"conv_id": conv_id, **what, "audit": "".join(letters), "digest": digest.hexdigest()})
            letters, digest, lines = [], hashlib.sha256(), 0
            if len(rows) == 5_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in fields),
                        ("audit", pa.string()), ("digest", pa.string())])
    return _in_order(conversations).mapInArrow(
        report, f"conv_id long, {', '.join(f'{name} long' for name in fields)}, audit string, digest string")


def repaired_messages(conversations: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: conv_id, turn (from 0), role, text and the edit made (K, R or I).

    Reads its input as `repair_report` does; conversations that end up empty give no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()),
                        ("text", pa.string()), ("edit", pa.string())])

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, turn = [], 0
        for kind, conv_id, what in _conversations(batches):
            if kind == "end":
                turn = 0
            elif what[0] != "D":
                rows.append({"conv_id": conv_id, "turn": turn, "role": what[1], "text": what[2], "edit": what[0]})
                turn += 1
            if len(rows) == 1_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    return _in_order(conversations).mapInArrow(
        messages, "conv_id long, turn long, role string, text string, edit string")
