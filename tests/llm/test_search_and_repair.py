"""Vector search, repeated words and conversation repair against brute-force versions.

All texts, chat messages and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np

from hotspot_analytics.llm import vector_search
from hotspot_analytics.llm.conversation_repair import Repair, repair_report, repaired_messages
from hotspot_analytics.llm.repeated_words import find_repeated_words, text_runs


# --- vectors ----------------------------------------------------------------------

def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", 40)  # several groups and jobs
    monkeypatch.setattr(vector_search, "GROUPS_AT_ONCE", 2)
    dice = np.random.default_rng(3)
    rows = [(i, [int(x) for x in dice.normal(0, 9, 12)]) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 600)]       # many copies of one vector
    rows += [(600, [1, 2, 3]), (601, []), (601, []), (602, [1 << 28] * 12), (5, rows[5][1])]
    odd = [(None, [1] * 12), (700, None), (701, [None] * 12), (702, [1 << 40] * 12)]
    table = spark.createDataFrame([(i, v, "other") for i, v in rows + odd], "id long, vector array<long>, score string")
    queries = table.where("id % 5 = 0").repartition(5)
    got = vector_search.nearest_vectors(table.repartition(3), queries, 8).collect()
    want = []
    for query, vector in (row for row in rows if row[0] % 5 == 0):
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in rows if i != query)[:8]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_nearest_vectors_without_rows(spark):
    table = spark.createDataFrame([(1, [1, 2])], "id long, vector array<long>")
    assert vector_search.nearest_vectors(table, table.limit(0), 3).count() == 0
    assert vector_search.nearest_vectors(table.limit(0), table, 3).count() == 0
    assert vector_search.nearest_vectors(table, table, 3).count() == 0


# --- repeated words ------------------------------------------------------------------

def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        first = 0
        while first + period < len(words):
            end = first
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - first + period
            if end > first and length >= max(6, 4 * period):
                smaller = any(all(words[i] == words[i + q] for i in range(first, first + length - q))
                              for q in range(1, period))
                if not smaller:
                    found.append((first, length, period))
            first = end + 1
    return sorted(found)


def test_runs_match_brute_force():
    pick = random.Random(4)
    for _ in range(1500):
        words = [pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randint(0, 9))]
        for _ in range(pick.randint(0, 4)):
            part = [pick.choice([b"a", b"b", b"c", b"d"]) for _ in range(pick.randint(1, 6))]
            words += (part * pick.randint(1, 7))[:pick.randint(1, 50)]
        words = (words * pick.choice([1, 1, 1, 4, 5]))[:160]
        assert text_runs(words) == plain_runs(words)


def test_long_periods_are_found():
    words = [b"%d" % (i * i % 9973) for i in range(3000)] * 5
    assert text_runs(words) == [(0, 15000, 3000)]


def test_repeated_words_of_odd_texts(spark):
    texts = [None, "", " \n\t", "one", "so so so so so so\tgood", "a b a b a b a b", "日本 😀 " * 6, "x " * 9]
    rows = [(i, text, i, "other") for i, text in enumerate(texts)] + [(None, "no", 1, "other"), (4, texts[4], 4, "other")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_words int, runs string")
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed)
           for r in find_repeated_words(table).collect()]
    so = (4, 7, [(0, 6, 1)], "so good")
    want = [(0, 0, [], ""), (1, 0, [], ""), (2, 0, [], ""), (3, 1, [], "one"), so, (5, 8, [(0, 8, 2)], "a b"),
            (6, 12, [(0, 12, 2)], "日本 😀"), (7, 1, [], "x " * 9), (None, 1, [], "no"), so]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert find_repeated_words(table.limit(0)).count() == 0


# --- conversations ------------------------------------------------------------------

def cheapest(messages):
    """Cost and letters of the best repair: all edits of up to five messages, tried one by one."""
    found = []
    for letters in itertools.chain.from_iterable(itertools.product("DIKR", repeat=n) for n in range(len(messages) + 3)):
        if sum(letter != "I" for letter in letters) != len(messages):
            continue
        waiting, last, cost = iter(messages), "", 0
        for letter in letters:
            speaker = "a" if last == "u" else "u"
            if letter == "I":
                cost, last = cost + 5, speaker
                continue
            role, must_go, broken = next(waiting)
            if letter == "D":
                cost += 2
                continue
            if must_go or (letter == "K" and role[:1] != speaker and not (last == "" and role[:1] == "s")):
                break
            cost += 5 * broken + (letter == "R")
            last = role[0] if letter == "K" else speaker
        else:
            if last in ("", "a"):
                found.append((cost, "".join(letters)))
    return min(found)


def test_repairs_are_the_cheapest_ones():
    pick = random.Random(6)
    for _ in range(400):
        messages = [(pick.choice(["user", "assistant", "system", "tool", ""]), pick.random() < .15, pick.random() < .25)
                    for _ in range(pick.randint(0, 4))]
        repair, edits = Repair(), []
        for number, message in enumerate(messages):
            edits += repair.add(message[0], str(number), *message[1:])
        cost, rest = repair.finish()
        assert (cost, "".join(letter for letter, _, _ in edits + rest)) == cheapest(messages)


def test_memory_holds_undecided_edits_only():
    repair, waiting, most = Repair(), 0, 0
    for number in range(20_000):
        waiting += 1 - len(repair.add("user" if number % 2 else "assistant", "Yes.", number % 50 > 47, False))
        most = max(most, waiting)
    assert most < 200


def test_reports_and_repaired_messages(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "And"),
            (2, 0, "system", "Be brief."), (2, 1, "user", "Why?"), (2, 2, "user", "So."), (2, None, None, None),
            (None, 3, "user", " "), (3, 5, "user", "One."), (3, 6, "assistant", "Two."), (3, 7, "user", "One.")]
    table = spark.createDataFrame([row + (0,) for row in rows],
                                  "conv_id long, turn long, role string, text string, cost int")
    got = {row.conv_id: tuple(row)[1:] for row in repair_report(table.repartition(4)).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {1: (2, 0, 1, 1, 1, 4, "KKDD", digest("user:Hi.", "assistant:Hello.")),
                   2: (0, 1, 0, 0, 2, 3, "DKKR", digest("system:Be brief.", "user:Why?", "assistant:So.")),
                   3: (0, 0, 1, 0, 0, 2, "KKD", digest("user:One.", "assistant:Two.")),
                   None: (0, 1, 0, 0, 0, 2, "D", digest())}
    messages = [tuple(row) for row in repaired_messages(table).where("conv_id = 2").collect()]
    assert messages == [(2, 0, "system", "Be brief.", "K"), (2, 1, "user", "Why?", "K"), (2, 2, "assistant", "So.", "R")]
    assert repair_report(table.limit(0)).count() == repaired_messages(table.limit(0)).count() == 0
