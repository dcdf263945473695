"""Repairs cost the least and are told in the first order, by a plain search of all repairs."""

from __future__ import annotations

import heapq
import random
import re

from orderlens.llm import conversations

SOUND, BEGUN = r"(s?(ua)+)?", r"s?(ua)*u?"


def cheapest(symbols):
    """Cost and edits by a search in order of cost, then of edits."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(symbols) and re.fullmatch(SOUND, roles):
            return cost, edits
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        steps = [(3, "I", 0, role) for role in "ua"]
        if at < len(symbols):
            steps.append((4, "D", 1, ""))
            if symbols[at] != conversations.MUST_GO:
                extra = 3 * symbols[at].isupper()
                steps += [(extra, "K", 1, symbols[at].lower()), *((3 + extra, "R", 1, role) for role in "ua")]
        for price, edit, used, role in steps:
            if re.fullmatch(BEGUN, roles + role):
                heapq.heappush(heap, (cost + price, edits + edit, at + used, roles + role))


def test_repairs_equal_a_plain_search():
    tables, draw = conversations.build_tables(), random.Random(4)
    for size in range(1500):
        symbols = "".join(draw.choice(["suuaaoSUAOxx", "uauaUAx"][size % 2]) for _ in range(size % 12))
        assert conversations.repair(symbols, tables) == cheapest(symbols), symbols


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, cost string, id string")
    return {r.conv_id: r for r in conversations.repair_conversations(turns).collect()}


def test_faults_and_repairs(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 3, "assistant", "Again?"), (2, 3, "assistant", "Again?"), (2, 6, "user", " \t"), (2, None, "user", "So it is"),
        (3, None, None, None), (4, 7, "user", "Are you there?"), (5, 0, "tool", "Done."), (5, 1, "assistant", "Good."),
        *((6, n, "user" if n % 2 == 0 else "assistant", f"{n}.") for n in range(2001)),
    ]
    got = repaired(spark, [(*row, "x", "y") for row in rows])
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {i: tuple(got[i][n] for n in names) for i in range(1, 6)} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 1, 11, "KKDD"), 3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 0, 3, "KI"), 5: (0, 0, 0, 0, 1, 3, "RK"),
    }
    assert [tuple(t) for t in got[4].repaired] == [("user", "Are you there?"), ("assistant", "")]
    assert [tuple(t) for t in got[5].repaired] == [("user", "Done."), ("assistant", "Good.")] and got[3].repaired == []
    assert got[6].cost == 3 and len(got[6].repaired) == 2002
    assert repaired(spark, []) == {}
