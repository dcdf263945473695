"""Repair the structure of conversations at the least cost.

A sound conversation may begin with a system turn and then goes back and forth between
user and assistant, the assistant last. Repairing one is an edit distance to that
pattern, worked out a block of turns at a time from tables made in advance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF_COST = 3
"""What a turn whose text is cut off costs if it stays."""

BLOCK = 3
"""Turns that one table lookup covers."""

# What the repaired turns so far allow next: by the initial of the next role, the state it leads to.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = [{"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER}]
FILLER = ["u", "u", "a", "u"]
"""The role that an inserted or reassigned turn gets in each state."""
ROLES = {"u": "user", "a": "assistant"}

# Symbols of turns: the initial of the role, in capitals if the text is cut off; `o` is any other role.
MUST_GO, NOTHING = "x", "-"
SYMBOLS = "suaoSUAO" + MUST_GO + NOTHING


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that a turn allows in a state: the edit, its cost and the state after it."""
    if symbol == NOTHING:
        return [("", 0, state)]
    options = [(DELETE, COSTS[DELETE], state)]
    if symbol != MUST_GO:
        extra, role = CUT_OFF_COST * symbol.isupper(), symbol.lower()
        if role in NEXT[state]:
            options.append((KEEP, COSTS[KEEP] + extra, NEXT[state][role]))
        options.append((REROLE, COSTS[REROLE] + extra, NEXT[state][FILLER[state]]))
    return options


def _inserted(costs: list[int]) -> list[int]:
    """Costs to finish from each state when turns may be inserted first."""
    costs = list(costs)
    for _ in costs:
        costs = [min(c, COSTS[INSERT] + costs[NEXT[s][FILLER[s]]]) for s, c in enumerate(costs)]
    return costs


def _before(symbol: str, costs: tuple[int, ...]) -> list[int]:
    """Costs to finish from before a turn, given those from behind it."""
    return _inserted([min(cost + costs[after] for _, cost, after in _edits(symbol, s)) for s in range(len(costs))])


@dataclass
class BlockTables:
    """Transitions of cost vectors over every block of BLOCK turns.

    A vector holds the cost to finish from each state, less the smallest of them. Few
    such vectors exist, so each block and vector has one entry.
    """

    vectors: list[tuple[int, ...]]
    step: np.ndarray
    """Vector before a symbol, by vector behind it and symbol."""
    block: np.ndarray
    """Vector before a block, by vector behind it and block."""
    rise: np.ndarray
    """What the smallest cost grows by over a block."""


def build_tables() -> BlockTables:
    last = tuple(_inserted([0, 10**6, 10**6, 0]))
    vectors, step, rise = [last], [], []
    for vector in vectors:
        row = []
        for symbol in SYMBOLS:
            costs = _before(symbol, vector)
            smaller = tuple(c - min(costs) for c in costs)
            if smaller not in vectors:
                vectors.append(smaller)
            row.append((vectors.index(smaller), min(costs)))
        step.append([v for v, _ in row])
        rise.append([r for _, r in row])
    step, rise = np.array(step), np.array(rise)
    blocks = np.array(list(product(range(len(SYMBOLS)), repeat=BLOCK)))
    at = np.repeat(np.arange(len(vectors))[:, None], len(blocks), axis=1)
    total = np.zeros_like(at)
    for place in reversed(range(BLOCK)):
        total += rise[at, blocks[:, place]]
        at = step[at, blocks[:, place]]
    return BlockTables(vectors, step, at, total)


def repair(symbols: str, tables: BlockTables) -> tuple[int, str]:
    """The least cost and the edits that reach it, in order; of equal ones the first by ASCII.

    Blocks are looked up from the last turn to the first. The edits are then read from the
    first on, where each block is expanded backward from the vector behind it. With the
    costs to finish known at every turn, a smaller letter can be taken whenever it's free.
    """
    codes = [SYMBOLS.index(s) for s in symbols.ljust(-(-len(symbols) // BLOCK) * BLOCK, NOTHING)]
    behind, cost = [0], 0
    for first in range(len(codes) - BLOCK, -1, -BLOCK):
        block = 0
        for code in codes[first : first + BLOCK]:
            block = block * len(SYMBOLS) + code
        cost += int(tables.rise[behind[-1], block])
        behind.append(int(tables.block[behind[-1], block]))
    cost += tables.vectors[behind[-1]][START]
    audit, state = [], START
    for first in range(0, len(codes), BLOCK):
        behind.pop()
        inside = [behind[-1]]
        for code in reversed(codes[first : first + BLOCK]):
            inside.append(int(tables.step[inside[-1], code]))
        for symbol in symbols[first : first + BLOCK]:
            inside.pop()
            after = tables.vectors[inside[-1]]
            while True:
                edits, state = _next_edit(symbol, state, after)
                audit.append(edits)
                if edits != INSERT:
                    break
    while tables.vectors[0][state]:
        audit.append(INSERT)
        state = NEXT[state][FILLER[state]]
    return cost, "".join(audit)


def _next_edit(symbol: str, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first letter among the cheapest edits at a turn, and the state after it."""
    before = _before(symbol, after)
    options = [(edit, following) for edit, cost, following in _edits(symbol, state) if cost + after[following] == before[state]]
    filled = NEXT[state][FILLER[state]]
    if COSTS[INSERT] + before[filled] == before[state]:
        options.append((INSERT, filled))
    return min(options)


def repaired_turns(audit: str, roles: str) -> list[tuple[int | None, str | None]]:
    """The repaired conversation: the place of each turn (from 1, none if inserted) and its new role, if any."""
    turns, state, place = [], START, 0
    for edit in audit:
        place += edit != INSERT
        if edit == DELETE:
            continue
        initial = roles[place - 1] if edit == KEEP else FILLER[state]
        turns.append((None if edit == INSERT else place, None if edit == KEEP else ROLES[initial]))
        state = NEXT[state][initial]
    return turns


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Find faults in conversations and repair each at the least cost.

    `turns` has the id, `turn`, `role` and `text`. Turns are read in order of `turn`, nulls
    first, then of role and text. A turn's first fault counts: blank text, the role and
    text of an earlier turn, or a text that doesn't end in `.`, `!` or `?`. Blank and
    repeated turns go. Others stay, go, or become the user's or the assistant's, and empty
    turns can be inserted. Null roles and texts read as one space.

    Spark finds the faults. Only one letter for each turn goes through Python. A
    conversation is held whole by one task, as its repaired form is one value.

    Returns one row per conversation: the id, `gaps` (numbers missing between the first
    and last turn), `blank`, `duplicate`, `truncated`, `illegal` (neighbours whose roles
    can't follow each other), `cost`, `audit` (edits in order: K, R, D, I) and `repaired`
    (`role` and `text` of each turn). Other columns are ignored. No turns give no rows.
    """
    space = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select(F.col(id_col).alias("id"), "turn", space("role"), space("text")).repartition("id")
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    last = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     ")), -1, 1)
    fault = (
        F.when(last == "", "blank")
        .when(F.col("use") > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    marked = rows.withColumn("use", F.row_number().over(same)).withColumn("fault", fault)
    count = lambda name: F.count(F.when(F.col("fault") == name, 1)).alias(name)
    found = marked.groupBy("id").agg(
        (F.max("turn") - F.min("turn") + 1).alias("span"),
        *[count(name) for name in ("blank", "duplicate", "truncated")],
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", "use", "fault"))).alias("turns"),
    )
    numbers = F.array_distinct(F.array_compact(F.col("turns.turn")))
    initials = F.transform("turns", lambda t: F.substring(t["role"], 1, 1))
    but_last, but_first = F.slice(initials, F.lit(1), F.size("turns") - 1), F.slice(initials, 2, F.size("turns"))
    neighbours = F.zip_with(but_last, but_first, lambda one, other: F.concat(one, other))
    measured = found.withColumns(
        {
            "gaps": F.coalesce(F.col("span") - F.size(numbers), F.lit(0)).cast("long"),
            "illegal": F.size(F.filter(neighbours, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long"),
            "symbols": _symbols(),
        }
    )
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return _with_repairs(measured).select(F.col("id").alias(id_col), *columns, _apply_repairs().alias("repaired"))


def _symbols() -> Column:
    """One letter for each of `turns`."""

    def symbol(turn: Column) -> Column:
        initial = F.substring(turn["role"], 1, 1)
        known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
        return (
            F.when(turn["fault"].isin("blank", "duplicate"), MUST_GO)
            .when(turn["fault"] == "truncated", F.upper(known))
            .otherwise(known)
        )

    return F.array_join(F.transform("turns", symbol), "")


def _apply_repairs() -> Column:
    """The turns that `edits` lists, with their new roles."""

    def turn(edit: Column) -> Column:
        old = F.get("turns", edit["place"] - 1)
        return F.struct(F.coalesce(edit["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return F.transform("edits", turn)


def _with_repairs(found: DataFrame) -> DataFrame:
    """Add `cost`, `audit` and `edits` to conversations with `symbols`. Equal ones are repaired once in a task."""
    tables = build_tables()
    shape = "cost long, audit string, edits array<struct<place: int, role: string>>"

    @F.arrow_udf(f"struct<{shape}>")
    def repairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            known = batch.dictionary_encode()
            done = []
            for symbols in known.dictionary.to_pylist():
                cost, audit = repair(symbols, tables)
                edits = [{"place": place, "role": role} for place, role in repaired_turns(audit, symbols.lower())]
                done.append({"cost": cost, "audit": audit, "edits": edits})
            kind = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])))])
            yield pa.array(done, kind).take(known.indices)

    return found.withColumn("repair", repairs("symbols")).select("*", "repair.*")
