"""Cheapest repairs of conversations whose turns were lost, emptied, repeated, cut short or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of user and assistant
turns. Every row becomes one symbol (its role, and what is wrong with it), so finding the cheapest
edits is an alignment of a symbol string with a small automaton. It is solved with block tables:
the costs of finishing from each state, less the smallest, take only a few different values, so
the step over every possible block of symbols is computed once and a conversation is processed
block by block with lookups. The edits are then read off from the first turn on, one expanded
block at a time; of equally cheap ones the first in alphabetical order is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurelab.llm.common import saved

KEEP, DELETE, INSERT, REROLE = "K", "D", "I", "R"
COSTS = {KEEP: 0, DELETE: 3, INSERT: 2, REROLE: 2}
CUT_SHORT = 1
SPACE = " \t\n\x0b\x0c\r"

# States: nothing yet, after a system turn, after a user turn, after a full pair.
_EMPTY, _SYSTEM, _USER, _PAIR = range(4)
_NEXT = {(_EMPTY, "s"): _SYSTEM, (_EMPTY, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _PAIR, (_PAIR, "u"): _USER}
_DUE = {_EMPTY: "u", _SYSTEM: "u", _USER: "a", _PAIR: "u"}
_FINISH = (0, 4, 2, 0)
# Symbols: role (s, u, a or any other), in upper case if the text is cut short; "-" must be deleted.
SYMBOLS = "suaoSUAO-"


class BlockTables:
    """Steps of the cost vector over single symbols and over all blocks of `length` symbols, built from the end."""

    def __init__(self, length: int = 4):
        self.length = length
        self.vectors: list[tuple[int, ...]] = [_FINISH]
        steps, shifts = [], []
        for vector in self.vectors:
            row = []
            for symbol in SYMBOLS:
                costs = self._before(symbol, vector)
                low = min(costs)
                rest = tuple(c - low for c in costs)
                if rest not in self.vectors:
                    self.vectors.append(rest)
                row.append((self.vectors.index(rest), low))
            steps.append([r[0] for r in row])
            shifts.append([r[1] for r in row])
        self.step, self.shift = np.array(steps), np.array(shifts)
        # Blocks are numbered with their first symbol as the highest digit; the last one is applied first.
        self.block, self.block_shift = self.step, self.shift
        for _ in range(length - 1):
            shift = self.block_shift[:, None, :] + self.shift[self.block].transpose(0, 2, 1)
            self.block_shift = shift.reshape(len(self.vectors), -1)
            self.block = self.step[self.block].transpose(0, 2, 1).reshape(len(self.vectors), -1)

    @staticmethod
    def _choices(symbol: str, state: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
        """(edit, next state, total cost) of the edits that use up the symbol."""
        yield DELETE, state, COSTS[DELETE] + after[state]
        if symbol != "-":
            extra = CUT_SHORT if symbol.isupper() else 0
            kept = _NEXT.get((state, symbol.lower()))
            if kept is not None:
                yield KEEP, kept, COSTS[KEEP] + extra + after[kept]
            due = _NEXT[state, _DUE[state]]
            yield REROLE, due, COSTS[REROLE] + extra + after[due]

    def _before(self, symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
        costs = [min(c for _, _, c in self._choices(symbol, state, after)) for state in range(4)]
        for _ in range(4):
            costs = [min(c, COSTS[INSERT] + costs[_NEXT[state, _DUE[state]]]) for state, c in enumerate(costs)]
        return tuple(costs)

    @cached_property
    def moves(self) -> dict[tuple[int, int, int], tuple[str, str, int]]:
        """(vector after, symbol, state) -> (edits up to the symbol, roles they give, next state)."""
        found = {}
        for (v, after), (k, symbol), start in product(enumerate(self.vectors), enumerate(SYMBOLS), range(4)):
            costs, state, edits, roles = self._before(symbol, after), start, "", ""
            while not edits or edits[-1] == INSERT:
                inserted = _NEXT[state, _DUE[state]]
                choices = [*self._choices(symbol, state, after), (INSERT, inserted, COSTS[INSERT] + costs[inserted])]
                edit, reached, _ = min(c for c in choices if c[2] == costs[state])
                edits += edit
                roles += {DELETE: "-", KEEP: "k"}.get(edit, _DUE[state])
                state = reached
            found[v, k, start] = edits, roles, state
        return found

    def repair(self, symbols: str) -> tuple[int, str, str]:
        """Cost, edits and the role given by each edit (k: the row's own, -: none) for a string of SYMBOLS."""
        codes = np.frombuffer(symbols.translate(_CODES).encode("latin-1"), np.uint8).astype(int)
        head = len(codes) % self.length
        digits = len(SYMBOLS) ** np.arange(self.length - 1, -1, -1)
        blocks = (codes[head:].reshape(-1, self.length) @ digits).tolist()
        cost, vector, ends = 0, 0, []
        for block in reversed(blocks):
            ends.append(vector)
            cost += int(self.block_shift[vector, block])
            vector = int(self.block[vector, block])
        parts = [(codes[:head], vector)]
        parts += [(codes[head + k * self.length : head + (k + 1) * self.length], end) for k, end in enumerate(reversed(ends))]
        for code in codes[:head][::-1]:
            cost += int(self.shift[vector, code])
            vector = int(self.step[vector, code])
        cost += self.vectors[vector][_EMPTY]
        edits, roles, state = [], [], _EMPTY
        for part, end in parts:
            after = [end]
            for code in part[:0:-1].tolist():
                after.append(int(self.step[after[-1], code]))
            for code, v in zip(part.tolist(), reversed(after)):
                edit, role, state = self.moves[v, code, state]
                edits.append(edit)
                roles.append(role)
        while state in (_SYSTEM, _USER):
            edits.append(INSERT)
            roles.append(_DUE[state])
            state = _NEXT[state, _DUE[state]]
        return cost, "".join(edits), "".join(roles)


_CODES = {ord(symbol): k for k, symbol in enumerate(SYMBOLS)}


def with_faults(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place, fault, symbol, misplaced) for every row.

    Rows are placed in order of turn, NULLs first, then role and text; NULL roles and texts are
    empty, and rows without conv_id form one conversation. The first fault that applies counts:
    blank (white space only), duplicate (role and text occurred earlier), truncated (does not end
    in . ! or ?). `misplaced` marks a role that may not follow the one before it. Other columns
    are ignored.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["turn", "role", "text"]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    # One exchange serves both windows; the rows of a long conversation are sorted on disk, not held.
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")))
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(*".!?"), "truncated")
    initial = F.left("role", F.lit(1))
    symbol = F.when(initial.isin(*"sua"), initial).otherwise("o")
    pair = F.concat(F.lag(initial).over(conversation), initial)
    return rows.select(
        "conv_id", *order,
        F.row_number().over(conversation).alias("place"),
        fault.alias("fault"),
        F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(symbol)).otherwise(symbol).alias("symbol"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("misplaced"),
    )


def repairs(rows: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation, from the result of `with_faults`.

    gaps counts the turn numbers missing between the smallest and the largest; blank, duplicate,
    truncated and illegal count rows; audit holds the initials of the edits in order, `roles` the
    role each gives and `places` the row each uses (0: inserted). Only one symbol per row is
    gathered for a conversation, never its texts.
    """
    placed = F.sort_array(F.collect_list(F.struct("place", "symbol")))
    turns = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.sum(F.col("new_turn").cast("long")), F.lit(0))
    new_turn = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("place")) == 1
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    strings = (
        rows.withColumn("new_turn", new_turn & F.col("turn").isNotNull())
        .groupBy("conv_id")
        .agg(
            turns.cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
            F.count(F.when(F.col("misplaced"), 1)).alias("illegal"),
            F.array_join(F.transform(placed, lambda p: p["symbol"]), "").alias("symbols"),
        )
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = BlockTables()
        for batch in batches:
            done = [tables.repair(s) for s in batch.pop("symbols")]
            batch["cost"], batch["audit"], batch["roles"] = [list(c) for c in zip(*done)] if done else ([], [], [])
            used = [np.frombuffer(a.encode(), np.uint8) != ord(INSERT) for a in batch["audit"]]
            batch["places"] = [np.cumsum(u) * u for u in used]
            yield batch.astype({"conv_id": "Int64"})

    found = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles string, places array<int>"
    return strings.mapInPandas(solve, found)


def repaired_turns(rows: DataFrame, found: DataFrame) -> DataFrame:
    """(conv_id, position, edit, role, text) of every turn after the repair; inserted turns have empty texts."""
    edits = found.select(
        "conv_id", F.posexplode(F.arrays_zip("places", F.split("audit", "").alias("edits"), F.split("roles", "").alias("given"))).alias("position", "edit")
    ).select("conv_id", "position", F.col("edit.places").alias("place"), F.col("edit.edits").alias("edit"), F.col("edit.given").alias("given"))
    edits = edits.where(F.col("edit") != DELETE)
    same = F.col("e.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("e.place") == F.col("r.place"))
    role = F.when(F.col("given") == "u", "user").when(F.col("given") == "a", "assistant").otherwise(F.col("r.role"))
    return edits.alias("e").join(rows.alias("r"), same, "left").select(
        "e.conv_id", "position", "edit", role.alias("role"), F.coalesce("r.text", F.lit("")).alias("text")
    )


def text_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): SHA-256 of each conversation's `role:text` lines, read turn by turn."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256

        current, digest = None, None
        out = lambda: pd.DataFrame({"conv_id": pd.array([current], "Int64"), "repaired_sha256": [digest.hexdigest()]})
        for batch in batches:
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if digest is None or conv_id != current:
                    if digest is not None:
                        yield out()
                    current, digest = conv_id, sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
        if digest is not None:
            yield out()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "role", "text").mapInPandas(read, "conv_id long, repaired_sha256 string")


REPORT = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the repaired turns.

    A conversation that loses all its turns has the digest of an empty text; an empty table gives no rows.
    """
    rows = saved(with_faults(conversations), "conversation-faults")
    found = saved(repairs(rows), "conversation-repairs")
    digests = text_digests(repaired_turns(rows, found)).withColumnRenamed("conv_id", "digest_of")
    return found.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_of")), "left").select(
        *REPORT[:-1], F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias(REPORT[-1])
    )
