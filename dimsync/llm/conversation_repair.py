"""Repairs the turn structure of conversations by the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then user and assistant
turns in alternation, the user first and the assistant last. Each row can be

* kept (``K``, cost 0), or given the role user or assistant instead (``R``, cost 1);
* deleted (``D``, cost 2), as every blank or repeated row must be;

and an empty user or assistant turn can be inserted anywhere (``I``, cost 5). A row whose text
ends in the middle of a sentence costs 5 more unless it is deleted. Of equally cheap repairs the
one whose edits come first in the alphabet is taken.

A Viterbi search finds the edits. Its states are the last role said. Each state's cheapest edits
so far are a path in a tree that all states share, and as soon as all paths begin alike, that
beginning is decided and written out. So a conversation is read as a stream and may be of any
length; only what is still open is held. One conversation is one task's work, since each
decision rests on those before it; its rows are sorted by Spark and may spill.

Rows go by turn (nulls first), then role, text. Null roles and texts count as one space. Rows
with a null id form one conversation. Extra columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: One row for each edit: the row it was made on (nulls for an insertion) and what came of it.
EDITS = ("conv_id long, edit string, cost long, turn long, old_role string, fault string, "
         "role string, text string")

AUDITS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")

NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_BEFORE = {USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
_LEGAL = {"su", "ua", "au"}


class Edit:
    """A node of the tree of open edits. ``uses`` counts the edits after it and the states at it."""

    __slots__ = ("before", "depth", "kind", "role", "row", "uses")

    def __init__(self, before: Edit | None, kind: str, role: str | None, row: tuple | None):
        self.before, self.kind, self.role, self.row, self.uses = before, kind, role, row, 0
        self.depth = before.depth + 1 if before else 0
        if before:
            before.uses += 1


def comes_first(a: Edit, kind_a: str, b: Edit, kind_b: str) -> bool:
    """Whether the edits up to ``a`` and then ``kind_a`` come before those of ``b``, ``kind_b``."""
    left, right = [kind_a], [kind_b]
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.kind)
            a = a.before
        else:
            right.append(b.kind)
            b = b.before
    return left[::-1] < right[::-1]


class Repair:
    """The search through one conversation."""

    def __init__(self) -> None:
        self.decided = Edit(None, "", None, None)
        self.decided.uses = 1
        #: The cost and the last edit of the cheapest way to each state.
        self.best: dict[str, tuple[int, Edit]] = {NOTHING: (0, self.decided)}
        self._insert()

    def add(self, row: tuple) -> Iterator[Edit]:
        """Go on with a row (turn, role, text, fault); returns the edits that are now decided."""
        role, fault = row[1], row[3]
        found: dict[str, tuple] = {}
        for state, (cost, last) in self.best.items():
            self._offer(found, state, cost + COSTS["D"], last, "D", None)
        if fault not in (BLANK, DUPLICATE):
            more = TRUNCATED_COST if fault else 0
            for state, others in _BEFORE.items():
                kept = role[:1] == state
                kind, new = ("K", role) if kept else ("R", _ROLES[state])
                for other in others:
                    if other in self.best:
                        cost, last = self.best[other]
                        self._offer(found, state, cost + more + COSTS[kind], last, kind, new)
            if role[:1] == SYSTEM and NOTHING in self.best:
                cost, last = self.best[NOTHING]
                self._offer(found, SYSTEM, cost + more, last, "K", role)
        old = self.best
        self.best = {state: (cost, Edit(last, kind, new, row)) for state, (cost, last, kind, new) in found.items()}
        for _, last in self.best.values():
            last.uses += 1
        for _, last in old.values():
            self._leave(last)
        self._insert()
        return self._newly_decided()

    def end(self) -> Iterator[Edit]:
        """The rest of the cheapest repair."""
        complete = [self.best[s] for s in (NOTHING, ASSISTANT) if s in self.best]
        cost, last = complete[0]
        for other_cost, other in complete[1:]:
            if (other_cost < cost) or (other_cost == cost and comes_first(other, "", last, "")):
                cost, last = other_cost, other
        rest = []
        while last is not self.decided:
            rest.append(last)
            last = last.before
        return reversed(rest)

    @staticmethod
    def _offer(found: dict[str, tuple], state: str, cost: int, last: Edit, kind: str, role: str | None) -> None:
        known = found.get(state)
        if known is None or cost < known[0] or (cost == known[0] and comes_first(last, kind, known[1], known[2])):
            found[state] = (cost, last, kind, role)

    def _insert(self) -> None:
        """Reach states by insertions where that is cheaper, and drop those that can't win."""
        for state in (USER, ASSISTANT):
            known = self.best.get(state)
            found = {} if known is None else {state: (known[0], known[1].before, known[1].kind, None)}
            before = found.get(state)
            for other in _BEFORE[state]:
                if other in self.best:
                    cost, last = self.best[other]
                    self._offer(found, state, cost + COSTS["I"], last, "I", _ROLES[state])
            if found.get(state) is not before:
                cost, last, kind, role = found[state]
                self.best[state] = (cost, edit := Edit(last, kind, role, None))
                edit.uses += 1
                if known is not None:
                    self._leave(known[1])
        # After an assistant turn all goes on as at the beginning, but for a system turn, which
        # can be deleted; so the beginning need not stay open for ever.
        cost = self.best[ASSISTANT][0]
        for state, ahead in ((NOTHING, COSTS["D"]), (SYSTEM, 0)):
            if state in self.best and self.best[state][0] > cost + ahead:
                self._leave(self.best.pop(state)[1])

    @staticmethod
    def _leave(edit: Edit | None) -> None:
        while edit is not None:
            edit.uses -= 1
            if edit.uses:
                return
            edit = edit.before

    def _newly_decided(self) -> Iterator[Edit]:
        if self.decided.uses != 1:
            return
        path, last = [], next(iter(self.best.values()))[1]
        while last is not self.decided:
            path.append(last)
            last = last.before
        while path and self.decided.uses == 1:
            self.decided = path.pop()
            self.decided.before = None
            yield self.decided


def fault_of(text: str, is_copy: bool) -> str | None:
    """The first fault of a row."""
    said = text.rstrip(SPACE)
    if not said:
        return BLANK
    if is_copy:
        return DUPLICATE
    return None if said[-1] in ".!?" else TRUNCATED


def _edit_row(conv_id: int | None, edit: Edit) -> tuple:
    turn, old_role, text, fault = edit.row or (None, None, "", None)
    cost = COSTS[edit.kind] + (TRUNCATED_COST if fault == TRUNCATED and edit.kind != "D" else 0)
    return conv_id, edit.kind, cost, turn, old_role, fault, edit.role, None if edit.kind == "D" else text


def edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of conversations whose rows come in order, one conversation after another."""
    repair, conv_id = None, None
    for batch in batches:
        out: list[tuple] = []
        for own, turn, role, text, is_copy in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if repair is None or own != conv_id:
                if repair is not None:
                    out.extend(_edit_row(conv_id, e) for e in repair.end())
                repair, conv_id = Repair(), own
            out.extend(_edit_row(own, e) for e in repair.add((turn, role, text, fault_of(text, is_copy))))
        yield _batch(out, EDITS)
    if repair is not None:
        yield _batch([_edit_row(conv_id, e) for e in repair.end()], EDITS)


def audit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its edits in order."""
    audit = None
    for batch in batches:
        out = []
        rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
        for conv_id, edits in groupby(rows, key=lambda r: r[0]):
            if audit is not None and audit.conv_id != conv_id:
                out.append(audit.row())
                audit = None
            audit = audit or Audit(conv_id)
            for edit in edits:
                audit.add(*edit[1:])
        yield _batch(out, AUDITS)
    if audit is not None:
        yield _batch([audit.row()], AUDITS)


class Audit:
    """What is told of one conversation: its faults, and its edits and repaired rows as digests."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.cost, self.illegal, self.turns = conv_id, 0, 0, 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first_turn = self.last_turn = self.last_role = None
        self.edits: list[str] = []
        self.repaired, self.begun = hashlib.sha256(), False

    def add(self, kind: str, cost: int, turn: int | None, old_role: str | None, fault: str | None, role: str | None, text: str | None) -> None:
        self.edits.append(kind)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if kind != "I":
            if self.last_role is not None and self.last_role + old_role[:1] not in _LEGAL:
                self.illegal += 1
            self.last_role = old_role[:1]
            if turn is not None and turn != self.last_turn:
                self.turns += 1
                self.last_turn = turn
                self.first_turn = turn if self.first_turn is None else self.first_turn
        if kind != "D":
            self.repaired.update(f"{chr(10) if self.begun else ''}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.repaired.hexdigest())


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields, strict=True)], [f for f, _ in fields])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits of every conversation of the rows ``conv_id``, ``turn``, ``role``, ``text``; see
    ``EDITS``. What is left of a conversation are ``role`` and ``text`` of all edits but ``D``.
    Each conversation's edits lie in order in one partition."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    counted = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    ordered = counted.sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    return ordered.withColumn("copy", F.col("copy") > 1).mapInArrow(edit_rows, EDITS)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """``AUDITS`` of every conversation: missing turn numbers, rows by first fault, adjacent roles
    that can't follow each other, and the cheapest repair as its edits and a digest."""
    return repair_conversations(turns).mapInArrow(audit_rows, AUDITS)
