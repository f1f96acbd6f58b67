"""Repair of conversations, against all edits that could be made. All turns are made up."""

import hashlib
import random
from functools import cache

from dimsync.llm.conversation_repair import Repair, audit_conversations, fault_of, repair_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Cost, edits and repaired rows, by trying every edit of every row (role, text, fault)."""

    @cache
    def rest(i, last, inserted):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if inserted < 3:
            for new in "ua":
                if new in FOLLOWS[last]:
                    found += [(c + 5, "I" + e, ((NAMES[new], ""), *r)) for c, e, r in rest(i, new, inserted + 1)]
        if i < len(rows):
            role, text, fault = rows[i]
            found += [(c + 2, "D" + e, r) for c, e, r in rest(i + 1, last, 0)]
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                if role[:1] and role[:1] in FOLLOWS[last]:
                    found += [(c + extra, "K" + e, ((role, text), *r)) for c, e, r in rest(i + 1, role[:1], 0)]
                for new in "ua":
                    if new in FOLLOWS[last]:
                        found += [(c + extra + 1, "R" + e, ((NAMES[new], text), *r)) for c, e, r in rest(i + 1, new, 0)]
        return [min(found)] if found else []

    return rest(0, "", 0)[0]


def expected(turns):
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda row: (row[0] is not None, row))
    rows = [(r, x, fault_of(x, (r, x) in [y[1:] for y in turns[:i]])) for i, (_, r, x) in enumerate(turns)]
    cost, edits, repaired = cheapest(tuple(rows))
    known = {t for t, *_ in turns if t is not None}
    faults = [sum(f == name for *_, f in rows) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest()
    return (max(known) - min(known) + 1 - len(known) if known else 0, *faults, illegal, cost, edits, digest)


def made_up(r, longest=6):
    turn = lambda i: (r.choice([i, i, i, i + 1, None]), r.choice(["user", "assistant", "system", "user", "assistant", "tool", "", None]),
                      r.choice(["Yes.", "No!", "And then", "", " \n", f"Say {i}.", f"Well {i}", None]))
    return [turn(i) for i in range(r.randint(1, longest))]


def test_audits_equal_all_edits(spark):
    r = random.Random(3)
    talks = {i: made_up(r) for i in range(400)} | {None: made_up(r)}
    rows = [(i, *turn, "x") for i, turns in talks.items() for turn in turns]
    r.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string").repartition(3)
    found = {row[0]: tuple(row)[1:] for row in audit_conversations(frame).collect()}
    assert found == {i: expected(turns) for i, turns in talks.items()}


def test_repaired_turns_alternate(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Go on."), (1, 3, "user", "So"), (2, 0, "user", " ")]
    edits = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(e.conv_id, e.edit, e.role, e.text) for e in sorted(edits, key=lambda e: e.conv_id)] == [
        (1, "K", "system", "Be kind."), (1, "R", "user", "Hello."), (1, "K", "assistant", "Go on."), (1, "D", None, None), (2, "D", None, None)]


def test_no_rows(spark):
    assert audit_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_a_long_conversation_stays_open_only_at_its_end():
    r = random.Random(9)
    repair, rows, edits, most = Repair(), [], [], 0
    for i in range(20_000):
        rows.append((i, r.choice(["user", "assistant", "system"]), f"{i}", r.choice([None, None, "truncated", "blank"])))
        edits += repair.add(rows[-1])
        most = max(most, len(rows) - len(edits))
    assert [e.row for e in [*edits, *repair.end()] if e.row] == rows
    assert most < 200
