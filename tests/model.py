"""A brute-force, one-message-at-a-time model of the sync, for checking the Spark jobs.

It walks the merged log in order (rule messages first at equal seq) with plain
dictionaries: the rule map, the set of live tables and the cells of every table.
Only the decoding of one JSON text is shared with the library (it has its own tests).
"""

from __future__ import annotations

import json

from dimsync.functions.json_text import decode_envelope_text

FIELDS = ("source_table", "sink_table", "sink_family", "sink_columns", "sink_row_key")


def items_of(cols):
    if cols is None:
        return []
    cols = cols.rstrip(",")
    out = []
    for c in cols.split(","):
        if c not in out:
            out.append(c)
    return out


def preload_of(rule_rows):
    counts = {}
    for r in rule_rows:
        counts[r[0]] = counts.get(r[0], 0) + 1
    return {r[0]: dict(zip(FIELDS, r[:5])) for r in rule_rows if counts[r[0]] == 1}


def rule_events(rule_messages):
    seen = {}
    for seq, value in rule_messages:
        seen.setdefault(seq, value)
    out = []
    for seq in sorted(seen):
        top = json.loads(seen[seq])
        op = top.get("op")
        before, after = top.get("before"), top.get("after")
        chosen = before if op == "d" else after
        out.append((seq, op, before, after, chosen))
    return out


class Model:
    def __init__(self, messages, rule_rows, rule_messages, dim_cells):
        self.rules = preload_of(rule_rows)
        self.cells = {}
        for t, k, f, q, v in dim_cells:
            self.cells.setdefault(t, {}).setdefault(k, {})[(f, q)] = v
        self.existing = set(self.cells)
        self.families = {}
        self.events = []                 # (seq, step, action, sink_table, existed)
        pre = {}
        for src in sorted(self.rules):
            pre.setdefault(self.rules[src]["sink_table"], self.rules[src]["sink_family"])
        preloaded, self.rules = self.rules, {}
        for table, fam in pre.items():
            self._create(None, 1, table, fam)
        self.rules = preloaded
        self.outcomes = {}
        self.rejects = {}
        self.wiped = []        # (drop seq, table, row_key, n_cells) for rows a drop removes
        self.deleted = {}      # (table, row_key) -> seq of the delete that removed it
        self.blanked = {}      # cell -> (seq, previous value) when a put blanked it
        msgs = {}
        for seq, value in messages:
            msgs.setdefault(seq, value)
        log = [(e[0], 0, e) for e in rule_events(rule_messages)]
        log += [(seq, 1, v) for seq, v in msgs.items()]
        log.sort(key=lambda x: (x[0], x[1]))
        for seq, kind, payload in log:
            if kind == 0:
                self._rule(payload)
            else:
                self._row(seq, payload)

    def _create(self, seq, step, table, family):
        if table is None:
            return
        self.events.append((seq, step, "create", table, table in self.existing))
        self.existing.add(table)
        self.families[table] = family.split(",") if family is not None else None

    def _remove(self, rule, seq):
        """Take a rule away and drop its table, which stays if another rule names it now."""
        self.rules.pop(rule["source_table"], None)
        table = rule["sink_table"]
        if table is None:
            return
        self.events.append((seq, 0, "drop", table, table in self.existing))
        if not any(r["sink_table"] == table for r in self.rules.values()):
            self.existing.discard(table)
        for k, cells in self.cells.get(table, {}).items():
            if cells:
                self.wiped.append((seq, table, k, len(cells)))
        self.deleted = {rk: s for rk, s in self.deleted.items() if rk[0] != table}
        self.blanked = {c: b for c, b in self.blanked.items() if c[0] != table}
        self.cells.pop(table, None)

    def _rule(self, ev):
        seq, op, before, after, chosen = ev
        if op in ("r", "c"):
            self._create(seq, 1, after["sink_table"], after.get("sink_family"))
            self.rules[after["source_table"]] = {f: after.get(f) for f in FIELDS}
        elif op == "d":
            self._remove(before, seq)
        else:
            if before is not None:
                self._remove(before, seq)
            self._create(seq, 1, after["sink_table"], after.get("sink_family"))
            self.rules[after["source_table"]] = {f: after.get(f) for f in FIELDS}

    def _row(self, seq, value):
        if value is None or len(value) == 0:
            self.outcomes[seq] = ("empty", None)
            return
        text = value.decode("utf-8", "replace")
        env = decode_envelope_text(text)
        if not env["is_object"]:
            self.outcomes[seq] = ("rejected", "malformed_json")
            self.rejects[seq] = ("malformed_json", text)
            return
        typ = env["type"]
        if typ in ("bootstrap-start", "bootstrap-complete"):
            self.outcomes[seq] = ("marker", None)
            return
        rule = self.rules.get(env["table"]) if env["table"] is not None else None
        if rule is None:
            self.outcomes[seq] = ("no_rule", None)
            return
        image = (env["old"] if env["old"] is not None else env["data"]) if typ == "delete" else env["data"]
        if image is None:
            self.outcomes[seq] = ("rejected", "missing_image")
            self.rejects[seq] = ("missing_image", text)
            return
        key = image.get(rule["sink_row_key"])
        if key is None or key == "":
            self.outcomes[seq] = ("rejected", "missing_row_key")
            self.rejects[seq] = ("missing_row_key", text)
            return
        table = rule["sink_table"]
        if typ == "delete":
            self.outcomes[seq] = ("delete", None)
            removed = self.cells.get(table, {}).pop(key, None)
            if removed:
                self.deleted[(table, key)] = seq
            else:
                self.deleted.pop((table, key), None)
            self.blanked = {c: b for c, b in self.blanked.items() if c[:2] != (table, key)}
            return
        self.outcomes[seq] = ("put", None)
        fam = rule["sink_family"].split(",")[0]
        row = self.cells.setdefault(table, {}).setdefault(key, {})
        self.deleted.pop((table, key), None)
        for q in items_of(rule["sink_columns"]):
            v = image.get(q)
            v = "" if v is None else v
            prev = row.get((fam, q))
            cell = (table, key, fam, q)
            if v == "" and prev is not None and prev != "":
                self.blanked[cell] = (seq, prev)
            else:
                self.blanked.pop(cell, None)
            row[(fam, q)] = v

    def cell_rows(self):
        return sorted(
            (t, k, f, q, v)
            for t, rows in self.cells.items()
            for k, cells in rows.items()
            for (f, q), v in cells.items()
        )

    def live_tables(self):
        """(sink_table, families) of the tables that exist at the end."""
        return sorted((t, self.families.get(t)) for t in self.existing)

    def rule_rows(self):
        return sorted(tuple(r[f] for f in FIELDS) for r in self.rules.values())
