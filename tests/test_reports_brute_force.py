"""Monitoring reports against brute-force versions computed in plain Python from the raw
tables and the model's outcomes."""

import os
from collections import defaultdict

import pytest

from dimsync import jobs
from dimsync.functions.json_text import decode_envelope_text

from .model import FIELDS, Model, items_of, preload_of
from .test_against_model import _model


@pytest.fixture(scope="module")
def world(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    model = _model(spark, root)
    msgs = {}
    for r in jobs.load(spark, root).change_messages.select("seq", "kafka_partition", "value").collect():
        msgs.setdefault(r.seq, (r.kafka_partition, None if r.value is None else bytes(r.value)))
    envs = {}
    for seq, (_, v) in msgs.items():
        if v:
            envs[seq] = decode_envelope_text(v.decode("utf-8", "replace"))
    return root, model, msgs, envs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_duplicate_deliveries(spark, world):
    root, _, msgs, envs = world
    by_value = defaultdict(list)
    for seq, (_, v) in msgs.items():
        if v:
            by_value[v].append(seq)
    want = []
    for v, seqs in by_value.items():
        if len(seqs) >= 2:
            env = envs[min(seqs)]
            want.append((min(seqs), max(seqs), len(seqs), env["table"] if env["is_object"] else None))
    assert _rows(jobs.duplicate_deliveries(spark, root)) == sorted(want, key=repr)


def test_bootstrap_runs(spark, world):
    root, _, _, envs = world
    ok = {s: e for s, e in envs.items() if e["is_object"]}
    want = []
    for s, e in ok.items():
        if e["type"] != "bootstrap-start":
            continue
        def same(x, e=e):
            return x["database"] == e["database"] and x["table"] == e["table"]

        ends = [t for t, x in ok.items() if t > s and x["type"] == "bootstrap-complete" and same(x)]
        end = min(ends) if ends else None
        n = sum(1 for t, x in ok.items() if x["type"] == "bootstrap-insert" and same(x)
                and t > s and (end is None or t < end))
        want.append((e["database"], e["table"], s, end, n))
    assert _rows(jobs.bootstrap_runs(spark, root)) == sorted(want, key=repr)


def test_sync_outcome_summary(spark, world):
    root, model, _, envs = world
    groups = defaultdict(list)
    for seq, (outcome, _) in model.outcomes.items():
        env = envs.get(seq)
        db = env["database"] if env and env["is_object"] else None
        table = env["table"] if env and env["is_object"] else None
        groups[(db, table, outcome)].append(seq)
    want = [(d, t, o, len(s), min(s), max(s)) for (d, t, o), s in groups.items()]
    assert _rows(jobs.sync_outcome_summary(spark, root)) == sorted(want, key=repr)


def test_key_partition_spread(spark, world):
    root, _, msgs, _ = world
    routed = jobs.extract_row_key(spark, root).collect()
    outcomes = {r.seq: r.outcome for r in jobs.change_outcomes(spark, root).collect()}
    parts = defaultdict(set)
    counts = defaultdict(int)
    for r in routed:
        if outcomes[r.seq] in ("put", "delete"):
            parts[(r.sink_table, r.row_key)].add(msgs[r.seq][0])
            counts[(r.sink_table, r.row_key)] += 1
    want = [(t, k, len(p), counts[(t, k)]) for (t, k), p in parts.items() if len(p) >= 2]
    assert _rows(jobs.key_partition_spread(spark, root)) == sorted(want, key=repr)


@pytest.fixture(scope="module")
def routed(spark, world):
    """Every change that a rule routes, by seq: its envelope, image, and rule at that time."""
    root, *_ = world
    rows = {}

    class Routes(Model):
        def _row(self, seq, value):
            super()._row(seq, value)
            env = decode_envelope_text(value.decode("utf-8", "replace")) if value else {"table": None}
            rule = self.rules.get(env["table"])
            if rule is not None and env["type"] not in ("bootstrap-start", "bootstrap-complete"):
                rows[seq] = env, image_of(env), rule

    _model(spark, root, Routes)
    return rows


def image_of(env):
    return env["old"] if env["type"] == "delete" and env["old"] is not None else env["data"]


def by_seq(df):
    return {r.seq: tuple(r)[1:] for r in df.collect()}


def test_messages_texts_and_changes(spark, world):
    root, _, msgs, envs = world
    texts = {s: (v.decode("utf-8", "replace"),) for s, (_, v) in msgs.items() if v}
    assert by_seq(jobs.drop_empty_messages(spark, root)) == texts
    assert by_seq(jobs.invalid_utf8_messages(spark, root)) == {s: t for s, t in texts.items() if t[0].encode() != msgs[s][1]}
    changes = {s: tuple(e[f] for f in ("database", "table", "type", "data", "old")) for s, e in envs.items() if e["is_object"]}
    assert by_seq(jobs.row_change_log(spark, root)) == changes
    rows = {s: c for s, c in changes.items() if c[2] not in ("bootstrap-start", "bootstrap-complete")}
    assert by_seq(jobs.drop_bootstrap_markers(spark, root)) == rows
    assert by_seq(jobs.select_row_image(spark, root)) == {s: (*c[:3], image_of(envs[s])) for s, c in rows.items()}


def test_routing_keys_and_pruning(spark, world, routed):
    root, *_ = world
    fields = {s: tuple(rule[f] for f in FIELDS) for s, (_, _, rule) in routed.items()}
    assert by_seq(jobs.route_changes_as_of(spark, root)) == {s: (e["database"], e["type"], i, *fields[s]) for s, (e, i, _) in routed.items()}
    keys = {s: (i or {}).get(rule["sink_row_key"]) for s, (_, i, rule) in routed.items()}
    assert by_seq(jobs.extract_row_key(spark, root)) == {s: (routed[s][2]["sink_table"], k) for s, k in keys.items()}

    def pruned(env, image, rule):
        listed = items_of(rule["sink_columns"])
        return image if image is None or env["type"] == "delete" else {k: v for k, v in image.items() if k in listed}

    assert by_seq(jobs.prune_columns(spark, root)) == {s: (r[2]["sink_table"], r[0]["type"], pruned(*r)) for s, r in routed.items()}
    cells = [(s, rule["sink_table"], keys[s], rule["sink_family"].split(",")[0], q, i.get(q) or "")
             for s, (e, i, rule) in routed.items() if e["type"] != "delete" and keys[s] for q in items_of(rule["sink_columns"])]
    assert _rows(jobs.rows_to_cells(spark, root)) == sorted(cells, key=repr)


def test_routing_by_the_rules_at_start(spark, world):
    root, _, _, envs = world
    rules = preload_of([tuple(r) for r in jobs.load(spark, root).rule_table.collect()])
    wanted = {s: (e["database"], e["type"], image_of(e), *(rules[e["table"]][f] for f in FIELDS)) for s, e in envs.items()
              if e["table"] in rules and e["type"] not in ("bootstrap-start", "bootstrap-complete")}
    assert by_seq(jobs.route_changes(spark, root)) == wanted


def test_unrouted_tables_and_missing_columns(spark, world, routed):
    root, model, _, envs = world
    dropped = defaultdict(list)
    for seq, (outcome, _) in model.outcomes.items():
        if outcome == "no_rule":
            dropped[envs[seq]["database"], envs[seq]["table"]].append(seq)
    ever = {e["table"] for e, _, _ in routed.values()}
    wanted = [(*k, len(s), min(s), max(s), k[1] in ever) for k, s in dropped.items()]
    assert _rows(jobs.unrouted_source_tables(spark, root)) == sorted(wanted, key=repr)

    versions = jobs.rule_versions(spark, root).collect()
    seen = defaultdict(list)
    for seq, (e, image, _) in routed.items():
        if model.outcomes[seq][0] == "put":
            version = next(v for v in versions if v.source_table == e["table"]
                           and (v.valid_from is None or v.valid_from <= seq) and (v.valid_to is None or seq < v.valid_to))
            seen[version].append(set(image))
    wanted = [(v.source_table, v.valid_from, q, len(images)) for v, images in seen.items()
              for q in items_of(v.sink_columns) if not any(q in i for i in images)]
    assert wanted
    assert _rows(jobs.missing_rule_columns(spark, root)) == sorted(wanted, key=repr)


def test_stale_rows_after_key_change(spark, world, routed):
    root, model, *_ = world
    wanted = []
    for seq, (e, image, rule) in routed.items():
        if model.outcomes[seq][0] == "put":
            old, new = (e["old"] or {}).get(rule["sink_row_key"]), image[rule["sink_row_key"]]
            if old is not None and old != new:
                wanted.append((seq, rule["sink_table"], old, new, bool(model.cells.get(rule["sink_table"], {}).get(old))))
    assert wanted
    assert _rows(jobs.stale_rows_after_key_change(spark, root)) == sorted(wanted, key=repr)
