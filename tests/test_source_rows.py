"""Results over the source tables and live feeds, against plain loops over the messages."""

import json
import os
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from dimsync import jobs
from dimsync.functions.json_text import decode_envelope_text
from dimsync.plans import source_rows as W
from dimsync.sources.tables import CHANGE_MESSAGES_SCHEMA

from .model import FIELDS, Model
from .scenario import STAFF, make_log, rule_event

MARKERS = ("bootstrap-start", "bootstrap-complete")


def plain(value):
    return bytes(value) if isinstance(value, bytearray) else value


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    """The folder and its four tables as tuples; messages once each, in order."""
    root = os.path.join(data_dir, "sf0.001")
    log = jobs.load(spark, root)
    messages = {r.seq: r for r in log.change_messages.collect()}
    rules = [tuple(r)[:5] for r in log.rule_table.collect()]
    events = [(r.seq, r.value, r.broker_ts) for r in log.rule_messages.collect()]
    cells = [tuple(r)[:5] for r in log.dim_cells.collect()]
    return root, [messages[s] for s in sorted(messages)], rules, events, cells


def decoded(messages):
    for m in messages:
        if m.value:
            env = decode_envelope_text(bytes(m.value).decode("utf-8", "replace"))
            if env["is_object"]:
                yield m, env


def lag_rows(messages):
    groups = defaultdict(list)
    for m, env in decoded(messages):
        if env["ts_text"] and re.fullmatch(r"-?\d{1,12}", env["ts_text"]):
            hour = m.broker_ts.replace(minute=0, second=0, microsecond=0)
            arrival = int(m.broker_ts.replace(microsecond=0).timestamp())
            groups[hour, env["database"], env["table"]].append(arrival - int(env["ts_text"]))
    for key, lags in groups.items():
        lags.sort()
        n = len(lags)
        yield (*key, n, lags[(n * 50 + 99) // 100 - 1], lags[(n * 95 + 99) // 100 - 1], lags[-1])


def mirror_rows(messages):
    rows = {}
    for m, env in decoded(messages):
        key = json.loads(m.msg_key) if m.msg_key else None
        pks = [k for k in key if k.startswith("pk.")] if isinstance(key, dict) else []
        if len(pks) != 1 or None in (key.get("database"), key.get("table"), key[pks[0]]) or env["type"] in MARKERS:
            continue
        pk = str(key[pks[0]])
        row = key["database"], key["table"], pk
        if env["type"] == "delete":
            rows.pop(row, None)
        elif env["data"] is not None:
            rows[row] = {**rows.get(row, ({}, 0))[0], **env["data"]}, m.seq
            former = (env["old"] or {}).get(pks[0][3:])
            if former is not None and former != pk:
                rows.pop((*row[:2], former), None)
    return [(*row, sorted(image.items()), seq) for row, (image, seq) in rows.items()]


def same(found, wanted):
    assert sorted(found, key=repr) == sorted(wanted, key=repr)


def test_delivery_lag(spark, inputs):
    root, messages, *_ = inputs
    same([tuple(r) for r in jobs.delivery_lag(spark, root).collect()], lag_rows(messages))


def test_source_table_mirror(spark, inputs):
    root, messages, *_ = inputs
    found = jobs.source_table_mirror(spark, root).collect()
    same([(r.database, r.table, r.pk, sorted(r.image.items()), r.last_seq) for r in found], mirror_rows(messages))


def test_odd_messages(spark):
    """Made-up messages: no key, commit times that are no whole numbers, moves, empty names."""
    def message(seq, key, **fields):
        return seq, 0, key, json.dumps(fields).encode(), datetime(2026, 3, 2, 1, 0, seq)

    def key(pk, **more):
        return json.dumps({"database": "", "table": "t", "pk.id": pk, **more})

    rows = [
        message(1, key(1), ts=1.5, data={"id": 1, "a": None}), message(2, key(1), ts="7", type=None, data={"b": [1, {"c": 2}]}),
        message(3, key(2), ts=10**12, data={"id": 2}, old={"id": 1}), message(4, key(1), ts=-5, data={}),
        message(5, key(3), type="insert"), message(6, None, data={"id": 9}), message(7, "[1]", data={"id": 9}),
        message(8, key(None), data={"id": 9}), message(9, key(4, **{"pk.b": 1}), data={"id": 9}), (10, 0, key(5), None, datetime(2026, 3, 2)),
        (11, 0, key(6), b"{", datetime(2026, 3, 2)), message(12, key(7), type="delete", data={"id": 7}),
    ]
    df = spark.createDataFrame([*rows, rows[0]], CHANGE_MESSAGES_SCHEMA)
    found = {(r.database, r.table, r.pk): (r.image, r.last_seq) for r in W.source_table_mirror(df).collect()}
    assert found == {("", "t", "2"): ({"id": "2"}, 3), ("", "t", "1"): ({}, 4)}
    assert [r.n_messages for r in W.delivery_lag(df).collect()] == [1]
    assert W.source_table_mirror(df.limit(0)).count() == W.delivery_lag(df.limit(0)).count() == 0


def test_dimension_refill(spark, inputs):
    root, messages, rules, events, cells = inputs
    values = [(m.seq, plain(m.value)) for m in messages]
    applied = {}

    class Sync(Model):
        def _row(self, seq, value):
            super()._row(seq, value)
            if self.outcomes[seq][0] == "delete":
                env = decode_envelope_text(value.decode("utf-8", "replace"))
                rule = self.rules[env["table"]]
                image = env["old"] if env["old"] is not None else env["data"]
                applied[rule["sink_table"], image[rule["sink_row_key"]]] = seq

    class Replay(Model):
        def _row(self, seq, value):
            super()._row(seq, value)
            if self.outcomes[seq][0] == "put":
                env = decode_envelope_text(value.decode("utf-8", "replace"))
                rule = self.rules[env["table"]]
                self.puts[rule["sink_table"], env["data"][rule["sink_row_key"]], rule["sink_family"].split(",")[0], rule["sink_columns"]] = seq

        puts: dict = {}

    synced = Sync(values, rules, [e[:2] for e in events], cells)
    final = {r[:4]: r[4] for r in synced.cell_rows()}
    replay = Replay(values, [tuple(r[f] for f in FIELDS) for r in synced.rules.values()], [], [])
    wanted = [(*cell, value, False) for cell, value in final.items()]
    for *cell, value in replay.cell_rows():
        put = max(s for (t, k, f, columns), s in replay.puts.items() if (t, k, f) == tuple(cell[:3]) and cell[3] in columns.split(","))
        if tuple(cell) not in final and applied.get(tuple(cell[:2]), -1) < put:
            wanted.append((*cell, value, True))
    assert any(w[-1] for w in wanted)
    same([tuple(r) for r in jobs.dimension_refill(spark, root).collect()], wanted)


def test_refill_leaves_deleted_rows_out(spark):
    def change(kind, **data):
        return json.dumps({"table": "staff", "type": kind, "data": data})

    rows = [(1, change("insert", id=1, name="early")), (3, change("insert", id=2, name="x")), (4, change("delete", id=2)),
            (5, change("insert", id=3, name="wiped"))]
    log = make_log(spark, rows, [(2, rule_event("c", after=STAFF)), (6, rule_event("u", before=STAFF, after=STAFF))])
    found = {(r.row_key, r.value, r.refilled) for r in W.dimension_refill(log).where("qualifier = 'name'").collect()}
    assert found == {("1", "early", True), ("3", "wiped", True)}


def test_fact_enrichment(spark, inputs):
    root, messages, rules, events, cells = inputs
    wanted = {}

    class Facts(Model):
        def _row(self, seq, value):
            super()._row(seq, value)
            env = decode_envelope_text(value.decode("utf-8", "replace")) if value else {"table": None}
            if env["table"] != "lease_contract" or env["type"] in MARKERS:
                return
            image = env["old"] if env["type"] == "delete" and env["old"] is not None else env["data"]
            looked_up = []
            for _, column, table in W.CONTRACT_LOOKUPS:
                row = self.cells.get(table, {}).get((image or {}).get(column))
                looked_up.append({f"{f}:{q}": v for (f, q), v in row.items()} if row else None)
            wanted[seq] = (env["database"], env["type"], image, *looked_up)

    Facts([(m.seq, plain(m.value)) for m in messages], rules, [e[:2] for e in events], cells)
    found = {r.seq: tuple(r)[1:] for r in jobs.fact_enrichment(spark, root).collect()}
    assert any(w[3] for w in wanted.values())
    assert found == wanted


def test_live_feed_sync(spark, inputs, tmp_path):
    """Offsets are renumbered so that partitions overlap, and one day's messages come twice."""
    _, messages, rules, events, cells = inputs
    log = jobs.load(spark, inputs[0])
    first = {}
    for m in messages:
        first[m.kafka_partition] = min(first.get(m.kafka_partition, m.seq), m.seq)
    begin = min(m.broker_ts for m in messages)
    few = [m for m in messages if m.broker_ts < begin + timedelta(days=3)]
    again = [m for m in few if m.broker_ts < begin + timedelta(hours=12)]
    rows = [(m.seq - first[m.kafka_partition], m.kafka_partition, m.msg_key, plain(m.value), t) for m, t in
            [*((m, m.broker_ts) for m in few), *((m, m.broker_ts + timedelta(days=1)) for m in again)]]
    feed = [e for e in events if e[2] < begin + timedelta(days=3)]
    order = sorted({(m.broker_ts.astimezone(UTC).date(), 1, m.kafka_partition, m.seq, plain(m.value)) for m in few}
                   | {(t.astimezone(UTC).date(), 0, 0, s, v) for s, v, t in feed}, key=lambda x: x[:4])
    model = Model([(k, x[4]) for k, x in enumerate(order) if x[1]], rules, [(k, x[4]) for k, x in enumerate(order) if not x[1]], cells)
    out = str(tmp_path / "live")
    jobs.ST.replay_by_day(spark.createDataFrame(rows, CHANGE_MESSAGES_SCHEMA), spark.createDataFrame(feed, log.rule_messages.schema),
                          log.rule_table, log.dim_cells, out)
    same([tuple(r) for r in jobs.ST.read_view(spark, out).collect()], model.cell_rows())
