"""Stored tables kept current day by day, against a replay of every message. All rows are made up."""

import datetime
import random
import threading

from dimsync.operators.rules import rule_change_log, rule_state, rule_touches
from dimsync.plans import daily
from dimsync.plans.daily import update_by_day
from dimsync.plans.replay import SyncLog
from dimsync.sources.rule_feed import rules_at, start_rule_feed
from dimsync.sources.tables import CHANGE_MESSAGES_SCHEMA, RULE_MESSAGES_SCHEMA
from .scenario import GOLDEN_PRELOAD, STAFF, TEAM, TEAM2, make_log, rule, rule_event

CELLS = [("dim_team", "10", "info", "name", "before"), ("dim_old", "1", "info", "id", "1"), ("dim_staff", "9", "info", "name", "stays")]


def rows_of(cells):
    rows = {}
    for table, key, family, qualifier, value in cells:
        rows.setdefault((table, key), {})[f"{family}:{qualifier}"] = value
    return rows


def test_the_rows_of_days_up_to_a_merge_are_found_at_the_same_time(spark, tmp_path, monkeypatch):
    together, find = threading.Barrier(2, timeout=60), daily.changed_rows

    def changed_rows(*args):
        together.wait()
        return find(*args)

    monkeypatch.setattr(daily, "changed_rows", changed_rows)
    base = make_log(spark, [], preload=GOLDEN_PRELOAD, cells=CELLS)
    rows = [(seq, 0, None, b"{}", datetime.datetime(2026, 3, seq, 12)) for seq in (1, 2)]
    log = SyncLog(spark.createDataFrame(rows, CHANGE_MESSAGES_SCHEMA), base.rule_table, base.rule_messages, base.dim_cells)
    assert update_by_day(log, str(tmp_path)).count() == 0


def test_rules_read_while_they_change(spark):
    """Whenever each row is read, and wherever the marks lie, the rules at the end are right."""
    r = random.Random(4)
    names, state, events, states = "abcdef", {}, [], [{}]
    for seq in range(1, 40):
        source, other = r.choice(names), r.choice(names)
        new = rule(source, f"dim_{seq}", "info", "id", "id")
        if source in state and r.random() < 0.6:
            old = state.pop(source)
            new = rule(other, f"dim_{seq}", "info", "id", "id") if r.random() < 0.6 else None
            events.append((seq, rule_event("u" if new else "d", before=old, after=new), None))
        else:
            events.append((seq, rule_event("c", after=new), None))
        if new:
            state[new["source_table"]] = new
        states.append(dict(state))
    log = rule_change_log(spark.createDataFrame(events, RULE_MESSAGES_SCHEMA)).cache()
    for low, high in ((0, 39), (10, 30), (20, 20)):
        moments = {name: r.randint(low, high) for name in names}
        read = [tuple(states[at][name].values()) for name, at in moments.items() if name in states[at]]
        read = spark.createDataFrame(read, "source_table string, sink_table string, sink_family string, sink_columns string, sink_row_key string")
        found = {x.source_table: x.sink_table for x in rules_at(high, read, log, low).collect()}
        assert found == {name: x["sink_table"] for name, x in states[high].items()}


def test_a_restart_goes_on_without_reading_the_rules_again(spark, tmp_path):
    events = [(1, rule_event("c", after=STAFF), None), (2, rule_event("c", after=TEAM), None), (4, rule_event("u", before=TEAM, after=TEAM2), None)]
    feed = lambda n: lambda: spark.createDataFrame(events[:n], RULE_MESSAGES_SCHEMA)
    read = lambda: rule_state(rule_touches(rule_change_log(feed(1)()), None)).drop("seq")
    first = start_rule_feed(spark, str(tmp_path), iter((1, 2)).__next__, read, feed(2)).collect()
    assert sorted((r.seq, r.op, r.source_table) for r in first) == [(None, "r", "staff"), (None, "r", "team")]
    again = start_rule_feed(spark, str(tmp_path), None, None, feed(3))
    assert {(r.seq, r.op, r.source_table, r.sink_columns) for r in again.collect()} == {
        (None, "r", "staff", STAFF["sink_columns"]), (None, "r", "team", TEAM["sink_columns"]), (4, "u", "team", TEAM2["sink_columns"])}
