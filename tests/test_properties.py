"""Random small logs (made up by the generator) against the brute-force model.

Rules and rows are drawn over three source tables, two sink tables (shared), keys
1..3, puts, deletes, key changes, partial images and rule creates, updates, renames
and deletes; the input is shuffled and repartitioned before Spark sees it.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimsync.plans import reports as P
from dimsync.plans.replay import SyncLog

from .model import Model
from .scenario import make_log, rule, rule_event

SOURCES = ["a", "b", "c"]
SINKS = ["dim_x", "dim_y"]
COLS = ["id", "id,v", "id,v,w", "v", "id, v,"]

rules_st = st.builds(rule, st.sampled_from(SOURCES), st.sampled_from(SINKS), st.sampled_from(["info", "f,g"]),
                     st.sampled_from(COLS), st.just("id"))


@st.composite
def logs(draw):
    n = draw(st.integers(4, 30))
    live = {}
    preload = draw(st.lists(rules_st, max_size=3, unique_by=lambda r: r["source_table"]))
    for r in preload:
        live[r["source_table"]] = r
    rows, rules = [], []
    for seq in range(1, n + 1):
        if draw(st.integers(0, 5)) == 0:
            op = draw(st.sampled_from(["r", "c", "u", "d"]))
            after = draw(rules_st)
            if op in ("r", "c"):
                rules.append((seq, rule_event(op, after=after)))
                live[after["source_table"]] = after
            elif op == "d":
                before = live.pop(draw(st.sampled_from(SOURCES)), None) or draw(rules_st)
                rules.append((seq, rule_event("d", before=before)))
            else:
                before = live.pop(draw(st.sampled_from(SOURCES)), None) or draw(rules_st)
                rules.append((seq, rule_event("u", before=before, after=after)))
                live[after["source_table"]] = after
            continue
        typ = draw(st.sampled_from(["insert", "update", "delete", "bootstrap-insert", None]))
        data = {"id": draw(st.integers(1, 3))}
        if draw(st.booleans()):
            data["v"] = draw(st.sampled_from(["p", "", None, 1.50]))
        if draw(st.booleans()):
            data["w"] = draw(st.sampled_from(["q", None]))
        env = {"table": draw(st.sampled_from(SOURCES)), "type": typ, "data": data}
        if typ == "update" and draw(st.booleans()):
            env["old"] = {"id": draw(st.integers(1, 3))}
        if typ == "delete" and draw(st.booleans()):
            env["old"] = env.pop("data")
        rows.append((seq, json.dumps(env)))
    cells = draw(st.lists(st.tuples(st.sampled_from(SINKS), st.sampled_from(["1", "2"]), st.just("info"),
                                    st.sampled_from(["id", "v"]), st.sampled_from(["s", ""])),
                          max_size=4, unique_by=lambda c: c[:4]))
    return rows, rules, [tuple(r.values()) for r in preload], cells


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(logs())
def test_random_logs_match_model(spark, log_parts):
    rows, rules, preload, cells = log_parts
    log = make_log(spark, rows, rules, preload, cells)
    shuffled = SyncLog(log.change_messages.orderBy(F.rand(3)).repartition(3), log.rule_table,
                       log.rule_messages.repartition(2), log.dim_cells)
    model = Model([(s, p.encode()) for s, p in rows], [tuple(r) + (None,) for r in preload], rules, cells)
    got = sorted(tuple(r) for r in shuffled.final_cells.collect())
    assert got == model.cell_rows()
    def order(x):
        return (x[0] is not None, x[0] or 0, x[1], x[3])

    events = sorted((tuple(r[:4]) + (r[5],) for r in shuffled.table_events.collect()), key=order)
    assert events == sorted(model.events, key=order)
    live = sorted((r.sink_table, r.families) for r in P.live_dimension_tables(shuffled).collect())
    assert live == model.live_tables()
