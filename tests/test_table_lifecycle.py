"""When dimension tables exist, and what creating one leaves in the stored tables."""

from dimsync.plans import reports as P

from .scenario import make_log, rule, rule_event

A = rule("a", "dim_x", "info", "id", "id")
B = rule("b", "dim_x", "info", "id", "id")
B_ELSEWHERE = rule("b", "dim_y", "info", "id", "id")


def live(log):
    return {r.sink_table: (r.n_rows, r.source_tables) for r in P.live_dimension_tables(log).collect()}


def test_table_named_right_after_its_drop_stays_when_the_rule_moves_on(spark):
    events = [(1, rule_event("d", before=A)), (3, rule_event("c", after=B_ELSEWHERE))]
    log = make_log(spark, [(2, '{"table":"b","type":"insert","data":{"id":7}}')], events, [tuple(A.values()), tuple(B.values())])
    assert live(log) == {"dim_x": (1, []), "dim_y": (0, ["b"])}


def test_table_that_no_rule_names_after_its_drop_is_gone(spark):
    events = [(1, rule_event("c", after=B_ELSEWHERE)), (2, rule_event("d", before=A))]
    log = make_log(spark, [], events, [tuple(A.values()), tuple(B.values())])
    assert live(log) == {"dim_y": (0, ["b"])}
    existed = {(r.seq, r.step, r.sink_table): r.existed for r in log.table_events.collect()}
    assert existed == {(None, 1, "dim_x"): False, (1, 1, "dim_y"): False, (2, 0, "dim_x"): True}
