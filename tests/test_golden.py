"""The golden scenario and one small case per edge rule of the sync."""

from pyspark.sql import functions as F

from dimsync.plans import reports as P

from .scenario import GOLDEN_CELLS, golden_log, make_log, rule, rule_event


def _cells(log):
    return sorted(tuple(r) for r in log.final_cells.collect())


def test_golden_cells(spark):
    assert _cells(golden_log(spark)) == GOLDEN_CELLS


def test_golden_outcomes(spark):
    got = {r.seq: (r.outcome, r.reason) for r in golden_log(spark).outcomes.collect()}
    puts = {3, 5, 7, 8, 11, 14, 17, 23}
    assert {s for s, (o, _) in got.items() if o == "put"} == puts
    assert {s for s, (o, _) in got.items() if o == "delete"} == {10, 12}
    assert {s for s, (o, _) in got.items() if o == "marker"} == {2, 6}
    assert {s for s, (o, _) in got.items() if o == "empty"} == {22}
    assert {s for s, (o, _) in got.items() if o == "no_rule"} == {9, 15, 19}
    assert got[20] == ("rejected", "missing_row_key")
    assert got[21] == ("rejected", "malformed_json")


def test_golden_lifecycle(spark):
    ev = {(r.seq, r.step, r.action, r.sink_table, r.existed) for r in golden_log(spark).table_events.collect()}
    assert (13, 0, "drop", "dim_team", True) in ev
    assert (13, 1, "create", "dim_team", False) in ev
    assert (16, 1, "create", "dim_sector", False) in ev
    assert (18, 0, "drop", "dim_sector", True) in ev


def test_deleted_preloaded_rule_routes_nothing(spark):
    t = rule("t", "dim_t", "info", "id", "id")
    log = make_log(spark, [(5, '{"table":"t","type":"insert","data":{"id":1}}')],
                   [(2, rule_event("d", before=t))], [tuple(t.values())])
    assert _cells(log) == []


def test_repeated_snapshot_keeps_rows(spark):
    t = rule("t", "dim_t", "info", "id", "id")
    log = make_log(spark, [(1, '{"table":"t","type":"insert","data":{"id":1}}')],
                   [(2, rule_event("r", after=t))], [tuple(t.values())])
    assert _cells(log) == [("dim_t", "1", "info", "id", "1")]


def test_delete_unknown_and_last_row(spark):
    t = rule("t", "dim_t", "info", "id", "id")
    rows = [(1, '{"table":"t","type":"insert","data":{"id":1}}'),
            (2, '{"table":"t","type":"delete","data":{"id":9}}'),
            (3, '{"table":"t","type":"delete","data":{"id":1}}')]
    log = make_log(spark, rows, [], [tuple(t.values())])
    assert _cells(log) == []
    assert sorted(tuple(r) for r in P.delete_dimension_rows(log).collect()) == [("dim_t", "1", 3)]


def test_renamed_source_table_stops_routing(spark):
    old = rule("a", "dim_x", "info", "id", "id")
    new = rule("b", "dim_x", "info", "id", "id")
    rows = [(3, '{"table":"a","type":"insert","data":{"id":1}}'),
            (4, '{"table":"b","type":"insert","data":{"id":2}}')]
    log = make_log(spark, rows, [(2, rule_event("u", before=old, after=new))], [tuple(old.values())])
    assert _cells(log) == [("dim_x", "2", "info", "id", "2")]


def test_key_outside_column_list(spark):
    t = rule("t", "dim_t", "info", "name", "id")
    log = make_log(spark, [(1, '{"table":"t","type":"insert","data":{"id":1,"name":"n"}}')], [], [tuple(t.values())])
    assert _cells(log) == [("dim_t", "1", "info", "name", "n")]


def test_two_families_write_to_first(spark):
    t = rule("t", "dim_t", "a,b", "id", "id")
    log = make_log(spark, [(1, '{"table":"t","type":"insert","data":{"id":1}}')], [], [tuple(t.values())])
    assert _cells(log) == [("dim_t", "1", "a", "id", "1")]


def test_untrimmed_column_list(spark):
    t = rule("t", "dim_t", "info", "id, name,", "id")
    log = make_log(spark, [(1, '{"table":"t","type":"insert","data":{"id":1,"name":"n"}}')], [], [tuple(t.values())])
    assert _cells(log) == [("dim_t", "1", "info", " name", ""), ("dim_t", "1", "info", "id", "1")]


def test_same_table_from_two_databases_merges(spark):
    t = rule("t", "dim_t", "info", "id,v", "id")
    rows = [(1, '{"database":"a","table":"t","type":"insert","data":{"id":1,"v":"x"}}'),
            (2, '{"database":"b","table":"t","type":"update","data":{"id":1,"v":"y"}}')]
    log = make_log(spark, rows, [], [tuple(t.values())])
    assert _cells(log) == [("dim_t", "1", "info", "id", "1"), ("dim_t", "1", "info", "v", "y")]
    got = [tuple(r) for r in P.cross_database_collisions(log).collect()]
    assert got == [("dim_t", "1", ["a", "b"], 2)]


def test_null_type_puts_and_missing_image_rejects(spark):
    t = rule("t", "dim_t", "info", "id", "id")
    rows = [(1, '{"table":"t","type":null,"data":{"id":1}}'),
            (2, '{"table":"t","type":"insert"}')]
    log = make_log(spark, rows, [], [tuple(t.values())])
    assert _cells(log) == [("dim_t", "1", "info", "id", "1")]
    assert {r.seq: r.reason for r in log.rejects.collect()} == {2: "missing_image"}


def test_invalid_utf8_is_repaired(spark):
    t = rule("t", "dim_t", "info", "id,v", "id")
    payload = b'{"table":"t","type":"insert","data":{"id":1,"v":"a\xffb"}}'
    log = make_log(spark, [(1, payload)], [], [tuple(t.values())])
    assert ("dim_t", "1", "info", "v", "a�b") in _cells(log)


def test_shared_sink_table_merges_and_deletes_whole_row(spark):
    a = rule("a", "dim_x", "info", "id,p", "id")
    b = rule("b", "dim_x", "info", "id,q", "id")
    rows = [(1, '{"table":"a","type":"insert","data":{"id":1,"p":"1"}}'),
            (2, '{"table":"b","type":"insert","data":{"id":1,"q":"2"}}')]
    log = make_log(spark, rows, [], [tuple(a.values()), tuple(b.values())])
    assert _cells(log) == [("dim_x", "1", "info", "id", "1"), ("dim_x", "1", "info", "p", "1"),
                           ("dim_x", "1", "info", "q", "2")]
    log = make_log(spark, rows + [(3, '{"table":"b","type":"delete","data":{"id":1}}')], [],
                   [tuple(a.values()), tuple(b.values())])
    assert _cells(log) == []


def test_key_change_leaves_old_row(spark):
    t = rule("t", "dim_t", "info", "id", "id")
    rows = [(1, '{"table":"t","type":"insert","data":{"id":1}}'),
            (2, '{"table":"t","type":"update","data":{"id":2},"old":{"id":1}}')]
    log = make_log(spark, rows, [], [tuple(t.values())])
    assert _cells(log) == [("dim_t", "1", "info", "id", "1"), ("dim_t", "2", "info", "id", "2")]
    got = [tuple(r) for r in P.stale_rows_after_key_change(log).collect()]
    assert got == [(2, "dim_t", "1", "2", True)]


def test_decimals_keep_digits(spark):
    t = rule("t", "dim_t", "info", "id,v", "id")
    log = make_log(spark, [(1, '{"table":"t","type":"insert","data":{"id":1,"v":12345678901234567890.120}}')],
                   [], [tuple(t.values())])
    assert ("dim_t", "1", "info", "v", "12345678901234567890.120") in _cells(log)


def test_shuffled_input_gives_same_cells(spark):
    log = golden_log(spark)
    shuffled = log.change_messages.orderBy(F.rand(7)).repartition(5)
    from dimsync.plans.replay import SyncLog

    other = SyncLog(shuffled, log.rule_table, log.rule_messages.repartition(3), log.dim_cells)
    assert _cells(other) == _cells(log)
