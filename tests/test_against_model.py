"""The Spark jobs against the brute-force model, over the given tables."""

import os

import pytest

from dimsync import jobs
from dimsync.plans.replay import SyncLog

from .model import Model


def _model(spark, root, kind=Model):
    log = jobs.load(spark, root)
    msgs = [(r.seq, None if r.value is None else bytes(r.value)) for r in log.change_messages.select("seq", "value").collect()]
    rule_rows = [tuple(r) for r in log.rule_table.collect()]
    rule_msgs = [(r.seq, r.value) for r in log.rule_messages.select("seq", "value").collect()]
    cells = [tuple(r) for r in log.dim_cells.select("sink_table", "row_key", "family", "qualifier", "value").collect()]
    return kind(msgs, rule_rows, rule_msgs, cells)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def small(spark, data_dir, request):
    root = os.path.join(data_dir, request.param)
    return root, _model(spark, root)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dimension_sync_matches_model(spark, small):
    root, model = small
    assert _rows(jobs.dimension_sync(spark, root)) == model.cell_rows()


def test_outcomes_match_model(spark, small):
    root, model = small
    got = {r.seq: (r.outcome, r.reason) for r in jobs.change_outcomes(spark, root).collect()}
    assert got == model.outcomes


def test_rejects_match_model(spark, small):
    root, model = small
    got = {r.seq: (r.reason, r.value) for r in jobs.reject_quarantine(spark, root).collect()}
    assert got == model.rejects


def test_rules_at_end_match_model(spark, small):
    root, model = small
    got = sorted(tuple(r)[:5] for r in jobs.rule_preload_fallback(spark, root).collect())
    assert got == model.rule_rows()


def test_rows_lost_in_drops_match_model(spark, small):
    root, model = small
    assert _rows(jobs.rows_lost_in_drops(spark, root)) == sorted(model.wiped)


def test_delete_dimension_rows_match_model(spark, small):
    root, model = small
    assert _rows(jobs.delete_dimension_rows(spark, root)) == sorted((t, k, s) for (t, k), s in model.deleted.items())


def test_blanked_cells_match_model(spark, small):
    root, model = small
    want = sorted(c + b for c, b in model.blanked.items())
    assert _rows(jobs.blanked_cells(spark, root)) == want


def test_lifecycle_matches_model(spark, small):
    root, model = small
    got = sorted((tuple(r[:4]) + (r[5],) for r in jobs.table_lifecycle_events(spark, root).collect()),
                 key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[3]))
    want = sorted(((e[0], e[1], e[2], e[3], e[4]) for e in model.events),
                  key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[3]))
    assert got == want


def test_live_tables_match_model(spark, small):
    root, model = small
    got = sorted((r.sink_table, r.families) for r in jobs.live_dimension_tables(spark, root).collect())
    assert got == model.live_tables()


def test_stream_equals_batch(spark, small):
    root, model = small
    assert _rows(jobs.dimension_sync_stream(spark, root)) == model.cell_rows()


def test_snapshot_refresh_equals_batch(spark, small):
    root, model = small
    assert _rows(jobs.dimension_snapshot_refresh(spark, root)) == model.cell_rows()


def test_state_as_of_is_a_prefix_replay(spark, small):
    root, _ = small
    log = jobs.load(spark, root)
    cut = jobs._mid_seq(log.change_messages)
    msgs = [(r.seq, None if r.value is None else bytes(r.value))
            for r in log.change_messages.where(f"seq <= {cut}").select("seq", "value").collect()]
    rule_msgs = [(r.seq, r.value) for r in log.rule_messages.where(f"seq <= {cut}").collect()]
    model = Model(msgs, [tuple(r) for r in log.rule_table.collect()], rule_msgs,
                  [tuple(r)[:5] for r in log.dim_cells.collect()])
    assert _rows(jobs.dimension_state_as_of(spark, root, cut)) == model.cell_rows()


def test_apply_batch_equals_state_at_hi(spark, small):
    root, _ = small
    log = jobs.load(spark, root)
    lo = jobs._mid_seq(log.change_messages, 0.25)
    hi = jobs._mid_seq(log.change_messages, 0.75)
    merged = jobs.apply_batch_to_snapshot(spark, root, lo, hi)
    assert _rows(merged) == _rows(SyncLog.until(log, hi).final_cells)


def test_rule_without_key_rejects_its_rows(spark, data_dir):
    """The odd copy preloads a rule with a null key, in force until the feed replaces it."""
    root = os.path.join(data_dir, "odd")
    assert _rows(jobs.dimension_sync(spark, root)) == _model(spark, root).cell_rows()
