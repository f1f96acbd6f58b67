"""Physical plans of the sync: broadcast routing, map-side combine, Python only in the parse."""

import os

from dimsync import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_routing_is_a_broadcast_join(spark, data_dir):
    log = jobs.load(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(log.routed)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_cells_combine_before_each_shuffle(spark, data_dir):
    log = jobs.load(spark, os.path.join(data_dir, "sf0.001"))
    plan = log.final_cells._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan and "partial_max" in plan
    assert "BatchEvalPython" not in plan
    assert "PythonMapInArrow" in plan or "MapInArrow" in plan


def test_parquet_scan_reads_only_needed_columns(spark, data_dir):
    log = jobs.load(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(log.final_cells)
    assert "ReadSchema: struct<seq:bigint,value:binary>" in plan


def test_top_two_per_cell_is_limited_before_the_shuffle(spark, data_dir):
    from dimsync.plans import reports as P

    log = jobs.load(spark, os.path.join(data_dir, "sf0.001"))
    df = P.blanked_cells(log)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_window_is_gone_through_anew_for_every_row(spark, data_dir):
    """A frame that ends with its partition costs the square of a busy row's changes."""
    from dimsync.plans import reports as P

    log = jobs.load(spark, os.path.join(data_dir, "sf0.001"))
    for df in (P.dimension_history(log), P.bootstrap_runs(log)):
        plan = _plan(df)
        assert "Window" in plan
        assert "unboundedfollowing" not in plan.lower().replace("unboundedpreceding$(), unboundedfollowing$()", "")


def test_late_overwrites_are_found_without_sorting_puts_or_payloads(spark, data_dir):
    from dimsync.plans import reports as P

    plan = _plan(P.out_of_order_overwrites(jobs.load(spark, os.path.join(data_dir, "sf0.001"))))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_mirror_deals_column_entries_before_it_sorts_them(spark, data_dir):
    """A task that reads a large file would else sort all of its entries at once."""
    from dimsync.plans.source_rows import source_table_mirror

    log = jobs.load(spark, os.path.join(data_dir, "sf0.001"))
    above = _plan(source_table_mirror(log.change_messages)).split("Generate ")[0]
    assert above.rindex("Exchange hashpartitioning") > above.rindex("Aggregate(")


def test_versions_are_told_apart_without_a_sort_to_remove_copies(spark, data_dir):
    from dimsync.plans import reports as P

    plan = _plan(P.dimension_history(jobs.load(spark, os.path.join(data_dir, "sf0.001"))))
    assert "Window" in plan and "SortAggregate" not in plan
