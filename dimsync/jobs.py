"""Runnable jobs, one per result a user asks of the sync.

Every job takes a session and the folder holding the input tables
(``change_messages``, ``rule_snapshot``, ``rule_messages``, ``dim_cells``, one Parquet
table each) and returns a DataFrame. Jobs that keep state write it under a new folder
in the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.columns import RULE_FIELDS, column_items
from .operators import cells as C
from .operators import changelog as L
from .operators import lifecycle as T
from .operators import rules as Q
from .operators.sizing import written_once
from .plans import reports as P
from .plans import snapshots as S
from .plans import source_rows as W
from .plans import store
from .plans.daily import update_by_day
from .plans.replay import SyncLog
from .plans.sync import create_tables, run_sync
from .session import run_folder
from .sources.rules import rule_preload
from .sources.tables import read_table
from .streaming import sync_stream as ST
from .streaming.taps import (
    ROUTE_AND_PRINT_LABEL,
    ROUTED_LABEL,
    RULE_FEED_LABEL,
    TOPIC_LABEL,
    labelled,
    tap,
    tapped,
)


def load(spark: SparkSession, root: str) -> SyncLog:
    """The sync's four inputs from a folder of Parquet tables."""
    return SyncLog(
        read_table(spark, root, "change_messages"),
        read_table(spark, root, "rule_snapshot"),
        read_table(spark, root, "rule_messages"),
        read_table(spark, root, "dim_cells"),
    )


def _mid_seq(df: DataFrame, lo: float = 0.5) -> int:
    """A position a given fraction into the seq range of a table."""
    row = df.agg(F.min("seq").alias("a"), F.max("seq").alias("b")).first()
    if row.a is None:
        return 0
    return int(row.a + (row.b - row.a) * lo)


# ---- the whole job -----------------------------------------------------------

def dimension_sync(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic under the changing rules onto the stored cells; write every
    dimension table (partitioned by sink table), the live tables and the rejects;
    return every cell."""
    out = run_sync(load(spark, root), run_folder(spark, "dimension_sync"))
    return store.read_cells(spark, out)


def dimension_sync_stream(spark: SparkSession, root: str) -> DataFrame:
    """The sync as a checkpointed stream over the topic and the rule feed."""
    out = run_folder(spark, "dimension_sync_stream")
    ST.run_stream_to_end(spark, root, out)
    return ST.read_view(spark, out)


def dimension_sync_rejects_stream(spark: SparkSession, root: str) -> DataFrame:
    """The messages that the streaming sync rejects, with their micro-batch."""
    out = run_folder(spark, "dimension_sync_rejects_stream")
    ST.run_stream_to_end(spark, root, out)
    return ST.read_rejects_by_batch(spark, out)


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each dimension cell, written partitioned by sink table for reads at
    any position."""
    out = run_folder(spark, "dimension_history")
    history = P.dimension_history(load(spark, root))
    history.write.partitionBy("sink_table").parquet(out)
    return spark.read.schema(history.schema).parquet(out).select(*history.columns)


def live_feed_sync(spark: SparkSession, root: str) -> DataFrame:
    """The streaming sync over recorded live feeds whose ``seq`` is an offset within a partition,
    with one micro-batch per day; prints each routed change."""
    out = run_folder(spark, "live_feed_sync")
    log = load(spark, root)
    ST.replay_by_day(log.change_messages, log.rule_messages, log.rule_table, log.dim_cells, out, ROUTED_LABEL)
    return ST.read_view(spark, out)


def dimension_refill(spark: SparkSession, root: str) -> DataFrame:
    """The dimension tables with the cells that late rules and emptied tables cost them,
    written partitioned by sink table."""
    refilled = W.dimension_refill(load(spark, root))
    out = run_folder(spark, "dimension_refill")
    refilled.write.partitionBy("sink_table").parquet(out)
    return spark.read.schema(refilled.schema).parquet(out).select(*refilled.columns)


def source_table_mirror(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of every source table, written partitioned by database and table."""
    rows = W.source_table_mirror(load(spark, root).change_messages)
    out = run_folder(spark, "source_table_mirror")
    # The names stay in the files too: a folder's name cannot tell an empty name from none.
    rows.withColumn("source", F.concat_ws(".", "database", "table")).write.partitionBy("source").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def fact_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Lease contract changes with the dimension rows they refer to, as of their arrival."""
    return W.fact_enrichment(load(spark, root))


def delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Hourly delay between commit and arrival, per source table."""
    return W.delivery_lag(load(spark, root).change_messages)


def route_and_print(spark: SparkSession, root: str) -> DataFrame:
    """Apply table creates and drops but no row writes; print each routed change and return all,
    in one pass over the log."""
    log = load(spark, root)
    create_tables(log, run_folder(spark, "route_and_print"))
    return written_once(tapped(P.route_and_print_rows(log), ROUTE_AND_PRINT_LABEL), "routed")


def debug_tap(spark: SparkSession, root: str) -> DataFrame:
    """A labelled copy of the routed changes, printed to the console as they pass."""
    rows = P.route_and_print_rows(load(spark, root)).select("seq", "type", "sink_table", "row_key", "image")
    return labelled(written_once(tapped(rows, ROUTED_LABEL), "routed"), ROUTED_LABEL)


def change_topic_tap(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty message of the topic as text, labelled and printed."""
    texts = load(spark, root).texts
    tap(texts, TOPIC_LABEL)
    return labelled(texts, TOPIC_LABEL)


def rule_feed_tap(spark: SparkSession, root: str) -> DataFrame:
    """Every rule change event as text, labelled and printed."""
    feed = read_table(spark, root, "rule_messages").dropDuplicates(["seq"]).select(
        "seq", F.col("value").alias("text")
    )
    tap(feed, RULE_FEED_LABEL)
    return labelled(feed, RULE_FEED_LABEL)


def fact_layer_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact-layer input: changes of source tables that no rule ever routes."""
    return P.fact_changes(load(spark, root))


# ---- state at a position and snapshots ----------------------------------------

def dimension_state_as_of(spark: SparkSession, root: str, cut: int | None = None) -> DataFrame:
    """All cells just after position ``cut`` (default: the middle of the topic)."""
    log = load(spark, root)
    if cut is None:
        cut = _mid_seq(log.change_messages)
    return log.until(cut).final_cells


def apply_batch_to_snapshot(spark: SparkSession, root: str, lo: int | None = None,
                            hi: int | None = None) -> DataFrame:
    """Merge the messages in (lo, hi] into the state at lo; write it as a new snapshot."""
    log = load(spark, root)
    if lo is None:
        lo = _mid_seq(log.change_messages, 1 / 3)
    if hi is None:
        hi = _mid_seq(log.change_messages, 2 / 3)
    out = run_folder(spark, "apply_batch_to_snapshot")
    snapshot = S.write_snapshot(log.until(lo).final_cells, out, version=0)
    merged = S.apply_batch(log, snapshot, lo, hi)
    return S.read_snapshot(spark, S.write_snapshot(merged, out, version=1))


def dimension_snapshot_refresh(spark: SparkSession, root: str, n_batches: int = 4) -> DataFrame:
    """Cut the log into consecutive batches and fold each into the last snapshot."""
    log = load(spark, root)
    return S.refresh_all(log, run_folder(spark, "dimension_snapshot_refresh"), n_batches)


def dimension_update_in_place(spark: SparkSession, root: str) -> DataFrame:
    """Keep the stored tables current day by day, writing what changed; return each day's changed
    rows with all their cells."""
    return update_by_day(load(spark, root), run_folder(spark, "dimension_update_in_place"))


# ---- table lifecycle ----------------------------------------------------------

def table_lifecycle_events(spark: SparkSession, root: str) -> DataFrame:
    """The creates and drops of dimension tables, in order."""
    return load(spark, root).table_events.drop("exists")


def create_dimension_table(spark: SparkSession, root: str) -> DataFrame:
    """Creates, with whether the table existed. The tables that exist at the end are written:
    new ones are readable as empty, the others keep the stored rows that no drop removed."""
    log = load(spark, root)
    create_tables(log, run_folder(spark, "create_dimension_table"))
    return log.table_events.where(F.col("action") == T.CREATE).select(
        "seq", "step", "sink_table", "families", "existed"
    )


def drop_dimension_table(spark: SparkSession, root: str) -> DataFrame:
    """Drops of deleted rules with the rows they removed; the store loses those rows."""
    log = load(spark, root)
    run_sync(log, run_folder(spark, "drop_dimension_table"), write_rows=False)
    return P.drop_dimension_table(log)


def rebuild_dimension_table(spark: SparkSession, root: str) -> DataFrame:
    return P.rebuild_dimension_table(load(spark, root))


def live_dimension_tables(spark: SparkSession, root: str) -> DataFrame:
    return P.live_dimension_tables(load(spark, root))


def shared_sink_tables(spark: SparkSession, root: str) -> DataFrame:
    return Q.shared_sink_tables(load(spark, root).rules_at_end)


def rows_lost_in_drops(spark: SparkSession, root: str) -> DataFrame:
    return P.rows_lost_in_drops(load(spark, root))


# ---- row writes -----------------------------------------------------------------

def upsert_dimension_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every routed put applied (deletes ignored), written partitioned by sink table."""
    out = run_folder(spark, "upsert_dimension_rows")
    store.write_cells(P.upsert_dimension_rows(load(spark, root)), out)
    return store.read_cells(spark, out)


def delete_dimension_rows(spark: SparkSession, root: str) -> DataFrame:
    return P.delete_dimension_rows(load(spark, root))


def rows_to_cells(spark: SparkSession, root: str) -> DataFrame:
    log = load(spark, root)
    return C.rows_to_cells(log.applicable.where(~F.coalesce(F.col("type") == "delete", F.lit(False))))


# ---- outcomes and monitoring ----------------------------------------------------

def change_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return P.change_outcomes(load(spark, root))


def sync_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.sync_outcome_summary(load(spark, root))


def unrouted_source_tables(spark: SparkSession, root: str) -> DataFrame:
    return P.unrouted_source_tables(load(spark, root))


def dropped_before_rule(spark: SparkSession, root: str) -> DataFrame:
    return P.dropped_before_rule(load(spark, root))


def missing_rule_columns(spark: SparkSession, root: str) -> DataFrame:
    return P.missing_rule_columns(load(spark, root))


def blanked_cells(spark: SparkSession, root: str) -> DataFrame:
    return P.blanked_cells(load(spark, root))


def stale_rows_after_key_change(spark: SparkSession, root: str) -> DataFrame:
    return P.stale_rows_after_key_change(load(spark, root))


def cross_database_collisions(spark: SparkSession, root: str) -> DataFrame:
    return P.cross_database_collisions(load(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return P.duplicate_deliveries(load(spark, root))


def bootstrap_runs(spark: SparkSession, root: str) -> DataFrame:
    return P.bootstrap_runs(load(spark, root))


def out_of_order_overwrites(spark: SparkSession, root: str) -> DataFrame:
    return P.out_of_order_overwrites(load(spark, root))


def key_partition_spread(spark: SparkSession, root: str) -> DataFrame:
    return P.key_partition_spread(load(spark, root))


def reject_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages the sync cannot apply, with a reason; written to their own table."""
    out = run_folder(spark, "reject_quarantine")
    store.write_rejects(load(spark, root).rejects, out)
    return store.read_rejects(spark, out)


# ---- rules --------------------------------------------------------------------

def rule_validation(spark: SparkSession, root: str) -> DataFrame:
    log = load(spark, root)
    return Q.rule_validation(log.rule_rows_all, log.rule_log)


def rule_preload_drift(spark: SparkSession, root: str) -> DataFrame:
    log = load(spark, root)
    return Q.rule_preload_drift(log.rule_rows_all, log.rule_log)


def rule_state(spark: SparkSession, root: str) -> DataFrame:
    """The rule feed folded on its own (no preload)."""
    log = load(spark, root)
    return Q.rule_state(Q.rule_touches(log.rule_log, None))


def rule_preload_fallback(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root).rules_at_end


def rule_versions(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root).versions.select("valid_from", "valid_to", *RULE_FIELDS)


def rule_state_as_of(spark: SparkSession, root: str, cut: int | None = None) -> DataFrame:
    """Rules in force at ``cut`` (default: the middle of the rule feed)."""
    log = load(spark, root)
    if cut is None:
        cut = _mid_seq(log.rule_messages)
    return Q.rule_state(log.touches, cut)


def rule_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """The rule state kept by a checkpointed stream over the rule feed."""
    out = run_folder(spark, "rule_state_stream")
    return ST.run_rule_state_stream(spark, root, out)


def rule_jdbc_preload(spark: SparkSession, root: str) -> DataFrame:
    """Rules loaded at start, by position, saved for restarts."""
    out = run_folder(spark, "rule_jdbc_preload")
    rule_preload(read_table(spark, root, "rule_snapshot")).write.parquet(store.preload_path(out))
    return store.read_preload(spark, out)


def rule_cdc_source(spark: SparkSession, root: str) -> DataFrame:
    return Q.rule_cdc_source(read_table(spark, root, "rule_messages"))


def rule_change_log(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root).rule_log


# ---- routing ------------------------------------------------------------------

def route_changes(spark: SparkSession, root: str) -> DataFrame:
    """Routing by the fixed rules read at start."""
    from .operators.routing import route_fixed

    log = load(spark, root)
    return route_fixed(log.images, log.preload).select("seq", "database", "type", "image", *RULE_FIELDS)


def route_changes_as_of(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root).routed.select("seq", "database", "type", "image", *RULE_FIELDS)


def prune_columns(spark: SparkSession, root: str) -> DataFrame:
    return P.prune_columns(load(spark, root))


def extract_row_key(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root).routed.select("seq", "sink_table", "row_key")


# ---- sources and decoding ------------------------------------------------------

def change_stream_source(spark: SparkSession, root: str, start: int | None = None) -> DataFrame:
    """The topic read as a checkpointed stream from ``start`` (default earliest)."""
    out = run_folder(spark, "change_stream_source")
    return ST.run_source_stream(spark, root, out, start)


def drop_empty_messages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root).texts


def invalid_utf8_messages(spark: SparkSession, root: str) -> DataFrame:
    return L.invalid_utf8_messages(load(spark, root).change_messages).dropDuplicates(["seq"])


def row_change_log(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root).row_changes


def drop_bootstrap_markers(spark: SparkSession, root: str) -> DataFrame:
    return L.drop_bootstrap_markers(load(spark, root).row_changes)


def select_row_image(spark: SparkSession, root: str) -> DataFrame:
    return L.select_row_image(load(spark, root).row_changes)


# ---- reading the dimension tables ----------------------------------------------

def dimension_rows(spark: SparkSession, root: str) -> DataFrame:
    return C.dimension_rows(load(spark, root).final_cells)


def dimension_wide_table(spark: SparkSession, root: str, sink_table: str = "dim_lessee") -> DataFrame:
    """One dimension table, one column per qualifier listed by the rules naming it."""
    log = load(spark, root)
    rules = log.rules_at_end.where(F.col("sink_table") == F.lit(sink_table))
    # The rule side is configuration; only it is collected, to name the columns.
    items = [r.q for r in rules.select(F.explode(column_items(F.col("sink_columns"))).alias("q")).distinct().collect()]
    return C.dimension_wide_table(log.final_cells, sink_table, sorted(items))


def dimension_change_delta(spark: SparkSession, root: str) -> DataFrame:
    return P.dimension_change_delta(load(spark, root))

