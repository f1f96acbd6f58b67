"""Monitoring and audit reports over one replay of the log.

Each report is a DataFrame derived from a ``SyncLog``: aggregations combine on the map
side; rule-sized sides are broadcast; row-sized sides are joined by shuffle, where
adaptive execution splits the partitions of hot rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import BASE_SEQ, RULE_FIELDS, is_delete, seq_rank
from ..functions.json_text import decode_envelope
from ..operators import cells as C
from ..operators import lifecycle as T
from ..operators.changelog import payload_text
from ..operators.routing import pruned_image
from ..operators.sizing import bounded, broadcast_if_small, materialize_small, written_once
from .replay import SyncLog


# ---- routing views ----------------------------------------------------------

def route_and_print_rows(log: SyncLog) -> DataFrame:
    """Routed, applicable changes with the pruned image and the rule in force."""
    return log.applicable.select(
        "seq", "type",
        pruned_image(F.col("type"), F.col("image"), F.col("items")).alias("image"),
        *RULE_FIELDS, "row_key",
    )


def prune_columns(log: SyncLog) -> DataFrame:
    return log.routed.select(
        "seq", "sink_table", "type",
        pruned_image(F.col("type"), F.col("image"), F.col("items")).alias("image"),
    )


def change_outcomes(log: SyncLog) -> DataFrame:
    return log.outcomes.select("seq", "outcome", "reason", "table", "sink_table")


def _all_records(log: SyncLog) -> DataFrame:
    recs = log.change_records()
    if log.dim_cells is not None:
        recs = C.base_records(log.dim_cells).unionByName(recs.select(*C.RECORD_COLUMNS))
    return recs


def _epoch_cells(log: SyncLog) -> DataFrame:
    return C.cells_per_epoch(_all_records(log), log.drop_lists)


def _wiped_rows(log: SyncLog) -> DataFrame:
    """(seq, sink_table, row_key, n_cells): rows alive just before each drop."""
    cells = _epoch_cells(log).where(F.col("epoch_end").isNotNull())
    return cells.groupBy(F.col("epoch_end").alias("seq"), "sink_table", "row_key").agg(
        F.count(F.lit(1)).alias("n_cells")
    )


def rows_lost_in_drops(log: SyncLog) -> DataFrame:
    drops = log.table_events.where((F.col("action") == T.DROP) & F.col("existed")).select("seq", "sink_table")
    return _wiped_rows(log).join(broadcast_if_small(drops), ["seq", "sink_table"], "left_semi")


def _rows_removed(log: SyncLog) -> DataFrame:
    return _wiped_rows(log).groupBy("seq", "sink_table").agg(F.count(F.lit(1)).alias("rows_removed"))


def drop_dimension_table(log: SyncLog) -> DataFrame:
    """One row per rule deletion, also of a rule that names no table."""
    drops = log.table_events.where(F.col("action") == T.DROP).select("seq", "sink_table", "existed")
    deleted = log.rule_log.where(F.col("op") == "d").select("seq", "sink_table")
    return (
        deleted.join(drops, ["seq", "sink_table"], "left").join(_rows_removed(log), ["seq", "sink_table"], "left")
        .select("seq", "sink_table", F.coalesce("existed", F.lit(False)).alias("existed"),
                F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed"))
    )


def rebuild_dimension_table(log: SyncLog) -> DataFrame:
    ev = log.rule_log.where(~F.coalesce(F.col("op").isin("r", "c", "d"), F.lit(False)))
    removed = _rows_removed(log).withColumnRenamed("sink_table", "dropped_table")
    return (
        ev.select("seq", F.col("before_sink_table").alias("dropped_table"),
                  F.col("sink_table").alias("created_table"),
                  F.split(F.col("sink_family"), ",", -1).alias("families"))
        .join(removed, ["seq", "dropped_table"], "left")
        .select("seq", "dropped_table", "created_table", "families",
                F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed"))
    )


def live_dimension_tables(log: SyncLog) -> DataFrame:
    sizes = materialize_small(log.final_cells.groupBy("sink_table").agg(
        F.count_distinct("row_key").alias("n_rows"), F.count(F.lit(1)).alias("n_cells")
    ))
    feeders = log.rules_at_end.groupBy("sink_table").agg(
        F.array_sort(F.collect_set("source_table")).alias("source_tables")
    )
    tables = log.live_tables.select("sink_table").unionByName(sizes.select("sink_table")).distinct()
    return (
        tables.join(T.latest_families(log.table_events), "sink_table", "left")
        .join(sizes, "sink_table", "left").join(feeders, "sink_table", "left")
        .select(
            "sink_table", "families",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
            F.coalesce("source_tables", F.array().cast("array<string>")).alias("source_tables"),
        )
    )


# ---- row and cell reports ---------------------------------------------------

# Parts over which the puts of one row are dealt where they meet its deletes.
HOT_ROW_PARTS = 16


def _put_records(log: SyncLog, changes: DataFrame | None = None) -> DataFrame:
    """Applicable puts as cells with ts, plus stored cells (seq BASE_SEQ, no ts)."""
    puts = (log.applicable if changes is None else changes).where(~is_delete(F.col("type")))
    cells = puts.select("seq", "sink_table", "row_key", "ts", F.explode(C.cell_entries()).alias("c")).select(
        "seq", "sink_table", "row_key", "c.family", "c.qualifier", "c.value", "ts",
        F.lit(False).alias("is_base"),
    )
    if log.dim_cells is not None:
        base = log.dim_cells.select(
            F.lit(BASE_SEQ).alias("seq"), *C.CELL_KEY, "value", F.lit(None).cast("bigint").alias("ts"),
            F.lit(True).alias("is_base"),
        )
        cells = base.unionByName(cells)
    return cells


def _row_deletes(log: SyncLog, changes: DataFrame | None = None) -> DataFrame:
    return (
        (log.applicable if changes is None else changes).where(is_delete(F.col("type")))
        .groupBy("sink_table", "row_key").agg(F.max("seq").alias("del_seq"))
    )


def _surviving_puts(log: SyncLog, changes: DataFrame | None = None) -> DataFrame:
    """Put cells later than the last delete of their row and not before the last drop, of all
    applicable changes or of those given."""
    puts = _put_records(log, changes)
    drops = broadcast_if_small(bounded(log.last_drops.withColumnRenamed("sink_table", "_dt"), log.last_drops))
    puts = puts.join(drops, F.col("sink_table") == F.col("_dt"), "left").where(
        F.col("drop_seq").isNull() | (F.col("seq") >= F.col("drop_seq"))
    ).drop("_dt", "drop_seq")
    # A busy row's puts are dealt over several parts for the join, so that what reduces them
    # afterwards combines before a shuffle of its own.
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOT_ROW_PARTS - 1)))
    puts = puts.withColumn("_part", F.pmod(F.hash("seq", "qualifier"), F.lit(HOT_ROW_PARTS)))
    return puts.join(_row_deletes(log, changes).withColumn("_part", parts), ["sink_table", "row_key", "_part"], "left").where(
        F.col("del_seq").isNull() | (F.col("seq") > F.col("del_seq"))
    ).drop("_part")


def upsert_dimension_rows(log: SyncLog) -> DataFrame:
    log.require_valid_rules()
    records = log.change_records().where(~F.col("is_delete"))
    return C.apply_changes(log.dim_cells, records, log.last_drops).select(*C.CELL_KEY, "value")


def delete_dimension_rows(log: SyncLog) -> DataFrame:
    """Rows that a delete removed for good, with that delete. Deletes are few: puts and stored
    cells of all other rows are left out before anything is grouped, and no put is taken apart
    into cells, since each writes at least one."""
    log = log.decode_once()
    row = ["sink_table", "row_key"]
    dels = log.applicable.where(is_delete(F.col("type"))).select(*row, "seq")
    puts = log.applicable.where(~is_delete(F.col("type"))).select(*row, "seq")
    if log.dim_cells is not None:
        puts = puts.unionByName(log.dim_cells.select(*row, F.lit(BASE_SEQ).alias("seq")))
    puts = puts.join(broadcast_if_small(dels.select(*row).distinct()), row, "left_semi").groupBy(*row).agg(F.max("seq").alias("put_seq"))
    w = Window.partitionBy("sink_table", "row_key").orderBy(F.col("seq").desc())
    top = dels.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    dd = top.groupBy("sink_table", "row_key").agg(
        F.max("seq").alias("d1"), F.min(F.when(F.col("_rn") == 2, F.col("seq"))).alias("d2")
    )
    drops = broadcast_if_small(bounded(log.last_drops.withColumnRenamed("sink_table", "_dt"), log.last_drops))
    out = dd.join(puts, ["sink_table", "row_key"], "inner").join(drops, F.col("sink_table") == F.col("_dt"), "left")
    drop = F.coalesce(F.col("drop_seq"), F.lit(BASE_SEQ))
    keep = (
        (F.col("d1") > F.col("put_seq")) & (F.col("d1") > drop) & (F.col("put_seq") >= drop)
        & (F.col("d2").isNull() | (F.col("d2") < F.col("put_seq")))
    )
    return out.where(keep).select("sink_table", "row_key", F.col("d1").alias("seq"))


def blanked_cells(log: SyncLog) -> DataFrame:
    log.require_valid_rules()
    log = log.decode_once()
    puts = _put_records(log)
    drops = broadcast_if_small(bounded(log.last_drops.withColumnRenamed("sink_table", "_dt"), log.last_drops))
    puts = puts.join(drops, F.col("sink_table") == F.col("_dt"), "left").where(
        F.col("drop_seq").isNull() | (F.col("seq") >= F.col("drop_seq"))
    )
    w = Window.partitionBy(*C.CELL_KEY).orderBy(F.col("seq").desc())
    top = puts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    pair = top.groupBy(*C.CELL_KEY).agg(
        F.first(F.when(F.col("_rn") == 1, F.struct("seq", "value", "is_base")), ignorenulls=True).alias("w"),
        F.first(F.when(F.col("_rn") == 2, F.struct("seq", "value")), ignorenulls=True).alias("p"),
    )
    out = pair.join(_row_deletes(log), ["sink_table", "row_key"], "left")
    keep = (
        (F.col("w.value") == "") & ~F.col("w.is_base") & F.col("p.seq").isNotNull()
        & (F.col("p.value") != "")
        & (F.col("del_seq").isNull() | (F.col("p.seq") > F.col("del_seq")))
    )
    return out.where(keep).select(
        *C.CELL_KEY, F.col("w.seq").alias("blanked_seq"), F.col("p.value").alias("previous_value")
    )


def out_of_order_overwrites(log: SyncLog) -> DataFrame:
    log.require_valid_rules()
    log = log.decode_once()
    # Latest puts and largest times are the same with copies, so no payload is sorted to remove them.
    copies = log.routed_copies.where(F.col("reason").isNull())
    agg = _surviving_puts(log, copies).groupBy(*C.CELL_KEY).agg(
        F.max("seq").alias("winning_seq"),
        # Apart, since Spark sorts all puts by cell to reduce a struct, but not to reduce numbers.
        F.max_by("ts", "seq").alias("winning_ts"),
        F.max_by("is_base", "seq").alias("is_base"),
        F.max("ts").alias("max_ts"),
    )
    keep = ~F.col("is_base") & F.col("winning_ts").isNotNull() & (F.col("max_ts") > F.col("winning_ts"))
    return agg.where(keep).select(
        *C.CELL_KEY, "winning_seq", "winning_ts", F.col("max_ts").alias("max_earlier_ts")
    )


def stale_rows_after_key_change(log: SyncLog) -> DataFrame:
    log = log.decode_once()
    ups = log.applicable.where(~is_delete(F.col("type"))).select(
        "seq", "sink_table", F.col("row_key").alias("new_row_key"),
        F.try_element_at(F.col("old"), F.col("sink_row_key")).alias("old_row_key"),
    )
    ups = ups.where(F.col("old_row_key").isNotNull() & (F.col("old_row_key") != F.col("new_row_key")))
    rows = log.final_cells.select("sink_table", F.col("row_key").alias("old_row_key")).distinct() \
        .withColumn("old_row_at_end", F.lit(True))
    return ups.join(rows, ["sink_table", "old_row_key"], "left").select(
        "seq", "sink_table", "old_row_key", "new_row_key",
        F.coalesce("old_row_at_end", F.lit(False)).alias("old_row_at_end"),
    )


def cross_database_collisions(log: SyncLog) -> DataFrame:
    ch = log.applicable.where(F.col("database").isNotNull())
    return (
        ch.groupBy("sink_table", "row_key")
        .agg(F.array_sort(F.collect_set("database")).alias("databases"), F.count(F.lit(1)).alias("n_changes"))
        .where(F.size("databases") >= 2)
    )


def key_partition_spread(log: SyncLog) -> DataFrame:
    ch = log.outcomes.where(F.col("outcome").isin("put", "delete"))
    return (
        ch.groupBy("sink_table", "row_key")
        .agg(F.size(F.collect_set("kafka_partition")).cast("bigint").alias("n_partitions"),
             F.count(F.lit(1)).alias("n_changes"))
        .where(F.col("n_partitions") >= 2)
    )


def missing_rule_columns(log: SyncLog) -> DataFrame:
    puts = log.applicable.where(~is_delete(F.col("type"))).select(
        "source_table", "valid_from", seq_rank(F.col("valid_from")).alias("_vk"), "items", "image"
    )
    # The entry without a name stands for the put itself.
    absent = F.array_except(F.col("items"), F.map_keys(F.col("image")))
    counts = (
        puts.select("source_table", "_vk", "valid_from", F.explode(F.concat(F.array(F.lit(None).cast("string")), absent)).alias("qualifier"))
        .groupBy("source_table", "_vk", "qualifier").agg(F.first("valid_from").alias("valid_from"), F.count(F.lit(1)).alias("n"))
    )
    n_puts = F.max(F.when(F.col("qualifier").isNull(), F.col("n"))).over(Window.partitionBy("source_table", "_vk"))
    return (
        counts.withColumn("n_puts", n_puts).where(F.col("qualifier").isNotNull() & (F.col("n") == F.col("n_puts")))
        .select("source_table", "valid_from", "qualifier", "n_puts")
    )


# ---- message-level reports --------------------------------------------------

def sync_outcome_summary(log: SyncLog) -> DataFrame:
    return log.outcomes.groupBy("database", "table", "outcome").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )


def unrouted_source_tables(log: SyncLog) -> DataFrame:
    unrouted = F.when(F.col("outcome") == "no_rule", F.col("seq"))
    tables = log.outcomes.groupBy("database", "table").agg(
        F.count(unrouted).alias("n_messages"), F.min(unrouted).alias("first_seq"), F.max(unrouted).alias("last_seq"),
        F.max(F.col("sink_table").isNotNull()).alias("_routed"),
    )
    # A rule routes a table of every database.
    return (
        tables.withColumn("ever_routed", F.max("_routed").over(Window.partitionBy("table")))
        .where(F.col("n_messages") > 0).drop("_routed")
    )


def dropped_before_rule(log: SyncLog) -> DataFrame:
    sets = (
        log.touches.where((F.col("kind") == "set") & F.col("seq").isNotNull())
        .groupBy("source_table")
        .agg(F.array_sort(F.collect_list(F.struct("seq", "sink_row_key"))).alias("sets"))
        .withColumnRenamed("source_table", "_st")
    )
    rows = log.outcomes.where((F.col("outcome") == "no_rule") & F.col("table").isNotNull())
    joined = rows.join(broadcast_if_small(sets), F.col("table") == F.col("_st"), "inner")
    nxt = F.try_element_at(F.filter(F.col("sets"), lambda x: x["seq"] > F.col("seq")), F.lit(1))
    return (
        joined.withColumn("_next", nxt).where(F.col("_next").isNotNull())
        .select("seq", "table", "type",
                F.try_element_at(F.col("image"), F.col("_next.sink_row_key")).alias("row_key"),
                F.col("_next.seq").alias("rule_seq"))
    )


def duplicate_deliveries(log: SyncLog) -> DataFrame:
    msgs = log.change_messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
    digests = msgs.select("seq", F.sha2("value", 256).alias("digest")).distinct()
    groups = digests.groupBy("digest").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("n_seqs")
    ).where(F.col("n_seqs") >= 2)
    # Only the first message of each repeated payload is parsed, for its table name.
    first = msgs.join(groups, msgs["seq"] == groups["first_seq"]).where(F.sha2("value", 256) == F.col("digest"))
    env = decode_envelope(payload_text(F.col("value")))
    return first.select("first_seq", "last_seq", "n_seqs", env["table"].alias("table")).dropDuplicates(["first_seq"])


def bootstrap_runs(log: SyncLog) -> DataFrame:
    ch = written_once(log.row_changes.where(F.col("type").startswith("bootstrap-")).select("seq", "database", "table", "type"), "bootstrap")
    markers = ch.where(F.col("type").isin("bootstrap-start", "bootstrap-complete")).select(
        "database", "table", "type", "seq"
    )
    w = (Window.partitionBy("database", "table").orderBy(F.desc("seq"))
         .rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        markers.withColumn("complete_seq", F.min(F.when(F.col("type") == "bootstrap-complete", F.col("seq"))).over(w))
        .where(F.col("type") == "bootstrap-start")
        .select("database", "table", F.col("seq").alias("start_seq"), "complete_seq")
    )
    inserts = ch.where(F.col("type") == "bootstrap-insert").select(
        F.col("database").alias("_db"), F.col("table").alias("_tb"), F.col("seq")
    )
    r = broadcast_if_small(runs)
    cond = (
        F.col("_db").eqNullSafe(F.col("database")) & F.col("_tb").eqNullSafe(F.col("table"))
        & (F.col("seq") > F.col("start_seq"))
        & (F.col("complete_seq").isNull() | (F.col("seq") < F.col("complete_seq")))
    )
    counts = inserts.join(r, cond, "inner").groupBy("start_seq").agg(F.count(F.lit(1)).alias("n_rows"))
    return runs.join(counts, "start_seq", "left").select(
        "database", "table", "start_seq", "complete_seq", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def dimension_change_delta(log: SyncLog) -> DataFrame:
    before = log.dim_cells.select(*C.CELL_KEY, F.col("value").alias("old_value")).dropDuplicates(C.CELL_KEY)
    after = log.final_cells.select(*C.CELL_KEY, F.col("value").alias("new_value"))
    j = before.join(after, C.CELL_KEY, "full_outer")
    change = (
        F.when(F.col("old_value").isNull(), F.lit("added"))
        .when(F.col("new_value").isNull(), F.lit("removed"))
        .when(F.col("old_value") != F.col("new_value"), F.lit("changed"))
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *C.CELL_KEY, "change", "old_value", "new_value"
    )


def fact_changes(log: SyncLog) -> DataFrame:
    """Row changes of source tables that no rule ever routes: the fact-layer input."""
    ruled = log.touches.select(F.col("source_table").alias("_st")).distinct()
    return (
        log.images.join(broadcast_if_small(ruled), F.col("table") == F.col("_st"), "left_anti")
        .where(F.col("table").isNotNull())
        .select("seq", "database", "table", "type", "image")
    )


def dimension_history(log: SyncLog) -> DataFrame:
    """Every version of each cell: the value it held from ``valid_from`` (null: before the log)
    up to ``valid_to`` (null: still at the end). A put of the same value goes on with it."""
    log.require_valid_rules()
    # Copies stay until versions are told apart: they put the same value again.
    records = log.all_records.unionByName(C.base_records(log.dim_cells))
    # Latest first, since Spark carries a minimum on from row to row only in frames that begin
    # with the partition; one that ends with it is gone through anew for every row.
    after = Window.partitionBy("sink_table", "row_key").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    deleted = F.min(F.when(F.col("is_delete"), F.col("seq"))).over(after)
    puts = C.with_epochs(records.withColumn("_deleted", deleted).where(~F.col("is_delete")), log.drop_lists)
    puts = puts.withColumn("_gone", F.least("_deleted", "epoch_end"))
    cell = Window.partitionBy(*C.CELL_KEY).orderBy("seq")
    same = F.lag("seq").over(cell).isNotNull() & F.lag("value").over(cell).eqNullSafe(F.col("value")) & F.coalesce(F.lag("_gone").over(cell) > F.col("seq"), F.lit(True))
    starts = puts.withColumn("_same", F.coalesce(same, F.lit(False))).where(~F.col("_same"))
    return starts.select(
        *C.CELL_KEY, "value", F.when(F.col("seq") != BASE_SEQ, F.col("seq")).alias("valid_from"),
        F.least("_gone", F.lead("seq").over(cell)).alias("valid_to"),
    )
