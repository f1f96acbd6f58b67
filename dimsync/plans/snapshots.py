"""Merging a batch of changes into the dimension tables as they stood before it.

A batch (the messages with lo < seq <= hi) is routed by the rules in force at each message's own
seq and reduced to its latest put per cell and latest delete per row. With the table drops that it
causes it is applied to a snapshot, whose cells rank before every message of the batch, or becomes
a run of a table store.
"""

from __future__ import annotations

import os
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cells as C
from ..operators import lifecycle as T
from ..sources.tables import CELL_SCHEMA
from .replay import SyncLog
from .table_store import TableStore


def snapshot_path(root: str, version: int) -> str:
    return os.path.join(root, "snapshots", f"v={version}")


def write_snapshot(cells: DataFrame, root: str, version: int) -> str:
    path = snapshot_path(root, version)
    cells.select(*C.CELL_KEY, "value").write.mode("overwrite").partitionBy("sink_table").parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CELL_SCHEMA).parquet(path).select(*C.CELL_KEY, "value")


def batch_log(log: SyncLog, lo: int | None, hi: int | None) -> SyncLog:
    """Row messages in (lo, hi]; rule messages up to hi, so routing sees the rules in force."""
    rows = log.change_messages
    rules = log.rule_messages
    if lo is not None:
        rows = rows.where(F.col("seq") > F.lit(lo))
    if hi is not None:
        rows = rows.where(F.col("seq") <= F.lit(hi))
        rules = rules.where(F.col("seq") <= F.lit(hi))
    return SyncLog(rows, log.rule_table, rules, None, preload=log.preload)


def batch_changes(blog: SyncLog, lo: int | None) -> tuple[DataFrame, DataFrame]:
    """(reduced records, drops) of one batch; drops are those with seq above ``lo``."""
    blog.require_valid_rules()
    records = C.reduce_records(blog.change_records())
    drops = blog.table_events.where(F.col("action") == T.DROP)
    if lo is not None:
        drops = drops.where(F.col("seq") > F.lit(lo))
    drops = drops.groupBy("sink_table").agg(F.max("seq").alias("drop_seq"))
    return records, drops


def apply_batch(log: SyncLog, snapshot: DataFrame | str, lo: int, hi: int) -> DataFrame:
    """The snapshot at ``lo`` with the messages in (lo, hi] merged in."""
    if isinstance(snapshot, str):
        snapshot = read_snapshot(log.change_messages.sparkSession, snapshot)
    records, drops = batch_changes(batch_log(log, lo, hi), lo)
    return C.apply_changes(snapshot, records.select(*C.RECORD_COLUMNS), drops).select(*C.CELL_KEY, "value")


def refresh_all(log: SyncLog, root: str, n_batches: int) -> DataFrame:
    """Cut the log into ``n_batches`` seq ranges and fold each into the stored tables, which
    readers see whole after every batch; return all cells after the last one."""
    tables = TableStore(log.change_messages.sparkSession, root)
    manifest = tables.create(C.base_records(log.dim_cells))
    row = log.change_messages.select("seq").unionByName(log.rule_messages.select("seq")) \
        .agg(F.min("seq").alias("a"), F.max("seq").alias("b")).first()
    if row.a is None:
        return tables.cells()
    lo, hi = row.a - 1, row.b
    cuts = [lo + (hi - lo) * i // n_batches for i in range(n_batches + 1)]
    for i, (after, last) in enumerate(pairwise(cuts)):
        records, drops = batch_changes(batch_log(log, after, last), after)
        sizes = tables.write_run(manifest, f"batch-{i}", records)
        tables.add_run(manifest, f"batch-{i}", sizes, {r.sink_table: r.drop_seq for r in drops.collect()})
        manifest = tables.merge_runs(f"merged-{i}")
    return tables.cells()
