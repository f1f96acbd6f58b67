"""Stored dimension tables kept current day by day, and the rows that each day changed.

The tables are updated in place (``plans.table_store``): a day adds a run of what its messages
changed, and readers see the tables whole before and after it. Caches and search indexes downstream
follow by replacing the rows that are published for the day.
"""

from __future__ import annotations

import datetime
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import cells as C
from ..operators.sizing import broadcast_if_small
from .replay import SyncLog
from .table_store import Drops, TableStore, drops_frame, with_run

ROW = ["sink_table", "row_key"]
CHANGES = "sink_table string, row_key string, change string, cells map<string,string>"

#: Days after which the runs of the stored tables are merged.
MERGE_DAYS = 7


def days_of(log: SyncLog) -> list[tuple[datetime.date, int]]:
    """Each UTC day with messages of its own, and its first position. Positions decide the order:
    a message with an older broker time than one before it belongs to that one's day."""
    stamps = log.change_messages.select("seq", "broker_ts").unionByName(log.rule_messages.select("seq", "broker_ts"))
    day = F.floor(F.unix_seconds("broker_ts") / 86400).alias("day")
    found = stamps.groupBy(day).agg(F.min("seq").alias("first")).where("day is not null").orderBy(F.desc("day")).collect()
    days, after = [], None
    for number, first in found:
        if after is None or first < after:
            days.append((datetime.date(1970, 1, 1) + datetime.timedelta(days=number), first))
            after = first
    return days[::-1]


def changed_rows(tables: TableStore, manifest: dict, run: str, sizes: dict[int, int], drops: Drops) -> DataFrame:
    """The dimension rows whose cells differ once a written run and the drops of its time are
    applied, with their cells after that. Only the buckets that the run touches are read, and
    for a dropped table those that have it."""
    new = tables.run(run, sizes)
    dropped = F.col("sink_table").isin(list(drops))
    old = tables.records(manifest, sizes).where(~dropped).join(new.select(*ROW).distinct(), ROW, "left_semi")
    if drops:
        old = old.unionByName(tables.records(manifest).where(dropped))
    records = old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    for name, known in (("_before", manifest["drops"]), ("_after", manifest["drops"] | drops)):
        known = drops_frame(tables.spark, known).withColumnRenamed("drop_seq", name)
        records = records.join(broadcast_if_small(known), "sink_table", "left")

    # One shuffle serves all that follows: every window and group is within a row.
    records = records.repartition(*ROW)
    row = Window.partitionBy(*ROW)

    def standing(counts) -> F.Column:
        """The position of a put that no later delete or drop removes."""
        deleted = F.max(F.when(counts & F.col("is_delete"), F.col("seq"))).over(row)
        return F.when(counts & ~F.col("is_delete") & F.coalesce(F.col("seq") > deleted, F.lit(True)), F.col("seq"))

    reached = lambda drop: F.coalesce(F.col("seq") >= F.col(drop), F.lit(True))
    records = records.select(*C.CELL_KEY, "value", standing(~F.col("new") & reached("_before")).alias("was"), standing(reached("_after")).alias("now"))
    cells = records.groupBy(*C.CELL_KEY).agg(F.max_by("value", "was").alias("was"), F.max_by("value", "now").alias("now"))
    entries = lambda c: F.array_sort(F.collect_list(F.when(F.col(c).isNotNull(), F.struct(F.concat("family", F.lit(":"), "qualifier").alias("k"), F.col(c).alias("v")))))
    rows = cells.groupBy(*ROW).agg(entries("was").alias("was"), entries("now").alias("now")).where("was <> now")
    change = F.when(F.size("was") == 0, "inserted").when(F.size("now") == 0, "deleted").otherwise("updated")
    return rows.select(*ROW, change.alias("change"), F.when(F.size("now") > 0, F.map_from_entries("now")).alias("cells"))


def update_by_day(log: SyncLog, root: str) -> DataFrame:
    """Apply a recorded log to the stored tables, one day after another, and return the rows that
    each day changed. The log is decoded once, into one run for each day."""
    log.require_valid_rules()
    tables = TableStore(log.change_messages.sparkSession, os.path.join(root, "tables"))
    manifest = tables.create(C.base_records(log.dim_cells), day=None)
    days = days_of(log)
    number = F.size(F.filter(F.lit([first for _, first in days]).cast("array<bigint>"), lambda first: first <= F.col("seq"))) - 1
    tables.write_run(manifest, "days", C.reduce_records(log.all_records.withColumn("day", number), ("day",)), "day")
    all_drops = [(r.sink_table, seq) for r in log.drop_lists.collect() for seq in r.drops]
    changes = os.path.join(root, "changes")

    def write_changes(before: dict, day: datetime.date, run: str, sizes: dict[int, int], drops: Drops) -> None:
        changed_rows(tables, before, run, sizes, drops).write.mode("overwrite").parquet(os.path.join(changes, f"day={day}"))

    # A day's rows need the tables before it, which the runs already written tell, and not the
    # results of other days. So the small jobs of the days up to a merge share the cluster.
    with ThreadPoolExecutor(MERGE_DAYS) as pool:
        for start in range(0, len(days), MERGE_DAYS):
            before, begun = manifest, []
            for k, (day, first) in enumerate(days[start:start + MERGE_DAYS], start):
                run, end = f"days/day={k}", days[k + 1][1] if k + 1 < len(days) else None
                sizes = tables.run_sizes(run)
                drops: Drops = {}
                for table, seq in sorted(all_drops, key=lambda d: d[1]):
                    if first <= seq and (end is None or seq < end):
                        drops[table] = seq
                written = pool.submit(inheritable_thread_target(tables.spark)(write_changes), before, day, run, sizes, drops)
                begun.append((written, day, run, sizes, drops))
                before = with_run(before, run, sizes, drops)
            for written, day, run, sizes, drops in begun:
                written.result()
                manifest = tables.add_run(manifest, run, sizes, drops, day=str(day))
            if len(begun) == MERGE_DAYS:
                manifest = tables.merge_runs(f"merged-{day}")
    if not days:
        return tables.spark.createDataFrame([], f"day date, {CHANGES}")
    return tables.spark.read.schema(f"{CHANGES}, day date").parquet(changes).select("day", *ROW, "change", "cells")
