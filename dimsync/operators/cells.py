"""Cells of the dimension tables: puts to cells, and folding changes into a snapshot.

The whole job in one rule: a cell holds the value of its latest put, provided that
put is later than the last delete of its row and not earlier than the last drop of
its table (a row message at the seq of a rule message comes after it). Stored cells
rank before every message.

``apply_changes`` computes that rule with two aggregations that both combine on the
map side, so a hot row (one key can carry a large share of the log) is reduced in
every map task before it is shuffled:

1. records (one per put cell, one per row delete) -> latest per cell / latest delete
   per row, grouped by (sink_table, row_key, family, qualifier, is_delete);
2. the reduced records, now at most one per cell, are clustered by (sink_table,
   row_key), and a cell survives when it is later than its row's latest delete.

Table drops are rule-sized and are applied by a broadcast filter (size checked) before step 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import BASE_SEQ, is_delete
from .sizing import bounded, broadcast_if_small

CELL_KEY = ["sink_table", "row_key", "family", "qualifier"]

RECORD_COLUMNS = ["seq", "sink_table", "row_key", "family", "qualifier", "value", "is_delete"]

RECORD_DDL = ("seq bigint, sink_table string, row_key string, family string, qualifier string, "
              "value string, is_delete boolean")


def cell_entries() -> F.Column:
    """One struct per listed column: (family, qualifier, value text or '')."""
    return F.transform(
        F.col("items"),
        lambda q: F.struct(
            F.col("family").alias("family"),
            q.alias("qualifier"),
            F.coalesce(F.try_element_at(F.col("image"), q), F.lit("")).alias("value"),
        ),
    )


def rows_to_cells(puts: DataFrame) -> DataFrame:
    """(seq, sink_table, row_key, family, qualifier, value) for every listed column of
    every applicable put; missing and null values become ''."""
    return puts.select("seq", "sink_table", "row_key", F.explode(cell_entries()).alias("c")).select(
        "seq", "sink_table", "row_key", "c.family", "c.qualifier", "c.value"
    )


def change_records(applicable: DataFrame) -> DataFrame:
    """Routed, non-rejected changes as records: put cells, and one marker per delete."""
    tomb = F.array(F.struct(
        F.lit(None).cast("string").alias("family"),
        F.lit(None).cast("string").alias("qualifier"),
        F.lit(None).cast("string").alias("value"),
    ))
    deleting = is_delete(F.col("type"))
    entries = F.when(deleting, tomb).otherwise(cell_entries())
    return applicable.select(
        "seq", "sink_table", "row_key", deleting.alias("is_delete"), F.explode(entries).alias("c")
    ).select("seq", "sink_table", "row_key", "c.family", "c.qualifier", "c.value", "is_delete")


def base_records(cells: DataFrame) -> DataFrame:
    """Stored cells as puts that rank before every message."""
    return cells.select(
        F.lit(BASE_SEQ).alias("seq"), *CELL_KEY, "value", F.lit(False).alias("is_delete")
    )


def after_drops(records: DataFrame, drops: DataFrame | None) -> DataFrame:
    """Keep records not earlier than their table's last drop (``drops``: sink_table, drop_seq)."""
    if drops is None:
        return records
    d = broadcast_if_small(bounded(drops.select(F.col("sink_table").alias("_dt"), F.col("drop_seq")), drops))
    return (
        records.join(d, F.col("sink_table") == F.col("_dt"), "left")
        .where(F.col("drop_seq").isNull() | (F.col("seq") >= F.col("drop_seq")))
        .select(*RECORD_COLUMNS)
    )


def reduce_records(records: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Latest record per cell and latest delete per row (map-side combined)."""
    return records.groupBy(*CELL_KEY, *extra_keys, "is_delete").agg(
        F.max("seq").alias("seq"),
        F.max_by("value", "seq").alias("value"),
    )


def surviving_cells(reduced: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Cells later than their row's latest delete; (cell key, extra keys, value, seq)."""
    w = Window.partitionBy("sink_table", "row_key", *extra_keys)
    del_seq = F.max(F.when(F.col("is_delete"), F.col("seq"))).over(w)
    return (
        reduced.withColumn("_del", del_seq)
        .where(~F.col("is_delete") & (F.col("_del").isNull() | (F.col("seq") > F.col("_del"))))
        .select(*CELL_KEY, *extra_keys, "value", "seq")
    )


def with_epochs(records: DataFrame, drop_lists: DataFrame) -> DataFrame:
    """Number each record's table epoch: how many drops of its table lie at or before
    its seq. Epoch k ends at the (k+1)-th drop; the last epoch is the live table."""
    d = broadcast_if_small(bounded(drop_lists.select(F.col("sink_table").alias("_dt"), "drops"), drop_lists))
    return (
        records.join(d, F.col("sink_table") == F.col("_dt"), "left")
        .withColumn("epoch", F.coalesce(F.size(F.filter(F.col("drops"), lambda x: x <= F.col("seq"))), F.lit(0)))
        .withColumn("epoch_end", F.try_element_at(F.col("drops"), F.col("epoch") + 1))
        .drop("_dt", "drops")
    )


def cells_per_epoch(records: DataFrame, drop_lists: DataFrame) -> DataFrame:
    """Cells alive at the end of every table epoch: (cell key, epoch, epoch_end, value, seq).
    ``epoch_end`` is the drop that wipes them, null for the live table."""
    recs = with_epochs(records.select(*RECORD_COLUMNS), drop_lists)
    return surviving_cells(reduce_records(recs, ("epoch", "epoch_end")), ("epoch", "epoch_end"))


def apply_changes(base_cells: DataFrame | None, records: DataFrame, drops: DataFrame | None) -> DataFrame:
    """Fold change records into stored cells. Returns (cell key, value, seq); seq is
    the winning put, ``BASE_SEQ`` for a stored cell that no message replaced."""
    allrec = records.select(*RECORD_COLUMNS)
    if base_cells is not None:
        allrec = base_records(base_cells).unionByName(allrec)
    return surviving_cells(reduce_records(after_drops(allrec, drops)))


def dimension_rows(cells: DataFrame) -> DataFrame:
    """One row per (sink_table, row_key, family) with its cells as a map."""
    return cells.groupBy("sink_table", "row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells")
    )


def dimension_wide_table(cells: DataFrame, sink_table: str, qualifiers: list[str]) -> DataFrame:
    """One dimension table with one column per listed qualifier (null when the row
    has no such cell). ``qualifiers`` come from the rules that name the table."""
    rows = cells.where(F.col("sink_table") == F.lit(sink_table))
    return (
        rows.groupBy("row_key")
        .pivot("qualifier", qualifiers)
        .agg(F.first("value"))
    )
