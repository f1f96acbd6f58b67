"""Dimension table lifecycle: creates and drops caused by rule changes.

Tables in the stored cells exist at start. Before every seq each sink table of the
preloaded rules is created. Then per rule event: ``r``/``c`` create ``after``'s
table (step 1); ``d`` drops ``before``'s table (step 0); any other op drops
``before``'s table, then creates ``after``'s. A create keeps an existing table and
its rows; a drop removes all of its cells, and the table stays (empty) if a rule in
force right after the drop names it. Then it stays until its next drop, wherever that
rule points later. All inputs here are rule-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import family_items, has_nonempty, seq_rank
from .rules import _fail
from .sizing import bounded, broadcast_if_small

CREATE, DROP = "create", "drop"


def _raw_events(rule_log: DataFrame, preload: DataFrame | None) -> DataFrame:
    op = F.col("op")
    is_d = F.coalesce(op == "d", F.lit(False))
    is_rc = F.coalesce(op.isin("r", "c"), F.lit(False))
    fams = family_items(F.col("sink_family"))
    creates = rule_log.where(~is_d).select(
        "seq", F.lit(1).alias("step"), F.lit(CREATE).alias("action"),
        "sink_table", fams.alias("families"),
    )
    drops_d = rule_log.where(is_d).select(
        "seq", F.lit(0).alias("step"), F.lit(DROP).alias("action"),
        "sink_table", F.lit(None).cast("array<string>").alias("families"),
    )
    drops_u = rule_log.where(~is_d & ~is_rc).select(
        "seq", F.lit(0).alias("step"), F.lit(DROP).alias("action"),
        F.col("before_sink_table").alias("sink_table"), F.lit(None).cast("array<string>").alias("families"),
    )
    events = creates.unionByName(drops_d).unionByName(drops_u)
    if preload is not None:
        pre = (
            preload.groupBy("sink_table")
            .agg(F.min_by(family_items(F.col("sink_family")), F.col("source_table")).alias("families"))
            .select(F.lit(None).cast("bigint").alias("seq"), F.lit(1).alias("step"),
                    F.lit(CREATE).alias("action"), "sink_table", "families")
        )
        events = pre.unionByName(events)
    events = events.where(F.col("sink_table").isNotNull())
    bad_create = (F.col("action") == CREATE) & ~F.coalesce(has_nonempty(F.col("families")), F.lit(False))
    return events.withColumn(
        "sink_table",
        F.when(bad_create, _fail("create with no family for table ", F.col("sink_table"))).otherwise(F.col("sink_table")),
    )


def _named_after(drops: DataFrame, versions: DataFrame) -> DataFrame:
    """Per drop, whether a rule in force right after it names its table.

    A drop belongs to the half of its rule message that removes a rule (step 0). In force after
    it is every version set earlier, but for those that ended earlier or in that half; one that
    the setting half (step 1) replaces is still in force."""
    v = bounded(versions.select(
        F.col("sink_table").alias("_vt"), F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vto"),
        F.col("valid_to_step").alias("_vts"),
    ), versions)
    s = F.col("seq")
    set_before = F.col("_vf").isNull() | (F.col("_vf") < s)
    stays = F.col("_vto").isNull() | (F.col("_vto") > s) | ((F.col("_vto") == s) & (F.col("_vts") > F.col("step")))
    joined = drops.join(broadcast_if_small(v), (F.col("sink_table") == F.col("_vt")) & set_before & stays, "left")
    return joined.groupBy("seq", "step", "sink_table").agg(F.max(F.col("_vt").isNotNull()).alias("named"))


def table_events(rule_log: DataFrame, preload: DataFrame | None, base_tables: DataFrame,
                 versions: DataFrame) -> DataFrame:
    """Ordered creates and drops with whether the table ``existed`` just before and ``exists``
    just after. That state is carried from event to event: a create makes a table exist, a drop
    ends it unless a rule in force right after the drop names it, and nothing else changes it.

    Columns: seq, step, action, sink_table, families, existed, exists."""
    events = _raw_events(rule_log, preload)
    drops = events.where(F.col("action") == DROP).select("seq", "step", "sink_table")
    named = _named_after(drops, versions)
    base = bounded(base_tables.select(F.col("sink_table").alias("_bt")).distinct(), base_tables)
    known = (
        events.join(named, ["seq", "step", "sink_table"], "left")
        .join(broadcast_if_small(base), F.col("sink_table") == F.col("_bt"), "left")
        .withColumn("exists", (F.col("action") == CREATE) | F.coalesce("named", F.lit(False)))
    )
    w = Window.partitionBy("sink_table").orderBy(seq_rank(F.col("seq")), F.col("step"))
    existed = F.coalesce(F.lag("exists").over(w), F.col("_bt").isNotNull())
    return known.select("seq", "step", "action", "sink_table", "families", existed.alias("existed"), "exists")


def last_drops(events: DataFrame) -> DataFrame:
    """(sink_table, drop_seq): the last drop of each table; cells before it are gone."""
    return events.where(F.col("action") == DROP).groupBy("sink_table").agg(F.max("seq").alias("drop_seq"))


def drop_lists(events: DataFrame) -> DataFrame:
    """(sink_table, drops): the sorted seqs of every drop of each table."""
    return (
        events.where(F.col("action") == DROP)
        .groupBy("sink_table")
        .agg(F.array_sort(F.collect_set("seq")).alias("drops"))
    )


def latest_families(events: DataFrame) -> DataFrame:
    """(sink_table, families) of every table's latest create."""
    order = F.struct(seq_rank(F.col("seq")).alias("r"), F.col("step").alias("s"))
    return (
        events.where(F.col("action") == CREATE).groupBy("sink_table")
        .agg(F.max_by("families", order).alias("families"))
    )


def live_tables(events: DataFrame, base_tables: DataFrame) -> DataFrame:
    """Tables existing after all events, with the families of their latest create
    (null if never created)."""
    order = F.struct(seq_rank(F.col("seq")).alias("r"), F.col("step").alias("s"))
    last = events.groupBy("sink_table").agg(F.max_by("exists", order).alias("exists"))
    tables = base_tables.select("sink_table").distinct().join(last, "sink_table", "full")
    return tables.where(F.coalesce("exists", F.lit(True))).select("sink_table").join(latest_families(events), "sink_table", "left")
