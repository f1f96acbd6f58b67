"""Rule side of the sync: rule change log, the fold into rule versions, rule state.

The rule table is configuration: a few rows per source table, changing rarely. All
of it is computed as small DataFrames (windows over ``source_table``) and joined to
the row path by broadcast, behind a size check.

The fold: the map from source table to rule starts with the preloaded rules (as if
set before every seq). Then, in seq order, op ``r`` or ``c`` sets ``after``; op
``d`` removes ``before``; any other op removes ``before`` and then sets ``after``.
Each event is split into *touches* of one source table, ordered by (seq, step) where
step 0 is a removal and step 1 a set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import (
    RULE_FIELDS,
    column_items,
    family_items,
    has_nonempty,
    safe_table_name,
    seq_rank,
)
from ..functions.json_text import decode_envelope

SET, REMOVE = "set", "remove"


def _fail(message: str, *parts: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), *[F.coalesce(p.cast("string"), F.lit("null")) for p in parts]))


RULE_STRUCT = "struct<source_table:string,sink_table:string,sink_family:string,sink_columns:string,sink_row_key:string>"
RULE_EVENT_SCHEMA = f"struct<op:string,before:{RULE_STRUCT},after:{RULE_STRUCT}>"


def _event_keys(value: Column) -> Column:
    """Top-level keys of a JSON object; null when the text is not one JSON object, or has
    more text after it (which the JVM's JSON reader would overlook)."""
    return F.when(decode_envelope(value)["is_object"], F.json_object_keys(value))


def rule_cdc_source(rule_messages: DataFrame) -> DataFrame:
    """(seq, op, value) per distinct seq; the job fails on a value that is not a JSON
    object with an ``op`` field, since every later rule would be wrong."""
    msgs = rule_messages.dropDuplicates(["seq"])
    keys = _event_keys(F.col("value"))
    bad = ~F.coalesce(F.array_contains(keys, F.lit("op")), F.lit(False))
    op = F.from_json(F.col("value"), RULE_EVENT_SCHEMA)["op"]
    return msgs.select(
        "seq",
        F.when(bad, _fail("malformed rule message at seq ", F.col("seq"))).otherwise(op).alias("op"),
        "value",
    )


def rule_change_log(rule_messages: DataFrame) -> DataFrame:
    """Rules tagged with their op: the five fields from ``before`` for op ``d``,
    otherwise from ``after``; ``before_source_table`` / ``before_sink_table`` from
    ``before``. A value that is not a JSON object, or whose chosen rule is null,
    fails the job. Rule fields are plain strings, so the JVM JSON reader keeps them
    exactly."""
    msgs = rule_messages.dropDuplicates(["seq"]).select(
        "seq", F.from_json(F.col("value"), RULE_EVENT_SCHEMA).alias("ev"), _event_keys(F.col("value")).alias("keys")
    )
    op = F.col("ev.op")
    chosen = F.when(F.coalesce(op == "d", F.lit(False)), F.col("ev.before")).otherwise(F.col("ev.after"))
    bad = F.col("keys").isNull() | chosen.isNull()
    checked_op = F.when(bad, _fail("malformed rule message at seq ", F.col("seq"))).otherwise(op)
    return msgs.select(
        "seq",
        checked_op.alias("op"),
        *[chosen[f].alias(f) for f in RULE_FIELDS],
        F.col("ev.before.source_table").alias("before_source_table"),
        F.col("ev.before.sink_table").alias("before_sink_table"),
    )


def rule_touches(rule_log: DataFrame, preload: DataFrame | None) -> DataFrame:
    """Every set or removal of one source table's rule, with (seq, step) order.

    Columns: source_table, seq (null for a preloaded rule), step, kind, and the rule
    fields (null for removals)."""
    nulls = [F.lit(None).cast("string").alias(f) for f in RULE_FIELDS[1:]]
    op = F.col("op")
    is_set_only = op.isin("r", "c")
    is_delete = op == "d"
    sets = rule_log.where(~F.coalesce(is_delete, F.lit(False))).select(
        F.col("source_table"), F.col("seq"), F.lit(1).alias("step"), F.lit(SET).alias("kind"),
        *[F.col(f) for f in RULE_FIELDS[1:]],
    )
    removes_d = rule_log.where(F.coalesce(is_delete, F.lit(False))).select(
        F.col("source_table"), F.col("seq"), F.lit(0).alias("step"), F.lit(REMOVE).alias("kind"), *nulls,
    )
    removes_u = rule_log.where(~F.coalesce(is_set_only | is_delete, F.lit(False))).select(
        F.col("before_source_table").alias("source_table"), F.col("seq"), F.lit(0).alias("step"),
        F.lit(REMOVE).alias("kind"), *nulls,
    ).where(F.col("source_table").isNotNull())
    out = sets.unionByName(removes_d).unionByName(removes_u)
    if preload is not None:
        pre = preload.select(
            F.col("source_table"), F.lit(None).cast("bigint").alias("seq"), F.lit(1).alias("step"),
            F.lit(SET).alias("kind"), *[F.col(f) for f in RULE_FIELDS[1:]],
        )
        out = pre.unionByName(out)
    return out


def _touch_order() -> Window:
    return Window.partitionBy("source_table").orderBy(seq_rank(F.col("seq")), F.col("step"))


def rule_versions(touches: DataFrame) -> DataFrame:
    """Validity range of every rule version: valid_from is the setting seq (null for
    a preloaded rule), valid_to the seq of the next touch of that source table (null
    if none). A row at s uses the version with valid_from <= s < valid_to.
    ``valid_to_step`` tells whether that next touch is a removal (0) or a set (1), which
    orders it against the two halves of one rule event."""
    w = _touch_order()
    return (
        touches.withColumn("valid_to", F.lead("seq").over(w))
        .withColumn("valid_to_step", F.lead("step").over(w))
        .where(F.col("kind") == SET)
        .select(F.col("seq").alias("valid_from"), "valid_to", *RULE_FIELDS, "kind", "valid_to_step")
    )


def checked_versions(versions: DataFrame) -> DataFrame:
    """Rule versions that may route rows; the job fails when one in force has no
    non-empty family or no non-empty column. A rule without a key rejects its rows instead."""
    items = column_items(F.col("sink_columns"))
    # Guarded by kind: the optimizer may evaluate this before the filter on kind.
    bad = (F.col("kind") == SET) & (
        ~F.coalesce(has_nonempty(family_items(F.col("sink_family"))), F.lit(False))
        | ~F.coalesce(has_nonempty(items), F.lit(False))
    )
    return versions.withColumn(
        "source_table",
        F.when(bad, _fail("rule in force has an empty family or column list: ", F.col("source_table")))
        .otherwise(F.col("source_table")),
    )


def rule_state(touches: DataFrame, cut: int | None = None) -> DataFrame:
    """The rule per source table after the last touch (with seq <= cut when given);
    seq is the setting event, null for a preloaded rule."""
    if cut is not None:
        touches = touches.where(F.col("seq").isNull() | (F.col("seq") <= F.lit(cut)))
    w = Window.partitionBy("source_table").orderBy(seq_rank(F.col("seq")).desc(), F.col("step").desc())
    return (
        touches.withColumn("_rn", F.row_number().over(w))
        .where((F.col("_rn") == 1) & (F.col("kind") == SET))
        .select(*RULE_FIELDS, "seq")
    )


def rule_validation(rule_rows_all: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Errors and hazards of preloaded rules (seq null) and every non-delete rule event."""
    pre = rule_rows_all.select(F.lit("preload").alias("origin"), F.lit(None).cast("bigint").alias("seq"), *RULE_FIELDS)
    feed = rule_log.where(~F.coalesce(F.col("op") == "d", F.lit(False))).select(
        F.lit("feed").alias("origin"), "seq", *RULE_FIELDS
    )
    rules = pre.unionByName(feed)
    items = column_items(F.col("sink_columns"))
    fams = family_items(F.col("sink_family"))
    checks = [
        ("empty_family", ~F.coalesce(has_nonempty(fams), F.lit(False))),
        ("empty_columns", ~F.coalesce(has_nonempty(items), F.lit(False))),
        ("empty_row_key", F.coalesce(F.col("sink_row_key") == "", F.lit(True))),
        ("bad_sink_table", ~safe_table_name(F.col("sink_table"))),
        ("key_not_listed", ~F.coalesce(F.array_contains(items, F.col("sink_row_key")), F.lit(False))),
        ("padded_column", F.coalesce(F.exists(items, lambda x: (F.length(x) == 0) | x.rlike(r"^\s|\s\z")), F.lit(False))),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull()
    )
    found = rules.select("origin", "seq", "source_table", F.explode(problems).alias("problem"))
    dups = (
        rule_rows_all.groupBy("source_table").count().where(F.col("count") > 1)
        .select(F.lit("preload").alias("origin"), F.lit(None).cast("bigint").alias("seq"), "source_table",
                F.lit("duplicate_source_table").alias("problem"))
    )
    return found.unionByName(dups).distinct()


def feed_snapshot(rule_log: DataFrame) -> DataFrame:
    """The ``after`` rules of the first run of snapshot reads in the feed."""
    cut = rule_log.where(~F.coalesce(F.col("op") == "r", F.lit(False))).select(F.min("seq")).scalar()
    return (
        rule_log.where(F.col("op") == "r")
        .where(cut.isNull() | (F.col("seq") < cut))
        .select(*RULE_FIELDS)
    )


def rule_preload_drift(rule_rows_all: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Rules present in only one of the start-up read and the feed's first snapshot."""
    pre = rule_rows_all.select(*RULE_FIELDS).distinct()
    feed = feed_snapshot(rule_log).distinct()
    return (
        pre.subtract(feed).select(F.lit("preload_only").alias("side"), *RULE_FIELDS)
        .unionByName(feed.subtract(pre).select(F.lit("feed_only").alias("side"), *RULE_FIELDS))
    )


def shared_sink_tables(state: DataFrame) -> DataFrame:
    """Sink tables named by the rules of two or more source tables."""
    return (
        state.groupBy("sink_table")
        .agg(
            F.array_sort(F.collect_set("source_table")).alias("source_tables"),
            F.array_sort(F.collect_set("sink_row_key")).alias("row_keys"),
        )
        .where(F.size("source_tables") >= 2)
    )
