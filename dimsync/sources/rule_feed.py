"""A rule feed that begins with the live rule table.

The rule table is read while its rules change, so the read may hold old rows next to new ones, and
lack or repeat a row that was renamed meanwhile. The change feed is told apart by two marks: the
position before the read began (``low``) and the one after it ended (``high``). Whatever changed up
to ``low`` is in the read, so only source tables with a change between the marks can be read wrong,
and for those the feed itself has the rule. After ``high`` the feed goes on alone.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import RULE_FIELDS
from ..operators import rules as Q
from ..plans import store


def rules_at(high: int, read: DataFrame, rule_log: DataFrame, low: int) -> DataFrame:
    """The rule of every source table at position ``high``, from a read of the rule table that
    began after ``low`` and ended before ``high``, and the changes between the two."""
    touches = Q.rule_touches(rule_log.where((F.col("seq") > low) & (F.col("seq") <= high)), None)
    touched = touches.select(F.col("source_table").alias("_touched")).distinct()
    unchanged = read.select(*RULE_FIELDS).distinct().join(touched, F.col("source_table").eqNullSafe(F.col("_touched")), "left_anti")
    return unchanged.unionByName(Q.rule_state(touches).select(*RULE_FIELDS))


def start_rule_feed(spark: SparkSession, out: str, position: Callable[[], int],
                    read_rules: Callable[[], DataFrame], feed: Callable[[], DataFrame]) -> DataFrame:
    """The rules as snapshot events (op ``r``, without ``seq``), then every later change, in the
    columns of ``rule_change_log``.

    ``position`` tells the feed's latest position, ``read_rules`` reads the rule table (see
    ``rule_preload``) and ``feed`` the messages of the feed so far. The snapshot and its position
    are kept in ``out``: a restart goes on from there and doesn't read the rule table again. A
    start that failed part-way begins anew."""
    mark, snapshot = os.path.join(out, "position.json"), os.path.join(out, "snapshot")
    if not store.exists(spark, mark):
        low = position()
        read_path = os.path.join(out, "read")
        read_rules().write.mode("overwrite").parquet(read_path)
        high = position()
        rules = rules_at(high, spark.read.parquet(read_path), Q.rule_change_log(feed()), low)
        rules.coalesce(1).write.mode("overwrite").parquet(snapshot)
        store.replace_text(spark, mark, json.dumps({"seq": high}))
    high = json.loads(store.read_text(spark, mark))["seq"]
    null = lambda kind, name: F.lit(None).cast(kind).alias(name)
    first = spark.read.parquet(snapshot).select(
        null("bigint", "seq"), F.lit("r").alias("op"), *RULE_FIELDS, null("string", "before_source_table"), null("string", "before_sink_table"))
    return first.unionByName(Q.rule_change_log(feed().where(F.col("seq") > high)))
