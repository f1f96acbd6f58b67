"""Results over the source tables themselves, whether or not a rule routes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_delete, is_marker
from ..functions.json_text import decode_source_row
from ..operators import changelog as L
from ..operators import cells as C
from ..operators.routing import route_fixed, annotate_routed
from .replay import SyncLog

SOURCE_ROW = ["database", "table", "pk"]

#: Tasks that share the changes of one source row.
BUSY_ROW_PARTS = 16


def delivery_lag(messages: DataFrame) -> DataFrame:
    """Seconds between a change's commit and its arrival, by hour of arrival and source table.
    Only whole commit times of up to 12 digits count."""
    texts = messages.where(F.length("value") > 0).select("seq", "broker_ts", L.payload_text(F.col("value")).alias("text"))
    arrival = F.unix_seconds("broker_ts")
    lags = (
        L.decode_texts(texts, keep=("broker_ts",))
        .where(F.col("ts_text").rlike(r"^-?[0-9]{1,12}\z"))
        .select("seq", F.timestamp_seconds(F.floor(arrival / 3600) * 3600).alias("hour"), "database", "table",
                (arrival - F.col("ts")).alias("lag"))
        .dropDuplicates(["seq"])
    )
    return lags.groupBy("hour", "database", "table").agg(
        F.count("*").alias("n_messages"),
        F.expr("percentile_disc(0.5) within group (order by lag)").cast("bigint").alias("median_lag"),
        F.expr("percentile_disc(0.95) within group (order by lag)").cast("bigint").alias("p95_lag"),
        F.max("lag").alias("max_lag"),
    )


def source_table_mirror(messages: DataFrame) -> DataFrame:
    """The rows of every source table at the end of the log: ``image`` has the latest text of each
    column written since the row was last removed, ``last_seq`` is the latest write.

    A row is known by the producer key. A delete removes it; so does a change of its key, which
    arrives under the new key. Each change becomes one entry per column. Entries are dealt before they
    are reduced, so that no task sorts all entries of a large file, and a busy row goes to several
    tasks."""
    texts = messages.where(F.length("value") > 0).select("seq", "msg_key", L.payload_text(F.col("value")).alias("text"))
    changes = (
        L.decode_texts(texts, keep=("msg_key",))
        .where(F.col("is_object") & ~is_marker(F.col("type")))
        .select("seq", "type", "data", "old", decode_source_row("msg_key").alias("row"))
        .where(F.col("row.pk").isNotNull())
    )
    pk = F.col("row.pk")
    former = F.try_element_at("old", F.col("row.column"))

    def entry(kind: str, key=pk, column=None, value=None):
        none = F.lit(None).cast("string")
        return F.struct(F.lit(kind).alias("kind"), key.alias("pk"), (none if column is None else column).alias("column"),
                        (none if value is None else value).alias("value"))

    columns = F.transform(F.map_entries("data"), lambda e: entry("column", column=e["key"], value=e["value"]))
    moved = F.when(former != pk, F.array(entry("removal", former))).otherwise(F.array())
    entries = (
        F.when(is_delete(F.col("type")), F.array(entry("removal")))
        .when(F.col("data").isNotNull(), F.concat(columns, F.array(entry("write")), moved))
    )
    found = (
        changes.select("seq", "row.database", "row.table", F.explode(entries).alias("e"))
        .select("seq", "database", "table", "e.*", F.pmod(F.hash("seq"), F.lit(BUSY_ROW_PARTS)).alias("part"))
    )
    latest = [F.max("seq").alias("seq"), F.max_by("value", "seq").alias("value")]
    parts = found.repartition(*SOURCE_ROW, "part").groupBy(*SOURCE_ROW, "part", "kind", "column").agg(*latest)
    latest = parts.repartition(*SOURCE_ROW).groupBy(*SOURCE_ROW, "kind", "column").agg(*latest)
    column = F.when(F.col("kind") == "column", F.struct("column", "value", "seq"))
    rows = latest.groupBy(*SOURCE_ROW).agg(
        F.max(F.when(F.col("kind") == "removal", F.col("seq"))).alias("removed"),
        F.max(F.when(F.col("kind") == "write", F.col("seq"))).alias("last_seq"),
        F.collect_list(column).alias("columns"),
    )
    kept = F.filter("columns", lambda c: F.col("removed").isNull() | (c["seq"] > F.col("removed")))
    image = F.map_from_entries(F.transform(kept, lambda c: F.struct(c["column"], c["value"])))
    present = F.col("last_seq").isNotNull() & (F.col("removed").isNull() | (F.col("last_seq") > F.col("removed")))
    return rows.where(present).select(*SOURCE_ROW, image.alias("image"), "last_seq")


def dimension_refill(log: SyncLog) -> DataFrame:
    """Every cell of the sync, and those that it lacks although the log has them: their changes
    came before their rule, or a rule change emptied their table. The latter come from a replay
    of the whole log under the rules in force at the end. Rows that the sync deleted after the
    put of a replayed cell stay deleted."""
    log = log.decode_once()
    synced = log.final_cells.withColumn("refilled", F.lit(False))
    routed = annotate_routed(route_fixed(log.image_copies, log.rules_at_end))
    replayed = C.apply_changes(None, C.change_records(routed.where(F.col("reason").isNull())), None)
    deletes = log.all_records.where("is_delete").groupBy("sink_table", "row_key").agg(F.max("seq").alias("_deleted"))
    lacking = (
        replayed.join(synced, C.CELL_KEY, "left_anti")
        .join(deletes, ["sink_table", "row_key"], "left")
        .where(F.col("_deleted").isNull() | (F.col("_deleted") < F.col("seq")))
    )
    return synced.unionByName(lacking.select(*C.CELL_KEY, "value", F.lit(True).alias("refilled")))


#: What a lease contract refers to: result column, the contract's column, the dimension table.
CONTRACT_LOOKUPS = [
    ("lessee", "lessee_id", "dim_lessee"),
    ("asset", "asset_id", "dim_asset"),
    ("plan", "plan_code", "dim_product_plan"),
    ("sales_rep", "sales_rep_id", "dim_sales_rep"),
]


def fact_enrichment(log: SyncLog) -> DataFrame:
    """Each change of a lease contract with the dimension rows that it refers to, as they stood
    when it arrived: a map from ``family:qualifier`` to value, null where there is no such row.

    A reference meets the versions of its row's cells; adaptive execution splits busy rows."""
    from .reports import dimension_history

    log = log.decode_once("lease_contract")
    # Copies are removed among contracts only, and for the references without the images.
    copies = log.image_copies.where(F.col("table") == "lease_contract")
    contracts = copies.select("seq", "database", "type", "image").dropDuplicates(["seq"])
    keys = copies.select(F.col("seq").alias("_seq"), *(F.try_element_at("image", F.lit(column)).alias(name) for name, column, _ in CONTRACT_LOOKUPS))
    references = F.array(*(
        F.struct(F.lit(name).alias("name"), F.lit(table).alias("sink_table"), F.col(name).alias("row_key"))
        for name, _, table in CONTRACT_LOOKUPS
    ))
    references = keys.dropDuplicates(["_seq"]).select("_seq", F.explode(references).alias("r")).select("_seq", "r.*").where("row_key is not null")
    tables = [table for _, _, table in CONTRACT_LOOKUPS]
    history = dimension_history(log).where(F.col("sink_table").isin(tables))
    held = (F.coalesce(F.col("valid_from") <= F.col("_seq"), F.lit(True))) & F.coalesce(F.col("valid_to") > F.col("_seq"), F.lit(True))
    cell = F.struct(F.concat_ws(":", "family", "qualifier").alias("key"), "value")
    found = references.join(history, ["sink_table", "row_key"]).where(held).groupBy("_seq").agg(*(
        F.collect_list(F.when(F.col("name") == name, cell)).alias(name) for name, _, _ in CONTRACT_LOOKUPS
    ))
    maps = [F.when(F.size(name) > 0, F.map_from_entries(name)).alias(name) for name, _, _ in CONTRACT_LOOKUPS]
    return contracts.join(found, F.col("seq") == F.col("_seq"), "left").select("seq", "database", "type", "image", *maps)
