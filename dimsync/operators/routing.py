"""Routing of row changes to rules, row keys, pruning, and per-message outcomes.

The rule side is broadcast: it is configuration, a few versions per source table,
and its size is checked before every broadcast (``broadcast_if_small``). Above the
limit the join stays a shuffle join on the table name, where adaptive execution
splits the partitions of busy tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    RULE_FIELDS,
    column_items,
    first_family,
    in_force,
    is_delete,
    is_marker,
)
from .changelog import is_empty_payload, payload_text, row_image

from .sizing import _ROWS, BROADCAST_RULE_ROWS, broadcast_if_small, known_rows


def _rule_side(rules: DataFrame) -> DataFrame:
    cols = [F.col(f).alias(f"r_{f}") for f in RULE_FIELDS]
    extra = [F.col(c).alias(f"r_{c}") for c in ("valid_from", "valid_to") if c in rules.columns]
    out = rules.select(*cols, *extra)
    if known_rows(rules) is not None:
        setattr(out, _ROWS, known_rows(rules))
    return out


def _unprefix(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(c[2:]) if c.startswith("r_") else F.col(c) for c in df.columns])


def route_fixed(images: DataFrame, rules: DataFrame, how: str = "inner",
                max_rows: int = BROADCAST_RULE_ROWS) -> DataFrame:
    """Join changes to a fixed rule set on ``table = source_table`` (exact, case-sensitive)."""
    r = broadcast_if_small(_rule_side(rules), max_rows)
    return _unprefix(images.join(r, F.col("table") == F.col("r_source_table"), how))


def route_as_of(images: DataFrame, versions: DataFrame, how: str = "inner",
                max_rows: int = BROADCAST_RULE_ROWS) -> DataFrame:
    """Join each change to the rule version in force at its seq (valid_from <= seq < valid_to)."""
    r = broadcast_if_small(_rule_side(versions), max_rows)
    cond = (F.col("table") == F.col("r_source_table")) & in_force(
        F.col("r_valid_from"), F.col("r_valid_to"), F.col("seq")
    )
    return _unprefix(images.join(r, cond, how))


def row_key(image: Column, key_column: Column) -> Column:
    """Text of the image's key column, read before pruning; null when absent."""
    return F.try_element_at(image, key_column)


def pruned_image(type_col: Column, image: Column, items: Column) -> Column:
    """Put images keep exactly the listed keys; delete images stay whole."""
    kept = F.map_filter(image, lambda k, v: F.array_contains(items, k))
    return F.when(is_delete(type_col), image).otherwise(kept)


def reject_reason(image: Column, key: Column) -> Column:
    """Why a routed change cannot be applied, or null."""
    return (
        F.when(image.isNull(), F.lit("missing_image"))
        .when(key.isNull() | (key == ""), F.lit("missing_row_key"))
    )


def annotate_routed(routed: DataFrame) -> DataFrame:
    """Add row_key, family, items (column list) and reason to routed changes."""
    return (
        routed.withColumn("row_key", row_key(F.col("image"), F.col("sink_row_key")))
        .withColumn("family", first_family(F.col("sink_family")))
        .withColumn("items", column_items(F.col("sink_columns")))
        .withColumn("reason", reject_reason(F.col("image"), F.col("row_key")))
    )


def classify_messages(decoded_all: DataFrame, versions: DataFrame,
                      max_rows: int = BROADCAST_RULE_ROWS) -> DataFrame:
    """One row per message with its outcome, first match wins:
    empty, rejected (malformed_json), marker, no_rule, rejected (missing_image or
    missing_row_key), delete, put.

    ``decoded_all`` holds every message (empty ones too) with envelope fields."""
    base = decoded_all.withColumn(
        "image", row_image(F.col("type"), F.col("data"), F.col("old"))
    )
    routable = F.coalesce(F.col("is_object"), F.lit(False)) & ~is_marker(F.col("type"))
    # Only routable rows can match a rule; the others keep null rule columns.
    r = broadcast_if_small(_rule_side(versions), max_rows)
    cond = (
        routable.eqNullSafe(F.lit(True))
        & (F.col("table") == F.col("r_source_table"))
        & in_force(F.col("r_valid_from"), F.col("r_valid_to"), F.col("seq"))
    )
    joined = _unprefix(base.join(r, cond, "left"))
    joined = annotate_routed(joined)
    routed = F.col("source_table").isNotNull()
    outcome = (
        F.when(F.col("empty"), F.lit("empty"))
        .when(~F.col("is_object"), F.lit("rejected"))
        .when(is_marker(F.col("type")), F.lit("marker"))
        .when(~routed, F.lit("no_rule"))
        .when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(is_delete(F.col("type")), F.lit("delete"))
        .otherwise(F.lit("put"))
    )
    reason = (
        F.when(F.col("empty"), F.lit(None).cast("string"))
        .when(~F.col("is_object"), F.lit("malformed_json"))
        .when(routed, F.col("reason"))
    )
    return (
        joined.withColumn("outcome", outcome)
        .withColumn("reason", reason)
        .withColumn("sink_table", F.when(routed, F.col("sink_table")))
    )


def decode_all(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message with its text (null when empty) and envelope fields."""
    from .changelog import decode_texts

    texts = messages.select(
        "seq", *keep,
        is_empty_payload(F.col("value")).alias("empty"),
        F.when(~is_empty_payload(F.col("value")), payload_text(F.col("value"))).alias("text"),
    )
    return decode_texts(texts, keep=("empty",) + tuple(keep))
