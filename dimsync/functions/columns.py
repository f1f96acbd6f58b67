"""Column expressions over rule fields and row images (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank of stored cells that predate the log: before every message.
BASE_SEQ = -(2**63)

# Row-change types that only frame a bootstrap run and carry no row.
MARKER_TYPES = ("bootstrap-start", "bootstrap-complete")

DELETE_TYPE = "delete"

RULE_FIELDS = ("source_table", "sink_table", "sink_family", "sink_columns", "sink_row_key")


def column_items(sink_columns: Column) -> Column:
    """The rule's column list: trailing commas removed, split at every comma,
    items untrimmed and case-sensitive, each item once (first occurrence order)."""
    stripped = F.regexp_replace(sink_columns, r",+\z", "")
    return F.array_distinct(F.split(stripped, ",", -1))


def family_items(sink_family: Column) -> Column:
    """The rule's family list, split at commas, untrimmed."""
    return F.split(sink_family, ",", -1)


def first_family(sink_family: Column) -> Column:
    """Cells go to the first family of the rule."""
    return F.try_element_at(family_items(sink_family), F.lit(1))


def has_nonempty(items: Column) -> Column:
    return F.exists(items, lambda x: F.length(x) > 0)


def seq_rank(seq: Column) -> Column:
    """Order key where a null seq (preloaded rule, stored cell) ranks first."""
    return F.coalesce(seq, F.lit(BASE_SEQ))


def is_marker(type_col: Column) -> Column:
    """Exactly a bootstrap start or end marker; null types are not markers."""
    return F.coalesce(type_col.isin(*MARKER_TYPES), F.lit(False))


def is_delete(type_col: Column) -> Column:
    return F.coalesce(type_col == F.lit(DELETE_TYPE), F.lit(False))


def in_force(valid_from: Column, valid_to: Column, seq: Column) -> Column:
    """A rule version covers position ``seq``: valid_from <= seq < valid_to, open ends unbounded."""
    return (valid_from.isNull() | (valid_from <= seq)) & (valid_to.isNull() | (seq < valid_to))


def safe_table_name(name: Column) -> Column:
    """Sink table names are path and catalog names: ASCII letters, digits, underscores."""
    return F.coalesce(name.rlike(r"^[A-Za-z0-9_]+\z"), F.lit(False))
