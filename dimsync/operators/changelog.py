"""Row-change path before routing: payload text, envelope decode, markers, row image."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_delete, is_marker
from pyspark.sql.types import StructType

from ..functions.json_text import ENVELOPE_TYPE, decode_arrow_batches


def payload_text(value: F.Column) -> F.Column:
    """Payload bytes as UTF-8 text; each ill-formed sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_empty_payload(value: F.Column) -> F.Column:
    return value.isNull() | (F.length(value) == 0)


def drop_empty_messages(messages: DataFrame) -> DataFrame:
    """(seq, text) for every payload at least one byte long; null and empty ones go."""
    return (
        messages.where(~is_empty_payload(F.col("value")))
        .select("seq", payload_text(F.col("value")).alias("text"))
    )


def invalid_utf8_messages(messages: DataFrame) -> DataFrame:
    """Payloads that are not well-formed UTF-8, with the repaired text the sync uses."""
    return (
        messages.where(~is_empty_payload(F.col("value")))
        .where(~F.is_valid_utf8(F.col("value").cast("string")))
        .select("seq", payload_text(F.col("value")).alias("text"))
    )


def decode_texts(texts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode (seq, text) into envelope fields; ``is_object`` false marks malformed text.

    The JSON parse runs once per message in Arrow batches (``mapInArrow``)."""
    inp = spread(texts.select("seq", "text", *keep))
    schema = StructType(inp.schema.fields + ENVELOPE_TYPE.fields)
    return inp.mapInArrow(decode_arrow_batches, schema)


def spread(df: DataFrame) -> DataFrame:
    """Spread a log read in fewer splits than the cluster has cores (one large file,
    say) before the per-message parse; a log of many files passes unchanged."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    # From the files' number and size: asking for the partitions would run a shuffle before them.
    split = df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if max(len(df.inputFiles()), size // split) < cores:
        return df.repartition(cores)
    return df


def row_change_log(decoded: DataFrame) -> DataFrame:
    """One row change per well-formed message: database, table, type, data, old."""
    return decoded.where(F.col("is_object")).select(
        "seq", "database", "table", "type", "data", "old"
    )


def drop_bootstrap_markers(changes: DataFrame) -> DataFrame:
    """Remove bootstrap start and end markers; bootstrap rows and null types stay."""
    return changes.where(~is_marker(F.col("type")))


def row_image(type_col: F.Column, data: F.Column, old: F.Column) -> F.Column:
    """A delete's image is ``old`` when present, else ``data``; any other type uses ``data``."""
    return F.when(is_delete(type_col), F.coalesce(old, data)).otherwise(data)


def select_row_image(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(seq, database, table, type, image) for every non-marker change; ``keep``
    names further columns to carry along."""
    return drop_bootstrap_markers(changes).select(
        "seq", "database", "table", "type",
        row_image(F.col("type"), F.col("data"), F.col("old")).alias("image"),
        *keep,
    )
