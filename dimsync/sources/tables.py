"""Fixed schemas of the sync's inputs and outputs, and readers for a folder of tables.

Every input is read with a declared schema (no inference), so a batch replay and a
stream see the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CHANGE_MESSAGES_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("kafka_partition", IntegerType()),
    StructField("msg_key", StringType()),
    StructField("value", BinaryType()),
    StructField("broker_ts", TimestampType()),
])

RULE_MESSAGES_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("value", StringType()),
    StructField("broker_ts", TimestampType()),
])

RULE_SCHEMA = StructType([
    StructField("source_table", StringType()),
    StructField("sink_table", StringType()),
    StructField("sink_family", StringType()),
    StructField("sink_columns", StringType()),
    StructField("sink_row_key", StringType()),
])

CELL_SCHEMA = StructType([
    StructField("sink_table", StringType()),
    StructField("row_key", StringType()),
    StructField("family", StringType()),
    StructField("qualifier", StringType()),
    StructField("value", StringType()),
])

STORED_CELL_SCHEMA = StructType(CELL_SCHEMA.fields + [StructField("cell_ts", TimestampType())])

REJECT_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("reason", StringType()),
    StructField("value", StringType()),
])

INPUT_SCHEMAS = {
    "change_messages": CHANGE_MESSAGES_SCHEMA,
    "rule_messages": RULE_MESSAGES_SCHEMA,
    "dim_cells": STORED_CELL_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Path of one table in a folder of Parquet tables (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table. Known tables get their declared schema; the rule table
    is read as stored, because its rule is taken by position."""
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
