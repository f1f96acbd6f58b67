"""The routing rule table: loaded once at start, by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import RULE_FIELDS


def read_rules_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read the rule table over JDBC (any driver on the class path)."""
    return spark.read.jdbc(url=url, table=table, properties=properties or {})


def rule_rows(rule_table: DataFrame) -> DataFrame:
    """The first five columns of the rule table, by position, as the five rule fields.

    Later columns (such as a free comment) are ignored; values are copied unchanged.
    """
    first = rule_table.columns[:5]
    return rule_table.select(*[F.col(c).cast("string") for c in first]).toDF(*RULE_FIELDS)


def rule_preload(rule_table: DataFrame) -> DataFrame:
    """Rules read at start: one row per source table listed exactly once.

    A source table listed more than once yields no rule, since a table scan has no
    order to choose one by (``rule_validation`` reports it).
    """
    rows = rule_rows(rule_table)
    w = Window.partitionBy("source_table")
    return (
        rows.withColumn("_n", F.count(F.lit(1)).over(w))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
