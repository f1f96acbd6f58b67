"""Where the sync keeps its results: plain Parquet folders under one output root.

* ``cells/``      every cell, partitioned by ``sink_table``;
* ``tables/``     the live dimension tables with their families, so that an empty
                  table still exists for readers;
* ``rejects/``    messages the sync could not apply, with their reason;
* ``preload/``    the rules read at first start, reused on every restart.

A reader of one dimension table filters ``cells`` on ``sink_table``; partition pruning
then reads only that table's folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ..operators.cells import CELL_KEY
from ..sources.tables import CELL_SCHEMA, REJECT_SCHEMA, RULE_SCHEMA

TABLES_SCHEMA = StructType([
    StructField("sink_table", StringType()),
    StructField("families", ArrayType(StringType())),
])


def cells_path(root: str) -> str:
    return os.path.join(root, "cells")


def write_cells(cells: DataFrame, root: str, mode: str = "overwrite") -> None:
    """Write cells partitioned by sink table (one folder per dimension table).

    The cells arrive clustered by (sink_table, row_key) from the reduction, so every
    task writes at most one file per table and no further shuffle is needed."""
    cells.select(*CELL_KEY, "value").write.mode(mode).partitionBy("sink_table").parquet(cells_path(root))


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    """All cells (fixed schema, so partition values stay text)."""
    return spark.read.schema(CELL_SCHEMA).parquet(cells_path(root)).select(*CELL_KEY, "value")


def read_table_cells(spark: SparkSession, root: str, sink_table: str) -> DataFrame:
    """One dimension table's cells; only its partition folder is read."""
    return read_cells(spark, root).where(F.col("sink_table") == F.lit(sink_table))


def write_tables(tables: DataFrame, root: str, mode: str = "overwrite") -> None:
    tables.select("sink_table", "families").coalesce(1).write.mode(mode).parquet(os.path.join(root, "tables"))


def read_tables(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(TABLES_SCHEMA).parquet(os.path.join(root, "tables"))


def write_rejects(rejects: DataFrame, root: str, mode: str = "overwrite") -> None:
    rejects.select("seq", "reason", "value").write.mode(mode).parquet(os.path.join(root, "rejects"))


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(os.path.join(root, "rejects"))


def preload_path(root: str) -> str:
    return os.path.join(root, "preload")


def read_preload(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RULE_SCHEMA).parquet(preload_path(root))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file in one step: readers find the old text or the new one."""
    write_text(spark, f"{path}.new", text)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    new, old = (jvm.org.apache.hadoop.fs.Path(p) for p in (f"{path}.new", path))
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(old.getFileSystem(conf).getUri(), conf).rename(new, old, overwrite)


def files_below(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """The path and the size of every Parquet file in a folder and those below it."""
    if not exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    files = []
    while found.hasNext():
        status = found.next()
        if (name := status.getPath().toString()).endswith(".parquet"):
            files.append((name, status.getLen()))
    return files
