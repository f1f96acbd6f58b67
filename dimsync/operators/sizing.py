"""Size checks for the rule-sized side of joins.

The rule side (rules, versions, table events, drops) is configuration: a few rows per
source or sink table. It is broadcast only after its row count is known to be under
``BROADCAST_RULE_ROWS``; above that, joins fall back to a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest rule side (rows) that is broadcast to every task.
BROADCAST_RULE_ROWS = 200_000


_ROWS = "_dimsync_rows"


def materialize_small(df: DataFrame, max_rows: int = BROADCAST_RULE_ROWS) -> DataFrame:
    """Compute a rule-sized DataFrame once: checkpoint it to the shared checkpoint
    folder (cutting its lineage) and read it as one partition, so windows and joins
    over rule-sized frames need no shuffle. Its row count is kept for the broadcast
    size check; a frame over ``max_rows`` keeps its partitions."""
    from ..session import work_dir

    work_dir(df.sparkSession)
    cp = df.checkpoint(eager=True)
    n = cp.count()
    out = cp.coalesce(1) if n <= max_rows else cp
    setattr(out, _ROWS, n)
    return out


def known_rows(df: DataFrame) -> int | None:
    """Known bound on the rows of a frame (from ``materialize_small`` or ``bounded``)."""
    return getattr(df, _ROWS, None)


def bounded(df: DataFrame, *parents: DataFrame) -> DataFrame:
    """Mark ``df`` as having at most the rows of its parents together; a frame made by
    filtering, projecting or grouping rule-sized frames stays rule-sized."""
    bounds = [known_rows(p) for p in parents]
    if bounds and all(b is not None for b in bounds):
        setattr(df, _ROWS, sum(bounds))
    return df


def small_frame(spark: SparkSession, rows: pa.Table) -> DataFrame:
    """Rule-sized rows that the driver holds, as a DataFrame of known size."""
    df = spark.createDataFrame(rows)
    setattr(df, _ROWS, rows.num_rows)
    return df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_RULE_ROWS) -> DataFrame:
    """Broadcast a rule-sized DataFrame after checking that it is rule-sized."""
    n = known_rows(df)
    if n is None:
        n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again, for frames of any size that a result
    uses more than once."""
    from ..session import run_folder

    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
