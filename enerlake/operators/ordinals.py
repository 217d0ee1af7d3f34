"""Contiguous row numbers 0..n-1 over a distributed DataFrame.

``row_number()`` over an unpartitioned window moves every row into one task.
Here each row keeps its partition; only a table with one row per partition
(its row count and first id) is gathered, turned into running offsets and
broadcast back. Its size is bounded by the number of partitions, not by the
data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enerlake.session import ensure_checkpoint_dir


def with_row_index(df: DataFrame, name: str = "index") -> DataFrame:
    """Prepend ``name`` numbering the rows 0..n-1 in partition and scan order.

    The input is checkpointed to the shared checkpoint folder first, so the
    numbering pass and the output pass see the same partitions even when
    the input plan is not deterministic or an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.withColumn("_rid", F.monotonically_increasing_id())
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first",
                           F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), on="_pid")
    index = (F.col("_offset") + F.col("_rid") - F.col("_first")).cast("bigint").alias(name)
    return out.select(index, *[F.col(c) for c in df.columns])
