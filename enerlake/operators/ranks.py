"""Exact positions and quantiles within groups of any size.

Rows are sorted across range partitions, so a group that is larger than a
task's memory is spread over many tasks. Only the number of rows of each group
in each partition is brought together, to tell where every partition starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enerlake.session import ensure_checkpoint_dir


def with_positions(rows: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds ``position`` (from 0, in ascending ``order``, nulls first) and ``group_rows``, the size of the group.

    Rows that tie in ``order`` get different positions; name enough columns to
    tell rows apart where it matters which one comes first. Null groups count.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = rows.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = placed.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_part").alias("_p"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                           F.sum("_n").over(Window.partitionBy(*groups)).alias("group_rows"))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]
    within = F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*order)) - 1
    return (placed.withColumn("_within", within).join(starts, [*same, F.col("_part") == F.col("_p")])
            .select(*rows.columns, (F.col("_start") + F.col("_within")).alias("position"), "group_rows"))


def exact_quantiles(rows: DataFrame, groups: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """The quantiles of each group's non-null values: the group columns, ``share`` and ``quantile``.

    Between two values the quantile lies on the straight line, so 0.5 gives the
    mean of the two middle ones for an even count. Groups without values give no rows.
    """
    found = with_positions(rows.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v")), groups, ["_v"])
    parts = []
    for share in shares:
        at = F.lit(float(share)) * (F.col("group_rows") - 1)
        weight = F.greatest(1 - F.abs(F.col("position") - at), F.lit(0.0))
        parts.append(F.struct(F.lit(float(share)).alias("share"), weight.alias("weight")))
    return (found.select(*groups, "_v", F.inline(F.array(*parts))).where("weight > 0")
            .groupBy(*groups, "share").agg(F.sum(F.col("_v") * F.col("weight")).alias("quantile")))
