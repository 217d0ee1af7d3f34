"""Unions of date ranges per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The union of all ``first`` to ``last`` days of each key, as few ranges as possible; null keys count as equal.

    A range that ends the day before it starts covers nothing, but keeps its
    start in the result. Equal ranges are dropped first, so a key's rows are
    bounded by the calendar however often a range was reported.
    """
    by_key = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.select(*keys, "first", "last").distinct()
            .withColumn("_new", F.coalesce(F.col("first") > F.date_add(reached, 1), F.lit(True)).cast("int"))
            .withColumn("_part", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_part").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_part"))


def first_missing_day(merged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The first day of each key, from its earliest ``first`` on, that no range covers, in ``missing``."""
    earliest = F.min(F.struct("first", "last"))
    return merged.groupBy(*keys).agg(earliest.alias("_r")).select(*keys, F.date_add("_r.last", 1).alias("missing"))
