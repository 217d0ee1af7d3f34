"""Stored tables that stay whole whenever a job is stopped.

Every write goes to a new folder below the table's. A record of it, a single
small file, is written last and makes it count: rows without a record are
never read, and a run repeated after a stop simply writes them again. A write
may add rows, or replace whole units of a table, such as months or days; then
the record lists the units, and of each unit only the latest write is read.
Earlier folders stay until their owner removes them. One job at a time may
write to a table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from enerlake.tables import read_if_exists

RECORDS = "_records"


def in_units(units: Sequence[str], values: Iterable[Row]) -> Column:
    """Whether a row's ``units`` are among ``values``; a plain filter, so that scans leave out other partitions."""
    *outer, last = units
    grouped: dict[tuple, list] = {}
    for row in values:
        grouped.setdefault(tuple(row[u] for u in outer), []).append(row[last])
    found = F.lit(False)
    for key, inner in grouped.items():
        hit = F.col(last).isin([v for v in inner if v is not None])
        hit = F.coalesce(hit, F.lit(False)) | (F.col(last).isNull() if None in inner else F.lit(False))
        found = found | reduce(lambda a, b: a & b, [F.col(u).eqNullSafe(F.lit(v)) for u, v in zip(outer, key)], hit)
    return found


def latest_records(spark: SparkSession, path: str, units: Sequence[str]) -> DataFrame | None:
    """The latest record of each unit: ``run`` and what else was recorded of it."""
    records = read_if_exists(spark, os.path.join(path, RECORDS))
    if records is None:
        return None
    rest = [c for c in records.columns if c not in units]
    return records.groupBy(*units).agg(F.max(F.struct("version", *[c for c in rest if c != "version"])).alias("_r")).select(*units, "_r.*")


def _run_rows(spark: SparkSession, path: str, runs: Iterable[str]) -> DataFrame:
    return spark.read.option("basePath", path).parquet(*[os.path.join(path, f"run={run}") for run in sorted(runs)])


def _write(spark: SparkSession, path: str, rows: DataFrame, parts: Sequence[str]) -> tuple[str, DataFrame | None]:
    run = f"r{uuid.uuid4().hex}"
    folder = os.path.join(path, f"run={run}")
    if parts:
        rows.hint("rebalance", *parts).write.partitionBy(*parts).parquet(folder)
    else:
        rows.write.parquet(folder)
    written = read_if_exists(spark, folder)
    if written is None:
        return run, None
    return run, written.select(*[F.col(c).cast(rows.schema[c].dataType).alias(c) for c in rows.columns])


def _record(spark: SparkSession, path: str, entries: DataFrame, run: str) -> None:
    records = read_if_exists(spark, os.path.join(path, RECORDS))
    before = None if records is None else records.agg(F.max("version")).first()[0]
    version = F.lit(0 if before is None else before + 1).cast("bigint")
    # A single file appears at once or not at all.
    (entries.withColumns({"run": F.lit(run), "version": version}).coalesce(1)
     .write.mode("append").parquet(os.path.join(path, RECORDS)))


def add_rows(spark: SparkSession, path: str, rows: DataFrame, parts: Sequence[str] = ()) -> DataFrame:
    """Add ``rows`` to the table, in partitions by ``parts``; returns them as stored."""
    run, written = _write(spark, path, rows, parts)
    if written is None or written.isEmpty():
        return spark.createDataFrame([], rows.schema)
    _record(spark, path, spark.range(1).select(), run)
    return written


def replace_units(spark: SparkSession, path: str, rows: DataFrame, units: Sequence[str],
                  touched: DataFrame | None = None) -> DataFrame:
    """Replace what is stored of the units that ``rows`` has; returns the new rows as stored.

    Units are partitions of the table. With ``touched`` they are not; it lists
    the units, also those of which nothing is left, and its further columns
    are kept in the record.
    """
    run, written = _write(spark, path, rows, units if touched is None else ())
    if touched is None and written is not None:
        touched = written.select(*units).distinct()
    if touched is not None and not touched.isEmpty():
        _record(spark, path, touched, run)
    return spark.createDataFrame([], rows.schema) if written is None else written


def runs_of(spark: SparkSession, path: str) -> set[str]:
    """The names of all recorded writes."""
    records = read_if_exists(spark, os.path.join(path, RECORDS))
    return set() if records is None else {r["run"] for r in records.select("run").distinct().collect()}


def added_rows(spark: SparkSession, path: str, runs: set[str] | None = None) -> DataFrame | None:
    """All rows added to the table, or those of the given ``runs``, with the column ``run``; None if there are none."""
    runs = runs_of(spark, path) if runs is None else runs
    return _run_rows(spark, path, runs) if runs else None


def current_rows(spark: SparkSession, path: str, units: Sequence[str]) -> DataFrame | None:
    """The rows of a table written with ``replace_units``; None if nothing was stored yet."""
    records = read_if_exists(spark, os.path.join(path, RECORDS))
    if records is None:
        return None
    every = records.select("run", "version", *units).collect()  # bounded by the units, such as days, and the writes
    latest: dict[tuple, int] = {}
    for r in every:
        key = tuple(r[u] for u in units)
        latest[key] = max(latest.get(key, -1), r["version"])
    replaced: dict[str, list[Row]] = {}
    used = set()
    for r in every:
        if r["version"] == latest[tuple(r[u] for u in units)]:
            used.add(r["run"])
        else:
            replaced.setdefault(r["run"], []).append(r)
    found = _run_rows(spark, path, used)
    found = found.select(*[F.col(c).cast(records.schema[c].dataType).alias(c) if c in units else F.col(c) for c in found.columns])
    for run, values in replaced.items():
        if run in used:
            found = found.where((F.col("run") != run) | ~in_units(units, values))
    return found.drop("run")
