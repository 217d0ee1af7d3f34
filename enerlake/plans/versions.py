"""Current versions of the delivered daily tables and of yearly indicators.

Deliveries overlap: files are loaded twice and rows are revised with a later
``loaded_at``. The current table keeps one row per business key, the last
write winning, and is the same whatever order the rows arrived in.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.functions.time import month_key
from enerlake.operators.versions import latest_per_key
from enerlake.stored import current_rows, in_units, replace_units

TARIFF_KEY = ["municipality", "sector", "fare", "dataDate"]
# Tie-break order after the key, greatest first: when loaded, which file,
# then the figures and the names.
TARIFF_ORDER = ["loaded_at", "source_file", "sumEnergy_kWh", "sumContracts", "province", "community"]
TARIFF_COLUMNS = ["dataDate", "municipality", "sector", "fare", "community", "province",
                  "sumContracts", "sumEnergy_kWh", "source_file", "loaded_at"]

SELF_KEY = ["dataDate", "province", "selfConsumption"]
SELF_ORDER = ["loaded_at", "source_file", "sumContracts", "sumPower_kW", "sumPouredEnergy_kWh", "community"]
SELF_COLUMNS = ["dataDate", "province", "selfConsumption", "community", "sumPower_kW",
                "sumPouredEnergy_kWh", "sumContracts", "source_file", "loaded_at"]


#: Rows that one task sorts, some 60 MB of them in memory.
TASK_ROWS = 250_000


def gathered(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with those that are equal in ``columns`` together, in tasks of the same size however many rows there are.

    The rows are counted first. Left to itself, Spark sizes tasks by the compressed rows, which take ten times
    the room when they are sorted, so that large tables would be sorted on disk.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / TASK_ROWS))
    return rows.repartition(tasks, *columns)


def by_municipality(tariff: DataFrame) -> DataFrame:
    """The rows with those of a municipality together, which serves every grouping and window by municipality.

    Few tariff rows repeat a key, so sorting or hashing them where they are
    read would fill memory and disk without leaving fewer rows to move. A
    municipality has a bounded number of rows a day.
    """
    return gathered(tariff, "municipality")


def current_tariff_days(tariff: DataFrame) -> DataFrame:
    """One row per tariff key (exact text), the latest delivered version."""
    return latest_per_key(by_municipality(tariff.select(*TARIFF_COLUMNS)), TARIFF_KEY, TARIFF_ORDER)


def current_selfconsumption_days(selfc: DataFrame) -> DataFrame:
    """One row per self-consumption key (exact text), the latest version."""
    return latest_per_key(selfc.select(*SELF_COLUMNS), SELF_KEY, SELF_ORDER)


def econ_latest_release(econ: DataFrame) -> DataFrame:
    """The most recent release of each year's indicator row, unchanged."""
    return latest_per_key(econ, ["Periodo"], ["publicado"])


def upsert_partitions(spark: SparkSession, stored_path: str, rows: DataFrame, parts: list[str],
                      keys: list[str], order: list[str], drop_null_keys: bool = True, together: Sequence[str] = ()) -> DataFrame:
    """Merge rows into a stored table partitioned by ``parts``, the latest version of each key winning.

    Only the partitions that the new rows touch are read and written again;
    all others stay as they are. ``parts`` must be bounded, such as months.
    Rows that are equal in the keys ``together`` are gathered first, for tables whose keys seldom repeat.
    Returns the rows of those partitions.
    """
    stored = current_rows(spark, stored_path, parts)
    if stored is not None:
        touched = rows.select(*parts).distinct().collect()
        rows = stored.where(in_units(parts, touched)).select(*rows.columns).unionByName(rows)
    if together:
        rows = gathered(rows, *together)
    return replace_units(spark, stored_path, latest_per_key(rows, keys, order, drop_null_keys), parts)


def merge_delivery(spark: SparkSession, stored_path: str, delivery: DataFrame,
                   keys=TARIFF_KEY, order=TARIFF_ORDER, columns=TARIFF_COLUMNS) -> DataFrame:
    """Upsert a delivery of daily rows into a stored table partitioned by ``month``; returns the months it touched."""
    delivery = delivery.select(*columns).withColumn("month", month_key(F.col("dataDate")))
    together = ["municipality"] if "municipality" in keys else []
    return upsert_partitions(spark, stored_path, delivery, ["month"], keys, order, together=together)


def store_tariff_days(spark: SparkSession, delivery: DataFrame, stored_path: str) -> DataFrame:
    """Merge a delivery of tariff rows into the stored current table and return the whole table."""
    merged = merge_delivery(spark, stored_path, delivery)
    stored = current_rows(spark, stored_path, ["month"])
    return (merged if stored is None else stored).select(*TARIFF_COLUMNS)


def store_selfconsumption_days(spark: SparkSession, delivery: DataFrame, stored_path: str) -> DataFrame:
    """Merge a delivery of self-consumption rows into the stored current table and return the whole table."""
    merged = merge_delivery(spark, stored_path, delivery, SELF_KEY, SELF_ORDER, SELF_COLUMNS)
    stored = current_rows(spark, stored_path, ["month"])
    return (merged if stored is None else stored).select(*SELF_COLUMNS)


# Plain SQL statements of the same results over the raw tables, used to
# check the DataFrame jobs against an independent engine.
CURRENT_TARIFF_DAYS_SQL = """
SELECT dataDate, municipality, sector, fare, community, province, sumContracts, sumEnergy_kWh,
       source_file, loaded_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY dataDate, municipality, sector, fare
      ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST, sumEnergy_kWh DESC NULLS LAST,
               sumContracts DESC NULLS LAST, province DESC NULLS LAST, community DESC NULLS LAST) AS rn
  FROM tariff_days
  WHERE dataDate IS NOT NULL AND municipality IS NOT NULL AND sector IS NOT NULL AND fare IS NOT NULL
) WHERE rn = 1
"""

CURRENT_SELFCONSUMPTION_DAYS_SQL = """
SELECT dataDate, province, selfConsumption, community, sumPower_kW, sumPouredEnergy_kWh, sumContracts,
       source_file, loaded_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY dataDate, province, selfConsumption
      ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST, sumContracts DESC NULLS LAST,
               sumPower_kW DESC NULLS LAST, sumPouredEnergy_kWh DESC NULLS LAST,
               community DESC NULLS LAST) AS rn
  FROM selfconsumption_days
  WHERE dataDate IS NOT NULL AND province IS NOT NULL AND selfConsumption IS NOT NULL
) WHERE rn = 1
"""

ECON_LATEST_RELEASE_SQL = """
SELECT Periodo, renta_media_hogar, pib_per_capita, ipc_electricidad, tasa_riesgo_pobreza,
       hogares_sin_calefaccion_pct, poblacion, publicado
FROM (
  SELECT *, row_number() OVER (PARTITION BY Periodo ORDER BY publicado DESC NULLS LAST) AS rn
  FROM econ_indicators WHERE Periodo IS NOT NULL
) WHERE rn = 1
"""
