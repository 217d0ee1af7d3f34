"""Access to the dataset tables stored as Parquet in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The nine dataset tables of the project, in reporting order.
DATASET_TABLES = [
    "tariff_days",
    "selfconsumption_days",
    "unemployment_months",
    "econ_indicators",
    "flood_areas",
    "territorial_units",
    "feed_responses",
    "feed_markers",
    "landed_files",
]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one dataset table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in (names or DATASET_TABLES)}
