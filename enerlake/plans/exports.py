"""Exports of the feature table and of every dataset as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.sinks.csv import export_latin1, export_utf8, read_csv

# The file datasets that get a leading row index, in reporting order.
INDEXED_DATASETS = ["tariff_days", "selfconsumption_days", "unemployment_months",
                    "econ_indicators", "flood_areas", "territorial_units"]
# Only the focus province's unemployment rows are exported.
UNEMPLOYMENT_PROVINCE_CODE = 33


def export_features_csv(spark: SparkSession, features: DataFrame, root: str) -> DataFrame:
    """Write the feature table as UTF-8 CSV and return it as read back from the files."""
    folder = export_utf8(features, root, "energy_features")
    return read_csv(spark, folder, features.schema)


def export_datasets_latin1(spark: SparkSession, tables: dict[str, DataFrame],
                           observations: dict[str, DataFrame], root: str) -> DataFrame:
    """Export the datasets as ISO-8859-1 CSV; one report row per dataset.

    ``tables`` holds the six file datasets (indexed), ``observations`` the
    feed observation tables by table name (not indexed). A dataset with a
    character ISO-8859-1 cannot hold is reported ``failed`` and not written.
    """
    report = []
    for name in INDEXED_DATASETS:
        df = tables[name]
        if name == "unemployment_months":
            df = df.where(F.col("codigo_provincia") == UNEMPLOYMENT_PROVINCE_CODE)
        rows, status = export_latin1(df, root, name, with_index=True)
        report.append((name, rows, status))
    for name, df in observations.items():
        rows, status = export_latin1(df, root, name, with_index=False)
        report.append((name, rows, status))
    return spark.createDataFrame(report, "dataset string, rows bigint, status string")
