"""Monthly tariff totals kept current from a stream of delivered tariff rows.

Every micro-batch is upserted into the stored current-version table, which
is partitioned by month: only the months the batch touches are read and
rewritten. The totals of exactly those months are then recomputed from the
merged rows and replace them in the totals table. A revision
therefore replaces the earlier version's contribution, a repeated row adds
nothing, late rows simply reopen their month, and replaying a batch after a
restart rewrites the same partitions with the same content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from enerlake.plans.tariff import monthly_tariff_energy
from enerlake.plans.versions import TARIFF_COLUMNS, merge_delivery
from enerlake.stored import current_rows, replace_units
from enerlake.streaming.common import run_batches

TOTAL_COLUMNS = ["community", "month", "sector", "fare", "total_energy_kWh", "contract_days", "days",
                 "energy_per_contract"]


def tariff_totals_paths(store_root: str) -> tuple[str, str]:
    return os.path.join(store_root, "current_tariff_days"), os.path.join(store_root, "tariff_monthly_totals")


def apply_tariff_batch(spark: SparkSession, batch: DataFrame, store_root: str) -> None:
    """Merge one batch of tariff rows and refresh the totals of the months it touches."""
    current_path, totals_path = tariff_totals_paths(store_root)
    delivery = batch.select(*TARIFF_COLUMNS)
    if not delivery.take(1):
        return
    merged = merge_delivery(spark, current_path, delivery)
    totals = monthly_tariff_energy(merged.drop("month"))
    replace_units(spark, totals_path, totals.select(*TOTAL_COLUMNS), ["month"])


def start_tariff_totals_stream(spark: SparkSession, tariff_stream: DataFrame, store_root: str,
                               checkpoint: str, trigger: dict | None = None, wait: bool = True):
    """Run the totals job over a stream of tariff rows."""
    return run_batches(tariff_stream, lambda df, _id: apply_tariff_batch(spark, df, store_root),
                       checkpoint, "tariff_totals", trigger, wait)


def read_tariff_totals(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored monthly totals, one row per community, month, sector and fare."""
    _, totals_path = tariff_totals_paths(store_root)
    totals = current_rows(spark, totals_path, ["month"])
    if totals is None:
        return spark.createDataFrame([], "community string, month string, sector string, fare string, "
                                         "total_energy_kWh double, contract_days bigint, days bigint, "
                                         "energy_per_contract double")
    return totals.select(*TOTAL_COLUMNS)
