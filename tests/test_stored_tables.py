"""Jobs that keep stored tables: run again or on a later delivery, they change only what they should."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from enerlake import jobs, stored
from enerlake.plans import features, feeds, versions
from enerlake.tables import read_table
from row_sets import rows_of


@pytest.fixture
def store(scratch) -> str:
    return os.path.join(scratch, uuid.uuid4().hex)


@pytest.mark.parametrize("job, table, plain", [
    (jobs.current_tariff_days, "tariff_days", versions.current_tariff_days),
    (jobs.current_selfconsumption_days, "selfconsumption_days", versions.current_selfconsumption_days),
    (jobs.ingest_feed_observations, "feed_responses", feeds.ingest_feed_observations),
    (jobs.latest_feed_observations, "feed_responses", feeds.latest_feed_observations),
])
def test_second_run_leaves_the_stored_table_as_it_is(spark, sf_small, store, job, table, plain):
    want = rows_of(plain(read_table(spark, sf_small, table)))
    assert want
    assert rows_of(job(spark, sf_small, store)) == want
    assert rows_of(job(spark, sf_small, store)) == want


def test_deliveries_in_parts_give_the_same_table_in_any_order(spark, sf_small, store):
    rows = read_table(spark, sf_small, "tariff_days")
    late = F.xxhash64("source_file", "municipality") % 2 == 0
    versions.store_tariff_days(spark, rows.where(late), store)
    found = versions.store_tariff_days(spark, rows.where(~late | late.isNull()), store)
    assert rows_of(found) == rows_of(versions.current_tariff_days(rows))


def test_delivery_rewrites_only_its_months(spark, store):
    def rows(day: dt.date, energy: float, hour: int):
        return spark.createDataFrame(
            [(day, "Gijón", "Servicios", "2.0TD", "Asturias", "Asturias", 5, energy, "f.csv", dt.datetime(2024, 3, 1, hour))],
            "dataDate date, municipality string, sector string, fare string, community string, province string, "
            "sumContracts bigint, sumEnergy_kWh double, source_file string, loaded_at timestamp")

    first = rows(dt.date(2024, 1, 5), 1.0, 1).union(rows(dt.date(2024, 2, 5), 2.0, 1))
    versions.store_tariff_days(spark, first, store)
    january = glob.glob(f"{store}/run=*/month=2024-01/*.parquet")
    found = versions.store_tariff_days(spark, rows(dt.date(2024, 2, 5), 3.0, 2), store)
    assert glob.glob(f"{store}/run=*/month=2024-01/*.parquet") == january
    assert sorted(r["sumEnergy_kWh"] for r in found.collect()) == [1.0, 3.0]


def test_new_label_leaves_the_stored_codes_unchanged(spark, sf_small, store):
    selfc, tariff = read_table(spark, sf_small, "selfconsumption_days"), read_table(spark, sf_small, "tariff_days")
    first = features.store_energy_features(spark, selfc, tariff, store)
    assert rows_of(first) == rows_of(features.build_energy_features(selfc, tariff))
    before = dict(rows_of(features.type_codes_of(first)))
    # A made-up label that sorts before all others.
    more = selfc.unionByName(selfc.where("province = 'Asturias'").limit(1).withColumn("selfConsumption", F.lit("!new")))
    after = dict(rows_of(features.type_codes_of(features.store_energy_features(spark, more, tariff, store))))
    assert after == before | {"!new": max(before.values()) + 1}


def test_refresh_replaces_only_the_days_that_changed(spark, sf_small, store):
    found = jobs.refresh_energy_features(spark, sf_small, store)
    selfc, tariff = read_table(spark, sf_small, "selfconsumption_days"), read_table(spark, sf_small, "tariff_days")
    plain = features.build_energy_features(selfc, tariff)
    code = features.TYPE_CODE
    assert rows_of(found.drop(code)) == rows_of(plain.drop(code))
    codes = rows_of(features.type_codes_of(found))
    early = features.province_rows(selfc).where("loaded_at < '2022-07-01'").select("selfConsumption").distinct().collect()
    first = sorted(r[0] for r in early if r[0] is not None)
    assert dict(codes) == {label: i for i, label in enumerate(first + sorted({c for c, _ in codes} - set(first)))}

    runs = set(glob.glob(f"{store}/energy_features/run=*"))
    features.store_energy_features(spark, selfc, tariff, store)
    assert set(glob.glob(f"{store}/energy_features/run=*")) == runs  # nothing new, nothing written
    day = dt.date(2023, 5, 4)
    changed = tariff.withColumn("sumEnergy_kWh", F.when(F.col("dataDate") == day, 1.0).otherwise(F.col("sumEnergy_kWh")))
    gone = selfc.where(F.col("dataDate") != dt.date(2023, 5, 5))
    after = features.store_energy_features(spark, gone, changed, store)
    assert rows_of(after.drop(code)) == rows_of(features.build_energy_features(gone, changed).drop(code))
    (new,) = set(glob.glob(f"{store}/energy_features/run=*")) - runs
    assert {r["dataDate"] for r in spark.read.parquet(new).select("dataDate").distinct().collect()} <= {day}


def test_a_month_lost_in_mid_write_is_still_there_after_the_rerun(spark, sf_small, store, monkeypatch):
    rows = read_table(spark, sf_small, "tariff_days")
    early = F.col("loaded_at") < "2023-06-01"
    versions.store_tariff_days(spark, rows.where(early), store)

    def stopped(*_):
        raise InterruptedError

    monkeypatch.setattr(stored, "_record", stopped)  # all months are rewritten, but the run ends before it counts
    with pytest.raises(InterruptedError):
        versions.store_tariff_days(spark, rows.where(~early), store)
    monkeypatch.undo()
    assert rows_of(versions.current_rows(spark, store, ["month"]).select(*versions.TARIFF_COLUMNS)) == rows_of(
        versions.current_tariff_days(rows.where(early)))
    assert rows_of(versions.store_tariff_days(spark, rows.where(~early), store)) == rows_of(versions.current_tariff_days(rows))
