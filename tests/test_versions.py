"""Latest-wins and first-wins selection against a brute-force choice."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from enerlake import jobs
from enerlake.operators.versions import first_per_key, latest_per_key
from enerlake.plans import tariff, versions
from enerlake.plans.tariff import monthly_tariff_energy
from enerlake.plans.versions import current_tariff_days

from row_sets import rows_of


def _brute(rows, key_idx, order_idx, pick_latest):
    groups = {}
    for r in rows:
        k = tuple(r[i] for i in key_idx)
        if any(v is None for v in k) and pick_latest:
            continue
        groups.setdefault(k, []).append(r)

    def sort_key(r):
        # Nulls sort lowest; then the ordering columns; then the rest of the row.
        ordered = [(r[i] is not None, r[i] if r[i] is not None else 0) for i in order_idx]
        rest = [(r[i] is not None, str(r[i])) for i in range(len(r)) if i not in key_idx and i not in order_idx]
        return ordered + rest

    return [max(g, key=sort_key) if pick_latest else min(g, key=sort_key) for g in groups.values()]


T1 = dt.datetime(2024, 1, 1, 10)
T2 = dt.datetime(2024, 1, 2, 10)
ROWS = [
    ("a", 1, T1, 10.0, "x"),
    ("a", 1, T2, 11.0, "y"),      # later delivery of the same key wins
    ("a", 1, T2, 11.0, "y"),      # exact repeat changes nothing
    ("a", 2, None, 5.0, "z"),     # null order value loses to any value
    ("a", 2, T1, 4.0, "w"),
    ("b", 1, T1, 1.0, "p"),
    ("b", 1, T1, 2.0, "q"),       # tie on time, broken by the figure
    (None, 1, T2, 9.0, "n"),      # null key: dropped by latest-wins
]
SCHEMA = "k string, n int, loaded_at timestamp, v double, s string"


def test_latest_per_key_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = rows_of(latest_per_key(df, ["k", "n"], ["loaded_at", "v"]))
    want = sorted(_brute(ROWS, [0, 1], [2, 3], True), key=lambda t: tuple((x is None, str(x)) for x in t))
    assert got == want


def test_first_per_key_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = rows_of(first_per_key(df, ["k", "n"], ["loaded_at", "v"]))
    want = sorted(_brute(ROWS, [0, 1], [2, 3], False), key=lambda t: tuple((x is None, str(x)) for x in t))
    assert got == want


def test_latest_is_independent_of_arrival_order(spark):
    a = spark.createDataFrame(ROWS, SCHEMA)
    b = spark.createDataFrame(list(reversed(ROWS)), SCHEMA).repartition(3)
    assert rows_of(latest_per_key(a, ["k", "n"], ["loaded_at"])) == rows_of(latest_per_key(b, ["k", "n"], ["loaded_at"]))


def _tariff(spark, rows):
    """Made-up tariff rows of (day, municipality, fare, energy, time of delivery)."""
    full = [(dt.date.fromisoformat(day), town, "Residencial", fare, "Asturias", None, 2, energy, "f.csv", dt.datetime(2024, 5, hour))
            for day, town, fare, energy, hour in rows]
    return spark.createDataFrame(full, "dataDate date, municipality string, sector string, fare string, community string, province string, "
                                       "sumContracts bigint, sumEnergy_kWh double, source_file string, loaded_at timestamp")


def test_rows_of_a_series_are_moved_together(spark):
    current = current_tariff_days(_tariff(spark, [("2024-01-31", "A", "x", 1.0, 1), ("2024-01-31", "A", "x", 3.0, 2)]))
    assert [r["sumEnergy_kWh"] for r in current.collect()] == [3.0]
    plan = current._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[municipality#\d+, sector#\d+, fare#\d+, dataDate#\d+\]", plan)


def test_days_of_a_month_are_counted_where_the_rows_are(spark):
    rows = [("2024-01-01", "A", "x", 1.0, 1), ("2024-01-31", "A", "x", 2.0, 1), ("2024-01-31", "B", "x", 4.0, 1), ("2024-02-01", "A", "x", 8.0, 1)]
    found = monthly_tariff_energy(_tariff(spark, rows))
    assert sorted((r["month"], r["total_energy_kWh"], r["days"]) for r in found.collect()) == [("2024-01", 7.0, 2), ("2024-02", 8.0, 1)]
    assert found.schema["days"].dataType.simpleString() == "bigint"
    assert found._jdf.queryExecution().sparkPlan().toString().count("Aggregate") == 2


def test_tariff_rows_are_moved_once_and_not_sorted_before(spark, sf_small):
    """The only exchange comes right after the scan, and serves the versions of a day and the months of a municipality."""
    for job in (jobs.municipality_monthly_energy, jobs.energy_outlier_days, jobs.rolling_7day_tariff_energy,
                jobs.complete_tariff_series, jobs.missing_tariff_days, jobs.duplicate_delivery_rows,
                jobs.conflicting_key_versions):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1, job.__name__
        below = plan[plan.index("Exchange "):]
        assert "hashpartitioning(municipality" in below and "Sort" not in below and "Aggregate" not in below, job.__name__


@pytest.mark.parametrize("job", [tariff.energy_outlier_days, tariff.rolling_7day_tariff_energy,
                                 tariff.approx_energy_per_contract_quantiles])
def test_more_tariff_rows_are_sorted_in_more_tasks(spark, monkeypatch, job):
    monkeypatch.setattr(versions, "TASK_ROWS", 3)
    rows = _tariff(spark, [("2024-01-31", f"town {i}", "x", 1.0, 1) for i in range(50)])
    plan = job(current_tariff_days(rows))._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(municipality#\d+, (\d+)\)", plan) == ["17"]
