"""Municipality profiles, cohorts, regions and forecasts against plain Python over the results they build on."""

from __future__ import annotations

import math
import os
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from enerlake import jobs
from enerlake.operators.ranks import exact_quantiles, with_positions
from enerlake.plans.forecast import forecast_municipality_energy
from enerlake.tables import read_table
from row_sets import rows_of


def close(a, b) -> bool:
    return a is None and b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_positions_and_quantiles_of_a_group_spread_over_partitions(spark):
    rng = random.Random(1)
    rows = [(None if i % 50 == 0 else "hot" if i % 3 else "rare", rng.choice([None, rng.randrange(40), rng.random()]), i) for i in range(3000)]
    rows = [(g, None if v is None else float(v), i) for g, v, i in rows]
    df = spark.createDataFrame(rows, "g string, v double, i int").repartition(7)
    groups = defaultdict(list)
    for g, v, i in rows:
        groups[g].append((v is not None, v or 0.0, i))
    found = {r["i"]: (r["position"], r["group_rows"]) for r in with_positions(df, ["g"], ["v", "i"]).collect()}
    assert found == {i: (at, len(group)) for group in groups.values() for at, (_, _, i) in enumerate(sorted(group))}
    quantiles = {(r["g"], r["share"]): r["quantile"] for r in exact_quantiles(df, ["g"], "v", [0.05, 0.5]).collect()}
    for g, group in groups.items():
        values = sorted(v for known, v, _ in group if known)
        assert close(quantiles[g, 0.5], statistics.median(values))
        assert close(quantiles[g, 0.05], statistics.quantiles(values, n=20, method="inclusive")[0])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def profile(spark, folder):
    return jobs.municipality_risk_profile(spark, folder).checkpoint()


def test_profile_takes_energy_only_by_unambiguous_names(spark, folder, profile):
    codes, owners, jobless = defaultdict(set), defaultdict(set), defaultdict(list)
    for r in read_table(spark, folder, "unemployment_months").distinct().collect():
        name = ((r["comunidad_autonoma"] or "").strip(), (r["municipio"] or "").strip())
        codes[r["codigo_municipio"]].add(name)
        owners[name].add(r["codigo_municipio"])
        if len(r["codigo_mes"] or "") == 6 and r["total_paro_registrado"] is not None:
            jobless[r["codigo_municipio"], int(r["codigo_mes"][:4])].append(r["total_paro_registrado"])
    energy = defaultdict(lambda: [0.0, 0])
    for r in jobs.municipality_monthly_energy(spark, folder).where("sector = 'Residencial'").collect():
        total = energy[r["community"], r["municipality"], int(r["month"][:4])]
        total[0] += r["total_energy_kWh"] or 0
        total[1] += r["contract_days"] or 0
    latest = {}
    for r in read_table(spark, folder, "municipality_households").collect():
        key = (r["codigo_municipio"], r["anio"])
        if None not in key and (key not in latest or r["publicado"] > latest[key]["publicado"]):
            latest[key] = r
    found = {(r["codigo_municipio"], r["anio"]): r for r in profile.collect()}
    assert set(found) == set(latest) and profile.count() == len(latest)
    for (code, year), r in found.items():
        households = latest[code, year]["hogares"]
        assert r["hogares"] == households
        months = jobless.get((code, year))
        assert close(r["unemployment_rate"], sum(months) / len(months) / households if months and households else None)
        clear = codes[code] and all(len(owners[name]) == 1 for name in codes[code])
        sums = [energy[(*name, year)] for name in codes[code]] if clear else []
        days = sum(s[1] for s in sums)
        assert close(r["energy_per_contract"], sum(s[0] for s in sums) / days if days else None), (code, year)
    for year in {y for _, y in found}:
        rows = [r for (_, y), r in found.items() if y == year and r["renta_media_hogar"] is not None]
        incomes = [r["renta_media_hogar"] for r in rows]
        for r in rows:
            spread = statistics.pstdev(incomes)
            assert close(r["income_z"], (r["renta_media_hogar"] - statistics.mean(incomes)) / spread if spread else None)


def test_merged_days_take_feed_figures_of_the_same_day(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    balance = {r["dataDate"]: r["demand"] for r in jobs.balance_daily_pivot(spark, folder).where("geo_id = 11").collect()}
    national = {r["dataDate"]: r["value"] for r in jobs.ingest_feed_observations(spark, folder).where("type = 'Generación total'").collect()}
    rows = jobs.merge_province_days(spark, folder).collect()
    assert len(rows) > 900 and any(r["demand"] for r in rows) and any(r["national_generation"] for r in rows)
    for r in rows:
        assert (r["demand"], r["national_generation"]) == (balance.get(r["dataDate"]), national.get(r["dataDate"]))


def test_forecast_beats_the_mean_and_sees_no_later_rows(spark, data_root):
    municipal = jobs.municipality_monthly_energy(spark, os.path.join(data_root, "sf0.01")).checkpoint()
    found = forecast_municipality_energy(municipal)
    rows = found.collect()
    values = {(r["community"], r["municipality"], r["month"]): r["energy_per_contract"]
              for r in municipal.where("sector = 'Residencial' and energy_per_contract is not null").collect()}
    history = defaultdict(list)
    for (community, name, month), value in values.items():
        if month < "2024-01":
            history[community, name].append(value)
    assert {(r["community"], r["municipality"]) for r in rows} == set(history) and len(rows) == 12 * len(history)
    errors, plain = [], []
    for r in rows:
        key = (r["community"], r["municipality"])
        assert r["forecast"] is not None and math.isfinite(r["forecast"])
        assert r["actual"] == values.get((*key, r["month"])) and r["last_year"] == values.get((*key, f"2023{r['month'][4:]}"))
        if r["actual"] is not None:
            errors.append(abs(r["forecast"] - r["actual"]))
            plain.append(abs(statistics.mean(history[key]) - r["actual"]))
    assert sum(errors) < sum(plain) / 2
    keys = ["community", "municipality", "month", F.round("forecast", 9).alias("forecast")]
    later = municipal.withColumn("energy_per_contract", F.when(F.col("month") < "2024-01", F.col("energy_per_contract")).otherwise(F.lit(99.0)))
    assert rows_of(forecast_municipality_energy(later).select(*keys)) == rows_of(found.select(*keys))
    assert rows_of(forecast_municipality_energy(municipal.where("month < '2024-01'")).select(*keys)) == rows_of(found.select(*keys))
