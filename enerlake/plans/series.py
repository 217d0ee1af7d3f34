"""Gapless daily tariff series, and one daily table of all sources for the focus province."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enerlake.functions.ratios import per_contract
from enerlake.functions.text import contains_ignore_case
from enerlake.operators.versions import latest_per_key
from enerlake.plans.features import DEFAULT_PROVINCE, DEFAULT_PROVINCE_CODE, DEFAULT_REGION_GEO_ID
from enerlake.plans.versions import CURRENT_SELFCONSUMPTION_DAYS_SQL, CURRENT_TARIFF_DAYS_SQL, TARIFF_KEY, TARIFF_ORDER, by_municipality

SERIES = ["community", "municipality", "sector", "fare"]
NATIONAL_TOTAL = "Generación total"


def complete_tariff_series(tariff: DataFrame) -> DataFrame:
    """Every day of each series between its first and last, missing energy and contracts filled in.

    Energy lies on the straight line between the nearest days that have some;
    contracts stay as they last were. Days are counted up from each delivered
    row to the next one, so no calendar is joined.
    """
    current = latest_per_key(by_municipality(tariff), ["community", *TARIFF_KEY], [c for c in TARIFF_ORDER if c != "community"])
    by_day = Window.partitionBy(*SERIES).orderBy("dataDate")
    before = by_day.rowsBetween(Window.unboundedPreceding, 0)
    after = by_day.rowsBetween(1, Window.unboundedFollowing)
    known = F.when(F.col("sumEnergy_kWh").isNotNull(), F.struct("dataDate", "sumEnergy_kWh"))
    spans = current.select(
        *SERIES, F.col("dataDate").alias("_day"), F.col("sumEnergy_kWh").isNotNull().alias("_energy"),
        F.col("sumContracts").isNotNull().alias("_contracts"), F.last("sumContracts", ignorenulls=True).over(before).alias("contracts"),
        F.last(known, ignorenulls=True).over(before).alias("_a"), F.first(known, ignorenulls=True).over(after).alias("_b"),
        F.coalesce(F.date_sub(F.lead("dataDate").over(by_day), 1), F.col("dataDate")).alias("_last"))
    days = spans.withColumn("dataDate", F.explode(F.sequence("_day", "_last")))
    own = F.col("dataDate") == F.col("_day")
    share = F.date_diff("dataDate", "_a.dataDate") / F.date_diff("_b.dataDate", "_a.dataDate")
    between = F.col("_a.sumEnergy_kWh") + (F.col("_b.sumEnergy_kWh") - F.col("_a.sumEnergy_kWh")) * share
    return days.select(*SERIES, "dataDate", F.when(own & F.col("_energy"), F.col("_a.sumEnergy_kWh")).otherwise(between).alias("energy_kWh"),
                       "contracts", (~(own & F.col("_energy"))).alias("energy_filled"), (~(own & F.col("_contracts"))).alias("contracts_filled"))


def merge_province_days(selfc: DataFrame, tariff: DataFrame, unemployment: DataFrame, balance: DataFrame, generation: DataFrame,
                        province: str = DEFAULT_PROVINCE, province_code: int = DEFAULT_PROVINCE_CODE,
                        region: int = DEFAULT_REGION_GEO_ID) -> DataFrame:
    """One row per day with self-consumption of the province, and what the other sources say of that day.

    ``selfc`` and ``tariff`` hold current versions, ``unemployment`` monthly
    totals per province, ``balance`` the daily pivot per region and
    ``generation`` the national observations. Each is summed up to one row a
    day or month first, so no join repeats a day.
    """
    def daily(rows: DataFrame, **sums: str) -> DataFrame:
        return (rows.where(contains_ignore_case(F.col("province"), province)).groupBy("dataDate")
                .agg(*[F.sum(column).alias(name) for name, column in sums.items()]))

    left = daily(selfc, power_kW="sumPower_kW", exported_kWh="sumPouredEnergy_kWh", self_contracts="sumContracts")
    right = daily(tariff, energy_kWh="sumEnergy_kWh", tariff_contracts="sumContracts")
    months = unemployment.where(F.col("codigo_provincia") == province_code).select("codigo_mes", "paro_total")
    region_days = balance.where(F.col("geo_id") == region).select("dataDate", "demand", "renewable", "non_renewable")
    national = generation.where(F.col("type") == NATIONAL_TOTAL).groupBy("dataDate").agg(F.max("value").alias("national_generation"))

    def ratio(amount: str, contracts: str) -> Column:
        return per_contract(F.col(amount), F.col(contracts)).alias(amount.split("_")[0] + "_per_contract")

    return (left.join(right, "dataDate", "left").withColumn("codigo_mes", F.date_format("dataDate", "yyyyMM"))
            .join(months, "codigo_mes", "left").join(region_days, "dataDate", "left").join(national, "dataDate", "left")
            .select("dataDate", "power_kW", "exported_kWh", "self_contracts", "energy_kWh", "tariff_contracts",
                    ratio("energy_kWh", "tariff_contracts"), ratio("power_kW", "self_contracts"),
                    "paro_total", "demand", "renewable", "non_renewable", "national_generation"))


def store_province_days(spark: SparkSession, merged: DataFrame, path: str) -> DataFrame:
    """Save the merged table in a new folder and return the saved rows."""
    merged.write.parquet(path)
    return spark.read.parquet(path)


# Plain SQL of the completed series, used to check the job against an
# independent engine: it joins a calendar and looks for neighbours per day.
COMPLETE_TARIFF_SERIES_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY community, municipality, sector, fare, dataDate
      ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST, sumEnergy_kWh DESC NULLS LAST,
               sumContracts DESC NULLS LAST, province DESC NULLS LAST) AS rn FROM tariff_days) WHERE rn = 1),
spans AS (SELECT community, municipality, sector, fare, min(dataDate) AS f, max(dataDate) AS l FROM cur GROUP BY ALL),
days AS (SELECT community, municipality, sector, fare,
                CAST(unnest(range(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS dataDate
         FROM spans),
j AS (SELECT d.*, c.sumEnergy_kWh AS e, c.sumContracts AS k,
             CASE WHEN c.sumEnergy_kWh IS NOT NULL THEN d.dataDate END AS ed
      FROM days d LEFT JOIN cur c USING (community, municipality, sector, fare, dataDate)),
n AS (SELECT *, last_value(e IGNORE NULLS) OVER b AS e0, last_value(ed IGNORE NULLS) OVER b AS d0,
             first_value(e IGNORE NULLS) OVER a AS e1, first_value(ed IGNORE NULLS) OVER a AS d1,
             last_value(k IGNORE NULLS) OVER b AS k0
      FROM j WINDOW b AS (PARTITION BY community, municipality, sector, fare ORDER BY dataDate
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    a AS (PARTITION BY community, municipality, sector, fare ORDER BY dataDate
                          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT community, municipality, sector, fare, dataDate,
       CASE WHEN e IS NOT NULL THEN e ELSE e0 + (e1 - e0) * (dataDate - d0) / (d1 - d0) END AS energy_kWh,
       k0 AS contracts, e IS NULL AS energy_filled, k IS NULL AS contracts_filled
FROM n
"""

# Energy, power and unemployment of the merged table; the feed columns are
# compared with the feed jobs themselves.
MERGED_PROVINCE_FIGURES_SQL = "WITH cs AS (" + CURRENT_SELFCONSUMPTION_DAYS_SQL + "), ct AS (" + CURRENT_TARIFF_DAYS_SQL + """),
s AS (SELECT dataDate, sum(sumPower_kW) AS power_kW, sum(sumPouredEnergy_kWh) AS exported_kWh,
             CAST(sum(sumContracts) AS BIGINT) AS self_contracts
      FROM cs WHERE contains(lower(province), 'asturias') GROUP BY dataDate),
t AS (SELECT dataDate, sum(sumEnergy_kWh) AS energy_kWh, CAST(sum(sumContracts) AS BIGINT) AS tariff_contracts
      FROM ct WHERE contains(lower(province), 'asturias') GROUP BY dataDate),
u AS (SELECT codigo_mes, CAST(sum(total_paro_registrado) AS BIGINT) AS paro_total FROM (SELECT DISTINCT * FROM unemployment_months)
      WHERE codigo_provincia = 33 AND regexp_full_match(codigo_mes, '[0-9]{6}') GROUP BY codigo_mes)
SELECT s.*, energy_kWh, tariff_contracts, energy_kWh / CASE WHEN tariff_contracts = 0 THEN 1 ELSE tariff_contracts END AS energy_per_contract,
       power_kW / CASE WHEN self_contracts = 0 THEN 1 ELSE self_contracts END AS power_per_contract, paro_total
FROM s LEFT JOIN t USING (dataDate) LEFT JOIN u ON u.codigo_mes = strftime(dataDate, '%Y%m')
"""
