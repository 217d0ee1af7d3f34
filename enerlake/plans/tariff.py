"""Energy analytics over the current tariff and self-consumption rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enerlake.functions.ratios import ratio_or_null
from enerlake.functions.text import SQL_OUTER_WS, contains_ignore_case, strip_ws, with_normalized_text
from enerlake.functions.time import month_key
from enerlake.operators.ranking import top_k_per_group
from enerlake.plans.versions import (CURRENT_SELFCONSUMPTION_DAYS_SQL, CURRENT_TARIFF_DAYS_SQL,
                                     ECON_LATEST_RELEASE_SQL, by_municipality)

SERIES = ["community", "municipality", "sector", "fare"]
RESIDENTIAL = "Residencial"


def monthly_tariff_energy(current: DataFrame) -> DataFrame:
    """Monthly energy, contract-days and energy per contract by community, sector, fare.

    The days of a month are counted as bits of one number, so each task sums
    up its own rows before any are moved.
    """
    day = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("dataDate"))
    m = (current.withColumn("month", month_key(F.col("dataDate")))
         .groupBy("community", "month", "sector", "fare")
         .agg(F.sum("sumEnergy_kWh").alias("total_energy_kWh"),
              F.sum("sumContracts").alias("contract_days"),
              F.coalesce(F.bit_count(F.bit_or(day)), F.lit(0)).cast("bigint").alias("days")))
    return m.withColumn("energy_per_contract", ratio_or_null(F.col("total_energy_kWh"), F.col("contract_days")))


def municipality_monthly_energy(current: DataFrame) -> DataFrame:
    """Monthly energy per contract of each municipality and sector."""
    m = (current.withColumn("month", month_key(F.col("dataDate")))
         .groupBy("community", "municipality", "month", "sector")
         .agg(F.sum("sumEnergy_kWh").alias("total_energy_kWh"),
              F.sum("sumContracts").alias("contract_days")))
    return m.withColumn("energy_per_contract", ratio_or_null(F.col("total_energy_kWh"), F.col("contract_days")))


def top_municipalities_energy_per_contract(municipal: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` residential municipalities with the highest energy per contract."""
    res = (municipal.where((F.col("sector") == RESIDENTIAL) & F.col("energy_per_contract").isNotNull())
           .select("community", "month", "municipality", "energy_per_contract"))
    ranked = top_k_per_group(res, ["community", "month"],
                             [F.col("energy_per_contract").desc(), F.col("municipality").asc()], k,
                             salt_on="municipality")
    return ranked.select("community", "month", "rank", "municipality", "energy_per_contract")


def fare_mix_share(current: DataFrame) -> DataFrame:
    """Each fare's share of its community's monthly tariff energy."""
    m = (current.withColumn("month", month_key(F.col("dataDate")))
         .groupBy("community", "month", "fare")
         .agg(F.coalesce(F.sum("sumEnergy_kWh"), F.lit(0.0)).alias("energy_kWh")))
    total = F.sum("energy_kWh").over(Window.partitionBy("community", "month"))
    return (m.withColumn("community_energy_kWh", total)
            .withColumn("share", ratio_or_null(F.col("energy_kWh"), F.col("community_energy_kWh"))))


def rolling_7day_tariff_energy(current: DataFrame) -> DataFrame:
    """Daily municipal energy with its trailing seven-calendar-day total.

    Rows are first reduced to one per municipality and day, so each window
    partition holds at most one row per day of the municipality's history.
    """
    daily = (current.groupBy("community", "municipality", "dataDate")
             .agg(F.coalesce(F.sum("sumEnergy_kWh"), F.lit(0.0)).alias("daily_energy_kWh")))
    day_no = F.unix_date(F.col("dataDate"))
    w = (Window.partitionBy("community", "municipality").orderBy(day_no).rangeBetween(-6, 0))
    return (daily.withColumn("trailing_7d_energy_kWh", F.sum("daily_energy_kWh").over(w))
            .withColumn("trailing_days", F.count(F.lit(1)).over(w).cast("int")))


def energy_outlier_days(current: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Days whose energy per contract lies more than ``threshold`` deviations from the series mean."""
    rows = (current.where((F.col("sumContracts") > 0) & F.col("sumEnergy_kWh").isNotNull())
            .withColumn("epc", F.col("sumEnergy_kWh") / F.col("sumContracts")))
    w = Window.partitionBy(*SERIES)
    scored = (rows.withColumn("_mean", F.avg("epc").over(w))
              .withColumn("_sd", F.stddev_pop("epc").over(w))
              .where(F.col("_sd") > 0)
              .withColumn("z", (F.col("epc") - F.col("_mean")) / F.col("_sd")))
    return scored.where(F.abs("z") > threshold).select(*SERIES, "dataDate", "epc", "z")


def approx_distinct_municipalities(tariff: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct municipalities per community and month (HyperLogLog++)."""
    return (tariff.withColumn("month", month_key(F.col("dataDate")))
            .groupBy("community", "month")
            .agg(F.approx_count_distinct("municipality", rsd).alias("municipalities")))


def approx_energy_per_contract_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of daily energy per contract per sector."""
    rows = (current.where((F.col("sumContracts") > 0) & F.col("sumEnergy_kWh").isNotNull())
            .withColumn("epc", F.col("sumEnergy_kWh") / F.col("sumContracts")))
    q = (rows.groupBy("sector")
         .agg(F.count(F.lit(1)).alias("rows"),
              F.percentile_approx("epc", [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return q.select("sector", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def missing_tariff_days(tariff: DataFrame) -> DataFrame:
    """Calendar days missing inside each tariff series.

    One row per series and delivered day, then the previous delivered day
    from a window; each gap is expanded with ``sequence``. No join is needed.
    """
    days = by_municipality(tariff.select(*SERIES, "dataDate")).distinct()
    w = Window.partitionBy(*SERIES).orderBy("dataDate")
    gaps = (days.withColumn("_prev", F.lag("dataDate").over(w))
            .where(F.datediff("dataDate", "_prev") > 1))
    return gaps.select(*SERIES, F.explode(F.sequence(F.date_add("_prev", 1), F.date_sub("dataDate", 1)))
                       .alias("dataDate"))


def yearly_energy_with_econ(current: DataFrame, econ_latest: DataFrame, province: str = "Asturias") -> DataFrame:
    """Yearly residential energy per contract of a province beside that year's indicators."""
    y = (current.where(contains_ignore_case(F.col("province"), province) & (F.col("sector") == RESIDENTIAL))
         .groupBy(F.year("dataDate").alias("year"))
         .agg(F.sum("sumEnergy_kWh").alias("energy_kWh"), F.sum("sumContracts").alias("contract_days")))
    y = y.withColumn("energy_per_contract", ratio_or_null(F.col("energy_kWh"), F.col("contract_days")))
    econ = econ_latest.select(F.col("Periodo"), "renta_media_hogar", "ipc_electricidad",
                              "tasa_riesgo_pobreza", "hogares_sin_calefaccion_pct")
    out = y.join(econ, y["year"] == econ["Periodo"], "left")
    return out.select("year", "energy_kWh", "contract_days", "energy_per_contract", "renta_media_hogar",
                      "ipc_electricidad", "tasa_riesgo_pobreza", "hogares_sin_calefaccion_pct")


def selfconsumption_monthly_growth(current_self: DataFrame) -> DataFrame:
    """Month-end self-consumption contracts per community and type, month over month."""
    rows = with_normalized_text(current_self, "selfConsumption", "label", "nfc_strip")
    daily = (rows.groupBy("community", "label", "dataDate").agg(F.sum("sumContracts").alias("_c"))
             .withColumn("month", month_key(F.col("dataDate"))))
    m = (daily.groupBy("community", "label", "month")
         .agg(F.max(F.struct("dataDate", "_c")).alias("_e"))
         .select("community", "label", "month", F.col("_e.dataDate").alias("month_end_day"),
                 F.col("_e._c").alias("month_end_contracts")))
    prev = m.select("community", "label",
                    month_key(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1)).alias("month"),
                    F.col("month_end_contracts").alias("prev_month_end_contracts"))
    out = m.join(prev, on=["community", "label", "month"], how="left")
    change = F.col("month_end_contracts") - F.col("prev_month_end_contracts")
    return out.select("community", "label", "month", "month_end_day", "month_end_contracts",
                      "prev_month_end_contracts", change.alias("change"),
                      ratio_or_null(change, F.col("prev_month_end_contracts")).alias("pct_change"))


def selfconsumption_vs_tariff_contracts(current_self: DataFrame, current_tariff: DataFrame) -> DataFrame:
    """Daily self-consumption contracts over residential tariff contracts per community."""
    s = current_self.groupBy("community", "dataDate").agg(F.sum("sumContracts").alias("self_contracts"))
    t = (current_tariff.where(F.col("sector") == RESIDENTIAL)
         .groupBy("community", "dataDate").agg(F.sum("sumContracts").alias("residential_contracts")))
    out = s.join(t, on=["community", "dataDate"], how="inner")
    return out.withColumn("ratio", ratio_or_null(F.col("self_contracts"), F.col("residential_contracts")))


def six_digit_months(unemployment: DataFrame) -> DataFrame:
    """Unemployment rows counted once per exact copy, ``yyyyMM`` months only."""
    return unemployment.distinct().where(F.col("codigo_mes").rlike("^[0-9]{6}$"))


def unemployment_monthly_by_province(unemployment: DataFrame) -> DataFrame:
    """Registered unemployment per province and month with the year-on-year change."""
    m = (six_digit_months(unemployment).groupBy("codigo_provincia", "codigo_mes")
         .agg(F.sum("total_paro_registrado").alias("paro_total"),
              F.count_distinct("codigo_municipio").alias("municipalities"),
              F.count(F.when(F.col("total_paro_registrado").isNull(), 1)).alias("suppressed")))
    year_later = F.date_format(F.add_months(F.try_to_date("codigo_mes", "yyyyMM"), 12), "yyyyMM")
    prev = m.select("codigo_provincia", year_later.alias("codigo_mes"), F.col("paro_total").alias("_prev"))
    out = m.join(prev, on=["codigo_provincia", "codigo_mes"], how="left")
    return out.select("codigo_provincia", "codigo_mes", "paro_total", "municipalities", "suppressed",
                      (F.col("paro_total") - F.col("_prev")).alias("yoy_change"))


def energy_vs_unemployment(municipal: DataFrame, unemployment: DataFrame) -> DataFrame:
    """Monthly residential energy per contract of a municipality beside its unemployment."""
    e = (municipal.where(F.col("sector") == RESIDENTIAL)
         .select("community", "municipality", "month", "energy_per_contract", "contract_days"))
    u = (six_digit_months(unemployment)
         .select(F.col("comunidad_autonoma").alias("community"), strip_ws(F.col("municipio")).alias("municipality"),
                 F.concat_ws("-", F.substring("codigo_mes", 1, 4), F.substring("codigo_mes", 5, 2)).alias("month"),
                 "total_paro_registrado", "codigo_municipio")
         .groupBy("community", "municipality", "month")
         .agg(F.sum("total_paro_registrado").alias("paro_total"),
              F.count_distinct("codigo_municipio").alias("matched_codes")))
    return e.join(u, on=["community", "municipality", "month"], how="inner")


# Plain SQL statements of the same results over the raw tables, used to
# check the DataFrame jobs against an independent engine. Each starts from
# the current tariff rows.
_CURRENT_TARIFF_CTE = "WITH cur AS (" + CURRENT_TARIFF_DAYS_SQL + ")\n"

MONTHLY_TARIFF_ENERGY_SQL = _CURRENT_TARIFF_CTE + """
SELECT community, strftime(dataDate, '%Y-%m') AS month, sector, fare,
       sum(sumEnergy_kWh) AS total_energy_kWh, CAST(sum(sumContracts) AS BIGINT) AS contract_days,
       count(DISTINCT dataDate) AS days,
       CASE WHEN sum(sumContracts) <> 0 THEN sum(sumEnergy_kWh) / sum(sumContracts) END AS energy_per_contract
FROM cur GROUP BY community, month, sector, fare
"""

MUNICIPALITY_MONTHLY_ENERGY_SQL = _CURRENT_TARIFF_CTE + """
SELECT community, municipality, strftime(dataDate, '%Y-%m') AS month, sector,
       sum(sumEnergy_kWh) AS total_energy_kWh, CAST(sum(sumContracts) AS BIGINT) AS contract_days,
       CASE WHEN sum(sumContracts) <> 0 THEN sum(sumEnergy_kWh) / sum(sumContracts) END AS energy_per_contract
FROM cur GROUP BY community, municipality, month, sector
"""

FARE_MIX_SHARE_SQL = _CURRENT_TARIFF_CTE + """
, m AS (
  SELECT community, strftime(dataDate, '%Y-%m') AS month, fare, coalesce(sum(sumEnergy_kWh), 0.0) AS energy_kWh
  FROM cur GROUP BY community, month, fare)
SELECT community, month, fare, energy_kWh, community_energy_kWh,
       CASE WHEN community_energy_kWh <> 0 THEN energy_kWh / community_energy_kWh END AS share
FROM (SELECT *, sum(energy_kWh) OVER (PARTITION BY community, month) AS community_energy_kWh FROM m)
"""

MISSING_TARIFF_DAYS_SQL = """
WITH d AS (SELECT DISTINCT community, municipality, sector, fare, dataDate FROM tariff_days),
g AS (SELECT *, lag(dataDate) OVER (PARTITION BY community, municipality, sector, fare ORDER BY dataDate) AS prev
      FROM d)
SELECT community, municipality, sector, fare,
       CAST(unnest(range(CAST(prev AS TIMESTAMP) + INTERVAL 1 DAY, CAST(dataDate AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
         AS dataDate
FROM g WHERE dataDate - prev > 1
"""

_SIX_DIGIT_UNEMPLOYMENT = """
u AS (SELECT DISTINCT * FROM unemployment_months WHERE regexp_full_match(codigo_mes, '[0-9]{6}'))
"""

UNEMPLOYMENT_MONTHLY_BY_PROVINCE_SQL = "WITH " + _SIX_DIGIT_UNEMPLOYMENT + """
, m AS (
  SELECT codigo_provincia, codigo_mes, CAST(sum(total_paro_registrado) AS BIGINT) AS paro_total,
         count(DISTINCT codigo_municipio) AS municipalities,
         count(*) FILTER (WHERE total_paro_registrado IS NULL) AS suppressed
  FROM u GROUP BY codigo_provincia, codigo_mes)
SELECT a.codigo_provincia, a.codigo_mes, a.paro_total, a.municipalities, a.suppressed,
       a.paro_total - b.paro_total AS yoy_change
FROM m a LEFT JOIN m b
  ON a.codigo_provincia = b.codigo_provincia
 AND b.codigo_mes = strftime(strptime(a.codigo_mes, '%Y%m') - INTERVAL 12 MONTH, '%Y%m')
"""

ENERGY_VS_UNEMPLOYMENT_SQL = _CURRENT_TARIFF_CTE + ", " + _SIX_DIGIT_UNEMPLOYMENT + """
, e AS (
  SELECT community, municipality, strftime(dataDate, '%Y-%m') AS month,
         sum(sumEnergy_kWh) AS energy, CAST(sum(sumContracts) AS BIGINT) AS contract_days
  FROM cur WHERE sector = 'Residencial' GROUP BY community, municipality, month),
p AS (
  SELECT comunidad_autonoma AS community,
         regexp_replace(municipio, '""" + SQL_OUTER_WS + """', '', 'g') AS municipality,
         substr(codigo_mes, 1, 4) || '-' || substr(codigo_mes, 5, 2) AS month,
         CAST(sum(total_paro_registrado) AS BIGINT) AS paro_total,
         count(DISTINCT codigo_municipio) AS matched_codes
  FROM u GROUP BY ALL)
SELECT e.community, e.municipality, e.month,
       CASE WHEN contract_days <> 0 THEN energy / contract_days END AS energy_per_contract,
       contract_days, paro_total, matched_codes
FROM e JOIN p ON e.community = p.community AND e.municipality = p.municipality AND e.month = p.month
"""

TOP_MUNICIPALITIES_ENERGY_PER_CONTRACT_SQL = "WITH m AS (" + MUNICIPALITY_MONTHLY_ENERGY_SQL + """),
r AS (
  SELECT community, month, municipality, energy_per_contract,
         row_number() OVER (PARTITION BY community, month
                            ORDER BY energy_per_contract DESC, municipality ASC) AS rk
  FROM m WHERE sector = 'Residencial' AND energy_per_contract IS NOT NULL)
SELECT community, month, CAST(rk AS INTEGER) AS rank, municipality, energy_per_contract FROM r WHERE rk <= 10
"""

ROLLING_7DAY_TARIFF_ENERGY_SQL = _CURRENT_TARIFF_CTE + """
, d AS (
  SELECT community, municipality, dataDate, coalesce(sum(sumEnergy_kWh), 0.0) AS daily_energy_kWh
  FROM cur GROUP BY community, municipality, dataDate)
SELECT community, municipality, dataDate, daily_energy_kWh,
       sum(daily_energy_kWh) OVER w AS trailing_7d_energy_kWh,
       CAST(count(*) OVER w AS INTEGER) AS trailing_days
FROM d
WINDOW w AS (PARTITION BY community, municipality ORDER BY dataDate
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

SELFCONSUMPTION_VS_TARIFF_CONTRACTS_SQL = _CURRENT_TARIFF_CTE + ", cs AS (" + CURRENT_SELFCONSUMPTION_DAYS_SQL + """),
s AS (SELECT community, dataDate, CAST(sum(sumContracts) AS BIGINT) AS self_contracts
      FROM cs GROUP BY community, dataDate),
t AS (SELECT community, dataDate, CAST(sum(sumContracts) AS BIGINT) AS residential_contracts
      FROM cur WHERE sector = 'Residencial' GROUP BY community, dataDate)
SELECT s.community, s.dataDate, self_contracts, residential_contracts,
       CASE WHEN residential_contracts <> 0 THEN self_contracts / residential_contracts END AS ratio
FROM s JOIN t ON s.community = t.community AND s.dataDate = t.dataDate
"""

YEARLY_ENERGY_WITH_ECON_SQL = _CURRENT_TARIFF_CTE + ", e AS (" + ECON_LATEST_RELEASE_SQL + """),
y AS (
  SELECT CAST(year(dataDate) AS INTEGER) AS year, sum(sumEnergy_kWh) AS energy_kWh,
         CAST(sum(sumContracts) AS BIGINT) AS contract_days
  FROM cur WHERE contains(lower(province), 'asturias') AND sector = 'Residencial'
  GROUP BY 1)
SELECT y.year, energy_kWh, contract_days,
       CASE WHEN contract_days <> 0 THEN energy_kWh / contract_days END AS energy_per_contract,
       renta_media_hogar, ipc_electricidad, tasa_riesgo_pobreza, hogares_sin_calefaccion_pct
FROM y LEFT JOIN e ON e.Periodo = y.year
"""

ENERGY_OUTLIER_DAYS_SQL = _CURRENT_TARIFF_CTE + """
, r AS (
  SELECT community, municipality, sector, fare, dataDate, sumEnergy_kWh / sumContracts AS epc
  FROM cur WHERE sumContracts > 0 AND sumEnergy_kWh IS NOT NULL),
s AS (
  SELECT *, avg(epc) OVER w AS m, stddev_pop(epc) OVER w AS sd FROM r
  WINDOW w AS (PARTITION BY community, municipality, sector, fare))
SELECT community, municipality, sector, fare, dataDate, epc, (epc - m) / sd AS z
FROM s WHERE sd > 0 AND abs((epc - m) / sd) > 4
"""

SELFCONSUMPTION_MONTHLY_GROWTH_SQL = "WITH cs AS (" + CURRENT_SELFCONSUMPTION_DAYS_SQL + """),
r AS (
  SELECT community, regexp_replace(nfc_normalize(selfConsumption), '""" + SQL_OUTER_WS + """', '', 'g') AS label,
         dataDate, sumContracts
  FROM cs),
d AS (SELECT community, label, dataDate, CAST(sum(sumContracts) AS BIGINT) AS c FROM r GROUP BY ALL),
m AS (SELECT community, label, strftime(dataDate, '%Y-%m') AS month, max(dataDate) AS month_end_day
      FROM d GROUP BY ALL),
e AS (SELECT m.*, d.c AS month_end_contracts FROM m
      JOIN d ON d.community = m.community AND d.label = m.label AND d.dataDate = m.month_end_day),
p AS (SELECT a.*, b.month_end_contracts AS prev FROM e a
      LEFT JOIN e b ON a.community = b.community AND a.label = b.label
       AND b.month = strftime(strptime(a.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m'))
SELECT community, label, month, month_end_day, month_end_contracts, prev AS prev_month_end_contracts,
       month_end_contracts - prev AS change,
       CASE WHEN prev <> 0 THEN (month_end_contracts - prev) / prev END AS pct_change
FROM p
"""
