"""The energy feature table and its optional enrichments.

For one province, each daily self-consumption row is paired with the
province's daily tariff rows of the same day, and three columns are derived:
energy per tariff contract (the model label), power per self-consumption
contract and a stable code for the self-consumption type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.functions.ratios import per_contract
from enerlake.functions.text import contains_ignore_case
from enerlake.functions.time import local_day
from enerlake.operators.joins import left_join_suffixed
from enerlake.operators.ranking import category_codes, encode_category
from enerlake.stored import current_rows, in_units, latest_records, replace_units
from enerlake.tables import read_if_exists

DEFAULT_PROVINCE = "Asturias"
DEFAULT_PROVINCE_CODE = 33
DEFAULT_REGION_GEO_ID = 11

FEATURE_COLUMNS = [
    "dataDate", "province", "community_x", "selfConsumption", "sumPower_kW",
    "sumPouredEnergy_kWh", "sumContracts_x", "source_file_x", "loaded_at_x", "community_y",
    "municipality", "sector", "fare", "sumContracts_y", "sumEnergy_kWh", "source_file_y",
    "loaded_at_y", "energy_per_contract", "selfConsumption_encoded", "power_per_contract",
]
TYPE_CODE = "selfConsumption_encoded"


def province_rows(df: DataFrame, province: str = DEFAULT_PROVINCE) -> DataFrame:
    """Rows whose province contains ``province`` ignoring case; nulls drop.

    A case-insensitive substring test cannot be pushed into the Parquet
    scan beyond ``IsNotNull``; it runs inside the scan's codegen stage.
    """
    return df.where(contains_ignore_case(F.col("province"), province))


def build_energy_features(selfc: DataFrame, tariff: DataFrame, province: str = DEFAULT_PROVINCE,
                          type_codes: DataFrame | None = None) -> DataFrame:
    """Self-consumption rows of ``province`` left-joined to its tariff rows.

    The join is on the exact province text and the day. A self-consumption
    row pairs with every tariff row of that day (municipality, sector, fare),
    so sums over the result count each measure once per pairing.
    """
    left = province_rows(selfc, province)
    right = province_rows(tariff, province)
    joined = left_join_suffixed(left, right, on=["province", "dataDate"])
    derived = (joined
               .withColumn("energy_per_contract", per_contract(F.col("sumEnergy_kWh"), F.col("sumContracts_y")))
               .withColumn("power_per_contract", per_contract(F.col("sumPower_kW"), F.col("sumContracts_x"))))
    # Every left row survives a left join, so the labels of the output are
    # those of the left side; ranking them there avoids re-running the join.
    if type_codes is None:
        type_codes = category_codes(left, "selfConsumption", TYPE_CODE)
    encoded = encode_category(derived, "selfConsumption", TYPE_CODE, type_codes)
    return encoded.select(*FEATURE_COLUMNS)


def new_type_codes(selfc: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Codes of the self-consumption labels in ``selfc`` that are not in ``stored`` yet.

    New labels are numbered in order after the largest stored code, so no
    label ever changes its code.
    """
    if stored is None:
        return category_codes(selfc, "selfConsumption", TYPE_CODE)
    labels = selfc.select("selfConsumption").distinct().join(stored, "selfConsumption", "left_anti")
    new = category_codes(labels, "selfConsumption", TYPE_CODE)
    used = stored.agg(F.max(TYPE_CODE)).first()[0]
    return new.withColumn(TYPE_CODE, F.col(TYPE_CODE) + F.lit(-1 if used is None else used) + 1)


def saved_type_codes(spark: SparkSession, selfc: DataFrame, codes_path: str, province: str = DEFAULT_PROVINCE) -> DataFrame:
    """The type codes kept at ``codes_path``, after adding those of labels that are new in ``selfc``."""
    new = new_type_codes(province_rows(selfc, province), read_if_exists(spark, codes_path))
    new.coalesce(1).write.mode("append").parquet(codes_path)
    return spark.read.parquet(codes_path)


def _day_digests(selfc: DataFrame, tariff: DataFrame) -> DataFrame:
    """A digest of all rows of each day, which tells whether anything was added, changed or taken away."""
    sides = [df.select("dataDate", F.xxhash64(F.lit(side), *[F.col(c) for c in sorted(df.columns)]).alias("h"))
             for side, df in enumerate((selfc, tariff))]
    return (sides[0].unionByName(sides[1]).groupBy("dataDate")
            .agg(F.sum(F.col("h").cast("decimal(20,0)")).alias("digest"), F.count(F.lit(1)).alias("source_rows")))


def store_energy_features(spark: SparkSession, selfc: DataFrame, tariff: DataFrame, store_root: str,
                          province: str = DEFAULT_PROVINCE) -> DataFrame:
    """Bring the feature table saved below ``store_root`` up to date and return it.

    Only days whose source rows differ from those of the last build are joined
    and written again; so a self-consumption row saved without tariff values
    is replaced once they arrive. The type codes are kept beside the table and
    saved before the rows that use them, and no label ever changes its code.
    """
    codes = saved_type_codes(spark, selfc, os.path.join(store_root, "selfconsumption_codes"), province)
    path, day = os.path.join(store_root, "energy_features"), ["dataDate"]
    selfc, tariff = province_rows(selfc, province), province_rows(tariff, province)
    changed, known = _day_digests(selfc, tariff), latest_records(spark, path, day)
    if known is not None:
        known = known.select(F.col("dataDate").alias("_day"), F.col("digest").alias("_digest"), F.col("source_rows").alias("_rows"))
        same = F.col("digest").eqNullSafe(F.col("_digest")) & F.col("source_rows").eqNullSafe(F.col("_rows"))
        changed = (changed.join(known, F.col("dataDate") == F.col("_day"), "full").where(~same)
                   .select(F.coalesce("dataDate", "_day").alias("dataDate"), "digest", "source_rows"))
        days = changed.select(*day).collect()  # bounded by the calendar
        changed = changed.where(in_units(day, days))
        selfc, tariff = selfc.where(in_units(day, days)), tariff.where(in_units(day, days))
    if known is None or days:
        replace_units(spark, path, build_energy_features(selfc, tariff, province, codes), day, changed)
    stored = current_rows(spark, path, day)
    return build_energy_features(selfc, tariff, province, codes) if stored is None else stored


def type_codes_of(features: DataFrame) -> DataFrame:
    """The labels of a feature table with the codes they have there."""
    return features.select("selfConsumption", TYPE_CODE).where(F.col("selfConsumption").isNotNull()).distinct()


def _focus_selfconsumption(selfc: DataFrame, province: str) -> DataFrame:
    return province_rows(selfc, province).select("dataDate", "province", "selfConsumption", "sumContracts")


def join_unemployment_monthly(selfc: DataFrame, unemployment: DataFrame, province: str = DEFAULT_PROVINCE,
                              province_code: int = DEFAULT_PROVINCE_CODE) -> DataFrame:
    """Each focus self-consumption row with its province's unemployment that month.

    Unemployment is first summed to one row per month (so the join cannot
    multiply rows) and then matched on the month written ``yyyyMM``.
    """
    monthly = (unemployment.where(F.col("codigo_provincia") == province_code)
               .groupBy("codigo_mes")
               .agg(F.sum("total_paro_registrado").alias("paro_total"),
                    F.count(F.lit(1)).alias("paro_rows")))
    left = _focus_selfconsumption(selfc, province).withColumn("_mes", F.date_format("dataDate", "yyyyMM"))
    out = left.join(monthly, left["_mes"] == monthly["codigo_mes"], "left")
    return out.select("dataDate", "province", "selfConsumption", "sumContracts",
                      "codigo_mes", "paro_total", "paro_rows")


def join_observations_by_day(selfc: DataFrame, observations: DataFrame,
                             province: str = DEFAULT_PROVINCE) -> DataFrame:
    """Each focus self-consumption row with every feed observation of its day."""
    obs = observations.select(local_day(F.col("datetime")).alias("_day"), "type", "value", "percentage")
    left = _focus_selfconsumption(selfc, province)
    out = left.join(obs, left["dataDate"] == obs["_day"], "left")
    return out.select("dataDate", "province", "selfConsumption", "sumContracts", "type", "value", "percentage")


# Plain SQL of the feature table over the raw tables, used to check the job
# against an independent engine.
BUILD_ENERGY_FEATURES_SQL = """
WITH l AS (SELECT * FROM selfconsumption_days WHERE contains(lower(province), 'asturias')),
r AS (SELECT * FROM tariff_days WHERE contains(lower(province), 'asturias')),
j AS (
  SELECT l.dataDate, l.province, l.community AS community_x, l.selfConsumption, l.sumPower_kW,
         l.sumPouredEnergy_kWh, l.sumContracts AS sumContracts_x, l.source_file AS source_file_x,
         l.loaded_at AS loaded_at_x, r.community AS community_y, r.municipality, r.sector, r.fare,
         r.sumContracts AS sumContracts_y, r.sumEnergy_kWh, r.source_file AS source_file_y,
         r.loaded_at AS loaded_at_y
  FROM l LEFT JOIN r ON l.province = r.province AND l.dataDate = r.dataDate),
codes AS (
  SELECT selfConsumption, CAST(dense_rank() OVER (ORDER BY selfConsumption) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT selfConsumption FROM j WHERE selfConsumption IS NOT NULL))
SELECT j.*,
       sumEnergy_kWh / CASE WHEN sumContracts_y = 0 THEN 1 ELSE sumContracts_y END AS energy_per_contract,
       coalesce(codes.code, -1) AS selfConsumption_encoded,
       sumPower_kW / CASE WHEN sumContracts_x = 0 THEN 1 ELSE sumContracts_x END AS power_per_contract
FROM j LEFT JOIN codes ON j.selfConsumption = codes.selfConsumption
"""

JOIN_UNEMPLOYMENT_MONTHLY_SQL = """
WITH l AS (SELECT dataDate, province, selfConsumption, sumContracts FROM selfconsumption_days
           WHERE contains(lower(province), 'asturias')),
m AS (SELECT codigo_mes, CAST(sum(total_paro_registrado) AS BIGINT) AS paro_total, count(*) AS paro_rows
      FROM unemployment_months WHERE codigo_provincia = 33 GROUP BY codigo_mes)
SELECT l.dataDate, l.province, l.selfConsumption, l.sumContracts, m.codigo_mes, m.paro_total, m.paro_rows
FROM l LEFT JOIN m ON m.codigo_mes = strftime(l.dataDate, '%Y%m')
"""
