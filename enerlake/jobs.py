"""Runnable jobs: each reads the dataset tables from a folder and returns a DataFrame.

Every function here takes ``(spark, folder)``, where ``folder`` holds one
Parquet table per dataset (``tariff_days.parquet`` and so on). The work is
done by the plan functions in :mod:`enerlake.plans`, which take and return
DataFrames and can be used directly on any source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.plans import feed_load as fl
from enerlake.plans import feeds as fd
from enerlake.plans import features as ft
from enerlake.plans import forecast as fc
from enerlake.plans import groups as gr
from enerlake.plans import ingest as ig
from enerlake.plans import modeling as ml
from enerlake.plans import quality as qa
from enerlake.plans import risk as rk
from enerlake.plans import series as sr
from enerlake.plans import tariff as tf
from enerlake.plans import exports as ex
from enerlake.plans import poverty as pv
from enerlake.plans import versions as vs
from enerlake.sources import feeds as src_feeds
from enerlake.streaming import common as st_common
from enerlake.streaming import feeds as st_feeds
from enerlake.streaming import landing as st_landing
from enerlake.streaming import markers as st_markers
from enerlake.streaming import tariff as st_tariff

from enerlake.session import _warehouse_path, work_dir
from enerlake.sources import landing as ld
from enerlake.sources.fetch import answers_from
from enerlake.tables import DATASET_TABLES, read_table, read_tables, table_path


def _t(spark, folder, name):
    return read_table(spark, folder, name)


# -- current versions ------------------------------------------------------

def _current_tariff(spark: SparkSession, folder: str) -> DataFrame:
    return vs.current_tariff_days(_t(spark, folder, "tariff_days"))


def _current_selfconsumption(spark: SparkSession, folder: str) -> DataFrame:
    return vs.current_selfconsumption_days(_t(spark, folder, "selfconsumption_days"))


def current_tariff_days(spark: SparkSession, folder: str, stored_path: str | None = None) -> DataFrame:
    """Merge the delivered tariff rows into the current table at ``stored_path`` (a new one by default)."""
    return vs.store_tariff_days(spark, _t(spark, folder, "tariff_days"),
                                stored_path or work_dir(spark, "current-tariff-days"))


def current_selfconsumption_days(spark: SparkSession, folder: str, stored_path: str | None = None) -> DataFrame:
    """Merge the delivered self-consumption rows into the current table at ``stored_path`` (a new one by default)."""
    return vs.store_selfconsumption_days(spark, _t(spark, folder, "selfconsumption_days"),
                                         stored_path or work_dir(spark, "current-selfconsumption-days"))


def econ_latest_release(spark: SparkSession, folder: str) -> DataFrame:
    return vs.econ_latest_release(_t(spark, folder, "econ_indicators"))


# -- energy features and enrichments ----------------------------------------

def build_energy_features(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Build and save the feature table; its type codes stay the same for every build below ``store_root``."""
    return ft.store_energy_features(spark, _t(spark, folder, "selfconsumption_days"), _t(spark, folder, "tariff_days"),
                                    store_root or work_dir(spark, "energy-features"))


def refresh_energy_features(spark: SparkSession, folder: str, store_root: str | None = None,
                            first_load_end: str = "2022-07-01T00:00:00Z") -> DataFrame:
    """Build the feature table from what was delivered before ``first_load_end``, then bring it up to date with all rows."""
    store_root = store_root or work_dir(spark, "energy-features")
    selfc, tariff = _t(spark, folder, "selfconsumption_days"), _t(spark, folder, "tariff_days")
    early = F.col("loaded_at") < F.to_timestamp(F.lit(first_load_end))
    ft.store_energy_features(spark, selfc.where(early), tariff.where(early), store_root)
    return ft.store_energy_features(spark, selfc, tariff, store_root)


def join_unemployment_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return ft.join_unemployment_monthly(_t(spark, folder, "selfconsumption_days"),
                                        _t(spark, folder, "unemployment_months"))


def join_generation_by_day(spark: SparkSession, folder: str) -> DataFrame:
    obs = fd.observations_of(_t(spark, folder, "feed_responses"), fd.GENERATION_TABLE)
    return ft.join_observations_by_day(_t(spark, folder, "selfconsumption_days"), obs)


def join_balance_by_day(spark: SparkSession, folder: str) -> DataFrame:
    obs = fd.observations_of(_t(spark, folder, "feed_responses"), fd.BALANCE_TABLE, ft.DEFAULT_REGION_GEO_ID)
    return ft.join_observations_by_day(_t(spark, folder, "selfconsumption_days"), obs)


# -- feeds -----------------------------------------------------------------

def flatten_balance_responses(spark: SparkSession, folder: str) -> DataFrame:
    return src_feeds.flatten_balance_responses(_t(spark, folder, "feed_responses"))


def flatten_generation_responses(spark: SparkSession, folder: str) -> DataFrame:
    return src_feeds.flatten_generation_responses(_t(spark, folder, "feed_responses"))


def ingest_feed_observations(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Land the responses, add observations not stored yet to one table per feed, and return all stored ones."""
    responses = _t(spark, folder, "feed_responses")
    store_root = store_root or work_dir(spark, "feed-tables")
    fd.store_feed_observations(spark, responses, store_root)
    stored = fd.read_stored_observations(spark, store_root)
    return fd.ingest_feed_observations(responses.limit(0)) if stored is None else stored


def latest_feed_observations(spark: SparkSession, folder: str, stored_path: str | None = None) -> DataFrame:
    """Upsert the latest version of every observation into the feed tables at ``stored_path`` (new ones by default)."""
    return fd.store_latest_observations(spark, _t(spark, folder, "feed_responses"),
                                        stored_path or work_dir(spark, "latest-observations"))


def resume_feed_load(spark: SparkSession, folder: str, store_root: str | None = None,
                     first_end: str = "2024-02-15T23:59") -> DataFrame:
    """Load all feeds up to ``first_end``, then up to the end of the period, and return the stored observations.

    The saved responses answer in place of the service: the first load gets
    the earliest response of a month, the second one the latest.
    """
    responses = _t(spark, folder, "feed_responses")
    store_root = store_root or work_dir(spark, "feed-load")
    start, end = fd.DEFAULT_PERIOD
    for until, latest in ((first_end, False), (end, True)):
        fl.load_feeds(spark, fd.feeds_of(responses), store_root, start, until,
                      fetch=lambda requests, latest=latest: answers_from(requests, responses, latest))
    stored = fl.loaded_observations(spark, store_root)
    return fd.ingest_feed_observations(responses.limit(0)) if stored is None else stored


def feed_request_urls(spark: SparkSession, folder: str) -> DataFrame:
    return fd.feed_request_urls(_t(spark, folder, "feed_responses"))


def resume_feed_requests(spark: SparkSession, folder: str) -> DataFrame:
    return fd.resume_feed_requests(_t(spark, folder, "feed_responses"), _t(spark, folder, "feed_markers"))


def feed_fetch_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return fd.feed_fetch_ledger(_t(spark, folder, "feed_responses"))


def feed_missing_windows(spark: SparkSession, folder: str) -> DataFrame:
    return fd.feed_missing_windows(_t(spark, folder, "feed_responses"))


def feed_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return fd.feed_revisions(_t(spark, folder, "feed_responses"))


def percentage_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return fd.percentage_consistency(fd.ingest_feed_observations(_t(spark, folder, "feed_responses")))


def generation_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return fd.generation_mix_monthly(fd.observations_of(_t(spark, folder, "feed_responses"), fd.GENERATION_TABLE))


def balance_daily_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return fd.balance_daily_pivot(fd.observations_of(_t(spark, folder, "feed_responses"), fd.BALANCE_TABLE))


def renewable_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return fd.renewable_share_monthly(balance_daily_pivot(spark, folder))


# -- tariff and self-consumption analytics ----------------------------------

def monthly_tariff_energy(spark: SparkSession, folder: str) -> DataFrame:
    return tf.monthly_tariff_energy(_current_tariff(spark, folder))


def municipality_monthly_energy(spark: SparkSession, folder: str) -> DataFrame:
    return tf.municipality_monthly_energy(_current_tariff(spark, folder))


def top_municipalities_energy_per_contract(spark: SparkSession, folder: str) -> DataFrame:
    return tf.top_municipalities_energy_per_contract(municipality_monthly_energy(spark, folder))


def fare_mix_share(spark: SparkSession, folder: str) -> DataFrame:
    return tf.fare_mix_share(_current_tariff(spark, folder))


def rolling_7day_tariff_energy(spark: SparkSession, folder: str) -> DataFrame:
    return tf.rolling_7day_tariff_energy(_current_tariff(spark, folder))


def energy_outlier_days(spark: SparkSession, folder: str) -> DataFrame:
    return tf.energy_outlier_days(_current_tariff(spark, folder))


def approx_distinct_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    return tf.approx_distinct_municipalities(_t(spark, folder, "tariff_days"))


def approx_energy_per_contract_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return tf.approx_energy_per_contract_quantiles(_current_tariff(spark, folder))


def missing_tariff_days(spark: SparkSession, folder: str) -> DataFrame:
    return tf.missing_tariff_days(_t(spark, folder, "tariff_days"))


def yearly_energy_with_econ(spark: SparkSession, folder: str) -> DataFrame:
    return tf.yearly_energy_with_econ(_current_tariff(spark, folder), econ_latest_release(spark, folder))


def selfconsumption_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return tf.selfconsumption_monthly_growth(_current_selfconsumption(spark, folder))


def selfconsumption_vs_tariff_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return tf.selfconsumption_vs_tariff_contracts(_current_selfconsumption(spark, folder),
                                                  _current_tariff(spark, folder))


def unemployment_monthly_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return tf.unemployment_monthly_by_province(_t(spark, folder, "unemployment_months"))


def energy_vs_unemployment(spark: SparkSession, folder: str) -> DataFrame:
    return tf.energy_vs_unemployment(municipality_monthly_energy(spark, folder),
                                     _t(spark, folder, "unemployment_months"))


# -- data quality ------------------------------------------------------------

def province_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return qa.province_spelling_variants({"tariff_days": _t(spark, folder, "tariff_days"),
                                          "selfconsumption_days": _t(spark, folder, "selfconsumption_days")})


def selfconsumption_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return qa.selfconsumption_label_variants(_t(spark, folder, "selfconsumption_days"))


def duplicate_delivery_rows(spark: SparkSession, folder: str) -> DataFrame:
    return qa.duplicate_delivery_rows(_t(spark, folder, "tariff_days"))


def conflicting_key_versions(spark: SparkSession, folder: str) -> DataFrame:
    return qa.conflicting_key_versions(_t(spark, folder, "tariff_days"))


def late_delivered_rows(spark: SparkSession, folder: str) -> DataFrame:
    return qa.late_delivered_rows(_t(spark, folder, "tariff_days"))


def quarantine_tariff_rows(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Write the clean tariff rows and the quarantined ones below ``out_root``; returns the quarantine."""
    out_root = out_root or work_dir(spark, "checked-tariff-days")
    clean, quarantine = os.path.join(out_root, "clean"), os.path.join(out_root, "quarantine")
    qa.split_tariff_rows(_t(spark, folder, "tariff_days"), clean, quarantine)
    return spark.read.parquet(quarantine)


def territory_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return qa.territory_code_conflicts(_t(spark, folder, "territorial_units"))


def unemployment_row_checks(spark: SparkSession, folder: str) -> DataFrame:
    return qa.unemployment_row_checks(_t(spark, folder, "unemployment_months"))


def flood_exposure_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return qa.flood_exposure_by_municipality(_t(spark, folder, "flood_areas"), _t(spark, folder, "territorial_units"))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return qa.dataset_profile(read_tables(spark, folder, DATASET_TABLES))


SCAN_COLUMNS = ["table_name", "dataDate", "community", "province", "municipality", "sector", "fare",
                "selfConsumption", "sumPower_kW", "sumPouredEnergy_kWh", "sumContracts", "sumEnergy_kWh",
                "source_file", "loaded_at"]


def scan_tables_by_prefix(spark: SparkSession, folder: str, pattern: str = r"(tariff|selfconsumption)_") -> DataFrame:
    out = qa.scan_tables_by_prefix(read_tables(spark, folder, DATASET_TABLES), pattern, SCAN_COLUMNS)
    if out is None:
        return spark.createDataFrame([], "table_name string")
    return out


# -- landing folder ------------------------------------------------------------

def list_dataset_files(spark: SparkSession, folder: str) -> DataFrame:
    return ld.list_dataset_files(_t(spark, folder, "landed_files")).select(
        "dataset", "path", "length", "modificationTime")


def ingest_selfconsumption_files(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return ig.ingest_selfconsumption_files(spark, _t(spark, folder, "landed_files"), out_root or work_dir(spark, "selfconsumption-files"))


def ingest_tariff_files(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return ig.ingest_tariff_files(spark, _t(spark, folder, "landed_files"), out_root or work_dir(spark, "tariff-files"))


def ingest_unemployment_files(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return ig.ingest_unemployment_files(spark, _t(spark, folder, "landed_files"), out_root or work_dir(spark, "unemployment-files"))


def validate_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return ig.validate_landed_files(_t(spark, folder, "landed_files"))


def row_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    return ig.row_ordinals(_t(spark, folder, "landed_files"))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ig.preview_rows(_t(spark, folder, "landed_files"))


def ingest_csv_landing(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Load the landing files into dataset tables under ``out_root`` (a fresh folder by default)."""
    return ig.ingest_csv_landing(spark, _t(spark, folder, "landed_files"),
                                 out_root or work_dir(spark, "landing"))


def ingest_new_landed_files(spark: SparkSession, folder: str, out_root: str | None = None,
                            since: str = "2024-08-20T00:00:00Z") -> DataFrame:
    return ig.ingest_new_landed_files(spark, _t(spark, folder, "landed_files"),
                                      out_root or work_dir(spark, "landing-incremental"), since)


def salvage_rejected_files(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return ig.salvage_rejected_files(spark, _t(spark, folder, "landed_files"), out_root or work_dir(spark, "landing-salvaged"))


def stored_column_inventory(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return ig.stored_column_inventory(spark, _t(spark, folder, "landed_files"), out_root or work_dir(spark, "landing-columns"))


# -- models ------------------------------------------------------------------

_MODELS: dict[tuple[str, str], ml.EnergyModels] = {}


def _features(spark: SparkSession, folder: str, codes: DataFrame | None = None) -> DataFrame:
    return ft.build_energy_features(_t(spark, folder, "selfconsumption_days"), _t(spark, folder, "tariff_days"), type_codes=codes)


def _split(spark: SparkSession, folder: str, codes: DataFrame | None = None) -> DataFrame:
    return ml.split_train_holdout(_features(spark, folder, codes))


def energy_models(spark: SparkSession, folder: str, params: dict | None = None,
                  registry: str | None = None) -> tuple[ml.EnergyModels, DataFrame]:
    """Fitted models for the feature table of ``folder``, with the split they used.

    Models are saved in a registry folder keyed by a digest of the training
    data and the settings; a later call on the same data loads them instead of
    refitting. The registry keeps the type codes of all its models, saved
    before any model that uses them, so a new label doesn't shift the others.
    """
    params = {**ml.GBT_DEFAULTS, **(params or {})}
    registry = registry or os.path.join(_warehouse_path(spark), "enerlake_models")
    codes = ft.saved_type_codes(spark, _t(spark, folder, "selfconsumption_days"), os.path.join(registry, "selfconsumption_codes"))
    split = _split(spark, folder, codes).checkpoint(eager=True)
    name = f"{ml.fingerprint(split)}-ranges{ml.RANGES}-" + "-".join(f"{k}{params[k]}" for k in sorted(params))
    key = (spark.sparkContext.applicationId, name)  # models live as long as their session
    if key in _MODELS:
        return _MODELS[key], split
    target = os.path.join(registry, name)
    try:
        models = ml.EnergyModels.load(spark, target)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc) \
                and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        models = ml.fit_energy_models(split, ml.model_features(_features(spark, folder, codes)), params)
        models.save(target)
    _MODELS[key] = models
    return models, split


def training_set_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ml.training_set_summary(_features(spark, folder))


def split_train_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return _split(spark, folder)


def train_energy_model(spark: SparkSession, folder: str) -> DataFrame:
    models, split = energy_models(spark, folder)
    return ml.evaluate_models(models, split)


def energy_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    models, _ = energy_models(spark, folder)
    return ml.feature_importance(models)


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    models, split = energy_models(spark, folder)
    return ml.holdout_predictions(models, split)


def partial_dependence(spark: SparkSession, folder: str) -> DataFrame:
    models, split = energy_models(spark, folder)
    return ml.partial_dependence(models, split)


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    features = _features(spark, folder)
    return ml.feature_correlations(features, ml.model_features(features))


def feature_target_pairs(spark: SparkSession, folder: str) -> DataFrame:
    features = _features(spark, folder)
    return ml.feature_target_pairs(features, ml.model_features(features))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    features = _features(spark, folder)
    return ml.standardize_features(features, ml.model_features(features))


# -- exports -------------------------------------------------------------------

def export_features_csv(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Export the feature table as UTF-8 CSV and return the rows read back from the files."""
    return ex.export_features_csv(spark, _features(spark, folder),
                                  out_root or work_dir(spark, "export-features"))


def export_datasets_latin1(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Export every dataset as ISO-8859-1 CSV and report each export."""
    observations = fd.ingest_feed_observations(_t(spark, folder, "feed_responses"))
    feeds = {name: observations.where(F.col("table_name") == name)
             for name in (fd.GENERATION_TABLE, fd.BALANCE_TABLE)}
    return ex.export_datasets_latin1(spark, read_tables(spark, folder, ex.INDEXED_DATASETS), feeds,
                                     out_root or work_dir(spark, "export-latin1"))


# -- streams -------------------------------------------------------------------
# Each job streams one table of ``folder`` from a new checkpoint and
# returns the stored result once everything available has been processed.

def stream_tariff_monthly_totals(spark: SparkSession, folder: str, store_root: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    tariff = _t(spark, folder, "tariff_days")
    store_root = store_root or work_dir(spark, "tariff-totals")
    stream = st_common.stored_table_stream(spark, table_path(folder, "tariff_days"), tariff.schema)
    st_tariff.start_tariff_totals_stream(spark, stream, store_root,
                                         checkpoint or st_common.stream_checkpoint(spark, "tariff-totals"))
    return st_tariff.read_tariff_totals(spark, store_root)


def stream_feed_observations(spark: SparkSession, folder: str, store_root: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    responses = _t(spark, folder, "feed_responses")
    store_root = store_root or work_dir(spark, "feed-observations")
    stream = st_common.stored_table_stream(spark, table_path(folder, "feed_responses"), responses.schema)
    st_feeds.start_feed_observation_stream(spark, stream, store_root,
                                           checkpoint or st_common.stream_checkpoint(spark, "feed-observations"))
    return st_feeds.read_feed_observations(spark, store_root)


def stream_feed_markers(spark: SparkSession, folder: str, store_root: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    responses = _t(spark, folder, "feed_responses")
    store_root = store_root or work_dir(spark, "feed-markers")
    stream = st_common.stored_table_stream(spark, table_path(folder, "feed_responses"), responses.schema)
    st_markers.start_marker_stream(spark, stream, store_root,
                                   checkpoint or st_common.stream_checkpoint(spark, "feed-markers"))
    return st_markers.read_markers(spark, store_root)


def stream_landed_files(spark: SparkSession, folder: str, out_root: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    files = _t(spark, folder, "landed_files")
    out_root = out_root or work_dir(spark, "landing-stream")
    stream = st_common.stored_table_stream(spark, table_path(folder, "landed_files"), files.schema)
    st_landing.start_landing_stream(spark, stream, out_root,
                                    checkpoint or st_common.stream_checkpoint(spark, "landing-stream"))
    return st_landing.read_landing_reports(spark, out_root)


# -- energy poverty --------------------------------------------------------------

def energy_poverty_score(spark: SparkSession, folder: str) -> DataFrame:
    return pv.energy_poverty_score(energy_vs_unemployment(spark, folder), econ_latest_release(spark, folder))


# -- municipalities --------------------------------------------------------------

def municipality_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rk.municipality_risk_profile(
        _t(spark, folder, "municipality_households"), _t(spark, folder, "territorial_units"), _t(spark, folder, "unemployment_months"),
        municipality_monthly_energy(spark, folder), energy_poverty_score(spark, folder), flood_exposure_by_municipality(spark, folder))


def income_cohort_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return rk.income_cohort_comparison(municipality_risk_profile(spark, folder))


def municipality_risk_groups(spark: SparkSession, folder: str) -> DataFrame:
    return gr.municipality_risk_groups(municipality_risk_profile(spark, folder))


def regional_risk_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return rk.regional_risk_comparison(municipality_risk_profile(spark, folder), _t(spark, folder, "territorial_units"))


def forecast_municipality_energy(spark: SparkSession, folder: str) -> DataFrame:
    return fc.forecast_municipality_energy(municipality_monthly_energy(spark, folder))


def persistent_risk_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    return rk.persistent_risk_municipalities(energy_poverty_score(spark, folder))


# -- daily series ------------------------------------------------------------------

def complete_tariff_series(spark: SparkSession, folder: str) -> DataFrame:
    return sr.complete_tariff_series(_t(spark, folder, "tariff_days"))


def merge_province_days(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save one daily table of all sources for the focus province at ``path`` (a new folder by default) and return it."""
    merged = sr.merge_province_days(
        _current_selfconsumption(spark, folder), _current_tariff(spark, folder), unemployment_monthly_by_province(spark, folder),
        balance_daily_pivot(spark, folder), fd.observations_of(_t(spark, folder, "feed_responses"), fd.GENERATION_TABLE))
    return sr.store_province_days(spark, merged, path or work_dir(spark, "province-days"))
