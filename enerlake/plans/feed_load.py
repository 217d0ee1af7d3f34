"""The feed load: ask for the months still missing, store their observations, move the markers.

A month counts as fetched only if a successful answer to a request up to its
last day was saved; months that failed or were cut short are asked for again.
Each run saves the answers first, with the bounds and status of every
request, then the observations not stored yet, then each feed's marker: the
first day that no successful request covers. A run that is stopped leaves
only whole steps behind, and the next one goes on from there.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.functions.time import format_minute, month_windows, parse_minute
from enerlake.operators.ranges import first_missing_day, merged_ranges
from enerlake.plans.feeds import (DEFAULT_BASE_URL, DEFAULT_PERIOD, FEED, raw_path, read_stored_observations, request_url,
                                  store_landed_observations)
from enerlake.sources.fetch import RESPONSE_COLUMNS, fetch_responses
from enerlake.stored import add_rows, added_rows

MARKERS_SCHEMA = "category string, widget string, geo_id bigint, last_processed string, saved_at timestamp"


def covered_days(responses: DataFrame) -> DataFrame:
    """``first`` and ``last`` day of each response's window; failed ones cover nothing but keep their start."""
    first = F.to_date("window_start")
    return responses.select(*FEED, first.alias("first"),
                            F.when(F.col("status") == 200, F.to_date("window_end")).otherwise(F.date_sub(first, 1)).alias("last"))


def markers_of(merged: DataFrame) -> DataFrame:
    """Each feed with ``last_processed``, the next instant to fetch."""
    return first_missing_day(merged, FEED).select(*FEED, format_minute(F.col("missing").cast("timestamp_ntz")).alias("last_processed"))


def missing_months(feeds: DataFrame, requested: DataFrame | None, start: str, end: str) -> DataFrame:
    """The month windows from ``start`` to ``end`` that no successful request of ``requested`` covers up to the month's last day."""
    windows = month_windows(parse_minute(F.lit(start)), parse_minute(F.lit(end)))
    wanted = feeds.select(*FEED).distinct().select(*FEED, F.inline(windows))
    if requested is None:
        return wanted
    whole = (requested.where((F.col("status") == 200) & (F.to_date("window_end") >= F.last_day("window_start")))
             .select(*[F.col(c).alias(f"_{c}") for c in FEED], F.trunc("window_start", "month").alias("_month")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FEED]
    return wanted.join(whole, [*same, F.to_date("window_start") == F.col("_month")], "left_anti")


def current_markers(spark: SparkSession, store_root: str) -> DataFrame:
    """The greatest saved marker of each feed (minute text sorts as time)."""
    markers = added_rows(spark, os.path.join(store_root, "markers"))
    if markers is None:
        return spark.createDataFrame([], MARKERS_SCHEMA)
    return markers.groupBy(*FEED).agg(F.max("last_processed").alias("last_processed"), F.max("saved_at").alias("saved_at"))


def load_feeds(spark: SparkSession, feeds: DataFrame, store_root: str, start: str = DEFAULT_PERIOD[0],
               end: str = DEFAULT_PERIOD[1], fetch: Callable[[DataFrame], DataFrame] = fetch_responses,
               base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Run one feed load into ``store_root``; returns this run's windows and their statuses.

    ``fetch`` answers a table of requests; by default each one is sent to the service.
    """
    store_landed_observations(spark, store_root, in_window=True)  # what a stopped run has saved but not taken in
    wanted = missing_months(feeds, added_rows(spark, raw_path(store_root)), start, end)
    requests = wanted.withColumn("request_url", request_url(
        F.col("category"), F.col("widget"), F.col("geo_id"), F.col("window_start"), F.col("window_end"), base_url))
    # Written at once and read back, so that no request is sent a second time.
    answers = add_rows(spark, raw_path(store_root), fetch(requests).select(*RESPONSE_COLUMNS))
    store_landed_observations(spark, store_root, in_window=True)
    requested = added_rows(spark, raw_path(store_root))
    if requested is not None:
        saved = current_markers(spark, store_root).select(*[F.col(c).alias(f"_{c}") for c in [*FEED, "last_processed"]])
        markers = markers_of(merged_ranges(covered_days(requested), FEED)).join(
            saved, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*FEED, "last_processed"]], "left_anti")
        add_rows(spark, os.path.join(store_root, "markers"), markers.withColumn("saved_at", F.current_timestamp()))
    return answers.select(*FEED, "window_start", "window_end", "status")


def loaded_observations(spark: SparkSession, store_root: str) -> DataFrame | None:
    return read_stored_observations(spark, store_root)
