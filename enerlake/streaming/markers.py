"""Resume markers of the feeds, kept current from a stream of fetched responses.

Responses arrive in any order and more than once. What is kept for each feed
is the union of the days that successful answers cover. It doesn't depend on
the order, and a batch that is repeated after a stop adds nothing to it. The
marker is the first day still missing, so a gap holds it until a later answer
fills it. Feeds are kept in groups, and only those in a batch are written anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.operators.ranges import merged_ranges
from enerlake.plans.feed_load import covered_days, markers_of
from enerlake.plans.feeds import FEED, land_responses
from enerlake.stored import current_rows, in_units, replace_units
from enerlake.streaming.common import run_batches

#: Groups that feeds are kept in.
GROUPS = 64
GROUP = ["feed_group"]


def _paths(store_root: str) -> tuple[str, str]:
    return os.path.join(store_root, "covered_days"), os.path.join(store_root, "markers")


def apply_marker_batch(spark: SparkSession, batch: DataFrame, store_root: str) -> None:
    """Save one batch of responses, then the days they cover, then the markers of their feeds."""
    covered_path, markers_path = _paths(store_root)
    land_responses(spark, batch, store_root)
    days = covered_days(batch).withColumn(GROUP[0], F.pmod(F.hash(*FEED), F.lit(GROUPS)))
    stored = current_rows(spark, covered_path, GROUP)
    if stored is not None:
        touched = days.select(*GROUP).distinct().collect()
        days = days.unionByName(stored.where(in_units(GROUP, touched)))
    merged = replace_units(spark, covered_path, merged_ranges(days, [*GROUP, *FEED]), GROUP)
    markers = markers_of(merged).withColumn(GROUP[0], F.pmod(F.hash(*FEED), F.lit(GROUPS)))
    replace_units(spark, markers_path, markers, GROUP)


def start_marker_stream(spark: SparkSession, responses_stream: DataFrame, store_root: str, checkpoint: str,
                        trigger: dict | None = None, wait: bool = True):
    """Keep the markers current from a stream of feed responses."""
    return run_batches(responses_stream, lambda df, _id: apply_marker_batch(spark, df, store_root),
                       checkpoint, "feed_markers", trigger, wait)


def read_markers(spark: SparkSession, store_root: str) -> DataFrame:
    """One row per feed seen so far with the next instant to fetch."""
    markers = current_rows(spark, _paths(store_root)[1], GROUP)
    if markers is None:
        return spark.createDataFrame([], "category string, widget string, geo_id bigint, last_processed string")
    return markers.select(*FEED, "last_processed")
