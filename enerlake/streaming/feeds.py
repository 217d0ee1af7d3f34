"""Feed observations kept current from a stream of fetched responses.

Each micro-batch is flattened into observation versions; within the batch
the first fetched version of every identity ``(table_name, geo_id,
doc_id)`` is picked by a grouped ``min``. A candidate is stored only when
no stored version of its identity is as early or earlier, found with an
anti-join restricted to the (table, month) partitions the batch touches.
Responses arrive in fetch order, so a stored identity is normally never
written again; the stored table is read back with the same first-wins
choice, which keeps the result exact even when two fetches tie.

The anti-join also makes a replayed batch (after a stop between the write
and the checkpoint commit) write nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.functions.time import month_key
from enerlake.operators.versions import first_per_key
from enerlake.plans.feeds import FETCH_ORDER, IDENTITY
from enerlake.sources.feeds import OBSERVATION_COLUMNS, observation_points
from enerlake.streaming.common import run_batches
from enerlake.tables import read_if_exists

STORED_COLUMNS = OBSERVATION_COLUMNS + ["fetched_at", "pos"]


def observations_path(store_root: str) -> str:
    return os.path.join(store_root, "feed_observations")


def _version(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}") for c in FETCH_ORDER])


def apply_feed_batch(spark: SparkSession, batch: DataFrame, store_root: str) -> None:
    """Store the observations of one batch of responses that are not stored yet."""
    path = observations_path(store_root)
    versions = observation_points(batch).select(*STORED_COLUMNS)
    firsts = (first_per_key(versions, IDENTITY, FETCH_ORDER)
              .withColumn("month", F.coalesce(month_key(F.col("dataDate")), F.lit("none"))))
    stored = read_if_exists(spark, path)
    if stored is not None:
        touched = firsts.select("table_name", "month").distinct()
        earlier = (stored.withColumn("month", F.col("month").cast("string"))
                   .join(touched, on=["table_name", "month"], how="left_semi")
                   .select(*[F.col(c).alias(f"s_{c}") for c in IDENTITY + FETCH_ORDER]))
        same_identity = [firsts[c].eqNullSafe(earlier[f"s_{c}"]) for c in IDENTITY]
        not_later = _version("s_") <= F.struct(*[firsts[c] for c in FETCH_ORDER])
        firsts = firsts.join(earlier, on=same_identity + [not_later], how="left_anti")
    (firsts.hint("rebalance", "table_name", "month").write.mode("append")
     .partitionBy("table_name", "month").parquet(path))


def start_feed_observation_stream(spark: SparkSession, responses_stream: DataFrame, store_root: str,
                                  checkpoint: str, trigger: dict | None = None, wait: bool = True):
    """Run the observation store over a stream of feed responses."""
    return run_batches(responses_stream, lambda df, _id: apply_feed_batch(spark, df, store_root),
                       checkpoint, "feed_observations", trigger, wait)


def read_feed_observations(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored observations, one row per identity, the first fetched version."""
    stored = read_if_exists(spark, observations_path(store_root))
    if stored is None:
        return spark.createDataFrame([], "table_name string, geo_id bigint, doc_id string, category string, "
                                         "widget string, type string, value double, percentage double, "
                                         "datetime string, dataDate date, response_id bigint")
    stored = stored.withColumn("table_name", F.col("table_name").cast("string"))
    return first_per_key(stored.select(*STORED_COLUMNS), IDENTITY, FETCH_ORDER).select(*OBSERVATION_COLUMNS)
