"""Fetching feed responses: one HTTP GET per planned request, run on the executors.

The request table (feed, month window, URL) is spread over ``partitions``
tasks and each task fetches its requests with ``mapInPandas``; the only
Python in the plan is the network call itself. Every answer, successful or
not, becomes one row of the responses table, which is written before any
parsing so that a failed parse never costs a second request.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Status recorded when no HTTP answer arrived at all (connection refused,
# timeout, name resolution).
NO_ANSWER = 0

REQUEST_COLUMNS = ["category", "widget", "geo_id", "window_start", "window_end", "request_url"]
FETCHED_SCHEMA = ("category string, widget string, geo_id bigint, window_start timestamp, window_end timestamp, "
                  "request_url string, fetched_at timestamp, status bigint, body string")
RESPONSE_COLUMNS = ["response_id", "category", "widget", "geo_id", "window_start", "window_end",
                    "request_url", "fetched_at", "status", "body"]


def http_get(url: str, timeout: float = 60.0) -> tuple[int, str]:
    """GET ``url``; returns ``(status, body)``. Non-2xx answers keep their status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError) as err:
        return NO_ANSWER, str(err)


def fetch_responses(requests: DataFrame, transport: Callable[[str], tuple[int, str]] | None = None,
                    partitions: int = 8) -> DataFrame:
    """Fetch every request and return rows shaped like the responses table.

    ``transport(url) -> (status, body)`` defaults to :func:`http_get`; it
    must be picklable, since it runs in the executors. ``response_id`` is a
    hash of the URL and the fetch instant, so a retried request gets a new
    id while its earlier answer stays in the table.
    """
    get = transport or http_get

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fetched_at, status, body = [], [], []
            for url in batch["request_url"]:
                fetched_at.append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                code, text = get(url)
                status.append(int(code))
                body.append(text)
            yield batch.assign(fetched_at=pd.to_datetime(fetched_at), status=status, body=body)

    fetched = requests.select(*REQUEST_COLUMNS).repartition(partitions).mapInPandas(fetch, FETCHED_SCHEMA)
    return fetched.withColumn("response_id", F.xxhash64("request_url", "fetched_at")).select(*RESPONSE_COLUMNS)


def answers_from(requests: DataFrame, saved: DataFrame, latest: bool = False) -> DataFrame:
    """Answer requests from responses saved earlier instead of asking the service.

    A request gets its feed's earliest (or ``latest``) response for the same
    month, by ``fetched_at`` and then ``response_id``; without one it fails
    with status 0. Returns rows like :func:`fetch_responses`.
    """
    feed = ["category", "widget", "geo_id"]
    month = F.date_trunc("month", F.col("window_start")).cast("date")
    pick = F.max if latest else F.min
    best = (saved.groupBy(*[F.col(c).alias(f"_{c}") for c in feed], month.alias("_month"))
            .agg(pick(F.struct("fetched_at", "response_id", "status", "body")).alias("_answer")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in feed]
    return (requests.join(best, [*same, month == F.col("_month")], "left")
            .select("_answer.response_id", *REQUEST_COLUMNS[:3], F.col("window_start").cast("timestamp").alias("window_start"),
                    F.col("window_end").cast("timestamp").alias("window_end"), "request_url", "_answer.fetched_at",
                    F.coalesce("_answer.status", F.lit(NO_ANSWER).cast("bigint")).alias("status"), "_answer.body"))
