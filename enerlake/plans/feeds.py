"""Feed jobs: stored observations, request planning, fetch history, reports."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enerlake.functions.ratios import ratio_or_null
from enerlake.functions.time import format_minute, month_key, month_windows, parse_minute
from enerlake.operators.versions import first_per_key, latest_per_key
from enerlake.plans.versions import upsert_partitions
from enerlake.session import ensure_checkpoint_dir
from enerlake.sources.feeds import (BALANCE, FEED_POINTS_CTE, OBSERVATION_COLUMNS, has_included,
                                    observation_points, response_points)
from enerlake.stored import add_rows, added_rows, current_rows, in_units, runs_of
from enerlake.tables import read_if_exists

IDENTITY = ["table_name", "geo_id", "doc_id"]
FETCH_ORDER = ["fetched_at", "response_id", "pos"]
FEED = ["category", "widget", "geo_id"]
GENERATION_TABLE = "generacion_estructura-generacion"
BALANCE_TABLE = "balance_balance-electrico"
DEFAULT_BASE_URL = "https://api.example.invalid/es/datos"
DEFAULT_PERIOD = ("2022-01-01T00:00", "2024-08-31T23:59")

# Balance series titles that make up the daily pivot, as the feed names them.
DEMAND = "Demanda en barras de central"
RENEWABLE = "Generación renovable"
NON_RENEWABLE = "Generación no renovable"
EXCHANGES = "Saldo de intercambios"


def _versions(responses: DataFrame) -> DataFrame:
    return observation_points(responses).select(*OBSERVATION_COLUMNS, "fetched_at", "pos")


def ingest_feed_observations(responses: DataFrame, in_window: bool = False) -> DataFrame:
    """Every observation once, the first fetched version winning.

    First means earliest ``fetched_at``, then lowest ``response_id``, then
    first in document order; a grouped ``min`` of the version struct picks it.
    With ``in_window``, only points of the days that were asked for count.
    """
    points = observation_points(responses)
    if in_window:
        points = points.where(F.col("dataDate").between(F.to_date("window_start"), F.to_date("window_end")))
    return first_per_key(points.select(*OBSERVATION_COLUMNS, "fetched_at", "pos"), IDENTITY, FETCH_ORDER).select(*OBSERVATION_COLUMNS)


def latest_feed_observations(responses: DataFrame) -> DataFrame:
    """Every observation once, the most recently fetched version winning."""
    return latest_per_key(_versions(responses), IDENTITY, FETCH_ORDER,
                          drop_null_keys=False).select(*OBSERVATION_COLUMNS)


def observations_of(responses: DataFrame, table: str, geo_id: int | None = None) -> DataFrame:
    obs = ingest_feed_observations(responses.where(F.col("status") == 200)).where(F.col("table_name") == table)
    if geo_id is not None:
        obs = obs.where(F.col("geo_id") == geo_id)
    return obs


def _month_of_day() -> Column:
    return F.coalesce(month_key(F.col("dataDate")), F.lit("none"))


def store_latest_observations(spark: SparkSession, responses: DataFrame, stored_path: str) -> DataFrame:
    """Upsert the observations of new responses, the most recent fetch winning, and return all stored ones.

    The store has one folder per feed table and month. An observation's
    identity contains its time, so a revision always meets the earlier version.
    """
    units = ["table_name", "month"]
    merged = upsert_partitions(spark, stored_path, _versions(responses).withColumn("month", _month_of_day()),
                               units, IDENTITY, FETCH_ORDER, drop_null_keys=False)
    stored = current_rows(spark, stored_path, units)
    return (merged if stored is None else stored).select(*OBSERVATION_COLUMNS)


def raw_path(store_root: str) -> str:
    return os.path.join(store_root, "raw_responses")


def land_responses(spark: SparkSession, responses: DataFrame, store_root: str) -> None:
    """Save the responses that are not saved yet (by ``response_id``) as they came."""
    stored = added_rows(spark, raw_path(store_root))
    new = responses if stored is None else responses.join(stored.select("response_id"), "response_id", "left_anti")
    add_rows(spark, raw_path(store_root), new)


def store_landed_observations(spark: SparkSession, store_root: str, in_window: bool = False) -> None:
    """Insert the observations of saved responses that were not taken in yet into one table per feed.

    An identity already stored is never replaced. Since it contains the
    observation's time, only the months that new observations fall in are read.
    Responses are marked as taken in last, so what a stopped run left is made up for.
    """
    ensure_checkpoint_dir(spark)
    done_path = os.path.join(store_root, "parsed_runs")
    done = read_if_exists(spark, done_path)
    pending = runs_of(spark, raw_path(store_root)) - (set() if done is None else {r["run"] for r in done.collect()})
    if not pending:
        return
    batch = (ingest_feed_observations(added_rows(spark, raw_path(store_root), pending), in_window)
             .withColumn("month", _month_of_day()).checkpoint())
    found = batch.select("table_name", "month").distinct().collect()
    for table in sorted({r["table_name"] for r in found}):
        path = os.path.join(store_root, "observations", table)
        new, stored = batch.where(F.col("table_name") == table), added_rows(spark, path)
        if stored is not None:
            near = stored.withColumn("month", F.col("month").cast("string")).where(
                in_units(["month"], [r for r in found if r["table_name"] == table]))
            known = near.select(*[F.col(c).alias(f"_{c}") for c in IDENTITY])
            new = new.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in IDENTITY], "left_anti")
        add_rows(spark, path, new, ["month"])
    spark.createDataFrame([(run,) for run in sorted(pending)], "run string").coalesce(1).write.mode("append").parquet(done_path)


def store_feed_observations(spark: SparkSession, responses: DataFrame, store_root: str) -> None:
    """Save new responses, then insert their observations; within them the first fetched version of each identity wins."""
    land_responses(spark, responses, store_root)
    store_landed_observations(spark, store_root)


def read_stored_observations(spark: SparkSession, store_root: str) -> DataFrame | None:
    parts = [added_rows(spark, os.path.join(store_root, "observations", table)) for table in (GENERATION_TABLE, BALANCE_TABLE)]
    parts = [p.select(*OBSERVATION_COLUMNS) for p in parts if p is not None]
    return reduce(DataFrame.unionByName, parts) if parts else None


def feeds_of(responses: DataFrame) -> DataFrame:
    return responses.select(*FEED).distinct()


def feed_request_urls(responses: DataFrame, start: str = DEFAULT_PERIOD[0], end: str = DEFAULT_PERIOD[1],
                      base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The request URL of every feed and month window of the period.

    Windows are generated per feed row with ``explode`` (no join); balance
    feeds add their region parameters.
    """
    windows = month_windows(parse_minute(F.lit(start)), parse_minute(F.lit(end)))
    w = feeds_of(responses).select(*FEED, F.explode(windows).alias("w"))
    url = request_url(F.col("category"), F.col("widget"), F.col("geo_id"), F.col("w.window_start"),
                      F.col("w.window_end"), base_url)
    return w.select(*FEED, F.col("w.window_start").alias("window_start"), url.alias("url"))


def request_url(category, widget, geo_id, window_start, window_end, base_url: str = DEFAULT_BASE_URL):
    """``{base}/{category}/{widget}?start_date=..&end_date=..&time_trunc=day``, unescaped.

    Balance feeds add their region parameters.
    """
    geo = F.when(category == BALANCE,
                 F.concat(F.lit("&geo_trunc=electric_system&geo_limit=ccaa&geo_ids="),
                          geo_id.cast("string"))).otherwise(F.lit(""))
    return F.concat(F.lit(base_url.rstrip("/") + "/"), category, F.lit("/"), widget,
                    F.lit("?start_date="), format_minute(window_start),
                    F.lit("&end_date="), format_minute(window_end),
                    F.lit("&time_trunc=day"), F.coalesce(geo, F.lit("")))


def resume_feed_requests(responses: DataFrame, markers: DataFrame, start: str = DEFAULT_PERIOD[0],
                         end: str = DEFAULT_PERIOD[1], feeds: DataFrame | None = None) -> DataFrame:
    """Month windows still to fetch: new ones after each feed's marker, and retries.

    A feed resumes at its saved marker (or the period start when it has none,
    it does not parse, or it lies before the start). Windows that were
    fetched but never answered with status 200 are retried. ``feeds`` lists
    the feeds to load; by default, those seen in ``responses``.
    """
    start_ts, end_ts = parse_minute(F.lit(start)), parse_minute(F.lit(end))
    marks = markers.select(*FEED, parse_minute(F.col("last_processed")).alias("marker")).distinct()
    feeds = feeds_of(responses) if feeds is None else feeds.select(*FEED).distinct()
    cond = [feeds[c].eqNullSafe(marks[c]) for c in FEED]
    resumed = (feeds.join(marks, on=cond, how="left")
               .select(*[feeds[c] for c in FEED],
                       F.greatest(F.coalesce(F.col("marker"), start_ts), start_ts).alias("resume")))
    new = (resumed.select(*FEED, F.explode(month_windows(F.col("resume"), end_ts)).alias("w"))
           .select(*FEED, "w.window_start", "w.window_end", F.lit("new").alias("reason")))
    failed = (responses.groupBy(*FEED, "window_start")
              .agg(F.max((F.col("status") == 200).cast("int")).alias("ok"), F.max("window_end").alias("_end"))
              .where(F.col("ok") == 0)
              .select(*FEED, F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                      F.col("_end").cast("timestamp_ntz").alias("_end")))
    month_end = F.col("window_start") + F.expr("INTERVAL 1 MONTH") - F.expr("INTERVAL 1 MINUTE")
    # A window that starts after the period keeps its own end.
    retry = failed.select(*FEED, "window_start",
                          F.when(F.col("window_start") > end_ts, F.col("_end"))
                          .otherwise(F.least(month_end, end_ts)).alias("window_end"),
                          F.lit("retry").alias("reason"))
    retry = retry.join(new.select(*FEED, "window_start"),
                       on=[retry[c].eqNullSafe(new[c]) for c in FEED + ["window_start"]], how="left_anti")
    return new.unionByName(retry)


def feed_fetch_ledger(responses: DataFrame) -> DataFrame:
    """Attempts, successes, empty answers and timing of each feed window."""
    ok = F.col("status") == 200
    empty = ok & ~F.coalesce(has_included(F.col("body"), F.col("category")), F.lit(False))
    latest = F.max(F.struct("fetched_at", "response_id", "status", "window_end"))
    return (responses.groupBy(*FEED, "window_start")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(ok, 1)).alias("successes"),
                 F.count(F.when(empty, 1)).alias("empty_ok"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 latest.alias("_last"))
            .select(*FEED, F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                    F.col("_last.window_end").cast("timestamp_ntz").alias("window_end"),
                    "attempts", "successes", "empty_ok", "first_fetched_at", "last_fetched_at",
                    F.col("_last.status").alias("last_status")))


def feed_missing_windows(responses: DataFrame) -> DataFrame:
    """Months of each feed's covered range with no usable response.

    Per feed, the usable months are collected into a set (bounded by the
    number of months in the range), so the gaps come from one aggregation
    and an ``explode`` of the month sequence, with no join.
    """
    month = F.date_trunc("month", F.col("window_start")).cast("timestamp_ntz")
    usable = ((F.col("status") == 200) & F.col("body").isNotNull()
              & (F.coalesce(F.size(response_points(F.col("category"), F.col("body"))), F.lit(0)) > 0))
    per_feed = responses.groupBy(*FEED).agg(
        F.min(month).alias("first"), F.max(month).alias("last"),
        F.collect_set(F.when(usable, month)).alias("usable"))
    months = per_feed.select(*FEED, "usable", F.explode(
        F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return months.where(~F.array_contains("usable", F.col("month_start"))).select(*FEED, "month_start")


def feed_revisions(responses: DataFrame) -> DataFrame:
    """Observations whose value changed between successful fetches."""
    v = _versions(responses)
    non_null = F.col("value").isNotNull()
    order = F.struct("fetched_at", "response_id", "pos", "value")
    out = (v.groupBy(*IDENTITY)
           .agg(F.min(F.when(non_null, order)).alias("_first"), F.max(F.when(non_null, order)).alias("_last"),
                F.count(F.lit(1)).alias("versions"), F.count_distinct("value").alias("distinct_values"))
           .where(F.col("distinct_values") >= 2))
    return out.select(*IDENTITY, F.col("_first.value").alias("first_value"), F.col("_last.value").alias("last_value"),
                      (F.col("_last.value") - F.col("_first.value")).alias("delta"), "versions", "distinct_values")


def percentage_consistency(observations: DataFrame) -> DataFrame:
    """Per feed, region and day: do stored percentages match value shares?"""
    g = ["table_name", "geo_id", "dataDate"]
    w = Window.partitionBy(*g)
    total = F.sum("value").over(w)
    err = F.when((total != 0) & F.col("value").isNotNull() & F.col("percentage").isNotNull(),
                 F.abs(F.col("percentage") - F.col("value") / total))
    return (observations.withColumn("_err", err)
            .groupBy(*g)
            .agg(F.count(F.lit(1)).alias("points"), F.sum("value").alias("total_value"),
                 F.sum("percentage").alias("sum_percentage"), F.max("_err").alias("max_error")))


def generation_mix_monthly(generation: DataFrame) -> DataFrame:
    """Monthly generation per technology and its share of the month."""
    m = (generation.withColumn("month", month_key(F.col("dataDate")))
         .groupBy("month", "type")
         .agg(F.sum("value").alias("total_value"),
              F.count_distinct(F.when(F.col("value").isNotNull(), F.col("dataDate"))).alias("days")))
    month_total = F.sum("total_value").over(Window.partitionBy("month"))
    return m.withColumn("share", ratio_or_null(F.col("total_value"), month_total))


def balance_daily_pivot(balance: DataFrame) -> DataFrame:
    """One row per region and day with the four balance series side by side."""
    def pick(title):
        return F.max(F.when(F.col("type") == title, F.col("value")))
    p = (balance.groupBy("geo_id", "dataDate")
         .agg(pick(DEMAND).alias("demand"), pick(RENEWABLE).alias("renewable"),
              pick(NON_RENEWABLE).alias("non_renewable"), pick(EXCHANGES).alias("exchanges")))
    return p.withColumn("renewable_share",
                        ratio_or_null(F.col("renewable"), F.col("renewable") + F.col("non_renewable")))


def renewable_share_monthly(pivot: DataFrame) -> DataFrame:
    """Monthly renewable share per region over days with both figures."""
    both = pivot.where(F.col("renewable").isNotNull() & F.col("non_renewable").isNotNull())
    m = (both.withColumn("month", month_key(F.col("dataDate")))
         .groupBy("geo_id", "month")
         .agg(F.count(F.lit(1)).alias("days"), F.sum("renewable").alias("renewable_total"),
              F.sum("non_renewable").alias("non_renewable_total")))
    return m.withColumn("renewable_share", ratio_or_null(
        F.col("renewable_total"), F.col("renewable_total") + F.col("non_renewable_total")))


# Plain SQL of the request URLs for the default period and base URL, used to
# check the job against an independent engine.
FEED_REQUEST_URLS_SQL = """
WITH f AS (SELECT DISTINCT category, widget, geo_id FROM feed_responses),
m AS (SELECT unnest(range(TIMESTAMP '2022-01-01 00:00:00', TIMESTAMP '2024-08-31 23:59:00', INTERVAL 1 MONTH)) AS ms),
w AS (SELECT ms AS window_start,
             least(ms + INTERVAL 1 MONTH - INTERVAL 1 MINUTE, TIMESTAMP '2024-08-31 23:59:00') AS window_end FROM m)
SELECT category, widget, geo_id, window_start,
       'https://api.example.invalid/es/datos/' || category || '/' || widget
       || '?start_date=' || strftime(window_start, '%Y-%m-%dT%H:%M')
       || '&end_date=' || strftime(window_end, '%Y-%m-%dT%H:%M') || '&time_trunc=day'
       || CASE WHEN category = 'balance'
               THEN coalesce('&geo_trunc=electric_system&geo_limit=ccaa&geo_ids=' || CAST(geo_id AS VARCHAR), '')
               ELSE '' END AS url
FROM f CROSS JOIN w
"""


# Observation versions in plain SQL: identity, day and fetch order of every
# point, continuing the WITH clause of the flattened points.
_VERSIONS_CTE = FEED_POINTS_CTE + """
, versions AS (
  SELECT lower(category || '_' || widget) AS table_name, geo_id,
         coalesce(category, 'None') || '_' || coalesce(widget, 'None') || '_' || coalesce(datetime, 'None')
           || '_' || coalesce(type, 'None') AS doc_id,
         category, widget, type, "value", percentage, datetime,
         CAST(try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') AS DATE) AS dataDate,
         response_id, fetched_at, pos
  FROM points)
"""

_FIRST_VERSIONS = _VERSIONS_CTE + """
, firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, geo_id, doc_id
                                 ORDER BY fetched_at, response_id, pos) AS rn FROM versions)
  WHERE rn = 1)
"""

_OBSERVATION_SELECT = """
SELECT table_name, geo_id, doc_id, category, widget, type, "value", percentage, datetime, dataDate, response_id
"""

INGEST_FEED_OBSERVATIONS_SQL = _FIRST_VERSIONS + _OBSERVATION_SELECT + "FROM firsts"

LATEST_FEED_OBSERVATIONS_SQL = _VERSIONS_CTE + _OBSERVATION_SELECT + """
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, geo_id, doc_id
                                   ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn FROM versions)
WHERE rn = 1
"""

GENERATION_MIX_MONTHLY_SQL = _FIRST_VERSIONS + """
, m AS (
  SELECT strftime(dataDate, '%Y-%m') AS month, type, sum("value") AS total_value,
         count(DISTINCT dataDate) FILTER (WHERE "value" IS NOT NULL) AS days
  FROM firsts WHERE table_name = 'generacion_estructura-generacion' GROUP BY ALL)
SELECT month, type, total_value, days,
       CASE WHEN sum(total_value) OVER (PARTITION BY month) <> 0
            THEN total_value / sum(total_value) OVER (PARTITION BY month) END AS share
FROM m
"""

BALANCE_DAILY_PIVOT_SQL = _FIRST_VERSIONS + """
, p AS (
  SELECT geo_id, dataDate,
         max("value") FILTER (WHERE type = 'Demanda en barras de central') AS demand,
         max("value") FILTER (WHERE type = 'Generación renovable') AS renewable,
         max("value") FILTER (WHERE type = 'Generación no renovable') AS non_renewable,
         max("value") FILTER (WHERE type = 'Saldo de intercambios') AS exchanges
  FROM firsts WHERE table_name = 'balance_balance-electrico' GROUP BY geo_id, dataDate)
SELECT *, CASE WHEN renewable + non_renewable <> 0 THEN renewable / (renewable + non_renewable) END
            AS renewable_share
FROM p
"""

RENEWABLE_SHARE_MONTHLY_SQL = "WITH pv AS (" + BALANCE_DAILY_PIVOT_SQL + """)
SELECT geo_id, strftime(dataDate, '%Y-%m') AS month, count(*) AS days, sum(renewable) AS renewable_total,
       sum(non_renewable) AS non_renewable_total,
       CASE WHEN sum(renewable) + sum(non_renewable) <> 0
            THEN sum(renewable) / (sum(renewable) + sum(non_renewable)) END AS renewable_share
FROM pv WHERE renewable IS NOT NULL AND non_renewable IS NOT NULL
GROUP BY geo_id, month
"""

_FOCUS_SELFCONSUMPTION = """
, l AS (SELECT dataDate, province, selfConsumption, sumContracts FROM selfconsumption_days
        WHERE contains(lower(province), 'asturias'))
"""

JOIN_GENERATION_BY_DAY_SQL = _FIRST_VERSIONS + _FOCUS_SELFCONSUMPTION + """
, o AS (SELECT dataDate AS d, type, "value", percentage FROM firsts
        WHERE table_name = 'generacion_estructura-generacion')
SELECT l.dataDate, l.province, l.selfConsumption, l.sumContracts, o.type, o."value", o.percentage
FROM l LEFT JOIN o ON l.dataDate = o.d
"""

JOIN_BALANCE_BY_DAY_SQL = _FIRST_VERSIONS + _FOCUS_SELFCONSUMPTION + """
, o AS (SELECT dataDate AS d, type, "value", percentage FROM firsts
        WHERE table_name = 'balance_balance-electrico' AND geo_id = 11)
SELECT l.dataDate, l.province, l.selfConsumption, l.sumContracts, o.type, o."value", o.percentage
FROM l LEFT JOIN o ON l.dataDate = o.d
"""

FEED_REVISIONS_SQL = _VERSIONS_CTE + """
, nn AS (
  SELECT *,
         row_number() OVER (PARTITION BY table_name, geo_id, doc_id
                            ORDER BY fetched_at, response_id, pos, "value") AS rf,
         row_number() OVER (PARTITION BY table_name, geo_id, doc_id
                            ORDER BY fetched_at DESC, response_id DESC, pos DESC, "value" DESC) AS rl
  FROM versions WHERE "value" IS NOT NULL),
fl AS (
  SELECT table_name, geo_id, doc_id, max("value") FILTER (WHERE rf = 1) AS first_value,
         max("value") FILTER (WHERE rl = 1) AS last_value, count(DISTINCT "value") AS distinct_values
  FROM nn GROUP BY table_name, geo_id, doc_id),
c AS (SELECT table_name, geo_id, doc_id, count(*) AS versions FROM versions GROUP BY table_name, geo_id, doc_id)
SELECT fl.table_name, fl.geo_id, fl.doc_id, first_value, last_value, last_value - first_value AS delta,
       versions, distinct_values
FROM fl JOIN c ON fl.table_name = c.table_name AND fl.geo_id IS NOT DISTINCT FROM c.geo_id AND fl.doc_id = c.doc_id
WHERE distinct_values >= 2
"""

PERCENTAGE_CONSISTENCY_SQL = _FIRST_VERSIONS + """
, t AS (SELECT *, sum("value") OVER (PARTITION BY table_name, geo_id, dataDate) AS tot FROM firsts)
SELECT table_name, geo_id, dataDate, count(*) AS points, sum("value") AS total_value,
       sum(percentage) AS sum_percentage,
       max(CASE WHEN tot <> 0 AND "value" IS NOT NULL AND percentage IS NOT NULL
                THEN abs(percentage - "value" / tot) END) AS max_error
FROM t GROUP BY table_name, geo_id, dataDate
"""

FEED_FETCH_LEDGER_SQL = """
WITH r AS (
  SELECT *, status = 200 AND NOT coalesce(CASE WHEN json_valid(body)
                                               THEN json_type(body, '$.included') = 'ARRAY' END, false) AS empty
  FROM feed_responses),
w AS (
  SELECT *, count(*) OVER g AS attempts, sum(CASE WHEN status = 200 THEN 1 ELSE 0 END) OVER g AS successes,
         sum(CASE WHEN empty THEN 1 ELSE 0 END) OVER g AS empty_ok,
         min(fetched_at) OVER g AS first_fetched_at, max(fetched_at) OVER g AS last_fetched_at,
         row_number() OVER (g ORDER BY fetched_at DESC, response_id DESC, status DESC, window_end DESC) AS rn
  FROM r WINDOW g AS (PARTITION BY category, widget, geo_id, window_start))
SELECT category, widget, geo_id, window_start, window_end, attempts, CAST(successes AS BIGINT) AS successes,
       CAST(empty_ok AS BIGINT) AS empty_ok, first_fetched_at, last_fetched_at, status AS last_status
FROM w WHERE rn = 1
"""

FEED_MISSING_WINDOWS_SQL = FEED_POINTS_CTE + """
, usable AS (SELECT DISTINCT category, widget, geo_id, date_trunc('month', window_start) AS m
             FROM parsed WHERE len(pts) > 0),
rng AS (SELECT category, widget, geo_id, min(date_trunc('month', window_start)) AS f,
               max(date_trunc('month', window_start)) AS l
        FROM feed_responses GROUP BY category, widget, geo_id),
months AS (SELECT category, widget, geo_id,
                  CAST(unnest(range(f, l + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS TIMESTAMP) AS month_start
           FROM rng)
SELECT mo.category, mo.widget, mo.geo_id, mo.month_start FROM months mo
WHERE NOT EXISTS (SELECT 1 FROM usable u
                  WHERE u.category IS NOT DISTINCT FROM mo.category AND u.widget IS NOT DISTINCT FROM mo.widget
                    AND u.geo_id IS NOT DISTINCT FROM mo.geo_id AND u.m = mo.month_start)
"""
