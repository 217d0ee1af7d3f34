"""Flatten feed response bodies into one row per series point.

Balance bodies nest three arrays (``included[].attributes.content[]
.attributes.values[]``) and generation bodies two (``included[].attributes
.values[]``). Bodies are parsed with ``from_json`` against a declared schema
and unnested with higher-order functions, so parsing stays in the JVM and a
point's position in document order comes from a single ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enerlake.functions.text import none_if_null
from enerlake.functions.time import local_day

POINT = "struct<value:double,percentage:double,datetime:string>"
SERIES = f"struct<attributes:struct<title:string,values:array<{POINT}>>>"
GENERATION_SCHEMA = f"struct<included:array<{SERIES}>>"
BALANCE_SCHEMA = f"struct<included:array<struct<attributes:struct<content:array<{SERIES}>>>>>"

POINT_ROW = f"struct<type:string,value:double,percentage:double,datetime:string>"
BALANCE = "balance"
GENERATION = "generacion"

FLAT_COLUMNS = ["response_id", "pos", "category", "widget", "geo_id", "type", "value", "percentage", "datetime"]
OBSERVATION_COLUMNS = ["table_name", "geo_id", "doc_id", "category", "widget", "type", "value",
                       "percentage", "datetime", "dataDate", "response_id"]


def _or_empty(arr: Column, elem_type: str) -> Column:
    return F.coalesce(arr, F.array().cast(f"array<{elem_type}>"))


def _points_of_series(series: Column) -> Column:
    """Array of point rows of one series, each tagged with the series title."""
    return F.transform(_or_empty(series["attributes"]["values"], POINT),
                       lambda p: F.struct(series["attributes"]["title"].alias("type"),
                                          p["value"].alias("value"),
                                          p["percentage"].alias("percentage"),
                                          p["datetime"].alias("datetime")))


def balance_points(body: Column) -> Column:
    """All points of a balance body in document order; the type is the inner title."""
    doc = F.from_json(body, BALANCE_SCHEMA)
    per_item = F.transform(_or_empty(doc["included"], f"struct<attributes:struct<content:array<{SERIES}>>>"),
                           lambda item: F.flatten(F.transform(
                               _or_empty(item["attributes"]["content"], SERIES), _points_of_series)))
    return F.flatten(per_item)


def generation_points(body: Column) -> Column:
    """All points of a generation body in document order; the type is the item's title."""
    doc = F.from_json(body, GENERATION_SCHEMA)
    return F.flatten(F.transform(_or_empty(doc["included"], SERIES), _points_of_series))


def has_included(body: Column, category: Column) -> Column:
    """Whether a body carries an ``included`` array (of either shape)."""
    return F.when(category == BALANCE, F.from_json(body, BALANCE_SCHEMA)["included"].isNotNull()) \
            .otherwise(F.from_json(body, GENERATION_SCHEMA)["included"].isNotNull())


def response_points(category: Column, body: Column) -> Column:
    """Points of a body of either feed (by category); null for other categories."""
    return (F.when(category == BALANCE, balance_points(body))
             .when(category == GENERATION, generation_points(body)))


def successful(responses: DataFrame) -> DataFrame:
    return responses.where((F.col("status") == 200) & F.col("body").isNotNull())


def flatten_responses(responses: DataFrame, category: str | None = None) -> DataFrame:
    """One row per point of every successful response, repeated fetches included.

    ``pos`` is the point's 0-based position in document order within its
    response. A missing array gives no rows; a missing leaf gives null.
    Extra columns of ``responses`` (such as ``fetched_at``) are carried.
    """
    ok = successful(responses)
    if category is not None:
        ok = ok.where(F.col("category") == category)
    carried = [c for c in ok.columns if c not in ("body",)]
    exploded = ok.select(*carried, F.posexplode(response_points(F.col("category"), F.col("body")))
                         .alias("pos", "p"))
    return exploded.select(*[c for c in carried],
                           F.col("pos").cast("bigint").alias("pos"),
                           F.col("p.type").alias("type"), F.col("p.value").alias("value"),
                           F.col("p.percentage").alias("percentage"), F.col("p.datetime").alias("datetime"))


def flatten_balance_responses(responses: DataFrame) -> DataFrame:
    return flatten_responses(responses, BALANCE).select(*FLAT_COLUMNS)


def flatten_generation_responses(responses: DataFrame) -> DataFrame:
    return flatten_responses(responses, GENERATION).select(*FLAT_COLUMNS)


def table_name(category: Column, widget: Column) -> Column:
    """Observation table of a feed: ``lower(category_widget)``."""
    return F.lower(F.concat_ws("_", category, widget))


def observation_points(responses: DataFrame) -> DataFrame:
    """Flattened points of both feeds with their identity and day.

    Identity is ``(table_name, geo_id, doc_id)``; ``doc_id`` joins category,
    widget, datetime and series title with ``_``, a missing part written
    ``None``. Carries ``fetched_at`` and ``pos`` for version ordering.
    """
    flat = flatten_responses(responses)
    return (flat
            .withColumn("table_name", table_name(F.col("category"), F.col("widget")))
            .withColumn("doc_id", F.concat_ws("_", none_if_null(F.col("category")), none_if_null(F.col("widget")),
                                              none_if_null(F.col("datetime")), none_if_null(F.col("type"))))
            .withColumn("dataDate", local_day(F.col("datetime"))))


# Plain SQL of the flattened points, used to check the flattening against an
# independent engine. ``FEED_POINTS_CTE`` defines ``points`` (one row per point
# of every successful response of either feed, with ``pos``) for statements
# that continue the WITH clause.
_POINT_TYPE = '{"value":"DOUBLE","percentage":"DOUBLE","datetime":"VARCHAR"}'
_SERIES_TYPE = '{"attributes":{"title":"VARCHAR","values":[' + _POINT_TYPE + ']}}'
_BALANCE_TYPE = '{"included":[{"attributes":{"content":[' + _SERIES_TYPE + ']}}]}'
_GENERATION_TYPE = '{"included":[' + _SERIES_TYPE + ']}'
_POINTS_OF_SERIES = ("[{'type': s.attributes.title, 'value': p.\"value\", 'percentage': p.percentage, "
                     "'datetime': p.datetime} FOR p IN coalesce(s.attributes.\"values\", [])]")

FEED_POINTS_CTE = """
WITH ok AS (SELECT * FROM feed_responses WHERE status = 200 AND body IS NOT NULL AND json_valid(body)),
parsed AS (
  SELECT response_id, category, widget, geo_id, fetched_at, window_start,
         flatten([flatten([""" + _POINTS_OF_SERIES + """ FOR s IN coalesce(i.attributes.content, [])])
                  FOR i IN coalesce(j.included, [])]) AS pts
  FROM (SELECT *, from_json(body, '""" + _BALANCE_TYPE + """') AS j FROM ok WHERE category = 'balance')
  UNION ALL
  SELECT response_id, category, widget, geo_id, fetched_at, window_start,
         flatten([""" + _POINTS_OF_SERIES + """ FOR s IN coalesce(j.included, [])]) AS pts
  FROM (SELECT *, from_json(body, '""" + _GENERATION_TYPE + """') AS j FROM ok WHERE category = 'generacion')),
exploded AS (
  SELECT response_id, category, widget, geo_id, fetched_at,
         unnest(generate_series(0, len(pts) - 1)) AS pos, unnest(pts) AS p
  FROM parsed WHERE len(pts) > 0),
points AS (
  SELECT response_id, CAST(pos AS BIGINT) AS pos, category, widget, geo_id, fetched_at,
         p.type AS type, p."value" AS "value", p.percentage AS percentage, p.datetime AS datetime
  FROM exploded)
"""

FLATTEN_BALANCE_RESPONSES_SQL = FEED_POINTS_CTE + """
SELECT response_id, pos, category, widget, geo_id, type, "value", percentage, datetime
FROM points WHERE category = 'balance'
"""

FLATTEN_GENERATION_RESPONSES_SQL = FEED_POINTS_CTE + """
SELECT response_id, pos, category, widget, geo_id, type, "value", percentage, datetime
FROM points WHERE category = 'generacion'
"""
