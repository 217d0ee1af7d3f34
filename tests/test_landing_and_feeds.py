"""Landing-folder parsing in each dialect, and feed-body flattening, on made-up inputs."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from enerlake.plans.feeds import ingest_feed_observations
from enerlake.sources.feeds import flatten_balance_responses, flatten_generation_responses

FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
T0 = dt.datetime(2024, 8, 1)


def _file(path, text, encoding="utf-8", minutes=0):
    data = text.encode(encoding)
    return (path, T0 + dt.timedelta(minutes=minutes), len(data), bytearray(data))


# Made-up deliveries: self-consumption with an empty trailing field, tariff in
# ISO-8859-1 with its columns in another order, unemployment with a title line
# and accented headers, a tariff file lacking a key column, and a file that
# is not CSV.
SELF = ("dataDate;community;province;selfConsumption;sumPower_kW;sumPouredEnergy_kWh;sumContracts\n"
        "2023-07-01;Principado de Asturias;Asturias;Individual sin excedentes;10.5;0.0;3;\n"
        "2023-07-01;Principado de Asturias;Asturias;Colectivo con excedentes;4.0;1.25;2;\n")
TARIFF = ("fare;sector;municipality;dataDate;community;province;sumContracts;sumEnergy_kWh\n"
          "2.0TD;Residencial;Gijón;2023-07-01;Principado de Asturias;Asturias;100;250.5\n")
TARIFF_NO_FARE = ("sector;municipality;dataDate;community;province;sumContracts;sumEnergy_kWh\n"
                  "Residencial;Avilés;2023-07-01;Principado de Asturias;Asturias;50;120.0\n")
PARO = ("Paro registrado por municipios\n"
        "Código mes;Codigo de CA;Comunidad Autónoma;Codigo Provincia;Provincia;Codigo Municipio;"
        "Municipio;total Paro Registrado;Paro hombres;Paro mujeres\n"
        "202307;3;Asturias, Principado de;33;Asturias;33024;Gijón;12000;5000;7000\n"
        "202307;3;Asturias, Principado de;33;Asturias;33004;Amieva;<5;<5;<5\n")


def _landed(spark):
    rows = [
        _file("/landing/autoconsumo/2023_07.csv", SELF, minutes=1),
        _file("/landing/tarifa/2023_07_a.csv", TARIFF, "latin-1", minutes=2),
        _file("/landing/tarifa/2023_07_b.csv", TARIFF_NO_FARE, "latin-1", minutes=3),
        _file("/landing/paro/2023_07.csv", PARO, "latin-1", minutes=4),
        _file("/landing/tarifa/readme.txt", "not a delivery", minutes=5),
    ]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


# Made-up feed bodies: one balance response with two series, one generation
# response with a missing value array, and a failed fetch.
BALANCE_BODY = {"included": [{"attributes": {"content": [
    {"attributes": {"title": "Eólica", "values": [
        {"value": 10.0, "percentage": 0.5, "datetime": "2023-07-01T00:00:00.000+02:00"},
        {"value": 12.0, "percentage": 0.6, "datetime": "2023-07-02T00:00:00.000+02:00"}]}},
    {"attributes": {"title": "Solar", "values": [
        {"value": 10.0, "percentage": 0.5, "datetime": "2023-07-01T00:00:00.000+02:00"}]}}]}}]}
GENERATION_BODY = {"included": [
    {"attributes": {"title": "Hidráulica", "values": [
        {"value": 3.0, "percentage": 1.0, "datetime": "2023-07-01T00:00:00.000+02:00"}]}},
    {"attributes": {"title": "Nuclear"}}]}
RESPONSES_SCHEMA = ("response_id bigint, category string, widget string, geo_id bigint, window_start timestamp, "
                    "window_end timestamp, request_url string, fetched_at timestamp, status bigint, body string")


def _responses(spark):
    w0, w1 = dt.datetime(2023, 7, 1), dt.datetime(2023, 7, 31, 23, 59)
    return spark.createDataFrame([
        (1, "balance", "balance-electrico", 11, w0, w1, "u1", dt.datetime(2024, 1, 1), 200, json.dumps(BALANCE_BODY)),
        (2, "generacion", "estructura-generacion", None, w0, w1, "u2", dt.datetime(2024, 1, 1), 200,
         json.dumps(GENERATION_BODY)),
        (3, "generacion", "estructura-generacion", None, w0, w1, "u2", dt.datetime(2024, 1, 2), 500, "oops"),
        (4, "balance", "balance-electrico", 11, w0, w1, "u1", dt.datetime(2024, 2, 1), 200,
         json.dumps(BALANCE_BODY).replace("12.0", "13.0")),
    ], RESPONSES_SCHEMA)


def test_flatten_keeps_document_order_and_inner_titles(spark):
    bal = flatten_balance_responses(_responses(spark)).where("response_id = 1").orderBy("pos").collect()
    assert [(r["type"], r["value"]) for r in bal] == [("Eólica", 10.0), ("Eólica", 12.0), ("Solar", 10.0)]
    gen = flatten_generation_responses(_responses(spark)).collect()
    assert [(r["type"], r["value"]) for r in gen] == [("Hidráulica", 3.0)]


def test_first_fetched_version_wins(spark):
    obs = ingest_feed_observations(_responses(spark))
    assert obs.count() == 4
    revised = obs.where(F.col("doc_id").contains("2023-07-02")).first()
    assert revised["value"] == 12.0 and revised["response_id"] == 1
    assert revised["table_name"] == "balance_balance-electrico"
    assert revised["dataDate"] == dt.date(2023, 7, 2)
