"""CSV exports: exact UTF-8 round trip, contiguous indexes, ISO-8859-1 refusal."""

from __future__ import annotations

import datetime as dt
import glob
import os

from enerlake.operators.ordinals import with_row_index
from enerlake.plans.exports import export_datasets_latin1, export_features_csv
from enerlake.sinks import csv
from enerlake.sinks.csv import export_latin1

from row_sets import rows_of

# Made-up rows with awkward text: separators, quotes, line breaks, blanks.
ODD = [
    (1, "plain", 1.0, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 12, 30, 15, 123456)),
    (2, "comma, inside", 0.1 + 0.2, dt.date(2024, 2, 29), None),
    (3, 'quote " inside', -1e-300, None, dt.datetime(1999, 12, 31, 23, 59, 59)),
    (4, "line\nbreak", 1.7976931348623157e308, dt.date(2023, 7, 1), dt.datetime(2023, 7, 1)),
    (5, "  blanks  ", None, dt.date(2023, 7, 2), dt.datetime(2023, 7, 2)),
    (6, "", 2.5, dt.date(2023, 7, 3), dt.datetime(2023, 7, 3)),
    (7, None, 3.0, dt.date(2023, 7, 4), dt.datetime(2023, 7, 4)),
    (8, "Asturias, Principado de – ñ", 4.0, dt.date(2023, 7, 5), dt.datetime(2023, 7, 5)),
]
SCHEMA = "id bigint, text string, x double, d date, t timestamp"


def test_utf8_export_round_trips_exactly(spark, scratch):
    df = spark.createDataFrame(ODD, SCHEMA).repartition(3)
    back = export_features_csv(spark, df, os.path.join(scratch, "exp-utf8"))
    assert back.schema == df.schema
    assert rows_of(back) == rows_of(df)


def test_repeated_export_keeps_earlier_files(spark, scratch):
    root = os.path.join(scratch, "exp-twice")
    df = spark.createDataFrame(ODD, SCHEMA)
    export_features_csv(spark, df, root)
    back = export_features_csv(spark, df, root)
    assert len(glob.glob(os.path.join(root, "energy_features", "export-*"))) == 2
    assert back.count() == len(ODD)


def test_row_index_is_contiguous(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "v")
    out = with_row_index(df.where("v % 3 != 0"), "index")
    idx = sorted(r["index"] for r in out.select("index").collect())
    assert idx == list(range(len(idx)))
    assert out.columns == ["index", "v"]


def test_latin1_export_refuses_combining_accent(spark, scratch):
    good = spark.createDataFrame([("Gijón",), ("Avilés",)], "name string")
    bad = spark.createDataFrame([("Gijón",), ("Avilés",)], "name string")  # combining acute accent
    root = os.path.join(scratch, "exp-latin1")
    assert export_latin1(good, root, "good", with_index=True) == (2, "written")
    assert export_latin1(bad, root, "bad", with_index=True) == (2, "failed")
    assert not os.path.exists(os.path.join(root, "bad"))
    files = glob.glob(os.path.join(root, "good", "export-*", "part-*.csv"))
    text = b"".join(open(f, "rb").read() for f in files)
    assert "Gijón".encode("latin-1") in text and b"index,name" in text


def test_dataset_report_covers_every_dataset(spark, scratch):
    t = spark.createDataFrame([("a",)], "c string")
    tables = {n: t for n in ["tariff_days", "selfconsumption_days", "econ_indicators",
                             "flood_areas", "territorial_units"]}
    tables["unemployment_months"] = spark.createDataFrame([(33, "x"), (24, "y")], "codigo_provincia bigint, m string")
    report = export_datasets_latin1(spark, tables, {"feed_a": t}, os.path.join(scratch, "exp-report"))
    got = {r["dataset"]: (r["rows"], r["status"]) for r in report.collect()}
    assert got["unemployment_months"] == (1, "written")
    assert got["feed_a"] == (1, "written")
    assert len(got) == 7


def test_large_exports_are_read_back_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 3)
    df = spark.createDataFrame(ODD, SCHEMA).coalesce(1)
    root = os.path.join(scratch, "exp-many")
    assert rows_of(export_features_csv(spark, df, root)) == rows_of(df)
    assert len(glob.glob(os.path.join(root, "*", "*", "part-*"))) == 3
