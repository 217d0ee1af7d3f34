"""Rules for odd rows in the reports and models."""

from __future__ import annotations

from enerlake.plans.modeling import fingerprint
from enerlake.plans.tariff import unemployment_monthly_by_province


def test_impossible_month_has_no_change(spark):
    rows = spark.createDataFrame([("202413", 33, 1, 10), ("202401", 33, 1, 7)],
                                 "codigo_mes string, codigo_provincia long, codigo_municipio long, total_paro_registrado long")
    found = {r["codigo_mes"]: r["yoy_change"] for r in unemployment_monthly_by_province(rows).collect()}
    assert found == {"202413": None, "202401": None}


def test_fingerprint_counts_repeated_rows(spark):
    table = lambda *values: spark.createDataFrame([(v,) for v in values], "v long")
    assert fingerprint(table(1, 1, 2)) != fingerprint(table(3, 3, 2))
    assert fingerprint(table(1, 2, 1)) == fingerprint(table(1, 1, 2))


def test_codes_are_attached_without_moving_the_rows(spark):
    from enerlake.operators.ranking import encode_category
    rows = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "label string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        coded = encode_category(rows, "label", "code")
        assert "BroadcastHashJoin" in coded._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["code"] for r in coded.collect()) == [-1, 0, 1, 1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
