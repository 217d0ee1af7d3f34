"""Top-k per group, the holdout split and the poverty score on made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from enerlake.operators.ranking import top_k_per_group
from enerlake.plans.modeling import split_train_holdout


def test_top_k_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # A third of all rows fall in one group; values repeat to force ties.
        group = "hot" if i % 3 == 0 else f"g{i % 17}"
        rows.append((group, f"m{i:05d}", float(rnd.randint(0, 50))))
    df = spark.createDataFrame(rows, "grp string, name string, v double")
    got = top_k_per_group(df, ["grp"], [F.col("v").desc(), F.col("name").asc()], 5, salt_on="name")
    got = sorted((r["grp"], r["rank"], r["name"]) for r in got.collect())
    want = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1]) for i, r in enumerate(members)]
    assert got == sorted(want)


FEATURE_SCHEMA = ("dataDate date, province string, municipality string, selfConsumption string, sector string, "
                  "fare string, sumPower_kW double, sumContracts_x bigint, energy_per_contract double")


def _features(spark, n=400):
    import datetime as dt
    rows = [(dt.date(2023, 7, 1 + i % 28), "Asturias", f"M{i % 9}", "A" if i % 2 else "B", "Residencial",
             "2.0TD", float(i % 13), i % 5, None if i % 37 == 0 else float(i % 11)) for i in range(n)]
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_split_is_reproducible_and_partition_independent(spark):
    a = split_train_holdout(_features(spark))
    b = split_train_holdout(_features(spark).repartition(5).orderBy(F.rand(3)))
    key = ["dataDate", "municipality", "selfConsumption", "sumPower_kW", "sumContracts_x", "energy_per_contract"]
    sa = sorted(tuple(r) for r in a.select(*key, "is_holdout").collect())
    sb = sorted(tuple(r) for r in b.select(*key, "is_holdout").collect())
    assert sa == sb
    share = a.where("is_holdout").count() / a.count()
    assert 0.1 < share < 0.3
    assert a.where(F.col("energy_per_contract").isNull()).count() == 0
