"""Groups of similar municipalities: what any split has to keep, over stored and made-up points."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pytest

from enerlake import jobs
from enerlake.plans.groups import AXES, municipality_risk_groups

SCHEMA = "codigo_municipio long, anio long, income_z double, unemployment_z double, energy_z double, other string"


def check_groups(rows: list, k: int) -> None:
    groups = defaultdict(list)
    for r in rows:
        groups[r["risk_group"]].append(tuple(r[axis] for axis in AXES))
    points = sorted(p for group in groups.values() for p in group)
    assert sorted(groups) == list(range(1, min(k, len(set(points))) + 1))
    assert sum(len(set(group)) for group in groups.values()) == len(set(points))
    centre = lambda group: tuple(sum(axis) / len(group) for axis in zip(*group))
    centres = {name: centre(group) for name, group in groups.items()}
    assert [centres[g][0] for g in sorted(centres)] == sorted(c[0] for c in centres.values())
    for r in rows:
        at = tuple(r[axis] for axis in AXES)
        assert math.isclose(r["distance"], math.dist(at, centres[r["risk_group"]]), abs_tol=1e-9)
        assert r["distance"] <= min(math.dist(at, c) for c in centres.values()) + 0.01
    cuts = [points[len(points) * i // k:len(points) * (i + 1) // k] for i in range(k)]
    shares = sum(math.dist(p, centre(cut)) ** 2 for cut in cuts for p in cut)
    assert sum(r["distance"] ** 2 for r in rows) <= shares + 1e-9


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_profiles(spark, data_root, name):
    profile = jobs.municipality_risk_profile(spark, os.path.join(data_root, name)).checkpoint()
    rows = municipality_risk_groups(profile).collect()
    assert len(rows) == profile.dropna(subset=AXES).count()
    check_groups(rows, 4)
    assert sorted(rows) == sorted(municipality_risk_groups(profile.repartition(5)).collect())


def test_separate_clouds_and_repeated_points(spark):
    rng = random.Random(4)
    clouds = [(0.0, 9.0, 0.0), (0.0, -9.0, 0.0), (5.0, 0.0, 9.0)]
    points = [tuple(c + rng.uniform(-1, 1) for c in clouds[i % 3]) for i in range(90)] + [(0.0, 9.0, -0.0), (0.0, 9.0, 0.0)] * 20
    rows = [(i, 2020, *p, None) for i, p in enumerate(points)] + [(999, 2020, None, 1.0, 1.0, "no income")]
    found = municipality_risk_groups(spark.createDataFrame(rows, SCHEMA), 3).collect()
    assert len(found) == len(points)
    check_groups(found, 3)
    assert max(r["distance"] for r in found) < 2


def test_fewer_points_than_groups(spark):
    rows = [(i, 2020, float(i % 2), 0.0, 0.0, None) for i in range(6)]
    found = municipality_risk_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["income_z"], r["risk_group"], r["distance"]) for r in found} == {(0.0, 1, 0.0), (1.0, 2, 0.0)}
    assert municipality_risk_groups(spark.createDataFrame([], SCHEMA)).collect() == []
